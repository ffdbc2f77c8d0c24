"""The corpus pipeline and the ready-made jobs, by value on small made-up tables."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from outreach.llm import jobs


def text(seed: int, words: int = 60) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{n}" for n in rng.integers(0, 500, words)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents made up for this test; "grumbleword" stands for an insult."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: text(i) + (" You grumbleword." if i % 4 == 0 else "") for i in range(80)}
    texts[81] = texts[1]
    texts[82] = texts[2] + " one more"
    texts[83] = "Write to jane@site.example or come by. " + text(83)
    texts[84], texts[85] = "", None
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, texts


def test_pipeline_keeps_exactly_the_clean_texts(spark, folder):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path, texts = folder
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, path).collect():
        pieces[r["doc_id"]].append((r["start"], r["ids"]))
    got = {i: [n for _, ids in sorted(p) for n in ids] for i, p in pieces.items()}
    clean = {i: (t or "").replace("jane@site.example", "[email]") for i, t in texts.items() if i >= 80 or i % 4}
    # One of each pair of copies stays, whichever it is.
    for pair in ((1, 81), (2, 82)):
        assert len(got.keys() & set(pair)) == 1
        for i in set(pair) - got.keys():
            del clean[i]
    assert got == {i: [*known.encode(t, add_special_tokens=False).ids, 0] for i, t in clean.items()}


def test_held_out_texts_follow_their_key(spark, folder):
    path, texts = folder
    for job, parts, rest in ((jobs.toxic_documents, 5, 0), (jobs.document_probabilities, 7, 2)):
        got = {r["doc_id"]: r["held_out"] for r in job(spark, path).select("doc_id", "held_out").collect()}
        assert got == {i: zlib.crc32(str(i).encode()) % parts == rest for i in texts}


def test_vectors_are_rounded_down_and_odd_ones_left_out(spark, tmp_path):
    rng = np.random.default_rng(9)
    vectors = {i: rng.standard_normal(6).astype(np.float32).tolist() for i in range(120)}
    vectors |= {50: None, 7: [1.0, float("nan")] + [0.0] * 4, 8: [float("inf")] * 6, 9: [None] * 6}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: np.floor(np.array(v, np.float64) * 256).astype(int) for i, v in vectors.items() if i not in (50, 7, 8, 9)}
    want = []
    for q in (0, 100):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in jobs.nearest_vectors(spark, str(tmp_path)).collect()) == want
