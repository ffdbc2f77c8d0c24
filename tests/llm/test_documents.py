"""Operators on documents, compared with plain versions over small made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import re
import subprocess
import sys
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from outreach.llm import (byte_bpe, fingerprints, identifiers, jaccard_join, jobs, language_model, packing,
                          sharding, term_exchange, toxicity)
from outreach.llm.words import hash_words

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, text string, node string, shingle int"


def rng_text(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("w" + str(n) for n in rng.integers(0, 400, words))


def near(text: str, changes: int) -> str:
    parts = text.split(" ")
    for i in range(changes):
        parts[(i * 37) % len(parts)] = f"new{i}"
    return " ".join(parts)


def odd_rows() -> list[tuple]:
    """Nulls, empty and very long texts, repeated keys and rows, near copies, and clashing column names."""
    base, other = rng_text(1, 200), rng_text(2, 120)
    texts = [base, base, near(base, 1), near(base, 2), near(near(base, 2), 9), other, other.upper(), "", None, "  \n\t ",
             "one", "one", "two words", "Don't stop,  it's\n\n 12345 über-schön 日本語 🙂", rng_text(3, 30_000), "x" * 70_000]
    rows = [(i * 3, t, "clash", 1) for i, t in enumerate(texts)]
    return rows + [rows[0], (None, other, None, None), (3, rng_text(5, 50), None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").translate(LOWER))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_matches_the_public_library(spark, docs, empty, folder):
    import tiktoken
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    tokens = byte_bpe.read_ranks(path)
    known = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)},
                              special_tokens={})

    def digest(data):
        return hashlib.sha256(data).hexdigest()

    want = sorted((i if i is not None else -1, len(ids), digest(",".join(map(str, ids)).encode()), digest((t or "").encode()))
                  for i, t, *_ in odd_rows() for ids in [known.encode_ordinary(t or "")])
    got = jobs.encoded_documents(spark, folder).collect()
    assert sorted((r[0] if r[0] is not None else -1, *r[1:]) for r in got) == want
    whole = byte_bpe.encode_documents(docs, "doc_id", "text", path).collect()
    assert Counter((r["doc_id"], tuple(r["ids"]), bytes(r["decoded"])) for r in whole) == Counter(
        (i, tuple(known.encode_ordinary(t or "")), (t or "").encode()) for i, t, *_ in odd_rows())
    assert byte_bpe.encode_documents(empty, "doc_id", "text", path).count() == 0
    bpe = byte_bpe.ByteBpe(tokens, byte_bpe.character_classes())
    rng = np.random.default_rng(4)
    made = ["".join(rng.choice(list("abst're ve 'll'd,.\n  \t'5é"), 200)) for _ in range(300)]
    flat, cuts = bpe.encode(pa.array(made))
    assert [flat[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])] == known.encode_ordinary_batch(made)


def test_packing_keeps_every_token_once_and_pads_nothing(spark, docs, empty, folder):
    from tokenizers import Tokenizer
    path = tokenizer("byte_bpe_50k.tiktoken")
    known = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    known.encode_special_tokens = True
    pieces = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), "doc_id", "text", path,
                                    open_most=2).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()}
    for doc, text in texts.items():
        ids = known.encode(text or "", add_special_tokens=False).ids + [0]
        at = 0
        for p in sorted((p for p in pieces if p["doc_id"] == doc), key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            at += p["length"]
            assert p["ids"] == ids[p["start"]:at]
        assert at == len(ids)
    for sequence in {p["sequence_id"] for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 1024 and at & (at - 1) == 0
    assert packing.pack_documents(empty, "doc_id", "text", path).count() == 0
    encoded = {(i, len(ids)): ids for i, t, *_ in odd_rows() for ids in [known.encode(t or "", add_special_tokens=False).ids + [0]]}
    placed = jobs.packed_documents(spark, folder).collect()
    assert sum(p["length"] for p in placed) == sum(
        len(known.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in odd_rows())
    for p in placed:
        ids = encoded[p["doc_id"], p["doc_tokens"]][p["start"]:p["start"] + p["length"]]
        assert p["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_shards_are_even_reproducible_and_follow_the_permutation(spark, docs, empty):
    rows = spark.range(1_003).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    placed = sharding.assign_shards(rows, "doc_id", "text", 40).collect()
    sizes = Counter(r["shard"] for r in placed)
    assert len(sizes) == 40 and max(sizes.values()) - min(sizes.values()) == 1
    assert all({r["slot"] for r in placed if r["shard"] == s} == set(range(n)) for s, n in sizes.items())
    again = sharding.assign_shards(rows.repartition(7), "doc_id", "text", 40).collect()
    assert sorted(placed) == sorted(again)
    for n in (1, 2, 5, 17, 1_003):
        assert sorted(sharding.permuted_number(i, n, 17) for i in range(n)) == list(range(n))
    odd = sharding.assign_shards(docs, "doc_id", "text", 4).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in odd) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in odd_rows())
    assert sharding.assign_shards(empty, "doc_id", "text", 4).count() == 0


def test_fingerprints_estimate_likeness_and_merge(spark, docs, empty):
    made = [(i, t) for i, t in enumerate([rng_text(1, 900), near(rng_text(1, 900), 20), "short one", "", None, rng_text(9, 300)])]
    got = {r["doc_id"]: r for r in fingerprints.compare_with_next(
        spark.createDataFrame(made, "doc_id long, text string"), "doc_id", "text").collect()}
    texts = {i: t or "" for i, t in made}

    def grams(t):
        return {tuple(words(t)[i:i + 5]) for i in range(max(1, len(words(t)) - 4))} if words(t) else set()

    for i, text in texts.items():
        following = texts[i - 1 if i else len(texts) - 1]
        changed = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert got[i]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest() and got[i]["n_chars"] == len(text)
        for name, other in (("near_edited", changed), ("near_next", following)):
            a, b = grams(text), grams(other)
            assert got[i][name] == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.15)
    whole, first, second = fingerprints.sketch_texts(pa.array([rng_text(1, 900), *[" ".join(rng_text(1, 900).split()[a:b])
                                                     for a, b in ((0, 500), (496, 900))]]))
    assert fingerprints.merge([first, second]).tolist() == whole.tolist()
    assert fingerprints.unpack(fingerprints.pack(whole)).tolist() == whole.tolist()
    assert fingerprints.distinct_shingles(whole) == pytest.approx(896, rel=0.35)
    assert fingerprints.containment(first, whole) == pytest.approx(1, abs=0.3)
    assert fingerprints.compare_with_next(docs, "doc_id", "text").count() == len(odd_rows())
    assert fingerprints.compare_with_next(empty, "doc_id", "text").count() == 0


def test_similarity_join_matches_all_pairs(docs, empty, monkeypatch):
    rows = odd_rows()
    sets = [frozenset(tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))) if (w := words(t)) else frozenset() for _, t, *_ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    ids = [[rows[j][0] for j in range(len(rows)) if group[j] == g and rows[j][0] is not None] for g in group]
    want = Counter((r[0], len(s), min(k, default=None)) for r, s, k in zip(rows, sets, ids))
    for most in (jaccard_join.PAIRED_MOST, 0):
        monkeypatch.setattr(jaccard_join, "PAIRED_MOST", most)
        got = jaccard_join.similar_groups(docs, "doc_id", "text", 4, 85).collect()
        assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == want
    kept = jaccard_join.one_of_each_group(docs, "doc_id", "text", 4, 85)
    assert kept.columns == docs.columns
    assert {0, 21, 24, 27, 45} <= {r["doc_id"] for r in kept.collect()}
    assert jaccard_join.similar_groups(empty, "doc_id", "text").count() == 0


def test_list_search_finds_every_link():
    rng = np.random.default_rng(8)
    base = rng.integers(0, 1 << 60, 80).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[k:], rng.integers(0, 1 << 60, k).astype(np.uint64)])) for k in range(0, 24)]
    want = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
            if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))}
    assert {(q, i) for q, i, _ in jaccard_join.search_lists(sets, sets, 85)} == want


def test_identifiers_keep_their_places(spark, docs, empty):
    # The identifiers are made up for this test.
    plain = "Mail a.b@site.example.com or +1 (555) 010-9999, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111."
    spans = identifiers.plain_identifiers(plain)
    assert [(identifiers.KINDS[k], plain[a:b]) for a, k, b in spans] == [
        ("email", "a.b@site.example.com"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    for text, found in (
            ("Über: jane [at] site (dot) example (dot) com!", "jane [at] site (dot) example (dot) com"),
            ("write to jane at site dot example today", "jane at site dot example"),
            ("jаne@site.example".replace("@", "＠"), "jаne＠site.example"),
            ("call five five five, zero one zero nine nine nine nine now".replace(", ", " "),
             "five five five zero one zero nine nine nine nine")):
        hidden = identifiers.disguised_identifiers(text, identifiers.plain_identifiers(text))
        assert [text[a:b] for a, _, b in hidden] == [found]
    # The first letters are Cyrillic; the plain pattern finds only what follows them.
    for text in ("to jоhn@site.example now", "to аnna.b@site.example now"):
        plain_part = identifiers.plain_identifiers(text)
        (a, _, b), = identifiers.disguised_identifiers(text, plain_part)
        assert text[a:b] == text[3:-4] and len(plain_part) == 1
        assert identifiers.masked(text, [*plain_part, (a, 0, b)]) == "to [email] now"
    for text in ("anna at firma dot it", "john at example[.]com", "john dot smith at example dot com", "jo at mail.firma dot museum",
                 "ana arroba firma punto es", "jean (arobase) firma (point) fr"):
        (a, _, b), = identifiers.disguised_identifiers(f"reach me at {text}, please", [])
        assert f"reach me at {text}, please"[a:b] == text
    for clean in ("look at example.com", "see us at www.example.com", "He was at home.The dog slept at 3.5 or at 10.30am",
                  "a red dot at the door", "stare at polka dot dresses", "we met at noon and looked at the dot on the map", "one two three", "Привет, как дела? über",
                  "He sells at shop.example on Mondays.", "I teach at mit.edu", "We ate at joes.com", "She smiled at polka dot dresses",
                  "1 one 2 two 3 three 4 four 5 five", "3 dot 5 and 2 point 4"):
        assert identifiers.disguised_identifiers(clean, []) == []
    assert identifiers.masked(plain, spans).startswith("Mail [email] or [phone], host [ip] not")
    assert identifiers.find_identifiers(docs, "doc_id", "text").count() == len(odd_rows())
    masked = identifiers.mask_identifiers(docs, "text")
    assert masked.columns == docs.columns and masked.where("text is null").count() == 1
    assert identifiers.find_identifiers(empty, "doc_id", "text").count() == 0


@pytest.mark.parametrize("text, kind, found", [
    ("host 192[.]168[.]1[.]1 is up", "ip", "192[.]168[.]1[.]1"),
    ("host 192 dot 168 dot 1 dot 1 is up", "ip", "192 dot 168 dot 1 dot 1"),
    ("card 4111 1111 1111 one one one one thanks", "card", "4111 1111 1111 one one one one"),
    ("call 555 five five five 0199 now", "phone", "555 five five five 0199"),
    ("null eins sieben null fünf fünf fünf null eins zwei bitte", "phone", "null eins sieben null fünf fünf fünf null eins zwei"),
    ("to ΑNNA@site.example now", "email", "ΑNNA@site.example")])
def test_disguises(text, kind, found):
    # The identifiers are made up for this test.
    hidden = identifiers.disguised_identifiers(text, identifiers.plain_identifiers(text))
    assert [(identifiers.KINDS[k], text[a:b]) for a, k, b in hidden] == [(kind, found)]


def test_plain_identifiers_match_their_patterns():
    """Strings made of the characters that identifiers consist of, against the patterns as they are stated."""
    def fits(kind, found):
        digits = re.sub(r"[^0-9]", "", found)
        return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".") if kind == "ip"),
                "card": 14 <= len(digits) <= 19 and identifiers.luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = np.random.default_rng(6)
    for letters, size in (("0125a.@ -+", 24), ("0123456789 -", 30), ("01(). -+", 30), ("12.", 30)):
        for _ in range(8_000):
            text = "".join(rng.choice(list(letters), size))
            want = sorted((m.start(), identifiers.KINDS.index(k), m.end()) for k, p in patterns.items()
                          for m in re.finditer(p, text) if fits(k, m[0]))
            assert identifiers.plain_identifiers(text) == want


def test_long_runs_of_digits_take_little_time():
    start = time.perf_counter()
    for text in ("0" * 5_000 + ".1.1.1", "1" * 1_000_000 + ".", "1 " * 200_000, "one " * 100_000):
        identifiers.disguised_identifiers(text, identifiers.plain_identifiers(text))
    assert time.perf_counter() - start < 10


def test_words_with_the_same_hash_are_told_apart():
    # Swapped halves of the Thue-Morse sequence have equal polynomial hashes modulo a power of two.
    turns = [bin(i).count("1") % 2 for i in range(1_024)]
    words = ["".join("ab"[t ^ flip] for t in turns) for flip in (0, 1)]
    tokens = byte_bpe.read_ranks(tokenizer("byte_bpe_multi_50k.tiktoken"))
    bpe = byte_bpe.ByteBpe(tokens, byte_bpe.character_classes())
    import tiktoken
    known = tiktoken.Encoding("test", pat_str=r"\p{L}+|[^\p{L}]+", mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for texts in (words, [words[1]], [words[0], "", words[0]]):
        flat, cuts = bpe.encode(pa.array(texts))
        assert [flat[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])] == known.encode_ordinary_batch(texts)


def test_models_reach_workers_from_any_folder(tmp_path):
    """Python starts in another folder, so workers cannot import the package by its place."""
    code = """
import sys
sys.path.append(sys.argv[1])
from outreach.session import build_session
from outreach.llm import language_model, toxicity
from pyspark.sql import functions as F
spark = build_session(master="local[2]", shuffle_partitions=2)
rows = spark.createDataFrame([(i, "some words " * i) for i in range(20)], "k long, t string")
labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "k long, toxic int")
print(toxicity.score_texts(rows, "t", toxicity.learn(rows, labels, "k", "t", "toxic")).count(),
      language_model.score_documents(rows, "k", "t", F.col("k") % 7 == 2).count())
"""
    repo = os.path.dirname(os.path.dirname(toxicity.__file__)) + "/.."
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH" and not k.startswith("PYSPARK_GATEWAY")}
    done = subprocess.run([sys.executable, "-c", code, repo], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert done.stdout.split()[-2:] == ["20", "20"], done.stderr[-2_000:]


def test_toxicity_learns_sentences_from_document_labels(spark, docs, empty):
    # "grumbleword" stands for an insult in texts made up for this test.
    def text(i):
        return ". ".join(rng_text(100 * i + s, 12) for s in range(5)) + (". you grumbleword now." if i % 3 == 0 else ".")

    rows = spark.createDataFrame([(i, text(i)) for i in range(240)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.learn(rows, labels, "doc_id", "text", "toxic")
    scored = toxicity.score_texts(rows.where("doc_id >= 160"), "text", model).collect()
    right = [(r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in scored]
    assert sum(right) >= 0.95 * len(right)
    toxic = next(r for r in scored if r["doc_id"] % 3 == 0)
    assert toxic["text"][toxic["offending"][-1]:].startswith("you grumbleword")
    odd = toxicity.score_texts(docs, "text", model)
    assert odd.columns == [*docs.columns, "score", "offending"]
    assert odd.where("score < 0 or score > 1 or score is null").count() == 0
    none = toxicity.learn(empty, labels, "doc_id", "text", "toxic")
    assert toxicity.score_texts(docs, "text", none).where("score >= 0.5").count() == 0
    assert toxicity.score_texts(empty, "text", model).count() == 0


def test_language_model_beats_word_counts_it_states_exactly(spark, docs, empty):
    def text(i):
        return " ".join("abcdefgh"[(i + k) % 8] if k % 5 else f"rare{i * k % 97}" for k in range(60))

    rows = [(i, text(i)) for i in range(300)] + [(r[0] and r[0] + 1000, r[1]) for r in odd_rows() if len(r[1] or "") < 9_000]
    got = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text",
                                         F.col("doc_id") % 7 == 2).collect()
    tokens = [(i, [*words(t), None]) for i, t in rows]
    counts = Counter(w for i, ws in tokens if i is None or i % 7 != 2 for w in ws)
    total = sum(counts.values())
    want = Counter((i, len(ws), sum(w in counts for w in ws), total,
                    round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), 5)) for i, ws in tokens)
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 5)) for r in got) == want
    held = [r for r in got if r["held_out"] and r["doc_id"] < 300]
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)
    assert language_model.score_documents(empty, "doc_id", "text", F.lit(False)).count() == 0


def test_language_model_learns_from_every_text_on_all_tasks(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TASK_SYMBOLS", 4_000)
    texts = [" ".join(f"s{i % 3}w{(i + k) % 9}" for k in range(4)) for i in range(5_000)] + ["seldom " * 90]
    df = spark.createDataFrame([(t,) for t in texts], "t string").repartition(4)
    found, counts = language_model.frequent_words(df, "t")
    want = Counter(w for t in texts for w in t.split())
    assert counts.tolist() == [len(texts), *sorted(want.values(), reverse=True)] and 90 in counts
    order = np.argsort(found)
    runs = language_model.symbol_runs(df, "t", found[order], order + 1)
    streams = [np.frombuffer(r["symbols"], np.int16) for r in runs.collect()]
    total = sum(map(len, streams))
    assert np.bincount(np.concatenate(streams))[1:].tolist() == counts.tolist()
    model = language_model.RecurrentModel(np.concatenate([[0], counts]))
    stream = np.concatenate(streams)[:2_000].astype(np.int64)
    before = model.score(stream, np.array([0]), np.array([len(stream)]))[0]
    language_model.learn(model, runs, total)
    assert model.score(stream, np.array([0]), np.array([len(stream)]))[0] > before


@pytest.mark.parametrize("parcel_bytes", [1, 1 << 20])
def test_exchange_counts_words_of_all_texts(spark, monkeypatch, parcel_bytes):
    monkeypatch.setattr(term_exchange, "PARCEL_BYTES", parcel_bytes)
    texts = [" ".join(f"w{i % k}" for k in range(1, i % 7 + 1)) for i in range(60)]

    def ask(batch):
        found = hash_words(batch.column("text"))
        owner = found.text_of()
        return term_exchange.pack_batch(batch), found.hashes, np.stack([owner, owner], 1).astype(np.int32)

    def answer(which, owners):
        times = np.split(np.bincount(which)[which], np.cumsum([len(o) for o in owners])[:-1])
        return [np.concatenate([o[:, 0], t]) for o, t in zip(owners, times)]

    def finish(kept, answers, _):
        total = np.zeros(kept.num_rows, np.int64)
        for _, pairs in answers:
            owner, times = pairs.reshape(2, -1)
            np.add.at(total, owner, times)
        return pa.RecordBatch.from_arrays([*kept.columns, pa.array(total)], names=["text", "total"])

    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    got = term_exchange.exchange(rows, "text", ask, answer, finish, "text string, total long", most_bytes=30)
    counts = Counter(w for t in texts for w in t.split())
    assert Counter(map(tuple, got.collect())) == Counter((t, sum(counts[w] for w in t.split())) for t in texts)
