"""Collocations against a plain count in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from outreach.llm import collocations


def plain_collocations(rows, support, covered, most):
    """All phrases counted with dictionaries, in the order of the result."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        wanted = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        inside = {p for q, b in wanted.items() for p in (q[:-1], q[1:]) if len(p) > 1 and 100 * b >= covered * f[p]}
        scored = []
        for p, a in wanted.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, x, y, sizes[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("marks, held", [(collocations.MARKS, collocations.HELD_PHRASES), (1 << 10, 50)])
def test_collocations_match_a_plain_count(spark, monkeypatch, marks, held):
    monkeypatch.setattr(collocations, "MARKS", marks)
    monkeypatch.setattr(collocations, "HELD_PHRASES", held)
    rng = random.Random(7)
    words = ["New", "york", "city", "été", "a", "b", "of", "The", "the", "x\xa0y", "Ünder", "z" * 70]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "\r"]) for _ in range(rng.randrange(60)))
        rows.append((text + rng.choice(["", "new york city of lights", "in spite of"]), rng.choice(["en", "en", "de", None])))
    rows += [rows[3]] * 150 + [(None, "en"), ("", "fr"), (None, None), ("one two", "und"), (" . ", "fr")]
    df = spark.createDataFrame([(i, t, l, "x") for i, (t, l) in enumerate(rows)], "id int, text string, lang string, phrase string").repartition(7)
    for most in (2_000, 9):
        got = sorted(tuple(r) for r in collocations.mine_collocations(df, "text", "lang", most=most).collect())
        assert got == plain_collocations(rows, 10, 50, most) and len(got) > 20
    assert collocations.mine_collocations(df.limit(0), "text", "lang").count() == 0
    assert collocations.mine_collocations(df.where("text is null"), "text", "lang").count() == 0
