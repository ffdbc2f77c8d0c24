"""Collocations: phrases whose words stand together far more often than chance would have it.

The texts are dealt into a few shards. If a phrase is frequent in all texts, then it is
frequent in at least one shard at a support lowered in proportion. So each shard is mined
completely by hashes, which are short to send, and the phrases that are frequent in any
shard become candidates. A second pass counts these exactly, by their words. What the
first pass lets through by chance costs a little work there and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outreach.llm.frames import shuffle_width
from outreach.llm.words import hash_words, mix, text_bytes, text_slices
from outreach.session import checkpoint_root, ship_package

#: Shards that are mined apart from each other.
SHARDS = 3
#: Words of the longest phrase.
LONGEST = 3
#: Bits that mark candidates (32 MB). More candidates share bits, and then more phrases are counted in vain.
MARKS = 1 << 28
#: Phrases that a task gathers before it sends them on.
HELD_PHRASES = 3_000_000
#: Parts in which the best phrases of one language are first sought.
RANKING_PARTS = 64

_BREAK = np.zeros(256, bool)
_BREAK[[10, 11, 12, 13, *b".,;:!?"]] = True
_SEPARATOR = _BREAK.copy()
_SEPARATOR[[9, 32]] = True
_LOWER = bytes(range(256)).lower()


def phrases(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """All phrases of each length in a run of texts: hashes, starts and ends in bytes, and texts.

    A phrase lies between two breaks. The same words of different languages have different hashes.
    """
    words = hash_words(batch.column("text"), _SEPARATOR)
    text = words.text_of()
    piece = np.searchsorted(np.flatnonzero(_BREAK[text_bytes(batch.column("text"))[0]]), words.starts)
    language = batch.column("language").to_numpy().view(np.uint64)
    joined = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
    hashes, whole = mix(words.hashes ^ language[text]), np.ones(len(text), bool)
    for length in range(1, LONGEST + 1):
        if length > 1:
            hashes = mix(hashes[:-1] * np.uint64(3) + words.hashes[length - 1:])
            whole = whole[:-1] & joined[length - 2:]
        count = len(hashes)
        yield hashes[whole], words.starts[:count][whole], words.ends[length - 1:][whole], text[:count][whole]


def candidate_marks(texts: DataFrame, support: int) -> np.ndarray:
    """Bits at the places of all phrases that are frequent in some shard."""
    buckets = shuffle_width(texts.sparkSession)
    size = MARKS // buckets // 8 * 8
    local = -(-support // SHARDS)

    def send(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(held), return_counts=True)
        bucket = (hashes % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        keys = (hashes[order] // np.uint64(buckets)).astype(np.uint32)
        counts = np.minimum(counts[order], local).astype(np.uint8)
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(cuts))
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(full), TaskContext.get().partitionId() % SHARDS, np.int32)), pa.array(full.astype(np.int32)),
            pa.array([keys[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary()),
            pa.array([counts[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary())], ["shard", "bucket", "keys", "counts"])

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for start, end in text_slices(batch.column("text"), 4 << 20):
                held += [hashes for hashes, *_ in phrases(batch.slice(start, end - start))]
                if sum(map(len, held)) >= HELD_PHRASES:
                    yield send(held)
                    held = []
        if held:
            yield send(held)

    def mine(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("keys").to_pylist()])
        counts = np.concatenate([np.frombuffer(x, np.uint8) for x in table.column("counts").to_pylist()])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        frequent = keys[first][np.add.reduceat(counts[order], first, dtype=np.int64) >= local]
        marks = np.zeros(size, bool)
        marks[frequent % size] = True
        return pa.table({"bucket": table.column("bucket").slice(0, 1), "marks": [np.packbits(marks).tobytes()]})

    def unite(table: pa.Table) -> pa.Table:
        marks = np.bitwise_or.reduce([np.frombuffer(x, np.uint8) for x in table.column("marks").to_pylist()])
        return pa.table({"bucket": table.column("bucket").slice(0, 1), "marks": [marks.tobytes()]})

    sent = texts.mapInArrow(gather, "shard int, bucket int, keys binary, counts binary")
    marked = (sent.groupBy("shard", "bucket").applyInArrow(mine, "bucket int, marks binary")
              .groupBy("bucket").applyInArrow(unite, "bucket int, marks binary").toArrow())
    marks = np.zeros((buckets, size // 8), np.uint8)
    for bucket, bits in zip(marked.column("bucket").to_pylist(), marked.column("marks")):
        marks[bucket] = np.frombuffer(bits.as_buffer(), np.uint8)
    return marks


def frequent_phrases(texts: DataFrame, support: int) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases with ``support`` occurrences or more, and the words of each language."""
    shared = texts.sparkSession.sparkContext.broadcast(candidate_marks(texts, support))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        buckets, size = np.uint64(len(marks)), np.uint64(marks.shape[1] * 8)
        for batch in batches:
            for start, end in text_slices(batch.column("text"), 4 << 20):
                run = batch.slice(start, end - start)
                raw = text_bytes(run.column("text"))[0].tobytes().translate(_LOWER)
                coded = run.column("lang").dictionary_encode()
                names, codes = coded.dictionary, coded.indices.to_numpy()
                for length, (hashes, starts, ends, text) in enumerate(phrases(run), 1):
                    if length == 1:
                        words = np.bincount(codes[text], minlength=len(names))
                        yield pa.RecordBatch.from_arrays([names, pa.nulls(len(words), pa.string()),
                            pa.array(np.zeros(len(words), np.int32)), pa.array(words)], ["lang", "phrase", "words", "count"])
                    # The first pass kept 32 bits of each hash beside its bucket.
                    place = (hashes // buckets).astype(np.uint32) % size
                    bits = marks[hashes % buckets, place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8)
                    kept = np.flatnonzero(bits & 1)
                    _, first, counts = np.unique(hashes[kept], return_index=True, return_counts=True)
                    first = kept[first]
                    found = [b" ".join(raw[a:b].split()) for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                    yield pa.RecordBatch.from_arrays([
                        names.take(pa.array(codes[text[first]])), pa.array(found, pa.binary()).cast(pa.string()),
                        pa.array(np.full(len(first), length, np.int32)), pa.array(counts)], ["lang", "phrase", "words", "count"])

    counted = (texts.mapInArrow(count, "lang string, phrase string, words int, count long")
               .groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
               .where((F.col("count") >= support) | (F.col("words") == 0)).checkpoint())
    return counted.where("words > 0"), counted.where("words = 0").select("lang", F.col("count").alias("n"))


def mine_collocations(df: DataFrame, text: str, lang: str, support: int = 10, covered: int = 50,
                      most: int = 2_000) -> DataFrame:
    """The ``most`` closest collocations of two and three words in each language.

    Words are what spaces and tabs part, with A-Z read as a-z; phrases do not reach over line
    ends or any of ``.,;:!?``. A phrase cut in two scores a² / (l r) in millionths (rounded down),
    where a, l and r count it and its two parts; its lowest-scoring cut is its score. A phrase is
    left out if a longer one with ``support`` holds it in ``covered`` percent or more of its places.
    Null texts count as empty, null languages as ``und``; repeated rows count each time. Returns
    ``lang``, ``rank`` (by score, then count, then phrase), ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    name = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    texts = df.select(F.col(text).alias("text"), name.alias("lang"), F.xxhash64(name).alias("language"))
    frequent, sizes = frequent_phrases(texts, support)
    # Each phrase asks for the counts of its parts: the first k words and the rest.
    parts = (frequent.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
             .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
             .withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
             .select("lang", "phrase", "words", F.col("count").alias("a"), "k",
                     F.explode(F.array(F.struct(F.lit(True).alias("first"), F.col("left").alias("part")),
                                       F.struct(F.lit(False).alias("first"), F.col("right").alias("part")))).alias("s"))
             .select("lang", "phrase", "words", "a", "k", "s.*"))
    known = frequent.select("lang", F.col("phrase").alias("part"), F.col("words").alias("part_words"), F.col("count").alias("f"))
    met = parts.join(known, ["lang", "part"]).checkpoint()
    inside = met.where((F.col("part_words") > 1) & (100 * F.col("a") >= covered * F.col("f"))) \
        .select("lang", F.col("part").alias("phrase")).distinct()
    wide = {c: F.col(c).cast("decimal(20,0)") for c in ("a", "l", "r")}
    cuts = (met.groupBy("lang", "phrase", "a", "k")
            .agg(F.max(F.when(F.col("first"), F.col("f"))).alias("l"), F.max(F.when(~F.col("first"), F.col("f"))).alias("r"))
            .select("lang", "phrase", "a", "k", "l", "r", *(c.alias(f"wide_{n}") for n, c in wide.items()))
            .withColumn("score", F.expr("(wide_a * wide_a * 1000000) div (wide_l * wide_r)")))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").join(inside, ["lang", "phrase"], "left_anti"))
    best = F.desc("score"), F.desc("a"), F.asc("phrase")
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))).orderBy(*best)
    near = scored.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= most)
    return (near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= most)
            .join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
