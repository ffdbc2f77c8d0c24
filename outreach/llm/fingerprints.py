"""Document fingerprints: the smallest shingle hashes of a text (a bottom-k sketch).

Fingerprints of parts merge into the fingerprint of the whole, and two of them
estimate how alike their texts are, how much of one the other contains, and
how many distinct shingles a text has. A text with at most ``SKETCH_SIZE``
distinct shingles is held whole, and its figures are exact.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from outreach.llm.frames import shuffle_width
from outreach.llm.words import hash_words, shingles, text_slices
from outreach.session import ship_package

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
_BYTES = 6
_SPACE = 1 << (8 * _BYTES)


def sketch_texts(texts: pa.Array, width: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> list[np.ndarray]:
    """The ``size`` smallest distinct shingle hashes of each text, ascending."""
    keys, owner = shingles(hash_words(texts), width)
    keys >>= np.uint64(64 - 8 * _BYTES)
    counts = np.bincount(owner, minlength=len(texts))
    # Only hashes under a limit that leaves about three sketches' worth need sorting.
    limit = np.minimum(3.0 * size / np.maximum(counts, 1), 1.0) * _SPACE
    low = keys.astype(np.float64) < limit[owner]
    picked = _smallest(keys[low], owner[low], len(texts), size)
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i in np.flatnonzero((limit < _SPACE) & (np.array([len(p) for p in picked]) < size)):
        picked[i] = np.unique(keys[cuts[i]:cuts[i + 1]])[:size]
    return picked


def _smallest(keys: np.ndarray, owner: np.ndarray, texts: int, size: int) -> list[np.ndarray]:
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    keys, owner = keys[new], owner[new]
    cuts = np.searchsorted(owner, np.arange(texts + 1))
    return [keys[a:min(b, a + size)] for a, b in zip(cuts[:-1], cuts[1:])]


def pack(sketch: np.ndarray) -> str:
    """The text form of a fingerprint; a text without words has the empty string."""
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - _BYTES:].tobytes()).decode()


def unpack(fingerprint: str) -> np.ndarray:
    """The hashes of a fingerprint, ascending."""
    raw = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, _BYTES)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, 8 - _BYTES:] = raw
    return wide.view(">u8").astype(np.uint64).ravel()


def merge(sketches: Iterable[np.ndarray], size: int = SKETCH_SIZE) -> np.ndarray:
    """The fingerprint of the texts of several fingerprints together."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *sketches]))[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of the distinct shingles of both texts that they have in common.

    Two texts without shingles are alike (1), one without is unlike any other (0).
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = merge((a, b), size)
    return len(np.intersect1d(np.intersect1d(a, b, True), union, True)) / len(union)


def distinct_shingles(sketch: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles."""
    return float(len(sketch)) if len(sketch) < size else (size - 1) * _SPACE / (float(sketch[-1]) + 1)


def containment(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too (1 if ``a`` has none)."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, size) * distinct_shingles(merge((a, b), size), size)
    return min(1.0, common / distinct_shingles(a, size))


def in_ranges(df: DataFrame, key: str, text: str) -> DataFrame:
    """Deal rows into ranges of descending ``key``, each ending with the first row of the next.

    The range of the lowest keys ends with the very first row. Those added rows
    have ``_extra`` set and stand last. Null keys rank lowest, and rows with equal
    keys are ordered by a hash of their text. Each text is shuffled once.
    """
    spark = df.sparkSession
    ship_package(spark)
    lowest = -(1 << 63)
    ranges = 4 * shuffle_width(spark)
    rows = df.select(F.col(key).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"),
                     F.coalesce(F.col(key).cast("long"), F.lit(lowest)).alias("_rank"))
    found = rows.select(F.percentile_approx("_rank", [i / ranges for i in range(1, ranges)] + [1.0],
                                            20 * ranges), F.max("_rank")).first()
    tops = np.unique(np.array([*(found[0] or ()), lowest if found[1] is None else found[1]], np.int64))

    @pandas_udf("int")
    def range_of(ranks: pd.Series) -> pd.Series:
        return pd.Series(len(tops) - 1 - np.searchsorted(tops, ranks.to_numpy(np.int64)), dtype="int32")

    dealt = rows.withColumn("_range", range_of("_rank")).withColumn("_extra", F.lit(False))
    before = F.when(F.col("_range") == 0, F.lit(len(tops) - 1)).otherwise(F.col("_range") - 1)
    firsts = (rows.where(F.col("_rank").isin([int(t) for t in tops]))
              .withColumn("_range", range_of("_rank")).withColumn("_range", before)
              .withColumn("_extra", F.lit(True)))
    return (dealt.unionByName(firsts).repartition(shuffle_width(spark), "_range")
            .sortWithinPartitions("_range", "_extra", F.desc("_rank"), F.xxhash64("_text")))


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_next(df: DataFrame, key: str, text: str) -> DataFrame:
    """Fingerprint every text, a half-rewritten copy of it, and compare both and the next text.

    The next row is the one with the next lower ``key`` (after the last, the first).
    Returns one row per input row: ``key``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``. Null
    texts count as empty and have an empty fingerprint; other columns are ignored.
    """
    kind = df.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")

    def compare(rows: pa.Table) -> pa.RecordBatch:
        texts = rows.column("_text").to_pylist()
        changed = [edited(a, b) for a, b in zip(texts[:-1], texts[1:])]
        plain = sketch_texts(rows.column("_text").combine_chunks())
        other = sketch_texts(pa.array(changed, pa.large_string()))
        made = pa.RecordBatch.from_arrays([
            rows.column("_id").combine_chunks().slice(0, len(changed)),
            pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
            pa.array([pack(s) for s in plain[:-1]], pa.string()),
            pa.array([pack(s) for s in other], pa.string()),
            pa.array([resemblance(a, b) for a, b in zip(plain, other)], pa.float64()),
            pa.array([resemblance(a, b) for a, b in zip(plain[:-1], plain[1:])], pa.float64()),
        ], names=[key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                  "near_edited", "near_next"])
        return made.filter(pc.invert(rows.column("_extra").combine_chunks().slice(0, len(changed))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for start, end in text_slices(batch.column("_text")):
                part = pa.Table.from_batches([batch.slice(start, end - start)])
                rows = part if held is None else pa.concat_tables([held, part])
                if len(rows) > 1:
                    yield compare(rows)
                held = rows.slice(len(rows) - 1)

    ship_package(df.sparkSession)
    return in_ranges(df, key, text).select("_id", "_text", "_extra").mapInArrow(run, schema)
