"""Approximate nearest neighbours by cosine, in partitions that are learned from a neighbour graph.

A sample of the vectors is linked to its nearest neighbours, and the graph is cut into
parts of equal size that keep neighbours together. A small classifier then learns in
which parts a vector's neighbours lie. It places every vector in its most probable part
and sends each query to as many parts as are needed to hold most of its neighbours. There
all vectors are compared, so the scores themselves are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach.session import checkpoint_root, ship_package

#: Distinct vectors that the partitions are learned from, and the most bytes that they may take.
SAMPLE_ROWS, SAMPLE_BYTES = 16_384, 64 << 20
#: Neighbours of each sampled vector in the graph.
LINKS = 10
#: Vectors of a part on average, while the number of parts stays within the limits.
PART_ROWS, LEAST_PARTS, MOST_PARTS = 4_096, 16, 256
#: The expected share of a query's neighbours in the parts that it visits.
EXPECTED = 0.92
#: The classifier: hidden units, and how often it sees the sample.
HIDDEN, EPOCHS = 128, 8
#: Bytes of vectors, and of queries, that one task compares.
TASK_BYTES = 16 << 20

Weights = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def as_matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Arrays of numbers as rows; short ones are read as ending in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy()
    rows = np.zeros((len(column), size))
    rows[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def neighbour_graph(spark: SparkSession, unit: np.ndarray, links: int = LINKS) -> np.ndarray:
    """The ``links`` nearest other rows of every row of a sample, found in many tasks."""
    shared = spark.sparkContext.broadcast(unit.astype(np.float32))
    block = 256

    def find(batches):
        sample = shared.value
        for batch in batches:
            for at in batch.column("id").to_pylist():
                score = sample[at:at + block] @ sample.T
                score[np.arange(len(score)), np.arange(at, at + len(score))] = -2
                near = np.argpartition(-score, links - 1, axis=1)[:, :links].astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([near.tobytes()])], ["at", "near"])

    tasks = min(spark.sparkContext.defaultParallelism * 4, -(-len(unit) // block))
    found = spark.range(0, len(unit), block, tasks).mapInArrow(find, "at long, near binary").toArrow().sort_by("at")
    shared.unpersist()
    return np.concatenate([np.frombuffer(x, np.int32).reshape(-1, links) for x in found.column("near").to_pylist()])


def halved(rows: np.ndarray, parts: int) -> np.ndarray:
    """Cut the rows into parts of equal size, each time across the direction of most variance."""
    if parts == 1:
        return np.zeros(len(rows), np.int64)
    centred = rows - rows.mean(0)
    order = np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable")
    left = parts // 2
    cut = len(rows) * left // parts
    part = np.empty(len(rows), np.int64)
    part[order[:cut]] = halved(rows[order[:cut]], left)
    part[order[cut:]] = left + halved(rows[order[cut:]], parts - left)
    return part


def balanced_parts(unit: np.ndarray, near: np.ndarray, parts: int, rounds: int = 60) -> np.ndarray:
    """Cut a neighbour graph into parts of equal size with few links between them.

    Rows that would have more neighbours in another part change places in pairs, those
    that gain most first, so the sizes never change.
    """
    count = len(unit)
    part = halved(unit, parts)
    ends = np.repeat(np.arange(count), near.shape[1]), near.ravel()
    one, other = np.concatenate(ends), np.concatenate(ends[::-1])
    rng, every = np.random.default_rng(2), np.arange(count)
    for _ in range(rounds if parts > 1 else 0):
        links = np.bincount(one * parts + part[other], minlength=count * parts).reshape(count, parts)
        own = links[every, part]
        links[every, part] = -1
        target = links.argmax(1)
        gain = links[every, target] - own
        # Only half of the rows may move at once, as neighbours that both move gain nothing.
        moving = np.flatnonzero(rng.random(count) < 0.5)
        pair = np.minimum(part, target) * parts + np.maximum(part, target)
        order = moving[np.lexsort((-gain[moving], part[moving], pair[moving]))]
        way = pair[order] * parts + part[order]
        place = np.arange(len(order)) - np.searchsorted(way, way)
        up = part[order] < target[order]
        spot = pair[order] * count + place
        _, a, b = np.intersect1d(spot[up], spot[~up], assume_unique=True, return_indices=True)
        a, b = order[up][a], order[~up][b]
        better = gain[a] + gain[b] > 0
        a, b = a[better], b[better]
        part[a], part[b] = part[b], part[a]
        if len(a) * 2_000 < count:
            break
    return part


def probabilities(unit: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """The hidden layer for each row, and the share of its neighbours expected in each part."""
    hidden = np.maximum(0, unit @ weights[0] + weights[1])
    score = hidden @ weights[2] + weights[3]
    score = np.exp(score - score.max(1, keepdims=True))
    return hidden, score / score.sum(1, keepdims=True)


def learn_parts(unit: np.ndarray, near: np.ndarray, part: np.ndarray, parts: int) -> Weights:
    """Train the classifier to tell how the neighbours of a vector are spread over the parts."""
    count, size = unit.shape
    wanted = np.zeros((count, parts))
    np.add.at(wanted, (np.repeat(np.arange(count), near.shape[1]), part[near.ravel()]), 1 / near.shape[1])
    rng = np.random.default_rng(3)
    weights = [rng.standard_normal((size, HIDDEN)), np.zeros(HIDDEN),
               rng.standard_normal((HIDDEN, parts)) / np.sqrt(HIDDEN), np.zeros(parts)]
    first, second, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for _ in range(EPOCHS):
        for some in np.array_split(rng.permutation(count), -(-count // 256)):
            hidden, guess = probabilities(unit[some], weights)
            off = (guess - wanted[some]) / len(some)
            back = (off @ weights[2].T) * (hidden > 0)
            step += 1
            for i, slope in enumerate((unit[some].T @ back, back.sum(0), hidden.T @ off, off.sum(0))):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope * slope
                pace = 2e-3 * (np.sqrt(size) if i == 0 else 1)
                weights[i] -= pace * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(weights)


def best_in_group(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` rows of largest cosine for each query: query ids, row ids and cosines.

    A fast product finds the candidates. They are then scored one by one in the same
    order of additions, so that equal vectors have equal scores.
    """
    lengths, query_lengths = np.sqrt((rows * rows).sum(1)), np.sqrt((queries * queries).sum(1))
    unit, found = rows / lengths[:, None], []
    step = max(1, TASK_BYTES // (8 * max(1, len(rows))))
    for at in range(0, len(queries), step):
        rough = (queries[at:at + step] / query_lengths[at:at + step, None]) @ unit.T
        rough[query_ids[at:at + step, None] == ids] = -2
        least = np.maximum(-np.partition(-rough, min(k, len(rows)) - 1, axis=1)[:, min(k, len(rows)) - 1], -1.5)
        for i, (score, limit) in enumerate(zip(rough, least), at):
            near = np.flatnonzero(score >= limit - 1e-12)
            exact = (rows[near] * queries[i]).sum(1) / (lengths[near] * query_lengths[i])
            best = np.lexsort((ids[near], -exact))[:k]
            found.append((np.full(len(best), query_ids[i]), ids[near[best]], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def nearest_by_cosine(df: DataFrame, key: str, vector: Column, is_query: Column, k: int = 5) -> DataFrame:
    """About the ``k`` nearest of all other rows for every query row, by cosine.

    ``vector`` holds arrays of finite numbers. Rows where it or the key is null, or where it
    has only zeros, take no part; short vectors are read as ending in zeros. Returns
    ``query_id``, ``rank`` (from 1), ``key`` and ``score``; equal scores go to the smaller
    key. A query always gets ``k`` rows if there are so many others. Repeated rows are
    separate matches; a repeated query key is asked once, with its smallest vector.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    rows = (df.select(F.col(key).cast("long").alias("id"), vector.cast("array<double>").alias("v"),
                      F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where("id is not null and v is not null and exists(v, x -> x != 0)"))
    digest = F.xxhash64("v")
    count, distinct, size = rows.agg(F.count("*"), F.approx_count_distinct(digest), F.max(F.size("v"))).first()
    if not count:
        return spark.createDataFrame([], f"query_id long, rank int, `{key}` long, score double")
    share = min(SAMPLE_ROWS, SAMPLE_BYTES // (8 * size)) / distinct
    some = rows if share >= 1 else rows.where(F.pmod(digest, F.lit(1 << 32)) < int(share * (1 << 32)))
    sample = as_matrix(some.groupBy(digest.alias("digest")).agg(F.first("v").alias("v")).orderBy("digest")
                       .select("v").toArrow().column("v"), size)
    sample /= np.abs(sample).max(1, keepdims=True)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    parts = min(len(sample), max(LEAST_PARTS, min(MOST_PARTS, count // PART_ROWS)))
    if len(sample) > 1:
        near = neighbour_graph(spark, sample, min(LINKS, len(sample) - 1))
        weights = learn_parts(sample, near, balanced_parts(sample, near, parts), parts)
    else:
        weights = np.zeros((size, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)
    model = spark.sparkContext.broadcast(weights)

    def place(batches):
        for batch in batches:
            v = as_matrix(batch.column("v"), size)
            # A power of two brings every vector into range without changing any digit.
            v = np.ldexp(v, -np.frexp(np.abs(v).max(1, initial=0, keepdims=True))[1])
            chance = probabilities(v / np.sqrt((v * v).sum(1, keepdims=True)), model.value)[1]
            order = np.argsort(-chance, axis=1, kind="stable").astype(np.int32)
            enough = (np.cumsum(np.take_along_axis(chance, order, 1), axis=1) < EXPECTED).sum(1) + 1
            asks = batch.column("asks").to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.ListArray.from_arrays(np.arange(0, v.size + 1, size, dtype=np.int32), v.ravel()), batch.column("asks"), pa.array(order[:, 0].copy()),
                pa.array([o if a else None for o, a in zip(order, asks)], pa.list_(pa.int32())),
                pa.array(np.minimum(enough, parts).astype(np.int32))], ["id", "v", "asks", "part", "route", "enough"])

    placed = rows.mapInArrow(place, "id long, v array<double>, asks boolean, part int, route array<int>, enough int").checkpoint()
    # At most MOST_PARTS rows.
    groups = placed.groupBy("part").agg(F.count("*").alias("rows"), F.approx_count_distinct("id").alias("ids")).collect()
    task_rows = max(1, TASK_BYTES // (8 * size))
    pieces = F.create_map(*[F.lit(x) for g in groups for x in (g["part"], -(-g["rows"] // task_rows))])
    asked = (placed.where("asks").groupBy("id").agg(F.min(F.struct("v", "route", "enough")).alias("q"))
             .select(F.col("id").alias("asked"), "q.*"))
    blocks = -(-placed.where("asks").count() // task_rows)
    # Every route leads through a part with more than k other rows, or else through all parts.
    filled = F.array(*[F.lit(g["part"]) for g in groups if g["ids"] > 2 * k + 2]).cast("array<int>")
    ample = F.array_position("route", F.filter("route", lambda p: F.array_contains(filled, p)).getItem(0)) \
        if any(g["ids"] > 2 * k + 2 for g in groups) else F.size("route")
    visits = (asked.withColumn("part", F.explode(F.slice("route", F.lit(1), F.greatest(F.col("enough"), ample.cast("int")))))
              .withColumn("pieces", pieces[F.col("part")]).where("pieces is not null")
              .select("asked", "v", "part", F.pmod(F.xxhash64("asked"), F.lit(blocks)).alias("block"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece")))
    # Every block of queries meets a copy of the vectors, so that no task holds all queries.
    index = placed.select("id", "v", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                          F.pmod(F.xxhash64("id", "v"), pieces[F.col("part")]).alias("piece"))

    def compare(table: pa.Table, queries: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if len(table) and len(queries):
            found = best_in_group(as_matrix(table.column("v"), size), table.column("id").to_numpy(),
                                  as_matrix(queries.column("v"), size), queries.column("asked").to_numpy(), k)
        return pa.table(dict(zip(("query_id", "id", "score"), map(pa.array, found))))

    place_of = ["part", "piece", "block"]
    matches = index.groupBy(*place_of).cogroup(visits.groupBy(*place_of)).applyInArrow(compare, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
