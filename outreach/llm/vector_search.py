"""Exact top-k search by inner product through a pivot-distance index.

All vectors are raised by one coordinate to the same length, so that the highest
inner product is the smallest distance. Each vector is keyed by its nearest pivot
and its distance to it. A query takes a first bound from its own pivot's group.
It then enters only groups that the triangle inequality does not rule out, expands
there from its own distance to the pivot outwards, and stops at the bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outreach.session import checkpoint_root, ship_package

#: Pivots of the index, and vectors from a hash sample that they are chosen among.
PIVOTS = 32
PIVOT_SAMPLE = 2_048
#: Vectors of one pivot that one task holds, on average.
GROUP_ROWS = 4_096
#: Queries that one task holds, on average.
QUERY_ROWS = 16_384
#: Vectors of a group, on either side, and queries that are compared at once.
STEP_ROWS, QUERY_BLOCK = 512, 256


def choose_pivots(vectors: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those before."""
    if not len(vectors):
        return np.zeros((0, 0))
    chosen = [0]
    gap = np.linalg.norm(vectors - vectors[0], axis=1)
    while len(chosen) < min(count, len(vectors)) and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, np.linalg.norm(vectors - vectors[chosen[-1]], axis=1))
    return vectors[chosen]


def unpack(values: pa.ChunkedArray, raised: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of whole numbers, and the same with the added coordinate."""
    whole = values.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(values), -1)
    return whole, np.column_stack([whole, raised.to_numpy()])


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row and their ids, equal scores by smaller id."""
    least = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
    row, column = np.nonzero((scores >= least) & (scores > -np.inf))
    score, name = scores[row, column], ids[row, column]
    order = np.lexsort((name, -score, row))
    row, score, name = row[order], score[order], name[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = place < k
    top, names = np.full((len(scores), k), -np.inf), np.zeros((len(scores), k), np.int64)
    top[row[kept], place[kept]], names[row[kept], place[kept]] = score[kept], name[kept]
    return top, names


def nearest_in_group(rows: np.ndarray, ids: np.ndarray, radius: np.ndarray, queries: np.ndarray,
                     query_ids: np.ndarray, distance: np.ndarray, bound: np.ndarray, reach: float,
                     k: int) -> list[list[tuple[int, int]]]:
    """For each query its best (negative score, id) pairs in one group, nothing under its bound.

    ``radius`` (ascending) and ``distance`` are distances to the pivot. Equal length of
    all raised vectors (``reach``) turns a score s into the distance sqrt(2 (reach² - s)).
    Queries at similar distances expand together, so that a matrix product compares them all
    with the next vectors; they stop when none of them can find more.
    """
    out: list[list[tuple[int, int]]] = [[] for _ in queries]
    order = np.argsort(distance, kind="stable")
    for at in range(0, len(order), QUERY_BLOCK):
        some = order[at:at + QUERY_BLOCK]
        middle, least, own = distance[some], bound[some], query_ids[some, None]
        top, names = np.full((len(some), k), -np.inf), np.zeros((len(some), k), np.int64)
        low = high = int(np.searchsorted(radius, middle[len(some) // 2]))
        while True:
            limit = np.sqrt(np.maximum(0.0, 2 * (reach * reach - least))) + 1e-6 * (1 + reach)
            first = int(np.searchsorted(radius, (middle - limit).min()))
            last = int(np.searchsorted(radius, (middle + limit).max(), "right"))
            if low <= first and high >= last:
                break
            a, b = min(low, max(first, low - STEP_ROWS)), max(high, min(last, high + STEP_ROWS))
            places = np.concatenate([np.arange(a, low), np.arange(high, b)])
            low, high = a, b
            score = queries[some] @ rows[places].T
            score[(score < least[:, None]) | (ids[places] == own)] = -np.inf
            top, names = best_of(np.hstack([top, score]), np.hstack([names, np.broadcast_to(ids[places], score.shape)]), k)
            least = np.maximum(least, top[:, -1])
        for query, best, found in zip(some.tolist(), top.tolist(), names.tolist()):
            out[query] = [(-int(s), i) for s, i in zip(best, found) if s > -np.inf]
    return out


def top_matches(df: DataFrame, key: str, vector: Column, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows of highest inner product for every query row, out of all other rows.

    ``vector`` holds arrays of whole numbers; rows where it or the key is null take no
    part, and short vectors are read as ending in zeros. Returns ``query_id``, ``rank``
    (from 1), ``key`` and ``score``; equal scores go to the smaller key. Repeated query
    rows are asked once; repeated other rows are separate matches. Scores are exact while
    the squares of each vector add up to less than 2**53.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    square = F.aggregate("v", F.lit(0).cast("long"), lambda s, x: s + x * x)
    rows = (df.select(F.col(key).cast("long").alias("id"), vector.cast("array<long>").alias("v"),
                      F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where("id is not null and v is not null").withColumn("square", square))
    size, longest = rows.agg(F.max(F.size("v")), F.max("square")).first()
    size, longest = size or 0, longest or 0
    padded = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("v")))
    rows = rows.withColumn("v", padded).withColumn("raised", F.sqrt(F.lit(longest) - F.col("square"))).drop("square")
    digest = F.xxhash64("v")
    last = rows.select(digest.alias("digest")).distinct().orderBy("digest").limit(PIVOT_SAMPLE).agg(F.max("digest")).first()[0]
    sample = rows.where(digest <= F.lit(last).cast("long")).select("v", "raised").dropDuplicates(["v"]).toArrow()
    pivots = choose_pivots(unpack(sample.column("v"), sample.column("raised"))[1] if len(sample) else np.zeros((0, size)))
    reach = float(np.sqrt(longest))

    def place(batches):
        for batch in batches:
            if len(batch):
                table = pa.Table.from_batches([batch])
                raised = unpack(table.column("v"), table.column("raised"))[1]
                gaps = np.sqrt(np.maximum(0, (raised ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * raised @ pivots.T))
                table = table.append_column("pivot", pa.array(gaps.argmin(1).astype(np.int32)))
                table = table.append_column("gaps", pa.array(list(gaps), pa.list_(pa.float64())))
                yield from table.combine_chunks().to_batches()

    placed = rows.mapInArrow(place, "id long, v array<long>, asks boolean, raised double, pivot int, gaps array<double>")
    # With no sampled pivot there is no row either.
    placed = placed.withColumn("radius", F.col("gaps")[F.col("pivot")]).checkpoint()
    groups = placed.groupBy("pivot").agg(F.min("radius").alias("inner"), F.max("radius").alias("outer"),
                                         F.ceil(F.count("*") / GROUP_ROWS).alias("parts"),
                                         F.count_if("asks").alias("queries")).collect()
    # Every block of queries meets a copy of the index, so that no task holds all queries.
    blocks = max(1, -(-sum(g["queries"] for g in groups) // QUERY_ROWS))
    parts = F.create_map(*[F.lit(x) for g in groups for x in (g["pivot"], g["parts"])]) if groups else F.create_map()
    index = placed.select("pivot", F.pmod(F.xxhash64("id", "v"), parts[F.col("pivot")] if groups else F.lit(1)).alias("part"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "v", "radius")
    queries = (placed.where("asks").dropDuplicates(["id", "v"])
               .select(F.col("id").alias("asked"), F.col("v").alias("wanted"), F.col("gaps").alias("apart"),
                       F.col("pivot").alias("home"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")))

    def search(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(index_rows) and len(query_rows):
            index_rows = index_rows.sort_by([("radius", "ascending"), ("id", "ascending")])
            zero = pa.chunked_array([pa.array(np.zeros(len(index_rows)))])
            matrix = unpack(index_rows.column("v"), zero)[0]
            asked = unpack(query_rows.column("wanted"), query_rows.column("distance"))[0]
            names = query_rows.column("asked").to_numpy()
            matches = nearest_in_group(
                matrix, index_rows.column("id").to_numpy(), index_rows.column("radius").to_numpy(), asked, names,
                query_rows.column("distance").to_numpy(), query_rows.column("bound").to_numpy(), reach, k)
            for name, best in zip(names.tolist(), matches):
                for score, match in best:
                    found["query_id"].append(name)
                    found["vec_id"].append(match)
                    found["score"].append(-score)
        return pa.table({n: pa.array(v, pa.int64()) for n, v in found.items()})

    def visit(asked: DataFrame) -> DataFrame:
        return (index.groupBy("pivot", "part", "block").cogroup(asked.groupBy("pivot", "part", "block"))
                .applyInArrow(search, "query_id long, vec_id long, score long"))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    least = -float(longest) - 1
    own = queries.select("asked", "wanted", "block", F.col("home").alias("pivot"), F.lit(0).cast("long").alias("part"),
                         F.col("apart")[F.col("home")].alias("distance"), F.lit(least).alias("bound"))
    first = (visit(own).withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
             .groupBy("query_id").agg(F.min("score").cast("double").alias("bound")))
    bounded = queries.join(first, queries["asked"] == first["query_id"], "left") \
        .withColumn("bound", F.coalesce("bound", F.lit(least)))
    table = F.array(*[F.struct(F.lit(g["pivot"]).alias("pivot"), F.lit(g["inner"]).alias("inner"),
                               F.lit(g["outer"]).alias("outer"), F.lit(g["parts"]).alias("parts")) for g in groups]) \
        if groups else F.expr("cast(array() as array<struct<pivot:int,inner:double,outer:double,parts:long>>)")
    limit = F.sqrt(F.greatest(F.lit(0.0), 2 * (F.lit(reach * reach) - F.col("bound")))) + 1e-6 * (1 + reach)
    visits = (bounded.withColumn("limit", limit).withColumn("group", F.explode(table))
              .withColumn("distance", F.col("apart")[F.col("group.pivot")])
              .where("distance >= group.inner - limit and distance <= group.outer + limit")
              .select("asked", "wanted", "block", F.col("group.pivot").alias("pivot"), "distance", "bound",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("group.parts") - 1)).alias("part")))
    return (visit(visits).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(key), "score"))
