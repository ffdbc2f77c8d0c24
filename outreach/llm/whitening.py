"""Whitening of vectors by a matrix-free Jacobi-Davidson search for their components.

The covariance matrix is never built: every product with it is one pass over the
centred vectors, which Spark adds up from all tasks. Several components are refined at
once, so that they share their passes. Projections on a small subspace give estimates;
those that hold to double precision are locked, and the others are corrected by a few
MINRES steps with everything known projected out.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.llm.frames import shuffle_width
from outreach.session import scratch_dir, ship_package

#: Bytes of vectors that are kept and multiplied together.
BLOCK_BYTES = 4 << 20
#: The largest residual of a component, as a share of the largest variance.
PRECISION = 2.0 ** -46
#: Steps that correct an estimate, and the share of its residual at which they may stop.
CORRECTION_STEPS, CORRECTED = 10, 0.05
#: The subspace is cut back to its best estimates when it holds so many per wanted component.
SUBSPACE = 4

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, rhs: np.ndarray, steps: int = CORRECTION_STEPS, enough: float = CORRECTED) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``rhs``.

    ``product`` applies each column's own matrix. All columns take their steps together,
    and stop when every residual is down to ``enough`` of its start.
    """
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(rhs, axis=0)
    start, left = beta.copy(), beta.copy()
    now, before = rhs / np.maximum(beta, tiny), np.zeros_like(rhs)
    step, last = np.zeros_like(rhs), np.zeros_like(rhs)
    result = np.zeros_like(rhs)
    cos = cos_last = np.ones(rhs.shape[1])
    sin = sin_last = np.zeros(rhs.shape[1])
    for _ in range(steps):
        image = product(now)
        alpha = (now * image).sum(0)
        image = image - alpha * now - beta * before
        following = np.linalg.norm(image, axis=0)
        # The new column of the tridiagonal matrix under the two latest rotations.
        far, near = sin_last * beta, cos_last * cos * beta + sin * alpha
        pivot = cos * alpha - cos_last * sin * beta
        length = np.maximum(np.hypot(pivot, following), tiny)
        step, last = (now - near * step - far * last) / length, step
        cos_last, sin_last, cos, sin = cos, sin, pivot / length, following / length
        result += cos * left * step
        left = -sin * left
        before, now, beta = now, image / np.maximum(following, tiny), following
        if np.all(np.abs(left) <= enough * start):
            break
    return result


def orthonormal(columns: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal directions that ``columns`` add to the orthonormal ones in ``known``."""
    columns = columns / np.maximum(np.linalg.norm(columns, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        columns = columns - known @ (known.T @ columns)
        left, strength, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, strength > 1e-10]
    return columns[:, :known.shape[0] - known.shape[1]]


def largest_components(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors.

    ``product`` multiplies the matrix by a block of columns. The search holds a few
    estimates more than are wanted, so that close ones are not taken in a wrong order.
    """
    count = min(count, size)
    width = min(size, count + 8)
    found, values = np.zeros((size, 0)), np.zeros(0)
    basis = orthonormal(np.random.default_rng(1).standard_normal((size, width)), found)
    image = product(basis)
    largest = 0.0
    while True:
        small = basis.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        largest = max(largest, theta[0])
        active = min(width, basis.shape[1])
        off = image[:, :active] - basis[:, :active] * theta[:active]
        off -= found @ (found.T @ off)
        good = np.linalg.norm(off, axis=0) <= PRECISION * largest
        # Where the subspace is the whole space, its estimates are as good as the products.
        complete = found.shape[1] + basis.shape[1] == size
        ready = active if complete or good.all() else int(good.argmin())
        ready = min(ready, count - len(values))
        found, values = np.column_stack([found, basis[:, :ready]]), np.append(values, theta[:ready])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], found[:, order]
        basis, image, off, theta = basis[:, ready:], image[:, ready:], off[:, ready:active], theta[ready:active]
        if basis.shape[1] + off.shape[1] > SUBSPACE * width:
            basis, image = basis[:, :width], image[:, :width]
        known = np.column_stack([found, basis[:, :off.shape[1]]])

        def corrected(x: np.ndarray) -> np.ndarray:
            x = product(x) - x * theta
            return x - known @ (known.T @ x)

        new = orthonormal(minres(corrected, -(off - known @ (known.T @ off))), np.column_stack([found, basis]))
        if not new.shape[1]:
            new = orthonormal(np.random.default_rng(len(values)).standard_normal((size, width)),
                              np.column_stack([found, basis]))
        basis, image = np.column_stack([basis, new]), np.column_stack([image, product(new)])


def matrix(data: pa.Scalar, size: int) -> np.ndarray:
    """The rows of one block of vectors."""
    return np.frombuffer(data.as_buffer(), np.int64).reshape(-1, size)


def total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``part(rows)`` over all blocks of vectors.

    Each task adds up its own blocks and groups of tasks add up theirs, so the driver
    gets about as many arrays as the square root of the number of shuffle partitions.
    """
    groups = math.isqrt(shuffle_width(blocks.sparkSession)) + 1

    def add(batches):
        result = None
        for batch in batches:
            for data in batch.column("data"):
                more = part(matrix(data, size))
                result = more if result is None else result + more
        if result is not None:
            yield pa.RecordBatch.from_arrays([
                pa.array([TaskContext.get().partitionId() % groups], pa.int32()), pa.array([result.dtype.str]),
                pa.array([result.shape], pa.list_(pa.int64())), pa.array([result.tobytes()])], ["task", "kind", "shape", "data"])

    def arrays(table: pa.Table) -> list[np.ndarray]:
        return [np.frombuffer(r["data"], r["kind"]).reshape(r["shape"]) for r in table.to_pylist()]

    def merge(table: pa.Table) -> pa.Table:
        return table.slice(0, 1).set_column(3, "data", pa.array([sum(arrays(table)).tobytes()], pa.binary()))

    schema = "task int, kind string, shape array<long>, data binary"
    return sum(arrays(blocks.select("data").mapInArrow(add, schema).groupBy("task").applyInArrow(merge, schema).toArrow()))


def whiten(df: DataFrame, key: str, vector: Column, components: int = 32, missing: int = 0) -> DataFrame:
    """Project all vectors on their ``components`` main directions, each scaled to variance one.

    ``vector`` holds arrays of whole numbers. Rows where it is null take no part, and short
    vectors are read as ending in the value ``missing``. Repeated rows count as often as they
    occur; other columns are ignored. Returns a row for each vector and component (numbered
    from 1 by falling variance): ``key``, ``component``, ``n`` (vectors), ``deviation``
    (squared distance from the mean times n², exact), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (the largest difference between
    the covariance of all whitened values and the identity matrix). Directions without any
    variance cannot be scaled and are left out, so equal vectors, or none, give no rows.
    """
    spark = df.sparkSession
    ship_package(spark)
    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), vector.cast("array<long>").alias("v")).where("v is not null")
    size = rows.agg(F.max(F.size("v"))).first()[0] or 0
    result = (f"`{key}` {kind}, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    if not size:
        return spark.createDataFrame([], result)
    padded = F.concat("v", F.array_repeat(F.lit(missing).cast("long"), F.lit(size) - F.size("v")))
    step = max(1, BLOCK_BYTES // (8 * size))

    def pack(batches):
        for batch in batches:
            for at in range(0, len(batch), step):
                some = batch.slice(at, step)
                yield pa.RecordBatch.from_arrays([
                    pa.array([some.column("key").to_pylist()], pa.list_(batch.schema.field("key").type)),
                    pa.array([some.column("v").flatten().to_numpy().tobytes()], pa.binary())], ["keys", "data"])

    path = scratch_dir(spark, "vectors")
    rows.withColumn("v", padded).mapInArrow(pack, f"keys array<{kind}>, data binary").write.parquet(path)
    blocks = spark.read.parquet(path)
    sums = total(blocks, lambda x: np.append(x.sum(0), len(x)), size)
    sums, n = sums[:-1], int(sums[-1])
    # The mean as whole numbers and a rest: differences from it are then exact to the last bit.
    centre = (2 * sums + n) // (2 * n)
    rest = (sums - n * centre) / n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - centre) - rest

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return x.T @ (x @ columns)
        return total(blocks, part, size) / n

    trace = float(total(blocks, lambda x: (centred(x) ** 2).sum(0), size).sum()) / n
    values, directions = largest_components(product, size, components)
    varied = values > size * PRECISION * trace
    values, directions = values[varied], directions[:, varied]
    if not len(values):
        return spark.createDataFrame([], result)
    scaled = directions / np.sqrt(values)

    def square(x: np.ndarray) -> np.ndarray:
        x = centred(x) @ scaled
        return x.T @ x

    error = float(np.abs(total(blocks, square, size) / n - np.eye(len(values))).max())
    explained, count = values / trace, len(values)
    high, low = np.divmod(sums - n * centre, 1 << 24)
    fixed = sum(int(s) ** 2 for s in sums - n * centre)

    def project(batches):
        for batch in batches:
            for keys, data in zip(batch.column("keys"), batch.column("data")):
                x = matrix(data, size)
                near = x - centre
                if np.abs(near).max() >= 1 << 26:
                    near = near.astype(object)
                # (n x - S)² summed over the dimensions; what may pass 64 bits is put together in Python's whole numbers.
                sides = zip((near * near).sum(1).tolist(), (near @ high).tolist(), (near @ low).tolist())
                away = [Decimal(n * n * a - 2 * n * ((b << 24) + c) + fixed) for a, b, c in sides]
                m = len(x)
                yield pa.RecordBatch.from_arrays([
                    keys.values.take(pa.array(np.repeat(np.arange(m), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), m)), pa.array(np.full(m * count, n)),
                    pa.array(away, pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(m), count))),
                    pa.array((centred(x) @ scaled).ravel()), pa.array(np.tile(explained, m)),
                    pa.array(np.full(m * count, error))],
                    [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.mapInArrow(project, result)
