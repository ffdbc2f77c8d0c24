"""Small helpers shared by the operators of this subpackage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outreach.llm.words import text_slices
from outreach.session import ship_package

#: Numbers that may be sent to every task, about 20 MB.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shuffle_width(spark: SparkSession) -> int:
    """The number of partitions that the session gives a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_with(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` whose ``name`` is among the whole numbers in ``keys``.

    Up to ``BROADCAST_ROWS`` keys are sent to every task, so that wide rows stay where
    they are; more of them are joined through a shuffle.
    """
    few = keys.count() <= BROADCAST_ROWS
    return df.join(F.broadcast(keys) if few else keys, name, "left_semi")


def map_texts(df: DataFrame, text: str, schema: str | StructType,
              make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | None]],
              most_bytes: int = 1 << 20) -> DataFrame:
    """Apply a function to runs of rows holding about ``most_bytes`` of text each.

    ``make`` is called once per task and returns the function, so that tables
    and models are built once. Memory follows the run, not the Arrow batch.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for batch in batches:
            work = work or make()
            for start, end in text_slices(batch.column(text), most_bytes):
                out = work(batch.slice(start, end - start))
                if out is not None:
                    yield out
        # Workers are used again; what this task needed should not stay with them.
        del work
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)
