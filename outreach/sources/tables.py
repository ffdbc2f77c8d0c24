"""Reading the input tables with their declared schemas.

A table is one parquet location under a root folder. Loading checks the file
schema against the declared one before any data is read: a missing column or
a column of another type stops the job, because a silently NULL column would
change who is messaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outreach import schemas


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch listing every declared column that is absent or retyped."""
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"missing column {field.name}")
        elif found_types[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found_types[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, declared: T.StructType,
                  name: str | None = None) -> DataFrame:
    """Read a parquet location, verify it against ``declared`` and keep only those columns.

    Only the declared columns are selected, so column pruning still reaches the
    scan for narrower projections downstream.
    """
    df = spark.read.parquet(path)
    check_schema(name or path, df.schema, declared)
    return df.select(*[F.col(f.name) for f in declared.fields])


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one of the known tables from ``root`` with its declared schema."""
    return read_declared(spark, table_path(root, name), schemas.TABLES[name], name)


def source_health(frames: dict[str, DataFrame]) -> DataFrame:
    """Row count, NULL ids and distinct ids of each renter-keyed source.

    One aggregation per table; the distinct count is exact and compares ids as
    stored, so case and spaces matter.
    """
    parts = []
    for name, df in frames.items():
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("renter_id").isNull()).cast("bigint").alias("null_renter_ids"),
            F.countDistinct("renter_id").alias("distinct_renter_ids"),
        ).select(F.lit(name).alias("source"), "rows", "null_renter_ids", "distinct_renter_ids"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table of the schema, which the optimizer removes from unions without running a task."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).where(F.lit(False))
