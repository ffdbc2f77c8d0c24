"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, and its result is written before the
next one starts, so a failed stage can be repeated by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach.llm import jobs
from outreach.session import scratch_dir

STAGES = [
    ("toxicity", jobs.without_toxic),
    ("near copies", jobs.without_near_copies),
    ("personal data", jobs.without_personal_data),
    ("packing", jobs.as_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
