"""Ready-made jobs over a folder of tables; each takes the session and the folder."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.llm import (byte_bpe, collocations, fingerprints, identifiers, jaccard_join, language_model,
                          learned_partitions, packing, page_text, sharding, toxicity, vector_search, whitening)
from outreach.llm.frames import read_table

SHARDS = 40


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and compare it with a half-rewritten copy and with the next one."""
    return fingerprints.compare_with_next(read_table(spark, sf_dir, "documents"), "doc_id", "text")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids in the multilingual byte-level vocabulary, and of what they decode to."""
    encoded = byte_bpe.encode_documents(read_table(spark, sf_dir, "documents"), "doc_id", "text",
                                        tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle all documents reproducibly into shards with equal row counts."""
    placed = sharding.assign_shards(read_table(spark, sf_dir, "documents"), "doc_id", "text", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def id_checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each list of ``ids`` by the CRC-32 of its ids as little-endian 32-bit numbers."""
    for batch in batches:
        ids = batch.column("ids")
        raw = memoryview(ids.flatten().to_numpy().astype("<u4").tobytes())
        cuts = np.cumsum([0, *ids.value_lengths().to_pylist()]) * 4
        sums = pa.array([zlib.crc32(raw[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.int64())
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids_crc32", sums)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens, with its checksum."""
    pieces = as_sequences(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    kinds = [("ids_crc32", "bigint") if name == "ids" else (name, kind) for name, kind in pieces.dtypes]
    return pieces.mapInArrow(id_checksums, ", ".join(f"{name} {kind}" for name, kind in kinds))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share 85 % or more of their four-word shingles."""
    return jaccard_join.similar_groups(read_table(spark, sf_dir, "documents"), "doc_id", "text",
                                       width=4, percent=85)


def document_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a language model learned from six of seven of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_documents(read_table(spark, sf_dir, "documents"), "doc_id", "text", held_out)


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 closest collocations of each language in all documents."""
    return collocations.mine_collocations(read_table(spark, sf_dir, "documents"), "text", "lang")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents for toxicity; a fifth of them is held out from training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    model = toxicity.learn(documents, labels, "doc_id", "text", "toxic")
    return toxicity.score_texts(documents.select("doc_id", "text"), "text", model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in all documents."""
    return identifiers.find_identifiers(read_table(spark, sf_dir, "documents"), "doc_id", "text")


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article of every web page."""
    return page_text.extract_main_text(read_table(spark, sf_dir, "pages"), "page_id", "url", "html")


def finite(vector: str) -> Column:
    """Whether all entries of an array are numbers; null where the array is."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All vectors, in steps of 1/64 from a million upwards, along their 32 main directions.

    ``deviation`` is null where it doesn't fit 64 bits.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    white = whitening.whiten(read_table(spark, sf_dir, "embeddings"), "vec_id", F.when(finite("embedding"), whole),
                             missing=1_000_000)
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector, in steps of 1/256."""
    vectors = read_table(spark, sf_dir, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return vector_search.top_matches(vectors, "vec_id", F.when(finite("embedding"), whole), F.col("vec_id") % 50 == 0)


def probable_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About the five nearest vectors by cosine for every fiftieth vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return learned_partitions.nearest_by_cosine(vectors, "vec_id", F.when(finite("embedding"), F.col("embedding")),
                                                F.col("vec_id") % 50 == 0)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably toxic, judged by what the labelled ones teach."""
    model = toxicity.learn(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"),
                           "doc_id", "text", "toxic")
    return toxicity.score_texts(docs, "text", model).where("score < 0.5").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % or more of its five-word shingles."""
    return jaccard_join.one_of_each_group(docs, "doc_id", "text").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    return identifiers.mask_identifiers(docs, "text").withColumn("n_chars", F.length("text").cast("long"))


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 1,024 tokens."""
    return packing.pack_documents(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.tiktoken"))
