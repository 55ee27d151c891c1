"""Queries that run each operator on its full input table in a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckoner.llm.decontamination import find_contamination
from wreckoner.llm.language import LanguageModel
from wreckoner.llm.licenses import scan_licenses
from wreckoner.llm.minhash import TensoredMinHash
from wreckoner.llm.mixing import TemperatureMix
from wreckoner.llm.near_duplicates import find_near_duplicate_groups
from wreckoner.llm.quality import CoTraining
from wreckoner.llm.search import SearchIndex
from wreckoner.llm.sharding import ShardTable
from wreckoner.llm.token_store import TokenStore, compute_checksums
from wreckoner.llm.warc import WebArchive
from wreckoner.sources import files
from wreckoner.sources.scratch import scratch_path, temporary_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained without the ``held_out`` third."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 3 <=> 1 AS held_out"
    )
    model = LanguageModel.fit(docs.where("NOT held_out"))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write all documents as token ids and read back their offsets, lengths and checksums."""
    docs = read_table(spark, data_dir, "documents")
    return compute_checksums(
        TokenStore.write(docs, store or scratch_path(spark, "tokens")).read()
    )


def document_shards(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write all documents to 64 shards and read back their slot and shard assignments."""
    docs = read_table(spark, data_dir, "documents")
    sharded_df = ShardTable.even(64).write(docs, store or scratch_path(spark, "shards"))
    return sharded_df.select("doc_id", "slot", "shard")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a near-uniform mix of 1.5x the corpus's tokens, one row per document occurrence."""
    mix = TemperatureMix(target_entropy=0.98, max_epochs=4, budget=1.5)
    sampled_df = mix.apply(read_table(spark, data_dir, "documents"))
    return sampled_df.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "position"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, TensoredMinHash(threshold=0.85)).drop(
        "n_rows"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels and predict the probability that each document is high quality."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return CoTraining().score(docs, labels)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus's top 10 BM25 matches for each document whose id is divisible by 50."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.where("doc_id % 50 = 0").select(
        F.col("doc_id").alias("query_id"), "text"
    )
    with temporary_folder(spark, "index") as index_dir:
        return SearchIndex.build(docs, index_dir).search(queries, k=10)


def archived_pages(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and read back each page's record metadata."""
    pages = read_table(spark, data_dir, "pages")
    records = WebArchive.write(pages, store or scratch_path(spark, "archive")).read()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and the one that restricts its use."""
    licenses_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.select("doc_id", "license", "category", "dice", "licenses")
