"""From raw documents to token ids: identify, deduplicate, decontaminate, mix and encode.

Every stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last preserve the input schema, including any extra columns. See each stage's
operator for how it handles nulls, duplicate rows and empty inputs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wreckoner.llm.decontamination import drop_contaminated
from wreckoner.llm.language import LanguageModel, filter_by_language
from wreckoner.llm.mixing import TemperatureMix
from wreckoner.llm.near_duplicates import drop_near_duplicates
from wreckoner.llm.queries import read_table
from wreckoner.llm.token_store import TokenStore, compute_checksums
from wreckoner.session import build_session
from wreckoner.sources.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    temporary_folder,
)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts in unknown languages.

    Texts that are null or have no letters are dropped. A missing label alone does not drop a row.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Rows with no words or a null id are not grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens, balancing sources as far as possible without repeating documents."""
    return TemperatureMix(max_epochs=1, budget=0.8).resample(docs)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write each row's token ids to the store and return its offset, token count and checksum."""
    return compute_checksums(
        TokenStore.write(docs, store or scratch_path(spark, "tokens")).read()
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write the token ids to the new directory ``store``.

    Intermediate results are materialized as Parquet on shared storage between stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, encode) = STAGES
    with temporary_folder(spark, "pipeline") as staging_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), staging_dir)
        return encode(spark, docs, sf_dir, store)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("store", help="new folder for the token ids")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        result_df = run(spark, args.data, args.store)
        result_df.selectExpr(
            "count(*) AS n_documents", "sum(n_tokens) AS n_tokens"
        ).show()


if __name__ == "__main__":
    main()
