"""Entry points that fit and apply the models on a directory of Parquet crash tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckoner.models import fatality_odds, person_risk, protection
from wreckoner.models.charge_factors import predict_factors
from wreckoner.models.crash_profiles import cluster_profiles
from wreckoner.models.property_categories import assign_categories, discover_categories
from wreckoner.operators.frames import spread
from wreckoner.sources.catalog import open_folder
from wreckoner.sources.scratch import scratch_path
from wreckoner.warehouse.crashes import summarize_crashes


def fatality_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate driver fatality odds ratios for gender, age, restraint, alcohol and motorcycles."""
    return fatality_odds.fatality_odds_ratios(open_folder(spark, data_dir).persons)


def make_protection_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate vehicle makes by comparing driver injury severity in two-vehicle crashes."""
    tables = open_folder(spark, data_dir)
    return protection.strengths(
        protection.count_pairwise_wins(tables.persons, tables.units)
    )


def serious_injury_risk_model(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Predict serious injury or death risk for people in later crashes, using a saved model."""
    tables = open_folder(spark, data_dir)
    model_path = store or scratch_path(spark, "injury-model")
    return person_risk.serious_injury_risk(tables.persons, tables.units, model_path)


def alcohol_result_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict positive alcohol test probability for untested drivers and later tested ones."""
    tables = open_folder(spark, data_dir)
    return person_risk.impute_alcohol_results(tables.persons, tables.units)


def factor_from_charge_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict vehicles' contributing factors from their charge text."""
    tables = open_folder(spark, data_dir)
    return predict_factors(tables.units, tables.charges)


def crash_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each crash to one of eight profile clusters."""
    return cluster_profiles(summarize_crashes(open_folder(spark, data_dir)))


def damaged_property_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each damage record with a category derived from the descriptions."""
    damages = open_folder(spark, data_dir).damages
    return assign_categories(spread(damages), discover_categories(damages))
