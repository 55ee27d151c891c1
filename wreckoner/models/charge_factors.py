"""Predict a vehicle's contributing factor from the text of its charges."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.functions.text import null_if_placeholder, words
from wreckoner.functions.times import timestamp_ntz_literal
from wreckoner.models.person_risk import TRAIN_BEFORE
from wreckoner.schema import UNIT_KEY
from wreckoner.sources.scratch import materialize, temporary_folder

# Hashing words before aggregation bounds an example's size regardless of its number of charges.
_WORD_BUCKETS = 2**15


def build_charge_examples(
    units: DataFrame, charges: DataFrame, train_before: str
) -> DataFrame:
    """Return each charged vehicle's normalized ``factor``, hashed word set and ``for_training``."""
    factor = null_if_placeholder(F.upper(F.trim("contrib_factr_id")))
    vehicles = (
        units.groupBy(*UNIT_KEY)
        .agg(F.min(factor).alias("factor"), F.min("crash_ts").alias("time"))
        .where("time IS NOT NULL")
    )
    charge_tokens = (
        charges.where("charge IS NOT NULL")
        .select(
            *UNIT_KEY, F.explode_outer(F.array_distinct(words("charge"))).alias("word")
        )
        .groupBy(*UNIT_KEY)
        .agg(F.expr(f"collect_set(string(pmod(hash(word), {_WORD_BUCKETS}))) AS words"))
    )
    for_training = F.col("factor").isNotNull() & (
        F.col("time") < timestamp_ntz_literal(train_before)
    )
    examples = vehicles.join(charge_tokens, UNIT_KEY)
    return examples.select(
        *UNIT_KEY, "factor", "words", for_training.alias("for_training")
    )


def predict_factors(
    units: DataFrame, charges: DataFrame, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Return ``predicted_factor`` for vehicles from ``train_before`` onward or with no factor.

    A Naive Bayes model is trained in one pass on the charge text of earlier vehicles. The
    prediction is null only if the training set is empty.
    """
    with temporary_folder(units.sparkSession, "cases") as temp_dir:
        examples = materialize(
            build_charge_examples(units, charges, train_before), temp_dir
        )
        return materialize(
            _predict(examples.where("for_training"), examples.where("NOT for_training"))
        )


def _predict(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    if train_df.isEmpty():
        return scoring_df.selectExpr(
            *UNIT_KEY, "factor", "string(NULL) AS predicted_factor"
        )

    indexer = StringIndexer(inputCol="factor", outputCol="label").fit(train_df)
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=_WORD_BUCKETS
    )
    model = Pipeline(stages=[vectorizer, NaiveBayes(smoothing=0.1)]).fit(
        indexer.transform(train_df)
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_factor", labels=indexer.labels
    )
    return decoder.transform(model.transform(scoring_df)).select(
        *UNIT_KEY, "factor", "predicted_factor"
    )
