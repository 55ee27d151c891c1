"""Score person-level risk with logistic regression models trained on earlier crashes.

Ethnicity and ZIP code are intentionally excluded from both models.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckoner.functions import predicates as P
from wreckoner.functions.fields import age_band, injury_severity_level, plausible_age
from wreckoner.functions.times import timestamp_ntz_literal
from wreckoner.operators.frames import union_by_name
from wreckoner.operators.skew import HotKeys, salted_join
from wreckoner.schema import PERSON_KEY, UNIT_KEY
from wreckoner.sources import files
from wreckoner.sources.scratch import materialize, temporary_folder

TRAIN_BEFORE = "2023-01-01"

_HASH_BUCKETS = 2**12
_RIDGE_PENALTY = 2.0
# Convergence threshold on the relative loss change per iteration. Failing to converge is an error.
TOLERANCE = 1e-6
_MAX_ITERATIONS = 10_000
_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class RiskTask:
    """A prediction task: a row filter, an outcome, and categorical person and unit features.

    A person's ``outcome`` is true if it is true for any of their rows. Conflicting feature values
    are resolved to a single value, independently of the outcome and of row order.
    """

    rows: Column
    outcome: Column
    person_features: Mapping[str, Column]
    unit_features: Mapping[str, Column]

    @property
    def features(self) -> list[str]:
        return [*self.person_features, *self.unit_features]

    def examples(
        self, persons: DataFrame, units: DataFrame, train_before: str
    ) -> DataFrame:
        """Build one row per person with features, the outcome as ``label``, and ``for_training``.

        Training examples are people with a known outcome and a crash before ``train_before``.
        """
        eligible = persons.dropna(subset=[*PERSON_KEY, "crash_ts"]).where(self.rows)
        per_person = eligible.groupBy(*PERSON_KEY).agg(
            F.max(self.outcome).cast("int").alias("label"),
            (F.min("crash_ts") < timestamp_ntz_literal(train_before)).alias("early"),
            *_feature_hash_aggregates(self.person_features),
        )
        per_unit = units.groupBy(*UNIT_KEY).agg(
            *_feature_hash_aggregates(self.unit_features)
        )
        joined = salted_join(
            per_person, per_unit, HotKeys.find(eligible, UNIT_KEY), "left"
        )
        for_training = "early AND label IS NOT NULL AS for_training"
        return joined.selectExpr(*PERSON_KEY, "label", for_training, *self.features)

    def train(self, examples: DataFrame) -> PipelineModel:
        """Fit on the training examples, merging duplicates into weighted rows to cut scan costs."""
        train_df = examples.where("for_training")
        weighted = train_df.groupBy("label", *self.features).agg(
            F.expr("double(count(*)) AS weight")
        )
        # A pseudocount of 0.5 per class keeps the fit finite on single-class or empty data.
        prior = examples.sparkSession.sql(
            "SELECT explode(array(0, 1)) AS label, 0.5D AS weight"
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=_RIDGE_PENALTY / (train_df.count() + 1),
            standardization=False,
            tol=TOLERANCE,
            maxIter=_MAX_ITERATIONS,
        )
        hasher = FeatureHasher(
            inputCols=self.features,
            categoricalCols=self.features,
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
        )
        vectors = (
            hasher.transform(union_by_name([weighted, prior]))
            .drop(*self.features)
            .persist()
        )
        model = regression.fit(vectors)
        vectors.unpersist()
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            raise ArithmeticError(f"the fit did not settle in {_MAX_ITERATIONS} passes")
        return PipelineModel([hasher, model])


def _feature_hash_aggregates(features: Mapping[str, Column]) -> list[Column]:
    """Build aggregates that pick one hashed value per feature. Numeric aggregates avoid a sort."""
    hashes = {
        name: F.when(value.isNotNull(), F.hash(F.upper(F.trim(value))))
        for name, value in features.items()
    }
    return [F.max(hash_col).alias(name) for name, hash_col in hashes.items()]


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return the ``label`` and predicted ``probability`` of each person not in the training set."""
    lower_bounded = F.greatest(
        vector_to_array("probability")[1], F.lit(_MIN_PROBABILITY)
    )
    clipped = F.least(lower_bounded, F.lit(1 - _MIN_PROBABILITY))
    scored = model.transform(examples.where("NOT for_training"))
    return scored.select(*PERSON_KEY, "label", clipped.alias("probability"))


def _known(*columns: str) -> dict[str, Column]:
    return {name: F.when(P.is_known(name), F.col(name)) for name in columns}


def serious_injury_task() -> RiskTask:
    """Build the task that predicts serious injury or death for people with a known injury level."""
    model_year = F.col("veh_mod_year")
    return RiskTask(
        rows=injury_severity_level().isNotNull(),
        outcome=F.col("prsn_injry_sev_id").isin("SERIOUS INJURY", "KILLED"),
        person_features={
            **_known(
                "prsn_type_id", "prsn_airbag_id", "prsn_rest_id", "prsn_alc_rslt_id"
            ),
            "age_band": age_band(plausible_age()),
        },
        unit_features={
            **_known(
                "veh_body_styl_id",
                "veh_make_id",
                "veh_dmag_scl_1_id",
                "veh_dmag_scl_2_id",
            ),
            "model_years": F.when(
                model_year.between(1900, 2100), model_year - model_year % 5
            ),
        },
    )


def alcohol_task() -> RiskTask:
    """Build the task that predicts positive alcohol tests. Untested drivers have a null outcome."""
    return RiskTask(
        rows=P.is_any_driver(),
        outcome=F.when(P.is_alcohol_tested(), P.is_alcohol_positive()),
        person_features={
            **_known(
                "prsn_gndr_id", "prsn_rest_id", "prsn_injry_sev_id", "drvr_lic_type_id"
            ),
            "age_band": age_band(plausible_age()),
            "time_of_day": F.expr("hour(crash_ts) DIV 3"),
            "weekend": F.expr("weekday(crash_ts) >= 5"),
        },
        unit_features=_known("contrib_factr_id", "veh_hnr_fl"),
    )


def serious_injury_risk(
    persons: DataFrame,
    units: DataFrame,
    model_path: str,
    train_before: str = TRAIN_BEFORE,
) -> DataFrame:
    """Train on earlier crashes, save the model over any existing one, and score later crashes."""
    files.require_safe_overwrite(persons.sparkSession, model_path, "metadata|stages")
    task = serious_injury_task()
    with temporary_folder(persons.sparkSession, "examples") as temp_dir:
        examples = materialize(task.examples(persons, units, train_before), temp_dir)
        task.train(examples).write().overwrite().save(model_path)
        scored = score(PipelineModel.load(model_path), examples)
        return materialize(scored.toDF(*PERSON_KEY, "label", "risk"))


def impute_alcohol_results(
    persons: DataFrame, units: DataFrame, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Estimate the probability of a positive alcohol test for untested drivers.

    Tested drivers in later crashes are also scored, for validation. Police do not test at random,
    so this is the probability among tested drivers with the same features.
    """
    task = alcohol_task()
    with temporary_folder(persons.sparkSession, "examples") as temp_dir:
        examples = materialize(task.examples(persons, units, train_before), temp_dir)
        scored = score(task.train(examples), examples)
        return materialize(scored.toDF(*PERSON_KEY, "test_result", "p_positive"))
