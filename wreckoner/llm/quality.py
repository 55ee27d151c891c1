"""Semi-supervised quality classifier, co-trained on a few labels and all unlabelled documents.

One linear classifier uses content features and another uses metadata features. In each round, one
classifier's confident predictions on unlabelled documents become pseudo-labels for the other (Blum
and Mitchell, "Combining labeled and unlabeled data with co-training", 1998).

Both are ridge classifiers, solved in closed form from sums over their training rows. A round
therefore takes one pass over the documents, and pseudo-labels are never stored or sampled. A
held-out labelled set is used to calibrate the margins into probabilities (Platt, 1999) and to fit
the weights that blend the two calibrated views into the final score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.llm.quality_views import (
    CONTENT_SIZE,
    METADATA_SIZE,
    build_content_vectors,
    metadata_feature_indices,
    metadata_vectors,
)
from wreckoner.llm.tasks import (
    Batches,
    Columns,
    annotate,
    as_long_id,
    map_batches,
    sum_partition_arrays,
)
from wreckoner.llm.words import text_bytes
from wreckoner.sources.scratch import materialize, temporary_folder

# Each view's training row holds its feature vector, an intercept term and the target.
_ROW_SIZES = (CONTENT_SIZE + 2, METADATA_SIZE + 2)

_CALIBRATION_ONE_IN = 4
_ROW_BATCH_SIZE = 4096

# A view that only predicts the base rate is uninformative, however high that rate is.
# A confident prediction must also move the log-odds at least this far from the prior.
_MIN_EVIDENCE = 1.0

# Prior on the calibration slope: the log-odds for a margin of 1 before any calibration data.
_PRIOR_SLOPE = 3.0

_SCORES_DDL = "doc_id long, content_score double, metadata_score double, score double, kept boolean"


@dataclass(frozen=True)
class QualityModel:
    """Fitted model with log-odds weights and a pseudo-label count per view, content view first.

    ``blend`` holds the coefficients for the two views' log-odds, plus an intercept. ``prior`` is
    the log-odds of the base rate.
    """

    weights: tuple[np.ndarray, ...]
    blend: np.ndarray
    prior: float
    n_pseudo_labels: tuple[int, ...]

    def log_odds(self, views: list[np.ndarray]) -> np.ndarray:
        return np.column_stack(
            [view @ weights for view, weights in zip(views, self.weights)]
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score unseen documents, returning the same columns as ``CoTraining.score``."""
        return self._scores(_extract_features(docs))

    def _scores(self, features: DataFrame) -> DataFrame:
        def score_quality(batches: Batches) -> Iterator[Columns]:
            for batch in _slice_batches(batches):
                logits = self.log_odds(_unpack_views(batch))
                blended_score = _sigmoid(_add_intercept(logits) @ self.blend)
                yield {
                    "doc_id": batch["doc_id"],
                    "content_score": _sigmoid(logits[:, 0]),
                    "metadata_score": _sigmoid(logits[:, 1]),
                    "score": blended_score,
                    "kept": blended_score >= 0.5,
                }

        views = features.select("doc_id", "content", "metadata")
        return map_batches(views, score_quality, _SCORES_DDL)


@dataclass(frozen=True)
class CoTraining:
    """Co-training estimator. ``labels`` must have ``doc_id`` and a 0/1 column named by ``label``.

    A view emits a pseudo-label when its predicted probability is at least ``confidence``.
    Pseudo-labelled rows have sample weight ``pseudo_weight`` relative to labelled rows. A quarter
    of the labelled documents, up to ``max_calibration_rows``, are collected to the driver for
    calibration; all other documents are used for training in Spark.

    Null text and metadata are treated as ordinary values. A document is unlabelled if its labels
    are null or tied, or if its id is null. With no labels at all, every score is 0.5.
    """

    label: str = "quality"
    exchanges: int = 3
    confidence: float = 0.95
    pseudo_weight: float = 0.2
    ridge: float = 1.0
    max_calibration_rows: int = 10_000

    def score(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Fit the model, then predict the probability that each row is high quality.

        Returns ``doc_id``, the per-view ``content_score`` and ``metadata_score``, the blended
        ``score``, and ``kept``, which is true when ``score`` is at least 0.5.
        """
        with temporary_folder(docs.sparkSession, "quality") as scratch_dir:
            features = materialize(self._labelled(docs, labels), scratch_dir)
            return materialize(self._train(features)._scores(features))

    def fit(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        with temporary_folder(docs.sparkSession, "quality") as scratch_dir:
            return self._train(materialize(self._labelled(docs, labels), scratch_dir))

    def _labelled(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return both views and a ``target``: 1 for positive, -1 for negative, 0 for unlabelled."""
        label = F.col(self.label).cast("int")
        votes = labels.select(
            as_long_id(), F.when(label.isin(0, 1), 2 * label - 1).alias("vote")
        )
        targets = votes.groupBy("doc_id").agg(F.sign(F.sum("vote")).alias("target"))
        # Null ids never match, so salt them with a content hash to avoid skew in the join.
        salt = F.expr("if(doc_id IS NULL, xxhash64(content), 0) AS spread")
        joined = (
            _extract_features(docs)
            .select("*", salt)
            .join(targets.selectExpr("*", "0L AS spread"), ["doc_id", "spread"], "left")
        )
        return joined.drop("spread").fillna({"target": 0.0})

    def _train(self, features: DataFrame) -> QualityModel:
        hashed = features.withColumn("draw", F.xxhash64("doc_id"))
        is_eligible = F.expr(f"target <> 0 AND pmod(draw, {_CALIBRATION_ONE_IN}) = 0")
        eligible_hashes = hashed.where(is_eligible).select("draw").orderBy("draw")
        cutoff = (
            eligible_hashes.limit(self.max_calibration_rows)
            .agg(F.max("draw"))
            .first()[0]
        )
        is_holdout = (
            F.lit(False) if cutoff is None else is_eligible & (F.col("draw") <= cutoff)
        )
        holdout = (
            hashed.where(is_holdout)
            .dropDuplicates(["doc_id"])
            .toArrow()
            .sort_by("doc_id")
        )
        columns = [column.combine_chunks() for column in holdout.columns]
        calibration = pa.record_batch(columns, names=holdout.column_names)
        training = hashed.where(~is_holdout).select("content", "metadata", "target")

        model = self._refit(training, calibration, None)
        for _ in range(self.exchanges):
            model = self._refit(training, calibration, model)
        return model

    def _refit(
        self,
        training: DataFrame,
        calibration: pa.RecordBatch,
        teacher: QualityModel | None,
    ) -> QualityModel:
        """Fit each view on the true labels plus pseudo-labels from the teacher's other view."""

        def accumulate_gram_matrices(batches: Batches) -> np.ndarray:
            gram_matrices = [np.zeros((size, size)) for size in _ROW_SIZES]
            n_pseudo_labels = np.zeros(2)
            for batch in _slice_batches(batches):
                views = _unpack_views(batch)
                targets = batch["target"].to_numpy()
                pseudo_labels = (
                    self._pseudo_labels(teacher, views) * (targets == 0)[:, None]
                )
                n_pseudo_labels += np.count_nonzero(pseudo_labels, axis=0)
                for gram, view, pseudo_targets in zip(
                    gram_matrices, views, pseudo_labels.T
                ):
                    weights = abs(targets) + self.pseudo_weight * abs(pseudo_targets)
                    samples = np.column_stack([view, targets + pseudo_targets])[
                        weights > 0
                    ]
                    samples *= np.sqrt(weights[weights > 0])[:, None]
                    gram += samples.T @ samples
            return np.concatenate(
                [n_pseudo_labels, *(np.triu(gram).ravel() for gram in gram_matrices)]
            )

        ends = np.cumsum([2, *(size**2 for size in _ROW_SIZES)])
        n_pseudo_labels, *gram_matrices = np.split(
            sum_partition_arrays(training, accumulate_gram_matrices, ends[-1]),
            ends[:-1],
        )
        gram_matrices = [
            np.reshape(gram, (size, size))
            for gram, size in zip(gram_matrices, _ROW_SIZES)
        ]
        ridge_coefs = [
            self._ridge_weights(gram + np.triu(gram, 1).T) for gram in gram_matrices
        ]
        return _calibrate_model(
            ridge_coefs, calibration, tuple(map(int, n_pseudo_labels))
        )

    def _pseudo_labels(
        self, teacher: QualityModel | None, views: list[np.ndarray]
    ) -> np.ndarray:
        """Return a pseudo-label per row and view: 1 or -1 if the other view is confident, else 0.

        A view rejects pseudo-labels that contradict its own evidence. Otherwise it would learn to
        ignore exactly the quality issues that only it can detect.
        """
        if teacher is None:
            return np.zeros((len(views[0]), len(views)))
        logits = teacher.log_odds(views)
        is_confident = _sigmoid(abs(logits)) >= self.confidence
        has_evidence = np.sign(logits) * (logits - teacher.prior) >= _MIN_EVIDENCE
        proposed_labels = (np.sign(logits) * (is_confident & has_evidence))[:, ::-1]
        return proposed_labels * (
            proposed_labels * (logits - teacher.prior) > -_MIN_EVIDENCE
        )

    def _ridge_weights(self, gram: np.ndarray) -> np.ndarray:
        penalties = np.append(np.full(len(gram) - 2, self.ridge), 1e-6)
        return np.linalg.solve(gram[:-1, :-1] + np.diag(penalties), gram[:-1, -1])


def _calibrate_model(
    ridge_coefs: list[np.ndarray], calibration: pa.RecordBatch, n_pseudo_labels: tuple
) -> QualityModel:
    views = _unpack_views(calibration)
    is_positive = calibration["target"].to_numpy() > 0
    weights = []
    for view, coefs in zip(views, ridge_coefs):
        slope, intercept = _fit_logistic_regression(
            _add_intercept(view @ coefs), is_positive, [_PRIOR_SLOPE, 0]
        )
        weights.append(slope * coefs + np.append(np.zeros(len(coefs) - 1), intercept))
    logits = np.column_stack(
        [view @ view_weights for view, view_weights in zip(views, weights)]
    )
    blend = _fit_logistic_regression(
        _add_intercept(logits), is_positive, [0.75, 0.25, 0]
    )
    prior = np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))
    return QualityModel(tuple(weights), blend, float(prior), n_pseudo_labels)


def _fit_logistic_regression(
    features: np.ndarray, is_positive: np.ndarray, prior_mean: list[float]
) -> np.ndarray:
    """Fit by Newton's method, with a unit-variance Gaussian prior centred on ``prior_mean``."""

    def loss(weights: np.ndarray) -> float:
        negated_margins = np.where(is_positive, -1, 1) * (features @ weights)
        return (
            np.logaddexp(0, negated_margins).sum()
            + ((weights - prior_mean) ** 2).sum() / 2
        )

    weights = np.array(prior_mean, float)
    while True:
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probs - is_positive) + weights - prior_mean
        )
        while loss(weights - step) >= loss(weights):
            step /= 2
            if abs(step).max() < 1e-9:
                return weights
        weights = weights - step


def _extract_features(docs: DataFrame) -> DataFrame:
    """Return each row's id and both views. Content features are quantised to one byte each."""

    def encode_content(texts: pa.Array) -> Columns:
        quantised = np.rint(build_content_vectors(texts) * 255).astype(np.uint8)
        return {"content": [vector.tobytes() for vector in quantised]}

    with_metadata = docs.select(
        as_long_id(), metadata_feature_indices().alias("metadata"), "text"
    )
    return annotate(with_metadata, encode_content, "content binary").drop("text")


def _unpack_views(batch: pa.RecordBatch) -> list[np.ndarray]:
    quantised = np.frombuffer(text_bytes(batch["content"])[0], np.uint8).reshape(
        -1, CONTENT_SIZE
    )
    return [
        _add_intercept(quantised / 255),
        _add_intercept(metadata_vectors(batch["metadata"])),
    ]


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield batch[start : start + _ROW_BATCH_SIZE]


def _add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
