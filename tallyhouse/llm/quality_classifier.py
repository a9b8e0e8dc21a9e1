"""Quality classifier using kernel ridge regression on document statistics and isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a few hundred
explicit features. Each partition computes partial sums of the normal equations, so training takes
one pass over the labelled documents and collects only a small matrix to the driver. Isotonic
regression on a separate calibration split then maps the scores to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import list_array_to_matrix
from tallyhouse.llm.corpus import compute_positive_label_rate, held_out
from tallyhouse.llm.text_statistics import (
    FEATURE_NAMES,
    compute_text_counts,
    compute_document_statistics,
    compute_features,
)
from tallyhouse.llm.texts import Texts, split_batches
from tallyhouse.operators.joins import attach
from tallyhouse.session import materialise

MIN_SCORE = 0.3

# Training documents are hashed into this many folds, one of which is reserved for calibration.
_CALIBRATION_FOLDS = 4
# Bin width and clipping bounds applied to ridge scores before calibration.
_SCORE_STEP = 0.002
_SCORE_BOUNDS = (-1.0, 2.0)
# Floor on the standard deviation, so scaling does not over-amplify near-constant features.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``knots`` are ridge scores and ``levels`` their probabilities."""

    frequencies: np.ndarray
    phases: np.ndarray
    base_rate: float
    weights: np.ndarray
    knots: tuple[float, ...] = (0.0, 1.0)
    levels: tuple[float, ...] = (0.0, 1.0)

    def expand(self, features: np.ndarray) -> np.ndarray:
        """Compute random Fourier features, whose dot products approximate the Gaussian kernel."""
        return np.cos(features @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )

    def ridge_scores(self, features: np.ndarray) -> np.ndarray:
        """Return uncalibrated scores, which lie roughly between 0 and 1."""
        return np.clip(
            self.expand(features) @ self.weights + self.base_rate, *_SCORE_BOUNDS
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each feature row."""
        return np.interp(self.ridge_scores(features), self.knots, self.levels)

    def score(self, text: Column) -> Column:
        """Return a column with the probability of label 1 for each text."""

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})], "text")
            features = [
                compute_features(compute_text_counts(Texts.of(batch["text"])))
                for batch in batches
            ]
            return pa.array(np.concatenate([[], *map(self.probabilities, features)]))

        return predict_quality(text)


def score_quality(docs: DataFrame, labels: DataFrame, **fit_params) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and score every document.

    Returns one row per input row with ``doc_id``, ``held_out`` (whether its label was excluded from
    training) and ``score`` (the probability of label 1, based only on the text). ``fit_params`` are
    passed to ``fit_quality_model``.

    Null and empty texts are scored as texts without words. Null labels are ignored, and multiple
    labels for one id are averaged. With no labels, every score is 0.5. Null ids are held out.
    Duplicate rows are counted separately and get identical scores. Extra columns are ignored, and
    empty input returns no rows.
    """
    doc_features = _extract_features(docs)
    model = fit_quality_model(doc_features, labels, **fit_params)
    score = _apply_to_features(model.probabilities)
    return doc_features.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE, **fit_params
) -> DataFrame:
    """Keep the rows, unchanged, whose ``score_quality`` score is at least ``min_score``."""
    model = fit_quality_model(_extract_features(docs), labels, **fit_params)
    return docs.filter(model.score(docs["text"]) >= min_score)


def fit_quality_model(
    doc_features: DataFrame,
    labels: DataFrame,
    dimensions: int = 256,
    bandwidth: float = 3.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the ``features`` of every labelled ``doc_id`` that is not held out.

    ``bandwidth`` is the kernel width in feature standard deviations, ``dimensions`` is the number
    of random features, and ``ridge`` is the L2 penalty on their weights.
    """
    examples = attach(
        doc_features.filter(~held_out()), compute_positive_label_rate(labels), "doc_id"
    )
    is_calibration = F.pmod(F.xxhash64("doc_id"), F.lit(_CALIBRATION_FOLDS)) == 0
    examples = materialise(
        examples.select("features", "good", is_calibration.alias("calibrates"))
    )

    model = _init_random_features(examples, dimensions, bandwidth, seed)
    equations = _build_normal_equations(examples.filter("NOT calibrates"), model)
    weights = np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(dimensions), equations[:, -1]
    )
    return _calibrate_model(
        replace(model, weights=weights), examples.filter("calibrates")
    )


def fit_isotonic_regression(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[tuple, tuple]:
    """Pool adjacent violators over ascending scores and return each pool's mean score and label."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    return tuple(pool[0] / pool[2] for pool in pools), tuple(
        pool[1] / pool[2] for pool in pools
    )


def _extract_features(docs: DataFrame) -> DataFrame:
    return materialise(compute_document_statistics(docs).select("doc_id", "features"))


def _apply_to_features(score_fn) -> Column:
    @F.arrow_udf("double")
    def score_features(features: pa.Array) -> pa.Array:
        return pa.array(score_fn(list_array_to_matrix(features, len(FEATURE_NAMES))))

    return score_features("features")


def _init_random_features(
    examples: DataFrame, dimensions: int, bandwidth: float, seed: int
) -> QualityModel:
    """Initialise a zero-weight model with frequencies scaled by feature standard deviation."""
    stddevs = [F.stddev_pop(F.col("features")[i]) for i in range(len(FEATURE_NAMES))]
    base_rate, *stddevs = examples.agg(
        F.coalesce(F.avg("good"), F.lit(0.5)), *stddevs
    ).first()
    length_scales = bandwidth * np.array(
        [max(stddev or 0, _MIN_STDDEV) for stddev in stddevs]
    )
    rng = np.random.default_rng(seed)
    frequencies = (
        rng.normal(size=(len(FEATURE_NAMES), dimensions)) / length_scales[:, None]
    )
    return QualityModel(
        frequencies,
        rng.uniform(0, 2 * np.pi, dimensions),
        base_rate,
        np.zeros(dimensions),
    )


def _build_normal_equations(examples: DataFrame, model: QualityModel) -> np.ndarray:
    """Build the augmented matrix of the normal equations, with the right-hand side last."""
    shape = (len(model.phases), len(model.phases) + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            expanded = model.expand(
                list_array_to_matrix(batch["features"], len(FEATURE_NAMES))
            )
            targets = batch["good"].to_numpy() - model.base_rate
            sums += expanded.T @ np.column_stack([expanded, targets])
        if sums.any():
            yield pa.record_batch({"row": np.arange(len(sums)), "sums": list(sums)})

    sum_exprs = ", ".join(f"sum(sums[{i}])" for i in range(shape[1]))
    partial_sums = examples.mapInArrow(
        sum_partition, "row long, sums array<double>"
    ).groupBy("row")
    matrix = np.zeros(shape)
    for row, sums in partial_sums.agg(F.expr(f"array({sum_exprs}) AS sums")).collect():
        matrix[row] = sums
    return matrix


def _calibrate_model(model: QualityModel, examples: DataFrame) -> QualityModel:
    """Fit isotonic calibration, or return the model unchanged if either class is missing."""
    score_bin = F.rint(_apply_to_features(model.ridge_scores) / _SCORE_STEP).alias(
        "step"
    )
    bin_stats = (
        examples.select(score_bin, "good")
        .groupBy("step")
        .agg(F.sum("good"), F.count("*"))
    )
    bins, positives, counts = np.array(sorted(bin_stats.collect())).reshape(-1, 3).T
    if not 0 < positives.sum() < counts.sum():
        return model
    knots, levels = fit_isotonic_regression(bins * _SCORE_STEP, positives, counts)
    return replace(model, knots=knots, levels=levels)
