"""Distributed minimum covariance determinant (MCD) estimation for many groups of points.

The estimate is the mean and covariance of the fixed-fraction subset of a group's points with the
smallest covariance determinant. It is found with the concentration steps (C-steps) of Rousseeuw and
Van Driessen (1999): select the points nearest to the current estimate, refit, and repeat. The best
of two deterministic initialisations is used: per-feature quartiles and the moments of all points.

Each step is one pass over the points, stored in chunks of bounded size. Each chunk sums its moments
per shell (a narrow distance bin), Spark aggregates the chunks, and the innermost shells give the
next estimate, with the last one partially weighted. Groups and estimates are never collected.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import list_array_to_matrix
from tallyhouse.operators.joins import attach
from tallyhouse.session import materialise

_POINTS_PER_CHUNK = 20_000
_SHELLS_PER_DOUBLING = 8
# Squared distances outside these bounds are clipped to the first or last shell.
_NEAREST, _FARTHEST = 2.0**-16, 2.0**24
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_ESTIMATE_SCHEMA = (
    "scope string, start int, centre array<double>, precision array<double>,"
    " log_determinant double, gain double"
)


@dataclass(frozen=True)
class RobustCovariance:
    """Minimum covariance determinant estimator.

    ``least_spreads`` holds one standard deviation per feature, whose square is added to that
    feature's variance. This regularisation stops near-constant features from making the covariance
    singular. Fitting converges when no log-determinant decreases by more than ``tolerance``.
    """

    least_spreads: Sequence[float]
    support: float = 0.75
    tolerance: float = 0.01
    max_steps: int = 30

    def fit(self, points_df: DataFrame) -> DataFrame:
        """Fit a ``centre`` and row-major ``precision`` matrix to ``point`` vectors per ``scope``."""
        chunks_df = materialise(_chunk_points(points_df))
        estimates_df = self._starts(points_df)
        for _ in range(self.max_steps):
            estimates_df = materialise(self._concentrated(chunks_df, estimates_df))
            if estimates_df.filter(F.col("gain") > self.tolerance).isEmpty():
                break
        best = F.min(F.struct("log_determinant", "start", "centre", "precision")).alias(
            "best"
        )
        return (
            estimates_df.groupBy("scope")
            .agg(best)
            .select("scope", "best.centre", "best.precision")
        )

    def squared_distance(
        self, point: Column, centre: Column, precision: Column
    ) -> Column:
        """Return the squared Mahalanobis distance of a point from an estimate."""
        size = self._size
        deviations = [point[i] - centre[i] for i in range(size)]
        return sum(
            deviations[i]
            * deviations[j]
            * precision[i * size + j]
            * (1 if i == j else 2)
            for i in range(size)
            for j in range(i + 1)
        )

    @property
    def _size(self) -> int:
        return len(self.least_spreads)

    def _starts(self, points_df: DataFrame) -> DataFrame:
        """Build the two initial estimates for each scope.

        One uses exact quartiles of rounded values. The other has a zero precision matrix, which
        makes all points equidistant.
        """
        size = self._size
        quartiles = [
            F.percentile(
                F.rint(F.col("point")[i] / min_stddev * 10) * min_stddev / 10,
                [0.25, 0.5, 0.75],
            )
            for i, min_stddev in enumerate(self.least_spreads)
        ]
        quartiles_df = points_df.groupBy("scope").agg(
            F.array(*quartiles).alias("quartiles")
        )
        init_id = F.col("start")
        precision = [F.lit(0.0)] * size**2
        for i, min_stddev in enumerate(self.least_spreads):
            stddev = (F.col("quartiles")[i][2] - F.col("quartiles")[i][0]) / _NORMAL_IQR
            precision[i * size + i] = init_id / (stddev**2 + min_stddev**2)
        return quartiles_df.withColumn("start", F.explode(F.lit([0, 1]))).select(
            "scope",
            "start",
            F.transform(
                "quartiles", lambda feature_quartiles: feature_quartiles[1]
            ).alias("centre"),
            F.array(*precision).alias("precision"),
            F.lit(math.inf).alias("log_determinant"),
        )

    def _concentrated(self, chunks_df: DataFrame, estimates_df: DataFrame) -> DataFrame:
        schema = (
            "scope string, start int, before double, shell int, moments array<double>"
        )
        n_moments = len(np.triu_indices(self._size + 1)[0])
        sum_exprs = ", ".join(f"sum(moments[{i}])" for i in range(n_moments))
        settings = self.least_spreads, self.support
        return (
            attach(chunks_df, estimates_df, "scope")
            .mapInArrow(partial(_compute_shell_moments, self._size), schema)
            .groupBy("scope", "start", "before", "shell")
            .agg(F.expr(f"array({sum_exprs}) AS moments"))
            .groupBy("scope", "start")
            .applyInArrow(
                lambda shells: _estimate_from_inner_shells(shells, *settings),
                _ESTIMATE_SCHEMA,
            )
        )


def _compute_shell_moments(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the per-shell count, sum and sum of outer products for each chunk and estimate."""
    for chunk in (row for batch in batches for row in batch.to_struct_array()):
        points = chunk["points"].values.to_numpy().reshape(-1, size)
        deviations = points - chunk["centre"].values.to_numpy()
        precision = chunk["precision"].values.to_numpy().reshape(size, size)
        squared_distances = np.clip(
            (deviations @ precision * deviations).sum(axis=1), _NEAREST, _FARTHEST
        )
        distance_bins = np.floor(
            np.log2(squared_distances) * _SHELLS_PER_DOUBLING
        ).astype(np.int32)
        shells, shell_indices = np.unique(distance_bins, return_inverse=True)
        terms = np.vstack([np.ones(len(points)), points.T])
        pairs = zip(*np.triu_indices(size + 1), strict=True)
        moments = np.column_stack(
            [np.bincount(shell_indices, terms[i] * terms[j]) for i, j in pairs]
        )
        yield pa.record_batch(
            {
                "scope": pa.repeat(chunk["scope"], len(shells)),
                "start": pa.repeat(chunk["start"], len(shells)),
                "before": pa.repeat(chunk["log_determinant"], len(shells)),
                "shell": shells,
                "moments": list(moments),
            }
        )


def _estimate_from_inner_shells(
    shells: pa.Table, min_stddevs: Sequence[float], support_fraction: float
) -> pa.Table:
    """Refit the estimate on the innermost shells containing ``support_fraction`` of the points."""
    size = len(min_stddevs)
    upper_indices = np.triu_indices(size + 1)
    moments = list_array_to_matrix(
        shells.sort_by("shell")["moments"].combine_chunks(), len(upper_indices[0])
    )
    counts = moments[:, 0]
    n_support = math.ceil(support_fraction * counts.sum())
    shell_weights = np.clip((n_support - (np.cumsum(counts) - counts)) / counts, 0, 1)
    means = np.zeros((size + 1, size + 1))
    means[upper_indices] = means.T[upper_indices] = shell_weights @ moments / n_support
    centre = means[0, 1:]
    covariance = (means[1:, 1:] - np.outer(centre, centre)) * _consistency_factor(
        support_fraction, size
    )
    covariance += np.diag(np.square(min_stddevs))
    log_determinant = np.linalg.slogdet(covariance)[1]
    return pa.table(
        {
            "scope": shells["scope"][:1],
            "start": shells["start"][:1],
            "centre": [centre],
            "precision": [np.linalg.inv(covariance).ravel()],
            "log_determinant": [log_determinant],
            "gain": [shells["before"][0].as_py() - log_determinant],
        }
    )


def _consistency_factor(support_fraction: float, size: int) -> float:
    """Return the factor that corrects the covariance of normal data for trimming outer points."""
    cutoff = chi_squared_quantile(support_fraction, size)
    return support_fraction / _chi_squared_cdf(cutoff, size + 2)


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Compute the chi-squared quantile for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    for _ in range(30):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    series = 1 + np.cumprod(x / (shape + np.arange(1, 50 + 2 * int(value)))).sum()
    return math.exp(shape * math.log(x) - x - math.lgamma(shape + 1)) * float(series)


def _chunk_points(points_df: DataFrame) -> DataFrame:
    """Pack each scope's points into flattened arrays of bounded length.

    Row ids are only a salt to distribute identical points; the sums do not depend on them.
    """
    chunk_counts_df = points_df.groupBy("scope").agg(
        F.ceil(F.count("*") / _POINTS_PER_CHUNK).alias("chunks")
    )
    salted_df = points_df.withColumn(
        "salt", F.xxhash64(F.monotonically_increasing_id())
    )
    return (
        attach(salted_df, chunk_counts_df, "scope")
        .groupBy("scope", F.pmod("salt", "chunks"))
        .agg(F.flatten(F.collect_list("point")).alias("points"))
        .select("scope", "points")
    )
