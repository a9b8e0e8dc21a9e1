"""Quality filtering: fixed base rules, then robust outlier detection per language and source.

Feature distributions vary by language and source, so there are no fixed thresholds on word length,
symbol ratio and similar features. Each group's mean and covariance are estimated robustly, so that
low-quality documents cannot distort them, and outliers are rejected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from tallyhouse.llm.text_statistics import (
    COUNT_COLUMNS,
    FEATURE_NAMES,
    compute_document_statistics,
)
from tallyhouse.operators.joins import attach, lookup
from tallyhouse.session import materialise

# Outlier detection features, each with a standard deviation tolerated even in zero-variance groups.
# Valid texts may repeat a heading or a refrain, so the repetition features get a higher tolerance.
_MIN_STDDEVS = {
    "word_length": 0.05,
    "symbols": 0.03,
    "letters": 0.06,
    "capitals": 0.06,
    "dup_lines": 0.2,
    "repeat_words": 0.15,
}


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support_fraction: float = 0.75,
    significance_level: float = 1e-6,
    min_group_size: int = 50,
) -> DataFrame:
    """Apply the quality rules to each document. Also requires ``lang`` and ``source`` columns.

    Returns ``doc_id``, the ``text_statistics`` counts, ``base_failed``, the Mahalanobis
    ``distance`` from the group and a ``kept`` flag for each row. A document fails the base rules
    if it has fewer than ``min_words`` words or too many repeated words. Each group is fitted on
    the most concentrated ``support_fraction`` of its passing documents. A document is an outlier
    if the p-value of its distance, assuming normality, is below ``significance_level``. Groups with
    fewer than ``min_group_size`` passing documents fall back to the language-level estimate.

    Null and empty texts fail the base rules, and ``distance`` is null if an entire group fails. A
    null language or source is treated as a regular value. Duplicate rows are each counted and get
    identical results, and documents tied at the support boundary are weighted equally. Extra
    columns are ignored, and empty input returns no rows.
    """
    n_words = F.col("n_words")
    estimator = RobustCovariance(list(_MIN_STDDEVS.values()), support_fraction)
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    stats_df = compute_document_statistics(
        docs,
        F.to_json(F.array(lang)).alias("language"),
        F.to_json(F.array(lang, source)).alias("group"),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    stats_df = materialise(
        stats_df.withColumns(
            {
                "base_failed": (n_words < min_words) | too_repetitive,
                "point": F.array(
                    [F.col("features")[FEATURE_NAMES.index(f)] for f in _MIN_STDDEVS]
                ),
            }
        ).drop("features")
    )

    valid_df = stats_df.filter("NOT base_failed")
    points_df = valid_df.select(
        F.explode(F.array("language", "group")).alias("scope"), "point"
    )
    scope = F.when(F.count("*") >= min_group_size, F.col("group")).otherwise(
        F.col("language")
    )
    group_scopes_df = (
        valid_df.groupBy("language", "group").agg(scope.alias("scope")).drop("language")
    )
    estimates_df = attach(group_scopes_df, estimator.fit(points_df), "scope")

    squared_distance = estimator.squared_distance(
        F.col("point"), F.col("centre"), F.col("precision")
    )
    max_distance = (
        chi_squared_quantile(1 - significance_level, len(_MIN_STDDEVS)) ** 0.5
    )
    return (
        lookup(stats_df, estimates_df, "group")
        .select(
            "doc_id",
            *COUNT_COLUMNS,
            "base_failed",
            F.sqrt(F.abs(squared_distance)).alias("distance")
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
    )
