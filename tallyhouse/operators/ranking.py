"""Exact ranks and percentiles for groups that are too large to sort in one task.

Values are bucketed into ordered, log-scale bands, each spanning 1/1000 of its values' magnitude.
Row counts per band give each band's offset within its group, so only the distinct values of one
band are ever sorted together. Amounts with four decimal places fall into fewer than 120,000
bands, and the band containing ``x`` holds at most about ``10 * |x|`` distinct values, regardless
of the number of rows or ties.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import attach, lookup
from tallyhouse.session import materialise

_BANDS_PER_LOG_UNIT = 1000


def with_rank(
    df: DataFrame, group_cols: list[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add each row's descending SQL ``RANK`` within its group. Null values get a null rank."""
    df = materialise(df)
    counts = (
        _with_band(df, value_col, descending=True)
        .groupBy(*group_cols, "band", value_col)
        .count()
    )
    band_offsets = _compute_band_offsets(counts, group_cols).select(
        *group_cols, "band", "before_band"
    )
    band_window = Window.partitionBy(*group_cols, "band").orderBy(F.desc(value_col))
    rank = F.col("before_band") + F.sum("count").over(band_window) - F.col("count") + 1
    counts_with_offsets = attach(
        counts, band_offsets, *group_cols, "band", null_safe=True
    )
    ranks = counts_with_offsets.select(*group_cols, value_col, rank.alias(rank_col))
    ranked = lookup(
        df.filter(F.isnotnull(value_col)), ranks, *group_cols, value_col, null_safe=True
    )
    # Null values bypass the join: they may dominate a group and would all land in one partition.
    return ranked.unionByName(df.filter(F.isnull(value_col)), allowMissingColumns=True)


def percentiles(
    df: DataFrame, group_cols: list[str], value_col: str, percents: list[int]
) -> DataFrame:
    """Compute each group's ``row_count`` and nearest-rank percentiles, as ``p<percent>`` columns.

    Only bands that contain a requested percentile are sorted. Null values are ignored.
    """
    banded = _with_band(materialise(df.select(*group_cols, value_col)), value_col)
    target_bands = (
        _compute_band_offsets(banded.withColumn("count", F.lit(1)), group_cols)
        .withColumn("percent", F.explode(F.lit(percents)))
        .withColumn("place", F.expr("(row_count * percent + 99) DIV 100 - before_band"))
        .filter("place BETWEEN 1 AND band_size")
    )
    band_window = Window.partitionBy(*group_cols, "percent").orderBy(value_col)
    return (
        attach(banded, target_bands, *group_cols, "band", null_safe=True)
        .groupBy(*group_cols, "row_count", "percent", "place", value_col)
        .count()
        .withColumn("through", F.sum("count").over(band_window))
        .filter("through >= place")
        .groupBy(*group_cols, "row_count")
        .agg(
            *[
                F.expr(f"min({value_col}) FILTER (WHERE percent = {p}) AS p{p}")
                for p in percents
            ]
        )
    )


def _band(value_col: str) -> Column:
    return F.expr(
        f"int(signum({value_col}) * floor(log1p(abs({value_col})) * {_BANDS_PER_LOG_UNIT}))"
    )


def _with_band(df: DataFrame, value_col: str, descending: bool = False) -> DataFrame:
    band = -_band(value_col) if descending else _band(value_col)
    return df.filter(F.isnotnull(value_col)).withColumn("band", band)


def _compute_band_offsets(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    band_size = F.col("band_size")
    return (
        counts.groupBy(*group_cols, "band")
        .agg(F.sum("count").alias("band_size"))
        .withColumn(
            "before_band",
            F.sum(band_size).over(group_window.orderBy("band")) - band_size,
        )
        .withColumn("row_count", F.sum(band_size).over(group_window))
    )
