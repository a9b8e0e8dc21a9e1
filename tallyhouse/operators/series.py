"""Operators for time series that are already aggregated by day or month.

A series has at most one row per period, regardless of sales volume, so it fits in a single task.
"""

import math
import sys
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame,
    group_cols: list[str],
    time_col: str,
    time_unit: str,
    until: date | None = None,
) -> DataFrame:
    """Add the missing days or months to each group's series, filling measure columns with 0.

    Each series starts at its first row and ends at its last row, or at ``until`` if given.
    """
    interval = F.expr(f"INTERVAL 1 {time_unit}")
    next_period = F.lead(time_col).over(
        Window.partitionBy(*group_cols).orderBy(time_col)
    )
    gap_end = F.coalesce(next_period - interval, F.lit(until), time_col)
    measure_cols = [name for name in df.columns if name not in (*group_cols, time_col)]
    return (
        df.withColumn("gap_end", gap_end)
        .select(
            "*",
            F.posexplode(F.sequence(time_col, "gap_end", interval)).alias(
                "gap", "period"
            ),
        )
        .selectExpr(
            *group_cols,
            f"period AS {time_col}",
            *[f"IF(gap = 0, {name}, 0) AS {name}" for name in measure_cols],
        )
    )


def exponential_smoothing(
    value_col: str, age_col: str, window: WindowSpec, alpha: float, max_age: int
) -> Column:
    """Apply exponential smoothing to a gapless series whose ``age_col`` counts periods from 0.

    The level starts at the first value and is updated as ``alpha * value + (1 - alpha) * level``.
    The recurrence unrolls to a running sum of values scaled to age 0, computed over ``window``.
    """
    if (
        not 0 < alpha < 1
        or -max_age * math.log10(1 - alpha) > sys.float_info.max_10_exp - 20
    ):
        raise ValueError(f"cannot smooth {max_age} periods with weight {alpha}")
    decay = F.pow(F.lit(1 - alpha), age_col)
    weighted_value = F.when(F.col(age_col) == 0, 1.0).otherwise(alpha) * F.col(
        value_col
    )
    return F.sum(weighted_value / decay).over(window) * decay
