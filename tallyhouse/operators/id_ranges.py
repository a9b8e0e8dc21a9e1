"""Cover a large set of ids with a few range predicates, so scans can skip files and row groups."""

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each band spans 1/256 of its ids' magnitude, so all 64-bit ids fit in under 23,000 bands.
_BANDS_PER_LOG_UNIT = 256


def build_id_range_filter(ids: DataFrame, key: str, max_ranges: int = 16) -> Column:
    """Build a range predicate on ``key`` that covers all ids and can be pushed down to Parquet.

    The ranges exclude the widest gaps, so a few old ids among many new ones do not force a scan of
    everything in between. Other ids can match too; follow with a join for an exact result.
    """
    band = f"signum({key}) * floor(log1p(abs(double({key}))) * {_BANDS_PER_LOG_UNIT}) AS band"
    bounds = ids.dropna(subset=[key]).groupBy(F.expr(band)).agg(F.min(key), F.max(key))
    if not (bands := sorted(bounds.drop("band").collect())):
        return F.lit(False)
    lows, highs = zip(*bands, strict=True)
    gaps = {
        i: lows[i] - highs[i - 1]
        for i in range(1, len(bands))
        if lows[i] > highs[i - 1] + 1
    }
    split_points = sorted(heapq.nlargest(max_ranges - 1, gaps, key=gaps.get))
    ranges = zip([0, *split_points], [*split_points, len(bands)], strict=True)
    return F.expr(
        " OR ".join(
            f"{key} >= {lows[i]} AND {key} <= {highs[j - 1]}" for i, j in ranges
        )
    )
