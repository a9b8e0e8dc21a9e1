"""String normalisation for comparisons."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_name(name_col: str) -> Column:
    """Lowercase a name and trim trailing spaces, preserving accents."""
    return F.lower(F.rtrim(name_col))


def normalise_order_number(order_number_col: str) -> Column:
    """Trim and uppercase an order number, converting blank values to null."""
    return F.nullif(F.upper(F.trim(order_number_col)), F.lit(""))
