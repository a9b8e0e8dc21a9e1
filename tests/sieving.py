"""Session and extract helpers that exercise large-table code paths on small datasets."""

from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.operators.sieves import MIN_BYTES_KEY
from tests.samples import CLEAN_BATCH, write_extracts

NUM_LINES = 20_000


def make_prefilter_session(spark: SparkSession) -> SparkSession:
    """Create a session that prefilters tables of any size and auto-broadcasts only tiny ones."""
    session = spark.newSession()
    session.conf.set(MIN_BYTES_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    return session


def write_large_extracts(folder: Path) -> str:
    """Write two years of synthetic ten-line orders; the second batch updates the last line item."""
    order_dates = [
        date(2015, 1, 1) + timedelta(order_id * 7300 // NUM_LINES)
        for order_id in range(NUM_LINES // 10)
    ]
    orders = [
        (order_id, "SO", order_date, 1, 10)
        for order_id, order_date in enumerate(order_dates)
    ]
    lines = [
        (line_id, line_id // 10, 1, None, 1, 1, 50) for line_id in range(NUM_LINES)
    ]
    full_batch = CLEAN_BATCH | {"sales_order": orders, "sales_order_line_item": lines}
    return write_extracts(
        folder, full_batch, {"sales_order_line_item": [(*lines[-1][:-1], 60)]}
    )
