"""Helpers for reading corpus tables and building their row keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup

# IDs can be duplicated or null, so results are joined back on both the ID and the text hash.
ROW_KEY = ("doc_id", "text_hash")

_NUM_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols,
    )


def text_hash(text: str | Column = "text") -> Column:
    """Return the ``text_hash`` column of ``ROW_KEY``, treating null text as empty."""
    return F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash")


def join_row_results(df: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must be unique per ``ROW_KEY``, using null-safe equality."""
    return lookup(df, results, *ROW_KEY, null_safe=True)


def exclude_rows(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti join ``docs`` against ``excluded`` on ``ROW_KEY``, keeping all document columns."""
    keys = excluded.select(*[F.col(name).alias(f"unwanted_{name}") for name in ROW_KEY])
    same_id = docs["doc_id"].cast("long").eqNullSafe(keys["unwanted_doc_id"])
    same_text = text_hash(docs["text"]) == keys["unwanted_text_hash"]
    return docs.join(keys, same_id & same_text, "anti")


def held_out() -> Column:
    """Flag rows held out from all training: one in five IDs by hash, plus null IDs."""
    fold = F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS
    return F.coalesce(fold == 0, F.lit(True))


def compute_positive_label_rate(labels: DataFrame) -> DataFrame:
    """Return the fraction of ``quality`` labels equal to 1 per labelled ``doc_id``, as ``good``."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    is_positive = (F.col("quality").cast("int") == 1).cast("double")
    return valid_labels.groupBy("doc_id").agg(F.avg(is_positive).alias("good"))


def choose_num_partitions(
    spark: SparkSession, total_size: float, partition_size: float
) -> int:
    """Return a partition count that keeps partitions small and all cores busy."""
    return max(
        int(-(-total_size // partition_size)), 2 * spark.sparkContext.defaultParallelism
    )
