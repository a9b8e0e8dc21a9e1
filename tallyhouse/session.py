"""Spark session setup, with helpers for shared scratch storage and concurrent execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    # Adaptive query execution (AQE) splits skewed join partitions and oversized output partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Record accurate sizes for skewed blocks so AQE can detect them among thousands of partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A load generates several hundred classes, exceeding the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Tables have one partition per year and outcome, too few to justify a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the default configuration and any overrides."""
    config = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("tallyhouse").config(map=config).getOrCreate()


def make_scratch_path(spark: SparkSession) -> str:
    """Name a new folder, which every executor can reach, under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tallyhouse-{uuid.uuid4().hex}"


def materialise(df: DataFrame, *partition_by: str, **options: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = make_scratch_path(spark)
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark steps concurrently, wait for all and raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, fn: Callable, items: Iterable) -> list:
    """Apply ``fn`` concurrently to a small collection of items, using one thread per item."""
    return run_concurrently(spark, *[partial(fn, item) for item in items])
