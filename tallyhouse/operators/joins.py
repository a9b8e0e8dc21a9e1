"""Many-to-one joins from child rows to a parent table that tolerate key skew.

When both tables can grow, join on a ``Link`` from ``plan_join``. It broadcasts the parent only if
its measured size allows, and otherwise salts the most skewed keys. If there are none, the join
reuses any existing partitioning by the join key on either side.

With plain keys, Spark broadcasts a parent it estimates to be small, and otherwise adaptive query
execution (AQE) splits skewed partitions. AQE only does so if neither shuffle is reused: a join
that shares its partitioning with an upstream or downstream aggregation is not split. Nearly every
parent here comes directly from an aggregation on the join key, so these joins compare
``greatest(key, key)``, which equals the key but prevents its partitioning from being reused.

Joins on a key that is unique on both sides have no skew and use ``DataFrame.join``.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Assumed ratio of in-memory size to compressed file size.
_SIZE_EXPANSION_FACTOR = 4
# An in-memory row uses one word per column and one for its null bitmap, plus variable-length data.
_WORD_BYTES = 8

# Skew is detected on a sample of the rows. Keys that reach the minimum count are salted, most
# frequent first; any key outside the top 100 accounts for under 1% of the rows.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 50
_MAX_SKEWED_KEYS = 100

# Salts are hashed to shuffle partitions, so one salt per partition would distribute unevenly.
_SALTS_PER_PARTITION = 8

# A task needs about 0.5 GB to join this many rows and sort them for writing.
_ROWS_PER_WRITE_TASK = 1_000_000


@dataclass(frozen=True)
class Link:
    """The join strategy for a key. It affects how work is distributed, never the result.

    Rows with a skewed key (listed in ``heavy``) are salted using the SQL expression ``row_id``,
    and their parent rows are replicated for every salt. Null keys are counted and salted as 0.
    If ``tasks`` is not set, AQE chooses the partition count.
    """

    key: str
    row_id: str
    broadcast: bool = False
    heavy: Sequence[int] = ()
    tasks: int | None = None

    def for_copies(self) -> "Link":
        """Return a link that also salts by partition id, for raw file rows with duplicate ids."""
        return replace(self, row_id=f"hash({self.row_id}, spark_partition_id())")

    def for_writing(self, rows: DataFrame) -> "Link":
        """Return a link with enough tasks to join, sort and write stored rows without spilling.

        AQE sizes tasks by compressed bytes, which makes these tasks too large. Sizing is still
        left to AQE when there may be unsalted skewed keys for it to split.
        """
        if self.broadcast or len(self.heavy) == _MAX_SKEWED_KEYS:
            return self
        n_tasks = _estimate_sort_tasks(rows.sparkSession, rows.count())
        return replace(self, tasks=n_tasks) if n_tasks else self


def plan_join(rows: DataFrame, parent: DataFrame) -> Link:
    """Choose a join strategy for two tables read from files, each with its id as first column.

    The link can be reused for derived DataFrames, whose size Spark can only estimate, as long
    as the derived parent has no more rows than the original.
    """
    row_id, key = rows.columns[0], parent.columns[0]
    if _is_broadcastable(parent):
        return Link(key, row_id, broadcast=True)
    counts = (
        rows.select(key).sample(_SAMPLE_FRACTION, seed=0).fillna(0).groupBy(key).count()
    )
    frequent_keys = counts.filter(F.col("count") >= _MIN_SAMPLE_COUNT)
    skewed_keys = frequent_keys.orderBy(F.desc("count"), key).take(_MAX_SKEWED_KEYS)
    return Link(key, row_id, heavy=[row[key] for row in skewed_keys])


def lookup(
    rows: DataFrame, parent: DataFrame, *keys: str | Link, null_safe: bool = False
) -> DataFrame:
    """Left join: add the parent's non-key columns, with nulls for unmatched rows."""
    return _join(rows, parent, keys, "left", null_safe)


def attach(
    rows: DataFrame, parent: DataFrame, *keys: str | Link, null_safe: bool = False
) -> DataFrame:
    """Inner join: add the parent's non-key columns and drop unmatched rows."""
    return _join(rows, parent, keys, "inner", null_safe)


def matching(rows: DataFrame, parent: DataFrame, *keys: str | Link) -> DataFrame:
    """Left semi join: return the rows with a matching parent, without duplicating them."""
    return _join(rows, parent, keys, "left_semi", null_safe=False)


def unmatched(rows: DataFrame, parent: DataFrame, *keys: str | Link) -> DataFrame:
    """Left anti join: return the rows with no matching parent."""
    return _join(rows, parent, keys, "left_anti", null_safe=False)


def shuffled(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast, regardless of size estimates."""
    return df.hint("merge")


def copartition(
    left: DataFrame, right: DataFrame, key: str, n_ids: int
) -> list[DataFrame]:
    """Co-partition two tables of about ``n_ids`` unique ids each so that their join does not spill.

    AQE cannot split the partitions of a full outer join, however large they get.
    """
    n_tasks = _estimate_sort_tasks(left.sparkSession, 2 * n_ids)
    return [df.repartition(n_tasks, key) if n_tasks else df for df in (left, right)]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def estimated_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate, which for a plain table scan is the total file size."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _estimate_sort_tasks(spark: SparkSession, rows: int) -> int | None:
    """Estimate the tasks needed to sort this many rows in memory, or None if one is enough."""
    n_tasks = -(-rows // _ROWS_PER_WRITE_TASK)
    return max(n_tasks, spark.sparkContext.defaultParallelism) if n_tasks > 1 else None


def _is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table fits within the session's broadcast threshold.

    Small compressed files can hold a lot of data, so the in-memory size is checked too.
    """
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    if estimated_bytes(table) * _SIZE_EXPANSION_FACTOR > threshold:
        return False
    var_length_cols = [
        name for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = F.lit((len(table.columns) + 1) * _WORD_BYTES).cast("long")
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in var_length_cols), fixed_bytes
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def _join(
    rows: DataFrame,
    parent: DataFrame,
    keys: Sequence[str | Link],
    how: str,
    null_safe: bool,
) -> DataFrame:
    match keys:
        case [Link(key, broadcast=True)]:
            return _equi_join(rows, F.broadcast(parent), [key], how, null_safe)
        case [Link(key, heavy=[], tasks=None)]:
            return _equi_join(rows, parent, [key], how, null_safe)
        case [Link() as link]:
            return _salted_join(rows, parent, link, how)
    return _equi_join(rows, parent, keys, how, null_safe, splittable=True)


def _salted_join(rows: DataFrame, parent: DataFrame, link: Link, how: str) -> DataFrame:
    """Join on the key and salt packed into one bigint, which sorts much faster than two columns.

    Packed values can collide, so the original keys are also compared, using ``BETWEEN`` so that
    Spark does not treat them as a second join key.
    """
    n_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_skewed = (
        f"coalesce({link.key}, 0) IN ({', '.join(map(str, link.heavy)) or 'NULL'})"
    )
    salted_key = F.expr(f"coalesce({link.key}, 0) ^ shiftleft(bigint(_salt), 40)")
    salt = F.expr(f"IF({is_skewed}, pmod(hash({link.row_id}), {n_salts}), 0)")
    exploded_salts = F.expr(f"explode(sequence(0, IF({is_skewed}, {n_salts - 1}, 0)))")
    rows = rows.withColumn("_salt", salt)
    if link.tasks:
        rows = rows.repartition(link.tasks, salted_key)
    rows = rows.withColumn("_packed", salted_key)
    parent = (
        parent.withColumn("_salt", exploded_salts)
        .withColumn("_parent_packed", salted_key)
        .withColumnRenamed(link.key, "_parent_key")
    )
    condition = F.expr(
        f"_packed = _parent_packed AND {link.key} BETWEEN _parent_key AND _parent_key"
    )
    return rows.join(parent, condition, how).drop(
        "_salt", "_packed", "_parent_packed", "_parent_key"
    )


def _equi_join(
    rows: DataFrame,
    parent: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    splittable: bool = False,
) -> DataFrame:
    parent_keys = {key: f"_parent_{key}" for key in keys}
    conditions = []
    for key, parent_key in parent_keys.items():
        left, right = (
            f"greatest({name}, {name})" if splittable else name
            for name in (key, parent_key)
        )
        if null_safe:
            conditions.append(f"{left} <=> {right}")
        else:
            conditions.append(f"{left} = {right} AND {key} IS NOT NULL")
    joined = rows.join(
        parent.withColumnsRenamed(parent_keys), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*parent_keys.values())
