"""A Parquet table with atomic commits.

Plain Parquet cannot be updated, and overwriting it in place loses rows if a job fails midway.
Every change is therefore written to new folders, and a small numbered commit file, published last,
lists the folders that make up the table and its quarantine:

    fact_sales/write=<id>/order_year=2016/outcome=inserted/part-*.parquet
    fact_sales/write=<id>/order_year=2016/outcome=rejected/part-*.parquet
    fact_sales/_hidden/<id>/part-*.parquet
    fact_sales/_commits/0000000007.json

An update rewrites only the files containing changed rows; their folder is then listed file by file.
In a large packed table, a few scattered changes would rewrite every file. In that case the commit
references a deletion vector of superseded rows instead, until the vector exceeds its size limits.

Uncommitted data is ignored, so a failed job can simply be rerun. Commits never delete files, so
previously read DataFrames remain valid. A table supports only one writer at a time.
"""

import json
import logging
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import conform_to_schema
from tallyhouse.operators.id_ranges import build_id_range_filter
from tallyhouse.operators.joins import shuffled
from tallyhouse.operators.sieves import (
    near_ids,
    with_ids,
    prefiltered_anti_join,
    should_prefilter,
)
from tallyhouse.schema.table import Table
from tallyhouse.session import run_concurrently
from tallyhouse.storage import hidden_rows
from tallyhouse.storage.files import Folder

_log = logging.getLogger(__name__)

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each partition is salted across a few of many shuffle buckets, which Spark then splits or
# coalesces by size.
_NUM_SALTS = 4
_NUM_BUCKETS = 1024

# The Parquet v2 writer delta-encodes ascending ids.
COMPRESSED_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Keep rewritten files small. If they were merged, the next update would have to rewrite and sort
# all of their rows.
_REWRITE_OPTIONS = {"maxRecordsPerFile": 100_000}

# Location of the deletion vectors. A view needs a file there even when no rows are deleted.
_DELETION_VECTOR_DIR = "_hidden"
_EMPTY_DELETION_VECTOR = f"{_DELETION_VECTOR_DIR}/none"


class ConstraintViolationError(Exception):
    """Raised when a load violates a hard constraint. The table's rows are left unchanged."""


@dataclass(frozen=True)
class Snapshot:
    """A table's state at one commit. ``progress`` is a derived table's offset in its input.

    ``hidden`` is the folder of the deletion vector, which marks the superseded rows in ``folders``.
    """

    number: int = 0
    folders: Sequence[str] = ()
    quarantine: Sequence[str] = ()
    progress: int | None = None
    hidden: str | None = None


@dataclass
class StoredTable:
    """A table and its quarantine of rejected rows. See ``Warehouse`` for the settings."""

    spark: SparkSession
    path: str
    table: Table
    run: str
    strict: bool = False
    after_write: Callable[[Table], None] | None = None
    rejects_per_run: bool = False
    own_writes: set[str] = field(default_factory=set, repr=False)

    def __post_init__(self):
        self._files = Folder(self.spark, self.path)
        self._levels = [partition.name for partition in self.table.partitions]
        self._whole = self.table.with_bookkeeping
        # A row's file path relative to the table: write id, partition columns, outcome, file name.
        self._file = (
            f"substring_index(_metadata.file_path, '/', {-len(self._levels) - 3})"
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the given snapshot, or the latest by default. Version 0 precedes the first write."""
        pattern = "*" if version is None else f"{version:010d}"
        commit_file = self._files.last(f"_commits/{pattern}.json")
        return (
            Snapshot(**json.loads(self._files.read_text(commit_file)))
            if commit_file
            else Snapshot()
        )

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given folders."""
        snapshot = self.snapshot() if folders is None else self._part(folders)
        return (
            self._visible(snapshot).select(*self.table.columns)
            if snapshot.folders
            else self._read([])
        )

    def read_with_files(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, including the bookkeeping columns and ``stored_file``."""
        if not folders:
            return self._completed(self._read([], "stored_file"), "stored_file")
        df = self._visible(self._part(folders), f"{self._file} AS stored_file")
        return df.select(*self._whole.columns, "stored_file")

    def reading_query(self) -> str:
        """Build a plain Spark SQL query that reads the latest snapshot each time it runs."""
        if not (base := self.snapshot()).folders:
            self._publish(base, folders=self._write_no_rows())
        committed_paths_sql = (
            "SELECT explode(folders) FROM (SELECT max_by(folders, number) AS folders"
            f" FROM json.`{self.path}/_commits/[0-9]*.json`)"
        )
        folder_expr = f"substring_index({self._file}, '/', {len(self._levels) + 2})"
        columns = ", ".join(self.table.columns)
        from_clause = (
            f"FROM parquet.`{self.path}` WHERE outcome IN ('stored', 'inserted', 'changed')"
            f" AND ({folder_expr} IN ({committed_paths_sql}) OR {self._file} IN ({committed_paths_sql}))"
        )
        if not self.table.packed:
            return f"SELECT {columns} {from_clause}"
        if not self._files.holds(_EMPTY_DELETION_VECTOR):
            self._hidden(None).write.parquet(f"{self.path}/{_EMPTY_DELETION_VECTOR}")
        deletion_vector_sql = (
            f"SELECT * FROM parquet.`{self.path}/{_DELETION_VECTOR_DIR}/*`"
            " WHERE substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2) ="
            " (SELECT max_by(get_json_object(value, '$.hidden'), _metadata.file_name)"
            f" FROM text.`{self.path}/_commits/[0-9]*.json`)"
        )
        return (
            f"SELECT /*+ BROADCAST(hidden) */ {columns} FROM (SELECT {columns}, write {from_clause})"
            f" LEFT ANTI JOIN ({deletion_vector_sql}) hidden ON {hidden_rows.build_deletion_condition(self.table.key)}"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected rows with their ``reason`` and ``run``."""
        return self._read(
            self.snapshot().quarantine, *self.table.evidence, "reason", "run"
        )

    def stored_columns(self) -> list[str]:
        """Return the columns in the data files' physical schema, excluding internal columns."""
        paths = [f"{self.path}/{folder}" for folder in self.snapshot().folders]
        if not paths:
            return []
        physical_columns = (
            self.spark.read.option("basePath", self.path).parquet(*paths).columns
        )
        derived_columns = [
            partition.name
            for partition in self.table.partitions
            if partition.expression
        ]
        internal_columns = {
            "write",
            "outcome",
            "reason",
            "run",
            "stored_file",
            *derived_columns,
            *self.table.evidence,
        }
        internal_columns |= {column.name for column in self.table.bookkeeping}
        return [name for name in physical_columns if name not in internal_columns]

    def folders_by(self, partition_column: str) -> dict[str | None, list[str]]:
        """Group the table's folders by the value of a partition column."""
        return _group_by_partition(self.snapshot().folders, partition_column)

    def files_holding(
        self, ids: DataFrame, filter_fn: Callable = with_ids
    ) -> list[str]:
        """Return the files containing any of the ids. ``near_ids`` may add false positives.

        Only the id column is read, and only from row groups that overlap the id ranges.
        """
        if not (folders := self.snapshot().folders):
            return []
        key = self.table.key
        candidates_df = self.read_with_files(folders).filter(
            build_id_range_filter(ids, key)
        )
        return _collect_file_names(filter_fn(candidates_df, ids, key))

    def bytes_in(self, folder: str) -> int:
        """Return the total size in bytes of the data files in a folder."""
        return sum(self._files.sizes(f"{folder}/*.parquet").values())

    def data_files(self) -> dict[str, int]:
        """Return file sizes in bytes by path, including unused files but not the quarantine."""
        quarantine = set(self.snapshot().quarantine)
        sizes = self._files.sizes(f"{self._folder('*', '*', '*')}/*.parquet")
        return {
            f"{self.path}/{file}": size
            for file, size in sizes.items()
            if _get_folder_name(file) not in quarantine
        }

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted folders and files, for manual cleanup."""
        return [f"{self.path}/{path}" for path in self._unused()]

    def free_space(self) -> None:
        """Delete the unused folders and files that belong to ``own_writes``.

        This invalidates DataFrames that were read before the table's latest commit.
        """
        for path in self._unused():
            write_folder = (
                path
                if path.startswith(_DELETION_VECTOR_DIR)
                else path.partition("/")[0]
            )
            if f"{self.path}/{write_folder}" in self.own_writes:
                self._files.remove(path)

    def create(self) -> None:
        """Create or reset the table, leaving both it and its quarantine empty."""
        self._publish(Snapshot(self.snapshot().number), folders=self._write_no_rows())

    def append(
        self, df: DataFrame, replacing: Sequence[str] = (), progress: int | None = None
    ) -> None:
        """Append rows, dropping any folders in ``replacing`` in the same commit."""
        base = self.snapshot()
        folders = _exclude_folders(base.folders, replacing) + self._write_rows(df)
        self._publish(base, folders=folders, progress=progress)

    def overwrite(
        self, df: DataFrame, progress: int | None = None, gather: bool = True, **options
    ) -> None:
        """Replace all rows. ``gather=False`` skips the shuffle for already partitioned data.

        ``options`` are passed to Spark's Parquet writer.
        """
        base = self.snapshot()
        if self._levels:
            folders = self._write_rows(df, gather, **options) or self._write_no_rows()
        else:
            folders = self._write_one_folder(df, **options)
        self._publish(base, folders=folders, progress=progress, hidden=None)

    def replace_rows(self, ids: DataFrame, df: DataFrame) -> None:
        """Delete the rows with the given ids and insert ``df``, rewriting only the affected files."""
        remaining = self._leaving_out(self.snapshot(), self.files_holding(ids), ids)
        self._publish(remaining, folders=[*remaining.folders, *self._write_rows(df)])

    def set_aside(self, rejected_df: DataFrame) -> bool:
        """Quarantine rows, which must have a ``reason``, and return whether there were any."""
        base = self.snapshot()
        per_run = self.rejects_per_run or "run" in rejected_df.columns
        df = rejected_df.withColumn("outcome", F.lit("rejected"))
        written_folders = self._folders_of(self._write_checked(df))
        if new_quarantine := self._new_rejects(
            written_folders, base.quarantine, per_run
        ):
            self._publish(base, quarantine=[*base.quarantine, *new_quarantine])
        return bool(written_folders)

    def merge(self, df: DataFrame, clear_quarantine: bool = False) -> DataFrame:
        """Apply each row's ``outcome`` and return the rows as read back from storage.

        A single write partitions the rows by outcome: 'inserted' rows go to the table and
        'rejected' rows to its quarantine. A 'changed' row replaces its previous version in
        ``stored_file``, through either the deletion vector or a file rewrite. For any other
        outcome only the id is recorded.
        """
        if self.strict and self.set_aside(df.filter("outcome = 'rejected'")):
            raise ConstraintViolationError(
                f"rows were rejected; see the quarantine of {self.table.name}"
            )
        base = self.snapshot()
        needs_values = F.col("outcome").isin("inserted", "changed", "rejected")
        values = {
            name: F.when(needs_values, F.col(name)) for name in self._whole.attributes
        }
        write_id = self._write_checked(df.withColumns(values))
        folders_by_outcome = _group_by_partition(self._folders_of(write_id), "outcome")

        existing_quarantine = [] if clear_quarantine else list(base.quarantine)
        remaining, new_quarantine = run_concurrently(
            self.spark,
            lambda: self._without_replaced(base, folders_by_outcome.get("changed", [])),
            lambda: self._new_rejects(
                folders_by_outcome.get("rejected", []),
                existing_quarantine,
                self.rejects_per_run,
            ),
        )
        folders = [
            *remaining.folders,
            *folders_by_outcome.get("changed", []),
            *folders_by_outcome.get("inserted", []),
        ]
        if (folders, existing_quarantine + new_quarantine) != (
            base.folders,
            base.quarantine,
        ) or not base.number:
            self._publish(
                remaining,
                folders=folders,
                quarantine=existing_quarantine + new_quarantine,
            )
        return self._read(
            [f"write={write_id}"] if folders_by_outcome else [], "outcome", "reason"
        )

    def _without_replaced(self, base: Snapshot, changed_folders: list[str]) -> Snapshot:
        """Return a snapshot without the rows superseded by those in ``changed_folders``."""
        if not changed_folders:
            return base
        key = self.table.key
        updates_df = self._scan(changed_folders, "stored_file")
        files = _collect_file_names(updates_df)
        if self.table.packed and should_prefilter(key, self._scan(files)):
            deletion_vector = hidden_rows.extend_deletion_vector(
                self._hidden(base.hidden), updates_df, key
            )
            if hidden_rows.is_within_size_limits(
                deletion_vector, self._scan(base.folders).count()
            ):
                folder = f"{_DELETION_VECTOR_DIR}/{time.time_ns()}"
                self.own_writes.add(f"{self.path}/{folder}")
                deletion_vector.write.parquet(f"{self.path}/{folder}")
                return replace(base, hidden=folder)
        return self._leaving_out(base, files, updates_df)

    def _leaving_out(
        self, base: Snapshot, files: Sequence[str], ids: DataFrame
    ) -> Snapshot:
        """Rewrite ``files`` without the given ids and return the resulting snapshot.

        Files with rows in the deletion vector are also rewritten, and the vector is cleared.
        """
        if not files:
            return base
        if base.hidden:
            existing_df = self._scan(base.folders).selectExpr(
                "*", f"{self._file} AS stored_file"
            )
            files = sorted(
                {
                    *files,
                    *_collect_file_names(
                        self._join_hidden(existing_df, base, "left_semi")
                    ),
                }
            )
        retained_df = prefiltered_anti_join(
            self._visible(replace(base, folders=files)), ids, self.table.key
        )
        rewritten_folders = self._write_rows(
            retained_df, gather=False, **_REWRITE_OPTIONS
        )
        partial_folders = sorted(set(map(_get_folder_name, files)) & set(base.folders))
        folders = _exclude_folders(
            [*base.folders, *self._files_in(partial_folders), *rewritten_folders],
            [*partial_folders, *files],
        )
        return replace(base, folders=folders, hidden=None)

    def _part(self, folders: Sequence[str]) -> Snapshot:
        """Return a snapshot of the given folders with the current deletion vector."""
        vector_folder = (
            self.snapshot().hidden if folders and self.table.packed else None
        )
        return Snapshot(folders=folders, hidden=vector_folder)

    def _visible(self, snapshot: Snapshot, *extra_exprs: str) -> DataFrame:
        df = self._scan(snapshot.folders)
        df = df.selectExpr("*", *extra_exprs) if extra_exprs else df
        return self._join_hidden(df, snapshot, "left_anti") if snapshot.hidden else df

    def _join_hidden(self, df: DataFrame, snapshot: Snapshot, how: str) -> DataFrame:
        is_deleted = F.expr(hidden_rows.build_deletion_condition(self.table.key))
        return df.join(F.broadcast(self._hidden(snapshot.hidden)), is_deleted, how)

    def _hidden(self, folder: str | None) -> DataFrame:
        paths = [f"{self.path}/{folder}"] if folder else []
        return self.spark.read.schema(hidden_rows.SCHEMA).parquet(*paths)

    def _new_rejects(
        self,
        written_folders: list[str],
        existing_quarantine: Sequence[str],
        per_run: bool,
    ) -> list[str]:
        """Deduplicate written rejects against the quarantine and return the folders of new ones."""
        if not written_folders or not existing_quarantine:
            return written_folders
        dedup_columns = [
            *self._whole.columns,
            *self.table.evidence,
            "reason",
            *["run"] * per_run,
        ]
        new_df, existing_df = (
            self._scan(folders, *self.table.evidence, "reason", "run").withColumn(
                "entry", F.struct(*dedup_columns)
            )
            for folders in (written_folders, existing_quarantine)
        )
        existing_entries_df = shuffled(
            near_ids(existing_df, new_df, self.table.key).select("entry")
        )
        return self._folders_of(
            self._write_checked(new_df.join(existing_entries_df, "entry", "anti"))
        )

    def _unused(self) -> list[str]:
        snapshot = self.snapshot()
        committed_paths = {*snapshot.folders, *snapshot.quarantine}
        partial_folders = _exclude_folders(
            map(_get_folder_name, committed_paths), committed_paths
        )
        stale_vectors = [
            path
            for path in self._files.glob(f"{_DELETION_VECTOR_DIR}/[0-9]*")
            if path != snapshot.hidden
        ]
        candidate_paths = [
            *self._folders_of("*"),
            *self._files_in(partial_folders),
            *stale_vectors,
        ]
        return _exclude_folders(candidate_paths, [*committed_paths, *partial_folders])

    def _files_in(self, folders: Iterable[str]) -> list[str]:
        return [
            file
            for folder in folders
            for file in self._files.glob(f"{folder}/*.parquet")
        ]

    def _completed(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Conform rows to the storage schema, filling missing bookkeeping columns with nulls."""
        missing_columns = {column.name for column in self.table.bookkeeping} - set(
            df.columns
        )
        return conform_to_schema(
            df.withColumns(dict.fromkeys(missing_columns, F.lit(None))),
            self._whole,
            *extra_exprs,
        )

    def _scan(self, folders: Sequence[str], *extra_columns: str) -> DataFrame:
        schema = ", ".join(
            [self._whole.ddl, *[f"{name} string" for name in extra_columns]]
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _read(self, folders: Sequence[str], *extra_columns: str) -> DataFrame:
        if folders:
            return self._scan(folders, *extra_columns).selectExpr(
                *self.table.columns, *extra_columns
            )
        columns = [
            f"CAST(NULL AS {column.type}) AS {column.name}"
            for column in self.table.fields
        ]
        columns += [f"string(NULL) AS {name}" for name in extra_columns]
        return self.spark.sql(f"SELECT {', '.join(columns)} WHERE false")

    def _write_no_rows(self) -> list[str]:
        """Write an empty Parquet file so that an empty table still has a schema."""
        folder = self._folder(self._new_write(), _NULL_PARTITION, "stored")
        self.read([]).write.parquet(f"{self.path}/{folder}")
        return [folder]

    def _write_rows(self, df: DataFrame, gather: bool = True, **options) -> list[str]:
        output_df = self._completed(df, "'stored' AS outcome")
        return self._folders_of(self._write(output_df, gather, **options))

    def _write_one_folder(self, df: DataFrame, **options) -> list[str]:
        """Write an unpartitioned table to one folder, with an empty file if there are no rows.

        The folder is named explicitly because ``partitionBy`` would make Spark sort each task's
        rows by the constant outcome, spilling to disk for large tasks.
        """
        folder = self._folder(self._new_write(), _NULL_PARTITION, "stored")
        self._save(self._completed(df), folder, [], **options)
        return [folder]

    def _write_checked(self, validated_df: DataFrame) -> int:
        if "run" not in validated_df.columns:
            validated_df = validated_df.withColumn("run", F.lit(self.run))
        extra_columns = [*self.table.evidence, "reason", "run", "outcome"]
        extra_columns += ["stored_file"] * ("stored_file" in validated_df.columns)
        return self._write(self._completed(validated_df, *extra_columns))

    def _new_write(self) -> int:
        write_id = time.time_ns()
        self.own_writes.add(f"{self.path}/write={write_id}")
        return write_id

    def _write(self, df: DataFrame, gather: bool = True, **options) -> int:
        """Write rows to new folders by partition and outcome, and return the write id.

        Rebalancing evens out file sizes by splitting large partitions across tasks.
        Derived partition columns are null for rejected rows, whose values may be invalid.
        """
        write_id = self._new_write()
        for partition in self.table.partitions:
            if partition.expression:
                value = F.expr(
                    f"IF(outcome = 'rejected', NULL, {partition.expression})"
                )
                df = df.withColumn(partition.name, value)
        if gather and any(partition.gather for partition in self.table.partitions):
            salted_df = df.withColumn(
                "salt", F.expr(f"pmod(hash({self.table.key}), {_NUM_SALTS})")
            )
            df = salted_df.hint("rebalance", _NUM_BUCKETS, *self._levels, "salt").drop(
                "salt"
            )
        self._save(df, f"write={write_id}", [*self._levels, "outcome"], **options)
        return write_id

    def _save(
        self, df: DataFrame, folder: str, levels: Sequence[str], **options
    ) -> None:
        if self.table.sort_by:
            df = df.sortWithinPartitions(*levels, *self.table.sort_by, self.table.key)
        if self.table.packed:
            options |= COMPRESSED_WRITE_OPTIONS
        df.write.options(**options).partitionBy(*levels).parquet(
            f"{self.path}/{folder}"
        )
        if self.after_write:
            self.after_write(self.table)

    def _folder(self, write_id: int | str, partition_value: str, outcome: str) -> str:
        segments = [f"{column}={partition_value}" for column in self._levels]
        return "/".join([f"write={write_id}", *segments, f"outcome={outcome}"])

    def _folders_of(self, write_id: int | str) -> list[str]:
        return self._files.glob(self._folder(write_id, "*", "*"))

    def _publish(self, base: Snapshot, **changes) -> None:
        commit = replace(base, number=base.number + 1, **changes)
        self._files.publish_text(
            f"_commits/{commit.number:010d}.json", json.dumps(asdict(commit))
        )
        _log.info("%s: commit %d by run %s", self.table.name, commit.number, self.run)


def _collect_file_names(df: DataFrame) -> list[str]:
    return sorted(file for (file,) in df.select("stored_file").distinct().collect())


def _get_folder_name(name: str) -> str:
    """Return the parent folder of a Parquet file. Folder paths are returned unchanged."""
    return name.rpartition("/")[0] if name.endswith(".parquet") else name


def _parse_partition_value(folder: str, partition_column: str) -> str | None:
    value = dict(segment.split("=") for segment in _get_folder_name(folder).split("/"))[
        partition_column
    ]
    return None if value == _NULL_PARTITION else value


def _group_by_partition(
    folders: Iterable[str], partition_column: str
) -> dict[str | None, list[str]]:
    groups: dict[str | None, list[str]] = {}
    for folder in folders:
        groups.setdefault(_parse_partition_value(folder, partition_column), []).append(
            folder
        )
    return groups


def _exclude_folders(folders: Iterable[str], excluded: Iterable[str]) -> list[str]:
    return sorted(set(folders) - set(excluded))
