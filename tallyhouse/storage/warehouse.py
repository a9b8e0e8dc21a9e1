"""A collection of stored tables under one root folder."""

from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.constraints import Parents
from tallyhouse.schema.table import Table
from tallyhouse.schema.warehouse import FACT_SALES, WAREHOUSE_TABLES
from tallyhouse.session import map_concurrently, make_scratch_path
from tallyhouse.storage.stored_table import StoredTable


@dataclass
class Warehouse:
    """The tables under ``root``, which defaults to a new scratch folder.

    Rejected rows are tagged with ``run``, which defaults to this instance's creation time. They are
    deduplicated against the quarantine, or only within each run if ``rejects_per_run`` is set.
    ``own_writes`` tracks the paths written through this instance, the only ones it may delete.

    A ``strict`` warehouse fails a table's entire load if any row is rejected. ``after_write`` is
    called after rows are written but before they are committed, and may raise to abort the commit.
    """

    spark: SparkSession
    root: str | None = None
    _: KW_ONLY
    run: str | None = None
    strict: bool = False
    after_write: Callable[[Table], None] | None = None
    rejects_per_run: bool = False
    own_writes: set[str] = field(default_factory=set, repr=False)

    def __post_init__(self):
        self.root = (self.root or make_scratch_path(self.spark)).rstrip("/")
        self.run = self.run or datetime.now(UTC).isoformat(timespec="seconds")

    def __getitem__(self, table: Table) -> StoredTable:
        path = f"{self.root}/{table.name}"
        settings = (
            self.run,
            self.strict,
            self.after_write,
            self.rejects_per_run,
            self.own_writes,
        )
        return StoredTable(self.spark, path, table, *settings)

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        return self[table].read()

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and return its rows as read back from storage."""
        stored_table = self[table]
        stored_table.overwrite(df)
        return stored_table.read()

    def parents(self, table: Table, *columns: str) -> Parents:
        """Read the parent table of each foreign key, optionally limited to ``columns``."""
        foreign_keys = [
            key for key in table.foreign_keys if not columns or key.name in columns
        ]
        return {key.name: self.read(key.parent) for key in foreign_keys}

    def require_sales(self) -> None:
        """Raise if the sales fact table is missing, so a mistyped root is not treated as empty."""
        if not self[FACT_SALES].snapshot().number:
            raise FileNotFoundError(f"there is no warehouse at {self.root}")

    def create_tables(self, reset: bool = False) -> None:
        """Create missing tables. Existing tables are truncated only if ``reset`` is set."""
        tables = [self[table] for table in WAREHOUSE_TABLES]
        tables_to_create = [
            table for table in tables if reset or not table.snapshot().number
        ]
        map_concurrently(self.spark, StoredTable.create, tables_to_create)
