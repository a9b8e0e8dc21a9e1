"""Classes for defining a table's columns, constraints and storage layout."""

from __future__ import annotations

from dataclasses import dataclass, replace

ID_TYPE = "bigint"
MONEY_TYPE = "decimal(19,4)"
TOTAL_TYPE = "decimal(29,4)"
BYTE_MAX = 255


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``max_length`` is measured in characters, and ``max_value`` is the upper bound of a numeric
    range starting at 0. ``parent`` makes the column a foreign key. A ``set_once`` column is
    written on insert and never updated.
    """

    name: str
    type: str
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    max_value: int | None = None
    parent: Table | None = None
    set_once: bool = False


@dataclass(frozen=True)
class Partition:
    """A directory partition level, defined by a column or a SQL expression over the columns.

    With ``gather``, rows are shuffled by partition value before writing, so that tasks do not
    write a small file into every partition. The shuffle is not worthwhile for writes that touch
    at most a few dozen partitions.
    """

    name: str
    expression: str | None = None
    gather: bool = True


@dataclass(frozen=True)
class Table:
    """A table definition. The primary key, if any, is the first column.

    ``evidence`` lists the input text columns that are quarantined with a rejected row.
    ``bookkeeping`` holds metadata columns that persist across rewrites but are hidden from readers.
    ``packed`` enables stronger compression. Spark chooses broadcast joins by file size, so use it
    for the largest tables, not for lookup tables. Updates to such a table may mask superseded
    rows (merge-on-read) instead of rewriting their files.
    """

    name: str
    fields: tuple[Field, ...]
    partitions: tuple[Partition, ...] = ()
    sort_by: tuple[str, ...] = ()
    evidence: tuple[str, ...] = ()
    bookkeeping: tuple[Field, ...] = ()
    packed: bool = False

    @property
    def with_bookkeeping(self) -> Table:
        """The same table with its metadata columns exposed, for jobs that read and write them."""
        return replace(self, fields=self.fields + self.bookkeeping, bookkeeping=())

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The column names, excluding the primary key."""
        return self.columns[1:]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def foreign_key(
    parent: Table, *, required: bool = False, set_once: bool = False
) -> Field:
    """Build a foreign key field that references, and is named after, the parent's primary key."""
    return Field(
        parent.key, ID_TYPE, required=required, parent=parent, set_once=set_once
    )
