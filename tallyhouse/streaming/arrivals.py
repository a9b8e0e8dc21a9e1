"""Join a micro-batch to large stored tables, pruning reads to the ids in the batch."""

from pyspark.sql import DataFrame

from tallyhouse.operators.id_ranges import build_id_range_filter
from tallyhouse.operators.joins import Link, plan_join
from tallyhouse.operators.versions import get_earliest_versions
from tallyhouse.schema.source import ORDER
from tallyhouse.schema.table import Partition
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.stored_table import StoredTable

_RANGE_COLUMN = "id_range"
_RANGE_BITS = 18
_NUM_RANGE_PARTITIONS = 256
_COMPACTION_THRESHOLD = 8


def partition_by_id_range(key: str) -> Partition:
    """Return the id range partition spec for a streaming state table.

    New ids are mostly close together, so a micro-batch touches few ranges. Ranges are assigned
    round-robin to a fixed number of partitions, so scattered ids cannot each create a folder.
    """
    return Partition(
        _RANGE_COLUMN,
        f"pmod(shiftright({key}, {_RANGE_BITS}), {_NUM_RANGE_PARTITIONS})",
    )


def filter_by_batch_ids(batch_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose id (the first column) appears in the micro-batch.

    A few id range predicates are pushed down to the scan so Parquet can skip data outside them.
    """
    key = df.columns[0]
    return df.filter(build_id_range_filter(batch_df, key)).join(
        batch_df.select(key).distinct(), key, "left_semi"
    )


def read_state_for_batch(batch_df: DataFrame, state: StoredTable) -> DataFrame:
    """Read the rows for the micro-batch's ids from a table that uses ``partition_by_id_range``.

    Only the partitions covering those ids are scanned.
    """
    key = state.table.key
    folders_by_range = state.folders_by(_RANGE_COLUMN)
    if not folders_by_range:
        return state.read([])
    partition_values = (
        batch_df.selectExpr(f"string({partition_by_id_range(key).expression})")
        .distinct()
        .collect()
    )
    state_df = state.read(
        [
            folder
            for (value,) in partition_values
            for folder in folders_by_range.get(value, [])
        ]
    )
    return state_df.join(batch_df.select(key).distinct(), key, "left_semi")


def compact_state(state: StoredTable) -> None:
    """Compact the folders of each id range partition once their count reaches the threshold.

    A folder larger than all smaller ones combined is skipped. A row is thus rewritten only when
    its folder roughly doubles, and a partition's folder count grows logarithmically with its size.
    """
    folders_to_compact = []
    for folders in state.folders_by(_RANGE_COLUMN).values():
        if len(folders) < _COMPACTION_THRESHOLD:
            continue
        sizes = {folder: state.bytes_in(folder) for folder in folders}
        while sizes and 2 * max(sizes.values()) > sum(sizes.values()):
            del sizes[max(sizes, key=sizes.get)]
        if len(sizes) >= _COMPACTION_THRESHOLD:
            folders_to_compact += sizes
    if folders_to_compact:
        state.append(
            state.read(folders_to_compact),
            replacing=folders_to_compact,
            progress=state.snapshot().progress,
        )


def get_new_records(batch_df: DataFrame, state: StoredTable) -> DataFrame:
    """Return the earliest version of each incoming id that is not yet in the state table."""
    key = state.table.key
    return get_earliest_versions(batch_df, key).join(
        read_state_for_batch(batch_df, state), key, "left_anti"
    )


def plan_order_join(batch_df: DataFrame, source: Extracts) -> Link:
    """Choose the strategy for joining incoming order lines to the source's orders."""
    return plan_join(batch_df, source.versions(ORDER)).for_copies()
