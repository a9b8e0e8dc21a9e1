"""A size-bounded Bloom filter for dropping non-matching rows before a join's shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is capped at 32 MB. Each member sets four bits in one 64-bit cell.
_MAX_CELLS = 1 << 22
_CELLS_PER_MEMBER = 4
_BIT_SHIFTS = (40, 46, 52, 58)


class BloomFilter:
    """A broadcast Bloom filter built from a single-column DataFrame of 64-bit hashes.

    The false positive rate rises once the filter reaches its size cap.
    """

    def __init__(self, members: DataFrame):
        num_cells = min(
            1 << (members.count() * _CELLS_PER_MEMBER).bit_length(), _MAX_CELLS
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(member, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        by_cell = members.toDF("member").groupBy(
            F.expr(f"member & {num_cells - 1} AS cell")
        )
        nonzero_cells = by_cell.agg(F.expr(f"bit_or({bitmask_sql}) AS bits")).toArrow()
        cells = np.zeros(num_cells, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        self._cells = members.sparkSession.sparkContext.broadcast(cells)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that might be in the filter."""
        cells = self._cells.value
        cell_bits = cells.take(hashes & (len(cells) - 1))
        indices = np.flatnonzero(cell_bits)
        for shift in _BIT_SHIFTS:
            indices = indices[
                cell_bits[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices

    def may_hold(self, hash_col: Column) -> Column:
        """Return a boolean column indicating whether the filter might contain each hash."""

        @F.arrow_udf("boolean")
        def might_contain_udf(hashes: pa.Array) -> pa.Array:
            mask = np.zeros(len(hashes), bool)
            mask[self.passing(hashes.to_numpy())] = True
            return pa.array(mask)

        return might_contain_udf(hash_col)
