"""Bitmap prefilters that avoid shuffling rows a join or aggregation would leave unchanged.

Most ids are unique, most order lines have a matching order, and updates touch few stored rows. A
``Sieve`` is a bitmap of the exceptions, similar to a Bloom filter, that Spark builds and
broadcasts. Only matching rows go through the join or aggregation; the rest skip the shuffle.

The filter has no false negatives, so results are exact. It is capped at 2^28 bits, and its false
positive rate rises as it fills. At worst every row matches and is shuffled, as without a prefilter.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.operators.joins import Link, estimated_bytes, matching, shuffled

# Session config key for the input size below which shuffling is cheaper than prefiltering.
MIN_BYTES_KEY = "spark.tallyhouse.sieve.minBytes"
_DEFAULT_MIN_BYTES = 8 << 20

# The bitmap has 2^22 cells of 64 bits, in pages of 16 cells. Empty pages are not stored.
_CELL_BITS = 22
_CELLS_PER_PAGE = 16

# Duplicates are detected in blocks of 2^4 consecutive ids.
_NEIGHBOUR_BITS = 4


def word_index_expr(number: str) -> str:
    """Build a SQL expression for the index of the 64-bit bitmap word that holds an integer."""
    return f"shiftright(bigint({number}), 6)"


def bit_mask_expr(number: str) -> str:
    """Build a SQL expression for a 64-bit mask with only this integer's bit set."""
    return f"shiftleft(1L, int({number} & 63))"


class Sieve:
    """A bitmap filter over ids, built from ``word`` and ``bits`` columns. Null counts as id 0."""

    def __init__(self, words: DataFrame):
        rotation = _rotation_expr("word")
        rotated_bits = f"shiftleft(bits, {rotation}) | shiftrightunsigned(bits, 64 - {rotation}) AS bits"
        cells = [
            f"bit_or(IF(cell % {_CELLS_PER_PAGE} = {i}, bits, 0L))"
            for i in range(_CELLS_PER_PAGE)
        ]
        self._pages = (
            words.selectExpr(f"{_cell_index_expr('word')} AS cell", rotated_bits)
            .groupBy(F.expr(f"cell DIV {_CELLS_PER_PAGE} AS _page"))
            .agg(F.expr(f"array({', '.join(cells)}) AS _cells"))
        )

    @classmethod
    def of(cls, ids: DataFrame, key: str) -> "Sieve":
        """Build a filter for the ids in the ``key`` column."""
        return cls(_words(ids, key))

    @classmethod
    def of_missing(cls, rows: DataFrame, parent: DataFrame, key: str) -> "Sieve":
        """Build a filter for the ids that are in ``rows`` but not in ``parent``."""
        parent_words = _words(parent.dropna(subset=[key]), key).withColumnRenamed(
            "bits", "known"
        )
        all_words = _words(rows, key).unionByName(
            parent_words, allowMissingColumns=True
        )
        missing_bits = F.expr("bit_or(bits) & ~coalesce(bit_or(known), 0L) AS bits")
        return cls(all_words.groupBy("word").agg(missing_bits).filter("bits <> 0"))

    @classmethod
    def of_repeated(cls, rows: DataFrame, key: str) -> "Sieve":
        """Build a filter for duplicate ids.

        Ids that occur twice cancel out under XOR. If single and double occurrences do not add up to
        a block's row count, some id occurs more often, and every id seen in the block is included.
        """
        seen = "bit_or(bits)"
        even = "bit_or(bits) & ~bit_xor(bits)"
        duplicate_bits = f"IF(count(*) = bit_count({seen}) + bit_count({even}), {even}, {seen}) AS bits"
        block_index = f"shiftright({_id(key)}, {_NEIGHBOUR_BITS}) AS neighbours"
        blocks = _words(rows, key, block_index).groupBy("word", "neighbours")
        return cls(blocks.agg(F.expr(duplicate_bits)).filter("bits <> 0"))

    def caught(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows that match the filter, possibly including false positives."""
        return self._probe(rows, key, "left_semi")

    def passed(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows that do not match the filter, the complement of ``caught``."""
        return self._probe(rows, key, "left_anti")

    def _probe(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        word_index = word_index_expr(_id(key))
        cell_index = _cell_index_expr(word_index)
        mask = bit_mask_expr(f"(({_id(key)} & 63) + {_rotation_expr(word_index)})")
        is_set = f"(_cells[int({cell_index} % {_CELLS_PER_PAGE})] & {mask}) <> 0"
        condition = F.expr(f"{cell_index} DIV {_CELLS_PER_PAGE} = _page AND {is_set}")
        return rows.join(F.broadcast(self._pages), condition, how)


def is_large(table: DataFrame) -> bool:
    """Return whether a table's files are large enough for prefiltering to pay off."""
    min_bytes = int(table.sparkSession.conf.get(MIN_BYTES_KEY, str(_DEFAULT_MIN_BYTES)))
    return estimated_bytes(table) > min_bytes


def should_prefilter(key: str, *tables: DataFrame) -> bool:
    """Return whether the key is an integer, broadcast joins are enabled and any table is large."""
    spark = tables[0].sparkSession
    return (
        all(isinstance(table.schema[key].dataType, IntegralType) for table in tables)
        and spark._jconf.autoBroadcastJoinThreshold() >= 0
        and any(map(is_large, tables))
    )


def near_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose key is in ``ids``, treating nulls as equal."""
    return Sieve.of(ids, key).caught(rows, key) if should_prefilter(key, rows) else rows


def with_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Semi join ``rows`` to ``ids``, prefiltering so that few unmatched rows are shuffled."""
    if not should_prefilter(key, rows, ids):
        return rows.join(ids.select(key), key, "left_semi")
    return (
        Sieve.of(ids, key)
        .caught(rows, key)
        .join(shuffled(ids.select(key)), key, "left_semi")
    )


def prefiltered_anti_join(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Anti join ``rows`` to ``ids``, prefiltering so that few unmatched rows are shuffled."""
    return _prefiltered_join(rows, ids, key, "left_anti")


def prefiltered_left_join(rows: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join ``rows`` to ``right``, prefiltering so that few unmatched rows are shuffled."""
    return _prefiltered_join(rows, right, key, "left")


def build_parent_filter(
    table: DataFrame, parent: DataFrame, link: Link
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that filters any subset of ``table`` to the rows with a matching parent.

    One bitmap holds the parent's ids and another the ids missing from it. Only rows that match
    both are ambiguous and need a join.
    """
    key = link.key
    if link.broadcast or not should_prefilter(key, table, parent):
        return lambda rows: matching(rows, parent, link)
    present = Sieve.of(parent, key)
    missing = Sieve.of_missing(table, parent, key)

    def filter_matching(rows: DataFrame) -> DataFrame:
        candidates = present.caught(rows.dropna(subset=[key]), key)
        verified = matching(
            missing.caught(candidates, key), shuffled(missing.caught(parent, key)), link
        )
        return missing.passed(candidates, key).unionByName(verified)

    return filter_matching


def _prefiltered_join(
    rows: DataFrame, right: DataFrame, key: str, how: str
) -> DataFrame:
    """Run a left or anti join, keeping rows that miss the bitmap filter without shuffling them."""
    if not should_prefilter(key, rows, right):
        return rows.join(right, key, how)
    bitmap = Sieve.of(right, key)
    joined = bitmap.caught(rows, key).join(shuffled(right), key, how)
    return joined.unionByName(bitmap.passed(rows, key), allowMissingColumns=True)


def _id(key: str) -> str:
    return f"coalesce(bigint({key}), 0L)"


def _words(rows: DataFrame, key: str, *extra_cols: str) -> DataFrame:
    return rows.selectExpr(
        f"{word_index_expr(_id(key))} AS word",
        f"{bit_mask_expr(_id(key))} AS bits",
        *extra_cols,
    )


def _cell_index_expr(word_index: str) -> str:
    """Hash a word index to a cell. Only words in different 2^22-word ranges can collide."""
    return f"(({word_index} ^ xxhash64(shiftright({word_index}, {_CELL_BITS}))) & {(1 << _CELL_BITS) - 1})"


def _rotation_expr(word_index: str) -> str:
    """Hash a word index to a bit rotation, so that ids with a common stride use all bits."""
    return f"(hash({word_index}) & 63)"
