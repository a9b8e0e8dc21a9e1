"""Read and write the calendar file: a header, then one CSV line per day, parsed by position."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import (
    reject_by_rules,
    reject_duplicates,
    build_value_rules,
)
from tallyhouse.schema.table import Field
from tallyhouse.schema.warehouse import DIM_DATE
from tallyhouse.storage.files import write_and_replace

# Valid field formats: ASCII digits for numbers, yyyy-MM-dd for dates, and non-empty strings.
_DIGITS_PATTERN = r"\A[0-9]+\z"
_TYPE_PATTERNS = {"date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "string": "(?s)."}


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write ``line_text`` in ``line_no`` order as UTF-8 text; nulls become empty lines."""
    lines_df.orderBy("line_no").selectExpr("coalesce(line_text, '')").write.text(path)


def write_calendar_file(dates_df: DataFrame, path: str) -> None:
    """Write date dimension rows to a single calendar file, overwriting any existing file."""
    header_df = dates_df.sparkSession.range(1).select(
        F.lit(-1), F.lit(",".join(DIM_DATE.columns))
    )
    lines_df = dates_df.select("date_id", F.concat_ws(",", *DIM_DATE.columns))
    numbered_df = header_df.union(lines_df).toDF("line_no", "line_text")

    def write(temp_path: str) -> str:
        numbered_df.repartition(1).sortWithinPartitions("line_no").drop(
            "line_no"
        ).write.text(temp_path)
        return "part-*"

    write_and_replace(dates_df.sparkSession, path, write)


def read_calendar_file(spark: SparkSession, path: str) -> DataFrame:
    """Parse non-header lines into typed rows, with ``line_text`` and any rejection ``reason``.

    The path is a file, or a directory of part files read in name order. The format does not
    support quoting or padding, so lines are split here rather than by the CSV reader. If
    multiple valid lines share an id or date, the first is accepted.
    """
    parsed_cols = [
        _parse_field(field, index) for index, field in enumerate(DIM_DATE.fields)
    ]
    # Use the inline generator so that fields are parsed once rather than by every rule.
    parsed_df = (
        _read_data_lines(spark, path)
        .withColumn("fields", F.split(F.regexp_replace("line_text", r"\r\z", ""), ","))
        .select("*", F.inline(F.array(F.struct(*parsed_cols))))
    )
    rules = {
        "wrong_field_count": f"size(fields) <> {len(parsed_cols)}",
        **build_value_rules(DIM_DATE),
    }
    validated_df = reject_duplicates(
        reject_by_rules(parsed_df, rules), ["date_id", "full_date"], order="position"
    )
    return validated_df.drop("fields", "position")


def _read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    raw_df = spark.read.schema("line_text string").text(path, lineSep="\n")
    lines_df = raw_df.selectExpr(
        "line_text",
        "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"
        " AS position",
    )
    return lines_df.filter(F.col("position") > lines_df.agg(F.min("position")).scalar())


def _parse_field(field: Field, index: int) -> Column:
    """Cast the field at ``index`` to its type, returning null if missing, empty or malformed."""
    raw_expr = f"get(fields, {index})"
    pattern = _TYPE_PATTERNS.get(field.type, _DIGITS_PATTERN)
    value = F.expr(
        f"IF({raw_expr} RLIKE r'{pattern}', try_cast({raw_expr} AS {field.type}), NULL)"
    )
    return value.alias(field.name)
