"""A parallel reader for CSV files with headers, using the same rules for multiline records.

Records end at LF or CRLF, and blank records are skipped. A field is quoted only if it starts with a
quote. Inside a quoted field, quotes are escaped by doubling and everything else, including line
breaks, is preserved.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.errors import MissingColumnsError
from kerbline.functions.rows import evaluate_once
from kerbline.scratch import materialize
from kerbline.toolkit import sequences
from kerbline.toolkit.sequences import MergeableAggregate, max_aggregate, total

_QUOTED = r'"(?:[^"]++|"")*+'
_ENDS_IN_A_QUOTED_CELL = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'
_ROWS_PER_PARTITION = 1 << 33


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of part files with the same header, as string columns."""
    row_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    text_df = spark.read.text(path, lineSep="\n")
    # A split of n bytes has at most n + 1 lines, so positions increase monotonically within a file.
    lines = text_df.select(
        F.col("_metadata.file_path").alias("file"),
        (2 * F.col("_metadata.file_block_start") + row_index).alias("position"),
        "value",
    )
    is_nonblank = F.col("value").rlike(r"\S")
    if (first_row := text_df.filter(is_nonblank).first()) is None:
        raise MissingColumnsError(f"{path} has no header")
    header = first_row.value.removesuffix("\r")
    is_header = F.col("value").isin(header, f"{header}\r")

    file_stats = lines.groupBy("file").agg(
        F.bool_or(is_header).alias("headed"),
        F.bool_or(_ends_in_quoted_cell(F.col("value"))).alias("spanning"),
        F.max("position").alias("last"),
    )
    overall_stats = file_stats.agg(
        F.bool_and("headed"), F.bool_or("spanning"), F.max("last")
    )
    headers_match, multiline, max_pos = overall_stats.first()
    if not headers_match:
        raise MissingColumnsError(f"the parts of {path} have different headers")
    records = (
        _merge_multiline_records(lines, max_pos < sequences.BLOCK)
        if multiline
        else text_df
    )

    column_names = next(csv.reader([header]))
    record = F.left(
        "value", F.length("value") - F.col("value").endswith("\r").cast("int")
    )
    schema = ", ".join(f"cell_{index} string" for index in range(len(column_names)))
    fields = evaluate_once(F.from_csv(record, schema, {"escape": '"'}))
    return (
        records.filter(is_nonblank & ~is_header)
        .select(fields)
        .select("col.*")
        .toDF(*column_names)
    )


def _ends_in_quoted_cell(line: Column) -> Column:
    return line.contains('"') & line.rlike(_ENDS_IN_A_QUOTED_CELL)


def _merge_multiline_records(lines: DataFrame, small_files: bool) -> DataFrame:
    """Reassemble records that span multiple lines.

    Each line preserves the "inside a quoted field" parser state, toggles it, or resets it to a
    fixed value. The state before a line is derived from the last reset and the toggles since.
    """

    def add_running_aggs(df: DataFrame, **aggs: MergeableAggregate) -> DataFrame:
        df = df if small_files else materialize(df)
        return sequences.with_running_aggregates(
            df, ["file"], "position", aggs, short_keys=small_files
        )

    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    lines = lines.withColumns(
        {
            "from_outside": _ends_in_quoted_cell(F.col("value")),
            "from_inside": _ends_in_quoted_cell(F.concat(F.lit('"'), "value")),
        }
    )
    lines = add_running_aggs(
        lines, flips=total((from_outside & ~from_inside).cast("int"))
    )
    is_toggled = F.coalesce("flips", F.lit(0)) % 2 == 1
    reset = F.struct("position", (from_outside != is_toggled).alias("inside"))
    lines = add_running_aggs(
        lines, settled=max_aggregate(F.when(from_outside == from_inside, reset))
    )
    record_start = F.when(
        F.col("settled.inside").eqNullSafe(True) == is_toggled, F.col("position")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", "value")))["value"]
    return (
        add_running_aggs(lines, opened=max_aggregate(record_start))
        .groupBy("file", F.coalesce(record_start, "opened"))
        .agg(F.array_join(sorted_lines, "\n").alias("value"))
    )
