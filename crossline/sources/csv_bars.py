"""Bars from raw CSV files with the columns ``time,open,high,low,close,volume``.

Files are split into numbered lines, rather than given to Spark's CSV reader, because overlapping
files are resolved by line order and bad lines are reported by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline.functions.prices import finite_or_null
from crossline.functions.volumes import EXACT_TYPE, volume_to_bigint
from crossline.schemas import BAR_COLUMNS, PRICE_COLUMNS
from crossline.sources.texts import filter_without_pushdown

FILE_COLUMNS = ("time", "open", "high", "low", "close", "volume")
LONG_FILE_BYTES = 1_000_000

# Java regexes: \z matches only at the end of input, whereas $ also matches before a trailing newline.
_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"
_HEADER_OR_BLANK_PATTERN = rf"^\uFEFF?\s*+({' *, *'.join(FILE_COLUMNS)}\s*)?\z"
_FILE_NAME_PATTERN = r"^(.*?)(?:_(\d{1,18}))?\.csv\z"


def read_bar_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``<ticker>_<file_id>.csv`` files in a directory as ``file_id, ticker, content``.

    A higher ``file_id`` means the file arrived later; it defaults to 0 for ``<ticker>.csv``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(input_dir)
    )
    file_name = F.substring_index("path", "/", -1)
    file_id = F.regexp_extract(file_name, _FILE_NAME_PATTERN, 2).try_cast("long")
    return files.select(
        F.coalesce(file_id, F.lit(0)).alias("file_id"),
        F.regexp_extract(file_name, _FILE_NAME_PATTERN, 1).alias("ticker"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse every line into bar columns, with a 1-based ``line_no`` and a rejection ``reason``.

    ``reason`` is null for a valid line: one with six fields, a valid timestamp and a finite close.
    The other fields are null unless they are finite numbers.
    """
    fields = F.col("_fields")
    raw = {
        name: F.trim(F.get(fields, index)) for index, name in enumerate(FILE_COLUMNS)
    }
    reason = (
        F.when(F.col("_field_count") != len(FILE_COLUMNS), "wrong_field_count")
        .when(F.isnull("datetime"), "invalid_time")
        .when(F.isnull("close"), "invalid_close")
    )
    volume = volume_to_bigint(
        _parse_number(raw["volume"]), raw["volume"].try_cast(EXACT_TYPE)
    )
    return (
        _explode_lines(files)
        .withColumn("_fields", F.split("line", ","))
        .withColumns(
            {
                "line_no": F.col("_index") + 1,
                "_field_count": F.size(fields),
                "datetime": F.when(
                    raw["time"].rlike(_TIMESTAMP_PATTERN),
                    raw["time"].try_cast("timestamp_ntz"),
                ),
                **{
                    name: finite_or_null(_parse_number(raw[name]))
                    for name in PRICE_COLUMNS
                },
                "volume": volume,
            }
        )
        .select("file_id", "line_no", "line", *BAR_COLUMNS, reason.alias("reason"))
    )


def get_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the successfully parsed bars, with their ``file_id`` and ``line_no``."""
    return filter_without_pushdown(lines, F.isnull("reason")).drop("line", "reason")


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, excluding headers and blank lines."""
    is_invalid = F.isnotnull("reason") & ~F.col("line").rlike(_HEADER_OR_BLANK_PATTERN)
    return lines.where(is_invalid).select(
        "file_id", "ticker", "line_no", "line", "reason"
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode files into numbered lines, repartitioning lines from large files for parallel parsing."""
    text = F.replace("content", F.lit("\r\n"), F.lit("\n"))
    columns = [
        "file_id",
        "ticker",
        F.posexplode(F.split(text, "\n")).alias("_index", "line"),
    ]
    is_large_file = F.octet_length("content") > LONG_FILE_BYTES
    large_file_lines = (
        files.where(is_large_file).select(*columns).repartition("file_id", "_index")
    )
    return files.where(~is_large_file).select(*columns).union(large_file_lines)


def _parse_number(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
