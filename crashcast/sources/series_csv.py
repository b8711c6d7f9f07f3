"""Parse uploaded CSV files of daily counts with the header ds,y.

Spark's CSV reader provides no line numbers and tolerates padding and stray quotes, so lines are split
and validated here. Malformed lines are flagged without failing the file or the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from crashcast.operators.partitioning import (
    repartition_by,
    repartition_small_scan,
    with_column_evaluated_once,
)

SERIES_SCHEMA = StructType(
    [StructField("ds", DateType()), StructField("y", LongType())]
)

Transform = Callable[[DataFrame], DataFrame]

# Files larger than LARGE_FILE_BYTES are split into chunks of PIECE_LINES lines.
LARGE_FILE_BYTES = 2**20
PIECE_LINES = 20_000

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_COUNT_PATTERN = r"(?:-?\d++)?"
# A date followed by an optional integer. Either field may be double-quoted.
_LINE_PATTERN = rf'\A(?:{_DATE_PATTERN}|"{_DATE_PATTERN}"),(?:{_COUNT_PATTERN}|"{_COUNT_PATTERN}")\z'


def read_series_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV file as one row of file_id, file_name and content. The ID is a hash of the path."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    name = F.col("_metadata.file_path")
    return files.select(
        F.xxhash64(name).alias("file_id"),
        name.alias("file_name"),
        F.col("value").alias("content"),
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into file_id, line_no, well_formed, ds and y."""
    small_files, large_files = _split_by_size(files)
    return _parse_fields(
        _explode_lines(repartition_small_scan(small_files)).union(
            _explode_lines_chunked(large_files)
        )
    )


def observations(files: DataFrame) -> DataFrame:
    """Return the well-formed lines with a non-null y, scanning the files once."""
    return _parse_observations(_explode_lines_chunked(files))


def transform_per_file(
    files: DataFrame, transform: Transform, large_transform: Transform | None = None
) -> DataFrame:
    """Apply a transform that groups by file_id to the `observations`, choosing the plan by file size.

    Small files (up to about 80,000 observations) are shuffled as single compact rows, so grouping needs no
    further shuffle. Large files are repartitioned in chunks and use `large_transform` if provided.
    """
    small_files, large_files = _split_by_size(files)
    result = transform(
        _parse_observations(_explode_lines(repartition_by(small_files, "file_id")))
    )
    return (
        result.union((large_transform or transform)(observations(large_files)))
        if large_files.count()
        else result
    )


def _split_by_size(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_large = F.octet_length("content") > LARGE_FILE_BYTES
    return files.filter(~is_large), files.filter(is_large)


def _parse_observations(lines: DataFrame) -> DataFrame:
    return _parse_fields(lines).filter(F.col("y").isNotNull()).drop("well_formed")


def _split_content() -> Column:
    return F.split(F.replace("content", F.lit("\r\n"), F.lit("\n")), "\n")


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per line, with a zero-based index."""
    return files.select(
        "file_id", F.posexplode(_split_content()).alias("index", "line")
    )


def _explode_lines_chunked(files: DataFrame) -> DataFrame:
    """Explode files into indexed lines, repartitioning by chunk so large files are parsed in parallel."""
    split_df = with_column_evaluated_once(files, "lines", _split_content())
    chunk_starts = F.sequence(F.lit(0), F.size("lines") - 1, F.lit(PIECE_LINES))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("lines", start + 1, PIECE_LINES)
    )
    chunks_df = repartition_by(
        split_df.select("file_id", F.posexplode(chunks).alias("number", "piece")),
        "file_id",
        "number",
    )
    lines = chunks_df.select(
        "file_id", "number", F.posexplode("piece").alias("offset", "line")
    )
    return lines.select(
        "file_id",
        (F.col("number") * PIECE_LINES + F.col("offset")).alias("index"),
        "line",
    )


def _parse_fields(lines: DataFrame) -> DataFrame:
    line, unquoted = F.col("line"), F.col("unquoted")
    matched_df = lines.filter((F.col("index") > 0) & (line != "")).select(
        "file_id",
        (F.col("index") + 1).alias("line_no"),
        F.when(line.rlike(_LINE_PATTERN), F.replace(line, F.lit('"'))).alias(
            "unquoted"
        ),
    )
    raw_values = {
        "ds": F.substring_index(unquoted, ",", 1),
        "y": F.substring_index(unquoted, ",", -1),
    }
    values = F.struct(
        *[
            raw_values[field.name].try_cast(field.dataType).alias(field.name)
            for field in SERIES_SCHEMA
        ]
    )
    ds, y = F.col("values.ds"), F.col("values.y")
    well_formed = ds.isNotNull() & (y.isNotNull() | unquoted.endswith(","))
    return with_column_evaluated_once(matched_df, "values", values).select(
        "file_id",
        "line_no",
        well_formed.alias("well_formed"),
        F.when(well_formed, ds).alias("ds"),
        F.when(well_formed, y).alias("y"),
    )
