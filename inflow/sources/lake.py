"""The date-partitioned lake: lossless writes in four formats, pruned reads.

A lake is a folder of ``date=YYYY-MM-DD`` directories (``__HIVE_DEFAULT_PARTITION__``
for rows without a date). Text formats are written with options that keep
every value: microsecond timestamps in ISO 8601 UTC, untrimmed text, NULL
distinct from empty text, and quoted multi-line values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.functions.messages import MICROS_PATTERN
from inflow.schemas import LAKE_COLUMNS, LAKE_SCHEMA

FORMATS = ("parquet", "orc", "json", "csv")

_TEXT_OPTIONS = {
    "timestampFormat": MICROS_PATTERN,
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    **_TEXT_OPTIONS,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
    # A lone NUL character marks NULL, so that empty text stays empty text.
    "nullValue": "\u0000",
}


def format_options(fmt: str) -> dict[str, str]:
    """Reader and writer options that make a format round-trip lake rows exactly."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported lake format {fmt!r}; use one of {FORMATS}")
    if fmt == "csv":
        return dict(_CSV_OPTIONS)
    if fmt == "json":
        return dict(_TEXT_OPTIONS)
    return {}


def write_lake(
    rows: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "append",
    max_records_per_file: int | None = None,
) -> None:
    """Write lake rows partitioned by date in the chosen format."""
    writer = rows.select(*LAKE_COLUMNS).write.format(fmt).options(**format_options(fmt)).mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.partitionBy("date").save(path)


def read_lake(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Read a lake with the declared schema; date bounds become partition filters.

    The date column comes back from the directory names. With a bound given,
    rows in the default (NULL) partition are excluded.
    """
    rows = spark.read.format(fmt).schema(LAKE_SCHEMA).options(**format_options(fmt)).load(path)
    if first is not None:
        rows = rows.where(F.col("date") >= F.lit(first))
    if last is not None:
        rows = rows.where(F.col("date") <= F.lit(last))
    return rows.select(*LAKE_COLUMNS)


def read_lake_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Lake rows with ``file_path`` and ``file_time`` taken from the file scan's hidden metadata."""
    rows = spark.read.format(fmt).schema(LAKE_SCHEMA).options(**format_options(fmt)).load(path)
    return rows.select(
        *LAKE_COLUMNS,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_time"),
    )


def lake_file_counts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Data files per stored date (``_date``, ``new_files``)."""
    files = read_lake_files(spark, path, fmt)
    return files.groupBy(F.col("date").alias("_date")).agg(F.count_distinct("file_path").alias("new_files"))


def if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The result of ``read``, or None when its folder does not exist yet; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
