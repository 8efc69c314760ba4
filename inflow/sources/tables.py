"""The standard tables of one data folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inflow.schemas import (
    ENVELOPE_SCHEMA,
    EVENTS_SCHEMA,
    LEDGER_SCHEMA,
    NEW_ROWS_SCHEMA,
    OFFSET_LOG_SCHEMA,
    SOURCE_SCHEMA,
    STORED_LAKE_SCHEMA,
)

TABLE_SCHEMAS = {
    "source_orders": SOURCE_SCHEMA,
    "topic_messages": ENVELOPE_SCHEMA,
    "capture_runs": LEDGER_SCHEMA,
    "consumer_offsets": OFFSET_LOG_SCHEMA,
    "lake_orders": STORED_LAKE_SCHEMA,
    "new_orders": NEW_ROWS_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of a table inside a data folder (a Parquet file or directory)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A glob that matches the table whether it is one file or a directory.

    The file stream source needs a pattern or a directory, not a single file.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one standard table with its declared schema (nothing is inferred)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))
