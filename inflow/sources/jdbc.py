"""Relational source access over JDBC: parallel range-partitioned scans and appends.

The cursor filter and column list are expressed with ``where`` and
``select`` so Spark pushes them into the generated SQL. A scan is split into
``partitions`` key ranges from the key bounds, so it is not one long-running
connection; put an index on the cursor column for incremental reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.schemas import ORDER_FIELDS


def quote_identifier(name: str) -> str:
    """Double-quote an identifier, e.g. a table name that starts with a digit."""
    return '"' + name.replace('"', '""') + '"'


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    key: str = "order_id",
    partitions: int = 8,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a table in ``partitions`` parallel key ranges, with its columns in the fixed order."""
    props = dict(properties or {})
    quoted = table  # pass a quoted name for identifiers that need it, e.g. '"2025_orders"'
    bounds = (
        spark.read.format("jdbc")
        .options(**props)
        .option("url", url)
        .option("query", f"SELECT MIN({quote_identifier(key)}) AS lo, MAX({quote_identifier(key)}) AS hi FROM {quoted}")
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").options(**props).option("url", url).option("dbtable", quoted)
    reader = reader.option("fetchsize", str(fetch_size))
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    if lo is not None and partitions > 1:
        reader = (
            reader.option("partitionColumn", quote_identifier(key))
            .option("lowerBound", str(lo))
            .option("upperBound", str(int(hi) + 1))
            .option("numPartitions", str(partitions))
        )
    df = reader.load()
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[c]).alias(c) for c in ORDER_FIELDS])


def jdbc_append(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, column_types: str | None = None) -> None:
    """Append rows to a table; the database assigns serial keys and default times itself."""
    writer = rows.write.format("jdbc").options(**(properties or {})).option("url", url).option("dbtable", table)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.mode("append").save()
