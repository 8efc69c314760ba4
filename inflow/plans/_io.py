"""Shared loading for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inflow.session import pin_utc, spread
from inflow.sources.tables import read_table

# Tables whose rows carry JSON text: decoding dominates, so a small input is spread over all cores.
_PARSED = {"topic_messages"}


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Pin UTC and read the named standard tables from the data folder."""
    pin_utc(spark)
    return [spread(read_table(spark, root, n)) if n in _PARSED else read_table(spark, root, n) for n in names]
