"""The capture ledger: an append-only table of polls, whose greatest saved cursor is the cursor.

Appending a row is the commit of one capture cycle. Nothing is ever
rewritten, so a crash can lose at most the row being appended, never the
history (unlike a text file that is truncated before it is rewritten).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from inflow.functions.dates import EPOCH
from inflow.schemas import CURSOR_LEDGER_SCHEMA


class CursorLedger:
    """Ledger rows in a folder, optionally on top of an earlier read-only ledger."""

    def __init__(self, spark: SparkSession, path: str, history: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.history = history

    def runs(self) -> DataFrame:
        """Every recorded run; runs of an earlier ledger have no cursor key."""
        parts = [p for p in (self.history, self._mine()) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], CURSOR_LEDGER_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        if "cursor_key" not in out.columns:
            out = out.withColumn("cursor_key", F.lit(None).cast("long"))
        return out

    def state(self) -> tuple[dt.datetime, int | None, int]:
        """The current cursor, its key (None when not recorded) and the next run id, in one pass.

        The cursor is the greatest saved (cursor_to, cursor_key) pair, or the
        epoch before the first saved run.
        """
        row = self.runs().agg(
            F.max(F.when(F.col("cursor_to").isNotNull(), F.struct("cursor_to", "cursor_key"))).alias("c"),
            F.max("run_id").alias("r"),
        ).first()
        top = row["c"] if row is not None else None
        cursor = top["cursor_to"] if top is not None else EPOCH
        key = top["cursor_key"] if top is not None else None
        last = row["r"] if row is not None and row["r"] is not None else 0
        return cursor, key, last + 1

    def cursor(self) -> dt.datetime:
        """The greatest saved cursor_to; the epoch before the first saved run."""
        return self.state()[0]

    def next_run_id(self) -> int:
        return self.state()[2]

    def append(
        self,
        run_id: int,
        started_at: dt.datetime,
        cursor_from: dt.datetime,
        cursor_to: dt.datetime | None,
        status: str,
        cursor_key: int | None = None,
    ) -> None:
        row = [(run_id, started_at, cursor_from, cursor_to, status, cursor_key)]
        self.spark.createDataFrame(row, CURSOR_LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def _mine(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(CURSOR_LEDGER_SCHEMA).parquet(self.path)
        except AnalysisException:  # the folder does not exist before the first append
            return None
