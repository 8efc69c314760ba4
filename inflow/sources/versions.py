"""A lake that can be rewritten while it is read and while a stream appends to it.

The lake's name is a view. Behind it stand a finished version, a table whose
date partitions are folders, and the micro-batches that a stream has appended
since. Rewriting makes a new version of the rows that were settled when it
began and replaces the view in one catalog operation: readers see the old
lake or the new one, and batches appended meanwhile belong to both. Old
folders stay for readers already running.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.schemas import BATCHED_LAKE_SCHEMA, LAKE_COLUMNS, LAKE_SCHEMA

_TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def with_files(rows: DataFrame) -> DataFrame:
    """Lake rows read from files, with the file's path and time."""
    return rows.select(*LAKE_COLUMNS, F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("file_time"))


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class VersionedLake:
    """The lake published as view ``name``; ``appended`` is the folder of a stream's micro-batches, if one runs.

    That folder must hold a batch before the first publication.
    """

    def __init__(self, spark: SparkSession, name: str, appended: str | None = None):
        if not _TABLE_NAME.match(name):
            raise ValueError(f"invalid table name {name!r}")
        self.spark, self.name, self.appended = spark, name, appended

    def _property(self, key: str) -> str | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES `{self.name}`").collect()}.get(key)

    def version(self) -> DataFrame | None:
        """Rows of the current version with their files, without batches appended since; None before the first."""
        table = self._property("version")
        return None if table is None else with_files(self.spark.table(table))

    def settled_batches(self, since_version: bool = True) -> tuple[DataFrame | None, dict[str, int]]:
        """Appended rows that a rewrite can take in, and the last batch taken per stream.

        These are the rows since the current version, or all of them. A
        stream's newest batch may still be written, so it is left for the next rewrite.
        """
        before = json.loads(self._property("taken") or "{}") if since_version else {}
        if self.appended is None:
            return None, before
        rows = self.spark.read.schema(BATCHED_LAKE_SCHEMA).parquet(self.appended)
        newest = rows.groupBy("stream").agg(F.max("batch_id").alias("last")).collect()
        taken = before | {r["stream"]: r["last"] - 1 for r in newest}
        return with_files(rows.where(F.expr(self._after(before)) & ~F.expr(self._after(taken)))), taken

    @staticmethod
    def _after(taken: dict[str, int]) -> str:
        """SQL condition for batches that are not in ``taken``."""
        return " AND ".join(["true", *(f"NOT (stream = {_quoted(s)} AND batch_id <= {b})" for s, b in sorted(taken.items()))])

    def publish(self, folder: str, taken: dict[str, int] | None = None, dates: Collection[dt.date | None] | None = None) -> DataFrame:
        """Make the rows written to ``folder`` (partitioned by date) the current version.

        With ``dates`` only those dates are replaced; all others keep the
        folders they have. ``taken`` are the batches that the new rows include.
        """
        version, columns = f"{self.name}_{uuid.uuid4().hex[:12]}", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LAKE_SCHEMA.fields)
        kept = [] if dates is None else self._folders(dates)
        self.spark.sql(f"CREATE TABLE `{version}` ({columns}) USING parquet PARTITIONED BY (`date`) LOCATION {_quoted(folder)}")
        self.spark.sql(f"MSCK REPAIR TABLE `{version}`")
        if kept:
            places = (f"PARTITION (`date` = {'NULL' if day is None else _quoted(str(day))}) LOCATION {_quoted(place)}" for day, place in kept)
            self.spark.sql(f"ALTER TABLE `{version}` ADD {' '.join(places)}")
        taken, names = taken or {}, ", ".join(f"`{c}`" for c in LAKE_COLUMNS)
        query = f"SELECT {names} FROM `{version}`"
        if self.appended is not None:
            typed = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in LAKE_SCHEMA.fields)
            query += f" UNION ALL SELECT {typed} FROM parquet.`{self.appended}` WHERE {self._after(taken)}"
        properties = f"'version' = {_quoted(version)}, 'taken' = {_quoted(json.dumps(taken))}"
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.name}` TBLPROPERTIES ({properties}) AS {query}")
        return self.read()

    def _folders(self, replaced: Collection[dt.date | None]) -> list[tuple[dt.date | None, str]]:
        """Date and folder of the current version's other partitions, one row per date."""
        stored = self.version()
        if stored is None:
            return []
        places = stored.groupBy("date").agg(F.min("file_path").alias("file")).collect()
        return [(r["date"], r["file"].rsplit("/", 1)[0]) for r in places if r["date"] not in replaced]

    def read(self) -> DataFrame:
        """The whole lake as it stands now."""
        return self.spark.table(self.name).select(*LAKE_COLUMNS)


def on_dates(dates: Collection[dt.date | None]) -> Column:
    """Rows of the given partition dates, NULL included if listed; prunes partitions."""
    known = F.col("date").isin([d for d in dates if d is not None])
    return known | F.col("date").isNull() if None in dates else known
