"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inflow.session import run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Cuts the lineage at files that every executor can read, so a lost
    executor costs no recomputation of the steps before.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_rows(df: DataFrame, rows: Callable[[pa.RecordBatch], Iterable[dict[str, list] | pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """Apply ``rows`` to each Arrow batch; every dict of columns it yields becomes a batch of the result."""
    from pyspark.sql.pandas.types import to_arrow_schema

    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for made in rows(batch):
                yield made if isinstance(made, pa.RecordBatch) else pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


#: Groups that hold at least this share of all rows are broadcast; there are at most ``FREQUENT`` of them.
FREQUENT = 1_000


def with_group_total(rows: DataFrame, key: str, total: Column, name: str) -> DataFrame:
    """``rows`` (a staged table) with ``total`` over the rows of equal ``key`` as a column ``name``; NULL is a key too.

    Groups are aggregated before they are shuffled. The totals of large groups
    come back by broadcast, so their rows stay where they are; the rows of the
    other groups are joined by key.
    """
    totals = staged(rows.groupBy(F.col(key).alias("_key")).agg(total.alias(name), F.count(F.lit(1)).alias("_rows")), "group-totals")
    most = totals.agg(F.sum("_rows")).first()[0] or 0
    large = F.col("_rows") * FREQUENT >= most
    same = F.col(key).eqNullSafe(F.col("_key"))
    near = rows.join(F.broadcast(totals.where(large)), same, "left")
    found = near.where(F.col("_rows").isNotNull())
    rest = near.where(F.col("_rows").isNull()).select(*rows.columns).join(totals.where(~large), same)
    return found.unionByName(rest).drop("_key", "_rows")
