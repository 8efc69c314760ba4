"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = (
    "source_orders",
    "topic_messages",
    "capture_runs",
    "consumer_offsets",
    "lake_orders",
    "new_orders",
    "events",
)


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (required: TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", format(v.normalize(), "f"))
    if isinstance(v, float):
        return ("num", format(decimal.Decimal(repr(round(v, 6))).normalize(), "f"))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", str(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v).hex())
    return (type(v).__name__, repr(v))


def normalise(rows, cols) -> list[tuple]:
    out = []
    for r in rows:
        vals = [r[c] for c in cols] if hasattr(r, "asDict") else list(r)
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out)


def compare(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    """True when the Spark rows equal the SQL rows as multisets (columns matched by name)."""
    cols, ref = duckdb_rows(folder, sql)
    got = spark_df.collect()
    spark_cols = spark_df.columns
    missing = [c for c in cols if c not in spark_cols]
    if missing:
        return False, f"columns missing from Spark result: {missing} (have {spark_cols})"
    a = normalise(got, cols)
    b = normalise(ref, cols)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_spark = [x for x in a if x not in sb][:3]
    only_sql = [x for x in b if x not in sa][:3]
    return False, f"spark={len(a)} sql={len(b)}; only spark: {only_spark}; only sql: {only_sql}"
