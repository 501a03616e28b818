"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from cairn.sources.landed import LANDED_TABLES, table_path


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(tables_dir, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((str(k), norm(x)) for k, x in v.items())))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("y", bytes(v))
    if hasattr(v, "asDict"):
        return ("r", tuple(norm(x) for x in v))
    return ("s", v)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, tables_dir: str, show: int = 5) -> str | None:
    """None when both sides hold the same rows (as multisets), else a short description."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duckdb_rows(sql, tables_dir)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark {scols} duckdb {dcols}"
    a = Counter(tuple(norm(x) for x in r) for r in srows)
    b = Counter(tuple(norm(x) for x in r) for r in drows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:show]
    only_d = list((b - a).elements())[:show]
    return (f"spark {len(srows)} rows, duckdb {len(drows)} rows\n  only spark: {only_s}\n"
            f"  only duckdb: {only_d}")
