"""Operator manifests: CSV or Parquet sheets naming what to discover, migrate or reconcile."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.text import trim_ws


def _header(name: str) -> str:
    """'Server URL ' -> 'server_url': trimmed, lower case, runs of non-alphanumerics as '_'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def scan_manifest(spark: SparkSession, path: str, sheet: str | None = None, fmt: str = "csv",
                  required: Sequence[str] = (), renames: dict[str, str] | None = None) -> DataFrame:
    """Read one manifest sheet with trimmed headers and cells.

    Every cell is read as text and trimmed at both ends; token columns (any
    header containing 'pat' as a word) are dropped on read so secrets never
    enter a DataFrame.  ``renames`` maps cleaned headers to the names jobs use
    (for example 'source_server_url' to 'server_url').  Missing required
    columns raise; rows are numbered by ``row_id`` in file order.
    """
    reader = spark.read.option("header", True) if fmt == "csv" else spark.read
    raw = reader.format(fmt).load(path)
    cols = {}
    for c in raw.columns:
        name = _header(c)
        name = (renames or {}).get(name, name)
        if re.search(r"(^|_)pat($|_)", name):
            continue
        cols[name] = trim_ws(F.col(f"`{c}`").cast("string"))
    missing = [c for c in required if c not in cols]
    if missing:
        raise ValueError(f"manifest {path} lacks required columns: {missing}")
    out = raw.select(*[v.alias(k) for k, v in cols.items()])
    out = out.withColumn("row_id", F.monotonically_increasing_id())
    if sheet is not None:
        out = out.withColumn("sheet", F.lit(sheet))
    return out
