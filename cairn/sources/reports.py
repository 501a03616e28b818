"""Report writers: one dataset per report, split by scope keys."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_report(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
                 titles: dict[str, str] | None = None, mode: str = "errorifexists") -> None:
    """Write a report; ``partition_by`` splits it per collection, project, repository or branch.

    ``titles`` renames columns to display titles (CSV output for people).
    Existing output is never replaced by default: a run writes into a new
    folder, and ``mode='ignore'`` keeps what an earlier attempt wrote.  Rows
    of one split are brought together before the write, in tasks of about
    the advisory partition size: a small split is one file, a large one several.
    """
    out = df
    if titles:
        out = out.toDF(*[titles.get(c, c) if c not in partition_by else c for c in df.columns])
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    w = out.write.mode(mode)
    if fmt == "csv":
        w = w.option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.format(fmt).save(path)


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a report unless an earlier attempt finished it; returns the folder that holds it.

    Every attempt writes into a folder of its own under ``path``.  Spark
    leaves a ``_SUCCESS`` file in a finished one; others are never read.
    """
    spark = df.sparkSession
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    store = path_of(path).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if store.exists(path_of(path)):
        for attempt in store.listStatus(path_of(path)):
            if store.exists(path_of(attempt.getPath(), "_SUCCESS")):
                return attempt.getPath().toString()
    target = f"{path}/attempt-{uuid.uuid4().hex}"
    write_report(df, target, fmt=fmt)
    return target
