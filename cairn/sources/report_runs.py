"""Reports run one by one, so that one that fails never stops the others.

Each report is written by a Spark job of its own, which also counts its rows.
A report that fails leaves no files, and the log says why.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from multiprocessing.pool import ThreadPool
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LOG = "status string, report_rows long, error string, started timestamp, finished timestamp, path string"


def reason(error: Exception) -> str:
    """What went wrong: the message of an error that a column raised, else the first line."""
    seen, texts = error, []
    while seen is not None and len(texts) < 20:
        texts.append(str(getattr(seen, "_desc", None) or seen))
        seen = getattr(seen, "_cause", None) or seen.__cause__
    for text in texts:
        if raised := re.search(r"\[USER_RAISED_EXCEPTION\] (.*)", text):
            return re.sub(r" SQLSTATE: \w+$", "", raised[1])
    return next((t.strip().splitlines()[0] for t in reversed(texts) if t.strip()), type(error).__name__)


def run_reports(spark: SparkSession, reports: Mapping[tuple[str, ...], Callable[[], DataFrame]],
                scope: Sequence[str], out_dir: str, at_once: int = 4) -> DataFrame:
    """Write every report below ``out_dir``; returns the log, one row per report.

    ``reports`` maps the values of the ``scope`` columns to what makes the
    report.  ``report_rows`` is the number of rows written, NULL if the
    report failed; ``path`` is the folder that holds it.
    """
    def run(item: tuple[tuple[str, ...], Callable[[], DataFrame]]) -> tuple:
        values, make = item
        path = "/".join([out_dir, *(quote(v, safe=" ") for v in values), f"run-{uuid.uuid4().hex}"])
        started, rows, error = datetime.now(timezone.utc), None, None
        try:
            counted = Observation()
            make().observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(path)
            rows = counted.get["rows"]
        except Exception as failure:  # the log reports it, and the next report runs
            error = reason(failure)
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)  # named by this run, so nobody else's
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return (*values, "failed" if error else "done", rows, error, started, datetime.now(timezone.utc),
                None if error else path)

    with ThreadPool(at_once) as pool:
        log = pool.map(inheritable_thread_target(spark)(run), reports.items(), chunksize=1)
    return spark.createDataFrame(log, ", ".join([*(f"`{c}` string" for c in scope), LOG]))
