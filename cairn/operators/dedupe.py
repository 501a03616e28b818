"""First-seen and current-row selection over landed listings.

Landed rows are ordered by ``seq``; a re-landed row repeats with its ``seq``.
"First seen" is therefore the smallest ``seq`` per key, never an arbitrary
``dropDuplicates`` pick.  The selection is ``row_number() == 1`` over the key,
which Spark turns into a partial ``WindowGroupLimit`` before the shuffle, so
repeated rows are dropped map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_by(df: DataFrame, keys: Sequence[str | Column],
             order: Sequence[str | Column] = ("seq",)) -> DataFrame:
    """Keep one row per key: the first under ``order`` (ascending ``seq`` by default)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def dedupe_first_seen(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First-seen row per key across landed pages; rows with a NULL or empty key are dropped."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull() & (F.col(k).cast("string") != "")
    return first_by(df.where(cond), keys)


def current_rows(items: DataFrame, keys: Sequence[str] = ("side", "collection", "id"),
                 side: str | None = None) -> DataFrame:
    """Current version of each listed entity: greatest ``rev``, then smallest ``seq``."""
    if side is not None:
        items = items.where(F.col("side") == side)
    return first_by(items, keys, [F.col("rev").desc(), F.col("seq").asc()])


def source_repos(repos: DataFrame) -> DataFrame:
    """One source row per repository id, first seen."""
    return first_by(repos.where(F.col("side") == "source"), ["repo_id"])
