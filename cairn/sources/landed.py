"""Landed tables: the listings pulled from source and target servers.

Each table is one Parquet dataset named after the entity under a tables
folder.  Rows carry ``seq``, their position in the listing; a row landed
twice repeats with the same ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "projects", "processes", "manifest_rows", "repos", "git_refs", "git_items",
    "git_commits", "tfvc_items", "changesets", "changes", "tfvc_renames", "work_items", "revisions",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


class Landed:
    """Lazy access to every landed table of one tables folder: ``Landed(spark, d).repos``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_landed(self.spark, self.tables_dir, name)
        return self._frames[name]
