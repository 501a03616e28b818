"""Staging of report tables for count reconciliation.

Staged rows live in one Parquet dataset partitioned by recon_type, side, tag
and entity.  Loading a tag again replaces that tag's partitions (dynamic
partition overwrite) instead of appending, so counts never double; the tag
is a partition value matched exactly, so 't1' never touches 't10'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITIONS = ("recon_type", "side", "tag", "entity")
# Read with a fixed schema: tags are text, also those that look like numbers.
_STAGED = "record string, " + ", ".join(f"{c} string" for c in PARTITIONS)


def _folder(spark: SparkSession, staging_path: str, values: tuple) -> str:
    """Partition folder of (recon_type, side, tag, entity), named as Spark's writer names it."""
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    return "/".join([staging_path.rstrip("/"), *(escape(c, v) for c, v in zip(PARTITIONS, values))])


def stage_tables(tables: dict[str, DataFrame], staging_path: str, recon_type: str, side: str,
                 tag: str, append: bool = False) -> list[str]:
    """Write each entity's rows (as JSON text, so any schema fits) under its partition.

    Only the partitions of this (recon_type, side, tag, entity) are replaced
    (dynamic partition overwrite); other tags and sides are left alone.
    A load also writes one row without a record, so that an entity that has
    become empty replaces its old rows.  Returns the partition folders
    written, so the same run can purge them.
    """
    written = []
    for entity, df in tables.items():
        records = df.select(F.to_json(F.struct(*df.columns)).alias("record"))
        if not append:
            records = records.unionByName(df.sparkSession.range(1).select(F.lit(None).cast("string").alias("record")))
        rows = records.select(
            "record", F.lit(recon_type).alias("recon_type"), F.lit(side).alias("side"),
            F.lit(tag).alias("tag"), F.lit(entity).alias("entity"))
        (rows.write.mode("append" if append else "overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(staging_path))
        written.append(_folder(df.sparkSession, staging_path, (recon_type, side, tag, entity)))
    return written


def scan_staged(spark: SparkSession, staging_path: str, side: str | None = None,
                tag: str | None = None) -> DataFrame:
    """Staged rows, filtered on partition columns (the filters prune folders)."""
    df = spark.read.schema(_STAGED).parquet(staging_path).where(F.col("record").isNotNull())
    if side is not None:
        df = df.where(F.col("side") == side)
    if tag is not None:
        df = df.where(F.col("tag") == tag)
    return df


def staged_counts(spark: SparkSession, staging_path: str) -> DataFrame:
    """Rows per (recon_type, side, tag, entity) as staged, 0 for an entity staged empty."""
    return (spark.read.schema(_STAGED).parquet(staging_path).groupBy(*PARTITIONS)
            .agg(F.count("record").cast("bigint").alias("row_count")))


def purge_written(spark: SparkSession, folders: list[str]) -> None:
    """Delete partition folders this run staged (and nothing else)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for folder in folders:
        p = jvm.org.apache.hadoop.fs.Path(folder)
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            fs.delete(p, True)


def stage_records(records: DataFrame, staging_path: str) -> list[str]:
    """Write (recon_type, side, tag, entity, record) rows in one job, replacing those partitions.

    The records are persisted for the write and for listing the partitions
    written (a short list), so the staging join runs once.  Returns those
    partition folders, so the same run can purge them.
    """
    from pyspark import StorageLevel
    kept = records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTITIONS).parquet(staging_path))
        parts = kept.select(*PARTITIONS).distinct().collect()
    finally:
        kept.unpersist()
    return [_folder(records.sparkSession, staging_path, tuple(r)) for r in parts]
