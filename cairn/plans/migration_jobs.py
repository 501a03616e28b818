"""TFVC change-log jobs: compaction, content checks and the TFVC-to-TFVC migration plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import changelog, history
from cairn.sources.landed import Landed


def tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths deleted at least once, with the version of their oldest delete."""
    return changelog.tombstones(Landed(spark, tables_dir).changes)


def replay_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live TFVC file set where any delete removes a path for good."""
    return changelog.replay_snapshot(Landed(spark, tables_dir).changes, "any")


def replay_snapshot_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live TFVC file set where the newest change decides."""
    return changelog.replay_snapshot(Landed(spark, tables_dir).changes, "latest")


def live_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live paths without folder entries that hold another live path."""
    return changelog.live_paths(Landed(spark, tables_dir).changes)


def scope_changes(spark: SparkSession, tables_dir: str, collection: str = "Core",
                  root: str = "$/Billing") -> DataFrame:
    return changelog.scope_changes(Landed(spark, tables_dir).changes, collection, root)


def rebase_paths(spark: SparkSession, tables_dir: str, collection: str = "Legacy",
                 source_root: str = "$/Legacy ERP",
                 target_root: str = "$/Legacy ERP Archive") -> DataFrame:
    return changelog.rebase_paths(Landed(spark, tables_dir).changes, collection, source_root,
                                  target_root)


def versioned_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and MD5 digest of each downloaded non-delete file version."""
    return changelog.versioned_changes(Landed(spark, tables_dir).changes)


def detect_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary or text verdict for each downloaded file version."""
    return changelog.detect_binary(Landed(spark, tables_dir).changes)


def encode_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload form (raw text or base64) of each downloaded file version."""
    return changelog.encode_content(Landed(spark, tables_dir).changes)


def classify_upserts(spark: SparkSession, tables_dir: str, collection: str = "Legacy",
                     root: str = "$/Warehouse", target_project: str = "Warehouse") -> DataFrame:
    t = Landed(spark, tables_dir)
    scoped = t.changes.where((F.col("collection") == collection)
                             & F.col("path").startswith(root + "/"))
    live = changelog.replay_snapshot(scoped, "latest").select("path", "version")
    return changelog.classify_upserts(live, changelog.current_target_paths(t.tfvc_items, target_project))


def plan_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete or skip for each tombstoned path, by the target's history."""
    t = Landed(spark, tables_dir)
    tombs = changelog.tombstones(t.changes).withColumnRenamed("delete_version", "version")
    ranges = t.tfvc_items.where(F.col("side") == "target").select("path", "valid_from", "valid_to")
    return changelog.plan_deletes(tombs, ranges)


def tfvc_migration(spark: SparkSession, tables_dir: str, collection: str = "Legacy",
                   project: str = "Legacy ERP", target_root: str = "$/Legacy ERP") -> DataFrame:
    t = Landed(spark, tables_dir)
    plan, _ = changelog.migration_plan(t.changes, t.tfvc_items, collection, project, target_root)
    return plan


def assemble_changesets(spark: SparkSession, tables_dir: str, collection: str = "Legacy",
                        project: str = "Legacy ERP", target_root: str = "$/Legacy ERP",
                        max_items: int = 100) -> DataFrame:
    """The migration plan dealt into bounded changeset documents, one row per change with its encoded content."""
    from cairn.session import checkpoint_dir
    checkpoint_dir(spark)
    t = Landed(spark, tables_dir)
    plan, _ = changelog.migration_plan(t.changes, t.tfvc_items, collection, project, target_root)
    # The plan holds keys only; materialized once, it feeds the numbering and the byte join.
    plan = plan.checkpoint()
    content = changelog.encoded_versions(t.changes, collection, plan)
    return changelog.assemble_changesets(plan, f"Migrated from {collection}/{project}", max_items,
                                         content=content)


def approx_distinct_paths(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct changed paths per TFVC project."""
    c = Landed(spark, tables_dir).changes
    return c.groupBy("collection", "project").agg(
        F.approx_count_distinct("path", rsd).cast("bigint").alias("distinct_paths"))


def assemble_and_write_changesets(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                  collection: str = "Legacy", project: str = "Legacy ERP",
                                  target_root: str = "$/Legacy ERP", max_items: int = 100) -> DataFrame:
    """Write the migration's changeset documents (JSON, one per batch) and read them back.

    Without ``out_dir`` the documents go to a fresh folder under the
    cluster's shared checkpoint folder.
    """
    import uuid

    from cairn.session import checkpoint_dir
    from cairn.sources.changeset_docs import read_documents
    out = out_dir or f"{checkpoint_dir(spark)}/changeset_documents/{uuid.uuid4().hex}"
    write_batches(assemble_changesets(spark, tables_dir, collection, project, target_root, max_items), out)
    return read_documents(spark, out).select(
        F.get_json_object("document", "$.batch").cast("bigint").alias("batch"), "document")


def write_batches(assembled: DataFrame, path: str) -> None:
    """Write the batches of ``changelog.assemble_changesets`` as documents, but for those already there."""
    from cairn.sources.changeset_docs import write_documents
    fields = [c for c in assembled.columns if c not in ("batch", "item", "comment")]
    write_documents(assembled, fields, assembled.where(F.col("item") == 1).select("batch", "comment"), path)


def tfvc_history_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of every changeset as it is replayed into an empty target, oldest first."""
    t = Landed(spark, tables_dir)
    return history.history_plan(t.changes, t.changesets)
