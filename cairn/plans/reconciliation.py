"""Count reconciliation jobs between source and target staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import reconcile
from cairn.sources.landed import Landed


def staged_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per recon type, side, tag and entity named by the load plan."""
    t = Landed(spark, tables_dir)
    return reconcile.staged_row_counts(t.manifest_rows, t.repos, t.git_refs, t.work_items, t.tfvc_items)


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recon type and tag, whether both sides staged the same counts."""
    tags = reconcile.load_plan_tags(Landed(spark, tables_dir).manifest_rows)
    return reconcile.reconcile_counts(staged_row_counts(spark, tables_dir), tags)


def reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide reconciliation report in long form."""
    return reconcile.reconciliation_long(staged_row_counts(spark, tables_dir))


def project_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of both sides per project and entity of the load plan, with a status for sign-off."""
    t = Landed(spark, tables_dir)
    return reconcile.project_reconciliation(t.manifest_rows, t.repos, t.git_refs, t.work_items, t.tfvc_items)


def reconciliation_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repository, branch, tag, file and work item of the load plan on which the sides disagree."""
    t = Landed(spark, tables_dir)
    return reconcile.reconciliation_differences(t.manifest_rows, t.repos, t.git_refs, t.work_items, t.tfvc_items)
