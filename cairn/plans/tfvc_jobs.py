"""TFVC discovery jobs over landed item, change and changeset listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import profile, renames, scope, tfvc
from cairn.sources.landed import Landed


def collection_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Git branches, TFVC project roots and TFVC branches of every source collection."""
    t = Landed(spark, tables_dir)
    return tfvc.collection_inventory(t.projects, t.repos, t.git_refs, t.tfvc_items)


def tfvc_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Landed(spark, tables_dir)
    return tfvc.files_report(t.tfvc_items, t.changes, t.changesets)


def tfvc_items_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source TFVC item under every branch whose path contains it."""
    return tfvc.items_by_branch(Landed(spark, tables_dir).tfvc_items)


def tfvc_root_items(spark: SparkSession, tables_dir: str, boundary: bool = False) -> DataFrame:
    """Source TFVC items in no branch, labelled as their project root."""
    return tfvc.root_items(Landed(spark, tables_dir).tfvc_items, boundary)


def tfvc_branch_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item count per TFVC branch and per project root."""
    return tfvc.branch_item_counts(Landed(spark, tables_dir).tfvc_items)


def latest_changeset_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest changeset of each TFVC path with its author, time and comment."""
    t = Landed(spark, tables_dir)
    return tfvc.latest_changeset_per_item(t.changes, t.changesets)


def changeset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changesets per project with author, time and comment."""
    return tfvc.changeset_report(Landed(spark, tables_dir).changesets)


def recent_changesets(spark: SparkSession, tables_dir: str, k: int = 10_000) -> DataFrame:
    """The newest k changesets of each project."""
    return tfvc.recent_changesets(Landed(spark, tables_dir).changesets, k)


def shelveset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shelvesets of each collection listed under each of its source projects."""
    t = Landed(spark, tables_dir)
    return tfvc.shelveset_report(t.changesets, t.projects)


def tfvc_path_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File name, project folder and file-or-folder type of every source TFVC item."""
    return tfvc.path_features(Landed(spark, tables_dir).tfvc_items)


def column_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column widths of the changeset report."""
    return profile.column_length_profile(changeset_report(spark, tables_dir))


def render_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-branch files report as text, the way its sheets show it."""
    report = tfvc_discovery(spark, tables_dir).select(
        "collection", "branch", "path", "size", "changeset_id", "author", "created", "comment")
    return profile.render_sentinels(report)


def changeset_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changesets and authors per project and month."""
    return tfvc.changeset_activity(Landed(spark, tables_dir).changesets)


def tfvc_scope_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each TFVC discovery report for the projects that the manifest names."""
    t = Landed(spark, tables_dir)
    named, _ = scope.projects_in_scope(t.manifest_rows, t.projects)
    return tfvc.report_sizes(named, t.tfvc_items, t.changesets)


def tfvc_rename_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes under the current path of their file, so that a moved file keeps one history."""
    t = Landed(spark, tables_dir)
    return renames.rename_histories(t.changes, t.tfvc_renames)
