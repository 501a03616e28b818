"""Git discovery jobs over landed repository listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.encoding import percent_encode
from cairn.operators import git
from cairn.operators.dedupe import dedupe_first_seen as _dedupe_first_seen
from cairn.operators.scope import trim_manifest
from cairn.sources.landed import Landed


def git_scope_rows(manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) git_scope rows; cells trimmed, blanks NULL, no server means rejected."""
    t = trim_manifest(manifest.where(F.col("sheet") == "git_scope"))
    cells = ["server_url", "project", "repo", "branch"]
    t = t.select("row_id", "sheet", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in cells])
    rejected = t.where(F.col("server_url").isNull()).withColumn("reason", F.lit("missing server_url"))
    return t.where(F.col("server_url").isNotNull()), rejected


def git_scope_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concrete (server, project, repository, branch) rows for the git_scope manifest rows."""
    t = Landed(spark, tables_dir)
    rows, _ = git_scope_rows(t.manifest_rows)
    return git.expand_git_scope(rows, t.repos, t.git_refs)


def git_branch_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project, repository and branch rows of every source repository with a branch."""
    t = Landed(spark, tables_dir)
    return git.branch_inventory(t.repos, t.git_refs)


def git_commit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits of every source branch with repository, message, author and date."""
    t = Landed(spark, tables_dir)
    return git.commit_report(t.repos, t.git_commits)


def split_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch and tag refs with their namespace prefix removed."""
    return git.split_refs(Landed(spark, tables_dir).git_refs)


def git_branch_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The head commit of each branch: the first commit its listing gives."""
    return git.branch_heads(Landed(spark, tables_dir).git_commits)


def git_file_commit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct commits that touched each path of each repository, over all branches."""
    return git.file_commit_counts(Landed(spark, tables_dir).git_commits)


def git_tag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotated tags with tag object, message, tagged commit and tagger."""
    t = Landed(spark, tables_dir)
    return git.tag_report(t.git_refs, t.git_commits)


def git_commit_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every commit labelled with the last-listed tag pointing at it, or 'not tagged'."""
    t = Landed(spark, tables_dir)
    return git.commit_tags(t.git_commits, t.git_refs)


def git_item_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File or folder, name, folder level and parent of every item of every branch."""
    return git.item_features(Landed(spark, tables_dir).git_items)


def dedupe_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-seen row per repository and side; rows without an id are dropped."""
    repos = Landed(spark, tables_dir).repos
    return _dedupe_first_seen(repos, ["side", "repo_id"]).select(
        "repo_id", "side", "server_url", "collection", "project", "repo", "default_branch", "size", "seq")


def git_discovery(spark: SparkSession, tables_dir: str, scope: DataFrame | None = None) -> DataFrame:
    """Source-code report; ``scope`` (repo_id, branch), e.g. from the git_scope manifest, narrows it."""
    t = Landed(spark, tables_dir)
    items = t.git_items
    if scope is not None:
        items = items.join(scope.select("repo_id", "branch").distinct(), ["repo_id", "branch"], "left_semi")
    return git.source_code_report(t.repos, items, t.git_commits)


def git_mirror_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository pair, whether each ref is created, updated, deleted or unchanged."""
    t = Landed(spark, tables_dir)
    return git.mirror_ref_plan(t.repos, t.git_refs)


def approx_blob_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blob count and approximate size percentiles per repository, for sizing."""
    return git.blob_size_quantiles(Landed(spark, tables_dir).git_items)


def folder_size_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File count and bytes under every folder of every branch."""
    return git.folder_size_rollup(Landed(spark, tables_dir).git_items)


def encode_item_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item path percent-encoded for request URLs, in full and keeping '/'."""
    p = Landed(spark, tables_dir).git_items.select("path").distinct()
    return p.select("path", percent_encode(F.col("path")).alias("full"),
                    percent_encode(F.col("path"), keep_slash=True).alias("keep_slash"))


def large_git_files(spark: SparkSession, tables_dir: str, limit_bytes: int = 100 * 1024 * 1024) -> DataFrame:
    """Blobs over the push size limit of hosted Git, per repository and branch."""
    t = Landed(spark, tables_dir)
    return git.large_files(t.repos, t.git_items, limit_bytes)


def case_conflicting_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths of a branch that differ from another path only in letter case."""
    return git.case_conflicts(Landed(spark, tables_dir).git_items)


def stale_branches(spark: SparkSession, tables_dir: str, max_age_days: int = 365) -> DataFrame:
    """Branch heads with their age against the newest head of their repository."""
    return git.stale_branches(Landed(spark, tables_dir).git_commits, max_age_days)


def dangling_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source branch and tag refs whose commit is not among the listed commits."""
    t = Landed(spark, tables_dir)
    return git.dangling_refs(t.git_refs, t.git_commits)


def branch_sync_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mirrored repository and branch, whether the target head is in step."""
    t = Landed(spark, tables_dir)
    return git.branch_sync_status(t.repos, t.git_refs, t.git_commits)


def manifest_mirror_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mirror push does to each ref of the manifest's repository pairs, renamed repositories included."""
    t = Landed(spark, tables_dir)
    return git.manifest_mirror_plan(t.manifest_rows, t.repos, t.git_refs)
