"""End-to-end runs that write their reports, stage tables and changeset documents.

Each run computes its tables with the jobs of this package and writes them
under an output folder given by the caller.  A run summary (title, purpose,
date, duration, user, input) is written beside the reports.
"""

from __future__ import annotations

import datetime as dt
import getpass
import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairn.operators import changelog, git, history, links, pairs, profile, reconcile, rules, scope, tfvc, workitems
from cairn.operators.ranking import positions_within
from cairn.plans.git_jobs import git_scope_rows
from cairn.plans.migration_jobs import write_batches
from cairn.plans.pair_jobs import code_link_migration
from cairn.sources.api_pages import parse_api_pages, whole_pages
from cairn.sources.changeset_docs import write_documents
from cairn.sources.landed import Landed
from cairn.sources.report_runs import run_reports
from cairn.sources.reports import write_once, write_report
from cairn.sources.staging import purge_written, stage_records, staged_counts


def _summary(spark: SparkSession, out_dir: str, report: str, title: str, purpose: str,
             started: float, source: str) -> DataFrame:
    runs = spark.createDataFrame(
        [(report, title, purpose, dt.datetime.fromtimestamp(started, dt.timezone.utc),
          dt.datetime.now(dt.timezone.utc), getpass.getuser(), source)],
        "report string, title string, purpose string, started timestamp, finished timestamp, "
        "user string, input string")
    summary = profile.report_summaries(runs)
    write_report(summary, f"{out_dir}/summary", fmt="csv")
    return summary


def run_git_discovery(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Source-code, commits, tags and all-commits reports for the git_scope manifest (or everything).

    The source-code report is written as one dataset per repository and branch.
    """
    started = time.time()
    t = Landed(spark, tables_dir)
    rows, rejected = git_scope_rows(t.manifest_rows)
    write_report(rejected, f"{out_dir}/rejected_manifest_rows", fmt="csv")
    scope_rows = git.expand_git_scope(rows, t.repos, t.git_refs)
    has_scope = rows.limit(1).count() > 0
    items = t.git_items
    commits = t.git_commits
    refs = t.git_refs
    if has_scope:
        keys = scope_rows.select("repo_id", "branch").distinct()
        items = items.join(keys, ["repo_id", "branch"], "left_semi")
        commits = commits.join(keys, ["repo_id", "branch"], "left_semi")
        refs = refs.join(keys.select("repo_id").distinct(), "repo_id", "left_semi")
    source_code = git.source_code_report(t.repos, items, t.git_commits)
    write_report(source_code, f"{out_dir}/source_code", partition_by=["repo_id", "branch"])
    write_report(git.commit_report(t.repos, commits), f"{out_dir}/commits", partition_by=["repo_id"])
    write_report(git.tag_report(refs, commits), f"{out_dir}/tags", partition_by=["repo_id"])
    write_report(git.commit_tags(commits, refs), f"{out_dir}/all_commits",
                 partition_by=["repo_id"])
    _summary(spark, out_dir, "git_discovery", "Git source code report",
             "Inventory of branches, files, commits and tags before migration", started, tables_dir)
    return source_code


def run_tfvc_discovery(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Files per branch, branch counts, changesets and shelvesets of the project_scope manifest (or everything).

    Each report is one dataset per project.  All projects are processed in
    one job; a project whose listings are missing simply has no rows and
    never stops the others.  Scope rows that name no project are reported.
    """
    started = time.time()
    t = Landed(spark, tables_dir)
    named, missed = scope.projects_in_scope(t.manifest_rows, t.projects)
    write_report(missed, f"{out_dir}/rejected_manifest_rows", fmt="csv")
    own = ["collection", "project"]
    items, changesets, projects = t.tfvc_items, t.changesets, t.projects
    if t.manifest_rows.where(F.col("sheet") == "project_scope").limit(1).count():
        items = items.join(named, own, "left_semi")
        projects = projects.join(named, own, "left_semi")
    changeset_rows = tfvc.changeset_report(changesets).join(
        projects.select(*own).distinct(), own, "left_semi")
    files = tfvc.files_report(items, t.changes, changesets)
    write_report(files, f"{out_dir}/files", partition_by=own)
    write_report(tfvc.branch_item_counts(items), f"{out_dir}/branches", partition_by=own)
    write_report(changeset_rows, f"{out_dir}/changesets", partition_by=own)
    write_report(tfvc.shelveset_report(changesets, projects), f"{out_dir}/shelvesets", partition_by=own)
    _summary(spark, out_dir, "tfvc_discovery", "TFVC files report",
             "Items per branch with their latest changeset", started, tables_dir)
    return files


def run_work_item_discovery(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Work-item report for the project_scope manifest, one dataset per project, plus type counts."""
    from cairn.plans.work_item_jobs import work_item_discovery
    started = time.time()
    t = Landed(spark, tables_dir)
    expanded, rejected = scope.expand_project_scope(t.manifest_rows, t.projects)
    write_report(rejected, f"{out_dir}/rejected_manifest_rows", fmt="csv")
    report = work_item_discovery(spark, tables_dir, expanded)
    write_report(report, f"{out_dir}/work_items", partition_by=["collection", "project"])
    counts = workitems.type_counts(t.work_items).join(
        report.select("collection", "project").distinct(), ["collection", "project"], "left_semi")
    write_report(counts, f"{out_dir}/type_counts", partition_by=["collection"])
    _summary(spark, out_dir, "work_item_discovery", "Work item report",
             "Work items with cleaned descriptions, people, comments and links", started, tables_dir)
    return report


def _listing_pages(spark: SparkSession, pages_dir: str) -> DataFrame:
    """Landed pages: text files, one page a line, in folders ``collection=.../project=.../page=...``.

    A folder may hold many pages: a page that begins with its number, as in
    ``{"page": 12, "value": [...]}``, keeps it; any other has its folder's.
    """
    named = F.nullif(F.regexp_extract("value", r'^\s*\{\s*"page"\s*:\s*(\d+)', 1), F.lit("")).cast("long")
    return (spark.read.schema("value string, collection string, project string, page long").text(pages_dir)
            .select("collection", "project", F.coalesce(named, "page").alias("page"), F.col("value").alias("text"),
                    F.col("_metadata.file_path").alias("file"))
            .withColumn("file", F.concat_ws(", page ", "file", "page")))


def _finished_reports(log: DataFrame, out_dir: str, title: str, purpose: str, source: str, named_by: Sequence[str]) -> None:
    """Writes a summary of each finished report of a log."""
    done = log.where("status = 'done'").select(
        F.concat_ws("/", *named_by).alias("report"), F.concat("project", F.lit(f" {title}")).alias("title"),
        F.lit(purpose).alias("purpose"), "started", "finished", F.current_user().alias("user"), F.lit(source).alias("input"))
    write_report(profile.report_summaries(done), f"{out_dir}/summary", fmt="csv")


def run_work_item_discovery_by_project(spark: SparkSession, pages_dir: str, out_dir: str, item_schema: StructType,
                                       page_size: int) -> DataFrame:
    """Work-item report of every project from its landed listing pages, one after the other; returns the log.

    ``pages_dir`` holds text files, one page a line, in folders
    ``collection=.../project=.../page=...``.  Where there are many pages, land
    them many to a folder, each beginning with its number (``{"page": 12,
    "value": [...]}``), as files cost more than lines.  A project with a damaged page
    fails as a whole and leaves no report; the others are made all the same.
    A summary of each finished report is written beside them.
    """
    pages = _listing_pages(spark, pages_dir)
    scopes = [tuple(r) for r in pages.select("collection", "project").distinct().collect()]  # one row per project

    def report(collection: str, project: str) -> DataFrame:
        own = pages.where((F.col("collection") == collection) & (F.col("project") == project))
        rows, _ = parse_api_pages(whole_pages(own, "file"), item_schema, page_size)
        return workitems.work_item_report(rows)

    log = run_reports(spark, {s: partial(report, *s) for s in scopes}, ["collection", "project"], f"{out_dir}/work_items")
    _finished_reports(log, out_dir, "work items", "Work items with cleaned descriptions, people, comments and links",
                      pages_dir, ["collection", "project"])
    return log


#: Reports of a project by name, each made from the project's listings.
GIT_REPORTS = {
    "source_code": lambda t: git.source_code_report(t("repos"), t("git_items"), t("git_commits")),
    "commits": lambda t: git.commit_report(t("repos"), t("git_commits")),
    "tags": lambda t: git.tag_report(t("git_refs"), t("git_commits")),
    "all_commits": lambda t: git.commit_tags(t("git_commits"), t("git_refs")),
}
TFVC_REPORTS = {
    "files": lambda t: tfvc.files_report(t("tfvc_items"), t("changes"), t("changesets")),
    "branches": lambda t: tfvc.branch_item_counts(t("tfvc_items")),
    "changesets": lambda t: tfvc.changeset_report(t("changesets")),
}


def run_discovery_by_project(spark: SparkSession, pages_dir: str, out_dir: str, schemas: Mapping[str, StructType],
                             page_size: int, reports: Mapping[str, Callable[[Callable[[str], DataFrame]], DataFrame]]) -> DataFrame:
    """Every report of every project from landed listing pages; returns the log, one row per project and report.

    ``schemas`` names the listings and types their items; the pages of each
    lie in a folder of its name below ``pages_dir``, laid out as for the
    work items.  ``reports`` is ``GIT_REPORTS``, ``TFVC_REPORTS`` or the like.
    A damaged page fails only the reports of its project that read its
    listing.  A project that lacks a listing has no items of that kind.
    """
    pages = {name: _listing_pages(spark, f"{pages_dir}/{name}") for name in schemas}
    scopes = reduce(DataFrame.union, [p.select("collection", "project") for p in pages.values()]).distinct()

    def listing(collection: str, project: str, name: str) -> DataFrame:
        own = pages[name].where((F.col("collection") == collection) & (F.col("project") == project))
        return parse_api_pages(whole_pages(own, "file"), schemas[name], page_size)[0]

    def report(collection: str, project: str, name: str) -> DataFrame:
        return reports[name](partial(listing, collection, project))

    named = [(*s, name) for s in scopes.collect() for name in reports]  # a few rows per project
    log = run_reports(spark, {n: partial(report, *n) for n in named}, ["collection", "project", "report"], f"{out_dir}/reports")
    _finished_reports(log, out_dir, "discovery", "Inventory of a project before its migration", pages_dir,
                      ["collection", "project", "report"])
    return log


def run_reconciliation(spark: SparkSession, tables_dir: str, staging_dir: str, out_dir: str,
                       purge: bool = True) -> DataFrame:
    """Stage each load-plan entity, compare staged counts, write the report per project and all differences, purge the stage.

    Staging is one distributed job (landed records joined to the load plan)
    and replaces an earlier load of the same (recon_type, side, tag, entity);
    the purge removes exactly the partitions this run staged.
    """
    t = Landed(spark, tables_dir)
    records = reconcile.staged_records(t.manifest_rows, t.repos, t.git_refs, t.work_items, t.tfvc_items)
    written = stage_records(records, staging_dir)
    counts = staged_counts(spark, staging_dir)
    named = reconcile.load_plan_entities(t.manifest_rows)
    counts = (named.select("recon_type", "side", "tag", "entity").distinct()
              .join(counts, ["recon_type", "side", "tag", "entity"], "left")
              .withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("bigint")))
    status = reconcile.reconcile_counts(counts, reconcile.load_plan_tags(t.manifest_rows))
    per_project = reconcile.project_reconciliation(t.manifest_rows, t.repos, t.git_refs, t.work_items, t.tfvc_items)
    write_report(reconcile.project_reconciliation_wide(per_project.checkpoint()), f"{out_dir}/reconciliation", fmt="csv",
                 partition_by=["tag"])
    write_report(reconcile.reconciliation_differences(t.manifest_rows, t.repos, t.git_refs, t.work_items, t.tfvc_items),
                 f"{out_dir}/differences", partition_by=["tag"])
    status.write.parquet(f"{out_dir}/status")
    result = spark.read.parquet(f"{out_dir}/status")
    if purge:
        purge_written(spark, written)
    return result


def run_tfvc_migration(spark: SparkSession, tables_dir: str, out_dir: str, collection: str,
                       project: str, target_root: str, max_items: int = 1000) -> DataFrame:
    """Plan a project move and write its changeset documents; a rerun sends only unwritten batches.

    A plan that an earlier attempt finished is kept; one that it left
    half-written is ignored and written anew.
    """
    t = Landed(spark, tables_dir)
    plan, skipped = changelog.migration_plan(t.changes, t.tfvc_items, collection, project, target_root)
    write_once(skipped, f"{out_dir}/skipped_deletes", fmt="csv")
    plan = spark.read.parquet(write_once(plan, f"{out_dir}/plan"))
    content = changelog.encoded_versions(t.changes, collection, plan)
    batches = changelog.assemble_changesets(plan, f"Migrated from {collection}/{project}", max_items,
                                            content=content)
    write_batches(batches, f"{out_dir}/changesets")
    return plan


def run_tfvc_history_migration(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Replay all changesets into an empty target: a document per changeset with its files, and skipped deletes.

    The plan is written once; a rerun writes only documents that are missing.
    """
    t = Landed(spark, tables_dir)
    changed = spark.read.parquet(write_once(history.effects(t.changes), f"{out_dir}/effects"))
    write_once(changed.where(F.col("change") == "skipped").drop("change"), f"{out_dir}/skipped_deletes", fmt="csv")
    numbered = history.target_changesets(changed).withColumnRenamed("target_changeset", "batch")
    planned = changed.where(F.col("change") != "skipped").join(numbered, ["collection", "changeset_id"])
    items = positions_within(planned, ["collection", "batch"], [F.col("path")], out="item")
    headings = history.changeset_headings(numbered, t.changesets).select(
        "collection", "batch", "changeset_id", "author", "created", "comment")
    write_documents(history.with_upload_content(items, t.changes),
                    ["path", "change", "content_type", "encoding", "payload"], headings, f"{out_dir}/changesets", ["collection"])
    return numbered


def run_mirror_plan(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Mirror plan of the manifest's repository pairs, and the pairs that have none with the reason."""
    t = Landed(spark, tables_dir)
    pairs_found = git.manifest_repo_pairs(t.manifest_rows, t.repos)
    write_report(pairs_found.where(F.col("reason").isNotNull()), f"{out_dir}/rejected_pairs", fmt="csv")
    write_report(git.manifest_mirror_plan(t.manifest_rows, t.repos, t.git_refs), f"{out_dir}/refs")
    return spark.read.parquet(f"{out_dir}/refs")


def run_work_item_migration(spark: SparkSession, tables_dir: str, out_dir: str, field_rules: Sequence[object] = (),
                            user_map: DataFrame | None = None, replay: bool = False,
                            max_revisions: int = 0) -> DataFrame:
    """Work-item migration of every manifest pair: nodes to create, field values to write and a run log.

    ``field_rules`` is an ordered rule list, each rule limited to item types
    where it should be; ``user_map`` (source, target) renames people.  Every
    item of a pair has one outcome: 'skipped' if the target project has its
    copy, 'failed' if the target process lacks its type or the field that
    refers back to the source, else 'migrated'.  Only migrated items have
    field values.
    """
    t = Landed(spark, tables_dir)
    fields = rules.target_fields(field_rules)
    defined = pairs.target_definitions(t.manifest_rows, t.projects, t.processes)
    found = (pairs.pair_items(t.manifest_rows, t.work_items)
             .withColumn("type", F.try_element_at(fields, F.lit("System.WorkItemType")))
             .join(defined, ["row_id", "type"], "left"))
    reason = (F.when(F.col("copied"), F.lit("already migrated")).when(F.col("defined").isNull(), F.lit("type missing"))
              .when(~F.array_contains("defined", rules.REFLECTED_FIELD), F.lit("field missing")))
    outcome = F.when(F.col("copied"), F.lit("skipped")).when(reason.isNotNull(), F.lit("failed")).otherwise(F.lit("migrated"))
    found = found.withColumns({"outcome": outcome, "reason": reason}).drop("defined")
    write_report(found.select("row_id", "collection", "id", "outcome", "reason"), f"{out_dir}/run_log", fmt="csv")
    todo = found.where(F.col("outcome") == "migrated")
    write_report(pairs.pair_nodes_to_create(todo, t.projects), f"{out_dir}/nodes_to_create", fmt="csv")
    if replay:
        history = t.revisions.join(todo.select("collection", "id").distinct(), ["collection", "id"], "left_semi")
        write_report(rules.replay_revisions(history, max_revisions), f"{out_dir}/revisions", partition_by=["collection"])
    write_report(pairs.migrated_fields(todo, field_rules, user_map), f"{out_dir}/field_values", partition_by=["row_id"])
    return spark.read.parquet(f"{out_dir}/field_values")


def run_work_item_history_migration(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Replay the revisions of every manifest pair's remaining items, one pair after the other; returns the log.

    Written first: the nodes to create, also those that only old revisions
    use, each item's whole history as one JSON text to attach, and the items
    that have no revisions.
    """
    t = Landed(spark, tables_dir)
    todo = pairs.pair_items(t.manifest_rows, t.work_items).where(~F.col("copied"))
    replayed = pairs.revisions_to_replay(todo, t.revisions)
    write_report(pairs.pair_nodes_to_create(replayed, t.projects), f"{out_dir}/nodes_to_create", fmt="csv")
    write_report(todo.join(t.revisions, ["collection", "id"], "left_anti").select(*pairs.ITEM),
                 f"{out_dir}/without_revisions", fmt="csv")
    own = t.revisions.join(todo.select("collection", "id").distinct(), ["collection", "id"], "left_semi")
    write_report(rules.revision_history_json(own), f"{out_dir}/history_attachments")

    def values(row_id: int) -> DataFrame:
        return pairs.migrated_history(todo.where(F.col("row_id") == row_id), t.revisions)

    named = [r.row_id for r in scope.normalize_migration_pairs(t.manifest_rows).select("row_id").collect()]  # the manifest's rows
    return run_reports(spark, {(str(r),): partial(values, r) for r in named}, ["row_id"], f"{out_dir}/field_values")


def run_link_migration(spark: SparkSession, tables_dir: str, out_dir: str, copies: DataFrame | None = None) -> DataFrame:
    """Code links after a migration with history, and descriptions with the addresses of attachment copies.

    ``copies`` (address, copy) lists the attachments' copies.  Links without
    a counterpart and attachments without a copy are reported.
    """
    t = Landed(spark, tables_dir)
    write_report(code_link_migration(spark, tables_dir), f"{out_dir}/code_links")
    moved = spark.read.parquet(f"{out_dir}/code_links")
    write_report(moved.where("status = 'unmapped'"), f"{out_dir}/unmapped_links", fmt="csv")
    if copies is not None:
        texts = workitems.current_source_values(
            t.work_items, F.col("server_url"), workitems.field("System.Description").alias("text"))
        write_report(links.move_attachment_links(texts, copies), f"{out_dir}/descriptions")
        write_report(links.addresses_without_copy(texts, copies), f"{out_dir}/not_copied", fmt="csv")
    return moved


def run_collection_inventory(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Collection inventory written as one dataset partitioned by collection."""
    t = Landed(spark, tables_dir)
    inv = tfvc.collection_inventory(t.projects, t.repos, t.git_refs, t.tfvc_items)
    write_report(inv, f"{out_dir}/collection_inventory", partition_by=["collection"])
    return spark.read.parquet(f"{out_dir}/collection_inventory")


def run_manifest_validation(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Validated manifest rows: accepted rows per sheet, rejected rows (with reason) to a reject table."""
    checked = scope.validate_manifest(Landed(spark, tables_dir).manifest_rows)
    write_report(checked.where(F.col("status") == "accepted").drop("status", "reason"),
                 f"{out_dir}/accepted", partition_by=["sheet"])
    write_report(checked.where(F.col("status") == "rejected"), f"{out_dir}/rejected", fmt="csv")
    return checked
