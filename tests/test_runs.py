"""End-to-end runs write their outputs, purge what they staged and resume without duplicates."""

import json
import os
import tempfile

from cairn.plans import reconciliation, runs
from cairn.plans.migration_jobs import tfvc_history_migration
from cairn.sources.changeset_docs import read_documents
from compare import norm


def test_reconciliation_run_matches_the_query(spark, small_dir):
    out = tempfile.mkdtemp(prefix="recon-run-")
    stage = os.path.join(out, "stage")
    status = runs.run_reconciliation(spark, small_dir, stage, os.path.join(out, "report"))
    rows = lambda df: sorted(tuple(norm(v) for v in r) for r in df.collect())
    assert rows(status) == rows(reconciliation.reconcile_counts(spark, small_dir))
    staged = [f for _, _, fs in os.walk(stage) for f in fs if f.endswith(".parquet")]
    assert staged == []
    assert os.listdir(os.path.join(out, "report", "reconciliation"))
    differences = spark.read.parquet(os.path.join(out, "report", "differences"))
    assert differences.count() == reconciliation.reconciliation_differences(spark, small_dir).count() > 0


def test_link_run_reports_what_has_no_counterpart(spark, mid_dir):
    out = tempfile.mkdtemp(prefix="link-run-")
    copies = spark.createDataFrame([("http://nowhere", "x")], "address string, copy string")
    moved = runs.run_link_migration(spark, mid_dir, out, copies)
    assert {"mapped", "unmapped"} <= {r.status for r in moved.select("status").distinct().collect()}
    missing = spark.read.option("header", True).csv(os.path.join(out, "not_copied"))
    assert missing.count() > 0 and spark.read.parquet(os.path.join(out, "descriptions")).where("replaced > 0").count() == 0


def test_migration_run_resumes(spark, small_dir):
    out = tempfile.mkdtemp(prefix="mig-run-")
    plan = runs.run_tfvc_migration(spark, small_dir, out, "Legacy", "Legacy ERP", "$/Legacy ERP", 20)
    assert plan.count() > 0
    first = sorted(os.listdir(os.path.join(out, "changesets")))
    runs.run_tfvc_migration(spark, small_dir, out, "Legacy", "Legacy ERP", "$/Legacy ERP", 20)
    docs = read_documents(spark, os.path.join(out, "changesets")).collect()
    assert sorted(os.listdir(os.path.join(out, "changesets"))) == first
    paths = [c["target_path"] for d in docs for c in json.loads(d.document)["changes"]]
    assert sorted(paths) == sorted(r.target_path for r in plan.collect())


def test_history_run_writes_each_changeset_and_resumes(spark, small_dir):
    out = tempfile.mkdtemp(prefix="hist-run-")
    for _ in range(2):
        runs.run_tfvc_history_migration(spark, small_dir, out)
        docs = [(d.collection, json.loads(d.document)) for d in read_documents(spark, os.path.join(out, "changesets")).collect()]
        written = {(c, d["changeset_id"], change["path"], d["batch"], change["change"], d["comment"]) for c, d in docs for change in d["changes"]}
        planned = tfvc_history_migration(spark, small_dir).drop("author", "created").collect()
        assert written == {tuple(r) for r in planned} and len(planned) == sum(len(d["changes"]) for _, d in docs)
    assert any("payload" in change for _, d in docs for change in d["changes"])
    assert spark.read.parquet(os.path.join(out, "effects", "*")).where("change = 'skipped'").count() == sum(
        len(open(os.path.join(folder, f)).readlines()) - 1 for folder, _, names in os.walk(os.path.join(out, "skipped_deletes"))
        for f in names if f.startswith("part-"))


def test_migration_run_replaces_a_half_written_plan(spark, small_dir):
    out = tempfile.mkdtemp(prefix="mig-stop-")
    os.makedirs(os.path.join(out, "plan", "attempt-stopped", "_temporary"))
    plan = runs.run_tfvc_migration(spark, small_dir, out, "Legacy", "Legacy ERP", "$/Legacy ERP", 20)
    assert plan.count() > 0 and os.listdir(os.path.join(out, "changesets"))


def test_work_item_run_logs_one_outcome_per_item(spark, small_dir):
    out = tempfile.mkdtemp(prefix="wi-run-")
    values = runs.run_work_item_migration(spark, small_dir, out)
    log = spark.read.option("header", True).csv(os.path.join(out, "run_log")).where("row_id is not null")
    items = {(int(r["row_id"]), r["collection"], int(r["id"])): r["outcome"] for r in log.collect()}
    assert log.count() == len(items) and set(items.values()) <= {"migrated", "skipped", "failed"}
    written = {tuple(r) for r in values.select("row_id", "collection", "id").distinct().collect()}
    assert written == {item for item, outcome in items.items() if outcome == "migrated"}


def test_mirror_run_reports_pairs_without_a_plan(spark, small_dir):
    out = tempfile.mkdtemp(prefix="mirror-run-")
    runs.run_mirror_plan(spark, small_dir, out)
    rejected = spark.read.option("header", True).csv(os.path.join(out, "rejected_pairs"))
    assert "missing repo" in {r["reason"] for r in rejected.collect()}


def test_discovery_runs_write_reports(spark, small_dir):
    out = tempfile.mkdtemp(prefix="disc-run-")
    runs.run_git_discovery(spark, small_dir, os.path.join(out, "git"))
    runs.run_tfvc_discovery(spark, small_dir, os.path.join(out, "tfvc"))
    runs.run_work_item_discovery(spark, small_dir, os.path.join(out, "wi"))
    runs.run_collection_inventory(spark, small_dir, os.path.join(out, "inv"))
    runs.run_manifest_validation(spark, small_dir, os.path.join(out, "manifest"))
    runs.run_work_item_migration(spark, small_dir, os.path.join(out, "wim"), replay=True)
    for sub in ("git/source_code", "git/tags", "git/summary", "tfvc/files", "tfvc/shelvesets",
                "wi/work_items", "wi/type_counts", "inv/collection_inventory", "manifest/rejected",
                "wim/run_log", "wim/field_values", "wim/nodes_to_create"):
        assert os.path.isdir(os.path.join(out, sub)), sub


def test_damaged_page_stops_only_reports_that_read_it(spark, small_dir):
    """Made-up listings of two projects; the first lists its commits in a page cut off in the middle."""
    out = tempfile.mkdtemp(prefix="by-project-run-")
    tables = {name: spark.read.parquet(f"{small_dir}/{name}.parquet").schema for name in ("repos", "git_refs", "git_items", "git_commits")}

    def land(listing, project, items, end=None):
        folder = os.path.join(out, "pages", listing, "collection=Main", f"project={project}", "page=0")
        os.makedirs(folder)
        with open(os.path.join(folder, "page.json"), "w") as f:
            f.write(json.dumps({"value": items})[:end])

    for project in ("A b", "C"):
        land("repos", project, [{"repo_id": project, "side": "source", "collection": "Main", "project": project, "repo": "r"}])
        land("git_commits", project, [{"repo_id": project, "branch": "main", "commit_id": c, "paths": ["/x"]} for c in "12"],
             20 if project == "A b" else None)
        land("git_refs", project, [{"repo_id": project, "side": "source", "ref": "refs/tags/v1", "object_id": "1"}])
    land("git_items", "C", [{"repo_id": "C", "branch": "main", "path": p, "git_object_type": "blob"} for p in ("/x", "/y", "/x")])
    log = runs.run_discovery_by_project(spark, os.path.join(out, "pages"), out, tables, 100, runs.GIT_REPORTS).collect()
    found = {(r.project, r.report): r.report_rows for r in log}
    assert found == {("A b", r): None for r in runs.GIT_REPORTS} | {
        ("C", "source_code"): 2, ("C", "commits"): 2, ("C", "tags"): 0, ("C", "all_commits"): 2}
    assert all("git_commits" in r.error and r.path is None for r in log if r.project == "A b")
    report = next(r.path for r in log if (r.project, r.report) == ("C", "all_commits"))
    assert {(r.commit_id, r.tag) for r in spark.read.parquet(report).collect()} == {("1", "refs/tags/v1"), ("2", "not tagged")}
    assert os.listdir(os.path.join(out, "summary"))


def test_a_folder_may_hold_many_pages(spark, small_dir):
    """Made-up listings: three pages in one file, each beginning with its number; the third is cut off in the middle."""
    pages = os.path.join(tempfile.mkdtemp(prefix="many-pages-"), "pages")
    schema = spark.read.parquet(f"{small_dir}/repos.parquet").drop("seq").schema
    for project, end in (("A", None), ("B", 30)):
        folder = os.path.join(pages, "repos", "collection=Main", f"project={project}", "page=0")
        os.makedirs(folder)
        lines = [json.dumps({"page": page, "value": [{"repo_id": f"{page}-{i}"} for i in range(2)]}) for page in (7, 0, 3)]
        with open(os.path.join(folder, "pages.txt"), "w") as f:
            f.write("\n".join([*lines[:2], lines[2][:end]]))
    log = runs.run_discovery_by_project(spark, pages, os.path.dirname(pages), {"repos": schema}, 100, {"listed": lambda t: t("repos")})
    found = {r.project: r for r in log.collect()}
    listed = spark.read.parquet(found["A"].path).collect()
    assert {(r.repo_id, r.seq) for r in listed} == {(f"{page}-{i}", 100 * page + i) for page in (7, 0, 3) for i in range(2)}
    assert found["B"].status == "failed" and found["B"].error.endswith("pages.txt, page 3")
