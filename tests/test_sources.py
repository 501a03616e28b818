"""Readers and writers: manifests, API pages, snapshot folders, staging, changeset documents."""

import json
import os
import tempfile

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cairn.sources import changeset_docs
from cairn.sources.api_pages import parse_api_pages
from cairn.sources.manifest import scan_manifest
from cairn.sources.snapshot_files import list_files, read_snapshot_files
from cairn.sources.staging import purge_written, scan_staged, stage_tables, staged_counts


def test_manifest_headers_cells_and_tokens(spark):
    d = tempfile.mkdtemp(prefix="manifest-")
    path = os.path.join(d, "scope.csv")
    with open(path, "w") as fh:
        # made-up token value for the test
        fh.write(" Server URL ,Project Name,PAT\n  http://h/tfs/C ,\tP \t,not-a-real-token\n")
    df = scan_manifest(spark, path, sheet="git_scope", required=["server_url"],
                       renames={"project_name": "project"})
    row = df.first().asDict()
    assert row["server_url"] == "http://h/tfs/C" and row["project"] == "P" and "pat" not in row
    with pytest.raises(ValueError):
        scan_manifest(spark, path, required=["repository_name"])


def test_api_pages_rows_and_rejects(spark):
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    pages = spark.createDataFrame([
        (0, '{"value": [{"id": 1, "name": "a"}, {"id": 2, "name": "b"}]}'),
        (1, '{"value": [{"id": 3, "name": "c"}, 7]}'),
        (2, '{"value": [{"id": 4'),
        (3, '{"count": 0}')], "page bigint, text string")
    rows, rejects = parse_api_pages(pages, schema, page_size=2)
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "a", 0), (2, "b", 1), (3, "c", 2)]
    assert sorted((r["page"], r["position"]) for r in rejects.collect()) == [(1, 1), (2, None), (3, None)]


def test_snapshot_folder(spark, tmp_path):
    files = {"a/b/x.txt": b"hello\r\n", "y.bin": b"\x00\x01\xff", "empty": b"", ".hidden/_part": b"h", "_SUCCESS": b"",
             "sp ace/50% #1=é.txt": b"n", "z.gz": b"not packed", "back\\slash": b"b", **{f"deep/{i}/{i}/f": b"%d" % i for i in range(40)}}
    for name, data in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(data)
    (tmp_path / "no files").mkdir()
    got = {r[0]: (bytes(r[1]), r[2]) for r in read_snapshot_files(spark, f"{tmp_path}/").collect()}
    assert got == {name: (data, len(data)) for name, data in files.items()}
    # A task that may list few entries hands its folders on.
    listed = {r[0]: r[1] for r in list_files(spark, str(tmp_path), entries_per_task=5).collect()}
    assert listed == {name: len(data) for name, data in files.items()}


def test_staging_tags_are_exact_and_reloads_replace(spark):
    stage = os.path.join(tempfile.mkdtemp(prefix="stage-"), "staged")
    rows = spark.range(3).withColumnRenamed("id", "repo_id")
    w1 = stage_tables({"repos": rows}, stage, "git", "source", "t1")
    stage_tables({"repos": rows}, stage, "git", "source", "t1")
    w10 = stage_tables({"repos": rows.limit(2)}, stage, "git", "source", "t10")
    counts = {r["tag"]: r["row_count"] for r in staged_counts(spark, stage).collect()}
    assert counts == {"t1": 3, "t10": 2}
    assert scan_staged(spark, stage, tag="t1").count() == 3
    purge_written(spark, w1)
    assert {r["tag"] for r in staged_counts(spark, stage).collect()} == {"t10"}
    assert w10


def test_changeset_documents_resume_by_part(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changeset_docs, "DOCUMENTS_PER_PART", 10)
    out, sizes = str(tmp_path / "changesets"), {("A b/%", i): i % 5 + 1 for i in range(25)} | {("B", 3): 300}
    changes = spark.createDataFrame([(c, b, i, f"$/T/{i}\n\n\u2028", None if i % 2 else "x" * i) for (c, b), n in sizes.items()
                                     for i in range(n, 0, -1)], "collection string, batch long, item int, path string, payload string")
    headings = spark.createDataFrame([(*k, 'say "hi"\n\n') for k in sizes], "collection string, batch long, comment string")

    def write(rows):
        changeset_docs.write_documents(changes.where(rows), ["path", "payload"], headings.where(rows), out, ["collection"])
        files = {f: f.stat().st_mtime_ns for f in (tmp_path / "changesets").rglob("part-*")}
        return files, changeset_docs.read_documents(spark, out).collect()

    first, docs = write("batch < 10")
    assert len(docs) == 11
    again, docs = write("true")
    assert first.items() <= again.items()  # parts that were there stay as they are
    assert write("true")[0] == again
    found = {(d.collection, json.loads(d.document)["batch"]): json.loads(d.document) for d in docs}
    assert len(docs) == len(found) and found.keys() == sizes.keys()
    for key, n in sizes.items():
        assert found[key]["comment"] == 'say "hi"\n\n'
        assert found[key]["changes"] == [{"path": f"$/T/{i}\n\n\u2028"} | ({} if i % 2 else {"payload": "x" * i}) for i in range(1, n + 1)]


def test_partitioned_reports_have_few_files(spark, tmp_path):
    from cairn.sources.reports import write_report
    rows = spark.range(4000, numPartitions=40).selectExpr("id", "id % 3 as branch")
    write_report(rows, str(tmp_path / "r"), partition_by=["branch"])
    assert len(list((tmp_path / "r").rglob("part-*"))) == 3
    assert spark.read.parquet(str(tmp_path / "r")).count() == 4000


def test_parquet_manifest_and_titled_csv_report(spark):
    from cairn.functions.text import title_from_name
    from cairn.sources.reports import write_report
    from pyspark.sql import functions as F
    d = tempfile.mkdtemp(prefix="manifest-pq-")
    src = spark.createDataFrame([(" http://h/tfs/C/ ", "P", "R")], "`Server URL` string, `Project Name` string, `Repository Name` string")
    src.write.parquet(os.path.join(d, "m.parquet"))
    m = scan_manifest(spark, os.path.join(d, "m.parquet"), sheet="repo_pairs", fmt="parquet",
                      renames={"project_name": "project", "repository_name": "repo"})
    assert m.select("server_url", "project", "repo", "sheet").first().asDict() == {
        "server_url": "http://h/tfs/C/", "project": "P", "repo": "R", "sheet": "repo_pairs"}
    titles = {c: spark.range(1).select(title_from_name(F.lit(c))).first()[0] for c in ("server_url", "repo")}
    out = os.path.join(d, "report")
    write_report(m.select("server_url", "repo"), out, fmt="csv", titles=titles)
    header = spark.read.option("header", True).csv(out).columns
    assert header == ["Server Url", "Repo"]
    with pytest.raises(Exception):
        write_report(m.select("server_url", "repo"), out, fmt="csv")


def test_staged_tags_stay_text_and_empty_entities_replace_old_rows(spark, tmp_path):
    rows, stage = spark.range(3), str(tmp_path / "stage")
    written = stage_tables({"repos": rows}, stage, "git", "source", "wave: 1")
    stage_tables({"repos": rows}, stage, "git", "source", "01")
    stage_tables({"repos": rows.limit(0)}, stage, "git", "source", "01")
    assert {r["tag"]: r["row_count"] for r in staged_counts(spark, stage).collect()} == {"wave: 1": 3, "01": 0}
    assert scan_staged(spark, stage, tag="01").count() == 0
    purge_written(spark, written)
    assert {r["tag"] for r in staged_counts(spark, stage).collect()} == {"01"}


def test_a_tag_without_entities_is_not_matched(spark):
    from cairn.operators.reconcile import load_plan_tags, reconcile_counts
    names = ["row_id", "sheet", "server_url", "project", "recon_type", "node_point", "tag", *[f"sheet_{i}" for i in range(1, 5)]]
    plan = spark.createDataFrame([(1, "load_plan", "u", "p", "git", "Source", "t9", None, " ", None, None)],
                                 ", ".join(f"{n} {'long' if n == 'row_id' else 'string'}" for n in names))
    counts = spark.createDataFrame([], "recon_type string, side string, tag string, entity string, row_count long")
    assert [tuple(r) for r in reconcile_counts(counts, load_plan_tags(plan)).collect()] == [("git", "t9", 0, 0, "NOT MATCHED")]


def test_a_failing_report_stops_no_other(spark, tmp_path):
    from pyspark.sql import functions as F
    from cairn.sources.report_runs import run_reports

    def broken():
        return spark.range(50).select(F.when(F.col("id") == 30, F.raise_error(F.lit("row 30 is bad"))).otherwise("x").alias("v"))

    log = run_reports(spark, {("a/b", "x"): lambda: spark.range(7), ("a/b", "y"): broken, ("c", "x"): lambda: spark.table("no_such_table"),
                              ("c", "y"): lambda: spark.range(0)}, ["p", "q"], str(tmp_path))
    rows = {(r.p, r.q): r for r in log.collect()}
    assert {k: (r.status, r.report_rows) for k, r in rows.items()} == {
        ("a/b", "x"): ("done", 7), ("a/b", "y"): ("failed", None), ("c", "x"): ("failed", None), ("c", "y"): ("done", 0)}
    assert "row 30 is bad" in rows["a/b", "y"].error and "no_such_table" in rows["c", "x"].error
    assert all(r.started <= r.finished for r in rows.values())
    assert spark.read.parquet(rows["a/b", "x"].path).count() == 7
    assert not [f for f in (tmp_path / "a%2Fb" / "y").rglob("*")]
