"""Edge cases on small hand-built rows: prefixes, wildcards, ties, encodings, delete rules."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from cairn.functions.encoding import is_binary, percent_encode, upload_payload
from cairn.functions.paths import folder_level, last_segment, tfvc_project_folder
from cairn.functions.text import html_to_text, scrub_ascii
from cairn.operators import changelog, git, reconcile, tfvc, workitems

REFS = "repo_id string, side string, ref string, object_id string, peeled_object_id string, " \
       "tag_message string, tagged_by struct<name:string,email:string,date:timestamp>, seq bigint"
ITEMS = "path string, side string, collection string, project string, is_folder boolean, size bigint, " \
        "is_branch boolean, branch_name string, valid_from bigint, valid_to bigint, seq bigint"
CHANGES = "changeset_id bigint, collection string, project string, path string, change_type string, " \
          "content binary, seq bigint"


def col_values(df, c):
    return sorted(r[0] for r in df.select(c).collect())


def test_named_branch_narrows_blank_branch_rows(spark):
    repos = spark.createDataFrame(
        [("r1", "source", "http://h/tfs/C", "C", "P", "R", None, None, 0)],
        "repo_id string, side string, server_url string, collection string, project string, repo string, "
        "default_branch string, size bigint, seq bigint")
    refs = spark.createDataFrame([("r1", "source", "refs/heads/main", "a", None, None, None, 0),
                                  ("r1", "source", "refs/heads/dev", "b", None, None, None, 1)], REFS)
    rows = spark.createDataFrame([(1, "http://h/tfs/C/", "P", "R", None), (2, "http://h/tfs/C", "P", "R", "dev")],
                                 "row_id bigint, server_url string, project string, repo string, branch string")
    assert col_values(git.expand_git_scope(rows, repos, refs), "branch") == ["dev"]
    only_blank = rows.where("row_id = 1")
    assert col_values(git.expand_git_scope(only_blank, repos, refs), "branch") == ["dev", "main"]


def test_path_features(spark):
    df = spark.createDataFrame([("/",), ("/a/b.txt",)], "path string")
    got = {r[0]: (r[1], r[2]) for r in df.select("path", last_segment(F.col("path")),
                                                    folder_level(F.col("path"))).collect()}
    assert got == {"/": ("", 0), "/a/b.txt": ("b.txt", 1)}
    t = spark.createDataFrame([("$/P/a/b/c.cs",), ("$/P/c.cs",)], "path string")
    got = dict(t.select("path", tfvc_project_folder(F.col("path"))).collect())
    assert got == {"$/P/a/b/c.cs": "a/b", "$/P/c.cs": ""}


def test_empty_unflagged_tfvc_item_is_a_folder(spark):
    items = spark.createDataFrame([("$/P/x", "source", "C", "P", None, 0, None, None, None, None, 0),
                                   ("$/P/y", "source", "C", "P", None, 5, None, None, None, None, 1)], ITEMS)
    got = dict(tfvc.path_features(items).select("path", "file_type").collect())
    assert got == {"$/P/x": "Folder", "$/P/y": "File"}


def test_lightweight_tags(spark):
    refs = spark.createDataFrame([("r", "source", "refs/tags/v1", "c1", None, None, None, 0),
                                  ("r", "source", "refs/tags/v2", "c1", None, None, None, 1)], REFS)
    commits = spark.createDataFrame(
        [("r", "main", "c1", "msg", ("a", "e", dt.datetime(2020, 1, 1)), ["/x"], 0)],
        "repo_id string, branch string, commit_id string, comment string, "
        "author struct<name:string,email:string,date:timestamp>, paths array<string>, seq bigint")
    assert git.tag_report(refs, commits).count() == 0
    assert col_values(git.commit_tags(commits, refs), "tag") == ["refs/tags/v2"]


def test_look_alike_branch(spark):
    rows = [("$/P", "source", "C", "P", True, None, None, None, None, None, 0),
            ("$/P/Main", "source", "C", "P", True, None, True, "Main", None, None, 1),
            ("$/P/Main2/x", "source", "C", "P", False, 3, None, None, None, None, 2)]
    items = spark.createDataFrame(rows, ITEMS)
    by_branch = tfvc.items_by_branch(items)
    assert ("$/P/Main", "$/P/Main2/x") in {(r[0], r[1]) for r in by_branch.select("branch_path", "path").collect()}
    assert col_values(tfvc.root_items(items), "path") == ["$/P"]
    assert col_values(tfvc.root_items(items, boundary=True), "path") == ["$/P", "$/P/Main2/x"]


def test_shelveset_id_split(spark):
    cs = spark.createDataFrame([(None, "shelveset", "n;a;b", "C", None, "u", dt.datetime(2020, 1, 1), None, 0),
                                (None, "shelveset", "plain", "C", None, "u", dt.datetime(2020, 1, 1), "c", 1)],
                               "changeset_id bigint, kind string, shelveset_id string, collection string, "
                               "project string, author string, created timestamp, comment string, seq bigint")
    projects = spark.createDataFrame([("source", "C", "P")], "side string, collection string, project string")
    got = {r[0]: (r[1], r[2], r[3]) for r in
           tfvc.shelveset_report(cs, projects).select("shelveset_id", "name", "owner_id", "comment").collect()}
    assert got == {"n;a;b": ("n", "a;b", "No comment"), "plain": ("plain", "", "c")}


def test_comment_ties_go_to_the_first_listed(spark):
    t = dt.datetime(2020, 1, 1)
    items = spark.createDataFrame(
        [(1, "source", "u", "C", "P", 1, {}, None, [(1, t, "a", "first"), (2, t, "b", "second")], 0),
         (2, "source", "u", "C", "P", 1, {}, None, [], 1),
         (3, "source", "u", "C", "P", 1, {}, None, None, 2)],
        "id bigint, side string, server_url string, collection string, project string, rev bigint, "
        "fields map<string,string>, relations array<struct<rel:string,url:string,name:string,size:bigint>>, "
        "comments array<struct<id:bigint,created:timestamp,created_by:string,text:string>>, seq bigint")
    got = dict(workitems.latest_comment(items).select("id", "comment").collect())
    assert got == {1: "first", 2: "No comments", 3: "No comments"}


def test_html_to_text(spark):
    df = spark.createDataFrame([("&lt;b&gt;x&lt;/b&gt; &amp; y",), ("<script>f()</script>a",),
                                ("1 &lt; 2 and 3 &gt; 2",), ('<a href="u">li\nnk</a>&nbsp',)], "h string")
    got = [r[0] for r in df.select(html_to_text(F.col("h"))).collect()]
    assert got == ["x & y", "f()a", "1  2", "li\nnk\xa0"]


def test_percent_encoding(spark):
    df = spark.createDataFrame([("a b*~/é+",)], "p string")
    full, keep = df.select(percent_encode(F.col("p")), percent_encode(F.col("p"), keep_slash=True)).first()
    assert full == "a%20b%2A~%2F%C3%A9%2B"
    assert keep == "a%20b%2A~/%C3%A9%2B"


def test_binary_detection_window(spark):
    text = b"a" * 1023
    df = spark.createDataFrame([(text + b"\x00",), (text + b"a" + b"\x00",), (b"",), (b"\t\r\n\x0c\xff",)],
                               "c binary")
    assert [r[0] for r in df.select(is_binary(F.col("c"))).collect()] == [True, False, False, False]


def test_upload_payload(spark):
    df = spark.createDataFrame([(bytes([0x41, 0xE9]),), (b"a\r\nb",), (b"\x00x",)], "c binary")
    t, e, p = upload_payload(F.col("c"))
    got = [tuple(r) for r in df.select(t, e, p).collect()]
    assert got == [("base64encoded", -1, "Qek="), ("rawText", 65001, "a\r\nb"), ("base64encoded", -1, "AHg=")]


def test_delete_rules(spark):
    ch = spark.createDataFrame([(3, "C", "P", "$/P/f", "add", None, 0), (2, "C", "P", "$/P/f", "delete", None, 1),
                                (1, "C", "P", "$/P/f", "add", None, 2)], CHANGES)
    assert changelog.replay_snapshot(ch, "any").count() == 0
    assert [r[0] for r in changelog.replay_snapshot(ch, "latest").select("version").collect()] == [3]
    assert [r[0] for r in changelog.tombstones(ch).select("delete_version").collect()] == [2]


def test_scope_respects_segment_boundary(spark):
    ch = spark.createDataFrame([(1, "C", "P", "$/App2/x", "add", None, 0), (1, "C", "P", "$/App/y", "add", None, 1),
                                (1, "C", "P", "$/App", "add", None, 2)], CHANGES)
    got = dict(changelog.scope_changes(ch, "C", "$/App").select("path", "relative_path").collect())
    assert got == {"$/App/y": "y", "$/App": ""}


def test_parent_folders_dropped(spark):
    ch = spark.createDataFrame([(1, "C", "P", "$/P/a", "add", None, 0), (1, "C", "P", "$/P/a/b", "add", None, 1),
                                (1, "C", "P", "$/P/ab", "add", None, 2)], CHANGES)
    assert col_values(changelog.live_paths(ch), "path") == ["$/P/a/b", "$/P/ab"]


def test_reconcile_verdicts(spark):
    counts = spark.createDataFrame(
        [("git", "source", "t1", "commits", 0),
         ("git", "source", "t2", "repos", 3), ("git", "target", "t2", "repos", 3),
         ("git", "source", "t3", "repos", 0), ("git", "target", "t3", "repos", 0),
         ("git", "source", "t4", "repos", 3), ("git", "target", "t4", "repos", 3),
         ("git", "target", "t4", "tags", 0)],
        "recon_type string, side string, tag string, entity string, row_count bigint")
    got = dict(reconcile.reconcile_counts(counts).select("tag", "status").collect())
    assert got == {"t1": "NOT MATCHED", "t2": "MATCHED", "t3": "MATCHED", "t4": "NOT MATCHED"}


def test_scrub_keeps_ascii_only(spark):
    df = spark.createDataFrame([("café (x)\tok\n",)], "v string")
    assert df.select(scrub_ascii(F.col("v"))).first()[0] == "caf (x)\tok\n"


def test_rule_order_later_write_wins(spark):
    from cairn.operators import rules
    items = spark.createDataFrame(
        [(1, "source", "u", "C", "P", 1, {"A": "a", "B": "b", "System.Tags": "x; y", "Skip": "s",
                                          "System.State": "Done"}, None, None, 0)],
        "id bigint, side string, server_url string, collection string, project string, rev bigint, "
        "fields map<string,string>, relations array<struct<rel:string,url:string,name:string,size:bigint>>, "
        "comments array<struct<id:bigint,created:timestamp,created_by:string,text:string>>, seq bigint")
    chain = [rules.FieldToField("A", "T"), rules.FieldToField("B", "T"),
             rules.FieldRegex("A", "U", "^z", "q"), rules.SkipField("Skip"),
             rules.FieldValues("System.State", "System.State", {"Done": "Closed"}),
             rules.FieldToTag("A", "tag-{0}")]
    got = rules.apply_field_rules(items, chain).first()["fields"]
    assert got == {"A": "a", "B": "b", "T": "b", "System.State": "Closed", "System.Tags": "tag-a; x; y"}


def test_tfvc_path_escape(spark):
    from cairn.functions.encoding import tfvc_path_escape
    df = spark.createDataFrame([("$/P/a b+c%24#[1].cs",)], "p string")
    assert df.select(tfvc_path_escape(F.col("p"))).first()[0] == "$/P/a%20b%2Bc$%23%5B1%5D.cs"


def test_changeset_documents_keep_their_limits(spark, tmp_path):
    from cairn.plans.migration_jobs import write_batches
    from cairn.sources.changeset_docs import read_documents
    payloads = ["x" * (i * 37 % 400) + ("\n\"é" * 20 if i % 9 == 0 else "") for i in range(500)]
    payloads[77] = "y" * 5000
    plan = spark.createDataFrame([(f"$/T/f{i:03d}", "add", i, "rawText", 65001, p) for i, p in enumerate(payloads)],
                                 "target_path string, change string, version bigint, content_type string, encoding int, payload string")
    rows = changelog.assemble_changesets(plan.repartition(7), 'a "comment"', max_items=30, max_bytes=2000)
    write_batches(rows, str(tmp_path / "docs"))
    docs = sorted((json.loads(r.document) | {"bytes": len(r.document.encode())} for r in read_documents(spark, str(tmp_path / "docs")).collect()),
                  key=lambda d: d["batch"])
    assert [d["batch"] for d in docs] == list(range(len(docs)))
    assert [c["payload"] for d in docs for c in d["changes"]] == payloads  # in order of their paths, none lost
    assert [len(d["changes"]) for d in docs if d["bytes"] > 2000] == [1]
    assert max(len(d["changes"]) for d in docs) <= 30
    # Neighbours could not have shared a document, but where a cell of many documents ends.
    tight = sum(a["bytes"] + len(json.dumps(b["changes"][0], ensure_ascii=False).encode()) > 1700 or len(a["changes"]) == 30
                for a, b in zip(docs, docs[1:]))
    assert tight >= len(docs) - 1 - len(docs) // 60 - 3


def test_migration_blockers(spark):
    repos = spark.createDataFrame(
        [("r1", "source", "u", "C", "P", "R", None, None, 0)],
        "repo_id string, side string, server_url string, collection string, project string, repo string, "
        "default_branch string, size bigint, seq bigint")
    items = spark.createDataFrame(
        [("r1", "main", "/big.iso", "o1", "blob", None, 200 * 1024 * 1024, 0),
         ("r1", "main", "/small.txt", "o2", "blob", None, 10, 1),
         ("r1", "main", "/Readme.md", "o3", "blob", None, 1, 2),
         ("r1", "main", "/README.md", "o4", "blob", None, 1, 3),
         ("r1", "dev", "/readme.md", "o5", "blob", None, 1, 4)],
        "repo_id string, branch string, path string, object_id string, git_object_type string, "
        "is_folder boolean, size bigint, seq bigint")
    assert [r["path"] for r in git.large_files(repos, items).collect()] == ["/big.iso"]
    got = sorted((r["branch"], r["path"], r["variants"]) for r in git.case_conflicts(items).collect())
    assert got == [("main", "/README.md", 2), ("main", "/Readme.md", 2)]


def test_branch_sync_status(spark):
    repos = spark.createDataFrame(
        [("s1", "source", "u", "C", "P", "R", None, None, 0), ("t1", "target", "v", "O", "P", "R", None, None, 1)],
        "repo_id string, side string, server_url string, collection string, project string, repo string, "
        "default_branch string, size bigint, seq bigint")
    refs = spark.createDataFrame([("s1", "source", "refs/heads/main", "c3", None, None, None, 0),
                                  ("s1", "source", "refs/heads/dev", "d1", None, None, None, 1),
                                  ("s1", "source", "refs/heads/only-src", "e1", None, None, None, 2),
                                  ("t1", "target", "refs/heads/main", "c1", None, None, None, 0),
                                  ("t1", "target", "refs/heads/dev", "d1", None, None, None, 1),
                                  ("t1", "target", "refs/heads/x", "zz", None, None, None, 2)], REFS)
    author = ("a", "e", dt.datetime(2020, 1, 1))
    commits = spark.createDataFrame(
        [("s1", "main", c, "m", author, [], i) for i, c in enumerate(["c3", "c2", "c1", "c0"])]
        + [("s1", "dev", "d1", "m", author, [], 9)],
        "repo_id string, branch string, commit_id string, comment string, "
        "author struct<name:string,email:string,date:timestamp>, paths array<string>, seq bigint")
    got = {r["branch"]: (r["status"], r["commits_behind"])
           for r in git.branch_sync_status(repos, refs, commits).collect()}
    assert got == {"main": ("behind", 2), "dev": ("in_sync", 0), "only-src": ("missing_in_target", None),
                   "x": ("extra_in_target", None)}


def test_replay_of_an_item_with_very_many_revisions(spark):
    from cairn.operators.rules import replay_revisions
    n = 10_000
    rows = [("C", 1, r * 2, {"State": str(r)} | ({"Title": f"t{r}"} if r % 5000 == 0 else {}), r) for r in range(n)] + [("C", 1, 0, {"State": "copy"}, n)]
    revs = spark.createDataFrame(rows, "collection string, id long, rev long, fields map<string,string>, seq long").selectExpr(
        "*", "timestamp_seconds(rev) as changed", "'a' as changed_by", "'Bug' as work_item_type")
    state = {(r.rev, r.field): r.value for r in replay_revisions(revs).collect()}
    assert len(state) == 2 * n
    assert all(state[r * 2, "State"] == str(r) and state[r * 2, "Title"] == f"t{r // 5000 * 5000}" for r in range(n))
    last = {(r.rev, r.field): r.value for r in replay_revisions(revs, 3).collect()}
    assert last == {k: v for k, v in state.items() if k[0] >= 2 * (n - 3)}


def test_branch_prefixes_against_all_pairs(spark):
    rng = random.Random(4)
    names = ["$/P" + "".join(rng.choice(["/", "a", "b", "ab"]) for _ in range(rng.randrange(6))) for _ in range(300)]
    paths, branches = sorted(set(names[:200])), sorted(set(names[180:]))
    df = spark.createDataFrame([("C", "P", p, 1) for p in paths] + [("C", "Q", "$/Pa", 2)], "collection string, project string, path string, size int")
    br = spark.createDataFrame([("C", "P", b) for b in branches], "collection string, project string, branch_path string")
    for boundary in (False, True):
        def inside(p, b):
            return p.startswith(b) and (not boundary or p == b or p[len(b)] == "/")
        expected = [(p, b) for p in paths for b in [b for b in branches if inside(p, b)] or [None]] + [("$/Pa", None)]
        got = [(r.path, r.branch_path) for r in tfvc.place_in_branches(df, br, boundary).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)
