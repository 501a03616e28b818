"""Git inventory operators: refs, branch heads, commits, tags, items, mirror plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.paths import folder_level, git_folders, git_parent, last_segment
from cairn.functions.text import blank_to_null, strip_final_slash
from cairn.operators.dedupe import first_by, source_repos

HEADS = "refs/heads/"
TAGS = "refs/tags/"


def strip_prefix(c, prefix: str):
    """Remove a namespace prefix at the start only; inner occurrences stay."""
    return F.substring(c, len(prefix) + 1, 1 << 30)


def split_refs(refs: DataFrame) -> DataFrame:
    """Branches and tags with their namespace removed; other refs are left out."""
    kind = (F.when(F.col("ref").startswith(HEADS), F.lit("branch"))
            .when(F.col("ref").startswith(TAGS), F.lit("tag")))
    named = refs.withColumn("kind", kind).where(F.col("kind").isNotNull())
    name = F.when(F.col("kind") == "branch", strip_prefix(F.col("ref"), HEADS)).otherwise(
        strip_prefix(F.col("ref"), TAGS))
    return (first_by(named, ["repo_id", "side", "ref"])
            .select("repo_id", "side", "ref", "kind", name.alias("name"), "object_id"))


def branch_refs(refs: DataFrame, side: str = "source") -> DataFrame:
    """Distinct (repo_id, branch) of branch refs of one side."""
    return (refs.where((F.col("side") == side) & F.col("ref").startswith(HEADS))
            .select("repo_id", strip_prefix(F.col("ref"), HEADS).alias("branch"))
            .distinct())


def branch_inventory(repos: DataFrame, refs: DataFrame) -> DataFrame:
    """Project, repository and branch rows; a repository without branches gives no row."""
    r = source_repos(repos).select("repo_id", "collection", "project", "repo")
    return (branch_refs(refs).join(r, "repo_id")
            .select("collection", "project", "repo_id", "repo", "branch"))


def branch_heads(commits: DataFrame) -> DataFrame:
    """Head of each branch: the first commit its listing gives (listing order, not date)."""
    return (first_by(commits, ["repo_id", "branch"])
            .select("repo_id", "branch", "commit_id", "comment",
                    F.col("author.name").alias("author"), F.col("author.date").alias("date")))


def commit_report(repos: DataFrame, commits: DataFrame) -> DataFrame:
    """Commits of every source branch with repository, message, author and date."""
    r = source_repos(repos).select("repo_id", "collection", "project", "repo")
    c = first_by(commits, ["repo_id", "branch", "commit_id"])
    return (c.join(r, "repo_id")
            .select("collection", "project", "repo", "repo_id", "branch", "commit_id",
                    F.col("comment").alias("message"), F.col("author.name").alias("author"),
                    F.col("author.date").alias("commit_date")))


def file_commit_counts(commits: DataFrame) -> DataFrame:
    """Distinct commits touching each path of each repository, over all branches."""
    touched = commits.select("repo_id", "commit_id", F.explode("paths").alias("path"))
    return (touched.groupBy("repo_id", "path")
            .agg(F.count_distinct("commit_id").cast("bigint").alias("commit_count")))


def tag_report(refs: DataFrame, commits: DataFrame) -> DataFrame:
    """Annotated tags with the tag object, tagged commit and tagger; each tag once per repo."""
    tags = first_by(refs.where((F.col("side") == "source") & F.col("ref").startswith(TAGS)
                               & F.col("peeled_object_id").isNotNull()), ["repo_id", "ref"])
    c = first_by(commits, ["repo_id", "commit_id"]).select(
        "repo_id", F.col("commit_id").alias("peeled_object_id"),
        F.col("comment").alias("commit_message"))
    return (tags.join(c, ["repo_id", "peeled_object_id"])
            .select("repo_id", strip_prefix(F.col("ref"), TAGS).alias("tag_name"),
                    F.col("object_id").alias("tag_id"),
                    F.coalesce("tag_message", F.lit("")).alias("message"),
                    F.col("peeled_object_id").alias("commit_id"), "commit_message",
                    F.col("tagged_by.name").alias("author"),
                    F.col("tagged_by.date").alias("tagged_at")))


def commit_tags(commits: DataFrame, refs: DataFrame) -> DataFrame:
    """Every commit labelled with the last-listed tag pointing at it, or 'not tagged'."""
    c = first_by(commits, ["repo_id", "commit_id"]).select(
        "repo_id", "commit_id", "comment", F.col("author.name").alias("author"),
        F.col("author.date").alias("date"))
    pointing = refs.where((F.col("side") == "source") & F.col("ref").startswith(TAGS)).select(
        "repo_id", F.coalesce("peeled_object_id", "object_id").alias("commit_id"), "ref", "seq")
    last_tag = first_by(pointing, ["repo_id", "commit_id"], [F.col("seq").desc()]).select(
        "repo_id", "commit_id", F.col("ref").alias("tag"))
    return (c.join(last_tag, ["repo_id", "commit_id"], "left")
            .withColumn("tag", F.coalesce("tag", F.lit("not tagged"))))


def classify_git_item(is_folder, object_type):
    return F.when(is_folder | (is_folder.isNull() & (object_type == "tree")),
                  F.lit("Folder")).otherwise(F.lit("File"))


def item_features(items: DataFrame) -> DataFrame:
    """File or folder, name, folder level and parent of each item of each branch."""
    it = first_by(items, ["repo_id", "branch", "path"])
    p = F.col("path")
    return it.select("repo_id", "branch", "path",
                     classify_git_item(F.col("is_folder"), F.col("git_object_type")).alias("item_type"),
                     last_segment(p).alias("file_name"), folder_level(p).alias("folder_level"),
                     git_parent(p).alias("parent"))


def source_code_report(repos: DataFrame, items: DataFrame, commits: DataFrame) -> DataFrame:
    """Every item of every source branch with size, commit count and the branch head's details.

    Branches without a commit row have no head and are dropped.  The commit
    count of a path ignores the branch (it counts every commit of the
    repository that touched the path).
    """
    from cairn.session import checkpoint_dir
    checkpoint_dir(items.sparkSession)
    r = source_repos(repos).select("repo_id", "repo")
    # One row per branch: materialized once so the size check is cheap and the
    # item side is never shuffled on (repo_id, branch), where one branch may
    # hold a large share of all items.
    heads = branch_heads(commits).select(
        "repo_id", "branch", F.col("commit_id").alias("head_commit_id"),
        F.col("comment").alias("head_comment"), F.col("author").alias("head_author"),
        F.col("date").alias("head_date")).checkpoint()
    it = first_by(items, ["repo_id", "branch", "path"])
    counts = file_commit_counts(commits)
    p = F.col("path")
    return (it.join(r, "repo_id")
            .join(heads, ["repo_id", "branch"])
            .join(counts, ["repo_id", "path"], "left")
            .select("repo_id", "repo", "branch", "path", last_segment(p).alias("file_name"),
                    classify_git_item(F.col("is_folder"), F.col("git_object_type")).alias("file_type"),
                    folder_level(p).alias("folder_level"),
                    F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
                    F.coalesce("commit_count", F.lit(0)).cast("bigint").alias("commit_count"),
                    "head_commit_id", "head_comment", "head_author", "head_date"))


def folder_size_rollup(items: DataFrame) -> DataFrame:
    """Total file bytes and file count under every folder of every branch.

    Each file contributes to '/' and each of its ancestor folders; partial
    aggregation before the shuffle keeps hot folders such as '/' cheap.
    """
    files = first_by(items.where(F.col("git_object_type") == "blob"), ["repo_id", "branch", "path"])
    return (files.select("repo_id", "branch", F.explode(git_folders(F.col("path"))).alias("folder"),
                         F.coalesce("size", F.lit(0)).alias("size"))
            .groupBy("repo_id", "branch", "folder")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("size").cast("bigint").alias("bytes")))


def blob_size_quantiles(items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median, p90 and p99 of blob sizes per repository."""
    blobs = first_by(items.where((F.col("git_object_type") == "blob") & F.col("size").isNotNull()),
                     ["repo_id", "object_id"])
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (blobs.groupBy("repo_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("repo_id", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99")))


def mirror_ref_plan(repos: DataFrame, refs: DataFrame) -> DataFrame:
    """Per source/target repository pair, whether each ref is created, updated, deleted or unchanged.

    Pairs are repositories of the same project with exactly the same name.
    """
    def side_repos(side):
        return first_by(repos.where(F.col("side") == side), ["repo_id"]).select(
            "repo_id", "project", "repo")

    s, t = side_repos("source").alias("s"), side_repos("target").alias("t")
    pairs = s.join(t, (F.col("s.project") == F.col("t.project")) & (F.col("s.repo") == F.col("t.repo"))
                   ).select(F.col("s.repo_id").alias("source_repo_id"),
                            F.col("t.repo_id").alias("target_repo_id"))

    return ref_actions(pairs, refs).select(
        "source_repo_id", "target_repo_id", "ref", "source_object_id", "target_object_id", "action")


def ref_actions(pairs: DataFrame, refs: DataFrame) -> DataFrame:
    """``pairs`` (source_repo_id, target_repo_id and others) with a row per ref of either repository.

    A push creates refs that only the source has, deletes those that only
    the target has and updates those that point elsewhere.
    """
    listed = first_by(refs, ["side", "repo_id", "ref"]).select("side", "repo_id", "ref", "object_id")
    ends = pairs.select("*", F.inline(F.array(
        F.struct(F.lit("source").alias("side"), F.col("source_repo_id").alias("repo_id")),
        F.struct(F.lit("target").alias("side"), F.col("target_repo_id").alias("repo_id")))))
    source, target = (F.max(F.when(F.col("side") == side, F.col("object_id"))) for side in ("source", "target"))
    both = ends.join(listed, ["side", "repo_id"]).groupBy(*pairs.columns, "ref").agg(
        source.alias("source_object_id"), target.alias("target_object_id"))
    action = (F.when(F.col("target_object_id").isNull(), F.lit("create"))
              .when(F.col("source_object_id").isNull(), F.lit("delete"))
              .when(F.col("source_object_id") != F.col("target_object_id"), F.lit("update"))
              .otherwise(F.lit("unchanged")))
    return both.withColumn("action", action)


PAIR_CELLS = ("server_url", "project", "repo", "target_url", "target_project", "target_repo")


def manifest_repo_pairs(manifest: DataFrame, repos: DataFrame) -> DataFrame:
    """Each repo_pairs row with both repositories' ids, or the ``reason`` why it has no mirror plan."""
    cells = manifest.where(F.col("sheet") == "repo_pairs").select(
        "row_id", *[blank_to_null(F.col(c)).alias(c) for c in PAIR_CELLS])
    pairs = cells
    for side, (url, project, repo) in (("source", PAIR_CELLS[:3]), ("target", PAIR_CELLS[3:])):
        server = strip_final_slash(F.col("server_url"))
        known = first_by(repos.where(F.col("side") == side), [server, "project", "repo"]).select(
            server.alias("_server"), F.col("project").alias("_project"), F.col("repo").alias("_repo"),
            F.col("repo_id").alias(f"{side}_repo_id"))
        pairs = pairs.join(known, (strip_final_slash(F.col(url)) == F.col("_server")) & (F.col(project) == F.col("_project"))
                           & (F.col(repo) == F.col("_repo")), "left").drop("_server", "_project", "_repo")
    reason = F.lit(None).cast("string")
    for side in ("target", "source"):
        reason = F.when(F.col(f"{side}_repo_id").isNull(), F.lit(f"{side} repository not listed")).otherwise(reason)
    for cell in reversed(PAIR_CELLS):
        reason = F.when(F.col(cell).isNull(), F.lit(f"missing {cell}")).otherwise(reason)
    return pairs.withColumn("reason", reason)


def manifest_mirror_plan(manifest: DataFrame, repos: DataFrame, refs: DataFrame) -> DataFrame:
    """Mirror plan of every complete repository pair of the manifest, whatever the target's name."""
    pairs = manifest_repo_pairs(manifest, repos).where(F.col("reason").isNull())
    return ref_actions(pairs.select("row_id", "source_repo_id", "target_repo_id"), refs).select(
        "row_id", "ref", "source_repo_id", "target_repo_id", "source_object_id", "target_object_id", "action")


def expand_git_scope(rows: DataFrame, repos: DataFrame, refs: DataFrame) -> DataFrame:
    """Concrete (server, project, repo, branch) rows for accepted git_scope manifest rows.

    ``rows`` holds trimmed cells (NULL for blank) with a non-blank server.  A
    blank project takes every repository on the server; a blank repository
    every repository of the project; a blank branch every branch.  When some
    row names a branch of a repository, rows leaving the branch blank add
    nothing for that repository.  Names match exactly; servers compare (and
    are returned) without a final '/'.
    """
    keys = ["server_url", "project"]
    r = source_repos(repos).select("repo_id", strip_final_slash(F.col("server_url")).alias("server_url"), "project", "repo")
    m = rows.withColumn("server_url", strip_final_slash(F.col("server_url")))
    # Rows that name no project first become projects, so repositories are never joined on their server alone.
    everywhere = m.where(F.col("project").isNull()).select("server_url").distinct()
    whole = (r.select(*keys).distinct().join(everywhere, "server_url")
             .unionByName(m.where(F.col("project").isNotNull() & F.col("repo").isNull()).select(*keys)).distinct())
    named = m.where(F.col("project").isNotNull() & F.col("repo").isNotNull()).select(
        *keys, "repo", F.col("branch").alias("want")).distinct()
    wanted = (r.join(whole, keys, "left_semi").withColumn("want", F.lit(None).cast("string"))
              .unionByName(r.join(named, [*keys, "repo"]), allowMissingColumns=True))
    narrowed = (wanted.groupBy("repo_id", "server_url", "project", "repo")
                .agg(F.collect_set("want").alias("wants")))
    branches = branch_refs(refs)
    keep = (F.size("wants") == 0) | F.array_contains("wants", F.col("branch"))
    return (narrowed.join(branches, "repo_id").where(keep)
            .select("server_url", "project", "repo_id", "repo", "branch").distinct())


def large_files(repos: DataFrame, items: DataFrame, limit_bytes: int = 100 * 1024 * 1024) -> DataFrame:
    """Blobs above ``limit_bytes`` per branch: files a hosted Git service rejects on push."""
    r = source_repos(repos).select("repo_id", "repo")
    files = first_by(items.where(F.col("git_object_type") == "blob"), ["repo_id", "branch", "path"])
    return (files.where(F.col("size") > limit_bytes).join(r, "repo_id")
            .select("repo_id", "repo", "branch", "path", "size"))


def case_conflicts(items: DataFrame) -> DataFrame:
    """Paths of a branch that differ only in letter case from another path of the same branch.

    Such trees cannot be checked out on case-insensitive file systems.
    """
    from pyspark.sql import Window
    paths = items.select("repo_id", "branch", "path").distinct().withColumn("folded", F.lower("path"))
    w = Window.partitionBy("repo_id", "branch", "folded")
    return (paths.withColumn("variants", F.count(F.lit(1)).over(w))
            .where(F.col("variants") > 1)
            .select("repo_id", "branch", "path", "folded", F.col("variants").cast("bigint")))


def stale_branches(commits: DataFrame, max_age_days: int = 365) -> DataFrame:
    """Branch heads with their age relative to the newest head of the same repository.

    Age is counted against the repository's own latest activity, not the
    clock, so the report is the same whenever it runs.  Branches older than
    ``max_age_days`` are candidates to leave behind.
    """
    from pyspark.sql import Window
    heads = branch_heads(commits)
    latest = F.max("date").over(Window.partitionBy("repo_id"))
    age = F.floor((F.unix_seconds(F.col("repo_latest")) - F.unix_seconds(F.col("date"))) / 86400)
    return (heads.withColumn("repo_latest", latest)
            .select("repo_id", "branch", F.col("commit_id").alias("head_commit_id"),
                    F.col("date").alias("head_date"), "repo_latest", age.cast("bigint").alias("age_days"))
            .withColumn("stale", F.col("age_days") > max_age_days))


def dangling_refs(refs: DataFrame, commits: DataFrame) -> DataFrame:
    """Source branch and tag refs whose commit is not among the listed commits of the repository."""
    r = first_by(refs.where((F.col("side") == "source")
                            & (F.col("ref").startswith(HEADS) | F.col("ref").startswith(TAGS))),
                 ["repo_id", "ref"])
    pointed = r.select("repo_id", "ref", F.coalesce("peeled_object_id", "object_id").alias("commit_id"))
    known = commits.select("repo_id", "commit_id").distinct()
    return pointed.join(known, ["repo_id", "commit_id"], "left_anti").select("repo_id", "ref", "commit_id")


def branch_sync_status(repos: DataFrame, refs: DataFrame, commits: DataFrame) -> DataFrame:
    """After a mirror push: per paired repository and branch, is the target head in step?

    in_sync: the target branch points at the source head.  behind: it points
    at an older commit of the source branch (``commits_behind`` newer
    commits are listed before it).  unknown_commit: it points at a commit the
    source branch does not list.  missing_in_target / extra_in_target: the
    branch exists on one side only.  Counting works on the listing order
    (``seq``); no branch history is gathered in one task.
    """
    def side_repos(side):
        return first_by(repos.where(F.col("side") == side), ["repo_id"]).select("repo_id", "project", "repo")

    s, t = side_repos("source").alias("s"), side_repos("target").alias("t")
    pairs = s.join(t, (F.col("s.project") == F.col("t.project")) & (F.col("s.repo") == F.col("t.repo"))
                   ).select(F.col("s.repo_id").alias("source_repo_id"), F.col("t.repo_id").alias("target_repo_id"))

    def heads(side, key, oid):
        h = first_by(refs.where((F.col("side") == side) & F.col("ref").startswith(HEADS)), ["repo_id", "ref"])
        return h.select(F.col("repo_id").alias(key), strip_prefix(F.col("ref"), HEADS).alias("branch"),
                        F.col("object_id").alias(oid))

    src = pairs.join(heads("source", "source_repo_id", "source_head"), "source_repo_id")
    tgt = pairs.join(heads("target", "target_repo_id", "target_head"), "target_repo_id")
    both = src.join(tgt, ["source_repo_id", "target_repo_id", "branch"], "full_outer")
    listed = first_by(commits, ["repo_id", "branch", "commit_id"]).select(
        F.col("repo_id").alias("source_repo_id"), "branch", "commit_id", "seq")
    at = (both.where(F.col("source_head").isNotNull() & F.col("target_head").isNotNull())
          .select("source_repo_id", "target_repo_id", "branch", "target_head")
          .join(listed.withColumnRenamed("commit_id", "target_head").withColumnRenamed("seq", "_tseq"),
                ["source_repo_id", "branch", "target_head"]))
    newer = (at.join(listed.select("source_repo_id", "branch", F.col("seq").alias("_seq"), "commit_id"),
                     ["source_repo_id", "branch"])
             .where(F.col("_seq") < F.col("_tseq"))
             .groupBy("source_repo_id", "target_repo_id", "branch")
             .agg(F.count_distinct("commit_id").alias("_newer")))
    found = at.select("source_repo_id", "target_repo_id", "branch", F.lit(True).alias("_found")).distinct()
    j = (both.join(found, ["source_repo_id", "target_repo_id", "branch"], "left")
         .join(newer, ["source_repo_id", "target_repo_id", "branch"], "left"))
    status = (F.when(F.col("target_head").isNull(), F.lit("missing_in_target"))
              .when(F.col("source_head").isNull(), F.lit("extra_in_target"))
              .when(F.col("source_head") == F.col("target_head"), F.lit("in_sync"))
              .when(F.col("_found"), F.lit("behind"))
              .otherwise(F.lit("unknown_commit")))
    behind = F.when(status == "in_sync", F.lit(0)).when(status == "behind", F.coalesce("_newer", F.lit(0)))
    return j.select("source_repo_id", "target_repo_id", "branch", "source_head", "target_head",
                    status.alias("status"), behind.cast("bigint").alias("commits_behind"))
