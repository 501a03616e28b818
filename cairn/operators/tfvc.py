"""TFVC inventory operators: branch containment, root items, counts, changesets, shelvesets.

Branch containment is a raw text prefix test ('$/P/Main' contains
'$/P/Main2/x'), which a plain join can only plan as a nested loop.  Here items
are looked up by their prefixes, with equality joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.paths import last_segment, tfvc_project_folder
from cairn.operators.dedupe import first_by
from cairn.operators.ranking import top_k_within


def source_items(items: DataFrame) -> DataFrame:
    return items.where(F.col("side") == "source")


def branch_roots(items: DataFrame, materialize: bool = True) -> DataFrame:
    """Branch rows (is_branch TRUE) of the source side, one per (collection, path).

    Branch roots are few (a handful per project) but feed several joins of
    one job, so by default they are materialized once with ``checkpoint()``
    and the item table is scanned for them once.
    """
    b = first_by(source_items(items).where(F.col("is_branch")), ["collection", "path"])
    b = b.select("collection", "project", F.col("path").alias("branch_path"), "branch_name")
    if materialize:
        from cairn.session import checkpoint_dir
        checkpoint_dir(items.sparkSession)
        b = b.checkpoint()
    return b


def branches_of(paths: DataFrame, branches: DataFrame, boundary: bool = False) -> DataFrame:
    """Every row of ``paths`` once for each branch whose path is a raw text prefix of its own.

    ``paths`` needs collection, project, path; ``branches`` collection,
    project, branch_path.  A path is looked up by its prefixes of those
    lengths that branches of its project have, so the work grows with the
    length of the path and not with the number of branches.  With
    ``boundary`` the prefix must end at a '/' or be the whole path.
    """
    own = ["collection", "project"]
    known = branches.select(*own, "branch_path").distinct()
    lengths = known.groupBy(*own).agg(F.collect_set(F.length("branch_path")).alias("_lengths"))
    path = F.col("path")

    def ends(n: Column) -> Column:
        fits = n <= F.length(path)
        return fits & ((n == F.length(path)) | (F.substring(path, n + 1, F.lit(1)) == "/")) if boundary else fits

    prefixes = F.transform(F.filter("_lengths", ends), lambda n: F.substring(path, F.lit(1), n))
    return (paths.join(lengths, own).withColumn("branch_path", F.explode(prefixes)).drop("_lengths")
            .join(known, [*own, "branch_path"]).select(*paths.columns, "branch_path"))


def place_in_branches(paths: DataFrame, branches: DataFrame, boundary: bool = False) -> DataFrame:
    """:func:`branches_of`, and the paths in no branch with a NULL ``branch_path``."""
    placed = branches_of(paths, branches, boundary)
    key = ["collection", "project", "path"]
    rest = paths.join(placed.select(*key), key, "left_anti")
    return placed.unionByName(rest, allowMissingColumns=True)


def items_by_branch(items: DataFrame) -> DataFrame:
    """Each source item (branch roots included) under every branch whose path contains it."""
    src = source_items(items).select("collection", "project", "path").distinct()
    b = branch_roots(items).select("collection", "project", "branch_path")
    return branches_of(src, b).select("collection", "project", "branch_path", "path")


def root_items(items: DataFrame, boundary: bool = False) -> DataFrame:
    """Source items in no branch, labelled '{project} root'; the project root itself included."""
    cands = (source_items(items).where(~F.coalesce(F.col("is_branch"), F.lit(False)))
             .select("collection", "project", "path").distinct())
    b = branch_roots(items).select("collection", "project", "branch_path")
    placed = branches_of(cands, b, boundary).select("collection", "project", "path")
    return (cands.join(placed, ["collection", "project", "path"], "left_anti")
            .select("collection", "project", "path",
                    F.concat("project", F.lit(" root")).alias("label")))


def branch_item_counts(items: DataFrame) -> DataFrame:
    """Item count (folders included) per branch and per project root; 0 for empty branches."""
    src = source_items(items).select("collection", "project", "path").distinct()
    branches = branch_roots(items)
    placed = place_in_branches(src, branches.select("collection", "project", "branch_path"))
    label = F.concat("project", F.lit(" root"))
    counted = (placed.withColumn("branch", F.coalesce("branch_path", label))
               .groupBy("collection", "branch").agg(F.count_distinct("path").alias("item_count")))
    b_rows = (branches.join(counted.withColumnRenamed("branch", "branch_path"),
                            ["collection", "branch_path"], "left")
              .select("collection", "project", F.col("branch_path").alias("branch"),
                      F.coalesce(F.when(F.col("branch_name") != "", F.col("branch_name")),
                                 F.col("branch_path")).alias("branch_name"),
                      F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count")))
    projects = src.select("collection", "project").distinct().withColumn("branch", label)
    r_rows = (projects.join(counted, ["collection", "branch"], "left")
              .select("collection", "project", "branch", F.col("branch").alias("branch_name"),
                      F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count")))
    return b_rows.unionByName(r_rows)


def report_sizes(scope: DataFrame, items: DataFrame, changesets: DataFrame) -> DataFrame:
    """Rows that each TFVC report holds for every (collection, project) of ``scope``, 0 for an empty one.

    'branches' counts the project root too, 'files' an item once per
    containing branch or once at the root, 'shelvesets' those of the whole
    collection.
    """
    own = ["collection", "project"]
    src = source_items(items).join(scope, own, "left_semi").groupBy(*own, "path").agg(
        F.max(F.coalesce("is_branch", F.lit(False)).cast("long")).alias("branch"))
    roots = source_items(items).where("is_branch").join(scope, own, "left_semi").select(*own, F.col("path").alias("branch_path"))
    is_file = F.col("path") != F.concat(F.lit("$/"), F.col("project"))
    placed = place_in_branches(src.where(is_file).select(*own, "path"), roots)
    listed = src.groupBy(*own).agg((F.sum("branch") + 1).alias("branches")).join(
        placed.groupBy(*own).agg(F.count(F.lit(1)).alias("files")), own, "left")
    sets = (changesets.where(F.col("kind") == "changeset").groupBy(*own)
            .agg(F.count_distinct("changeset_id").alias("changesets")))
    shelves = (changesets.where(F.col("kind") == "shelveset").groupBy("collection")
               .agg(F.count_distinct("shelveset_id").alias("shelvesets")))
    reports = F.array(*[F.struct(F.lit(r).alias("report"), F.coalesce(r, F.lit(0)).cast("long").alias("report_rows"))
                        for r in ("branches", "files", "changesets", "shelvesets")])
    return (scope.join(listed, own, "left").join(sets, own, "left").join(shelves, "collection", "left")
            .select(*own, F.inline(reports)))


def classify_tfvc_item(is_folder, size):
    """'Folder' when flagged, or unflagged with size 0; otherwise 'File'."""
    return F.when(is_folder | (is_folder.isNull() & (size == 0)), F.lit("Folder")).otherwise(F.lit("File"))


def path_features(items: DataFrame) -> DataFrame:
    """File name, project folder and file-or-folder type of every source item."""
    it = first_by(source_items(items), ["collection", "path"])
    p = F.col("path")
    return it.select("collection", "path", last_segment(p).alias("file_name"),
                     tfvc_project_folder(p).alias("project_folder"),
                     classify_tfvc_item(F.col("is_folder"), F.col("size")).alias("file_type"))


def changeset_rows(changesets: DataFrame) -> DataFrame:
    """Changesets (not shelvesets), one per (collection, project, changeset_id)."""
    return first_by(changesets.where(F.col("kind") == "changeset"),
                    ["collection", "project", "changeset_id"])


def changeset_report(changesets: DataFrame) -> DataFrame:
    """ID, author, time and comment per project; a NULL comment reads 'No comment'."""
    return changeset_rows(changesets).select(
        "collection", "project", "changeset_id", "author", "created",
        F.coalesce("comment", F.lit("No comment")).alias("comment"))


def changeset_details(changesets: DataFrame) -> DataFrame:
    """One changeset row per (collection, changeset_id), whatever project listed it."""
    return first_by(changesets.where(F.col("kind") == "changeset"),
                    ["collection", "changeset_id"]).select(
        "collection", "changeset_id", "author", "created", "comment")


def recent_changesets(changesets: DataFrame, k: int = 10_000) -> DataFrame:
    """The newest ``k`` changesets of each project ranked by ID (1 = newest)."""
    cs = changeset_rows(changesets).select("collection", "project", "changeset_id", "created")
    ranked = top_k_within(cs, ["collection", "project"], [F.col("changeset_id").desc()], k,
                          salt_cols=["changeset_id"])
    return ranked.select("collection", "project", "changeset_id", "rank", "created")


def latest_changeset_per_item(changes: DataFrame, changesets: DataFrame) -> DataFrame:
    """Newest changeset that touched each path, with its author, time and comment."""
    latest = changes.groupBy("collection", "path").agg(F.max("changeset_id").alias("changeset_id"))
    return (latest.join(changeset_details(changesets), ["collection", "changeset_id"], "left")
            .select("collection", "path", "changeset_id", "author", "created",
                    F.coalesce("comment", F.lit("No comment")).alias("comment")))


def shelveset_report(changesets: DataFrame, projects: DataFrame) -> DataFrame:
    """Shelvesets of each collection listed under every source project of that collection."""
    shelves = first_by(changesets.where(F.col("kind") == "shelveset"),
                       ["collection", "shelveset_id"]).drop("project")
    projs = (projects.where(F.col("side") == "source").select("collection", "project").distinct())
    sid = F.col("shelveset_id")
    owner = F.when(F.instr(sid, ";") > 0, F.expr("substr(shelveset_id, instr(shelveset_id, ';') + 1)")
                   ).otherwise(F.lit(""))
    return (shelves.join(projs, "collection")
            .select("collection", "project", "shelveset_id",
                    F.substring_index(sid, ";", 1).alias("name"), owner.alias("owner_id"),
                    "author", "created", F.coalesce("comment", F.lit("No comment")).alias("comment")))


def files_report(items: DataFrame, changes: DataFrame, changesets: DataFrame) -> DataFrame:
    """Each source item under each containing branch, or at the project root, with its latest changeset.

    Branch rows themselves and the project root folder are not items.
    """
    src = source_items(items)
    it = first_by(src.where(~F.coalesce(F.col("is_branch"), F.lit(False))
                            & (F.col("path") != F.concat(F.lit("$/"), F.col("project")))),
                  ["collection", "path"]).select("collection", "project", "path", "is_folder", "size")
    b = branch_roots(items).select("collection", "project", "branch_path")
    placed = (place_in_branches(it, b)
              .withColumn("branch", F.coalesce("branch_path", F.concat("project", F.lit(" root"))))
              .drop("branch_path"))
    latest = changes.groupBy("collection", "path").agg(F.max("changeset_id").alias("changeset_id"))
    p = F.col("path")
    return (placed.join(latest, ["collection", "path"], "left")
            .join(changeset_details(changesets), ["collection", "changeset_id"], "left")
            .select("collection", "project", "branch", "path", last_segment(p).alias("file_name"),
                    classify_tfvc_item(F.col("is_folder"), F.col("size")).alias("file_type"),
                    "size", "changeset_id", F.coalesce("author", F.lit("N/A")).alias("author"),
                    "created", F.coalesce("comment", F.lit("No comment")).alias("comment")))


def collection_inventory(projects: DataFrame, repos: DataFrame, refs: DataFrame,
                         items: DataFrame) -> DataFrame:
    """Git branches per repository, a root row per TFVC-listed project, and each TFVC branch."""
    from cairn.operators.git import HEADS, strip_prefix
    git = (repos.where(F.col("side") == "source").select("repo_id", "collection", "project", "repo")
           .join(refs.where((F.col("side") == "source") & F.col("ref").startswith(HEADS))
                 .select("repo_id", strip_prefix(F.col("ref"), HEADS).alias("branch")), "repo_id")
           .select("collection", "project", F.col("repo").alias("repository"), "branch"))
    roots = (projects.where((F.col("side") == "source") & F.col("tfvc_listed"))
             .select("collection", "project", F.lit("TFVC").alias("repository"),
                     F.concat(F.lit("$/"), F.col("project"), F.lit(" [root]")).alias("branch")))
    name = F.coalesce(F.when(F.col("branch_name") != "", F.col("branch_name")),
                      F.when(F.col("path") != "", F.col("path")), F.lit("Unnamed Branch"))
    tfvc = (source_items(items).where(F.col("is_branch"))
            .select("collection", "project", F.lit("TFVC").alias("repository"), name.alias("branch")))
    return git.unionByName(roots).unionByName(tfvc).distinct()


def changeset_activity(changesets: DataFrame) -> DataFrame:
    """Changesets and distinct authors per project and month (UTC), to size history replay."""
    from cairn.functions.times import utc_text
    cs = changeset_rows(changesets)
    return (cs.groupBy("collection", "project", utc_text(F.col("created"), "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("changesets"), F.count_distinct("author").alias("authors")))
