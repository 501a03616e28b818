"""Change-log compaction and TFVC migration planning.

The change log (one row per path change, newest changeset first) is folded
into a live snapshot on keys only; file bytes are attached afterwards, once,
to the winning versions.  Plans are tables: add/edit/delete per path, with
deletes checked against the target's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.encoding import is_binary, upload_payload
from cairn.functions.paths import proper_ancestors, relative_to, under_root
from cairn.operators.dedupe import first_by
from cairn.operators.ranking import cut_by_size


def newest_first():
    """Change order: greatest changeset first, smallest seq on a tie."""
    return [F.col("changeset_id").desc(), F.col("seq").asc()]


def tombstones(changes: DataFrame) -> DataFrame:
    """Paths with a change typed exactly 'delete', and the version of their oldest delete."""
    return (changes.where(F.col("change_type") == "delete")
            .groupBy("collection", "path").agg(F.min("changeset_id").alias("delete_version")))


def newest_change(changes: DataFrame) -> DataFrame:
    """The newest change per (collection, path): greatest changeset, smallest seq on a tie."""
    return first_by(changes.select("collection", "path", "changeset_id", "change_type", "seq"),
                    ["collection", "path"], newest_first())


def replay_snapshot(changes: DataFrame, deletes: str = "any") -> DataFrame:
    """Live file set of a change log.

    ``deletes='any'``: a path deleted at any point is gone for good.
    ``deletes='latest'``: only the newest change decides.
    """
    newest = newest_change(changes)
    if deletes == "any":
        gone = tombstones(changes).select("collection", "path")
        live = newest.join(gone, ["collection", "path"], "left_anti")
    elif deletes == "latest":
        live = newest.where(F.col("change_type") != "delete")
    else:
        raise ValueError(f"deletes must be 'any' or 'latest', not {deletes!r}")
    return live.select("collection", "path", F.col("changeset_id").alias("version"), "change_type")


def drop_parent_folders(candidates: DataFrame) -> DataFrame:
    """Remove candidates that are the parent (path + '/') of another candidate."""
    parents = (candidates.select("collection", F.explode(proper_ancestors(F.col("path"))).alias("path"))
               .distinct())
    return candidates.join(parents, ["collection", "path"], "left_anti")


def live_paths(changes: DataFrame) -> DataFrame:
    """Live paths ('any' deletes) after dropping folder entries that hold another live path."""
    gone = tombstones(changes).select("collection", "path")
    cands = (changes.groupBy("collection", "path").agg(F.max("changeset_id").alias("version"))
             .join(gone, ["collection", "path"], "left_anti"))
    return drop_parent_folders(cands)


def scope_changes(changes: DataFrame, collection: str, root: str) -> DataFrame:
    """Changes of one collection at or under ``root`` with their path relative to it."""
    c = changes.where((F.col("collection") == collection) & under_root(F.col("path"), root))
    return (first_by(c, ["changeset_id", "path"])
            .select("changeset_id", "path", relative_to(F.col("path"), root).alias("relative_path"),
                    "change_type"))


def rebase_paths(changes: DataFrame, collection: str, source_root: str, target_root: str) -> DataFrame:
    """Source paths of one project mapped onto the target root ('\\' becomes '/')."""
    p = (changes.where((F.col("collection") == collection) & under_root(F.col("path"), source_root))
         .select("path").distinct())
    return p.select("path", rebase(F.col("path"), source_root, target_root).alias("target_path"))


def rebase(path, source_root: str, target_root: str):
    rel = F.substring(path, len(source_root) + 1, 1 << 30)
    return F.concat(F.lit(target_root), F.translate(rel, "\\", "/"))


def current_target_paths(items: DataFrame, project: str | None = None) -> DataFrame:
    """Paths the target has now (an open range)."""
    t = items.where((F.col("side") == "target") & F.col("valid_to").isNull())
    if project is not None:
        t = t.where(F.col("project") == project)
    return t.select("path").distinct()


def classify_upserts(live: DataFrame, target_paths: DataFrame) -> DataFrame:
    """'edit' when the target currently has the path, else 'add'; content is not compared."""
    has = target_paths.select("path", F.lit(True).alias("_has"))
    return (live.join(has, "path", "left")
            .withColumn("change", F.when(F.col("_has"), F.lit("edit")).otherwise(F.lit("add")))
            .drop("_has"))


def plan_deletes(tombs: DataFrame, target_ranges: DataFrame, as_of_version: bool = True) -> DataFrame:
    """'delete' when the target had the path at the delete's version, else 'skipped'.

    ``tombs``: collection, path, version.  ``target_ranges``: path,
    valid_from, valid_to (NULL while the path exists).  The source version is
    looked up in the target's history as is; with ``as_of_version=False``
    only the target's current paths count.
    """
    r = target_ranges.select(F.col("path").alias("_rpath"), "valid_from", "valid_to")
    if as_of_version:
        cover = ((F.col("path") == F.col("_rpath")) & (F.col("valid_from") <= F.col("version"))
                 & (F.col("valid_to").isNull() | (F.col("version") < F.col("valid_to"))))
    else:
        cover = (F.col("path") == F.col("_rpath")) & F.col("valid_to").isNull()
    hit = tombs.join(r, cover, "left").groupBy("collection", "path", "version").agg(
        F.max(F.col("_rpath").isNotNull()).alias("_hit"))
    return hit.select("collection", "path", "version",
                      F.when(F.col("_hit"), F.lit("delete")).otherwise(F.lit("skipped")).alias("outcome"))


def migration_plan(changes: DataFrame, items: DataFrame, collection: str, project: str,
                   target_root: str) -> tuple[DataFrame, DataFrame]:
    """Change plan for moving one project: (plan, skipped deletes).

    Paths under '$/{project}/' are compacted with 'any' deletes; kept paths
    (minus parent folders) become add or edit against the target's current
    paths; deleted paths become deletes when the target had them at the
    oldest delete's version, and are reported as skipped otherwise.
    """
    source_root = f"$/{project}"
    scoped = changes.where((F.col("collection") == collection)
                           & F.col("path").startswith(source_root + "/"))
    gone = tombstones(scoped).withColumnRenamed("delete_version", "version")
    newest = newest_change(scoped)
    kept = newest.join(gone.select("collection", "path"), ["collection", "path"], "left_anti")
    kept = drop_parent_folders(kept).withColumnRenamed("changeset_id", "version")
    upserts = classify_upserts(kept.select("path", "version"), current_target_paths(items, project))
    ranges = items.where((F.col("side") == "target") & (F.col("project") == project)).select(
        "path", "valid_from", "valid_to")
    deletes = plan_deletes(gone, ranges)
    plan = upserts.unionByName(
        deletes.where(F.col("outcome") == "delete").select("path", "version",
                                                          F.lit("delete").alias("change")))
    plan = plan.withColumn("target_path", rebase(F.col("path"), source_root, target_root))
    skipped = deletes.where(F.col("outcome") == "skipped").select("path", "version")
    return plan.select("path", "target_path", "version", "change"), skipped


def downloaded_versions(changes: DataFrame) -> DataFrame:
    """File versions with content, one per (collection, changeset_id, path)."""
    return first_by(changes.where(F.col("content").isNotNull()),
                    ["collection", "changeset_id", "path"])


def detect_binary(changes: DataFrame) -> DataFrame:
    """Binary or text by control bytes in the first 1,024 bytes (computed before the shuffle)."""
    v = changes.where(F.col("content").isNotNull()).select(
        "collection", "changeset_id", "path", "seq", is_binary(F.col("content")).alias("is_binary"))
    return first_by(v, ["collection", "changeset_id", "path"]).drop("seq")


def encode_content(changes: DataFrame, mode: str = "auto") -> DataFrame:
    """Upload form of each downloaded version: raw UTF-8 text, or base64 for binary / invalid UTF-8.

    ``mode='base64'`` sends every file as base64.
    """
    content_type, enc, payload = upload_payload(F.col("content"), mode)
    return downloaded_versions(changes).select(
        "collection", "changeset_id", "path", content_type.alias("content_type"),
        enc.alias("encoding"), payload.alias("payload"))


def versioned_changes(changes: DataFrame) -> DataFrame:
    """Non-delete changes with downloaded content: size and MD5 digest of the bytes."""
    v = changes.where(~F.col("change_type").startswith("delete") & F.col("content").isNotNull()).select(
        "collection", "changeset_id", "path", "change_type", "seq",
        F.length("content").cast("bigint").alias("content_bytes"), F.md5("content").alias("content_md5"))
    return first_by(v, ["collection", "changeset_id", "path"]).drop("seq")


def encoded_versions(changes: DataFrame, collection: str, wanted: DataFrame) -> DataFrame:
    """Upload form of the (path, version) pairs in ``wanted``, one row each, with its size as JSON.

    Only versions named by ``wanted`` are read past the semi-join, so bytes
    of superseded versions never reach a shuffle; ``_bytes`` is computed
    before the de-duplicating shuffle.
    """
    content_type, enc, payload = upload_payload(F.col("content"))
    files = (changes.where((F.col("collection") == collection) & F.col("content").isNotNull())
             .select("path", F.col("changeset_id").alias("version"), "seq", "content")
             .join(wanted.select("path", "version").distinct(), ["path", "version"], "left_semi"))
    encoded = first_by(files, ["path", "version"]).select(
        "path", "version", content_type.alias("content_type"), enc.alias("encoding"), payload.alias("payload"))
    return encoded.withColumn("_bytes", json_bytes("content_type", "encoding", "payload"))


def json_bytes(*columns: str) -> Column:
    """UTF-8 bytes of the columns as a JSON object."""
    return F.octet_length(F.to_json(F.struct(*columns))).cast("bigint")


def attach_content(plan: DataFrame, changes: DataFrame, collection: str) -> DataFrame:
    """Join the bytes of each planned (path, version) once, after the plan is fixed on keys."""
    return plan.join(encoded_versions(changes, collection, plan).drop("_bytes"), ["path", "version"], "left")


def assemble_changesets(plan: DataFrame, comment: str, max_items: int = 1000, max_bytes: int = 32 * 2**20,
                        content: DataFrame | None = None) -> DataFrame:
    """Planned changes dealt into changeset documents of bounded size, one row per change.

    Changes are ordered by target path across the whole plan.  ``batch``
    numbers the documents and ``item`` the changes within one.  A document
    has at most ``max_items`` changes and, written as JSON, at most
    ``max_bytes`` bytes, unless a single change is larger.  The sizes are cut
    on keys; with ``content`` (from ``encoded_versions``) the bytes are
    joined once, at the end.
    """
    own = ["target_path", "change"] + [c for c in ("version",) if c in plan.columns]
    sent = [c for c in ("content_type", "encoding", "payload") if c in (content or plan).columns]
    sized = plan.withColumn("_bytes", json_bytes(*sent) if sent and content is None else F.lit(0))
    if content is not None:
        sized = plan.select("path", *own).join(content.select("path", "version", "_bytes"), ["path", "version"], "left")
    # Both objects become one; a comma and a line end follow.
    sized = sized.withColumn("_bytes", json_bytes(*own) + F.coalesce("_bytes", F.lit(0)) + 2)
    # What opens and closes a document: its number, the comment and the brackets, with every character escaped.
    frame = 100 + 6 * len(comment.encode())
    dealt = cut_by_size(sized, [F.col("target_path"), F.col("change")], "_bytes", max_items, max_bytes - frame).drop("_bytes")
    if content is not None:
        dealt = dealt.join(content.drop("_bytes"), ["path", "version"], "left")
    return dealt.select("batch", "item", *own, *sent, F.lit(comment).alias("comment"))
