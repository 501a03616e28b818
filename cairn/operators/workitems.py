"""Work-item discovery operators: report fields, comments, counts, selection, queues, links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.text import html_to_text, identity_name
from cairn.functions.times import parse_iso_instant
from cairn.operators.dedupe import current_rows, first_by


def field(name: str) -> Column:
    """Value of a key of the ``fields`` map, NULL when absent."""
    return F.try_element_at(F.col("fields"), F.lit(name))


def has_field(name: str) -> Column:
    return F.map_contains_key(F.col("fields"), F.lit(name))


def current_source_items(items: DataFrame) -> DataFrame:
    """Current source work items: per (collection, id) greatest rev, then smallest seq."""
    return current_rows(items, side="source")


def current_source_values(items: DataFrame, *values: Column) -> DataFrame:
    """:func:`current_values` of the source side."""
    return current_values(items, "source", *values)


def current_values(items: DataFrame, side: str, *values: Column) -> DataFrame:
    """(collection, project, id, values) of the current work items of a side.

    The values are computed before the current row is picked, so that the
    shuffle carries them and not whole field maps, comments or relations.
    """
    narrow = items.where(F.col("side") == side).select(
        "side", "collection", "project", "id", F.col("rev").alias("_rev"), F.col("seq").alias("_seq"), *values)
    return first_by(narrow, ["side", "collection", "id"], [F.col("_rev").desc(), F.col("_seq").asc()]).drop(
        "side", "_rev", "_seq")


def reflected_id(server_url: Column, project: Column, item_id: Column) -> Column:
    """ID a migrated copy carries back to its source: '{server}/{project}/_workitems/edit/{id}'."""
    return F.concat(server_url, F.lit("/"), project, F.lit("/_workitems/edit/"), item_id.cast("string"))


def target_reflected_ids(items: DataFrame) -> DataFrame:
    """Distinct reflected IDs written on any target row."""
    return (items.where(F.col("side") == "target")
            .select(field("Custom.ReflectedWorkItemId").alias("reflected_id"))
            .where(F.col("reflected_id").isNotNull()).distinct())


def identity(name: str) -> Column:
    v = field(name)
    return F.when(v.isNull(), F.lit("N/A")).otherwise(identity_name(v))


def report_fields() -> list[Column]:
    return [
        F.coalesce(field("System.Title"), F.lit("")).alias("title"),
        F.coalesce(field("System.WorkItemType"), F.lit("N/A")).alias("type"),
        F.coalesce(field("System.State"), F.lit("N/A")).alias("state"),
        F.coalesce(field("System.Tags"), F.lit("N/A")).alias("tags"),
        F.coalesce(field("System.CreatedDate"), F.lit("")).alias("created_date"),
        identity("System.AssignedTo").alias("assignee"),
        identity("System.CreatedBy").alias("created_by"),
        F.coalesce(F.size("relations"), F.lit(0)).cast("bigint").alias("links"),
    ]


def extract_fields(items: DataFrame) -> DataFrame:
    """Report fields of the current row of each item, both sides, with the report's defaults."""
    # Values are taken first, so that the shuffle carries no field maps.
    narrow = items.select("side", "collection", "id", "rev", "seq", *report_fields())
    return current_rows(narrow).select("side", "collection", "id", "title", "type", "state", "tags", "created_date",
                                       "assignee", "created_by", "links")


def latest_comment_struct(comments: Column) -> Column:
    """The comment with the greatest time; on equal times the one earlier in the array."""
    ranked = F.transform(comments, lambda c, i: F.struct(c["created"].alias("created"),
                                                          (-i).alias("neg_pos"),
                                                          c["text"].alias("text")))
    return F.array_max(ranked)


def latest_comment(items: DataFrame) -> DataFrame:
    """Newest comment of each current source item, cleaned of HTML, or 'No comments'."""
    cur = current_source_values(items, latest_comment_struct(F.col("comments")).alias("_c"))
    return cur.select("collection", "id",
                      F.when(F.col("_c").isNull(), F.lit("No comments"))
                      .otherwise(html_to_text(F.col("_c.text"))).alias("comment"),
                      F.col("_c.created").alias("comment_created"))


def description_text(items: DataFrame) -> DataFrame:
    """Plain-text description of current source items that have one."""
    cur = current_source_values(items, field("System.Description").alias("html"),
                                has_field("System.Description").alias("described")).where("described")
    return cur.select("collection", "id", html_to_text(F.col("html")).alias("description"))


def work_item_report(items: DataFrame) -> DataFrame:
    """The discovery report: one row per current source item."""
    cur = current_source_items(items)
    c = latest_comment_struct(F.col("comments"))
    desc = field("System.Description")
    return cur.select(
        "collection", "project", "id", *report_fields(),
        F.when(desc.isNull(), F.lit("N/A")).otherwise(html_to_text(desc)).alias("description"),
        F.when(c.isNull(), F.lit("No comments")).otherwise(html_to_text(c["text"])).alias("comment"),
    ).select("collection", "project", "id", "title", "type", "description", "assignee", "created_by",
             "comment", "created_date", "state", "links", "tags")


def type_counts(items: DataFrame) -> DataFrame:
    """Current source items per project and type; a missing type counts as 'N/A'.

    Current rows are already one per (collection, id), so a plain count is
    the number of distinct items.
    """
    cur = current_source_values(items, F.coalesce(field("System.WorkItemType"), F.lit("N/A")).alias("type"))
    return (cur.groupBy("collection", "project", "type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("count")))


def select_work_items(items: DataFrame, project: str, include_types: Sequence[str] = (),
                      exclude_types: Sequence[str] = (), open_only: bool = False,
                      ids: Sequence[int] | None = None, extra: Column | None = None) -> DataFrame:
    """Current source items of a project filtered the way a migration query selects them.

    ``extra`` is a further condition on the columns of ``items``.
    """
    closed = field("Microsoft.VSTS.Common.ClosedDate")
    cur = current_source_values(items, field("System.WorkItemType").alias("type"),
                                (closed.isNull() | (closed == "")).alias("open"),
                                (F.lit(True) if extra is None else extra).alias("extra")).where(F.col("project") == project)
    t = F.col("type")
    if include_types:
        cur = cur.where(t.isin(list(include_types)))
    if exclude_types:
        cur = cur.where(~t.isin(list(exclude_types)) | t.isNull())
    if open_only:
        cur = cur.where("open")
    if ids is not None:
        cur = cur.where(F.col("id").isin(list(ids)))
    return cur.where("extra").select("collection", "id", "type")


def work_item_queue(items: DataFrame, batch: int = 200) -> DataFrame:
    """Each project's items newest changed first (unparsable last, then by id) cut into batches."""
    from cairn.operators.ranking import positions_within
    cur = current_source_values(items, parse_iso_instant(field("System.ChangedDate")).alias("changed"))
    ranked = positions_within(cur, ["collection", "project"],
                              [F.col("changed").desc_nulls_last(), F.col("id").asc()])
    return ranked.select("collection", "project", "id", "changed", "position",
                         F.floor((F.col("position") - 1) / batch).cast("bigint").alias("batch"))


DATE_FIELDS = ("System.CreatedDate", "System.ChangedDate", "Microsoft.VSTS.Common.ClosedDate")


def normalize_timestamps(items: DataFrame, fields: Sequence[str] = DATE_FIELDS) -> DataFrame:
    """Date fields of every listed revision parsed as UTC instants and rendered as text."""
    from cairn.functions.times import utc_text
    from cairn.operators.dedupe import first_by
    picked = F.map_filter("fields", lambda k, v: k.isin(list(fields)))
    revs = first_by(items.select("side", "collection", "id", "rev", "seq", picked.alias("dates")), ["side", "collection", "id", "rev"])
    rows = revs.select("side", "collection", "id", "rev", F.explode("dates").alias("field", "value"))
    parsed = parse_iso_instant(F.col("value"))
    return rows.select("side", "collection", "id", "rev", "field", "value", parsed.alias("parsed"),
                       utc_text(parsed).alias("rendered"))


def link_edges(items: DataFrame) -> DataFrame:
    """Work-item links of current source items: (collection, source_id, rel, other_id)."""
    links = F.filter("relations", lambda r: r["rel"].startswith("System.LinkTypes."))
    rel = current_source_values(items, F.transform(links, lambda r: F.struct(r["rel"], r["url"])).alias("links")).select(
        "collection", "id", F.explode("links").alias("r"))
    other = F.substring_index(F.col("r.url"), "/workItems/", -1).try_cast("bigint")
    return rel.select("collection", F.col("id").alias("source_id"), F.col("r.rel").alias("rel"),
                      other.alias("other_id"))


def attachments(items: DataFrame) -> DataFrame:
    """Attachment relations of current source items, one per (collection, id, url)."""
    attached = F.filter("relations", lambda r: r["rel"] == "AttachedFile").alias("attached")
    a = current_source_values(items, attached).select("collection", "project", "id", F.explode("attached").alias("r"))
    rows = a.select("collection", "project", "id", F.col("r.url").alias("url"),
                    F.col("r.name").alias("name"), F.col("r.size").alias("size"))
    # A deterministic pick (not dropDuplicates) so a retried task chooses the same row.
    from cairn.operators.dedupe import first_by
    return first_by(rows, ["collection", "id", "url"],
                    [F.col("size").desc_nulls_last(), F.col("name").asc_nulls_last()])


def migration_coverage(items: DataFrame) -> DataFrame:
    """Per source project: current items, those already migrated, those remaining, and the share."""
    cur = current_source_values(items, reflected_id(F.col("server_url"), F.col("project"), F.col("id")).alias("reflected_id"))
    done = target_reflected_ids(items).withColumn("_done", F.lit(1))
    flagged = cur.join(done, "reflected_id", "left")
    agg = flagged.groupBy("collection", "project").agg(
        F.count(F.lit(1)).alias("items"), F.count("_done").alias("migrated"))
    return agg.select("collection", "project", "items", "migrated",
                      (F.col("items") - F.col("migrated")).alias("remaining"),
                      (F.col("migrated") / F.col("items")).cast("double").alias("share"))
