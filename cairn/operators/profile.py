"""Report shaping: column widths, text rendering with sentinels, run summaries, sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from cairn.functions.times import utc_text


def as_text(df: DataFrame, name: str, ts_format: str = "yyyy-MM-dd HH:mm:ss"):
    """A column as report text: numbers in decimal, instants in UTC."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, TimestampType):
        return utc_text(F.col(name), ts_format)
    return F.col(name).cast("string")


def column_length_profile(df: DataFrame, cap: int | None = 30, pad: int = 2) -> DataFrame:
    """Longest text per column and the display width min(max(longest, header) + pad, cap).

    One aggregation over the whole table (partial maxima per task), then an
    unpivot of the single result row.
    """
    aggs = [F.coalesce(F.max(F.length(as_text(df, c))), F.lit(0)).cast("bigint").alias(c)
            for c in df.columns]
    row = df.agg(*aggs)
    long = row.unpivot([], df.columns, "column_name", "longest")
    width = F.greatest(F.col("longest"), F.length("column_name")) + pad
    if cap is not None:
        width = F.least(width, F.lit(cap))
    return long.select("column_name", "longest", width.cast("bigint").alias("width"))


def render_sentinels(df: DataFrame, na_columns=("size", "created"),
                     ts_format: str = "yyyy-MM-dd'T'HH:mm:ss'Z'") -> DataFrame:
    """Text form of a report: 'N/A' for missing sizes and dates, then 'NULL' for falsy values.

    Falsy means NULL, empty text or the number 0; 'N/A' is not falsy.
    """
    out = []
    for name, dtype in [(f.name, f.dataType) for f in df.schema.fields]:
        text = as_text(df, name, ts_format)
        if name in na_columns:
            text = F.coalesce(text, F.lit("N/A"))
        numeric = dtype.typeName() in ("long", "integer", "short", "byte", "double", "float", "decimal")
        falsy = text.isNull() | (text == "")
        if numeric:
            falsy = falsy | (F.col(name) == 0)
        out.append(F.when(falsy, F.lit("NULL")).otherwise(text).alias(name))
    return df.select(*out)


def duration_text(seconds):
    """'H hours, M minutes, S.s seconds' from a duration in seconds (tenths kept exactly)."""
    tenths = F.round(seconds * 10).cast("bigint")
    h = F.floor(tenths / 36000)
    m = F.floor(F.pmod(tenths, F.lit(36000)) / 600)
    s10 = F.pmod(tenths, F.lit(600))
    return F.format_string("%d hours, %d minutes, %d.%d seconds", h, m, F.floor(s10 / 10),
                           F.pmod(s10, F.lit(10)))


def report_summaries(runs: DataFrame) -> DataFrame:
    """Key/value summary rows per report run.

    ``runs``: report, title, purpose, started, finished (timestamps), user, input.
    """
    secs = F.col("finished").cast("double") - F.col("started").cast("double")
    vals = runs.select(
        "report",
        F.col("title").alias("Report Title"), F.col("purpose").alias("Purpose"),
        utc_text(F.col("started"), "dd-MMM-yyyy hh:mm a").alias("Date"),
        duration_text(secs).alias("Duration"), F.col("user").alias("User"),
        F.col("input").alias("Input"))
    keys = ["Report Title", "Purpose", "Date", "Duration", "User", "Input"]
    long = vals.unpivot(["report"], keys, "key", "value")
    order = F.create_map(*[x for i, k in enumerate(keys) for x in (F.lit(k), F.lit(i + 1))])
    return long.select("report", order[F.col("key")].alias("line"), "key", "value")


def project_migration_summary(projects: DataFrame, repos: DataFrame, refs: DataFrame,
                              items: DataFrame, changesets: DataFrame,
                              changes: DataFrame) -> DataFrame:
    """One sizing row per source project, every count an aggregation over one landed table."""
    from cairn.operators.workitems import attachments
    keys = ["collection", "project"]
    projs = projects.where(F.col("side") == "source").select(*keys).distinct()
    r = repos.where(F.col("side") == "source").select(*keys, "repo_id").distinct()
    repo_n = r.groupBy(*keys).agg(F.count(F.lit(1)).alias("repos"))
    rr = (refs.where(F.col("side") == "source").select("repo_id", "ref").distinct()
          .join(r, "repo_id").select(*keys, "repo_id", "ref").distinct())
    refs_n = rr.groupBy(*keys).agg(
        F.sum(F.col("ref").startswith("refs/heads/").cast("long")).alias("branches"),
        F.sum(F.col("ref").startswith("refs/tags/").cast("long")).alias("tags"))
    wi_n = items.where(F.col("side") == "source").groupBy(*keys).agg(
        F.count_distinct("id").alias("work_items"))
    att = attachments(items).groupBy(*keys).agg(F.sum("size").alias("attachment_bytes"))
    cs_n = changesets.where(F.col("kind") == "changeset").groupBy(*keys).agg(
        F.count_distinct("changeset_id").alias("changesets"))
    ch_n = changes.groupBy(*keys).agg(F.count_distinct("path").alias("tfvc_paths"))
    out = projs
    for part in (repo_n, refs_n, wi_n, att, cs_n, ch_n):
        out = out.join(part, keys, "left")
    cols = ["repos", "branches", "tags", "work_items", "attachment_bytes", "changesets", "tfvc_paths"]
    return out.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
