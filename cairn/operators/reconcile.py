"""Count reconciliation between what the source staged and what the target staged.

The load plan names, per server, project, side and tag, which entities were
staged.  Counts are computed once per (side, server, project, entity) with
ordinary aggregations over the landed tables (the heavy part, fully
parallel), then joined to the small load plan.  Comparison happens in long
form; the wide report is a pivot with an explicit, sorted column list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.text import blank_to_null, strip_final_slash, trim_ws
from cairn.functions.urls import last_url_segment
from cairn.operators.dedupe import first_by
from cairn.operators.workitems import field, reflected_id

SHEETS = ("sheet_1", "sheet_2", "sheet_3", "sheet_4")


def clean_cell(c):
    """Trimmed cell with enclosing double quotes removed; NULL when blank."""
    t = trim_ws(c)
    unq = trim_ws(F.regexp_replace(t, r'(?s)^"(.*)"$', "$1"))
    return F.when(unq != "", unq)


def _load_plan_rows(manifest: DataFrame) -> DataFrame:
    return manifest.where(F.col("sheet") == "load_plan").select(
        "row_id", clean_cell(F.col("server_url")).alias("server_url"),
        clean_cell(F.col("project")).alias("project"),
        clean_cell(F.col("recon_type")).alias("recon_type"),
        F.lower(clean_cell(F.col("node_point"))).alias("side"),
        clean_cell(F.col("tag")).alias("tag"),
        F.array(*[F.struct(F.lit(i + 1).alias("position"), clean_cell(F.col(c)).alias("entity"))
                  for i, c in enumerate(SHEETS)]).alias("_sheets"))


def _unpivot(rows: DataFrame) -> DataFrame:
    return (rows.select("row_id", "server_url", "project", "recon_type", "side", "tag",
                        F.inline("_sheets"))
            .where(F.col("entity").isNotNull())
            .withColumn("table_name", F.concat("entity", F.lit("_"), "tag")))


def unpivot_load_plan(manifest: DataFrame) -> DataFrame:
    """One row per staged entity of each load-plan row, with its staged table name."""
    return _unpivot(_load_plan_rows(manifest))


def load_plan_entities(manifest: DataFrame) -> DataFrame:
    """Load-plan entities with identical load-plan rows counted once (the lowest row_id kept)."""
    rows = _load_plan_rows(manifest)
    same = ["server_url", "project", "recon_type", "side", "tag", "_sheets"]
    return _unpivot(first_by(rows, same, ["row_id"]))


def _named_by(plan: DataFrame, repos: DataFrame, refs: DataFrame, items: DataFrame,
              tfvc: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The landed rows of projects that ``plan`` names, so that others are neither counted nor shuffled."""
    servers = plan.select("side", "server", "project").distinct()
    collections = plan.select("side", "collection", "project").distinct()

    def on_server(rows: DataFrame) -> DataFrame:
        return rows.withColumn("server", strip_final_slash(F.col("server_url"))).join(
            servers, ["side", "server", "project"], "left_semi")

    repos = on_server(first_by(repos, ["side", "repo_id"]))
    return (repos, refs.join(repos.select("side", "repo_id"), ["side", "repo_id"], "left_semi"), on_server(items),
            tfvc.join(collections, ["side", "collection", "project"], "left_semi"))


def entity_counts(repos: DataFrame, refs: DataFrame, items: DataFrame,
                  tfvc: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-project entity counts: (by server URL, by collection) long tables.

    The first is keyed (side, server, project, kind, entity) where kind is
    'git' or '*'; the second (side, collection, project, kind, entity) for
    TFVC entities.  Each landed table is read once: rows are reduced to
    distinct keys with flags, then counted with conditional sums.
    """
    keys = ["side", "server", "project"]
    r = first_by(repos, ["side", "repo_id"]).select(
        "side", "repo_id", "project", strip_final_slash(F.col("server_url")).alias("server"))
    repo_n = r.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).select(
        *keys, F.lit("*").alias("kind"), F.lit("repos").alias("entity"), "n")
    rr = (refs.where(F.col("ref").startswith("refs/heads/") | F.col("ref").startswith("refs/tags/"))
          .select("side", "repo_id", "ref").distinct().join(r, ["side", "repo_id"]))
    ref_n = rr.groupBy(*keys).agg(
        F.sum(F.col("ref").startswith("refs/heads/").cast("long")).alias("branches"),
        F.sum(F.col("ref").startswith("refs/tags/").cast("long")).alias("tags"))
    ref_n = ref_n.select(*keys, F.inline(F.array(
        F.struct(F.lit("git").alias("kind"), F.lit("branches").alias("entity"), F.col("branches").alias("n")),
        F.struct(F.lit("*").alias("kind"), F.lit("tags").alias("entity"), F.col("tags").alias("n")))))
    wi = (items.select("side", "project", "id", strip_final_slash(F.col("server_url")).alias("server"))
          .groupBy(*keys).agg(F.count_distinct("id").alias("n"))
          .select(*keys, F.lit("*").alias("kind"), F.lit("work_items").alias("entity"), "n"))
    by_server = repo_n.unionByName(ref_n).unionByName(wi)
    ckeys = ["side", "collection", "project"]
    flags = tfvc.groupBy(*ckeys, "path").agg(
        F.max(F.coalesce(F.col("is_branch"), F.lit(False)).cast("long")).alias("b"),
        F.max((~F.coalesce(F.col("is_folder"), F.lit(False)) & F.col("valid_to").isNull()).cast("long")).alias("f"))
    t_n = flags.groupBy(*ckeys).agg(F.sum("b").alias("branches"), F.sum("f").alias("files"))
    by_coll = t_n.select(*ckeys, F.inline(F.array(
        F.struct(F.lit("tfvc").alias("kind"), F.lit("branches").alias("entity"), F.col("branches").alias("n")),
        F.struct(F.lit("*").alias("kind"), F.lit("files").alias("entity"), F.col("files").alias("n")))))
    return by_server, by_coll


def staged_row_counts(manifest: DataFrame, repos: DataFrame, refs: DataFrame, items: DataFrame,
                      tfvc: DataFrame) -> DataFrame:
    """Rows per (recon_type, side, tag, entity) named by the load plan; 0 when nothing matches."""
    plan = (load_plan_entities(manifest)
            .withColumn("server", strip_final_slash(F.col("server_url")))
            .withColumn("collection", last_url_segment(F.col("server_url"))))
    by_server, by_coll = entity_counts(*_named_by(plan, repos, refs, items, tfvc))
    with_server = _attach(plan, by_server, ["side", "server", "project", "entity"], "n1")
    per_row = _attach(with_server, by_coll, ["side", "collection", "project", "entity"], "n2")
    per_row = per_row.withColumn("n", F.coalesce("n1", F.lit(0)) + F.coalesce("n2", F.lit(0)))
    return (per_row.groupBy("recon_type", "side", "tag", "entity")
            .agg(F.sum("n").cast("bigint").alias("row_count")))


def _attach(plan: DataFrame, counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Left-join per-project counts whose kind fits the row's recon type ('*' fits any)."""
    p, c = plan.alias("p"), counts.withColumnRenamed("n", name).alias("c")
    cond = (F.col("c.kind") == "*") | (F.col("c.kind") == F.col("p.recon_type"))
    for k in keys:
        cond = cond & (F.col(f"p.{k}") == F.col(f"c.{k}"))
    return p.join(c, cond, "left").select("p.*", F.col(f"c.{name}"))


def _status():
    return F.when(F.col("same") & (F.col("ns") > 0) & (F.col("nt") > 0), F.lit("MATCHED")).otherwise(
        F.lit("NOT MATCHED"))


def _per_entity(counts: DataFrame) -> DataFrame:
    """Counts side by side per (recon_type, tag, entity); NULL where a side did not stage it."""
    return counts.groupBy("recon_type", "tag", "entity").agg(
        F.max(F.when(F.col("side") == "source", F.col("row_count"))).alias("s"),
        F.max(F.when(F.col("side") == "target", F.col("row_count"))).alias("t"))


def _per_tag(per_entity: DataFrame) -> DataFrame:
    equal = F.col("s").isNotNull() & F.col("t").isNotNull() & (F.col("s") == F.col("t"))
    return per_entity.groupBy("recon_type", "tag").agg(
        F.bool_and(equal).alias("same"), F.count("s").alias("ns"), F.count("t").alias("nt"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("target_rows"))


def load_plan_tags(manifest: DataFrame) -> DataFrame:
    """Every (recon_type, tag) of the load plan, also where no sheet names an entity."""
    return _load_plan_rows(manifest).select("recon_type", "tag").distinct()


def reconcile_counts(counts: DataFrame, tags: DataFrame | None = None) -> DataFrame:
    """Per (recon_type, tag): MATCHED when both sides staged the same entities with equal counts.

    A tag where nothing was staged, or only one side staged, is NOT MATCHED.
    ``tags`` (recon_type, tag) lists those to report; by default every one that ``counts`` holds.
    Two small aggregations: per entity (side by side), then per tag.
    """
    found = _per_tag(_per_entity(counts)).select(
        "recon_type", "tag", "source_rows", "target_rows", _status().alias("status"))
    if tags is None:
        return found
    t, f = tags.alias("t"), found.alias("f")
    same = F.col("t.recon_type").eqNullSafe(F.col("f.recon_type")) & F.col("t.tag").eqNullSafe(F.col("f.tag"))
    return t.join(f, same, "left").select(
        "t.recon_type", "t.tag", F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
        F.coalesce("status", F.lit("NOT MATCHED")).alias("status"))


def reconciliation_long(counts: DataFrame) -> DataFrame:
    """Long form of the wide report: a count per side and entity either side staged, with status."""
    per_entity = _per_entity(counts)
    status = _per_tag(per_entity).select("recon_type", "tag", _status().alias("status"))
    rows = per_entity.join(status, ["recon_type", "tag"]).select(
        "recon_type", "tag", "status", F.inline(F.array(
            F.struct(F.lit("source").alias("side"), "entity", F.col("s").alias("n")),
            F.struct(F.lit("target").alias("side"), "entity", F.col("t").alias("n")))))
    return rows.select("recon_type", "tag",
                       F.concat("side", F.lit("_"), "entity", F.lit("_count")).alias("column_name"),
                       F.coalesce("n", F.lit(0)).cast("bigint").alias("count"), "status",
                       F.lit("").alias("remarks"), F.lit("").alias("verification"))


def reconciliation_wide(long: DataFrame) -> DataFrame:
    """One row per (recon_type, tag) with sorted count columns, status and remark columns."""
    names = sorted(r[0] for r in long.select("column_name").distinct().collect())
    return (long.groupBy("recon_type", "tag", "status", "remarks", "verification")
            .pivot("column_name", names).agg(F.first("count"))
            .select("recon_type", "tag", *names, "status", "remarks", "verification"))


def staged_records(manifest: DataFrame, repos: DataFrame, refs: DataFrame, items: DataFrame,
                   tfvc: DataFrame) -> DataFrame:
    """The landed records each load-plan entity stands for: (recon_type, side, tag, entity, record).

    Records of each entity type are keyed by side and project with their
    server or collection, then joined to the load plan (small) on those keys;
    ``record`` is the entity's identifying columns as JSON.  Identical
    load-plan rows count once; entities named twice for one project stage
    the project's records twice, as their counts add up.
    """
    plan = (load_plan_entities(manifest)
            .withColumn("server", strip_final_slash(F.col("server_url")))
            .withColumn("collection", last_url_segment(F.col("server_url")))
            .select("row_id", "position", "recon_type", "side", "tag", "entity", "server", "collection",
                    "project"))
    repos, refs, items, tfvc = _named_by(plan, repos, refs, items, tfvc)
    r = repos.select("side", "repo_id", "project", "server")
    rr = refs.select("side", "repo_id", "ref").distinct().join(r, ["side", "repo_id"])
    by_server = (
        r.select("side", "server", "project", F.lit("*").alias("kind"), F.lit("repos").alias("entity"),
                 F.to_json(F.struct("repo_id")).alias("record"))
        .unionByName(rr.where(F.col("ref").startswith("refs/heads/")).select(
            "side", "server", "project", F.lit("git").alias("kind"), F.lit("branches").alias("entity"),
            F.to_json(F.struct("repo_id", "ref")).alias("record")))
        .unionByName(rr.where(F.col("ref").startswith("refs/tags/")).select(
            "side", "server", "project", F.lit("*").alias("kind"), F.lit("tags").alias("entity"),
            F.to_json(F.struct("repo_id", "ref")).alias("record")))
        .unionByName(items.select("side", strip_final_slash(F.col("server_url")).alias("server"), "project", "id")
                     .distinct().select("side", "server", "project", F.lit("*").alias("kind"),
                                        F.lit("work_items").alias("entity"),
                                        F.to_json(F.struct("id")).alias("record"))))
    flags = tfvc.groupBy("side", "collection", "project", "path").agg(
        F.max(F.coalesce(F.col("is_branch"), F.lit(False))).alias("b"),
        F.max(~F.coalesce(F.col("is_folder"), F.lit(False)) & F.col("valid_to").isNull()).alias("f"))
    by_coll = (flags.where("b").select("side", "collection", "project", F.lit("tfvc").alias("kind"),
                                       F.lit("branches").alias("entity"),
                                       F.to_json(F.struct("path")).alias("record"))
               .unionByName(flags.where("f").select("side", "collection", "project", F.lit("*").alias("kind"),
                                                    F.lit("files").alias("entity"),
                                                    F.to_json(F.struct("path")).alias("record"))))
    out = []
    for recs, keys in ((by_server, ["side", "server", "project", "entity"]),
                       (by_coll, ["side", "collection", "project", "entity"])):
        p, c = plan.alias("p"), recs.alias("c")
        cond = (F.col("c.kind") == "*") | (F.col("c.kind") == F.col("p.recon_type"))
        for k in keys:
            cond = cond & (F.col(f"p.{k}") == F.col(f"c.{k}"))
        out.append(p.join(c, cond).select("p.recon_type", "p.side", "p.tag", "p.entity", "c.record"))
    return out[0].unionByName(out[1])


def sign_off_plan(manifest: DataFrame) -> DataFrame:
    """(recon_type, tag, project, side, server, collection, entities) of the load plan's complete rows."""
    cells = ("server_url", "project", "recon_type", "node_point", "tag")
    rows = manifest.where(F.col("sheet") == "load_plan").select(
        *[blank_to_null(F.col(c)).alias(c) for c in cells],
        F.array_compact(F.array(*[blank_to_null(F.col(c)) for c in SHEETS])).alias("entities")).dropna(subset=list(cells))
    plan = rows.select("recon_type", "tag", "project", F.lower("node_point").alias("side"),
                       strip_final_slash(F.col("server_url")).alias("server"),
                       last_url_segment(F.col("server_url")).alias("collection"), "entities")
    return plan.where(F.col("side").isin("source", "target"))


def project_reconciliation(manifest: DataFrame, repos: DataFrame, refs: DataFrame, items: DataFrame,
                           tfvc: DataFrame) -> DataFrame:
    """Both sides' names and counts per planned entity of each project, with the project's status, for sign-off.

    A side that does not plan an entity has no count; a project matches when
    all of its entities have equal counts on both sides.
    """
    plan = sign_off_plan(manifest)
    own = ["recon_type", "tag", "project"]
    source, target = F.col("side") == "source", F.col("side") == "target"
    names = plan.groupBy(*own).agg(F.min(F.when(source, F.col("collection"))).alias("source_collection"),
                                   F.min(F.when(target, F.col("collection"))).alias("target_organization"))
    planned = plan.withColumn("entity", F.explode("entities")).drop("entities")
    by_server, by_coll = entity_counts(*_named_by(plan, repos, refs, items, tfvc))
    keys = [*own, "side", "entity"]
    counted = _attach(planned.select(*keys, "server").distinct(), by_server, ["side", "server", "project", "entity"], "n")
    counted = counted.select(*keys, "n").unionByName(_attach(
        planned.select(*keys, "collection").distinct(), by_coll, ["side", "collection", "project", "entity"], "n"
    ).select(*keys, "n")).withColumn("n", F.coalesce("n", F.lit(0)))
    entities = counted.groupBy(*own, "entity").agg(F.sum(F.when(source, F.col("n"))).alias("source_count"),
                                                   F.sum(F.when(target, F.col("n"))).alias("target_count"))
    same = F.coalesce(F.col("source_count") == F.col("target_count"), F.lit(False))
    matched = F.bool_and(same).over(Window.partitionBy(*own))
    status = F.when(matched, F.lit("MATCHED")).otherwise(F.lit("NOT MATCHED"))
    return entities.withColumn("status", status).join(names, own).select(
        *own, "entity", "source_collection", "source_count", "target_organization", "target_count", "status",
        F.lit("").alias("remarks"), F.lit("").alias("verification"))


def project_reconciliation_wide(rows: DataFrame) -> DataFrame:
    """One row per project of :func:`project_reconciliation`, with a count column per entity and side."""
    entities = sorted(r["entity"] for r in rows.select("entity").distinct().collect())
    counts = [F.max(F.when(F.col("entity") == e, F.col(f"{side}_count"))).alias(f"{side}_{e}_count")
              for e in entities for side in ("source", "target")]
    return rows.groupBy("recon_type", "tag", "project", "source_collection", "target_organization", "status",
                        "remarks", "verification").agg(*counts)


def entity_records(repos: DataFrame, refs: DataFrame, items: DataFrame, tfvc: DataFrame) -> DataFrame:
    """Every record that a load plan can name: (side, server, collection, project, kind, entity, record, value, seq).

    Git and work-item records have a server, TFVC ones a collection.  A
    record is the text that both sides share; ``value`` is what must agree.
    """
    keys = ["side", "server", "collection", "project", "kind", "entity", "record", "value", "seq"]
    none = F.lit(None).cast("string")

    def records(rows: DataFrame, kind: str, entity: str, record: Column, value: Column = none) -> DataFrame:
        return rows.withColumns({"kind": F.lit(kind), "entity": F.lit(entity), "record": record, "value": value}).select(*keys)

    named = first_by(repos, ["side", "repo_id"]).select(
        "side", "repo_id", "project", "repo", "seq", strip_final_slash(F.col("server_url")).alias("server"), none.alias("collection"))
    of_repo = refs.select("side", "repo_id", "ref", "object_id", "seq").join(named.drop("seq"), ["side", "repo_id"])
    own_address = reflected_id(F.col("server_url"), F.col("project"), F.col("id"))
    address = F.when(F.col("side") == "source", own_address).otherwise(
        F.coalesce(field("Custom.ReflectedWorkItemId"), own_address))
    current = first_by(items.select("side", strip_final_slash(F.col("server_url")).alias("server"), none.alias("collection"), "project",
                                    "id", "rev", "seq", address.alias("address")),
                       ["side", "server", "project", "id"], [F.col("rev").desc(), F.col("seq").asc()])
    paths = tfvc.withColumn("server", none)
    full_ref = F.concat_ws(" ", "repo", "ref")
    out = [
        records(named, "*", "repos", F.col("repo")),
        records(of_repo.where(F.col("ref").startswith("refs/heads/")), "git", "branches", full_ref, F.col("object_id")),
        records(of_repo.where(F.col("ref").startswith("refs/tags/")), "*", "tags", full_ref, F.col("object_id")),
        records(current, "*", "work_items", F.col("address")),
        records(paths.where("is_branch"), "tfvc", "branches", F.col("path")),
        records(paths.where("coalesce(is_folder, false) = false and valid_to is null"), "*", "files", F.col("path"),
                F.col("size").cast("string")),
    ]
    return reduce(DataFrame.unionByName, out)


def reconciliation_differences(manifest: DataFrame, repos: DataFrame, refs: DataFrame, items: DataFrame,
                               tfvc: DataFrame) -> DataFrame:
    """Records of entities that both sides plan which the target lacks, has too many, or holds otherwise.

    ``problem`` is missing, extra or different.  Both sides meet in a single
    aggregation by record; rows that agree end there.
    """
    own = ["recon_type", "tag", "project", "entity"]
    plan = sign_off_plan(manifest)
    planned = plan.withColumn("entity", F.explode("entities")).select(*own, "side", "server", "collection").distinct()
    both = planned.groupBy(*own).agg(F.count_distinct("side").alias("sides")).where("sides = 2").drop("sides")
    planned = planned.join(both, own)
    found = entity_records(*_named_by(plan, repos, refs, items, tfvc))
    p, r = planned.alias("p"), found.alias("r")
    fits = ((F.col("r.kind") == "*") | (F.col("r.kind") == F.col("p.recon_type")))
    for k in ("side", "project", "entity"):
        fits &= F.col(f"p.{k}") == F.col(f"r.{k}")
    place = F.coalesce(F.col("r.server"), F.col("r.collection"))
    rows = [r.where(F.col(f"r.{at}").isNotNull()).join(p, fits & (F.col(f"p.{at}") == place))
            .select(*[f"p.{c}" for c in own], "p.side", "r.record", "r.value", "r.seq") for at in ("server", "collection")]
    first = [F.min(F.when(F.col("side") == side, F.struct("seq", "value"))).alias(side) for side in ("source", "target")]
    sides = rows[0].unionByName(rows[1]).groupBy(*own, "record").agg(*first)
    problem = (F.when(F.col("target").isNull(), F.lit("missing")).when(F.col("source").isNull(), F.lit("extra"))
               .when(~F.col("source.value").eqNullSafe(F.col("target.value")), F.lit("different")))
    return sides.select(*own, "record", problem.alias("problem"), F.col("source.value").alias("source_value"),
                        F.col("target.value").alias("target_value")).where(F.col("problem").isNotNull())
