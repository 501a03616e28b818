"""Work-item migration per manifest pair: what to copy, what would be lost, and whether copies are true.

A pair names a source project and the target project that receives its work
items.  All pairs run in one job, so one that fails never stops the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.paths import self_and_ancestors
from cairn.functions.text import identity_short_name, scrub_ascii, strip_final_slash, trim_ws
from cairn.operators.dedupe import current_rows, first_by
from cairn.operators.rules import IDENTITY_FIELDS, REFLECTED_FIELD, nodes_of, target_fields
from cairn.operators.scope import normalize_migration_pairs
from cairn.operators.workitems import current_source_items, current_values, field, reflected_id

AREA, ITERATION, TEAM_PROJECT = "System.AreaPath", "System.IterationPath", "System.TeamProject"
# Rich texts that are kept a second time, as the target may reformat the first.
COPIED_TWICE = ("System.Description", "System.AcceptanceCriteria")
# Fields that the target sets itself.
SET_BY_TARGET = ("System.Id", "System.ChangedDate")


def _pairs(manifest: DataFrame) -> DataFrame:
    """(row_id, server, project, target_server, target_project); servers without a final '/'."""
    return normalize_migration_pairs(manifest).select(
        "row_id", strip_final_slash(F.col("server_url")).alias("server"), "project",
        strip_final_slash(F.col("target_url")).alias("target_server"), "target_project")


def renamed_project(name: Column, value: Column, project: Column, target_project: Column) -> Column:
    """A field's value with the source project's name replaced: the whole team project, a path's first segment."""
    in_path = name.isin(AREA, ITERATION) & value.startswith(F.concat(project, F.lit("\\")))
    whole = name.isin(AREA, ITERATION, TEAM_PROJECT) & (value == project)
    return F.when(whole, target_project).when(
        in_path, F.concat(target_project, F.substring(value, F.length(project) + 1, F.length(value)))).otherwise(value)


def pair_items(manifest: DataFrame, items: DataFrame) -> DataFrame:
    """Current source items of every pair, with ``reflected_id`` and whether the target project has a copy.

    Columns: row_id, target_server, target_project, collection, project, id, fields, reflected_id, copied.
    """
    server = strip_final_slash(F.col("server_url"))
    cur = current_source_items(items).select(
        "collection", server.alias("server"), "project", "id", "fields",
        reflected_id(F.col("server_url"), F.col("project"), F.col("id")).alias("reflected_id"))
    copies = (items.where(F.col("side") == "target")
              .select(server.alias("target_server"), F.col("project").alias("target_project"),
                      field(REFLECTED_FIELD).alias("reflected_id"))
              .where(F.col("reflected_id").isNotNull()).distinct().withColumn("copied", F.lit(True)))
    return (cur.join(_pairs(manifest), ["server", "project"])
            .join(copies, ["target_server", "target_project", "reflected_id"], "left")
            .withColumn("copied", F.coalesce("copied", F.lit(False))).drop("server"))


ITEM = ("row_id", "collection", "id")


def _written(fields: Column) -> Column:
    """Fields to write: not the reflected ID, and none that a second copy of a rich text takes the name of."""
    def kept(name: Column, _: Column) -> Column:
        taken = [F.map_contains_key(fields, F.lit(n)) & (name == f"{n}2") for n in COPIED_TWICE]
        return (name != REFLECTED_FIELD) & ~taken[0] & ~taken[1]
    return F.map_filter(fields, kept)


def migrated_fields(todo: DataFrame, rules: Sequence[object] = (), user_map: DataFrame | None = None,
                    max_length: int = 1_000_000, keys: Sequence[str] = ITEM) -> DataFrame:
    """(row_id, collection, id, field, value) to write for items of :func:`pair_items`.

    ``keys`` names the columns that identify a row of ``todo`` and are
    returned; a row without ``reflected_id`` gets no reflected ID.

    ``rules`` (see :func:`cairn.operators.rules.target_fields`) apply first,
    ``user_map`` (source, target) then renames people.  Paths and the team
    project move to the target project; all other values are reduced to
    printable ASCII and cut to ``max_length`` characters.
    """
    rows = todo.withColumn("fields", _written(target_fields(rules))).select(
        *keys, "project", "target_project", F.explode("fields").alias("field", "value"))
    if user_map is not None:
        people = user_map.select(F.col("source").alias("_name"), F.col("target").alias("_person"))
        name = F.when(F.col("field").isin(*IDENTITY_FIELDS), trim_ws(identity_short_name(F.col("value"))))
        rows = (rows.withColumn("_name", name).join(people, "_name", "left")
                .withColumn("value", F.coalesce("_person", "value")).drop("_name", "_person"))
    name, value = F.col("field"), F.col("value")
    moved = F.when(name == TEAM_PROJECT, F.col("target_project")).when(
        name.isin(AREA, ITERATION), renamed_project(name, value, F.col("project"), F.col("target_project"))).otherwise(
        scrub_ascii(value, max_length))
    names = F.when(name.isin(*COPIED_TWICE), F.array(name, F.concat(name, F.lit("2")))).otherwise(F.array(name))
    rows = rows.select(*keys, F.explode(names).alias("field"), moved.alias("value"))
    return rows.unionByName(todo.where(F.col("reflected_id").isNotNull()).select(
        *keys, F.lit(REFLECTED_FIELD).alias("field"), F.col("reflected_id").alias("value")))


REVISION = (*ITEM, "target_rev", "changed", "changed_by", "work_item_type")


def revisions_to_replay(todo: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every revision of the items of ``todo`` with the fields it sets, numbered from 1 as ``target_rev``.

    Only the first one carries the reflected ID.
    """
    numbered = first_by(revisions.select("collection", "id", "rev", "seq", "changed", "changed_by", "work_item_type", "fields"),
                        ["collection", "id", "rev"]).withColumn(
        "target_rev", F.row_number().over(Window.partitionBy("collection", "id").orderBy("rev")).cast("bigint"))
    return numbered.drop("rev", "seq").join(todo.drop("fields", "copied"), ["collection", "id"]).withColumn(
        "reflected_id", F.when(F.col("target_rev") == 1, F.col("reflected_id")))


def migrated_history(todo: DataFrame, revisions: DataFrame) -> DataFrame:
    """Field values of every revision to replay, with its original author, time and type.

    A NULL value clears its field.
    """
    return migrated_fields(revisions_to_replay(todo, revisions), keys=REVISION).select(
        *ITEM, "target_rev", "field", "value", "changed", "changed_by", "work_item_type")


def pair_nodes_to_create(todo: DataFrame, projects: DataFrame) -> DataFrame:
    """(row_id, kind, path) of area and iteration nodes, ancestors included, that a pair's target project lacks.

    Distinct paths are taken before their ancestors, so a node that every
    item uses costs one row per task.
    """
    used = todo.select("row_id", "project", "target_server", "target_project", F.inline(F.array(
        F.struct(F.lit("Area").alias("kind"), F.lit(AREA).alias("field"), field(AREA).alias("path")),
        F.struct(F.lit("Iteration").alias("kind"), F.lit(ITERATION).alias("field"), field(ITERATION).alias("path"))))).distinct()
    renamed = used.where(F.col("path").isNotNull()).withColumn(
        "path", renamed_project(F.col("field"), F.col("path"), F.col("project"), F.col("target_project")))
    needed = renamed.select("row_id", "target_server", "target_project", "kind",
                            F.explode(self_and_ancestors(F.col("path"), "\\")).alias("path")).distinct()
    servers = projects.withColumn("collection", strip_final_slash(F.col("server_url")))
    have = nodes_of(servers, "target").withColumnsRenamed({"collection": "target_server", "project": "target_project"})
    return needed.join(have, ["target_server", "target_project", "kind", "path"], "left_anti").select("row_id", "kind", "path")


def target_definitions(manifest: DataFrame, projects: DataFrame, processes: DataFrame) -> DataFrame:
    """(row_id, type, defined): the fields that each pair's target process defines for a work-item type."""
    proj = first_by(projects.where(F.col("side") == "target"), [strip_final_slash(F.col("server_url")), "project"]).select(
        strip_final_slash(F.col("server_url")).alias("target_server"), F.col("project").alias("target_project"),
        "collection", F.col("process_type_id").alias("type_id"))
    proc = first_by(processes.where(F.col("side") == "target"), ["collection", "type_id"]).select(
        "collection", "type_id", F.explode("work_item_types").alias("t"))
    return (_pairs(manifest).join(proj, ["target_server", "target_project"]).join(proc, ["collection", "type_id"])
            .groupBy("row_id", F.col("t.name").alias("type"))
            .agg(F.flatten(F.collect_list("t.fields")).alias("defined")))


def target_field_gaps(manifest: DataFrame, items: DataFrame, projects: DataFrame, processes: DataFrame) -> DataFrame:
    """Fields with values that a pair's target process does not define, per type, with the items that hold them."""
    held = F.map_keys(F.map_filter("fields", lambda _, v: v != ""))
    cur = current_values(items, "source", strip_final_slash(F.col("server_url")).alias("server"),
                         field("System.WorkItemType").alias("type"), held.alias("held")).where(F.col("type").isNotNull())
    pairs = _pairs(manifest)
    counted = (cur.join(pairs, ["server", "project"], "left_semi")
               .select("server", "project", "type", F.explode("held").alias("field"))
               .groupBy("server", "project", "type", "field").agg(F.count(F.lit(1)).alias("items")))
    checked = counted.join(pairs, ["server", "project"]).join(
        target_definitions(manifest, projects, processes), ["row_id", "type"], "left")
    reason = F.when(F.col("defined").isNull(), F.lit("type missing")).when(
        ~F.array_contains("defined", F.col("field")), F.lit("field missing"))
    return checked.select("row_id", "type", "field", reason.alias("reason"), "items").where(F.col("reason").isNotNull())


def check_copies(items: DataFrame) -> DataFrame:
    """Fields that copied work items lack or hold otherwise than their source item.

    A copy names its source in its reflected ID.  The source project's name
    is expected as the copy's project in the team project and in paths.
    """
    cur = current_rows(items)
    source = cur.where(F.col("side") == "source").select(
        reflected_id(F.col("server_url"), F.col("project"), F.col("id")).alias("reflected_id"),
        F.col("collection").alias("source_collection"), F.col("id").alias("source_id"),
        F.col("project").alias("source_project"), "fields")
    copy = cur.where(F.col("side") == "target").select(
        field(REFLECTED_FIELD).alias("reflected_id"), F.col("collection").alias("target_collection"),
        F.col("id").alias("target_id"), F.col("project").alias("target_project"), F.col("fields").alias("copied"))
    expected = F.map_filter("fields", lambda k, v: v.isNotNull() & ~k.isin(*SET_BY_TARGET))
    both = source.join(copy, "reflected_id").select("*", F.explode(expected).alias("field", "value")).select(
        "target_collection", "target_id", "field", "source_collection", "source_id",
        renamed_project(F.col("field"), F.col("value"), F.col("source_project"), F.col("target_project")).alias("expected_value"),
        F.try_element_at("copied", F.col("field")).alias("actual_value"))
    problem = F.when(F.col("actual_value").isNull(), F.lit("missing")).when(
        F.col("actual_value") != F.col("expected_value"), F.lit("different"))
    return both.select("target_collection", "target_id", "field", "source_collection", "source_id",
                       problem.alias("problem"), "expected_value", "actual_value").where(F.col("problem").isNotNull())


def people(items: DataFrame, side: str) -> DataFrame:
    """(name, items): everyone named in an identity field of a side's current items."""
    named = F.transform(F.array(*map(field, IDENTITY_FIELDS)), lambda v: trim_ws(identity_short_name(v)))
    return (current_values(items, side, F.array_distinct(F.filter(named, lambda n: n != "")).alias("names"))
            .select(F.explode("names").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("items")))


def user_mapping_list(items: DataFrame) -> DataFrame:
    """People of source items with the target person of the same name, whatever its case."""
    known = (people(items, "target").groupBy(F.lower("name").alias("folded"))
             .agg(F.min("name").alias("target_name")))
    return (people(items, "source").withColumn("folded", F.lower("name")).join(known, "folded", "left")
            .select("name", "items", "target_name"))
