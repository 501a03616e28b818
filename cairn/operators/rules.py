"""Rule-driven field mapping for work-item migration.

Each rule is a small dataclass that turns into column expressions over the
``fields`` map of current source items; nothing leaves the JVM.  Rules that
produce field rows return (collection, id, field, value); tag rules return
the item's tag array.  Lookup tables (user maps, node maps) are joins, so a
mapping file of any size works the same way.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.paths import self_and_ancestors
from cairn.functions.text import (fill_template, identity_short_name, render_tags, scrub_ascii,
                                  split_tags)
from cairn.operators.dedupe import first_by
from cairn.operators.workitems import (current_source_items, current_source_values, field, has_field,
                                       reflected_id, target_reflected_ids)


def _java_replacement(text: str) -> str:
    """A replacement text whose backslashes are literal (only $n refers to groups)."""
    return text.replace("\\", "\\\\")


@dataclass(frozen=True)
class FieldToField:
    """Copy a field; the default applies when the source key is absent."""
    source: str
    target: str
    default: str | None = None

    def value(self) -> Column:
        return F.when(has_field(self.source), field(self.source)).otherwise(F.lit(self.default))


@dataclass(frozen=True)
class FieldsMulti:
    """Copy several fields at once; absent sources are not written."""
    mappings: tuple[tuple[str, str], ...]

    def rows(self) -> Column:
        entries = [F.when(has_field(s), F.struct(F.lit(t).alias("target_field"),
                                                  field(s).alias("value")))
                   for s, t in self.mappings]
        return F.filter(F.array(*entries), lambda e: e.isNotNull())


@dataclass(frozen=True)
class FieldValues:
    """Recode by a value table; unmapped values take the default, or stay when it is None."""
    source: str
    target: str
    mapping: dict[str, str]
    default: str | None = None

    def value(self) -> Column:
        lookup = F.create_map(*[F.lit(x) for kv in self.mapping.items() for x in kv])
        v = field(self.source)
        fallback = F.lit(self.default) if self.default is not None else v
        return F.when(has_field(self.source), F.coalesce(F.try_element_at(lookup, v), fallback))


@dataclass(frozen=True)
class Conditional:
    """Set several fields when every listed source field holds its value."""
    when_all: dict[str, str]
    sets: dict[str, str]

    def condition(self) -> Column:
        cond = F.lit(True)
        for k, v in self.when_all.items():
            cond = cond & has_field(k) & (field(k) == F.lit(v))
        return cond


@dataclass(frozen=True)
class MergeFields:
    """Fill a template '{0} ... {1}' from several fields unless the target already holds done_match."""
    sources: tuple[str, ...]
    target: str
    template: str
    done_match: str | None = None

    def skip(self) -> Column:
        if self.done_match is None:
            return F.lit(False)
        return F.coalesce(field(self.target).contains(self.done_match), F.lit(False))

    def value(self) -> Column:
        return fill_template(self.template, [field(s) for s in self.sources])


@dataclass(frozen=True)
class FieldRegex:
    """Write the regex replacement of a source field when the pattern matches it."""
    source: str
    target: str
    pattern: str
    replacement: str

    def value(self) -> Column:
        v = field(self.source)
        return F.when(v.rlike(self.pattern), F.regexp_replace(v, self.pattern, self.replacement))


@dataclass(frozen=True)
class FieldToTag:
    """Add a tag formatted from a field's value ('{0}' is the value); a pattern limits it."""
    source: str
    template: str
    pattern: str | None = None

    def tag(self) -> Column:
        v = field(self.source)
        ok = has_field(self.source) & (v != "")
        if self.pattern is not None:
            ok = ok & v.rlike(self.pattern)
        return F.when(ok, fill_template(self.template, [v]))


@dataclass(frozen=True)
class TreeToTags:
    """Area-path segments after the first ``to_skip`` become tags.

    The current area path is used; tagging by the path an item had at an
    earlier time is not supported.
    """
    to_skip: int = 1

    def tags(self) -> Column:
        segs = F.split(field("System.AreaPath"), r"\\")
        n = F.size(segs)
        return F.when(n > self.to_skip,
                      F.slice(segs, self.to_skip + 1, F.greatest(n - self.to_skip, F.lit(1)))
                      ).otherwise(F.array().cast("array<string>"))


def items_with_tags(items: DataFrame, extra: Column) -> DataFrame:
    """(collection, id, tags): existing tags plus ``extra`` (array or NULL), distinct and sorted."""
    existing = split_tags(field("System.Tags"))
    add = F.coalesce(extra, F.array().cast("array<string>"))
    return current_source_values(items, render_tags(F.concat(existing, add)).alias("tags")).drop("project")


def field_rows(items: DataFrame, value: Column, name: str = "value") -> DataFrame:
    return current_source_values(items, value.alias(name)).drop("project")


def map_field_to_field(items: DataFrame, rule: FieldToField) -> DataFrame:
    return field_rows(items, rule.value())


def map_fields_multi(items: DataFrame, rule: FieldsMulti) -> DataFrame:
    return current_source_values(items, rule.rows().alias("rows")).select(
        "collection", "id", F.explode("rows").alias("e")).select(
        "collection", "id", "e.target_field", "e.value")


def map_field_values(items: DataFrame, rule: FieldValues) -> DataFrame:
    return current_source_values(items, field(rule.source).alias("source_value"),
                                 rule.value().alias("value")).drop("project")


def map_conditional(items: DataFrame, rule: Conditional) -> DataFrame:
    cur = current_source_values(items, rule.condition().alias("holds")).where("holds")
    sets = F.create_map(*[F.lit(x) for kv in rule.sets.items() for x in kv])
    return cur.select("collection", "id", F.explode(sets).alias("field", "value"))


def skip_field(items: DataFrame, name: str) -> DataFrame:
    cur = current_source_items(items)
    kept = F.map_filter("fields", lambda k, v: k != F.lit(name))
    return cur.select("collection", "id", F.explode(kept).alias("field", "value"))


def merge_fields(items: DataFrame, rule: MergeFields) -> DataFrame:
    cur = current_source_values(items, rule.skip().alias("skip"), rule.value().alias("value"))
    return cur.where(~F.col("skip")).select("collection", "id", "value")


def map_field_regex(items: DataFrame, rule: FieldRegex) -> DataFrame:
    return field_rows(items, rule.value()).where(F.col("value").isNotNull())


def field_to_tag(items: DataFrame, rule: FieldToTag) -> DataFrame:
    t = rule.tag()
    return items_with_tags(items, F.when(t.isNotNull(), F.array(t)))


def tree_to_tags(items: DataFrame, rule: TreeToTags) -> DataFrame:
    return items_with_tags(items, rule.tags())


def map_item_types(items: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename types; '*': '*' (or no entry) keeps a type unchanged."""
    explicit = {k: v for k, v in mapping.items() if k != "*"}
    t = field("System.WorkItemType")
    if explicit:
        lookup = F.create_map(*[F.lit(x) for kv in explicit.items() for x in kv])
        mapped = F.coalesce(F.try_element_at(lookup, t), t)
    else:
        mapped = t
    cur = current_source_values(items, t.alias("source_type"), mapped.alias("target_type"))
    return cur.select("collection", "id", "source_type", "target_type")


def scrub_strings(items: DataFrame, max_length: int = 1_000_000) -> DataFrame:
    """Every field value with non-ASCII text removed and the length capped."""
    cur = current_source_items(items)
    return cur.select("collection", "id", F.explode("fields").alias("field", "value")).select(
        "collection", "id", "field", scrub_ascii(F.col("value"), max_length).alias("value"))


IDENTITY_FIELDS = ("System.AssignedTo", "System.CreatedBy", "System.ChangedBy",
                   "Microsoft.VSTS.Common.ActivatedBy", "Microsoft.VSTS.Common.ResolvedBy",
                   "Microsoft.VSTS.Common.ClosedBy")


def identity_values(items: DataFrame, fields: Sequence[str] = IDENTITY_FIELDS) -> DataFrame:
    """(collection, id, field, value, name) for each present identity field of current items."""
    picked = F.map_filter("fields", lambda k, v: k.isin(list(fields)))
    return (current_source_values(items, picked.alias("people")).select("collection", "id", F.explode("people").alias("field", "value"))
            .withColumn("name", identity_short_name(F.col("value"))))


def map_users(items: DataFrame, user_map: DataFrame,
              fields: Sequence[str] = IDENTITY_FIELDS) -> DataFrame:
    """Identity fields rewritten through ``user_map`` (source, target); unmapped users stay."""
    vals = identity_values(items, fields)
    m = user_map.select(F.col("source").alias("name"), F.col("target").alias("_mapped"))
    return (vals.join(m, "name", "left")
            .select("collection", "id", "field", F.coalesce("_mapped", "value").alias("value")))


def nodes_of(projects: DataFrame, side: str = "source") -> DataFrame:
    """Area and iteration nodes of projects: (collection, project, kind, path)."""
    p = projects.where(F.col("side") == side)
    area = p.select("collection", "project", F.lit("Area").alias("kind"),
                    F.explode("area_paths").alias("path"))
    it = p.select("collection", "project", F.lit("Iteration").alias("kind"),
                  F.explode("iteration_paths").alias("path"))
    return area.unionByName(it).distinct()


def glob_regex(glob: str) -> str:
    """Whole-text regex of a glob where '*' matches any text."""
    return "^" + ".*".join(re.escape(part) for part in glob.split("*")) + "$"


def filter_nodes(nodes: DataFrame, globs: Sequence[str]) -> DataFrame:
    """Nodes matching any glob; no globs keeps all."""
    if not globs:
        return nodes
    cond = F.lit(False)
    for g in globs:
        cond = cond | F.col("path").rlike(glob_regex(g))
    return nodes.where(cond)


def remap_node_path(path: Column, mappings: Sequence[tuple[str, str]], source_project: str,
                    target_project: str) -> Column:
    """First matching regex rewrites the path; otherwise the leading project segment is swapped."""
    swapped = F.when(
        (path == source_project) | path.startswith(source_project + "\\"),
        F.concat(F.lit(target_project), F.substring(path, len(source_project) + 1, 1 << 30)),
    ).otherwise(path)
    out = swapped
    for pattern, replacement in reversed(list(mappings)):
        out = F.when(path.rlike(pattern),
                     F.regexp_replace(path, pattern, _java_replacement(replacement))).otherwise(out)
    return out


def missing_nodes(projects: DataFrame, items: DataFrame) -> DataFrame:
    """Paths (with ancestors) used by source items that the same-named target project lacks."""
    src = first_by(projects.where(F.col("side") == "source"), ["collection", "project"]).select("project")
    tgt = first_by(projects.where(F.col("side") == "target"), ["collection", "project"])
    paired = src.join(tgt.select("project"), "project", "left_semi").distinct()
    cur = current_source_values(items, field("System.AreaPath").alias("area"),
                                field("System.IterationPath").alias("iteration")).join(paired, "project", "left_semi")
    used = cur.select("project", "collection", "id", F.inline(F.array(
        F.struct(F.lit("Area").alias("kind"), F.col("area").alias("path")),
        F.struct(F.lit("Iteration").alias("kind"), F.col("iteration").alias("path")))))
    used = used.where(F.col("path").isNotNull())
    # An item has one path of a kind, so counts per own path add up along the tree.
    counted = used.groupBy("project", "kind", "path").agg(F.count(F.lit(1)).alias("n"))
    needed = counted.select("project", "kind", "n",
                            F.explode(F.array_distinct(self_and_ancestors(F.col("path"), "\\"))).alias("path"))
    have = nodes_of(tgt.select("project", "side", "collection", "area_paths", "iteration_paths")
                    .withColumn("side", F.lit("target")), "target").select("project", "kind", "path")
    missing = needed.join(have, ["project", "kind", "path"], "left_anti")
    return (missing.groupBy("project", "kind", "path")
            .agg(F.sum("n").alias("items_using")))


def skip_migrated(items: DataFrame) -> DataFrame:
    """Current source items whose reflected ID is not yet on any target item."""
    cur = current_source_items(items).select(
        "collection", "id", reflected_id(F.col("server_url"), F.col("project"), F.col("id")).alias("reflected_id"))
    return cur.join(target_reflected_ids(items), "reflected_id", "left_anti").select(
        "collection", "id", "reflected_id")


REFLECTED_FIELD = "Custom.ReflectedWorkItemId"


def validate_target_types(items: DataFrame, projects: DataFrame, processes: DataFrame,
                          required_field: str = REFLECTED_FIELD) -> DataFrame:
    """In-scope types whose target process lacks the type, or the type lacks ``required_field``."""
    src = first_by(projects.where(F.col("side") == "source"), ["collection", "project"])
    tgt = first_by(projects.where(F.col("side") == "target"), ["collection", "project"]).select(
        F.col("project").alias("target_project"), F.col("collection").alias("t_collection"),
        "process_type_id")
    cur = current_source_values(items, field("System.WorkItemType").alias("type")).join(
        src.select("collection", "project"), ["collection", "project"], "left_semi")
    types = cur.select("project", "type").where(F.col("type").isNotNull()).distinct()
    scoped = types.join(tgt, types["project"] == tgt["target_project"]).drop("project")
    procs = first_by(processes.where(F.col("side") == "target"), ["collection", "type_id"]).select(
        F.col("collection").alias("t_collection"), F.col("type_id").alias("process_type_id"),
        F.explode("work_item_types").alias("wit"))
    defs = procs.select("t_collection", "process_type_id", F.col("wit.name").alias("type"),
                        F.array_contains(F.col("wit.fields"), required_field).alias("_has"))
    checked = scoped.join(defs, ["t_collection", "process_type_id", "type"], "left")
    reason = F.when(F.col("_has").isNull(), F.lit("type missing")).when(
        ~F.col("_has"), F.lit("field missing"))
    return (checked.select("target_project", "type", reason.alias("reason"))
            .where(F.col("reason").isNotNull()).distinct())


def dedupe_revisions(revisions: DataFrame) -> DataFrame:
    """One row per (collection, id, rev): the smallest seq."""
    return first_by(revisions, ["collection", "id", "rev"])


def replay_revisions(revisions: DataFrame, max_revisions: int = 0) -> DataFrame:
    """Full field state after each revision, in rev order; keep the last ``max_revisions`` (0 = all).

    A value holds from the revision that sets it until the next one that sets
    the same field.  It is written out once for each revision in between, so
    the work grows with the result, however many revisions an item has.
    """
    item = ["collection", "id"]
    numbered = dedupe_revisions(revisions).withColumns({
        "at": F.row_number().over(Window.partitionBy(*item).orderBy("rev")),
        "n": F.count(F.lit(1)).over(Window.partitionBy(*item))})
    first = F.col("n") - max_revisions + 1 if max_revisions > 0 else F.lit(1)
    sets = numbered.select(*item, "at", "n", F.explode("fields").alias("field", "value"))
    until = F.coalesce(F.lead("at").over(Window.partitionBy(*item, "field").orderBy("at")) - 1, F.col("n"))
    held = sets.withColumn("last", until).withColumn("from", F.greatest("at", first)).where("from <= last").select(
        *item, "field", "value", F.explode(F.sequence(F.col("from").cast("long"), F.col("last").cast("long"))).alias("at"))
    kept = numbered.select(*item, "at", "rev", "changed", "changed_by")
    return held.join(kept, [*item, "at"]).select(*item, "rev", "changed", "changed_by", "field", "value")


def collapse_revisions(revisions: DataFrame) -> DataFrame:
    """Every revision with its own type, the item's final type and whether it is the final one."""
    revs = dedupe_revisions(revisions)
    w = Window.partitionBy("collection", "id")
    last = F.max(F.struct("rev", "work_item_type")).over(w)
    return revs.select("collection", "id", "rev", F.col("work_item_type").alias("revision_type"),
                       last["work_item_type"].alias("final_type"),
                       (F.col("rev") == last["rev"]).alias("is_final"))


def remap_links(items: DataFrame) -> DataFrame:
    """Links rewritten to target IDs; dangling and cross-project links are set aside by status."""
    from cairn.operators.workitems import link_edges
    cur = current_source_items(items).select(
        "collection", "id", "project",
        reflected_id(F.col("server_url"), F.col("project"), F.col("id")).alias("reflected_id"))
    tmap = (items.where(F.col("side") == "target")
            .select(F.col(f"fields").getItem(REFLECTED_FIELD).alias("reflected_id"),
                    F.col("id").alias("target_id"))
            .where(F.col("reflected_id").isNotNull())
            .groupBy("reflected_id").agg(F.min("target_id").alias("target_id")))
    ids = cur.join(tmap, "reflected_id", "left").select("collection", "id", "project", "target_id")
    e = link_edges(items).distinct()
    s = ids.select("collection", F.col("id").alias("source_id"), F.col("project").alias("_sp"),
                   F.col("target_id").alias("target_source_id"))
    o = ids.select("collection", F.col("id").alias("other_id"), F.col("project").alias("_op"),
                   F.col("target_id").alias("target_other_id"))
    j = e.join(s, ["collection", "source_id"], "left").join(o, ["collection", "other_id"], "left")
    status = (F.when(F.col("_op").isNull() | F.col("target_source_id").isNull()
                     | F.col("target_other_id").isNull(), F.lit("dangling"))
              .when(F.col("_sp") != F.col("_op"), F.lit("cross_project"))
              .otherwise(F.lit("mapped")))
    return j.select("collection", "source_id", "rel", "other_id", "target_source_id",
                    "target_other_id", status.alias("status")).distinct()


CHANGESET_LINK = "vstfs:///VersionControl/Changeset/"


def remap_code_refs(items: DataFrame, changeset_offset: int = 0,
                    repo_map: dict[str, str] | None = None) -> DataFrame:
    """Artifact links with changeset numbers moved by an offset and repositories renamed by a map."""
    artifacts = F.transform(F.filter("relations", lambda r: r["rel"] == "ArtifactLink"), lambda r: r["url"])
    links = current_source_values(items, artifacts.alias("urls")).select(
        "collection", "id", F.explode("urls").alias("url")).distinct()
    url = F.col("url")
    n = F.substring(url, len(CHANGESET_LINK) + 1, 1 << 30)
    cs = F.when(url.startswith(CHANGESET_LINK) & n.rlike(r"^\d+$"),
                F.concat(F.lit(CHANGESET_LINK), (n.cast("bigint") + changeset_offset).cast("string")))
    target = cs
    for src, dst in (repo_map or {}).items():
        target = F.when(target.isNull() & url.contains(src), F.replace(url, F.lit(src), F.lit(dst))
                        ).otherwise(target)
    return links.select("collection", "id", "url", F.coalesce(target, url).alias("target_url"))


def plan_attachments(items: DataFrame, max_size: int = 480_000_000) -> DataFrame:
    from cairn.operators.workitems import attachments
    a = attachments(items)
    action = (F.when(F.col("size").isNull(), F.lit("unknown"))
              .when(F.col("size") <= max_size, F.lit("copy")).otherwise(F.lit("too_large")))
    return a.select("collection", "id", "url", "name", "size", action.alias("action"))


def rewrite_attachment_links(items: DataFrame, target_base: str) -> DataFrame:
    """Descriptions whose own-server attachment URLs now point at the target's copies."""
    old = F.concat(F.col("server_url"), F.lit("/_apis/wit/attachments/"))
    new = F.lit(target_base.rstrip("/") + "/_apis/wit/attachments/")
    d = field("System.Description")
    moved = F.replace(d, old, new)
    return (current_source_values(items, F.when(d != moved, moved).alias("description"))
            .where(F.col("description").isNotNull()).select("collection", "id", "description"))


@dataclass(frozen=True)
class BulkEdit:
    """A what-if bulk update: new type, state recodes and tags to add."""
    new_type: str | None = None
    state_map: dict[str, str] = dc_field(default_factory=dict)
    add_tags: tuple[str, ...] = ()


def plan_bulk_edit(items: DataFrame, project: str, select_type: str, edit: BulkEdit) -> DataFrame:
    """Fields a bulk update would change on the selected items, with old and new values."""
    changes = []
    if edit.new_type is not None:
        changes.append(("System.WorkItemType", field("System.WorkItemType"), F.lit(edit.new_type)))
    if edit.state_map:
        st = field("System.State")
        lookup = F.create_map(*[F.lit(x) for kv in edit.state_map.items() for x in kv])
        changes.append(("System.State", st, F.coalesce(F.try_element_at(lookup, st), st)))
    if edit.add_tags:
        old = field("System.Tags")
        tags = render_tags(F.concat(split_tags(old), F.array(*[F.lit(t) for t in edit.add_tags])))
        changes.append(("System.Tags", old, F.array_join(tags, "; ")))
    entries = F.array(*[F.struct(F.lit(n).alias("field"), o.alias("old_value"), v.alias("new_value"))
                        for n, o, v in changes])
    cur = current_source_values(items, field("System.WorkItemType").alias("type"), entries.alias("entries")).where(
        (F.col("project") == project) & (F.col("type") == select_type))
    return (cur.select("collection", "id", F.explode("entries").alias("e"))
            .select("collection", "id", "e.field", "e.old_value", "e.new_value")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def migrate_fields(items: DataFrame, max_length: int = 1_000_000) -> DataFrame:
    """Target field values of items still to migrate: every field scrubbed, plus the reflected ID."""
    cur = current_source_items(items).withColumn(
        "reflected_id", reflected_id(F.col("server_url"), F.col("project"), F.col("id")))
    todo = cur.join(target_reflected_ids(items), "reflected_id", "left_anti")
    entries = F.array_union(
        F.transform(F.map_entries(F.map_filter("fields", lambda k, v: k != F.lit(REFLECTED_FIELD))),
                    lambda e: F.struct(e["key"].alias("field"),
                                       scrub_ascii(e["value"], max_length).alias("value"))),
        F.array(F.struct(F.lit(REFLECTED_FIELD).alias("field"), F.col("reflected_id").alias("value"))))
    return todo.select("collection", "id", F.inline(entries))


def flag_revisions_on_missing_nodes(revisions: DataFrame, missing: DataFrame) -> DataFrame:
    """Revisions whose area or iteration path is missing in the target (when creation is off).

    ``missing``: kind ('Area' / 'Iteration'), path.  One row per revision and
    offending path.
    """
    used = dedupe_revisions(revisions).select(
        "collection", "id", "rev", F.inline(F.array(
            F.struct(F.lit("Area").alias("kind"), F.col("fields")["System.AreaPath"].alias("path")),
            F.struct(F.lit("Iteration").alias("kind"),
                     F.col("fields")["System.IterationPath"].alias("path")))))
    return used.join(missing.select("kind", "path").distinct(), ["kind", "path"], "left_semi")


def revision_history_json(revisions: DataFrame) -> DataFrame:
    """Whole revision history of each item as one JSON document (rev order), for attaching.

    The history of one item is gathered in one task; it is bounded by that
    item's revision count.
    """
    entry = F.to_json(F.struct("rev", "changed", "changed_by", "work_item_type", "fields")).alias("entry")
    ordered = F.array_sort(F.collect_list(F.struct("rev", "entry")))
    return dedupe_revisions(revisions).select("collection", "id", "rev", entry).groupBy("collection", "id").agg(
        F.concat(F.lit("["), F.array_join(F.transform(ordered, lambda r: r["entry"]), ","), F.lit("]")).alias("history"))


@dataclass(frozen=True)
class SkipField:
    """Leave a field out of the target map."""
    name: str


@dataclass(frozen=True)
class ForTypes:
    """A rule limited to the named work-item types ('*': every item, even without a type).

    An absent or empty source field writes nothing.
    """
    types: tuple[str, ...]
    rule: object

    def applies(self) -> Column:
        cond = F.lit(True) if "*" in self.types else F.coalesce(
            field("System.WorkItemType").isin(list(self.types)), F.lit(False))
        source = getattr(self.rule, "source", None)
        return cond & F.coalesce(field(source) != "", F.lit(False)) if source else cond


def target_fields(rules: Sequence[object]) -> Column:
    """The ``fields`` map after an ordered list of field rules.

    Rules read source values and write target values; a later write to the
    same field wins, and a rule whose condition fails writes nothing.  One
    expression is built per target field (not one map rewrite per rule), so
    the plan stays small however long the rule list is.  Tag rules add to
    'System.Tags', rendered sorted and joined with '; '; without any tag the
    field is left out.
    """
    writes: dict[str, list[tuple[Column, Column]]] = {}
    tag_adds: list[Column] = []
    none = F.lit(None).cast("string")

    for rule in rules:
        limit = F.lit(True)
        if isinstance(rule, ForTypes):
            limit, rule = rule.applies(), rule.rule

        def write(target, cond, value):
            writes.setdefault(target, []).append((limit & cond, value))

        if isinstance(rule, FieldToField):
            write(rule.target, F.lit(True), rule.value())
        elif isinstance(rule, FieldValues):
            write(rule.target, has_field(rule.source), rule.value())
        elif isinstance(rule, FieldRegex):
            write(rule.target, rule.value().isNotNull(), rule.value())
        elif isinstance(rule, MergeFields):
            write(rule.target, ~rule.skip(), rule.value())
        elif isinstance(rule, Conditional):
            for name, value in rule.sets.items():
                write(name, rule.condition(), F.lit(value))
        elif isinstance(rule, FieldsMulti):
            for source, target in rule.mappings:
                write(target, has_field(source), field(source))
        elif isinstance(rule, SkipField):
            write(rule.name, F.lit(True), none)
        elif isinstance(rule, FieldToTag):
            tag = rule.tag()
            tag_adds.append(F.when(limit & tag.isNotNull(), F.array(tag)))
        elif isinstance(rule, TreeToTags):
            tag_adds.append(F.when(limit, rule.tags()))
        else:
            raise TypeError(f"unsupported rule {rule!r}")
    values: dict[str, Column] = {}
    for target, ws in writes.items():
        values[target] = field(target)
        for cond, value in ws:
            values[target] = F.when(cond, value).otherwise(values[target])
    if tag_adds:
        base = F.array(F.coalesce(values.get("System.Tags", field("System.Tags")), F.lit("")))
        added = F.concat(base, *[F.coalesce(a, F.array().cast("array<string>")) for a in tag_adds])
        tags = F.array_join(render_tags(split_tags(F.array_join(added, ";"))), "; ")
        values["System.Tags"] = F.when(tags != "", tags)
    if not values:
        return F.col("fields")
    untouched = F.map_filter("fields", lambda k, v: ~k.isin(list(values)))
    written = F.map_from_arrays(F.array(*map(F.lit, values)), F.array(*values.values()))
    return F.map_concat(untouched, F.map_filter(written, lambda k, v: v.isNotNull()))


def apply_field_rules(items: DataFrame, rules: Sequence[object]) -> DataFrame:
    """(collection, id, fields): target fields of each current source item, see :func:`target_fields`."""
    return current_source_items(items).select("collection", "id", target_fields(rules).alias("fields"))
