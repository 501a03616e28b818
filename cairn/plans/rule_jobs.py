"""Field-mapping rule jobs of a work-item migration, with the settings they are run with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import rules
from cairn.sources.landed import Landed


def _items(spark, tables_dir):
    return Landed(spark, tables_dir).work_items


def map_field_to_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priority copied to stack rank, with a default when absent."""
    rule = rules.FieldToField("Microsoft.VSTS.Common.Priority", "Microsoft.VSTS.Common.StackRank", "4")
    return rules.map_field_to_field(_items(spark, tables_dir), rule)


def map_fields_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area, iteration and tags copied to legacy fields."""
    rule = rules.FieldsMulti((("System.AreaPath", "Custom.LegacyArea"),
                              ("System.IterationPath", "Custom.LegacyIteration"),
                              ("System.Tags", "Custom.LegacyTags")))
    return rules.map_fields_multi(_items(spark, tables_dir), rule)


def map_field_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State recoded through a value table, with a default."""
    rule = rules.FieldValues("System.State", "System.State",
                             {"To Do": "New", "In Progress": "Active", "Done": "Closed",
                              "Removed": "Removed"}, "New")
    return rules.map_field_values(_items(spark, tables_dir), rule)


def map_conditional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity and tag set on priority-1 bugs."""
    rule = rules.Conditional({"System.WorkItemType": "Bug", "Microsoft.VSTS.Common.Priority": "1"},
                             {"Custom.Severity": "1 - Critical", "System.Tags": "hot"})
    return rules.map_conditional(_items(spark, tables_dir), rule)


def skip_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field except the reflected ID."""
    return rules.skip_field(_items(spark, tables_dir), "Custom.ReflectedWorkItemId")


def merge_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and state merged into the description unless already merged."""
    rule = rules.MergeFields(("System.Title", "System.State"), "System.Description", "{0} ({1})",
                             "##DONE##")
    return rules.merge_fields(_items(spark, tables_dir), rule)


def map_field_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release year taken from the iteration path."""
    rule = rules.FieldRegex("System.IterationPath", "Custom.Release", r"Release (\d{4})", "$1")
    return rules.map_field_regex(_items(spark, tables_dir), rule)


def field_to_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags plus one made from the state."""
    return rules.field_to_tag(_items(spark, tables_dir), rules.FieldToTag("System.State", "ScrumState:{0}"))


def field_value_to_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags plus one for priorities 1 and 2."""
    rule = rules.FieldToTag("Microsoft.VSTS.Common.Priority", "P{0}", pattern="^[12]$")
    return rules.field_to_tag(_items(spark, tables_dir), rule)


def tree_to_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags plus the area-path segments below the project."""
    return rules.tree_to_tags(_items(spark, tables_dir), rules.TreeToTags(1))


def map_item_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-item types renamed for the target process."""
    mapping = {"Product Backlog Item": "User Story", "Impediment": "Issue", "*": "*"}
    return rules.map_item_types(_items(spark, tables_dir), mapping)


def scrub_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field value with non-ASCII text removed and the length capped."""
    return rules.scrub_strings(_items(spark, tables_dir))


def user_mapping_by_initial(items: DataFrame) -> DataFrame:
    """User map for the identities in the data: names starting A-M move to '{name} (migrated)'."""
    names = rules.identity_values(items).select(F.col("name").alias("source")).distinct()
    return (names.where(F.col("source").rlike("^[A-M]"))
            .select("source", F.concat("source", F.lit(" (migrated)")).alias("target")))


def map_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity fields rewritten through a user map built from the identities in the data."""
    items = _items(spark, tables_dir)
    return rules.map_users(items, user_mapping_by_initial(items))


def filter_nodes(spark: SparkSession, tables_dir: str,
                 globs=("*Platform*", "*Release 2024*")) -> DataFrame:
    """Area and iteration nodes matching the given globs."""
    nodes = rules.nodes_of(Landed(spark, tables_dir).projects)
    return rules.filter_nodes(nodes, list(globs))


def remap_nodes(spark: SparkSession, tables_dir: str, collection: str = "Core",
                source_project: str = "Billing", target_project: str = "Billing Cloud") -> DataFrame:
    """Area and iteration paths of one project rewritten for the target project."""
    mappings = [(r"^Billing\\Platform\\Edge", "Billing Cloud\\Edge"),
                (r"^Billing\\Support", "Billing Cloud\\Service Desk")]
    nodes = rules.nodes_of(Landed(spark, tables_dir).projects).where(
        (F.col("collection") == collection) & (F.col("project") == source_project))
    return nodes.select("kind", "path", rules.remap_node_path(
        F.col("path"), mappings, source_project, target_project).alias("target_path")).distinct()


def missing_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node paths used by source items that the same-named target project lacks."""
    t = Landed(spark, tables_dir)
    return rules.missing_nodes(t.projects, t.work_items)


def skip_migrated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current source items not yet on the target."""
    return rules.skip_migrated(_items(spark, tables_dir))


def validate_target_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope types whose target definition lacks the reflected-ID field."""
    t = Landed(spark, tables_dir)
    return rules.validate_target_types(t.work_items, t.projects, t.processes)


def replay_revisions(spark: SparkSession, tables_dir: str, max_revisions: int = 0) -> DataFrame:
    """Full field state after each revision of each work item."""
    return rules.replay_revisions(Landed(spark, tables_dir).revisions, max_revisions)


def collapse_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision with its own and its item's final type."""
    return rules.collapse_revisions(Landed(spark, tables_dir).revisions)


def remap_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-item links rewritten to target IDs, with a status."""
    return rules.remap_links(_items(spark, tables_dir))


def remap_code_refs(spark: SparkSession, tables_dir: str, changeset_offset: int = 5_000_000) -> DataFrame:
    """Artifact links with changeset numbers moved for the target."""
    return rules.remap_code_refs(_items(spark, tables_dir), changeset_offset, {})


def plan_attachments(spark: SparkSession, tables_dir: str, max_size: int = 480_000_000) -> DataFrame:
    """Attachments to copy, too large or of unknown size."""
    return rules.plan_attachments(_items(spark, tables_dir), max_size)


def rewrite_attachment_links(spark: SparkSession, tables_dir: str,
                             target_base: str = "https://cloud.devhub.example/halvard-cloud") -> DataFrame:
    """Descriptions whose attachment URLs point at the target's copies."""
    return rules.rewrite_attachment_links(_items(spark, tables_dir), target_base)


def plan_bulk_edit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields a bulk update would change on the selected items."""
    edit = rules.BulkEdit(new_type="User Story", state_map={"Done": "Closed"}, add_tags=("converted",))
    return rules.plan_bulk_edit(_items(spark, tables_dir), "Mobile", "Product Backlog Item", edit)


def work_item_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target field values of items still to migrate under the live rules."""
    return rules.migrate_fields(_items(spark, tables_dir))
