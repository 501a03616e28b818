"""Connected components, and groups of linked work items that should migrate together.

Large-star / small-star alternation (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014): each round rewires edges towards the
smallest id of a neighbourhood, and after O(log^2 n) rounds every component
is a star around its smallest id, whatever its diameter.  Each step is a
grouped minimum and an equi-join (partial aggregation and adaptive skew
handling keep star centres with many neighbours cheap).  Lineage is cut
with ``checkpoint()`` into the shared checkpoint folder every round, and the
loop stops when a round leaves the edge set unchanged (one small fingerprint
returns to the driver per round).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import checkpoint_dir


def _both_ways(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges.select(*keys, "u", "v").unionByName(
        edges.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))


def _normalised(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Undirected edges as (low, high) pairs without self loops or repeats."""
    return (edges.select(*keys, F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect every strictly larger neighbour of u to the smallest id around u."""
    und = _both_ways(edges, keys)
    m = und.groupBy(*keys, "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _normalised(und.where(F.col("v") > F.col("u")).join(m, [*keys, "u"])
                       .select(*keys, F.col("v").alias("u"), F.col("m").alias("v")), keys)


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    und = _both_ways(edges, keys).where(F.col("v") < F.col("u"))
    m = und.groupBy(*keys, "u").agg(F.min("v").alias("m"))
    moved = und.join(m, [*keys, "u"]).select(*keys, F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select(*keys, "u", F.col("m").alias("v"))
    return _normalised(moved.unionByName(own), keys)


def _signature(edges: DataFrame, keys: Sequence[str]) -> tuple:
    """Order-independent fingerprint of an edge set: count and sums of two 64-bit hashes.

    One global aggregation (partial sums per task), instead of comparing the
    two edge sets with shuffles; distinct edge sets colliding on all three
    values is vanishingly unlikely.
    """
    h1 = F.xxhash64(*keys, "u", "v")
    h2 = F.hash(*keys, "u", "v").cast("long")
    row = edges.agg(F.count(F.lit(1)), F.sum(h1.cast("decimal(38,0)")), F.sum(h2)).first()
    return tuple(row)


def component_labels(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, id, group_id) of every id that an edge touches; group_id is the component's smallest id.

    ``edges``: keys, src, dst, in either direction.  Ids of different
    ``keys`` values never meet.
    """
    checkpoint_dir(edges.sparkSession)
    current = _normalised(edges.select(*keys, F.col("src").alias("u"), F.col("dst").alias("v")),
                          keys).checkpoint()
    signature = _signature(current, keys)
    while signature[0]:
        current = _small_star(_large_star(current, keys), keys).checkpoint()
        before, signature = signature, _signature(current, keys)
        if signature == before:
            break
    return (_both_ways(current, keys).groupBy(*keys, F.col("u").alias("id"))
            .agg(F.least(F.min("v"), F.first("u")).alias("group_id")))


def connected_components(vertices: DataFrame, edges: DataFrame,
                         keys: Sequence[str] = ("collection",)) -> DataFrame:
    """(keys, id, group_id) of every vertex, lone ones included (``vertices``: keys, id)."""
    return (vertices.select(*keys, "id").distinct()
            .join(component_labels(edges, keys), [*keys, "id"], "left")
            .select(*keys, "id", F.coalesce("group_id", "id").alias("group_id")))


def linked_item_groups(items: DataFrame) -> DataFrame:
    """Components of current source items joined by work-item links (links undirected)."""
    from cairn.operators.workitems import current_source_items, link_edges
    v = current_source_items(items).select("collection", "id")
    e = link_edges(items).select("collection", F.col("source_id").alias("src"),
                                 F.col("other_id").alias("dst"))
    e = (e.join(v.withColumnRenamed("id", "src"), ["collection", "src"], "left_semi")
         .join(v.withColumnRenamed("id", "dst"), ["collection", "dst"], "left_semi"))
    groups = connected_components(v, e)
    sizes = groups.groupBy("collection", "group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, ["collection", "group_id"]).select(
        "collection", "id", "group_id", "group_size")
