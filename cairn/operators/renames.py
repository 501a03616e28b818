"""Histories of moved files: every change under the path that the file has today."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.dedupe import first_by
from cairn.operators.ranking import positions_within
from cairn.session import checkpoint_dir

#: The row that a move leaves at the old path; it is no change of the file.
MOVE_TRACE = "delete, source rename"


def _moves(renames: DataFrame) -> DataFrame:
    """Renames with ``since``: a change of the old path from ``since`` on and before ``moved_at`` takes this one."""
    out_of = Window.partitionBy("collection", "source_path").orderBy("changeset_id")
    return (first_by(renames, ["collection", "source_path", "changeset_id"])
            .withColumn("since", F.lag("changeset_id").over(out_of))
            .select("collection", F.col("source_path").alias("old_path"), F.col("changeset_id").alias("moved_at"),
                    F.coalesce("since", F.lit(-2 ** 63)).alias("since"), F.col("path").alias("new_path")))


def _with_next_move(rows: DataFrame, moves: DataFrame, path: str, after: str) -> DataFrame:
    """``rows`` (as l) with the first of ``moves`` (as r) out of ``path`` later than ``after``, where there is one."""
    at = F.col(f"l.{after}")
    return rows.alias("l").join(
        moves.alias("r"), (F.col(f"l.{path}") == F.col("r.old_path")) & (F.col("l.collection") == F.col("r.collection"))
        & (at >= F.col("r.since")) & (at < F.col("r.moved_at")), "left")


def follow_moves(renames: DataFrame) -> DataFrame:
    """Each move with ``end_path``, where its file is today, and ``moves``, the steps to there.

    Chains are shortened by doubling: every round joins a move with the one
    that its chain has reached, so the rounds grow with the logarithm of the
    longest chain.  Changeset numbers rise along a chain, so it always ends.
    """
    checkpoint_dir(renames.sparkSession)
    moves = _moves(renames).checkpoint()
    reached = (_with_next_move(moves, moves, "new_path", "moved_at")
               .select("l.collection", "l.old_path", "l.moved_at", "l.since", F.col("l.new_path").alias("end_path"),
                       F.lit(1).cast("long").alias("moves"), F.col("r.old_path").alias("next_path"),
                       F.col("r.moved_at").alias("next_at")).checkpoint())
    while reached.where(F.col("next_path").isNotNull()).limit(1).count():
        other = reached.select("collection", F.col("old_path").alias("next_path"), F.col("moved_at").alias("next_at"),
                               F.col("end_path").alias("far_path"), F.col("moves").alias("far_moves"),
                               F.col("next_path").alias("far_next"), F.col("next_at").alias("far_at"))
        reached = reached.join(other, ["collection", "next_path", "next_at"], "left").select(
            "collection", "old_path", "moved_at", "since", F.coalesce("far_path", "end_path").alias("end_path"),
            (F.col("moves") + F.coalesce("far_moves", F.lit(0))).alias("moves"),
            F.col("far_next").alias("next_path"), F.col("far_at").alias("next_at")).checkpoint()
    return reached.drop("next_path", "next_at")


def rename_histories(changes: DataFrame, renames: DataFrame) -> DataFrame:
    """Changes under the current path of their file, numbered within its history.

    Changes of one collection and current path are one history; ``step``
    numbers them from 1 by changeset, then path.
    """
    rows = changes.where(F.col("change_type") != MOVE_TRACE).select(
        "collection", "changeset_id", "path", "change_type", "seq")
    rows = first_by(rows, ["collection", "changeset_id", "path"]).drop("seq")
    placed = _with_next_move(rows, follow_moves(renames), "path", "changeset_id").select(
        "l.*", F.coalesce("r.end_path", "l.path").alias("current_path"), F.coalesce("r.moves", F.lit(0)).alias("moves"))
    return positions_within(placed, ["collection", "current_path"], [F.col("changeset_id"), F.col("path")], out="step").select(
        "collection", "changeset_id", "path", "change_type", "current_path", "moves", "step")
