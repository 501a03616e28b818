"""Rankings inside groups that may be very large.

A window partitioned by a group key sends the whole group to one task; a
single project can hold a third of all rows.  ``positions_within`` instead
range-partitions on (group, order) so a hot group is spread over many tasks,
numbers rows inside each slice, and adds the sizes of the earlier slices of
the same group.  ``top_k_within`` bounds a top-k by ranking inside salted
sub-groups first, so the final per-group window sees at most
``k * salt_buckets`` rows whatever the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                     out: str = "position", num_slices: int | None = None,
                     weight: str | None = None) -> DataFrame:
    """1-based position of each row in its group under a total ``order``.

    The order must be total within a group (break ties on a unique column).
    The range-partitioned slices are checkpointed so that every branch of the
    plan sees the same slice assignment, then offsets of earlier slices (a
    table of at most slices + groups rows) are joined back.  With ``weight``
    the running total of that column (this row included) is added as
    ``running_weight`` the same way.
    """
    spark = df.sparkSession
    from cairn.session import checkpoint_dir
    checkpoint_dir(spark)
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(c) for c in group_cols]
    sliced = (df.repartitionByRange(n, *groups, *order)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    in_slice = Window.partitionBy("_slice", *group_cols).orderBy(*order)
    local = sliced.withColumn("_local", F.row_number().over(in_slice))
    w = F.lit(0) if weight is None else F.col(weight)
    if weight is not None:
        local = local.withColumn("_wlocal", F.sum(w).over(
            in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sizes = sliced.groupBy(*group_cols, "_slice").agg(F.count(F.lit(1)).alias("_n"),
                                                      F.sum(w).alias("_w"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .withColumn("_woffset", F.coalesce(F.sum("_w").over(before), F.lit(0)))
               .drop("_n", "_w"))
    joined = local.join(offsets, [*group_cols, "_slice"], "inner")
    joined = joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
    if weight is not None:
        joined = joined.withColumn("running_weight", (F.col("_woffset") + F.col("_wlocal")).cast("bigint"))
    return joined.drop("_slice", "_local", "_offset", "_woffset", "_wlocal")


def top_k_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                 salt_cols: Sequence[str], out: str = "rank",
                 salt_buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k inside each group under a total ``order``, in two bounded stages."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets))
    stage1 = (df.withColumn("_salt", salt)
              .withColumn("_r", F.row_number().over(
                  Window.partitionBy(*group_cols, "_salt").orderBy(*order)))
              .where(F.col("_r") <= k)
              .drop("_r", "_salt"))
    ranked = stage1.withColumn(
        out, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)).cast("bigint"))
    return ranked.where(F.col(out) <= k)


def cut_by_size(df: DataFrame, order: Sequence[Column], size_col: str, max_items: int, max_size: int,
                runs_per_cell: int = 64) -> DataFrame:
    """``df`` cut along a total ``order`` into runs of bounded length and size.

    ``batch`` numbers the runs from 0 and ``item`` the rows of a run from 1.
    A run takes rows until the next one would pass ``max_items`` rows or
    ``max_size`` in total; a larger row is a run of its own.  The order is
    first divided into cells of about ``runs_per_cell`` runs, which tasks cut
    one by one; a run also ends where its cell does.
    """
    placed = positions_within(df.withColumn("_all", F.lit(0)), ["_all"], order, weight=size_col).drop("_all")
    # Both terms only grow along the order, so their sum numbers the cells.
    cell = (F.floor((F.col("position") - 1) / (runs_per_cell * max_items))
            + F.floor((F.col("running_weight") - F.col(size_col)) / (runs_per_cell * max(max_size, 1))))
    placed = placed.withColumn("_cell", cell).drop("running_weight")

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position", ignore_index=True)
        runs, items, run, count, total = [], [], -1, 0, 0
        for size in rows[size_col]:
            if run < 0 or count == max_items or total + size > max_size:
                run, count, total = run + 1, 0, 0
            count, total = count + 1, total + size
            runs.append(run)
            items.append(count)
        return pd.DataFrame({"position": rows["position"], "_cell": rows["_cell"], "_run": runs, "item": items})

    runs = (placed.select("position", "_cell", size_col).groupBy("_cell")
            .applyInPandas(cut, "position long, _cell long, _run long, item long"))
    cells = runs.groupBy("_cell").agg((F.max("_run") + 1).alias("_n"))  # one row for every few thousand rows of df
    before = cells.select("_cell", (F.sum("_n").over(Window.orderBy("_cell")) - F.col("_n")).alias("_before"))
    numbers = runs.join(before, "_cell").select("position", (F.col("_before") + F.col("_run")).alias("batch"), "item")
    return placed.drop("_cell").join(numbers, "position").drop("position")
