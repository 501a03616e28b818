"""How text filters interact: what each removes, in every order they could run in.

A document is described by the set of filters it fails, its mask.  In a given
order it is removed by the first filter of its mask.  All orders that begin
with the same filters are neighbours in lexicographic order, so the orders in
which a mask is removed at a given step form a few intervals of order ranks.
Each mask adds its documents at the start of an interval and takes them off
at its end; a running sum over the ranks gives the removals of all orders.

Texts are read once and documents are counted once, whatever the number of
orders.  Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.words import let, words
from cairn.session import checkpoint_dir

COUNTS = ("n", "good", "toxic")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: A short, B few different words, C capitals, D symbols."""
    tokens = words(text)
    return {
        "A": F.size(tokens) < 50,
        "B": let(tokens, lambda ws: 100 * F.size(F.array_distinct(ws)) < 65 * F.size(ws)),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_masks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """(id, part, mask) per row of ``docs``: bit i is set if filter i of ABCDE fails.

    E fails for a text that a smaller id holds anywhere in the table; rows of
    equal id and rows without an id don't fail it.  Null texts and null
    parts count as empty ones.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    bits = [F.when(failed, F.lit(1 << i)).otherwise(0) for i, failed in enumerate(text_failures(text).values())]
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        reduce(lambda a, b: a + b, bits).alias("mask"),
        F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")).checkpoint()
    # Joining on the id as well spreads the copies of a common text.
    first = rows.groupBy("a", "b").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    return (rows.join(first, ["id", "a", "b"], "left")
            .select("id", "part", (F.col("mask") + F.when(copy, 1 << len(bits)).otherwise(0)).alias("mask")))


def removal_intervals(filters: str) -> list[tuple[int, int, int, int]]:
    """(mask, step, start, end): orders of rank start to end - 1 remove the mask at this step."""
    size = len(filters)
    out = []
    for step in range(1, size + 1):
        for prefix in permutations(range(size), step):
            rest, start = list(range(size)), 0
            for i, f in enumerate(prefix):
                start += rest.index(f) * factorial(size - 1 - i)
                rest.remove(f)
            for extra in range(len(rest) + 1):
                for others in combinations(rest, extra):
                    mask = sum(1 << f for f in (prefix[-1], *others))
                    out.append((mask, step, start, start + factorial(size - step)))
    return out


def audit_orders(masks: DataFrame, filters: str) -> DataFrame:
    """(part, filter_order, step, kept, removed, ...) for every part, order and step, zeros included.

    ``masks`` holds part, mask and the columns ``COUNTS``: documents, and how
    many of them are good or toxic.  Of the documents that fail a step's
    filter, ``removed`` go there, ``redundant`` were removed before, and
    ``unique_fails`` fail no other filter.  ``shapley`` sums ``removed`` of
    the filter over all orders.
    """
    spark, size = masks.sparkSession, len(filters)
    orders = factorial(size)
    counts = masks.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])
    intervals = spark.createDataFrame(removal_intervals(filters), "mask int, step int, start int, end int")
    ends = F.explode(F.array(F.struct(F.col("start").alias("rank"), F.lit(1).alias("sign")),
                             F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign"))))
    changes = (counts.join(F.broadcast(intervals), "mask")  # its size depends on the number of filters alone
               .select("part", "step", *COUNTS, ends.alias("at"))
               .groupBy("part", "step", F.col("at.rank").alias("rank"))
               .agg(*[F.sum(F.col(c) * F.col("at.sign")).alias(c) for c in COUNTS]))
    fails = [F.sum(F.when(F.col("mask").bitwiseAND(1 << i) != 0, F.col("n")).otherwise(0)) for i in range(size)]
    alone = [F.sum(F.when(F.col("mask") == 1 << i, F.col("n")).otherwise(0)) for i in range(size)]
    parts = counts.groupBy("part").agg(F.sum("n").alias("total"), F.array(*fails).alias("fails"),
                                       F.array(*alone).alias("alone"))
    names = spark.createDataFrame([(r, "".join(o)) for r, o in enumerate(permutations(filters))],
                                  "rank int, filter_order string")
    grid = (parts.withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))))
            .join(F.broadcast(names), "rank")
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(size))))
            .withColumn("filter", F.substring(F.col("filter_order"), F.col("step"), F.lit(1))))
    ranks = Window.partitionBy("part", "step").orderBy("rank")
    sums = grid.join(changes, ["part", "step", "rank"], "left").repartition("part").select(
        grid["*"], *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(ranks).alias(f"_{c}") for c in COUNTS])
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    at = F.instr(F.lit(filters), F.col("filter"))
    return sums.select(
        "part", "filter_order", "step",
        (F.col("total") - F.sum("_n").over(so_far)).alias("kept"), F.col("_n").alias("removed"),
        (F.element_at("fails", at) - F.col("_n")).alias("redundant"), F.element_at("alone", at).alias("unique_fails"),
        F.col("_good").alias("good_lost"), F.col("_toxic").alias("toxic_lost"),
        F.sum("_n").over(Window.partitionBy("part", "filter")).alias("shapley"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_orders`` of the five text filters per source of ``docs``.

    ``labels`` holds doc_id, quality and toxic (1: good, toxic); a document
    labelled several times is good or toxic if any of its labels says so,
    one without a label is neither.  An empty table gives no rows.
    """
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"),
        F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = failure_masks(docs).join(marks, "id", "left").select(
        "part", "mask", F.lit(1).cast("long").alias("n"),
        F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    return audit_orders(rows, "ABCDE")
