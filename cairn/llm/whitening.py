"""Whitening of embeddings by the covariance of their distinct values.

Equal vectors are grouped first.  The covariance is a sum over the groups,
each weighing one or as much as its number of copies: every task multiplies
its own centred matrix, and Spark adds the products.  Each distinct vector is
then projected once and its copies are joined to the result.

Only matrices of the vectors' width reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.vectors import matrix
from cairn.session import checkpoint_dir

#: Directions that hold less than this share of the variance are rounding noise and cannot be whitened.
LEAST_SHARE = 1e-12
#: Groups with more than this share of all rows are broadcast, so there are at most 1,000.
HOT_SHARE = 0.001


@dataclass(frozen=True)
class Moments:
    """Total weight, weighted sum per dimension, and covariance (divisor: total weight)."""
    weight: float
    sums: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """Unit eigenvectors as columns with their eigenvalues, largest first."""
    moments: Moments
    values: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Share of all variance along each component."""
        return self.values / np.trace(self.moments.covariance)


def distinct_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """(key, vector, copies) per distinct vector; ``key`` is its 128-bit hash."""
    return (rows.groupBy(F.col(vector_col).alias("vector")).agg(F.count(F.lit(1)).alias("copies"))
            .select(_key(F.col("vector")).alias("key"), "vector", "copies"))


def _key(vector: Column) -> Column:
    return F.struct(F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b"))


def _add_parts(parts: DataFrame, width: int) -> np.ndarray:
    """Element-wise sum of the tasks' matrices, given as rows (i, part)."""
    total = parts.groupBy("i").agg(*[F.sum(F.col("part")[j]).alias(f"c{j}") for j in range(width)])
    out = np.zeros((width, width))
    for row in total.collect():  # one row per dimension
        out[row[0]] = row[1:]
    return out


def moments(groups: DataFrame, vector_col: str = "vector", weight_col: str | None = None) -> Moments:
    """Weighted moments of the groups' vectors; without ``weight_col`` each group weighs one.

    Sums and centred values are exact for whole-numbered vectors as long as
    total weight times value stays below 2**53.
    """
    rows = groups.select(F.col(vector_col).cast("array<double>").alias("v"),
                         (F.col(weight_col) if weight_col else F.lit(1)).cast("double").alias("w"))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    if not width:
        return Moments(0.0, np.zeros(0), np.zeros((0, 0)))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(width + 1)
        for batch in batches:
            w = batch.column(1).to_numpy()
            acc += np.append(w @ matrix(batch.column(0), width), w.sum())
        yield pa.RecordBatch.from_pydict({"part": [acc]}, pa.schema([("part", pa.list_(pa.float64()))]))

    first = rows.mapInArrow(total, "part array<double>").agg(
        *[F.sum(F.col("part")[j]) for j in range(width + 1)]).first()
    sums, weight = np.array(first[:-1]), first[-1]

    def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros((width, width))
        for batch in batches:
            centred = (matrix(batch.column(0), width) * weight - sums) / weight
            acc += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"i": np.arange(width, dtype=np.int32), "part": list(acc)},
                                         pa.schema([("i", pa.int32()), ("part", pa.list_(pa.float64()))]))

    return Moments(weight, sums, _add_parts(rows.mapInArrow(product, "i int, part array<double>"), width) / weight)


def fit(found: Moments, components: int = 16) -> Whitening:
    """The directions of largest variance, at most ``components``; none where vectors don't vary."""
    values, vectors = np.linalg.eigh(found.covariance)
    order = np.argsort(values)[::-1][:components]
    order = order[values[order] > LEAST_SHARE * np.trace(found.covariance)] if len(order) else order
    return Whitening(found, values[order], vectors[:, order])


def transform(groups: DataFrame, model: Whitening, vector_col: str = "vector") -> DataFrame:
    """``groups`` with ``whitened`` (array<double>): each vector centred, projected and scaled to unit variance."""
    sums, weight = model.moments.sums, model.moments.weight
    scaled = model.components / np.sqrt(model.values)
    columns = groups.columns
    schema = groups.schema.simpleString()[len("struct<"):-1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column(columns.index(vector_col)).cast(pa.list_(pa.float64())), len(sums))
            out = ((values * weight - sums) / weight) @ scaled
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(out), pa.list_(pa.float64()))], [*columns, "whitened"])

    return groups.mapInArrow(project, f"{schema.replace(':', ' ')}, whitened array<double>")


def join_copies(rows: DataFrame, groups: DataFrame, vector_col: str) -> DataFrame:
    """``rows`` without the vector, each with the columns of its vector's group.

    Vectors with very many copies are joined by broadcast, so that their rows
    need not meet in one task.
    """
    total = groups.agg(F.sum("copies")).first()[0] or 0
    hot = F.col("copies") > HOT_SHARE * total
    keyed = rows.select(*[c for c in rows.columns if c != vector_col], _key(F.col(vector_col)).alias("key"))
    often = F.broadcast(groups.where(hot))  # at most 1 / HOT_SHARE rows
    rare = keyed.join(often.select("key"), "key", "left_anti").join(groups.where(~hot), "key")
    return keyed.join(often, "key").unionByName(rare).drop("key")


def whiten(rows: DataFrame, vector_col: str, components: int = 16,
           weigh_copies: bool = False) -> tuple[DataFrame, Whitening]:
    """(groups, model): every distinct vector with its ``whitened`` form.

    ``groups`` has the columns key, vector, copies and whitened; pass it to
    ``join_copies`` for one row per original row.  With ``weigh_copies``
    each vector counts as often as it occurs.  Vectors must hold no null and
    only finite entries; shorter ones count as filled up with zeros.
    Without variance ``whitened`` is empty; an empty table gives no rows.
    """
    checkpoint_dir(rows.sparkSession)
    groups = distinct_vectors(rows, vector_col).checkpoint()
    model = fit(moments(groups, weight_col="copies" if weigh_copies else None), components)
    return transform(groups, model), model
