"""Exact top-k inner products through a pivot-distance index.

Every vector is filed under its nearest pivot and its distance from it; rings
of similar distance around a pivot are the index's annuli.  A query first
scans the cell of its own nearest pivot.  The triangle inequality then bounds
the inner products that any other annulus can hold.  Annuli are scanned in
order of their bounds, in rounds of growing size; each round raises the
query's k-th best score, and the search stops where no bound reaches it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.vectors import matrix, usable
from cairn.session import checkpoint_dir

#: Vectors of one scanned block, of candidates or of queries.
BLOCK_ROWS = 512
BLOCK = "annulus int, ids array<long>, vectors binary"
#: Annuli that a query may scan per round, by rank of their bound; the last round takes the rest.
ROUNDS = ((0, 8), (8, 64), (64, None))


def _ring_edges(distances: np.ndarray, rings: int) -> np.ndarray:
    return np.quantile(distances, np.arange(1, rings) / rings) if len(distances) else np.zeros(rings - 1)


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T, 0))


def open_annuli(x: np.ndarray, floor: np.ndarray, home: int, annuli: np.ndarray, centres: np.ndarray, rings: int,
                first: int = 0, last: int | None = None) -> np.ndarray:
    """Which annuli each query of one home cell still has to scan, among its ``first`` to ``last`` by bound.

    ``annuli`` holds number, nearest and farthest distance from the pivot and
    the largest squared norm; ``floor`` is each query's k-th best score.
    """
    number, near, far, norm2 = annuli.T
    cell = number.astype(int) // rings
    away = _distances(x, centres)[:, cell]
    gap = np.maximum(np.maximum(away - far, near - away) - 1e-6 * (1 + away), 0)
    own = (x * x).sum(axis=1)[:, None]
    bound = np.minimum((own + norm2 - gap ** 2) / 2, np.sqrt(own * norm2)) * (1 + 1e-9) + 1e-3
    bound[:, cell == home] = -np.inf
    order = np.argsort(-bound, axis=1, kind="stable")[:, first:last]
    turn = np.zeros(bound.shape, bool)
    np.put_along_axis(turn, order, True, axis=1)
    return turn & (bound > -np.inf) & (bound >= floor[:, None])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs (annulus, id, vector) rows sorted by annulus into blocks of one annulus each, ids ascending."""
    for batch in batches:
        annulus, ids = batch["annulus"].to_numpy(), batch["id"].to_numpy()
        out = []
        cuts = [0, *(np.flatnonzero(annulus[1:] != annulus[:-1]) + 1), len(annulus)]
        for a, b in ((i, min(i + BLOCK_ROWS, b)) for a, b in zip(cuts, cuts[1:]) for i in range(a, b, BLOCK_ROWS)):
            order = a + np.argsort(ids[a:b], kind="stable")
            vectors = batch["vector"]
            out.append((int(annulus[a]), ids[order], b"".join(vectors[int(i)].as_py() for i in order)))
        yield pa.RecordBatch.from_arrays([
            pa.array([o[0] for o in out], pa.int32()), pa.array([o[1] for o in out], pa.list_(pa.int64())),
            pa.array([o[2] for o in out], pa.binary())], ["annulus", "ids", "vectors"])


def _scored(batches: Iterator[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    """The k best candidates of each query within each pair of blocks, none below the query's floor."""
    for batch in batches:
        for row in batch.to_pylist():
            q, v = (np.frombuffer(row[c]).reshape(-1, width) for c in ("query_vectors", "vectors"))
            ids = np.array(row["ids"])
            scores = q @ v.T
            scores[np.array(row["queries"])[:, None] == ids] = -np.inf
            scores[scores < np.array(row["floors"])[:, None]] = -np.inf
            some = np.flatnonzero(scores.max(axis=1) > -np.inf)
            best = np.argsort(-scores[some], axis=1, kind="stable")[:, :k]
            query, at = np.repeat(some, best.shape[1]), best.ravel()
            real = scores[query, at] > -np.inf
            query, at = query[real], at[real]
            limit = 2.0 ** 63
            score = np.clip(scores[query, at], -limit, np.nextafter(limit, 0)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.array(row["queries"])[query]), pa.array(ids[at]), pa.array(score)],
                                             ["query_id", "id", "score"])


def block_pairs(wanted: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each wanted query block beside each candidate block of its annulus.

    Both sides are shuffled: a block is one row, but holds up to ``BLOCK_ROWS``
    vectors, so a side that Spark takes for small can be too large to broadcast.
    """
    return wanted.join(blocks.hint("merge"), "annulus")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, pivots: int = 32, rings: int = 8,
          sample: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): each query row's ``k`` best other rows by inner product of floor(scale * x).

    ``is_query`` selects the queries among the rows.  Ties go to the smaller
    id; a query gets fewer rows only when there are fewer candidates.
    Vectors that are null, empty or hold null or non-finite components take
    no part; shorter ones count as filled up with zeros.  Scores are exact up
    to 2**53.  Pivots and ring edges come from ``sample`` rows (those with
    the smallest id hashes); they steer the speed, never the result.  Ids
    must be unique.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = (vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("query"),
                    F.col(vector_col).alias("vector")))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    some = rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()["vector"].combine_chunks()
    seen = np.floor(scale * matrix(some, width)) if len(some) else np.zeros((1, width))
    centres = seen[:pivots]
    edges = _ring_edges(_distances(seen, centres).min(axis=1), rings)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(scale * matrix(batch["vector"], width))
            distances = _distances(x, centres)
            cell = distances.argmin(axis=1)
            distance = distances[np.arange(len(x)), cell]
            annulus = cell * rings + np.searchsorted(edges, distance)
            yield pa.RecordBatch.from_arrays([
                batch["id"], batch["query"], pa.array(annulus.astype(np.int32)), pa.array(distance),
                pa.array((x * x).sum(axis=1)), pa.array([r.tobytes() for r in x], pa.binary())],
                ["id", "query", "annulus", "distance", "norm2", "vector"])

    indexed = rows.mapInArrow(index, "id long, query boolean, annulus int, distance double, norm2 double, vector binary"
                              ).checkpoint()
    # At most pivots * rings rows.
    stats = indexed.groupBy("annulus").agg(F.min("distance"), F.max("distance"), F.max("norm2"),
                                           F.count(F.lit(1)).alias("rows")).checkpoint()
    annuli = stats.drop("rows").toPandas().to_numpy()
    parts = stats.select("annulus", F.ceil(F.col("rows") / (8 * BLOCK_ROWS)).alias("parts"))

    def pack(df: DataFrame) -> DataFrame:
        # An annulus that holds much of the table is spread over several tasks.
        return (df.join(F.broadcast(parts), "annulus").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
                .repartition("annulus", "part").sortWithinPartitions("annulus", "distance")
                .select("annulus", "id", "vector").mapInArrow(_blocks, BLOCK))

    blocks = pack(indexed).checkpoint()
    queries = pack(indexed.where("query")).withColumnsRenamed(
        {"annulus": "home", "ids": "queries", "vectors": "query_vectors"}).checkpoint()

    def scan(wanted: DataFrame) -> DataFrame:
        return block_pairs(wanted, blocks).mapInArrow(
            lambda b: _scored(b, width, k), "query_id long, id long, score long")

    def best(df: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    cell = F.floor(F.col("home") / rings).cast("int")
    at_home = queries.select("queries", "query_vectors", F.transform("queries", lambda _: F.lit(float("-inf"))).alias("floors"),
                             F.explode(F.sequence(cell * rings, cell * rings + rings - 1)).alias("annulus"))
    found = best(scan(at_home)).checkpoint()
    # Few rows of much work each, so every core gets some.
    members = queries.select("home", "queries", "query_vectors", F.monotonically_increasing_id().alias("block")).checkpoint()
    none = F.array().cast("array<struct<query_id:long,floor:double>>")

    def expand(first: int, last: int | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Each query block with the other annuli of this round that may still hold one of its queries' k best."""
            for batch in batches:
                for row in batch.to_pylist():
                    known = {f["query_id"]: f["floor"] for f in row["known"]}
                    floor = np.array([known.get(q, -np.inf) for q in row["queries"]])
                    x = np.frombuffer(row["query_vectors"]).reshape(-1, width)
                    open_ = open_annuli(x, floor, row["home"] // rings, annuli, centres, rings, first, last)
                    for a in np.flatnonzero(open_.any(axis=0)):
                        mine = np.flatnonzero(open_[:, a])
                        yield pa.RecordBatch.from_arrays([
                            pa.array([np.array(row["queries"])[mine]], pa.list_(pa.int64())), pa.array([x[mine].tobytes()]),
                            pa.array([floor[mine]], pa.list_(pa.float64())), pa.array([int(annuli[a, 0])], pa.int32())],
                            ["queries", "query_vectors", "floors", "annulus"])
        return run

    for first, last in ROUNDS:
        floors = found.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("floor"))
        known = (members.select("block", F.explode("queries").alias("query_id")).join(floors, "query_id")
                 .groupBy("block").agg(F.collect_list(F.struct("query_id", "floor")).alias("known")))
        wanted = (members.join(known, "block", "left").withColumn("known", F.coalesce("known", none))
                  .repartition(vectors.sparkSession.sparkContext.defaultParallelism, "block").drop("block")
                  .mapInArrow(expand(first, last), "queries array<long>, query_vectors binary, floors array<double>, annulus int"))
        found = best(found.drop("rank").unionByName(scan(wanted))).checkpoint()
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")
