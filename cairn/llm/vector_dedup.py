"""Near-duplicate embeddings: p-stable hashing finds candidates, exact cosines decide.

Normalised vectors are projected on random Gaussian directions; the
projections, shifted and cut into cells of one width, hash nearby vectors
alike.  Several hashes form the bucket of a table, several tables give a near
pair several chances to meet.  Buckets are compared in tiles of bounded size,
a pair counts in the first table where it meets, and a tile returns sums and
component links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.vectors import matrix, usable
from cairn.operators.graph import component_labels
from cairn.session import checkpoint_dir

TILE_ROWS = 1024
TILE = ["label", "width", "table", "bucket", "low", "high"]


def _hashed(batches: Iterator[pa.RecordBatch], tables: int, hashes: int, cell: float) -> Iterator[pa.RecordBatch]:
    """Adds ``buckets``, one 64-bit bucket per table, to (.., width, vector) rows."""
    mix = np.random.default_rng(0).integers(1, 2**63, hashes, np.uint64) | np.uint64(1)
    for batch in batches:
        buckets = np.zeros((batch.num_rows, tables), np.int64)
        widths = batch["width"].to_numpy()
        for width in np.unique(widths):
            rng = np.random.default_rng(int(width))
            directions, shifts = rng.standard_normal((width, tables * hashes)), rng.uniform(0, cell, tables * hashes)
            at = np.flatnonzero(widths == width)
            x = matrix(batch["vector"].take(pa.array(at)), width)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            cells = np.floor((x @ directions + shifts) / cell).astype(np.int64).view(np.uint64)
            buckets[at] = (cells.reshape(-1, tables, hashes) * mix).sum(axis=2, dtype=np.uint64).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * tables), buckets.ravel())
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "buckets"])


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows with equal keys, from batches sorted by them; holds one run and one batch at a time."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch[k].to_numpy() for k in keys], axis=1)
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1), len(key)]
        table = pa.Table.from_batches([batch])
        for a, b in zip(cuts, cuts[1:]):
            if last is not None and (key[a] != last).any():
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
            last = key[a]
    if held:
        yield pa.concat_tables(held)


def _compared(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """(id, links, root) per vector of a tile with a link that no earlier table shows."""
    for run in _runs(batches, TILE):
        if run.num_rows < 2:
            continue
        run = run.combine_chunks()
        first = {k: run[k][0].as_py() for k in TILE}
        x = matrix(run["vector"].combine_chunks(), first["width"])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        block, ids, copies = (run[k].to_numpy() for k in ("block", "id", "copies"))
        low, high = np.flatnonzero(block == first["low"]), np.flatnonzero(block == first["high"])
        a, b = np.nonzero(x[low] @ x[high].T >= threshold)
        a, b = low[a], high[b]
        keep = a < b if first["low"] == first["high"] else np.ones(len(a), bool)
        a, b = a[keep], b[keep]
        if first["table"]:
            earlier = matrix_of_longs(run["buckets"].combine_chunks())[:, :first["table"]]
            new = ~np.concatenate([np.zeros(0, bool), *(
                (earlier[a[i:i + 100_000]] == earlier[b[i:i + 100_000]]).any(axis=1) for i in range(0, len(a), 100_000))])
            a, b = a[new], b[new]
        if not len(a):
            continue
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = ids.copy()
        while True:  # the smallest id reached spreads until nothing changes
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            if (root == before).all():
                break
        at = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(links[at].astype(np.int64)), pa.array(root[at])],
                                         ["id", "links", "root"])


def matrix_of_longs(lists: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists are equally long."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, tables: int = 12, hashes: int = 6, cell: float = 1.0,
                    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id) per row: links to rows of the same label with a cosine of ``threshold`` or more.

    ``n_links`` counts the row's direct links found, ``component_id`` is the
    smallest id that links reach.  A pair right at a threshold of 0.98 is
    found with a probability of 0.99 under the default tables.  Rows without
    a label and vectors that are null, empty, zero or hold null or non-finite
    components link with nothing; vectors of different lengths neither.
    Equal vectors are compared once.  Other columns are ignored.
    """
    checkpoint_dir(vectors.sparkSession)
    vector = F.col(vector_col)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.when(F.col(label_col).isNotNull() & usable(vector) & F.exists(vector, lambda x: x != 0),
               F.xxhash64(label_col, vector_col)).alias("key"),
        F.xxhash64(label_col).alias("label"), vector.alias("vector"))
    classes = (rows.where(F.col("key").isNotNull()).groupBy("key")
               .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
                    F.first("vector").alias("vector")).withColumn("width", F.size("vector")))
    kind = classes.schema["vector"].dataType.simpleString()
    columns = f"key long, id long, copies long, label long, vector {kind}, width int"
    hashed = classes.mapInArrow(lambda b: _hashed(b, tables, hashes, cell), columns + ", buckets array<long>").checkpoint()

    bucket = ["label", "width", "table", "bucket"]
    met = hashed.select("key", "label", "width", F.posexplode("buckets").alias("table", "bucket"))
    sizes = (met.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
             .withColumn("blocks", F.ceil(F.col("n") / (TILE_ROWS // 2)).cast("int")).drop("n"))
    # Vectors join last, so that only those with company in a bucket are sent to its tiles.
    tiled = (met.join(sizes, bucket)
             .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .select(*TILE, "block", "key").join(hashed.select("key", "id", "copies", "buckets", "vector"), "key")
             .select(*TILE, "block", "id", "copies", "buckets", "vector"))
    found = (tiled.repartition(*TILE).sortWithinPartitions(*TILE)
             .mapInArrow(lambda b: _compared(b, threshold), "id long, links long, root long").checkpoint())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = component_labels(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    linked = (classes.select("key", "id", "copies").join(links, "id", "left").join(labels, "id", "left")
              .where((F.col("copies") > 1) | F.col("links").isNotNull())
              .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("group_id", "id").alias("component_id")))
    return rows.select("id", "key").join(linked, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
