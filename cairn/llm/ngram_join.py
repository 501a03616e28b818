"""Similarity join of documents on word shingles, with adaptive multi-match prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  If every set is sorted by one order of all shingles, two linked
documents share a shingle within short prefixes; if both prefixes are
``m - 1`` shingles longer, they share ``m`` (and if one asks for fewer, the
lower number holds).  Each document asks for as many matches as make its
estimated candidates cheapest to verify.

The join runs in two rounds:

1. A screen over all documents, ordered by shingle hash, with prefixes longer
   by a tenth of the document.  A document with too few prefix shingles that
   any other text holds too has no partner and leaves.
2. Among the rest, shingles are ordered rarest first.  Those of one document
   alone bound its similarity to any other.  Each prefix shingle's documents
   are first paired with the least edited of them, which joins whole groups
   of copies in linear time; then all pairs that are still in different
   components.  Either way a pair is verified only if it shares as many
   prefix shingles as its documents ask for.

Equal texts are one node throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.graph import component_labels
from cairn.session import checkpoint_dir

#: Most matches that the second round may ask for, and the shingles a document needs for each beyond the first.
MAX_MATCHES, MATCH_SHINGLES = 16, 64
#: Fewest and most bits of the filter that picks the screen's survivors from the texts (2 MB to 256 MB);
#: it has 8 bits a survivor in between, and beyond that lets more texts through that are then left out by a join.
FILTER_BITS = 1 << 24, 1 << 31
#: Documents of one shingle's list that one task pairs with the rest of the list.
LIST_PART = 2048
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD,
                    0x2545F4914F6CDD1D, 0x94D049BB133111EB, 0xBF58476D1CE4E5B9], np.uint64)


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles.

    Words are split at ASCII white space and lower-cased in A-Z; a text with
    fewer words is one shingle, one without any has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    n = min(words, len(found))
    mixed = np.full(len(found) - n + 1, n, np.uint64)
    for i in range(n):
        mixed = (mixed + hashes[i:len(found) - n + 1 + i]) * FACTORS[i % len(FACTORS)]
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed.view(np.int64))


def _prefix(n: np.ndarray | int, threshold: float, matches: np.ndarray | int) -> np.ndarray | int:
    """Prefix length within which ``matches`` shared shingles must lie."""
    return n - np.ceil(threshold * n - 1e-9).astype(int) + matches


def _screened(batches: Iterator[pa.RecordBatch], words: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """(key, n, need, prefix) of each different text of the partition."""
    seen: set[int] = set()
    for batch in batches:
        out = []
        for key, text in zip(batch["key"].to_pylist(), batch["text"]):
            if key not in seen:
                seen.add(key)
                own = shingles(text.as_py(), words)
                extra = np.ceil(0.1 * len(own))  # a partner may be shorter, and ask for fewer
                need = max(1, int(np.ceil(threshold * 0.1 * len(own) - 1e-9)))
                out.append((key, len(own), need, own[:int(_prefix(len(own), threshold, max(1, int(extra))))]))
        keys, n, need, prefix = zip(*out) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(n, pa.int64()), pa.array(need, pa.int64()),
                                          pa.array(prefix, pa.list_(pa.int64()))], ["key", "n", "need", "prefix"])


def _can_reach(threshold: float, n_a: Column, n_b: Column, most: Column) -> Column:
    """Whether two sets of these sizes that share at most ``most`` shingles can be similar enough."""
    return most >= F.lit(threshold) * (n_a + n_b - most) - 1e-9


def _similar(a: Column, b: Column, threshold: float) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared >= F.lit(threshold) * (F.size(a) + F.size(b) - shared) - 1e-9


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    return (pairs.join(sets.select(F.col("key").alias("a"), F.col("set").alias("left")), "a")
            .join(sets.select(F.col("key").alias("b"), F.col("set").alias("right")), "b")
            .where(_similar(F.col("left"), F.col("right"), threshold)).select("a", "b"))


def _adaptive(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """(token, key, n, alone, matches, position) for the prefix shingles of each document that others hold too.

    ``common`` lists (documents, shingle) of the shared shingles, rarest
    first.  With m matches the prefix grows by m - 1, and at most the sum of
    its other documents divided by m can share m of them: the number of
    matches that minimises reading those lists plus verifying candidates is
    chosen.
    """
    for batch in batches:
        edges = batch["common"].offsets.to_numpy()
        lists = batch["common"].flatten()
        df, token = lists.field("df").to_numpy(), lists.field("token").to_numpy()
        edges = edges - edges[0]
        out = []
        for key, n, a, b in zip(batch["key"].to_pylist(), batch["n"].to_pylist(), edges, edges[1:]):
            alone = n - (b - a)
            options = np.arange(1, min(MAX_MATCHES, 1 + n // MATCH_SHINGLES) + 1)
            lengths = np.clip(_prefix(n, threshold, options) - alone, 0, b - a)
            if lengths[0] == 0 or b - a < threshold * n - 1e-9:
                continue  # too much of its own for any partner
            others = np.cumsum(df[a:a + lengths[-1]] - 1)[lengths - 1]
            best = int(np.argmin(others + others / options * n))
            prefix = token[a:a + lengths[best]]
            out.append(np.column_stack([prefix, np.full((len(prefix), 4), (key, n, alone, options[best])),
                                        alone + np.arange(len(prefix))]))
        columns = np.concatenate(out).T if out else np.zeros((6, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                         ["token", "key", "n", "alone", "matches", "position"])


def similarity_groups(docs: DataFrame, threshold: float = 0.8, words: int = 5, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) per row; a component is named by its smallest id.

    A null text or one without words has no shingles and links with nothing,
    not even its equals.  Repeated rows link with each other.  Other columns
    are ignored.  Texts are told apart by a 64-bit hash.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.col(text_col)
    screened = (docs.where(text.isNotNull()).select(F.xxhash64(text).alias("key"), text.alias("text"))
                .mapInArrow(lambda b: _screened(b, words, threshold), "key long, n long, need long, prefix array<long>")
                .checkpoint())
    rows = docs.select(F.col(id_col).alias("id"), F.when(text.isNotNull(), F.xxhash64(text)).alias("key"))
    sizes = screened.groupBy("key").agg(F.first("n").alias("n"), F.first("need").alias("need"))

    # Round 1: texts with enough prefix shingles that another text holds as well (or a copy in another partition).
    held = screened.select("key", F.explode("prefix").alias("token"))
    shared = held.groupBy("token").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > 1).select("token")
    kept = (held.join(shared, "token").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("matches"))
            .join(sizes, "key").where(F.col("matches") >= F.col("need")).select("key").checkpoint())
    bits = min(max(FILTER_BITS[0], 1 << (8 * kept.count()).bit_length()), FILTER_BITS[1])
    marks = docs.sparkSession.sparkContext.broadcast(_marked(kept, bits))
    sets = (docs.where(text.isNotNull()).select(F.xxhash64(text).alias("key"), text.alias("text"))
            .mapInArrow(lambda b: _full_sets(b, words, marks.value), "key long, set array<long>")
            .join(kept, "key").groupBy("key").agg(F.first("set").alias("set")).checkpoint())

    # Round 2: rarest shingles first, and as many matches as pay off.
    tokens = sets.select("key", F.explode("set").alias("token"))
    counted = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") > 1)
    common = (tokens.join(counted, "token").groupBy("key")
              .agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("common"))
              .join(sets.select("key", F.size("set").cast("long").alias("n")), "key"))
    postings = common.select("key", "n", "common").mapInArrow(
        lambda b: _adaptive(b, threshold), "token long, key long, n long, alone long, matches long, position long").checkpoint()

    # Compare each list with its least edited document, then join what remains apart.
    least = postings.groupBy("token").agg(
        F.min(F.struct((F.col("alone") / F.col("n")).alias("edited"), "key", "n", "alone", "matches")).alias("m"),
        F.count(F.lit(1)).alias("listed"))
    star = (postings.join(least, "token").where(F.col("key") != F.col("m.key"))
            .where(_can_reach(threshold, F.col("n"), F.col("m.n"),
                              F.least(F.col("n") - F.col("alone"), F.col("m.n") - F.col("m.alone"))))
            .groupBy(F.col("key").alias("a"), F.col("m.key").alias("b"))
            .agg(F.count(F.lit(1)).alias("shared"), F.first(F.least("matches", "m.matches")).alias("asked"))
            .where(F.col("shared") >= F.col("asked")).select("a", "b"))
    links = _verified(star, sets, threshold).checkpoint()
    labels = component_labels(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))).checkpoint()
    placed = (postings.join(labels.withColumnRenamed("id", "key"), "key", "left")
              .withColumn("group", F.coalesce("group_id", "key")).drop("group_id"))
    apart = _remaining_pairs(placed, least.select("token", "listed", F.col("m.key").alias("centre")), threshold)
    more = _verified(apart, sets, threshold).checkpoint()
    bridges = (more.join(labels.withColumnsRenamed({"id": "a", "group_id": "src"}), "a", "left")
               .join(labels.withColumnsRenamed({"id": "b", "group_id": "dst"}), "b", "left")
               .select(F.coalesce("src", "a").alias("src"), F.coalesce("dst", "b").alias("dst")))
    merged = component_labels(bridges).withColumnsRenamed({"id": "group", "group_id": "merged"})

    nodes = (rows.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("id").alias("first")).join(sizes, "key")
             .join(labels.withColumnRenamed("id", "key"), "key", "left")
             .withColumn("group", F.coalesce("group_id", "key")).join(merged, "group", "left")
             .select("key", "n", "first", F.coalesce("merged", "group").alias("group")).checkpoint())
    groups = nodes.groupBy("group").agg(F.min("first").alias("component"))
    named = nodes.join(groups, "group").select("key", "n", "component")
    return rows.join(named, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"))


def _marked(kept: DataFrame, size: int) -> np.ndarray:
    """One of ``size`` bits for each remainder of the kept keys: a filter that spares shuffling texts."""
    place = F.pmod(F.col("key"), F.lit(size)) + 1  # Spark's bitmaps count from 1, 32,768 bits each
    parts = (kept.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bits = np.zeros((size // 32768, 4096), np.uint8)
    for part in parts:
        bits[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    return bits


def _full_sets(batches: Iterator[pa.RecordBatch], words: int, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(key, set) of each different text of the partition that the filter lets through."""
    seen: set[int] = set()
    for batch in batches:
        place = batch["key"].to_numpy() % (8 * marks.size)
        chosen = np.flatnonzero(marks.ravel()[place // 8] >> (place % 8).astype(np.uint8) & 1)
        keys, sets = [], []
        for i, key in zip(chosen.tolist(), batch["key"].to_numpy()[chosen].tolist()):
            if key not in seen:
                seen.add(key)
                keys.append(key)
                sets.append(shingles(batch["text"][i].as_py(), words))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["key", "set"])


def _remaining_pairs(placed: DataFrame, centres: DataFrame, threshold: float) -> DataFrame:
    """Candidate pairs (a, b) of different components that share enough prefix shingles.

    Within a shingle's list, documents outside the component of its centre
    meet all others, so a list that is one component makes no pairs; a long
    list is dealt over several tasks.  What
    stands before a pair's first match is not shared; so only shingles early
    enough in both documents can be among the first matches of a similar pair.
    """
    group_of_centre = (centres.join(placed.select("token", F.col("key").alias("centre"), F.col("group").alias("main")),
                                    ["token", "centre"]).withColumn("parts", F.ceil(F.col("listed") / LIST_PART)))
    listed = placed.join(group_of_centre, "token")
    own = ("key", "n", "position", "matches", "group")
    a = listed.where(F.col("group") != F.col("main")).select(
        "token", F.pmod("key", "parts").alias("part"), *[F.col(c).alias(f"{c}_a") for c in own])
    b = listed.select("token", "main", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                      *[F.col(c).alias(f"{c}_b") for c in own])
    most = (F.least(F.col("n_a") - F.col("position_a"), F.col("n_b") - F.col("position_b"))
            + F.least("matches_a", "matches_b") - 1)
    pairs = a.join(b, ["token", "part"]).where(
        (F.col("group_a") != F.col("group_b"))
        & ((F.col("group_b") == F.col("main")) | (F.col("key_a") < F.col("key_b")))
        & _can_reach(threshold, F.col("n_a"), F.col("n_b"), most))
    low, high = F.least("key_a", "key_b"), F.greatest("key_a", "key_b")
    return (pairs.groupBy(low.alias("a"), high.alias("b"))
            .agg(F.countDistinct("token").alias("shared"), F.first(F.least("matches_a", "matches_b")).alias("matches"))
            .where(F.col("shared") >= F.col("matches")).select("a", "b"))
