"""One job per operator, each over its whole table of a tables folder."""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import (filter_audit, language_id, ngram_join, packing, page_text, pii, quality, sharding, tokenizer,
                       vector_dedup, vector_search, warc, whitening)
from cairn.llm.vectors import usable
from cairn.session import checkpoint_dir
from cairn.sources.landed import read_landed


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the finds by form, and all spans."""
    found = pii.find_personal_data(read_landed(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.span_text(F.col("base")), 256).alias("base_sha256"),
                        pii.span_text(F.col("spans")).alias("spans"),
                        (F.size("spans") - F.size("base")).cast("long").alias("n_discovered"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard (0 to 7, nearly equal bytes, equal texts together) and its slot there."""
    placed = sharding.shard_by_bytes(read_landed(spark, tables_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives, normalise them, and list the records read back."""
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    written = warc.write_crawl(read_landed(spark, tables_dir, "pages"), f"{folder}/crawl").checkpoint()
    archives = warc.normalise(warc.find_revisits(written), f"{folder}/normalised").checkpoint()
    return warc.read_archives(archives).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "uri")


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of at most 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack(read_landed(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", max_tokens=2048)


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, and digests of ids and decoded bytes, of every document under the multilingual vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return tokenizer.round_trips(read_landed(spark, tables_dir, "documents"),
                                 f"{folder}/byte_bpe_multi_50k.tiktoken")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches by inner product, among all vectors, of every 50th one."""
    return vector_search.top_k(read_landed(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all vectors of equal label with a cosine of 0.98 or more; one of each is kept."""
    found = vector_dedup.near_duplicates(read_landed(spark, tables_dir, "embeddings"), threshold=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    found = page_text.extract_main_text(read_landed(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def held_out_fold(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model of the rows outside the held-out fifth."""
    docs = read_landed(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(~held_out_fold(F.col("doc_id"))))
    return language_id.identify(docs, model).select(
        "doc_id", held_out_fold(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "n_words")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document under links of 0.8 similarity of five-word shingles."""
    return ngram_join.similarity_groups(read_landed(spark, tables_dir, "documents"), threshold=0.8, words=5)


def host_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept, by its own failures and those of its source."""
    docs = read_landed(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return quality.judge(docs, host_col="source").select(
        "doc_id", *quality.MEASURES, "base_failed", "kept", "host_rule")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on a grid of 1/64, along the 16 directions in which the distinct ones vary most."""
    scaled = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = (read_landed(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
            .select("vec_id", scaled.alias("x")))
    groups, model = whitening.whiten(rows, "x", components=16)
    n, sums = int(model.moments.weight), F.array(*[F.lit(int(s)).cast("long") for s in model.moments.sums])
    deviation = F.aggregate(F.zip_with("vector", sums, lambda x, s: x * n - s), F.lit(0).cast("long"),
                            lambda total, d: total + d * d)
    measured = groups.select("key", "copies", "whitened", deviation.alias("deviation")).checkpoint()
    check = whitening.moments(measured, "whitened").covariance
    error = float(abs(check - np.eye(len(check))).max(initial=0.0))
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return (whitening.join_copies(rows, measured, "x")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, "at").alias("explained"), F.lit(error).alias("identity_error")))


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, order of the five text filters and step: documents kept, removed and lost."""
    return filter_audit.audit(read_landed(spark, tables_dir, "documents"), read_landed(spark, tables_dir, "labels"))
