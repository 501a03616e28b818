"""A training corpus from raw documents: language filter, near-duplicate removal, redaction, packing.

Every stage takes (spark, docs, tables_dir) and works on all documents that
the stage before it kept; all but the last return the columns of documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import jobs, language_id, ngram_join, packing, pii
from cairn.session import checkpoint_dir
from cairn.sources.landed import read_landed

#: Texts in scripts that no learned language has fit by about 0.1, texts in learned languages by 0.3 to 0.7.
LEAST_FIT = 0.2
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any word, or whose words fit no learned language; texts may mix languages at will."""
    model = language_id.fit(docs.where(~jobs.held_out_fold(F.col("doc_id"))))
    found = language_id.identify(docs, model, keep=COLUMNS)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("fit") >= LEAST_FIT)).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by a shingle similarity of 0.8 or more, keep the one with the smallest id.

    Rows of equal id and text are one document.  Rows without an id are
    told apart by their texts and give way to linked ones that have an id.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.xxhash64("text").alias("text_key"))
    keyed = docs.withColumn("row", row)
    groups = ngram_join.similarity_groups(keyed, id_col="row")
    first = groups.where(F.col("row") == F.col("component_id")).select("row")
    return keyed.join(first, "row", "left_semi").dropDuplicates(["row"]).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.redact(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents' tokens into training sequences of at most 2,048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), max_tokens=2048)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_landed(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
