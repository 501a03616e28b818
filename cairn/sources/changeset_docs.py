"""Changeset documents: each planned changeset written as one JSON document.

A document is a run of lines: what opens it, one change a line, and what
closes it.  Tasks stream the lines into text files, so a changeset with very
many or very large files never has to fit into memory.  An empty line ends
each document; JSON escapes line ends, so none occurs within.

Documents lie in numbered parts of many documents each.  A part appears when
its write job commits, and a restarted run writes only the parts that are not
there yet.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Documents in one part, and files that a part is spread over.
DOCUMENTS_PER_PART, FILES_PER_PART = 256, 4


def written_parts(spark: SparkSession, path: str, by: Sequence[str] = ()) -> DataFrame | None:
    """(by..., part) of the parts already committed under ``path``, from folder names alone."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [*by, "part"]
    found = store.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "/".join(f"{n}=*" for n in names)))
    rows = [[unquote(level.partition("=")[2]) for level in status.getPath().toString().split("/")[-len(names):]]
            for status in found or ()]
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)) if rows else None


def write_documents(changes: DataFrame, fields: Sequence[str], headings: DataFrame, path: str,
                    by: Sequence[str] = ()) -> None:
    """Write one document per row of ``headings`` (by..., batch and the columns that open the document).

    ``changes`` holds by..., batch, item (from 1 without gaps) and ``fields``,
    the columns of a change.  Documents of parts that are already there are
    not written again.
    """
    keys = [*by, "batch"]
    part = F.floor(F.col("batch") / DOCUMENTS_PER_PART).cast("string").alias("part")
    opened = F.to_json(F.struct(*[c for c in headings.columns if c not in by]))
    opened = F.concat(F.substring(opened, F.lit(1), F.length(opened) - 1), F.lit(',"changes":['))

    def line(item: Column, text: Column) -> Column:
        return F.struct(item.cast("long").alias("item"), text.alias("value"))

    frame = F.inline(F.array(line(F.lit(0), opened), line(F.lit(2**62), F.lit("]}\n"))))
    comma = F.when(F.col("item") > 1, F.lit(",")).otherwise(F.lit(""))
    lines = headings.select(*keys, part, frame).unionByName(changes.select(
        *keys, part, F.col("item").cast("long"), F.concat(comma, F.to_json(F.struct(*fields))).alias("value")))
    done = written_parts(changes.sparkSession, path, by)
    if done is not None:
        lines = lines.join(F.broadcast(done), [*by, "part"], "left_anti")
    # The sort begins with the folders' columns, so the writer keeps it.
    (lines.repartition(*by, "part", F.pmod("batch", F.lit(FILES_PER_PART)))
     .sortWithinPartitions(*by, "part", "batch", "item").select(*by, "part", "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by, "part").text(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(document, and the folders' columns) of every document under ``path``."""
    return (spark.read.option("lineSep", "\n\n").text(path).withColumnRenamed("value", "document").drop("part")
            .where(F.col("document") != ""))
