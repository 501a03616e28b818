"""Landed API listing pages: JSON documents ``{"value": [...]}`` turned into typed rows.

Pages are parsed in parallel.  Each item keeps ``seq``, its position in the
listing (page number times page size plus its index in the page), because
"first seen" and "latest" depend on listing order.  Pages that are not
valid JSON or lack a ``value`` array, and items that are not JSON objects,
go to a reject table with the reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_PAGE = StructType([StructField("value", ArrayType(StringType()))])


def parse_api_pages(pages: DataFrame, item_schema: StructType, page_size: int) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) from ``pages`` (page BIGINT, text STRING).

    rows: the item fields typed by ``item_schema`` plus ``seq``: the item's own
    where it has one, else counted from ``page_size``, the most items of a page.
    rejects: page, position (NULL for a whole page), reason, raw text.
    """
    parsed = pages.select("page", "text", F.from_json("text", _PAGE).alias("_p"))
    bad_pages = parsed.where(F.col("_p").isNull() | F.col("_p.value").isNull()).select(
        "page", F.lit(None).cast("bigint").alias("position"),
        F.lit("page is not a JSON object with a value array").alias("reason"),
        F.col("text").alias("raw"))
    items = parsed.where(F.col("_p.value").isNotNull()).select(
        "page", F.posexplode("_p.value").alias("position", "raw"))
    items = items.withColumn("position", F.col("position").cast("bigint"))
    is_object = F.coalesce(F.trim(F.col("raw")).startswith("{"), F.lit(False))
    typed = items.where(is_object).select(
        "page", "position", "raw", F.from_json("raw", item_schema).alias("_item"))
    not_objects = items.where(~is_object).select(
        "page", "position", F.lit("item is not a JSON object").alias("reason"), "raw")
    unreadable = typed.where(F.col("_item").isNull()).select(
        "page", "position", F.lit("item does not match the schema").alias("reason"), "raw")
    listed = F.col("page") * page_size + F.col("position")
    own = [F.col(f"_item.`{c}`") for c in item_schema.names if c != "seq"]
    seq = F.coalesce("_item.seq", listed) if "seq" in item_schema.names else listed
    rows = typed.where(F.col("_item").isNotNull()).select(*own, seq.alias("seq"))
    return rows, bad_pages.unionByName(not_objects).unionByName(unreadable)


def whole_pages(pages: DataFrame, source: str) -> DataFrame:
    """``pages`` unchanged, but a job that reads one with invalid JSON fails and names its ``source`` column."""
    broken = F.raise_error(F.concat(F.lit("page is not valid JSON: "), F.col(source)))
    return pages.withColumn("text", F.when(F.try_parse_json("text").isNull(), broken).otherwise(F.col("text")))


def scan_api_pages(spark: SparkSession, path: str, item_schema: StructType,
                   page_size: int) -> tuple[DataFrame, DataFrame]:
    """Read landed pages from files named with their page number (e.g. 'page-00012.json')."""
    files = (spark.read.option("wholetext", True).text(path)
             .select(F.regexp_extract(F.input_file_name(), r"(\d+)\D*$", 1).cast("bigint").alias("page"),
                     F.col("value").alias("text")))
    return parse_api_pages(files, item_schema, page_size)
