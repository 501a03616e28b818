"""Tables pushed to a SQL database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (BooleanType, DoubleType, FloatType, IntegerType, LongType,
                               TimestampType)

# Column types used when the target table is created from a DataFrame.
_SQL_TYPES = {LongType: "BIGINT", IntegerType: "INTEGER", DoubleType: "DOUBLE PRECISION",
              FloatType: "REAL", BooleanType: "BOOLEAN", TimestampType: "TIMESTAMP"}


def column_types(df: DataFrame) -> str:
    """``createTableColumnTypes`` text for integers, floats, booleans and times.

    Text columns are left to the database dialect, whose default has no length cap.
    """
    return ", ".join(f"{f.name} {sql}" for f in df.schema.fields
                     for kind, sql in _SQL_TYPES.items() if isinstance(f.dataType, kind))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Create the table from the frame's types if it is absent, then append the rows in parallel."""
    (df.write.mode("append").option("createTableColumnTypes", column_types(df))
     .jdbc(url, table, properties=properties or {}))
