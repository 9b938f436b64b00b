"""Headed CSV files: reading with a declared or inferred schema, and writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Shared by reader and writer so text survives a round trip: quotes are
# escaped by doubling, and leading and trailing spaces are kept.
_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# NULL is written as an empty unquoted field and an empty string as "".  The
# CSV parser hands back its null marker for the first and its empty marker for
# the second, so reading uses a marker no text contains to tell them apart.
_WRITE_NULLS = {"nullValue": ""}
_WRITE_TIMES = {"dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_READ_NULLS = {"nullValue": "\u0000", "emptyValue": ""}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read headed CSV; with ``schema`` the types are declared, otherwise inferred.

    Dates and timestamps may be in any ISO form.  A field that does not fit its
    type raises an error when the rows are read.  Fields that hold line breaks
    need ``multi_line``, which makes one task read each file whole.
    """
    reader = (spark.read.options(**_CSV_OPTIONS, **_READ_NULLS)
              .option("mode", "FAILFAST").option("multiLine", multi_line))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write headed CSV with no row-number column, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, **_WRITE_NULLS, **_WRITE_TIMES).csv(path)
