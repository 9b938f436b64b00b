"""Reading the star-schema tables and legacy feeds from a folder of Parquet files."""

from __future__ import annotations


from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from storelens.schemas import ALL_TABLES


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because its path does not exist, and not for another reason."""
    return "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error).lower()


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table as Parquet with its declared schema.

    Declaring the schema skips reading file footers to infer one, and column
    pruning and filters still reach the Parquet scan.
    """
    schema = ALL_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))

