"""Catalog layers and whole-table loads.

Loads replace a table's contents (``mode('overwrite')``), so a rerun never
appends a second copy.  Row counts come from an ``Observation`` taken while
the rows are written, so no second pass over the data is needed.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.schemas import BRONZE_TABLES
from storelens.sources.tables import is_missing

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")

LOAD_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def create_layers(spark: SparkSession, location: str, layers: Iterable[str] = LAYERS,
                  bronze_tables: dict[str, T.StructType] = BRONZE_TABLES) -> None:
    """Create the layer databases under ``location`` when absent, and typed bronze tables."""
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{location}/{layer}.db'")
    for name, schema in bronze_tables.items():
        if not spark.catalog.tableExists(f"bronze.{name}"):
            spark.catalog.createTable(f"bronze.{name}", schema=schema, source="parquet")


def write_table(df: DataFrame, table: str) -> int:
    """Replace ``table``'s contents with ``df`` and return the number of rows written."""
    seen = Observation(f"rows_{table.replace('.', '_')}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").saveAsTable(table)
    return int(seen.get["rows"])


def write_files(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return it read back.

    The path must not exist yet: runs write into their own fresh folders.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_table(spark: SparkSession, source: DataFrame, target: str, layer: str = "bronze") -> DataFrame:
    """Replace ``layer.target`` with the source's rows; one row (table_name, row_count)."""
    name = f"{layer}.{target}"
    rows = write_table(source, name)
    return spark.createDataFrame([(name, rows)], "table_name string, row_count bigint")


def read_source(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a Parquet source, or return None (with a warning) when it does not exist."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolves the path now, so a missing source is caught here
        return df
    except AnalysisException as err:
        if is_missing(err):
            log.warning("source %s is missing; skipped", path)
            return None
        raise


def load_manifest(spark: SparkSession, entries: Iterable[tuple[str, str]], layer: str = "bronze",
                  schemas: dict[str, T.StructType] | None = None, transform=None) -> DataFrame:
    """Load each (table name, source path) entry into ``layer``; report rows per table and in total.

    A missing source is skipped with a warning and reported as MISSING with
    no table created; the other entries still load.
    """
    report = []
    for name, path in entries:
        schema = (schemas or {}).get(name)
        df = read_source(spark, path, schema)
        if df is None:
            report.append((name, "MISSING", 0))
            continue
        if schema is not None:
            df = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
        if transform is not None:
            df = transform(name, df)
        report.append((name, "LOADED", write_table(df, f"{layer}.{name}")))
    report.append(("TOTAL", "LOADED", sum(r[2] for r in report)))
    return spark.createDataFrame(report, LOAD_REPORT)


def run_sql(spark: SparkSession, query: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run ad hoc SQL with each table registered as a temporary view under its own name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
