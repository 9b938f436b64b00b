"""CSV round trips, whole-table loads and versioned tables."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from storelens.plans import loads
from storelens.schemas import DIM_STORE
from storelens.sources import catalog, files
from tests.oracle import rows_of_spark


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # made-up store rows with commas, quotes, padding, non-ASCII text, empty text and NULLs
    rows = [(1, 'Smith, "Jones" & Co', "  North ", "Metro", 100, None, dt.date(2020, 1, 2)),
            (2, "Café Ærø (Øst)", "", "Express", None, "a@b.example", None),
            (3, "x" * 300, None, "Superstore", 5, "line\nbreak", dt.date(1999, 12, 31))]
    df = spark.createDataFrame(rows, DIM_STORE)
    path = f"{scratch}/stores"
    files.csv_sink(df, path)
    files.csv_sink(df, path)  # replacing, not appending
    back = files.csv_scan(spark, path, DIM_STORE, multi_line=True)
    assert rows_of_spark(back) == rows_of_spark(df)
    inferred = files.csv_scan(spark, path, multi_line=True)
    assert inferred.columns == df.columns


def test_load_table_replaces(spark, data_dir):
    folder = f"{data_dir}/odd"
    first = loads.load_table(spark, folder).collect()
    second = loads.load_table(spark, folder).collect()
    assert first == second
    assert spark.table("bronze.fact_labour").count() == first[0].row_count


def test_manifest_skips_missing_sources(spark, data_dir):
    folder = f"{data_dir}/odd"
    report = {r.table_name: (r.status, r.row_count) for r in loads.load_manifest(
        spark, [("dim_store", f"{folder}/dim_store.parquet"), ("nowhere", f"{folder}/nowhere.parquet")]
    ).collect()}
    assert report["nowhere"] == ("MISSING", 0)
    assert report["TOTAL"] == ("LOADED", report["dim_store"][1])
    assert not spark.catalog.tableExists("bronze.nowhere")


def test_catalog_layers_exist(spark, scratch):
    catalog.create_layers(spark, scratch)
    names = {d.name for d in spark.catalog.listDatabases()}
    assert {"bronze", "silver", "gold"} <= names
    assert spark.catalog.tableExists("bronze.pos_feed")


def test_work_root_is_the_checkpoint_folder(spark):
    from storelens.session import work_root
    folder = spark.sparkContext.getCheckpointDir()
    assert work_root(spark) == folder.rstrip("/")


def test_csv_reads_every_iso_time_and_rejects_bad_fields(spark, scratch):
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("at", T.TimestampType())])
    times = ["2024-01-02T03:00:00Z", "2024-01-02 03:00:00", "2024-01-02T03:00:00", "2024-01-02T03:00:00.000000+00:00"]
    path = f"{scratch}/times.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(["n,at", *(f"1,{t}" for t in times)]))
    got = {str(r.at_text) for r in files.csv_scan(spark, path, schema).selectExpr("cast(at as string) at_text").collect()}
    assert got == {"2024-01-02 03:00:00"}
    with open(path, "a", encoding="utf-8") as out:
        out.write("\nmany,2024-01-02")  # made up to be malformed
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        files.csv_scan(spark, path, schema).collect()
