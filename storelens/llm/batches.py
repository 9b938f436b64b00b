"""Helpers shared by the text operators: bounded Arrow slices and staged tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.session import work_root
from storelens.sources.catalog import write_files

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20


def bounded(df: DataFrame) -> DataFrame:
    """``df``, after limiting the session's Arrow batches to ``BATCH_BYTES``.

    Batches are otherwise counted in rows, and ten thousand long texts at a
    time would fill the memory of executors and their Python workers.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds at most ``limit`` bytes of ``column``.

    A single longer text makes a piece of its own, so memory follows the
    longest text and not the batch size.
    """
    for batch in batches:
        lengths = batch.column(column).cast(pa.large_binary())
        ends = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset:][:len(lengths) + 1]
        start = 0
        while start < len(batch):
            stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), len(batch))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8 bytes; a null text is empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Later steps then read files instead of recomputing, also after an executor is lost.
    """
    path = f"{work_root(df.sparkSession)}/storelens/llm/{name}/{uuid.uuid4().hex}"
    return write_files(df, path)


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A 64-bit key of a document row: its id together with its text."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


def matched_rows(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` that are among ``keys (doc_id, doc_key)`` (``left_semi``) or not (``left_anti``).

    The columns of ``docs`` are kept as they are, whatever their names.
    """
    keys = keys.select(F.col("doc_id").alias("_id"), F.col("doc_key").alias("_key"))
    packed = docs.select(F.struct("*").alias("_row"), row_key().alias("_own"))
    same = (F.col("_own") == F.col("_key")) & F.col("_row.doc_id").eqNullSafe(F.col("_id"))
    return packed.join(keys, same, how).select("_row.*")
