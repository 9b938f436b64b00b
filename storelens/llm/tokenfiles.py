"""Counting tokens per document in flat token files that have no index.

A token file is nothing but token ids of a fixed width, with a separator id
after every document.  Files are cut into blocks, each task reads only its
blocks' bytes and searches them for separators in one vectorised comparison.  A
running scan over a small summary of each block then tells every block where the
document that it begins in the middle of has started.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.batches import staged

#: Tokens in a block.
BLOCK_TOKENS = 1 << 20

_BLOCKS = "path string, block bigint, ends array<bigint>"


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, length`` of the files in a folder that hold anything; their content is not read."""
    return spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")


def find_separators(files: DataFrame, separator: int, width: int, block_tokens: int) -> DataFrame:
    """``path, block, ends`` for each block of ``files (path, length)``: where in the file separators stand."""
    size = block_tokens * width

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, block in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if length % width:
                    raise ValueError(f"{path} does not hold whole tokens of {width} bytes")
                store, inside = fs.FileSystem.from_uri(path)
                with store.open_input_file(inside) as file:
                    ids = np.frombuffer(file.read_at(min(size, length - block * size), block * size), f"<u{width}")
                ends = np.flatnonzero(ids == separator) + block * block_tokens
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([block], pa.int64()),
                                                  pa.array([ends], pa.list_(pa.int64()))], ["path", "block", "ends"])

    last = F.floor((F.col("length") - 1) / size)
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("block"))
    return blocks.repartition("path", "block").mapInArrow(search, _BLOCKS)


def count_tokens(files: DataFrame, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Tokens of every document in ``files (path, length)``, separators not counted.

    Ids are little-endian and ``width`` bytes wide; paths may be in any store that
    pyarrow opens.  Returns ``path, document`` (numbered from 0 in its file),
    ``first_token`` and ``n_tokens``.  Tokens after a file's last separator are a
    document of their own; two separators in a row enclose an empty one.  No files give no rows.
    """
    found = staged(find_separators(files, separator, width, block_tokens), "separators")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.get("ends", F.size("ends") - 1)
    # one small row per block, whatever the number of documents in it
    opened = found.select("path", "block", F.size("ends").alias("n"), latest.alias("latest")).select(
        "path", "block", F.coalesce(F.max("latest").over(before) + 1, F.lit(0)).alias("open_from"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents_before"))
    tokens = F.col("length") / width
    blocks = found.join(opened, ["path", "block"]).join(
        files.select("path", tokens.cast("bigint").alias("file_tokens")), "path")
    final = F.col("block") == F.floor((F.col("file_tokens") - 1) / block_tokens)
    tail = F.coalesce(latest + 1, F.col("open_from")) < F.col("file_tokens")
    ends = F.when(final & tail, F.concat("ends", F.array("file_tokens"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("open_from"), F.transform("ends", lambda end: end + 1))
    return (blocks.select("path", "documents_before", starts.alias("starts"), F.posexplode(ends).alias("i", "end"))
            .select("path", (F.col("documents_before") + F.col("i")).alias("document"),
                    F.get("starts", F.col("i")).alias("first_token"),
                    (F.col("end") - F.get("starts", F.col("i"))).alias("n_tokens")))
