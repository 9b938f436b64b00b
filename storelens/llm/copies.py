"""Exact copies of documents, found by naming blocks of text with integers.

Each text is cut into blocks of ``BLOCK_BYTES`` bytes.  All blocks are sorted,
and different blocks get different integers as names.  Neighbouring names of a
text are then paired, and the pairs are sorted and named in the same way, until
one name is left for the whole text.  Two texts have the same name after the
same number of rounds exactly when they are equal, so no two different texts
can ever be taken for copies.

Blocks are dealt out in ranges of their hash, place and document, so a block that
very many documents share is spread over many tasks.  The few blocks at the
borders of these ranges are then compared, so that one block keeps one name.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.batches import bounded, slices, staged, text_bytes
from storelens.sources.tables import read_table

BLOCK_BYTES = 2048

_PLACES = "doc_id bigint, digest binary, place int, blocks int, copies bigint"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, digest, place, blocks, copies, value``: the blocks of each text with A-Z in lower case."""
    for batch in slices(batches, "text"):
        texts = [t.lower() for t in text_bytes(batch, "text")]  # of bytes, lower() changes A-Z only
        counts = np.array([max(1, -(-len(t) // BLOCK_BYTES)) for t in texts])
        rows = np.repeat(np.arange(len(texts)), counts)
        places = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(pa.array(rows)),
            pa.array([sha256(t).digest() for t in texts], pa.binary()).take(pa.array(rows)),
            pa.array(places, pa.int32()), pa.array(counts[rows], pa.int32()), pa.array(np.ones(len(rows), np.int64)),
            pa.array([texts[r][p * BLOCK_BYTES:(p + 1) * BLOCK_BYTES] for r, p in zip(rows, places)], pa.binary()),
        ], ["doc_id", "digest", "place", "blocks", "copies", "value"])


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the sorted values of one partition: the same name for each run of equal ones.

    ``value`` is kept only in additional rows (``blocks`` 0) for the values with
    the partition's first and last hash, which neighbouring partitions may hold too.
    """
    name = TaskContext.get().partitionId() << 40
    first = hashed = value = None
    borders, latest = [], []

    def border_rows(schema: pa.Schema) -> pa.RecordBatch:
        rows = [{"blocks": 0, "name": n, "value": v} for n, v in {**dict(borders), **dict(latest)}.items()]
        return pa.RecordBatch.from_pylist(rows, schema)

    for batch in batches:
        if not len(batch):
            continue
        values, hashes = batch.column("value"), batch.column("hash").to_numpy()
        new = np.ones(len(batch), bool)
        new[1:] = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        new[0] = values[0].as_py() != value
        names = name + np.cumsum(new)
        first = hashes[0] if first is None else first
        if hashes[-1] != hashed:
            hashed, latest = hashes[-1], []
        starts = np.flatnonzero(new)
        borders += [(int(names[i]), values[i].as_py()) for i in starts[hashes[starts] == first]]
        latest += [(int(names[i]), values[i].as_py()) for i in starts[hashes[starts] == hashed]]
        name, value = int(names[-1]), values[-1].as_py()
        out = batch.drop_columns(["value", "hash"]).append_column("name", pa.array(names))
        yield out.append_column("value", pa.nulls(len(batch), pa.binary()))
    if first is not None:
        yield border_rows(out.append_column("value", pa.nulls(len(out), pa.binary())).schema)


def _named(rows: DataFrame) -> DataFrame:
    """Replace the binary ``value`` by an integer ``name``, equal exactly for equal values."""
    dealt = (rows.withColumn("hash", F.xxhash64("value")).repartitionByRange("hash", "place", "doc_id")
             .sortWithinPartitions("hash", "value"))
    numbered = staged(dealt.mapInArrow(_numbered, f"{_PLACES}, name bigint, value binary"), "names")
    borders = numbered.where("blocks = 0")
    least = borders.groupBy("value").agg(F.min("name").alias("least"), F.collect_set("name").alias("names"))
    # at most the values with a partition's first or last hash: a few per partition
    renamed = F.broadcast(least.select("least", F.explode("names").alias("name")).where("name <> least"))
    return (numbered.where("blocks > 0").drop("value").join(renamed, "name", "left")
            .withColumn("name", F.coalesce("least", "name")).drop("least"))


def _paired(named: DataFrame) -> DataFrame:
    """Neighbouring names of each text as one value; a last name without a neighbour stands alone."""
    left, right = F.col("place") % 2 == 0, F.col("place") % 2 == 1
    return (named.where("blocks > 1")
            .groupBy("doc_id", "digest", F.floor(F.col("place") / 2).cast("int").alias("place"),
                     F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"))
            .agg(F.sum(F.when(left, F.col("copies"))).alias("copies"),
                 F.concat_ws(",", F.max(F.when(left, F.col("name"))), F.max(F.when(right, F.col("name"))))
                 .cast("binary").alias("value")))


def exact_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs (doc_id, text)``.

    Texts are equal if they are identical after lower-casing A-Z; a null text is
    empty.  Of equal texts the row with the largest ``doc_id`` stays (a null id
    is the smallest).  Of rows that repeat that id too, exactly one stays.  Other
    columns are not read, and an empty table gives an empty result.
    """
    columns = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    level = _named(bounded(columns).mapInArrow(_blocks, f"{_PLACES}, value binary"))
    most = level.agg(F.max("blocks")).first()[0] or 1
    whole = [level]
    while most > 1:
        level = _named(_paired(level))
        whole.append(level)
        most = -(-most // 2)
    named = None
    for rounds, level in enumerate(whole):
        ended = level.where("blocks = 1").select("doc_id", "digest", F.lit(rounds).alias("rounds"), "name", "copies")
        named = ended if named is None else named.union(ended)
    texts = staged(named.groupBy("doc_id", "digest", "rounds", "name").agg(F.sum("copies").alias("copies")), "copies")
    groups = texts.groupBy("rounds", "name").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return (texts.join(groups, ["rounds", "name"])
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_copies(read_table(spark, folder, "documents"))
