"""A dataset manifest: one digest per document, joined in a tree with a single root.

Documents are the leaves, in order within their source.  Every ``FAN`` neighbours
are hashed together to the node above them, until one node is left for the source;
the sources' nodes are joined in the same way to the root.

The tree is persistent: a changed leaf makes a new version of it that copies
only the nodes above that leaf and shares all others.  Leaves are kept in aligned
blocks of ``FAN ** BLOCK_LEVELS``, so that a version's lower copies are made in
one place, whatever the size of its source.  Above the blocks the tree is built
level by level, and each block gets the few neighbours it needs to carry its
versions on to the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.batches import staged

FAN = 16
BLOCK_LEVELS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST = 64  # hexadecimal digits
_STEPS = "array<struct<before:string,after:string>>"
_PROOF = ("doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
          "verified boolean")


def leaf_digest(text: Column) -> Column:
    """Digest of a document's fields, each ``-`` if null, else its length in bytes, a colon and its value."""
    values = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def _in_order(nodes: DataFrame, tree: str, *order: str) -> DataFrame:
    """Number the rows of each ``tree`` from 0 by ``order``, adding ``place`` and the tree's ``size``.

    Rows are dealt out in ranges first, so a tree that holds most of them is
    numbered in many tasks; the counts of earlier ranges are then added.
    """
    ranged = staged(nodes.repartitionByRange(tree, *order).withColumn("range", F.spark_partition_id()), "ordered_nodes")
    counts = ranged.groupBy(tree, "range").agg(F.count(F.lit(1)).alias("n"))
    # one row per range that a tree reaches
    whole = Window.partitionBy(tree)
    starts = counts.select(tree, "range", F.sum("n").over(whole).alias("size"),
                           (F.sum("n").over(whole.orderBy("range")) - F.col("n")).alias("start"))
    row = F.row_number().over(Window.partitionBy(tree, "range").orderBy(*order))
    return (ranged.withColumn("row", row).join(starts, [tree, "range"])
            .withColumn("place", F.col("start") + F.col("row") - 1).drop("range", "row", "start"))


def _paths(nodes: DataFrame) -> DataFrame:
    """``tree, place, top, steps`` for nodes ``tree, place, size, digest``.

    ``top`` is the digest of the tree's last node.  ``steps`` lead to it: at each
    level, the joined digests before and after the node on its way up.
    """
    levels, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    up = F.floor(F.col("place") / FAN)
    while size > 1:
        below = levels[-1]
        ordered = F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda n: n.digest)
        runs = (below.where("size > 1").groupBy("tree", up.alias("place"), F.ceil(F.col("size") / FAN).alias("size"))
                .agg(F.array_join(ordered, "").alias("run")))
        levels.append(staged(runs.withColumn("digest", F.sha2("run", 256)), "upper_nodes"))
        size = -(-size // FAN)
    ended = [level.where("size = 1").select("tree", "place", F.col("digest").alias("top"),
                                            F.array().cast(_STEPS).alias("steps")) for level in levels]
    found = ended[-1]
    for below, above, tops in zip(levels[-2::-1], levels[:0:-1], ended[-2::-1]):
        known = above.select("tree", "place", "run").join(found, ["tree", "place"]).withColumnRenamed("place", "parent")
        at = (F.col("place") % FAN * _DIGEST).cast("int")
        step = F.struct(F.substring("run", F.lit(1), at).alias("before"),
                        F.substring("run", at + _DIGEST + 1, F.lit(FAN * _DIGEST)).alias("after"))
        found = staged(below.where("size > 1").select("tree", "place", up.alias("parent"))
                       .join(known, ["tree", "parent"])
                       .select("tree", "place", "top", F.concat(F.array(step), "steps").alias("steps"))
                       .union(tops), "paths")
    return found


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _runs(nodes: list[str]) -> list[str]:
    return ["".join(nodes[i:i + FAN]) for i in range(0, len(nodes), FAN)]


def _block_levels(leaves: list[str], size: int, height: int) -> list[list[str]]:
    """The runs of a block's levels, at most ``height``, lowest first, for a tree of ``size`` leaves."""
    levels, nodes = [], leaves
    while size > 1 and len(levels) < height:
        levels.append(_runs(nodes))
        nodes = [_hash(run) for run in levels[-1]]
        size = -(-size // FAN)
    return levels


def _block_tops(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    """The highest node of each block."""
    for batch in batches:
        tops = []
        for leaves, size in zip(batch.column("leaves"), batch.column("size").to_pylist()):
            leaves = leaves.values.field("leaf").to_pylist()
            levels = _block_levels(leaves, size, height)
            tops.append(_hash(levels[-1][0]) if levels else leaves[0])
        yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("place"), batch.column("size"),
                                          pa.array(tops)], ["tree", "place", "size", "digest"])


def _around(run: str, place: int) -> tuple[str, str]:
    at = place % FAN * _DIGEST
    return run[:at], run[at + _DIGEST:]


def _proofs(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    """Each leaf's proof, and the root of the version in which the leaf has its present digest."""
    names = [field.split()[0] for field in _PROOF.split(", ")]
    for batch in batches:
        for block in range(len(batch)):
            row = {name: batch.column(name)[block].as_py() for name in ("size", "subroot", "root", "steps")}
            leaves = batch.column("leaves")[block].values
            leaf, present = leaves.field("leaf").to_pylist(), leaves.field("present").to_pylist()
            levels = _block_levels(leaf, row["size"], height)
            higher = [(s["before"], s["after"]) for s in row["steps"]]
            proofs, roots = [], []
            for i, (stored, node) in enumerate(zip(leaf, present)):
                if i % FAN == 0:  # the way up from here is the same for a whole run
                    way = [_around(runs[i // FAN ** (k + 1)], i // FAN ** k) for k, runs in enumerate(levels) if k]
                    way += higher
                    above = "".join(before + after for before, after in way).encode()
                    parent = _hash(levels[0][i // FAN]) if levels else None
                first = [_around(levels[0][i // FAN], i)] if levels else []
                proof = sha256("".join(before + after for before, after in first).encode())
                proof.update(above)
                proofs.append(proof.hexdigest())
                for before, after in first:
                    stored, node = parent, _hash(before, node, after)
                for before, after in way:
                    if node == stored:  # nothing changed below: this version shares the rest
                        break
                    stored, node = None, _hash(before, node, after)
                roots.append(row["root"] if node == stored else node)
            count = len(leaf)
            yield pa.RecordBatch.from_arrays([
                leaves.field("doc_id"), pa.array(leaf), pa.array([row["subroot"]] * count),
                pa.array([row["root"]] * count), pa.array(proofs), pa.array(roots),
                pa.array([r == row["root"] for r in roots])], names)


def prove(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest tree over ``leaves (doc_id, source, leaf, present)``, and each leaf checked against it.

    ``leaf`` is the digest recorded in the manifest, ``present`` that of the
    document as it is found now.  Returns ``doc_id, leaf, subroot, root,
    proof_sha256, folded_root, verified``: the source's node, the root, the digest of
    all neighbours on the way up, and the root that the present digest leads to.
    The ``block_levels`` lowest levels of the tree are built and copied in one place.

    A null source is a source of its own, before all others.  Null ids come first
    in a source, and rows that share an id are ordered by their digests.  An
    empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves_per_block = FAN ** block_levels
    placed = _in_order(leaves.select(tree.alias("tree"), "doc_id", "leaf", "present"),
                       "tree", "doc_id", "leaf", "present")
    blocks = staged(
        placed.groupBy("tree", "size", F.floor(F.col("place") / leaves_per_block).alias("place"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "doc_id", "leaf", "present"))).alias("leaves")),
        "leaf_blocks")
    tops = staged(blocks.mapInArrow(partial(_block_tops, height=block_levels),
                                    "tree string, place bigint, size bigint, digest string")
                  .withColumn("size", F.ceil(F.col("size") / leaves_per_block)), "block_nodes")
    lower = _paths(tops)
    sources = _in_order(lower.where("place = 0").select(F.lit("").alias("all"), F.col("tree").alias("source"),
                                                        F.col("top").alias("digest")), "all", "source")
    upper = _paths(sources.withColumnRenamed("all", "tree").drop("source"))
    ways = (sources.select("source", "place").join(upper.withColumnRenamed("steps", "further"), "place")
            .select(F.col("source").alias("tree"), F.col("top").alias("root"), "further"))
    known = (lower.join(ways, "tree")
             .select("tree", "place", F.col("top").alias("subroot"), "root",
                     F.concat("steps", "further").alias("steps")))
    return blocks.join(known, ["tree", "place"]).mapInArrow(partial(_proofs, height=block_levels), _PROOF)


def check_documents(docs: DataFrame, found: str) -> DataFrame:
    """Build the manifest of ``docs`` and check each document's text as it is found now.

    ``docs`` has the columns ``FIELDS`` as recorded, and the present text in the
    column ``found``.  Any field may be null; other columns are not read.  See
    ``prove`` for what is returned.
    """
    changed = F.when(~F.col(found).eqNullSafe(F.col("text")), leaf_digest(F.col(found)))
    leaves = docs.select("doc_id", "source", leaf_digest(F.col("text")).alias("leaf"), changed.alias("changed"))
    return prove(leaves.select("doc_id", "source", "leaf", F.coalesce("changed", "leaf").alias("present")))
