"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's 64-bit fingerprint has a bit set where most of its word shingles'
hashes have it set, so similar texts differ in few bits.  Fingerprints within
``MAX_BITS`` of each other are found without comparing all pairs: two 23-bit
parts of a fingerprint are decoded with the perfect binary Golay code, which
maps each part and its one-bit neighbours to the nearest codewords.  Parts that
differ in at most two bits have a codeword in common.  Three differing bits
cannot be spread over the parts so that every kind of key differs:

* the 18 remaining bits are equal: one part differs in at most one bit, and
  shares a codeword beside those 18 bits;
* one part is equal: the other differs in at most two bits, and shares a
  codeword beside the equal part;
* one bit differs in each: both parts share a codeword, beside one half of the
  18 remaining bits.

Fingerprints with a common key are compared, and linked if few bits differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.batches import bounded, matched_rows, row_key, slices, staged, text_bytes
from storelens.llm.components import components
from storelens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

#: Generator polynomial of the (23, 12) Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR = 0b101011100011


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - 11)
    return word


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of each bit of a 23-bit word, and the bits to flip for each remainder."""
    bits = np.array([_remainder(1 << i) for i in range(23)], np.uint32)
    flips = np.zeros(1 << 11, np.uint32)
    for size in (1, 2, 3):
        for places in combinations(range(23), size):
            remainder = 0
            for i in places:
                remainder ^= int(bits[i])
            flips[remainder] = sum(1 << i for i in places)
    return bits, flips


_BIT_REMAINDERS, _FLIPS = _golay_tables()


def nearest_codewords(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Golay indices (12 bits) of 23-bit ``parts`` and of their one-bit neighbours.

    Returns the index of each part, and an array of 24 columns with the indices
    of the part and its neighbours, where repeated ones are -1.
    """
    parts = parts.astype(np.uint32)
    remainder = np.zeros(len(parts), np.uint32)
    for i, value in enumerate(_BIT_REMAINDERS):
        remainder ^= (parts >> np.uint32(i) & np.uint32(1)) * value
    own = (parts ^ _FLIPS[remainder]) >> np.uint32(11)
    near = np.empty((len(parts), 24), np.int64)
    near[:, 0] = own
    for i, value in enumerate(_BIT_REMAINDERS):
        near[:, i + 1] = (parts ^ np.uint32(1 << i) ^ _FLIPS[remainder ^ value]) >> np.uint32(11)
    near.sort(axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    return own.astype(np.int64), near


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(key, fingerprint)`` pairs; fingerprints up to three bits apart have a key in common."""
    bits = fingerprints.astype(np.uint64)
    a, b = (bits & np.uint64(0x7FFFFF)).astype(np.int64), (bits >> np.uint64(23) & np.uint64(0x7FFFFF)).astype(np.int64)
    rest = (bits >> np.uint64(46)).astype(np.int64)
    own_a, near_a = nearest_codewords(a)
    own_b, near_b = nearest_codewords(b)
    keys, owners = [], []

    def emit(kind: int, beside: np.ndarray, near: np.ndarray) -> None:
        rows, columns = np.nonzero(near >= 0)
        keys.append((kind << 56) + (beside[rows] << 12) + near[rows, columns])
        owners.append(fingerprints[rows])

    emit(0, rest, near_a)
    emit(1, rest, near_b)
    emit(2, a, near_b)
    emit(3, b, near_a)
    for kind, half in ((4, rest & 511), (5, rest >> 9)):
        emit(kind, own_a << 9 | half, near_b)
        rows, columns = np.nonzero((near_a >= 0) & (near_a != own_a[:, None]))
        keys.append((kind << 56) + ((near_a[rows, columns] << 9 | half[rows]) << 12) + own_b[rows])
        owners.append(fingerprints[rows])
    return np.concatenate(keys), np.concatenate(owners)


def fingerprints_of(texts: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text over its lower-cased word shingles, repeats included; 0 without words."""
    hashes, counts = [], []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        words = text.lower().split()
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
        starts = [0, *(ends[:-size] + 1).tolist()] if len(words) > size else [0][:len(words)]
        stops = ends[size - 1:].tolist() if len(words) > size else [len(joined)][:len(words)]
        hashes.extend([digest(joined[i:j], HASH_SEED) for i, j in zip(starts, stops)])
        counts.append(len(starts))
    out, counts = np.zeros(len(texts), np.uint64), np.array(counts, np.int64)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        firsts = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
        votes = np.add.reduceat(bits, firsts, axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * votes > counts[full, None], axis=1).view(">u8").ravel()
    return out.view(np.int64)


def _fingerprints(docs: DataFrame, size: int) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("doc_key"),
                 pa.array(fingerprints_of(text_bytes(batch, "text"), size))],
                names=["doc_id", "doc_key", "fingerprint"])

    return (bounded(docs).select("doc_id", row_key().alias("doc_key"), "text")
            .mapInArrow(compute, "doc_id bigint, doc_key bigint, fingerprint bigint"))


def _links_within(group: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is connected within the group, one per further fingerprint."""
    links, left = [], np.unique(group)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = np.bitwise_count((left ^ node).view(np.uint64)) <= max_bits
            found, left = left[near], left[~near]
            links.extend((int(node), int(x)) for x in found)
            queue.extend(found)
    return links


def _linked(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: enough links between distinct fingerprints to connect all that are within reach."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for start in range(0, len(values), 2048):
                keys, owners = golay_keys(values[start:start + 2048])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(owners)], names=["key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by key; a group that runs over a batch's end waits for the next."""
        held = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in batches:
            keys = np.concatenate([held[0], batch.column(0).to_numpy()])
            values = np.concatenate([held[1], batch.column(1).to_numpy()])
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            held = (keys[cut:], values[cut:])
            yield _group_links(keys[:cut], values[:cut], max_bits)
        yield _group_links(*held, max_bits)

    keyed = fingerprints.mapInArrow(emit, "key bigint, fingerprint bigint")
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(compare, "a bigint, b bigint").distinct())


def _group_links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within each run of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(keys)))
    twos = starts[sizes == 2]
    near = twos[np.bitwise_count((values[twos] ^ values[twos + 1]).view(np.uint64)) <= max_bits]
    a, b = [values[near]], [values[near + 1]]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        if links := _links_within(values[start:start + size], max_bits):
            pairs = np.array(links, np.int64)
            a.append(pairs[:, 0])
            b.append(pairs[:, 1])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``max_bits`` may be up to 3, which is what the keys guarantee.  Texts
    without words have fingerprint 0.  Returns one row per row of ``docs``:
    ``doc_id, doc_key, fingerprint, component_id`` (the group's smallest
    ``doc_id``) and ``component_key`` (the key of the row that represents the group).
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    prints = staged(_fingerprints(docs, shingle_words), "fingerprints")
    head = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "doc_key")).alias("head")
    distinct = staged(prints.groupBy("fingerprint").agg(head), "distinct_fingerprints")
    roots = components(_linked(distinct.select("fingerprint"), max_bits))
    rooted = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "head", F.coalesce("root", "fingerprint").alias("root")))
    heads = rooted.groupBy("root").agg(F.min("head").alias("first"))
    groups = staged(rooted.join(heads, "root").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"),
        F.col("first.doc_key").alias("component_key")), "fingerprint_groups")
    return prints.join(groups, "fingerprint").select(
        "doc_id", "doc_key", "fingerprint", "component_id", "component_key")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that with the smallest ``doc_id``.

    Of rows that repeat the same id and text one stays too.  Columns are unchanged.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    keys = staged(groups.groupBy("doc_id", "doc_key").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("doc_key") != F.col("component_key")).alias("extra"))
        .where("extra or rows > 1"), "group_extras")
    repeated = matched_rows(docs, keys.where("not extra"), "left_semi").dropDuplicates(["doc_id", "text"])
    return matched_rows(docs, keys, "left_anti").unionByName(repeated)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of the folder."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
