"""Removal of repeated lines across documents, up to one changed word or character.

Two lines are the same when their words are the same.  Lines of at least
``FUZZY_WORDS`` words are also repeats when one word was added, dropped or
replaced, and shorter lines when one character was; the longer of two lines
decides which holds.  What follows says words, but holds for the characters of
short lines too.  Candidates come from deletion neighbourhoods: every line is emitted
once whole and once per word left out, as hashed keys, and lines within one
word edit share a key.  Lines that differ in the same word form one group, so
none is compared with all others: one comparison with the group's earliest
line verifies the word edit distance.
A line goes exactly if an earlier line that stays is that near: where each of a
chain of lines differs a little from the one before, text is not lost bit by bit.

Only lines that could have such a partner emit their neighbourhood: with one
edit, either the first or the last half of the words is untouched, so a line
that shares neither half with any other line has no partner.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BooleanType, StructType

from storelens.llm.batches import bounded, row_key, slices, staged, text_bytes
from storelens.sources.tables import read_table

#: Edits are counted in words from so many words on, and in characters below.
FUZZY_WORDS = 8
#: Lines of fewer words and characters repeat only when equal: one character is more than a tenth of them.
FUZZY_CHARS = 10
#: So many keys of a line go into one row, however long the line is.
ROW_KEYS = 1 << 16
#: So many keys go into one Arrow batch, give or take a line.
BATCH_KEYS = 1 << 19

#: Base of the keys of edited lines, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))

_PLACE = {"doc_id": pa.int64(), "doc_key": pa.int64(), "line": pa.int32()}
_OCCURRENCE = _PLACE | {"line_hash": pa.int64(), "halves": pa.list_(pa.int64())}
_CANDIDATE = _PLACE | {"words": pa.binary(), "whole": pa.list_(pa.int64()), "shorter": pa.list_(pa.int64()),
                       "replaced": pa.list_(pa.int64())}


def _ddl(columns: dict[str, pa.DataType]) -> StructType:
    """The Spark schema of these Arrow columns."""
    return from_arrow_schema(pa.schema(list(columns.items())))


def _hash(data: bytes, seed: int = 0) -> int:
    """Signed 64-bit XXH3 of the data."""
    value = xxhash.xxh3_64_intdigest(data, seed)
    return value - (1 << 64) if value >> 63 else value


def _spellings(words: list[bytes]) -> list[tuple[list[bytes] | str, bool]]:
    """The line in words, in characters or in both: whatever its edits are counted in.

    The longer of two lines decides what that is.  So a line just too short to
    be edited itself is spelled too, with a false flag, for lines one longer.
    """
    spellings = [(words, len(words) >= FUZZY_WORDS)] if len(words) >= FUZZY_WORDS - 1 else []
    if len(words) < FUZZY_WORDS:
        text = b" ".join(words).decode()
        if len(text) >= FUZZY_CHARS - 1:
            spellings.append((text, len(text) >= FUZZY_CHARS))
    return spellings


def _halves(words: list[bytes] | str) -> list[int]:
    """Keys of the untouched half that this line would share with one a word apart.

    The half's length follows the shorter of two lines, so a line also emits
    the keys it would share with a line one word shorter.
    """
    n = len(words)
    joined = str.encode if isinstance(words, str) else b" ".join
    keys = []
    for size in {n // 2, (n - 1) // 2}:
        keys += [_hash(joined(words[:size]), 2 * size), _hash(joined(words[n - size:]), 2 * size + 1)]
    return keys


def _edit_keys(words: list[bytes] | str) -> tuple[int, np.ndarray, np.ndarray]:
    """The key of the line, its keys with each word left out, and the latter made specific to the place.

    A key is the sum of the words' hashes, each times a power of the base, so
    leaving a word out takes one step and the whole line as many as it has words.
    """
    if isinstance(words, str):
        hashes = np.frombuffer(words.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes *= np.uint64(factor)
            hashes ^= hashes >> np.uint64(31)
    else:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    terms = hashes * np.cumprod(np.full(len(hashes), _BASE, np.uint64))
    ends = np.cumsum(terms)
    shorter = ends - terms + (ends[-1] - ends) * _INVERSE
    places = np.arange(1, len(hashes) + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    replaced = (shorter ^ places) * np.uint64(0xA0761D6478BD642F)
    return int(ends.view(np.int64)[-1]), shorter.view(np.int64), replaced.view(np.int64)


def within_one_edit(a: Sequence, b: Sequence) -> bool:
    """Whether one added, dropped or replaced word turns ``a`` into ``b`` (or they are equal)."""
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    if len(a) == len(b):
        return a[start + 1:] == b[start + 1:]
    return a[start + 1:] == b[start:] if len(a) > len(b) else a[start:] == b[start + 1:]


def near_lines(a: bytes, b: bytes) -> bool:
    """Whether two lines are at most one edit apart, counted as the longer of them asks for."""
    words = a.split(), b.split()
    if max(map(len, words)) >= FUZZY_WORDS:
        return within_one_edit(*words)
    texts = [b" ".join(w).decode() for w in words]
    return texts[0] == texts[1] or max(map(len, texts)) >= FUZZY_CHARS and within_one_edit(*texts)


def _occurrences(docs: DataFrame) -> DataFrame:
    """One row per line with words: where it stands, its hash and its half keys."""
    def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, keys = batch.column("doc_id").to_pylist(), batch.column("doc_key").to_pylist()
            out = tuple([] for _ in _OCCURRENCE)
            for doc_id, key, text in zip(ids, keys, text_bytes(batch, "text")):
                for number, line in enumerate(text.split(b"\n")):
                    words = line.split()
                    if words:
                        halves = [half for units, _ in _spellings(words) for half in _halves(units)]
                        values = (doc_id, key, number, _hash(b" ".join(words)), halves)
                        for column, value in zip(out, values):
                            column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, _OCCURRENCE.values())],
                                             names=list(_OCCURRENCE))

    return bounded(docs).select("doc_id", row_key().alias("doc_key"), "text").mapInArrow(lines_of, _ddl(_OCCURRENCE))


def _neighbourhoods(marked: DataFrame) -> DataFrame:
    """For each chosen line of each document: its words, and the keys it shares with near lines.

    ``whole`` has the keys of the line itself, ``shorter`` has the keys of the
    line with one word left out, and ``replaced`` has those keys made specific
    to the place of that word.  Lines with a common ``replaced`` key differ in
    that one word; a line with a ``whole`` key among another's ``shorter``
    keys lacks one of its words.  Long lines take several rows, of which only
    the first has the words.
    """
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(_CANDIDATE)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _CANDIDATE.values())],
                                          names=list(_CANDIDATE))

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows, size = [], 0
            ids, keys = batch.column("doc_id").to_pylist(), batch.column("doc_key").to_pylist()
            for doc_id, key, text, chosen in zip(ids, keys, text_bytes(batch, "text"),
                                                 batch.column("chosen").to_pylist()):
                lines = text.split(b"\n")
                for number in chosen:
                    words = lines[number].split()
                    wholes, shorter, replaced = [], np.empty(0, np.int64), np.empty(0, np.int64)
                    for units, edited in _spellings(words):
                        whole, *edits = _edit_keys(units)
                        wholes.append(whole)
                        if edited:
                            shorter, replaced = np.unique(edits[0]), edits[1]
                    rows.append((doc_id, key, number, b" ".join(words), wholes, shorter[:ROW_KEYS], replaced[:ROW_KEYS]))
                    for start in range(ROW_KEYS, len(replaced), ROW_KEYS):
                        rows.append((doc_id, key, number, None, [], shorter[start:start + ROW_KEYS],
                                     replaced[start:start + ROW_KEYS]))
                    size += len(replaced)
                    if size > BATCH_KEYS:
                        yield batch_of(rows)
                        rows, size = [], 0
            yield batch_of(rows)

    return marked.select("doc_id", "doc_key", "text", "chosen").mapInArrow(variants, _ddl(_CANDIDATE))


def _possible_partners(lines: DataFrame) -> DataFrame:
    """Lines that share an untouched half with a different line, listed per document."""
    halves = lines.select("place", "line_hash", F.explode("halves").alias("half"))
    shared = (halves.groupBy("half").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b"))
              .where("a <> b").select("half"))
    return (halves.join(shared, "half", "left_semi").select("place.*").distinct()
            .groupBy("doc_key").agg(F.collect_list("line").alias("chosen")))


def _near_repeats(candidates: DataFrame) -> DataFrame:
    """``doc_key, line`` of candidate lines one word edit away from an earlier line that stays."""
    place = F.struct("doc_id", "doc_key", "line")
    rows = candidates.select(place.alias("place"), "whole", "shorter", "replaced")
    emitted = (rows.select("place", F.lit("r").alias("kind"), F.explode("replaced").alias("key"))
               .union(rows.select("place", F.lit("s"), F.explode("shorter")))
               .union(rows.select("place", F.lit("w"), F.explode("whole"))))
    # most keys belong to one line: counting them first leaves few places to compare
    shared = staged(emitted.groupBy("key").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in "rsw"])
                    .where("r > 1 or (s > 0 and w > 0)").select("key"), "line_shared_keys")
    meeting = staged(emitted.join(shared, "key", "left_semi"), "line_meetings")
    first = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("place"))).alias(kind)
    heads = meeting.groupBy("key").agg(first("r"), first("w"))
    # lines that differ in one word are all near each other; lines that lack a word are near the whole one only
    lacks = F.col("kind") == "s"
    pairs = (meeting.where("kind <> 'w'").join(heads, "key")
             .select("place", F.when(lacks, F.col("w")).otherwise(F.col("r")).alias("other"),
                     F.struct("key", F.when(lacks, F.col("place")).alias("shorter")).alias("group"))
             .where("place <> other"))
    words = rows_words(candidates)
    near = (pairs.join(words.toDF("place", "a"), "place").join(words.toDF("other", "b"), "other")
            .where(_verified("a", "b")).select("group", F.explode(F.array("place", "other")).alias("place")))
    return _near_kept_lines(near).select("place.doc_key", "place.line")


def _near_kept_lines(members: DataFrame) -> DataFrame:
    """The ``place`` of every line that shares a ``group`` with an earlier line that stays.

    All lines of a group are near each other.  A line that is the earliest in
    all its groups stays, so the others in them go.  Lines that go leave their
    other groups too, which may make another line the earliest there.  That
    repeats until no group is left; few lines need more than one turn.
    """
    members, gone = staged(members, "line_groups"), []
    while not gone or not members.isEmpty():
        heads = (members.groupBy("group").agg(F.min("place").alias("head"), F.max("place").alias("last"))
                 .where("head <> last").select("group", "head"))
        led = staged(members.join(heads, "group"), "line_group_heads")
        stay = led.groupBy("place").agg(F.bool_and(F.expr("place = head")).alias("stays")).where("stays").select("place")
        stay = staged(stay.toDF("head"), "lines_kept")
        gone.append(staged(led.where("place <> head").join(stay, "head", "left_semi").select("place").distinct(),
                           "lines_near_kept"))
        members = staged(led.join(stay, "head", "left_anti").join(gone[-1], "place", "left_anti")
                         .select("group", "place"), "line_groups")
    return reduce(DataFrame.union, gone)


def rows_words(candidates: DataFrame) -> DataFrame:
    """Place and words of each candidate line."""
    return candidates.where("words IS NOT NULL").select(F.struct("doc_id", "doc_key", "line").alias("place"), "words")


@F.arrow_udf(BooleanType())
def _verified(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([near_lines(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.bool_())


def find_repeats(docs: DataFrame) -> DataFrame:
    """Lines of ``docs`` that repeat an earlier line that stays, listed per document row.

    Earlier means a smaller ``doc_id`` (none comes first), then a higher place
    in the document.  Rows with the same id and text count as one document.
    Returns ``doc_key, repeats`` (line numbers from 0).
    """
    lines = staged(_occurrences(docs), "line_occurrences")
    place = F.struct("doc_id", "doc_key", "line")
    firsts = staged(lines.groupBy("line_hash")
                    .agg(F.min(F.struct("doc_id", "doc_key", "line", "halves")).alias("head"), F.count(F.lit(1)).alias("n"))
                    .select("line_hash", F.struct("head.doc_id", "head.doc_key", "head.line").alias("place"),
                            "head.halves", "n"), "line_firsts")
    exact = (lines.withColumn("place", place)
             .join(firsts.where("n > 1").select("line_hash", F.col("place").alias("first")), "line_hash")
             .where("place <> first").select("doc_key", "line"))
    chosen = _possible_partners(firsts)
    marked = (docs.select("doc_id", row_key().alias("doc_key"), "text")
              .join(chosen.hint("shuffle_hash"), "doc_key"))
    near = _near_repeats(staged(_neighbourhoods(marked), "line_neighbourhoods"))
    return exact.union(near).groupBy("doc_key").agg(F.collect_set("line").alias("repeats"))


def _without(lines: str, repeats: str):
    """The lines whose number is not listed, joined again."""
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce(repeats, F.array().cast("array<int>")))
    return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; other columns and all rows stay.

    A document made only of repeats keeps an empty text; a null text stays
    null.  ``n_chars``, where there is such a column, follows the new text.
    """
    repeats = staged(find_repeats(docs), "line_repeats").select(F.col("doc_key").alias("_key"), "repeats")
    joined = (docs.select(F.struct("*").alias("_row"), row_key().alias("_doc_key"))
              .join(repeats.hint("shuffle_hash"), F.col("_doc_key") == F.col("_key"), "left"))
    text = F.when(F.col("repeats").isNull(), F.col("_row.text")).otherwise(
        _without(F.split("_row.text", "\n"), F.col("repeats")))
    out = joined.select("_row", text.alias("_text"))
    changed = {"text": F.col("_text"), "n_chars": F.length("_text").cast("bigint")}
    return out.select([changed.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder without its repeated lines: ``doc_id, text, n_chars``."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text", "n_chars"))
