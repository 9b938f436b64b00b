"""Finding benchmark items inside documents, up to a share of changed characters.

An item may differ from a passage in a number of character edits that follows
its length.  Cut into one more piece than that, at least one piece must occur
unchanged (pigeonhole), so all pieces are searched at once with an
Aho-Corasick automaton, and around each hit the smallest edit distance is
computed with Myers' bit-parallel algorithm.

Short items allow no edits and match only as whole words.  They are reported
with their length, as a match may be chance.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.batches import bounded, matched_rows, row_key, slices, staged
from storelens.sources.tables import read_table

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 20
#: Items with fewer characters are too short to tell copying from chance; they match only as whole words.
MIN_CHARS = 20
#: Items are searched in blocks of about this many characters, which bounds what is sent to tasks.
BLOCK_CHARS = 4_000_000

_MATCH = "doc_id bigint, doc_key bigint, item_id bigint, edits int, allowed_edits int, item_chars int"
#: A place inside a word; Thai, Chinese, Japanese and their like put no spaces between words.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_INSIDE_WORD = re.compile(f"(?<=[^\\W{_UNSPACED}])(?=[^\\W{_UNSPACED}])")


def normalised(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def allowed_edits(item: str) -> int:
    return len(item) // CHARS_PER_EDIT


def pieces(item: str) -> list[tuple[int, str]]:
    """The item cut into one more piece than edits are allowed, with each piece's offset."""
    count = allowed_edits(item) + 1
    cuts = [len(item) * i // count for i in range(count + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def fewest_edits(item: str, text: str) -> int:
    """Smallest edit distance between the item and any part of the text (Myers, bit-parallel)."""
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, score = full, 0, len(item)
    best = score
    for c in text:
        equal = places.get(c, 0)
        vertical = equal | falls
        horizontal = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | ~(horizontal | rises), rises & horizontal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            best = min(best, score)
        up, down = up << 1, down << 1
        rises = (down | ~(vertical | up)) & full
        falls = up & vertical & full
    return best


def matches(text: str, items: list[tuple[int, str]], automaton: ahocorasick.Automaton) -> dict[int, int]:
    """Fewest edits for each item (by its number in ``items``) found in the normalised text."""
    windows: dict[int, list[list[int]]] = defaultdict(list)
    best = {}
    for end, found in automaton.iter(text):
        for number, offset, size in found:
            item = items[number][1]
            if len(item) < MIN_CHARS:
                if not (_INSIDE_WORD.match(text, end + 1 - size) or _INSIDE_WORD.match(text, end + 1)):
                    best[number] = 0
                continue
            slack = allowed_edits(item)
            start = max(0, end + 1 - size - offset - slack)
            stop = end + 1 - size - offset + len(item) + slack
            spans = windows[number]
            if spans and start <= spans[-1][1]:
                spans[-1] = [min(start, spans[-1][0]), max(stop, spans[-1][1])]
            else:
                spans.append([start, stop])
    for number, spans in windows.items():
        item = items[number][1]
        edits = min(0 if item in (part := text[a:b]) else fewest_edits(item, part) for a, b in spans)
        if edits <= allowed_edits(item):
            best[number] = edits
    return best


def _search(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    """Matches of these items in every document."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        found = defaultdict(list)
        for number, (_, item) in enumerate(items):
            for offset, piece in pieces(item):
                found[piece].append((number, offset, len(piece)))
        automaton = ahocorasick.Automaton()
        for piece, owners in found.items():
            automaton.add_word(piece, owners)
        automaton.make_automaton()
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "doc_key", "text"))):
                for number, edits in matches(normalised(text), items, automaton).items():
                    item_id, item = items[number]
                    rows.append((doc_id, key, item_id, edits, allowed_edits(item), len(item)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6,
                                                [pa.int64()] * 3 + [pa.int32()] * 3)],
                names=["doc_id", "doc_key", "item_id", "edits", "allowed_edits", "item_chars"])

    return bounded(docs).select("doc_id", row_key().alias("doc_key"), "text").mapInArrow(search, _MATCH)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that occur in documents: ``doc_id, doc_key, item_id, edits, allowed_edits, item_chars``.

    Upper and lower case and kinds of white space count as equal.  Null and
    empty items match nothing; items repeated under several ids are each reported.
    """
    items = benchmark.where(F.length("text") > 0).select("item_id", "text").distinct()
    blocks = 1 + int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for number in range(blocks):
        part = [(i, t) for i, t in ((r[0], normalised(r[1])) for r in items.where(block == number).toLocalIterator())
                if t]
        rows = _search(docs, part) if part else docs.sparkSession.createDataFrame([], _MATCH)
        found = rows if found is None else found.union(rows)
    return found


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item occurs, with their columns unchanged."""
    leaks = staged(find_items(docs, benchmark).select("doc_id", "doc_key").distinct(), "benchmark_leaks")
    return matched_rows(docs, leaks, "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder that holds a benchmark item, with the item: one row per pair."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("doc_key")
