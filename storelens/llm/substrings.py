"""Removal of byte strings that occur more than once, by sorted suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
anywhere else.  Sorting all suffixes would show every such string next to its
twin, but nearly all suffixes have none.  So suffixes are bundled first:

1. Every window of ``LENGTH`` bytes has an anchor, the place of the smallest
   hash of ``ANCHOR`` bytes in it.  Neighbouring windows mostly share one and
   form a stretch.  Equal windows have equal anchors, so a stretch whose anchor
   text occurs nowhere else holds nothing that repeats.
2. A stretch that occurs again as a whole repeats entirely.
3. What is left has its anchor in common with stretches that differ from it.
   Stretches meet by anchor, in cells of about ``CELL`` of them.  A task sorts
   the suffixes of its cells; neighbours with ``LENGTH`` bytes in common repeat
   each other.
4. An anchor at the end of a passage that many documents quote fills many cells.
   Each cell keeps one of every set of equal suffixes and sends them on as sorted,
   front-coded runs: the length of the prefix shared with the suffix before, and
   the rest.  The runs of all cells are combined with a loser tree, which takes
   over the known prefixes and only compares bytes beyond them.  Equal suffixes
   have their anchor at the same offset, so runs are dealt out by offset, and by a
   hash of the suffix where one offset alone would fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from storelens.llm.batches import bounded, row_key, slices, staged, text_bytes
from storelens.sources.tables import read_table

#: Strings of so many bytes are removed when they repeat.
LENGTH = 200
#: Bytes of text that anchor a stretch; a power of two.
ANCHOR = 64
#: Longer texts are searched in pieces that overlap by ``LENGTH`` - 1 bytes.
PIECE = 4 << 20
#: About so many differing stretches of one anchor are sorted together.
CELL = 512
#: Bytes of stretches whose suffixes are sorted at once; each takes up to ``LENGTH`` times its windows.
RUN_BYTES = 1 << 19

_STRETCH = {"doc_key": pa.int64(), "start": pa.int64(), "windows": pa.int32(), "anchor": pa.int64(), "content": pa.int64()}
_CUT = {"anchor": pa.int64(), "cell": pa.int64(), "cells": pa.int64(), "doc_key": pa.int64(), "start": pa.int64(),
        "stretch": pa.binary()}
_RUN = {"anchor": pa.int64(), "part": pa.int64(), "shared": pa.binary(), "rest": pa.binary(), "places": pa.binary()}
_SPAN = {"doc_key": pa.int64(), "start": pa.int64(), "stop": pa.int64()}
_RESULT = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
           "kept": pa.binary()}
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Windows that can share an anchor, one for each offset.
_OFFSETS = LENGTH - ANCHOR + 1


def _signed_hash(data: bytes) -> int:
    value = xxhash.xxh3_64_intdigest(data)
    return value - (1 << 64) if value >> 63 else value


def _batch(columns: dict[str, pa.DataType], values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values())], names=list(columns))


def _schema(columns: dict[str, pa.DataType]):
    return from_arrow_schema(pa.schema(list(columns.items())))


def stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, and anchor place of each stretch of a text of at most ``PIECE`` bytes."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    order = _BYTE_VALUES[np.frombuffer(data, np.uint8)]
    reach = 1
    while reach < ANCHOR:  # hash of 2n bytes from those of n bytes
        order = order[:-reach] * np.uint64(0x9E3779B97F4A7C15 + 2 * reach) + order[reach:]
        reach *= 2
    order ^= order >> np.uint64(29)
    order *= np.uint64(0xBF58476D1CE4E5B9)
    places = np.uint64((1 << 24) - 1)
    order = order & ~places | np.arange(len(order), dtype=np.uint64)  # ties go to the first place
    width, reach = LENGTH - ANCHOR + 1, 1
    while reach * 2 <= width:
        order = np.minimum(order[:-reach], order[reach:])
        reach *= 2
    order = np.minimum(order[:len(order) - (width - reach)], order[width - reach:])
    anchors = (order & places).astype(np.int64)
    firsts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    return firsts, np.diff(np.append(firsts, len(anchors))), anchors[firsts]


def _stretches(docs: DataFrame) -> DataFrame:
    """One row per stretch of every document, with hashes of its anchor and of its whole content."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = tuple([] for _ in _STRETCH)
            for key, text in zip(batch.column("doc_key").to_pylist(), text_bytes(batch, "text")):
                for offset in range(0, max(1, len(text) - LENGTH + 1), PIECE - LENGTH + 1):
                    data = text[offset:offset + PIECE]
                    starts, windows, anchors = stretches(data)
                    stops = (starts + windows + LENGTH - 1).tolist()
                    values = (np.full(len(starts), key), starts + offset, windows,
                              [_signed_hash(data[a:a + ANCHOR]) for a in anchors.tolist()],
                              [_signed_hash(data[a:b]) for a, b in zip(starts.tolist(), stops)])
                    for column, value in zip(out, values):
                        column.append(np.asarray(value, np.int64))
            yield _batch(_STRETCH, [np.concatenate(c) for c in out])

    return docs.mapInArrow(find, _schema(_STRETCH))


def _common(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix, of which ``start`` bytes are known."""
    step = 32
    while True:
        x, y = a[start:start + step], b[start:start + step]
        if x != y:
            size = min(len(x), len(y))
            differing = int.from_bytes(x[:size]) ^ int.from_bytes(y[:size])
            return start + size - (differing.bit_length() + 7) // 8
        if len(x) < step:
            return start + len(x)
        start, step = start + step, 2 * step


def merge_runs(runs: list[list[bytes]], known: list[list[int]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs; yields (run, place in run, bytes in common with the string before).

    ``known`` has, for every string, the bytes in common with the one before it
    in its own run.  Each run's next string is kept with the length of the prefix it shares with
    the last output.  Of two candidates the one that shares more comes first;
    bytes are compared only where both share the same, and only beyond that.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads = [run[0] if run else b"" for run in runs] + [b""] * (size - len(runs))
    shared = [0 if run else -1 for run in runs] + [-1] * (size - len(runs))
    places = [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        x, y = heads[a], heads[b]
        common = _common(x, y, shared[a])
        if x[common:common + 1] <= y[common:common + 1]:
            shared[b] = common
            return a, b
        shared[a] = common
        return b, a

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while shared[best] >= 0:
        place = places[best]
        yield best, place, shared[best]
        place += 1
        if place < len(runs[best]):
            shared[best] = known[best][place]
            heads[best], places[best] = runs[best][place], place
        else:
            shared[best] = -1
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _cut(listed: DataFrame) -> DataFrame:
    """The listed stretches of each document, one row each with its bytes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for key, text, places in zip(batch.column("doc_key").to_pylist(), text_bytes(batch, "text"),
                                         batch.column("places").to_pylist()):
                for p in places:
                    stop = p["start"] + p["windows"] + LENGTH - 1
                    rows.append((p["anchor"], p["cell"], p["cells"], key, p["start"], text[p["start"]:stop]))
            yield _batch(_CUT, zip(*rows) if rows else [[]] * len(_CUT))

    return listed.mapInArrow(cut, _schema(_CUT))


def _spans(keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document key, start and stop of the bytes covered by these windows; windows that touch make one span."""
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    breaks = np.flatnonzero((keys[1:] != keys[:-1]) | (starts[1:] > starts[:-1] + LENGTH)) + 1
    firsts = np.concatenate([[0], breaks]).astype(np.int64)[:len(keys)]
    lasts = np.concatenate([breaks - 1, [len(keys) - 1]]).astype(np.int64)[:len(keys)]
    return keys[firsts], starts[firsts], starts[lasts] + LENGTH


def _anchor_place(stretch: bytes, anchor: int) -> int:
    """Where the stretch's anchor text stands in it: at its first occurrence."""
    return next(i for i in range(len(stretch)) if _signed_hash(stretch[i:i + ANCHOR]) == anchor)


def _front_coded(windows: np.ndarray, anchors: np.ndarray, parts: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One run for each anchor and part, from windows (rows of bytes) in sorted order."""
    order = np.lexsort((parts, anchors))  # keeps the order within a part
    windows, anchors, parts, places = windows[order], anchors[order], parts[order], places[order]
    firsts = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (parts[1:] != parts[:-1])]))
    shared = np.zeros(len(windows), np.uint8)
    shared[1:] = (windows[1:] != windows[:-1]).argmax(axis=1)
    shared[firsts] = 0
    rest = windows[np.arange(LENGTH) >= shared[:, None]].tobytes()
    ends = np.concatenate([[0], np.cumsum(LENGTH - shared.astype(np.int64))])
    bounds = list(zip(firsts.tolist(), [*firsts[1:].tolist(), len(windows)]))
    return _batch(_RUN, [anchors[firsts], parts[firsts], [shared[a:b].tobytes() for a, b in bounds],
                         [rest[ends[a]:ends[b]] for a, b in bounds], [places[a:b].tobytes() for a, b in bounds]])


def _sorted_cells(rows: list[tuple]) -> tuple[tuple, pa.RecordBatch | None]:
    """Spans that repeat among whole cells of stretches, and runs of what may repeat in other cells."""
    anchors, _, cells, keys, starts, texts = zip(*rows)
    cells, keys, starts = (np.array(c, np.int64) for c in (cells, keys, starts))
    sizes = np.array([len(t) for t in texts])
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    data = np.frombuffer(b"".join(texts), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[(np.cumsum(sizes) - sizes)[owner] + within]
    strings = windows.view(f"S{LENGTH}").ravel()
    order = np.argsort(strings)
    strings = strings[order]
    same = strings[1:] == strings[:-1]
    again, before = np.append(same, False), np.insert(same, 0, False)
    owner, within = owner[order], within[order]
    repeated = again | before
    spans = _spans(keys[owner[repeated]], (starts[owner] + within)[repeated])
    leaving = np.flatnonzero((cells[owner] > 1) & ~before)
    if not len(leaving):
        return spans, None
    windows, owner, within = windows[order[leaving]], owner[leaving], within[leaving]
    anchor_places = np.zeros(len(texts), np.int64)
    for i in np.unique(owner).tolist():
        anchor_places[i] = _anchor_place(texts[i], anchors[i])
    hashes = (windows.view(np.uint64) * _BYTE_VALUES[:LENGTH // 8]).sum(axis=1) >> np.uint64(33)
    parts = ((anchor_places[owner] - within) * np.minimum(cells[owner], _OFFSETS) // _OFFSETS
             + _OFFSETS * (hashes.astype(np.int64) % -(-cells[owner] // _OFFSETS)))
    # the spans above already have the places of a window that repeats in its own cell
    places = np.stack([keys[owner], np.where(again[leaving], -1, starts[owner] + within)], axis=1)
    return spans, _front_coded(windows, np.array(anchors, np.int64)[owner], parts, places)


def _runs(stretches: DataFrame) -> DataFrame:
    """Spans that repeat within cells (``doc_key, start, stop``) and, in rows of their own, runs for other cells."""
    columns = _SPAN | _RUN

    def rows_of(spans, runs: pa.RecordBatch | None) -> Iterator[pa.RecordBatch]:
        yield _batch(columns, [*spans, *[pa.nulls(len(spans[0]), t) for t in _RUN.values()]])
        if runs is not None:
            yield _batch(columns, [*[pa.nulls(len(runs), t) for t in _SPAN.values()], *runs.columns])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by anchor and cell."""
        held, total = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if total > RUN_BYTES and row[:2] != held[-1][:2]:
                    yield from rows_of(*_sorted_cells(held))
                    held, total = [], 0
                held.append(row)
                total += len(row[-1])
        if held:
            yield from rows_of(*_sorted_cells(held))

    return (stretches.repartition("anchor", "cell").sortWithinPartitions("anchor", "cell")
            .mapInArrow(sort, _schema(columns)))


def _decoded(shared: bytes, rest: bytes) -> list[bytes]:
    """The windows of a front-coded run."""
    out, text, at = [], b"", 0
    for n in shared:
        text = text[:n] + rest[at:at + LENGTH - n]
        at += LENGTH - n
        out.append(text)
    return out


def _repeats_among(runs: list[tuple[bytes, bytes, bytes]]) -> tuple:
    """Spans of windows that occur in more than one of the runs."""
    places = [np.frombuffer(p, np.int64).reshape(-1, 2).tolist() for _, _, p in runs]
    found, before = [], None
    for run, place, common in merge_runs([_decoded(shared, rest) for shared, rest, _ in runs], [r[0] for r in runs]):
        here = places[run][place]
        if common == LENGTH:
            found += [before, here]
        before = here
    found = np.array([p for p in found if p[1] >= 0], np.int64).reshape(-1, 2)
    return _spans(found[:, 0], found[:, 1])


def _merged(runs: DataFrame) -> DataFrame:
    """``doc_key, start, stop`` of windows that repeat across cells."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by anchor and part."""
        group, held = None, []
        for batch in batches:
            for anchor, part, *run in zip(*(c.to_pylist() for c in batch.columns)):
                if (anchor, part) != group:
                    if len(held) > 1:
                        yield _batch(_SPAN, _repeats_among(held))
                    group, held = (anchor, part), []
                held.append(run)
        if len(held) > 1:
            yield _batch(_SPAN, _repeats_among(held))

    return (runs.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
            .mapInArrow(merge, _schema(_SPAN)))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_key, start, stop``: spans of bytes to remove from ``docs (doc_key, text)``; they may overlap."""
    rows = staged(_stretches(docs), "stretches")
    # staged, so that Spark can split the rows of a frequent anchor when it joins them
    common = staged(rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"),
                    "common_anchors")
    shared = staged(rows.join(common, "anchor"), "shared_stretches")
    counts = shared.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_key", "start", "windows")).alias("place"))
    counts = staged(counts, "distinct_stretches")
    whole = (shared.join(counts.where("n > 1").select("anchor", "content"), ["anchor", "content"])
             .select("doc_key", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("stop")))
    kinds = staged(counts.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "anchor_kinds")
    cells = F.ceil(F.col("kinds") / CELL)
    places = (counts.join(kinds, "anchor").groupBy("place.doc_key").agg(F.collect_list(F.struct(
        "anchor", F.pmod("content", cells).alias("cell"), cells.alias("cells"), "place.start", "place.windows"))
        .alias("places")))
    listed = docs.join(places.hint("shuffle_hash"), "doc_key").select("doc_key", "text", "places")
    sorted_cells = staged(_runs(_cut(listed)), "suffix_runs")
    return (whole.union(sorted_cells.where("anchor is null").select(*_SPAN))
            .union(_merged(sorted_cells.where("anchor is not null").select(*_RUN))))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take out of every text of ``docs`` the bytes that lie in repeated strings of ``LENGTH`` bytes.

    Texts are taken as UTF-8 bytes, a null text as empty; strings do not run
    from one document into the next, and are judged on the input.  Returns
    ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes) and
    ``kept``, the remaining bytes.  Rows with the same id and text are copies
    of each other like any others.
    """
    keyed = bounded(docs).select("doc_id", row_key().alias("doc_key"), "text")
    spans = staged(repeated_spans(keyed).groupBy("doc_key").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")), "repeated_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), text_bytes(batch, "text"),
                                           batch.column("spans").to_pylist()):
                kept, end, runs = [], 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
                    if start > end or not runs:
                        kept.append(text[end:start])
                        runs += 1
                    end = max(end, stop)
                kept = b"".join([*kept, text[end:]])
                out.append((doc_id, len(text), len(text) - len(kept), runs, kept))
            yield _batch(_RESULT, zip(*out) if out else [[]] * len(_RESULT))

    return (keyed.join(spans.hint("shuffle_hash"), "doc_key", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, _schema(_RESULT)))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of the folder, as counts and a SHA-256 of the bytes kept."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
