"""Encoding text with a SentencePiece vocabulary, with the N best segmentations, and decoding.

A text is a lattice whose edges are the vocabulary's pieces.  The best way
through it is found by a forward Viterbi pass.  Its scores are also the exact
remaining cost of every node seen from the end, so a backward A* search guided
by them takes complete segmentations from its queue in order of score.

Pieces never run from one word into the next, so the lattice falls apart at
word starts.  Each distinct word of a batch is segmented once, many words at a
time in numpy, together with its second-best score.  A whole text's N best
segmentations change only the N - 1 words that lose least by it, and only those
are searched by A*.

A piece's score is its log-probability.  BPE models store the rank of each merge
instead and always have one segmentation, the one their merges lead to.  There,
pieces on that path cost nothing, so the best segmentation has exactly the ids that
the model itself gives; other pieces cost a log-probability estimated from their rank, so the
next best segmentations are those that need the likeliest other pieces.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from storelens.llm.batches import SLICE_BYTES, bounded, slices
from storelens.sources.tables import read_table

SPACE = "▁"
N_BEST = 3
#: Longer words are segmented one at a time.
_WIDE = 32
#: The model segments so many words at a time, as its lists of ids take many times the words' memory.
_TOGETHER = 8192
#: Added to a BPE merge's rank before its logarithm is taken as the piece's log-probability.
_RANK_SHIFT = 100
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = 20

_CHANGES = pa.list_(pa.struct([("word", pa.int32()), ("token_ids", pa.list_(pa.int32()))]))
_ENCODED = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "token_ids": pa.list_(pa.int32()),
            "score": pa.float64(), "restored": pa.bool_(),
            "alternatives": pa.list_(pa.struct([("score", pa.float64()), ("changes", _CHANGES)]))}


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, so many for each, in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Vocabulary:
    """Pieces, scores and byte pieces of a SentencePiece model (the content of a model file)."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        m, size = self.model, self.model.get_piece_size()
        ids = range(size)
        self.bytes = {int(m.id_to_piece(i)[3:5], 16): i for i in ids if m.is_byte(i)}
        special = {i for i in ids if m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i)}
        self.pieces = {m.id_to_piece(i): (i, m.get_score(i)) for i in ids if i not in special}
        self.merges = all(s <= 0 and s == int(s) for _, s in self.pieces.values())
        if self.merges:
            self.pieces = {p: (i, -np.log(_RANK_SHIFT - s)) for p, (i, s) in self.pieces.items()}
        self.text = [b"" if i in special else m.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for byte, i in self.bytes.items():
            self.text[i] = bytes([byte])
        self.chars = np.array([sum(b & 0xC0 != 0x80 for b in t) for t in self.text])
        self.unknown_id = m.unk_id()
        self.unknown = min(s for _, s in self.pieces.values() if s > -1e8) - 10
        self.id_scores = np.full(size, self.unknown)
        for i, score in self.pieces.values():
            self.id_scores[i] = score
        self.longest = max(map(len, self.pieces))
        joined = any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        alone = not any("\n" in p and len(p) > 1 for p in self.pieces)
        self.words = re.compile(r"(?s).+" if joined else rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if alone
                                else rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.line_break = m.encode("\n")
        if self.merges and not (alone and not joined and len(self.line_break) == len(m.encode("\na")) - 1):
            raise ValueError("BPE models must keep words and line breaks apart")
        self._index()

    def _index(self) -> None:
        """A hash table from piece to id and score, for looking up many spans at once.

        The lowest bit of a stored hash says that its slot was wanted by a
        second piece, which then is only found by the slower way.
        """
        self.hashes = np.zeros(1 << _SLOTS, np.uint64)
        self.ids, self.scores = np.zeros(1 << _SLOTS, np.int32), np.zeros(1 << _SLOTS, np.float32)
        for piece, (i, score) in self.pieces.items():
            h = 0
            for c in piece:
                h = (h + ord(c) + 1) * int(_MULTIPLIER) & (1 << 64) - 1
            slot = h >> 64 - _SLOTS
            if self.hashes[slot]:
                self.hashes[slot] |= np.uint64(1)
            else:
                self.hashes[slot], self.ids[slot], self.scores[slot] = h >> 1 << 1, i, score

    def _spelled(self, char: str) -> list[int]:
        """Ids of a character that has no piece."""
        return [self.bytes[b] for b in char.encode()] if len(self.bytes) == 256 else [self.unknown_id]

    def merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece of the words' BPE segmentations ends, at the place where it starts; and where words begin.

        All words' places stand in a row.  Words whose pieces do not spell them have none.
        """
        begins = np.cumsum([0, *map(len, words)])
        ends = np.zeros(begins[-1], np.int64)
        for first in range(0, len(words) if self.merges else 0, _TOGETHER):
            some = words[first:first + _TOGETHER]
            ends[begins[first]:begins[first + len(some)]] = self._merged(some)
        return ends, begins

    def _merged(self, words: list[str]) -> np.ndarray:
        begins = np.cumsum([0, *map(len, words)])
        ends = np.zeros(begins[-1], np.int64)
        # after a line break a word stands as it does inside a text, without a space put before it
        ids = self.model.encode(["\n" + w for w in words], num_threads=1)
        before, counts = len(self.line_break), np.fromiter(map(len, ids), np.int64, len(ids))
        sizes = self.chars[np.fromiter(chain.from_iterable(ids), np.int64, counts.sum())]
        starts = np.cumsum(counts) - counts
        counts -= before
        sizes = sizes[_ranges(starts + before, counts)]
        owner = np.repeat(np.arange(len(words)), counts)
        spelled = np.bincount(owner, sizes, len(words)) == np.diff(begins)
        sizes, owner = sizes[spelled[owner] & (sizes > 0)], owner[spelled[owner] & (sizes > 0)]
        until = np.cumsum(sizes) - np.concatenate([[0], np.cumsum(np.diff(begins) * spelled)])[owner]
        ends[begins[owner] + until - sizes] = until
        return ends

    def n_best(self, word: str, n: int, merged: np.ndarray) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of ``word`` as (score, ids), best first, by backward A*; see ``merged``."""
        size = len(word)
        best = [0.0] + [-np.inf] * size
        arriving: list[list[tuple[int, float, list[int]]]] = [[] for _ in range(size + 1)]
        for end in range(1, size + 1):
            for start in range(max(0, end - self.longest), end):
                if piece := self.pieces.get(word[start:end]):
                    arriving[end].append((start, piece[1], [piece[0]]))
            if not any(start == end - 1 for start, _, _ in arriving[end]):
                arriving[end].append((end - 1, self.unknown, self._spelled(word[end - 1])))
            arriving[end] = [(start, 0.0 if merged[start] == end else score, ids) for start, score, ids in arriving[end]]
            best[end] = max(best[start] + score for start, score, _ in arriving[end])
        found, order = [], count(0, -1)
        queue = [(-best[size], 0, size, 0.0, None)]
        while queue and len(found) < n:
            _, _, place, done, path = heapq.heappop(queue)
            if place == 0:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((done, ids))
                continue
            for start, score, ids in arriving[place]:
                total = done + score
                heapq.heappush(queue, (-(total + best[start]), next(order), start, total, (ids, path)))
        return found

    def best(self, words: list[str], merged: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
        """Best segmentation of every word: all ids in a row, ids per word, score, and score lost by the second best."""
        counts, parts = np.zeros(len(words), np.int64), []
        score, loss = np.zeros(len(words)), np.full(len(words), np.inf)
        lengths = np.array([len(w) for w in words], np.int64)
        single = np.flatnonzero(lengths > _WIDE).tolist()
        for size in range(1, _WIDE + 1):
            same = np.flatnonzero(lengths == size)
            for i in range(0, len(same), 2048):
                rows = same[i:i + 2048]
                slow, ids, counts[rows], score[rows], loss[rows] = self._many(
                    [words[i] for i in rows], merged[begins[rows] + np.arange(size)[:, None]])
                parts.append((rows[~slow], ids))
                single += rows[slow].tolist()
        for i in single:
            ranked = self.n_best(words[i], 2, merged[begins[i]:begins[i + 1]])
            counts[i], score[i] = len(ranked[0][1]), ranked[0][0]
            loss[i] = ranked[0][0] - ranked[1][0] if len(ranked) > 1 else np.inf
            parts.append((np.array([i]), np.array(ranked[0][1], np.int32)))
        starts = np.cumsum(counts) - counts
        out = np.zeros(counts.sum(), np.int32)
        for rows, ids in parts:
            out[_ranges(starts[rows], counts[rows])] = ids
        return out, counts, score, loss

    def _many(self, words: list[str], merged: np.ndarray) -> tuple[np.ndarray, ...]:
        """Viterbi over words of one length, given where the BPE piece from each place ends in each word.

        Returns which words need the slower way, and for the others all ids in
        a row, ids per word, score and the score lost by the second best.
        """
        size = len(merged)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, size)
        codes = np.ascontiguousarray(codes.T).astype(np.uint64) + np.uint64(1)
        n, reach = len(words), min(size, self.longest)
        edges = []  # (start, end, words that have a piece there, its scores, its ids)
        forward = np.full((size + 1, n), -np.inf)
        forward[0] = 0
        width, last = np.zeros((size + 1, n), np.int64), np.zeros((size + 1, n), np.int32)
        slow = np.zeros(n, bool)
        for start in range(size):
            h = np.zeros(n, np.uint64)
            for end in range(start + 1, start + 1 + min(reach, size - start)):
                h += codes[end - 1]
                h *= _MULTIPLIER
                slot = (h >> np.uint64(64 - _SLOTS)).view(np.int64)
                stored = self.hashes[slot]
                at = np.flatnonzero(stored)
                stored = stored[at]
                same = (stored ^ h[at]) <= 1
                slow[at[~same & (stored & np.uint64(1) == 1)]] = True
                at = at[same]
                if end == start + 1 and len(at) < n:
                    slow |= ~np.isin(np.arange(n), at)
                scores, ids = self.scores[slot[at]], self.ids[slot[at]]
                scores[merged[start, at] == end] = 0
                edges.append((start, end, at, scores))
                total = forward[start, at] + scores
                better = total > forward[end, at]
                at, ids = at[better], ids[better]
                forward[end, at] = total[better]
                width[end, at], last[end, at] = end - start, ids
        out = np.full((n, size), -1, np.int32)
        taken = np.zeros((size, n), np.int64)  # where the best piece from each place ends
        place, every = np.where(slow, 0, size), np.arange(n)
        for column in range(size - 1, -1, -1):
            on = every[place > 0] if column < size - 1 else every[~slow]
            if not len(on):
                break
            end = place[on]
            start = end - width[end, on]
            out[on, column] = last[end, on]
            taken[start, on] = end
            place[on] = start
        backward, second = np.full((size + 1, n), -np.inf), np.full(n, -np.inf)
        backward[size] = 0
        for start, end, at, scores in reversed(edges):
            rest = scores + backward[end, at]
            backward[start, at] = np.maximum(backward[start, at], rest)
            other = taken[start, at] != end
            at = at[other]
            second[at] = np.maximum(second[at], forward[start, at] + rest[other])
        found = out >= 0
        return slow, out[found], found.sum(axis=1), forward[size], forward[size] - np.where(slow, 0.0, second)

    def encode(self, texts: list[str | None], n: int = N_BEST) -> list[tuple[np.ndarray, float, list]]:
        """For each text its best ids, their score, and up to ``n - 1`` next best segmentations.

        The score is the sum of its pieces' log-probabilities; an alternative's is less by what it loses.  An
        alternative is (score, changes), where changes has (word number, ids) of each word that differs.
        """
        numbers: dict[str, int] = defaultdict(count().__next__)
        split = []
        for text in texts:
            words = self.words.findall(self.model.normalize(text)) if text else []
            split.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        known = list(numbers)
        merged, begins = self.merged(known)
        ids, counts, score, loss = self.best(known, merged, begins)
        starts = np.cumsum(counts) - counts
        ranked: dict[int, list] = {}
        out = []
        for words in split:
            sizes = counts[words]
            places = _ranges(starts[words], sizes)
            total = float(self.id_scores[ids[places]].sum())
            least = np.argsort(loss[words], kind="stable")[:n - 1] if len(words) < 4 * n else \
                np.sort(np.argpartition(loss[words], n - 1)[:n - 1])
            plans = [(0.0, ())]
            for at in least.tolist():
                w = int(words[at])
                if w not in ranked:
                    own = ids[starts[w]:starts[w] + counts[w]].tolist()
                    found = self.n_best(known[w], n, merged[begins[w]:begins[w + 1]])
                    ranked[w] = [(score[w] - s, x) for s, x in found if x != own][:n - 1]
                plans = heapq.nsmallest(n, [*plans, *((lost + more, (*done, (at, x)))
                                                      for lost, done in plans for more, x in ranked[w])],
                                        key=lambda p: p[0])
            out.append((ids[places], total,
                        [(total - lost, changes) for lost, changes in plans if changes]))
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of these ids; inverse of encoding where the model's normalisation keeps all characters."""
        text = b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") and self.model.normalize("a") != "a" else text


@lru_cache(maxsize=2)
def vocabulary(content: bytes) -> Vocabulary:
    """The vocabulary of a model file's content, built once per process."""
    return Vocabulary(content)


def encode_documents(docs: DataFrame, model_file: str, n_best: int = N_BEST) -> DataFrame:
    """Encode every text with the SentencePiece model at ``model_file`` (read by the driver).

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``, the best
    ``token_ids``, which are those that the model itself gives, and their ``score``, whether decoding them ``restored`` the
    text, and the next best ``alternatives``: each has its score and the words
    (numbered from 0) whose ids differ from the best.  A null text has no
    tokens, like an empty one.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(shared.value)
        for batch in slices(batches, "text", 4 * SLICE_BYTES):
            texts = batch.column("text").to_pylist()
            encoded = words.encode(texts, n_best)
            offsets = np.concatenate([[0], np.cumsum([len(ids) for ids, _, _ in encoded])]).astype(np.int32)
            tokens = np.concatenate([ids for ids, _, _ in encoded]).astype(np.int32)
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(np.diff(offsets).astype(np.int64)),
                "token_ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens)),
                "score": pa.array([score for _, score, _ in encoded], pa.float64()),
                "restored": pa.array([words.decode(ids.tolist()) == (text or "")
                                      for (ids, _, _), text in zip(encoded, texts)], pa.bool_()),
                "alternatives": pa.array(
                    [[{"score": score, "changes": [{"word": w, "token_ids": ids} for w, ids in changes]}
                      for score, changes in ways] for _, _, ways in encoded], _ENCODED["alternatives"]),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return bounded(docs).select("doc_id", "text").mapInArrow(encode, from_arrow_schema(pa.schema(list(_ENCODED.items()))))


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text`` decoded from ``doc_id, token_ids``; no ids give an empty text."""
    with open(model_file, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        words = vocabulary(shared.value)
        return pa.array([words.decode(x or []) for x in ids.to_pylist()], pa.string())

    return encoded.select("doc_id", decode("token_ids").alias("text"))


def piece_model() -> str:
    """The default SentencePiece model: ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder as token ids, with its next best segmentations."""
    return encode_documents(read_table(spark, folder, "documents"), piece_model())
