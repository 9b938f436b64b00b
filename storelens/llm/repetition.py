"""Quality rules on repetition inside a document.

Words get 64-bit values, and a window of n words gets their rolling
(polynomial) hash, computed for all windows of many documents at once in
numpy.  Windows with equal hashes in one document repeat each other; the rules
look at how many characters lie inside such windows and inside repeated lines.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from storelens.llm.batches import bounded, slices, text_bytes
from storelens.sources.tables import read_table

#: A document fails if more than this share of its word characters lies in repeated windows of n words.
REPEATED_SHARE = {5: 0.50, 8: 0.45, 10: 0.40}
#: ... or in lines that equal an earlier line.
REPEATED_LINE_SHARE = 0.50
#: Documents with fewer words fail the base rules.
MIN_WORDS = 20
#: Percent of words in repeated 8-word windows above which the base rules fail.
MAX_REPEAT_PERCENT = 30

_SYMBOLS = b"#*$%&|<>"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS = ({"doc_id": pa.int64()}
            | {c: pa.int64() for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
            | {"base_failed": pa.bool_(), "kept": pa.bool_(), "dup_line_share": pa.float64()}
            | {f"repeat_{n}_share": pa.float64() for n in REPEATED_SHARE})


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread small numbers over 64 bits (the finaliser of SplitMix64)."""
    z = (values.astype(np.uint64) + np.uint64(1)) * _BASE
    z = (z ^ z >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ z >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return z ^ z >> np.uint64(31)


def _covered(windows: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a window whose hash occurs more than once."""
    ordered = np.sort(windows)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    edges = np.zeros(len(windows) + size, np.int32)
    if len(repeated):
        slot = np.minimum(np.searchsorted(repeated, windows), len(repeated) - 1)
        at = np.flatnonzero(repeated[slot] == windows)
        edges[at] += 1
        edges[at + size] -= 1
    return np.cumsum(edges) > 0


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The rules' counts and verdicts for each text (see ``repetition_rules``)."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    codes, n_words, symbols, dup_lines, dup_chars = [], [], [], [], []
    for text in texts:
        words = text.split()
        codes.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        n_words.append(len(words))
        symbols.append(len(text) - len(text.translate(None, _SYMBOLS)))
        seen: set[bytes] = set()
        repeats = [line for line in text.split(b"\n") if line.strip() and (line in seen or seen.add(line))]
        dup_lines.append(len(repeats))
        dup_chars.append(sum(len(b"".join(line.split()).decode()) for line in repeats))
    n_words = np.array(n_words, np.int64)
    codes = np.concatenate(codes) if texts else np.zeros(0, np.int64)
    chars = np.fromiter((len(w.decode()) for w in numbers), np.int64, len(numbers))[codes]
    ends = np.cumsum(n_words)
    owner = np.repeat(np.arange(len(texts)), n_words)
    left = np.repeat(ends, n_words) - np.arange(len(codes))  # words from here to the text's end

    def per_text(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[ends] - sums[ends - n_words]

    word_chars = per_text(chars)
    out = {"n_words": n_words, "word_chars": word_chars, "n_symbols": np.array(symbols, np.int64),
           "n_dup_lines": np.array(dup_lines, np.int64)}
    line_share = np.array(dup_chars) / np.maximum(1, word_chars)
    failed = line_share > REPEATED_LINE_SHARE
    values, own = _mixed(codes), _mixed(owner)
    rolling, shares = np.zeros(len(codes), np.uint64), {}
    for size in range(1, max(REPEATED_SHARE) + 1):
        rolling = rolling[:len(codes) - size + 1] * _BASE + values[size - 1:]
        if size in REPEATED_SHARE:
            inside = left[:len(rolling)] >= size
            at = np.flatnonzero(inside)
            # windows that would run into the next text get a value of their own
            windows = np.arange(len(rolling), dtype=np.uint64)
            windows[at] = _mixed(rolling[at] ^ own[at])
            covered = _covered(windows, size)[:len(codes)]
            share = per_text(chars * covered) / np.maximum(1, word_chars)
            shares[f"repeat_{size}_share"] = share
            failed |= share > REPEATED_SHARE[size]
            if size == 8:
                out["n_repeat_words"] = per_text(covered)
    base = (n_words < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words)
    return out | {"base_failed": base, "kept": ~base & ~failed, "dup_line_share": line_share} | shares


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Measure every text of ``docs`` and say whether it is kept.

    Words are runs of characters other than ASCII white space.  Per row:
    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines equal to an earlier line; ``n_repeat_words``, words
    in 8-word windows that occur more than once; ``base_failed``; ``kept``; and
    the shares of characters that led to it.  A null or empty text has no
    words and fails.
    """
    def rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = measure(text_bytes(batch, "text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(found[c], t) for c, t in list(_COLUMNS.items())[1:])],
                names=list(_COLUMNS))

    return bounded(docs).select("doc_id", "text").mapInArrow(rules, from_arrow_schema(pa.schema(list(_COLUMNS.items()))))


def repetition_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition rules for every document of the folder."""
    return repetition_rules(read_table(spark, folder, "documents"))
