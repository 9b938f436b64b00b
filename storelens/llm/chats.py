"""Formatting conversations as token ids with a loss mask.

Every turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``.  Role, text and line
break are encoded separately as ordinary text, and the two marks are spliced in
as reserved ids, so nothing in a text can turn into a mark.  So that the marks
stay unique in the written-out format too, ``<|`` in a role or text is escaped
with a backslash, which reading back removes.  Token offsets come from running
sums of segment lengths; the loss covers the texts of assistant turns.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

_PARTS = {"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string(), "text": pa.string(),
          "token_ids": pa.list_(pa.int32()), "text_from": pa.int32(), "text_to": pa.int32()}
_FORMATTED = {"conv_id": pa.int64(), "turn_number": pa.int64(), "first_token": pa.int64(),
              "token_ids": pa.list_(pa.int32()), "loss_from": pa.int64(), "loss_to": pa.int64()}
_DIGESTS = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
            "loss_sha256": pa.string(), "formatted_chars": pa.int64()}


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, also where backslashes stand between."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _one_line(role: str) -> str:
    """A role must end where its line does, so line breaks in it are written as ``%0A``."""
    return role.replace("%", "%25").replace("\n", "%0A")


@lru_cache(maxsize=2)
def _tokenizer(content: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [[]] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values())],
                                      names=list(columns))


def _mapped(df: DataFrame, function, columns: dict[str, pa.DataType]) -> DataFrame:
    return df.mapInArrow(function, from_arrow_schema(pa.schema(list(columns.items()))))


def format_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode ``turns (conv_id, turn, role, text)`` with the tokenizer in a JSON file (read by the driver).

    Returns one row per turn, ordered within its conversation: ``token_ids``
    with the reserved ids (the two after the vocabulary) in place,
    ``first_token``, where they start in the conversation, and the tokens
    ``loss_from`` to ``loss_to`` (exclusive, equal if none) that the loss
    covers.  A null role or text is empty; turns with the same number are
    ordered by role and text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = turns.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        start = tokenizer.get_vocab_size()
        line_break = tokenizer.encode("\n", add_special_tokens=False).ids
        for batch in batches:
            for at in range(0, len(batch), 1000):
                conv, turn, role, text = (c.to_pylist() for c in batch.slice(at, 1000).columns)
                heads = tokenizer.encode_batch([_one_line(escape(r or "")) + "\n" for r in role],
                                               add_special_tokens=False)
                bodies = tokenizer.encode_batch([escape(t or "") for t in text], add_special_tokens=False)
                rows = []
                for *row, head, body in zip(conv, turn, role, text, heads, bodies):
                    head, body = head.ids, body.ids
                    ids = [start, *head, *body, start + 1, *line_break]
                    rows.append((*row, ids, 1 + len(head), 1 + len(head) + len(body)))
                yield _batch(rows, _PARTS)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by conversation and turn; offsets carry on from batch to batch."""
        current, number, offset = object(), 0, 0
        for batch in batches:
            rows = []
            for conv, role, ids, start, stop in zip(*(c.to_pylist() for c in batch.columns)):
                if conv != current:
                    current, number, offset = conv, 0, 0
                stop = stop if role == "assistant" else start
                rows.append((conv, number, offset, ids, offset + start, offset + stop))
                number, offset = number + 1, offset + len(ids)
            yield _batch(rows, _FORMATTED)

    encoded = _mapped(turns.select("conv_id", "turn", "role", "text"), encode, _PARTS)
    ordered = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return _mapped(ordered.select("conv_id", "role", "token_ids", "text_from", "text_to"), assemble, _FORMATTED)


def conversation_digests(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Read formatted turns back and sum up each conversation, to compare it with its source.

    ``formatted`` is the result of ``format_conversations``.  Returns
    ``conv_id, n_turns``; ``turns_sha256`` over role, line break, text and line
    break of every turn; ``loss_chars`` and ``loss_sha256`` of the text under
    the loss; and ``formatted_chars``, the characters of the written-out format.
    A conversation is read turn by turn, so its length is not limited by memory.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = formatted.sparkSession.sparkContext.broadcast(file.read())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        start = tokenizer.get_vocab_size()
        state = None
        for batch in batches:
            done, columns = [], batch.to_pydict()
            segments, losses = [], []
            for ids, first, begin, end in zip(*(columns[c] for c in ("token_ids", "first_token", "loss_from", "loss_to"))):
                if ids[0] != start:
                    raise ValueError("A turn must begin with its mark")
                close = ids.index(start + 1)
                segments += [ids[1:close], ids[close + 1:]]
                losses.append([i for i in ids[begin - first:end - first] if i < start])
            texts = tokenizer.decode_batch(segments, skip_special_tokens=False)
            masked = tokenizer.decode_batch(losses, skip_special_tokens=False)
            for i, conv in enumerate(columns["conv_id"]):
                if state is None or columns["turn_number"][i] == 0:
                    if state:
                        done.append(_closed(state))
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                inner, tail = texts[2 * i], texts[2 * i + 1]
                role, _, text = inner.partition("\n")
                loss = unescape(masked[i])
                state[1] += 1
                state[2].update(f"{unescape(role.replace('%0A', '\n').replace('%25', '%'))}\n{unescape(text)}\n".encode())
                state[3] += len(loss)
                state[4].update(loss.encode())
                state[5] += len(TURN_START) + len(inner) + len(TURN_END) + len(tail)
            yield _batch(done, _DIGESTS)
        yield _batch([_closed(state)] if state else [], _DIGESTS)

    return _mapped(formatted, digest, _DIGESTS)


def _closed(state: list) -> tuple:
    conv, turns, all_text, loss_chars, loss_text, chars = state
    return conv, turns, all_text.hexdigest(), loss_chars, loss_text.hexdigest(), chars


def chat_tokenizer() -> str:
    """The default tokenizer: ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
