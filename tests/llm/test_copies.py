"""Exact copies against a plain grouping of whole texts."""

from collections import defaultdict
from hashlib import sha256

from storelens.llm import copies

SCHEMA = "doc_id bigint, text string, name string, place int"
LONG = "".join(f"Passage {i} of a long text. " for i in range(3000))

# Texts made up for these tests: copies in other case, shared beginnings and ends, and odd rows.
TEXTS = [(1, LONG), (2, LONG.upper()), (3, LONG + "."), (4, LONG[:-1]), (5, "." + LONG), (6, LONG * 2), (7, "É"), (8, "é"),
         (9, None), (10, ""), (None, ""), (11, " "), (12, "Twice"), (12, "tWICE"), (12, "twice"), (None, "nobody"),
         (None, "NOBODY"), (13, LONG[:copies.BLOCK_BYTES]), (14, LONG[:copies.BLOCK_BYTES] * 2), (15, "a,b"), (15, "a"),
         (16, "\x001,2"), (17, LONG[copies.BLOCK_BYTES:] + LONG[:copies.BLOCK_BYTES])]
TEXTS += [(i, "The same words in very many documents") for i in range(100, 400)]


def plain_copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    found = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        stays = True
        for doc_id in ids:
            kept = stays and doc_id == keep
            stays = stays and not kept
            found.append((doc_id, keep, len(ids), kept, sha256(text).hexdigest()))
    return sorted(found, key=str)


def test_groups_equal_a_plain_grouping(spark):
    docs = spark.createDataFrame([(i, t, "name", 1) for i, t in TEXTS], SCHEMA).repartition(7)
    assert sorted(map(tuple, copies.exact_copies(docs).collect()), key=str) == plain_copies(TEXTS)


def test_no_documents_give_no_rows(spark):
    assert copies.exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
