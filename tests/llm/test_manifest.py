"""The manifest tree against a plain one, on rows made up for these tests."""

from collections import defaultdict
from hashlib import sha256

import pytest

from storelens.llm import manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, place int, found string"

# One source holds most rows; ids repeat or are null; found texts differ here and there.
ROWS = [(i, f"Text {i}", "en", "large", 6, 0, f"text {i}" if i % 7 == 0 else f"Text {i}") for i in range(1, 300)]
ROWS += [(5, "Text 5", "en", "large", 6, 0, "Text 5"), (None, None, None, None, None, 0, None),
         (1, "é𝟘", None, None, 2, 0, None), (2, "", "fr", "é", 0, 0, ""), (3, "x" * 50_000, "fr", "alone", 9, 0, "x")]


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def joined(nodes):
    return [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]


def upwards(nodes, place, node):
    """The neighbours on the way up from ``place``, and the last node if ``node`` stands there."""
    around = ""
    while len(nodes) > 1:
        start = place // 16 * 16
        before, after = "".join(nodes[start:place]), "".join(nodes[place + 1:start + 16])
        around, node = around + before + after, digest(before + node + after)
        nodes, place = joined(nodes), place // 16
    return around, node


def plain_manifest(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[3]].append((row[0], leaf(row, row[1]), leaf(row, row[6])))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        sources[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    tops = [upwards([r[1] for r in sources[s]], 0, sources[s][0][1])[1] for s in names]
    root, found = upwards(tops, 0, tops[0])[1], []
    for i, name in enumerate(names):
        recorded = [r[1] for r in sources[name]]
        for place, (doc_id, stored, present) in enumerate(sources[name]):
            below, node = upwards(recorded, place, present)
            above, node = upwards(tops, i, node)
            found.append((doc_id, stored, tops[i], root, digest(below + above), node, node == root))
    return sorted(found, key=str)


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_every_proof_and_root_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest.prove, "__defaults__", (levels,))
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert sorted(map(tuple, manifest.check_documents(docs, "found").collect()), key=str) == plain_manifest(ROWS)


def test_one_document_is_its_own_root(spark):
    docs = spark.createDataFrame(ROWS[:1], SCHEMA)
    assert list(map(tuple, manifest.check_documents(docs, "found").collect())) == plain_manifest(ROWS[:1])


def test_no_documents_give_no_rows(spark):
    assert manifest.check_documents(spark.createDataFrame([], SCHEMA), "found").count() == 0
