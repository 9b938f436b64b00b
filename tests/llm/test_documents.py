"""Document operators against brute-force versions, on small rows with nulls, copies and odd texts."""

import os
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from storelens.llm import benchmarks, lines, quality, repetition, simhash, substrings

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PROSE = " ".join(f"word{i * i % 97} and{i % 13}" for i in range(120))

# Texts made up for these tests; the last rows are odd on purpose.
TEXTS = [
    (1, PROSE), (2, PROSE), (3, PROSE.replace("word4 ", "other ", 1)), (4, "Short line"), (5, None), (6, ""),
    (7, "aaaa" * 200), (8, "b b b b " * 40), (8, "b b b b " * 40), (None, PROSE[40:700]), (9, "\n \n\t"),
    (10, "é中𝟘 " * 90 + "\n" + PROSE[:300]), (11, "x" * 100_000), (12, "One two three four five six seven eight nine"),
    (13, "One two three four five SIX seven eight nine\nfirst\nfirst"),
]


def frame(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "en", "site", len(t or "")) for i, t in texts], SCHEMA)


def key(row):
    return [(v is None, v) for v in row]


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=key)


def every_window(texts):
    rows = [(i, (t or "").encode()) for i, t in texts]
    windows = Counter(b[p:p + 200] for _, b in rows for p in range(len(b) - 199))
    expected = []
    for i, b in rows:
        gone = bytearray(len(b))
        for p in range(len(b) - 199):
            if windows[b[p:p + 200]] > 1:
                gone[p:p + 200] = b"\1" * 200
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected.append((i, len(b), sum(gone), spans, sha256(bytes(c for c, g in zip(b, gone) if not g)).hexdigest()))
    return sorted(expected, key=key)


def kept_bytes(docs):
    return found(substrings.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)))


def test_repeated_bytes_match_every_window(spark):
    assert kept_bytes(frame(spark)) == every_window(TEXTS)


@pytest.mark.parametrize("cell", [1, 60])
def test_a_passage_in_many_surroundings_is_dealt_out(spark, monkeypatch, cell):
    monkeypatch.setattr(substrings, "CELL", cell)
    rng = np.random.default_rng(4)
    around = lambda: " ".join(f"w{n}" for n in rng.integers(0, 10**6, 40))
    texts = [(i, f"{around()} {PROSE[:600]} {around()}") for i in range(200)]
    texts += [(1000 + i, text[:700] + around()) for i, text in texts[:100]]
    assert kept_bytes(frame(spark, texts)) == every_window(texts)


def test_loser_tree_merges_and_knows_common_prefixes():
    common_prefix = lambda a, b: len(os.path.commonprefix([a, b]))
    rng = np.random.default_rng(3)
    runs = [sorted(bytes(rng.integers(97, 99, rng.integers(1, 9)).tolist()) for _ in range(n)) for n in (5, 0, 9, 1, 7)]
    known = [[0, *map(common_prefix, run, run[1:])] for run in runs]
    merged = [(runs[r][p], common) for r, p, common in substrings.merge_runs(runs, known)]
    assert [t for t, _ in merged] == sorted(t for run in runs for t in run)
    assert [common for _, common in merged[1:]] == [common_prefix(a, b) for (a, _), (b, _) in zip(merged, merged[1:])]


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    prints = [brute_fingerprint(t) for _, t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    ids = [min((TEXTS[j][0] for j in range(len(TEXTS)) if group[j] == g and TEXTS[j][0] is not None), default=None)
           for g in group]
    expected = sorted(((i, p - (p >> 63 << 64), g) for (i, _), p, g in zip(TEXTS, prints, ids)), key=key)
    assert found(simhash.near_duplicate_groups(frame(spark)).select("doc_id", "fingerprint", "component_id")) == expected
    kept = simhash.keep_one_per_group(frame(spark))
    assert kept.columns == frame(spark).columns and kept.count() == len(set(group))


def test_fingerprints_up_to_three_bits_apart_share_a_key():
    rng = np.random.default_rng(5)
    a = rng.integers(-2**63, 2**63 - 1, 3000, dtype=np.int64)
    for flips in range(4):
        b = a.copy()
        for _ in range(flips):
            b ^= (np.uint64(1) << rng.integers(0, 64, len(a), dtype=np.uint64)).view(np.int64)
        keys = [{}, {}]
        for side, values in zip(keys, (a, b)):
            for k, owner in zip(*(x.tolist() for x in simhash.golay_keys(values))):
                side.setdefault(owner, set()).add(k)
        assert all(keys[0][x] & keys[1][y] for x, y in zip(a.tolist(), b.tolist()))


def test_repetition_counts_match_plain_counting(spark):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        base = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)),
                len(inside), base)

    got = repetition.repetition_rules(frame(spark)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert found(got) == sorted(((i, *plain(t or "")) for i, t in TEXTS), key=key)


def test_repeated_lines_go_and_the_earliest_stays(spark):
    long = "one two three four five six seven eight nine ten"
    texts = [(3, f"{long}\nkeep me"), (1, long.replace("four", "4")), (2, f"{long} eleven\nkeep  me\n\nnew"), (4, None),
             (5, "keep us"), (6, long.replace("one", "1").replace("two", "2"))]
    got = {r.doc_id: (r.text, r.n_chars) for r in lines.remove_repeated_lines(frame(spark, texts)).collect()}
    assert got[1][0] == long.replace("four", "4")
    assert got[3] == ("", 0)  # its first line is one word from document 1, its second repeats document 2
    assert got[2][0] == f"{long} eleven\nkeep  me\n\nnew"  # two word edits from document 1
    assert got[4] == (None, None) and got[5][0] == "keep us" and got[6][0].startswith("1 2")


def test_every_line_taken_out_has_a_near_one_that_stays(spark):
    words = "one two three four five six seven eight nine ten".split()
    chain = [" ".join(["new"] * n + words[n:]) for n in range(7)]
    texts = [(i, line) for i, line in enumerate(chain)] + [(9, chain[1]), (10, chain[2])]
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(frame(spark, texts)).collect()}
    assert {i for i, text in got.items() if text} == {0, 2, 4, 6}


def test_short_lines_repeat_up_to_one_character(spark):
    texts = [(1, "Read our terms of use"), (2, "Read our term of use"), (3, "Réad our terms of use"),
             (4, "Read all terms of use"), (5, "a b c d e f g h i j"), (6, "abcdefghij"), (7, "今天天气怎么样我们去吧"),
             (8, "今天天氣怎么样我们去吧")]
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(frame(spark, texts)).collect()}
    assert {i for i, text in got.items() if not text} == {2, 3, 8}


def lines_that_stay(texts):
    """Each line against all earlier ones that stay, one by one."""
    kept = []
    for i, text in texts:
        if not any(lines.near_lines(text.encode(), other.encode()) for _, other in kept):
            kept.append((i, text))
    return {i for i, _ in kept}


def test_repeated_lines_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    few, many = list("abcdefgh ") + ["é"], [f"w{i}" for i in range(40)]
    found = []
    for _ in range(12):  # made-up lines around the lengths at which characters or words count
        roots = ["".join(rng.choice(few, rng.integers(8, 13))), " ".join(rng.choice(many, rng.integers(6, 11)))]
        for root, units, joint in zip(roots, (few, many), ("", " ")):
            for _ in range(15):
                line = list(root) if joint == "" else root.split()
                for _ in range(rng.integers(1, 3)):
                    at = rng.integers(len(line))
                    line[at:at + rng.integers(2)] = rng.choice(units, rng.integers(2)).tolist()
                found.append(joint.join(line))
    texts = [(i, found[at]) for i, at in enumerate(rng.permutation(len(found))) if found[at].strip()]
    got = {r.doc_id for r in lines.remove_repeated_lines(frame(spark, texts)).collect() if r.text.strip()}
    assert got == lines_that_stay(texts)


def test_long_lines_of_few_words_repeat_up_to_one_character(spark):
    rng = np.random.default_rng(4)
    text = "".join(map(chr, rng.integers(0x4E00, 0x9FA5, 150_000)))  # made-up text without spaces
    texts = [(1, text[:1500]), (2, text[:700] + text[701:1500]), (3, text[:700] + "xy" + text[702:1500]), (4, text),
             (5, text[:-2] + "x" + text[-1]), (6, "x" + text), (7, text[:9] + "xy" + text[11:])]
    got = {r.doc_id for r in lines.remove_repeated_lines(frame(spark, texts)).collect() if not r.text}
    assert got == {2, 5, 6}


def test_lines_across_the_limits_repeat(spark):
    seven = "one two three four five six seven"
    texts = [(1, f"{seven} eight"), (2, seven), (3, "123456789"), (4, "1234567890"), (5, "12345678"), (6, "12345679")]
    got = {r.doc_id for r in lines.remove_repeated_lines(frame(spark, texts)).collect() if not r.text}
    assert got == {2, 4}


@pytest.mark.parametrize("a, b, near", [
    ("a b c", "a b c", True), ("a b c", "a x c", True), ("a b c", "a b", True), ("a c", "a b c", True),
    ("a b c", "x b y", False), ("a b c d", "b c d e", False), ("", "a", True)])
def test_word_edit_check(a, b, near):
    assert lines.within_one_edit(a.split(), b.split()) is near


def test_fewest_edits_match_a_plain_table():
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        return min(row)

    rng = np.random.default_rng(1)
    for _ in range(200):
        item, text = ("".join(rng.choice(list("abc"), rng.integers(1, 12))) for _ in range(2))
        assert benchmarks.fewest_edits(item, text) == plain(item, text)


def test_benchmark_items_are_found_despite_edits(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards mix potions at noon."
    docs = frame(spark, [(1, f"Intro. {item} End."), (2, item.upper().replace("SEVEN", "SEVN").replace(" ", "\n")),
                         (3, item[:40]), (4, None), (5, PROSE)])
    items = spark.createDataFrame([(1, item), (2, None), (3, "short"), (1, item)], "item_id bigint, text string")
    assert found(benchmarks.find_items(docs, items).select("doc_id", "item_id", "edits")) == [(1, 1, 0), (2, 1, 1)]
    assert {r.doc_id for r in benchmarks.without_items(docs, items).collect()} == {3, 4, 5}
    assert benchmarks.without_items(docs, items.limit(0)).count() == 5


def test_short_benchmark_items_match_as_whole_words(spark):
    docs = frame(spark, [(1, "So: who  am I?"), (2, "Who am I?n"), (3, "Somewho am I?"), (4, "他说今天天气怎么样啊"), (5, "category")])
    items = spark.createDataFrame([(1, "Who am I?"), (2, "今天天气怎么样"), (3, "cat"), (4, " ")], "item_id bigint, text string")
    matches = benchmarks.find_items(docs, items).select("doc_id", "item_id", "edits", "item_chars")
    assert found(matches) == [(1, 1, 0, 9), (2, 1, 0, 9), (4, 2, 0, 7)]
    assert {r.doc_id for r in benchmarks.without_items(docs, items).collect()} == {3, 5}


def test_classifier_separates_unseen_documents(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(300)]
    good = [(i, " ".join(rng.choice(words, 60))) for i in range(200)]
    junk = [(200 + i, " ".join([*rng.choice(words, 60), "vilest"])) for i in range(100)]  # a made-up bad word
    docs = frame(spark, good + junk + [(None, None), (999, "")])
    labels = spark.createDataFrame([(i, int(i < 200), 0) for i in range(300) if i % 3], "doc_id bigint, quality int, toxic int")
    verdicts = {r.doc_id: r.kept for r in quality.classify_documents(docs, labels).collect()}
    held_out = [verdicts[i] == (i < 200) for i in range(0, 300, 3)]
    assert sum(held_out) >= 98 and len(verdicts) == 302
    kept = quality.keep_fit_documents(docs.withColumn("kept", F.lit(1)), labels)
    assert kept.columns == [*docs.columns, "kept"]
    assert quality.keep_fit_documents(docs, labels.limit(0)).count() == 302


def test_a_text_is_scored_once_to_keep_or_drop_it(spark):
    docs = frame(spark, [(i, f"text {i}") for i in range(20)])
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id bigint, quality int, toxic int")
    plan = quality.keep_fit_documents(docs, labels)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_sparse_groups_lean_on_the_level_above(spark):
    scores = spark.createDataFrame([("a", "x", 4.0)] * 200 + [("b", "x", -4.0)] * 200 + [("c", "x", -4.0)],
                                   "site string, section string, log_odds double")
    shares = {r.site: r.section_share for r in quality.group_shares(scores).collect()}
    assert shares["a"] > 0.9 and shares["b"] < 0.1 and shares["b"] < shares["c"] < 0.5


@pytest.mark.parametrize("operator", [
    repetition.repetition_rules, simhash.near_duplicate_groups, simhash.keep_one_per_group, substrings.remove_repeats,
    lines.remove_repeated_lines])
def test_no_documents_give_no_rows(spark, operator):
    assert operator(frame(spark, [])).count() == 0
