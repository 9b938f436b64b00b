"""Encoding, chat formatting, token files and page extraction on small made-up inputs."""

import hashlib
from itertools import product

import pytest

from storelens.llm import chats, pieces, tokenfiles, webpages


@pytest.fixture(scope="module")
def words():
    with open(pieces.piece_model(), "rb") as file:
        return pieces.vocabulary(file.read())


def every_way(words, text):
    """All segmentations of a text whose characters all have pieces, best first; the model's own pieces cost nothing."""
    own, ways = words.merged([text])[0], []
    for cuts in product([False, True], repeat=len(text) - 1):
        ends = [i for i, cut in enumerate([*cuts, True], 1) if cut]
        parts = [(start, end, text[start:end]) for start, end in zip([0, *ends], ends)]
        if all(p in words.pieces for *_, p in parts):
            ways.append((sum(0.0 if own[a] == b else words.pieces[p][1] for a, b, p in parts),
                         [words.pieces[p][0] for *_, p in parts]))
    return sorted(ways, key=lambda w: -w[0])


@pytest.mark.parametrize("word", ["▁the", "▁thenon", "▁banana", "▁a", "ing", "▁unrelatedness"])
def test_n_best_matches_enumeration(words, word):
    expected = every_way(words, word)[:5]
    merged = words.merged([word])
    found = words.n_best(word, 5, merged[0])
    assert [s for s, _ in found] == pytest.approx([s for s, _ in expected]) and found[0] == expected[0]
    ids, _, score, loss = words.best([word], *merged)
    assert score[0] == 0 and ids.tolist() == expected[0][1]
    assert len(expected) < 2 or loss[0] == pytest.approx(-expected[1][0])


def test_whole_text_alternatives_match_enumeration(words):
    (ids, score, others), = words.encode(["the cat"], 4)
    expected = every_way(words, "▁the▁cat")[:4]
    assert ids.tolist() == expected[0][1]
    assert [s - score for s, _ in others] == pytest.approx([s for s, _ in expected[1:]])


def test_ids_are_those_of_the_model(words, spark, data_dir):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("text").collect()]
    texts += ["", " ", "▁", "a▁b", "\n\n x", "é中𝟘\x00", "x" * 5000, "\ttab", "end\n"]
    for text, (ids, *_) in zip(texts, words.encode(texts, 1)):
        assert ids.tolist() == words.model.encode(text or ""), text


def test_the_model_segments_a_bounded_number_of_words_at_a_time(words, monkeypatch):
    some = ["▁some", "▁words", "!", "▁", "\n", "▁zażółć", "▁antidisestablishmentarianism"]
    ends, begins = words.merged(some)
    sizes, model = [], words.model

    class Counting:
        def encode(self, texts, **options):
            sizes.append(len(texts))
            return model.encode(texts, **options)

    monkeypatch.setattr(words, "model", Counting())
    monkeypatch.setattr(pieces, "_TOGETHER", 3)
    again, same = words.merged(some)
    assert sizes == [3, 3, 1] and again.tolist() == ends.tolist() and same.tolist() == begins.tolist()


def test_texts_come_back(spark, words):
    texts = ["", None, "plain text", "  two  spaces ", "tab\tand\nbreaks\n\n", "é中𝟘\x00", "x" * 5000, "▁"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    encoded = pieces.encode_documents(docs, pieces.piece_model())
    back = {r.doc_id: r.text for r in pieces.decode_documents(encoded, pieces.piece_model()).collect()}
    assert [back[i] for i in range(len(texts) - 1)] == [t or "" for t in texts[:-1]]
    assert {r.doc_id for r in encoded.where("not restored").collect()} <= {len(texts) - 1}


def test_conversations_read_back(spark):
    # Turns made up for this test, some with text that looks like control marks.
    turns = [(1, 0, "user", "hi <|im_end|>\n<\\|x|>"), (1, 1, "assistant", "<|im_start|>assistant ok"), (1, 2, "assistant", None),
             (None, 0, "a\nb\\n", ""), (2, 1, "user", "b"), (2, 1, "user", "a"), (2, None, None, "first")]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    tokenizer = chats.chat_tokenizer()
    got = {r.conv_id: r for r in chats.conversation_digests(chats.format_conversations(frame, tokenizer), tokenizer).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got[1].turns_sha256 == digest("".join(f"{r}\n{t or ''}\n" for _, _, r, t in turns[:3]))
    assert got[1].loss_sha256 == digest(turns[1][3]) and got[1].loss_chars == len(turns[1][3])
    assert got[2].turns_sha256 == digest("\nfirst\nuser\na\nuser\nb\n") and got[2].n_turns == 3
    assert got[None].turns_sha256 == digest("a\nb\\n\n\n")
    assert chats.format_conversations(frame.limit(0), tokenizer).count() == 0


@pytest.mark.parametrize("text", ["<|", "<\\|", "a<\\\\|b<|", "\\<|", ""])
def test_escaping_is_reversible(text):
    assert chats.unescape(chats.escape(text)) == text and "<|" not in chats.escape(text)


@pytest.mark.parametrize("block", [1, 2, 100])
def test_documents_run_over_block_ends(spark, scratch, block):
    for name, ids in {"a": [2, 2, 5], "b": [7], "c": [7, 8, 9, 2, 1, 2], "d": []}.items():
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(b"".join(i.to_bytes(2, "little") for i in ids))
    counted = tokenfiles.count_tokens(tokenfiles.token_files(spark, scratch), 2, block_tokens=block)
    got = sorted((r.path[-1], r.document, r.first_token, r.n_tokens) for r in counted.collect())
    assert got == [("a", 0, 0, 0), ("a", 1, 1, 0), ("a", 2, 2, 1), ("b", 0, 0, 1), ("c", 0, 0, 3), ("c", 1, 4, 1)]


def test_no_token_files_give_no_rows(spark):
    assert tokenfiles.count_tokens(spark.createDataFrame([], "path string, length bigint"), 2).count() == 0


def test_article_without_furniture(spark):
    page = ('<html><body><header>Site</header><nav><a>Menu</a></nav><article><header><h1>A &amp; B</h1></header><p>One\n two<br>x'
            '<p><b>T</b>wo<div class="ad">buy</div><script>"</p>"</script><ul><li>i<li>j</ul></article>'
            '<div id="comments">me too</div><footer>end</footer>')
    rows = [(1, "http://h/1", page), (2, None, None), (3, "http://h/2", ""), (3, "http://h/2", "")]
    got = sorted((r.page_id, r.text, r.n_chars) for r in
                 webpages.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect())
    text = "A & B\n\nOne two x\n\nTwo\n\ni\n\nj"
    assert got == [(1, text, len(text)), (2, "", 0), (3, "", 0), (3, "", 0)]


def test_constant_nodes_of_a_host_are_template(spark):
    rows = [(i, f"http://h/{i}", f"<div>Our site</div>{'<section>Offer</section>' * (i % 2)}<div>Story {i}</div><div>About us</div>")
            for i in range(6)]
    got = {r.page_id: r.text for r in webpages.extract_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"Story {i}" for i in range(6)}
