"""All stages of the corpus pipeline together, on a small corpus made up for this test."""

import random

import corpus_pipeline
from storelens.llm import pieces

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _key string, repeats int"
ITEM = "which of the following planets has the longest day in the solar system"
SHORT = "who wrote emma"


def prose(number: int) -> str:
    draw = random.Random(number)
    words = ["river", "stone", "market", "winter", "letter", "garden", "engine", "window", "school", "island", "colour", "paper"]
    return "\n".join(" ".join(draw.choice(words) + str(draw.randrange(50)) for _ in range(30)) for _ in range(3))


def junk(number: int) -> str:
    return "$$ CLICK !!! >>> " * 20 + str(number)


def corpus():
    rows = [(i, prose(i)) for i in range(1, 121)] + [(i, junk(i)) for i in range(200, 260)]
    rows += [(300, prose(1)), (300, prose(1)), (301, prose(2).replace("river", "rivers", 1)), (302, prose(302) + " " + ITEM),
             (303, prose(303) + "\nWho wrote Emma?"), (304, prose(304) + "\n" + prose(5).split("\n")[0]), (None, prose(305))]
    return [(i, t, "en", "site", len(t), "kept", 1) for i, t in rows] + [(400, None, None, None, None, None, None),
                                                                       (401, "", "en", "site", 0, None, None)]


def test_every_stage_takes_effect(spark, scratch):
    spark.createDataFrame(corpus(), DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in [*range(1, 100), *range(200, 250)]],
                          "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, SHORT), (3, None), (4, "")], "item_id bigint, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, scratch), "pipeline_test")
        ids[name] = sorted(r.doc_id or 0 for r in docs.select("doc_id").collect())
        assert docs.columns == columns or name == "SentencePiece encoding"
        if name == "line dedup":
            texts = {r.doc_id: r.text for r in docs.collect()}
    prose_ids = set(range(1, 121))
    assert prose_ids | {300, 301, 302, 303, 304, 0} <= set(ids["quality classifier"]) and not set(range(200, 260)) & set(
        ids["quality classifier"])
    assert texts[304] == prose(304) and texts[300] == ""
    assert ids["line dedup"] == ids["quality classifier"]
    assert prose_ids <= set(ids["SimHash near-dedup"]) and ids["SimHash near-dedup"].count(300) <= 1
    assert set(ids["SimHash near-dedup"]) - set(ids["benchmark decontamination"]) == {302, 303}
    encoded = {r.doc_id: r.text for r in pieces.decode_documents(docs, pieces.piece_model()).collect()}
    assert sorted(i or 0 for i in encoded) == ids["benchmark decontamination"] and encoded[7] == prose(7)


def test_an_empty_corpus_stays_empty(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
