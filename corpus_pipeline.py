"""The training-corpus pipeline: from raw documents to encoded, cleaned text.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
that help it (labels, benchmark items), and works on every document that the
stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.llm.batches import staged
from storelens.llm.benchmarks import without_items
from storelens.llm.lines import remove_repeated_lines
from storelens.llm.pieces import encode_documents, piece_model
from storelens.llm.quality import keep_fit_documents
from storelens.llm.simhash import keep_one_per_group
from storelens.sources.tables import read_table


def fit_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_fit_documents(docs, read_table(spark, folder, "labels"))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out of texts that repeat earlier lines; every document stays."""
    return remove_repeated_lines(docs)


def unlike_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_items(docs, read_table(spark, folder, "benchmark"))


def encoded_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left as SentencePiece token ids."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("quality classifier", fit_documents),
    ("line dedup", unrepeated_lines),
    ("SimHash near-dedup", unlike_documents),
    ("benchmark decontamination", unseen_benchmarks),
    ("SentencePiece encoding", encoded_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus_{name.replace(' ', '_')}")
    return docs
