"""Document quality classifier whose evidence is pooled over sites and their sections.

A classifier trained on labelled rows gives each document a log-odds of being
fit for training.  Those verdicts are then summed over every site and over
every section (path) of a site, and each group's share of fit documents is
shrunk towards the level above it: a section towards its site, a site towards
the whole collection.  How strongly depends on how much the groups differ from
each other, estimated from the groups themselves (empirical Bayes), so a site
with few documents says little and a large consistent one says more.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.batches import bounded, staged
from storelens.sources.tables import read_table

#: Most labelled rows the classifier is fitted on; scoring and pooling cover all rows.
TRAINING_ROWS = 10_000
#: Labelled texts longer than this are not used for fitting, which bounds what the driver holds.
TRAINING_CHARS = 20_000
#: Documents with a lower probability of being fit are rejected.
KEEP_FROM = 0.5

_SYMBOLS = b"#*$%&|<>{}[]!~^=_"
_MARKS = _SYMBOLS + b".,;:?\"'()-/"
_N_DENSE = 11


@dataclass
class Classifier:
    """Word evidence (log-odds of a word occurring in unfit documents) and a logistic layer."""

    words: dict[bytes, float]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def log_odds(self, texts: list[str | None]) -> np.ndarray:
        """Log-odds that each text is fit for training; a null text counts as empty."""
        if not texts:
            return np.zeros(0)
        x = np.array([_measures(t or "", self.words) for t in texts])
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.ones(len(z)), z]) @ self.weights


def _forms(text: str) -> set[bytes]:
    """The text's words without punctuation, and the first four and six bytes of each as stems."""
    kinds = set(text.lower().encode().translate(None, _MARKS).split())
    return kinds.union([w[:4] + b"*" for w in kinds], [w[:6] + b"*" for w in kinds])


def _measures(text: str, words: dict[bytes, float]) -> list[float]:
    """Numbers that tell prose from junk, with the strongest word evidence against the text."""
    tokens = text.split()
    kinds = set(tokens)
    evidence = sorted(map(words.__getitem__, _forms(text).intersection(words)), reverse=True)
    n, chars = len(tokens), max(1, len(text))
    raw = text.encode()
    marks = len(raw) - len(raw.translate(None, _SYMBOLS))
    return [
        evidence[0] if evidence else 0.0,
        sum(evidence[1:3]),
        min(10, len(evidence)) / math.sqrt(1 + len(kinds)),
        len(kinds) / max(1, n) * math.log1p(n),
        len(kinds) / max(1, n),
        marks / chars,
        min(1.0, 20 * marks / chars),
        sum(map(str.isupper, tokens)) / max(1, n),
        sum(map(operator.eq, tokens, tokens[1:])) / max(1, n),
        sum(map(len, tokens)) / max(1, n),
        math.log1p(n),
    ]


def fit_classifier(texts: list[str | None], fit: np.ndarray) -> Classifier:
    """Fit on labelled texts; ``fit`` holds 1 for texts to keep.

    Word evidence is counted on one half of the rows and the logistic layer is
    fitted on the other, so that rare words of a text do not vouch for themselves.
    """
    fit = np.asarray(fit, dtype=float)
    first = np.arange(len(texts)) % 2 == 0
    seen = (Counter(), Counter())
    for i in np.flatnonzero(first):
        seen[int(fit[i])].update(_forms(texts[i] or ""))
    n_unfit, n_fit = max(1, (first & (fit == 0)).sum()), max(1, (first & (fit == 1)).sum())
    words = {}
    for form, count in seen[0].items():
        if count >= 4:
            odds = math.log((count + 0.5) / n_unfit) - math.log((seen[1][form] + 0.5) / n_fit)
            if odds > 1.0:
                words[form] = odds
    rest = np.flatnonzero(~first) if len(texts) > 1 else np.arange(len(texts))
    x = np.array([_measures(texts[i] or "", words) for i in rest]).reshape(-1, _N_DENSE)
    mean = x.mean(axis=0) if len(x) else np.zeros(_N_DENSE)
    scale = x.std(axis=0) + 1e-3 if len(x) else np.ones(_N_DENSE)
    z = np.column_stack([np.ones(len(x)), np.clip((x - mean) / scale, -8, 8)])
    y, weights = fit[rest], np.zeros(_N_DENSE + 1)
    ridge = np.diag([1e-3] + [1.0] * _N_DENSE)
    for _ in range(30):  # Newton steps of a ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ weights)
        weights = weights + np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return Classifier(words, mean, scale, weights)


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit the classifier on at most ``TRAINING_ROWS`` labelled documents.

    A document is fit if its quality label is 1 and it is not labelled toxic;
    of several labels for one document the worst counts.  Rows are chosen by a
    hash of their id.  Without labels every document scores 0, which keeps it.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .groupBy("doc_id")
              .agg(F.min(((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
                         .cast("int")).alias("fit"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    rows = (docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS)
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "fit").toPandas()
            .drop_duplicates("doc_id").sort_values("doc_id"))
    return fit_classifier(list(rows["text"]), rows["fit"].to_numpy())


def _log_odds_udf(spark: SparkSession, model: Classifier):
    """The classifier as a column function of a text.

    Declared as not deterministic, so that filters on its result use the column
    that holds it; Spark would otherwise score every text again for them, in a
    second Python worker beside the first.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def log_odds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.log_odds(texts.slice(i, 256).to_pylist())
                     for i in range(0, len(texts), 256)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return log_odds.asNondeterministic()


def _shares(groups: DataFrame, prior: str, share: str) -> DataFrame:
    """Shrink each group's share of fit documents towards its ``prior`` column.

    The prior counts as ``strength`` documents, where strength is found by
    moments: what the shares differ by beyond chance is real difference.
    """
    spread = (F.sum(F.col("n") * F.pow(F.col("fit") / F.col("n") - F.col(prior), 2)) / F.sum("n")
              - F.sum(F.col(prior) * (1 - F.col(prior))) / F.sum("n"))
    chance = F.sum(F.col("n") * F.col(prior) * (1 - F.col(prior))) / F.sum("n")
    strength = groups.agg(F.least(F.lit(1e6), F.greatest(
        F.lit(2.0), chance / F.greatest(spread, F.lit(1e-9)) - 1)).alias("_strength"))
    return (groups.join(F.broadcast(strength))
            .withColumn(share, (F.col("fit") + F.col("_strength") * F.col(prior))
                        / (F.col("n") + F.col("_strength"))).drop("_strength"))


def group_shares(scores: DataFrame) -> DataFrame:
    """Shrunken share of fit documents per ``site`` and ``section``, and its shift in log-odds.

    ``scores`` holds ``site, section, log_odds`` per document.  Returns
    ``site, section, documents, site_share, section_share, shift``; nulls form
    groups of their own.
    """
    fit = F.sum(1 / (1 + F.exp(-F.col("log_odds"))))
    sections = staged(scores.groupBy("site", "section").agg(
        F.count(F.lit(1)).cast("double").alias("n"), fit.alias("fit")), "section_shares")
    overall = sections.agg(((F.sum("fit") + 1) / (F.sum("n") + 2)).alias("overall"))
    sites = (sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("fit").alias("fit"))
             .join(F.broadcast(overall)))
    sites = _shares(sites, "overall", "site_share").select(
        F.col("site").alias("_site"), "overall", "site_share")
    both = _shares(sections.join(sites, F.col("site").eqNullSafe(F.col("_site"))),
                   "site_share", "section_share")
    logit = lambda c: F.log(F.col(c) / (1 - F.col(c)))
    return both.select("site", "section", F.col("n").cast("long").alias("documents"), "site_share",
                       "section_share", (logit("section_share") - logit("overall")).alias("shift"))


def judge(scores: DataFrame) -> DataFrame:
    """Add the pooled verdict to ``scores`` (``site, section, log_odds`` and any other columns).

    Adds ``site_share, section_share, probability`` and ``kept``.
    """
    groups = staged(group_shares(scores), "group_shares").select(
        F.col("site").alias("_site"), F.col("section").alias("_section"), "site_share",
        "section_share", "shift")
    probability = 1 / (1 + F.exp(-(F.col("log_odds") + F.col("shift"))))
    return (scores.join(groups, F.col("site").eqNullSafe(F.col("_site"))
                        & F.col("section").eqNullSafe(F.col("_section")), "left")
            .withColumn("probability", probability)
            .withColumn("kept", F.col("probability") >= KEEP_FROM)
            .drop("_site", "_section", "shift"))


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One verdict per row of ``docs``: its source is the site, the source's language a section.

    Returns ``doc_id, site, section, log_odds, site_share, section_share,
    probability, kept``.
    """
    log_odds = _log_odds_udf(docs.sparkSession, train(docs, labels))
    return judge(staged(bounded(docs).select("doc_id", F.col("source").alias("site"),
                                    F.col("lang").alias("section"),
                                    log_odds("text").alias("log_odds")), "document_scores"))


def keep_fit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the pooled classifier keeps, with their columns unchanged.

    Texts are scored once for the group shares and again while filtering,
    which is cheaper than moving every text to meet its verdict.
    """
    log_odds = _log_odds_udf(docs.sparkSession, train(docs, labels))
    scored = bounded(docs).select(F.struct("*").alias("_row"), F.col("source").alias("site"),
                         F.col("lang").alias("section"), log_odds("text").alias("log_odds"))
    return judge(scored).where("kept").select("_row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict for every document of the folder."""
    return classify_documents(read_table(spark, folder, "documents"),
                              read_table(spark, folder, "labels"))
