"""Finds toxic texts by comparing two Kneser-Ney letter models, one of toxic and one of ordinary words.

Toxic expressions are often new forms of known stems, so the models predict a word letter by letter from
the letters before it.  Counts are numbers of labelled documents with an expression, so a text that
repeats itself counts once.  Both models discount their counts and give the rest to one shared backoff
distribution; rare expressions therefore get the same probability from both and decide nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.frames import broadcast_if_small, documents, staged
from kestrel.sources.tables import read_table

#: Letters of a word that predict the next one.
HISTORY = 8
#: Documents taken off every count; an expression in no more documents is rare.
DISCOUNT = 3
#: Labelled documents that the models learn from, at most; every fourth of them sets the scale of scores.
MAX_TRAINING_DOCUMENTS = 6_000
THRESHOLD = 0.3
CACHE_ENTRIES = 200_000
WORD = re.compile(r"\w+")
#: Stands for every letter that is rare after a history; no word contains it.
RARE = "\n"


def steps(word: str) -> list[tuple[str, str]]:
    """(letters before, next letter) along a word; ^ is its start and $ its end."""
    word = f"^{word}$"
    return [(word[max(0, i - HISTORY):i], word[i]) for i in range(1, len(word))]


def _step_counts(texts: DataFrame) -> DataFrame:
    """(history, letter, toxic, ordinary): numbers of documents of (text, toxic) by word step."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter()
            for text, toxic in zip(batch.column(0), batch.column(1)):
                words.update((word, toxic.as_py()) for word in set(WORD.findall((text.as_py() or "").lower())))
            found = Counter()
            for (word, toxic), n in words.items():
                for step in steps(word):
                    found[*step, toxic] += n
            rows = [(h, x, n * toxic, n * (1 - toxic)) for (h, x, toxic), n in found.items()]
            names = ["history", "letter", "toxic", "ordinary"]
            yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                (pa.string(), pa.string(), pa.int64(), pa.int64()))], names)

    return texts.mapInArrow(counted, "history string, letter string, toxic long, ordinary long").groupBy(
        "history", "letter").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _log_ratios(counts: DataFrame) -> DataFrame:
    """(history, letter, ratio): log of the toxic over the ordinary probability of a step.

    A row without a letter holds for all steps of its history that have no row; no row at all means 0.
    """
    over = lambda name: F.greatest(F.col(name) - DISCOUNT, F.lit(0))
    histories = counts.groupBy("history").agg(
        *(F.sum(c).alias(f"all_{c}") for c in ("toxic", "ordinary")),
        *(F.sum(over(c)).alias(f"over_{c}") for c in ("toxic", "ordinary"))).where("over_toxic + over_ordinary > 0")
    # What the discounts leave goes to the shared distribution; all of it where a class has no counts.
    mass = lambda c: F.greatest(1 - F.col(f"over_{c}") / F.greatest(F.col(f"all_{c}"), F.lit(1)), F.lit(1e-6))
    shared = (F.col("toxic") + F.col("ordinary")) / (F.col("all_toxic") + F.col("all_ordinary"))
    chance = lambda c: over(c) / F.greatest(F.col(f"all_{c}"), F.lit(1)) + mass(c) * shared
    frequent = counts.where(F.greatest("toxic", "ordinary") > DISCOUNT).join(histories, "history").select(
        "history", "letter", F.log(chance("toxic") / chance("ordinary")).alias("ratio"))
    return frequent.union(histories.select(
        "history", F.lit(None).cast("string"), F.log(mass("toxic") / mass("ordinary"))))


class Contrast:
    """Compares the two likelihoods of a text.

    ``ratios`` maps a history and the letter after it, or a history and RARE, to the log ratio.
    """

    def __init__(self, ratios: dict[str, float]) -> None:
        self.ratios, self.words = ratios, {}

    def word(self, word: str) -> float:
        found = self.words.get(word)
        if found is None:
            get = self.ratios.get
            found = 0.0
            for history, letter in steps(word):
                ratio = get(history + letter)
                found += get(history + RARE, 0.0) if ratio is None else ratio
            if len(self.words) >= CACHE_ENTRIES:
                self.words.clear()
            self.words[word] = found
        return found

    def text(self, text: str | None) -> float:
        """Mean log ratio of a text's distinct words, above their median.

        The median is what the text's language and subject give every word; toxic words stand out from it.
        """
        words = set(WORD.findall((text or "").lower()))
        if not words:
            return 0.0
        ratios = np.fromiter(map(self.word, words), float, len(words))
        ratios.sort()  # a set has no fixed order; sums should have one
        return float(ratios.mean() - np.median(ratios))


def _logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a slightly regularized logistic regression, by Newton's method."""
    x = np.column_stack([values, np.ones(len(values))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.diag([1e-4, 1e-2]),
                               x.T @ (labels - p) - np.array([1e-4, 1e-2]) * w)
        w += np.clip(step, -20, 20)
    return max(0.0, float(w[0])), float(w[1])


class ToxicityModel:
    """Scores texts from 0 to 1; learned by ``train``."""

    def __init__(self, spark: SparkSession, ratios: dict, slope: float, intercept: float) -> None:
        self.ratios = spark.sparkContext.broadcast(ratios)
        self.slope, self.intercept = slope, intercept

    def contrast(self, text: Column) -> Column:
        ratios = self.ratios

        @F.arrow_udf("double")
        def compared(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            models = Contrast(ratios.value)
            for texts in batches:
                yield pa.array([models.text(t.as_py()) for t in texts], pa.float64())

        return compared(text)

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; NULL and empty texts have no toxic words and score low."""
        return 1 / (1 + F.exp(-(self.contrast(text) * self.slope + self.intercept)))


def train(texts: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learns from ``texts`` (doc_id, text) whose ids are in ``labels`` (doc_id, toxic 0 or 1).

    Takes the ``max_documents`` labelled documents with the least hashes of their ids.  Without labels of
    both kinds every text scores 0.5 or the share of toxic labels.  NULL labels and ids are left out.
    """
    spark = texts.sparkSession
    chosen = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_documents).select(
        F.col("doc_id").alias("label_id"), F.col("toxic").cast("long").alias("toxic"))
    sample = staged(texts.join(broadcast_if_small(staged(chosen, "toxicity-labels")), F.col("doc_id") == F.col("label_id"))
                    .select("text", "toxic", (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("scale")), "toxicity-texts")
    # The sample is small, the work on it is not: spread it over all cores.
    spread = sample.repartition(2 * spark.sparkContext.defaultParallelism)
    counts = staged(_step_counts(spread.where("NOT scale").select("text", "toxic")), "toxicity-steps")
    # Bounded by the words of the bounded sample.
    ratios = {row.history + (row.letter or RARE): row.ratio for row in _log_ratios(counts).toLocalIterator()}
    model = ToxicityModel(spark, ratios, 0.0, 0.0)
    del ratios  # the executors' copy is enough
    scaled = spread.where("scale").select(model.contrast(F.col("text")).alias("value"), "toxic").toPandas()
    model.slope, model.intercept = _logistic(scaled["value"].to_numpy(float), scaled["toxic"].to_numpy(float))
    return model


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fourth of all documents, whose labels only measure the models."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def trained_on(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~is_held_out())
    return train(docs.select("doc_id", "text"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity score and the decision, from labels of the documents not held out."""
    docs = documents(spark, folder).select("doc_id", "text")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), trained_on(spark, docs, folder).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
