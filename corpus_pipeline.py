"""Prepares a table of documents for training a language model.

Toxic documents go, lines that documents share stay in one of them, one document of each group of
near-duplicates stays, the sources are mixed to their weights, and the mix is tokenized.  Each stage
takes (spark, docs, folder) and returns a DataFrame that is written as Parquet before the next stage
reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import bpe, line_dedup, mixing, simhash, toxicity
from kestrel.llm.frames import documents, hidden, staged


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity models, learned from the folder's labels, do not reject."""
    model = toxicity.trained_on(spark, docs, folder)
    return docs.where(model.score(F.col("text")) < toxicity.THRESHOLD)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each without the lines that an earlier document holds; ``n_chars``, if there, follows the text."""
    lines, = hidden(docs, "kept_lines")
    kept = line_dedup.drop_shared_lines(docs, name=lines)
    changed = {"text": F.col(f"{lines}.text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length(f"{lines}.text").cast(docs.schema["n_chars"].dataType)
    return kept.withColumns(changed).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints differ in three bits or fewer."""
    return simhash.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix; those taken twice appear twice."""
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe.encode_texts(docs).select(
        "doc_id", "source", F.size("tokens.ids").alias("n_tokens"), F.col("tokens.ids").alias("token_ids"),
        F.col("tokens.decoded").alias("decoded"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name}")
    return docs
