"""Removes lines that documents share, keeping them in one document only.

Lines are hashed to 128 bits.  The distinct hashes of shared lines are split into shards; each shard is
a minimal perfect hash that numbers its lines, with arrays of their fingerprints, document counts and
first documents.  Documents send the hashes of their lines to the shards and look them up there; lines
themselves are never shuffled or joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.frames import broadcast_if_small, documents, hidden, staged
from kestrel.llm.perfect_hash import PerfectHash

MIN_CHARACTERS = 10
#: Line hashes in one shard, and looked up by one task, on average.
SHARD_LINES = 1_000_000
#: Stands for the id of documents without one: they count as one document, the last.
NO_ID = 2**63 - 1

INDEX = ("shard int, level_bits array<binary>, level_sizes array<long>, "
         "fingerprints binary, counts binary, first_docs binary")


def line_hash(line: bytes, min_characters: int) -> bytes | None:
    """128-bit hash of a line without outer white space and with A-Z lower-cased; None if too short."""
    key = line.strip()  # on bytes, exactly the six ASCII white-space characters
    if len(key) < min_characters or not key.isascii() and len(key.decode()) < min_characters:
        return None
    return xxhash.xxh3_128_digest(key)


def _line_keys(docs: DataFrame, min_characters: int) -> DataFrame:
    """(hi, lo, doc) for every distinct long line of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for text in batch.column(1):
                lines = (text.as_py() or "").encode().lower().split(b"\n")
                keys = {line_hash(line, min_characters) for line in lines} - {None}
                found += keys
                sizes.append(len(keys))
            keys = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            docs_of = np.repeat(np.asarray(batch.column(0)), sizes)
            yield pa.record_batch([pa.array(x) for x in (keys[:, 0], keys[:, 1], docs_of)], ["hi", "lo", "doc"])

    return docs.mapInArrow(hashed, "hi long, lo long, doc long")


def build_index(shared: DataFrame) -> DataFrame:
    """One row of arrays per shard, from (shard, hi, lo, n_docs, first_doc) of each shared line."""

    def built(table: pa.Table) -> pa.Table:
        column = lambda name: np.asarray(table.column(name))
        keys = np.column_stack([column("hi"), column("lo")]).view(np.uint64)
        numbers = PerfectHash.of(keys)
        order = np.argsort(numbers(keys))
        arrays = [column(name)[order].tobytes() for name in ("lo", "n_docs", "first_doc")]
        return pa.table([pa.array([int(column("shard")[0])], pa.int32()), pa.array([numbers.levels], pa.list_(pa.binary())),
                         pa.array([numbers.sizes], pa.list_(pa.int64())), *(pa.array([a], pa.binary()) for a in arrays)],
                        ["shard", "level_bits", "level_sizes", "fingerprints", "counts", "first_docs"])

    return shared.groupBy("shard").applyInArrow(built, INDEX)


def _look_up(index: pa.Table, lines: pa.Table) -> pa.Table:
    """The lines that their documents lose: shared ones, outside the first document that holds them."""
    column = lambda name: np.asarray(lines.column(name))
    lost = np.zeros(lines.num_rows, bool)
    if index.num_rows and lines.num_rows:
        row = index.slice(0, 1).to_pylist()[0]
        numbers = PerfectHash(row["level_bits"], row["level_sizes"])
        at = numbers(np.column_stack([column("hi"), column("lo")]).view(np.uint64))
        prints, counts, first = (np.frombuffer(row[c], np.int64) for c in ("fingerprints", "counts", "first_docs"))
        lost = (at >= 0) & (prints[at] == column("lo")) & (counts[at] > 1) & (first[at] != column("doc"))
    return pa.table([pa.array(column(c)[lost]) for c in ("doc", "hi")], ["doc", "hi"])


def _lost_lines(docs: DataFrame, min_characters: int) -> DataFrame:
    """(doc, hashes): for each document that loses lines, their hashes."""
    spark = docs.sparkSession
    lines = staged(_line_keys(docs, min_characters), "line-keys")
    shards = max(spark.sparkContext.defaultParallelism, lines.count() // SHARD_LINES + 1)
    shard = F.pmod("hi", F.lit(shards)).cast("int").alias("shard")
    # More than one document: the least and the greatest id differ, however often a row repeats.
    shared = lines.groupBy("hi", "lo").agg(
        F.count("*").alias("n_docs"), F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")
    ).where("first_doc < last_doc").select(shard, "hi", "lo", "n_docs", "first_doc")
    index = staged(build_index(shared), "line-index")
    # A line that very many documents hold fills its shard: such shards are looked up in several parts.
    parts = staged(lines.groupBy(shard).count().select(
        "shard", F.ceil(F.col("count") / SHARD_LINES).cast("int").alias("parts")), "shard-parts")
    asked = lines.withColumn("shard", shard).join(broadcast_if_small(parts), "shard").select(
        "shard", F.pmod(F.xxhash64("doc"), "parts").cast("int").alias("part"), "hi", "lo", "doc")
    copies = index.join(broadcast_if_small(parts), "shard").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    lost = copies.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part")).applyInArrow(
        _look_up, "doc long, hi long")
    return lost.groupBy("doc").agg(F.collect_set("hi").alias("hashes"))


def _kept(text: Column, hashes: Column, min_characters: int) -> Column:
    """Struct of the text without the lines in ``hashes``, and the numbers of lines before and dropped."""

    @F.arrow_udf("struct<text:string,n_lines:bigint,n_dropped:bigint>")
    def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            rows = []
            for text, lost in zip(texts, lists):
                text, lost = text.as_py(), lost.as_py()
                lines = (text or "").split("\n")
                kept = lines
                if lost:
                    lost = {h.to_bytes(8, "little", signed=True) for h in lost}
                    hashed = (line_hash(x, min_characters) for x in text.encode().lower().split(b"\n"))
                    kept = [x for x, h in zip(lines, hashed) if h is None or h[:8] not in lost]
                rows.append((text if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
            yield pa.StructArray.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))],
                ["text", "n_lines", "n_dropped"])

    return without(text, hashes)


def drop_shared_lines(df: DataFrame, text: str = "text", doc_id: str = "doc_id", name: str = "lines",
                      min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """Adds ``name``: struct of the kept ``text``, ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without outer ASCII white space and with A-Z lower-cased.  A line of at least
    ``min_characters`` characters that several documents hold stays only in the document with the least
    id, there as often as it occurs.  Shorter lines always stay.  A NULL text has one empty line and
    stays NULL.  Rows with equal ids are one document; so are rows without an id, as the last one.
    """
    doc, = hidden(df, "doc_key")
    lists = hidden(df, "lost_hashes")[0]
    keyed = df.withColumn(doc, F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)))
    lost = staged(_lost_lines(keyed.select(F.col(doc).alias("doc"), F.col(text).alias("text")), min_characters),
                  "lost-lines").select(F.col("doc").alias(doc), F.col("hashes").alias(lists))
    return keyed.join(lost, doc, "left").withColumn(
        name, _kept(F.col(text), F.col(lists), min_characters)).drop(doc, lists)


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of lines, how many it loses to other documents, and a digest of the rest."""
    kept = drop_shared_lines(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped",
                       F.sha2(F.coalesce("lines.text", F.lit("")), 256).alias("kept_sha256"))
