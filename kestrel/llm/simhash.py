"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are cut into blocks.  Two fingerprints that differ in at most ``distance`` bits agree on
all but ``distance`` of the blocks, so they share at least one choice of the other blocks: only
fingerprints that agree on such a key are compared.  More blocks give longer keys, which keeps the
groups small as the number of fingerprints grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.frames import documents, hidden, staged

SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42
#: Fingerprints compared at once; larger groups of one key are cut into pairs of tiles.
TILE = 2000
#: Groups up to this size are compared many at a time.
SMALL_GROUP = 12


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits of the hashes of a text's word shingles, as a signed integer."""
    # On bytes, lower() changes A-Z only and split() cuts at the six ASCII white-space characters.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    last = max(1, len(words) - words_each + 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(words[i:i + words_each]), SEED) for i in range(last)), "<u8", last)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, 65536):  # bounds the memory of very long texts
        part = hashes[start:start + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, words_each: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text as a long; 0 for NULL, empty and blank texts."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_py(), words_each) for t in texts], pa.int64())

    return hashed(text)


def block_keys(n_fingerprints: int, distance: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """(key number, [(shift, width)]) for every choice of blocks that a close pair can share.

    The number of blocks is the least whose keys are about as long as log2 of the number of
    fingerprints, so a random key is shared by a handful of them.
    """
    blocks = distance + 1
    while blocks < 2 * distance + 2 and 64 * (blocks - distance) / blocks < math.log2(n_fingerprints + 1):
        blocks += 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    spans = [(a, b - a) for a, b in zip(edges, edges[1:])]
    return list(enumerate(map(list, combinations(spans, blocks - distance))))


def _key(number: int, spans: list[tuple[int, int]]) -> Column:
    """One key of a fingerprint: its number and the chosen blocks, hashed to a long."""
    parts = [F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1)) for shift, width in spans]
    return F.xxhash64(F.lit(number), *parts)


def forest(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the close pairs among ``prints`` connect, fewer than there are members."""
    todo, a, b = np.ones(len(prints), bool), [], []
    while todo.any():
        front = np.array([np.argmax(todo)])
        todo[front] = False
        while len(front) and todo.any():
            at, front = front, []
            rest = np.flatnonzero(todo)
            for i in at:
                near = np.bitwise_count(prints[rest] ^ prints[i]) <= distance
                found = rest[near]
                if len(found):
                    a.append(np.full(len(found), prints[i]))
                    b.append(prints[found])
                    todo[found] = False
                    front.append(found)
                    rest = rest[~near]
            front = np.concatenate(front) if front else np.array([], int)
    empty = np.array([], np.uint64)
    return np.concatenate([empty, *a]), np.concatenate([empty, *b])


def group_links(prints: np.ndarray, ends: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links within each group; ``ends`` are the groups' ends in ``prints``."""
    prints = np.ascontiguousarray(prints).view(np.uint64)
    sizes = np.diff(ends, prepend=0)
    group = np.repeat(np.arange(len(ends)), sizes)
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    links = []
    for step in range(1, min(SMALL_GROUP, len(prints))):  # members of small groups, at every distance in the order
        close = small[step:] & (group[step:] == group[:-step]) & (
            np.bitwise_count(prints[step:] ^ prints[:-step]) <= distance)
        links.append((prints[:-step][close], prints[step:][close]))
    links += [forest(prints[ends[g] - sizes[g]:ends[g]], distance) for g in np.flatnonzero(sizes > SMALL_GROUP)]
    sides = [np.concatenate([np.array([], np.uint64), *side]).view(np.int64)
             for side in ([x[0] for x in links], [x[1] for x in links])]
    return pa.record_batch([pa.array(side) for side in sides], ["a", "b"])


def close_links(prints: DataFrame, distance: int = DISTANCE, tile: int = TILE) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that join all pairs within ``distance`` bits.

    Members of one key are compared in a task, which returns a spanning forest of the close pairs, not
    the pairs.  A key with more than ``tile`` members is cut into tiles; each pair of tiles is compared
    on its own, so no task holds more than two tiles and no pair is left out.
    """
    keys = block_keys(prints.count(), distance)
    keyed = prints.select("fp", F.explode(F.array(*[_key(n, spans) for n, spans in keys])).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    tiles = F.ceil(F.col("count") / tile).cast("int")
    mine = F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int")
    placed = keyed.join(sizes.select("key", tiles.alias("tiles")), "key").select("fp", "key", "tiles", mine.alias("mine"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    # One tile alone is compared within (0, 0); of several, every pair (i, j) with i < j.
    pairs = placed.withColumn("other", other).where("tiles = 1 OR mine <> other").select(
        "fp", "key", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by group; a group may go on in the next batch."""
        rest = np.empty((0, 4), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.column_stack([np.asarray(c) for c in batch.columns])])
            cuts = np.flatnonzero((rows[1:, 1:] != rows[:-1, 1:]).any(1)) + 1
            whole = cuts[-1] if len(cuts) else 0
            rest = rows[whole:]
            yield group_links(rows[:whole, 0], cuts, distance)
        yield group_links(rest[:, 0], np.array([len(rest)]), distance)

    grouped = pairs.select("fp", "key", F.col("i").cast("long"), F.col("j").cast("long")).repartition(
        "key", "i", "j").sortWithinPartitions("key", "i", "j")
    return grouped.mapInArrow(compared, "a long, b long")


def group_documents(df: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``df``.

    Documents link when their fingerprints differ in at most ``distance`` bits; ``component_id`` is the
    least document id reachable over links, the document's own included.  Texts without words share the
    fingerprint 0 and link like others.  Equal fingerprints are compared once.  Rows without an id take
    part; a group of only such rows has a NULL component.  No rows give no rows.
    """
    prints = staged(df.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle_words).alias("fp")),
                    "fingerprints")
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    grouped = components(close_links(distinct.select("fp"), distance))
    member = distinct.join(grouped, distinct.fp == grouped.node, "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("component"))
    least = member.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labels = member.join(least, "component").select("fp", "component_id")
    return prints.join(labels, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def keep_one_of_each_group(df: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``df`` without near-duplicates: of each group the row with the least id stays.

    Rows that share that id count as copies as well, and one of them stays.
    """
    uid, component = hidden(df, "row_uid", "component")
    rows = staged(df.withColumn(uid, F.monotonically_increasing_id()), "rows")
    # The row's own number breaks ties between rows with one document id.
    order = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.col(uid).alias("uid"))
    groups = group_documents(rows.select(order.alias("row"), text), text, "row")
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id.uid").alias(component))
    return rows.join(kept, rows[uid] == kept[component], "left_semi").drop(uid)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the least document id of its group."""
    found = group_documents(documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
