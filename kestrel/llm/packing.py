"""Packs documents into shards of equal bytes, words and rows.

Equal texts form a group that stays together, so shards compress well and can be de-duplicated alone.  A
group is placed in the shard whose free capacity fits it best: the one with the largest dot product of the
group's sizes and the free capacities.  Large groups come first, then the others fill what is left; groups
then change places where that makes the shards more even.  Only groups larger than a shard are cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.frames import broadcast_if_small, documents, hidden, n_words, staged

SHARDS = 40
#: Bytes that a document takes besides its text.
ROW_BYTES = 16
#: A group that takes more than this part of a shard is placed before the others.
LARGE = 1 / 16
#: Groups change places until the bytes of every shard are this close to its fair share, no change helps,
#: or there were so many changes for each shard.
EVEN = 0.002
CHANGES = 20
#: How much an uneven shard matters in bytes, words and rows.
WEIGHTS = np.array([20.0, 1.0, 1.0])
#: Groups that one task packs; every task fills all shards equally with its groups.
TASK_GROUPS = 100_000
#: Rows of a shard that one task numbers.
SLOT_ROWS = 100_000
SIZES = ["bytes", "words", "rows"]


def place(sizes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The shard of each group, the largest groups first.

    ``sizes``: one row of sizes per group; ``room``: one row per shard, its shares of what is to be placed.
    """
    capacity = np.maximum(sizes.sum(0) / len(room), 1e-9)
    sizes, free = sizes / capacity, room / np.maximum(room.mean(0), 1e-9)
    placed = np.empty(len(sizes), np.int32)
    for group in np.argsort(-sizes.max(1), kind="stable"):
        shard = int(np.argmax(free @ sizes[group]))
        free[shard] -= sizes[group]
        placed[group] = shard
    return exchange(sizes * WEIGHTS, free * WEIGHTS, placed)


def exchange(sizes: np.ndarray, free: np.ndarray, placed: np.ndarray) -> np.ndarray:
    """Moves groups to other shards, or swaps two, as long as that evens out what is ``free``.

    A group's partners are those that bring the bytes of both shards closest together.
    """
    none = np.zeros((1, sizes.shape[1]))  # in place of a group: a plain move
    for _ in range(CHANGES * len(free)):
        if np.abs(free[:, 0]).max() <= EVEN * WEIGHTS[0]:
            break
        uneven = int(np.argmax(np.square(free).sum(1)))
        ours = np.flatnonzero(placed == uneven)
        for other in np.argsort(free @ free[uneven], kind="stable"):
            if other == uneven:
                continue
            theirs = np.flatnonzero(placed == other)
            given, taken = np.vstack([sizes[ours], none]), np.vstack([sizes[theirs], none])
            order = np.argsort(taken[:, 0], kind="stable")
            fitting = np.searchsorted(taken[order, 0], given[:, 0] - (free[other, 0] - free[uneven, 0]) / 2)
            partner = order[np.clip(fitting[:, None] + np.arange(-2, 2), 0, len(order) - 1)]
            change = given[:, None] - taken[partner]
            cost = np.square(free[uneven] + change).sum(2) + np.square(free[other] - change).sum(2)
            i, at = np.unravel_index(np.argmin(cost), cost.shape)
            if cost[i, at] < np.square(free[[uneven, other]]).sum() - 1e-9:
                k = partner[i, at]
                free[uneven] += change[i, at]
                free[other] -= change[i, at]
                placed[ours[i:i + 1]], placed[theirs[k:k + 1]] = other, uneven
                break
        else:
            break
    return placed


def _placed(groups: DataFrame, room: np.ndarray, tasks: int) -> DataFrame:
    """(text_hash, piece, shard) of every group in (text_hash, piece, bytes, words, rows)."""

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("text_hash", "ascending"), ("piece", "ascending")])
        found = place(np.column_stack([np.asarray(table.column(c), float) for c in SIZES]), room)
        return table.select(["text_hash", "piece"]).append_column("shard", pa.array(found))

    return groups.withColumn("task", F.pmod("text_hash", F.lit(tasks))).groupBy("task").applyInArrow(
        packed, "text_hash long, piece int, shard int")


def pack(df: DataFrame, shards: int = SHARDS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) per row of ``df``.

    ``size`` is the text's UTF-8 bytes plus a fixed part; NULL texts have no bytes.  ``slot`` numbers the
    rows of a shard from 0 without gaps, in no particular order but the same in every run for distinct ids.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = staged(df.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"), F.xxhash64(text).alias("text_hash"), n_words(F.col(text)).alias("words")), "shard-rows")
    sums = [F.sum("size").alias("bytes"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    share = F.greatest(*(F.col(c) * shards / max(1, total[c] or 0) for c in SIZES))
    # At most shards / LARGE groups can exceed that part of a shard in bytes, words or rows each.
    large = rows.groupBy("text_hash").agg(*sums).select(
        F.col("text_hash").alias("large_hash"), F.ceil(share).cast("int").alias("pieces")).where(share > LARGE)
    piece = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0)).cast("int")
    pieces = staged(rows.join(broadcast_if_small(staged(large, "large-groups")), F.col("text_hash") == F.col("large_hash"), "left")
                    .select("doc_id", "size", "text_crc32", "text_hash", "words", piece.alias("piece"),
                            F.col("pieces").isNotNull().alias("large")), "shard-pieces")
    groups = staged(pieces.groupBy("text_hash", "piece", "large").agg(*sums), "shard-groups")
    first = staged(_placed(groups.where("large"), np.ones((shards, len(SIZES))), 1), "large-places")
    room = np.ones((shards, len(SIZES)))
    for r in groups.join(first, ["text_hash", "piece"]).groupBy("shard").agg(*(F.sum(c).alias(c) for c in SIZES)).collect():
        room[r.shard] -= [r[c] * shards / max(1, total[c]) for c in SIZES]
    others = groups.where("NOT large")
    placed = first.union(_placed(others, room, others.count() // TASK_GROUPS + 1))
    return with_slots(pieces.join(placed, ["text_hash", "piece"]), shards, total["rows"]).select(
        "doc_id", "size", "text_crc32", "shard", "slot")


def with_slots(rows: DataFrame, shards: int, n_rows: int) -> DataFrame:
    """Numbers the rows of each shard: within parts of it, plus the rows of the parts before."""
    parts = n_rows // shards // SLOT_ROWS + 1
    rows = staged(rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts))), "shard-parts")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    at = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("at", at).join(broadcast_if_small(starts), ["shard", "part"]).withColumn(
        "slot", F.col("start") + F.col("at") - 1)


def write_shards(df: DataFrame, path: str, shards: int = SHARDS, text: str = "text", doc_id: str = "doc_id") -> None:
    """Writes ``df`` to ``path``, one folder ``shard=N`` per shard.  Ids must be unique.

    The folders are named ``shard_`` if ``df`` has a column ``shard`` of its own.
    """
    key, = hidden(df, "packed_id")
    folder = "shard"
    while folder in {c.lower() for c in df.columns}:
        folder += "_"
    packed = pack(df, shards, text, doc_id).select(F.col("doc_id").alias(key), F.col("shard").alias(folder))
    df.join(packed, df[doc_id].eqNullSafe(F.col(key))).drop(key).repartition(folder).write.partitionBy(folder).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its place in it; the law is equal bytes."""
    return pack(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
