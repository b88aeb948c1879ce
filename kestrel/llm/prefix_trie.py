"""Prefix trie of conversations, built from vertical bitmaps.

Conversations are cut into shards of neighbouring ids.  A shard holds one bitmap of its conversations
for every (position, turn); the bitmap of a node and that of a turn at the next position, intersected,
give the node's child.  Nodes of different shards are the same node if their turns are the same, so
their counts add up and their lists of ended conversations follow each other.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.frames import staged
from kestrel.session import ship_package

#: Width of a shard's bitmaps, and the turns after which a shard takes no further conversation.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 100_000
ROOT = bytes(16)

_PARTS = ("shard long, number long, after long, node binary, parent binary, depth long, conv_id long, "
          "n_convs long, bytes long, ends string")
_PARTS_ARROW = pa.schema([("shard", pa.int64()), ("number", pa.int64()), ("after", pa.int64()), ("node", pa.binary()),
                          ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                          ("n_convs", pa.int64()), ("bytes", pa.int64()), ("ends", pa.string())])


def lowest(bits: int) -> int:
    """Index of the lowest bit that is set."""
    return (bits & -bits).bit_length() - 1


def members(bits: int) -> Iterator[int]:
    """Indexes of all bits that are set, ascending."""
    while bits:
        yield lowest(bits)
        bits &= bits - 1


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> pa.RecordBatch:
    """The trie of one shard, depth first.

    ``ids`` ascend; ``turns`` has the (digest, size) of each conversation's turns.  ``number`` counts the
    nodes from 0, and a node's subtree are the numbers from its own up to, not including, ``after``.
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for i, own in enumerate(turns):
        ended[len(own)] |= 1 << i
        for position, (turn, _) in enumerate(own):
            postings[position, turn] |= 1 << i
    rows: list[tuple] = []
    after: list[int] = []
    path: list[int] = []
    todo = [(ROOT, None, 0, 0, (1 << len(ids)) - 1)]
    while todo:
        node, parent, depth, size, bits = todo.pop()
        for closed in path[depth:]:
            after[closed] = len(rows)
        path[depth:] = [len(rows)]
        after.append(0)
        done = bits & ended.get(depth, 0)
        ends = ",".join(str(ids[i]) for i in members(done)) if done else None
        rows.append((node, parent, depth, ids[lowest(bits)], bits.bit_count(), size, ends))
        rest = bits ^ done
        while rest:
            turn, turn_size = turns[lowest(rest)][depth]
            child = bits & postings[depth, turn]
            todo.append((hashlib.md5(node + turn).digest(), node, depth + 1, turn_size, child))
            rest ^= child
    for closed in path:
        after[closed] = len(rows)
    columns = [[ids[0]] * len(rows), range(len(rows)), after, *zip(*rows)]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _PARTS_ARROW)], schema=_PARTS_ARROW)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts turns, sorted by conversation and position, into shards; no conversation is cut."""
    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    held = 0
    for batch in batches:
        for conv, turn, size in zip(*(c.to_pylist() for c in batch.columns)):
            if not ids or conv != ids[-1]:
                if len(ids) >= SHARD_CONVERSATIONS or held >= SHARD_TURNS:
                    yield shard_nodes(ids, turns)
                    ids, turns, held = [], [], 0
                ids.append(conv)
                turns.append([])
            if turn is not None:
                turns[-1].append((turn, size))
                held += 1
    if ids:
        yield shard_nodes(ids, turns)


def _subtree_sums(shard: pa.Table) -> pa.Table:
    """Sums of the nodes' own ``leaves`` and ``saved`` over each subtree within one shard."""
    shard = shard.sort_by("number")
    number, after = (shard[c].to_numpy() for c in ("number", "after"))
    sums = []
    for name in ("leaves", "saved"):
        upto = np.concatenate([[0], np.cumsum(shard[name].to_numpy())])
        sums.append(pa.array(upto[after] - upto[number]))
    return pa.table([shard["node"], *sums], ["node", "leaves", "saved"])


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list; its pieces arrive in order, so no list is ever held whole."""
    node, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for at, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if at == node:
                digest.update(b"," + piece.encode())
                continue
            if node is not None:
                nodes.append(node)
                digests.append(digest.hexdigest())
            node, digest = at, hashlib.sha256(piece.encode())
        yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.record_batch([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further conv_ids, which then
    count as conversations without turns.  Turns are ordered by ``turn``, NULL first; turns with one
    number are ordered by a digest of their content.  A NULL role or text is the empty string; rows
    without a conv_id take no part.  No conversations give no rows.

    Columns: conv_id, the least conversation with this beginning; depth, its number of turns;
    parent_conv_id; n_convs; n_children; n_leaves, the childless nodes below it or itself; saved_tokens,
    the bytes that storing each turn of the subtree once saves; ends_sha256, the digest of the
    conversations that end here, as decimal ids in ascending order joined by commas.

    A task holds the digests of one conversation's turns, never their texts.
    """
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.unhex(F.md5(content.cast("binary"))).alias("digest"),
                        F.octet_length(text).cast("long").alias("bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    ordered = rows.where("conv_id IS NOT NULL").repartitionByRange("conv_id").sortWithinPartitions(
        "conv_id", "turn", "digest").select("conv_id", "digest", "bytes")
    parts = staged(ordered.mapInArrow(_shards, _PARTS), "trie-shards")

    merged = parts.groupBy("node").agg(
        F.min("conv_id").alias("least"), F.sum("n_convs").alias("n_convs"), F.first("parent").alias("parent"),
        F.first("depth").alias("depth"), F.first("bytes").alias("bytes"))
    merged = staged(merged, "trie-nodes")
    children = merged.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    nodes = staged(merged.join(children, "node", "left").fillna(0, ["n_children"]), "trie-children")

    # Every node's own figures count once, in the shard that holds its least conversation.
    own = F.col("conv_id") == F.col("least")
    weighted = parts.select("shard", "number", "after", "node", "conv_id").join(
        nodes.select("node", "least", "n_children", ((F.col("n_convs") - 1) * F.col("bytes")).alias("own")), "node").select(
        "shard", "number", "after", "node", F.when(own & (F.col("n_children") == 0), 1).otherwise(0).cast("long").alias("leaves"),
        F.when(own, F.col("own")).otherwise(0).cast("long").alias("saved"))
    sums = weighted.groupBy("shard").applyInArrow(_subtree_sums, "node binary, leaves long, saved long").groupBy(
        "node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    pieces = parts.where("ends IS NOT NULL").repartition("node").sortWithinPartitions("node", "shard")
    ends = pieces.select("node", "ends").mapInArrow(_list_digests, "node binary, ends_sha256 string")

    parents = nodes.select(F.col("node").alias("parent"), F.col("least").alias("parent_conv_id"))
    return (nodes.join(sums, "node").join(ends, "node", "left").join(parents, "parent", "left")
            .select(F.col("least").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
