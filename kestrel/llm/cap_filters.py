"""Near-duplicate embeddings, found with spherical-cap filters.

A filter is a direction; it takes every vector whose angle to it is small enough.  Vectors that are
close to each other pass some filter together.  The directions are product codes: the space is rotated
at random and cut into blocks, and a direction joins one random unit vector from each block.  The
filters that a vector passes are decoded block by block, without looking at all directions.  Vectors are
joined on their filters, and every pair met there is verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.frames import broadcast_if_small, staged
from kestrel.session import ship_package
from kestrel.sources.tables import read_table

COSINE = 0.9
#: Filters that a pair of exactly the least cosine shares on average; closer pairs share more.
SHARED = 16
#: Independent random codes, and blocks in each.
CODES, BLOCKS = 12, 2
#: Vectors wanted in a filter; the more vectors there are, the smaller the caps.
FILTER_SIZE = 500
#: Members of a filter compared at once; larger filters are cut into pairs of tiles.
TILE = 1000
#: Vectors of fewer dimensions are padded with zeros, which changes no angle.
LEAST_DIMENSIONS = 16
_CELLS = 4_000_000


def _law(dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a random unit vector's first component: values, their chances, and those of at least each value."""
    edges = np.linspace(-1, 1, 8001)
    values = (edges[1:] + edges[:-1]) / 2
    chance = (1 - values ** 2) ** ((dimensions - 3) / 2)
    chance /= chance.sum()
    return values, chance, np.cumsum(chance[::-1])[::-1]


class CapCode:
    """Directions for about ``n`` vectors of ``dimensions``; the same in every task."""

    def __init__(self, dimensions: int, n: int, cosine: float) -> None:
        self.padded = max(dimensions, LEAST_DIMENSIONS)
        values, chance, least = _law(self.padded)
        at = int(np.searchsorted(-least, -min(0.05, FILTER_SIZE / max(n, 1))))
        self.threshold = values[at]
        # One of a pair lies at ``values`` from the direction; how far the other must lean towards it.
        lean = (self.threshold - cosine * values[at:]) / (math.sqrt(1 - cosine ** 2) * np.sqrt(1 - values[at:] ** 2))
        other, _, other_least = _law(self.padded - 1)
        both = (chance[at:] * np.interp(lean, other, other_least, left=1, right=0)).sum()
        self.words = max(2, math.ceil((SHARED / both / CODES) ** (1 / BLOCKS)))
        rng = np.random.default_rng(dimensions)
        self.codes = []
        for _ in range(CODES):
            rotation = np.linalg.qr(rng.normal(size=(self.padded, self.padded)))[0]
            blocks = []
            for span in np.array_split(rotation, BLOCKS, axis=1):
                words = rng.normal(size=(self.words, span.shape[1]))
                words /= np.linalg.norm(words, axis=1)[:, None] * math.sqrt(BLOCKS)
                blocks.append(span @ words.T)
            self.codes.append(blocks)
        #: Filters of other dimensions have other numbers.
        self.first = dimensions * CODES * self.words ** BLOCKS

    def filters(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) for every filter that each unit vector passes, by row and filter."""
        unit = np.pad(unit, ((0, 0), (0, self.padded - unit.shape[1])))
        rows, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        step = max(1, _CELLS // self.words ** 2)
        for start in range(0, len(unit), step):
            for number, blocks in enumerate(self.codes):
                scores = [unit[start:start + step] @ block for block in blocks]
                at = np.arange(len(scores[0]))
                total, code = np.zeros(len(at)), np.full(len(at), number)
                for k, score in enumerate(scores):
                    # What the blocks to come can add at most decides which beginnings are worth going on with.
                    rest = sum((later.max(1) for later in scores[k + 1:]), np.zeros(len(score)))
                    sums = total[:, None] + score[at]
                    which, word = np.nonzero(sums >= (self.threshold - rest[at])[:, None])
                    at, total, code = at[which], sums[which, word], code[which] * self.words + word
                rows.append(at + start)
                found.append(code + self.first)
        row, code = np.concatenate(rows), np.concatenate(found)
        order = np.lexsort((code, row))
        return row[order], code[order]


@lru_cache(maxsize=8)
def _code(dimensions: int, n: int, cosine: float) -> CapCode:
    return CapCode(dimensions, n, cosine)


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def share_earlier(member: np.ndarray, filters: np.ndarray, current: int, n: int) -> np.ndarray:
    """Which of ``n`` members share a filter before ``current``, so that another task has their pair."""
    early = filters < current
    member = member[early]
    _, column, held = np.unique(filters[early], return_inverse=True, return_counts=True)
    several = held[column] > 1
    member, column = member[several], column[several]
    shared = np.zeros((n, n), bool)
    for start in range(0, len(held), 2048):
        here = (column >= start) & (column < start + 2048)
        if here.any():
            holds = np.zeros((n, 2048), np.float32)
            holds[member[here], column[here] - start] = 1
            shared |= holds @ holds.T > 0
    return shared


def forest(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect what ``linked`` connects, fewer than there are rows."""
    left = np.ones(len(linked), bool)
    a, b = [], []
    for start in range(len(linked)):
        todo = [start] if left[start] else []
        left[start] = False
        while todo:
            i = todo.pop()
            found = np.flatnonzero(linked[i] & left)
            left[found] = False
            a += [i] * len(found)
            b += found.tolist()
            todo += found.tolist()
    return a, b


def _group_links(group: pa.RecordBatch, cosine: float) -> list[tuple]:
    """(uid, None, linked vectors) per linked vector and (uid, uid, None) per link, of one pair of tiles."""
    if group.num_rows < 2:
        return []
    unit = unit_vectors(group["embedding"])
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    if group["i"][0] != group["j"][0]:
        tile = group["mine"].to_numpy()
        linked &= tile[:, None] != tile
    at = np.flatnonzero(linked.any(1))
    if not len(at):
        return []
    lists = group["filters"].take(pa.array(at))
    member = np.repeat(np.arange(len(at)), lists.value_lengths().to_numpy())
    earlier = share_earlier(member, lists.flatten().to_numpy(), group["filter"][0].as_py(), len(at))
    linked = linked[np.ix_(at, at)] & ~earlier
    uid, copies = group["uid"].to_numpy()[at], group["copies"].to_numpy()[at]
    counts = linked @ copies
    a, b = forest(linked)
    some = counts > 0
    return [*((u, None, n) for u, n in zip(uid[some].tolist(), counts[some].tolist())),
            *((u, v, None) for u, v in zip(uid[a].tolist(), uid[b].tolist()))]


def close_pairs(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between distinct vectors (columns uid, copies, embedding) of at least ``cosine``.

    Rows (a, NULL, n): ``a`` has ``n`` more linked vectors, copies counted.  Rows (a, b, NULL): links that
    connect what all links connect.  A pair counts in the first filter that both pass.  A filter with more
    than TILE members is cut into tiles, and each pair of tiles is compared on its own.
    """
    n = vectors.count()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                row, passed = _code(int(length), n, cosine).filters(unit_vectors(part["embedding"]))
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=part.num_rows))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(passed))
                yield pa.record_batch([*part.columns, lists], [*part.schema.names, "filters"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    filtered = staged(vectors.select("uid", "copies", "embedding").mapInArrow(
        decoded, f"uid long, copies long, embedding {kind}, filters array<long>"), "cap-filters")
    large = filtered.select(F.explode("filters").alias("filter")).groupBy("filter").count().where(
        F.col("count") > TILE).select("filter", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    placed = filtered.withColumn("filter", F.explode("filters")).join(broadcast_if_small(large), "filter", "left").withColumn(
        "tiles", F.coalesce("tiles", F.lit(1))).withColumn("mine", F.pmod(F.xxhash64("uid"), "tiles").cast("int"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "filter", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "mine", "uid", "copies",
        "embedding", "filters")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by group; a group may go on in the next batch."""
        rest = None
        for batch in batches:
            rows = batch if rest is None else pa.concat_batches([rest, batch])
            key = np.column_stack([rows[c].to_numpy() for c in ("filter", "i", "j")])
            cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1).tolist()]
            rest = rows.slice(cuts[-1])
            yield links(rows.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))
        if rest is not None:
            yield links([rest])

    def links(groups) -> pa.RecordBatch:
        found = [row for group in groups for row in _group_links(group, cosine)]
        return pa.record_batch([pa.array([r[k] for r in found], pa.int64()) for k in range(3)], ["a", "b", "n"])

    grouped = pairs.repartition("filter", "i", "j").sortWithinPartitions("filter", "i", "j")
    return staged(grouped.mapInArrow(compared, "a long, b long, n long"), "cap-links")


def link_vectors(df: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``df``.

    Vectors link when their cosine is at least ``cosine``; ``component_id`` is the least id reachable over
    links, the row's own included, and ``kept`` marks that row.  Equal vectors link with each other and are
    compared with the others once.  A vector that is NULL, empty, zero or holds a NULL or non-finite
    component links with nothing, and vectors of different lengths don't link.  Of 1,000 random pairs
    right at the least cosine 999 were found, of closer ones all.  No rows give no rows.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    distinct = staged(usable.groupBy("embedding").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
                      .withColumn("uid", F.monotonically_increasing_id()), "distinct-vectors")
    found = close_pairs(distinct, cosine)
    grouped = components(found.where("b IS NOT NULL"))
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("uid")).agg(F.sum("n").alias("others"))
    member = distinct.join(grouped, distinct.uid == grouped.node, "left").withColumn(
        "component", F.coalesce("component", "uid")).join(counts, "uid", "left")
    least = member.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labels = member.join(least, "component").select(
        "embedding", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(labels, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings, whatever their labels."""
    return link_vectors(read_table(spark, folder, "embeddings"))
