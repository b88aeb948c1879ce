"""Exact search for the vectors with the largest inner products, over an impact-ordered index.

Vectors are quantized to integers.  Every block of vectors keeps its components as posting segments, the
largest magnitudes first.  A search adds up segments in that order.  What the segments still to come can
change is bounded by the norms of query and remaining components, so the search stops as soon as few
vectors can still be among the best; these are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.frames import staged
from kestrel.session import ship_package
from kestrel.sources.tables import read_table

SCALE = 256
BEST = 5
#: Largest score; larger ones are reported as this.
MAX_SCORE = 2**63 - 1
#: Vectors in a block of the index; queries sent to the tasks at once; queries scored together.
BLOCK_VECTORS = 4096
QUERY_BLOCK = 50_000
QUERY_TILE = 512
#: The search stops when at most this share of a block can still be among the best.
POSSIBLE_SHARE = 0.02

INDEX = "ids binary, n_dims int, segments array<struct<places: binary, codes: binary>>"


def quantized(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(vec_id, codes): floor(256 x) of every component.

    Leaves out rows without an id, and vectors that are NULL or have a NULL or non-finite component.  Codes are
    whole numbers kept as doubles, which hold them exactly at any magnitude.
    """
    scaled = lambda x: x.cast("double") * SCALE
    usable = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(scaled(x)) < float("inf")))
    codes = F.transform(embedding, lambda x: F.when(F.abs(scaled(x)) < 2.0**53, F.floor(scaled(x)).cast("double")).otherwise(scaled(x)))
    return vectors.where(F.col(vec_id).isNotNull() & usable).select(F.col(vec_id).cast("long").alias("vec_id"), codes.alias("codes"))


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices of whole numbers, in 64 bits where they surely fit, else in Python's."""
    reach = np.maximum(np.abs(a).max(1, initial=1), np.abs(b).max(1, initial=1))
    small = reach < 2.0**31 / max(1, a.shape[1]) ** 0.5
    scores = np.empty(len(a), np.int64)
    scores[small] = np.einsum("ij,ij->i", a[small].astype(np.int64), b[small].astype(np.int64))
    for row in np.flatnonzero(~small):
        score = sum(int(x) * int(y) for x, y in zip(a[row], b[row]))
        scores[row] = max(-MAX_SCORE, min(MAX_SCORE, score))
    return scores


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, codes) of a batch, for each length of its vectors."""
    ids, lists = np.asarray(batch.column(0)), batch.column(1)
    lengths = np.diff(np.asarray(lists.offsets))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield ids[rows], np.asarray(lists.take(pa.array(rows)).flatten(), float).reshape(len(rows), length)


def build_index(codes: DataFrame) -> DataFrame:
    """One row per block of vectors with equally many components.

    A segment holds the components whose magnitudes have the same number of bits: their places in the block
    and their codes.  The segments of the largest magnitudes come first.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                for ids, matrix in _matrices(batch.slice(start, BLOCK_VECTORS)):
                    values = matrix.ravel()
                    impacts = np.frexp(np.abs(values))[1]
                    segments = []
                    for impact in np.unique(impacts[impacts > 0])[::-1]:
                        places = np.flatnonzero(impacts == impact).astype(np.int32)
                        segments.append({"places": places.tobytes(), "codes": values[places].tobytes()})
                    yield pa.record_batch([
                        pa.array([ids.tobytes()], pa.binary()), pa.array([matrix.shape[1]], pa.int32()),
                        pa.array([segments], pa.list_(pa.struct([("places", pa.binary()), ("codes", pa.binary())])))],
                        ["ids", "n_dims", "segments"])

    return codes.mapInArrow(indexed, INDEX)


def possible_members(queries: np.ndarray, segments: list[np.ndarray], own: np.ndarray, least: np.ndarray, k: int) -> np.ndarray:
    """Which vectors of a block can be among the k best of each query.

    ``segments``: matrices of the block with one segment's components each; ``own``: pairs to leave out;
    ``least``: scores that a vector must reach at least, from other blocks.
    """
    size = own.shape[1]
    score = np.zeros(own.shape)
    norms = np.linalg.norm(queries, axis=1)[:, None]
    remaining = sum((np.square(s).sum(1) for s in segments), np.zeros(size))
    slack = 1e-9 * norms * np.sqrt(remaining) + 1e-6  # rounding of the sums below
    for segment in [None, *segments]:
        if segment is not None:
            score += queries @ segment.T
            remaining = np.maximum(0, remaining - np.square(segment).sum(1))
        open_part = norms * np.sqrt(remaining) + slack
        lower = np.where(own, -np.inf, score - open_part)
        reached = np.partition(lower, size - k, axis=1)[:, size - k] if size >= k else np.full(len(lower), -np.inf)
        possible = ~own & (score + open_part >= np.maximum(reached, least)[:, None])
        if possible.mean() <= POSSIBLE_SHARE:
            break
    return possible


def _best(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores of each query, sorted; ties go to smaller ids."""
    order = np.lexsort((vector, -score, query))
    query, vector, score = query[order], vector[order], score[order]
    starts = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.array([], int)
    rank = np.arange(len(query)) - np.repeat(starts, np.diff(np.r_[starts, len(query)]))
    return query[rank < k], vector[rank < k], score[rank < k]


def _search_block(index: DataFrame, ids: np.ndarray, codes: np.ndarray, k: int) -> DataFrame:
    """The k best of every task for one block of queries with equally many components."""
    sent = index.sparkSession.sparkContext.broadcast((ids, codes))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = sent.value
        tiles = range(0, len(query_ids), QUERY_TILE)
        best = {t: tuple(np.array([], np.int64) for _ in range(3)) for t in tiles}
        for row in (row for batch in batches for row in batch.to_pylist()):
            vector_ids = np.frombuffer(row["ids"], np.int64)
            parts = []
            for segment in row["segments"]:
                part = np.zeros((len(vector_ids), row["n_dims"]))
                part.ravel()[np.frombuffer(segment["places"], np.int32)] = np.frombuffer(segment["codes"])
                parts.append(part)
            vectors = sum(parts, np.zeros((len(vector_ids), row["n_dims"])))
            for t in tiles:
                tile, names = queries[t:t + QUERY_TILE], query_ids[t:t + QUERY_TILE]
                q, v, s = best[t]
                least = np.full(len(tile), -np.inf)
                full = np.flatnonzero(np.bincount(q, minlength=len(tile)) == k)
                least[full] = s[np.searchsorted(q, full, "right") - 1]
                possible = possible_members(tile, parts, names[:, None] == vector_ids, least, k)
                new_q, at = np.nonzero(possible)
                exact = exact_scores(tile[new_q], vectors[at])
                best[t] = _best(np.r_[q, new_q], np.r_[v, vector_ids[at]], np.r_[s, exact], k)
        for t, (q, v, s) in best.items():
            yield pa.record_batch([pa.array(x) for x in (query_ids[t + q], v, s)], ["query_id", "vec_id", "score"])

    return index.where(F.col("n_dims") == codes.shape[1]).mapInArrow(searched, "query_id long, vec_id long, score long")


def search(vectors: DataFrame, queries: DataFrame, k: int = BEST, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k largest inner products, ties to smaller ids.

    A query never finds rows with its own id.  Scores beyond 64 bits count as the largest that fit.  Vectors are compared if they have equally many components.
    Repeated queries count once per id.  Queries travel to the index in blocks of bounded size.
    """
    spark = vectors.sparkSession
    index = staged(build_index(quantized(vectors, vec_id, embedding)), "vector-index")
    asked = quantized(queries, vec_id, embedding).groupBy("vec_id", F.size("codes").alias("n")).agg(F.min("codes").alias("codes"))
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    waiting: dict[int, list] = {}
    asked = staged(asked, "queries")

    def answered(n: int) -> DataFrame:
        rows = waiting.pop(n)
        codes = np.array([r.codes for r in rows], float).reshape(len(rows), n)
        return staged(_search_block(index, np.array([r.vec_id for r in rows], np.int64), codes, k), "found")

    for row in asked.toLocalIterator():
        waiting.setdefault(row.n, []).append(row)
        if len(waiting[row.n]) == QUERY_BLOCK:
            found = found.union(answered(row.n))
    for n in list(waiting):
        found = found.union(answered(n))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    ship_package(spark)
    vectors = read_table(spark, folder, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % 50 == 0))
