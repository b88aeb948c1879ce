"""Which sources of a language differ in their words, and by which words.

The counts of each term in each source form a matrix with mostly empty corners.  Its columns are dealt
out over tasks; each task keeps its part as a quadtree whose bitmaps (a K²-tree, K = 2) mark the quadrants
that hold counts, and walks down the tree for all pairs of sources at once.  Where both sources' quadrants
are empty, all their terms cost the same, so they are priced with one product; only quadrants with counts
are opened.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.frames import documents, staged

#: A term counts if at least so many documents of its language hold it.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Shares are whole numbers out of this many.
UNIT = 1_000_000_000
#: Terms held in memory before a task passes their counts on.
HELD_TERMS = 300_000
#: Counts in one part of the matrix, about.
PART_CELLS = 250_000
#: Rows and columns of the quadtree's leaves, and sources compared at once.
LEAF, WINDOW = 32, 1024

# Terms are runs of letters: A-Z in lower case, a-z, and everything beyond ASCII.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of each term, in parts that add up."""

    def rows(counts: dict) -> pa.RecordBatch:
        flat = [(lang, source, term, n, held[term])
                for (lang, source), (found, held) in counts.items() for term, n in found.items()]
        lang, source, term, n, held = zip(*flat) if flat else [()] * 5
        return pa.record_batch([pa.array(lang, pa.string()), pa.array(source, pa.string()),
                                pa.array(term, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()),
                                pa.array(held, pa.int64())], ["lang", "source", "term", "n", "docs"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                found, held = counts.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                terms = text.as_py().translate(_LETTERS).split()
                found.update(terms)
                held.update(set(terms))
            if sum(len(found) for found, _ in counts.values()) > HELD_TERMS:
                yield rows(counts)
                counts = {}
        yield rows(counts)

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        counted, "lang string, source string, term string, n long, docs long")


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (counts + 2) / total), exact for totals up to 9e15."""
    rest, share = counts + 2, 0
    for _ in range(3):  # a thousandth at a time, so that nothing overflows
        rest = rest * 1000
        share = share * 1000 + rest // total
        rest = rest % total
    return share + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


class CountTree:
    """A matrix of counts as a quadtree.

    ``bits[level][node]`` says which of the node's four quadrants hold counts.  Nodes of a level are
    numbered in order, so the number of a quadrant is that of the set bits before it.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, shape: tuple[int, int]) -> None:
        self.shape = shape
        self.levels = max(0, math.ceil(math.log2(max(*shape, 1) / LEAF)))
        node = np.zeros(len(rows), np.int64)
        self.bits, self.ranks = [], []
        for level in range(self.levels):
            size = LEAF << (self.levels - level - 1)
            quadrant = node * 4 + rows // size % 2 * 2 + columns // size % 2
            bits = np.zeros((int(node.max(initial=-1)) + 1) * 4, bool)
            bits[quadrant] = True
            rank = np.cumsum(bits) - 1
            node = rank[quadrant]
            self.bits.append(bits)
            self.ranks.append(rank)
        order = np.argsort(node, kind="stable")
        self.cells = rows[order] % LEAF, columns[order] % LEAF, counts[order]
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(node))])

    def child(self, level: int, node: int | None, quadrant: int) -> int | None:
        """The quadrant's number on the next level; None if it is empty."""
        at = None if node is None else node * 4 + quadrant
        return int(self.ranks[level][at]) if at is not None and self.bits[level][at] else None

    def leaf(self, node: int | None) -> np.ndarray:
        block = np.zeros((LEAF, LEAF), np.int64)
        if node is not None:
            here = slice(self.ends[node], self.ends[node + 1])
            block[self.cells[0][here], self.cells[1][here]] = self.cells[2][here]
        return block

    def distances(self, totals: np.ndarray, first: int, second: int) -> np.ndarray:
        """Distances summed over all columns, of up to WINDOW rows from ``first`` to as many from ``second``."""
        n_rows, n_columns = self.shape
        a, b = (np.arange(start, min(start + WINDOW, n_rows)) for start in (first, second))
        sums = np.zeros((len(a), len(b)), np.int64)
        empty = shares(np.zeros(n_rows, np.int64), totals)
        todo = [(0, *(0 if len(self.cells[0]) else None,) * 2, 0, 0, 0)]
        while todo:
            level, left, right, row, other, column = todo.pop()
            size = LEAF << (self.levels - level)
            rows, others = (slice(max(at - start, 0), min(at + size, n_rows, start + WINDOW) - start)
                            for at, start in ((row, first), (other, second)))
            width = min(size, n_columns - column)
            if other < row or width <= 0 or rows.stop <= rows.start or others.stop <= others.start:
                continue
            if left is None and right is None:
                sums[rows, others] += width * distance(empty[a[rows]][:, None], empty[b[others]])
            elif level == self.levels:
                p, q = (shares(self.leaf(node)[at - start, :width], totals[at][:, None])
                        for node, at, start in ((left, a[rows], row), (right, b[others], other)))
                sums[rows, others] += distance(p[:, None], q).sum(2)
            else:
                half = size // 2
                todo += [(level + 1, self.child(level, left, 2 * i + k), self.child(level, right, 2 * j + k),
                          row + i * half, other + j * half, column + k * half)
                         for i in range(2) for j in range(2) for k in range(2)]
        return sums


_COLUMNS = ["lang", "source", "part", "item", "value"]


def _found(lang: str, part: str, source: pa.Array, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
    n = len(value)
    return pa.record_batch([pa.array([lang] * n, pa.string()), source, pa.array([part] * n, pa.string()), item,
                            pa.array(value, pa.int64())], _COLUMNS)


def _part_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One part of a language's matrix: distances of all pairs of sources, and each source's top terms.

    Rows without a term name all sources, with their totals in ``n`` and the language's in ``lang_n``.
    """
    table = pa.Table.from_batches(batches)
    is_source = pc.is_null(table["term"])
    sources = table.filter(is_source).sort_by("source")
    cells = table.filter(pc.invert(is_source)).sort_by([("lang_n", "descending"), ("term", "ascending")])
    lang, names = sources["lang"][0].as_py(), sources["source"].combine_chunks()
    # Without terms there is nothing to divide; any total will do.
    totals, lang_total = np.maximum(sources["n"].to_numpy(), 1), max(sources["lang_n"][0].as_py(), 1)
    row = pc.index_in(cells["source"], names).to_numpy().astype(np.int64)
    term = cells["term"].combine_chunks().dictionary_encode()
    column, counts = term.indices.to_numpy().astype(np.int64), cells["n"].to_numpy()

    tree = CountTree(row, column, counts, (len(names), len(term.dictionary)))
    for first in range(0, len(names), WINDOW):
        for second in range(first, len(names), WINDOW):
            sums = tree.distances(totals, first, second)
            a, b = np.nonzero(np.add.outer(np.arange(len(sums)) + first, -np.arange(sums.shape[1]) - second) < 0)
            one, other = names.take(pa.array(a + first)), names.take(pa.array(b + second))
            yield _found(lang, "pair", one, other, sums[a, b])
            yield _found(lang, "pair", other, one, sums[a, b])

    p, q = shares(counts, totals[row]), shares(cells["lang_n"].to_numpy(), np.int64(lang_total))
    more = np.flatnonzero(p > q)
    value = distance(p, q)[more]
    place = np.empty(len(term.dictionary), np.int64)
    place[pc.sort_indices(term.dictionary).to_numpy()] = np.arange(len(place))
    order = np.lexsort((place[column[more]], -value, row[more]))
    owner = row[more][order]
    top = order[np.arange(len(order)) - np.searchsorted(owner, owner) < TOP_TERMS]
    yield _found(lang, "term", names.take(pa.array(row[more][top])), term.dictionary.take(pa.array(column[more][top])), value[top])


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """How far the sources of each language are apart in their terms.

    ``docs`` has lang, source and text; NULLs are empty strings.  A language keeps the terms that at least
    ``least_documents`` of its documents hold.  A source's share of a term is 1 + floor(UNIT * (count + 2) /
    (its total + 2 * kept terms)); two shares p and q are floor((p - q)² / (p + q)) apart.

    Rows (lang, source, part, item, value, rank): part 'pair' has every other source of the language with
    the distance over all kept terms; part 'term' has the TOP_TERMS terms that the source uses more than
    the language as a whole.  Ranks start at the largest value; ties go to the lesser item.  A language
    with one source has no pairs, sources without terms are compared like others, and no rows give no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    by_term = Window.partitionBy("lang", "term")
    # Counts arrive summed up by task, so a term has few rows for each source.
    cells = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    cells = staged(cells.withColumns({"docs": F.sum("docs").over(by_term), "lang_n": F.sum("n").over(by_term)})
                   .where(F.col("docs") >= least_documents).drop("docs"), "term-counts")

    parts = max(1, math.ceil(cells.count() / PART_CELLS))
    langs = cells.groupBy("lang").agg(F.sum("n").alias("lang_n"), (2 * F.count_distinct("term")).alias("added"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(
        langs, "lang", "left").fillna(0, ["n", "lang_n", "added"])
    sources = sources.select("lang", "source", F.lit(None).cast("string").alias("term"), (F.col("n") + F.col("added")).alias("n"),
                             (F.col("lang_n") + F.col("added")).alias("lang_n"),
                             F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("column_part"))
    dealt = cells.withColumn("column_part", F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int"))
    found = sources.unionByName(dealt).groupBy("lang", "column_part").applyInArrow(
        _part_distances, "lang string, source string, part string, item string, value long")

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The sources of all documents compared."""
    return source_divergence(documents(spark, folder))
