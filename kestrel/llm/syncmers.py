"""Fingerprints of documents from closed syncmers, with built-in SQL functions only.

A run of five words is an anchor if the least hash among its pairs of neighbouring words belongs to the
first or the last pair.  That depends on the run alone, so a passage has the same anchors in every document,
whatever stands around it, and equal anchors at matching positions show where two documents agree.  The share
of common anchors tells how alike whole documents are; the least hashes of the anchors are a short fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.frames import WORD_PATTERN, broadcast_if_small, documents, hidden, staged

#: Words of an anchor.  Its four pairs of neighbours are written out in ``with_placed_anchors``.
ANCHOR_WORDS = 5
#: Hashes in a fingerprint; a document with fewer anchors keeps them all.
SKETCH = 64
#: Documents that one task puts in order.
RANGE_ROWS = 5_000
#: Points at which the distribution of document ids is measured.
KNOTS = 64


def with_placed_anchors(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: all anchors of each text in order, with the position of their first word and a 32-bit hash.

    A text without such a run, as short ones are, has one anchor, all of it.  NULL, empty and blank texts have none.
    """
    words, pairs, found = hidden(df, f"{name}_words", f"{name}_pairs", f"{name}_found")
    after = lambda array, i: F.get(F.col(array), i)
    hashed = F.transform(F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD_PATTERN), F.lit(0)),
                         lambda word: F.xxhash64(word))
    joined = F.transform(F.col(words), lambda word, i: F.xxhash64(word, after(words, i + 1)))
    n_runs = F.size(pairs) - ANCHOR_WORDS + 1
    anchor = lambda position, value: F.struct(position.alias("position"), value.bitwiseAND(F.lit(0xFFFFFFFF)).alias("hash"))
    runs = F.transform(F.slice(F.col(pairs), F.lit(1), F.greatest(n_runs, F.lit(0))), lambda first, i: F.when(
        F.least(first, after(pairs, i + 3)) <= F.least(after(pairs, i + 1), after(pairs, i + 2)),
        anchor(i, F.xxhash64(first, after(pairs, i + 2), after(pairs, i + 3)))))
    whole = F.when(F.size(words) > 0, F.array(anchor(F.lit(0), F.xxhash64(words)))).otherwise(
        F.array().cast("array<struct<position:int,hash:bigint>>"))
    return df.withColumn(words, hashed).withColumn(pairs, joined).withColumn(found, F.array_compact(runs)).withColumn(
        name, F.when(F.size(found) > 0, F.col(found)).otherwise(whole)).drop(words, pairs, found)


def sketch(anchors: str) -> Column:
    """The sorted least hashes of a text's anchors."""
    return F.slice(F.sort_array(F.array_distinct(F.col(anchors)["hash"])), 1, SKETCH)


def with_anchors(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: the ``sketch`` of each text."""
    return with_placed_anchors(df, text, name).withColumn(name, sketch(name))


def likeness(a: str, b: str) -> Column:
    """Share of common hashes among all different ones of two texts' anchors (Jaccard); 1 if neither has any."""
    common = F.size(F.array_intersect(F.col(a)["hash"], F.col(b)["hash"]))
    union = F.size(F.array_union(F.col(a)["hash"], F.col(b)["hash"]))
    return F.when(union == 0, 1.0).otherwise(common / F.greatest(union, F.lit(1)))


def as_text(anchors: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits per hash."""
    return F.array_join(F.transform(anchors, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def with_next(df: DataFrame, order: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Adds the ``columns`` of the next row in the order of ``order``; the last row gets the first's.

    Rows are dealt out by ranges of ``order`` and sorted within them.  The first row of each range is also
    sent to the range before, so every row meets its successor in one task.  Rows that are equal in
    ``order`` follow each other by a hash of the columns; NULL comes last.
    """
    at, part, guest, to, first = hidden(df, "order_at", "order_part", "is_guest", "guest_of", "order_first")
    rows = df.withColumn(at, F.coalesce(F.col(order).cast("long"), F.lit(2**63 - 1)))
    ids = rows.select(at)
    n_ranges = ids.count() // RANGE_ROWS + 1
    n_knots = min(KNOTS, n_ranges)
    steps = -(-n_ranges // n_knots)
    knots = sorted(set(ids.approxQuantile(at, [i / n_knots for i in range(n_knots + 1)], 0.001))) or [0.0]
    # Within two measured points ids are taken as evenly spread.
    edges = F.array(*map(F.lit, knots))
    below = F.greatest(F.size(F.filter(edges, lambda k: k <= F.col(at).cast("double"))), F.lit(1))
    start = F.get(edges, below - 1)
    width = F.greatest(F.coalesce(F.get(edges, below), start + 1) - start, F.lit(1.0))
    inner = F.least(F.greatest(F.floor((F.col(at) - start) / width * steps), F.lit(0)), F.lit(steps - 1))
    range_of = below * steps + inner
    firsts = ids.groupBy(range_of.alias(part)).agg(F.min(at).alias(first))
    everything = Window.orderBy(part)
    last = F.max(part).over(Window.partitionBy())
    firsts = staged(firsts.select(first, F.coalesce(F.lag(part).over(everything), last).alias(to)), "range-starts")
    both = F.array(F.struct(range_of.alias("part"), F.lit(False).alias("guest")),
                   F.struct(F.col(to).alias("part"), F.lit(True).alias("guest")))
    dealt = rows.join(broadcast_if_small(firsts), F.col(at) == F.col(first), "left").withColumn(
        part, F.explode(F.when(F.col(to).isNull(), F.slice(both, 1, 1)).otherwise(both))).withColumn(
        guest, F.col(f"{part}.guest")).withColumn(part, F.col(f"{part}.part")).drop(first, to)
    following = Window.partitionBy(part).orderBy(guest, at, F.xxhash64(*columns))
    return dealt.withColumns({f"{prefix}{c}": F.lead(c).over(following) for c in columns}).where(~F.col(guest)).drop(at, part, guest)


def edited(text: Column, other: Column) -> Column:
    """``text`` with its last half replaced by as many first characters of ``other``, or all of them."""
    length = F.char_length(text)
    half = F.floor(length / 2).cast("int")
    return F.concat(F.left(text, length - half), F.left(other, half))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: anchors and fingerprints of its text and of an edited copy, and how alike they and the next document's are."""
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Anchors take more room than texts, so only texts are shuffled.
    rows = with_next(docs, "doc_id", ["text"]).withColumn("edited", edited(F.col("text"), F.col("next_text")))
    for text in ("text", "next_text", "edited"):
        rows = with_placed_anchors(rows, text, f"{text}_anchors")
    return rows.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(sketch("text_anchors")).alias("fingerprint"), as_text(sketch("edited_anchors")).alias("edited_fingerprint"),
        likeness("text_anchors", "edited_anchors").alias("near_edited"), likeness("text_anchors", "next_text_anchors").alias("near_next"),
        F.col("text_anchors").alias("anchors"), "edited_anchors")
