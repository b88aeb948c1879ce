"""Mixes the documents of several sources to target weights, measured in words.

Every document gets a random key from its id.  The mix takes each source's documents in key order until
its word budget is used up, and starts over when the budget exceeds the source.  The end is found by
distributed prefix sums: key ranges are summed first, then only the range in which the budget ends is
sorted.  What remains is one row per source, so documents decide on their own whether they belong.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.frames import broadcast_if_small, documents, hidden, n_words, staged

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix as a share of all words, and the most passes over one source.
SHARE = 1.5
MAX_EPOCHS = 2
#: Documents in one key range, on average.
RANGE_ROWS = 50_000


def random_key(doc_id: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(doc_id))


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` words to one row per source (source, source_size).

    ``share`` of all words is dealt by weight.  No source gives more than ``max_epochs`` times its words;
    what exceeds that goes to the others by weight.  Filling the sources in the order of words per unit of
    weight gives that result at once: the full ones come first.  One task handles these few rows.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    weighted = totals.select(
        "*", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("most"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * share
    left = lambda total, name: total - F.coalesce(F.sum(name).over(earlier), F.lit(0.0))
    levels = weighted.withColumn("budget", budget).withColumn(
        "full", F.col("most") * left(F.sum("weight").over(everything), "weight")
        <= F.col("weight") * left(F.col("budget"), "most"))
    open_words = F.col("budget") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(
        F.col("weight") * F.try_divide(open_words, open_weight))
    return levels.select("source", "source_size", target.alias("target"), "ranges")


def _where_it_ends(parts: DataFrame, by: str, rest: str, *keep: str) -> DataFrame:
    """Per source, the part in whose running total the budget ``rest`` ends, and the budget left there."""
    running = F.sum("size").over(Window.partitionBy("source").orderBy(by))
    before = parts.withColumn("before", running - F.col("size"))
    return before.where((F.col("before") < F.col(rest)) & (F.col("before") + F.col("size") >= F.col(rest))).select(
        "source", F.col(by), F.col("size").alias("part_size"), (F.col(rest) - F.col("before")).alias("left"), *keep)


def plan_mix(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: size, target, whole passes, and where the last pass ends.

    ``sizes`` has (source, key, size) per document.  The last pass takes keys below ``cut_key`` whole and
    ``cut_left`` of the ``cut_size`` words at that key.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count("*") / RANGE_ROWS).alias("ranges"))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = staged(source_targets(totals, weights, share, max_epochs).withColumn("epochs", epochs).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")
    named = lambda df, *names: df.select(F.col("source").alias("name"), *names)
    # Equal ranges of the random key hold about equally many documents.
    place = F.floor((F.col("key") / F.lit(2.0**64) + 0.5) * F.col("ranges"))
    placed = sizes.join(broadcast_if_small(named(targets, "ranges", "rest")), F.col("source").eqNullSafe(F.col("name"))
                        ).select("source", "key", "size", "rest", place.alias("range"))
    ranges = placed.groupBy("source", "range", "rest").agg(F.sum("size").alias("size"))
    last = staged(_where_it_ends(ranges, "range", "rest").select(
        F.col("source").alias("name"), F.col("range").alias("last_range"), "left"), "mix-ranges")
    inside = placed.join(broadcast_if_small(last), F.col("source").eqNullSafe(F.col("name"))
                         & (F.col("range") == F.col("last_range")))
    keys = inside.groupBy("source", "key", F.col("left").alias("budget")).agg(F.sum("size").alias("size"))
    cuts = _where_it_ends(keys, "key", "budget").select(
        F.col("source").alias("name"), F.col("key").alias("cut_key"), F.col("left").alias("cut_left"),
        F.col("part_size").alias("cut_size"))
    return staged(targets.join(cuts, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "source", "source_size", "target", "epochs", "cut_key", "cut_left", "cut_size"), "mix-plan")


def taken_words(size: Column, key: Column) -> Column:
    """Words that the mix takes of a document, repeats counted; the last document is cut at the budget."""
    last_pass = F.when(key < F.col("cut_key"), size).when(
        key == F.col("cut_key"), F.floor(size * F.col("cut_left") / F.col("cut_size"))).otherwise(0)
    return (F.col("epochs") * size + last_pass).cast("long")


def document_sizes(df: DataFrame, text: str, doc_id: str, source: str, seed: int) -> DataFrame:
    return staged(df.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                            n_words(F.col(text)).alias("size"), random_key(doc_id, seed).alias("key")), "mix-sizes")


def mix_documents(df: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source", seed: int = 0,
                  weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The rows of ``df`` that belong to the mix, each as often as the mix takes it.

    Documents stay whole: the one at which a budget ends is in if at least half of it fits.  Documents
    without a source form a source of their own.  Rows with one id get the same random key and share its
    place.  A source without words gives no documents.
    """
    plan = plan_mix(document_sizes(df, text, doc_id, source, seed), weights, share, max_epochs)
    name, epochs, cut, whole, copy = hidden(df, "mix_source", "mix_epochs", "mix_cut", "mix_whole", "mix_copy")
    decided = plan.select(F.col("source").alias(name), F.col("epochs").alias(epochs), F.col("cut_key").alias(cut),
                          (F.col("cut_left") * 2 >= F.col("cut_size")).alias(whole))
    key = random_key(doc_id, seed)
    again = (key < F.col(cut)) | ((key == F.col(cut)) & F.col(whole))
    copies = F.col(epochs).cast("int") + F.coalesce(again, F.lit(False)).cast("int")
    joined = df.join(broadcast_if_small(decided), df[source].cast("string").eqNullSafe(F.col(name)))
    return joined.withColumn(copy, F.explode(F.array_repeat(F.lit(1), copies))).select(*df.columns)


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    sizes = document_sizes(documents(spark, folder), "text", "doc_id", "source", seed=0)
    plan = plan_mix(sizes).withColumnRenamed("source", "name")
    return sizes.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", taken_words(F.col("size"), F.col("key")).alias("taken"))
