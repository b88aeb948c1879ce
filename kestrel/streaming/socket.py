"""Jobs over a socket line feed: (arrival_ts TIMESTAMP, line STRING).

A line's tokens are its non-empty pieces split on U+0020; lines without tokens are skipped.
key = first token (exact); n = second token as a 32-bit integer when it is only ASCII digits with
an optional '-', else NULL.  Time is the arrival time.  Windows are half-open [start, end) and
aligned to whole seconds UTC; a one-second interval is what the feed calls a batch.

The per-second and per-window counts have no time limit, so late lines count too.  Apply them to
each micro-batch (the runner's ``transform``) and add up the stored parts when reading: that keeps
no state at all.  Jobs that emit final results only carry a watermark (``lateness``) instead, and
drop a window once the watermark passes its end.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kestrel.functions.numbers import strict_int
from kestrel.functions.text import tokens
from kestrel.streaming.store import StoredTable

LATENESS = "3 minutes"


def parse(feed: DataFrame) -> DataFrame:
    """(arrival_ts, key, n) for every line with tokens; stateless, so it runs in any mode."""
    toks = tokens(F.col("line"))
    return (feed.select("arrival_ts", toks.alias("_t"))
            .where(F.size("_t") > 0)
            .select("arrival_ts", F.get("_t", 0).alias("key"), strict_int(F.get("_t", 1)).alias("n")))


def scale(parsed: DataFrame, factor: int = 10) -> DataFrame:
    """A batch transformation applied to every micro-batch: n times ``factor`` as BIGINT."""
    return parsed.select("arrival_ts", "key", (F.col("n").cast("bigint") * factor).alias("n10"))


def second_counts(parsed: DataFrame) -> DataFrame:
    """Lines per key within each one-second interval (per batch, never cumulative)."""
    return (parsed.groupBy(F.window("arrival_ts", "1 second").alias("w"), "key")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("batch_start"), "key", "n"))


def window_counts(parsed: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Lines per key per window of ``size`` starting every ``slide`` (tumbling when omitted)."""
    w = F.window("arrival_ts", size, slide) if slide else F.window("arrival_ts", size)
    return (parsed.groupBy(w.alias("w"), "key").agg(F.count(F.lit(1)).alias("n_lines"))
            .select(F.col("w.start").alias("window_start"), "key", "n_lines"))


def sliding_counts(parsed: DataFrame, size: str = "5 seconds", slide: str = "1 second") -> DataFrame:
    """Lines per key per sliding window of one batch; ``size`` is a multiple of ``slide``.

    Lines are counted per ``slide`` first, and only those counts are copied into the windows.
    """
    panes = parsed.groupBy(F.window("arrival_ts", slide).alias("pane"), "key").agg(F.count(F.lit(1)).alias("n"))
    return (panes.groupBy(F.window("pane.start", size, slide).alias("w"), "key").agg(F.sum("n").alias("n_lines"))
            .select(F.col("w.start").alias("window_start"), "key", "n_lines"))


def window_partials(parsed: DataFrame, size: str = "5 seconds", slide: str = "1 second") -> DataFrame:
    """Each one-second batch's per-key count listed inside every window containing it, unmerged."""
    return (parsed.groupBy(F.window("arrival_ts", size, slide).alias("w"),
                     F.date_trunc("second", "arrival_ts").alias("batch_start"), "key")
            .agg(F.count(F.lit(1)).alias("n_lines"))
            .select(F.col("w.start").alias("window_start"), "batch_start", "key", "n_lines"))


def sliding_from_panes(parsed: DataFrame, size: str = "5 seconds", slide: str = "1 second",
                       lateness: str = LATENESS) -> DataFrame:
    """The sliding count maintained from one-second panes.

    Each line is counted once into its pane; a window's count is the sum of the panes inside it,
    so a window gains its entering pane and loses its leaving one.  Both aggregations are
    bounded by the watermark and the query runs in append mode: a window is emitted once, when
    it can no longer change, and its state is then dropped.
    """
    panes = (parsed.withWatermark("arrival_ts", lateness)
             .groupBy(F.window("arrival_ts", slide).alias("pane"), "key")
             .agg(F.count(F.lit(1)).alias("c")))
    return (panes.groupBy(F.window(F.window_time("pane"), size, slide).alias("w"), "key")
            .agg(F.sum("c").alias("n_lines"))
            .select(F.col("w.start").alias("window_start"), "key", "n_lines"))


def running_counts(parsed: DataFrame) -> DataFrame:
    """Cumulative lines per key over the whole stream; run in update mode, every key is kept."""
    return parsed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))


KEPT = "arrival_ts timestamp, key string, n int"
#: The part of the allowed lines' table that holds what the first second may still need.
ASIDE = "aside"


def allow_list_updater(table: StoredTable, first: tuple[int, int] = (1, 5),
                       later: tuple[int, int] = (6, 15)) -> Callable[[DataFrame, int], None]:
    """Keeps the allowed lines of a parsed feed in ``table`` (columns KEPT), as a function for each batch.

    Lines of the feed's first second must have ``n`` on the ``first`` list, all others on the ``later`` one.
    When a batch brings an older second, that one becomes the first: what was kept of the former first second
    is taken back, and its lines are checked against the later list.  The first second's lines are put aside
    for that; ``allowed_lines`` reads the table without them.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= table.batch:
            return
        second = F.unix_seconds(F.date_trunc("second", "arrival_ts"))
        oldest = batch.agg(F.min(second)).first()[0]
        if oldest is None:
            return
        known = table.note if table.note is not None else oldest
        start = min(known, oldest)
        on_first, on_later = F.col("n").between(*first), F.col("n").between(*later)
        earlier = table.read([ASIDE])
        early = batch.where((second == start) & (on_first | on_later))
        kept = batch.where((second > start) & on_later)
        if start < known:
            kept = kept.unionByName(earlier.where(on_later))
        else:
            early = early.unionByName(earlier)
        names = [ASIDE, "first"]
        rows = kept.withColumn("part", F.lit(f"batch-{batch_id}")).unionByName(
            early.withColumn("part", F.explode(F.when(on_first, F.array(*map(F.lit, names))).otherwise(F.array(F.lit(ASIDE))))))
        table.replace(batch_id, rows, names, note=start)
    return update


def allowed_lines(table: StoredTable) -> DataFrame:
    """The lines that the lists allow, of all batches so far."""
    return table.read(n for n in table.parts if n != ASIDE)


#: A key's lines are kept in spans of so many microseconds, so a busy key is spread over tasks.
SPAN_US = 60_000_000
PLACED = "key string, span long, us long, position long"
SPAN_LINES = "us array<long>, lines array<string>"


def _place(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Puts a batch's lines in their places within one key's span, and gives out every place that changed.

    Times are epoch microseconds: pandas would show them in the session's time zone."""
    known = sorted(zip(*state.get)) if state.exists else []
    fresh = sorted(row for b in batches for row in zip(b["us"].tolist(), b["line"].tolist()))
    if not fresh:
        return
    same = bisect_right(known, fresh[0])
    rows = sorted(known + fresh)
    state.update(tuple(map(list, zip(*rows))))
    yield pd.DataFrame({"key": key[0], "span": key[1], "us": [us for us, _ in rows[same:]],
                        "position": range(same + 1, len(rows) + 1)})


def placed_lines(feed: DataFrame) -> DataFrame:
    """(key, span, us, position): each line's place among its key's lines of one span, in (arrival_ts, line) order.

    Custom keyed state (``applyInPandasWithState``) holds the lines of each span, however late they come.  A
    late line moves those behind it, which are given out again: the last row of a (key, span, position) counts.
    """
    from kestrel.session import ship_package

    ship_package(feed.sparkSession)
    toks = tokens(F.col("line"))
    us = F.unix_micros("arrival_ts")
    keyed = feed.select(us.alias("us"), "line", toks.alias("_t")).where(F.size("_t") > 0).select(
        F.get("_t", 0).alias("key"), F.expr(f"us div {SPAN_US}").alias("span"), "us", "line")
    return keyed.groupBy("key", "span").applyInPandasWithState(
        _place, PLACED, SPAN_LINES, "update", GroupStateTimeout.NoTimeout)


def running_totals(placed: DataFrame) -> DataFrame:
    """For every line, its key's number of lines so far, from the last places that ``placed_lines`` gave out.

    Only the spans' sizes are put in order; a line's total is those of the earlier spans plus its position.
    """
    sizes = placed.groupBy("key", "span").agg(F.max("position").alias("size"))
    before = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("key", "span", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return placed.join(sizes, ["key", "span"]).select(
        F.timestamp_micros("us").alias("arrival_ts"), "key", (F.col("before") + F.col("position")).alias("total"))


def socket_feed(spark, host: str, port: int) -> DataFrame:
    """Lines from a TCP text socket as (arrival_ts, line); arrival time is stamped on receipt.

    The socket source keeps no replayable offsets, so it suits demos and tests; production feeds
    should land in a replayable source (files, a message queue) first.
    """
    raw = (spark.readStream.format("socket").option("host", host).option("port", str(port))
           .option("includeTimestamp", "true").load())
    return raw.select(F.col("timestamp").alias("arrival_ts"), F.col("value").alias("line"))


def second_word_counts(feed: DataFrame) -> DataFrame:
    """Occurrences of every token (not only the first) within each one-second batch."""
    words = feed.select("arrival_ts", F.explode(tokens(F.col("line"))).alias("word"))
    return (words.groupBy(F.window("arrival_ts", "1 second").alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("batch_start"), "word", "n"))
