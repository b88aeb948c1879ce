"""Jobs over a message-queue topic stream: (key, value, topic, partition, offset, timestamp).

``(topic, partition, offset)`` identifies a record; a record delivered twice is one record.
Deduplication remembers a record for a fixed time after it arrived, whatever the record's own time, so
its state is bounded and no late record is lost.

The Kafka helpers build reader and writer options; the transformations are the same whether the
records come from Kafka or from a replayed file.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table
from kestrel.streaming.store import StoredTable

ID = ["topic", "partition", "offset"]
LATENESS = "4 hours"
REDELIVERY_GAP = "1 day"


def kafka_reader(spark: SparkSession, bootstrap: str, pattern: str | None = None,
                 topics: list[str] | None = None, starting: dict | str = "earliest",
                 max_offsets_per_trigger: int | None = None):
    """A Kafka stream reader subscribed by pattern or topic list.

    ``starting`` is 'earliest', 'latest' or {topic: {partition: offset}}.  A fixed cap on records
    per trigger replaces the adaptive back-pressure of older consumers.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
    reader = reader.option("subscribePattern", pattern) if pattern else reader.option("subscribe", ",".join(topics or []))
    reader = reader.option("startingOffsets", starting if isinstance(starting, str) else json.dumps(
        {t: {str(p): o for p, o in parts.items()} for t, parts in starting.items()}))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader


def from_kafka(raw: DataFrame) -> DataFrame:
    """Kafka source rows with key and value as strings."""
    return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic",
                      "partition", "offset", "timestamp")


def to_kafka(records: DataFrame, topic: str | None = None) -> DataFrame:
    """String key and value columns, as the Kafka sink expects; NULL keys stay NULL.

    With ``topic`` every row also names the output topic it goes to.
    """
    target = [F.lit(topic).alias("topic")] if topic else []
    return records.select(F.col("key").cast("string"), F.col("value").cast("string"), *target)


def deduplicated(records: DataFrame, gap: str = REDELIVERY_GAP) -> DataFrame:
    """Each record once, however late it is.

    In a stream, ``gap`` must exceed the time between two deliveries.  Records that are stored already are
    compared all at once, which saves a stream of many small batches its state.
    """
    if not records.isStreaming:
        return records.dropDuplicates(ID)
    arrived = records.withColumn("_arrived", F.current_timestamp())
    return arrived.withWatermark("_arrived", gap).dropDuplicatesWithinWatermark(ID).drop("_arrived")


def hourly_key_counts(records: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Records per topic, hour of record time and key (NULL keys are a group); update mode.

    Hours more than ``lateness`` behind the latest record are final; records for them are dropped.
    """
    return (records.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(ID)
            .groupBy("topic", F.window("timestamp", "1 hour").alias("w"), "key")
            .agg(F.count(F.lit(1)).alias("records"))
            .select("topic", F.col("w.start").alias("window_start"), "key", "records"))


def seek(records: DataFrame, starts: dict[int, int] | None = None, default_start: int = 22) -> DataFrame:
    """Records at or after their partition's start offset (``default_start`` for the rest)."""
    start = F.lit(default_start).cast("bigint")
    for part, off in (starts or {}).items():
        start = F.when(F.col("partition") == part, F.lit(off).cast("bigint")).otherwise(start)
    return records.where(F.col("offset") >= start)


def batch_offset_ranges(batch: DataFrame) -> DataFrame:
    """Per topic partition, the offset range a micro-batch consumed: start inclusive, end exclusive."""
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("records"))


def committed_ranges(stored: DataFrame) -> DataFrame:
    """The whole stream's consumed range per topic partition from the stored batch ranges."""
    return stored.groupBy("topic", "partition").agg(
        F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset"),
        F.sum("records").alias("records"))


def publish_to_kafka(records: DataFrame, bootstrap: str, topic: str, checkpoint: str):
    """Starts publishing string key/value rows to ``topic``.

    Progress is kept in ``checkpoint``; a restarted query resumes after the last committed batch.
    """
    return (to_kafka(records).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def concat_values_by_key(batch: DataFrame, offsets_each: int = 10_000) -> DataFrame:
    """Within one micro-batch, each (topic, key)'s values joined in (partition, offset) order.

    Values are joined within ranges of ``offsets_each`` offsets first, so one busy key's values are spread
    over tasks, and only the joined pieces of a key meet.
    """
    def joined(items: Column) -> Column:
        return F.array_join(F.transform(F.sort_array(F.collect_list(items)), lambda x: x["value"]), "")
    place = F.expr(f"offset div {offsets_each}").alias("place")
    pieces = batch.groupBy("topic", "key", "partition", place).agg(joined(F.struct("offset", "value")).alias("value"))
    return pieces.groupBy("topic", "key").agg(joined(F.struct("partition", "place", "value")).alias("values"))


RECORDS = "key string, value string, partition int, offset bigint, timestamp timestamp"


def latest_by_key(records: DataFrame) -> DataFrame:
    """Each key's record with the greatest timestamp; ties go to the greater partition, then offset."""
    order = F.struct("timestamp", "partition", "offset")
    latest = records.groupBy("key").agg(F.max_by(F.struct("value", "partition", "offset", "timestamp"), order).alias("_r"))
    return latest.select("key", "_r.*")


def table_updater(table: StoredTable, topic: str, part: Column,
                  merge: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Keeps ``table`` up to date with the keyed records of ``topic``, as a function for each batch.

    ``part`` deals the records out over parts, and a batch rewrites only those that it has records for:
    ``merge`` gets their stored rows and new records.  It must give the same however they are cut into
    batches.  Records without a key are skipped.  The commit notes the offsets that the batch consumed.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= table.batch:
            return
        named = part.cast("string").alias("part")
        batch = batch.where((F.col("topic") == topic) & F.col("key").isNotNull()).persist()
        names = [r.part for r in batch.select(named).distinct().collect()]
        offsets = [[r.partition, r.start_offset, r.end_offset] for r in batch_offset_ranges(batch).collect()]
        merged = merge(table.read(names).unionByName(batch.drop("topic")))
        table.replace(batch_id, merged.select("*", named), names, note=offsets)
        batch.unpersist()
    return update


def key_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(buckets))


def latest_updater(table: StoredTable, topic: str, buckets: int = 64) -> Callable[[DataFrame, int], None]:
    """Keeps ``table`` (columns RECORDS) at each key's latest record; late and repeated ones change nothing newer."""
    return table_updater(table, topic, key_bucket(buckets), latest_by_key)


def record_updater(table: StoredTable, topic: str, buckets: int = 8) -> Callable[[DataFrame, int], None]:
    """Keeps every record once in ``table`` (columns RECORDS), by day, so a late record rewrites only its day."""
    return table_updater(table, topic, F.concat_ws("-", F.to_date("timestamp"), key_bucket(buckets)),
                         lambda records: records.dropDuplicates(["partition", "offset"]))


def key_history(records: DataFrame) -> DataFrame:
    """(key, period, value, valid_from, valid_to, records): which value each key had from when to when.

    ``records`` holds each record once.  Neighbours with equal values are joined within days first, and then
    only those runs are put in order, so a busy key's records are spread over tasks.
    """
    def runs(rows: DataFrame, keys: list[str]) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy("place")
        fresh = F.row_number().over(in_order).eqNullSafe(1) | ~F.col("value").eqNullSafe(F.lag("value").over(in_order))
        numbered = rows.withColumn("fresh", fresh.cast("long")).withColumn("period", F.sum("fresh").over(in_order))
        return numbered.groupBy(*keys, "period").agg(F.min("place").alias("place"), F.first("value").alias("value"), F.sum("records").alias("records"))
    place = F.struct("timestamp", "partition", "offset").alias("place")
    days = runs(records.select("key", F.to_date("timestamp").alias("day"), place, "value", F.lit(1).alias("records")), ["key", "day"])
    start = F.col("place.timestamp")
    following = F.lead(start).over(Window.partitionBy("key").orderBy("period"))
    return runs(days.drop("period"), ["key"]).select(
        "key", "period", "value", start.alias("valid_from"), following.alias("valid_to"), "records")


def offset_gaps(records: DataFrame, offsets_each: int = 1_000_000) -> DataFrame:
    """Every range of missing offsets between the first and the last of each topic partition, with the time around it.

    Neighbours are compared within ranges of ``offsets_each`` offsets, and the ranges' ends with each other,
    so a large partition is spread over tasks.
    """
    seen = records.groupBy("topic", "partition", "offset").agg(F.min("timestamp").alias("timestamp"))
    seen = seen.select("topic", "partition", F.struct("offset", "timestamp").alias("at"), F.expr(f"offset div {offsets_each}").alias("range"))
    ranges = seen.groupBy("topic", "partition", "range").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    within = F.lead("at").over(Window.partitionBy("topic", "partition", "range").orderBy("at"))
    across = F.lead("first").over(Window.partitionBy("topic", "partition").orderBy("range"))
    steps = seen.select("topic", "partition", "at", within.alias("next")).union(
        ranges.select("topic", "partition", "last", across))
    return steps.where("next.offset > at.offset + 1").select(
        "topic", "partition", (F.col("at.offset") + 1).alias("first_missing"), (F.col("next.offset") - 1).alias("last_missing"),
        (F.col("next.offset") - F.col("at.offset") - 1).alias("missing"), F.col("at.timestamp").alias("before_ts"),
        F.col("next.timestamp").alias("after_ts"))


def table_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The offsets that the stored records of all topics lack."""
    return offset_gaps(read_table(spark, folder, "topic_records"))


OFFSET_GAPS_SQL = """
WITH d AS (SELECT topic, partition, "offset" AS o, min(timestamp) AS ts FROM topic_records GROUP BY ALL),
n AS (SELECT *, lead(o) OVER w AS next, lead(ts) OVER w AS after_ts FROM d WINDOW w AS (PARTITION BY topic, partition ORDER BY o))
SELECT topic, partition, o + 1 AS first_missing, next - 1 AS last_missing, next - o - 1 AS missing, ts AS before_ts, after_ts
FROM n WHERE next > o + 1
"""
