"""Running a streaming query into an idempotent sink and reading the result back.

Every micro-batch is written by ``foreachBatch`` to its own folder ``_batch=<id>`` with mode
overwrite.  If Spark replays a batch after a failure, the folder is replaced, not appended to,
so the sink holds each batch exactly once.  Progress (offsets and state) lives in the query's
checkpoint folder; restarting with the same checkpoint resumes after the last committed batch.

For update-mode aggregations a key appears again whenever its value changes; ``read_sink`` with
``keys`` keeps each key's row from the latest batch, which is its final value.  Batches that were
counted on their own hold partial counts; ``read_sink`` with ``totals`` adds them up per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "_batch"


def batch_writer(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch (optionally transformed) to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def run(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "append",
        transform: Callable[[DataFrame, int], DataFrame] | None = None, **settings) -> StreamingQuery:
    """Starts ``stream`` into the idempotent batch sink and waits until the input is drained.

    An empty, schema-only batch -1 is written first, so the sink reads back as an empty table with
    the right columns even when no batch ever produced a row.  ``settings`` are those of ``run_batches``.
    """
    write = batch_writer(sink, transform)
    write(stream.sparkSession.createDataFrame([], stream.schema), -1)
    return run_batches(stream, write, checkpoint, output_mode, **settings)


def run_batches(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", available_now: bool = True, processing_time: str | None = None,
                name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Hands every micro-batch with its number to ``each`` and waits until the input is drained.

    ``each`` may get a batch again after a failure.  ``state_partitions`` fixes the
    number of partitions of the query's stateful operators; it applies only while the query
    starts (the session's setting is restored), and a restarted query keeps the number stored in
    its checkpoint.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(each)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    if processing_time or not available_now:
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def read_sink(spark: SparkSession, sink: str, schema: str | None = None,
              keys: Sequence[str] | None = None, totals: Sequence[str] | None = None) -> DataFrame:
    """All rows the sink received; with ``keys`` the latest row of every key, or the sums of ``totals``."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH} bigint")
    rows = reader.parquet(sink)
    values = [c for c in rows.columns if c != BATCH]
    if not keys:
        return rows.select(*values)
    if totals:
        return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in totals)).select(*values)
    others = [c for c in values if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(BATCH)).alias("_v"))
    return latest.select(*[F.col(k) for k in keys], *[F.col(f"_v.{c}").alias(c) for c in others]).select(*values)
