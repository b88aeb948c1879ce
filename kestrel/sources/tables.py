"""Input tables: one Parquet file or folder per table below an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of a text file that one task reads at most.
LARGEST_SPLIT = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<folder>/<name>.parquet``.

    Parquet scans prune columns and push filters, so jobs select what they need afterwards.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_text(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """One row per line of a text file or folder, in column ``value``; only a line feed ends a line.

    ``min_partitions`` asks for at least so many parts, for costly work on small files.  The files are split
    into smaller pieces, so no data moves; compressed files can't be split.  The piece size is a setting
    of a session, so such a frame belongs to a session of its own, which shares everything but settings and
    temporary views with ``spark``.
    """
    if min_partitions:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        size = -(-(files.agg(F.sum("length")).first()[0] or 0) // min_partitions)
        spark = spark.newSession()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(min(max(size, 1), LARGEST_SPLIT)))
    return spark.read.text(path, lineSep="\n")
