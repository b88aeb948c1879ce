"""Small DataFrame helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import ship_package, work_path
from kestrel.sources.tables import read_table

#: A word is a run of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: A DataFrame of at most this many narrow rows (tens of bytes each) may be broadcast.
BROADCAST_ROWS = 200_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents; also makes this package importable by Python workers."""
    ship_package(spark)
    return read_table(spark, folder, "documents")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage and fixes values that a recomputation could change (row ids, sampled ranges):
    lost executors then only re-read files.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hints a broadcast only after counting; larger frames are left to the shuffled join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def hidden(df: DataFrame, *names: str) -> list[str]:
    """Column names derived from ``names`` that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found
