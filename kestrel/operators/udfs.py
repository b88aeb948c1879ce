"""User functions callable from SQL: scalar, aggregate and table functions.

All Python functions here are vectorized (Arrow batches) so each call handles a batch of rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udtf, pandas_udf, udtf

TIMES_TEN = "times_ten"
MEAN_SCORE = "mean_score"
TOKENS_OF = "tokens_of"
TOKENS_OF_BATCH = "tokens_of_batch"


@pandas_udf(T.IntegerType())
def times_ten(x: pd.Series) -> pd.Series:
    """x * 10; NULL stays NULL."""
    return (x.astype("Int64") * 10).astype("Int32")


@pandas_udf(T.DoubleType())
def mean_score(*columns: pd.Series) -> float:
    """True mean of the scores of one group, NULL when it has none.

    A second argument says how often each score occurs.  Counting equal scores first keeps groups small
    however many rows they have, because Python gets a whole group at once.
    """
    score = columns[0].dropna().astype("int64")
    weight = columns[1][score.index].astype("int64") if len(columns) > 1 else pd.Series(1, score.index)
    return float((score * weight).sum()) / int(weight.sum()) if len(score) else None


@udtf(returnType=T.StructType([T.StructField("word", T.StringType()), T.StructField("pos", T.IntegerType())]),
      useArrow=True)
class TokensOf:
    """One row per non-empty space-separated token of a line, with its 0-based position."""

    def eval(self, line: str):
        if line is None:
            return
        pos = 0
        for piece in line.split(" "):
            if piece:
                yield piece, pos
                pos += 1


@arrow_udtf(returnType=T.StructType([T.StructField("word", T.StringType()), T.StructField("pos", T.IntegerType())]))
class TokensOfBatch:
    """The same rows as ``TokensOf`` for a whole table argument, computed per Arrow batch:
    split with Arrow compute, drop empty pieces, number the remaining ones within each line."""

    def eval(self, batch):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        pieces = pc.split_pattern(batch.column(0), " ")
        flat = pc.list_flatten(pieces)
        owner = pc.list_parent_indices(pieces).to_numpy()
        keep = pc.not_equal(flat, "").fill_null(False)
        words = pc.filter(flat, keep)
        owner = owner[keep.to_numpy(zero_copy_only=False)]
        index = np.arange(len(owner))
        starts = np.r_[0, np.flatnonzero(np.diff(owner)) + 1] if len(owner) else np.array([], dtype=np.int64)
        first = np.repeat(starts, np.diff(np.r_[starts, len(owner)]))
        yield pa.table({"word": words.cast(pa.string()), "pos": pa.array(index - first, pa.int32())})


def register_all(spark: SparkSession) -> None:
    from kestrel.session import ship_package

    ship_package(spark)
    spark.udf.register(TIMES_TEN, times_ten)
    spark.udf.register(MEAN_SCORE, mean_score)
    spark.udtf.register(TOKENS_OF, TokensOf)
    spark.udtf.register(TOKENS_OF_BATCH, TokensOfBatch)
