"""Row enrichment through an external store, with one connection per partition.

``connect`` is a picklable factory called once per partition on the executor; the returned
connection must offer ``lookup(keys: list) -> dict`` and ``close()``.  Batches stream through
as Arrow batches and the connection is closed when the partition ends or fails.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from kestrel.session import ship_package


def enrich_per_partition(df: DataFrame, key: str, out_col: str, out_type: str,
                         connect: Callable[[], object]) -> DataFrame:
    ship_package(df.sparkSession)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields]
                       + [f"`{out_col}` {out_type}"])

    def enrich(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conn = connect()
        try:
            for pdf in batches:
                keys = pdf[key].dropna().unique().tolist()
                found = conn.lookup(keys) if keys else {}
                pdf[out_col] = pdf[key].map(found)
                yield pdf
        finally:
            conn.close()

    return df.mapInPandas(enrich, schema)
