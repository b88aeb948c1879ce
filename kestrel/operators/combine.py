"""Aggregation by key with rules that the caller supplies.

A buffer is any Python object.  Every task first folds its own rows into one buffer a key, so the shuffle
carries buffers, not rows, and a key that holds a large share of the rows costs one buffer a task.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from kestrel.session import ship_package

#: Keys that a task holds before it passes their buffers on.
HELD_KEYS = 100_000


def combine_by_key(df: DataFrame, keys: Sequence[str], values: Sequence[str], create: Callable[..., Any],
                   add: Callable[..., Any], merge: Callable[[Any, Any], Any], finish: Callable[[Any], tuple],
                   result: str) -> DataFrame:
    """One row per distinct ``keys``: the keys and what ``finish`` makes of their buffer.

    ``create(*values)`` starts a buffer from a row's values, ``add(buffer, *values)`` and
    ``merge(buffer, other)`` return the grown buffer and may change the given one.  The order of rows and
    buffers isn't fixed, so merging must not depend on it.  ``finish(buffer)`` returns a tuple of the
    columns of ``result``, a DDL text.  NULL is a key like others, and NULL values reach the functions.
    """
    ship_package(df.sparkSession)
    key_fields = [df.schema[k] for k in keys]
    key_types = list(to_arrow_schema(df.select(*keys).schema))
    out = df.sparkSession.createDataFrame([], result).schema
    n_keys = len(keys)

    def rows(found: list[tuple], columns: list[pa.Field]) -> pa.RecordBatch:
        schema = pa.schema(columns)
        cells = list(zip(*found)) if found else [()] * len(columns)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(cells, columns)], schema=schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers: dict[tuple, Any] = {}
        columns = [*key_types, pa.field("buffer", pa.binary())]
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                key, given = row[:n_keys], row[n_keys:]
                buffers[key] = add(buffers[key], *given) if key in buffers else create(*given)
            if len(buffers) > HELD_KEYS:
                yield rows([(*k, pickle.dumps(b)) for k, b in buffers.items()], columns)
                buffers = {}
        yield rows([(*k, pickle.dumps(b)) for k, b in buffers.items()], columns)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffers arrive sorted by key; a key may go on in the next batch."""
        columns = [*key_types, *to_arrow_schema(out)]
        at, buffer = None, None
        for batch in batches:
            done = []
            for *key, piece in zip(*(c.to_pylist() for c in batch.columns)):
                if key == at:
                    buffer = merge(buffer, pickle.loads(piece))
                    continue
                if at is not None:
                    done.append((*at, *finish(buffer)))
                at, buffer = key, pickle.loads(piece)
            yield rows(done, columns)
        if at is not None:
            yield rows([(*at, *finish(buffer))], columns)

    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields)
    folded = df.select(*keys, *values).mapInArrow(fold, f"{key_ddl}, buffer binary")
    by_key = folded.repartition(*keys).sortWithinPartitions(*(F.col(k) for k in keys))
    return by_key.mapInArrow(merged, f"{key_ddl}, {result}")
