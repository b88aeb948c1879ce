"""Handing rows to an external writer from the executors.

Each partition opens one writer, writes its Arrow batches, and commits by renaming its attempt
file to the partition's final name, so a retried task replaces, rather than repeats, a failed
attempt's output.  The writer is closed in ``finally`` even when the task fails.  Only a per-partition
row count returns to Spark; no data row reaches the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kestrel.session import ship_package


class JsonLinesWriter:
    """Writes one JSON-lines file per partition below a local or mounted folder."""

    def __init__(self, folder: str, partition: int, attempt: int):
        self.final = os.path.join(folder, f"part-{partition:05d}.jsonl")
        self.tmp = os.path.join(folder, "_attempts", f"part-{partition:05d}-{attempt}.jsonl")
        os.makedirs(os.path.dirname(self.tmp), exist_ok=True)
        self.handle = open(self.tmp, "w", encoding="utf-8")
        self.committed = False

    def write(self, pdf: pd.DataFrame) -> None:
        if len(pdf):
            pdf.to_json(self.handle, orient="records", lines=True, force_ascii=False)

    def commit(self) -> None:
        self.handle.close()
        os.replace(self.tmp, self.final)
        self.committed = True

    def close(self) -> None:
        if not self.handle.closed:
            self.handle.close()


def write_each_partition(df: DataFrame, folder: str) -> DataFrame:
    """A lazy frame that, when run, writes every partition through its own writer and yields
    (partition, rows) per partition."""

    ship_package(df.sparkSession)
    integral = {f.name: "Int64" for f in df.schema.fields
                if f.dataType.typeName() in ("byte", "short", "integer", "long")}

    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        writer = JsonLinesWriter(folder, ctx.partitionId(), ctx.attemptNumber())
        rows = 0
        try:
            for pdf in batches:
                writer.write(pdf.astype(integral))
                rows += len(pdf)
            writer.commit()
        finally:
            writer.close()
        yield pd.DataFrame({"partition": [ctx.partitionId()], "rows": [rows]})

    return df.mapInPandas(deliver, "partition int, rows bigint")
