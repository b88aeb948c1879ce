"""A stored table that a stream keeps up to date, batch by batch.

The rows lie in named parts.  A batch writes new versions of the parts that it changes, and then one small
commit that names the current version of every part.  Readers see a batch as a whole or not at all, and a
batch that Spark replays finds its commit and changes nothing.  Versions that no commit names any more are
left to the storage's own retention.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT = "batch long, parts map<string, string>, note string"


class StoredTable:
    """The table below ``path`` with the columns of ``schema`` (DDL); empty until its first batch.

    ``parts`` maps the name of each part to its folder.  ``note`` is what the last batch wrote down beside
    the rows, such as the offsets that it consumed.  One stream at a time writes to a table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.batch: int = -1
        self.parts: dict[str, str] = {}
        self.note: Any = None
        try:
            commits = spark.read.schema(_COMMIT).option("recursiveFileLookup", "true").parquet(f"{self.path}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        last = commits.orderBy(F.desc("batch")).first()
        if last:
            self.batch, self.parts, self.note = last.batch, dict(last.parts), json.loads(last.note)

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """The rows of the named parts, or of all."""
        names = self.parts if names is None else names
        folders = [f"{self.parts[n]}/part={n}" for n in names if n in self.parts]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, batch: int, rows: DataFrame, names: Iterable[str], note: Any = None) -> None:
        """Puts ``rows``, which name their part in column ``part``, in place of all rows of the parts ``names``."""
        folder = f"{self.path}/rows/{batch}-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy("part").parquet(folder)
        written = self.spark.read.schema(f"{self.schema}, part string").parquet(folder).select("part").distinct()
        parts = {n: f for n, f in self.parts.items() if n not in set(names)} | {r.part: folder for r in written.collect()}
        commit = self.spark.createDataFrame([(batch, parts, json.dumps(note))], _COMMIT)
        commit.coalesce(1).write.parquet(f"{self.path}/commits/{uuid.uuid4().hex}")
        self.batch, self.parts, self.note = batch, parts, note
