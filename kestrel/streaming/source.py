"""A user-defined streaming source that serves the rows of a folder of Parquet files.

The files (searched recursively) are read in path order as one growing sequence of rows; an
offset is a row number, so new files must sort after the ones already read.
Each micro-batch is split into one input partition per file slice, read in parallel by the
executors through Arrow.  Offsets are checkpointed by Spark, so a restarted query neither loses
nor repeats rows.  ``maxRecordsPerTrigger`` caps the rows of a micro-batch; the reader keeps the
end of the last planned batch in ``progressPath`` so the cap also holds after a restart, and the list
of known files beside it.

Register once per session with ``register(spark)`` and read with
``spark.readStream.format("row_feed").schema(...).option("path", folder).load()``.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

NAME = "row_feed"

# Spark plans Python sources in a separate Python process that may not see shipped packages, so
# this module's classes and functions are pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FileSlice(InputPartition):
    path: str
    lo: int
    hi: int


def _fs_and_path(uri: str):
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(uri)


def _entries(fs, folder: str) -> list:
    """What lies directly in a folder, in the order of the paths below it; hidden names are left out."""
    import pyarrow.fs as pafs

    found = [i for i in fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
             if not i.base_name.startswith(".") and not (i.base_name.startswith("_") and "=" not in i.base_name)]
    return sorted(found, key=lambda i: i.path + ("/" if i.type == pafs.FileType.Directory else ""))


def _row_count(fs, path: str) -> int:
    import pyarrow.parquet as pq

    with fs.open_input_file(path) as handle:
        return pq.ParquetFile(handle).metadata.num_rows


class FileLog:
    """The feed's files, in path order, with their numbers of rows.

    New files sort after all known ones, so looking for them skips the folders before the last known file,
    and only new files' footers are read.  With ``store``, a folder, the log is kept over a restart.
    """

    def __init__(self, folder: str, store: str | None = None) -> None:
        self.fs, self.folder = _fs_and_path(folder)
        self.files: list[tuple[str, int]] = []
        self.store = store
        if store:
            fs, path = _fs_and_path(store)
            for entry in _entries(fs, path):
                with fs.open_input_stream(entry.path) as f:
                    self.files += [(path, rows) for path, rows in json.loads(f.read())]
        self.rows = sum(n for _, n in self.files)

    def _new(self, folder: str, last: str):
        import pyarrow.fs as pafs

        for entry in _entries(self.fs, folder):
            below = entry.path + "/"
            if entry.type == pafs.FileType.Directory:
                if below > last or last.startswith(below):
                    yield from self._new(entry.path, last)
            elif entry.path > last and entry.base_name.endswith(".parquet"):
                yield entry.path

    def refresh(self) -> None:
        """Adds the files that are new."""
        found = [(path, _row_count(self.fs, path)) for path in self._new(self.folder, self.files[-1][0] if self.files else "")]
        if found and self.store:
            fs, path = _fs_and_path(self.store)
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{len(self.files):012d}.json") as f:
                f.write(json.dumps(found).encode())
        self.files += found
        self.rows += sum(n for _, n in found)


class RowFeedReader(DataSourceStreamReader):
    """Offsets are row numbers.  With a cap, ``latestOffset`` answers the planned end plus the cap;
    it may be called several times per trigger, so it only moves forward when a batch is planned
    (``partitions``), and that planned end is saved so a restarted reader continues from it."""

    def __init__(self, schema: StructType, options):
        # Spark's options are case-insensitive; look names up through its own mapping.
        self.schema = schema
        self.folder = options["path"]
        self.cap = int(options["maxRecordsPerTrigger"]) if options.get("maxRecordsPerTrigger") else None
        self.progress = options.get("progressPath")
        self.planned = self._load_planned()
        self.log = FileLog(self.folder, f"{self.progress}-files" if self.progress else None)

    def _load_planned(self) -> int:
        if not self.progress:
            return 0
        fs, path = _fs_and_path(self.progress)
        try:
            with fs.open_input_stream(path) as f:
                return int(json.loads(f.read().decode())["row"])
        except (FileNotFoundError, OSError):
            return 0

    def _save_planned(self) -> None:
        if self.progress:
            fs, path = _fs_and_path(self.progress)
            with fs.open_output_stream(path) as f:
                f.write(json.dumps({"row": self.planned}).encode())

    def initialOffset(self) -> dict:
        return {"row": 0}

    def latestOffset(self) -> dict:
        end = None if self.cap is None else self.planned + self.cap
        if end is None or end > self.log.rows:  # else the known files fill the next batch
            self.log.refresh()
        return {"row": self.log.rows if end is None else min(end, self.log.rows)}

    def partitions(self, start: dict, end: dict):
        lo, hi = int(start["row"]), int(end["row"])
        if hi > self.planned:
            self.planned = hi
            self._save_planned()
        if hi > self.log.rows:  # a batch planned before a restart
            self.log.refresh()
        parts, first = [], 0
        for path, n in self.log.files:
            a, b = max(lo, first), min(hi, first + n)
            if a < b:
                parts.append(FileSlice(path, a - first, b - first))
            first += n
        return parts

    def read(self, partition: FileSlice):
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(self.schema)
        fs, _ = _fs_and_path(self.folder)
        names = [f.name for f in self.schema.fields]
        with fs.open_input_file(partition.path) as handle:
            file = pq.ParquetFile(handle)
            # Row groups before the slice are skipped, so small batches do not reread the whole file.
            group, pos = 0, 0
            while pos + (rows := file.metadata.row_group(group).num_rows) <= partition.lo:
                group, pos = group + 1, pos + rows
            groups = list(range(group, file.num_row_groups))
            for batch in file.iter_batches(batch_size=65536, row_groups=groups, columns=names):
                a, b = max(partition.lo, pos), min(partition.hi, pos + batch.num_rows)
                if a < b:
                    part = pa.Table.from_batches([batch.slice(a - pos, b - a)])
                    yield from part.cast(target, safe=False).to_batches()
                pos += batch.num_rows
                if pos >= partition.hi:
                    break

    def commit(self, end: dict) -> None:
        """Rows before ``end`` are done; nothing to release for immutable files."""


class RowFeedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return NAME

    def schema(self):
        raise ValueError("row_feed needs an explicit schema")

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return RowFeedReader(schema, self.options)


def register(spark: SparkSession) -> None:
    from kestrel.session import ship_package

    ship_package(spark)
    spark.dataSource.register(RowFeedSource)
