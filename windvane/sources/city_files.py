"""Writing the older per-city layout: exactly one Parquet file for each object key.

Spark names the files it writes itself, so tasks write these.  All rows of a key come to
one task in order and go into its file in row groups, so no file has to fit in memory.
A file appears under its name only when it is complete: a task that is tried again
replaces it by the same rows, and what a lost task leaves behind is hidden from readers.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.schema import MEASURE_NAMES, MEASURES
from windvane.sources.legacy_files import decoded_path, open_root

CITY_FILE_DDL = "date string, " + ", ".join(f"{name} {kind}" for name, kind in MEASURES)
_FILE_SCHEMA = pa.schema([("date", pa.string()), *[(name, pa.float64() if kind == "double" else pa.int64()) for name, kind in MEASURES]])


class _CityFile:
    """A file that is written under a hidden name and moved to its own when it is complete."""

    def __init__(self, files: fs.FileSystem, root: str, key: str):
        self.files, self.path, self.rows = files, posixpath.join(root, key), 0
        folder, name = posixpath.split(self.path)
        files.create_dir(folder, recursive=True)
        self.hidden = posixpath.join(folder, f"_{uuid.uuid4().hex}")
        self.stream = files.open_output_stream(self.hidden)
        self.writer = pq.ParquetWriter(self.stream, _FILE_SCHEMA)

    def write(self, rows: pa.Table) -> None:
        self.writer.write_table(rows)
        self.rows += rows.num_rows

    def finish(self) -> int:
        self.writer.close()
        self.stream.close()
        self.files.move(self.hidden, self.path)
        return self.rows


def write_city_files(rows: DataFrame, root: str) -> int:
    """Write ``rows`` (object_key, date, measures) as one file per object_key under ``root``; returns the rows written.

    Every file has the columns of CITY_FILE_DDL in that order; its rows are sorted by run time.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = open_root(root)
        key, open_file = None, None
        for batch in batches:
            keys = batch.column("object_key")
            table = pa.Table.from_batches([batch]).select(_FILE_SCHEMA.names).cast(_FILE_SCHEMA)
            starts = [0, *(i + 1 for i in pc.indices_nonzero(pc.not_equal(keys[1:], keys[:-1])).to_pylist())] if len(keys) else []
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                if keys[start].as_py() != key:
                    if open_file:
                        yield pa.record_batch({"rows": [open_file.finish()]})
                    key = keys[start].as_py()
                    open_file = _CityFile(files, folder, key)
                open_file.write(table.slice(start, end - start))
        if open_file:
            yield pa.record_batch({"rows": [open_file.finish()]})

    files, folder = open_root(root)
    files.create_dir(folder, recursive=True)
    ordered = rows.select("object_key", "date", *MEASURE_NAMES).repartition("object_key").sortWithinPartitions("object_key", "date")
    return ordered.mapInArrow(write, "rows long").agg(F.sum("rows")).first()[0] or 0


def read_city_files(spark: SparkSession, root: str) -> DataFrame:
    """All files under ``root`` with their object_key, recovered from the path."""
    path = decoded_path(F.col("_metadata.file_path"))
    key = F.regexp_extract(path, r"([^/]+/[^/]+)$", 1)
    files = spark.read.schema(CITY_FILE_DDL).option("recursiveFileLookup", "true").parquet(root)
    return files.select(key.alias("object_key"), "date", *MEASURE_NAMES)
