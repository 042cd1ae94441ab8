"""Reading the older per-city layout: ``{city}/{city}_{YYYY-MM-DD}_temp.parquet``.

The files hold no city column and keep the run time as text.  The city is recovered
from each file's path.  Files written by different collectors may disagree on types (an
all-integer ``speed`` stored as INT64 in one file and DOUBLE in another), which one Spark
scan can't read.  So the tasks open the files, each with its own schema, and cast every
row group to the declared one; the driver opens none, however many there are.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.functions.text import city_of_key
from windvane.functions.time import as_date, to_obs_ts
from windvane.schema import ARCHIVE_OBSERVATION_COLUMNS, MEASURE_NAMES, MEASURES

_ROWS = 50_000


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that Spark may name as ``s3a://``, ``file:`` or without a scheme."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), "/" + root.removeprefix("file:").lstrip("/")
    if "://" not in root:
        return fs.LocalFileSystem(), root
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def decoded_path(col: F.Column) -> F.Column:
    """Percent-decoding that leaves ``+`` alone (it is a literal plus in a path)."""
    return F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))


def _read_keys(keys: DataFrame, root: str, day: dt.date, missing_ok: bool) -> DataFrame:
    """The rows of the files named by ``keys`` (object_key) under ``root``."""
    kinds = {name: pa.float64() if kind == "double" else pa.int64() for name, kind in MEASURES}

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = open_root(root)
        for key in (key for batch in batches for key in batch.column("object_key").to_pylist()):
            path = posixpath.join(folder, key)
            # Only a file that isn't there counts as missing; a damaged one is an error.
            if missing_ok and files.get_file_info(path).type == fs.FileType.NotFound:
                continue
            with files.open_input_file(path) as stream:
                for rows in pq.ParquetFile(stream).iter_batches(_ROWS):
                    measures = [
                        rows.column(name).cast(kind, safe=False) if name in rows.schema.names else pa.nulls(len(rows), kind)
                        for name, kind in kinds.items()
                    ]
                    columns = [pa.array([key] * len(rows)), rows.column("date").cast(pa.string()), *measures]
                    yield pa.RecordBatch.from_arrays(columns, ["object_key", "date", *kinds])

    ddl = "object_key string, date string, " + ", ".join(f"{name} {kind}" for name, kind in MEASURES)
    return keys.mapInArrow(read, ddl).select(
        city_of_key(F.col("object_key")).alias("city"), to_obs_ts(F.col("date")).alias("obs_ts"), *MEASURE_NAMES, F.lit(day).alias("obs_day")
    ).select(*ARCHIVE_OBSERVATION_COLUMNS)


def read_files(spark: SparkSession, root: str, city_prefix: str, day: str | dt.date) -> DataFrame:
    """Read ``{prefix}*/{prefix}*_{day}_temp.parquet`` under ``root``.

    No matching file is an error.  The city is the directory name decoded
    back to its exact text, spaces and accents included.
    """
    d, prefix = as_date(day), _glob_escape(city_prefix)
    pattern = f"{root.rstrip('/')}/{prefix}*/{prefix}*_{d.isoformat()}_temp.parquet"
    try:
        # Lists the files with their sizes; their content isn't read.
        found = spark.read.format("binaryFile").load(pattern).select(decoded_path(F.col("_metadata.file_path")).alias("path"))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no file matches {pattern}") from error
        raise
    return _read_keys(found.select(F.regexp_extract("path", r"([^/]+/[^/]+)$", 1).alias("object_key")), root, d, missing_ok=False)


def _glob_escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in "*?[]{}\\" else ch)
    return "".join(out)


def read_optional(spark: SparkSession, root: str, day: str | dt.date, cities: Sequence[str]) -> DataFrame:
    """Read chosen cities' files for a day; a missing file contributes no rows.

    Only a path that does not exist counts as absent.  A file that exists but
    cannot be read raises, so damage is never mistaken for a quiet day.
    """
    d = as_date(day)
    keys = [(f"{city}/{city}_{d.isoformat()}_temp.parquet",) for city in dict.fromkeys(cities)]
    return _read_keys(spark.createDataFrame(keys, "object_key string"), root, d, missing_ok=True)
