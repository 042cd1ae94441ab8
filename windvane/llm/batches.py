"""Arrow batches inside tasks: texts in slices of bounded size, and arrays as binary columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windvane.session import work_path

#: Column that tells rows apart where doc_id is null or repeated.
ROW_KEY = "__row_key"
#: Bytes of text that a task works on at a time; a longer text is a slice of its own.
SLICE_BYTES = 2_000_000


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows in order, in slices of about SLICE_BYTES of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """Only doc_id, which may be null, and text."""
    return docs.select(F.col("doc_id").cast("long"), "text")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Write ``docs`` with a ROW_KEY of its own for each row, so that every later read sees the same keys."""
    path = work_path(docs.sparkSession, "keyed-rows")
    docs.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts as Python strings; null counts as empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def binary_column(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive pieces of ``values`` as a binary column; ``ends`` holds where each piece ends."""
    width = values.dtype.itemsize
    offsets = np.concatenate([[0], np.asarray(ends, np.int64) * width])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), buffers).cast(pa.binary())


def joined_binary(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``binary_column``: all values in one array, and the number in each row."""
    rows = column.to_pylist()
    values = np.frombuffer(b"".join(rows), dtype)
    return values, np.fromiter(map(len, rows), np.int64, len(rows)) // np.dtype(dtype).itemsize
