"""Whitening of embeddings: their main directions, each scaled to variance 1.

The covariance is summed up by Spark over integers, so it doesn't depend on how the
vectors are spread over tasks.  Its eigenvectors are first computed in single precision
and then corrected by iterations that only multiply matrices in extended precision
(Ogita and Aishima); directions whose eigenvalues lie too close together for that are
first told apart by solving the small problem between them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.session import work_path

#: Vectors that a task holds as a matrix at a time.
_ROWS = 4_096
#: Components with less than this share of the variance are rounding, not directions.
_LEAST_SHARE = 1e-12
#: Components beyond this many 64ths are taken as this, so that sums of them fit.
_LARGEST = 2**40
#: ``deviation`` is the squared distance from the mean, times the square of n; null where a long can't hold it.
WHITENED_SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


class Whitening(NamedTuple):
    """``matrix`` turns a centred vector into components; ``sums`` and ``n`` are of the fitted vectors."""

    n: int
    sums: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors (columns) of a symmetric matrix, to double precision."""
    a = matrix.astype(np.longdouble)
    scale = np.abs(a).max() if a.size else 0
    if not scale:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    best, least = (np.ones(len(a)), x), np.inf
    for _ in range(30):
        x, defect, image = _measured(a, _apart(*_measured(a, x)))
        values = np.diag(image) / (1 - np.diag(defect))
        error = _error(defect, image, values)
        done = least < 1e-15 and error > least / 2
        if error < least:
            best, least = (values, x), error
        if done:
            break
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > error
        x = x + x @ np.where(apart, (image + values[None, :] * defect) / np.where(apart, gaps, 1), defect / 2)
    values, x = best
    order = np.argsort(-values)
    return (values * scale).astype(float)[order], x.astype(float)[:, order]


def _measured(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How far the columns of ``x`` are from orthonormal, and ``a`` seen along them."""
    image = x.T @ (a @ x)
    return x, np.eye(len(a)) - x.T @ x, (image + image.T) / 2


def _error(defect: np.ndarray, image: np.ndarray, values: np.ndarray) -> float:
    """Values that differ by less can't be told apart yet."""
    return 2 * (np.linalg.norm((image - np.diag(values)).astype(float)) + np.linalg.norm(defect.astype(float)))


def _apart(x: np.ndarray, defect: np.ndarray, image: np.ndarray) -> np.ndarray:
    """Solve the small problem within each cluster of values, and turn the cluster's columns accordingly."""
    values = np.diag(image) / (1 - np.diag(defect))
    order = np.argsort(-values)
    close = np.flatnonzero(-np.diff(values[order]) <= _error(defect, image, values))
    if not len(close):
        return x
    turn = np.eye(len(x), dtype=np.longdouble)
    for cluster in np.split(close, np.flatnonzero(np.diff(close) > 1) + 1):
        part = np.ix_(*[order[cluster[0] : cluster[-1] + 2]] * 2)
        rest = image[part] - np.eye(len(part[0])) * np.diag(image[part]).mean()
        size = np.abs(rest).max()
        if size:
            turn[part] = np.linalg.eigh((rest / size).astype(float))[1]
    return x @ turn


def _usable(embeddings: DataFrame) -> DataFrame:
    """vec_id and ``x``, the vector in whole 64ths from a million on, where every component is a finite number."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))

    def scaled(c: F.Column) -> F.Column:
        return F.greatest(F.least(F.floor(c.cast("double") * 64), F.lit(_LARGEST)), F.lit(-_LARGEST)) + 1_000_000

    rows = embeddings.where(F.size("embedding") > 0).where(finite)
    return rows.select(F.col("vec_id").cast("long"), F.transform("embedding", scaled).alias("x"))


def _matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            yield part, part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)


def _summed_products(vectors: DataFrame, change, width: int) -> np.ndarray:
    """The sum of ``change(x)`` transposed times itself over all vectors, and in a last row the plain sums."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for _, x in _matrices(batches):
            values = change(x)
            total[:width] += values.T @ values
            total[width] += values.sum(axis=0)
        places = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel())], ["place", "value"])

    sums = vectors.select("x").mapInArrow(add_up, "place long, value double").groupBy("place").agg(F.sum("value"))
    total = np.zeros((width + 1) * width)
    for place, value in sums.collect():
        total[place] = value
    return total.reshape(width + 1, width)


def fit_whitening(vectors: DataFrame, width: int, components: int = 16) -> Whitening:
    """Learn from ``vectors`` (x, of ``width`` whole numbers each); rows count as often as they occur.

    Only sums for each pair of dimensions reach Spark's driver.  Directions without variance are left out.
    """
    totals = vectors.agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(width)]).first()
    n, sums = totals[0], np.array([total or 0 for total in totals[1:]], np.int64)
    if not n or not width:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0))
    # Whole numbers near the mean: their products, and sums of these, are exact in doubles.
    centre = np.round(sums / n).astype(np.int64)
    products = _summed_products(vectors, lambda x: (x - centre).astype(float), width)
    rest = products[width].astype(np.longdouble) / n
    covariance = products[:width].astype(np.longdouble) / n - np.outer(rest, rest)
    values, directions = refined_eigenvectors(covariance)
    kept = np.flatnonzero(values[:components] > _LEAST_SHARE * values.sum())
    return Whitening(n, sums, directions[:, kept] / np.sqrt(values[kept]), values[kept] / values.sum())


def _centred(x: np.ndarray, model: Whitening) -> np.ndarray:
    """``x`` less the mean, without rounding the large numbers first."""
    whole, rest = np.divmod(model.sums, model.n)
    return (x - whole) - rest / model.n


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    width = model.matrix.shape[1]
    if not width:
        return 0.0
    products = _summed_products(vectors, lambda x: _centred(x, model) @ model.matrix, width)
    rest = products[width] / model.n
    return float(np.abs(products[:width] / model.n - np.outer(rest, rest) - np.eye(width)).max())


def whitened_rows(vectors: DataFrame, model: Whitening, error: float) -> DataFrame:
    """WHITENED_SCHEMA for each vector (vec_id, x) and component."""
    whole, rest = np.divmod(model.sums, max(model.n, 1))

    def whiten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = model.matrix.shape[1]
        for batch, x in _matrices(batches):
            near = x - whole
            # Too large a sum wraps around and is left null.
            deviation = np.square(near * model.n - rest).sum(axis=1)
            too_large = np.square(near * float(model.n) - rest).sum(axis=1) > 2.0**62
            rows = np.repeat(np.arange(len(x)), width)
            columns = [
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), model.n)),
                pa.array(deviation[rows], mask=too_large[rows]),
                pa.array((_centred(x, model) @ model.matrix).ravel()),
                pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(rows), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [column.split()[0] for column in WHITENED_SCHEMA.split(", ")])

    return vectors.mapInArrow(whiten, WHITENED_SCHEMA)


def whitened_embeddings(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Whiten ``embeddings`` (vec_id, embedding) along their first directions; other columns don't matter.

    Components are taken in whole 64ths, and each different vector counts once for the fit.
    Vectors that are null, empty or hold null, NaN or infinite components are left out, as are
    those of another length than most.  Repeated rows and rows without vec_id get rows of their
    own.  There are fewer components where the vectors vary in fewer directions, and no rows at
    all for an empty table or for equal vectors only.
    """
    spark, path = embeddings.sparkSession, work_path(embeddings.sparkSession, "distinct-vectors")
    usable = _usable(embeddings)
    usable.select("x").distinct().write.option("compression", "zstd").parquet(path)
    distinct, size = spark.read.parquet(path), F.size("x")
    usual = distinct.groupBy(size.alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = usual["width"] if usual else 0
    fitted = distinct.where(size == width)
    model = fit_whitening(fitted, width, components)
    return whitened_rows(usable.where(size == width), model, identity_error(fitted, model))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of all embeddings."""
    return whitened_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
