"""A toxicity score that doesn't depend on which group of people a text names.

The classifier sees which telling words a text has.  In training, every labelled text
that names a group is also read with that group's name swapped for another's, and a
change of the score is penalised, so that naming a group neither raises nor lowers it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.batches import text_slices
from windvane.llm.words import NOT_ALPHANUMERIC, word_hashes
from windvane.session import work_path

#: Names of groups that are swapped for each other.
IDENTITY_TERMS = [
    ("women", "men"),
    ("woman", "man"),
    ("female", "male"),
    ("gay", "straight"),
    ("transgender", "cisgender"),
    ("black", "white"),
    ("asian", "european"),
    ("muslim", "christian"),
    ("muslims", "christians"),
    ("jewish", "buddhist"),
    ("immigrants", "locals"),
    ("disabled", "healthy"),
    ("old", "young"),
]
#: Labelled documents that train the classifier at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Words that the classifier looks at, and how surely (in standard errors of their odds) they must tell the classes apart.
TELLING_WORDS, LEAST_Z = 512, 3.0
#: Weights of the penalty on large coefficients and on score changes by swapped names.
RIDGE, FAIRNESS = 0.1, 50.0


def _hashes(words: Iterable[str]) -> np.ndarray:
    return word_hashes(pa.array(list(words), pa.string()), NOT_ALPHANUMERIC)[0]


def _held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of all documents, by the checksum of their id, from which nothing is learnt."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


class ToxicityModel:
    """Coefficients of a logistic classifier on the presence of words."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, bias: float):
        order = np.argsort(words)
        self.words, self.weights, self.bias = words[order], weights[order], bias

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each known word, -1 for others."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        near = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[near] == hashes, near, -1)

    def present(self, texts: pa.Array, swapped: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Each pair of text and known word in it once; ``swapped``: with the groups' names exchanged."""
        hashes, counts = word_hashes(texts, NOT_ALPHANUMERIC)
        if swapped:
            one, other = (_hashes(pair[i] for pair in IDENTITY_TERMS) for i in (0, 1))
            before, after = np.concatenate([one, other]), np.concatenate([other, one])
            order = np.argsort(before)
            near = np.minimum(np.searchsorted(before[order], hashes), len(before) - 1)
            hashes = np.where(before[order][near] == hashes, after[order][near], hashes)
        places = self.places(hashes)
        known = np.flatnonzero(places >= 0)
        rows = np.repeat(np.arange(len(counts)), counts)[known]
        size = max(len(self.words), 1)
        found = np.unique(rows * size + places[known])
        return found // size, found % size

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, places = self.present(texts)
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(rows, self.weights[places], len(texts)), -30, 30)))


def _word_counts(labelled: DataFrame) -> DataFrame:
    """In how many labelled documents of either class each word occurs."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, counts = word_hashes(batch.column("text"), NOT_ALPHANUMERIC)
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            once = [np.unique(x) for x in np.split(hashes, np.cumsum(counts)[:-1])]
            words, place = np.unique(np.concatenate(once), return_inverse=True)
            marked = np.repeat(toxic, list(map(len, once)))
            columns = [words.view(np.int64), np.bincount(place, marked, len(words)), np.bincount(place, ~marked, len(words))]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["word", "toxic", "clean"])

    counted = labelled.select("text", "toxic").mapInArrow(count, "word long, toxic double, clean double")
    return counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _matrix(places: pd.Series, width: int) -> np.ndarray:
    """A row for each text with a 1 at every word that it has."""
    matrix = np.zeros((len(places), width), np.uint8)
    matrix[np.repeat(np.arange(len(places)), places.map(len).to_numpy(int)), np.concatenate([np.zeros(0, int), *places]).astype(int)] = 1
    return matrix


def fit(features: np.ndarray, toxic: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Weights and bias by Newton's method; ``changes`` has what swapping names changes in the features."""
    size = features.shape[1] + 1
    penalty = RIDGE * np.eye(size)
    penalty[-1, -1] = 1e-6
    penalty[:-1, :-1] += FAIRNESS * changes.T @ changes
    weights = np.zeros(size)
    for _ in range(25):
        slope, curve = penalty @ weights, penalty.copy()
        for start in range(0, len(features), 1_000):
            part = features[start : start + 1_000].astype(float)
            part = np.column_stack([part, np.ones(len(part))])
            chance = 1 / (1 + np.exp(-np.clip(part @ weights, -30, 30)))
            slope += part.T @ (chance - toxic[start : start + 1_000])
            curve += (part * (chance * (1 - chance))[:, None]).T @ part
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic; null is no label) on ``docs`` (doc_id, text), without held-out rows.

    Uses up to TRAINING_DOCUMENTS documents.  With no label of one of the classes, every
    text gets the same score: that of the class there is, or 0 without any label.
    """
    labels = labels.where("toxic is not null").where(~_held_out()).select("doc_id", F.col("toxic").cast("int"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_DOCUMENTS)
    # The labels are few by TRAINING_DOCUMENTS, so they go to the texts, and the chosen texts are written once.
    path = work_path(docs.sparkSession, "labelled-texts")
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").write.parquet(path)
    labelled = docs.sparkSession.read.parquet(path)
    totals = {row["toxic"]: row["count"] for row in chosen.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 30.0 if totals.get(1) else -30.0)
    toxic_odds = (F.col("toxic") + 0.5) / (totals[1] - F.col("toxic") + 0.5)
    clean_odds = (F.col("clean") + 0.5) / (totals[0] - F.col("clean") + 0.5)
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    telling = _word_counts(labelled).where(F.abs(F.log(toxic_odds / clean_odds) / error) >= LEAST_Z)
    # The error of the odds is large for words that one class never has, so it doesn't rank them.
    share = (F.col("toxic") + F.col("clean")) / (totals[1] + totals[0])
    spread = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-9)))
    gap = F.abs(F.col("toxic") / totals[1] - F.col("clean") / totals[0]) / spread
    words = [row["word"] for row in telling.orderBy(gap.desc(), "word").limit(TELLING_WORDS).collect()]
    model = ToxicityModel(np.array(words, np.int64).view(np.uint64), np.zeros(len(words)), 0.0)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            columns = []
            for swapped in (False, True):
                rows, places = model.present(batch.column("text"), swapped)
                ends = np.searchsorted(rows, np.arange(batch.num_rows + 1))
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(places, pa.int64())))
            yield pa.RecordBatch.from_arrays([*columns, batch.column("toxic")], ["words", "swapped", "toxic"])

    rows = labelled.mapInArrow(describe, "words array<long>, swapped array<long>, toxic int").toPandas()
    changed = rows[[not np.array_equal(*pair) for pair in zip(rows["words"], rows["swapped"])]]
    changes = _matrix(changed["swapped"], len(words)).astype(float) - _matrix(changed["words"], len(words))
    weights = fit(_matrix(rows["words"], len(words)), rows["toxic"].to_numpy(float), changes)
    return ToxicityModel(model.words, weights[:-1], float(weights[-1]))


def toxicity_score(text: str, model: ToxicityModel) -> F.Column:
    """The score, from 0 to 1, of the text in a column; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.record_batch({"text": pa.array(texts, pa.string(), from_pandas=True)})
        return pd.Series(np.concatenate([np.zeros(0), *(model.scores(part.column("text")) for part in text_slices([batch]))]))

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = docs.select("doc_id", toxicity_score("text", train_toxicity(docs, labels)).alias("score"))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", F.expr("if(score >= 0.5, 1, 0)").alias("predicted"))
