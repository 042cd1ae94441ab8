"""From raw documents to packed training sequences, one written table after the other.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the one before
kept; ``sf_dir`` is the folder of the tables.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.batches import ROW_KEY, with_row_keys
from windvane.llm.decontamination import benchmark_leaks
from windvane.llm.jaccard_join import similar_rows
from windvane.llm.packing import packed_documents
from windvane.llm.personal_data import personal_spans, redacted, train_span_classifier
from windvane.llm.tokenizer import tokenizer_path
from windvane.llm.toxicity import toxicity_score, train_toxicity
from windvane.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity classifier scores below a half."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_score("text", model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word n-grams, that with the smallest doc_id."""
    keyed = with_row_keys(docs)
    members = similar_rows(keyed).join(keyed.select(ROW_KEY, "doc_id"), ROW_KEY)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY))[ROW_KEY]
    kept = members.groupBy("component_id").agg(first.alias(ROW_KEY)).select(ROW_KEY)
    return keyed.join(kept, ROW_KEY, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a passage of the benchmark."""
    keyed = with_row_keys(docs)
    leaks = benchmark_leaks(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias(ROW_KEY)).distinct(), ROW_KEY, "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind, and count the characters anew."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    found = personal_spans(rows, train_span_classifier(docs)).withColumn("text", redacted(F.col("text"), F.col("spans")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[new.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' ids into pieces and place them in sequences of 2048 ids."""
    return packed_documents(docs, tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("n-gram join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
