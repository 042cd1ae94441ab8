"""The mix of sources on rows made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from windvane.llm.source_mix import measured, mixed_documents, source_targets, with_copies

SCHEMA = "doc_id long, text string, source string, size int, target string, quality double"


@pytest.fixture(scope="module")
def docs(spark):
    random.seed(4)
    sources = ["web"] * 500 + ["books"] * 150 + ["Code"] * 100 + [None] * 30 + ["é"] * 20 + [""] * 5
    rows = [(i, " ".join(["w"] * random.choice([1, 5, 20, 60])), source, 1, "x", 1.0) for i, source in enumerate(sources)]
    rows += [(1000, None, "web", 1, "x", 1.0), (1001, " \n\t", "books", 1, "x", 1.0), (1002, None, "only empty", 1, "x", None), (None, "no id", "web", 1, "x", 0.0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_words_come_near_the_targets(docs):
    rows = with_copies(measured(docs.repartition(5)), (5, 2, 1), share=1.5).toPandas()
    rows["source"] = rows["source"].fillna("null")
    assert len(rows) == docs.count() and rows["copies"].between(0, 2).all()
    total = rows["size"].sum()
    targets = rows.drop_duplicates("source").set_index("source")["target"]
    assert targets.sum() == pytest.approx(1.5 * total)
    for source, part in rows.groupby("source"):
        size = part["size"].sum()
        assert set(part["source_size"]) == {size} and targets[source] <= 2 * size
        assert abs((part["copies"] * part["size"]).sum() - targets[source]) <= part["size"].max() / 2
    whole = rows["target"] // rows["source_size"].where(rows["source_size"] > 0)
    assert (rows["copies"] >= whole.fillna(0)).all()


def test_targets_are_shared_again_until_none_is_above():
    sizes = {"b": 100, "a": 10, None: 50, "c": 1000}
    # In order a, b, c, null with weights 5, 2, 1, 5: a, b and null are full at twice their size.
    assert source_targets(sizes, (5, 2, 1), 1.5, 2) == {"a": 20.0, "b": 200.0, None: 100.0, "c": 1420.0}
    assert source_targets(sizes, (1,), 0.1, 2) == {"a": 20.0, "b": 32.0, None: 32.0, "c": 32.0}
    assert source_targets({}, (1,), 1.5, 2) == {}


def test_the_same_documents_give_the_same_mix(docs):
    def copies(rows):
        return sorted((str(r.doc_id), r.copies) for r in with_copies(measured(rows), (5, 2, 1), 1.5).collect())

    assert copies(docs.repartition(7)) == copies(docs.orderBy(F.desc("doc_id")).coalesce(1))
    other = with_copies(measured(docs, seed=1), (5, 2, 1), 1.5).collect()
    assert sorted((str(r.doc_id), r.copies) for r in other) != copies(docs)


def test_documents_with_greater_odds_are_taken_more_often(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("web").alias("source"), F.when(F.col("id") % 2 == 0, 4.0).alias("odds"))
    mix = with_copies(measured(rows, odds="odds"), (1,), share=0.5).toPandas()
    assert mix["copies"].sum() == 2000
    even = mix["copies"][mix["doc_id"] % 2 == 0].mean()
    # Half of all with odds of 4 to 1 between the kinds: two thirds of one and one third of the other.
    assert even == pytest.approx(2 / 3, abs=0.04)


def test_empty_table_and_the_whole_query(spark, small_dir, docs):
    assert with_copies(measured(docs.limit(0)), (5, 2, 1), 1.5).count() == 0
    mix = mixed_documents(spark, small_dir).toPandas()
    assert abs(mix["taken"].sum() / mix["size"].sum() - 1.5) < 0.2 and (mix["taken"] <= 2 * mix["size"]).all()
