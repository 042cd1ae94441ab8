"""Vector search against a full comparison, with vectors made up for the test."""

import numpy as np

from windvane.llm.vector_search import nearest_vectors


def test_neighbours_of_clustered_vectors(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(20, 16))[np.arange(1500) % 20] + 0.3 * random.normal(size=(1500, 16))).tolist()
    vectors[100:140] = [vectors[100]] * 40
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = [*enumerate(vectors), *enumerate(odd, 2000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    right = 0
    for query in range(0, 1500, 50):
        score = np.round(units @ units[query], 12)
        score[query] = -2
        best = np.lexsort((np.arange(1500), -score))[:5].tolist()
        mine = [r["vec_id"] for r in found if r["query_id"] == query]
        right += len(set(best) & set(mine))
        assert len(mine) == 5
    assert right >= 0.95 * 150
    assert [r["vec_id"] for r in found if r["query_id"] == 100] == [101, 102, 103, 104, 105]
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_every_shard_and_length_is_searched(spark, monkeypatch):
    monkeypatch.setattr("windvane.llm.vector_search.SHARD_VECTORS", 100)
    monkeypatch.setattr("windvane.llm.vector_search.QUERY_BLOCK", 7)
    random = np.random.default_rng(4)
    vectors = random.normal(size=(600, 8))
    short = random.normal(size=(3, 2))
    base = 9_007_199_254_740_993  # Ids beyond what a double holds exactly.
    rows = [(base + i, v.tolist()) for i, v in enumerate(vectors)] + [(i, v.tolist()) for i, v in enumerate(short)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where(f"vec_id < {base + 60}")).collect()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    right = 0
    for query in range(60):
        score = units @ units[query]
        score[query] = -2
        mine = {r["vec_id"] - base for r in found if r["query_id"] == base + query}
        right += len(mine & set(np.argsort(-score)[:5].tolist()))
    assert right >= 0.95 * 300
    assert {(r["query_id"], r["vec_id"]) for r in found if r["query_id"] < 3} == {(a, b) for a in range(3) for b in range(3) if a != b}
