"""Names close in spelling against a comparison of all pairs, with words made up for the test."""

import random
from collections import Counter

import pytest

from windvane.operators.names import nearest_names
from windvane.plans.reports import suggest_city_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(asked, names, most):
    near = {name: edits(asked, name) for name in names}
    least = min(near.values(), default=most + 1)
    return {(asked, name, least) for name, distance in near.items() if distance == least <= most}


@pytest.mark.parametrize("most", [1, 3])
def test_nearest_names_equal_a_full_comparison(spark, most):
    random.seed(most)
    names = {"".join(random.choices("aéb 🎉", k=random.randint(0, 14))) for _ in range(150)} | {"saint aurelle", "saint aurel"}
    asked = {"", "a", "saint aurele", "aurelle saint"}
    for name in sorted(names)[::2]:
        letters = list(name)
        for _ in range(random.randint(0, most + 1)):
            at = random.randint(0, len(letters))
            letters[at : at + random.randint(0, 1)] = random.choice(["", "a", "x"])
        asked.add("".join(letters))
    found = nearest_names(spark.createDataFrame([(a,) for a in asked], "asked string"), spark.createDataFrame([(n,) for n in names], "name string"), most)
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == set().union(*(closest(a, names, most) for a in asked))


def test_the_search_is_shared_among_tasks(spark):
    """Few texts make many comparisons, which one task must not do alone."""
    texts = spark.range(400).selectExpr("concat('place ', id) asked")
    found = nearest_names(texts, texts.withColumnRenamed("asked", "name"), 1)
    assert found.count() == 400
    assert "RoundRobinPartitioning" in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_suggestions_for_requests_without_a_location(spark, folder, request):
    tables = request.getfixturevalue(folder)
    failed = spark.read.parquet(f"{tables}/responses.parquet").where("loc_id is null").select("resp_id", "city").distinct().collect()
    names = Counter(row.city.strip(" ").lower() for row in spark.read.parquet(f"{tables}/locations.parquet").collect())
    asked = Counter(row.city.strip(" ").lower() for row in failed)
    right = set()
    for text, n in asked.items():
        near = closest(text, names, 3)
        right |= {(text, name, distance, n, names[name]) for _, name, distance in near} or {(text, None, None, n, 0)}
    rows = [tuple(row) for row in suggest_city_names(spark, tables).collect()]
    assert right and len(rows) == len(right) and set(rows) == right
