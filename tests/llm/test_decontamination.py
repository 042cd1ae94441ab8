"""Benchmark passages against a plain search that lays every item over every place of a text."""

import random
from itertools import combinations

import pytest

from windvane.llm import decontamination

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ri") for b in ("ra", "sto", "ven", "xi", "zu")]


def holds(text, item):
    """Whether a passage of the item, or the whole of a short one, stands in the text."""
    text, item = text.split(), item.split()
    size = min(len(item), 20)
    needed = size if size < 10 else -(-4 * size // 5)
    return size >= 3 and any(
        sum(a == b for a, b in zip(text[at : at + size], item[start : start + size])) >= needed
        for start in range(len(item) - size + 1)
        for at in range(len(text) - size + 1)
    )


def test_equals_a_plain_search_for_items_of_any_length(spark):
    """Texts hold items with about a fifth of the words replaced, in the middle, at an edge or cut off."""
    random.seed(12)
    items = [" ".join(random.choices(WORDS, k=length)) for length in range(1, 41) for _ in range(2)]
    texts = []
    for item in items * 6:
        words = item.split()
        for at in random.sample(range(len(words)), round(len(words) * random.choice([0, 0.15, 0.2, 0.25]))):
            words[at] = "replaced"
        before, after = (random.choices(WORDS, k=random.choice([0, 3, 30])) for _ in range(2))
        texts.append(" ".join(before + words[random.choice([0, 0, 1]) :] + after))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontamination.benchmark_leaks(docs, benchmark).collect()
    found = {(row["doc_id"], row["item_id"]) for row in rows}
    assert len(rows) == len(found)
    assert found == {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items) if holds(text, item)}
    for row in rows:
        passage = texts[row["doc_id"]].split()[row["first_word"] :][: row["n_words"]]
        item = items[row["item_id"]].split()
        assert row["n_agreeing"] in {sum(a == b for a, b in zip(passage, item[at:])) for at in range(len(item) - row["n_words"] + 1)}


def test_every_allowed_replacement_leaves_a_run_that_a_mask_sees_whole():
    for length in range(decontamination.SPAN, decontamination.PASSAGE_WORDS + 1):
        runs = [{start + place for place in mask} for start in range(length - 9) for mask in decontamination.MASKS]
        for replaced in combinations(range(length), length // 5):
            assert any(run.isdisjoint(replaced) for run in runs)


@pytest.mark.parametrize("item", ["今天天气很好我们去公园散步然后回家吃饭", "วันนี้อากาศดีมากเราไปเดินเล่น", "今天下雨"])
def test_finds_items_in_scripts_without_blanks(spark, item):
    docs = spark.createDataFrame([(1, f"前文{item}后文"), (2, "完全不同的一段文字"), (3, None), (4, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (None, None)], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_leaks(docs, benchmark).collect()] == [(1, 7)]


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "one two three four")] * 2 + [(None, "five one two three"), (None, "one two three")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "One, two, three!")] * 2, "item_id long, text string")
    assert decontamination.benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    found = [(r["doc_id"], r["first_word"]) for r in decontamination.benchmark_leaks(docs, benchmark).collect()]
    assert sorted(found, key=str) == sorted([(1, 0), (None, 1), (None, 0)], key=str)
