"""Operators on small texts made up for these tests, against plain Python versions."""

import random
import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from windvane.llm import decontamination, jaccard_join, packing, personal_data, secret_scan, token_attribution, token_files, toxicity, url_filter
from windvane.llm.tokenizer import tokenizer_path
from windvane.session import work_path

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe") for b in ("ra", "sto", "ven", "xi", "zu", "the")]
ODD_TEXTS = [None, "", " ", "\n\n a  b\t\n", "it's <|endoftext|> é𝄞", "x" * 50_000, "one two"]


def sentences(seed, count, length=60):
    random.seed(seed)
    return [" ".join(random.choices(WORDS, k=length)) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    made = sentences(1, 30)
    near = [text.replace(" kara", " changed", 1) for text in made[:6]]
    return [*ODD_TEXTS, *made, *near, *made[:3], " ".join(sentences(2, 40))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names the operators use themselves."""
    rows = [(i * 3, text, "made up", 0.5, i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, score double, part int").repartition(4)


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return {i * 3: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(texts)}


def test_token_files_round_trip(spark, docs, ids):
    path = work_path(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer_path(), end_id=2)
    stored = token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids"))
    rows = token_files.with_token_starts(stored).orderBy("doc_id").collect()
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in rows} == {i: x + [2] for i, x in ids.items()}
    assert [r["start"] for r in rows] == np.cumsum([0, *(len(x) + 1 for x in ids.values())])[:-1].tolist()


def test_ranks_of_every_size_are_coded():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1], np.uint32)
    counts = np.array([0, 5, 3, 0])
    control, data, _, _ = token_files.encode_ranks(ranks, counts)
    assert token_files.decode_ranks(control, data, counts).tolist() == ranks.tolist()


def test_packed_pieces_hold_every_id_once(docs, ids):
    rows = packing.packed_documents(docs, tokenizer_path(), end_id=1, max_length=256).collect()
    sequences = {}
    for r in rows:
        assert r["ids"] == np.array(ids[r["doc_id"]] + [1], "<u4")[r["start"] : r["start"] + r["length"]].tobytes()
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(len(x) + 1 for x in ids.values())
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_many_equal_lengths_fill_their_sequences():
    places = packing.place_lengths({100: 1_000_000, 48: 50_000}, 2048)
    assert len(places) < 20
    assert (places["sequence"].max()) * 2048 < 1.03 * (100 * 1_000_000 + 48 * 50_000)


def test_section_tokens_add_up(docs, ids, texts):
    rows = token_attribution.section_tokens(docs, tokenizer_path()).collect()
    totals = {}
    for r in rows:
        totals[r["doc_id"]] = totals.get(r["doc_id"], 0) + r["n_tokens"]
        assert "\n" not in texts[r["doc_id"] // 3][r["start"] : r["end"] - 1]
    assert totals == {i: len(x) for i, x in ids.items() if x}


def test_components_equal_brute_force(docs, texts):
    def grams(text):
        words = re.findall("[^ \t-\r]+", text or "")
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i * 3: grams(text) for i, text in enumerate(texts)}
    smallest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    rows = jaccard_join.similar_documents(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), smallest[i]) for i in sets}


def test_one_row_of_each_group_of_copies_is_kept(spark):
    one, other = sentences(8, 2)
    docs = spark.createDataFrame([(5, one), (5, one), (7, one), (5, other), (9, None)], "doc_id long, text string").repartition(3)
    rows = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in rows) == sorted([(5, one), (5, other), (9, "")])


def test_documents_without_an_id_are_kept(spark):
    one, other, leaked = sentences(9, 3)
    rows = [(None, one), (None, one), (None, other), (None, leaked), (4, other), (6, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([(70, leaked)], "item_id long, text string")
    ids = [None] * 4 + [4, 6]

    def found(frame):
        return sorted((r["doc_id"] for r in frame.select("doc_id").collect()), key=lambda i: (i is not None, i))

    path = work_path(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer_path(), end_id=2)
    assert found(token_files.read_token_files(spark, path)) == ids
    assert found(packing.packed_documents(docs, tokenizer_path())) == ids
    assert found(token_attribution.section_tokens(docs, tokenizer_path())) == ids
    assert found(secret_scan.secret_findings(docs, secret_scan.CharacterNetwork())) == ids
    assert found(decontamination.benchmark_leaks(docs, benchmark)) == [None]
    components = [(r["doc_id"], r["component_id"]) for r in jaccard_join.similar_documents(docs).collect()]
    assert sorted(components, key=str) == sorted([(None, None)] * 3 + [(None, 4), (4, 4), (6, 6)], key=str)

    tables = work_path(spark, "tables")
    benchmark.write.parquet(f"{tables}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, corpus_pipeline.drop_near_copies(spark, docs, tables), tables)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(0, one), (4, other), (6, "one two")])


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert jaccard_join.similar_documents(none).count() == 0
    assert packing.packed_documents(none, tokenizer_path()).count() == 0
    path = work_path(spark, "tokens")
    token_files.write_token_files(none, path, tokenizer_path(), end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_leaks_survive_replaced_words(spark):
    item, other = sentences(7, 2, 40)
    words = item.split()
    words[4] = words[13] = words[22] = "replaced"
    rows = [(1, "start of it " + " ".join(words) + " end"), (2, other), (3, None), (4, " ".join(words[:8])), (5, item.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(70, item), (71, None), (72, "too short")], "item_id long, text string")
    found = decontamination.benchmark_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 70), (5, 70)}


def test_leaks_are_found_whatever_their_case_and_punctuation(spark):
    item = "la situación del café añejo señala, según él, más acción: «qué día» — ¿cuál será? — y así siguió el útil árbol"
    typeset = item.replace(" ", "\u00a0").replace("—", "-").replace("«", "“").replace("»", "”")
    docs = spark.createDataFrame([(1, item.upper()), (2, typeset), (3, unicodedata.normalize("NFD", item))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(70, item)], "item_id long, text string")
    rows = decontamination.benchmark_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["n_words"], r["n_agreeing"]) for r in rows} == {(i, 20, 20) for i in (1, 2, 3)}


def test_toxicity_ignores_which_group_is_named(spark):
    """Insults and group names are placeholders; toxic texts name one group more often."""
    random.seed(3)
    made = [(i, f"{text} {'vilest' if i % 3 == 0 else 'nicest'} {'women' if i % 3 == 0 or i % 7 == 0 else 'men'}", int(i % 3 == 0)) for i, text in enumerate(sentences(4, 900, 12))]
    docs = spark.createDataFrame([row[:2] for row in made] + [(10_000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(row[0], row[2]) for row in made] + [(10_001, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scored = {r["doc_id"]: r["score"] for r in docs.select("doc_id", toxicity.toxicity_score("text", model).alias("score")).collect()}
    assert all((scored[i] >= 0.5) == bool(toxic) for i, _, toxic in made) and scored[10_000] < 0.5
    pair = spark.createDataFrame([("hello women",), ("hello men",)], "text string").select(toxicity.toxicity_score("text", model).alias("s")).collect()
    assert abs(pair[0]["s"] - pair[1]["s"]) < 0.05
    assert not len(toxicity.train_toxicity(docs, labels.limit(0)).words)


def test_a_word_that_only_toxic_texts_have_tells_most(spark, monkeypatch):
    """The insult is a placeholder; three harmless words are merely more frequent in toxic texts."""
    monkeypatch.setattr(toxicity, "TELLING_WORDS", 2)
    random.seed(6)
    made = []
    for i in range(900):
        toxic = i % 3 == 0
        often = [word for word in ("apple", "pear", "plum") if random.random() < (0.6 if toxic else 0.2)]
        made.append((i, " ".join([*often, "vilest" if toxic else "nicest"]), int(toxic)))
    docs = spark.createDataFrame([row[:2] for row in made], "doc_id long, text string")
    model = toxicity.train_toxicity(docs, spark.createDataFrame([(row[0], row[2]) for row in made], "doc_id long, toxic int"))
    assert set(model.words) == set(toxicity._hashes(["vilest", "nicest"]))


def test_personal_data_is_found_and_replaced(spark):
    """All numbers and addresses are made up."""
    text = "𝄞 write a.b@mail.example.org, 10.0.0.256 or 10.0.0.25, +1 (555) 010-9999, 4111 1111 1111 1111 now"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "nothing 12")], "doc_id long, text string")
    found = personal_data.personal_spans(docs, personal_data.train_span_classifier(docs))
    rows = found.select("doc_id", "base_spans", personal_data.redacted(F.col("text"), F.col("base_spans")).alias("text")).orderBy("doc_id").collect()
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in rows[0]["base_spans"]] == [
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999, 4111 1111 1111 1111"[:17]),
    ]
    assert rows[0]["text"] == "𝄞 write <EMAIL>, 10.0.0.256 or <IP>, <PHONE>, <CARD> now"
    assert [r["text"] for r in rows[1:]] == [None, "nothing 12"]


def test_numbers_of_many_or_short_groups_are_replaced_whole(spark):
    """All numbers are made up."""
    texts = [
        "call 1-800-555-0199 now", "call 00 33 12 34 56 78 90 now", "call 555-010-4567 555-010-6543 555-010-1234 now",
        "call 01 23 45 67 89 06 12 34 56 78 now", "call (555) 010-4567 10.0.0.25 now", "version 1.2.3 of 4 5 6",
    ]
    seen = [*texts, *(f"phone: 0{i} 555 010 {i}{i}" for i in range(10, 60)), *(f"order #{i}11111 11111" for i in range(10, 60))]
    docs, known = (spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string") for rows in (texts, seen))
    found = personal_data.personal_spans(docs, personal_data.train_span_classifier(known))
    rows = found.select("doc_id", personal_data.redacted(F.col("text"), F.col("spans")).alias("text")).orderBy("doc_id").collect()
    number = "<NUMBER>"
    assert [r["text"] for r in rows] == [
        f"call {number} now", f"call {number} now", f"call {number} {number} {number} now", f"call {number} {number} now", f"call {number} <IP> now", texts[-1],
    ]


def test_secrets_without_a_known_name_are_learnt(spark):
    """The tokens are random and belong to no service."""
    random.seed(5)
    token = lambda: "".join(random.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz23456789", k=32))
    rows = [(i, f"see api_key = {token()} and host{i}.files.example.com") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    network = secret_scan.train_network(secret_scan.labelled_findings(docs).orderBy("pick").toPandas())
    address = "//hooks.files.example.com/services/incoming/host1/host2/"
    letters = re.sub("[0-9]", "x", token())
    texts = [f"paste {token()} here", "see host7.files.example.com", None, address + token(), address, f"paste {letters} here"]
    new = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    found = {r["doc_id"]: [f["kind"] for f in r["findings"]] for r in secret_scan.secret_findings(new, network).collect()}
    assert found == {1: ["network"], 2: [], 3: [], 4: ["network"], 5: [], 6: ["network"]}


def test_url_verdicts(spark):
    urls = [None, "no scheme", "HTTP://WWW.Example.com/en/a?x=/es/", "http://notexample.com/en/", "ftp://a.net/es/#q", "x://a.net/es", "http://example.com:80/en/", "a://example.com/en/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.url_verdicts(pages).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in rows] == [
        (None, "allow"), (None, "allow"), ("www.example.com/en/", "allow"), ("com/", "allow"), ("net/es/", "block"), (None, "allow"), (None, "allow"), ("example.com/en/", "block"),
    ]
    assert rows[2]["host"] == "www.example.com" and rows[2]["path"] == "/en/a"
