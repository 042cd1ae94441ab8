"""Spans of secrets and personal data against plain searches; all credentials and personal data are made up."""

import hashlib
import random
import re
import string
import time

from pyspark.sql import functions as F

from windvane.llm import personal_data, secret_scan
from windvane.session import work_path

PIECES = [
    "password = ", "api_key: '", "TOKEN=", "AKIA", "ABCDEFGH12345678", "deadbeef" * 2, "0123456789abcdef0", "x" * 15, "é", "𝄞", " ", ", ", "\n", "jo.doe@example.com", "@", ".", "10.0.0.1",
    "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0199", "+44", "020 7946 0018", "-", "secret", "a.b@c", "1.2.3.4.5",
]
WORDS = [a + b + c for a in ("re", "un", "pre", "over") for b in ("build", "load", "pack", "lock", "set", "run") for c in ("", "ing", "er", "able")]


def made_texts(seed, count):
    random.seed(seed)
    return [None, "", *("".join(random.choices(PIECES, k=random.randint(1, 25))) for _ in range(count))]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + place % 2), 10)) for place, d in enumerate(reversed(digits))) % 10 == 0


def plain_secrets(text):
    assign = re.finditer(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
    found = [(m.start(), 0, "assign", m.end()) for m in assign if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def plain_personal_data(text):
    def digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda value: all(int(part) <= 255 for part in value.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda value: 16 <= len(digits(value)) <= 19 and luhn(digits(value))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text) if valid(m[0])]


def check_documents(spark, query, plain, kinds):
    texts = made_texts(4, 400)
    path = work_path(spark, "tables")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    rows = query(spark, path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = plain(texts[row["doc_id"]] or "")
        joined = [":".join(map(str, span)) for span in expected]
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(span[0] == kind for span in expected) for kind in kinds]
        assert row["base_sha256"] == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert set(joined) <= set(row["spans"].split(",")) or not joined


def test_secrets_found_by_pattern_equal_a_plain_search(spark):
    check_documents(spark, secret_scan.document_secrets, plain_secrets, ["assign", "access", "hex"])


def test_personal_data_found_by_pattern_equals_a_plain_search(spark):
    check_documents(spark, personal_data.document_personal_data, plain_personal_data, ["email", "ip", "card", "phone"])


def test_keys_without_a_name_are_found_though_the_training_texts_hold_some(spark):
    random.seed(8)

    def key():
        return "".join(random.choices(string.ascii_letters + string.digits, k=32))

    named = [f"set the api_key = {key()} before you start" for _ in range(300)]
    harmless = [f"see docs.example.com/guide/chapter/{word} or the well-known-{word}-example" for word in WORDS]
    bare = [f"someone pasted {key()} in the chat" for _ in range(130)]
    rows = list(enumerate(named + harmless + bare[:30]))
    train = secret_scan.labelled_findings(spark.createDataFrame(rows, "doc_id long, text string"))
    network = secret_scan.train_network(train.distinct().orderBy("pick", "codes").select("codes", "secret").toPandas())
    docs = spark.createDataFrame(list(enumerate(bare + harmless)), "doc_id long, text string")
    found = {r["doc_id"] for r in secret_scan.secret_findings(docs, network).where(F.size("findings") > 0).collect()}
    assert len(found & set(range(130))) >= 125
    assert len(found - set(range(130))) <= 5


def test_many_matches_in_one_text_take_seconds(spark):
    hexes = " ".join(f"{i:016x} some-long-word-{i}" for i in range(20_000))
    started = time.monotonic()
    assert len(secret_scan.other_candidates(hexes, secret_scan.pattern_findings(hexes))) == 20_000
    assert time.monotonic() - started < 5
    addresses = " ".join(f"user{i}@example.com" for i in range(20_000))
    docs = spark.createDataFrame([(1, addresses)], "doc_id long, text string")
    started = time.monotonic()
    spans = docs.select(F.size(personal_data.matches(F.col("text"), personal_data.PATTERNS["email"])).alias("n"), personal_data.matches(F.col("text"), personal_data.PATTERNS["email"])[19_999]["end"].alias("end")).first()
    assert (spans["n"], spans["end"]) == (20_000, len(addresses))
    assert time.monotonic() - started < 15
