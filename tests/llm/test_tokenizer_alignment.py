"""Links between two tokenizers' ids against a plain version, on texts made up for the test."""

import hashlib
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from windvane.llm.tokenizer import tokenizer_path
from windvane.llm.tokenizer_alignment import linked_documents, pieces_path

TEXTS = [
    None, "", " ", "  ", "a", "a ", " a", "it's <|endoftext|> and <s> or <0x41>", "naïve café 日本語のテキスト🎉", "tab\tand\r\nlines \n  more",
    "a▁b", "x\x00y", "no-break space　wide", "aaaa" * 300, "12345 67,890.12", "def f(x):\r\n    return {\r\n        x;\r\n    }",
    "The quick brown fox jumps over the lazy dog. " * 40, "unbelievable antidisestablishmentarianism", "a", "Überraschung für größere Häuser",
]


def plain(texts):
    """n_a, n_b, n_groups, n_links, n_best, count_sum and digest for each text, pair by pair."""
    a = Tokenizer.from_file(tokenizer_path())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=pieces_path())
    rows, counts = [], Counter()
    for text in texts:
        whole = " " + (text or "")
        spans_a = [(i, *span) for i, span in _byte_spans(a, whole)]
        spans_b, at = [], 0
        for i in b.encode(text or ""):
            name = b.id_to_piece(i)
            size = 1 if b.is_byte(i) else len(name.replace("▁", " ").encode())
            spans_b.append((i, at, at + size))
            at += size
        joined = b"".join(bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i, _, _ in spans_b)
        if not text or joined != whole.encode():
            rows.append(([], [], [], []))
            continue
        links = [(x, y) for x, s, e in spans_a for y, t, f in spans_b if s < f and t < e]
        ends = sorted({e for _, _, e in spans_a} & {e for _, _, e in spans_b})
        groups = [
            ",".join(str(x) for x, _, e in spans_a if lo < e <= hi) + "|" + ",".join(str(y) for y, _, e in spans_b if lo < e <= hi)
            for lo, hi in zip([0, *ends], ends)
        ]
        counts.update(links)
        rows.append((spans_a, spans_b, groups, links))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    for spans_a, spans_b, groups, links in rows:
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield len(spans_a), len(spans_b), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest


def _byte_spans(tokenizer, text):
    """Each id with its bytes' start and end: a name has one character for each byte."""
    at = 0
    for i in tokenizer.encode(text, add_special_tokens=False).ids:
        size = len(tokenizer.id_to_token(i))
        yield i, (at, at + size)
        at += size


def check(spark, texts):
    docs = spark.createDataFrame([(i, text, 1, 2) for i, text in enumerate(texts)], "doc_id long, text string, block int, pair int")
    found = linked_documents(docs.repartition(3), tokenizer_path(), pieces_path()).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == list(plain(texts))


def test_links_equal_a_plain_version(spark):
    check(spark, TEXTS)


def test_links_without_texts(spark):
    check(spark, [None, ""])
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert linked_documents(docs, tokenizer_path(), pieces_path()).count() == 0


def test_rows_without_id_and_repeated_rows_count_each_time(spark):
    docs = spark.createDataFrame([(None, "same words here"), (7, "same words here"), (7, "same words here")], "doc_id long, text string")
    found = linked_documents(docs, tokenizer_path(), pieces_path()).collect()
    assert sorted(str(row.doc_id) for row in found) == ["7", "7", "None"]
    assert {(row.n_links, row.count_sum) for row in found} == {(3, 9)}
