"""Benchmark passages in documents, found although some of their words were replaced.

Fixed masks lay over every run of ten words and leave some places out, so a replaced
word in such a place doesn't change the hash.  The hashes of the benchmark and those of
the documents are joined.  Each carries the words around its run, and where two meet,
these are laid side by side: the document holds the passage if enough words agree there.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.batches import binary_column, ids_and_texts, joined_binary, text_slices, texts_of
from windvane.llm.words import NOT_ALPHANUMERIC, word_hashes
from windvane.session import work_path

#: A passage of so many words (or a whole shorter item) in which four fifths of the words agree.
PASSAGE_WORDS = 20
#: Places of a run of SPAN words that each mask looks at.  Wherever the replaced words of a
#: passage stand, one mask at least sees none of them in one of the passage's runs.
SPAN = 10
MASKS = [(3, 4, 5, 7, 8), (2, 4, 6, 7, 9), (1, 5, 6, 8, 9), (0, 2, 3, 5, 8), (0, 1, 3, 6, 9), (0, 1, 2, 4, 7)]
#: Items shorter than SPAN must agree word for word; those with fewer words than this aren't searched.
LEAST_WORDS = 3
#: Words that a hash carries: those before its run that a passage may begin with, and from there on.
BEFORE, AROUND = PASSAGE_WORDS - SPAN, 2 * PASSAGE_WORDS - SPAN
#: Bits of a hash that choose its place in the table of benchmark hashes: 16 MB, whatever the benchmark's size.
TABLE_BITS = 27

#: What separates words beyond ASCII: everything but letters, their marks, and digits.
OTHER_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
#: Letters of scripts that put no blanks between words; each counts as a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*)"

SEED_FIELDS = "hash long, place long, n_words int, around binary"
LEAK_FIELDS = "item_id long, first_word long, n_words long, n_agreeing long"


def passage_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of all texts, and each text's number of words.

    Case doesn't count in any alphabet, nor does whether an accent is a character of its own.
    """
    folded = pa.array([unicodedata.normalize("NFC", text).casefold() for text in texts_of(batch)], pa.large_string())
    spaced = pc.replace_substring_regex(pc.replace_substring_regex(folded, OTHER_SEPARATORS, " "), UNSPACED, r" \1 ")
    return word_hashes(spaced, NOT_ALPHANUMERIC)


def _seeds(words: np.ndarray, counts: np.ndarray, short: Iterable[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each mask, and for whole runs of each length in ``short``: the run's length, all hashes, and where the runs start."""
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    patterns = [(number, SPAN, mask) for number, mask in enumerate(MASKS)] + [(SPAN + length, length, range(length)) for length in short]
    for number, span, places in patterns:
        starts = np.flatnonzero(left >= span)
        runs = len(words) - span + 1
        if not len(starts):
            continue
        total = np.full(runs, number, np.uint64)
        for place in places:
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[place : place + runs]
        yield span, total[starts], starts


def _words_around(words: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The text of each run, the run's place there, and the words around it as binary, 0 beyond the text."""
    ends = np.cumsum(counts)
    texts = np.searchsorted(ends, starts, side="right")
    first = ends[texts] - counts[texts]
    places = starts[:, None] + np.arange(-BEFORE, AROUND - BEFORE)
    inside = (places >= first[:, None]) & (places < ends[texts][:, None])
    around = np.where(inside, words[np.clip(places, 0, len(words) - 1)], np.uint64(0))
    return texts, starts - first, binary_column(around.ravel(), np.arange(1, len(starts) + 1) * AROUND)


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """The hashes of all items (item_id, text), with the number of words that a passage of the item must have."""

    def seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, counts = passage_words(batch)
            for span, hashes, starts in _seeds(words, counts, range(LEAST_WORDS, SPAN)):
                if span < SPAN:
                    whole = np.repeat(counts, counts)[starts] == span
                    hashes, starts = hashes[whole], starts[whole]
                texts, places, around = _words_around(words, counts, starts)
                sizes = np.minimum(counts[texts], PASSAGE_WORDS).astype(np.int32)
                columns = [batch.column("item_id").take(pa.array(texts)), pa.array(hashes.view(np.int64)), pa.array(places), pa.array(sizes), around]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "hash", "place", "n_words", "around"])

    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(seeds, f"item_id long, {SEED_FIELDS}")


def hash_table(seeds: DataFrame) -> np.ndarray:
    """One bit for each possible beginning of a hash, set where ``seeds`` have one; built in the tasks."""
    bucket, bit = F.shiftrightunsigned("hash", 64 - TABLE_BITS + 15), F.shiftrightunsigned("hash", 64 - TABLE_BITS).bitwiseAND(32_767)
    table = np.zeros((1 << (TABLE_BITS - 15), 4_096), np.uint8)
    for row in seeds.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits")).toLocalIterator():
        table[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def _agreeing(joined: pa.RecordBatch) -> pa.RecordBatch:
    """Of each pair of runs the passage around them with most agreeing words, if these are enough."""
    here, there = (joined_binary(joined.column(name), "uint64")[0].reshape(-1, AROUND) for name in ("around", "item_around"))
    sizes = joined.column("n_words").to_numpy()
    outside = np.pad(np.cumsum((here == 0) | (there == 0), axis=1), ((0, 0), (1, 0)))
    agree = np.pad(np.cumsum((here == there) & (here != 0), axis=1), ((0, 0), (1, 0)))
    first, top = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        in_window = np.where(outside[rows, size:] == outside[rows, :-size], agree[rows, size:] - agree[rows, :-size], 0)
        first[rows], top[rows] = in_window.argmax(axis=1), in_window.max(axis=1)
    kept = np.flatnonzero(np.where(sizes < SPAN, top == sizes, 5 * top >= 4 * sizes))
    found = [joined.column("place").to_numpy()[kept] - BEFORE + first[kept], sizes[kept].astype(np.int64), top[kept]]
    ids = [joined.column(name).take(pa.array(kept)) for name in ("doc_id", "text_key", "item_id")]
    return pa.RecordBatch.from_arrays([*ids, *map(pa.array, found)], ["doc_id", "text_key", "item_id", "first_word", "n_words", "n_agreeing"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which of ``docs`` (doc_id, text) hold a passage of which item of ``benchmark`` (item_id, text).

    One row for each such document and item, with the passage's first word in the document
    (from 0), its length, and how many of its words agree; of several passages that with most
    agreeing words, then the first.  Rows with the same doc_id (or none) and the same text count as one
    document.  Words are runs of letters and digits of any alphabet, single letters in scripts
    without blanks, and case doesn't count.  A passage has PASSAGE_WORDS words, or is a whole
    shorter item, and four fifths of its words agree; items with fewer than SPAN words must
    agree word for word.  Null and empty texts hold nothing, and neither is an item of fewer
    than LEAST_WORDS words searched, which any text may hold by chance.
    """
    spark = docs.sparkSession
    path = work_path(spark, "benchmark-seeds")
    benchmark_seeds(benchmark).write.parquet(path)
    seeds = spark.read.parquet(path)
    table = spark.sparkContext.broadcast(hash_table(seeds))
    short = [row["n_words"] for row in seeds.where(F.col("n_words") < SPAN).select("n_words").distinct().collect()]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, counts = passage_words(batch)
            for _, hashes, starts in _seeds(words, counts, short):
                begin = hashes >> np.uint64(64 - TABLE_BITS)
                known = np.flatnonzero((table.value[begin >> np.uint64(3)] >> (begin & np.uint64(7)).astype(np.uint8)) & 1)
                if len(known):
                    texts, places, around = _words_around(words, counts, starts[known])
                    ids = [batch.column(name).take(pa.array(texts)) for name in ("doc_id", "text_key")]
                    yield pa.RecordBatch.from_arrays([*ids, pa.array(hashes[known].view(np.int64)), pa.array(places), around], ["doc_id", "text_key", "hash", "place", "around"])

    keyed = ids_and_texts(docs).withColumn("text_key", F.xxhash64("text"))
    runs = keyed.mapInArrow(search, "doc_id long, text_key long, hash long, place long, around binary")
    met = runs.join(seeds.select("hash", "item_id", "n_words", F.col("around").alias("item_around")), "hash")
    passages = met.mapInArrow(lambda batches: map(_agreeing, batches), f"doc_id long, text_key long, {LEAK_FIELDS}")
    best = F.max_by(F.struct("first_word", "n_words", "n_agreeing"), F.struct("n_agreeing", -F.col("first_word"))).alias("best")
    return passages.groupBy("doc_id", "text_key", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark passages in all documents."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_leaks(docs, benchmark)
