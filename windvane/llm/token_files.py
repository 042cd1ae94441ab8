"""Token files: the ids of every document, in a byte-aligned code made for fast reading.

Ids are replaced by their rank in the corpus, most frequent first, so that most
take one byte.  A rank takes one to four bytes; how many is told by two bits in
control bytes that are kept apart from the data, and a reader finds the lengths of
four ranks at a time in a table of 256 entries.

A store is a folder with ``tokens`` (one row per document in ascending doc_id order:
doc_id, part, n_tokens, control, data) and ``ranks`` (the id of each rank), both in
Parquet, so that a lost task is simply run again and readers fetch single documents
or columns.  A null text counts as empty: its row holds only the end id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windvane.llm.batches import binary_column, ids_and_texts, joined_binary, text_slices, texts_of
from windvane.llm.tokenizer import encoder_of, read_vocabulary, tokenizer_path
from windvane.session import work_path

#: For each control byte, the number of bytes of its four ranks.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.int64) + 1


def encode_ranks(ranks: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code the ranks of several documents; ``counts`` is the number of each.

    Returns control bytes, data bytes and, for either, where each document ends.
    """
    ranks = ranks.astype("<u4")
    sizes = 1 + (ranks > 0xFF).astype(np.int64) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    data_ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
    control_ends = np.cumsum((counts + 3) // 4)
    first = np.cumsum(counts) - counts  # of each document's ranks; its control bytes start afresh
    place = np.arange(len(ranks)) + np.repeat(4 * (control_ends - (counts + 3) // 4) - first, counts)
    bits = np.zeros(4 * (int(control_ends[-1]) if len(counts) else 0), np.uint8)
    bits[place] = sizes - 1
    control = (bits.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control, data, control_ends, data_ends


def decode_ranks(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranks of several documents, whose control and data bytes are joined."""
    blocks = (counts + 3) // 4
    used = np.arange(4 * int(blocks.sum())) - np.repeat(4 * (np.cumsum(blocks) - blocks), 4 * blocks) < np.repeat(counts, 4 * blocks)
    sizes = LENGTHS[control].ravel()[used]
    starts = np.cumsum(sizes) - sizes
    ranks = data[starts].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(sizes > byte)
        ranks[longer] |= data[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def _encoded(docs: DataFrame, vocabulary: bytes, end_id: int) -> DataFrame:
    """doc_id, n_tokens and the ids as little-endian unsigned 32-bit integers."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary)
        for batch in text_slices(batches):
            ids, counts = encoder.encode(texts_of(batch))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            columns = [batch.column("doc_id"), pa.array(counts + 1), binary_column(ids, np.cumsum(counts + 1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids"])

    return ids_and_texts(docs).mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def _id_counts(encoded: DataFrame) -> DataFrame:
    """How often each id occurs; a task adds up its own documents first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(joined_binary(batch.column("ids"), "<u4")[0], minlength=len(total))
            found[: len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    return encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, vocabulary_file: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write a store at ``path``, which must not exist yet.

    The ids are kept in a table beside the store between the two passes, counting
    and coding.  The table of ranks goes to every task; it has one entry for each
    id of the vocabulary at most.  The documents are dealt to parts of about equal size by
    the quantiles of doc_id, so that the coding runs once, not again for a sample.
    Those without an id are dealt to all parts in turn and stand first there.
    """
    spark = docs.sparkSession
    encoded_path = f"{path}/encoded"
    _encoded(docs, read_vocabulary(vocabulary_file), end_id).write.option("compression", "zstd").parquet(encoded_path)
    encoded = spark.read.parquet(encoded_path)
    by_count = [row["id"] for row in _id_counts(encoded).orderBy(F.desc("n"), "id").select("id").collect()]
    schema = "rank long, id long"
    spark.createDataFrame(list(enumerate(by_count)), schema).coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(by_count, default=0) + 1, np.uint32)
    rank_of[by_count] = np.arange(len(by_count))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    borders = encoded.approxQuantile("doc_id", [part / parts for part in range(1, parts)], 0.2 / parts)

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for batch in text_slices(batches, "ids"):
            ids, counts = joined_binary(batch.column("ids"), "<u4")
            control, data, control_ends, data_ends = encode_ranks(rank_of[ids], counts)
            doc_ids = batch.column("doc_id")
            part = np.searchsorted(borders, pc.fill_null(doc_ids, 0).to_numpy()).astype(np.int32)
            unnamed = np.flatnonzero(doc_ids.is_null().to_numpy(zero_copy_only=False))
            part[unnamed] = (turn + np.arange(len(unnamed))) % parts
            turn += len(unnamed)
            columns = [batch.column("doc_id"), pa.array(part), batch.column("n_tokens"), binary_column(control, control_ends), binary_column(data, data_ends)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "n_tokens", "control", "data"])

    coded = encoded.mapInArrow(code, "doc_id long, part int, n_tokens long, control binary, data binary")
    in_order = coded.repartitionById(parts, "part").sortWithinPartitions("doc_id", "data")
    in_order.write.option("compression", "zstd").parquet(f"{path}/tokens")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: doc_id, part, n_tokens and ids (little-endian unsigned 32-bit integers)."""
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    id_of = np.array([row["id"] for row in ranks], "<u4")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "data"):
            counts = batch.column("n_tokens").to_numpy()
            control, data = (joined_binary(batch.column(name), "u1")[0] for name in ("control", "data"))
            ids = id_of[decode_ranks(control, data, counts)]
            columns = [batch.column("doc_id"), batch.column("part"), batch.column("n_tokens"), binary_column(ids, np.cumsum(counts))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "n_tokens", "ids"])

    stored = spark.read.parquet(f"{path}/tokens").select("doc_id", "part", "n_tokens", "control", "data")
    return stored.mapInArrow(decode, "doc_id long, part int, n_tokens long, ids binary")


def with_token_starts(stored: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all documents before each one.

    Parts follow each other in doc_id order, so the starts are sums within each part
    on top of the sizes of the parts before; only those sizes meet in one task.
    """
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("part").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    started = stored.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return started.join(bases, "part").withColumn("start", F.col("base") + F.col("within")).drop("base", "within", "part")


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files of all documents, read them back and give each document's place and checksum."""
    path = work_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer_path(), end_id=2)
    digests = read_token_files(spark, path).select("doc_id", "part", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    digest_path = work_path(spark, "token-digests")
    digests.write.parquet(digest_path)
    return with_token_starts(spark.read.parquet(digest_path)).select("doc_id", "start", "n_tokens", "ids_crc32")
