"""Packing documents into training sequences of one length, with little padding.

A document's ids are cut into full sequences and one shorter rest.  Where the rests
go is decided on the histogram of their lengths, not on the documents: lengths are
placed longest first, each into the packs that are the shortest so far, and packs
that are filled alike are kept as one pattern with a count.  The documents then find
their places by their rank among the pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windvane.llm.batches import ROW_KEY, binary_column, ids_and_texts, text_slices, texts_of, with_row_keys
from windvane.llm.tokenizer import encoder_of, read_vocabulary, release_encoder, tokenizer_path

#: Pieces of one length are ranked in this many groups, so that no task ranks a very common length alone.
RANK_GROUPS = 4096
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def token_pieces(docs: DataFrame, vocabulary_file: str, end_id: int, max_length: int) -> DataFrame:
    """The ids of ``docs`` (doc_id, text; null is empty) with the end id, in pieces of at most ``max_length``."""
    vocabulary = read_vocabulary(vocabulary_file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary)
        for batch in text_slices(batches):
            ids, counts = encoder.encode(texts_of(batch))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            pieces = -(-counts // max_length)
            row = np.repeat(np.arange(len(counts)), pieces)
            start = (np.arange(len(row)) - (np.cumsum(pieces) - pieces)[row]) * max_length
            length = np.minimum(max_length, counts[row] - start)
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length), pa.array(counts[row]), binary_column(ids, np.cumsum(length))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    return ids_and_texts(docs).mapInArrow(encode, PIECE_SCHEMA)


def place_lengths(histogram: dict[int, int], max_length: int) -> pd.DataFrame:
    """Shortest-pack-first placement of all pieces, given how many there are of each length.

    Each row places a run of equally long pieces: the pieces from ``rank`` on (of that
    length) go to the sequences from ``sequence`` on, ``each`` of them per sequence,
    the first at ``offset``.  The number of rows depends on the number of different
    lengths, not on the number of pieces.
    """
    patterns: list[tuple[int, int, int]] = []  # open packs filled alike: filled so far, first sequence, count
    placed, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left and patterns and patterns[0][0] + length <= max_length:
            filled, first, count = heappop(patterns)
            used = min(left, count)
            placed.append((length, rank, first, 1, filled))
            heappush(patterns, (filled + length, first, used))
            if used < count:
                heappush(patterns, (filled, first + used, count - used))
            rank, left = rank + used, left - used
        each = max_length // length
        for per_pack, count in ((each, left // each), (left % each, 1)):
            if per_pack and count:
                placed.append((length, rank, sequences, per_pack, 0))
                if per_pack * length < max_length:
                    heappush(patterns, (per_pack * length, sequences, count))
                rank, sequences = rank + per_pack * count, sequences + count
    return pd.DataFrame(placed, columns=["length", "rank", "sequence", "each", "offset"]).astype("int64")


def pack(pieces: DataFrame, max_length: int) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there; other columns stay.

    ``pieces`` has doc_id, start and length, and is written with row keys first, which
    rank the pieces of documents without an id.  Places are found for the keys alone, so the ids
    pass neither the ranking nor Python.  The histogram that reaches the driver has ``max_length`` entries at most.
    """
    keyed = with_row_keys(pieces)
    grouped = keyed.select(ROW_KEY, "doc_id", "start", "length").withColumn("rank_group", F.pmod(F.xxhash64(F.coalesce("doc_id", ROW_KEY), "start"), F.lit(RANK_GROUPS)))
    sizes = grouped.groupBy("length", "rank_group").agg(F.count("*").alias("size"))
    histogram = {row["length"]: row["size"] for row in sizes.groupBy("length").agg(F.sum("size").alias("size")).collect()}
    places = place_lengths(histogram, max_length).sort_values(["length", "rank"])
    longest = max(histogram.values(), default=0) + 1
    keys = (places["length"] * longest + places["rank"]).to_numpy()
    table = places.to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        release_encoder()
        row = np.searchsorted(keys, (length * longest + rank).to_numpy(), side="right") - 1
        size, first_rank, sequence, each, offset = table[row].T
        nth = rank.to_numpy() - first_rank
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + nth % each * size})

    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "rank_group", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("rank_base"))
    within = Window.partitionBy("length", "rank_group").orderBy("doc_id", "start", ROW_KEY)
    ranked = grouped.withColumn("rank_within", F.row_number().over(within) - 1).join(bases, ["length", "rank_group"])
    places_of_keys = ranked.select(ROW_KEY, place("length", F.col("rank_base") + F.col("rank_within")).alias("place"))
    placed = keyed.join(places_of_keys, ROW_KEY)
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def packed_documents(docs: DataFrame, vocabulary_file: str, end_id: int = 1, max_length: int = 2048) -> DataFrame:
    """All pieces of ``docs`` with their ids and places.  An empty table gives no pieces."""
    return pack(token_pieces(docs, vocabulary_file, end_id, max_length), max_length)


def packed_piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 ids and give each piece's place and checksum."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = token_pieces(docs, tokenizer_path(), end_id=1, max_length=2048)
    packed = pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), max_length=2048)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
