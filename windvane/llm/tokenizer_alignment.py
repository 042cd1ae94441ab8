"""Which tokens of one tokenizer stand for the same text as which tokens of another.

Two tokenizers cut a text at different bytes.  Where both cut, the tokens before form a
group; inside a group every token is linked with those of the other side that it shares
bytes with.  Counts of the linked id pairs over a whole corpus tell which id of one
vocabulary best stands for an id of the other, for instance to carry over embeddings.

Most groups are one token on either side with the same bytes.  For these a table names
the other id in advance, so a task counts them in one vector as long as the vocabulary.
Only the pairs of other groups are shuffled, added up for some megabytes of text first.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.batches import binary_column, ids_and_texts, joined_binary, text_slices, texts_of
from windvane.llm.tokenizer import read_vocabulary, tokenizer_path
from windvane.session import work_path

#: Stands for a space in the names of pieces.
_SPACE = "▁"
_CUT = re.compile(r"(?<=\S)(?= )")
_BLANK_BEFORE_SPACE = re.compile(r"\s ")
#: Characters of chunks that a worker remembers before it starts afresh.
_REMEMBERED_CHARS = 8_000_000
ALIGNED_SCHEMA = "doc_id long, block long, n_a long, n_b long, n_groups long, groups_sha256 string, same binary, pairs binary"
RESULT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def pieces_path(folder: str | None = None) -> str:
    """The piece vocabulary in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write a visible Latin-1 byte as itself, the others as characters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def _pick(values: np.ndarray, edges: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given rows one after the other, and how many each row has."""
    sizes = edges[rows + 1] - edges[rows]
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(edges[rows] - (ends - sizes), sizes)], sizes


def _per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``."""
    edges = np.concatenate([[0], np.cumsum(counts)])
    return np.diff(np.concatenate([[0], np.cumsum(values)])[edges])


class Vocabularies:
    """Both tokenizers, the bytes of their tokens, and for each id of A the id of B with the same bytes."""

    def __init__(self, vocabulary: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_buffer(vocabulary), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        byte = _byte_of_character()
        names = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.a_bytes[i] = bytes(map(byte.__getitem__, name))
        names = list(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace(_SPACE, " ").encode() for i, n in enumerate(names)]
        self.space = self.b.piece_to_id(_SPACE)
        #: Where a space follows another character, both cut; then texts are encoded chunk by chunk.
        self.cuts_at_spaces = not any(re.search(f"[^{_SPACE}]{_SPACE}", name) for name in names)
        first = {bytes_: i for i, bytes_ in reversed(list(enumerate(self.b_bytes)))}
        self.same = np.array([first.get(bytes_, -1) for bytes_ in self.a_bytes])
        self.id_type = np.min_scalar_type(len(self.a_bytes)).newbyteorder("<")
        self.pair_type = np.min_scalar_type(len(self.a_bytes) * len(self.b_bytes)).newbyteorder("<")


@functools.lru_cache(maxsize=1)
def _vocabularies(vocabulary: bytes, pieces: bytes) -> Vocabularies:
    return Vocabularies(vocabulary, pieces)


class Aligner:
    """Aligns texts; a chunk of text that comes again is looked up."""

    def __init__(self, vocabularies: Vocabularies):
        self.v = vocabularies
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._texts: list[str | None] = []
        self._sizes = np.zeros((0, 3), np.int64)
        self._same, self._pairs = np.zeros(0, self.v.id_type), np.zeros(0, self.v.pair_type)
        self._same_edges, self._pair_edges = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self._chars = 0

    def _chunks(self, text: str) -> list[str]:
        """``text`` with a space before it, cut before spaces; each chunk is given without its first space."""
        if not self.v.cuts_at_spaces:
            return [text]
        if _BLANK_BEFORE_SPACE.search(text) or text.startswith(" "):
            return [chunk[1:] for chunk in _CUT.split(" " + text)]
        return text.split(" ")

    def _learn(self, chunks: list[str]) -> None:
        a = [e.ids for e in self.v.a.encode_batch_fast([" " + chunk for chunk in chunks], add_special_tokens=False)]
        b = [ids or [self.v.space] for ids in self.v.b.encode(chunks, num_threads=1)]
        raw = [b" " + chunk.encode() for chunk in chunks]
        for i, data in enumerate(raw):
            if b"".join(map(self.v.a_bytes.__getitem__, a[i])) != data or b"".join(map(self.v.b_bytes.__getitem__, b[i])) != data:
                raw[i], a[i], b[i] = b"", [], []
        ids_a, ids_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        ends_a = np.cumsum(np.fromiter((len(self.v.a_bytes[i]) for i in ids_a), np.int64, len(ids_a)))
        ends_b = np.cumsum(np.fromiter((len(self.v.b_bytes[i]) for i in ids_b), np.int64, len(ids_b)))
        # Between two neighbouring ends of either side lies the text that one linked pair shares.
        ends = np.union1d(ends_a, ends_b)
        link_a, link_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        closing = np.flatnonzero((ends_a[link_a] == ends) & (ends_b[link_b] == ends)) if len(ends) else ends
        alone = np.repeat(np.diff(closing, prepend=-1) == 1, np.diff(closing, prepend=-1))
        same = alone & (self.v.same[ids_a[link_a]] == ids_b[link_b]) if len(ends) else alone
        chunk = np.searchsorted(np.cumsum(list(map(len, raw))), ends)
        pairs = ids_a[link_a] * len(self.v.b_bytes) + ids_b[link_b]
        edges = np.arange(len(chunks) + 1)
        groups = np.searchsorted(chunk[closing], edges)
        names_a, names_b = list(map(str, ids_a.tolist())), list(map(str, ids_b.tolist()))
        stops_a, stops_b = [0, *(link_a[closing] + 1).tolist()], [0, *(link_b[closing] + 1).tolist()]
        names = [
            ",".join(names_a[i:j]) + "|" + ",".join(names_b[k:l])
            for i, j, k, l in zip(stops_a, stops_a[1:], stops_b, stops_b[1:])
        ]
        self._texts += [";".join(names[i:j]) if i < j else None for i, j in zip(groups, groups[1:])]
        self._sizes = np.concatenate([self._sizes, np.column_stack([list(map(len, a)), list(map(len, b)), np.diff(groups)])])
        self._same_edges = np.concatenate([self._same_edges, len(self._same) + np.searchsorted(chunk[same], edges[1:])])
        self._pair_edges = np.concatenate([self._pair_edges, len(self._pairs) + np.searchsorted(chunk[~same], edges[1:])])
        self._same = np.concatenate([self._same, ids_a[link_a][same].astype(self.v.id_type)])
        self._pairs = np.concatenate([self._pairs, pairs[~same].astype(self.v.pair_type)])
        self._chars += sum(map(len, chunks))

    def align(self, texts: list[str]) -> list[pa.Array]:
        """For each text the numbers of ids of A, of B and of groups, the groups' digest, and its two kinds of links.

        An empty text, and one that either tokenizer doesn't give back byte for byte, has no tokens.
        """
        if self._chars > _REMEMBERED_CHARS:
            self._forget()
        parts = [self._chunks(text) if text else [] for text in texts]
        new = [chunk for chunk in dict.fromkeys(chain.from_iterable(parts)) if chunk not in self._number]
        if new:
            self._number.update(zip(new, range(len(self._number), len(self._number) + len(new))))
            self._learn(new)
        rows = [list(map(self._number.__getitem__, part)) for part in parts]
        names = [list(map(self._texts.__getitem__, row)) for row in rows]
        whole = [None not in name for name in names]
        digests = [hashlib.sha256(";".join(name).encode()).hexdigest() if name and ok else "" for name, ok in zip(names, whole)]
        rows = [row if ok else [] for row, ok in zip(rows, whole)]
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        flat = np.fromiter(chain.from_iterable(rows), np.int64, int(counts.sum()))
        sizes = [pa.array(_per_text(self._sizes[flat, i], counts)) for i in range(3)]
        links = []
        for values, edges in ((self._same, self._same_edges), (self._pairs, self._pair_edges)):
            picked, each = _pick(values, edges, flat)
            links.append(binary_column(picked, np.cumsum(_per_text(each, counts))))
        return [*sizes, pa.array(digests, pa.string()), *links]


def align_texts(docs: DataFrame, vocabulary: bytes, pieces: bytes) -> DataFrame:
    """ALIGNED_SCHEMA for every row of ``docs`` (doc_id, text).

    ``same`` holds ids of A that stand alone against the B id with the same bytes, ``pairs`` the
    other links.  Rows of one ``block`` come from about two megabytes of text, or from one longer text.
    """

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(_vocabularies(vocabulary, pieces))
        first = TaskContext.get().partitionId() << 33
        for number, batch in enumerate(text_slices(batches)):
            block = pa.array(np.full(batch.num_rows, first + number))
            columns = aligner.align(texts_of(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), block, *columns], names=_names(ALIGNED_SCHEMA))

    return ids_and_texts(docs).mapInArrow(align, ALIGNED_SCHEMA)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def count_pairs(aligned: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """How often each pair is linked, by block; with a null block for the pairs of the same bytes.

    ``pair`` is the id of A times the size of B's vocabulary, plus the id of B.
    """
    same, width = vocabularies.same, len(vocabularies.b_bytes)
    id_type, pair_type = vocabularies.id_type, vocabularies.pair_type

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone = np.zeros(len(same), np.int64)
        for batch in batches:
            alone += np.bincount(joined_binary(batch.column("same"), id_type)[0], minlength=len(same))
            blocks = batch.column("block").to_numpy()
            pairs, sizes = joined_binary(batch.column("pairs"), pair_type)
            cuts = np.flatnonzero(np.diff(blocks)) + 1
            ends = np.cumsum(sizes)
            for block, part in zip(blocks[[0, *cuts]] if len(blocks) else [], np.split(pairs, ends[cuts - 1] if len(cuts) else [])):
                found, n = np.unique(part, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), block)), pa.array(found.astype(np.int64)), pa.array(n)], ["block", "pair", "n"])
        ids = np.flatnonzero(alone)
        columns = [pa.nulls(len(ids), pa.int64()), pa.array(ids * width + same[ids]), pa.array(alone[ids])]
        yield pa.RecordBatch.from_arrays(columns, ["block", "pair", "n"])

    return aligned.select("block", "same", "pairs").mapInArrow(count, "block long, pair long, n long")


def _stored(frame: DataFrame, label: str) -> DataFrame:
    path = work_path(frame.sparkSession, label)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.parquet(path)


def _vector(rows: DataFrame, size: int) -> np.ndarray:
    """Rows of a place and a value as a vector; places are ids, so there are at most ``size`` of them."""
    vector = np.zeros(size, np.int64)
    for place, value in rows.collect():
        vector[place] = value
    return vector


def linked_documents(docs: DataFrame, vocabulary_file: str, pieces_file: str) -> DataFrame:
    """RESULT_SCHEMA for every row of ``docs`` (doc_id, text); other columns don't matter.

    ``n_best`` counts links whose pair is linked as often as any pair with that id of B in all
    of ``docs``; ``count_sum`` adds up over the links how often their pair is linked.  Null and
    empty texts and those that a tokenizer alters have zeros and an empty digest; repeated rows
    count each time; an empty table gives no rows.
    """
    vocabulary, pieces = read_vocabulary(vocabulary_file), read_vocabulary(pieces_file)
    v = _vocabularies(vocabulary, pieces)
    width, id_type, pair_type = len(v.b_bytes), v.id_type, v.pair_type
    aligned = _stored(align_texts(docs, vocabulary, pieces), "aligned-texts")
    counted = _stored(count_pairs(aligned, v), "pair-counts")
    total = F.sum("n").alias("total")
    totals = _stored(counted.groupBy("pair").agg(total, F.max(F.col("block").isNull()).alias("same")), "pair-totals")
    alone = _vector(totals.where("same").select((F.col("pair") / width).cast("long"), "total"), len(v.a_bytes))
    best = _vector(totals.groupBy(F.col("pair") % width).agg(F.max("total")), width)
    alone_is_best = alone == best[v.same]

    def finish(rows: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("pair")
        pairs, totals = counts["pair"].to_numpy(), counts["total"].to_numpy()
        same, n_same = joined_binary(rows["same"], id_type)
        other, n_other = joined_binary(rows["pairs"], pair_type)
        place = np.searchsorted(pairs, other.astype(np.int64))
        n_best = _per_text(alone_is_best[same], n_same) + _per_text(totals[place] == best[other % width], n_other)
        count_sum = _per_text(alone[same], n_same) + _per_text(totals[place], n_other)
        new = {"n_links": pa.array(n_same + n_other), "n_best": pa.array(n_best), "count_sum": pa.array(count_sum)}
        return pa.table({name: new.get(name, rows[name] if name in rows.column_names else None) for name in _names(RESULT_SCHEMA)})

    of_block = counted.where("block is not null").select("block", "pair").join(totals.select("pair", "total"), "pair")
    return aligned.groupBy("block").cogroup(of_block.groupBy("block")).applyInArrow(finish, RESULT_SCHEMA)


def document_token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the ids of a byte-level and a piece vocabulary in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return linked_documents(docs, tokenizer_path(), pieces_path())
