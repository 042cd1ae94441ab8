"""Token counts of the sections of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than encoding the document, because a
token may reach over a border.  Here the document is encoded once, the span of every
token is laid over the spans of the sections, and a token that crosses a border counts
for the section that holds its first character.  The counts of a document's sections
therefore add up to the tokens of the document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from windvane.llm.batches import ids_and_texts, text_slices, texts_of
from windvane.llm.tokenizer import encoder_of, read_vocabulary, tokenizer_path

LINE_END = ord("\n")
SECTION_SCHEMA = "doc_id long, section int, start long, end long, n_tokens long, n_crossing long"


def section_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Tokens of every line of ``docs`` (doc_id, text), its line end included.

    One row for each line: its number from 0, its span in characters (end exclusive), the
    tokens that begin in it, and how many of these reach into a later line.  An empty or
    null text has no lines; a text that ends with a line end has no empty last line.
    """
    vocabulary = read_vocabulary(vocabulary_file)

    def attribute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary)
        for batch in text_slices(batches):
            ids, _ = encoder.encode(texts_of(batch))
            texts = pc.fill_null(batch.column("text"), "")
            data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
            text_ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            ends = np.union1d(np.flatnonzero(data == LINE_END) + 1, text_ends[text_ends > 0])
            starts = np.concatenate([[0], ends])[:-1]
            token_ends = np.cumsum(encoder.token_bytes[ids])
            section = np.searchsorted(ends, token_ends - encoder.token_bytes[ids], side="right")
            crossing = token_ends > ends[section]
            row = np.searchsorted(text_ends, starts, side="right")
            first = np.searchsorted(row, row)  # section of the same text
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            columns = [
                batch.column("doc_id").take(pa.array(row)),
                pa.array(np.arange(len(row)) - first, pa.int32()),
                pa.array(chars[starts] - chars[starts[first]]),
                pa.array(chars[ends] - chars[starts[first]]),
                pa.array(np.bincount(section, minlength=len(ends))),
                pa.array(np.bincount(section[crossing], minlength=len(ends))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "section", "start", "end", "n_tokens", "n_crossing"])

    return ids_and_texts(docs).mapInArrow(attribute, SECTION_SCHEMA)


def document_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every line of all documents."""
    return section_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_path())
