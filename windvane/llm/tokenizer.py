"""Byte-level BPE encoding of whole texts, with each distinct chunk of text encoded once.

A byte-level BPE tokenizer first cuts a text into pieces and then encodes every
piece on its own.  It always cuts before white space that follows another
character, so the ids of a text are the ids of the chunks between such cuts, one
after the other.  Natural text repeats most of its chunks, hence a worker keeps
the ids of the chunks it has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import functools
import os
import re
import sys
from itertools import chain

import numpy as np

_CUT = re.compile(r"(?<=\S)(?=\s)")
#: White space next to which a text is cut by the general rule instead of the quick one.
_OTHER_BLANKS = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace() and c not in " \n"]
_BLANK_PAIRS = ["  ", " \n", "\n ", "\n\n"]
#: Characters of chunks that a worker remembers before it starts afresh.
_REMEMBERED_CHARS = 16_000_000
#: New chunks that are encoded as one text at most.
_JOINED_CHUNKS = 1_000


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Numbers(dict):
    """Numbers chunks in the order met, and lists those not encoded yet."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


def _keys(text: str) -> list[str]:
    """The chunks of a text: ``x`` stands for a space and x, ``x`` with a space after it for x alone."""
    if not text:
        return []
    if any(pair in text for pair in _BLANK_PAIRS) or any(blank in text for blank in _OTHER_BLANKS):
        return [chunk + " " for chunk in _CUT.split(text)]
    keys = text.replace("\n", " \n").split(" ")
    keys[0] += " "
    return keys if keys[0] != " " else keys[1:]


def _chunk(key: str) -> str:
    return key[:-1] if key.endswith(" ") else key if key.startswith("\n") else " " + key


class ChunkEncoder:
    """Encodes texts with the tokenizer of one file; special-token strings are ordinary text."""

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        #: Bytes of text that each id stands for: one for each character of its name.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self._number = _Numbers()
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)
        self._chars = 0

    def _learn(self) -> None:
        """Encode the new chunks, many in one text where it will be cut between them anyway."""
        new, self._number.new = list(map(_chunk, self._number.new)), []
        joins = [False, *(after[0].isspace() and not before[-1].isspace() for before, after in zip(new, new[1:]))]
        starts = [i for i, joined in enumerate(joins) if not joined or i % _JOINED_CHUNKS == 0]
        texts = ["".join(new[start:end]) for start, end in zip(starts, [*starts[1:], len(new)])]
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32, sum(map(len, encoded)))
        chunk_ends = np.cumsum([len(chunk.encode()) for chunk in new])
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), chunk_ends) + 1
        self._ends = np.concatenate([self._ends, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        self._chars += sum(map(len, new))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the number of ids of each text."""
        if self._chars > _REMEMBERED_CHARS:
            self._forget()
        parts = [_keys(text) for text in texts]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        numbers = np.fromiter(map(self._number.__getitem__, chain.from_iterable(parts)), np.int64, int(counts.sum()))
        if self._number.new:
            self._learn()
        starts = self._ends[numbers]
        sizes = self._ends[numbers + 1] - starts
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._ids[np.arange(total) + np.repeat(starts - (ends - sizes), sizes)]
        edges = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return ids, np.diff(edges)


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> ChunkEncoder:
    return ChunkEncoder(vocabulary)


def encoder_of(vocabulary: bytes) -> ChunkEncoder:
    """The worker's encoder, kept between the tasks of one Python process."""
    return _encoder(vocabulary)


def release_encoder() -> None:
    """Free the worker's encoder and the chunks it remembers, for work that encodes nothing."""
    _encoder.cache_clear()


def read_vocabulary(path: str) -> bytes:
    """The vocabulary file's content (1 to 2 MB), to be sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()
