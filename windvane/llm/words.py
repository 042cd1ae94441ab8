"""Words of whole texts as 64-bit hashes, computed for many texts at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = 0x9E3779B97F4A7C15
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z
#: Bytes that separate words: space, and tab to carriage return.
BLANKS = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Bytes that separate words when punctuation doesn't count; bytes over 127 belong to letters.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(base: int, count: int) -> np.ndarray:
    """The powers of ``base`` from 0 on."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count - 1, base, np.uint64)]))


_INVERSE = pow(_MULTIPLIER, -1, 2**64)
#: The power for a place of a text is that of its block times that within the block; no table grows with the texts.
_BLOCK = 4096
_WITHIN, _INVERSE_WITHIN = _powers(_MULTIPLIER, _BLOCK), _powers(_INVERSE, _BLOCK)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: pa.Array, separators: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word with A-Z in lower case, all texts in a row, and each text's number of words.

    Equal words have equal hashes in every task and run; a null text has no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(edges[-1] - edges[0])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    folded = _FOLD[np.frombuffer(data, np.uint8, size, int(edges[0]))]
    edges = edges - edges[0]
    inside = ~separators[folded]
    border = np.zeros(size + 1, bool)  # between texts
    border[edges] = True
    before, after = np.concatenate([[False], inside]), np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | border))
    ends = np.flatnonzero(before & (~after | border))
    blocks = size // _BLOCK + 1
    powers = np.multiply.outer(_powers(pow(_MULTIPLIER, _BLOCK, 2**64), blocks), _WITHIN).ravel()[:size]
    inverses = _powers(pow(_INVERSE, _BLOCK, 2**64), blocks)[starts // _BLOCK] * _INVERSE_WITHIN[starts % _BLOCK]
    powers *= folded + np.uint64(1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers)])
    hashes = mixed((sums[ends] - sums[starts]) * inverses)
    return hashes, np.diff(np.searchsorted(starts, edges))


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words of one text; fewer words count as one run."""
    length = min(length, len(words))
    if not length:
        return words
    total = np.full(len(words) - length + 1, length, np.uint64)
    for place in range(length):
        total = total * np.uint64(_MULTIPLIER) + words[place : len(words) - length + 1 + place]
    return mixed(total)
