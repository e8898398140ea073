"""Sets of word n-grams of many texts at once.

The texts of a batch are read as one array of bytes.  Words, their hashes and the hashes
of their runs are worked out for all of them together, without an object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Bytes of texts that are worked on together; a longer text is worked on alone.
PIECE_BYTES = 1 << 17
# Words of more bytes are hashed one by one.
LONG_WORD = 64

_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_HALF = np.uint64(32)
# The bytes of an 8-byte block that belong to a word with 0 to 8 bytes left.
_BLOCK = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _mixed(x: np.ndarray, factor: np.uint64 = _FIRST) -> np.ndarray:
    x = x * factor
    x ^= x >> _HALF
    return x


def _find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and length of the words between ASCII white space; none crosses a bound."""
    inside = (data != 32) & (data - np.uint8(9) > 4)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner], last[inner - 1] = inside[inner], inside[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1 - starts


def _hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = _mixed(lengths.astype(np.uint64))
    which = np.flatnonzero(lengths <= LONG_WORD)
    at, left = starts[which], lengths[which]
    while len(which):
        hashes[which] = _mixed(hashes[which] ^ (blocks[at] & _BLOCK[np.minimum(left, 8)]))
        more = left > 8
        which, at, left = which[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(lengths > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i]:starts[i] + lengths[i]])
    return _mixed(_mixed(hashes, _SECOND))


def _hash_runs(words: np.ndarray, bounds: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n_words`` words, and where those of each text start.

    A text with fewer words is one run.
    """
    n_each = np.diff(bounds)
    run = np.minimum(n_each, n_words)
    rest = np.repeat(bounds[1:], n_each) - np.arange(len(words))
    length = np.repeat(run, n_each)
    at = np.flatnonzero(rest >= length)
    length = length[at]
    hashes = length.astype(np.uint64)
    for i in range(n_words):
        longer = _mixed(hashes ^ words[np.minimum(at + i, len(words) - 1)])
        hashes = np.where(length > i, longer, hashes)
    return hashes, np.r_[0, np.cumsum(np.where(n_each > 0, n_each - run + 1, 0))]


def _piece_sets(data: np.ndarray, bounds: np.ndarray, n_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data = data + np.uint8(32) * (data - np.uint8(65) < 26)
    starts, lengths = _find_words(data, bounds)
    words = _hash_words(data, starts, lengths)
    word_bounds = np.searchsorted(starts, bounds)
    runs, run_bounds = _hash_runs(words, word_bounds, n_words)
    for i in range(len(bounds) - 1):
        own = runs[run_bounds[i]:run_bounds[i + 1]]
        own.sort()
        if len(own) > 1:
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        yield words[word_bounds[i]:word_bounds[i + 1]], own


def shingle_sets(texts: pa.Array, n_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of the words of each text in order, and its sorted distinct shingle hashes.

    ``texts`` are binary, in UTF-8.  Words lie between ASCII white space, with A-Z in lower
    case.  A shingle is a run of ``n_words`` words; fewer words are one run, and null or
    blank texts have none.
    """
    texts = texts.fill_null(b"")
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(content or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + PIECE_BYTES, "right")) - 1)
        yield from _piece_sets(data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at], n_words)
        at = end
