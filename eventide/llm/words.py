"""Words and word shingles of whole columns of text as 64-bit hashes, without a Python loop per word.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09 to 0x0D;
ASCII capitals count as small letters. Equal words have equal hashes on every
machine and in every run. Null texts count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the working memory for long texts.
BLOCK = 1 << 20

_random = np.random.Generator(np.random.PCG64(20240229))
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, *range(9, 14)]] = False
_BASE = int(_random.integers(1, 1 << 62, dtype=np.uint64)) * 2 + 1
_UNBASE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, BLOCK), _powers(_UNBASE, BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit of the result depends on every bit given."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the bounds of each text in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it, in order; ``in_word`` tells for each byte whether words hold it."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last = inside[:-1] & ~inside[1:]
    cuts = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def numbered_words(texts: pa.Array, in_word: np.ndarray = _IN_WORD,
                   folded: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words as numbers that are equal only for equal words, bounds as in :func:`word_hashes`, and the word of each number.

    ``folded`` gives the byte that stands for each byte; without it, capitals count as themselves.
    """
    data, bounds = utf8(texts)
    start, end = word_spans(data, bounds, in_word)
    held = data[in_word[data]]
    ends = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [
        None, pa.py_buffer(ends), pa.py_buffer(held if folded is None else folded[held])]).dictionary_encode()
    return words.indices.to_numpy().astype(np.int64), np.searchsorted(start, bounds), words.dictionary


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and bounds: text ``i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``."""
    data, bounds = utf8(texts)
    start, end = word_spans(data, bounds)
    return hash_spans(data, start, end), np.searchsorted(start, bounds)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for each word, given where it starts and ends in the bytes."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK, "right")))
        at, to = start[i], end[j - 1]
        if to - at > BLOCK:  # a single huge word: hash its blocks, then their hashes in order
            blocks = [int((_CODES[data[k:min(k + BLOCK, to)]] * _UP[:min(BLOCK, to - k)]).sum())
                      for k in range(at, to, BLOCK)]
            out[i] = sum(h * pow(_BASE, 3 * k + 1, 1 << 64) for k, h in enumerate(blocks)) % (1 << 64)
        else:
            sums = np.zeros(to - at + 1, np.uint64)
            np.cumsum(_CODES[data[at:to]] * _UP[:to - at], out=sums[1:])
            s = start[i:j] - at
            out[i:j] = (sums[end[i:j] - at] - sums[s]) * _DOWN[s]
        i = j
    return mix(out)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; of all words as one where there are fewer; none for no words."""
    n = len(words)
    if n == 0:
        return words
    run = min(size, n)
    out = np.zeros(n - run + 1, np.uint64)
    for k in range(run):
        out = out * np.uint64(_BASE) + words[k:n - run + 1 + k]
    return mix(out + np.uint64(run))


def gathered(batches: Iterator[pa.RecordBatch], column: str, least_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``least_bytes`` of text, but for the last one."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += pc.sum(pc.binary_length(batch[column])).as_py() or 0
        if size >= least_bytes:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text; a longer text comes alone."""
    for batch in batches:
        lengths = pc.binary_length(batch[column].fill_null("")).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths) // most_bytes
        for rows in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
            if len(rows):
                yield batch.slice(rows[0], len(rows))
