"""Stretches of text that repeat themselves, such as a sentence printed over and over.

A run is a stretch of consecutive words in which every word equals the one ``period``
words before it, for the smallest such period, with at least three periods and 24 words,
and which no neighbouring word continues.

1. Each word of a run occurs in it three times at least. Words that are rarer within their
   segment (at first, the document) therefore lie in no run and split it. Pieces under 24
   words go; what is left is split again until nothing changes.
2. The surviving segments are compared with themselves at a lag. Only lags at which some
   block of words comes back are tried; a run of period ``q`` repeats its blocks of up to
   ``2q`` words after exactly ``q`` words.

Every document is handled on its own, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import map_texts
from eventide.llm.words import numbered_words, slices

LEAST_PERIODS, LEAST_WORDS = 3, 24
#: Splits in a row of the same segment; one that still changes is then compared as it is.
MOST_SPLITS = 64

RUN = "struct<start:long, length:long, period:long>"
_RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def frequent_segments(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Stretches, none across ``bounds``, that hold all runs: each of their words occurs in them often enough."""
    segments = np.stack([bounds[:-1], bounds[1:]], 1)
    segments = segments[segments[:, 1] - segments[:, 0] >= LEAST_WORDS]
    stable = []
    for _ in range(MOST_SPLITS):
        if len(segments) == 0:
            break
        length = segments[:, 1] - segments[:, 0]
        first = np.concatenate([[0], np.cumsum(length)])
        of = np.repeat(np.arange(len(segments)), length)
        place = np.arange(first[-1]) - first[of] + segments[of, 0]
        _, same, times = np.unique(of * (words.max() + 1) + words[place], return_inverse=True, return_counts=True)
        rare = times[same] < LEAST_PERIODS
        split = np.bincount(of[rare], minlength=len(segments)) > 0
        stable.extend(map(tuple, segments[~split].tolist()))
        # Frequent words in a row within one split segment form a new segment.
        held = np.flatnonzero(~rare & split[of])
        cuts = np.flatnonzero((np.diff(held) > 1) | (np.diff(of[held]) > 0)) + 1
        opens, closes = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(held)]])
        long_enough = closes - opens >= LEAST_WORDS
        segments = np.stack([place[held[opens[long_enough]]], place[held[closes[long_enough] - 1]] + 1], 1)
    return stable + list(map(tuple, segments.tolist()))


def repeating_lags(words: np.ndarray) -> np.ndarray:
    """Distances after which a block of at least as many words comes back; all periods of runs are among them.

    Blocks of 1, 2, 4, ... words are numbered from pairs of half as long ones.
    """
    lags, blocks, size = [], words, 1
    while size < len(words):
        order = np.argsort(blocks, kind="stable")
        again = blocks[order[1:]] == blocks[order[:-1]]
        if not again.any():
            break
        gaps = np.diff(order)[again]
        lags.append(gaps[gaps <= size])
        if len(blocks) <= size:
            break
        pairs = blocks[:-size] * (blocks.max() + 1) + blocks[size:]
        blocks = np.unique(pairs, return_inverse=True)[1]
        size *= 2
    return np.unique(np.concatenate(lags)) if lags else np.zeros(0, np.int64)


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of each run in a segment."""
    found: dict[tuple[int, int], int] = {}
    for lag in map(int, repeating_lags(words)):
        equal = np.concatenate([[False], words[lag:] == words[:-lag], [False]])
        turns = np.flatnonzero(equal[1:] != equal[:-1])
        start, length = turns[::2], turns[1::2] - turns[::2] + lag
        for k in np.flatnonzero(length >= max(LEAST_WORDS, LEAST_PERIODS * lag)):
            found.setdefault((int(start[k]), int(length[k])), lag)  # smaller periods came first
    return [(*place, lag) for place, lag in found.items()]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, bounds, known = numbered_words(batch["text"])
        runs: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        kept = np.ones(len(words), bool)
        for start, end in frequent_segments(words, bounds):
            doc = int(np.searchsorted(bounds, start, "right")) - 1
            for at, length, period in runs_of(words[start:end]):
                runs[doc].append({"start": int(start - bounds[doc]) + at, "length": length, "period": period})
                kept[start + at + period:start + at + length] = False
        for found in runs:
            found.sort(key=lambda r: (r["start"], r["period"]))
        strongest = [min(found, key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"]), default=None)
                     for found in runs]
        # Texts without runs are only freed of their spaces; the others lose the repeats as well.
        collapsed = []
        for doc, text in enumerate(batch["text"].to_pylist()):
            if runs[doc]:
                own = slice(bounds[doc], bounds[doc + 1])
                collapsed.append(b" ".join(known.take(pa.array(words[own][kept[own]])).to_pylist()))
            else:
                collapsed.append(b" ".join((text or "").encode().split()))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(runs, pa.list_(_RUN_TYPE)), pa.array(strongest, _RUN_TYPE),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "strongest", "collapsed"])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Runs of each document, and its text without them.

    Returns ``doc_id``, ``runs`` (start, length and period in words, by start, then
    period), ``strongest`` (the run with most periods; of equal ones the first) and
    ``collapsed``: the words joined by single spaces, without those that some run
    holds after its first period. Words are cut at ASCII white space and compared
    exactly. Null and empty texts have no runs and collapse to the empty text. Each
    row is answered for itself, repeated ids and null ids too.
    """
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), _find, f"doc_id long, runs array<{RUN}>, strongest {RUN}, collapsed string")
