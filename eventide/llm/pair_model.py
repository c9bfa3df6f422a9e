"""A Kneser-Ney language model of word pairs, counted in Spark and memory-mapped by its workers.

The interpolated model with modified discounts: the probability of a word after another
is its discounted share of what followed that word, and the rest of the mass goes by how
many different words it follows. Below that stands one even share for each known word
and one for all others.

A word is its 48-bit hash. The model is a folder of sorted arrays, cut by ranges of the
hash: for pairs their keys and counts; for words their counts, how many pairs they begin
that were seen once, twice or more often, and how many words they follow. Tasks write
them where every machine can read them, and scoring maps the parts that it needs, so no
process holds the model.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.sizes import task_count
from eventide.llm.words import mix, slices, word_hashes

#: What stands before a text's first word and after its last.
BEGIN, END = 1, 2
#: Columns of counts that are kept for a word.
WORD_COUNTS = ["count", "once", "twice", "more", "follows"]
_BLOB = "part int, words binary, nexts binary, counts binary"
_SLICE = 8 << 20


def mounted(uri: str) -> str:
    """The path of a shared folder that every machine has mounted."""
    parts = urlsplit(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"a memory-mapped model needs a folder mounted on every machine, not {uri}")
    return parts.path


def _short(x: np.ndarray) -> bytes:
    """48-bit numbers in six bytes each."""
    return np.ascontiguousarray(x).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _long(x: bytes) -> np.ndarray:
    out = np.zeros((len(x) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(x, np.uint8).reshape(-1, 6)
    return out.reshape(-1).view(np.uint64)


def pair_keys(words: np.ndarray, nexts: np.ndarray) -> np.ndarray:
    return mix(words * np.uint64(0x9E3779B97F4A7C15) + nexts)


def part_of(keys: np.ndarray, parts: int, bits: int) -> np.ndarray:
    """The range of the hash that a key lies in; rises with the key."""
    return ((keys >> np.uint64(bits - 32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def text_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token, what stands before it, and the bounds of each text; a text ends with ``END``."""
    words, bounds = word_hashes(texts)
    ends = bounds[1:] + np.arange(1, len(texts) + 1)
    nexts = np.insert(words >> np.uint64(16), bounds[1:], END)
    before = np.concatenate([[np.uint64(BEGIN)], nexts[:-1]]).astype(np.uint64)
    before[ends[:-1]] = BEGIN
    return before, nexts, np.concatenate([[0], ends])


def _cut(part: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    at = np.searchsorted(part, np.arange(parts + 1))
    return ((p, slice(at[p], at[p + 1])) for p in np.flatnonzero(np.diff(at)))


def _count_pairs(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Distinct pairs of a slice of text with their counts, in one row for each range of keys."""
    def run(batches):
        for batch in slices(batches, "text", _SLICE):
            before, nexts, _ = text_pairs(batch["text"])
            keys, first, counts = np.unique(pair_keys(before, nexts), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pylist(
                [{"part": int(p), "words": _short(before[first[s]]), "nexts": _short(nexts[first[s]]),
                  "counts": counts[s].astype(np.uint32).tobytes()} for p, s in _cut(part_of(keys, parts, 64), parts)],
                schema=pa.schema([("part", pa.int32()), ("words", pa.binary()), ("nexts", pa.binary()), ("counts", pa.binary())]))
    return run


def _save(folder: str, name: str, x: np.ndarray) -> None:
    """A file appears whole, also if two attempts of a task write it."""
    path = os.path.join(folder, f"{name}.npy")
    own = f"{path}.{uuid.uuid4().hex}"
    with open(own, "wb") as f:
        np.save(f, x)
    os.replace(own, path)


def _merge_pairs(folder: str, parts: int) -> Callable[[pa.Table], pa.Table]:
    """Writes one range of pairs; returns what they say about words, a row for each range of words."""
    def run(table):
        words, nexts = (np.concatenate([_long(x) for x in table[c].to_pylist()]) for c in ("words", "nexts"))
        keys, first, at = np.unique(pair_keys(words, nexts), return_index=True, return_inverse=True)
        counts = np.bincount(at, np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32)).astype(np.int64)
        part = table["part"][0].as_py()
        _save(folder, f"pair-keys-{part}", keys)
        _save(folder, f"pair-counts-{part}", counts.astype(np.uint32))
        words, nexts = words[first], nexts[first]
        known, at = np.unique(np.concatenate([words, nexts]), return_inverse=True)
        a, b, n = at[:len(words)], at[len(words):], len(known)
        stats = np.stack([np.bincount(b, counts, n), *(np.bincount(a[pick], minlength=n) for pick in (
            counts == 1, counts == 2, counts > 2)), np.bincount(b, minlength=n)], 1).astype(np.int64)
        return pa.Table.from_pylist(
            [{"part": int(p), "words": _short(known[s]), "stats": stats[s].tobytes(),
              "seen": np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist() if k == 0 else [0] * 4}
             for k, (p, s) in enumerate(_cut(part_of(known, parts, 48), parts))],
            schema=pa.schema([("part", pa.int32()), ("words", pa.binary()), ("stats", pa.binary()), ("seen", pa.list_(pa.int64()))]))
    return run


def _merge_words(folder: str) -> Callable[[pa.Table], pa.Table]:
    def run(table):
        known, at = np.unique(np.concatenate([_long(x) for x in table["words"].to_pylist()]), return_inverse=True)
        stats = np.frombuffer(b"".join(table["stats"].to_pylist()), np.int64).reshape(-1, len(WORD_COUNTS))
        stats = np.stack([np.bincount(at, x) for x in stats.T], 1).astype(np.int64)
        part = table["part"][0].as_py()
        _save(folder, f"word-keys-{part}", known)
        _save(folder, f"word-stats-{part}", stats)
        tokens, follows = stats[:, 0], stats[:, -1]
        return pa.Table.from_pylist([{
            "tokens": int(tokens.sum()), "distinct": int((tokens > 0).sum()), "texts": int(tokens[known == END].sum()),
            "pairs": int(follows.sum()), "seen": np.bincount(np.minimum(follows, 5), minlength=6)[1:5].tolist(),
            "pairs_seen": np.array(table["seen"].to_pylist()).sum(0).tolist()}], schema=_TOTALS)
    return run


_TOTALS = pa.schema([*((k, pa.int64()) for k in ("tokens", "distinct", "texts", "pairs")), ("seen", pa.list_(pa.int64())),
                     ("pairs_seen", pa.list_(pa.int64()))])


def discounts(seen: list[int]) -> list[float]:
    """What modified smoothing takes from counts of 0, 1, 2 and more, given how many were 1 to 4."""
    n = [x or 0 for x in seen]
    if not n[0] or not n[1]:
        return [0.0, 0.5, 0.5, 0.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [0.0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.01), k - 0.01) if n[k - 1] else k / 2 for k in (1, 2, 3))]


@dataclass
class PairModel:
    """Where the arrays are, and the totals that scoring needs."""

    folder: str
    parts: int
    tokens: int
    distinct: int
    texts: int
    pairs: int
    pair_discounts: list[float]
    word_discounts: list[float]
    word_rest: float

    def _find(self, kind: str, what: str, keys: np.ndarray, bits: int, shape: tuple[int, ...]) -> np.ndarray:
        """Values of sorted distinct keys; zeros for unknown ones."""
        out = np.zeros((len(keys), *shape), np.int64)
        for p, s in _cut(part_of(keys, self.parts, bits), self.parts):
            path = os.path.join(self.folder, f"{kind}-keys-{p}.npy")
            if os.path.exists(path):
                known = np.load(path, mmap_mode="r")
                at = np.minimum(np.searchsorted(known, keys[s]), len(known) - 1)
                hit = known[at] == keys[s]
                out[s][hit] = np.load(os.path.join(self.folder, f"{kind}-{what}-{p}.npy"), mmap_mode="r")[at[hit]]
        return out

    def score(self, before: np.ndarray, nexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's log10 probability after the word before it, and its count in training."""
        words, at = np.unique(np.concatenate([before, nexts]), return_inverse=True)
        stats = self._find("word", "stats", words, 48, (len(WORD_COUNTS),))
        cut, word_cut = np.array(self.pair_discounts), np.array(self.word_discounts)
        begun = np.where(words == BEGIN, self.texts, stats[:, 0])
        rest, follows = stats[:, 1:4] @ cut[1:] / np.maximum(begun, 1), stats[:, 4]
        lower = (follows - word_cut[np.minimum(follows, 3)]) / max(self.pairs, 1) + self.word_rest / (self.distinct + 1)
        seen, context, own = stats[:, 0], at[:len(before)], at[len(before):]
        keys, pair = np.unique(pair_keys(before, nexts), return_inverse=True)
        count = self._find("pair", "counts", keys, 64, ())
        upper = (count - cut[np.minimum(count, 3)])[pair] / np.maximum(begun, 1)[context] + rest[context] * lower[own]
        return np.log10(np.where(begun[context] > 0, upper, lower[own])), seen[own]


def fit(docs: DataFrame, folder: str) -> PairModel:
    """Count the pairs of all texts in ``docs`` and write the model to an existing shared ``folder``."""
    path = mounted(folder)
    docs = docs.select("text")
    parts = task_count(docs, 8 << 20)
    counted = docs.mapInArrow(_count_pairs(parts), _BLOB)
    words = counted.groupBy("part").applyInArrow(_merge_pairs(path, parts), "part int, words binary, stats binary, seen array<long>")
    totals = words.groupBy("part").applyInArrow(_merge_words(path), "tokens long, distinct long, texts long, pairs long, "
                                                                    "seen array<long>, pairs_seen array<long>")
    each = lambda name: [F.coalesce(F.sum(F.col(name)[k]), F.lit(0)) for k in range(4)]
    row = totals.agg(*(F.coalesce(F.sum(k), F.lit(0)) for k in ("tokens", "distinct", "texts", "pairs")),
                     *each("seen"), *each("pairs_seen")).first()
    sums, seen, pairs_seen = row[:4], row[4:8], row[8:]
    cut = discounts(seen)
    more = max(sums[1] - seen[0] - seen[1], 0)  # words that follow three others or more
    rest = (cut[1] * seen[0] + cut[2] * seen[1] + cut[3] * more) / sums[3] if sums[3] else 1.0
    return PairModel(path, parts, *sums, discounts(pairs_seen), cut, rest)


def _score(model: PairModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in slices(batches, "text", _SLICE):
            before, nexts, bounds = text_pairs(batch["text"])
            score, seen = model.score(before, nexts)
            base = np.log10((seen + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
            total = lambda x: pa.array(np.add.reduceat(x, bounds[:-1]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(np.diff(bounds)), total((seen > 0).astype(np.int64)),
                 pa.array(np.full(batch.num_rows, model.tokens)), total(base), total(score)],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def scored(docs: DataFrame, model: PairModel, held_out: Column) -> DataFrame:
    """``score``, the log10 probability of each text, beside ``base_score`` from smoothed word counts alone.

    Null and empty texts are a lone end. Every row is scored, whatever its id.
    """
    return (docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
            .mapInArrow(_score(model), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                       "base_score double, score double")
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
