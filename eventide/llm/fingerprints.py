"""Near-copy groups of documents by 64-bit SimHash fingerprints that differ in two bits at most.

1. A fingerprint has the majority of each bit over the hashes of all word shingles.
   Documents of equal fingerprint form one class; the class goes on as one row.
2. Fingerprints that differ in two bits differ in at most one bit of one of their two
   halves. Each half is therefore indexed 32 times, each time with another bit left out;
   what belongs together meets under an equal key.
3. Members of a key are compared. Half of all bits may be common to very many
   fingerprints. Keys with such halves are cut further in the same way: their other half has two
   quarters, one of which differs in one bit at most. 46 bits are then equal, so that
   at most 2**18 fingerprints can ever meet.

Each group of members returns one edge for each linked member, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import components, forest, group_bounds, map_groups, map_texts, stored, whole_groups
from eventide.llm.words import mix, slices, utf8, word_spans

SHINGLE, SEED, MOST_BITS = 3, 42, 2
#: Fingerprints that may share a half before its keys are cut further.
COMMON_HALF = 8192
#: Shingles hashed at a time, and fingerprints indexed at a time.
BLOCK, ROWS = 1 << 16, 4096

INDEXED = "key long, mark long"
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: bytes) -> int:
    """Bits set in over half the hashes of all shingles; zero for no words. ASCII capitals count as small letters."""
    text = text.lower()
    start, end = word_spans(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    size = min(SHINGLE, len(start))
    if size == 0:
        return 0
    n, ones = len(start) - size + 1, np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        j = min(i + BLOCK, n) + size - 1
        words = b" ".join(text[start[i]:end[j - 1]].split())
        closes = np.cumsum(end[i:j] - start[i:j] + 1) - 1
        opens = closes - (end[i:j] - start[i:j])
        hashes = np.array([xxhash.xxh64_intdigest(words[a:b], SEED)
                           for a, b in zip(opens[:j - i - size + 1].tolist(), closes[size - 1:].tolist())], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(_BITS[2 * ones > n].sum())


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, at = utf8(batch["text"])
        marks = np.array([fingerprint(data[a:b].tobytes()) for a, b in zip(at[:-1], at[1:])], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks.view(np.int64))], ["doc_id", "mark"])


def variants(marks: np.ndarray, width: int, first: np.ndarray | int = 0, count: int = 64,
             within: np.ndarray | int = 0) -> np.ndarray:
    """Keys of each fingerprint's segments of ``width`` bits, each key leaving out one bit.

    ``count`` bits from bit ``first`` on are left out in turn. ``within`` is a key that
    members must share as well. The last six bits of a key tell the bit left out.
    """
    out = np.asarray(first, np.int64).reshape(-1, 1) + np.arange(count)
    segment = np.uint64((1 << width) - 1) << (out // width * width).astype(np.uint64)
    rest = marks[:, None] & segment & ~_BITS[out]
    key = mix(rest ^ mix(np.asarray(within, np.uint64).reshape(-1, 1) + out.astype(np.uint64) + np.uint64(1)))
    return (key & ~np.uint64(63)) | out.astype(np.uint64)


def _rows(keys: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()),
                                       pa.array(np.repeat(marks.view(np.int64), keys.shape[1]))], ["key", "mark"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints under the 64 keys of their halves."""
    for batch in batches:
        for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
            marks = part["mark"].to_numpy().view(np.uint64)
            yield _rows(variants(marks, 32), marks)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints under a key of one half, each put under the 32 keys of the other half's quarters."""
    for batch in batches:
        for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
            key, marks = (part[c].to_numpy().view(np.uint64) for c in ("key", "mark"))
            yield _rows(variants(marks, 16, np.where(key & np.uint64(32), 0, 32), 32, key), marks)


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect what differs in few bits under each key."""
    for table in whole_groups(batches, ["key"]):
        at = group_bounds(table, ["key"])
        keys, ids = table["key"].to_numpy(), table["mark"].to_numpy()
        marks, size = ids.view(np.uint64), np.diff(at)
        # Members that also agree in the bit left out meet under the other keys of the segment too; the first is enough.
        out = keys[at[:-1]] & 63
        ones = np.add.reduceat((marks >> np.repeat(out, size).astype(np.uint64)) & np.uint64(1), at[:-1])
        new = (out % 16 == 0) | ((ones > 0) & (ones < size))
        pairs = at[:-1][(size == 2) & new]
        pairs = pairs[np.bitwise_count(marks[pairs] ^ marks[pairs + 1]) <= MOST_BITS]
        edges = [np.stack([ids[pairs], ids[pairs + 1]], 1)]
        for i in np.flatnonzero((size > 2) & new):
            own = marks[at[i]:at[i + 1]]
            found = forest(ids[at[i]:at[i + 1]], lambda x, others: np.bitwise_count(own[others] ^ own[x]) <= MOST_BITS)
            edges.append(np.array(found, np.int64).reshape(-1, 2))
        edges = np.concatenate(edges)
        yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["a", "b"])


def near_fingerprints(docs: DataFrame, common_half: int = COMMON_HALF) -> DataFrame:
    """One row for each ``doc_id``: ``fingerprint`` (16 hexadecimal digits) and ``component_id`` (smallest id reachable).

    Documents are linked if their fingerprints differ in two bits at most. Texts with
    fewer than three words have one shingle; null texts and texts without words have the
    fingerprint zero and are linked like others. Rows without an id are left out. Rows that
    repeat an id are documents of their own. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    marks = stored(map_texts(docs, _fingerprints, "doc_id long, mark long"), "fingerprints")
    classes = stored(marks.groupBy("mark").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    keyed = classes.select("mark").mapInArrow(_index, INDEXED)

    # Halves that very many fingerprints share, and all keys that they are under.
    low, high = (F.col("mark").bitwiseAND(half) for half in (0xFFFFFFFF, -1 << 32))
    half = F.explode(F.array(F.struct(low.alias("mark"), F.lit(0)), F.struct(high.alias("mark"), F.lit(1))))
    common = classes.select(half.alias("half")).groupBy("half").count().where(F.col("count") > common_half)
    crowded = stored(common.select("half.mark").mapInArrow(_index, INDEXED).select("key").distinct(), "common-keys")
    if not crowded.isEmpty():
        keyed = keyed.join(crowded, "key", "left_anti").union(keyed.join(crowded, "key", "left_semi").mapInArrow(_cut, INDEXED))
    links = map_groups(keyed.repartition("key").sortWithinPartitions("key"), _match, "a long, b long")

    linked = classes.join(components(links).toDF("mark", "component"), "mark", "left").select(
        "mark", "first", F.coalesce("component", "mark").alias("component"))
    first = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    return marks.join(linked.join(first, "component").select("mark", "component_id"), "mark").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
