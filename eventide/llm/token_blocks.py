"""Token ids of a corpus in patched frame-of-reference blocks, written as Parquet and read back.

Documents stand in ascending ``doc_id`` order. One row of the written table holds a
segment: some whole documents, their lengths, and their ids in blocks of 128. A block
keeps its smallest id, the differences to it packed at the width that nine tenths of
them fit, and the higher bits of the rest as exceptions. ``starts`` says where each
block begins, so a range of ids is read without unpacking what stands before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.sizes import task_count
from eventide.llm.encoder import encoder
from eventide.llm.words import slices

BLOCK = 128
#: Place, in a block's sorted differences, of the one that sets the width.
PERCENTILE = BLOCK * 9 // 10
PACKED = {"lows": np.uint32, "widths": np.uint8, "starts": np.uint32, "words": np.uint64,
          "patch_starts": np.uint32, "patch_places": np.uint8, "patch_bits": np.uint32}
SEGMENT = (f"part int, segment int, start long, doc_ids array<long>, lengths array<long>, n_ids long, "
           f"{', '.join(f'{name} binary' for name in PACKED)}")


def pack(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Unsigned 32-bit ids as the arrays named in ``PACKED``."""
    n = -(-len(ids) // BLOCK)
    blocks = np.pad(ids.astype(np.uint64), (0, n * BLOCK - len(ids)), "edge" if len(ids) else "constant").reshape(n, BLOCK)
    lows = blocks.min(1) if n else np.zeros(0, np.uint64)
    rest = blocks - lows[:, None]
    widths = np.frexp(np.partition(rest, PERCENTILE, 1)[:, PERCENTILE].astype(float))[1]
    starts = np.concatenate([[0], np.cumsum(2 * widths)])
    words = np.zeros(starts[-1], np.uint64)
    for w in np.unique(widths[widths > 0]):
        which = np.flatnonzero(widths == w)
        x = rest[which] & np.uint64((1 << int(w)) - 1)
        out = np.zeros((len(which), 2 * w), np.uint64)
        for j in range(BLOCK):
            word, shift = divmod(j * int(w), 64)
            out[:, word] |= x[:, j] << np.uint64(shift)
            if shift + w > 64:
                out[:, word + 1] |= x[:, j] >> np.uint64(64 - shift)
        words[starts[which][:, None] + np.arange(2 * w)] = out
    high = rest >> widths.astype(np.uint64)[:, None]
    block, place = np.nonzero(high)
    values = lows, widths, starts[:-1], words, np.searchsorted(block, np.arange(n + 1)), place, high[block, place]
    return {name: x.astype(kind) for (name, kind), x in zip(PACKED.items(), values)}


def unpack(packed: dict[str, np.ndarray], first: int, last: int) -> np.ndarray:
    """The ids from place ``first`` up to, not including, ``last``."""
    a, b = first // BLOCK, -(-last // BLOCK)
    widths, starts, words = packed["widths"][a:b].astype(int), packed["starts"][a:b].astype(int), packed["words"]
    out = np.zeros((b - a, BLOCK), np.uint64)
    for w in np.unique(widths[widths > 0]):
        which = np.flatnonzero(widths == w)
        x = words[starts[which][:, None] + np.arange(2 * w)]
        for j in range(BLOCK):
            word, shift = divmod(j * int(w), 64)
            value = x[:, word] >> np.uint64(shift)
            if shift + w > 64:
                value = value | x[:, word + 1] << np.uint64(64 - shift)
            out[which, j] = value & np.uint64((1 << int(w)) - 1)
    patches = packed["patch_starts"][a:b + 1].astype(int)
    block = np.repeat(np.arange(b - a), np.diff(patches))
    of = slice(patches[0], patches[-1]) if len(patches) else slice(0, 0)
    out[block, packed["patch_places"][of]] |= packed["patch_bits"][of].astype(np.uint64) << widths[block].astype(np.uint64)
    out += packed["lows"][a:b, None]
    return out.reshape(-1)[first - a * BLOCK:last - a * BLOCK].astype(np.uint32)


def _encode(tokenizer: str, end_id: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        part, start = TaskContext.get().partitionId(), 0
        for segment, batch in enumerate(slices(batches, "text", 8 << 20)):
            ids, lengths = encoder(tokenizer).encode(batch["text"])
            if end_id is not None:
                ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
            row = {"part": part, "segment": segment, "start": start, "doc_ids": batch["doc_id"].to_pylist(),
                   "lengths": lengths.tolist(), "n_ids": len(ids)} | {k: x.tobytes() for k, x in pack(ids).items()}
            start += len(ids)
            yield pa.RecordBatch.from_pylist([row], schema=_ARROW)
    return run


_ARROW = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()),
                    *((name, pa.binary()) for name in PACKED)])


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack({k: np.frombuffer(row[k], kind) for k, kind in PACKED.items()}, 0, row["n_ids"])
            ends = np.cumsum(row["lengths"], dtype=np.int64)
            begins = ends - np.array(row["lengths"], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(begins + row["start"]), pa.array(row["lengths"], pa.int64()),
                 pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())],
                ["part", "doc_id", "start", "n_tokens", "ids"])


def write_token_blocks(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None) -> None:
    """Encode ``text`` with a tokenizer (its JSON definition) and write the blocks to ``path``.

    Each document's ids are followed by ``end_id``, if given. Null texts are empty;
    documents without an id come first, and rows that repeat an id stand side by side.
    An empty table writes no segments. A task holds about 8 MB of text at a time, or one
    longer document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    (docs.repartitionByRange(task_count(docs), "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(_encode(tokenizer, end_id), SEGMENT).write.parquet(path))


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return (segments.mapInArrow(_decode, "part int, doc_id long, start long, n_tokens long, ids binary")
            .join(F.broadcast(before), "part")  # one row for each task that wrote
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))
