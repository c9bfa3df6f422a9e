"""Token counts of documents of any length, the long ones encoded in overlapping chunks.

A chunk's first tokens may differ from those of the whole text, since its start may cut
a word. Each chunk therefore runs on into the next one, and both are encoded there with
offsets. From the first place where both begin the same token of a new word, the whole
text has the same tokens as the later chunk: the tokenizer splits words from left to
right, and looks no further back than the word's start. The counts are spliced there.
Where the overlap has no such place, it is widened.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stored
from eventide.llm.encoder import encoder, splits_at_words
from eventide.llm.words import slices

#: Characters of a chunk and of the first overlap.
CHUNK, OVERLAP = 32768, 512


def _count(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in slices(batches, "text", 16 << 20):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(encoder(tokenizer).encode(batch["text"])[1])],
                ["doc_id", "n_bytes", "n_tokens"])
    return run


def _chunks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Chunks, each with the text of the next one; ``last`` marks a text's end."""
    def run(batches):
        for batch in slices(batches, "text", 1):
            text, key = batch["text"][0].as_py(), batch["key"][0].as_py()
            for at in range(0, len(text), size):
                yield pa.RecordBatch.from_pylist([{"key": key, "last": at + size >= len(text),
                                                   "text": text[at:at + 2 * size]}])
    return run


def word_starts(encoding, margin: int) -> dict[tuple[int, int], int]:
    """Offset and id of each token that begins a word, and its place; not those that the text's end may change."""
    words, ids, offsets = encoding.word_ids, encoding.ids, encoding.offsets
    end = offsets[-1][1] - margin if ids else 0
    return {(offsets[k][0], ids[k]): k for k in range(1, len(ids))
            if words[k] != words[k - 1] and words[k] != words[-1] and offsets[k][1] < end}


def spliced_count(tokenizer, text: str, size: int, overlap: int, margin: int) -> int | None:
    """What a chunk adds to its document's count: its tokens up to the splice, less the next chunk's up to there.

    None if no overlap up to the whole next chunk has a common start of a word.
    """
    while True:
        ours = word_starts(tokenizer.encode(text[:size + overlap], add_special_tokens=False), margin)
        theirs = word_starts(tokenizer.encode(text[size:size + overlap], add_special_tokens=False), margin)
        for (at, token), place in theirs.items():
            if (at + size, token) in ours:
                return ours[at + size, token] - place
        if size + overlap >= len(text):
            return None
        overlap *= 4


def _count_chunks(definition: str, size: int, overlap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        tokenizer = encoder(definition).tokenizer
        margin = max([0, *map(len, encoder(definition).special)])
        for batch in batches:
            n = [len(tokenizer.encode(x["text"], add_special_tokens=False).ids) if x["last"]
                 else spliced_count(tokenizer, x["text"], size, overlap, margin) for x in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(n, pa.int64())], ["key", "n"])
    return run


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row of ``docs``.

    ``tokenizer`` is a JSON definition. Null texts are empty; rows without an id or with
    a repeated one are counted each on its own. Texts longer than ``chunk`` characters are
    cut up, if the tokenizer splits words from left to right. When a chunk cannot be
    aligned with the next, its document is taken again in chunks eight times as long.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
    long = F.char_length("text") > (chunk if splits_at_words(tokenizer) else 1 << 31)
    out = docs.where(~long).mapInArrow(_count(tokenizer), "doc_id long, n_bytes long, n_tokens long")
    left = stored(docs.where(long).withColumn("key", F.monotonically_increasing_id()), "long-documents")
    while not left.isEmpty():
        pieces = left.select("key", "text").mapInArrow(_chunks(chunk), "key long, last boolean, text string")
        counted = stored(pieces.repartition(F.xxhash64("key", "text"))
                         .mapInArrow(_count_chunks(tokenizer, chunk, overlap), "key long, n long")
                         .groupBy("key").agg(F.sum("n").alias("n_tokens"), F.bool_and(F.col("n").isNotNull()).alias("whole")),
                         "chunk-counts")
        out = out.union(left.join(counted.where("whole"), "key").select("doc_id", "n_bytes", "n_tokens"))
        if counted.where("not whole").isEmpty():
            break
        left, chunk = left.join(counted.where("not whole"), "key", "left_semi"), chunk * 8
    return out.withColumn("over_limit", F.col("n_tokens") > limit)
