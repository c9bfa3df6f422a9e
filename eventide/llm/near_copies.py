"""Near-copy groups of documents by SetSketch registers.

1. Each document's set of word shingles becomes 64 registers. A register holds the
   smallest of exponentially distributed hash values on a logarithmic scale, cut to
   16 bits; two registers agree about as often as the sets overlap, and the registers
   of a union are the larger of each pair.
2. Documents with equal sets form one class; one representative goes on.
3. Representatives whose registers agree in one of 16 bands of four meet in a bucket.
   There, the likelihood of the sizes and of the larger, smaller and equal registers
   of a pair tells whether the wanted similarity is plausible. Plausible pairs
   connect clusters of candidates.
4. Within each cluster the full sets are compared; only links confirmed there count.

A link at similarity 0.85 shares a band with a probability over 0.99999. Buckets and
clusters of any size are compared whole: large ones are cut into tiles, so that
every pair meets in one tile, and each tile returns at most one edge for each member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import components, forest, group_bounds, map_groups, map_texts, stored, whole_groups
from eventide.llm.words import mix, shingles, slices, word_hashes

REGISTERS, BANDS = 64, 16
#: Base and rate of the register scale, and its highest value.
SCALE, RATE, TOP = 1.001, 20.0, 65535
#: Rows of registers that meet in one tile, and shingles that meet in one tile.
BUCKET_ROWS, CLUSTER_SHINGLES = 32768, 2_000_000

_SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_GRID = np.linspace(0.0, 1.0, 41)
#: How much less likely than the best similarity the wanted one may be (natural logarithm); about 5.3 deviations.
DOUBT = 14.0


def registers(items: np.ndarray) -> np.ndarray:
    """SetSketch of a set of 64-bit hashes; an empty set has zeros."""
    if len(items) == 0:
        return np.zeros(REGISTERS, np.uint16)
    low = np.min([(items[k:k + 4096, None] * _SEEDS).min(0) for k in range(0, len(items), 4096)], axis=0)
    x = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(np.maximum(x, 1e-300)) / np.log(SCALE)), 0, TOP).astype(np.uint16)


def plausible(a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether each pair of sketches may come from sets of at least this Jaccard similarity."""
    equal, more = (a == b).sum(1)[:, None], (a > b).sum(1)[:, None]
    less = REGISTERS - equal - more
    u = (n_a / (n_a + n_b))[:, None]
    grid = np.append(_GRID, similarity)
    chance = lambda x: np.clip(-np.log1p(-np.clip(x, 0, 1) * (SCALE - 1) / SCALE) / np.log(SCALE), 1e-9, 1)
    up, down = chance(u - (1 - u) * grid), chance((1 - u) - u * grid)
    fit = more * np.log(up) + less * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-9, 1))
    best = fit[:, :-1].argmax(1)
    near = (_GRID[best] >= similarity) | (fit[:, -1] >= fit[:, :-1].max(1) - DOUBT)
    return near & (np.minimum(n_a, n_b) >= similarity * np.maximum(n_a, n_b) - 1e-6)


def _sketch(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in slices(batches, "text", 4 << 20):
            words, at = word_hashes(batch["text"])
            rows = []
            for i in range(batch.num_rows):
                items = np.unique(shingles(words[at[i]:at[i + 1]], size))
                sketch = registers(items)
                bands = mix(mix(np.ascontiguousarray(sketch).view(np.uint64)) + np.arange(BANDS, dtype=np.uint64))
                rows.append((len(items), int(items.sum().view(np.int64)), int(mix(items).sum().view(np.int64)),
                             sketch.tobytes(), bands.view(np.int64)))
            n, h1, h2, sketches, bands = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(h1, pa.int64()), pa.array(h2, pa.int64()),
                 pa.array(sketches, pa.binary()), pa.array(list(bands), pa.list_(pa.int64()))],
                ["doc_id", "n", "h1", "h2", "sketch", "bands"])
    return run


def _edges(pairs: list) -> pa.RecordBatch:
    pairs = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _match_buckets(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    keys = ["bucket", "tile"]

    def run(batches):
        for table in whole_groups(batches, keys):
            at = group_bounds(table, keys)
            ids, n = table["doc_id"].to_numpy(), table["n"].to_numpy()
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            size = np.diff(at)
            first = np.repeat(at[:-1], size)
            rest = np.flatnonzero(first != np.arange(len(ids)))
            near = np.concatenate([np.zeros(0, bool), *(
                plausible(sketch[r], n[r], sketch[first[r]], n[first[r]], similarity)
                for r in np.array_split(rest, len(rest) // 20000 + 1))])
            yield _edges(np.stack([ids[rest[near]], ids[first[rest[near]]]], 1))
            for i in np.unique(np.searchsorted(at, rest[~near], "right") - 1):
                if size[i] > 2:
                    s, m = sketch[at[i]:at[i + 1]], n[at[i]:at[i + 1]]
                    yield _edges(forest(ids[at[i]:at[i + 1]], lambda x, others: plausible(
                        s[others], m[others], np.broadcast_to(s[x], (len(others), REGISTERS)),
                        np.full(len(others), m[x]), similarity)))
    return run


def _shingle_sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in slices(batches, "text", 4 << 20):
            words, at = word_hashes(batch["text"])
            sets = [np.unique(shingles(words[at[i]:at[i + 1]], size)) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["cluster"], batch["tile"], pa.array([s.tobytes() for s in sets], pa.binary())],
                ["doc_id", "cluster", "tile", "items"])
    return run


def _match_sets(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    keys = ["cluster", "tile"]

    def run(batches):
        for table in whole_groups(batches, keys):
            at = group_bounds(table, keys)
            for lo, hi in zip(at[:-1], at[1:]):
                ids = table["doc_id"].to_numpy()[lo:hi]
                sets = [np.frombuffer(x, np.uint64) for x in table["items"].slice(lo, hi - lo).to_pylist()]
                n = np.array([len(s) for s in sets])
                known, items = np.unique(np.concatenate(sets), return_inverse=True)
                start = np.concatenate([[0], np.cumsum(n)])
                marked = np.zeros(len(known), bool)

                def linked(x, others):
                    fits = 100 * np.minimum(n[others], n[x]) >= percent * np.maximum(n[others], n[x])
                    near = others[fits]
                    if len(near) == 0:
                        return fits
                    marked[items[start[x]:start[x + 1]]] = True
                    count = np.array([np.count_nonzero(marked[items[start[y]:start[y + 1]]]) for y in near])
                    marked[items[start[x]:start[x + 1]]] = False
                    hit = fits.copy()
                    hit[fits] = 100 * count >= percent * (n[x] + n[near] - count)
                    return hit

                yield _edges(forest(ids, linked))
    return run


def _tiled(rows: DataFrame, key: str, weight: str, most: int) -> DataFrame:
    """Adds ``tile``: groups up to ``most`` have one; larger ones are cut so that every pair shares a tile."""
    large = stored(rows.groupBy(key).agg(F.sum(weight).alias("total")).where(F.col("total") > most)
                   .select(key, F.ceil(F.col("total") * 2 / most).cast("int").alias("cuts")), "large-groups")
    if large.isEmpty():
        return rows.withColumn("tile", F.lit(0))
    own, other = F.pmod(F.xxhash64("doc_id"), F.col("cuts")).cast("int"), F.col("other")
    return (rows.join(large, key, "left")
            .withColumn("other", F.explode(F.when(F.col("cuts").isNull(), F.array(F.lit(-1)))
                                           .otherwise(F.sequence(F.lit(0), F.col("cuts") - 1))))
            .withColumn("tile", F.when(other < 0, 0).otherwise(F.least(own, other) * F.col("cuts") + F.greatest(own, other)))
            .drop("cuts", "other"))


def near_copies(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """One row for each ``doc_id``: ``n_shingles``, ``component_id`` (smallest id reachable) and ``kept``.

    Two documents are linked if their sets of ``shingle``-word runs overlap by at least
    ``percent`` hundredths of their union. Shorter texts count as one run; null and empty
    texts are linked with nothing. Rows without an id are left out. Rows that repeat an
    id stand for one document, which has the links of all of them. An empty table gives
    an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    sketches = stored(map_texts(docs, _sketch(shingle), "doc_id long, n long, h1 long, h2 long, sketch binary, "
                                                        "bands array<long>"), "sketches")
    same = ["n", "h1", "h2"]
    classes = stored(sketches.where("n > 0").groupBy(*same).agg(
        F.min("doc_id").alias("first"), F.min("sketch").alias("sketch"), F.min("bands").alias("bands")), "set-classes")
    copies = (sketches.where("n > 0").select("doc_id", *same).join(classes.select("first", *same), same)
              .where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))

    buckets = classes.select(F.col("first").alias("doc_id"), "n", "sketch", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    buckets = _tiled(buckets.join(shared, "bucket").withColumn("one", F.lit(1)), "bucket", "one", BUCKET_ROWS)
    maybe = map_groups(buckets.select("bucket", "tile", "doc_id", "n", "sketch").repartition("bucket", "tile")
                       .sortWithinPartitions("bucket", "tile", "doc_id"), _match_buckets(percent / 100), "a long, b long")
    clusters = components(maybe)

    clusters = clusters.union(clusters.select("component", "component").distinct()).toDF("doc_id", "cluster")
    members = _tiled(clusters.join(classes.select(F.col("first").alias("doc_id"), "n"), "doc_id"),
                     "cluster", "n", CLUSTER_SHINGLES)
    sets = map_texts(docs.join(members.select("doc_id", "cluster", "tile"), "doc_id"), _shingle_sets(shingle),
                     "doc_id long, cluster long, tile int, items binary")
    links = map_groups(sets.repartition("cluster", "tile").sortWithinPartitions("cluster", "tile", "doc_id"),
                       _match_sets(percent), "a long, b long")
    groups = components(links.union(copies))
    return (sketches.groupBy("doc_id").agg(F.max("n").alias("n_shingles"))
            .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_copies(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """``docs`` with one document of each near-copy group; rows without an id stay."""
    kept = near_copies(docs, percent, shingle).where("kept").select("doc_id")
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))
