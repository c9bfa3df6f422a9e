"""Exact nearest vectors by integer inner product, in tiled matrix products.

Query vectors and candidate vectors are packed into tiles. Each query tile meets every
candidate tile once, spread over many tasks; the product of two tiles keeps the best of
each query, and these short lists are merged in two levels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import stored

#: Numbers in a tile of queries and of candidates.
QUERY_TILE, TILE = 1 << 15, 1 << 18
#: Groups that candidate tiles are dealt to for each query tile.
SPREAD = 32
#: Below every score; marks a candidate that takes no part.
NONE = np.iinfo(np.int64).min
_TILE_SCHEMA = "dim int, ids binary, vectors binary"


def _tiles(scale: float, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            ids, vectors = batch["vec_id"].to_numpy(), batch["embedding"]
            dims = vectors.value_lengths().to_numpy()
            for dim in np.unique(dims):
                rows = np.flatnonzero(dims == dim)
                x = vectors.take(pa.array(rows)).flatten().to_numpy().astype(np.float64).reshape(len(rows), dim)
                x = np.floor(x * scale)
                for part in np.array_split(np.arange(len(rows)), -(-x.size // most)):
                    yield pa.RecordBatch.from_pylist([{"dim": int(dim), "ids": ids[rows[part]].tobytes(),
                                                       "vectors": x[part].tobytes()}], schema=_ARROW)
    return run


_ARROW = pa.schema([("dim", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())])


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as floats, cut to the 64-bit range."""
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2.0**53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, -(1 << 63) + 1, (1 << 63) - 1).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest scores; of equal scores, those with the smaller id."""
    least = np.partition(scores, -k, 1)[:, -k] if k < scores.shape[1] else scores.min(1)
    row, column = np.nonzero(scores >= least[:, None])
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def count_once(scores: np.ndarray, ids: np.ndarray) -> None:
    """Leaves one of the equal scores that a row has for the same id; the others become ``NONE``."""
    _, group, n = np.unique(ids, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(n[group] > 1)
    if len(repeated):
        mine = scores[:, repeated]
        groups = np.broadcast_to(group[repeated], mine.shape)
        order = np.lexsort((mine, groups), axis=-1)
        mine, groups = np.take_along_axis(mine, order, 1), np.take_along_axis(groups, order, 1)
        row, k = np.nonzero((mine[:, 1:] == mine[:, :-1]) & (groups[:, 1:] == groups[:, :-1]))
        scores[row, repeated[order[row, k + 1]]] = NONE


def _match(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                x = batch.slice(i, 1).to_pylist()[0]
                q, c = np.frombuffer(x["query_ids"], np.int64), np.frombuffer(x["ids"], np.int64)
                scores = products(np.frombuffer(x["query_vectors"]).reshape(-1, x["dim"]),
                                  np.frombuffer(x["vectors"]).reshape(-1, x["dim"]))
                scores[q[:, None] == c] = NONE
                count_once(scores, c)
                row, column = best(scores, c, k)
                keep = scores[row, column] != NONE
                row, column = row[keep], column[keep]
                yield pa.RecordBatch.from_arrays([pa.array(q[row]), pa.array(c[column]), pa.array(scores[row, column]),
                                                  pa.array([x["spread"]] * len(row), pa.int32())],
                                                 ["query_id", "vec_id", "score", "spread"])
    return run


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` best other rows of each query row: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``. Components count as ``floor(scale * x)``,
    scores are integer inner products, and of equal scores the smaller id is first. Null or
    empty vectors, those with null or non-finite components and rows without an id take no
    part; vectors of different lengths are not compared. A query repeated in the table is
    answered once, and repeated candidates count once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.withColumn("query", is_query)
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "query")
            .where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite))
    tiles = stored(rows.select("vec_id", "embedding").mapInArrow(_tiles(scale, TILE), _TILE_SCHEMA), "vector-tiles")
    queries = stored(rows.where("query").select("vec_id", "embedding").coalesce(SPREAD)
                     .mapInArrow(_tiles(scale, QUERY_TILE), _TILE_SCHEMA)
                     .withColumn("tile", F.monotonically_increasing_id()), "query-tiles")
    every = queries.groupBy("dim").agg(F.collect_list("tile").alias("tiles"))
    dealt = (tiles.join(F.broadcast(every), "dim").withColumn("tile", F.explode("tiles")).drop("tiles")
             .withColumn("spread", F.pmod(F.xxhash64("ids"), F.lit(SPREAD)).cast("int")))
    asked = (queries.select("dim", "tile", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
             .withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    lists = dealt.join(asked, ["dim", "tile", "spread"]).mapInArrow(_match(k), "query_id long, vec_id long, score long, spread int")
    top = lambda pairs: F.slice(F.array_sort(F.array_distinct(pairs)), 1, k)
    pair = F.struct((-F.col("score")).alias("minus"), "vec_id")
    merged = (lists.groupBy("query_id", "spread").agg(top(F.collect_list(pair)).alias("best"))
              .groupBy("query_id").agg(top(F.flatten(F.collect_list("best"))).alias("best")))
    return (merged.select("query_id", F.posexplode("best").alias("rank", "b"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", (-F.col("b.minus")).alias("score")))
