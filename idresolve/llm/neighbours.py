"""Nearest vectors by inner product, by counting collisions in query-centred windows.

Vectors are extended by one component to a common length, which turns the largest inner
product into the smallest distance. Each of ``PROJECTIONS`` random lines has the vectors
in a sorted array, in which places are counted in ``STEPS`` equal parts. A query opens a
window around its own place on every line and widens all of them step by step (virtual
rehashing); a vector in at least ``COLLISIONS`` windows is a candidate. Once there are
enough candidates, all of them are verified exactly.

Vectors are dealt into shards with their own arrays and queries into blocks; a task
searches one block in one shard, and the best of all shards are merged.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 128
COLLISIONS = 82
STEPS = 256
FIRST_WIDTH, WIDEN = 72, 12
#: A window stops widening when this many vectors of the shard are candidates.
ENOUGH = 1000
SHARD, BLOCK = 16384, 4096


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null, infinite or NaN components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def _collisions(own: np.ndarray, centre: np.ndarray, width: int) -> np.ndarray:
    """In how many lines' windows each vector lies."""
    hits = np.zeros(own.shape[1], np.uint8)
    low = np.maximum(centre.astype(np.int64) - width, 0)
    span = (np.minimum(centre.astype(np.int64) + width, STEPS - 1) - low).astype(np.uint8)
    for line, start, size in zip(own, low.astype(np.uint8), span, strict=True):
        # places below the window wrap around to large values
        hits += ((line - start) <= size).view(np.uint8)
    return hits


def _search(vectors: pa.Table, queries: pa.Table, k: int, longest: float) -> pa.Table:
    empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    if not len(vectors) or not len(queries):
        return empty
    ids, points = vectors["id"].to_numpy(), _matrix(vectors["vector"])
    asked, wanted = queries["id"].to_numpy(), _matrix(queries["vector"])
    lines = np.random.Generator(np.random.PCG64(11)).standard_normal((points.shape[1] + 1, PROJECTIONS))
    rest = np.sqrt(np.maximum(longest**2 - (points**2).sum(axis=1), 0))
    places = points @ lines[:-1] + rest[:, None] * lines[-1]
    # a query is scaled to the common length: that changes no order of its inner products
    centres = (wanted * (longest / np.sqrt((wanted**2).sum(axis=1)))[:, None]) @ lines[:-1]
    arrays = np.sort(places, axis=0).T
    steps = lambda line, x: np.searchsorted(line, x) * STEPS // (len(ids) + 1)
    own = np.stack([steps(line, x) for line, x in zip(arrays, places.T, strict=True)]).astype(np.uint8)
    asked_at = np.stack([steps(line, x) for line, x in zip(arrays, centres.T, strict=True)]).astype(np.uint8)
    enough = min(ENOUGH + k, len(ids))
    found: list[tuple[np.ndarray, ...]] = []
    width = FIRST_WIDTH
    for q in range(len(asked)):
        # the last query's width, less a step, is a good first guess
        width, near = max(width - 2 * WIDEN, WIDEN), np.zeros(0, np.int64)
        while len(near) < enough:
            near = np.flatnonzero(_collisions(own, asked_at[:, q], width) >= COLLISIONS)
            width += WIDEN
        near = near[ids[near] != asked[q]]
        score = points[near] @ wanted[q]
        best = np.lexsort((ids[near], -score))[:k]
        found.append((np.full(len(best), asked[q]), ids[near][best], score[best]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: up to ``k`` vectors with the largest inner product for each query.

    Both inputs hold ``id`` and ``vector``; a query never finds its own id. Ties go to the
    smaller id. Vectors that are not ``usable`` take no part; all others have one length.
    """
    vectors = vectors.where(usable(F.col("vector"))).select(F.col("id").cast("long"), "vector")
    queries = queries.where(usable(F.col("vector"))).select(F.col("id").cast("long"), "vector")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    n, longest = vectors.agg(F.count(F.lit(1)), F.max(length)).first()
    shards, blocks = -(-n // SHARD) or 1, -(-queries.count() // BLOCK) or 1
    part = lambda many: F.pmod(F.xxhash64("id"), F.lit(many))
    every = lambda many: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(many - 1).cast("long")))
    left = vectors.select("id", "vector", part(shards).alias("shard"), every(blocks).alias("block"))
    right = queries.select("id", "vector", every(shards).alias("shard"), part(blocks).alias("block"))
    pairs = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
    search = partial(_search, k=k, longest=longest or 1.0)
    found = pairs.applyInArrow(lambda a, b: search(a, b), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
