"""Exact top-k search by inner product, with whole blocks of vectors skipped by their bounds.

Vectors are quantised to integers and packed; a pack orders its vectors so that similar ones are
neighbours and cuts that order into blocks. The terms of a query are its components: the sum over
them of the largest product that a block allows bounds every score in the block. A query takes the
blocks of a pack from the highest bound down, scores them through the block's own vectors, and stops
as soon as the next bound is below its k-th best score.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.vector_dedup import usable, vectors_of

#: Vectors to a pack and to a block, queries to a pack, and the fewest places to which query packs are copied.
PACK, BLOCK, QUERIES, PLACES = 8192, 16, 512, 64
_PACKED = "size int, ids binary, vectors binary"


def _pack(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    held: dict[int, list[tuple[int, np.ndarray]]] = {}

    def packed(size: int) -> pa.RecordBatch:
        ids, vectors = zip(*held.pop(size), strict=True)
        ids, vectors = np.array(ids, np.int64), np.stack(vectors)
        sides = vectors @ np.random.default_rng(size).standard_normal((size, 12)) > 0
        order = np.lexsort((ids, vectors @ np.random.default_rng(size + 1).standard_normal(size), sides @ (1 << np.arange(12))))
        return pa.RecordBatch.from_pylist([{"size": size, "ids": ids[order].tobytes(), "vectors": vectors[order].tobytes()}], pa.schema([("size", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))

    for batch in batches:
        for key, vector in zip(batch.column("id").to_pylist(), vectors_of(batch.column("vector"), np.int64), strict=True):
            own = held.setdefault(len(vector), [])
            own.append((key, vector))
            if len(own) == most:
                yield packed(len(vector))
    for size in list(held):
        yield packed(size)


def search_pack(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores (-1 and the least integer where there are fewer) of each query's ``k`` best vectors other than itself."""
    least, last = np.iinfo(np.int64).min, np.iinfo(np.int64).max
    exact = vectors.shape[1] * float(np.abs(vectors).max(initial=1)) * float(np.abs(queries).max(initial=1)) < 2**53
    kind = np.float64 if exact else np.int64
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    blocks = -(-len(ids) // block)
    index = np.minimum(np.arange(blocks * block), len(ids) - 1).reshape(blocks, block)
    high, low = vectors[index].max(axis=1), vectors[index].min(axis=1)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), least), np.full((len(queries), k), last)
    active, step = np.arange(len(queries)), 8
    for at in range(0, blocks, step):
        bound = bounds[active, order[active, at]]
        active = active[(bound >= best[0][active, -1]) | (best[1][active, -1] == last)]
        if not len(active):
            break
        for some in np.array_split(active, -(-len(active) // 128)):
            rows = index[order[some, at : at + step]].reshape(len(some), -1)
            scores = np.matmul(vectors[rows], queries[some, :, None])[:, :, 0].astype(np.int64)
            seen = ids[rows]
            padding = np.broadcast_to((order[some, at : at + step, None] * block + np.arange(block) >= len(ids)).reshape(len(some), -1), seen.shape)
            out = padding | (seen == query_ids[some, None])
            scores, seen = np.where(out, least, scores), np.where(out, last, seen)
            scores, seen = np.hstack([best[0][some], scores]), np.hstack([best[1][some], seen])
            top = np.lexsort((seen, -scores.astype(np.float64) if exact else ~scores), axis=1)[:, :k]
            best[0][some], best[1][some] = np.take_along_axis(scores, top, 1), np.take_along_axis(seen, top, 1)
    return np.where(best[1] == last, -1, best[1]), best[0]


def _search(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    read = lambda value: np.frombuffer(value.as_buffer(), np.int64)
    for batch in batches:
        for size, ids, vectors, query_ids, queries in zip(*(batch.column(c) for c in ("size", "ids", "vectors", "query_ids", "queries")), strict=True):
            size, query_ids = size.as_py(), read(query_ids)
            found, scores = search_pack(read(ids), read(vectors).reshape(-1, size), query_ids, read(queries).reshape(-1, size), k)
            real = found >= 0
            columns = np.repeat(query_ids, k).reshape(found.shape)[real], found[real], scores[real]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["query_id", "vec_id", "score"])


def top_k_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best rows for each query row of ``vectors`` (``vec_id``, ``embedding``), among all rows but itself.

    A component x counts as ``floor(scale * x)``; the score is the integer inner product, and ties go
    to the smaller id. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, with fewer
    rows where there are fewer candidates.

    Vectors that are NULL or have a NULL or non-finite component, and rows with a NULL id, take no
    part. Only vectors of the same length meet. Repeated ids are treated as one vector each, never
    found by a query of the same id. Other columns are ignored.
    """
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull() & (F.size("embedding") > 0))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    numbers = rows.select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"))
    asked = rows.where(is_query).select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"))
    packs = numbers.mapInArrow(functools.partial(_pack, most=PACK), _PACKED)
    places = max(PLACES, vectors.count() // (4 * PACK))  # about four packs to each
    packs = packs.withColumn("place", F.pmod(F.xxhash64("ids"), F.lit(places)))
    queries = asked.repartition(PLACES, "id").mapInArrow(functools.partial(_pack, most=QUERIES), _PACKED)
    queries = queries.select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(places - 1).cast("long"))).alias("place"))
    found = packs.join(queries, ["size", "place"]).mapInArrow(functools.partial(_search, k=k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
