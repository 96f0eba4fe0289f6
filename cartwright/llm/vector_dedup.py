"""Near-duplicate vectors by p-stable hashing for Euclidean distance, with exact cosine checks.

On unit vectors a cosine is a distance. Each table projects them on Gaussian directions and cuts the
results into steps; vectors with equal steps in all directions of a table share a bucket. Only ids and
the signs of 128 projections travel to the buckets, where vectors with mostly equal signs are grouped.
The vectors of each group are then brought together once, and every pair of them is checked by its
cosine in double precision.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.links import by_cell, cells, each_cell
from cartwright.llm.text_hash import mix
from cartwright.operators.components import components, materialise

#: Width of a step, about how many unrelated vectors share a bucket, and the chance that a pair at the threshold shares none.
STEP, BUCKET, MISSED = 2.0, 256, 0.001
SIGNS = 128


def _same_step(distance: float) -> float:
    """The chance that two vectors at this distance fall into the same step of one direction."""
    r = STEP / max(distance, 0.01)
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def hash_sizes(vectors: int, cosine: float) -> tuple[int, int]:
    """Tables, and directions in each, for so many vectors under one label.

    Directions keep buckets small as labels grow; tables make up for the pairs that they part. Both
    grow so slowly that the work rises with about the 1.2th power of the vectors.
    """
    directions = max(1, round(math.log(max(vectors, 1) / BUCKET) / -math.log(_same_step(math.sqrt(2)))))
    together = _same_step(math.sqrt(max(0.0, 2 - 2 * cosine))) ** directions
    return math.ceil(math.log(MISSED) / math.log1p(-together)), directions


def usable(vector: str) -> Column:
    """Whether a vector is not NULL and all its components are finite numbers."""
    return F.coalesce(~F.exists(vector, lambda x: F.coalesce(~(F.abs(x) < float("inf")), F.lit(True))), F.lit(False))


def vectors_of(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> list[np.ndarray]:
    """Rows of a list column as NumPy vectors."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat, ends = column.flatten().to_numpy(zero_copy_only=False).astype(kind), np.r_[0, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]
    return [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


@functools.lru_cache(maxsize=4)
def _directions(size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(size)
    return draw.standard_normal((size, count)), draw.uniform(0, STEP, count)


def _hash(batches: Iterable[pa.RecordBatch], tables: int, directions: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, signs, units = [], [], []
        for v in vectors_of(batch.column("vector")):
            v = v / np.abs(v).max()
            v = v / np.linalg.norm(v)
            a, b = _directions(len(v), max(SIGNS, tables * directions))
            along = v @ a
            steps = np.floor((along + b) / STEP).astype(np.int64).view(np.uint64)[: tables * directions]
            key = np.arange(tables, dtype=np.uint64) + np.uint64(len(v) * tables)
            for column in steps.reshape(tables, directions).T:
                key = mix(key + column)
            keys.append(key.view(np.int64))
            signs.append(np.packbits(along[:SIGNS] > 0).tobytes())
            units.append(v.tobytes())
        columns = {"id": batch.column("id"), "label": batch.column("label"), "copies": batch.column("copies"), "keys": pa.array(keys, pa.list_(pa.int64())), "signs": pa.array(signs, pa.binary()), "unit": pa.array(units, pa.binary())}
        yield pa.RecordBatch.from_pydict(columns)


def _linked(cell: pa.Table, near: Callable[[int, int], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Members of a cell that are ``near`` another: their ids, links by copies of each, and smallest reachable id.

    ``near`` compares a stretch of members with all; ``cross`` cells link only members on different sides.
    """
    ids, copies = cell["id"].to_numpy(), cell["copies"].to_numpy()
    side = cell["side"].to_numpy() if cell["cross"][0].as_py() else None
    linked = np.zeros((len(ids), len(ids)), bool)
    for at in range(0, len(ids), 256):
        linked[at : at + 256] = near(at, at + 256) if side is None else near(at, at + 256) & (side[at : at + 256, None] != side[None])
    np.fill_diagonal(linked, False)
    some = linked.any(axis=1)
    if not some.any():
        return
    linked, ids, copies = linked[some][:, some], ids[some], copies[some]
    least = ids
    while True:
        new = np.concatenate([np.where(linked[at : at + 256], least, ids.max()).min(axis=1) for at in range(0, len(ids), 256)])
        new = np.minimum(new, least)
        if (new == least).all():
            break
        least = new
    yield ids, linked @ copies, least


def _compare(batches: Iterable[pa.RecordBatch], what: str, cosine: float) -> Iterator[pa.RecordBatch]:
    """Links within cells by the ``signs`` of projections, which may be wrong, or by the ``unit`` vectors, which are exact."""
    apart = math.acos(min(cosine, 1.0)) / math.pi  # the share of signs that differ at the threshold
    most = SIGNS * apart + 6 * math.sqrt(SIGNS * apart * (1 - apart))
    found: list[tuple[np.ndarray, ...]] = []
    for cell in each_cell(batches):
        if len(cell) < 2:
            continue
        data = b"".join(cell[what].to_pylist())
        if what == "signs":
            words = np.frombuffer(data, np.uint64).reshape(len(cell), -1)
            near = lambda a, b, w=words: sum(np.bitwise_count(w[a:b, None, k] ^ w[None, :, k]) for k in range(w.shape[1])) <= most
        else:
            unit = np.frombuffer(data, np.float64).reshape(len(cell), -1)
            near = lambda a, b, u=unit: u[a:b] @ u.T >= cosine
        found.extend(_linked(cell, near))
        if len(found) > 2000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["a", "links", "b"])
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["a", "links", "b"])


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of the same label (``vec_id``, ``embedding``, ``label``) with at least this cosine.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable over links) and ``kept`` (whether that is the row itself).

    A vector with a NULL label, and one that is NULL, all zeros or has a NULL or non-finite component,
    links with nothing; so do vectors of different lengths. Equal vectors are folded before hashing
    and count as links of one another. Rows with a NULL id have a component only through others.
    """
    label = F.col("label").cast("string")
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), label.alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.withColumns({"h1": F.xxhash64("vector"), "h2": F.hash("vector")})
    rows = rows.withColumn("ok", usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull())
    same = ["label", "h1", "h2"]
    classes = rows.where("ok").groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    largest = rows.where("ok").groupBy("label").count().agg(F.max("count")).first()[0] or 0
    tables, directions = hash_sizes(largest, cosine)
    hashed = classes.where("id IS NOT NULL").select("id", "label", "copies", "vector")
    hashed = materialise(hashed.mapInArrow(functools.partial(_hash, tables=tables, directions=directions), "id bigint, label string, copies bigint, keys array<bigint>, signs binary, unit binary"))
    links = "a bigint, links bigint, b bigint"
    keys = hashed.select("id", "label", "signs", F.explode("keys").alias("key")).select("id", "signs", F.xxhash64("label", "key").alias("key"))
    alike = by_cell(cells(keys, "signs").withColumn("copies", F.lit(1).cast("long"))).mapInArrow(functools.partial(_compare, what="signs", cosine=cosine), links)
    chains = components(alike)
    members = chains.select("id", F.col("component").alias("key")).union(chains.select("component", "component").distinct())
    compared = by_cell(cells(members).join(hashed.select("id", "copies", "unit"), "id"))
    found = materialise(compared.mapInArrow(functools.partial(_compare, what="unit", cosine=cosine), links))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = classes.select(*same, "id", "copies").join(counts, "id", "left").join(components(found), "id", "left")
    groups = groups.select(*same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"), F.coalesce("component", "id").alias("component"), F.lit(True).alias("ok"))
    placed = rows.select("id", *same, "ok").join(groups, [*same, "ok"], "left")
    component = F.coalesce("component", "id")
    return placed.select(F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
