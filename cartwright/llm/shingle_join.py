"""Near-duplicate texts by the exact Jaccard similarity of their word shingles.

Texts with the same shingle set are first folded into one class. Classes that agree on a few
least shingle hashes meet in tiles (see ``links.cells``), ordered by set size so that only size
bands within the threshold of each other are compared. In a tile, hashed bitmaps bound the overlap
of two sets from above; only pairs whose bound reaches the threshold are checked by intersecting
their sorted shingle arrays.

Two passes keep the number of checked pairs near the number of texts: the first checks, for each
class and tile, the partner with the largest bound; the second checks every other pair whose
classes are still in different groups.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.links import by_cell, cells, each_cell
from cartwright.llm.text_hash import mix, shingle_sets, slices
from cartwright.operators.components import components, materialise

BITS = 2048
#: Keys per text and least hashes per key. Two sets of similarity 0.8 share no key with a chance of 1e-9.
KEYS, LEAST = 29, 3
_MULTIPLY = np.random.default_rng(7).integers(1, 2**63, (KEYS * LEAST, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_KEY = np.arange(KEYS, dtype=np.uint64)
_SIGNED = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>, bitmap binary"


def _signature(shingles: np.ndarray) -> tuple[int, int, np.ndarray, bytes]:
    least = np.full(KEYS * LEAST, np.uint64(2**64 - 1))
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at : at + 4096] * _MULTIPLY).min(axis=1), out=least)
    keys = np.zeros(KEYS, np.uint64)
    for part in least.reshape(LEAST, KEYS):
        keys = mix(keys + part + _KEY)
    bits = np.zeros(BITS, np.uint8)
    bits[shingles & np.uint64(BITS - 1)] = 1
    sums = (shingles.sum(dtype=np.uint64), mix(shingles + np.uint64(1)).sum(dtype=np.uint64))
    return (*(int(np.int64(s.view(np.int64))) for s in sums), keys.view(np.int64), np.packbits(bits).tobytes())


def _sign(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_shingles", "set_a", "set_b", "keys", "bitmap"]
    for whole in batches:
        for batch in slices(whole, "text"):
            sizes, rows = [], []
            for s in shingle_sets(batch.column("text"), words):
                sizes.append(len(s))
                rows.append(_signature(s) if len(s) else (0, 0, None, None))
            a, b, keys, bitmaps = zip(*rows, strict=True)
            columns = [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)


def _possible(size: np.ndarray, bits: np.ndarray, i: slice, j: slice, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper bounds on the overlaps of two ranges of sets, and which of them reach ``percent`` of the union."""
    common = np.bitwise_count(bits[i, None] & bits[None, j]).sum(axis=2, dtype=np.int64)
    ones = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    bound = np.minimum((size - ones)[i, None], (size - ones)[None, j]) + common
    total = size[i, None] + size[None, j]
    return bound / total, (100 + percent) * bound >= percent * total


def _compare(batches: Iterable[pa.RecordBatch], percent: int, every: bool) -> Iterator[pa.RecordBatch]:
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0
    for tile in each_cell(batches):
        size = tile["n_shingles"].to_numpy()
        if len(size) < 2:
            continue
        ids, group = tile["id"].to_numpy(), tile["group"].to_numpy()
        side = tile["side"].to_numpy() if tile["cross"][0].as_py() else None
        bits = np.frombuffer(b"".join(tile["bitmap"].to_pylist()), np.uint64).reshape(len(size), -1)
        for at in range(0, len(size), 64):
            to = min(at + 64, len(size))
            low = int(np.searchsorted(size, -(-percent * size[at] // 100)))
            score, ok = _possible(size, bits, slice(at, to), slice(low, to), percent)
            ok &= np.arange(low, to)[None] < np.arange(at, to)[:, None]
            ok &= group[at:to, None] != group[None, low:to]
            if side is not None:
                ok &= side[at:to, None] != side[None, low:to]
            if not ok.any():
                continue
            if every:
                x, y = np.nonzero(ok)
                found.append((ids[at + x], ids[low + y]))
            else:
                x = np.flatnonzero(ok.any(axis=1))
                y = np.where(ok[x], score[x], -1).argmax(axis=1)
                met = ids[low + np.flatnonzero(ok.any(axis=0))]  # these may be needed in the second pass
                found += [(ids[at + x], ids[low + y]), (met, met)]
            waiting += len(found[-1][0])
        if waiting > 50_000:
            yield _pairs(found)
            found, waiting = [], 0
    if found:
        yield _pairs(found)


def _pairs(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sets], ["id", "shingles"])


def _check(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def shingle_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets overlap by at least ``percent`` of their union.

    Words are runs of anything but ASCII white space, with ``A-Z`` in lower case. A text of fewer
    than ``words`` words is one shingle. Returns one row per input row: the id column,
    ``n_shingles`` and ``component_id``, the smallest id reachable over linked texts.

    A text that is NULL, empty or blank has no shingles and stays alone. A row with a NULL id gets
    a NULL component if it stands alone. Repeated rows come back as often as they came in. Other
    columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = materialise(texts.mapInArrow(functools.partial(_sign, words=words), _SIGNED))
    same = ["n_shingles", "set_a", "set_b"]
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy(*same).agg(F.min("id").alias("id"))
    # A text stands for its class by its id, which a left semi join finds without moving signatures twice.
    own = filled.where("id IS NOT NULL").join(classes.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    own = materialise(own.select("id", "n_shingles", "keys", "bitmap"))
    tiles = materialise(cells(own.select("id", F.explode("keys").alias("key"))))

    def candidates(groups: DataFrame | None) -> DataFrame:
        facts = own.select("id", "n_shingles", "bitmap")
        if groups is None:
            facts = facts.withColumn("group", F.col("id"))
        else:
            facts = facts.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
        rows = by_cell(tiles.join(facts, "id"), "n_shingles", "id")
        compare = functools.partial(_compare, percent=percent, every=groups is not None)
        return materialise(rows.mapInArrow(compare, "a bigint, b bigint").distinct())

    def checked(pairs: DataFrame) -> DataFrame:
        x = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
        y = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
        return pairs.where("a <> b").join(x, "a").join(y, "b").mapInArrow(functools.partial(_check, percent=percent), "a bigint, b bigint")

    first = candidates(None)
    needed = first.select("a").union(first.select("b")).distinct().withColumnRenamed("a", "id")
    sets = texts.join(needed, "id", "left_semi").dropDuplicates(["id"])
    sets = materialise(sets.mapInArrow(functools.partial(_sets, words=words), "id bigint, shingles binary"))
    links = materialise(checked(first))
    second = candidates(components(links))
    groups = components(links.union(checked(second)))
    roots = classes.join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    placed = signed.join(roots, same, "left")
    return placed.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stand for their group of near copies, with the columns they came with.

    Rows with a NULL id, which no other row can stand for, stay.
    """
    groups = shingle_groups(docs, id_col, text_col)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(dropped, id_col, "left_anti")
