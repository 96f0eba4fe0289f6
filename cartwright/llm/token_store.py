"""Token ids of documents in flat binary files, with an index that finds any document at once.

Documents are range-sorted by their keys. Each task writes the ids of its documents one after the
other to files of bounded size, and beside each file an index: a minimal perfect hash of its keys.
It maps every key to a place of its own, without gaps, where a fingerprint tells whether the key is
in the file at all, and a number says which documents are its. Files are written under temporary
names and renamed when complete; a manifest, written last, lists the files that count.
"""

from __future__ import annotations

import bisect
import functools
import io
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.packing import text_encoder
from cartwright.llm.text_hash import mix, slices
from cartwright.llm.warc import file_store

#: Bytes of text to a task, tasks at least, and bytes of ids after which a file is closed.
TASK_BYTES, TASKS, ROLL_BYTES = 64 << 20, 64, 256 << 20
#: Bytes of ids read at once.
_WINDOW = 8 << 20
_MANIFEST = "file string, last {kind}, named boolean, tokens bigint, documents bigint, width int"


def _spread(keys: np.ndarray, level: int, places: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(places)).astype(np.int64)


@dataclass
class PerfectHash:
    """Gives each of n distinct 64-bit keys its own number below n.

    On every level, keys are spread over twice as many bits. Those that meet no other set their bit
    and are done; the rest go on to the next level. A key's number is the number of bits set before
    its own, which counts kept for every 64 bits make quick to find.
    """

    bits: np.ndarray
    before: np.ndarray
    levels: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        left, marks, levels = np.asarray(keys, np.uint64), [], [0]
        if len(np.unique(left)) < len(left):
            raise ValueError("a perfect hash needs distinct keys")
        while len(left):
            places = -(-2 * len(left) // 64) * 64
            at = _spread(left, len(marks), places)
            alone = np.bincount(at, minlength=places) == 1
            marks.append(alone)
            levels.append(levels[-1] + places)
            left = left[~alone[at]]
        bits = np.packbits(np.concatenate([*marks, np.zeros(64, bool)]), bitorder="little").view("<u8")
        return cls(bits, np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits), np.array(levels))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that was not there gets any number, or -1."""
        keys = np.asarray(keys, np.uint64)
        found, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (begin, end) in enumerate(zip(self.levels, self.levels[1:], strict=False)):
            at = begin + _spread(keys[open_], level, end - begin)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (self.before[at >> 6] + below)[hit]
            open_ = open_[~hit]
        return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key that are independent of its place."""
    return (mix(np.asarray(keys, np.uint64) ^ np.uint64(0xD1B54A32D192ED03)) >> np.uint64(32)).astype(np.uint32)


def _index(keys: np.ndarray, bounds: np.ndarray) -> bytes:
    """An index file. ``keys`` has one key per document, equal ones side by side; ``bounds`` is where documents begin and end."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    own = PerfectHash.build(keys[first])
    place = own(keys[first])
    columns = {"prints": fingerprints(keys[first]), "documents": first, "ends": np.append(first[1:], len(keys))}
    columns = {name: values[np.argsort(place)] for name, values in columns.items()}
    out = io.BytesIO()
    np.savez(out, bits=own.bits, before=own.before, levels=own.levels, bounds=bounds, **columns)
    return out.getvalue()


def _write(batches: Iterable[pa.RecordBatch], folder: str, tokenizer, end_id: int, width: int, roll_bytes: int) -> Iterator[pa.RecordBatch]:
    """Write the files of a task; rows come sorted by id."""
    encode, part, (store, root) = text_encoder(tokenizer.value), TaskContext.get().partitionId(), file_store(folder)
    out = None
    keys: list[int] = []
    bounds = [0]
    number, last, kind, done = 0, None, None, []

    def close() -> None:
        out.close()
        index = store.open_output_stream(f"{temporary}.index", compression=None)
        index.write(_index(np.array(keys, np.int64).view(np.uint64), np.array(bounds, np.int64)))
        index.close()
        store.move(f"{temporary}.index", posixpath.join(root, f"{name}.index.npz"))
        store.move(temporary, posixpath.join(root, f"{name}.ids"))
        done.append((name, last, last is not None, bounds[-1], len(keys), width))

    for whole in batches:
        kind = whole.schema.field("id").type
        for batch in slices(whole, "text"):
            texts = batch.column("text").fill_null("").to_pylist()
            for key, doc, ids in zip(batch.column("key").to_pylist(), batch.column("id").to_pylist(), encode(texts), strict=True):
                if out is not None and bounds[-1] * width >= roll_bytes and key != keys[-1]:
                    close()
                    out = None
                if out is None:
                    name = f"tokens-{part:06d}-{number:05d}"
                    temporary = posixpath.join(root, f".{name}.{uuid.uuid4().hex}")
                    out, number, keys, bounds = store.open_output_stream(temporary, compression=None), number + 1, [], [0]
                out.write(np.array([*ids, end_id], f"<u{width}").tobytes())
                keys.append(key)
                bounds.append(bounds[-1] + len(ids) + 1)
                last = doc
    if out is not None:
        close()
    if done:
        columns = [pa.array(c, t) for c, t in zip(zip(*done, strict=True), (pa.string(), kind, pa.bool_(), pa.int64(), pa.int64(), pa.int32()), strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["file", "last", "named", "tokens", "documents", "width"])


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 0, task_bytes: int = TASK_BYTES, roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Write the ids of each row of ``docs`` (``doc_id``, ``text``), then ``end_id``, to a new ``folder``; return its manifest.

    ``folder`` is a URI that every executor can write to, ``tokenizer_json`` the content of a tokenizer
    file. Ids lie in ascending order of ``doc_id``, without anything between documents, as
    little-endian numbers of two bytes, or of four if the vocabulary needs them. A NULL text counts
    as empty. Rows with the same id, or with none, lie side by side in one file, by their texts, and are found
    together; NULL ids come first. Further columns are ignored.
    """
    from tokenizers import Tokenizer

    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64("doc_id").alias("key"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = 2 if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    store, root = file_store(folder)
    store.create_dir(root, recursive=True)
    rows = rows.repartitionByRange(max(TASKS, size // task_bytes), "id").sortWithinPartitions("id", "text")
    write = functools.partial(_write, folder=folder, tokenizer=context.broadcast(tokenizer_json), end_id=end_id, width=width, roll_bytes=roll_bytes)
    rows.mapInArrow(write, _MANIFEST.format(kind=kind)).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def _read(batches: Iterable[pa.RecordBatch], folder: str, files) -> Iterator[pa.RecordBatch]:
    """Documents of the keys that are asked for; rows come sorted by file."""
    store, root = file_store(folder)
    opened, index = None, {}
    for batch in batches:
        numbers = batch.column("file").to_numpy()
        for number in np.unique(numbers):
            name, start, width = files.value[number]
            if number != opened:
                with store.open_input_file(posixpath.join(root, f"{name}.index.npz")) as held:
                    index = dict(np.load(io.BytesIO(held.read())))
                opened, find = number, PerfectHash(index["bits"], index["before"], index["levels"])
            asked = np.flatnonzero(numbers == number)
            keys = batch.column("key").to_numpy()[asked].view(np.uint64)
            place = find(keys)
            known = (place >= 0) & (index["prints"][place] == fingerprints(keys))
            asked, place = asked[known], place[known]
            each = index["ends"][place] - index["documents"][place]
            docs = np.repeat(index["documents"][place] - np.cumsum(each) + each, each) + np.arange(each.sum())
            asked = np.repeat(asked, each)[np.argsort(docs)]
            docs.sort()
            begin, end = index["bounds"][docs], index["bounds"][docs + 1]
            with store.open_input_file(posixpath.join(root, f"{name}.ids")) as held:
                at = 0
                while at < len(docs):  # neighbours are read together
                    to = max(at + 1, int(np.searchsorted(end, begin[at] + _WINDOW // width, "right")))
                    data = np.frombuffer(held.read_at(int(end[to - 1] - begin[at]) * width, int(begin[at]) * width), f"<u{width}").astype("<u4")
                    ids = [data[a:b].tobytes() for a, b in zip(begin[at:to] - begin[at], end[at:to] - begin[at], strict=True)]
                    columns = [batch.column("id").take(pa.array(asked[at:to])), pa.array(start + begin[at:to]), pa.array((end - begin)[at:to]), pa.array(ids, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
                    at = to


def read_tokens(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The documents in ``folder`` whose ids occur in the column ``doc_id`` of ``keys``.

    Returns ``doc_id``, ``start`` (the ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian
    32-bit numbers), the end id included. A key that is asked for several times counts once; one that isn't stored
    has no row, except by a chance of one in four billion. The list of files is broadcast: a few bytes for each
    ``ROLL_BYTES`` or task of the store.
    """
    listed = sorted(spark.read.parquet(f"{folder}/manifest").collect(), key=lambda r: r["file"])
    starts = np.cumsum([0, *(r["tokens"] for r in listed)])
    files = spark.sparkContext.broadcast([(r["file"], int(s), r["width"]) for r, s in zip(listed, starts, strict=False)])
    unnamed, lasts = sum(not r["named"] for r in listed), [r["last"] for r in listed if r["named"]]
    bounds = spark.sparkContext.broadcast(lasts)

    @F.arrow_udf("int")
    def file_of(ids: pa.Array) -> pa.Array:
        return pa.array([0 if i is None else unnamed + bisect.bisect_left(bounds.value, i) for i in ids.to_pylist()], pa.int32())

    asked = keys.select(F.col("doc_id").alias("id")).distinct().select("id", F.xxhash64("id").alias("key"), file_of("id").alias("file"))
    kind = asked.schema["id"].dataType.simpleString()
    asked = asked.where(F.col("file") < len(listed)).repartition(max(1, len(listed)), "file").sortWithinPartitions("file", "id")
    return asked.mapInArrow(functools.partial(_read, folder=folder, files=files), f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")
