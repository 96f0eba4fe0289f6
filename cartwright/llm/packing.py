"""Packing tokenised documents into as few fixed-length training sequences as best fit finds.

How a document is packed depends only on its length, so the plan is made from the number of pieces
of each length (at most one number per length up to the capacity), whatever the size of the corpus.
Pieces above a third of the capacity, of which a sequence holds at most two, are first matched
greedily: the longest with the longest that still fits. Shorter pieces then go, longest first, to
the tightest remaining gap. Each piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import functools
import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.operators.components import materialise

CAPACITY = 2048
#: The split of byte-level BPE vocabularies of this kind into stretches that are merged on their own.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PIECES = "id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"
_PLACED = "id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


@functools.lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str, added_as_text: bool = False):
    """A function from texts to lists of ids, as the tokenizer file gives them with no special tokens added.

    With ``added_as_text``, special tokens that a text spells out are ordinary text.

    The merges of a byte-level BPE file rank its vocabulary, which the faster of the two tokenizer
    libraries can use as it stands. Any other kind of file, any text that holds one of the file's added
    tokens (which has an id of its own), and any that library cannot take, goes to the file's own library.
    """
    import tiktoken
    from tokenizers import Tokenizer

    slow = Tokenizer.from_str(tokenizer_json)
    slow.encode_special_tokens = added_as_text
    model = json.loads(tokenizer_json)
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"].get("merges", [])]
    vocab = model["model"].get("vocab", {})
    ranked = [vocab.get(a + b) for a, b in merges] == list(range(256, 256 + len(merges)))
    plain = (model.get("pre_tokenizer") or {}).get("type") == "ByteLevel" and not model["pre_tokenizer"].get("add_prefix_space")
    if not (ranked and plain and model.get("normalizer") is None):
        return lambda texts: [e.ids for e in slow.encode_batch(texts, add_special_tokens=False)]
    shown = {s: b for b, s in byte_letters().items()}
    special = {t["id"] for t in model.get("added_tokens", [])}
    ranks = {bytes(shown[c] for c in piece): i for piece, i in vocab.items() if i not in special}
    added = [t["content"] for t in model.get("added_tokens", []) if not added_as_text]
    fast = tiktoken.Encoding("from-file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(texts: list[str]) -> list[list[int]]:
        out = []
        for text in texts:
            if any(token in text for token in added):
                out.append(slow.encode(text, add_special_tokens=False).ids)
                continue
            try:
                out.append(fast.encode_ordinary(text))
            except BaseException as error:  # a pattern that gives up on a text raises a panic, no Exception
                if isinstance(error, (KeyboardInterrupt, SystemExit, MemoryError)):
                    raise
                out.append(slow.encode(text, add_special_tokens=False).ids)
        return out

    return encode


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next free one."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(rest)}


def _cut(batches: Iterable[pa.RecordBatch], tokenizer, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encode, part = text_encoder(tokenizer.value), TaskContext.get().partitionId()
    seen = np.zeros(capacity + 1, np.int64)
    for batch in batches:
        ids, rows = batch.column("id"), []
        for at in range(0, len(batch), 256):
            texts = batch.column("text").slice(at, 256).fill_null("").to_pylist()
            for k, tokens in enumerate(encode(texts), at):
                tokens = np.array([*tokens, end_id], "<u4")
                cuts = [0, *range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((k, piece, a, b - a, zlib.crc32(tokens[a:b].tobytes())))
        if not rows:
            continue
        row, piece, start, length, crc = np.array(rows, np.int64).T
        order = np.argsort(length, kind="stable")
        first = np.searchsorted(length[order], length[order])
        nth = np.empty(len(order), np.int64)
        nth[order] = np.arange(len(order)) - first + seen[length[order]]
        seen += np.bincount(length, minlength=capacity + 1)
        columns = [ids.take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc)), pa.array(np.full(len(row), part, np.int32)), pa.array(nth)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", "part", "nth"])


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go, as rows of (length, first rank, per sequence, first sequence, offset).

    From its first rank on, ``per sequence`` pieces of the length lie one after the other in each
    sequence. The number of rows depends on the lengths, not on how many pieces there are.
    """
    left, rank, rows = Counter({k: n for k, n in counts.items() if n}), Counter(), []
    gaps: dict[int, list[list[int]]] = defaultdict(list)  # gap: [first sequence, number of sequences]
    made = 0

    def place(length: int, sequences: int, each: int, first: int, offset: int) -> None:
        rows.append((length, rank[length], each, first, offset))
        rank[length] += sequences * each
        left[length] -= sequences * each

    large = sorted(k for k in left if 3 * k > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        at = bisect.bisect_right(large, capacity - length) - 1
        while at >= 0 and not left[large[at]]:
            large.pop(at)
            at -= 1
        mate = large[at] if at >= 0 else 0
        pairs = left[length] // 2 if mate == length else min(left[length], left[mate]) if mate else 0
        if pairs:
            place(length, pairs, 1 + (mate == length), made, 0)
            if mate != length:
                place(mate, pairs, 1, made, length)
        else:
            pairs, mate = left[length], 0
            place(length, pairs, 1, made, 0)
        gaps[capacity - length - mate].append([made, pairs])
        made += pairs
    open_gaps = sorted(g for g in gaps if g)
    for length in sorted((k for k in left if left[k]), reverse=True):
        while left[length]:
            at = bisect.bisect_left(open_gaps, length)
            if at == len(open_gaps):
                gap, group = capacity, [made, -(-left[length] // (capacity // length))]
                made += group[1]
            else:
                gap = open_gaps[at]
                group = gaps[gap].pop()
                if not gaps[gap]:
                    open_gaps.pop(at)
            each = min(gap // length, left[length])
            full = min(group[1], left[length] // each)
            place(length, full, each, group[0], capacity - gap)
            rest = [(gap - each * length, [group[0], full])]
            if group[1] > full:
                rest.append((gap, [group[0] + full, group[1] - full]))
            for gap, group in rest:
                if gap:
                    if not gaps[gap]:
                        bisect.insort(open_gaps, gap)
                    gaps[gap].append(group)
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place(batches: Iterable[pa.RecordBatch], plan) -> Iterator[pa.RecordBatch]:
    length, rank, each, first, offset = plan.value.T
    keys = length << 48 | rank
    for batch in batches:
        own, nth = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
        at = np.searchsorted(keys, own << 48 | nth, "right") - 1
        turn, within = np.divmod(nth - rank[at], each[at])
        columns = [*batch.select(["id", "piece", "start", "length", "ids_crc32"]).columns, pa.array(first[at] + turn), pa.array(offset[at] + within * own)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    ``tokenizer_json`` is the content of a tokenizer file. Only documents longer than a sequence are
    cut: into pieces of ``capacity`` tokens, of which the first may be shorter. Returns a row per
    piece: the id column, ``piece`` (from 0), ``start`` (its document's ids before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``, which
    fill each sequence from 0 without gaps.

    A NULL or empty text is the end id alone. NULL or repeated ids are packed like any others.
    Other columns are ignored, whatever their names.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    cut = functools.partial(_cut, tokenizer=context.broadcast(tokenizer_json), end_id=end_id, capacity=capacity)
    pieces = materialise(texts.mapInArrow(cut, _PIECES.format(kind=kind)))
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = materialise(by_part.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = context.broadcast(packing_plan(counts, capacity))
    ranked = pieces.join(by_part.drop("n"), ["length", "part"]).withColumn("rank", F.col("nth") + F.col("before"))
    placed = ranked.mapInArrow(functools.partial(_place, plan=plan), _PLACED.format(kind=kind))
    return placed.withColumnRenamed("id", id_col)
