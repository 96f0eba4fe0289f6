"""Which tokens of two tokenizers cover the same bytes of a text.

Tokens of both sides are laid out by the bytes that they cover. An as-of join finds, for the start of
each token, the other side's token that covers it; the union of both directions is every overlapping
pair. Where tokens of both sides end together, a group of tokens ends. How often two ids are linked
is counted over all documents and brought back to each of them: documents travel in chunks that list
every pair of ids once, so that neither a frequent pair nor a long text is a hot spot.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.packing import byte_letters, text_encoder
from cartwright.llm.text_hash import slices, text_bytes
from cartwright.operators.components import materialise

#: Bytes of text to an as-of join, and links to a chunk of documents.
JOIN_BYTES, CHUNK_LINKS = 1 << 20, 2 << 20
#: Words whose ids a worker remembers.
REMEMBERED = 200_000

_ALIGNED = pa.schema([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())])
_CHUNK = "chunk bigint, pairs array<bigint>, times array<bigint>, docs binary, links binary"


class Tokens:
    """Ids of words by two tokenizers, with the bytes that each id stands for."""

    def __init__(self, tokenizer_json: str, piece_model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.first = text_encoder(tokenizer_json, added_as_text=True)
        self.second = SentencePieceProcessor(model_proto=piece_model)
        model = json.loads(tokenizer_json)
        shown = {letter: byte for byte, letter in byte_letters().items()}
        added = {t["id"]: t["content"].encode() for t in model.get("added_tokens", [])}
        vocab = {i: added.get(i) or bytes(shown[c] for c in piece) for piece, i in model["model"]["vocab"].items()} | added
        first = [vocab.get(i, b"") for i in range(max(vocab) + 1)]
        pieces = [self.second.id_to_piece(i) for i in range(len(self.second))]
        second = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        self.space = [self.second.piece_to_id("▁")]
        self.spelled = tuple(pa.array(known, pa.large_binary()) for known in (first, second))
        self.sizes = tuple(np.array([len(t) for t in known], np.int64) for known in (first, second))
        # Every id as decimal digits with the mark that follows it: more of its side, the other side, the next group.
        self.shown = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(max(map(len, self.sizes)))], pa.large_string())
        self.known: dict[str, int] = {}
        self.ids = (_Lists(), _Lists())

    def look_up(self, words: pa.Array) -> np.ndarray:
        """The number of each of the distinct words, which begin with a space; -1 if an id sequence does not spell it."""
        texts = words.to_pylist()
        if len(self.known) + len(texts) > REMEMBERED:
            self.known.clear()
            self.ids = (_Lists(), _Lists())
        numbers = np.fromiter((self.known.get(w, -2) for w in texts), np.int64, len(texts))
        new = np.flatnonzero(numbers == -2)
        fresh, first = [texts[k] for k in new.tolist()], len(self.ids[0])
        right = np.ones(len(fresh), bool)
        encoded = self.first(fresh), self.second.encode([w[1:] for w in fresh], num_threads=1)
        for side, (own, found) in enumerate(zip(self.ids, encoded, strict=True)):
            if side and " " in fresh:  # the space that the model adds stands alone here
                found[fresh.index(" ")] = self.space
            ids, each = own.append(found)
            right &= self._spells(words.take(pa.array(new)), ids, each, side)
        numbers[new] = np.where(right, first + np.arange(len(new)), -1)
        self.known.update(zip(fresh, numbers[new].tolist(), strict=True))
        return numbers

    def _spells(self, words: pa.Array, ids: np.ndarray, each: np.ndarray, side: int) -> np.ndarray:
        """Whether the bytes of each word's ids are the word."""
        data, ends = text_bytes(words)
        sizes = np.r_[0, np.cumsum(self.sizes[side][ids])][np.r_[0, np.cumsum(each)]]
        right = np.diff(sizes) == np.diff(ends)
        if not right.all():
            return np.array([b"".join(self.spelled[side][i].as_py() for i in own) == word.encode() for own, word in zip(np.split(ids, np.cumsum(each)[:-1]), words.to_pylist(), strict=True)], bool)
        spelled = np.frombuffer(self.spelled[side].take(pa.array(ids)).buffers()[2] or b"", np.uint8)
        wrong = np.flatnonzero(spelled[: len(data)] != data)
        right[np.searchsorted(ends, wrong, "right") - 1] = False
        return right


class _Lists:
    """Lists of numbers, one after the other in one array that grows."""

    def __init__(self) -> None:
        self.flat, self.bounds = np.empty(1 << 16, np.int32), [np.zeros(1, np.int64)]

    def __len__(self) -> int:
        return sum(map(len, self.bounds)) - 1

    def append(self, lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Add lists; return their numbers in a row, and how many each has."""
        each = np.fromiter(map(len, lists), np.int64, len(lists))
        flat = np.fromiter(itertools.chain.from_iterable(lists), np.int32, int(each.sum()))
        at = int(self.bounds[-1][-1])
        if at + len(flat) > len(self.flat):
            self.flat = np.resize(self.flat, 2 * (at + len(flat)))
        self.flat[at : at + len(flat)] = flat
        if len(each):
            self.bounds.append(at + np.cumsum(each))
        return flat, each

    def row(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the chosen lists in a row, and how many each has."""
        self.bounds = [np.concatenate(self.bounds)]
        first = self.bounds[0][chosen]
        each = self.bounds[0][chosen + 1] - first
        at = np.repeat(first - np.cumsum(each) + each, each)
        return self.flat[at + np.arange(len(at))], each


@functools.lru_cache(maxsize=1)
def _tokens(tokenizer_json: str, piece_model: bytes) -> Tokens:
    return Tokens(tokenizer_json, piece_model)


def words_of(texts: pa.Array, by_word: bool = True) -> tuple[pa.Array, np.ndarray]:
    """A space and each text, cut before spaces that no token reaches over, and where each text's words begin.

    A space after white space may belong to the token before it. White space beyond ASCII begins with
    one of the bytes C2 and E1 to E3, so no cut follows any character that does.
    """
    data, ends = text_bytes(texts)
    lead = ends[:-1] + np.arange(len(texts))  # one more byte before each text
    spaced = np.empty(len(data) + len(texts), np.uint8)
    own = np.ones(len(spaced), bool)
    own[lead] = False
    spaced[own], spaced[lead] = data, 32
    cut = np.zeros(len(spaced), bool)
    if by_word and len(spaced) > 3:
        ascii_ = (spaced > 32) & (spaced < 127)
        wide = np.isin(spaced, [0xC2, 0xE1, 0xE2, 0xE3])
        after = (spaced >= 128) & ~wide
        after[1:] &= ~wide[:-1]
        after[2:] &= ~wide[:-2]
        cut[1:] = (spaced[1:] == 32) & (ascii_ | after)[:-1]
    cut[lead] = True
    starts = np.flatnonzero(cut)
    bounds = np.append(starts, len(spaced))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(spaced))
    return words, np.append(np.searchsorted(starts, lead), len(starts))


def align(texts: pa.Array, tokens: Tokens) -> tuple[pa.RecordBatch, np.ndarray]:
    """Counts and groups of each text, and the linked ids (``a << 32 | b``) of all texts in a row."""
    words, starts = words_of(texts, tokens.by_word)
    listed = words.dictionary_encode()
    numbers = tokens.look_up(listed.dictionary)[listed.indices.to_numpy()]
    doc = np.repeat(np.arange(len(texts)), np.diff(starts))
    spelled = np.bincount(doc, numbers < 0, len(texts)) == 0
    spelled &= np.diff(text_bytes(texts)[1]) > 0
    doc, numbers = doc[spelled[doc]], numbers[spelled[doc]]

    sides, docs = [], []
    for ids, sizes in zip(tokens.ids, tokens.sizes, strict=True):
        own, each = ids.row(numbers)
        ends = np.cumsum(sizes[own])
        # Bytes are counted through all texts, so a position names its document as well.
        sides.append(pd.DataFrame({"at": ends - sizes[own], "id": own, "end": ends}))
        docs.append(np.repeat(doc, each))
    a, b = sides
    covering_b = pd.merge_asof(a[["at", "id"]], b[["at", "id"]], on="at", suffixes=("_a", "_b"))
    covering_a = pd.merge_asof(b[["at", "id"]], a[["at", "id"]].assign(start=a["at"]), on="at", suffixes=("_b", "_a"))
    covering_a = covering_a[covering_a["at"] != covering_a["start"]]  # tokens that start together are linked already
    links = pd.concat([covering_b, covering_a])[["id_a", "id_b"]].to_numpy(np.int64)
    link_doc = np.r_[docs[0], docs[1][covering_a.index]]
    order = np.argsort(link_doc, kind="stable")

    shared = np.intersect1d(a["end"].to_numpy(), b["end"].to_numpy(), assume_unique=True)
    group = [np.searchsorted(shared, side["end"].to_numpy()) for side in sides]
    group_doc = docs[0][np.searchsorted(a["end"].to_numpy(), shared)]
    counts = [np.bincount(d, minlength=len(texts)) for d in (*docs, group_doc, link_doc)]
    columns = [*map(pa.array, counts), pa.array(_digests(tokens, sides, group, counts), pa.string())]
    return pa.RecordBatch.from_arrays(columns, schema=_ALIGNED), (links[order, 0] << 32) | links[order, 1]


def _digests(tokens: Tokens, sides: list[pd.DataFrame], group: list[np.ndarray], counts: list[np.ndarray]) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    width = len(tokens.shown) // 3
    total = len(group[0]) + len(group[1])
    shown = np.empty(total, np.int64)
    for side, (own, other, mark) in enumerate(((group[0], group[1], 1), (group[1], group[0], 2))):
        before = np.searchsorted(other, own, "right" if side else "left")  # of the other side, written earlier
        last = np.append(own[1:] != own[:-1], True) if len(own) else np.zeros(0, bool)
        shown[np.arange(len(own)) + before] = sides[side]["id"].to_numpy() + np.where(last, mark * width, 0)
    written = tokens.shown.take(pa.array(shown))
    data, ends = text_bytes(written)
    at = np.r_[0, np.cumsum(counts[0] + counts[1])]
    return [hashlib.sha256(data[ends[i] : ends[j] - 1]).hexdigest() if j > i else "" for i, j in zip(at, at[1:], strict=False)]


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _chunks(batches: Iterable[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Aligned documents in chunks, with each pair of linked ids and how often the chunk links it."""
    tokens, made = _tokens(*shared.value), 0
    docs: list[pa.RecordBatch] = []
    links: list[np.ndarray] = []

    def chunk() -> pa.RecordBatch:
        nonlocal made
        pairs, place, times = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
        number = TaskContext.get().partitionId() << 32 | made
        row = [pa.array([number]), pa.array([pairs], pa.list_(pa.int64())), pa.array([times], pa.list_(pa.int64()))]
        made += 1
        packed = [_packed(pa.Table.from_batches(docs)), _packed(pa.table({"pair": place.astype(np.int32)}))]
        docs.clear()
        links.clear()
        return pa.RecordBatch.from_arrays([*row, *(pa.array([x], pa.binary()) for x in packed)], ["chunk", "pairs", "times", "docs", "links"])

    for whole in batches:
        for batch in slices(whole, "text", JOIN_BYTES):
            found, linked = align(batch.column("text"), tokens)
            docs.append(pa.RecordBatch.from_arrays([batch.column("id"), *found.columns], ["id", *found.schema.names]))
            links.append(linked)
            if sum(map(len, links)) >= CHUNK_LINKS:
                yield chunk()
    if docs:
        yield chunk()


def _counted(batches: Iterable[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """Each document with the corpus-wide counts of its links."""
    for batch in batches:
        for row in range(len(batch)):
            docs, links = (pa.ipc.open_stream(batch.column(c)[row].as_buffer()).read_all() for c in ("docs", "links"))
            known = batch.column("known")[row].values
            pair, total, best = (np.zeros(0, np.int64),) * 3 if known is None else (known.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            order = np.argsort(pair)
            place = links["pair"].to_numpy()
            ends = np.cumsum(docs["n_links"].to_numpy())
            sums = [np.r_[0, np.cumsum(x[order][place].astype(np.int64))] for x in (best, total)]
            sums = [pa.array(s[ends] - s[np.r_[0, ends[:-1]]]) for s in sums]
            out = docs.append_column("n_best", sums[0]).append_column("count_sum", sums[1])
            yield from out.rename_columns([name, *out.column_names[1:]]).combine_chunks().to_batches()


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """How the tokens of two tokenizers overlap in each row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer_json`` is the content of a byte-level BPE file (side A) and ``piece_model`` that of a
    SentencePiece model (side B); both see a space before the text, and special tokens in it as plain
    text. Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups ``n_groups`` and of
    overlapping pairs ``n_links``, ``groups_sha256``, ``n_best`` (links to the A id that their B id is
    linked with most often in all documents, ties included) and ``count_sum`` (over links, how often
    all documents link the two ids).

    A text that is NULL or empty, or that the bytes of either side's tokens do not give back, has no
    tokens: all counts are 0. NULL or repeated ids are rows like others; further columns are ignored.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))
    chunks = materialise(texts.mapInArrow(functools.partial(_chunks, shared=shared), _CHUNK))
    listed = chunks.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy("pairs").agg(F.sum("times").alias("total"))
    # One id of side B has at most as many partners as side A has ids.
    highest = F.max("total").over(Window.partitionBy(F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1))))
    totals = listed.withColumn("best", F.col("total") == highest)
    known = chunks.select("chunk", F.explode("pairs").alias("pairs")).join(totals, "pairs")
    known = known.groupBy("chunk").agg(F.collect_list(F.struct("pairs", "total", "best")).alias("known"))
    rows = chunks.select("chunk", "docs", "links").join(known, "chunk", "left").select("docs", "links", "known")
    out = f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint"
    return rows.mapInArrow(functools.partial(_counted, name="doc_id"), out)
