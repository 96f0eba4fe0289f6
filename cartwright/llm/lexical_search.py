"""Ranked search for the documents that share the rarest terms with each query.

One pass over the texts makes an inverted index in segments of some thousand documents, which holds
only terms that queries ask for. Every segment is then searched for every query: its short posting
lists are summed into one list of accumulators, which joins the long lists as one more iterator with
an upper bound. Documents are taken in order, a stretch at a time. Once a query has its best
documents so far, iterators whose bounds cannot reach the last of them together no longer bring up
documents of their own; they are only looked up, and most of their postings are skipped.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.text_hash import slices, text_bytes, word_hashes
from cartwright.operators.components import materialise

#: Bytes of text to a segment, and bytes of query text that are searched for in one pass.
SEGMENT_BYTES, QUERY_BYTES = 16 << 20, 32 << 20
#: Lists are summed, shortest first, while they hold less than this share of a segment's documents.
SHORT = 0.125
#: Documents in the first stretch of a segment; each stretch is twice as long as the one before.
STRETCH = 256

#: Bytes of terms: digits, letters and everything beyond ASCII. All others part terms.
_PARTED = np.arange(256, dtype=np.uint8)
_PARTED[[b for b in range(128) if not chr(b).isalnum()]] = 32

_SEGMENT = "ids array<{kind}>, holders bigint, terms bigint, lengths binary, slots binary, starts binary, docs binary, times binary"

#: The same ranking as one statement over ``documents`` and ``benchmark``.
RANKED_DOCUMENTS_SQL = r"""
WITH found AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM documents
), counted AS (
    SELECT doc_id, term, count(*) AS tf FROM found GROUP BY ALL
), sized AS (
    SELECT doc_id, sum(tf)::BIGINT AS n FROM counted GROUP BY doc_id
), whole AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sized
), weighted AS (
    SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)::DOUBLE))::BIGINT AS w
    FROM counted, whole GROUP BY term, docs
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM benchmark
), scored AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::BIGINT AS score
    FROM asked JOIN counted USING (term) JOIN weighted USING (term) JOIN sized USING (doc_id), whole
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of many texts in order, and where each text's terms begin (one entry more than texts)."""
    data, ends = text_bytes(texts)
    parted = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(_PARTED[data]))
    return word_hashes(parted)


def _index(batches: Iterable[pa.RecordBatch], asked) -> Iterator[pa.RecordBatch]:
    """A row per segment: its documents, and their postings for the terms that are asked for."""
    known = asked.value
    for whole in batches:
        for batch in slices(whole, "text", SEGMENT_BYTES):
            terms, starts = term_hashes(batch.column("text"))
            lengths = np.diff(starts)
            doc = np.repeat(np.arange(len(batch)), lengths)
            slot = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            hit = known[slot] == terms
            posting, times = np.unique(slot[hit] * len(batch) + doc[hit], return_counts=True)
            slot, doc = np.divmod(posting, len(batch))
            slots, first = np.unique(slot, return_index=True)
            packed = [slots.astype(np.int32), np.append(first, len(slot)).astype(np.int32), doc.astype(np.int32), times.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column("id")),
                    pa.array([int((lengths > 0).sum())]),
                    pa.array([len(terms)]),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (lengths.astype(np.int32), *packed)),
                ],
                ["ids", "holders", "terms", "lengths", "slots", "starts", "docs", "times"],
            )


def _holders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each segment hold each term."""
    for batch in batches:
        for slots, starts in zip(batch.column("slots"), batch.column("starts"), strict=True):
            slot, start = np.frombuffer(slots.as_buffer(), np.int32), np.frombuffer(starts.as_buffer(), np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(np.diff(start).astype(np.int64))], ["slot", "df"])


@dataclass
class _Postings:
    """An iterator over documents in order, with what each adds to a score and the most that any adds."""

    docs: np.ndarray
    gains: np.ndarray
    bound: int = field(init=False)

    def __post_init__(self) -> None:
        self.bound = int(self.gains.max())

    def next_from(self, first: int, end: int) -> int:
        """The first document listed from ``first`` on, or ``end``."""
        at = int(np.searchsorted(self.docs, first))
        return int(self.docs[at]) if at < len(self.docs) else end

    def add_to(self, total: np.ndarray, first: int) -> None:
        """Add the scores of all documents from ``first`` on that ``total`` covers."""
        a, b = np.searchsorted(self.docs, (first, first + len(total)))
        total[self.docs[a:b] - first] += self.gains[a:b]

    def look_up(self, docs: np.ndarray) -> np.ndarray:
        """What each of the documents gains, 0 if it isn't listed."""
        at = np.minimum(np.searchsorted(self.docs, docs), len(self.docs) - 1)
        return np.where(self.docs[at] == docs, self.gains[at], 0)


def summed(lists: list[_Postings]) -> _Postings:
    """One list that holds the sums of several."""
    docs, place = np.unique(np.concatenate([p.docs for p in lists]), return_inverse=True)
    gains = np.zeros(len(docs), np.int64)
    np.add.at(gains, place, np.concatenate([p.gains for p in lists]))
    return _Postings(docs, gains)


def candidates(lists: list[_Postings], n_docs: int, least: int, keep) -> None:
    """Pass ``keep`` the documents and full scores that may reach ``least``, in order; it returns the new least score.

    No document that reaches the least score of its time is left out.
    """
    lists = sorted(lists, key=lambda p: len(p.docs))
    short = int(np.searchsorted(np.cumsum([len(p.docs) for p in lists]), SHORT * n_docs))
    if short > 1:
        lists = [summed(lists[:short]), *lists[short:]]
    lists.sort(key=lambda p: p.bound)
    reach = np.cumsum([p.bound for p in lists])  # the most that a list and all before it add together
    first, width = 0, STRETCH
    while first < n_docs:
        optional = int(np.searchsorted(reach, least))
        if optional == len(lists):
            return
        first = min(p.next_from(first, n_docs) for p in lists[optional:])
        total = np.zeros(min(width, n_docs - first), np.int64)
        for p in lists[optional:]:
            p.add_to(total, first)
        docs = np.flatnonzero(total)
        total, docs = total[docs], docs + first
        for k in range(optional - 1, -1, -1):
            hopeful = total + reach[k] >= least
            total, docs = total[hopeful], docs[hopeful]
            if not len(docs):
                break
            total = total + lists[k].look_up(docs)
        hopeful = total >= max(least, 1)
        if hopeful.any():
            least = keep(docs[hopeful], total[hopeful])
        first, width = first + width, 2 * width


def _search(batches: Iterable[pa.RecordBatch], shared, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` documents of a partition for each query."""
    queries, weights, n_docs, n_terms = shared.value
    best: list[list[tuple[int, object]]] = [[] for _ in queries]
    order = lambda found: (-found[0], found[1] is not None, found[1])
    kind = None
    for batch in batches:
        kind = batch.schema.field("ids").type.value_type
        for row in range(len(batch)):
            ids = batch.column("ids")[row].values
            lengths, slots, starts, docs, times = (np.frombuffer(batch.column(c)[row].as_buffer(), np.int32).astype(np.int64) for c in ("lengths", "slots", "starts", "docs", "times"))
            damping = 10 + 90 * lengths * n_docs // n_terms if n_terms else lengths
            gains = 1_000_000_000 * times // (1000 * times + 8 * damping[docs])
            gains *= np.repeat(weights[slots], np.diff(starts))
            found = {int(s): _Postings(docs[a:b], gains[a:b]) for s, a, b in zip(slots, starts, starts[1:], strict=False) if weights[s] > 0}
            for query, own in zip(queries, best, strict=True):

                def keep(docs: np.ndarray, scores: np.ndarray, own=own) -> int:
                    if len(docs) > k:  # of many, those below the k-th score are out at once
                        high = scores >= np.partition(scores, -k)[-k]
                        docs, scores = docs[high], scores[high]
                    own += zip(scores.tolist(), ids.take(pa.array(docs)).to_pylist(), strict=True)
                    own.sort(key=order)
                    del own[k:]
                    return own[-1][0] if len(own) == k else 0

                lists = [found[s] for s in query.tolist() if s in found]
                if lists:
                    candidates(lists, len(ids), own[-1][0] if len(own) == k else 0, keep)
    rows = [(q, score, doc) for q, own in enumerate(best) for score, doc in own]
    if rows:
        q, score, doc = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(q, pa.int32()), pa.array(doc, kind), pa.array(score, pa.int64())], ["query", "doc_id", "score"])


def _query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, starts = term_hashes(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(np.repeat(np.arange(len(batch)), np.diff(starts)))), pa.array(terms.view(np.int64))], ["item_id", "term"])


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best rows of ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    A term is a run of letters, digits and characters beyond ASCII; only ``A-Z`` count as lower case.
    Rare terms weigh more, further occurrences less and less, and long documents are damped. Returns
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores rank by ascending id.

    All documents are ranked. Items without terms, and those whose terms no document holds, have no
    rows; NULL texts hold no terms. Rows of ``items`` with one id, or with none, are one item that
    asks for all their terms. Repeated rows of ``docs`` are ranked one by one. Further columns are
    ignored. Queries are searched for in blocks of ``QUERY_BYTES``, each with a pass over the documents.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    items = items.select("item_id", F.col("text").cast("string").alias("text"))
    kind, item_kind = docs.schema["id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        asked = own.mapInArrow(_query_terms, f"item_id {item_kind}, term bigint").distinct().toArrow()
        known = np.unique(asked["term"].to_numpy().view(np.uint64))
        names = asked["item_id"].combine_chunks().dictionary_encode("encode")
        names = names.combine_chunks() if isinstance(names, pa.ChunkedArray) else names
        slots, item = np.searchsorted(known, asked["term"].to_numpy().view(np.uint64)), names.indices.to_numpy()
        queries = [slots[item == q] for q in range(len(names.dictionary))]
        known = known if len(known) else np.zeros(1, np.uint64)
        segments = materialise(docs.mapInArrow(functools.partial(_index, asked=context.broadcast(known)), _SEGMENT.format(kind=kind)))
        n_docs, n_terms = (x or 0 for x in segments.agg(F.sum("holders"), F.sum("terms")).first())
        df = segments.select("slots", "starts").mapInArrow(_holders, "slot int, df bigint").groupBy("slot").agg(F.sum("df").alias("df")).toArrow()
        weights = np.zeros(len(known), np.int64)
        weights[df["slot"].to_numpy()] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df["df"].to_pylist()]
        shared = context.broadcast((queries, weights, n_docs, n_terms))
        rows = segments.mapInArrow(functools.partial(_search, shared=shared, k=k), f"query int, doc_id {kind}, score bigint")
        named = docs.sparkSession.createDataFrame(list(enumerate(names.dictionary.to_pylist())), f"query int, item_id {item_kind}")
        rows = rows.join(F.broadcast(named), "query")
        found = rows if found is None else found.unionByName(rows)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
