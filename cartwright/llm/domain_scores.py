"""Scoring documents by how much better a target language model predicts them than a background one.

Both models are word bigram models over one vocabulary, every word of the corpus, and differ only in
what they count: the background all documents, the target those chosen as examples. In both, a word's
own chance is its share of the counted words mixed with its share of the corpus, and smooths its chance
after the word before it. What the chances after a word lack to 1 is the chance that the document ends
there. A document's score is the difference of its losses per word.

Counting and looking up run on packed arrays. Documents are dealt into chunks of a few megabytes.
Each chunk sends its distinct words and word pairs, with their counts in it, to buckets by hash; a
bucket adds up the counts of all chunks and sends each chunk the totals for what it asked. So what
is shuffled grows with the distinct words per chunk, not with their occurrences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.text_hash import sequence_hashes, word_hashes

#: Bytes of text to a chunk, how many words' worth of a word's own chance smooth the one after another
#: word, and the corpus's part in a word's own chance.
CHUNK_BYTES, WEIGHT, SHARE = 8 << 20, 2.0, 0.1
_ASKED = "bucket bigint, chunk bigint, keys binary, everywhere binary, target binary, words bigint, target_words bigint"
_ANSWERED = "chunk bigint, bucket bigint, everywhere binary, target binary, words bigint, target_words bigint"


def _packed(values: np.ndarray) -> bytes:
    """Numbers by place value, all bytes of one place together: small ones leave long runs of zeros, which compress away."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(value: pa.Scalar, kind: type[np.unsignedinteger]) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(value.as_buffer(), np.uint8).reshape(size, -1).T.copy().view(kind)[:, 0]


def _counted(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's documents with where their words begin, which are target, distinct hashes and those of words and pairs."""
    docs = table.filter(table["is_doc"])
    target = set(table.filter(pa.compute.invert(table["is_doc"]))["id"].to_pylist())
    words, starts = word_hashes(docs["text"].combine_chunks() if len(docs) else pa.array([], pa.string()))
    chosen = np.array([k in target for k in docs["id"].to_pylist()], bool)
    inside = _within(starts, len(words))
    distinct, place = np.unique(np.concatenate([words, sequence_hashes(words, 2)[inside]]), return_inverse=True)
    pairs = np.zeros(len(inside), np.int64)  # those between two documents stand for nothing
    pairs[inside] = place[len(words) :]
    return docs, starts, chosen, distinct, place[: len(words)], pairs


def _within(starts: np.ndarray, words: int) -> np.ndarray:
    """Which pairs of neighbouring words are in one document."""
    inside = np.ones(max(words - 1, 0), bool)
    edges = starts[(starts > 0) & (starts < words)]
    inside[edges - 1] = False
    return inside


def _ask(key: tuple[pa.Scalar, ...], table: pa.Table, bits: int) -> pa.Table:
    docs, starts, chosen, distinct, words, pairs = _counted(table)
    inside = _within(starts, len(words))
    own = np.repeat(chosen, np.diff(starts))
    everywhere = np.bincount(words, minlength=len(distinct)) + np.bincount(pairs[inside], minlength=len(distinct))
    target = np.bincount(words[own], minlength=len(distinct)) + np.bincount(pairs[inside & own[1:]] if len(own) else pairs, minlength=len(distinct))
    bounds = np.searchsorted(distinct, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else np.array([0])
    rows = []
    for bucket, (a, b) in enumerate(zip(bounds, [*bounds[1:], len(distinct)], strict=True)):
        if a < b or not bucket:  # the first bucket adds up the words of all chunks
            sums = (len(words), int(own.sum())) if not bucket else (0, 0)
            rows.append((bucket, key[0].as_py(), _packed(np.diff(distinct[a:b], prepend=np.uint64(0))), _packed(everywhere[a:b].astype(np.uint32)), _packed(target[a:b].astype(np.uint32)), *sums))
    names = [part.split()[0] for part in _ASKED.split(", ")]
    return pa.table([pa.array(c, pa.binary() if 2 <= k <= 4 else pa.int64()) for k, c in enumerate(zip(*rows, strict=True))], names)


def _answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    arrays = lambda name, kind: [_unpacked(v, kind) for v in table[name]]
    keys = [np.cumsum(steps) for steps in arrays("keys", np.uint64)]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = {}
    for name in ("everywhere", "target"):
        total = np.bincount(place, np.concatenate(arrays(name, np.uint32)))
        sums[name] = pa.array([_packed(t) for t in np.split(total[place].astype(np.uint64), ends)], pa.binary())
    whole = {name: pa.array([sum(table[name].to_pylist())] * len(table), pa.int64()) for name in ("words", "target_words")}
    return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], **sums, **whole})


def _loss(starts: np.ndarray, inside: np.ndarray, word: np.ndarray, pair: np.ndarray, counted: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Summed loss of each document in a model that counted each ``word`` and ``pair`` so often among ``counted`` words."""
    chance = np.where(counted > 0, SHARE * share + (1 - SHARE) * word / np.maximum(counted, 1), share)
    p = chance.copy()
    p[1:][inside] = ((pair + WEIGHT * chance[1:]) / (word[:-1] + WEIGHT))[inside]
    sums = np.r_[0, np.cumsum(-np.log(p))]
    return sums[starts[1:]] - sums[starts[:-1]]


def _score(table: pa.Table, answers: pa.Table, kind: pa.DataType) -> pa.Table:
    docs, starts, chosen, distinct, words, pairs = _counted(table)
    n = np.diff(starts)
    columns = {"id": docs["id"].cast(kind), "n_words": pa.array(n)}
    if not len(words):
        return pa.table(columns | dict.fromkeys(("target_loss", "background_loss", "difference"), pa.nulls(len(docs), pa.float64())))
    answers = answers.sort_by("bucket")
    everywhere, target = (np.concatenate([_unpacked(v, np.uint64) for v in answers[c]]).astype(np.float64) for c in ("everywhere", "target"))
    total, target_total = answers["words"][0].as_py(), answers["target_words"][0].as_py()
    inside = _within(starts, len(words))
    # A document is scored as if neither model had counted it.
    own = np.zeros(len(words)), np.zeros(len(pairs))
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        for times, keys in ((own[0][a:b], words[a:b]), (own[1][a : b - 1], pairs[a : b - 1])):
            if len(keys):
                _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
                times[:] = count[place]
    example, length, share = np.repeat(chosen, n), np.repeat(n, n), everywhere[words] / total
    background = _loss(starts, inside, everywhere[words] - own[0], np.maximum(everywhere[pairs] - own[1], 0), total - length, share)
    own_loss = _loss(starts, inside, target[words] - own[0] * example, np.maximum(target[pairs] - own[1] * example[1:], 0), target_total - length * example, share)
    with np.errstate(invalid="ignore", divide="ignore"):
        columns |= {"target_loss": pa.array(own_loss / n, from_pandas=True), "background_loss": pa.array(background / n, from_pandas=True), "difference": pa.array((own_loss - background) / n, from_pandas=True)}
    return pa.table(columns)


def cross_entropy_difference(docs: DataFrame, examples: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of ``docs``; ``examples`` holds the ids of the documents that the target model learns from.

    Returns the id column, ``n_words``, ``target_loss``, ``background_loss`` (nats per word) and
    their ``difference``: the lower, the more a document is like the examples. A document's own
    words are left out of both models when it is scored.

    A NULL or wordless text has no loss (NULL). Ids of ``examples`` that are NULL or unknown teach
    nothing, and repeated ones count once. Without examples the target model knows only how frequent
    each word is in the corpus.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.lit(True).alias("is_doc"))
    kind = rows.schema["id"].dataType
    chosen = examples.select(F.col(id_col).cast(kind).alias("id"), F.lit("").alias("text"), F.lit(False).alias("is_doc")).where("id IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    bits = (chunks - 1).bit_length()
    rows = rows.union(chosen).withColumn("chunk", F.pmod(F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text"))), F.lit(chunks)))

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _ask(key, table, bits)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        return _score(table, answers, arrow)

    asked = rows.groupBy("chunk").applyInArrow(ask, _ASKED)
    answered = asked.groupBy("bucket").applyInArrow(_answer, _ANSWERED)
    arrow = pa.int64() if kind.simpleString() == "bigint" else pa.string() if kind.simpleString() == "string" else pa.int32()
    scored = rows.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(score, f"id {kind.simpleString()}, n_words bigint, target_loss double, background_loss double, difference double")
    return scored.withColumnRenamed("id", id_col)
