"""A quality classifier trained on two views of each document that teach each other.

One classifier reads the text, as hashed runs of characters. The other sees only what is known about
the page: its source, language, length and layout. Both learn from labelled documents; in each round
either one then labels those of all unlabelled documents it is surest of, for the other to learn from.
Features stay on the executors, where both are fitted, so the pool can be as large as the corpus. Both
are calibrated on labelled documents that neither has seen, and their calibrated odds are combined.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.letter_runs import count_runs, is_letter, unit, windows
from cartwright.llm.linear import calibrate, fit, margins, sigmoid
from cartwright.operators.components import materialise

#: Labelled documents to learn from at most, rounds of mutual teaching, and steps of each fit at most.
LABELLED, ROUNDS, STEPS = 4000, 3, 50
#: Share of the unlabelled documents that a view labels in each round, and how many bad documents
#: it may let pass for each good one that it would lose.
CONFIDENT, WORTH = 0.05, 20
_BITS, _HASHED = 11, 64
_TEXT, _PAGE = (1 << _BITS) + 2, 10 + _HASHED
_SURE = "label int, text double, page double"


def text_view(text: str) -> np.ndarray:
    """Hashed runs of up to three characters, case and marks included, and how much the words repeat."""
    total = np.zeros(1 << _BITS)
    for codes, _ in windows(text, overlap=2):
        total += count_runs(codes, 3, _BITS)
    words = text.split()
    again = sum(a == b for a, b in zip(words, words[1:], strict=False)) / max(1, len(words))
    return np.r_[unit(total), np.float32(1 - len(set(words)) / max(1, len(words))), np.float32(again)]


def page_view(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """What shows without reading the words: source, language, size and layout."""
    letters = sum(int(is_letter(codes[before:]).sum()) for codes, before in windows(text, overlap=0))
    size, words, lines = len(text), text.count(" ") + 1, text.count("\n") + 1
    facts = [np.log1p(size) / 10, np.log1p(lines) / 5, np.log1p(size / lines) / 10, min(size / words, 40) / 10, letters / max(1, size)]
    named = np.zeros(_HASHED)
    for kind, value in (("source", source), ("lang", lang)):
        named[zlib.crc32(f"{kind} {value}".encode("utf-8", "surrogatepass")) % _HASHED] += 0.3
    return np.array([*facts, *np.square(facts), *named], np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Weights and calibration of both views, and the least score of a document to keep."""

    text: np.ndarray
    page: np.ndarray
    text_odds: tuple[float, float]
    page_odds: tuple[float, float]
    combine: np.ndarray
    least: float

    def score(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Chance that documents are good, from the features of both views."""
        odds = [margins(x, w) * a + b for x, w, (a, b) in ((text, self.text, self.text_odds), (page, self.page, self.page_odds))]
        return sigmoid(margins(np.clip(np.stack(odds, axis=1), -8, 8), self.combine))


@dataclass(frozen=True)
class _Turn:
    """Weights of both views in one round, and the margins below and above which each of them teaches the other."""

    weights: tuple[np.ndarray, np.ndarray]
    cuts: tuple[tuple[float, float], tuple[float, float]]


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    rows = [batch.column(c).to_pylist() for c in ("text", "source", "lang")]
    texts = [t or "" for t in rows[0]]
    pages = [page_view(t, s, g) for t, s, g in zip(texts, rows[1], rows[2], strict=True)]
    return np.stack([text_view(t) for t in texts]), np.stack(pages)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, len(whole), 256):
            batch = whole.slice(at, 256)
            packed = [pa.compress(x.tobytes(), "zstd", asbytes=True) for x in np.hstack(_views(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "x"])


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, tuple[np.ndarray, np.ndarray]]]:
    """Batches with the features of both views."""
    for whole in batches:
        for at in range(0, len(whole), 1024):
            batch = whole.slice(at, 1024)
            x = np.stack([np.frombuffer(pa.decompress(v.as_buffer(), 4 * (_TEXT + _PAGE), "zstd"), np.float32) for v in batch.column("x")])
            yield batch, (x[:, :_TEXT], x[:, _TEXT:])


def _taught(batch: pa.RecordBatch, views: tuple[np.ndarray, np.ndarray], turns: list[_Turn]) -> list[np.ndarray]:
    """What each view has been told of the documents so far: 1, 0, or -1 for nothing."""
    label, tie = batch.column("label").to_numpy(), batch.column("tie").to_numpy()
    taught = [label.copy(), label.copy()]
    for turn in turns:
        for own, other in ((0, 1), (1, 0)):
            sure, (low, high) = margins(views[own], turn.weights[own]) + tie, turn.cuts[own]
            open_ = taught[other] < 0
            taught[other][open_ & (sure < low)] = 0
            taught[other][open_ & (sure > high)] = 1
    return taught


def _lessons(batches: Iterable[pa.RecordBatch], turns: list[_Turn]) -> Iterator[pa.RecordBatch]:
    for batch, views in _unpacked(batches):
        text, page = _taught(batch, views, turns)
        found = pa.RecordBatch.from_arrays([pa.array(text), pa.array(page), batch.column("x")], ["text", "page", "x"])
        yield found.filter(pa.array((text >= 0) | (page >= 0)))


def _margins(batches: Iterable[pa.RecordBatch], weights: tuple[np.ndarray, np.ndarray], turns: list[_Turn]) -> Iterator[pa.RecordBatch]:
    """How sure each view is of the documents of which the other has been told nothing."""
    for batch, views in _unpacked(batches):
        told = _taught(batch, views, turns)[::-1]
        sure = [margins(x, w) + batch.column("tie").to_numpy() for x, w in zip(views, weights, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("label"), *(pa.array(m, mask=(t >= 0) & (batch.column("label").to_numpy() < 0)) for m, t in zip(sure, told, strict=True))], ["label", "text", "page"])


def _vectors(batches: Iterable[pa.RecordBatch], view: int) -> Iterator[pa.RecordBatch]:
    for batch, views in _unpacked(batches):
        x = views[view]
        ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
        yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("weight"), pa.ListArray.from_arrays(ends, pa.array(x.ravel()))], ["label", "weight", "x"])


def _fit(lessons: DataFrame, view: int) -> np.ndarray:
    """Weights, then the intercept, of one view over all that it has been told; both labels weigh the same in total."""
    name = ("text", "page")[view]
    told = lessons.where(F.col(name) >= 0).select(F.col(name).cast("double").alias("label"), "x")
    count = {r["label"]: r["count"] for r in told.groupBy("label").count().collect()}
    weight = F.when(F.col("label") == 1, sum(count.values()) / 2 / count[1]).otherwise(sum(count.values()) / 2 / count[0])
    rows = told.withColumn("weight", weight).mapInArrow(functools.partial(_vectors, view=view), "label double, weight double, x array<float>")
    learner = LogisticRegression(featuresCol="features", weightCol="weight", regParam=1e-4, standardization=False, maxIter=STEPS)
    model = learner.fit(rows.select("label", "weight", array_to_vector("x").alias("features")))
    return np.append(model.coefficients.toArray(), model.intercept)


def co_train(pool: DataFrame, rounds: int = ROUNDS) -> QualityModel | None:
    """Train both views on all rows of ``pool``. None unless both labels occur often enough.

    ``pool`` has packed features ``x``, ``label`` (1, 0, or -1 where unknown), ``tie`` (a tiny number
    that ranks equal documents) and ``check`` (whether a labelled row is kept for calibration).
    """
    learn, turns = pool.where("NOT check"), []
    count = {r["label"]: r["count"] for r in learn.where("label >= 0").groupBy("label").count().collect()}
    if min(count.get(v, 0) for v in (0, 1)) < 5:
        return None
    good = count[1] / (count[0] + count[1])
    for turn in range(rounds + 1):
        lessons = learn.mapInArrow(functools.partial(_lessons, turns=list(turns)), "text int, page int, x binary")
        # The fits pass over these few rows again and again, in no more tasks than run at once.
        lessons = materialise(lessons).coalesce(pool.sparkSession.sparkContext.defaultParallelism)
        weights = (_fit(lessons, 0), _fit(lessons, 1))
        if turn < rounds:
            sure = learn.where("label < 0").mapInArrow(functools.partial(_margins, weights=weights, turns=list(turns)), _SURE)
            cuts = sure.approxQuantile(["text", "page"], [CONFIDENT * (1 - good), 1 - CONFIDENT * good], 1e-4)
            if not all(cuts):
                break
            turns.append(_Turn(weights, tuple(map(tuple, cuts))))
    seen = pool.where("check").mapInArrow(functools.partial(_margins, weights=weights, turns=[]), _SURE).toArrow()
    truth = seen["label"].to_numpy() == 1
    sure = [seen[name].to_numpy() for name in ("text", "page")]
    odds = [calibrate(m, truth) for m in sure]
    both = np.stack([np.clip(m * a + b, -8, 8) for m, (a, b) in zip(sure, odds, strict=True)], axis=1)
    combine = fit(both, truth, ridge=1e-3)
    scores = sigmoid(margins(both, combine))
    order = np.argsort(scores)
    cost = np.r_[0, np.cumsum(np.where(truth[order], WORTH, -1))]  # of rejecting the lowest 0, 1, 2 ...
    cut = int(cost.argmin())
    least = float(scores[order[cut]] + scores[order[cut - 1]]) / 2 if 0 < cut < len(order) else 0.0
    text, page = (w.astype(np.float32) for w in weights)
    return QualityModel(text, page, odds[0], odds[1], combine, min(0.5, least))


def fit_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> QualityModel | None:
    """Learn from the labels of at most ``labelled`` rows of ``docs``, those whose ids hash lowest, and from all others without.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad; NULL teaches nothing). None if one of the two labels is missing.
    """
    docs = docs.where("text IS NOT NULL").select("doc_id", "text", "source", "lang")
    marks = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("mark"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = docs.select("doc_id").distinct().join(marks, "doc_id").orderBy(*order).limit(labelled)
    nth = F.row_number().over(Window.partitionBy("mark").orderBy(*order))
    chosen = chosen.select("doc_id", F.col("mark").alias("label"), (nth % 3 == 1).alias("check"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.mapInArrow(_features, f"doc_id {kind}, x binary").join(F.broadcast(chosen), "doc_id", "left")
    label, check = F.coalesce("label", F.lit(-1)).alias("label"), F.coalesce("check", F.lit(False)).alias("check")
    tie = (F.xxhash64("doc_id") * F.lit(1e-28)).alias("tie")
    return co_train(materialise(rows.select(label, check, tie, "x")))


def quality_of(docs: DataFrame, model: QualityModel | None) -> Column:
    """A struct of ``quality`` (the chance that a document is good) and ``kept`` for each row of ``docs``.

    The whole text is read. A NULL text counts as empty and is scored like any other; NULL sources and
    languages are values of their own. Without a model, ``quality`` is NULL and every row is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("quality double, kept boolean")
    def score(text: pa.Array, source: pa.Array, lang: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.StructArray.from_arrays([pa.nulls(len(text), pa.float64()), pa.array([True] * len(text), pa.bool_())], ["quality", "kept"])
        batch = pa.RecordBatch.from_arrays([text, source, lang], ["text", "source", "lang"])
        chance = np.concatenate([np.empty(0), *(shared.value.score(*_views(batch.slice(at, 256))) for at in range(0, len(batch), 256))])
        return pa.StructArray.from_arrays([pa.array(chance, pa.float64()), pa.array(chance >= shared.value.least)], ["quality", "kept"])

    return score(*(docs[c].cast("string") for c in ("text", "source", "lang")))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, ``quality`` and ``kept`` for every row of ``docs``; see ``quality_of``. Further columns are ignored."""
    return docs.select("doc_id", quality_of(docs, model).alias("found")).select("doc_id", "found.*")
