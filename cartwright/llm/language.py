"""Language identification in two steps: the family first, then the language within it.

A linear classifier per language family, one against the rest, picks the family; linear support
vector machines, one for each pair of its languages, then vote on the language. Texts are seen as
hashed runs of one to three letters, so a classifier within a family can weigh what tells its close
relatives apart.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.letter_runs import count_runs, is_letter, unit, windows
from cartwright.llm.linear import margins, sigmoid
from cartwright.llm.text_hash import slices
from cartwright.operators.components import materialise

UNKNOWN = "und"
#: Labelled texts per language to learn from, the power of two of hashed features, and steps of each fit at most.
PER_LANGUAGE, FEATURE_BITS, STEPS = 1500, 12, 25

#: Families of common languages by ISO 639-1 code; any other code is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fo is lb nb nl nn no sv yi",
    "Romance": "ca es fr gl it la oc pt rm ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Uralic": "et fi hu",
    "Turkic": "az kk ky tr tt uz",
    "Indo-Aryan": "bn gu hi mr ne pa si ur",
    "Iranian": "fa ku ps tg",
    "Semitic": "am ar he mt",
    "Dravidian": "kn ml ta te",
    "Austronesian": "id jv mg ms tl",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def letter_features(text: str, bits: int = FEATURE_BITS) -> np.ndarray | None:
    """Features of the letters of a text, in lower case; None for a text without letters."""
    total, letters = np.zeros(1 << bits), 0
    for codes, _ in windows(text.lower(), overlap=2):
        letter = is_letter(codes)
        letters += int(letter.sum())
        codes = np.where(letter, codes, 32)  # anything else parts words, as one and the same mark
        total += count_runs(codes[np.r_[True, letter[1:] | letter[:-1]]], 3, bits)
    return unit(total) if letters else None


@dataclass(frozen=True)
class LanguageModel:
    """Family names with their weights, and for each family its languages with the weights of each pair."""

    families: tuple[str, ...]
    family_weights: np.ndarray
    languages: dict[str, tuple[str, ...]]
    language_weights: dict[str, np.ndarray]

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The language of a text with features ``x``, and how sure the two steps are (0 to 1)."""
        family, sure = self._pick(self.families, self.family_weights, x)
        language, within = self._vote(self.languages[family], self.language_weights[family], x)
        return language, sure * within

    @staticmethod
    def _pick(names: tuple[str, ...], weights: np.ndarray, x: np.ndarray) -> tuple[str, float]:
        if len(names) == 1:
            return names[0], 1.0
        odds = margins(weights[:, :-1], np.r_[x, 0]) + weights[:, -1]
        best = int(odds.argmax())
        return names[best], float(sigmoid(4 * odds[best]))

    @staticmethod
    def _vote(names: tuple[str, ...], weights: np.ndarray, x: np.ndarray) -> tuple[str, float]:
        """The name that wins most pairs, by the larger sum of margins if several do, and its closest pair's chance."""
        if len(names) == 1:
            return names[0], 1.0
        odds = np.zeros((len(names), len(names)))
        first, second = np.triu_indices(len(names), 1)
        odds[first, second] = weights[:, :-1] @ x + weights[:, -1]
        odds -= odds.T
        best = max(range(len(names)), key=lambda k: ((odds[k] > 0).sum(), odds[k].sum()))
        return names[best], float(sigmoid(4 * np.delete(odds[best], best).min()))


def _svm(rows: DataFrame, first: Iterable[str], second: Iterable[str]) -> np.ndarray:
    """Weights, then the intercept, of a support vector machine that tells the ``first`` languages from the ``second``."""
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    first, second = [*first], [*second]
    share = {True: 0.5 / sum(counts[k] for k in first), False: 0.5 / sum(counts[k] for k in second)}
    own = F.col("lang").isin(first)
    told = rows.where(F.col("lang").isin(first + second))
    told = told.select(own.cast("double").alias("label"), F.when(own, share[True]).otherwise(share[False]).alias("weight"), array_to_vector("x").alias("features"))
    model = LinearSVC(weightCol="weight", regParam=1e-4, standardization=False, maxIter=STEPS).fit(told)
    return np.append(model.coefficients.toArray(), model.intercept).astype(np.float32)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            found = [(lang, letter_features(text)) for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True)]
            found = [(lang, x) for lang, x in found if x is not None]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.list_(pa.float32()))], ["lang", "x"])


def fit_languages(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Learn from about ``per_language`` rows of ``docs`` (``doc_id``, ``text``, ``lang``) in each language, or all if there are fewer.

    The rows are those whose ids hash lowest. Rows with a NULL language or no letters teach nothing;
    None if no row is left. Features stay on the executors; the driver sees only counts and weights.
    """
    named = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("draw"))
    counts = {r["lang"]: r["count"] for r in named.groupBy("lang").count().collect()}
    if not counts:
        return None
    limits = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, (per_language << 30) // n)))
    rows = materialise(named.where(F.col("draw") < limits[F.col("lang")]).select("lang", "text").mapInArrow(_features, "lang string, x array<float>"))
    families: dict[str, tuple[str, ...]] = {}
    for name in sorted(r["lang"] for r in rows.select("lang").distinct().collect()):
        family = _FAMILY.get(name.lower().replace("_", "-").partition("-")[0], name)
        families[family] = (*families.get(family, ()), name)
    if not families:
        return None
    tasks = [(names, [n for other in families if other != f for n in families[other]]) for f, names in families.items()]
    tasks = tasks[:1] if len(families) == 2 else tasks * (len(families) > 2)
    among = {f: [((a,), (b,)) for a, b in itertools.combinations(names, 2)] for f, names in families.items()}
    with ThreadPoolExecutor(max_workers=4) as pool:  # the fits do not depend on each other
        fitted = pool.map(lambda pair: _svm(rows, *pair), [*tasks, *(pair for pairs in among.values() for pair in pairs)])
        none = np.zeros((0, (1 << FEATURE_BITS) + 1), np.float32)
        stack = lambda n: np.stack([next(fitted) for _ in range(n)]) if n else none
        family_weights = stack(len(tasks))
        language_weights = {f: stack(len(pairs)) for f, pairs in among.items()}
    if len(families) == 2:
        family_weights = np.concatenate([family_weights, -family_weights])
    return LanguageModel(tuple(families), family_weights, families, language_weights)


def predicted_language(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text where there was
    nothing to learn from.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            x = letter_features(text.as_py() or "")
            found.append((UNKNOWN, 0.0) if x is None or shared.value is None else shared.value.predict(x))
        names, scores = zip(*found, strict=True) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(text.cast("string"))


def has_letters(text: Column) -> Column:
    """Whether a text has a letter of any script; False for NULL."""

    @F.arrow_udf("boolean")
    def some(texts: pa.Array) -> pa.Array:
        return pa.array([any(is_letter(codes).any() for codes, _ in windows((text.as_py() or "").lower(), overlap=0)) for text in texts], pa.bool_())

    return some(text.cast("string"))


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``lang_pred`` and ``score`` of every row; see ``predicted_language``.

    Repeated rows come back as often as they came in, and other columns are ignored.
    """
    return docs.select(F.col(id_col), predicted_language(F.col(text_col), model).alias("found")).select(id_col, "found.*")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept from learning, a fixed quarter of all ids; a NULL id is not."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
