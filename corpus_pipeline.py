"""From raw documents to packed training sequences, in four stages.

Each stage takes the documents that its predecessor kept. Run it on a folder of Parquet tables:

    spark-submit corpus_pipeline.py <data folder> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from cartwright.llm.jobs import table, tokenizer_file
from cartwright.llm.language import UNKNOWN, fit_languages, has_letters, predicted_language
from cartwright.llm.packing import pack_documents
from cartwright.llm.quality import fit_quality, quality_of
from cartwright.llm.shingle_join import one_per_group
from cartwright.operators.components import materialise

#: A document whose language is less sure than this is in none that the corpus is made of.
LEAST_SURE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose language the classifier can't tell.

    If no document names its language, there is nothing to tell them by, and all with letters stay.
    """
    model = fit_languages(docs)
    if model is None:
        return docs.where(has_letters(docs["text"]))
    found = predicted_language(docs["text"], model)
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= LEAST_SURE))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return docs.where(quality_of(docs, fit_quality(docs, table(spark, data_dir, "labels")))["kept"])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return one_per_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json").read_text())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what each one keeps is stored before the next begins."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)


if __name__ == "__main__":
    session = SparkSession.builder.getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
