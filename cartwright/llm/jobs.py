"""One runnable function per operator: ``(spark, data_dir) -> DataFrame`` over the whole tables of a folder."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.domain_scores import cross_entropy_difference
from cartwright.llm.language import fit_languages, held_out, identify_languages
from cartwright.llm.lexical_search import ranked_search
from cartwright.llm.main_text import extract_main_text
from cartwright.llm.packing import pack_documents
from cartwright.llm.pieces import encode_pieces
from cartwright.llm.quality import fit_quality, score_quality
from cartwright.llm.shingle_join import shingle_groups
from cartwright.llm.token_alignment import align_tokens
from cartwright.llm.token_store import read_tokens, write_tokens
from cartwright.llm.vector_dedup import near_vectors
from cartwright.llm.vector_search import top_k_vectors
from cartwright.llm.warc import read_warc, write_warc
from cartwright.sources.lake import shared_root


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A public tokenizer's file, in ``folder`` or the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality, learned from the labels."""
    docs = table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs, table(spark, data_dir, "labels")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json").read_text())


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return near_vectors(table(spark, data_dir, "embeddings"), cosine=0.93)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_pieces(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model").read_bytes())


def likeness_to_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better a model of the documents labelled good predicts each document than one of all."""
    good = table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0")
    return cross_entropy_difference(table(spark, data_dir, "documents"), good)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return shingle_groups(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, with its length in code points."""
    return extract_main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page written to WARC archives in the shared folder, as read back from there."""
    folder = f"{shared_root(spark)}/warc-{uuid.uuid4().hex}"
    write_warc(table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder, with_payload=False).drop("payload")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out())
    found = identify_languages(docs, fit_languages(docs.where("NOT held_out")))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, by the terms that they share."""
    return ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=10)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids written to binary files in the shared folder, and found there again by its id."""
    docs, folder = table(spark, data_dir, "documents"), f"{shared_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, folder, tokenizer_file("byte_bpe_50k.json").read_text())
    return read_tokens(spark, folder, docs).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tokens of a byte-level and of a SentencePiece vocabulary cover the same text, counted per document."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    return align_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json").read_text(), model)
