"""Ready-to-run corpus jobs: each takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtrail.llm.contamination import find_contamination
from fieldtrail.llm.curve_neighbours import nearest_by_curves
from fieldtrail.llm.importance import resample
from fieldtrail.llm.inner_product import search_products
from fieldtrail.llm.language_id import fit_languages, identify_languages
from fieldtrail.llm.language_model import score_documents
from fieldtrail.llm.mixing import mix_sources
from fieldtrail.llm.page_text import extract_text
from fieldtrail.llm.pieces import encode_documents
from fieldtrail.llm.quality import fit_quality, score_quality
from fieldtrail.llm.shingle_join import link_similar
from fieldtrail.llm.token_counts import count_tokens


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").read_text())


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when sources are mixed by the weights 1, 2, 3, repeating."""
    return mix_sources(table(spark, folder, "documents"), weights=(1, 2, 3), most_copies=3)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text."""
    return encode_documents(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model").read_bytes())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones."""
    documents = table(spark, folder, "documents")
    return score_quality(documents, fit_quality(documents, table(spark, folder, "labels")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the documents whose language is given."""
    documents = table(spark, folder, "documents")
    return identify_languages(documents, fit_languages(documents))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word passages."""
    return link_similar(table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under a subword lattice model and under plain word counts."""
    return score_documents(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model").read_bytes(), folds=7, fold=2)


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest integer inner products of every hundredth embedding."""
    return search_products(table(spark, folder, "embeddings"), count=10, every=100, scale=1024)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth one."""
    return nearest_by_curves(table(spark, folder, "embeddings"), count=5, every=50)


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words look like the benchmark's; all documents are listed."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), longest=1, least_words=20, percent=10)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, with a digest of the items it was found in."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), span=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
