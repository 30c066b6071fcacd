"""Each corpus operation over the tables of a data folder: functions of (spark, data_dir).

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars) and
``embeddings.parquet`` (vec_id, embedding). Tokenizer files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm import (
    clusters,
    language,
    lengths,
    mixing,
    nearest,
    phrases,
    pieces,
    pseudonyms,
    repeated_lines,
    simhash,
    token_files,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by encoded length, with what every context limit would keep."""
    return lengths.length_histogram(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced, under a new key."""
    return pseudonyms.document_pseudonyms(_documents(spark, data_dir))


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mixed_words(_documents(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in newly written token files."""
    return token_files.document_tokens(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the component of near-duplicates it is in."""
    return simhash.near_duplicates(_documents(spark, data_dir))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and the hash of the text they decode to."""
    return pieces.document_pieces(_documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product, among all."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, predicted by a model that has not seen a third of them."""
    return language.document_languages(_documents(spark, data_dir))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words stand together far more often than by chance."""
    return phrases.collocations(_documents(spark, data_dir))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster and its distance from the centroid, after ten rounds."""
    return clusters.clustered(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because other documents repeat them, and the hash of what is left."""
    return repeated_lines.line_report(_documents(spark, data_dir))
