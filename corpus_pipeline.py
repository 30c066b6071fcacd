"""Prepare a corpus for training: known languages, no near-duplicates, pseudonyms, a mix, and piece ids.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``docs`` are the
documents that the stage before it kept, with the columns of the documents table. The last one
returns the documents as SentencePiece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.llm import language, mixing, pieces, pseudonyms, simhash
from loadcast.llm.queries import tokenizer_file
from loadcast.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are like no language of the corpus."""
    return language.with_known_language(docs, language.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def replace_personal_values(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms under a new key."""
    return pseudonyms.with_pseudonyms(docs, pseudonyms.new_key())


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their shares."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return pieces.document_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("pseudonyms", replace_personal_values),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
