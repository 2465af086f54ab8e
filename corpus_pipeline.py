"""Prepare documents for training: from raw texts to token ids, one table per stage.

Each stage works on all that the one before kept, and its result is written as Parquet before the next one
reads it.  Rows with one doc_id are judged as one document where a stage drops documents, and stay as many
as they are where it doesn't.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.llm.byte_pairs import encode_texts
from perilscope.llm.decontamination import find_leaks
from perilscope.llm.near_duplicates import near_duplicate_groups
from perilscope.llm.quality import QualitySettings, learn_quality, quality_score
from perilscope.llm.queries import table, vocabulary_path
from perilscope.llm.word_passages import drop_repeated_words
from perilscope.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from ``labels``, doesn't reject.

    A null text is judged as an empty one.  Without labels of both kinds nothing is rejected.
    """
    model = learn_quality(docs, table(spark, data_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= QualitySettings().threshold)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates.

    Documents without words are in no group and stay.
    """
    return docs.join(near_duplicate_groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def first_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 words that earlier documents have.

    A document that consists of such passages goes; one with a null or empty text stays.
    """
    return drop_repeated_words(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``; a null or empty text holds none."""
    leaks = find_leaks(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def token_table(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, number of tokens, token ids (little-endian unsigned 32-bit) and the text they stand for.

    A null text becomes an empty one without tokens.
    """
    return encode_texts(docs, vocabulary_path()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.decode("decoded", "UTF-8").alias("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", first_passages),
    ("benchmark leaks", without_leaks),
    ("tokens", token_table),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "pipeline")
    return docs
