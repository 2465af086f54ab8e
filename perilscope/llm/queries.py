"""The text operators applied to whole tables: each job takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.llm.byte_pairs import encode_texts
from perilscope.llm.byte_passages import remove_repeated_bytes
from perilscope.llm.decontamination import find_leaks
from perilscope.llm.infilling import infilling_examples, restored_text
from perilscope.llm.near_duplicates import NearDuplicateSettings, near_duplicate_groups
from perilscope.llm.packing import pack_documents
from perilscope.llm.quality import QualitySettings, learn_quality, score_quality
from perilscope.llm.sharding import place_documents
from perilscope.llm.word_passages import remove_repeated_words


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that remain of each document without passages of 50 words that earlier documents have."""
    return remove_repeated_words(table(spark, data_dir, "documents"), texts=False)


def byte_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that remain of each document without 50-byte strings that earlier documents have."""
    return remove_repeated_bytes(table(spark, data_dir, "documents"), texts=False)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard out of 16, its place there, and its shard if there were one more."""
    return place_documents(table(spark, data_dir, "documents"))


def vocabulary_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and hash of each document's token ids, and the hash of the text they stand for."""
    encoded = encode_texts(table(spark, data_dir, "documents"), vocabulary_path())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one to keep of each."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), NearDuplicateSettings(words=2))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of benchmark items in documents, also with some words changed."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labels; the rest is held out."""
    docs, settings = table(spark, data_dir, "documents"), QualitySettings()
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_quality(docs, table(spark, data_dir, "labels").where(~held_out), settings)
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= settings.threshold).cast("int").alias("predicted"))


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as a fill-in-the-middle example: its form, the hash of the example and of the text read back from it."""
    examples = infilling_examples(table(spark, data_dir, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each piece of a document with its place in a training sequence of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(table(spark, data_dir, "documents"), tokenizer, ids=False)
