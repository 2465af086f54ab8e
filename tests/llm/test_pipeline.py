"""The whole pipeline on the small tables: what it drops and what it keeps."""

import os
import random

import pytest

import corpus_pipeline
from perilscope.llm.decontamination import find_leaks
from perilscope.llm.near_duplicates import near_duplicate_groups


@pytest.fixture(autouse=True)
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")


def write_tables(spark, folder, documents):
    """A data folder with made-up documents and nothing to learn from or to leave out."""
    for name, rows, schema in (("documents", documents, "doc_id long, text string, lang string, source string, n_chars long"),
                               ("labels", [], "doc_id long, quality int, toxic int"), ("benchmark", [], "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_repeated_rows_and_odd_texts(spark, tmp_path):
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(3)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (3, None), (4, ""), (5, texts[0] + " end")]
    folder = write_tables(spark, tmp_path, [(i, t, None, None, len(t or "")) for i, t in rows])
    got = sorted((r.doc_id, r.text) for r in corpus_pipeline.run(spark, folder).collect())
    assert got == sorted((i, t or "") for i, t in rows if i < 5)


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0


def test_stages_take_effect(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = corpus_pipeline.run(spark, sf001)
    kept = docs.join(rows.select("doc_id"), "doc_id")
    texts = rows.select("doc_id", "text")
    assert 0.5 * docs.count() < rows.count() < docs.count()
    assert kept.join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id").where("quality = 0").count() <= 2
    assert near_duplicate_groups(kept).where("not kept").count() == 0
    assert find_leaks(texts, spark.read.parquet(os.path.join(sf001, "benchmark.parquet"))).count() == 0
    assert rows.where("n_tokens * 4 != octet_length(ids)").count() == 0
