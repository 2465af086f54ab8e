"""Quality scores on labelled documents that the model has not seen."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from perilscope.llm import quality
from perilscope.llm.quality import KINDS, QualitySettings, covering_pairs, learn_quality, learn_weights, score_quality, text_features


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    scores = score_quality(docs, learn_quality(docs, labels.where(~held_out)))
    rows = scores.join(labels.where(held_out), "doc_id").collect()
    assert len(rows) > 80 and all(0 <= r.score <= 1 for r in rows)
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in rows) >= 0.98 * len(rows)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "a " * 9000, 0.5), (3, "a " * 9000, 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (3, 1)], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, learn_quality(docs, labels)).collect()] == [0.5] * 4
    assert score_quality(docs.limit(0), learn_quality(docs, labels.limit(0))).count() == 0


def test_features_are_those_of_each_text_alone(monkeypatch):
    texts = ["", "a b a a", None, "x", "größer ist größer " * 90, "one two\nthree"]
    together = text_features(pa.array(texts))
    assert together[0].tolist() == together[2].tolist() == [0] * quality.WIDTH
    assert together[1, KINDS:].tolist() == [0.5, 0.25] and together[5, KINDS:].tolist() == [0, 0]
    assert together[4, KINDS] == (98 * 2 + 68) / 270 and together[4, KINDS + 1] == 89 / 270
    alone = np.concatenate([text_features(pa.array([t], pa.string())) for t in texts])
    assert np.array_equal(together, alone)
    monkeypatch.setattr(quality, "STEP", 7)
    assert np.array_equal(together, text_features(pa.array(texts)))


def test_weights_are_those_of_a_plain_optimiser():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(60, 4)) + np.repeat([[0.4], [0.0]], 30, axis=0)
    better, worse = rng.integers(0, 30, 500), rng.integers(30, 60, 500)
    gaps, plain = rows[better] - rows[worse], np.zeros(4)
    for _ in range(20_000):
        plain -= 0.1 * (0.05 * plain - (gaps / (1 + np.exp(gaps @ plain))[:, None]).mean(axis=0))
    assert np.allclose(learn_weights(rows, better, worse, 0.05), plain, atol=1e-3)


def test_every_labelled_document_is_learnt_from(spark):
    # made-up texts: one word marks the few good ones, and most groups would have none of these by chance
    rows = [(i, f"plain {i % 7} text" + " sterling" * (i % 100 == 0), int(i % 100 == 0)) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    seen = spark.sparkContext.accumulator(0)
    learn = quality.learn_weights

    def counted(features, better, worse, penalty):
        seen.add(len(np.unique(np.append(better, worse))))
        return learn(features, better, worse, penalty)

    quality.learn_weights = counted
    try:
        model = learn_quality(table, table, QualitySettings(group=50, least=10, pairs=10))
    finally:
        quality.learn_weights = learn
    assert seen.value == 990 + 20 * 10
    raw = text_features(pa.array([r[1] for r in rows])) @ model.weights
    assert np.isclose(model.cut, np.quantile(raw, 0.99))
    assert all((r.score >= 0.3) == (r.doc_id % 100 == 0) for r in score_quality(table, model).collect())


def test_pairs_hold_every_row():
    for good, bad, pairs in ((3, 50, 10), (50, 3, 10), (5, 5, 100)):
        better, worse = covering_pairs(np.arange(good), np.arange(bad) + 100, pairs)
        assert len(better) == len(worse) == max(good, bad, pairs)
        assert set(better) == set(range(good)) and set(worse) == set(range(100, 100 + bad))
