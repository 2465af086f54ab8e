"""Score documents for quality by a model learnt from pairs: which of two texts is the better one?

The Bradley-Terry model gives each text a score, linear in the runs of bytes it holds and in how much its
words repeat, so that the difference of two scores predicts which is labelled better.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilscope.llm import hashing
from perilscope.operators.quantiles import exact_quantiles
from perilscope.session import materialize


@dataclass(frozen=True)
class QualitySettings:
    """Labelled documents are learnt from in groups of about ``group``, each with about ``least`` of both
    kinds or all there are, in ``pairs`` pairs of a better and a worse one or as many as hold every
    document.  Texts below ``threshold`` are rejected."""

    group: int = 20_000
    least: int = 1_000
    pairs: int = 100_000
    penalty: float = 1e-3
    threshold: float = 0.3


#: Runs of three bytes fall into this many kinds (a power of two) by their hash.
KINDS = 1 << 10
#: The kinds, the share of words seen before within 100 words, and that of words equal to the last one.
WIDTH = KINDS + 2
#: Texts are read in steps of about this many bytes.
STEP = 1 << 20


def run_counts(raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many runs of three bytes of each kind start in each text; its last two are shorter."""
    counts = np.zeros(len(ends) * KINDS)
    for start in range(0, len(raw), STEP):
        part = np.append(raw[start:start + STEP + 2], [0, 0]).astype(np.uint32)
        size = min(STEP, len(raw) - start)
        place = np.arange(start, start + size)
        text = np.searchsorted(ends, place, "right")
        left = ends[text] - place
        runs = part[:size] | (part[1:size + 1] * (left > 1)) << np.uint32(8) | (part[2:size + 2] * (left > 2)) << np.uint32(16)
        kinds = (runs * np.uint32(0x9E3779B1)) >> np.uint32(33 - KINDS.bit_length())
        low = int(text[0])
        found = np.bincount((text - low) * KINDS + kinds)
        counts[low * KINDS:low * KINDS + len(found)] += found
    return counts.reshape(-1, KINDS)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of WIDTH numbers for each text; all are 0 for an empty or null one."""
    raw, ends = hashing.text_bytes(texts)
    out = np.zeros((len(ends), WIDTH))
    size = np.diff(ends, prepend=0)
    out[:, :KINDS] = np.sqrt(run_counts(raw, ends) / np.maximum(size, 1)[:, None])
    word_starts, word_stops, last = hashing.word_spans(raw, ends)
    words, place = hashing.word_values(raw, word_starts, word_stops), np.arange(len(word_starts))
    text = np.searchsorted(last, place, "right")
    count = np.diff(last, prepend=0)
    # within 100 words, so that long texts don't seem to repeat more
    stretch = place - (place - (last - count)[text]) % 100
    order = np.lexsort((words, stretch))
    one, other = order[:-1], order[1:]
    seen = other[(words[one] == words[other]) & (stretch[one] == stretch[other])]
    same = place[1:][(words[1:] == words[:-1]) & (text[1:] == text[:-1])]
    for column, repeated in ((KINDS, seen), (KINDS + 1, same)):
        out[:, column] = np.bincount(text[repeated], minlength=len(ends)) / np.maximum(count, 1)
    return out


def learn_weights(rows: np.ndarray, better: np.ndarray, worse: np.ndarray, penalty: float) -> np.ndarray:
    """Weights under which the row numbers ``better`` score above ``worse``, pair by pair.

    They minimise the mean logistic loss of the differences plus half the penalty times the squared
    weights, by gradient steps with momentum.  Scores are computed once per row, not per pair.
    """
    curve = 0.25 * sum(((rows[better[k:k + 1000]] - rows[worse[k:k + 1000]]) ** 2).sum() for k in range(0, len(better), 1000)) / len(better) + penalty
    momentum = (curve**0.5 - penalty**0.5) / (curve**0.5 + penalty**0.5)
    weights = ahead = np.zeros(rows.shape[1], rows.dtype)
    for _ in range(2000):
        scores = rows @ ahead
        wrong = 1 / (1 + np.exp(np.clip(scores[better] - scores[worse], -30, 30)))
        pull = np.bincount(better, wrong, len(rows)) - np.bincount(worse, wrong, len(rows))
        step = (pull.astype(rows.dtype) @ rows / len(better) - penalty * ahead) / curve
        before, weights = weights, (ahead + step).astype(rows.dtype)
        ahead = (weights + momentum * (weights - before)).astype(rows.dtype)
        if np.abs(weights - before).max() <= 1e-5 * np.abs(weights).max():
            break
    return weights


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    cut: float
    level: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; ``level`` where the raw score is at the cut."""
        raw = raw_scores(features, self.weights) - self.cut
        return 1 / (1 + np.exp(-np.clip(raw + np.log(self.level / (1 - self.level)), -500, 500)))


def raw_scores(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Equal rows score the same in any batch."""
    return (features * weights).sum(axis=1)


def covering_pairs(good: np.ndarray, bad: np.ndarray, pairs: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``pairs`` random pairs, with every row of both kinds in one at least, about equally often."""
    size = max(pairs, len(good), len(bad))
    return np.resize(good, size), np.random.default_rng(0).permutation(np.resize(bad, size))


def labelled_features(texts: DataFrame) -> DataFrame:
    """(key, good, features) for each row of (key, good, text)."""
    def features(batches):
        for batch in batches:
            first = 0
            for part in hashing.steps(batch["text"], STEP):
                rows = [row.tobytes() for row in text_features(part).astype(np.float32)]
                known = [batch[name].slice(first, len(part)) for name in ("key", "good")]
                yield pa.RecordBatch.from_arrays([*known, pa.array(rows, pa.binary())], names=["key", "good", "features"])
                first += len(part)

    return texts.mapInArrow(features, "key long, good boolean, features binary")


def mean_weights(texts: DataFrame, count: dict[bool, int], settings: QualitySettings) -> np.ndarray:
    """The mean of the weights that each group of the rows (key, good, text) gives.

    Rows are dealt to groups by their key.  Those of a rare kind go to several groups, so that all
    groups can compare.
    """
    groups = math.ceil(sum(count.values()) / settings.group)
    good, bad = (min(groups, math.ceil(groups * settings.least / count[kind])) for kind in (True, False))
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("good"), good - 1).otherwise(bad - 1)))

    def learn(table: pa.Table) -> pa.Table:
        # in a fixed order, so that every run learns the same
        table = table.sort_by([(name, "ascending") for name in ("key", "good", "features")])
        rows = np.frombuffer(b"".join(table["features"].to_pylist()), np.float32).reshape(-1, WIDTH)
        kind = table["good"].to_numpy()
        better, worse = np.flatnonzero(kind), np.flatnonzero(~kind)
        found = []
        if len(better) and len(worse):
            found = [learn_weights(rows, *covering_pairs(better, worse, settings.pairs), settings.penalty).tolist()]
        return pa.table({"group": table["group"][:len(found)], "weights": pa.array(found, pa.list_(pa.float64()))})

    dealt = labelled_features(texts).select("*", copy.alias("copy")).withColumn("group", (F.pmod("key", F.lit(groups)) + F.col("copy")) % groups)
    learnt = dealt.drop("copy").groupBy("group").applyInArrow(learn, "group long, weights array<double>").collect()
    return np.mean([row.weights for row in sorted(learnt)], axis=0)


def learn_quality(docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()) -> QualityModel:
    """Learn from all labelled documents (doc_id, quality).

    The cut lies at the quantile of their scores that is the share of worse ones.  Without documents of
    both kinds every text scores 0.5.
    """
    known = labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    count = {row.good: row["count"] for row in docs.select("doc_id").join(known, "doc_id").groupBy("good").count().collect()}
    if len(count) < 2:
        return QualityModel(np.zeros(WIDTH), 0.0, 0.5)
    # there may be as many labels as documents, too many to broadcast
    texts = docs.select("doc_id", "text").join(known.hint("merge"), "doc_id").select(F.xxhash64("doc_id").alias("key"), "good", "text")
    weights = mean_weights(texts, count, settings)
    # scored before the join, which then moves no texts
    raw = docs.select("doc_id", text_scores(F.col("text"), lambda rows: raw_scores(rows, weights)).alias("raw"))
    scores = materialize(raw.join(known, "doc_id").select(F.lit(0).alias("all"), "raw"), "quality_scores")
    cut = exact_quantiles(scores, ["all"], "raw", [count[False] / sum(count.values())]).first()
    return QualityModel(weights, cut["quantile"], settings.threshold)


def text_scores(text: Column, score: Callable[[np.ndarray], np.ndarray]) -> Column:
    """What ``score`` gives for the features of each text; null is empty."""
    @F.arrow_udf("double")
    def compute(texts: pa.Array) -> pa.Array:
        parts = [score(text_features(part)) for part in hashing.steps(texts, STEP)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return compute(F.coalesce(text, F.lit("")))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of each text; null is empty."""
    return text_scores(text, model.score)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, from the text alone; other columns are ignored."""
    return docs.select("doc_id", quality_score(F.col("text"), model).alias("score"))
