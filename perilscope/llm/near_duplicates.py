"""Near-duplicate documents: groups that similar sets of word shingles connect.

Sets are compared only within MinHash buckets.  A bucket is not turned into pairs: each member is
linked to the bucket's center, the member that shares most buckets with others, so candidates
grow with the documents.  Members that turn out unlike their center are then compared with the
rest of their bucket, after a bound on the sets' difference has ruled out most of it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.llm import hashing
from perilscope.llm.components import connected_components
from perilscope.llm.shingles import one_permutation_bands, shingle_sets
from perilscope.session import materialize


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Sets of ``words``-word shingles are linked at ``percent`` % Jaccard similarity.

    With 32 bands of 4 rows, a pair at exactly 80 % is missed once in 20 million times.
    ``block`` members of a bucket are compared with as many others in one task.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 4
    block: int = 4096


#: Texts are turned into sets this many at a time; counts per set that bound two sets' difference.
SLICE, SKETCH = 256, 256


def sketch(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of 256 bins, up to 255."""
    return np.minimum(np.bincount((shingles >> np.uint64(20)).astype(np.int64) % SKETCH, minlength=SKETCH), 255).astype(np.uint8).tobytes()


def set_features(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """(doc_id, n_shingles, set_key, sketch, bands) of every document; empty sets have no key or bands."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.int64()),
                        ("sketch", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def features(batches):
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                rows = []
                for doc_id, own in zip(part["doc_id"].to_pylist(), shingle_sets(*hashing.text_bytes(part["text"]), settings.words)):
                    if len(own):
                        key = hashing.rolling(own, len(own)).view(np.int64)[0]
                        bands = one_permutation_bands(own, settings.bands, settings.rows).view(np.int64)
                        rows.append((doc_id, len(own), key, sketch(own), bands))
                    else:
                        rows.append((doc_id, 0, None, None, None))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        features, "doc_id long, n_shingles long, set_key long, sketch binary, bands array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the similarity."""
    def confirm(batches):
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                left, right = (shingle_sets(*hashing.text_bytes(part[c]), settings.words) for c in ("text_a", "text_b"))
                both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)])
                union = np.array([len(x) + len(y) for x, y in zip(left, right)]) - both
                yield part.select(["a", "b"]).filter(pa.array(100 * both >= settings.percent * union))

    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def dealt_members(members: DataFrame, block: int) -> DataFrame:
    """The rows of ``members`` (key, doc_id, away) for every task (key, x, y) that compares them.

    A bucket's members that are away from its center are dealt over blocks x, the others over further
    blocks, each of about ``block`` members.  A task holds two blocks and compares the away members of
    block x, the one with the smaller number, with those of y; ``within`` tells the one task that also
    compares them with each other.  Buckets without away members have no task.
    """
    counts = (members.groupBy("key").agg(F.count_if("away").alias("n_away"), F.count_if(~F.col("away")).alias("n_home"))
              .where("n_away > 0")
              .select("key", F.ceil(F.col("n_away") / block).cast("int").alias("aways"),
                      F.greatest(F.ceil(F.col("n_home") / block), F.lit(1)).cast("int").alias("homes")))
    own = F.when(F.col("away"), F.pmod(F.xxhash64("doc_id"), F.col("aways"))).otherwise(
        F.col("aways") + F.pmod(F.xxhash64("doc_id"), F.col("homes"))).cast("int")
    last = F.when(F.col("away"), F.col("aways") + F.col("homes")).otherwise(F.col("aways")) - 1
    met = members.join(counts, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    return (met.where("own != other").withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other"))
            .withColumn("within", F.col("y") == F.col("aways")).drop("aways", "homes", "other"))


def remaining_pairs(members: DataFrame, features: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Pairs within a bucket that are not yet connected and that the sets' sizes and sketches allow.

    ``members`` has (key, doc_id, center, label).  Members with another label than the center's are
    compared with all others of the bucket, two blocks at a time.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    p = settings.percent

    def compare(table: pa.Table) -> pa.Table:
        ids, labels, sizes, own = (table[c].to_numpy() for c in ("doc_id", "label", "n_shingles", "own"))
        first, within = own == table["x"][0].as_py(), table["within"][0].as_py()
        sketches = table["sketch"].combine_chunks()
        counts = np.array([np.frombuffer(s.as_py(), np.uint8) for s in sketches]).astype(np.int16)
        found = []
        for i in np.flatnonzero(first):
            other = np.flatnonzero((labels != labels[i]) & (~first | (within & (np.arange(len(ids)) > i))))
            least = np.abs(counts[other] - counts[i]).sum(axis=1)
            other = other[least * (100 + p) <= (sizes[other] + sizes[i]) * (100 - p)]
            found.append(np.stack([np.minimum(ids[other], ids[i]), np.maximum(ids[other], ids[i])]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table([a, b], schema=schema)

    centers = members.where("doc_id = center").select("key", F.col("label").alias("home"))
    rows = members.join(centers, "key").withColumn("away", F.col("label") != F.col("home"))
    dealt = dealt_members(rows, settings.block).join(features.select("doc_id", "n_shingles", "sketch"), "doc_id")
    return dealt.groupBy("key", "x", "y").applyInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links of similar sets lead to, ``kept`` is true for
    that document.  Words are separated by ASCII white space; a text with fewer words than a shingle
    has one shingle, its whole sequence.  A null text or one without words has an empty set, which
    is linked with nothing.  Repeated doc_ids count as one document.  Other columns are ignored.
    """
    features = materialize(set_features(docs, settings), "sets")
    # equal sets are one from here on
    same = features.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first"))
    classes = materialize(features.select("doc_id", "set_key", "n_shingles")
                          .join(same, ["set_key", "n_shingles"], "left")
                          .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "classes")
    single = features.where("n_shingles > 0").join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    buckets = single.select("doc_id", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(buckets.join(shared, "key"), "members")
    texts = materialize(docs.select("doc_id", "text").join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "texts")

    # the member that most others share buckets with is the likeliest to be similar to all
    known = members.groupBy("doc_id").agg(F.sum("n").alias("popularity"))
    best = F.max(F.struct("popularity", (-F.col("doc_id")).alias("least")))
    centers = members.join(known, "doc_id").groupBy("key").agg((-best["least"]).alias("center"))
    members = materialize(members.join(centers, "key").select("key", "doc_id", "center"), "members")
    stars = members.where("doc_id != center").select(F.least("doc_id", "center").alias("a"), F.greatest("doc_id", "center").alias("b"))
    links = materialize(confirmed(stars.distinct(), texts, settings), "links")

    labels = connected_components(links)
    labelled = (members.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                .withColumn("label", F.coalesce("label", "doc_id")))
    rest = materialize(remaining_pairs(labelled, single, settings), "rest")
    found = materialize(confirmed(rest, texts, settings), "links")
    if not found.isEmpty():
        labels = connected_components(links.union(found))

    placed = classes.join(labels.withColumnRenamed("id", "first"), "first", "left").withColumn("label", F.coalesce("label", "first"))
    smallest = placed.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return (placed.join(smallest, "label")
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))
