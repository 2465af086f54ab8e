"""Pack tokenized documents into as few training sequences of fixed length as possible.

Only the number of pieces of each length matters to a packing, and there are at most as many lengths
as a sequence has places.  So a packing is a short table of bins, each with the lengths in it and how
often it is used, whatever the number of documents.  Packings are bred by a grouping genetic algorithm:
a child takes well-filled bins of one parent as they are, then those bins of the other that need no piece
twice, and fits the displaced pieces in again.  Populations grow on islands, one task each, and
their best packings move on to the next island.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from perilscope.llm import hashing
from perilscope.session import materialize

#: How often a bin is used, and the lengths in it with their numbers: (count, ((length, times), ...)).
Bin = tuple[int, tuple[tuple[int, int], ...]]


@dataclass(frozen=True)
class PackingSettings:
    """Sequences have ``capacity`` tokens, each document ends with ``end_id``.

    On each of ``islands`` islands ``population`` packings breed for ``generations`` generations, then the
    best move on, at most ``epochs`` times; breeding ends as soon as no better packing can exist.
    """

    capacity: int = 2048
    end_id: int = 0
    islands: int = 6
    population: int = 8
    generations: int = 12
    epochs: int = 4
    rows_per_group: int = 20_000


# ---------------------------------------------------------------- tokens

#: Words that a worker remembers, and the longest of them; bytes of text encoded at a time.
REMEMBERED, LONGEST_REMEMBERED, STEP_BYTES = 1_000_000, 100, 1 << 20
SPACE = re.compile(rb"[ \t-\r]")
#: Set between words that are encoded together; always a token of its own.
BETWEEN = b"\x01"
#: Marks that are always cut off from a letter before them.
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'")


def core_of(word: bytes) -> bytes:
    """The word without the marks at its end, if they are tokens of their own."""
    core = word.rstrip(MARKS)
    return core if core and core.decode()[-1].isalpha() else word


class WordEncoder:
    """Token ids of texts, word by word: this tokenizer drops white space, so no token crosses it, and
    takes capitals for small letters."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.between = self.plain_ids(BETWEEN)[0]
        self.words: dict[bytes, bytes] = {}

    def plain_ids(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, new: list[bytes]) -> None:
        """Encode what is new in the new words."""
        cores = list(map(core_of, new))
        ends = [word[len(core):] for word, core in zip(new, cores)]
        self.encode_new(list(set().union(cores, filter(None, ends)).difference(self.words)))
        self.words.update((word, self.words[core] + self.words[end]) for word, core, end in zip(new, cores, ends) if end)

    def encode_new(self, words: list[bytes]) -> None:
        """Encode words together: one call is much cheaper than one for each."""
        alone = [w for w in words if BETWEEN in w]
        self.words.update((w, self.plain_ids(w).tobytes()) for w in alone)
        words = [w for w in words if BETWEEN not in w]
        ids = self.plain_ids((b" " + BETWEEN + b" ").join(words))
        ends = np.flatnonzero(ids == self.between).tolist()
        raw = ids.tobytes()
        self.words.update((w, raw[4 * a:4 * b]) for w, a, b in zip(words, [0, *(e + 1 for e in ends)], [*ends, len(ids)]))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.words) > REMEMBERED:
            self.words = {}
        split = [text.lower().split() for text in texts]
        new = list(set().union(*split).difference(self.words))
        if new:
            self.learn(new)
        ids = [b"".join(map(self.words.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                self.words.pop(word, None)
                self.words.pop(core_of(word), None)
        return ids

    def encode_long(self, text: bytes) -> bytes:
        """Ids of one text, encoded in steps that end with a word."""
        out, start = [], 0
        while start < len(text):
            space = SPACE.search(text, start + STEP_BYTES)
            end = space.start() if space else len(text)
            out += self.encode([text[start:end]])
            start = end
        return b"".join(out)


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> WordEncoder:
    """One encoder per worker process and vocabulary."""
    return WordEncoder(vocabulary)


def token_pieces(docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings(), ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) for every row of ``docs`` (doc_id, text).

    A document's ids, ended by ``end_id``, are cut only where they exceed a sequence: pieces of the whole
    capacity, the last one maybe shorter.  ``tokenizer_path`` is a tokenizer file of a few MB whose tokens
    never cross white space.  A null or empty text is ``end_id`` alone.  Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())]
    end = np.array([settings.end_id], "<u4").tobytes()
    width = 4 * settings.capacity

    def encode(batches):
        words = encoder(vocabulary.value)
        for batch in batches:
            first, doc_ids = 0, batch["doc_id"].to_pylist()
            for part in hashing.steps(batch["text"], STEP_BYTES):
                texts = [text or b"" for text in part.cast(pa.binary()).to_pylist()]
                found, rows = words.encode(texts) if len(texts) > 1 else [words.encode_long(texts[0])], []
                for doc_id, tokens in zip(doc_ids[first:first + len(texts)], found):
                    tokens = memoryview(tokens + end)
                    for piece, at in enumerate(range(0, len(tokens), width)):
                        own = tokens[at:at + width]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), bytes(own) if ids else None))
                yield as_batch(rows)
                first += len(texts)

    def as_batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], names=[name for name, _ in fields])

    found = docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
    return found if ids else found.drop("ids")


# ---------------------------------------------------------------- packings

class Packing:
    """Bins under construction, found by the room that is left in them."""

    def __init__(self, capacity: int):
        self.capacity, self.rooms, self.by_room = capacity, [], {}

    def add(self, count: int, items: tuple[tuple[int, int], ...], room: int) -> None:
        if count:
            if room not in self.by_room:
                insort(self.rooms, room)
                self.by_room[room] = []
            self.by_room[room].append((count, items))

    def fit(self, length: int, count: int) -> None:
        """Put each of ``count`` pieces where it leaves the least room; open new bins when none fits."""
        while count:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                room, bins, items = self.capacity, count, ()
            else:
                room = self.rooms[at]
                bins, items = self.by_room[room].pop()
                if not self.by_room[room]:
                    del self.by_room[room], self.rooms[at]
            times = min(room // length, count)
            full = min(bins, count // times)
            if items:
                self.add(bins - full, items, room)
            self.add(full, (*items, (length, times)), room - times * length)
            count -= full * times

    def bins(self) -> list[Bin]:
        """All bins, the fullest first."""
        return [b for room in self.rooms for b in self.by_room[room]]


def filled(items: tuple[tuple[int, int], ...]) -> int:
    return sum(length * times for length, times in items)


def worth(bins: list[Bin], capacity: int) -> tuple[int, float]:
    """Smaller is better: the number of sequences, then how evenly they are filled."""
    return sum(n for n, _ in bins), -sum(n * (filled(items) / capacity) ** 2 for n, items in bins)


def fewest_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below: pieces over half a sequence need one each, and
    smaller ones of at least k tokens only fit beside those that leave k places."""
    by_length = np.zeros(capacity + 1, np.int64)
    by_length[lengths] = counts
    number, tokens = (np.concatenate([[0], np.cumsum(x)]) for x in (by_length, by_length * np.arange(capacity + 1)))
    half, k = capacity // 2, np.arange(capacity // 2 + 1)
    large = number[-1] - number[half + 1]
    beside = number[capacity - k + 1] - number[half + 1]
    room = beside * capacity - (tokens[capacity - k + 1] - tokens[half + 1])
    small = np.maximum(0, tokens[half + 1] - tokens[k] - room)
    return int(large + np.max(-(-small // capacity)))


def first_packing(demand: dict[int, int], capacity: int, noise: float, rng: np.random.Generator) -> list[Bin]:
    """Best fit, longer pieces first, in an order more or less blurred."""
    packing = Packing(capacity)
    lengths = np.array(list(demand))
    for length in lengths[np.argsort(-lengths * (1 + noise * rng.random(len(lengths))))].tolist():
        packing.fit(length, demand[length])
    return packing.bins()


def refit(groups: Iterator[Bin], demand: dict[int, int], capacity: int) -> list[Bin]:
    """Take over whole bins while their pieces are still to be had, then fit in all others, longest first."""
    left, packing = dict(demand), Packing(capacity)
    for count, items in groups:
        count = min(count, *(left[length] // times for length, times in items))
        for length, times in items:
            left[length] -= count * times
        packing.add(count, items, capacity - filled(items))
    for length in sorted((n for n, count in left.items() if count), reverse=True):
        packing.fit(length, left[length])
    return packing.bins()


def crossed(a: list[Bin], b: list[Bin], demand: dict[int, int], capacity: int, rng: np.random.Generator) -> list[Bin]:
    """A child with some of the well-filled bins of ``b``, and of ``a`` what goes with them.

    The least filled bins of ``a`` are dissolved the most, as only their pieces can save a sequence."""
    taken = rng.random(len(b)) * np.linspace(1.5, 0, len(b)) > 0.5
    dissolved = rng.random(len(a)) < rng.uniform(0, 1.5) * np.linspace(0, 1, len(a)) ** 2
    return refit([*compress(b, taken), *compress(a, ~dissolved)], demand, capacity)


def evolve(packings: list[list[Bin]], demand: dict[int, int], fewest: int, settings: PackingSettings, seed: list[int]) -> list[list[Bin]]:
    """Breed packings for some generations; the best stay.  Starts from none with a new population."""
    rng, capacity = np.random.default_rng(seed), settings.capacity

    def rank(packing: list[Bin]) -> tuple[int, float]:
        return worth(packing, capacity)

    while len(packings) < settings.population:
        packings.append(first_packing(demand, capacity, 0.2 * len(packings), rng))
        if rank(packings[-1])[0] == fewest:
            return sorted(packings, key=rank)
    packings = sorted(packings, key=rank)[:settings.population]
    for _ in range(settings.generations):
        if rank(packings[0])[0] == fewest:
            break
        children = []
        for _ in range(settings.population // 2):
            a, b = (min(rng.integers(0, len(packings), 2)) for _ in "ab")  # the better of two
            children.append(crossed(packings[a], packings[b], demand, capacity, rng))
        packings = sorted([*packings, *children], key=rank)[:settings.population]
    return packings


BINS = "array<struct<count:long,items:array<struct<length:int,times:int>>>>"


def best_packing(spark, demand: dict[int, int], settings: PackingSettings = PackingSettings()) -> list[Bin]:
    """The best packing that the islands find for ``demand``, the number of pieces of each length.

    A packing has at most a few bins per length, so neither tasks nor driver hold more with more documents.
    """
    if not demand:
        return []
    fewest = fewest_sequences(np.array(list(demand)), np.array(list(demand.values())), settings.capacity)
    islands = spark.range(settings.islands).withColumnRenamed("id", "island")
    population = islands.select("island", F.lit(None).cast("long").alias("sequences"), F.lit(None).cast(BINS).alias("bins"), F.lit(False).alias("best"))
    kind = pa.list_(pa.struct([("count", pa.int64()), ("items", pa.list_(pa.struct([("length", pa.int32()), ("times", pa.int32())])))]))
    for epoch in range(settings.epochs):
        def breed(table: pa.Table) -> pa.Table:
            island = table["island"][0].as_py()
            known = [[(b["count"], tuple((i["length"], i["times"]) for i in b["items"])) for b in bins] for bins in table["bins"].to_pylist() if bins]
            found = evolve(known, demand, fewest, settings, [epoch, island])
            rows = [[{"count": n, "items": [{"length": a, "times": t} for a, t in items]} for n, items in bins] for bins in found]
            return pa.table({"island": pa.array([island] * len(found), pa.int64()), "sequences": pa.array([sum(n for n, _ in bins) for bins in found], pa.int64()),
                             "bins": pa.array(rows, kind), "best": pa.array([i == 0 for i in range(len(found))])})

        population = materialize(population.groupBy("island").applyInArrow(breed, f"island long, sequences long, bins {BINS}, best boolean"), "packings")
        if population.agg(F.min("sequences")).first()[0] == fewest:
            break
        moved = population.where("best").withColumn("island", (F.col("island") + 1) % settings.islands)
        population = population.unionByName(moved)
    best = population.orderBy("sequences", "island", F.desc("best")).select("bins").first()
    return [(b["count"], tuple((i["length"], i["times"]) for i in b["items"])) for b in best["bins"]]


# ---------------------------------------------------------------- places

class Places:
    """Where each piece goes, by its number among all pieces in order of length."""

    def __init__(self, demand: dict[int, int], bins: list[Bin]):
        ahead, first = {}, 0
        for length in sorted(demand):
            ahead[length] = first
            first += demand[length]
        rows, sequence = [], 0
        for count, items in bins:
            offset = 0
            for length, times in items:
                rows.append((ahead[length], sequence, times, offset, length))
                ahead[length] += count * times
                offset += length * times
            sequence += count
        self.first, self.sequence, self.times, self.offset, self.length = np.array(sorted(rows), np.int64).reshape(-1, 5).T

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence of each piece and its offset there."""
        row = np.searchsorted(self.first, numbers, "right") - 1
        bin_, place = np.divmod(numbers - self.first[row], self.times[row])
        return self.sequence[row] + bin_, self.offset[row] + place * self.length[row]


def numbered(pieces: DataFrame, rows_per_group: int) -> DataFrame:
    """Number all pieces from 0 in order of length, without gaps.

    Pieces of one length are numbered within hash groups, then shifted by the sizes of the groups before;
    only those sizes meet in one place.
    """
    groups = pieces.count() // rows_per_group + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").count()
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    shorter = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, -1)  # over one row per length
    lengths = sizes.groupBy("length").agg(F.sum("count").alias("n")).select("length", F.coalesce(F.sum("n").over(shorter), F.lit(0)).alias("_shorter"))
    shifts = (sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
              .join(F.broadcast(lengths), "length").select("length", "_group", (F.col("_before") + F.col("_shorter")).alias("_shift")))
    inside = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    return (dealt.withColumn("_number", F.row_number().over(inside) - 1).join(shifts, ["length", "_group"])
            .withColumn("number", F.col("_shift") + F.col("_number")).drop("_group", "_shift", "_number"))


def pack_pieces(pieces: DataFrame, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ids_crc32 and any others) with ``sequence_id`` and ``offset``.

    Every piece has a length from 1 to the capacity.  Within a sequence the pieces follow each other without
    a gap from offset 0.  Equal rows get places of their own.  ``pieces`` is read several times.
    """
    demand = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # one row per length
    places = Places(demand, best_packing(pieces.sparkSession, demand, settings))

    @F.arrow_udf("sequence_id long, offset long")
    def find(numbers: pa.Array) -> pa.Array:
        sequence, offset = places.find(numbers.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], names=["sequence_id", "offset"])

    return numbered(pieces, settings.rows_per_group).withColumn("_place", find("number")).select(*pieces.columns, "_place.*")


def pack_documents(docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings(), ids: bool = True) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and give every piece its place in a sequence: the columns of
    :func:`token_pieces`, sequence_id and offset."""
    return pack_pieces(materialize(token_pieces(docs, tokenizer_path, settings, ids), "pieces"), settings)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the training sequences themselves, from packed pieces with their ids."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most the capacity
    joined = F.aggregate(pieces, F.lit(b""), lambda all_, piece: F.concat(all_, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
