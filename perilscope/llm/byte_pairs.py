"""Byte-level BPE: encode texts into token ids and decode them again.

Tokens are laid over a text from the longest match on, stepping back where two neighbours would
not stand side by side in the merge order's own result.  Whether they would is worked out once per
pair and remembered, so the exact ids come out in time linear in the text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: White space as Unicode defines it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it, or white space; what is inside one never depends on its neighbours.
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
#: The vocabulary's own split of a text into parts that are encoded separately.
SPLIT = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
         rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Characters handled at a time, remembered words and token pairs, and bytes of output in a batch.
BLOCK_CHARS, REMEMBERED, BATCH_BYTES = 1 << 20, 500_000, 8 << 20


class Encoder:
    """Token ids of texts under a rank file's content (base64 token and rank on each line)."""

    def __init__(self, vocabulary: bytes, split: str = SPLIT):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines()) if b}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(split)
        self.matches = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.matches.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matches.make_automaton()
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}  # those in use move to the newer ones
        self.pairs: dict[tuple[int, int], bool] = {}

    def merged(self, part: bytes) -> list[int]:
        """Ids by the definition: join the neighbours of lowest rank until none can be joined."""
        pieces = [part[i:i + 1] for i in range(len(part))]
        while len(pieces) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(pieces, pieces[1:])))
            if rank == len(self.ranks):
                break
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
        return [self.ranks[p] for p in pieces]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens' bytes, encoded alone, give just these two tokens."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
            self.pairs[left, right] = known
        return known

    def encode_part(self, part: bytes) -> list[int]:
        """Ids of one part of the split."""
        whole = self.ranks.get(part)
        if whole is not None:
            return [whole]
        options: list[list[tuple[int, int]]] = [[] for _ in part]
        for end, (rank, length) in self.matches.iter(part.decode("latin-1")):
            options[end + 1 - length].append((rank, length))  # longer ones later
        ids: list[int] = []
        at, ends, dead = 0, [], bytearray(len(part) + 1)
        while at < len(part):
            while options[at]:
                rank, length = options[at].pop()
                if not dead[at + length] and (not ids or self.compatible(ids[-1], rank)):
                    ids.append(rank)
                    ends.append(at)
                    at += length
                    break
            else:  # no token fits after this prefix, whose ids are the only ones it can have
                dead[at] = 1
                ids.pop()
                at = ends.pop()
        return ids

    def encode_word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            found = self.older_words.get(word)
            if found is None:
                ids = [i for part in self.split.findall(word) for i in self.encode_part(part.encode())]
                found = np.array(ids, "<u4").tobytes()
            if len(word) < 100:
                if len(self.words) >= REMEMBERED:
                    self.older_words, self.words = self.words, {}
                self.words[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join([b"".join(map(self.encode_word, CHUNKS.findall(block))) for block in blocks(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def blocks(text: str) -> Iterator[str]:
    """The text in blocks that end where a word ends."""
    start, edge = 0, re.compile(f"(?<=[^{SPACE}])[{SPACE}]")
    while len(text) - start > BLOCK_CHARS:
        end = edge.search(text, start + BLOCK_CHARS)
        if end is None:
            break
        yield text[start:end.start()]
        start = end.start()
    yield text[start:]


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(vocabulary)


def encode_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs`` (doc_id, text).

    ``vocabulary_path`` is a rank file of at most a few MB, read once and sent to every task.
    ``ids`` are little-endian unsigned 32-bit integers, without special tokens: their strings in a
    text are ordinary text.  ``decoded`` is what the ids stand for.  A null text is empty and has
    no ids.  Other columns are ignored; equal rows give equal rows.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])

    def encode(batches):
        bpe = encoder(vocabulary.value)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = bpe.encode(text.as_py() or "")
                rows.append({"doc_id": doc_id, "ids": ids, "decoded": bpe.decode(ids)})
                size += 2 * len(ids)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded binary")
