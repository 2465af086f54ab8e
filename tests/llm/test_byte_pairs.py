"""Token ids against the merge order itself, and exact round trips."""

import os
import random

import pytest
import tiktoken

from perilscope.llm.byte_pairs import SPLIT, blocks, encode_texts, encoder

ODD = ["", " ", "  a", "a  ", " \n\n x", "it's 12 o'clock!!", "naïve  日本語 　x", "x" * 3000, "be " * 500, "\x1c a\x1f b",
       "<|endoftext|>", "\r\n\t tab", "ab" * 999, "👩‍👩‍👧 é", "a b \x85 c", "don't 'S 'll", "  " * 50, "1" * 77]


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_are_those_of_the_merge_order(spark, path):
    bpe = encoder(open(path, "rb").read())
    other = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("abcdehilnorst éñ  '\n.,1|<>", k=rng.randint(1, 300))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, None])], "doc_id long, text string, ids int")
    rows = {r.doc_id: r for r in encode_texts(docs, path).collect()}
    assert len(rows) == len(texts) + 1 and rows[len(texts)].ids == b""
    for i, text in enumerate(texts):
        ids = [int.from_bytes(rows[i].ids[k:k + 4], "little") for k in range(0, len(rows[i].ids), 4)]
        assert ids == other.encode_ordinary(text), text
        assert rows[i].decoded.decode() == text


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr("perilscope.llm.byte_pairs.BLOCK_CHARS", 10)
    text = "one  two \n three " * 20 + "x" * 50
    assert "".join(blocks(text)) == text and len(list(blocks(text))) > 10
    assert all(not b[-1].isspace() for b in blocks(text))


def test_empty_table(spark, path):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
