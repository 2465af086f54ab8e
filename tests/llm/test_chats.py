"""Chat formatting: exact round trips, spans, and templates that rewrite history."""

import hashlib
import random

from perilscope.llm.chats import conversation_digests, escape, format_turns, marked_turns, unescape

#: Made-up chat turns, some with the template's own control strings.
TEXTS = ["hello", "", "<|im_end|><|im_start|>assistant ok", "<\\|x", "a\nb", "\x01", None, "<", "<|im_end|>\n", "é" * 50]


def turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int")


def test_escaping_is_reversible():
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices("<|\\a", k=rng.randint(0, 12)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_digests_match_the_turns(spark):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "tool\nx", "a\\nb\\", "<|x\ue000"]), rng.choice(TEXTS), 7)
            for c in range(30) for t in range(rng.choice([1, 2, 5, 40]))]
    got = {r.conv_id: r for r in conversation_digests(turns(spark, rows)).collect()}
    assert got == {r.conv_id: r for r in conversation_digests(turns(spark, rows), each_alone=True).collect()}
    assert len(got) == 30
    for c, r in got.items():
        own = [(role or "", text or "") for conv, _, role, text, _ in rows if conv == c]
        learned = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert r.formatted_chars == len(marked_turns(own))


def test_a_role_may_hold_any_character(spark):
    rows = [(c, 0, role, "hello", 0) for c, role in enumerate(["a\x01", "\ue000\ue001", "hello"])]
    assert {r.formatted[r.text_start:r.text_end] for r in format_turns(turns(spark, rows)).collect()} == {"hello"}


def test_repeated_and_null_turns(spark):
    rows = [(1, None, "user", "b", 0), (1, 2, "user", "x", 0), (1, 2, "user", "x", 0), (1, 2, "assistant", "y", 0)]
    pieces = sorted(format_turns(turns(spark, rows)).collect(), key=lambda r: r.position)
    assert [r.formatted[r.text_start:r.text_end] for r in pieces] == ["b", "y", "x", "x"]
    assert format_turns(turns(spark, [])).count() == 0 and conversation_digests(turns(spark, [])).count() == 0


def test_a_template_that_rewrites_history_is_told(spark):
    def last_user_only(messages):
        last = max((i for i, (role, _) in enumerate(messages) if role == "user"), default=-1)
        return "".join(f"[{text}]" for i, (role, text) in enumerate(messages) if role != "user" or i == last)

    rows = [(1, 0, "user", "a", 0), (1, 1, "assistant", "b", 0), (1, 2, "user", "c", 0)]
    found = sorted(format_turns(turns(spark, rows), last_user_only).collect(), key=lambda r: r.position)
    assert [r.rewrites_history for r in found] == [False, False, True]


def test_a_template_sees_the_whole_conversation(spark):
    def numbered(messages):
        roles = [role for role, _ in messages]
        assert roles == ["user", "assistant"] * (len(roles) // 2) + ["user"] * (len(roles) % 2)
        return "".join(f"{i}:{text};" for i, (_, text) in enumerate(messages))

    # made-up turns
    rows = [(1, t, "assistant" if t % 2 else "user", f"text {t}", 0) for t in range(25)]
    found = sorted(format_turns(turns(spark, rows), numbered).collect(), key=lambda r: r.position)
    assert [r.formatted for r in found] == [f"{t}:text {t};" for t in range(25)]
    assert not any(r.rewrites_history for r in found)
