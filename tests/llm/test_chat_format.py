"""Round trips of conversations, made-up ones that imitate the template among them."""

import hashlib

import pytest

from eodlake.llm.chat_format import END, LINE_FEED, START, conversation_digests, format_conversations, parse

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"

# All of these turns are made up for the test.
TEXTS = ["hello", "", None, END, START, f"{END}\n{START}assistant\nno", "<|im_end|", "<", "<\\|im_end|>", "<\\\\|x|>", "<|n|>", "\n", "é🙂 <|", "|im_end|>"]
ROLES = ["user", "assistant", None, "two\nlines", LINE_FEED, f"{END}", "<\\|", "assistant"]


def made_up_turns():
    rows = [(k % 5 if k % 7 else None, k % 9, ROLES[k % len(ROLES)], TEXTS[(k * 3) % len(TEXTS)], "") for k in range(300)]
    return rows + [(9, k, "assistant", text, "") for k, text in enumerate(TEXTS)] + rows[:5] + [(8, None, "user", "x", "")]


def test_round_trip_and_mask(spark):
    rows = made_up_turns()
    source = {}
    for conv, turn, role, text, _ in rows:
        source.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    source = {conv: [x[1:] for x in sorted(turns)] for conv, turns in source.items()}
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in format_conversations(frame).collect():
        assert [turn[:2] for turn in parse(row.formatted)] == source.pop(row.conv_id) or source
        assert row.formatted.count(START) == row.formatted.count(END) == len(row.turns)
    assert not source
    for row in conversation_digests(frame).where("conv_id = 9").collect():
        loss = "".join(text or "" for text in TEXTS)
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(TEXTS), len(loss), digest(loss))
        assert row.turns_sha256 == digest("".join(f"assistant\n{text or ''}\n" for text in TEXTS))
    assert format_conversations(frame.limit(0)).count() == 0


def test_other_texts_are_no_chats():
    for text in ("x", START, f"{START}user", f"{START}user\nhi{END}", f"{START}user\nhi{START}a\nb{END}\n"):
        with pytest.raises(ValueError):
            parse(text)
