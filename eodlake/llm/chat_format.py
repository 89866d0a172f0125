"""Conversations as training text that can be parsed back, with a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LINE_FEED = "<|n|>"

_MARK = re.compile(f"{re.escape(START)}|{re.escape(END)}")

# An escaped control string has a backslash more after its first character.
_PLAIN, ESCAPED = re.compile(r"<(\\*)\|"), r"<\\(\\*)\|"
_ESCAPED = re.compile(ESCAPED)

TURNS = "array<struct<role: string, text: string, begin: int, end: int>>"


class Turn(NamedTuple):
    """A turn as it was meant, and where its text stands in the formatted conversation."""

    role: str
    text: str
    begin: int
    end: int


def parse(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation; ``ValueError`` if it doesn't follow the template."""
    turns, place = [], 0
    while place < len(formatted):
        head = place + len(START)
        mark = _MARK.search(formatted, head)
        line = formatted.find("\n", head, mark.start()) if mark else -1
        if not formatted.startswith(START, place) or line < 0 or mark[0] != END or formatted[mark.end() : mark.end() + 1] != "\n":
            raise ValueError(f"no turn at character {place}")
        role = _ESCAPED.sub(r"<\1|", formatted[head:line].replace(LINE_FEED, "\n"))
        turns.append(Turn(role, _ESCAPED.sub(r"<\1|", formatted[line + 1 : mark.start()]), line + 1, mark.start()))
        place = mark.end() + 1
    return turns


def format_turn(role: str, text: str) -> str:
    """A turn in the template, escaped if it would be read back differently as it is."""
    plain = f"{START}{role}\n{text}{END}\n"
    try:
        if [turn[:2] for turn in parse(plain)] == [(role, text)]:
            return plain
    except ValueError:
        pass
    role, text = (_PLAIN.sub(r"<\\\1|", x) for x in (role, text))
    return f"{START}{role.replace('\n', LINE_FEED)}\n{text}{END}\n"


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One training text per conversation: ``conv_id``, ``formatted`` and ``turns``.

    ``formatted`` marks every turn; a turn whose role or text would be misread, such as one
    that holds the marks themselves, is escaped. Each conversation is parsed and compared
    with its source, so a job with any difference fails. ``turns`` is what the parser found:
    role, text and the place of the text in ``formatted``, in characters.

    Turns are put in the order of ``turn``, then of role and text where that repeats; repeated
    rows are all kept, and a null turn comes first. A null role or text is empty, and rows
    with a null id are one conversation. A conversation is one value of the result, so it
    must fit into a task; turns are only gathered by conversation.
    """
    value = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    gathered = turns.groupBy(F.col(id_column).alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(turn_column).alias("turn"), value(role_column).alias("role"), value(text_column).alias("text")))).alias("source")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, found = [], []
            for source in batch["source"]:
                source = [(turn["role"].as_py(), turn["text"].as_py()) for turn in source]
                formatted.append("".join(format_turn(*turn) for turn in source))
                found.append([turn._asdict() for turn in parse(formatted[-1])])
                if [(turn["role"], turn["text"]) for turn in found[-1]] != source:
                    raise ValueError("a formatted conversation differs from its source")
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string()), ("begin", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([batch["conv_id"], pa.array(formatted, pa.string()), pa.array(found, kind)], ["conv_id", "formatted", "turns"])

    return gathered.mapInArrow(run, f"conv_id {gathered.schema['conv_id'].dataType.simpleString()}, formatted string, turns {TURNS}")


def conversation_digests(turns: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """What can be read back from the formatted conversations: all turns, and the text under the loss mask.

    The mask covers the texts of ``learnt_role`` as they stand in the formatted conversation.
    """
    masked = F.transform(
        F.filter("turns", lambda turn: turn["role"] == learnt_role),
        lambda turn: F.regexp_replace(F.substring(F.col("formatted"), turn["begin"] + 1, turn["end"] - turn["begin"]), ESCAPED, r"<$1|"),
    )
    whole = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return format_conversations(turns).withColumn("loss", F.array_join(masked, "")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(whole, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
