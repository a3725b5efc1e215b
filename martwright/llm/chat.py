"""Chat conversations as one training text, with a loss flag for each segment.

A ``Template`` declares which role may follow which, and which roles are
learned. A finite-state machine walks over the turns and emits text segments;
only the texts of learned roles carry the loss flag. Turns are framed by
markers that begin with ``<|``; any such start inside a role or text gets a
backslash, which reading back removes again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
SEGMENTS = "array<struct<text: string, loss: boolean>>"


class Template(NamedTuple):
    follows: dict[str, tuple[str, ...]]  # the roles that may come after each role; "" is the start
    learned: tuple[str, ...]


CHAT = Template(
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    learned=("assistant",),
)


def escape(text: str) -> str:
    """Put one more backslash between ``<`` and ``|`` wherever they could start a marker."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]], template: Template) -> tuple[list[tuple[str, bool]], int | None]:
    """Segments with their loss flags, and the number of the first turn out of order, if any."""
    state, wrong, segments = "", None, []
    for number, (role, text) in enumerate(turns):
        if role not in template.follows.get(state, ()) and wrong is None:
            wrong = number
        segments += [(f"{START}{escape(role)}{TEXT}", False), (escape(text), role in template.learned), (END, False)]
        state = role
    return segments, wrong


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that a formatted text was made from."""
    turns = (turn.split(TEXT) for turn in formatted.replace(START, "").split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


def format_conversations(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """``conv_id, formatted, segments, wrong_turn``, one row per ``conv_id``.

    Turns are ordered by ``turn``, then role and text; null roles and texts are
    empty. Conversations whose order breaks the template are formatted all the
    same, and ``wrong_turn`` gives the first offending place, counted from 0.
    A conversation is one text, so it must fit into a task's memory.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv, turns in zip(batch["conv_id"], batch["turns"], strict=True):
                segments, wrong = format_turns([(t["role"], t["text"]) for t in turns], template)
                rows.append((conv, "".join(s for s, _ in segments), [{"text": s, "loss": f} for s, f in segments], wrong))
            made = pd.DataFrame(rows, columns=["conv_id", "formatted", "segments", "wrong_turn"])
            yield made.astype({"conv_id": "Int64", "wrong_turn": "Int64"})

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        conversations.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .mapInPandas(run, f"conv_id bigint, formatted string, segments {SEGMENTS}, wrong_turn int")
    )


def _summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv, formatted, segments in zip(batch["conv_id"], batch["formatted"], batch["segments"], strict=True):
            turns = read_turns(formatted)
            learned = "".join(unescape(s["text"]) for s in segments if s["loss"])
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((conv, len(turns), _hex(said), len(learned), _hex(learned), len(formatted)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})


def _hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def summarise(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, learned text and length of each, with digests."""
    return formatted.select("conv_id", "formatted", "segments").mapInPandas(
        _summary,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
