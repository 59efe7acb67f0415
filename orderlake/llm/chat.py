"""Chat transcripts as training text with a loss mask.

A template declares which role may follow which and whose words are learned. A
state machine reads each conversation turn by turn and emits segments of text:
the turn's opening mark, its words and its closing mark. What looks like a mark
inside a text is escaped, so that the output can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARK = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|([^|]*)\|>\n(.*)<\|\|>\n", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Allowed next roles by role (``None``: at the start), and the roles whose words are learned."""

    follows: dict[str | None, tuple[str, ...]] = field(
        default_factory=lambda: {
            None: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    learned: tuple[str, ...] = ("assistant",)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn's pieces of text, each with its loss flag."""
        name = role.replace("\\", "\\\\").replace("|", "\\p")
        return [(f"<|{name}|>\n", False), (_MARK.sub(r"<\\\1|", text), role in self.learned), ("<||>\n", False)]


def read_turn(turn: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    name, text = _TURN.fullmatch(turn).groups()
    return re.sub(r"\\(.)", lambda m: "|" if m[1] == "p" else m[1], name), read_text(text)


def read_text(segment: str) -> str:
    """A text segment without its escapes."""
    return _ESCAPED.sub(r"<\1|", segment)


def format_conversations(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``text`` into segments.

    Returns ``conv_id``, ``turn_no`` (from 0), ``segment``, ``text``, ``loss`` and
    ``in_order``, whether the template allows the role at this place. Turns out
    of order are formatted all the same. Turns go by ``turn``, null first, then
    by role and text. Null roles and texts are empty; a null ``conv_id`` is one
    conversation. A conversation's segments stay together and in order within
    one partition. It is read as a stream, however many turns it has. No rows
    give no segments.
    """
    # ids travel as text: pandas would turn long ones beside a null into rounded numbers
    schema = "conv_id string, turn_no long, segment int, text string, loss boolean, in_order boolean"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, at = object(), None, 0
        for batch in batches:
            out = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if conv_id != current:
                    current, state, at = conv_id, None, 0
                in_order = role in template.follows.get(state, ())
                out += [(conv_id, at, i, t, loss, in_order) for i, (t, loss) in enumerate(template.segments(role, text))]
                state, at = role, at + 1
            yield pd.DataFrame(out, columns=["conv_id", "turn_no", "segment", "text", "loss", "in_order"])

    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    return (
        rows.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", text("role"), text("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .drop("turn")
        .mapInPandas(run, schema)
        .withColumn("conv_id", F.col("conv_id").cast("long"))
    )


def read_back(segments: DataFrame) -> DataFrame:
    """Digests of what ``format_conversations`` wrote, as read back from it.

    Returns per conversation ``n_turns``, ``turns_sha256`` (role and text of each
    turn, a line end after both), ``loss_chars`` and ``loss_sha256`` of the text
    under the loss mask, ``formatted_chars`` and ``valid`` (all turns in order).
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
    schema = "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        started, current = False, None
        for batch in batches:
            done = []
            for conv_id, segment, text, loss, in_order in zip(batch["conv_id"], batch["segment"], batch["text"], batch["loss"], batch["in_order"]):
                if not started or conv_id != current:
                    if started:
                        done.append((current, n, turns.hexdigest(), learned, lost.hexdigest(), chars, valid))
                    started, current, turn = True, conv_id, ""
                    n, turns, learned, lost, chars, valid = 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True
                turn, chars, valid = turn + text, chars + len(text), valid and in_order
                if loss:
                    learned += len(read_text(text))
                    lost.update(read_text(text).encode())
                if segment == 2:
                    turns.update("{}\n{}\n".format(*read_turn(turn)).encode())
                    n, turn = n + 1, ""
            yield pd.DataFrame(done, columns=names)
        if started:
            yield pd.DataFrame([(current, n, turns.hexdigest(), learned, lost.hexdigest(), chars, valid)], columns=names)

    as_text = segments.withColumn("conv_id", F.col("conv_id").cast("string"))
    return as_text.mapInPandas(run, schema).withColumn("conv_id", F.col("conv_id").cast("long"))
