"""Formatting conversations for training from a declarative template.

A finite-state machine over roles says whether turns come in an order that the
template allows. The text is emitted in segments, each flagged as counting
for the loss or not, and can be read back turn by turn: control strings inside
roles and texts are escaped, and the escape can be undone exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Markers, the turn order and the roles to learn from."""

    open: str = "<|start|>"
    body: str = "<|text|>"
    close: str = "<|end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    #: From a role (or ``begin``) to the roles that may follow.
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "begin": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)
    #: Strings that must not appear in a role or text: the markers' start, and
    #: marks that tokenizers turn into control ids.
    guarded: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]")


def _gaps(template: Template) -> list[str]:
    """After a guarded string's first character, ahead of backslashes and its other characters."""
    return [rf"(?<={re.escape(g[0])})%s(?=\\*{re.escape(g[1:])})" for g in template.guarded]


def escape(text: Column, template: Template) -> Column:
    """Break up guarded strings with a backslash; one already broken gets another backslash."""
    return F.regexp_replace(text, "|".join(g % "" for g in _gaps(template)), r"\\")


def unescape(text: Column, template: Template) -> Column:
    """Undo ``escape``: take one backslash out of each broken string."""
    return F.regexp_replace(text, "|".join(g % r"\\" for g in _gaps(template)), "")


def format_conversations(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation from rows with conv_id, turn, role and text.

    ``segments`` holds the text in order with a ``loss`` flag each, ``formatted``
    the whole text, ``in_order`` whether the roles follow the template. Turns are
    ordered by turn (null first), then role, then text; a null role or text is
    empty, and rows without a conv_id form one conversation. Conversations out of
    order are formatted all the same, for the caller to keep or drop.
    """
    moves = F.create_map(*[F.lit(x) for state, roles in template.order.items()
                           for role in roles for x in (f"{state} {role}", role)])
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    ended = F.aggregate("turns", F.lit("begin"), lambda state, t: F.coalesce(
        F.try_element_at(moves, F.concat_ws(" ", state, t["role"])), F.lit("out of order")))

    def emitted(t: Column) -> Column:
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            segment(F.concat(F.lit(template.open), escape(t["role"], template), F.lit(template.body)),
                    F.lit(False)),
            segment(escape(t["text"], template), t["role"].isin(*template.learned)),
            segment(F.lit(template.close), F.lit(False)))

    return turns.select(
        "conv_id", ended.isin(*template.final).alias("in_order"),
        F.flatten(F.transform("turns", emitted)).alias("segments"),
    ).withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (role, text) of a formatted conversation, exactly as they went in."""
    ended = F.split(formatted, re.escape(template.close), -1)

    def parts(turn: Column) -> Column:
        head = F.substring_index(turn, template.body, 1)
        return F.struct(
            unescape(F.substr(head, F.lit(len(template.open) + 1)), template).alias("role"),
            unescape(F.substr(turn, F.length(head) + len(template.body) + 1), template).alias("text"))

    return F.transform(F.slice(ended, 1, F.size(ended) - 1), parts)


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text that counts for the loss, unescaped, in order and with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"], template)), "")
