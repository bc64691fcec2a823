"""Conversations as training text: a template writes the turns, and a state machine checks their order.

A template names the strings around each turn, the roles whose texts are learned, and which role may follow
in which state.  The result is a list of segments, each with a flag that says whether the loss counts it.
Control strings begin with ``<|``.  Where a role or text has such characters itself they are escaped, so nothing
that a user writes can open or close a turn, and the turns can be read back from the formatted text.

Everything is a DataFrame expression.  A conversation becomes one row, so its text must fit in one value.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``moves`` gives for each state the roles that may speak and the state each leads to."""
    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    moves: Mapping[str, Mapping[str, str]] = field(default_factory=lambda: {
        "start": {"system": "instructed", "user": "asked"}, "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"}, "answered": {"user": "asked"}})
    first: str = "start"
    final: tuple[str, ...] = ("answered",)


CHAT = Template()
#: Stands for a line break within a role, as a role ends with its line.
LINE_BREAK = "<|line|>"


def escaped(text: Column) -> Column:
    """``text`` with one backslash more between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def first_fault(roles: Column, template: Template = CHAT) -> Column:
    """Number (from 1) of the first turn that the template doesn't allow where it stands.

    One more than there are turns if all are allowed but the conversation may not end there; NULL if it is valid.
    """
    steps = [(F.lit(f"{state} {role}"), F.lit(to)) for state, follow in template.moves.items() for role, to in follow.items()]
    moves = F.create_map(*[x for step in steps for x in step])
    start = F.struct(F.lit(template.first).alias("state"), F.lit(1).alias("turn"))

    def move(at: Column, role: Column) -> Column:
        # a missing move leaves the machine without a state and the count where it stopped
        state = F.try_element_at(moves, F.concat(at["state"], F.lit(" "), role))
        return F.struct(state.alias("state"), (at["turn"] + state.isNotNull().cast("int")).alias("turn"))

    end = F.aggregate(roles, start, move)
    return F.when(~F.coalesce(end["state"].isin(*template.final), F.lit(False)), end["turn"])


def segments(turns: Column, template: Template = CHAT) -> Column:
    """Array of (text, loss) for an array of turns with ``role`` and ``text``."""
    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(turn: Column) -> Column:
        role = F.replace(escaped(turn["role"]), F.lit("\n"), F.lit(LINE_BREAK))
        return F.array(piece(F.concat(F.lit(template.opening), role, F.lit("\n")), F.lit(False)),
                       piece(escaped(turn["text"]), turn["role"].isin(*template.learned)),
                       piece(F.lit(template.closing), F.lit(False)))

    return F.flatten(F.transform(turns, written))


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The turns (array of ``role``, ``text``) that a formatted text was made from."""
    blocks = F.split(formatted, rf"\Q{template.closing}\E")  # what follows the last turn is empty
    start = len(template.opening) + 1

    def read(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        return F.struct(unescaped(F.replace(F.substr(role, F.lit(start)), F.lit(LINE_BREAK), F.lit("\n"))).alias("role"),
                        unescaped(F.substr(block, F.length(role) + 2)).alias("text"))

    return F.transform(F.slice(blocks, 1, F.size(blocks) - 1), read)


def learned_text(parts: Column) -> Column:
    """The unescaped text of all segments that the loss counts, with nothing between them."""
    return F.array_join(F.transform(F.filter(parts, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def format_conversations(turns: DataFrame, template: Template = CHAT, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``id``, ``segments`` (text, loss) and ``first_fault`` of every conversation, one row each.

    Turns are ordered by ``turn_col`` (null first), then role and text; repeated rows are turns too.  Null roles and
    texts count as empty.  A conversation that breaks the order of turns is formatted all the same, so that callers
    decide what to do with it.  An empty table gives no rows.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    held = turns.groupBy(F.col(conv_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return held.select("id", segments(F.col("turns"), template).alias("segments"),
                       first_fault(F.col("turns.role"), template).alias("first_fault"))
