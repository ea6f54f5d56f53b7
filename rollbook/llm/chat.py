"""Format conversations as training text with a loss mask.

A finite-state machine over roles checks the order of turns. A declarative
template turns each turn into segments (text, loss), and the segments joined
together are the formatted conversation. The template's control strings are
escaped inside texts, so that the conversation can be read back exactly.

Turns are ordered by turn, then role, then text. A null text or role counts
as empty. A conversation out of order is formatted as well; `valid` is false.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written and which roles may follow which.

    A turn is `opened`, its role, `named`, its text and `closed`. These marks
    begin with `<` or `>` and go on with anything but a backslash; inside texts
    a backslash follows each of these two characters, so no text holds a mark.
    """

    opened: str = "<turn "
    named: str = ">\n"
    closed: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    #: State (the role before, or `start`): roles that may follow, `end` for the end.
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "end"),
    })


CHAT = Template()


def _escape(text: Column) -> Column:
    """Double each backslash and put one after each `<` and `>`: no mark survives."""
    return F.regexp_replace(text, r"([<>\\])", r"$1\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<>\\])\\", "$1")


def _in_order(roles: Column, template: Template) -> Column:
    """Whether the machine accepts the roles; a step it has no rule for ends in no state."""
    steps = {f"{state}>{role}": role for state, nexts in template.order.items() for role in nexts}
    table = F.create_map(*[F.lit(x) for step in steps.items() for x in step])
    state = F.aggregate(
        F.concat(roles, F.array(F.lit("end"))), F.lit("start"), lambda s, role: F.try_element_at(table, F.concat(s, F.lit(">"), role))
    )
    return F.coalesce(state == "end", F.lit(False))


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row for each conversation of `turns` (conv_id, turn, role, text).

    Returns conv_id, valid, segments array<struct<text, loss>> and formatted,
    the segments' texts joined.
    """
    clean = turns.select(
        turns["conv_id"].alias("conv_id"), turns["turn"].alias("turn"),
        F.coalesce(turns["role"], F.lit("")).alias("role"), F.coalesce(turns["text"], F.lit("")).alias("text"),
    )
    ordered = clean.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.opened), _escape(t["role"]), F.lit(template.named)), F.lit(False)),
        segment(_escape(t["text"]), t["role"].isin(*template.loss_roles)),
        segment(F.lit(template.closed), F.lit(False)),
    )))
    written = ordered.select("conv_id", _in_order(F.col("turns.role"), template).alias("valid"), segments.alias("segments"))
    return written.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The turns of a formatted conversation: array<struct<role, text>>."""
    pieces = F.filter(F.split(formatted, "\\Q" + template.closed + "\\E"), lambda p: p != "")
    opened, named = len(template.opened), len(template.named)

    def turn(piece: Column) -> Column:
        at = F.locate(template.named, piece)
        role = F.substring(piece, F.lit(opened + 1), at - (opened + 1))
        text = F.substring(piece, at + named, F.char_length(piece))
        return F.struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    return F.transform(pieces, turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return _unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def conversation_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Digests of each conversation as read back from its formatted text and loss mask."""
    written = format_conversations(turns, template)
    read = written.select("conv_id", "valid", "formatted", read_turns(F.col("formatted"), template).alias("turns"), loss_text(F.col("segments")).alias("loss"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"), "valid",
    )
