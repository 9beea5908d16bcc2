"""Chat formatting: a state machine over roles and a declarative template.

One row a conversation comes out: its text segments in order, each with a flag
that says whether the training loss covers it, and whether the turns follow the
template's order. All of it is DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, the roles under the loss and the allowed order of roles.

    `order` maps a state to the roles that may follow; a role is the next state. The first state is "", and a
    conversation may end in one of `last`. Marks must begin with "<|", which never occurs in an escaped text.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    last: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not (self.turn_start.startswith("<|") and self.turn_end.startswith("<|")):
            raise ValueError("marks must begin with <|")


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    r"""Puts one more backslash between < and |, so that no mark can occur in a text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_out(role: Column) -> Column:
    r"""A role ends at a line end, so line ends in its name are written \n and backslashes \s."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))


def _role_in(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\")))


def format_conversations(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """`conv_id`, `segments` (array of text and loss) and `valid_order` for each conversation.

    Turns are taken by turn, then role, then text; repeated rows stay. A null text or role is empty, and rows with a
    null conv_id form one conversation. Nothing is dropped: a wrong order only clears `valid_order`.
    """
    steps = F.create_map(*(F.lit(x) for state, roles in template.order.items() for r in roles for x in (f"{state}\n{r}", r)))

    def segments(t: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(template.turn_start), _role_out(t["role"]), F.lit("\n"))
        return F.array(
            part(head, F.lit(False)),
            part(escape(t["text"]), t["role"].isin(*template.loss_roles)),
            part(F.lit(template.turn_end), F.lit(False)),
        )

    empty = F.lit("")
    row = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    state = F.aggregate("turns", empty, lambda s, t: F.try_element_at(steps, F.concat(s, F.lit("\n"), t["role"])))
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(row)).alias("turns"))
        .select(
            "conv_id",
            F.flatten(F.transform("turns", segments)).alias("segments"),
            F.coalesce(state.isin(*template.last), F.lit(False)).alias("valid_order"),
        )
    )


def formatted_text(segments: Column) -> Column:
    """The whole training text of a conversation."""
    return F.array_join(segments["text"], "")


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """Role and text of each turn, read back from a formatted text."""
    start = len(template.turn_start)

    def turn(chunk: Column) -> Column:
        line = F.instr(chunk, "\n")
        return F.struct(
            _role_in(F.substring(chunk, F.lit(start + 1), line - (start + 1))).alias("role"),
            unescape(F.substring(chunk, line + 1, F.length(chunk))).alias("text"),
        )

    chunks = F.split(formatted, re.escape(template.turn_end).replace("\\\n", "\\n"), -1)
    return F.transform(F.slice(chunks, 1, F.size(chunks) - 1), turn)


def loss_text(segments: Column) -> Column:
    """All text that the loss covers, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Sizes and SHA-256 digests of each formatted conversation, all taken from the formatted output."""
    out = format_conversations(turns, template).withColumn("formatted", formatted_text(F.col("segments")))
    read = out.withColumn("read", read_turns(F.col("formatted"), template)).withColumn("loss", loss_text(F.col("segments")))
    line = F.lit("\n")
    told = F.array_join(F.transform("read", lambda t: F.concat(t["role"], line, t["text"], line)), "")
    return read.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )
