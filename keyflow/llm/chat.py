r"""Chat formatting from a declarative template, in DataFrame expressions only.

A conversation becomes a list of text segments, each with a flag that says
whether training loss counts on it.  The template names the marks around a
turn, the roles that carry loss, and a finite-state machine over roles: from
each state, the roles that may speak next, and the roles that may speak last.
Its verdict is the column ``valid``; conversations with another order are formatted all the same.

Marks look like ``<|user|>`` and ``<|end|>``.  Texts and role names are
escaped so that they can never hold ``<|`` or ``|>``: backslashes are doubled,
then ``<|`` becomes ``<\|`` and ``|>`` becomes ``|\>``.  ``unescape`` reverses
that exactly, so ``read_turns`` returns the turns as they were.

Turns are ordered by turn number (null first), then role and text, so ties and
repeated rows have one defined order; repeated rows are kept.  A null text or
role counts as empty.  Rows with a null conversation id form one conversation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.columns import let

END = "<|end|>"


@dataclass(frozen=True)
class Template:
    """Roles that carry loss, for each state the roles that may follow it, and those a conversation may end on."""

    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    ends: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("<|"), F.lit("<\\|"))
    return F.replace(text, F.lit("|>"), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    text = F.replace(text, F.lit("|\\>"), F.lit("|>"))
    text = F.replace(text, F.lit("<\\|"), F.lit("<|"))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def valid_order(roles: Column, template: Template) -> Column:
    """Whether the template's state machine accepts the roles in this order."""
    steps = [F.lit(x) for state, following in template.follows.items()
             for role in following for x in (f"{state}>{role}", role)]
    machine = F.create_map(*steps)
    final = F.aggregate(roles, F.lit("start"), lambda state, role: F.coalesce(
        F.try_element_at(machine, F.concat(state, F.lit(">"), role)), F.lit("rejected")))
    return final.isin(*template.ends)


def format_chats(turns: DataFrame, template: Template | None = None, conversation: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``valid`` and ``segments`` of (text, loss)."""
    template = template or Template()
    rows = turns.select(
        F.col(f"`{conversation}`").alias("conversation"),
        F.struct(F.col(f"`{turn}`").alias("turn"),
                 F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
                 F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).alias("said"))
    chats = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def turn_segments(said: Column) -> Column:
        no = F.lit(False)
        return F.array(
            segment(F.concat(F.lit("<|"), escape(said["role"]), F.lit("|>")), no),
            segment(escape(said["text"]), said["role"].isin(*template.loss_roles)),
            segment(F.lit(END), no))

    return chats.select(
        F.col("conversation").alias(conversation),
        valid_order(F.transform("said", lambda s: s["role"]), template).alias("valid"),
        F.flatten(F.transform("said", turn_segments)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns written in a formatted conversation."""
    pieces = F.split(formatted, r"<\|end\|>", -1)

    def parse(piece: Column) -> Column:
        close = F.locate("|>", piece)
        return F.struct(unescape(F.substring(piece, F.lit(3), close - 3)).alias("role"),
                        unescape(F.substring(piece, close + 2, F.length(piece))).alias("text"))

    return F.transform(let(pieces, lambda p: F.slice(p, F.lit(1), F.size(p) - 1)), parse)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations, then read turns and loss text back and digest them."""
    chats = format_chats(turns).select("conv_id", "valid", formatted_text(F.col("segments")).alias("formatted"),
                                       loss_text(F.col("segments")).alias("loss"))
    back = chats.withColumn("turns", read_turns(F.col("formatted")))
    newline = F.lit("\n")
    joined = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], newline, t["text"], newline)), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
