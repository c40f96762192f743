"""Format conversations as training text with a loss flag on every segment."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabwise.llm.text import bind


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles are learned, and which role may follow which.

    A turn is written as ``open``, its role, ``after_role``, its text, ``close``.
    ``escapes`` maps each character that a text may not hold to a letter; a text
    holds the escape character and that letter instead.  It must cover the
    escape character itself and one character of every marker.
    """

    open: str = "### "
    after_role: str = ": "
    close: str = " </turn>\n"
    escape: str = "\\"
    escapes: dict[str, str] = field(default_factory=lambda: {"\\": "b", "#": "h", "<": "l", ":": "c"})
    learned_roles: tuple[str, ...] = ("assistant",)
    #: State to the states that may follow.  A state is the role last heard.
    turns: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def encode(self, text: Column) -> Column:
        """``text`` without any character that could form a marker."""
        for character, letter in sorted(self.escapes.items(), key=lambda item: item[0] != self.escape):
            text = F.replace(text, F.lit(character), F.lit(self.escape + letter))
        return text

    def decode(self, text: Column) -> Column:
        """The text that :meth:`encode` was given."""
        for character, letter in sorted(self.escapes.items(), key=lambda item: item[0] == self.escape):
            text = F.replace(text, F.lit(self.escape + letter), F.lit(character))
        return text


def _follows_order(roles: Column, template: ChatTemplate) -> Column:
    """Whether the roles, in turn, are a path through the template's states."""
    allowed = F.array(*[F.lit(f"{a}\n{b}") for a, after in template.turns.items() for b in after])
    step = lambda state, role: F.when(F.array_contains(allowed, F.concat(state, F.lit("\n"), role)), role)
    return F.aggregate(roles, F.lit("start"), step).isNotNull()


def format_chats(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """(conv_id, follows_order, segments, formatted), one row per conversation.

    ``segments`` is an array of (text, loss) that make up ``formatted`` when
    joined; ``loss`` marks what a model should learn to write: the texts of the
    learned roles, without any marker.  ``follows_order`` tells whether the roles
    are a path through the template's states.

    Turns are put in order of turn, then role, then text; null turns come
    first.  Repeated rows are repeated turns.  Null roles and texts are empty,
    and an empty role follows no order.  Rows with a null conv_id are one
    conversation.  Other columns are ignored.  An empty table gives an empty
    table.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.open), template.encode(t["role"]), F.lit(template.after_role)), F.lit(False)),
                segment(template.encode(t["text"]), t["role"].isin(*template.learned_roles)),
                segment(F.lit(template.close), F.lit(False)),
            ),
        )
    )
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
        .select("conv_id", _follows_order(F.transform("turns", lambda t: t["role"]), template).alias("follows_order"), segments.alias("segments"))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""

    def turn(piece: Column) -> Column:
        inner = F.substring(piece, F.lit(len(template.open) + 1), F.length(piece))
        return bind(
            F.instr(inner, template.after_role),
            lambda at: F.struct(
                template.decode(F.substring(inner, F.lit(1), at - 1)).alias("role"),
                template.decode(F.substring(inner, at + len(template.after_role), F.length(inner))).alias("text"),
            ),
        )

    pieces = F.split(formatted, template.close)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.decode(s["text"])), "")


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its formatted text and loss mask."""
    formatted = format_chats(conversations)
    turns, learned = read_turns(F.col("formatted")), learned_text(F.col("segments"))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumns({"turns": turns, "learned": learned}).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "follows_order",
    )
