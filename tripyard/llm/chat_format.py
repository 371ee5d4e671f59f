"""Chat formatting: conversations to one marked-up text with a loss mask.

A declarative template names, for each role, whether its text is trained on and
which state of the conversation follows.  The states form a finite-state machine
that validates the order of turns.  Every step is a built-in Spark function.

A turn reads ``<|role|>``, newline, text, ``<|end|>``, newline.  Roles and texts
may hold any characters: a backslash goes between ``<`` and ``|`` and between
``|`` and ``>`` wherever they meet (also across backslashes already there), so no
text can forge a mark, and taking one backslash out restores the original.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
END_PATTERN = r"<\|end\|>\n"
HEADER_END = "|>\n"


@dataclass(frozen=True)
class ChatTemplate:
    """Roles trained on, and the state that follows each (state, role); any other turn is out of order."""

    trained_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    transitions: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "briefed",
            ("start", "user"): "asked",
            ("briefed", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )
    final: tuple[str, ...] = ("answered",)


DEFAULT_TEMPLATE = ChatTemplate()
OUT_OF_ORDER = "out of order"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*\|)|\|(?=\\*>)", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(<(?=\\+\|)|\|(?=\\+>))\\", "$1")


def final_state(turns: Column, template: ChatTemplate) -> Column:
    """Run the template's state machine over the roles of the turns."""
    steps = F.create_map(
        *[F.lit(x) for (state, role), after in template.transitions.items() for x in (f"{state}\n{role}", after)]
    )
    return F.aggregate(
        turns,
        F.lit(template.start),
        lambda state, turn: F.coalesce(steps[F.concat(state, F.lit("\n"), turn["role"])], F.lit(OUT_OF_ORDER)),
    )


def format_conversations(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """One row per conversation: conv_id, valid_order, segments of (text, loss), formatted.

    ``turns`` needs conv_id, turn, role and text.  Turns go by number, NULL first;
    equal numbers go by role, then text, so repeated rows give repeated turns.  A
    NULL role or text counts as empty.  A conversation out of order is formatted
    all the same and marked.  The conversation is the unit of output, so its turns
    meet in one row.
    """
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "turn",
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )

    def segments(turn: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            segment(F.concat(F.lit("<|"), escape(turn["role"]), F.lit(HEADER_END)), F.lit(False)),
            segment(escape(turn["text"]), turn["role"].isin(*template.trained_roles)),
            segment(F.lit(END), F.lit(False)),
        )

    return conversations.select(
        "conv_id",
        final_state(F.col("turns"), template).isin(*template.final).alias("valid_order"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn of a formatted conversation."""
    blocks = F.split(formatted, END_PATTERN)

    def turn(block: Column) -> Column:
        header = F.substring_index(block, HEADER_END, 1)
        return F.struct(
            unescape(F.substring(header, F.lit(3), F.length(header))).alias("role"),
            unescape(F.substring(block, F.length(header) + len(HEADER_END) + 1, F.length(block))).alias("text"),
        )

    return F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Format every conversation, read the output back, and digest what it holds."""
    formatted = format_conversations(turns, template).select(
        "conv_id",
        "valid_order",
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("segments")).alias("trained"),
    )
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid_order",
    )
