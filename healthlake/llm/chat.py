"""Chat formatting: conversations to training text with a loss mask.

A declarative :class:`Template` says which strings open and close a turn,
which roles may follow one another and whose text is trained on.  Control
strings inside a text are escaped, so a user who types a turn marker can't
forge a turn, and :func:`parse` gives back exactly what went in.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written, which order is valid and what the loss covers.

    A turn is ``open + role + middle + text + close``.  ``follows`` is the
    transition table of the turn-order machine: for the state "start" and for
    every role, the roles that may come next; ``final`` holds the roles that a
    valid conversation may end with.
    """

    open: str = "### "
    middle: str = ":\n"
    close: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    final: tuple[str, ...] = ("user", "assistant")

    def special(self) -> list[str]:
        """The characters that control strings start with; a text never holds them bare."""
        return sorted({self.open[0], self.middle[0], self.close[0]})


#: The backslash itself is written as backslash and zero, special characters as backslash and a letter.
_ESCAPE = "\\"


def _codes(template: Template) -> list[tuple[str, str]]:
    if _ESCAPE in template.special() or any(c.isalnum() for c in template.special()):
        raise ValueError("control strings can't start with a backslash, letter or digit")
    return [(c, f"{_ESCAPE}{chr(ord('a') + i)}") for i, c in enumerate(template.special())]


def escaped(text: Column, template: Template) -> Column:
    text = F.replace(text, F.lit(_ESCAPE), F.lit(_ESCAPE + "0"))
    for character, code in _codes(template):
        text = F.replace(text, F.lit(character), F.lit(code))
    return text


def unescaped(text: Column, template: Template) -> Column:
    for character, code in _codes(template):
        text = F.replace(text, F.lit(code), F.lit(character))
    return F.replace(text, F.lit(_ESCAPE + "0"), F.lit(_ESCAPE))


def _valid_order(turns: Column, template: Template) -> Column:
    """Runs the turn-order machine over the roles; true if it ends in a final state."""
    moves = F.array(*[F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after])
    end = F.aggregate(
        turns, F.lit("start"),
        lambda state, turn: F.when(F.array_contains(moves, F.concat(state, F.lit(">"), turn["role"])), turn["role"]).otherwise(F.lit("invalid")),
    )
    return end.isin(*template.final)


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: conv_id, n_turns, valid, segments and formatted.

    ``turns`` has conv_id, turn, role and text.  ``segments`` is an array of
    (text, loss) that joined give ``formatted``; a turn makes three of them:
    its header, its text (loss on for the template's loss roles) and its end.
    Turns are ordered by turn, then role and text, so ties have one order;
    repeated rows are repeated turns.  Null roles and texts count as empty,
    rows without a conv_id form one conversation, and a conversation whose
    order is not valid is formatted all the same, with ``valid`` false.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    chats = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", empty("role").alias("role"), empty("text").alias("text")))).alias("turns")
    )
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(template.open), escaped(t["role"], template), F.lit(template.middle)), F.lit(False)),
        part(escaped(t["text"], template), t["role"].isin(*template.loss_roles)),
        part(F.lit(template.close), F.lit(False)),
    )))
    formatted = chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), _valid_order(F.col("turns"), template).alias("valid"), segments.alias("segments"))
    return formatted.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def parse(formatted: Column, template: Template = Template()) -> Column:
    """Array of (role, text) read back from formatted text."""
    turn = lambda s: F.substring(s, len(template.open) + 1, 2_147_483_647)
    pieces = F.filter(F.split(formatted, _quoted(template.close)), lambda s: s != "")
    return F.transform(F.transform(pieces, turn), lambda s: F.struct(
        unescaped(F.substring(s, F.lit(1), F.instr(s, F.lit(template.middle)) - 1), template).alias("role"),
        unescaped(F.substring(s, F.instr(s, F.lit(template.middle)) + len(template.middle), F.lit(2_147_483_647)), template).alias("text"),
    ))


def _quoted(text: str) -> str:
    return rf"\Q{text}\E"


def trained_text(segments: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"], template)), "")


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Turn counts and digests of formatted conversations, taken from the output alone.

    turns_sha256 covers role, line feed, text, line feed of every turn as
    parsed from the formatted text; the loss columns cover the text that the
    mask trains on.
    """
    parsed = formatted.select("conv_id", parse(F.col("formatted"), template).alias("parsed"), trained_text(F.col("segments"), template).alias("loss"), "formatted", "valid")
    turns = F.array_join(F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id", F.size("parsed").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
