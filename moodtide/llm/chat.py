"""Chat formatting: conversations to training text with a loss flag per segment."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written.

    ``turns`` gives each role its opening and closing marker, ``transitions``
    which roles may follow a role ("" is the start), ``final`` the roles a
    conversation may end with, and ``learned`` the roles whose text counts for
    the loss. Roles without markers are written between ``other`` markers
    together with their name. Markers must not overlap one another.
    """

    turns: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    transitions: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for a in self.markers:
            if "\\" in a or len(a) < 2:
                raise ValueError(f"marker {a!r} must have two characters or more and no backslash")
            for b in self.markers:
                if any(b.startswith(a[i:]) or a[i:].startswith(b) for i in range(1, len(a))):
                    raise ValueError(f"markers {a!r} and {b!r} overlap")

    @property
    def markers(self) -> list[str]:
        return [m for pair in self.turns.values() for m in pair] + list(self.other)

    def _starts(self, escaped: str) -> str:
        """Matches a marker's first character, with ``escaped`` behind it, where the marker's rest follows."""
        rests: dict[str, list[str]] = {}
        for m in self.markers:
            rests.setdefault(m[0], []).append(re.escape(m[1:]))
        return "|".join(rf"(?<={re.escape(c)}){escaped}(?=\\*(?:{'|'.join(r)}))" for c, r in rests.items())

    def escape(self, text: Column) -> Column:
        """Put a backslash behind the first character of every marker in a text, however often it is escaped already."""
        return F.regexp_replace(text, self._starts(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._starts(r"\\"), "")


def format_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``segments`` (array of text and loss flag; their texts
    in order are the training text) and ``invalid_turn``: the position, from 0,
    of the first turn that the template's state machine refuses, the number of
    turns if the conversation may not end where it does, else null. Refused
    conversations are formatted too. Rows go by turn, equal turns by role and
    text; repeated rows are repeated turns; null roles and texts are empty.
    """
    t = template or Template()
    by_conversation = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            )
        ).alias("turns")
    )

    def segments(turn: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        no, text = F.lit(False), t.escape(turn["text"])
        out = F.array(
            part(F.concat(F.lit(t.other[0]), t.escape(turn["role"]), F.lit(t.other[1])), no),
            part(text, no),
            part(F.lit(t.other[2]), no),
        )
        for role, (before, after) in t.turns.items():
            known = F.array(part(F.lit(before), no), part(text, F.lit(role in t.learned)), part(F.lit(after), no))
            out = F.when(turn["role"] == role, known).otherwise(out)
        return out

    allowed = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, to in t.transitions.items() for b in to])

    def step(state: Column, turn: Column) -> Column:
        refused = ~F.array_contains(allowed, F.struct(state["role"].alias("a"), turn["role"].alias("b")))
        return F.struct(
            turn["role"].alias("role"),
            (state["at"] + 1).alias("at"),
            F.when(state["invalid"].isNull() & refused, state["at"]).otherwise(state["invalid"]).alias("invalid"),
        )

    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("invalid"))
    end = lambda s: F.coalesce(s["invalid"], F.when(~s["role"].isin(*t.final), s["at"]))
    return by_conversation.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.aggregate("turns", start, step, end).alias("invalid_turn"),
    )


def read_turns(formatted: Column, template: Template | None = None) -> Column:
    """The turns (array of role and text) that a formatted text holds, markers removed and texts unescaped."""
    t = template or Template()
    quote = lambda s: re.escape(s)
    pairs = [*t.turns.values(), (t.other[0], t.other[2])]
    found = F.regexp_extract_all(formatted, F.lit("(?s)" + "|".join(f"{quote(a)}.*?{quote(b)}" for a, b in pairs)), F.lit(0))

    def turn(x: Column) -> Column:
        inner = lambda a, b: x.substr(F.lit(len(a) + 1), F.length(x) - len(a) - len(b))
        named = inner(t.other[0], t.other[2])
        at = F.instr(named, t.other[1])
        out = F.struct(
            t.unescape(named.substr(F.lit(1), at - 1)).alias("role"),
            t.unescape(named.substr(at + len(t.other[1]), F.length(named))).alias("text"),
        )
        for role, (a, b) in t.turns.items():
            out = F.when(x.startswith(a), F.struct(F.lit(role).alias("role"), t.unescape(inner(a, b)).alias("text"))).otherwise(out)
        return out

    return F.transform(found, turn)


def conversation_digests(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """Format conversations and describe what the formatted text holds, read back from it.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line end, text,
    line end of every turn), ``loss_chars`` and ``loss_sha256`` (the text that
    counts for the loss), ``formatted_chars`` and ``invalid_turn``.
    """
    t = template or Template()
    formatted = format_conversations(turns, t).select(
        "conv_id",
        "invalid_turn",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: t.unescape(s["text"])), ""
        ).alias("loss_text"),
    )
    read = formatted.withColumn("turns", read_turns(F.col("formatted"), t))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(
            F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), ""), 256
        ).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "invalid_turn",
    )
