"""Training text from conversations: one formatted text per conversation with a loss mask.

A template says declaratively which segments a turn consists of and which of them are trained on.
A finite-state machine over the roles checks the order of turns.  Control strings inside texts are
escaped, so the turns can be read back exactly from the formatted text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A turn is ``open`` role ``middle`` text ``close``; only texts of ``trained`` roles carry loss."""

    open: str = "### "
    middle: str = ": "
    close: str = "</turn>\n"
    controls: tuple[str, ...] = ("### ", "</turn>")
    trained: tuple[str, ...] = ("assistant",)
    # state and role to next state; a pair that is missing ends in the state "invalid"
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "briefed", ("start", "user"): "asked", ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered", ("answered", "user"): "asked"})


CHAT = Template()


def escape(text, controls: tuple[str, ...]) -> F.Column:
    """Double every backslash and put one inside each control string, which then no longer occurs."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for c in controls:
        text = F.replace(text, F.lit(c), F.lit(c[0] + "\\" + c[1:]))
    return text


def unescape(text) -> F.Column:
    """Undo ``escape``: drop each backslash that stands before another character, which it protects."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: Template = CHAT, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``segments`` (text and loss flag) and ``final_state``.

    ``formatted`` is all segments joined.  Turns are ordered by number, then role and text; repeated turns
    all stay.  Null roles and texts count as empty.  ``final_state`` is "invalid" if the roles break the
    template's order; such conversations are formatted too, so the caller decides about them.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    moves = F.create_map(*[F.lit(x) for (state, role), to in template.moves.items() for x in (f"{state} {role}", to)])

    def segments(t):
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        header = F.concat(F.lit(template.open), escape(t["role"], (*template.controls, template.middle)),
                          F.lit(template.middle))
        return F.array(segment(header, F.lit(False)),
                       segment(escape(t["text"], template.controls), t["role"].isin(*template.trained)),
                       segment(F.lit(template.close), F.lit(False)))

    return (turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                    F.aggregate("turns", F.lit("start"), lambda state, t: F.coalesce(
                        F.element_at(moves, F.concat_ws(" ", state, t["role"])), F.lit("invalid"))).alias("final_state"))
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_turns(formatted, template: Template = CHAT) -> F.Column:
    """The turns of a formatted text as an array of (role, text), in order."""
    bodies = F.filter(F.split(formatted, template.close), lambda b: b != "")
    part = lambda body, k: unescape(F.regexp_extract(
        body, f"(?s)^{template.open}(.*?){template.middle}(.*)$", k))
    return F.transform(bodies, lambda b: F.struct(part(b, 1).alias("role"), part(b, 2).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back from the formatted text and its loss mask."""
    done = format_conversations(turns)
    back = done.select(
        "conv_id", "final_state", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"))
    plain = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
        "final_state")
