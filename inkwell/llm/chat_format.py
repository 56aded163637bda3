"""Chat formatting: role order checked by a finite-state machine, text marked by a template.

The template gives each role its opening and closing mark and says whether the model learns from
the role's text. Marks inside a text are broken up by an escape character, so a formatted
conversation can always be read back turn by turn. All of it is SQL expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.llm.common import quoted

# Role: opening mark, closing mark, whether its text is trained on.
TEMPLATE = {
    "system": ("[SYS]", "[/SYS]", False),
    "user": ("[INST]", "[/INST]", False),
    "assistant": ("<s>", "</s>", True),
}

# Turns of other roles carry their role between the first two marks.
OTHER = ("[ROLE]", "[TEXT]", "[/ROLE]")

# State and next role: what may follow. A conversation opens with a system or user turn.
TURN_ORDER = {("start", "system"), ("start", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user")}

ESCAPE = "\\"


def marks() -> list[str]:
    return [*(m for opening, closing, _ in TEMPLATE.values() for m in (opening, closing)), *OTHER]


def escaped(text: Column) -> Column:
    """Escape characters are doubled, and every mark gets one after its first character."""
    inside = "|".join(f"(?<={re.escape(m[0])})(?={re.escape(m[1:])})" for m in marks())
    return F.regexp_replace(F.replace(text, F.lit(ESCAPE), F.lit(2 * ESCAPE)), inside, re.escape(2 * ESCAPE)[:2])


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def follows_order(roles: Column) -> Column:
    """Run the state machine over the roles; a step that is not listed ends in no state."""
    steps = F.array(*(F.lit(f"{a}>{b}") for a, b in sorted(TURN_ORDER)))
    last = F.aggregate(roles, F.lit("start"), lambda state, role: F.when(
        F.array_contains(steps, F.concat(state, F.lit(">"), role)), role).otherwise(F.lit("none")))
    return ~last.isin("none", "start", "system")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row for each conversation: ``valid``, ``segments`` and ``formatted``.

    ``segments`` lists the pieces of the formatted text in order with a ``loss`` flag, true for text
    that the model learns from; marks never are. ``valid`` tells whether the roles follow the turn
    order; all conversations are formatted. Turns are ordered by number, then role and text, so ties
    and repeated rows have one result. Null roles and texts count as empty; turns without a number
    come first; rows without a conversation form one. An empty table gives an empty result, and
    further columns are ignored.
    """
    role = F.coalesce(F.col(quoted(role_col)), F.lit(""))
    text = escaped(F.coalesce(F.col(quoted(text_col)), F.lit("")))
    opening = F.concat(F.lit(OTHER[0]), escaped(role), F.lit(OTHER[1]))
    closing, loss = F.lit(OTHER[2]), F.lit(False)
    for name, (first, last, learned) in TEMPLATE.items():
        opening = F.when(role == name, F.lit(first)).otherwise(opening)
        closing = F.when(role == name, F.lit(last)).otherwise(closing)
        loss = F.when(role == name, F.lit(learned)).otherwise(loss)
    turn = F.struct(F.col(quoted(turn_col)).alias("turn"), role.alias("role"), text.alias("text"),
                    opening.alias("opening"), closing.alias("closing"), loss.alias("loss"))
    grouped = turns.select(F.col(quoted(conv_col)).alias(conv_col), turn.alias("turn")).groupBy(conv_col).agg(
        F.array_sort(F.collect_list("turn")).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(t["opening"].alias("text"), F.lit(False).alias("loss")), F.struct(t["text"], t["loss"]),
        F.struct(t["closing"].alias("text"), F.lit(False).alias("loss")))))
    formatted = grouped.select(conv_col, follows_order(F.col("turns.role")).alias("valid"), segments.alias("segments"))
    return formatted.withColumn("formatted", F.array_join("segments.text", ""))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``struct(role, text)``."""
    openings = "|".join(re.escape(m[0]) for m in TEMPLATE.values())
    closings = "|".join([*(re.escape(m[1]) for m in TEMPLATE.values()), re.escape(OTHER[2])])
    other = f"{re.escape(OTHER[0])}(.*?){re.escape(OTHER[1])}"
    pattern = F.lit(f"(?s)({openings}|{other})(.*?)(?:{closings})")
    parts = F.arrays_zip(*(F.regexp_extract_all(formatted, pattern, F.lit(k)).alias(name)
                           for k, name in ((1, "opening"), (2, "role"), (3, "text"))))
    roles = F.create_map(*(F.lit(x) for role, m in TEMPLATE.items() for x in (m[0], role)))
    return F.transform(parts, lambda p: F.struct(
        F.coalesce(roles[p["opening"]], unescaped(p["role"])).alias("role"), unescaped(p["text"]).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest what can be read back from the result.

    Turns come from the formatted text alone, the learned text from the segments' loss flags, so the
    digests equal those of the input exactly if formatting lost nothing.
    """
    done = format_conversations(turns)
    done = done.select("conv_id", "valid", "formatted", read_back(F.col("formatted")).alias("turns"), unescaped(
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "valid")
