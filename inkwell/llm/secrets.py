"""Secret scans: known credential forms, and strings as random as a key.

Everything is SQL expressions over the text column: matches are located by the lengths of the
text around them, and each candidate's entropy comes from counts kept over a sliding window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.common import quoted, table

# Kind, pattern, the group that is measured, and its least length.
KNOWN = [
    ("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]

# Strings that may be keys: long runs of key characters.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20

# Least entropy in bits per character of some window, by the characters that a candidate uses.
CLASSES = [("random_hex", r"^[0-9a-fA-F]+$", 3.0), ("random_text", r"^[A-Za-z0-9+/_=-]+$", 3.7)]

# Long strings that are no keys: words, numbers, rulers and paths made of words. No pattern repeats a group, as
# the matcher would need stack space for every repetition.
ALLOWED = [r"^[A-Za-z_/=-]+$", r"^[0-9+/_=-]+$", r"^[A-Za-z][A-Za-z/_-]*[0-9]{0,4}$"]


def located(text: Column, pattern: str, kind: str, group: int = 0, least: int = 1) -> Column:
    """``struct(start, end, kind, found)`` of each match, in code points, the end exclusive.

    The texts between the matches and the matches take turns, so their lengths add up to offsets.
    """
    regex = F.lit(pattern)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    measured = found if group == 0 else F.regexp_extract_all(text, regex, F.lit(group))
    turns = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("found"), measured.alias("measured"))
    spans = F.lit(None).cast("array<struct<start:bigint,end:bigint,kind:string,found:string>>")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.coalesce(spans, F.array()).alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["before"])
        end = begin + F.coalesce(F.length(turn["found"]), F.lit(0))
        span = F.struct(begin.cast("bigint").alias("start"), end.cast("bigint").alias("end"), F.lit(kind).alias("kind"),
                        turn["found"].alias("found"))
        new = F.when(F.length(turn["measured"]) >= least, F.concat(state["spans"], F.array(span)))
        return F.struct(end.cast("bigint").alias("at"), F.coalesce(new, state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(turns, start, step, lambda s: s["spans"]))


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy of any ``window`` consecutive characters, in bits.

    With counts c in the window, the entropy is log2(window) - sum(c log2 c) / window. Each step
    changes the sum only by the counts of the characters that enter and leave.
    """
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def count(characters: Column, one: Column) -> Column:
        return F.length(characters) - F.length(F.replace(characters, one, F.lit("")))

    start = F.struct(F.lit("").alias("seen"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

    def step(state: Column, character: Column) -> Column:
        full = F.length(state["seen"]) >= window
        leaving = F.when(full, F.substring(state["seen"], 1, 1)).otherwise("")
        rest = F.when(full, F.substring(state["seen"], 2, window)).otherwise(state["seen"])
        left, entered = count(rest, leaving), count(rest, character)
        less = F.when(full, weight(left + 1) - weight(left)).otherwise(0.0)
        total = state["sum"] - less + weight(entered + 1) - weight(entered)
        bits = F.when(F.length(rest) == window - 1, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(F.concat(rest, character).alias("seen"), total.alias("sum"),
                        F.greatest(state["best"], bits).alias("best"))

    return F.aggregate(F.split(text, ""), start, step, lambda s: s["best"])


def random_strings(text: Column) -> Column:
    """Candidates whose entropy reaches the threshold of their character class."""
    def suspicious(span: Column) -> Column:
        allowed = span["found"].rlike("|".join(ALLOWED))
        needed = F.coalesce(*(F.when(span["found"].rlike(p), F.lit(bits)) for _, p, bits in CLASSES))
        return ~allowed & (F.when(~allowed, window_entropy(span["found"])) >= needed)

    def named(span: Column) -> Column:
        kind = F.coalesce(*(F.when(span["found"].rlike(p), F.lit(name)) for name, p, _ in CLASSES))
        return F.struct(span["start"], span["end"], kind.alias("kind"), span["found"])

    return F.transform(F.filter(located(text, CANDIDATE, "candidate"), suspicious), named)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``known_secrets`` and ``random_secrets``, arrays of ``struct(start, end, kind, found)``.

    Known forms keep to their patterns; random strings are those that overlap none of them. Offsets
    count code points. Null and empty texts have none; repeated rows are scanned alike; an empty
    table gives an empty result. Computed columns replace input columns of the same name.
    """
    text = F.coalesce(F.col(quoted(text_col)), F.lit(""))
    empty = F.array().cast("array<struct<start:bigint,end:bigint,kind:string,found:string>>")
    known = [F.coalesce(located(text, pattern, kind, group, least), empty) for kind, pattern, group, least in KNOWN]
    found = docs.withColumns({"known_secrets": F.concat(*known),
                              "random_secrets": F.coalesce(random_strings(text), empty)})
    new = F.filter("random_secrets", lambda r: ~F.exists(
        "known_secrets", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return found.withColumn("random_secrets", new)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then in the order of the kinds."""
    kinds = [k for k, *_ in [*KNOWN, *CLASSES]]
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"], F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("rank"), s["end"], s["kind"]))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the known kinds, and all spans."""
    found = find_secrets(table(spark, root, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("known_secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *(count(kind) for kind, *_ in KNOWN), F.sha2(listed(F.col("known_secrets")), 256).alias("base_sha256"),
                        listed(F.concat("known_secrets", "random_secrets")).alias("spans"))
