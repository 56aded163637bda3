"""String expressions: class lists, file names, download addresses, identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: leading or trailing Unicode white space (tabs, U+3000, NBSP ...).
UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; ``trim`` keeps tabs."""
    return F.regexp_replace(col, UNICODE_EDGE_SPACE, "")


def class_entries(csv: Column) -> Column:
    """Comma-separated class list -> ordered array of stripped, non-blank names."""
    parts = F.transform(F.split(csv, ",", -1), lambda x: strip_unicode(x))
    return F.filter(parts, lambda x: x != "")


def has_repeats(entries: Column) -> Column:
    """True when an array of names repeats a name (case-sensitive)."""
    return F.size(F.array_distinct(entries)) != F.size(entries)


def file_name_for_class(name: Column) -> Column:
    """On-disk file name of a class: '/' and ' ' become '_', plus '.npy'."""
    return F.concat(F.translate(name, "/ ", "__"), F.lit(".npy"))


def percent_encode(text: Column) -> Column:
    """Percent-encode UTF-8 bytes outside A-Z a-z 0-9 - . _ ~ (upper-case hex).

    ``url_encode`` follows HTML form rules, so spaces come out as '+', '*' is
    kept and '~' is escaped; those three are corrected afterwards. A literal
    '+' is already '%2B' at that point, so only spaces become '%20'.
    """
    encoded = F.url_encode(text)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def download_url(base_url: str, name: Column) -> Column:
    return F.concat(F.lit(base_url.rstrip("/") + "/"), percent_encode(name), F.lit(".npy"))


def safe_identifier(value: Column, default: str = "table") -> Column:
    """Safe table-name part: empty -> default; strip; non [A-Za-z0-9_] -> '_';
    prefix ``default_`` when the result is empty or starts with a digit."""
    base = F.when(value == "", F.lit(default)).otherwise(value)
    cleaned = F.regexp_replace(strip_unicode(base), r"[^A-Za-z0-9_]", "_")
    needs_prefix = (cleaned == "") | cleaned.rlike(r"^[0-9]")
    return F.when(needs_prefix, F.concat(F.lit(default + "_"), cleaned)).otherwise(cleaned)


def quote_identifier(name: str) -> str:
    """Backtick-quote one identifier part, doubling inner backticks."""
    return "`" + name.replace("`", "``") + "`"


def shortest_decimal(x: Column, max_digits: int = 20) -> Column:
    """Shortest positional decimal text (at least one digit after the point)
    that reads back to the same double, e.g. 0.2 -> '0.2', 1e-4 -> '0.0001'.

    ``coalesce`` stops at the first precision that round-trips.
    """
    scientific = x.cast("string")
    candidates = []
    for p in range(1, max_digits + 1):
        text = F.format_string(f"%.{p}f", x)
        candidates.append(F.when(text.try_cast("double") == x, text))
    # Longer ones come from the scientific notation: its digits, moved behind the point.
    digits = F.regexp_replace(F.split_part(scientific, F.lit("E"), F.lit(1)), r"\.0$|[.-]", "")
    zeros = -F.split_part(scientific, F.lit("E"), F.lit(2)).try_cast("int") - 1
    tiny = F.when(scientific.contains("E-"), F.concat(F.when(x < 0, "-").otherwise(""), F.lit("0."),
                                                      F.repeat(F.lit("0"), zeros), digits))
    return F.coalesce(*candidates, tiny)
