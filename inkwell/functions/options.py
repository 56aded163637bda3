"""Typed parsing of the text options typed into a training run's form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkwell.functions.text import strip_unicode

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Bounds a run's options must meet before it may start.
MIN_SAMPLES_PER_CLASS = 1000
MIN_VAL_RATIO = 0.05
MAX_VAL_RATIO = 0.50
MIN_EPOCHS = 1
MIN_BATCH_SIZE = 16


def parse_int(text: Column) -> Column:
    """Trimmed plain decimal integer, else null (also on int overflow)."""
    t = strip_unicode(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Trimmed plain decimal number as double, else null."""
    t = strip_unicode(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def cosine_rate(rate: Column, step: Column, total: Column) -> Column:
    """Cosine decay to zero: r * (1 + cos(pi * step / total)) / 2."""
    return rate * (F.lit(1.0) + F.cos(F.lit(3.141592653589793) * step / total)) / 2
