"""Plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row ``inline`` so that later filters and
    projections read the computed columns instead of re-evaluating them.

    Catalyst pushes a filter through a projection by substituting each
    alias with its expression, which repeats an expensive expression (a JSON
    parse, a regex over every list entry) once per use. A generator
    is neither collapsed into nor filtered through, so the columns are
    computed exactly once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
