"""Array expressions over logits and probabilities.

Per-row maxima and sums are computed once as columns and then referenced by
the lambdas, so each array is walked a constant number of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_double(arr: Column) -> Column:
    return F.transform(arr, lambda x: x.cast("double"))


def has_nan(arr: Column) -> Column:
    return F.exists(arr, lambda x: F.isnan(x))


def argmax(arr: Column) -> Column:
    """0-based index of the largest value, the lowest index on ties."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def with_softmax_parts(df: DataFrame, z: str, prefix: str = "_sm") -> DataFrame:
    """Add ``{prefix}_max`` and ``{prefix}_sum`` = sum(exp(z - max)) columns."""
    m = f"{prefix}_max"
    s = f"{prefix}_sum"
    return (df.withColumn(m, F.array_max(F.col(z)))
              .withColumn(s, F.aggregate(F.col(z), F.lit(0.0),
                                         lambda acc, x: acc + F.exp(x - F.col(m)))))


def softmax_from_parts(z: str, prefix: str = "_sm") -> Column:
    m, s = F.col(f"{prefix}_max"), F.col(f"{prefix}_sum")
    return F.transform(F.col(z), lambda x: F.exp(x - m) / s)


def logsumexp_from_parts(prefix: str = "_sm") -> Column:
    return F.log(F.col(f"{prefix}_sum")) + F.col(f"{prefix}_max")


def confidence_from_parts(prefix: str = "_sm") -> Column:
    """Softmax probability of the largest logit: exp(0) / sum."""
    return F.lit(1.0) / F.col(f"{prefix}_sum")


def label_rank(z: Column, label: Column) -> Column:
    """1-based rank of ``label`` when classes are ordered by score descending,
    the lower label first on ties."""
    zl = F.element_at(z, label + 1)
    n = F.size(z)
    ahead = F.filter(F.sequence(F.lit(0), n - 1),
                     lambda k: (F.element_at(z, k + 1) > zl)
                     | ((F.element_at(z, k + 1) == zl) & (k < label)))
    return (F.size(ahead) + 1).cast("int")


def top_k_struct(probs: Column, k: int) -> Column:
    """The k likeliest classes as array<struct<neg_p, label_id>> sorted by
    probability descending, lower label first on ties."""
    pairs = F.transform(probs, lambda p, i: F.named_struct(F.lit("neg_p"), -p, F.lit("label_id"), i.cast("int")))
    return F.slice(F.array_sort(pairs), 1, k)
