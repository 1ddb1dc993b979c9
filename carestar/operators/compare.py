"""Compare two count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_counts(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """Full outer join of ``(key, expected)`` and ``(key, actual)`` with a verdict.

    ``MATCH`` only when both sides are present and equal, else ``DIFFERENT``.
    """
    joined = expected.join(actual, key, "full_outer")
    verdict = F.when(F.col("expected").isNotNull() & F.col("actual").isNotNull()
                     & (F.col("expected") == F.col("actual")), F.lit("MATCH")).otherwise(F.lit("DIFFERENT"))
    return joined.select(key, F.col("expected").cast("bigint"), F.col("actual").cast("bigint"),
                         verdict.alias("verdict"))
