"""Row rules: count the rows that pass and fail each one in a single pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_counts(df: DataFrame, table_name: str, rules: dict[str, Column]) -> DataFrame:
    """One row per rule: ``table_name, rule, passed, failed``.

    All rules are evaluated in one aggregation.  A NULL condition counts as a
    violation.
    """
    aggs = []
    for i, (name, cond) in enumerate(rules.items()):
        ok = F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(ok).alias(f"p{i}"))
        aggs.append(F.count_if(~ok).alias(f"f{i}"))
    counted = df.agg(*aggs)
    stack = ", ".join(f"'{name}', p{i}, f{i}" for i, name in enumerate(rules))
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(rules)}, {stack}) as (rule, passed, failed)"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames with the same columns."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
