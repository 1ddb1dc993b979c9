"""Join building blocks: size-checked broadcast and orphans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup sides up to this many bytes are shipped to every task instead of
# shuffling the large side.  Above it the join is left to the planner.
BROADCAST_MAX_BYTES = 64 << 20
# What a row and each of its values take beside their text.
ROW_BYTES, VALUE_BYTES = 32, 16


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its rows take at most ``max_bytes``.

    Every task adds up its own rows, so the check moves one number per task.
    Larger inputs are returned unmarked, so the planner picks a shuffle join
    (with AQE splitting skewed partitions).
    """
    text = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind in ("string", "binary")]
    row = F.lit(ROW_BYTES + VALUE_BYTES * len(df.columns)).cast("long")
    for size in text:
        row = row + size
    return F.broadcast(df) if (df.agg(F.sum(row)).first()[0] or 0) <= max_bytes else df


def orphans(child: DataFrame, key: Column, parent_keys: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` equals no ``parent_key`` value (NULL keys included)."""
    keys = parent_keys.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.join(keys, key == keys["_parent_key"], "left_anti")


def orphans_any_key(child: DataFrame, key: Column, parent: DataFrame, parent_keys: list[str]) -> DataFrame:
    """Rows of ``child`` whose ``key`` matches none of several parent columns.

    ``key IN (a, b)`` would plan a nested-loop join; stacking the parent keys
    into one column keeps it a single equi anti join.
    """
    stacked = None
    for name in parent_keys:
        part = parent.select(F.col(name).cast("string").alias("_parent_key"))
        stacked = part if stacked is None else stacked.unionByName(part)
    stacked = stacked.where(F.col("_parent_key").isNotNull()).distinct()
    return child.join(stacked, key == stacked["_parent_key"], "left_anti")
