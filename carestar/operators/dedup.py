"""Keep one version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators.joins import checked_broadcast
from carestar.operators.lineage import cut


def first_version(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the smallest under the columns ``order`` (ascending, in turn).

    Rows are often wide (whole files) and most keys occur once.  Only the
    keys are shuffled to find the repeated ones; rows with a unique key pass
    through without moving.  Rows of repeated keys are reduced with a
    minimum over a struct, which Spark pre-aggregates in each task, so even a
    key holding a large share of all rows ships one row per task.  When the
    repeated keys are too many to broadcast, the split joins are left to the
    planner.
    """
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
                .where(F.col("_versions") > 1).select(key))
    repeated = cut(repeated)  # computed once, then counted and joined
    side = checked_broadcast(repeated)
    single = df.join(side, key, "left_anti")
    if repeated.isEmpty():
        return single
    rest = [c for c in df.columns if c != key and c not in order]
    multi = df.join(side, key, "left_semi")
    picked = (multi.groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("_v"))
              .select(key, *[F.col(f"_v.{c}").alias(c) for c in order + rest]))
    return single.unionByName(picked)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the cluster's cores).

    Inputs written as one large row group are read by a single task; a
    round-robin repartition lets the expensive per-row work that follows (JSON
    parsing) use every core.  Inputs that already have enough partitions are
    left alone, so large scans pay no extra shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
