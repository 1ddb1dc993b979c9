"""Ordering, global positions and top-N."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from carestar.operators.lineage import cut


def top_n(df: DataFrame, measure: str, label: list[str], n: int) -> DataFrame:
    """The ``n`` rows with the highest ``measure``; ties broken by the label columns
    ascending with NULL first.  Planned as a distributed take-ordered (partial top-N
    per partition, then a merge), never a full sort."""
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in label]
    return df.orderBy(*order).limit(n)


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``; adds a 1-based rank.

    Spark plans this with a group limit before the shuffle, so each partition
    ships at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def global_position(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """Add the 0-based position of each row in a total order, without one-task windows.

    The data is range-partitioned and sorted; each row's id within its partition
    plus the row count of earlier partitions gives the position.  Only the
    per-partition counts (one row per partition) are broadcast.  The sorted input
    is checkpointed so both uses see the same partitions.
    """
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = cut(sorted_df)
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # one row per partition: small by construction
    offsets = F.broadcast(offsets.select("_part", "_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return (sorted_df.withColumn("_part", part)
            .join(offsets, "_part")
            .withColumn(pos_col, (F.col("_offset") + local).cast("bigint"))
            .drop("_mid", "_part", "_offset"))


def exact_median(df: DataFrame, column: str) -> float | None:
    """The median of a numeric column, nulls left out; the mean of both middle values of an even count.

    Rows are counted per value, the values are sorted over range partitions, and running
    counts within each partition, on top of those of the partitions before it, show where the
    middle lies.  Only that one or those two values reach the driver.
    """
    values = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    ordered = cut(values.orderBy("value").withColumn("part", F.spark_partition_id()))
    parts = ordered.groupBy("part").agg(F.sum("rows").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns({"before": F.coalesce(F.sum("total").over(earlier), F.lit(0)), "whole": F.sum("total").over(Window.partitionBy())})
    upto = F.col("before") + F.sum("rows").over(Window.partitionBy("part").orderBy("value"))
    # one row per partition: small by construction
    placed = ordered.join(F.broadcast(parts.drop("total")), "part").select("value", "rows", "whole", upto.alias("upto"))
    # positions count from 1; the middle is (whole + 1) div 2 and (whole + 2) div 2
    holds = lambda place: (F.col("upto") - F.col("rows") < place) & (place <= F.col("upto"))
    low, high = F.expr("(whole + 1) div 2"), F.expr("(whole + 2) div 2")
    middle = [row[0] for row in placed.where(holds(low) | holds(high)).select("value").collect()]
    return float(sum(middle)) / len(middle) if middle else None
