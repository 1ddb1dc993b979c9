"""Cutting lineage with reliable checkpoints in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestar.session import work_root


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the shared checkpoint folder.

    Later uses read the stored rows, so an expensive or order-sensitive
    result is neither recomputed nor lost with an executor.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
