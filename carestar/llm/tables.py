"""Reading input tables, storing intermediate ones and stating output schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from carestar.session import new_work_dir

# The words of a text are the runs between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps read the written rows, so losing an executor repeats a few
    tasks and never the steps before.
    """
    path = new_work_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame) -> DataFrame:
    """All columns of ``df`` in one column ``row``, so that helper columns can't clash with them."""
    return df.select(F.struct(*[df[c] for c in df.columns]).alias("row"))


def extended(df: DataFrame, added: list[StructField]) -> StructType:
    """The schema of ``df``'s packed rows with further columns behind them."""
    return StructType([StructField("row", df.schema, False), *added])


def unpacked(df: DataFrame, original: DataFrame, added: list[str]) -> DataFrame:
    """Undo :func:`packed`; an added column replaces an original one of the same name."""
    kept = [F.col("row").getField(c).alias(c) for c in original.columns if c not in added]
    return df.select(*kept, *added)
