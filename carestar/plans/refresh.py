"""Refresh every derived table after a load, and publish only a version that passes.

A refresh stages a complete new version (entries, typed silver, quarantine,
gold, reconciliation) in its own folder, checks the fail rules and the gate,
and only then points the published pointer at it.  A failed refresh leaves
the previously published version readable and unchanged.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.plans import quality
from carestar.plans.warehouse import GOLD_TABLES, SILVER_TABLES, Warehouse
from carestar.session import configure
from carestar.streaming.ingest import bronze_rows, file_rows_stream, ingest_new_files

POINTER = "_published"
BRONZE_POINTER = "_bronze"


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_lines(spark: SparkSession, pointer: str) -> list[str]:
    """The lines of a pointer folder, a few for each load; none before the first."""
    try:
        return [row[0] for row in spark.read.text(pointer).collect()]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return []
        raise


def add_line(spark: SparkSession, pointer: str, line: str) -> None:
    """Add a line to a pointer folder; earlier ones are never rewritten."""
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(pointer)


def _latest(spark: SparkSession, pointer: str) -> str | None:
    """The newest folder of a pointer, whose lines are ``<UTC time>\t<folder>``."""
    newest = max(read_lines(spark, pointer), default=None)
    return newest.split("\t", 1)[1] if newest else None


def _point(spark: SparkSession, pointer: str, folder: str) -> None:
    """Add an entry to a pointer folder; readers take the newest."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
    add_line(spark, pointer, f"{now}\t{folder}")


def published_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the currently published version under ``root``, if any."""
    return _latest(spark, f"{root}/{POINTER}")


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the published version (``silver_patient``, ``gold_fact_claim`` ...)."""
    version = published_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{version}/{table}")


def _publish(spark: SparkSession, root: str, version: str) -> None:
    _point(spark, f"{root}/{POINTER}", version)


def refresh(spark: SparkSession, bronze: DataFrame, root: str) -> DataFrame:
    """Rebuild all derived tables from ``bronze`` into a staged version; publish it on pass.

    Returns one row: the reconciliation counts, the failed fail rules
    (sorted, comma-joined) and whether the version was published.
    """
    configure(spark)
    version = f"{root}/versions/{uuid.uuid4().hex}"
    wh = Warehouse(spark, bronze=bronze, root=version)
    wh.entries
    wh.build(["silver_practitioner", "silver_organization", "silver_location"])
    failed = [r["rule"] for r in quality.fail_rules(wh).where(~F.col("passed")).select("rule").collect()]
    failed_text = ",".join(sorted(failed))
    passed = False
    if not failed:
        wh.build(SILVER_TABLES)
        wh.build(GOLD_TABLES)
    _write(quality.warn_rules(wh), f"{version}/warn_rule_counts")
    recon = wh.table("reconciliation")
    if not failed:
        passed = quality.publication_gate(recon).where(~F.col("passed")).limit(1).count() == 0
        if passed:
            _publish(spark, root, version)
    return recon.select(*quality.RECONCILIATION_COUNTS, F.lit(failed_text).alias("failed_fail_rules"),
                        F.lit(passed).alias("published"))


def _current_bronze(spark: SparkSession, root: str, full: bool) -> str:
    """The bronze generation folder under ``root``; a full refresh starts a new one."""
    if not full:
        current = _latest(spark, f"{root}/{BRONZE_POINTER}")
        if current:
            return current
    generation = f"{root}/bronze/{uuid.uuid4().hex}"
    _point(spark, f"{root}/{BRONZE_POINTER}", generation)
    return generation


def ingest_and_refresh(spark: SparkSession, feed_dir: str, root: str, full: bool = False,
                       glob: str = "*.parquet") -> DataFrame:
    """Load new file rows from ``feed_dir`` into bronze, then refresh every table.

    Bronze and its stream checkpoint live together in one generation folder.
    ``full=True`` starts a new generation: bronze is rebuilt from everything in
    the feed now, and the previous generation is left as it was.
    """
    generation = _current_bronze(spark, root, full)
    ingest_new_files(file_rows_stream(spark, feed_dir, glob), f"{generation}/table", f"{generation}/_checkpoint")
    return refresh(spark, bronze_rows(spark, f"{generation}/table"), root)
