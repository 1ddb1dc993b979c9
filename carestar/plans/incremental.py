"""Load landed files batch by batch, bringing the tables up to date after each load."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from carestar.functions.text import percent_decode
from carestar.operators.joins import checked_broadcast
from carestar.operators.rules import union_all
from carestar.plans.changes import LoadedTables
from carestar.sources.bronze import loaded_files
from carestar.streaming.ingest import append_new_files, bronze_rows


def arrive(file_rows: DataFrame, batches: DataFrame, folder: str, unplanned_batch: int | None = None) -> list[int]:
    """Land the file rows in ``folder``, a part for each batch, and return the batches that have files.

    ``batches`` maps decoded file names to batch numbers.  Files whose name is in no
    batch (re-delivered copies, say) come last.
    """
    last = batches.agg(F.max("batch")).first()[0] or 0
    other = unplanned_batch if unplanned_batch is not None else last + 1
    named = loaded_files(file_rows).withColumn("name", percent_decode(F.col("file_name")))
    tagged = named.join(checked_broadcast(batches.select("name", "batch")), "name", "left")
    tagged.withColumn("batch", F.coalesce("batch", F.lit(other))).drop("name").write.partitionBy("batch").parquet(folder)
    return sorted(r[0] for r in file_rows.sparkSession.read.parquet(folder).select("batch").distinct().collect())


def load_in_batches(file_rows: DataFrame, batches: DataFrame, root: str,
                    unplanned_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Load the files of each batch in turn into one bronze and update every table after each.

    Each load goes through the same append step as a stream micro-batch and reads only
    its own files.  While the tables take in one load, the files of the next ones are
    parsed.  Returns the files and records of each load, and what every table gained and
    lost by it.
    """
    spark = file_rows.sparkSession
    tables, bronze_dir = LoadedTables(spark, f"{root}/tables"), f"{root}/bronze"

    def parse(batch: int) -> tuple[DataFrame, Row]:
        """Everything loaded up to a batch, and its files and records."""
        append_new_files(spark.read.parquet(f"{root}/landing/batch={batch}"), bronze_dir, batch)
        bronze, new = bronze_rows(spark, bronze_dir).where(F.col("load_id") <= batch), F.col("load_id") == batch
        tables.prepare(batch, bronze.where(new))
        return bronze, bronze.groupBy().agg(
            F.count_if(new), F.coalesce(F.sum(F.when(new, F.col("record_count"))), F.lit(0)),
            F.count(F.lit(1)), F.coalesce(F.sum("record_count"), F.lit(0))).first()

    batches = arrive(file_rows, batches, f"{root}/landing", unplanned_batch)
    loads, changes, ahead = [], [], ThreadPoolExecutor(max_workers=1)  # one thread, as a load skips the paths of earlier ones
    try:
        for batch, parsed in [(b, ahead.submit(parse, b)) for b in batches]:
            bronze, size = parsed.result()
            changes.append(tables.apply(batch, bronze.where(F.col("load_id") == batch), bronze).select(F.lit(batch).alias("batch"), "*"))
            loads.append((batch, *size, tables.loads[batch]["published"]))
    finally:
        ahead.shutdown(cancel_futures=True)
    kinds = "batch int, new_files bigint, new_records bigint, total_files bigint, total_records bigint, published boolean"
    return spark.createDataFrame(loads, kinds), union_all(changes)
