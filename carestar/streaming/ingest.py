"""Append each newly landed file path to bronze exactly once.

The seen paths live in bronze itself and in the stream checkpoint: a
restarted stream resumes after the last committed micro-batch, and a
micro-batch that is run again finds its committed output and writes nothing,
so no file is lost or loaded twice.  Renamed files are new paths and load
again; overwritten versions of a seen path are ignored.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carestar.operators.dedup import spread
from carestar.operators.joins import checked_broadcast
from carestar.session import configure
from carestar.sources.bronze import loaded_files, parse_bundles
from carestar.sources.files import FILE_COLUMNS, FILE_ROW_SCHEMA

log = logging.getLogger(__name__)


BRONZE_OUTPUT = ["file_path", "file_name", "file_size", "file_modified", "bundle_resource_type", "bundle_type",
                 "record_count", "is_valid_bundle"]


# Late files are loaded whatever their age; by default a stream skips files a week older than the newest.
ANY_AGE = "36500d"


def file_rows_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed file rows kept as Parquet (one row per file version)."""
    reader = spark.readStream.schema(FILE_ROW_SCHEMA).option("basePath", folder).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{glob}").select(*FILE_COLUMNS)


def landed_files_stream(spark: SparkSession, landing_dir: str, glob: str = "*.json",
                        max_files_per_trigger: int | None = 10_000) -> DataFrame:
    """A stream of whole JSON files arriving in a landing folder, with their metadata.

    Each micro-batch takes at most ``max_files_per_trigger`` files, oldest
    first, so a large backlog is loaded in bounded steps.
    """
    reader = spark.readStream.option("pathGlobFilter", glob).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.text(landing_dir, wholetext=True)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.col("value").alias("raw_text"),
    )


def finished_loads(spark: SparkSession, bronze_dir: str, load_id: int | None = None, source: str = "") -> list[str]:
    """Folders of the loads, or of one load or source, that were written to the end.

    Each attempt at a load writes a folder of its own, and Spark marks it when
    the last file is in place.  What an interrupted attempt left is never read.
    """
    load = "*" if load_id is None else load_id
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{bronze_dir}/load_id={load}/attempt={source}*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [f.getPath().getParent().toString() for f in found]


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame | None:
    """Every finished load, or None before the first."""
    folders = finished_loads(spark, bronze_dir)
    return spark.read.option("basePath", bronze_dir).parquet(*folders).drop("attempt") if folders else None


def append_new_files(batch: DataFrame, bronze_dir: str, load_id: int | None = None, source: str = "a") -> None:
    """Append the file rows of one load to bronze, skipping paths loaded before.

    A load is known by its ``load_id`` or, if it has none, by its ``source``; it then gets
    the next free number.

    This is the body of every micro-batch, and can be called directly to load
    a batch of file rows.  A load writes into its own folder; when a restart
    runs a load that was finished, nothing is written again, and one that was
    interrupted is written anew beside its remains.  Nothing is ever deleted.
    """
    spark = batch.sparkSession
    if finished_loads(spark, bronze_dir, load_id, source):
        return  # this load was finished before a restart; loading it again would duplicate it
    if load_id is None:
        taken = [int(folder.split("/load_id=")[1].split("/")[0]) for folder in finished_loads(spark, bronze_dir)]
        load_id = max(taken, default=-1) + 1
    out = f"{bronze_dir}/load_id={load_id}/attempt={source}{uuid.uuid4().hex}"
    fresh = loaded_files(spread(batch))
    existing = read_bronze(spark, bronze_dir)
    if existing is not None:
        # Look the batch's paths up in bronze: the batch is small and is broadcast,
        # bronze's path column is scanned without a shuffle.
        paths = checked_broadcast(fresh.select("file_path"))
        earlier = existing.where(F.col("load_id") < load_id).select("file_path")
        seen = earlier.join(paths, "file_path", "left_semi")
        fresh = fresh.join(seen, "file_path", "left_anti")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    parsed = parse_bundles(fresh, ingest_ts=F.lit(now).cast("timestamp"))
    parsed.write.mode("append").parquet(out)
    counts = spark.read.parquet(out).agg(
        F.lit(now).cast("timestamp").alias("loaded_at"),
        F.count(F.lit(1)).alias("files"), F.count_if(~F.col("is_valid_bundle")).alias("not_bundles"))
    # one row per load: the is_valid_bundle warning count of that load
    counts.coalesce(1).write.mode("append").parquet(f"{bronze_dir}_warnings/load_id={load_id}")
    stats = spark.read.parquet(f"{bronze_dir}_warnings/load_id={load_id}").first()
    log.warning("bronze load %s: %s files, %s fail is_valid_bundle", load_id, stats["files"], stats["not_bundles"])


def _append_batch(bronze_dir: str, checkpoint_dir: str):
    """The step of a stream; a stream is known by the id in its checkpoint, whose batches count from 0."""
    def process(batch: DataFrame, batch_id: int) -> None:
        stream = json.loads(batch.sparkSession.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]
        append_new_files(batch, bronze_dir, source=f"{stream}-{batch_id}-")
    return process


def ingest_new_files(stream: DataFrame, bronze_dir: str, checkpoint_dir: str, wait: bool = True) -> StreamingQuery:
    """Run the stream until every file available now is loaded into ``bronze_dir``.

    Each micro-batch also writes its warning counts (files, files whose
    top-level type is not ``Bundle``) to ``<bronze_dir>_warnings``.
    """
    configure(stream.sparkSession)
    query = (stream.writeStream.foreachBatch(_append_batch(bronze_dir, checkpoint_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def bronze_rows(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Bronze as stored, every load together."""
    df = read_bronze(spark, bronze_dir)
    if df is None:
        raise FileNotFoundError(f"no bronze loads in {bronze_dir}")
    return df
