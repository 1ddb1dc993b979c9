"""Landing: list the source bucket, plan batches, copy a batch, verify it.

The source listing is a DataFrame ``object_name, object_size, object_path,
last_modified`` (for instance from ``binaryFile`` without its content, see
:func:`list_source`).  Planning uses global positions computed in a
distributed way; copying happens on executors, one task per group of files.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.text import percent_decode
from carestar.operators.joins import checked_broadcast
from carestar.operators.ranking import global_position
from carestar.operators.lineage import cut
from carestar.sources.files import file_uri

# Names of the two shared directory files start with these.
REFERENCE_PREFIXES = ("hospitalInformation", "practitionerInformation")

DEFAULT_SAMPLE = 50
DEFAULT_LATER_BATCHES = 4


def list_source(spark: SparkSession, source_dir: str, glob: str = "*") -> DataFrame:
    """Listing of a readable source folder, content not read."""
    df = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(source_dir)
    return df.select(
        F.element_at(F.split("path", "/"), -1).alias("object_name"),
        F.col("length").alias("object_size"),
        F.col("path").alias("object_path"),
        F.col("modificationTime").alias("last_modified"),
    )


def file_manifest(objects: DataFrame) -> DataFrame:
    """JSON objects of the listing: decoded ``name``, ``size``, ``path`` and ``is_reference``."""
    name = percent_decode(F.col("object_name"))
    is_ref = None
    for prefix in REFERENCE_PREFIXES:
        c = name.startswith(prefix)
        is_ref = c if is_ref is None else is_ref | c
    return objects.where(F.col("object_name").endswith(".json")).select(
        name.alias("name"), F.col("object_size").alias("size"), F.col("object_path").alias("path"),
        is_ref.alias("is_reference"))


def systematic_sample(manifest: DataFrame, n: int = DEFAULT_SAMPLE) -> DataFrame:
    """A repeatable sample spread over the size range.

    Files are ordered by ``(size, name)``; position ``floor(i * (N / n))`` is
    taken for ``i`` in ``0..n-1`` (``N / n`` in double precision).  A file picked
    twice appears once.
    """
    ranked = global_position(manifest, [F.col("size").asc(), F.col("name").asc(), F.col("path").asc()])
    total = ranked.count()
    if total == 0:
        return ranked.select("name", "size", "path")
    step = total / n
    spark = manifest.sparkSession
    # n rows: a proven bound for the broadcast
    picks = spark.range(n).select(F.floor(F.col("id") * F.lit(step)).cast("bigint").alias("pos")).distinct()
    return ranked.join(F.broadcast(picks), "pos").select("name", "size", "path")


def assign_batches(manifest: DataFrame, n: int = DEFAULT_SAMPLE, later: int = DEFAULT_LATER_BATCHES) -> DataFrame:
    """``name, batch``: batch 1 holds the sample and the directory files; the other
    names, in code-point order, fill batches 2.. in chunks of ``ceil(R / later)``."""
    first = (systematic_sample(manifest, n).select("name")
             .unionByName(manifest.where("is_reference").select("name")).distinct())
    first = checked_broadcast(first)
    rest = manifest.select("name").distinct().join(first, "name", "left_anti")
    ranked = global_position(rest, [F.col("name").asc()])
    r = ranked.count()
    chunk = max(1, math.ceil(r / later)) if r else 1
    later_batches = ranked.select("name", (F.lit(2) + F.floor(F.col("pos") / F.lit(chunk))).cast("int").alias("batch"))
    return first.select("name", F.lit(1).alias("batch")).unionByName(later_batches)


def landing_names(landed: DataFrame) -> DataFrame:
    """The files in the landing folder now: latest version per path, decoded name and size."""
    latest = landed.groupBy("file_path").agg(
        F.max_by(F.struct("file_name", "file_size"), F.struct("file_modified", "file_size")).alias("v"))
    return latest.select(percent_decode(F.col("v.file_name")).alias("name"), F.col("v.file_size").alias("size"))


def plan_copy(batch_files: DataFrame, landing: DataFrame) -> DataFrame:
    """``name, size, path, action`` for each planned file: ``skipped`` when the landing
    holds it with the same size, ``replaced`` when the size differs, else ``copied``."""
    there = landing.groupBy("name").agg(F.collect_set("size").alias("_sizes"))
    joined = batch_files.join(there, "name", "left")
    action = (F.when(F.col("_sizes").isNull(), F.lit("copied"))
              .when(F.array_contains("_sizes", F.col("size")), F.lit("skipped"))
              .otherwise(F.lit("replaced")))
    return joined.select("name", "size", "path", action.alias("action"))


def batch_files(manifest: DataFrame, batches: DataFrame, batch: int) -> DataFrame:
    """Manifest rows of one batch, one per decoded name (the first path by code point)."""
    names = batches.where(F.col("batch") == batch).select("name")
    rows = manifest.join(names, "name", "left_semi")
    return rows.groupBy("name").agg(F.min_by(F.struct("size", "path"), F.col("path")).alias("v")).select(
        "name", F.col("v.size").alias("size"), F.col("v.path").alias("path"))


def missing_after_copy(planned: DataFrame, landing: DataFrame) -> DataFrame:
    """Planned names that no landing name equals; size is not compared."""
    return planned.select("name").distinct().join(landing.select("name"), "name", "left_anti")


def copy_files(plan: DataFrame, target_dir: str, files_per_task: int = 20) -> DataFrame:
    """Copy the ``copied`` and ``replaced`` files of a plan into ``target_dir``, byte for byte.

    Runs on executors: files are spread over tasks and each task streams its
    files with ``pyarrow.fs`` (local disk, HDFS, S3, GCS ...).  Returns
    ``name, action, bytes`` for the files written.
    """
    todo = plan.where(F.col("action").isin("copied", "replaced")).select("name", "path", "action")
    n = todo.count()
    if n == 0:
        return todo.select("name", "action", F.lit(0).cast("bigint").alias("bytes")).limit(0)
    parts = max(1, math.ceil(n / files_per_task))
    target = target_dir.rstrip("/")

    def write(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        for batch in batches:
            names, paths, actions, sizes = [], [], [], []
            for name, path, action in zip(*(batch.column(i).to_pylist() for i in range(3))):
                src_fs, src_path = pafs.FileSystem.from_uri(file_uri(path))
                dst_fs, dst_path = pafs.FileSystem.from_uri(file_uri(f"{target}/{name}"))
                written = 0
                with src_fs.open_input_stream(src_path) as src, dst_fs.open_output_stream(dst_path) as dst:
                    while True:
                        chunk = src.read(1 << 20)
                        if not chunk:
                            break
                        dst.write(chunk)
                        written += len(chunk)
                names.append(name)
                paths.append(path)
                actions.append(action)
                sizes.append(written)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(actions, pa.string()),
                                              pa.array(sizes, pa.int64())], ["name", "action", "bytes"])

    return todo.repartition(parts).mapInArrow(write, "name string, action string, bytes long")


class IncompleteLanding(RuntimeError):
    """Planned files are missing from the landing folder after a copy."""


def make_folder(spark: SparkSession, folder: str) -> None:
    """Make a folder in whatever file system its path names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)


def is_web(path: Column) -> Column:
    """Web addresses can be planned, but no file system reads them."""
    return F.lower(path).rlike("^https?://")


def copy_batch(planned: DataFrame, landing_dir: str, landed: DataFrame | None = None, files_per_task: int = 20) -> DataFrame:
    """Copy planned files (``name``, ``size``, ``path``) into ``landing_dir`` and verify that none is missing.

    Files that ``landing_dir`` or ``landed`` (``name``, ``size``) holds with the source size are
    skipped, those with another size replaced.  Web addresses are only planned.  Raises
    :class:`IncompleteLanding` when a file that was to be copied is absent after it.
    Returns the plan: ``name, size, path, action``.
    """
    spark = planned.sparkSession

    def there() -> DataFrame:
        listing = list_source(spark, landing_dir)
        return listing.select(F.col("object_name").alias("name"), F.col("object_size").alias("size"))

    plan = cut(plan_copy(planned, there() if landed is None else there().unionByName(landed)))
    todo = plan.where(~is_web(F.col("path")) & (F.col("action") != "skipped"))
    copy_files(todo, landing_dir, files_per_task).write.format("noop").mode("overwrite").save()
    missing = missing_after_copy(todo, there())
    if missing.limit(1).count():
        names = [r["name"] for r in missing.limit(20).collect()]
        raise IncompleteLanding(f"{missing.count()} planned files missing, e.g. {names}")
    return plan


def land_batch(spark: SparkSession, manifest: DataFrame, batches: DataFrame, batch: int, landing_dir: str,
               files_per_task: int = 20) -> DataFrame:
    """Copy one planned batch into ``landing_dir`` with :func:`copy_batch`; ``action, files`` counts of the run."""
    plan = copy_batch(batch_files(manifest, batches, batch), landing_dir, files_per_task=files_per_task)
    return plan.groupBy("action").agg(F.count(F.lit(1)).alias("files"))
