"""Landed files as rows: ``file_path, file_name, file_size, file_modified, raw_text``.

A landing folder can be scanned directly (:func:`scan_whole_files`), or its
file rows can already sit in Parquet tables (:func:`read_file_rows`).  The
rest of the pipeline only sees the rows.
"""

from __future__ import annotations

from fnmatch import fnmatch
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.session import configure

FILE_COLUMNS = ["file_path", "file_name", "file_size", "file_modified", "raw_text"]
FILE_ROW_SCHEMA = "file_path string, file_name string, file_size bigint, file_modified timestamp, raw_text string"

# The two tables holding landed file rows: patient bundles and the shared directory.
FILE_TABLES = ("bundle_files", "directory_files")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file version from the file-row tables of ``data_dir``."""
    paths = [table_path(data_dir, t) for t in FILE_TABLES]
    # the schema is known, so no file footer is read while planning
    return configure(spark).read.schema(FILE_ROW_SCHEMA).parquet(*paths)


def scan_whole_files(spark: SparkSession, landing_dir: str, glob: str = "*.json") -> DataFrame:
    """One row per file of a landing folder, text untouched, with its file metadata.

    Names starting with ``_`` or ``.`` are skipped by the file source.
    """
    df = spark.read.option("pathGlobFilter", glob).text(landing_dir, wholetext=True)
    texts = df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.col("value").alias("raw_text"),
    )
    return texts.unionByName(empty_files(spark, landing_dir, glob))


def file_uri(path: str) -> str:
    """A path as the file systems expect it: a plain absolute path, or a URI with everything but its scheme and
    host percent-encoded.  ``path`` names its file as it is, accents, blanks, ``+`` and ``%`` included."""
    scheme, found, rest = path.partition(":/")
    return f"{scheme}:/{quote(rest)}" if found else f"file://{quote(path)}"


def empty_files(spark: SparkSession, landing_dir: str, glob: str = "*.json") -> DataFrame:
    """The files of a landing folder without a byte, which Spark's file sources leave out, as file rows."""
    folder = file_uri(landing_dir.rstrip("/"))

    def listed(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        for _ in batches:
            system, path = pafs.FileSystem.from_uri(folder)
            found = [(f"{folder}/{quote(f.base_name)}", quote(f.base_name), f.mtime) for f in system.get_file_info(pafs.FileSelector(path))
                     if f.is_file and f.size == 0 and fnmatch(f.base_name, glob) and f.base_name[0] not in "_."]
            yield pa.record_batch([pa.array([f[i] for f in found], kind) for i, kind in enumerate(
                (pa.string(), pa.string(), pa.timestamp("us", "UTC")))], names=["file_path", "file_name", "file_modified"])

    names = spark.range(1).coalesce(1).mapInArrow(listed, "file_path string, file_name string, file_modified timestamp")
    return names.select("file_path", "file_name", F.lit(0).cast("bigint").alias("file_size"), "file_modified", F.lit("").alias("raw_text"))
