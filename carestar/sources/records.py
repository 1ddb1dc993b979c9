"""An independent second route to the records of loaded files.

It reads each file as a whole JSON document with a fixed schema (the
Jackson reader) instead of the variant parser, so entry counts from the two
routes can be cross-checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.json import end_mark

RECORD_SCHEMA = "struct<entry: array<struct<fullUrl: string, resource: struct<resourceType: string>>>>"
FOLDER_SCHEMA = "entry array<struct<fullUrl: string, resource: struct<resourceType: string>>>"


def scan_json_records(files: DataFrame) -> DataFrame:
    """One row per entry of each file that is a JSON object with an ``entry`` array:
    ``file_name, full_url, resource_type``."""
    # The number behind the document shows that the text ends with it.
    text = F.col("raw_text")
    whole = F.concat(F.lit('{"doc":'), text, F.lit(',"end":'), end_mark(text), F.lit("}"))
    read = files.select("file_name", end_mark(text).alias("end"), F.from_json(whole, f"struct<doc: {RECORD_SCHEMA}, end: string>").alias("read"))
    return (read.where(F.col("read.end") == F.col("end")).select("file_name", F.explode("read.doc.entry").alias("e"))
            .select("file_name", F.col("e.fullUrl").alias("full_url"),
                    F.col("e.resource.resourceType").alias("resource_type")))


def scan_json_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The same rows read straight from a folder of multi-line JSON bundles."""
    df = (spark.read.schema(FOLDER_SCHEMA)
          .option("multiLine", True).json(folder))
    return (df.select(F.col("_metadata.file_name").alias("file_name"), F.explode("entry").alias("e"))
            .select("file_name", F.col("e.fullUrl").alias("full_url"),
                    F.col("e.resource.resourceType").alias("resource_type")))
