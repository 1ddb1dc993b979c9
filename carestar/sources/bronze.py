"""Bronze: one row per loaded file, parsed once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.json import field, once, parse_document, parse_large_bundle
from carestar.operators.dedup import first_version


def loaded_files(file_rows: DataFrame) -> DataFrame:
    """The version of each path that a write-once loader sees: the earliest
    ``file_modified`` (ties: smallest text).  Later versions are overwrites and
    are ignored."""
    return first_version(file_rows, "file_path", ["file_modified", "raw_text"])


# Bytes up to which a document is parsed as one value; a value holds 128 MB, and numbers take more room than their text.
ONE_VALUE = 32 << 20


def parse_bundles(files: DataFrame, ingest_ts: Column | None = None, one_value: int = ONE_VALUE) -> DataFrame:
    """Add ``ingest_ts``, the parsed ``bundle`` and its envelope fields.

    Invalid JSON (and JSON repeating a key) keeps its row with NULL ``bundle``, and
    ``is_json`` is false.  A document of over ``one_value`` bytes is read record by record:
    its records are in ``large_entry`` and its ``bundle`` is NULL.
    ``record_count`` is the size of the top-level ``entry`` array, NULL if it
    is absent or not an array.  ``bundle_patient_id`` is the greatest Patient
    id among the entries; it is computed once per file here, where the file is
    one row, so that unnesting needs neither a shuffle by file nor a second
    pass over the document per record.
    """
    large = F.octet_length("raw_text") > one_value
    with_doc = files.withColumns({"bundle": F.when(~large, parse_document(F.col("raw_text"))),
                                  "large": F.when(large, parse_large_bundle(F.col("raw_text")))})
    rtype = F.coalesce(field(F.col("bundle"), "$.resourceType"), F.col("large.resourceType"))

    def counted(entries: Column) -> Column:
        patients = F.filter(entries, lambda e: field(e, "$.resource.resourceType") == F.lit("Patient"))
        return F.struct(F.array_size(entries).alias("records"), F.array_max(F.transform(patients, lambda e: field(e, "$.resource.id"))).alias("patient"))

    return with_doc.withColumn("counted", once(bundle_entries(F.col("large.entry")), counted)).select(
        *files.columns,
        (ingest_ts if ingest_ts is not None else F.current_timestamp()).alias("ingest_ts"),
        "bundle",
        F.col("large.entry").alias("large_entry"),
        (F.col("bundle").isNotNull() | F.col("large").isNotNull()).alias("is_json"),
        rtype.alias("bundle_resource_type"),
        F.coalesce(field(F.col("bundle"), "$.type"), F.col("large.type")).alias("bundle_type"),
        F.col("counted.records").alias("record_count"),
        F.coalesce(rtype == F.lit("Bundle"), F.lit(False)).alias("is_valid_bundle"),
        F.col("counted.patient").alias("bundle_patient_id"),
    )


def bundle_entries(large: Column) -> Column:
    """The records of a parsed bundle, whichever way it was read."""
    return F.coalesce(field(F.col("bundle"), "$.entry", "array<variant>"), large)


BRONZE_COLUMNS = ["file_name", "file_size", "file_modified", "bundle_resource_type", "bundle_type", "record_count"]
