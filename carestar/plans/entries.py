"""Entries: one row per record of every parsed bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.json import field, variant_at
from carestar.sources.bronze import bundle_entries

ENTRY_COLUMNS = ["file_name", "bundle_type", "entry_index", "full_url", "resource_type", "resource_id", "patient_id"]


def explode_entries(bronze: DataFrame) -> DataFrame:
    """Unnest ``entry[]`` of each parsed bundle.

    ``patient_id`` is the file's Patient id computed at parse time (see
    ``bundle_patient_id``), so records are tagged without a shuffle by file.
    Files whose ``entry`` is not an array give no rows.
    """
    arr = bundle_entries(F.col("large_entry"))
    exploded = bronze.select(
        "file_name", "bundle_type", F.col("bundle_patient_id").alias("patient_id"),
        F.posexplode(arr).alias("entry_index", "entry"),
    )
    return exploded.select(
        "file_name", "bundle_type", "entry_index",
        field(F.col("entry"), "$.fullUrl").alias("full_url"),
        field(F.col("entry"), "$.resource.resourceType").alias("resource_type"),
        field(F.col("entry"), "$.resource.id").alias("resource_id"),
        "patient_id",
        variant_at(F.col("entry"), "$.resource").alias("resource"),
    )


# Stored entries lie in folders by this copy of the type: a folder name can't tell an empty type from none.
TYPE_FOLDER = "type_folder"


def of_type(entries: DataFrame, resource_type: str) -> DataFrame:
    """Entries of one type; on stored entries this reads a single partition folder."""
    rows = entries.where(F.col("resource_type") == F.lit(resource_type))
    return rows.where(F.col(TYPE_FOLDER) == F.lit(resource_type)) if TYPE_FOLDER in entries.columns else rows
