"""Save all profile sections as JSON; a rerun skips sections already saved."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.plans import profile


def sections(wh) -> dict:
    """Profile sections by name, each a lazy DataFrame."""
    e, b = wh.entries, wh.bronze
    refs = wh.table("references")
    return {
        "files": profile.profile_files(b),
        "bundle_types": profile.profile_bundle_types(b),
        "resources": profile.profile_resources(e),
        "fields": profile.profile_field_fill(e),
        "code_systems": profile.profile_code_systems(e),
        "top_codes": profile.profile_top_codes(e),
        "value_types": profile.profile_value_types(b),
        "top_units": profile.profile_top_units(e),
        "dates": profile.profile_date_ranges(e),
        "patients": profile.profile_patients(e),
        "demographics": profile.profile_demographics(e),
        "top_cities": profile.profile_top_cities(e),
        "encounter_span": profile.profile_encounter_span(e),
        "reference_kinds": profile.profile_reference_kinds(refs),
        "links": profile.link_coverage(e, refs),
        "broken_local_links": profile.broken_local_links(e, refs),
        "text_damage": profile.profile_text_damage(b),
    }


def _done(spark, marker: str) -> tuple[int, str] | None:
    """``(rows, folder)`` of a finished section, from its marker, else None."""
    try:
        row = spark.read.text(marker).first()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if not row:
        return None
    rows, folder = row[0].split("\t", 1)
    return int(rows), folder


def save_profile(wh, out_dir: str) -> DataFrame:
    """Write each section as JSON under ``out_dir/<section>`` and return
    ``section, rows, status, path`` (``saved``, or ``kept`` when a finished
    section was found).  Each attempt writes its own folder and a marker names
    the finished one, so a rerun after a stop neither redoes nor deletes anything."""
    spark = wh.spark
    out = []
    for name, df in sections(wh).items():
        marker = f"{out_dir}/done/{name}"
        done = _done(spark, marker)
        if done is not None:
            out.append((name, done[0], done[1], "kept"))
            continue
        path = f"{out_dir}/{name}/{uuid.uuid4().hex}"
        df.write.json(path)
        rows = spark.read.schema(df.schema).json(path).count()
        spark.createDataFrame([(f"{rows}\t{path}",)], "value string").coalesce(1).write.text(marker)
        out.append((name, rows, path, "saved"))
    return spark.createDataFrame(out, "section string, rows bigint, path string, status string").select(
        "section", "rows", "status", F.col("path"))
