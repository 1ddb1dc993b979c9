"""Data quality: row rules, quarantine, reconciliation and the publication gate.

Quarantine never removes a record from its table: it lists each broken rule
once, with the offending value and a reason, next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.functions.links import link_key
from carestar.operators.joins import orphans, orphans_any_key
from carestar.operators.rules import rule_counts, union_all
from carestar.plans.silver import TYPED_TABLES

QUARANTINE_COLUMNS = ["rule_id", "resource_type", "resource_id", "patient_id", "field", "original_value",
                      "reason", "file_name"]

# Fixed reasons of the quarantine rules.
NO_PRACTITIONER = "No practitioner with this NPI in the reference file"
NO_ORGANIZATION = "No organization with this identifier in the reference file"
NO_LOCATION = "No location with this identifier in the reference file"
NO_VISIT = "Visit id not found among this dataset's encounters"
NO_PATIENT = "Patient id not found among this dataset's patients"
NO_BIRTH_DATE = "Birth date missing or not a valid date"
NO_START = "Visit start missing or not a valid timestamp"
NO_VALUE = "Observation has none of the four known value shapes"


def _rows(df: DataFrame, rule_id: str, resource_type: str, resource_id: str, field: str,
          original: Column, reason: str) -> DataFrame:
    return df.select(
        F.lit(rule_id).alias("rule_id"), F.lit(resource_type).alias("resource_type"),
        F.col(resource_id).alias("resource_id"), F.col("patient_id").cast("string").alias("patient_id"),
        F.lit(field).alias("field"), original.cast("string").alias("original_value"),
        F.lit(reason).alias("reason"), F.col("file_name"),
    )


def nn(name: str) -> Column:
    return F.col(name).isNotNull()


CLINICAL_TABLES = ["silver_condition", "silver_procedure", "silver_immunization", "silver_medication_request",
                   "silver_observation", "silver_claim"]


def warn_rules(wh) -> DataFrame:
    """Passed and failed rows of the eleven warn-only rules; rows are kept either way."""
    wh.build(["silver_patient", "silver_encounter", "silver_observation_component"] + CLINICAL_TABLES)
    parts = [
        rule_counts(wh.bronze, "bronze_bundles", {"is_valid_bundle": F.col("bundle_resource_type") == F.lit("Bundle")}),
        rule_counts(wh.patient, "silver_patient", {"has_birth_date": nn("birth_date"), "has_gender": nn("gender")}),
        rule_counts(wh.encounter, "silver_encounter", {"has_start": nn("start_at")}),
        rule_counts(wh.condition, "silver_condition", {"has_code": nn("code")}),
        rule_counts(wh.procedure, "silver_procedure", {"has_code": nn("code")}),
        rule_counts(wh.immunization, "silver_immunization", {"has_vaccine_code": nn("vaccine_code")}),
        rule_counts(wh.medication_request, "silver_medication_request",
                    {"drug_code_or_reference": nn("rx_code") | nn("medication_link")}),
        rule_counts(wh.observation, "silver_observation", {"has_value_type": nn("value_type")}),
        rule_counts(wh.observation_component, "silver_observation_component", {"has_code": nn("code")}),
        rule_counts(wh.claim, "silver_claim", {"has_total": nn("total_amount")}),
    ]
    return union_all(parts)


def fail_rules(wh) -> DataFrame:
    """Violations of the five rules that stop an update: ``table_name, rule, failed, passed``."""
    parts = [
        rule_counts(wh.entries, "silver_entries", {"has_resource_type": nn("resource_type"),
                                                   "has_full_url": nn("full_url")}),
        rule_counts(wh.practitioner, "silver_practitioner", {"has_npi": nn("npi")}),
        rule_counts(wh.organization, "silver_organization", {"has_key": nn("link_key")}),
        rule_counts(wh.location, "silver_location",
                    {"has_key_or_is_kind": nn("link_key") | (F.col("mode") == F.lit("kind"))}),
    ]
    return union_all(parts).select("table_name", "rule", "failed", (F.col("failed") == 0).alias("passed"))


def quarantine_directory_links(wh, known=None) -> DataFrame:
    """Rule Q3: directory links that resolve to nothing.

    The records of ``wh`` are judged by the directory of ``known``, by default its own.
    """
    known = known or wh
    enc = wh.encounter
    loc = known.location
    parts = [
        _rows(enc.where(F.col("practitioner_link").isNotNull() & F.col("practitioner_id").isNull()),
              "Q3", "Encounter", "encounter_id", "practitioner", F.col("practitioner_link"), NO_PRACTITIONER),
        _rows(enc.where(F.col("organization_link").isNotNull() & F.col("organization_id").isNull()),
              "Q3", "Encounter", "encounter_id", "organization", F.col("organization_link"), NO_ORGANIZATION),
        _rows(enc.where(F.col("location_link").isNotNull() & F.col("location_id").isNull()),
              "Q3", "Encounter", "encounter_id", "location", F.col("location_link"), NO_LOCATION),
    ]
    for df, rtype, rid in [(wh.procedure, "Procedure", "procedure_id"),
                           (wh.immunization, "Immunization", "immunization_id")]:
        linked = df.where(F.col("location_link").isNotNull())
        missing = orphans_any_key(linked, link_key(linked["location_link"]), loc, ["link_key", "location_id"])
        parts.append(_rows(missing, "Q3", rtype, rid, "location", F.col("location_link"), NO_LOCATION))
    mr = wh.medication_request.where(F.col("requester_npi").isNotNull())
    parts.append(_rows(orphans(mr, mr["requester_npi"], known.practitioner, "npi"),
                       "Q3", "MedicationRequest", "medication_request_id", "requester", F.col("requester_link"),
                       NO_PRACTITIONER))
    cl = wh.claim.where(F.col("provider_link").isNotNull())
    parts.append(_rows(orphans(cl, link_key(cl["provider_link"]), known.organization, "link_key"),
                       "Q3", "Claim", "claim_id", "provider", F.col("provider_link"), NO_ORGANIZATION))
    return union_all(parts)


def clinical_links(wh) -> DataFrame:
    """``resource_type, resource_id, patient_id, encounter_id, file_name`` of the six clinical tables."""
    tables = [(wh.condition, "Condition", "condition_id"), (wh.procedure, "Procedure", "procedure_id"),
              (wh.immunization, "Immunization", "immunization_id"),
              (wh.medication_request, "MedicationRequest", "medication_request_id"),
              (wh.observation, "Observation", "observation_id"), (wh.claim, "Claim", "claim_id")]
    return union_all([df.select(F.lit(t).alias("resource_type"), F.col(i).alias("resource_id"), "patient_id",
                                "encounter_id", "file_name") for df, t, i in tables])


def quarantine_local_links(wh, known=None) -> DataFrame:
    """Rule Q2: visit links to no known visit, and visits of no known patient.

    The records of ``wh`` are judged by the visits and patients of ``known``, by default its own.
    """
    known = known or wh
    links = clinical_links(wh).where(F.col("encounter_id").isNotNull())
    lost_visits = orphans(links, links["encounter_id"], known.encounter, "encounter_id")
    visit_rows = lost_visits.select(
        F.lit("Q2").alias("rule_id"), "resource_type", "resource_id", "patient_id",
        F.lit("encounter").alias("field"), F.col("encounter_id").alias("original_value"),
        F.lit(NO_VISIT).alias("reason"), "file_name")
    enc = wh.encounter
    lost_patients = orphans(enc, enc["patient_id"], known.patient, "patient_id")
    patient_rows = _rows(lost_patients, "Q2", "Encounter", "encounter_id", "patient", F.col("patient_id"), NO_PATIENT)
    return visit_rows.unionByName(patient_rows)


def quarantine_required_fields(wh) -> DataFrame:
    """Rule Q4: required values that are missing or do not convert."""
    none = F.lit(None).cast("string")
    return union_all([
        _rows(wh.patient.where(F.col("birth_date").isNull()), "Q4", "Patient", "patient_id", "birth_date",
              none, NO_BIRTH_DATE),
        _rows(wh.encounter.where(F.col("start_at").isNull()), "Q4", "Encounter", "encounter_id", "start_at",
              none, NO_START),
        _rows(wh.observation.where(F.col("value_type").isNull()), "Q4", "Observation", "observation_id", "value",
              none, NO_VALUE),
    ])


def quarantine(wh) -> DataFrame:
    """Every broken rule, one row each."""
    wh.build(["silver_patient", "silver_encounter"] + CLINICAL_TABLES)
    return issues(wh, wh)


def issues(records, known) -> DataFrame:
    """Every rule that ``records`` break, where links may lead to what is ``known``."""
    return union_all([quarantine_directory_links(records, known), quarantine_local_links(records, known),
                      quarantine_required_fields(records)]).select(*QUARANTINE_COLUMNS)


def quarantine_files(bronze: DataFrame) -> DataFrame:
    """Rule Q1: loaded files that are no bundle or give no records, with their text and the first reason that applies."""
    reason = (F.when(F.col("raw_text").rlike(r"^\s*$"), "empty file")
              .when(~F.col("is_json"), "invalid JSON")
              .when(~F.col("is_valid_bundle"), "not a Bundle")
              .when(F.coalesce("record_count", F.lit(0)) == 0, "no records"))
    return bronze.select("file_path", "file_name", "file_size", F.lit("Q1").alias("rule_id"), reason.alias("reason"), "raw_text").where(
        "reason is not null")


def duplicate_resource_ids(entries: DataFrame) -> DataFrame:
    return (entries.groupBy("resource_type", "resource_id").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def readings_unit_mix(vitals: DataFrame) -> DataFrame:
    """Readings per measure and unit, and each unit's share of its measure: a second unit is a delivery to convert."""
    units = vitals.groupBy("measure", "unit").agg(F.count(F.lit(1)).alias("readings"))
    whole = F.sum("readings").over(Window.partitionBy("measure"))  # one row per unit
    return units.select("measure", "unit", "readings", (F.col("readings") / whole).alias("unit_share"))


def location_directory_audit(location: DataFrame, encounter: DataFrame) -> DataFrame:
    """Locations that can multiply visits: those that share an identifier, and ``kind`` locations without one.

    ``visits`` counts the visits that link the location.
    """
    sharing = location.where("link_key is not null").groupBy("link_key").agg(F.count(F.lit(1)).alias("sharing"))
    visits = encounter.where("location_id is not null").groupBy("location_id").agg(
        F.countDistinct("encounter_id").alias("visits"))
    rows = location.join(sharing, "link_key", "left").join(visits, "location_id", "left")
    defect = F.when(F.col("sharing") > 1, "shared identifier").when(
        F.col("link_key").isNull() & (F.col("mode") == "kind"), "kind without identifier")
    return rows.select("file_name", "location_id", "name", "link_key", defect.alias("defect"),
                       F.coalesce("sharing", F.lit(1)).cast("bigint").alias("locations"),
                       F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits")).where("defect is not null")


def files_without_one_patient(entries: DataFrame) -> DataFrame:
    return (entries.where(F.col("bundle_type") == F.lit("transaction"))
            .groupBy("file_name")
            .agg(F.count_if(F.col("resource_type") == F.lit("Patient")).alias("patients"))
            .where(F.col("patients") != 1))


def typed_counts(wh) -> DataFrame:
    """Row count of each typed silver table, as ``resource_type, typed_rows``."""
    return union_all([wh.typed(t).agg(F.count(F.lit(1)).alias("typed_rows"))
                      .select(F.lit(t).alias("resource_type"), "typed_rows") for t in TYPED_TABLES])


def typed_rows_missing(wh) -> DataFrame:
    spark: SparkSession = wh.spark
    wh.build(list(TYPED_TABLES.values()))
    types = spark.createDataFrame([(t,) for t in TYPED_TABLES], "resource_type string")
    entry_counts = (wh.entries.where(F.col("resource_type").isin(list(TYPED_TABLES)))
                    .groupBy("resource_type").agg(F.count(F.lit(1)).alias("entries")))
    out = (types.join(entry_counts, "resource_type", "left").join(typed_counts(wh), "resource_type", "left")
           .select("resource_type", F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
                   F.coalesce("typed_rows", F.lit(0)).cast("bigint").alias("typed_rows")))
    return out.withColumn("gap", F.abs(F.col("entries") - F.col("typed_rows")))


RECONCILIATION_COUNTS = ["files_in_bronze", "files_not_bundles", "records_in_bronze", "rows_in_silver",
                         "patient_files_without_one_patient", "encounters", "document_references",
                         "explanations_of_benefit", "duplicate_resource_ids", "typed_rows_missing",
                         "quarantined_issues"]


def reconciliation(wh, quarantine_df: DataFrame | None = None) -> DataFrame:
    """One row of counts that must agree before a version is published.

    Each input is aggregated once to a one-row frame; the one-row frames are
    then joined side by side.
    """
    q = quarantine_df if quarantine_df is not None else quarantine(wh)
    bronze = wh.bronze.agg(
        F.count(F.lit(1)).alias("files_in_bronze"),
        F.count_if(~F.coalesce(F.col("bundle_resource_type") == F.lit("Bundle"), F.lit(False))).alias("files_not_bundles"),
        F.coalesce(F.sum("record_count"), F.lit(0)).cast("bigint").alias("records_in_bronze"))
    ent = wh.entries.agg(
        F.count(F.lit(1)).alias("rows_in_silver"),
        F.count_if(F.col("resource_type") == F.lit("Encounter")).alias("encounters"),
        F.count_if(F.col("resource_type") == F.lit("DocumentReference")).alias("document_references"),
        F.count_if(F.col("resource_type") == F.lit("ExplanationOfBenefit")).alias("explanations_of_benefit"))
    one_patient = files_without_one_patient(wh.entries).agg(
        F.count(F.lit(1)).alias("patient_files_without_one_patient"))
    dups = duplicate_resource_ids(wh.entries).agg(F.count(F.lit(1)).alias("duplicate_resource_ids"))
    missing = typed_rows_missing(wh).agg(F.coalesce(F.sum("gap"), F.lit(0)).cast("bigint").alias("typed_rows_missing"))
    quarantined = q.agg(F.count(F.lit(1)).alias("quarantined_issues"))
    row = bronze
    for part in [ent, one_patient, dups, missing, quarantined]:
        row = row.crossJoin(part)
    return row.select(*[F.col(c).cast("bigint").alias(c) for c in RECONCILIATION_COUNTS],
                      F.current_timestamp().alias("checked_at"))


# The gate rules: name and the condition on the reconciliation row that must hold.
def gate_rules() -> dict[str, Column]:
    c = F.col
    return {
        "records_bronze_equals_silver": c("records_in_bronze") == c("rows_in_silver"),
        "every_file_is_a_bundle": c("files_not_bundles") == 0,
        "one_patient_per_patient_file": c("patient_files_without_one_patient") == 0,
        "visit_note_eob_match": (c("encounters") == c("document_references"))
        & (c("encounters") == c("explanations_of_benefit")),
        "resource_ids_unique": c("duplicate_resource_ids") == 0,
        "typed_tables_complete": c("typed_rows_missing") == 0,
    }


def publication_gate(recon: DataFrame) -> DataFrame:
    """One row per gate rule with ``passed``; quarantined issues never fail the gate."""
    rules = gate_rules()
    cols = [F.coalesce(cond, F.lit(False)).alias(f"g{i}") for i, cond in enumerate(rules.values())]
    stack = ", ".join(f"'{name}', g{i}" for i, name in enumerate(rules))
    return recon.select(*cols).select(F.expr(f"stack({len(rules)}, {stack}) as (rule, passed)"))
