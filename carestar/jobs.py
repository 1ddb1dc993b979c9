"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as Parquet: ``bundle_files`` and
``directory_files`` (landed file rows), ``source_objects`` (the source bucket
listing) and ``expected_counts`` (golden record counts).  Jobs over the same
``data_dir`` in one session share the stored bronze and entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators.compare import compare_counts
from carestar.plans import analyses, measures, profile, quality, reports
from carestar.plans.entries import ENTRY_COLUMNS
from carestar.plans.warehouse import open_warehouse, read_input
from carestar.sources import landing
from carestar.sources.bronze import BRONZE_COLUMNS
from carestar.sources.files import read_file_rows
from carestar.sources.records import scan_json_records as _scan_records

# ---- bronze, entries, links -------------------------------------------------------


def bronze_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per loaded file with its bundle type and record count."""
    return open_warehouse(spark, data_dir).bronze.select(*BRONZE_COLUMNS)


def silver_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bundle entry, tagged with its file's patient."""
    return open_warehouse(spark, data_dir).entries.select(*ENTRY_COLUMNS)


def extract_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link string under a ``reference`` key, at any depth."""
    return open_warehouse(spark, data_dir).table("references")


def scan_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries read a second, independent way (fixed-schema JSON reader)."""
    return _scan_records(open_warehouse(spark, data_dir).bronze)


# ---- silver ---------------------------------------------------------------------------


def _silver(attr: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return getattr(open_warehouse(spark, data_dir), attr)
    job.__name__ = f"silver_{attr}"
    job.__doc__ = f"Typed silver table ``silver_{attr}``."
    return job


silver_practitioner = _silver("practitioner")
silver_organization = _silver("organization")
silver_location = _silver("location")
silver_patient = _silver("patient")
silver_encounter = _silver("encounter")
silver_condition = _silver("condition")
silver_procedure = _silver("procedure")
silver_immunization = _silver("immunization")
silver_medication_request = _silver("medication_request")
silver_observation = _silver("observation")
silver_observation_component = _silver("observation_component")
silver_claim = _silver("claim")

# ---- gold -------------------------------------------------------------------------------


def _gold(attr: str, name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return getattr(open_warehouse(spark, data_dir), attr)
    job.__name__ = name
    job.__doc__ = f"Gold table ``{name}``."
    return job


gold_dim_patient = _gold("dim_patient", "gold_dim_patient")
gold_fact_encounter = _gold("fact_encounter", "gold_fact_encounter")
gold_fact_condition = _gold("fact_condition", "gold_fact_condition")
gold_fact_medication = _gold("fact_medication", "gold_fact_medication")
gold_fact_procedure = _gold("fact_procedure", "gold_fact_procedure")
gold_fact_immunization = _gold("fact_immunization", "gold_fact_immunization")
gold_fact_vitals = _gold("fact_vitals", "gold_fact_vitals")
gold_fact_claim = _gold("fact_claim", "gold_fact_claim")
gold_dim_organization = _gold("dim_organization", "gold_dim_organization")
gold_records_per_type = _gold("records_per_type", "gold_records_per_type")
gold_loads_per_minute = _gold("loads_per_minute", "gold_loads_per_minute")


# ---- quality ------------------------------------------------------------------------------


def warn_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.warn_rules(open_warehouse(spark, data_dir))


def fail_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fail_rules(open_warehouse(spark, data_dir))


def quarantine_directory_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_directory_links(open_warehouse(spark, data_dir))


def quarantine_local_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_local_links(open_warehouse(spark, data_dir))


def quarantine_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_required_fields(open_warehouse(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_warehouse(spark, data_dir).table("quarantine")


def quarantine_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded files that give no records, with the reason; their text is stored with them."""
    return open_warehouse(spark, data_dir).table("quarantine_files").drop("raw_text")


def duplicate_resource_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_resource_ids(open_warehouse(spark, data_dir).entries)


def files_without_one_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.files_without_one_patient(open_warehouse(spark, data_dir).entries)


def typed_rows_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.typed_rows_missing(open_warehouse(spark, data_dir))


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_warehouse(spark, data_dir).table("reconciliation")


def publication_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.publication_gate(open_warehouse(spark, data_dir).table("reconciliation"))


def check_batch_against_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden record counts per type against the loaded counts, with a verdict."""
    expected = (read_input(spark, data_dir, "expected_counts").groupBy("resource_type")
                .agg(F.sum("expected").alias("expected")))
    actual = (open_warehouse(spark, data_dir).entries.where(F.col("resource_type").isNotNull())
              .groupBy("resource_type").agg(F.count(F.lit(1)).alias("actual")))
    return compare_counts(expected, actual, "resource_type")

# ---- profile --------------------------------------------------------------------------------


def _profile_bronze(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(open_warehouse(spark, data_dir).bronze)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _profile_entries(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(open_warehouse(spark, data_dir).entries)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


profile_files = _profile_bronze(profile.profile_files)
profile_bundle_types = _profile_bronze(profile.profile_bundle_types)
profile_text_damage = _profile_bronze(profile.profile_text_damage)
profile_value_types = _profile_bronze(profile.profile_value_types)
profile_resources = _profile_entries(profile.profile_resources)
profile_field_fill = _profile_entries(profile.profile_field_fill)
profile_code_systems = _profile_entries(profile.profile_code_systems)
profile_date_ranges = _profile_entries(profile.profile_date_ranges)
profile_patients = _profile_entries(profile.profile_patients)
profile_demographics = _profile_entries(profile.profile_demographics)
profile_encounter_span = _profile_entries(profile.profile_encounter_span)
profile_top_codes = _profile_entries(profile.profile_top_codes)
profile_top_units = _profile_entries(profile.profile_top_units)
profile_top_cities = _profile_entries(profile.profile_top_cities)


def profile_reference_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_reference_kinds(open_warehouse(spark, data_dir).table("references"))


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = open_warehouse(spark, data_dir)
    return profile.link_coverage(wh.entries, wh.table("references"))


def broken_local_links(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = open_warehouse(spark, data_dir)
    return profile.broken_local_links(wh.entries, wh.table("references"))

# ---- landing --------------------------------------------------------------------------------


_PLANS: dict[tuple[str, str], DataFrame] = {}


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.file_manifest(read_input(spark, data_dir, "source_objects"))


def systematic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.systematic_sample(file_manifest(spark, data_dir))


def _batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch plan of a source listing, computed once per session and stored."""
    from carestar.operators.lineage import cut

    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    if key not in _PLANS:
        _PLANS[key] = cut(landing.assign_batches(file_manifest(spark, data_dir)))
    return _PLANS[key]


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _batch_plan(spark, data_dir)


def landing_completeness(spark: SparkSession, data_dir: str, batch: int = 1) -> DataFrame:
    """Planned files of a batch that are missing from the landing folder."""
    batches = assign_batches(spark, data_dir)
    planned = batches.where(F.col("batch") == batch).select("name")
    landed = read_file_rows(spark, data_dir).select(
        landing.percent_decode(F.col("file_name")).alias("name"))
    return landing.missing_after_copy(planned, landed)


def land_source_batch(spark: SparkSession, data_dir: str, batch: int = 1, n: int = landing.DEFAULT_SAMPLE,
                      later: int = landing.DEFAULT_LATER_BATCHES, source: str | None = None,
                      landing_dir: str | None = None) -> DataFrame:
    """Copy a batch into the landing folder; what happened to each file: ``copied``, ``replaced`` or ``skipped``.

    ``source`` is a folder holding the listed objects, by default the place that the
    listing names.  Files land in ``landing_dir``, a new work folder unless given.
    """
    from carestar.session import new_work_dir

    manifest = file_manifest(spark, data_dir)
    defaults = (n, later) == (landing.DEFAULT_SAMPLE, landing.DEFAULT_LATER_BATCHES)
    plan = _batch_plan(spark, data_dir) if defaults else landing.assign_batches(manifest, n, later)
    planned = landing.batch_files(manifest, plan, batch)
    if source:
        held = landing.file_manifest(landing.list_source(spark, source)).select("name", F.col("path").alias("held"))
        planned = planned.join(held, "name", "left").select("name", "size", F.coalesce("held", F.concat(F.lit(f"{source}/"), "name")).alias("path"))
    landed = landing.landing_names(read_file_rows(spark, data_dir))
    if planned.where(~landing.is_web(F.col("path"))).isEmpty():
        return landing.plan_copy(planned, landed).select("name", "action")
    if landing_dir is None:
        landing_dir = new_work_dir(spark, "landing")
        landing.make_folder(spark, landing_dir)
    return landing.copy_batch(planned, landing_dir, landed).select("name", "action")

# ---- dashboards -------------------------------------------------------------------------------


def _report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(open_warehouse(spark, data_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


overview_kpis = _report(reports.overview_kpis)
patients_by_gender = _report(reports.patients_by_gender)
patients_by_age_and_status = _report(reports.patients_by_age_and_status)
patients_by_marital_status = _report(reports.patients_by_marital_status)
visits_by_class = _report(reports.visits_by_class)
visits_per_year = _report(reports.visits_per_year)
visits_per_year_by_class = _report(reports.visits_per_year_by_class)
visit_length_by_class = _report(reports.visit_length_by_class)
top_visit_types = _report(reports.top_visit_types)
top_organizations_by_visits = _report(reports.top_organizations_by_visits)
location_match_mix = _report(reports.location_match_mix)
top_clinical_conditions = _report(reports.top_clinical_conditions)
top_social_findings = _report(reports.top_social_findings)
clinical_status_mix = _report(reports.clinical_status_mix)
diagnoses_per_year = _report(reports.diagnoses_per_year)
conditions_by_age_band = _report(reports.conditions_by_age_band)
top_medicines = _report(reports.top_medicines)
top_procedures = _report(reports.top_procedures)
prescriptions_per_year = _report(reports.prescriptions_per_year)
top_vaccines = _report(reports.top_vaccines)
vaccines_per_year = _report(reports.vaccines_per_year)
vital_trend = _report(reports.vital_trend)
vital_by_age_and_gender = _report(reports.vital_by_age_and_gender)
blood_pressure_by_age = _report(reports.blood_pressure_by_age)
vitals_summary = _report(reports.vitals_summary)
cost_kpis = _report(reports.cost_kpis)
claims_per_year_by_type = _report(reports.claims_per_year_by_type)
claims_by_type = _report(reports.claims_by_type)
visit_cost_by_class = _report(reports.visit_cost_by_class)
top_organizations_by_cost = _report(reports.top_organizations_by_cost)
claims_by_age_band = _report(reports.claims_by_age_band)
records_by_type = _report(reports.records_by_type)
load_history = _report(reports.load_history)
patient_measures = _report(measures.patient_measures)
visit_measures = _report(measures.visit_measures)
condition_measures = _report(measures.condition_measures)
treatment_measures = _report(measures.treatment_measures)
vital_measures = _report(measures.vital_measures)
claim_measures = _report(measures.claim_measures)
load_measures = _report(measures.load_measures)


def gate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of the gate: quarantined issues, duplicate ids, records lost."""
    wh = open_warehouse(spark, data_dir)
    return measures.gate_measures(wh, wh.table("reconciliation"))


def visit_measures_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit measures per recent year, visit class and patient age band."""
    return measures.visit_measures_by_year(open_warehouse(spark, data_dir))


def readings_unit_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vital-sign readings per measure and unit."""
    return quality.readings_unit_mix(open_warehouse(spark, data_dir).fact_vitals)


def location_directory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory defects that multiply visits."""
    wh = open_warehouse(spark, data_dir)
    return quality.location_directory_audit(wh.location, wh.encounter)


def quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = open_warehouse(spark, data_dir)
    return reports.quality_kpis(wh, wh.table("reconciliation"))


def measure_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example measure query: visit measures by visit class and age band for 2019–2021,
    home-health visits excluded, the ten largest groups by visits."""
    years = list(range(2019, 2022))
    return measures.measure_query(
        open_warehouse(spark, data_dir), ["visits", "patients_with_visits", "avg_cost_per_visit"],
        by=["visit_class", "age_band"], include={"visit_year": years}, exclude={"visit_class": ["Home health"]},
        top=("visits", 10))

# ---- analyses -------------------------------------------------------------------------------


def patient_year_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, diagnoses, treatments, readings and claims of each patient and year."""
    wh = open_warehouse(spark, data_dir)
    return analyses.patient_year_activity({t: wh.table(t) for t, _ in analyses.ACTIVITY.values()}, wh.dim_patient)


def inpatient_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inpatient stay and whether the patient came back within 30 days."""
    return analyses.inpatient_readmissions(open_warehouse(spark, data_dir).encounter)


def co_occurring_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinical conditions that occur together in the same patients."""
    return analyses.co_occurring_conditions(open_warehouse(spark, data_dir).fact_condition)


def landing_write_once_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that were overwritten or delivered again."""
    return analyses.landing_write_once_audit(read_file_rows(spark, data_dir), open_warehouse(spark, data_dir).bronze)


def claims_against_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institutional claims of each patient against the insurer's statements."""
    wh = open_warehouse(spark, data_dir)
    return analyses.claims_against_statements(wh.claim, wh.entries)

# ---- streaming ingest, refresh, saved profile ------------------------------------------------

FILE_TABLE_GLOB = "{bundle_files,directory_files}.parquet"


def ingest_bundles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed file rows into a fresh append-only bronze; return what it holds."""
    from carestar.session import new_work_dir
    from carestar.streaming.ingest import BRONZE_OUTPUT, bronze_rows, file_rows_stream, ingest_new_files

    root = new_work_dir(spark, "ingest")
    ingest_new_files(file_rows_stream(spark, data_dir, FILE_TABLE_GLOB), f"{root}/bronze", f"{root}/_checkpoint")
    return bronze_rows(spark, f"{root}/bronze").select(*BRONZE_OUTPUT)


def refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-ingest the landed files, rebuild every table and publish if the checks pass."""
    from carestar.plans.refresh import ingest_and_refresh
    from carestar.session import new_work_dir

    return ingest_and_refresh(spark, data_dir, new_work_dir(spark, "refresh"), glob=FILE_TABLE_GLOB)


def _batch_loads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Land and load the files batch by batch, as planned from the source listing."""
    from carestar.plans.incremental import load_in_batches
    from carestar.session import new_work_dir

    # files in no planned batch (re-delivered copies) land after the last planned batch
    unplanned = 2 + landing.DEFAULT_LATER_BATCHES
    return load_in_batches(read_file_rows(spark, data_dir), _batch_plan(spark, data_dir), new_work_dir(spark, "batches"),
                           unplanned_batch=unplanned)


def incremental_batch_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and records of each batch, and whether the tables were published after it."""
    return _batch_loads(spark, data_dir)[0]


def table_changes_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each table had, gained and lost with every batch."""
    return _batch_loads(spark, data_dir)[1]


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every profile section as JSON, skipping sections already saved."""
    from carestar.plans.profile_run import save_profile
    from carestar.session import new_work_dir

    return save_profile(open_warehouse(spark, data_dir), new_work_dir(spark, "profile"))
