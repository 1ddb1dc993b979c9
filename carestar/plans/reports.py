"""The numbers behind each dashboard card, chart and table.

Recent-year charts cover 2000 to 2022.  Top-N lists break ties by label,
ascending with NULL first, so they are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.dates import AGE_BANDS
from carestar.operators.joins import checked_broadcast
from carestar.operators.ranking import top_n
from carestar.plans import measures as M
from carestar.plans.gold import CLINICAL, SOCIAL, money_sum
from carestar.operators.lineage import cut

RECENT = (2000, 2022)
DEFAULT_YEAR = 2021
DEFAULT_MEASURE = "BMI"
BP_MEASURES = ["Systolic BP", "Diastolic BP"]


def _recent(col: str):
    return F.col(col).between(*RECENT)


def _count(df: DataFrame, by: list, name: str) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def _per_year(df: DataFrame, year_col: str, name: str) -> DataFrame:
    return _count(df.where(_recent(year_col)).withColumnRenamed(year_col, "year"), ["year"], name)


# ---- overview ---------------------------------------------------------------

def overview_kpis(wh) -> DataFrame:
    patients = M.one_row(wh.dim_patient, ["patients", "alive", "deceased"])
    visits = M.one_row(wh.fact_encounter, ["visits"])
    clinical = M.one_row(wh.fact_condition, ["clinical_diagnoses"])
    claims = wh.fact_claim.agg(money_sum("amount_usd").alias("claim_total"))
    return patients.crossJoin(visits).crossJoin(clinical).crossJoin(claims)


def patients_by_gender(wh) -> DataFrame:
    return wh.dim_patient.groupBy("gender").agg(F.countDistinct("patient_id").alias("patients"))


def patients_by_age_and_status(wh) -> DataFrame:
    return (wh.dim_patient.groupBy("age_band", "age_band_order", "vital_status")
            .agg(F.countDistinct("patient_id").alias("patients"))
            .orderBy("age_band_order", "vital_status"))


def patients_by_marital_status(wh) -> DataFrame:
    return (wh.dim_patient.groupBy("marital_status").agg(F.countDistinct("patient_id").alias("patients"))
            .orderBy(F.desc("patients"), F.asc_nulls_first("marital_status")))


# ---- visits -----------------------------------------------------------------

def visits_by_class(wh) -> DataFrame:
    return _count(wh.fact_encounter, ["visit_class"], "visits").orderBy(F.desc("visits"),
                                                                        F.asc_nulls_first("visit_class"))


def visits_per_year(wh) -> DataFrame:
    return _per_year(wh.fact_encounter, "visit_year", "visits")


def visits_per_year_by_class(wh) -> DataFrame:
    df = wh.fact_encounter.where(_recent("visit_year")).withColumnRenamed("visit_year", "year")
    return _count(df, ["year", "visit_class"], "visits")


def visit_length_by_class(wh, year: int = DEFAULT_YEAR) -> DataFrame:
    return (wh.fact_encounter.where(F.col("visit_year") == year).groupBy("visit_class")
            .agg(F.avg("duration_minutes").alias("avg_minutes"))
            .orderBy(F.desc_nulls_last("avg_minutes"), F.asc_nulls_first("visit_class")))


def top_visit_types(wh, year: int = DEFAULT_YEAR, n: int = 12) -> DataFrame:
    counts = _count(wh.fact_encounter.where(F.col("visit_year") == year), ["visit_type"], "visits")
    return top_n(counts, "visits", ["visit_type"], n)


def _visits_with_organization(wh) -> DataFrame:
    orgs = checked_broadcast(wh.dim_organization.select("organization_id", "organization"))
    return wh.fact_encounter.join(orgs, "organization_id")


def top_organizations_by_visits(wh, year: int = DEFAULT_YEAR, n: int = 10) -> DataFrame:
    visits = _visits_with_organization(wh).where(F.col("visit_year") == year)
    return top_n(_count(visits, ["organization"], "visits"), "visits", ["organization"], n)


def location_match_mix(wh) -> DataFrame:
    return _count(wh.fact_encounter, ["location_match"], "visits")


# ---- diagnoses ----------------------------------------------------------------

def _conditions_of_kind(wh, kind: str) -> DataFrame:
    return wh.fact_condition.where(F.col("condition_kind") == kind)


def _top_conditions(wh, kind: str, n: int) -> DataFrame:
    counts = (_conditions_of_kind(wh, kind).groupBy("condition")
              .agg(F.countDistinct("patient_id").alias("patients_affected")))
    return top_n(counts, "patients_affected", ["condition"], n)


def top_clinical_conditions(wh, n: int = 15) -> DataFrame:
    return _top_conditions(wh, CLINICAL, n)


def top_social_findings(wh, n: int = 10) -> DataFrame:
    return _top_conditions(wh, SOCIAL, n)


def clinical_status_mix(wh) -> DataFrame:
    return _count(_conditions_of_kind(wh, CLINICAL), ["clinical_status"], "diagnoses")


def diagnoses_per_year(wh) -> DataFrame:
    df = wh.fact_condition.where(_recent("onset_year")).withColumnRenamed("onset_year", "year")
    return _count(df, ["year", "condition_kind"], "diagnoses")


BAND_COLUMNS = {label: "band_" + label.replace("-", "_").replace("+", "_plus") for label, _ in AGE_BANDS}


def conditions_by_age_band(wh, n: int = 10) -> DataFrame:
    """Distinct patients per top clinical condition and age band, one column per band."""
    # n rows: a proven bound for the broadcasts; stored once so it is ranked once
    top = cut(top_clinical_conditions(wh, n).select("condition"))
    kept = F.broadcast(top.withColumnRenamed("condition", "_kept"))
    rows_ = _conditions_of_kind(wh, CLINICAL)
    rows_ = rows_.join(kept, rows_["condition"].eqNullSafe(kept["_kept"]), "left_semi")
    bands = checked_broadcast(wh.dim_patient.select("patient_id", "age_band"))
    pivoted = (rows_.join(bands, "patient_id").groupBy("condition")
               .pivot("age_band", [label for label, _ in AGE_BANDS])
               .agg(F.countDistinct("patient_id")))
    for label, name in BAND_COLUMNS.items():
        pivoted = pivoted.withColumnRenamed(label, name)
    # a band with no patients is NULL, not 0
    cols = [F.when(F.col(name) > 0, F.col(name)).cast("bigint").alias(name) for name in BAND_COLUMNS.values()]
    pivoted = F.broadcast(pivoted)  # at most n rows
    joined = top.join(pivoted, top["condition"].eqNullSafe(pivoted["condition"]), "left")
    return joined.select(top["condition"], *cols)


# ---- treatments -----------------------------------------------------------------

def top_medicines(wh, n: int = 10) -> DataFrame:
    return top_n(_count(wh.fact_medication, ["medicine"], "prescriptions"), "prescriptions", ["medicine"], n)


def top_procedures(wh, n: int = 10) -> DataFrame:
    return top_n(_count(wh.fact_procedure, ["procedure"], "procedures_done"), "procedures_done", ["procedure"], n)


def prescriptions_per_year(wh) -> DataFrame:
    return _per_year(wh.fact_medication, "prescribed_year", "prescriptions")


def top_vaccines(wh, n: int = 10) -> DataFrame:
    return top_n(_count(wh.fact_immunization, ["vaccine"], "doses"), "doses", ["vaccine"], n)


def vaccines_per_year(wh) -> DataFrame:
    return _per_year(wh.fact_immunization, "vaccine_year", "doses")


# ---- vital signs ------------------------------------------------------------------

def _vital_stats(df: DataFrame, by: list) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("readings"), M.MEASURES["average_value"].column()
                               .alias("avg_value"))


def _vitals_with_patient(wh, vitals: DataFrame, cols: list[str]) -> DataFrame:
    dim = checked_broadcast(wh.dim_patient.select("patient_id", *cols))
    return vitals.join(dim, "patient_id", "left")


def vital_trend(wh, measure: str = DEFAULT_MEASURE) -> DataFrame:
    df = (wh.fact_vitals.where((F.col("measure") == measure) & _recent("measured_year"))
          .withColumnRenamed("measured_year", "year"))
    return _vital_stats(df, ["year"])


def vital_by_age_and_gender(wh, measure: str = DEFAULT_MEASURE) -> DataFrame:
    df = _vitals_with_patient(wh, wh.fact_vitals.where(F.col("measure") == measure), ["age_band", "gender"])
    return _vital_stats(df, ["age_band", "gender"])


def blood_pressure_by_age(wh) -> DataFrame:
    df = _vitals_with_patient(wh, wh.fact_vitals.where(F.col("measure").isin(BP_MEASURES)), ["age_band"])
    return _vital_stats(df, ["age_band", "measure"])


def vitals_summary(wh) -> DataFrame:
    return _vital_stats(wh.fact_vitals, ["measure_group", "measure", "unit"])


# ---- costs ----------------------------------------------------------------------------

def cost_kpis(wh) -> DataFrame:
    claims = wh.fact_claim.agg(money_sum("amount_usd").alias("claim_total"), F.count(F.lit(1)).alias("claims"))
    visits = wh.fact_encounter.agg(F.avg("claim_cost_usd").alias("avg_cost_per_visit"))
    return claims.crossJoin(visits)


def claims_per_year_by_type(wh) -> DataFrame:
    df = wh.fact_claim.where(_recent("billed_year")).withColumnRenamed("billed_year", "year")
    return df.groupBy("year", "claim_type").agg(money_sum("amount_usd").alias("amount_usd"))


def claims_by_type(wh) -> DataFrame:
    return wh.fact_claim.groupBy("claim_type").agg(money_sum("amount_usd").alias("amount_usd"))


def visit_cost_by_class(wh) -> DataFrame:
    return (wh.fact_encounter.groupBy("visit_class").agg(F.avg("claim_cost_usd").alias("avg_cost_usd"))
            .orderBy(F.desc_nulls_last("avg_cost_usd"), F.asc_nulls_first("visit_class")))


def top_organizations_by_cost(wh, n: int = 10) -> DataFrame:
    sums = (_visits_with_organization(wh).groupBy("organization")
            .agg(money_sum("claim_cost_usd").alias("visit_cost_usd"))
            .where(F.col("visit_cost_usd").isNotNull()))
    return top_n(sums, "visit_cost_usd", ["organization"], n)


def claims_by_age_band(wh) -> DataFrame:
    dim = checked_broadcast(wh.dim_patient.select("patient_id", "age_band", "age_band_order"))
    df = wh.fact_claim.join(dim, "patient_id", "left")
    return (df.groupBy("age_band", "age_band_order").agg(money_sum("amount_usd").alias("amount_usd"))
            .orderBy(F.asc_nulls_last("age_band_order")).select("age_band", "amount_usd"))


# ---- data quality -----------------------------------------------------------------------

def quality_kpis(wh, recon: DataFrame) -> DataFrame:
    files = wh.loads_per_minute.agg(F.sum("files").cast("bigint").alias("files_loaded"))
    records = wh.records_per_type.agg(F.sum("records").cast("bigint").alias("records_loaded"))
    gate = recon.select(F.col("typed_rows_missing").alias("records_lost"),
                        F.col("duplicate_resource_ids").alias("duplicate_ids"), "quarantined_issues")
    return files.crossJoin(records).crossJoin(gate)


def records_by_type(wh) -> DataFrame:
    return wh.records_per_type.select("resource_type", "records").orderBy(F.desc("records"),
                                                                          F.asc_nulls_first("resource_type"))


def load_history(wh) -> DataFrame:
    return wh.loads_per_minute.select("loaded_at", "files", "records", "megabytes")
