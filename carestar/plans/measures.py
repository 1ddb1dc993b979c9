"""Dashboard measures and a generic measure query over the star schema.

A measure is a named aggregate ``Column`` over one fact table.  A measure
query joins only the dimensions it names, applies include and exclude
filters, groups, and optionally keeps the top N groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.operators.joins import checked_broadcast
from carestar.operators.ranking import top_n
from carestar.plans.gold import CLINICAL, money_sum, year_spine


def distinct_count(col: str, cond: Column | None = None) -> Column:
    target = F.col(col) if cond is None else F.when(cond, F.col(col))
    return F.countDistinct(target)


def rows() -> Column:
    return F.count(F.lit(1))


@dataclass(frozen=True)
class Measure:
    fact: str
    expr: callable

    def column(self) -> Column:
        return self.expr()


# All named measures, by the fact table (warehouse attribute) they aggregate.
MEASURES: dict[str, Measure] = {
    "patients": Measure("dim_patient", lambda: distinct_count("patient_id")),
    "alive": Measure("dim_patient", lambda: distinct_count("patient_id", F.col("vital_status") == "Alive")),
    "deceased": Measure("dim_patient", lambda: distinct_count("patient_id", F.col("vital_status") == "Deceased")),
    "average_age": Measure("dim_patient", lambda: F.avg("age_years")),
    "visits": Measure("fact_encounter", rows),
    "patients_with_visits": Measure("fact_encounter", lambda: distinct_count("patient_id")),
    "avg_visit_minutes": Measure("fact_encounter", lambda: F.avg("duration_minutes")),
    "visit_cost_usd": Measure("fact_encounter", lambda: money_sum("claim_cost_usd")),
    "avg_cost_per_visit": Measure("fact_encounter", lambda: F.avg("claim_cost_usd")),
    "diagnoses": Measure("fact_condition", rows),
    "patients_affected": Measure("fact_condition", lambda: distinct_count("patient_id")),
    "clinical_diagnoses": Measure("fact_condition", lambda: F.count_if(F.col("condition_kind") == CLINICAL)),
    "prescriptions": Measure("fact_medication", rows),
    "patients_prescribed": Measure("fact_medication", lambda: distinct_count("patient_id")),
    "procedures_done": Measure("fact_procedure", rows),
    "vaccines_given": Measure("fact_immunization", rows),
    "readings": Measure("fact_vitals", rows),
    # Averaging different measures together is meaningless: blank unless the group holds one measure.
    "average_value": Measure("fact_vitals", lambda: F.when(F.min("measure") == F.max("measure"), F.avg("value"))),
    "claim_amount_usd": Measure("fact_claim", lambda: money_sum("amount_usd")),
    "claims": Measure("fact_claim", rows),
    "records_loaded": Measure("records_per_type", lambda: F.sum("records").cast("bigint")),
    "files_loaded": Measure("loads_per_minute", lambda: F.sum("files").cast("bigint")),
    "quarantined_issues": Measure("gate_figures", lambda: F.sum("quarantined_issues").cast("bigint")),
    "duplicate_ids": Measure("gate_figures", lambda: F.sum("duplicate_resource_ids").cast("bigint")),
    "records_lost": Measure("gate_figures", lambda: F.sum("typed_rows_missing").cast("bigint")),
}

# The column by which each fact joins the calendar dimension, whose column is ``year``.
FACT_YEARS = {
    "fact_encounter": "visit_year", "fact_condition": "onset_year", "fact_medication": "prescribed_year",
    "fact_procedure": "performed_year", "fact_immunization": "vaccine_year", "fact_vitals": "measured_year",
    "fact_claim": "billed_year",
}

# Columns a fact can be grouped or filtered by through a dimension.
DIMENSION_COLUMNS = {
    "dim_patient": ["age_band", "age_band_order", "vital_status", "marital_status", "city", "is_deceased"],
    "dim_organization": ["organization", "organization_type"],
}


def one_row(fact: DataFrame, names: list[str]) -> DataFrame:
    return fact.agg(*[MEASURES[n].column().alias(n) for n in names])


def _with_dimensions(wh, fact_name: str, wanted: list[str]) -> DataFrame:
    fact = getattr(wh, fact_name)
    have = set(fact.columns)
    if "year" in wanted and fact_name in FACT_YEARS:
        years = F.broadcast(year_spine(fact.sparkSession))  # one row per calendar year
        fact = fact.join(years, F.col(FACT_YEARS[fact_name]) == years["year"], "left")
    need_patient = [c for c in wanted if c not in have and c in DIMENSION_COLUMNS["dim_patient"]]
    if "gender" in wanted and "gender" not in have:
        need_patient.append("gender")
    need_org = [c for c in wanted if c not in have and c in DIMENSION_COLUMNS["dim_organization"]]
    if need_patient and "patient_id" in have:
        # A patient delivered twice must not double the facts: the youngest age band's row holds.
        columns = sorted(set(need_patient))
        one = F.min_by(F.struct(*columns), F.struct("age_band_order", *[c for c in columns if c != "age_band_order"]))
        dim = wh.dim_patient.groupBy("patient_id").agg(one.alias("one")).select("patient_id", "one.*")
        fact = fact.join(checked_broadcast(dim), "patient_id", "left")
    if need_org and "organization_id" in have:
        dim = wh.dim_organization.select("organization_id", *sorted(set(need_org)))
        fact = fact.join(checked_broadcast(dim), "organization_id", "left")
    return fact


def measure_query(wh, measures: list[str], by: list[str] | None = None,
                  include: dict[str, list] | None = None, exclude: dict[str, list] | None = None,
                  top: tuple[str, int] | None = None) -> DataFrame:
    """Evaluate named measures of one fact, grouped by fact or dimension columns.

    ``year`` is the calendar year that all facts share.  ``include`` keeps rows whose column value is in a list (``None`` in the list
    keeps NULLs); ``exclude`` drops them.  ``top=(measure, n)`` keeps the ``n``
    groups with the highest value of that measure, ties by the group columns.
    """
    by = list(by or [])
    facts = {MEASURES[m].fact for m in measures}
    if len(facts) != 1:
        raise ValueError(f"measures must share one fact table, got {sorted(facts)}")
    fact_name = facts.pop()
    filters = {**(include or {}), **(exclude or {})}
    df = _with_dimensions(wh, fact_name, by + list(filters))
    for col, values in (include or {}).items():
        df = df.where(_in(F.col(col), values))
    for col, values in (exclude or {}).items():
        df = df.where(~_in(F.col(col), values))
    aggs = [MEASURES[m].column().alias(m) for m in measures]
    out = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    if top is not None:
        out = top_n(out, top[0], by, top[1])
    return out


def _in(col: Column, values: list) -> Column:
    present = [v for v in values if v is not None]
    cond = col.isin(present) if present else F.lit(False)
    if len(present) != len(values):
        cond = cond | col.isNull()
    return F.coalesce(cond, F.lit(False))


def visit_measures_by_year(wh, years: range = range(2000, 2023)) -> DataFrame:
    """Visit measures per year, visit class and the patient's age band."""
    names = [n for n, m in MEASURES.items() if m.fact == "fact_encounter"]
    return measure_query(wh, names, by=["year", "visit_class", "age_band"], include={"year": list(years)})


def patient_measures(wh) -> DataFrame:
    return one_row(wh.dim_patient, ["patients", "alive", "deceased", "average_age"])


def visit_measures(wh) -> DataFrame:
    return one_row(wh.fact_encounter, ["visits", "patients_with_visits", "avg_visit_minutes", "visit_cost_usd",
                                       "avg_cost_per_visit"])


def condition_measures(wh) -> DataFrame:
    return one_row(wh.fact_condition, ["diagnoses", "patients_affected", "clinical_diagnoses"])


def treatment_measures(wh) -> DataFrame:
    meds = one_row(wh.fact_medication, ["prescriptions", "patients_prescribed"])
    procs = one_row(wh.fact_procedure, ["procedures_done"])
    vacc = one_row(wh.fact_immunization, ["vaccines_given"])
    return meds.crossJoin(procs).crossJoin(vacc)


def vital_measures(wh) -> DataFrame:
    """Readings and their average; the average is blank when readings of several measures are mixed."""
    return one_row(wh.fact_vitals, ["readings", "average_value"])


def claim_measures(wh) -> DataFrame:
    return one_row(wh.fact_claim, ["claim_amount_usd", "claims"])


def load_measures(wh) -> DataFrame:
    records = one_row(wh.records_per_type, ["records_loaded"])
    files = one_row(wh.loads_per_minute, ["files_loaded"])
    return records.crossJoin(files)


def gate_measures(wh, recon: DataFrame) -> DataFrame:
    """Quarantined issues, duplicate ids and records lost in flattening, from the reconciliation row."""
    return recon.select("quarantined_issues", F.col("duplicate_resource_ids").alias("duplicate_ids"),
                        F.col("typed_rows_missing").alias("records_lost"))
