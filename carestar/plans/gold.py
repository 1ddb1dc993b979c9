"""Gold: the star schema the dashboards read, plus two pipeline tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.dates import age_band, age_band_order, age_years, minutes_between
from carestar.functions.text import strip_suffixes

# Ages are taken at death, or else at this date.
DEFAULT_AS_OF = dt.date(2022, 4, 12)

# Readable names of visit class codes; other codes are kept as they are.
VISIT_CLASSES = {"AMB": "Outpatient", "EMER": "Emergency", "IMP": "Inpatient", "HH": "Home health", "VR": "Virtual"}

# Trailing semantic tags removed from display names.
CONDITION_TAGS = [" (disorder)", " (finding)", " (situation)"]
PROCEDURE_TAGS = [" (procedure)", " (regime/therapy)"]

CLINICAL = "Clinical condition"
SOCIAL = "Social / other finding"

# The 18 named vital signs and lab measures: LOINC code, measure, measure group.
VITAL_MEASURES = [
    ("39156-5", "BMI", "Body"),
    ("29463-7", "Body weight", "Body"),
    ("8302-2", "Body height", "Body"),
    ("8480-6", "Systolic BP", "Heart"),
    ("8462-4", "Diastolic BP", "Heart"),
    ("8867-4", "Heart rate", "Heart"),
    ("9279-1", "Respiratory rate", "Heart"),
    ("4548-4", "HbA1c", "Diabetes"),
    ("2339-0", "Glucose", "Diabetes"),
    ("2093-3", "Total cholesterol", "Cholesterol"),
    ("2085-9", "HDL cholesterol", "Cholesterol"),
    ("18262-6", "LDL cholesterol", "Cholesterol"),
    ("2571-8", "Triglycerides", "Cholesterol"),
    ("718-7", "Hemoglobin", "Blood"),
    ("38483-4", "Creatinine", "Kidney"),
    ("72514-3", "Pain score (0-10)", "Wellbeing"),
    ("55758-7", "PHQ-2 depression score", "Wellbeing"),
    ("70274-6", "GAD-7 anxiety score", "Wellbeing"),
]

# Blood-pressure panel components that count as readings of their own.
BP_COMPONENT_CODES = ["8480-6", "8462-4"]


def money_sum(col) -> "F.Column":
    """Sum amounts exactly (as decimals) so the result does not depend on partitioning."""
    return F.sum(F.col(col).cast("decimal(38,10)")).cast("double")


def gold_dim_patient(patient: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    end = F.coalesce(F.to_date(F.col("deceased_at")), F.lit(as_of))
    age = age_years(F.col("birth_date"), end)
    band = age_band(age)
    return patient.select(
        "patient_id", "gender", "birth_date", "is_deceased",
        F.when(F.col("is_deceased"), F.lit("Deceased")).otherwise(F.lit("Alive")).alias("vital_status"),
        F.year("deceased_at").alias("death_year"),
        age.alias("age_years"),
        band.alias("age_band"),
        age_band_order(band).alias("age_band_order"),
        "marital_status", "city",
    )


def visit_cost(claim: DataFrame) -> DataFrame:
    """Total of institutional claims per visit (a claim counts for the visit of its first line)."""
    return (claim.where(F.col("claim_type") == F.lit("institutional"))
            .groupBy("encounter_id").agg(money_sum("total_amount").alias("claim_cost_usd"))
            .where(F.col("encounter_id").isNotNull()))


def gold_fact_encounter(encounter: DataFrame, claim: DataFrame) -> DataFrame:
    mapped = None
    for code, label in VISIT_CLASSES.items():
        cond = F.col("class_code") == F.lit(code)
        mapped = F.when(cond, F.lit(label)) if mapped is None else mapped.when(cond, F.lit(label))
    visit_class = mapped.otherwise(F.col("class_code"))
    costs = visit_cost(claim)
    return encounter.join(costs, "encounter_id", "left").select(
        "encounter_id", "patient_id", "class_code",
        visit_class.alias("visit_class"),
        F.col("type_text").alias("visit_type"),
        "reason_text",
        F.to_date("start_at").alias("visit_date"),
        F.year("start_at").alias("visit_year"),
        minutes_between(F.col("start_at"), F.col("end_at")).alias("duration_minutes"),
        "organization_id", "practitioner_id", "location_id", "location_match",
        "claim_cost_usd",
    )


def gold_fact_condition(condition: DataFrame) -> DataFrame:
    text = F.col("code_text")
    kind = F.when(text.endswith(F.lit("(finding)")), F.lit(SOCIAL)).otherwise(F.lit(CLINICAL))
    return condition.select(
        "condition_id", "patient_id",
        kind.alias("condition_kind"),
        strip_suffixes(text, CONDITION_TAGS).alias("condition"),
        "clinical_status",
        F.to_date("onset_at").alias("onset_date"),
        F.year("onset_at").alias("onset_year"),
        F.col("abatement_at").isNull().alias("is_ongoing"),
    )


def gold_fact_medication(medication_request: DataFrame) -> DataFrame:
    return medication_request.select(
        "medication_request_id", "patient_id", "encounter_id", "status",
        F.col("rx_text").alias("medicine"),
        F.to_date("authored_at").alias("prescribed_date"),
        F.year("authored_at").alias("prescribed_year"),
    )


def gold_fact_procedure(procedure: DataFrame) -> DataFrame:
    return procedure.select(
        "procedure_id", "patient_id", "encounter_id",
        strip_suffixes(F.col("code_text"), PROCEDURE_TAGS).alias("procedure"),
        F.to_date("performed_start").alias("performed_date"),
        F.year("performed_start").alias("performed_year"),
    )


def gold_fact_immunization(immunization: DataFrame) -> DataFrame:
    return immunization.select(
        "immunization_id", "patient_id", "encounter_id",
        F.col("vaccine_text").alias("vaccine"),
        F.to_date("occurred_at").alias("vaccine_date"),
        F.year("occurred_at").alias("vaccine_year"),
    )


def vital_measures(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(VITAL_MEASURES, "code string, measure string, measure_group string")


def numeric_readings(observation: DataFrame, component: DataFrame) -> DataFrame:
    """Quantity observations stacked with the two blood-pressure components."""
    quantities = (observation.where(F.col("value_type") == F.lit("quantity"))
                  .select("patient_id", "effective_at", "code", "value_num", "unit"))
    bp = (component.where(F.col("code").isin(BP_COMPONENT_CODES))
          .select("patient_id", "effective_at", "code", "value_num", "unit"))
    return quantities.unionByName(bp)


def gold_fact_vitals(observation: DataFrame, component: DataFrame) -> DataFrame:
    spark = observation.sparkSession
    # 18 fixed rows: a proven size bound for the broadcast.
    names = F.broadcast(vital_measures(spark))
    readings = numeric_readings(observation, component).where(F.col("value_num").isNotNull())
    return readings.join(names, "code").select(
        "patient_id", "measure", "measure_group",
        F.col("value_num").alias("value"), "unit",
        F.to_date("effective_at").alias("measured_date"),
        F.year("effective_at").alias("measured_year"),
    )


def gold_fact_claim(claim: DataFrame) -> DataFrame:
    return claim.select(
        "claim_id", "patient_id", "encounter_id", "claim_type",
        F.col("total_amount").alias("amount_usd"),
        F.to_date("billable_start").alias("billed_date"),
        F.year("billable_start").alias("billed_year"),
    )


def gold_dim_organization(organization: DataFrame) -> DataFrame:
    return organization.select(
        "organization_id", F.col("name").alias("organization"),
        F.col("type_text").alias("organization_type"), "city",
    )


def gold_records_per_type(entries: DataFrame) -> DataFrame:
    return entries.groupBy("resource_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("file_name").alias("files"),
    )


def gold_loads_per_minute(bronze: DataFrame) -> DataFrame:
    return (bronze.groupBy(F.date_trunc("minute", F.col("ingest_ts")).alias("loaded_at"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.sum("record_count").cast("bigint").alias("records"),
                 F.round(F.sum("file_size").cast("decimal(38,0)") / F.lit(1_000_000), 1).cast("double")
                 .alias("megabytes")))


def year_spine(spark: SparkSession, first: int = 1920, last: int = 2022) -> DataFrame:
    """The calendar dimension shared by all facts: one row per year."""
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
