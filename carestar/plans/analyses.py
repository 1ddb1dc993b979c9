"""Analyses across the typed tables: activity, readmissions, co-occurring conditions, and two audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.json import as_number, field
from carestar.functions.links import local_id
from carestar.operators.joins import checked_broadcast
from carestar.operators.rules import union_all
from carestar.plans.entries import of_type
from carestar.plans.gold import CLINICAL

# For each count of a patient's year: the fact and its year.
ACTIVITY = {
    "visits": ("gold_fact_encounter", "visit_year"),
    "diagnoses": ("gold_fact_condition", "onset_year"),
    "prescriptions": ("gold_fact_medication", "prescribed_year"),
    "procedures": ("gold_fact_procedure", "performed_year"),
    "vaccines": ("gold_fact_immunization", "vaccine_year"),
    "readings": ("gold_fact_vitals", "measured_year"),
    "claims": ("gold_fact_claim", "billed_year"),
}
MONEY = "decimal(38,10)"


def patient_year_activity(facts: dict[str, DataFrame], patients: DataFrame, first: int = 1920, last: int = 2022) -> DataFrame:
    """What happened to each patient in each year, over all seven facts.

    The facts are stacked and counted once, so that none multiplies the rows of
    another.  A patient listed twice counts once, with the lower age band.
    """
    stacked = union_all([
        facts[table].select("patient_id", F.col(year).alias("year"), F.lit(name).alias("kind"),
                            (F.col("amount_usd") if name == "claims" else F.lit(None)).cast(MONEY).alias("amount"))
        for name, (table, year) in ACTIVITY.items()])
    counts = stacked.where(F.col("patient_id").isNotNull() & F.col("year").between(first, last)).groupBy("patient_id", "year").agg(
        *[F.count_if(F.col("kind") == name).alias(name) for name in ACTIVITY], F.sum("amount").cast("double").alias("claim_amount_usd"))
    bands = patients.groupBy("patient_id").agg(F.min(F.struct("age_band_order", "age_band"))["age_band"].alias("age_band"))
    return counts.join(bands, "patient_id", "left").select("patient_id", "year", "age_band", *ACTIVITY, "claim_amount_usd")


def inpatient_readmissions(encounter: DataFrame, days: int = 30) -> DataFrame:
    """Every inpatient stay with the patient's next stay, and whether that began within ``days`` of the discharge.

    Admissions and discharges of a patient are sorted together, latest first, so the next
    admission after each discharge is the last one passed: one sort, no join of stays.
    """
    stays = (encounter.where("class_code = 'IMP' and encounter_id is not null and patient_id is not null and end_at >= start_at")
             .groupBy("encounter_id").agg(F.min(F.struct("start_at", "end_at", "patient_id")).alias("s"))
             .select("encounter_id", "s.patient_id", F.col("s.start_at").alias("admitted_at"), F.col("s.end_at").alias("discharged_at")))
    admission = F.struct(F.col("admitted_at").alias("at"), F.col("encounter_id").alias("id"))
    events = stays.select("*", F.explode(F.array(
        F.struct(F.col("discharged_at").alias("time"), F.lit(0).alias("begins")),
        F.struct(F.col("admitted_at").alias("time"), F.lit(1).alias("begins")))).alias("e"))
    events = events.select("*", "e.time", "e.begins", F.when(F.col("e.begins") == 1, admission).alias("admission"))
    later = (Window.partitionBy("patient_id").orderBy(F.desc("time"), F.desc("begins"), F.desc("encounter_id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    # A stay that ends as it begins meets its own admission first; the one behind it is then the next.
    events = events.withColumn("then", F.last("admission", ignorenulls=True).over(later))
    events = events.withColumn("next", F.last(F.when(F.col("begins") == 1, F.struct("admission", "then")), ignorenulls=True).over(later))
    found = F.when(F.col("next.admission.id") == F.col("encounter_id"), F.col("next.then")).otherwise(F.col("next.admission"))
    return events.where("begins = 0").withColumn("found", found).select(
        "encounter_id", "patient_id", "admitted_at", "discharged_at", F.col("found.id").alias("next_encounter_id"),
        F.col("found.at").alias("next_admitted_at"),
        F.coalesce(F.col("found.at") <= F.col("discharged_at") + F.expr(f"interval {24 * days} hours"), F.lit(False)).alias("is_readmitted"))


def co_occurring_conditions(condition: DataFrame) -> DataFrame:
    """Pairs of clinical conditions that the same patients have, and how much more often than by chance.

    A patient's conditions are a set of known names, so its pairs are bounded, and they are
    summed within each task before any is shuffled.
    """
    clinical = condition.where((F.col("condition_kind") == CLINICAL) & F.col("condition").isNotNull() & F.col("patient_id").isNotNull())
    sets = clinical.groupBy("patient_id").agg(F.array_sort(F.collect_set("condition")).alias("has"))
    patients = sets.agg(F.count(F.lit(1)).alias("patients"))
    single = checked_broadcast(sets.select(F.explode("has").alias("condition")).groupBy("condition").agg(F.count(F.lit(1)).alias("n")))
    pairs = (sets.select("has", F.posexplode("has").alias("place", "condition_a"))
             .select("condition_a", F.explode(F.slice("has", F.col("place") + 2, F.size("has"))).alias("condition_b"))
             .groupBy("condition_a", "condition_b").agg(F.count(F.lit(1)).alias("patients_with_both")))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("condition").alias(f"condition_{side}"), F.col("n").alias(f"patients_{side}")), f"condition_{side}")
    lift = F.col("patients_with_both").cast("double") * F.col("patients") / (F.col("patients_a").cast("double") * F.col("patients_b"))
    # one row: a proven bound for the broadcast
    return pairs.crossJoin(F.broadcast(patients)).select(
        "condition_a", "condition_b", "patients_with_both", "patients_a", "patients_b", lift.alias("lift"))


def landing_write_once_audit(file_rows: DataFrame, bronze: DataFrame) -> DataFrame:
    """Landed files that were overwritten after loading, or loaded again under another name.

    Texts are compared by their SHA-256, so whole files are never shuffled.
    """
    digest = F.sha2("raw_text", 256).alias("digest")
    loaded = bronze.select("file_path", "file_modified", F.col("record_count").alias("records"), digest)
    versions = file_rows.select("file_path", digest).distinct()
    overwritten = loaded.join(versions.withColumnRenamed("digest", "other"), "file_path").where("digest <> other").select(
        "file_path", F.lit("overwritten").alias("issue"), F.lit(None).cast("string").alias("first_path"), "records").distinct()
    full = loaded.where("records > 0")
    first = full.groupBy("digest").agg(F.min(F.struct("file_modified", "file_path"))["file_path"].alias("first_path"))
    again = full.join(first, "digest").where("file_path <> first_path").select(
        "file_path", F.lit("redelivered").alias("issue"), "first_path", "records")
    return overwritten.unionByName(again)


def claims_against_statements(claim: DataFrame, entries: DataFrame) -> DataFrame:
    """Institutional claims of each patient against the amounts submitted in the insurer's statements."""
    none = F.lit(0).cast(MONEY)
    billed = claim.where("claim_type = 'institutional'").select(
        "patient_id", F.lit(1).alias("claims"), F.lit(0).alias("statements"), F.col("total_amount").cast(MONEY).alias("billed"), none.alias("stated"))
    resource = F.col("resource")
    submitted = F.filter(field(resource, "$.total", "array<variant>"), lambda t: field(t, "$.category.coding[0].code") == "submitted")
    amounts = F.transform(submitted, lambda t: F.coalesce(as_number(t, "$.amount.value").cast(MONEY), F.lit(0).cast(MONEY)))
    stated = of_type(entries, "ExplanationOfBenefit").where(field(resource, "$.type.coding[0].code") == "institutional").select(
        local_id(field(resource, "$.patient.reference")).alias("patient_id"), F.lit(0).alias("claims"), F.lit(1).alias("statements"),
        none.alias("billed"), F.aggregate(amounts, none, lambda s, a: (s + a).cast(MONEY)).alias("stated"))
    sums = billed.unionByName(stated).groupBy("patient_id").agg(
        F.sum("claims").alias("claims"), F.coalesce(F.sum("billed"), none).alias("billed"),
        F.sum("statements").alias("statements"), F.coalesce(F.sum("stated"), none).alias("stated"))
    return sums.select("patient_id", "claims", F.col("billed").cast("double").alias("billed_usd"), "statements",
                       F.col("stated").cast("double").alias("stated_usd"), F.round(F.col("billed") - F.col("stated"), 2).cast("double").alias("difference_usd"))
