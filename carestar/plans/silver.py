"""Typed silver tables: one flat table per resource type.

Each column is an explicit JSON path plus a tolerant conversion, so a bad
value becomes NULL instead of stopping a load.  Only the first coding of a
coded concept is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.dates import to_instant, to_tolerant_date
from carestar.functions.json import as_number, field, has_value
from carestar.functions.links import link_key, local_id
from carestar.operators.joins import checked_broadcast
from carestar.plans.entries import of_type



def _r() -> Column:
    return F.col("resource")


def f(path: str, dtype: str = "string") -> Column:
    return field(_r(), path, dtype)


def ts(path: str) -> Column:
    return to_instant(f(path))


def ref_id(path: str) -> Column:
    return local_id(f(path))


def silver_practitioner(entries: DataFrame) -> DataFrame:
    def name(part: str) -> Column:
        return f(f"$.name[0].{part}")

    return of_type(entries, "Practitioner").select(
        F.col("resource_id").alias("practitioner_id"),
        f("$.identifier[0].value").alias("npi"),
        f("$.identifier[0].system").alias("npi_system"),
        F.concat_ws(" ", name("prefix[0]"), name("given[0]"), name("family")).alias("display_name"),
        f("$.gender").alias("gender"),
        f("$.address[0].city").alias("city"),
        f("$.address[0].state").alias("state"),
        "file_name",
    )


def silver_organization(entries: DataFrame) -> DataFrame:
    return of_type(entries, "Organization").select(
        F.col("resource_id").alias("organization_id"),
        f("$.identifier[0].value").alias("link_key"),
        f("$.name").alias("name"),
        f("$.type[0].coding[0].code").alias("type_code"),
        f("$.type[0].text").alias("type_text"),
        f("$.address[0].city").alias("city"),
        f("$.address[0].state").alias("state"),
        "file_name",
    )


def silver_location(entries: DataFrame) -> DataFrame:
    return of_type(entries, "Location").select(
        F.col("resource_id").alias("location_id"),
        f("$.identifier[0].value").alias("link_key"),
        f("$.mode").alias("mode"),
        f("$.physicalType.coding[0].display").alias("physical_type"),
        F.coalesce(f("$.name"), f("$.description")).alias("name"),
        f("$.address.city").alias("city"),
        f("$.address.state").alias("state"),
        f("$.address.postalCode").alias("postal_code"),
        as_number(_r(), "$.position.latitude").alias("latitude"),
        as_number(_r(), "$.position.longitude").alias("longitude"),
        f("$.managingOrganization.identifier.value").alias("organization_link_key"),
        "file_name",
    )


def silver_patient(entries: DataFrame) -> DataFrame:
    """Names, phones and street lines are left out on purpose."""
    return of_type(entries, "Patient").select(
        F.col("resource_id").alias("patient_id"),
        f("$.gender").alias("gender"),
        to_tolerant_date(f("$.birthDate")).alias("birth_date"),
        ts("$.deceasedDateTime").alias("deceased_at"),
        has_value(_r(), "$.deceasedDateTime").alias("is_deceased"),
        f("$.maritalStatus.coding[0].code").alias("marital_status"),
        f("$.address[0].city").alias("city"),
        f("$.address[0].state").alias("state"),
        f("$.address[0].postalCode").alias("postal_code"),
        "file_name",
    )


ENCOUNTER_BASE = ["encounter_id", "patient_id", "status", "class_code", "type_code", "type_text", "start_at",
                  "end_at", "reason_code", "reason_text", "practitioner_link", "organization_link",
                  "location_link", "file_name"]


def encounter_records(entries: DataFrame) -> DataFrame:
    return of_type(entries, "Encounter").select(
        F.col("resource_id").alias("encounter_id"),
        ref_id("$.subject.reference").alias("patient_id"),
        f("$.status").alias("status"),
        f("$.class.code").alias("class_code"),
        f("$.type[0].coding[0].code").alias("type_code"),
        f("$.type[0].text").alias("type_text"),
        ts("$.period.start").alias("start_at"),
        ts("$.period.end").alias("end_at"),
        f("$.reasonCode[0].coding[0].code").alias("reason_code"),
        f("$.reasonCode[0].coding[0].display").alias("reason_text"),
        f("$.participant[0].individual.reference").alias("practitioner_link"),
        f("$.serviceProvider.reference").alias("organization_link"),
        f("$.location[0].location.reference").alias("location_link"),
        "file_name",
    )


def location_keys(location: DataFrame) -> DataFrame:
    """``(key, location_id, location_match)``: for each key, the locations it reaches.

    A key that equals some location's identifier reaches only those
    (``identifier``); otherwise it reaches locations with that id (``id``).
    Resolved on the directory side, so visits need one lookup join.
    """
    by_identifier = location.select(F.col("link_key").alias("key"), "location_id",
                                    F.lit("identifier").alias("location_match"), F.lit(1).alias("_prio"))
    by_id = location.select(F.col("location_id").alias("key"), "location_id",
                            F.lit("id").alias("location_match"), F.lit(2).alias("_prio"))
    both = by_identifier.unionByName(by_id).where(F.col("key").isNotNull())
    best = both.groupBy("key").agg(F.min("_prio").alias("_prio"))
    return both.join(best, ["key", "_prio"], "left_semi").drop("_prio")


def silver_encounter(entries: DataFrame, practitioner: DataFrame, organization: DataFrame,
                     location: DataFrame) -> DataFrame:
    """Visits with their practitioner, organization and location links resolved.

    Unknown links keep the row with NULL ids; a key shared by several
    directory records gives one row per match.
    """
    enc = encounter_records(entries)
    prac = checked_broadcast(practitioner.select(F.col("npi").alias("_pk"), "practitioner_id")
                             .where(F.col("_pk").isNotNull()))
    org = checked_broadcast(organization.select(F.col("link_key").alias("_ok"), "organization_id")
                            .where(F.col("_ok").isNotNull()))
    loc = checked_broadcast(location_keys(location).withColumnRenamed("key", "_lk"))
    out = (enc
           .join(prac, link_key(enc["practitioner_link"]) == prac["_pk"], "left")
           .join(org, link_key(enc["organization_link"]) == org["_ok"], "left")
           .join(loc, link_key(enc["location_link"]) == loc["_lk"], "left"))
    return out.select(*ENCOUNTER_BASE, "practitioner_id", "organization_id", "location_id", "location_match")


def silver_condition(entries: DataFrame) -> DataFrame:
    return of_type(entries, "Condition").select(
        F.col("resource_id").alias("condition_id"),
        ref_id("$.subject.reference").alias("patient_id"),
        ref_id("$.encounter.reference").alias("encounter_id"),
        f("$.clinicalStatus.coding[0].code").alias("clinical_status"),
        f("$.verificationStatus.coding[0].code").alias("verification_status"),
        f("$.code.coding[0].system").alias("code_system"),
        f("$.code.coding[0].code").alias("code"),
        f("$.code.text").alias("code_text"),
        ts("$.onsetDateTime").alias("onset_at"),
        ts("$.abatementDateTime").alias("abatement_at"),
        ts("$.recordedDate").alias("recorded_at"),
        "file_name",
    )


def silver_procedure(entries: DataFrame) -> DataFrame:
    return of_type(entries, "Procedure").select(
        F.col("resource_id").alias("procedure_id"),
        ref_id("$.subject.reference").alias("patient_id"),
        ref_id("$.encounter.reference").alias("encounter_id"),
        f("$.status").alias("status"),
        f("$.code.coding[0].system").alias("code_system"),
        f("$.code.coding[0].code").alias("code"),
        f("$.code.text").alias("code_text"),
        ts("$.performedPeriod.start").alias("performed_start"),
        ts("$.performedPeriod.end").alias("performed_end"),
        f("$.location.reference").alias("location_link"),
        "file_name",
    )


def silver_immunization(entries: DataFrame) -> DataFrame:
    return of_type(entries, "Immunization").select(
        F.col("resource_id").alias("immunization_id"),
        ref_id("$.patient.reference").alias("patient_id"),
        ref_id("$.encounter.reference").alias("encounter_id"),
        f("$.status").alias("status"),
        f("$.vaccineCode.coding[0].system").alias("code_system"),
        f("$.vaccineCode.coding[0].code").alias("vaccine_code"),
        f("$.vaccineCode.text").alias("vaccine_text"),
        ts("$.occurrenceDateTime").alias("occurred_at"),
        f("$.location.reference").alias("location_link"),
        "file_name",
    )


def silver_medication_request(entries: DataFrame) -> DataFrame:
    requester = f("$.requester.reference")
    return of_type(entries, "MedicationRequest").select(
        F.col("resource_id").alias("medication_request_id"),
        ref_id("$.subject.reference").alias("patient_id"),
        ref_id("$.encounter.reference").alias("encounter_id"),
        f("$.status").alias("status"),
        f("$.intent").alias("intent"),
        f("$.medicationCodeableConcept.coding[0].system").alias("code_system"),
        f("$.medicationCodeableConcept.coding[0].code").alias("rx_code"),
        f("$.medicationCodeableConcept.text").alias("rx_text"),
        f("$.medicationReference.reference").alias("medication_link"),
        ts("$.authoredOn").alias("authored_at"),
        requester.alias("requester_link"),
        link_key(requester).alias("requester_npi"),
        "file_name",
    )


def observation_value_type() -> Column:
    return (F.when(has_value(_r(), "$.valueQuantity"), F.lit("quantity"))
            .when(has_value(_r(), "$.component"), F.lit("component"))
            .when(has_value(_r(), "$.valueCodeableConcept"), F.lit("code"))
            .when(has_value(_r(), "$.valueString"), F.lit("text")))


def silver_observation(entries: DataFrame) -> DataFrame:
    return of_type(entries, "Observation").select(
        F.col("resource_id").alias("observation_id"),
        ref_id("$.subject.reference").alias("patient_id"),
        ref_id("$.encounter.reference").alias("encounter_id"),
        f("$.status").alias("status"),
        f("$.category[0].coding[0].code").alias("category"),
        f("$.code.coding[0].system").alias("code_system"),
        f("$.code.coding[0].code").alias("code"),
        f("$.code.text").alias("code_text"),
        ts("$.effectiveDateTime").alias("effective_at"),
        observation_value_type().alias("value_type"),
        as_number(_r(), "$.valueQuantity.value").alias("value_num"),
        f("$.valueQuantity.unit").alias("unit"),
        f("$.valueCodeableConcept.coding[0].code").alias("value_code"),
        f("$.valueCodeableConcept.text").alias("value_code_text"),
        f("$.valueString").alias("value_text"),
        F.array_size(f("$.component", "array<variant>")).alias("component_count"),
        "file_name",
    )


def silver_observation_component(entries: DataFrame) -> DataFrame:
    """One row per element of an observation's ``component`` array."""
    parents = of_type(entries, "Observation").select(
        F.col("resource_id").alias("observation_id"),
        ref_id("$.subject.reference").alias("patient_id"),
        ts("$.effectiveDateTime").alias("effective_at"),
        F.posexplode(f("$.component", "array<variant>")).alias("component_index", "c"),
    )
    c = F.col("c")
    return parents.select(
        "observation_id", "patient_id", "component_index",
        field(c, "$.code.coding[0].code").alias("code"),
        field(c, "$.code.text").alias("code_text"),
        as_number(c, "$.valueQuantity.value").alias("value_num"),
        field(c, "$.valueQuantity.unit").alias("unit"),
        field(c, "$.valueCodeableConcept.coding[0].code").alias("value_code"),
        field(c, "$.valueString").alias("value_text"),
        "effective_at",
    )


def silver_claim(entries: DataFrame) -> DataFrame:
    return of_type(entries, "Claim").select(
        F.col("resource_id").alias("claim_id"),
        ref_id("$.patient.reference").alias("patient_id"),
        ref_id("$.item[0].encounter[0].reference").alias("encounter_id"),
        f("$.status").alias("status"),
        f("$.type.coding[0].code").alias("claim_type"),
        f("$.use").alias("use"),
        ts("$.billablePeriod.start").alias("billable_start"),
        ts("$.billablePeriod.end").alias("billable_end"),
        as_number(_r(), "$.total.value").alias("total_amount"),
        f("$.total.currency").alias("currency"),
        F.array_size(f("$.item", "array<variant>")).alias("line_items"),
        f("$.provider.reference").alias("provider_link"),
        "file_name",
    )


# Typed tables by the resource type they flatten.
TYPED_TABLES = {
    "Patient": "silver_patient",
    "Encounter": "silver_encounter",
    "Condition": "silver_condition",
    "Procedure": "silver_procedure",
    "Immunization": "silver_immunization",
    "MedicationRequest": "silver_medication_request",
    "Observation": "silver_observation",
    "Claim": "silver_claim",
    "Practitioner": "silver_practitioner",
    "Organization": "silver_organization",
    "Location": "silver_location",
}
