"""Gold tables, measures and dashboard queries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carestar.functions.dates import age_years
from carestar.plans import measures, reports
from carestar.plans.warehouse import Warehouse
from tests import fhir
from tests.conftest import bundle, file_rows, rows_of


def _wh(spark, records):
    files = [("Ann_Example_p1.json", bundle(records))]
    files += fhir.directory([fhir.organization("o1", "org-key-1", name="North Clinic"),
                             fhir.organization("o2", "org-key-2", name="North Clinic"),
                             fhir.organization("o3", "org-key-3", name="South Clinic")],
                            [fhir.location("l1", "loc-key-1")], [fhir.practitioner("d1", "111")])
    return Warehouse(spark, file_rows=file_rows(spark, files))


def _age(spark, birth, end):
    df = spark.createDataFrame([(birth, end)], "b date, e date")
    return df.select(age_years(F.col("b"), F.col("e")).alias("a")).first()["a"]


@pytest.mark.parametrize("birth,end,age", [
    (dt.date(2004, 4, 12), dt.date(2022, 4, 12), 18),
    (dt.date(2004, 4, 13), dt.date(2022, 4, 12), 17),
    (dt.date(2000, 2, 29), dt.date(2022, 2, 28), 22),   # both month ends
    (dt.date(2000, 2, 29), dt.date(2021, 2, 27), 20),
    (dt.date(1987, 4, 30), dt.date(2022, 4, 12), 34),
])
def test_age_in_whole_years(spark, birth, end, age):
    assert _age(spark, birth, end) == age


def test_patient_dimension_bands(spark):
    wh = _wh(spark, [
        fhir.patient("kid", birthDate="2004-04-13"),
        fhir.patient("adult", birthDate="2004-04-12"),
        fhir.patient("old", birthDate="1942-04-12"),
        fhir.patient("nobirth", birthDate="1980-02-30"),
        fhir.patient("dead", birthDate="1950-06-01", deceasedDateTime="2000-06-01T00:00:00Z"),
        fhir.patient("deadbad", birthDate="1950-06-01", deceasedDateTime="month 13"),
    ])
    rows = rows_of(wh.dim_patient, "patient_id", "age_years", "age_band", "age_band_order", "vital_status",
                   "death_year")
    assert rows == [
        ("adult", 18, "18-34", 18, "Alive", None),
        ("dead", 50, "50-64", 50, "Deceased", 2000),
        ("deadbad", 71, "65-79", 65, "Deceased", None),
        ("kid", 17, "0-17", 0, "Alive", None),
        ("nobirth", None, "80+", 80, "Alive", None),
        ("old", 80, "80+", 80, "Alive", None),
    ]


def test_visit_fact_class_duration_and_cost(spark):
    wh = _wh(spark, [
        fhir.patient("p1"),
        fhir.encounter("e0", "p1", cls="WELLNESS"),
        fhir.encounter("e1", "p1", cls="EMER", start="2020-12-31T23:30:00-05:00", end="2021-01-01T05:00:20Z"),
        fhir.encounter("e2", "p1", cls="IMP", end=None),
        fhir.claim("c1", "p1", "e1", total=100.10), fhir.claim("c2", "p1", "e1", total=0.2),
        fhir.claim("c3", "p1", "e1", kind="pharmacy", total=50),
        fhir.claim("c4", "p1", "e2", total=None),
    ])
    rows = rows_of(wh.fact_encounter, "encounter_id", "visit_class", "visit_year", "duration_minutes",
                   "claim_cost_usd")
    assert rows == [("e0", "WELLNESS", 2021, 30.0, None), ("e1", "Emergency", 2021, 30.3, 100.3),
                    ("e2", "Inpatient", 2021, None, None)]


def test_condition_and_procedure_tags(spark):
    wh = _wh(spark, [
        fhir.condition("c1", "p1", "e1", text="Fever (finding)"),
        fhir.condition("c2", "p1", "e1", text="Asthma (disorder)"),
        fhir.condition("c3", "p1", "e1", text="Asthma (disorder) (disorder)", abatementDateTime="bad"),
        fhir.condition("c4", "p1", "e1", text=None),
        fhir.condition("c5", "p1", "e1", text="Housing (situation)", abatementDateTime="2021-05-01"),
        {"resourceType": "Procedure", "id": "x1", "subject": fhir.ref("p1"),
         "code": fhir.concept("1", "Chemo (regime/therapy)"), "performedPeriod": {"start": "2021-01-01"}},
    ])
    rows = rows_of(wh.fact_condition, "condition_id", "condition_kind", "condition", "is_ongoing")
    assert rows == [
        ("c1", "Social / other finding", "Fever", True),
        ("c2", "Clinical condition", "Asthma", True),
        ("c3", "Clinical condition", "Asthma (disorder)", True),
        ("c4", "Clinical condition", None, True),
        ("c5", "Clinical condition", "Housing", False),
    ]
    assert rows_of(wh.fact_procedure, "procedure_id", "procedure", "performed_year") == [("x1", "Chemo", 2021)]


def test_vitals_keep_named_numeric_readings(spark):
    wh = _wh(spark, [
        fhir.observation("bmi", "p1", "e1", code="39156-5", valueQuantity={"value": 25.1, "unit": "kg/m2"}),
        fhir.observation("other", "p1", "e1", code="0000-0", valueQuantity={"value": 1, "unit": "x"}),
        fhir.observation("empty", "p1", "e1", code="8867-4", valueQuantity={"unit": "/min"}),
        fhir.observation("bp", "p1", "e1", code="85354-9", component=[
            {"code": fhir.concept("8480-6", system="http://loinc.org"), "valueQuantity": {"value": 120, "unit": "mm[Hg]"}},
            {"code": fhir.concept("8462-4", system="http://loinc.org"), "valueQuantity": {"value": 80, "unit": "mm[Hg]"}},
            {"code": fhir.concept("8867-4", system="http://loinc.org"), "valueQuantity": {"value": 70, "unit": "/min"}},
        ]),
    ])
    rows = rows_of(wh.fact_vitals, "measure", "measure_group", "value", "unit")
    assert rows == [("BMI", "Body", 25.1, "kg/m2"), ("Diastolic BP", "Heart", 80.0, "mm[Hg]"),
                    ("Systolic BP", "Heart", 120.0, "mm[Hg]")]
    mixed = measures.measure_query(wh, ["readings", "average_value"], by=["measure_group"])
    assert rows_of(mixed, "measure_group", "readings", "average_value") == [("Body", 1, 25.1), ("Heart", 2, None)]


def test_top_n_breaks_ties_by_label_with_null_first(spark):
    visits = [fhir.encounter(f"e{i}", "p1", org=k) for i, k in enumerate(
        ["org-key-1", "org-key-2", "org-key-3", "org-key-3", "org-key-3", "missing"])]
    for i, name in enumerate([None, "B", "A", "A", None, "C"]):
        visits.append(fhir.encounter(f"t{i}", "p1", type=[{"text": name}] if name else []))
    wh = _wh(spark, [fhir.patient("p1")] + visits)
    top = reports.top_organizations_by_visits(wh, year=2021, n=10)
    # org-key-1 and -2 share a name and merge; the unknown key has no organization
    assert rows_of(top, "organization", "visits") == [("North Clinic", 8), ("South Clinic", 3)]
    types = reports.top_visit_types(wh, year=2021, n=2).collect()
    assert [(r["visit_type"], r["visits"]) for r in types] == [("Check up (procedure)", 6), (None, 2)]


def test_conditions_by_age_band_leaves_empty_cells_null(spark):
    wh = _wh(spark, [
        fhir.patient("kid", birthDate="2010-01-01"), fhir.patient("old", birthDate="1930-01-01"),
        fhir.condition("c1", "kid", "e1", text="Asthma (disorder)"),
        fhir.condition("c2", "old", "e1", text="Asthma (disorder)"),
        fhir.condition("c3", "kid", "e1", text="Flu (disorder)"),
        fhir.condition("c4", "ghost", "e1", text="Gout (disorder)"),
    ])
    got = {r["condition"]: r for r in reports.conditions_by_age_band(wh).collect()}
    assert (got["Asthma"]["band_0_17"], got["Asthma"]["band_80_plus"], got["Asthma"]["band_18_34"]) == (1, 1, None)
    assert got["Flu"]["band_0_17"] == 1 and got["Flu"]["band_80_plus"] is None
    assert all(got["Gout"][c] is None for c in got["Gout"].asDict() if c.startswith("band_"))


def test_measure_query_filters_groups_and_ranks(spark):
    wh = _wh(spark, [
        fhir.patient("kid", birthDate="2010-01-01"), fhir.patient("old", birthDate="1930-01-01"),
        fhir.encounter("e1", "kid", cls="AMB"), fhir.encounter("e2", "kid", cls="EMER"),
        fhir.encounter("e3", "old", cls="AMB"), fhir.encounter("e4", "old", cls="HH"),
        fhir.encounter("e5", "ghost", cls="AMB"),
    ])
    out = measures.measure_query(wh, ["visits", "patients_with_visits"], by=["visit_class", "age_band"],
                                 exclude={"visit_class": ["Home health"]}, include={"age_band": ["0-17", None]})
    assert rows_of(out, "visit_class", "age_band", "visits", "patients_with_visits") == [
        ("Emergency", "0-17", 1, 1), ("Outpatient", None, 1, 1), ("Outpatient", "0-17", 1, 1)]
    top = measures.measure_query(wh, ["visits"], by=["visit_class"], top=("visits", 1)).collect()
    assert [(r["visit_class"], r["visits"]) for r in top] == [("Outpatient", 3)]
    with pytest.raises(ValueError):
        measures.measure_query(wh, ["visits", "claims"])


def test_load_history_laws(spark):
    from decimal import ROUND_HALF_UP, Decimal

    wh = _wh(spark, [fhir.patient("p1"), fhir.encounter("e1", "p1")])
    loads = wh.loads_per_minute.collect()
    bronze = wh.bronze.select("file_size", "record_count").collect()
    assert len(loads) == 1
    assert loads[0]["files"] == len(bronze)
    assert loads[0]["records"] == sum(r["record_count"] or 0 for r in bronze)
    mb = (Decimal(sum(r["file_size"] for r in bronze)) / Decimal(1_000_000)).quantize(Decimal("0.1"), ROUND_HALF_UP)
    assert loads[0]["megabytes"] == float(mb)
    assert rows_of(reports.load_history(wh), "files") == [(len(bronze),)]


def test_one_row_measures_and_quality_figures(spark):
    bmi = [fhir.observation(f"o{v}", "p1", "e1", valueQuantity={"value": v, "unit": "kg/m2"}) for v in (20, 22)]
    height = fhir.observation("o3", "p1", "e1", code="8302-2", valueQuantity={"value": 170, "unit": "cm"})
    records = [fhir.patient("p1"), fhir.encounter("e1", "p1"), *bmi, height, fhir.observation("o-none", "p1", "e1"),
               fhir.claim("c1", "p1", "e1"), fhir.claim("c2", "p1", "e1", total=50.5), fhir.claim("c3", "p1", "e1", total=None),
               fhir.condition("k1", "p1", "e1"), fhir.condition("k1", "p1", "e1")]
    # two organisations share a key, so the visit gives two typed rows
    shared = fhir.directory([fhir.organization("o1", "org-key-1"), fhir.organization("o2", "org-key-1")],
                            [fhir.location("l1", "loc-key-1")], [fhir.practitioner("d1", "111")])
    wh = Warehouse(spark, file_rows=file_rows(spark, [("Ann_Example_p1.json", bundle(records)), *shared]))
    recon = wh.table("reconciliation")
    assert measures.vital_measures(wh).first().asDict() == {"readings": 3, "average_value": None}
    one_measure = wh.fact_vitals.where(F.col("value") < 100)
    assert measures.one_row(one_measure, ["readings", "average_value"]).first().asDict() == {
        "readings": 2, "average_value": 21.0}
    claims = measures.claim_measures(wh).first()
    assert (float(claims["claim_amount_usd"]), claims["claims"]) == (150.5, 3)
    assert measures.load_measures(wh).first().asDict() == {"records_loaded": 15, "files_loaded": 3}
    gate = {"quarantined_issues": 1, "duplicate_ids": 1, "records_lost": 1}
    assert measures.gate_measures(wh, recon).first().asDict() == gate
    assert reports.quality_kpis(wh, recon).first().asDict() == {"files_loaded": 3, "records_loaded": 15, **gate}
