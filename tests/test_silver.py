"""Typed silver tables: paths, tolerant conversions and link resolution."""

from __future__ import annotations

import datetime as dt

from carestar.plans.warehouse import Warehouse
from tests import fhir
from tests.conftest import bundle, file_rows, rows_of


def _wh(spark, records, orgs=None, locs=None, pracs=None):
    files = [("Ann_Example_p1.json", bundle(records))]
    files += fhir.directory(orgs or [fhir.organization("o1", "org-key-1")],
                            locs or [fhir.location("l1", "loc-key-1")],
                            pracs or [fhir.practitioner("d1", "111")])
    return Warehouse(spark, file_rows=file_rows(spark, files))


def test_patient_dates_and_death(spark):
    wh = _wh(spark, [
        fhir.patient("p1", birthDate="1980-02-30"),
        fhir.patient("p2", birthDate="1975", deceasedDateTime="2020-12-31T23:30:00-05:00"),
        fhir.patient("p3", birthDate="1990-07", deceasedDateTime="not recorded", deceasedBoolean=True),
        fhir.patient("p4", birthDate="", deceasedDateTime=None),
        fhir.patient("p5", birthDate="19xx-01-01", deceasedBoolean=True),
    ])
    rows = rows_of(wh.patient, "patient_id", "birth_date", "deceased_at", "is_deceased")
    assert rows == [
        ("p1", None, None, False),
        ("p2", dt.date(1975, 1, 1), dt.datetime(2021, 1, 1, 4, 30), True),
        ("p3", dt.date(1990, 7, 1), None, True),
        ("p4", None, None, False),
        ("p5", None, None, False),
    ]


def test_observation_value_shapes(spark):
    q = {"valueQuantity": {"value": 72.5, "unit": "kg"}}
    wh = _wh(spark, [
        fhir.observation("o-q", "p1", "e1", **q),
        fhir.observation("o-text-num", "p1", "e1", valueQuantity={"value": "72.5", "unit": "kg"}),
        fhir.observation("o-comma", "p1", "e1", valueQuantity={"value": "72,5", "unit": "kg"}),
        fhir.observation("o-bool", "p1", "e1", valueQuantity={"value": True, "unit": "kg"}),
        fhir.observation("o-both", "p1", "e1", component=[{"code": fhir.concept("8480-6")}], **q),
        fhir.observation("o-comp", "p1", "e1", component=[{"code": fhir.concept("8480-6"),
                                                           "valueQuantity": {"value": 120, "unit": "mm[Hg]"}}]),
        fhir.observation("o-code", "p1", "e1", valueCodeableConcept=fhir.concept("x", "Never smoked")),
        fhir.observation("o-str", "p1", "e1", valueString="see note"),
        fhir.observation("o-none", "p1", "e1"),
        fhir.observation("o-null", "p1", "e1", valueQuantity=None),
    ])
    rows = rows_of(wh.observation, "observation_id", "value_type", "value_num", "component_count", "value_text")
    assert rows == [
        ("o-bool", "quantity", None, None, None),
        ("o-both", "quantity", 72.5, 1, None),
        ("o-code", "code", None, None, None),
        ("o-comma", "quantity", None, None, None),
        ("o-comp", "component", None, 1, None),
        ("o-none", None, None, None, None),
        ("o-null", None, None, None, None),
        ("o-q", "quantity", 72.5, None, None),
        ("o-str", "text", None, None, "see note"),
        ("o-text-num", "quantity", 72.5, None, None),
    ]
    comps = rows_of(wh.observation_component, "observation_id", "component_index", "code", "value_num")
    assert comps == [("o-both", 0, "8480-6", None), ("o-comp", 0, "8480-6", 120.0)]


def test_encounter_links_resolve_with_identifier_then_id(spark):
    locs = [fhir.location("l1", "loc-key-1"), fhir.location("home-1", None, mode="kind", name=None,
                                                            description="Patient's home"),
            fhir.location("both", "l1")]
    wh = _wh(spark, [
        fhir.encounter("e-known", "p1"),
        fhir.encounter("e-home", "p1", loc="home-1"),
        fhir.encounter("e-key-beats-id", "p1", loc="l1"),
        fhir.encounter("e-unknown", "p1", npi="999", org="nope", loc="nowhere"),
        fhir.encounter("e-absent", "p1", npi=None, org=None, loc=None),
    ], locs=locs)
    rows = rows_of(wh.encounter, "encounter_id", "practitioner_id", "organization_id", "location_id",
                   "location_match")
    assert rows == [
        ("e-absent", None, None, None, None),
        ("e-home", "d1", "o1", "home-1", "id"),
        ("e-key-beats-id", "d1", "o1", "both", "identifier"),
        ("e-known", "d1", "o1", "l1", "identifier"),
        ("e-unknown", None, None, None, None),
    ]
    names = rows_of(wh.location, "location_id", "name", "link_key")
    assert ("home-1", "Patient's home", None) in names


def test_duplicate_directory_keys_multiply_visits(spark):
    orgs = [fhir.organization("o1", "org-key-1"), fhir.organization("o2", "org-key-1")]
    wh = _wh(spark, [fhir.encounter("e1", "p1")], orgs=orgs)
    assert rows_of(wh.encounter, "encounter_id", "organization_id") == [("e1", "o1"), ("e1", "o2")]


def test_prescription_requester_key_and_claim_fields(spark):
    wh = _wh(spark, [
        {"resourceType": "MedicationRequest", "id": "m1", "status": "active", "intent": "order",
         "subject": fhir.ref("p1"), "encounter": fhir.ref("e1"), "authoredOn": "2021-03-01",
         "medicationReference": fhir.ref("med1"), "requester": {"reference": "Practitioner?identifier=no-bar"}},
        {"resourceType": "MedicationRequest", "id": "m2", "status": "active", "intent": "order",
         "subject": fhir.ref("p1"), "medicationCodeableConcept": fhir.concept("123", "Drug 5 MG"),
         "requester": {"reference": f"Practitioner?identifier={fhir.NPI}|111|extra"}},
        fhir.claim("c1", "p1", "e1", total="12.50"),
        fhir.claim("c2", "p1", "e1", total=None),
    ])
    rx = rows_of(wh.medication_request, "medication_request_id", "rx_text", "medication_link", "requester_npi",
                 "authored_at")
    assert rx == [("m1", None, "urn:uuid:med1", "", dt.datetime(2021, 3, 1)),
                  ("m2", "Drug 5 MG", None, "111", None)]
    claims = rows_of(wh.claim, "claim_id", "encounter_id", "total_amount", "line_items", "claim_type")
    assert claims == [("c1", "e1", 12.5, 1, "institutional"), ("c2", "e1", None, 1, "institutional")]
