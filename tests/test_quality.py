"""Rules, quarantine branches, reconciliation and the gate."""

from __future__ import annotations

from carestar.plans import quality
from carestar.plans.warehouse import Warehouse
from tests import fhir
from tests.conftest import bundle, file_rows, rows_of


def _wh(spark, records, extra_files=(), locs=None):
    files = [("Ann_Example_p1.json", bundle(records))] + list(extra_files)
    files += fhir.directory([fhir.organization("o1", "org-key-1")],
                            locs or [fhir.location("l1", "loc-key-1"),
                                     fhir.location("home-1", None, mode="kind")],
                            [fhir.practitioner("d1", "111")])
    return Warehouse(spark, file_rows=file_rows(spark, files))


def _proc(pid, loc_link):
    return {"resourceType": "Procedure", "id": pid, "subject": fhir.ref("p1"), "encounter": fhir.ref("e1"),
            "code": fhir.concept("1", "Thing (procedure)"), "location": {"reference": loc_link}}


def test_every_quarantine_branch_fires(spark):
    wh = _wh(spark, [
        fhir.patient("p1"), fhir.patient("p-nobirth", birthDate="1980-02-30"),
        fhir.encounter("e1", "p1"),
        fhir.encounter("e-bad-links", "p1", npi="999", org="nope", loc="nowhere"),
        fhir.encounter("e-nostart", "p-ghost", start="not recorded"),
        {**fhir.encounter("e-nopatient", "p1"), "subject": {"display": "nobody"}},
        _proc("x-ok-key", f"Location?identifier={fhir.LOC}|loc-key-1"),
        _proc("x-ok-id", "Location?identifier=urn:example:site|home-1"),
        _proc("x-no-bar", "Location?identifier=home-1"),
        _proc("x-bad", "Location?identifier=lost"),
        {"resourceType": "Immunization", "id": "i-bad", "patient": fhir.ref("p1"), "encounter": fhir.ref("e-gone"),
         "vaccineCode": fhir.concept("140"), "location": {"reference": "Location?identifier=x|lost"}},
        {"resourceType": "MedicationRequest", "id": "m-bad", "subject": fhir.ref("p1"),
         "requester": {"reference": f"Practitioner?identifier={fhir.NPI}|000"}},
        {"resourceType": "MedicationRequest", "id": "m-ok", "subject": fhir.ref("p1"),
         "requester": {"reference": f"Practitioner?identifier={fhir.NPI}|111"}},
        {**fhir.claim("c-bad", "p1", "e1"), "provider": {"reference": "Organization?identifier=x|lost"}},
        fhir.observation("o-none", "p1", "e1"),
    ])
    q = quality.quarantine(wh)
    got = rows_of(q, "rule_id", "resource_type", "resource_id", "field", "original_value")
    loc = "Location?identifier=https://registry.example.org/location|"
    assert got == [
        ("Q2", "Encounter", "e-nopatient", "patient", None),
        ("Q2", "Encounter", "e-nostart", "patient", "p-ghost"),
        ("Q2", "Immunization", "i-bad", "encounter", "e-gone"),
        ("Q3", "Claim", "c-bad", "provider", "Organization?identifier=x|lost"),
        ("Q3", "Encounter", "e-bad-links", "location", loc + "nowhere"),
        ("Q3", "Encounter", "e-bad-links", "organization",
         "Organization?identifier=https://registry.example.org/organization|nope"),
        ("Q3", "Encounter", "e-bad-links", "practitioner", "Practitioner?identifier=http://hl7.org/fhir/sid/us-npi|999"),
        ("Q3", "Immunization", "i-bad", "location", "Location?identifier=x|lost"),
        ("Q3", "MedicationRequest", "m-bad", "requester", "Practitioner?identifier=http://hl7.org/fhir/sid/us-npi|000"),
        ("Q3", "Procedure", "x-bad", "location", "Location?identifier=lost"),
        ("Q3", "Procedure", "x-no-bar", "location", "Location?identifier=home-1"),
        ("Q4", "Encounter", "e-nostart", "start_at", None),
        ("Q4", "Observation", "o-none", "value", None),
        ("Q4", "Patient", "p-nobirth", "birth_date", None),
    ]
    assert set(r["reason"] for r in q.collect()) >= {quality.NO_LOCATION, quality.NO_VISIT, quality.NO_BIRTH_DATE}


def test_rule_counts_and_gate(spark):
    copy = ("Ann_Example_p1_copy.json", bundle([fhir.patient("p1"), fhir.encounter("e1", "p1")]))
    two_patients = ("Two_Pat_x.json", bundle([fhir.patient("a"), fhir.patient("b")]))
    bad = ("broken_file_x.json", '{"resourceType":"Bundle","entry":[')
    wh = _wh(spark, [fhir.patient("p1"), fhir.encounter("e1", "p1")], [copy, two_patients, bad])
    warn = {(r["table_name"], r["rule"]): (r["passed"], r["failed"]) for r in quality.warn_rules(wh).collect()}
    assert warn[("bronze_bundles", "is_valid_bundle")] == (5, 1)
    for (passed, failed), table in [(warn[k], k[0]) for k in warn]:
        assert passed + failed == wh.table(table).count() if table != "bronze_bundles" else True
    fail = {r["rule"]: r["passed"] for r in quality.fail_rules(wh).collect()}
    assert all(fail.values())
    recon = quality.reconciliation(wh).first()
    assert (recon["files_in_bronze"], recon["files_not_bundles"], recon["duplicate_resource_ids"]) == (6, 1, 2)
    assert recon["patient_files_without_one_patient"] == 1 and recon["records_in_bronze"] == recon["rows_in_silver"]
    gate = {r["rule"]: r["passed"] for r in quality.publication_gate(quality.reconciliation(wh)).collect()}
    assert gate == {"records_bronze_equals_silver": True, "every_file_is_a_bundle": False,
                    "one_patient_per_patient_file": False, "visit_note_eob_match": False,
                    "resource_ids_unique": False, "typed_tables_complete": True}


def test_fail_rules_fire(spark):
    locs = [fhir.location("l-nokey", None)]
    files = [("Odd_File_x.json", '{"resourceType":"Bundle","type":"transaction","entry":[{"resource":{"id":"z"}}]}')]
    wh = _wh(spark, [fhir.patient("p1")], files, locs=locs)
    fail = {r["rule"]: (r["failed"], r["passed"]) for r in quality.fail_rules(wh).collect()}
    assert fail["has_resource_type"] == (1, False) and fail["has_full_url"] == (1, False)
    assert fail["has_key_or_is_kind"] == (1, False) and fail["has_npi"] == (0, True)


def test_typed_rows_missing_counts_multiplied_visits(spark):
    files = fhir.directory([fhir.organization("o1", "k"), fhir.organization("o2", "k")], [], [])
    recs = [fhir.patient("p1"), fhir.encounter("e1", "p1", org="k", npi=None, loc=None)]
    wh = Warehouse(spark, file_rows=file_rows(spark, [("A_B_c.json", bundle(recs))] + files))
    gaps = {r["resource_type"]: (r["entries"], r["typed_rows"], r["gap"]) for r in
            quality.typed_rows_missing(wh).collect()}
    assert gaps["Encounter"] == (1, 2, 1) and gaps["Location"] == (0, 0, 0) and len(gaps) == 11
