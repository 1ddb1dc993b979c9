"""Small FHIR records for tests.  All names, ids and values are made up for the tests."""

from __future__ import annotations

NPI = "http://hl7.org/fhir/sid/us-npi"
ORG = "https://registry.example.org/organization"
LOC = "https://registry.example.org/location"


def ref(rid: str) -> dict:
    return {"reference": f"urn:uuid:{rid}"}


def concept(code: str | None, text: str | None = None, system: str = "http://snomed.info/sct", display=None) -> dict:
    c = {"coding": [{"system": system, "code": code, "display": display or text}]}
    if text is not None:
        c["text"] = text
    return c


def patient(pid: str, **extra) -> dict:
    base = {"resourceType": "Patient", "id": pid, "gender": "female", "birthDate": "1980-05-17",
            "address": [{"city": "Testville", "state": "MA", "postalCode": "01234"}],
            "maritalStatus": concept("M", "Married", system="urn:example:marital")}
    base.update(extra)
    return base


def practitioner(pid: str, npi: str | None, **extra) -> dict:
    base = {"resourceType": "Practitioner", "id": pid,
            "name": [{"prefix": ["Dr."], "given": ["Ann"], "family": "Example"}], "gender": "female",
            "address": [{"city": "Testville", "state": "MA"}]}
    if npi is not None:
        base["identifier"] = [{"system": NPI, "value": npi}]
    base.update(extra)
    return base


def organization(oid: str, key: str | None, name: str = "Example Clinic", **extra) -> dict:
    base = {"resourceType": "Organization", "id": oid, "name": name,
            "type": [concept("prov", "Healthcare Provider", system="urn:example:org-type")],
            "address": [{"city": "Testville", "state": "MA"}]}
    if key is not None:
        base["identifier"] = [{"system": ORG, "value": key}]
    base.update(extra)
    return base


def location(lid: str, key: str | None, **extra) -> dict:
    base = {"resourceType": "Location", "id": lid, "mode": "instance", "name": f"Site {lid}",
            "address": {"city": "Testville", "state": "MA", "postalCode": "01234"},
            "position": {"latitude": 42.5, "longitude": -71.25}}
    if key is not None:
        base["identifier"] = [{"system": LOC, "value": key}]
    base.update(extra)
    return base


def encounter(eid: str, pid: str, start="2021-03-01T10:00:00+00:00", end="2021-03-01T10:30:00+00:00",
              cls="AMB", npi="111", org="org-key-1", loc="loc-key-1", **extra) -> dict:
    base = {"resourceType": "Encounter", "id": eid, "status": "finished", "class": {"code": cls},
            "type": [concept("185349003", "Check up (procedure)")], "subject": ref(pid),
            "period": {"start": start, "end": end}}
    if npi is not None:
        base["participant"] = [{"individual": {"reference": f"Practitioner?identifier={NPI}|{npi}"}}]
    if org is not None:
        base["serviceProvider"] = {"reference": f"Organization?identifier={ORG}|{org}"}
    if loc is not None:
        base["location"] = [{"location": {"reference": f"Location?identifier={LOC}|{loc}"}}]
    base.update(extra)
    return base


def claim(cid: str, pid: str, eid: str, kind: str = "institutional", total=100.0, **extra) -> dict:
    base = {"resourceType": "Claim", "id": cid, "status": "active", "type": concept(kind, kind, system="urn:example:claim"),
            "use": "claim", "patient": ref(pid), "item": [{"sequence": 1, "encounter": [ref(eid)]}],
            "billablePeriod": {"start": "2021-03-01T10:00:00+00:00", "end": "2021-03-01T10:30:00+00:00"},
            "provider": {"reference": f"Organization?identifier={ORG}|org-key-1"}}
    if total is not None:
        base["total"] = {"value": total, "currency": "USD"}
    base.update(extra)
    return base


def observation(oid: str, pid: str, eid: str, code: str = "39156-5", **value) -> dict:
    base = {"resourceType": "Observation", "id": oid, "status": "final",
            "category": [concept("vital-signs", system="urn:example:cat")],
            "code": concept(code, "Measure", system="http://loinc.org"), "subject": ref(pid), "encounter": ref(eid),
            "effectiveDateTime": "2021-03-01T10:00:00+00:00"}
    base.update(value)
    return base


def condition(cid: str, pid: str, eid: str, text: str = "Fever (finding)", **extra) -> dict:
    base = {"resourceType": "Condition", "id": cid, "clinicalStatus": concept("active", system="urn:example:cs"),
            "verificationStatus": concept("confirmed", system="urn:example:vs"),
            "code": concept("386661006", text), "subject": ref(pid), "encounter": ref(eid),
            "onsetDateTime": "2021-03-01T10:00:00+00:00", "recordedDate": "2021-03-01T10:00:00+00:00"}
    base.update(extra)
    return base


def directory(orgs: list[dict], locs: list[dict], pracs: list[dict]) -> list[tuple[str, str]]:
    """The two directory files as ``(name, text)``."""
    from tests.conftest import bundle

    return [("hospitalInformation1.json", bundle(orgs + locs, kind="batch")),
            ("practitionerInformation1.json", bundle(pracs, kind="batch"))]
