"""Analyses against plain Python over small random rows, made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

from carestar.plans import analyses
from carestar.plans.gold import CLINICAL, SOCIAL
from carestar.plans.warehouse import Warehouse
from tests import fhir
from tests.conftest import T0, bundle, file_rows, rows_of


def test_activity_counts_each_fact_once(spark):
    rng = random.Random(1)
    people, years = [None, "p1", "p2", "p3"], [None, 1919, 1920, 2022, 2023]
    facts, expected, money = {}, defaultdict(Counter), {}
    for name, (table, year) in analyses.ACTIVITY.items():
        rows = [(rng.choice(people), rng.choice(years), rng.choice([None, 0.1, 2.5])) for _ in range(30)]
        facts[table] = spark.createDataFrame(rows, f"patient_id string, {year} int, amount_usd double")
        for person, at, amount in rows:
            if person and at in (1920, 2022):
                expected[person, at][name] += 1
                if name == "claims" and amount is not None:
                    money[person, at] = money.get((person, at), 0) + amount
    patients = spark.createDataFrame([("p1", "80+", 80), ("p1", "0-17", 0), ("p2", "18-34", 18)], "patient_id string, age_band string, age_band_order int")
    got = {(r["patient_id"], r["year"]): r for r in analyses.patient_year_activity(facts, patients).collect()}
    assert got.keys() == expected.keys()
    for key, row in got.items():
        assert all(row[name] == expected[key][name] for name in analyses.ACTIVITY)
        assert row["age_band"] == {"p1": "0-17", "p2": "18-34"}.get(key[0])
        assert (row["claim_amount_usd"] is None) == (key not in money) and abs((row["claim_amount_usd"] or 0) - money.get(key, 0)) < 1e-9


def test_next_stay_after_each_discharge(spark):
    rng = random.Random(2)
    day = lambda n: T0 + dt.timedelta(days=n)
    rows = []
    for i in range(60):
        start = rng.randint(0, 200)
        rows.append((f"e{i:02}", rng.choice(["p1", "p2"]), "IMP", day(start), day(start + rng.choice([0, 0, 1, 9]))))
    odd = [("e01", "p1", "IMP", day(900), day(901)), (None, "p1", "IMP", day(1), day(1)), ("x1", None, "IMP", day(1), day(2)),
           ("x2", "p1", "AMB", day(1), day(2)), ("x3", "p1", "IMP", day(3), day(2)), ("x4", "p1", "IMP", day(3), None)]
    schema = "encounter_id string, patient_id string, class_code string, start_at timestamp, end_at timestamp"
    got = analyses.inpatient_readmissions(spark.createDataFrame(rows + rows[:9] + odd, schema)).collect()
    expected = []
    for e, p, _, start, end in rows:
        after = min(((s, i) for i, q, _, s, _ in rows if q == p and i != e and s >= end), default=(None, None))
        expected.append((e, p, start, end, after[1], after[0], bool(after[0]) and after[0] - end <= dt.timedelta(days=30)))
    assert sorted(map(tuple, got)) == expected


def test_pairs_of_conditions(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, *"pqrstu"]), rng.choice([None, "A", "a", "B ", "B", "É"]), rng.choice([CLINICAL, CLINICAL, SOCIAL])) for _ in range(60)]
    has = defaultdict(set)
    for person, condition, kind in rows:
        if person and condition and kind == CLINICAL:
            has[person].add(condition)
    both = Counter(pair for s in has.values() for pair in combinations(sorted(s), 2))
    one = Counter(c for s in has.values() for c in s)
    got = analyses.co_occurring_conditions(spark.createDataFrame(rows, "patient_id string, condition string, condition_kind string")).collect()
    assert {tuple(r)[:5] for r in got} == {(a, b, n, one[a], one[b]) for (a, b), n in both.items()} and len(got) == len(both)
    assert all(abs(r["lift"] - r["patients_with_both"] * len(has) / (r["patients_a"] * r["patients_b"])) < 1e-9 for r in got)


def test_write_once_audit_and_statements(spark):
    def statement(amount, kind="institutional"):
        return {"resourceType": "ExplanationOfBenefit", "id": f"b{amount}", "patient": fhir.ref("p1"), "type": fhir.concept(kind),
                "total": [{"category": fhir.concept("submitted"), "amount": {"value": amount}}, {"category": fhir.concept("benefit"), "amount": {"value": 5}}]}
    one = bundle([fhir.patient("p1"), fhir.claim("c1", "p1", "e1", total=10.1), fhir.claim("c2", "p1", "e1", total=None), statement(4.05),
                  statement("5.5"), statement("n/a"), statement(7, "pharmacy"), fhir.claim("c3", "p2", "e1", total=3)])
    later = T0 + dt.timedelta(days=1)
    files = file_rows(spark, [("a.json", one, T0), ("a.json", one, later), ("b.json", one, later), ("c.json", one, T0), ("d.json", "{", T0),
                              ("d.json", one, later), ("e.json", "{", later), ("b.json", "[]", later + dt.timedelta(days=1))])
    wh = Warehouse(spark, file_rows=files)
    assert rows_of(analyses.landing_write_once_audit(files, wh.bronze), "file_path", "issue", "first_path", "records") == [
        ("/landing/fhir/b.json", "overwritten", None, 8), ("/landing/fhir/b.json", "redelivered", "/landing/fhir/a.json", 8),
        ("/landing/fhir/c.json", "redelivered", "/landing/fhir/a.json", 8), ("/landing/fhir/d.json", "overwritten", None, None)]
    # three loaded copies of the same records count three times on both sides
    assert rows_of(analyses.claims_against_statements(wh.claim, wh.entries), "patient_id", "claims", "billed_usd", "statements", "stated_usd",
                   "difference_usd") == [("p1", 6, 30.3, 9, 28.65, 1.65), ("p2", 3, 9.0, 0, 0.0, 9.0)]
