"""Tables kept up to date load by load, against tables built anew from all files so far."""

from __future__ import annotations

from collections import Counter

import pytest

from carestar.plans.changes import REPORTED, TABLES, LoadedTables
from carestar.plans.warehouse import Warehouse
from carestar.streaming.ingest import append_new_files, bronze_rows
from tests import fhir
from tests.conftest import T0, bundle, file_rows

FIRST = bundle([fhir.patient("p1"), fhir.encounter("e1", "p1"), fhir.claim("c1", "p1", "e1", total=10.25),
                fhir.encounter("e2", "p2", npi="999"), fhir.condition("k1", "p1", "e9"), fhir.observation("v1", "p1", "e1"),
                {**fhir.encounter("x", "p1"), "id": None}])

# Each load brings something that changes rows of the loads before it.
LOADS = [
    [("A_B_p1.json", FIRST), ("broken.json", "{")],
    [("hospital.json", bundle([fhir.organization("o1", "org-key-1"), fhir.location("l1", "loc-key-1"), fhir.location("l2", "loc-key-1")], "batch")),
     ("practitioners.json", bundle([fhir.practitioner("d1", "111")], "batch")),
     ("C_D_p2.json", bundle([fhir.patient("p2"), fhir.claim("c2", "p1", "e1", total=0.5), fhir.claim("c3", "p1", "e1", kind="pharmacy")]))],
    [("A_B_p1_copy.json", FIRST), ("E_F_p3.json", bundle([fhir.encounter("e9", "p3")])),
     ("more_practitioners.json", bundle([fhir.practitioner("d2", "999")], "batch"))],
]


def _rows(df) -> Counter:
    columns = sorted(set(df.columns) - {"resource", "type_folder", "load"})
    return Counter(tuple(r) for r in df.select(columns).collect())


@pytest.fixture(scope="module")
def applied(spark, tmp_path_factory):
    """Every load applied, and for each the report and the tables as they should be."""
    root = str(tmp_path_factory.mktemp("loads"))
    tables, expected, reports, files = LoadedTables(spark, f"{root}/tables"), [], [], []
    for i, new in enumerate(LOADS, 1):
        rows = [(name, text, T0) for name, text in new]
        files += rows
        append_new_files(file_rows(spark, rows), f"{root}/bronze", i)
        bronze = bronze_rows(spark, f"{root}/bronze")
        reports.append(tables.apply(i, bronze.where(f"load_id = {i}"), bronze).collect())
        whole = Warehouse(spark, file_rows=file_rows(spark, files))
        whole.build(TABLES)
        expected.append({t: _rows(whole.table(t)) for t in TABLES})
    return f"{root}/tables", expected, reports


def test_tables_equal_those_of_one_load(spark, applied):
    root, expected, _ = applied
    tables = LoadedTables(spark, root)
    for load in range(1, len(LOADS) + 1):
        for name in TABLES:
            assert _rows(tables.rows(name, load)) == expected[load - 1][name], (load, name)


def test_reported_changes(applied):
    _, expected, reports = applied
    before = {t: Counter() for t in TABLES}
    for after, report in zip(expected, reports):
        assert {tuple(r) for r in report} == {
            (REPORTED.get(t, t), before[t].total(), (after[t] - before[t]).total(), (before[t] - after[t]).total(), after[t].total())
            for t in TABLES}
        before = after


def test_loads_prepared_before_earlier_ones_are_applied(spark, applied, tmp_path):
    root, _, reports = applied
    tables = LoadedTables(spark, f"{tmp_path}/tables")
    bronze = bronze_rows(spark, f"{root.removesuffix('/tables')}/bronze")
    for load in range(1, len(LOADS) + 1):
        tables.prepare(load, bronze.where(f"load_id = {load}"))
    for load, report in enumerate(reports, 1):
        assert tables.apply(load, None, bronze.where(f"load_id <= {load}")).collect() == report


def test_a_finished_load_is_not_applied_again(spark, applied):
    root, _, reports = applied
    tables = LoadedTables(spark, root)
    assert tables.apply(3, None, None).collect() == reports[2]
    with pytest.raises(ValueError):
        tables.apply(0, None, None)
    assert tables.published_load() is None
    with pytest.raises(FileNotFoundError):
        tables.published("silver_patient")
