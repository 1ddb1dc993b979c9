"""Bronze parsing and unnesting, on hand-written files."""

from __future__ import annotations

import datetime as dt

from carestar.plans.warehouse import Warehouse
from carestar.sources.files import read_file_rows
from carestar.sources.records import scan_json_records
from tests import fhir
from tests.conftest import T0, bundle, file_rows, rows_of


def test_bronze_keeps_unparseable_files_with_nulls(spark):
    files = file_rows(spark, [
        ("a_b_1.json", bundle([fhir.patient("p1")])),
        ("truncated_x_1.json", '{"resourceType":"Bundle","type":"transaction","entry":[{"fullUrl":'),
        ("notbundle_x_1.json", '{"resourceType":"Patient","id":"z"}'),
        ("dupkey_x_1.json", '{"resourceType":"Bundle","type":"transaction","type":"batch","entry":[]}'),
        ("objentry_x_1.json", '{"resourceType":"Bundle","type":null,"entry":{"a":1}}'),
        ("empty_x_1.json", '{"resourceType":"Bundle","type":"transaction","entry":[]}'),
    ])
    wh = Warehouse(spark, file_rows=files)
    got = {r["file_name"]: r for r in wh.bronze.collect()}
    assert (got["a_b_1.json"]["bundle_resource_type"], got["a_b_1.json"]["record_count"]) == ("Bundle", 1)
    for name in ["truncated_x_1.json", "dupkey_x_1.json"]:
        assert got[name]["bundle"] is None and got[name]["bundle_resource_type"] is None
        assert got[name]["record_count"] is None and got[name]["is_valid_bundle"] is False
    assert got["notbundle_x_1.json"]["bundle_resource_type"] == "Patient"
    assert got["notbundle_x_1.json"]["record_count"] is None
    assert got["objentry_x_1.json"]["bundle_type"] is None and got["objentry_x_1.json"]["record_count"] is None
    assert got["empty_x_1.json"]["record_count"] == 0
    # unparsed files and non-array entries give no entries
    assert rows_of(wh.entries.groupBy("file_name").count(), "file_name", "count") == [("a_b_1.json", 1)]


def test_first_version_of_a_path_wins(spark):
    old, new = bundle([fhir.patient("p-old")]), bundle([fhir.patient("p-new")])
    files = file_rows(spark, [
        ("x_y_1.json", new, T0 + dt.timedelta(days=3)),
        ("x_y_1.json", old, T0),
        ("x_y_1.json", old, T0),  # listed twice
        ("tie_y_1.json", bundle([fhir.patient("b")]), T0),
        ("tie_y_1.json", bundle([fhir.patient("a")]), T0),
    ])
    wh = Warehouse(spark, file_rows=files)
    assert wh.bronze.count() == 2
    assert rows_of(wh.entries, "file_name", "resource_id") == [("tie_y_1.json", "a"), ("x_y_1.json", "p-old")]


def test_entries_carry_index_and_greatest_patient(spark):
    text = bundle([fhir.patient("p-a"), fhir.encounter("e1", "p-a"), fhir.patient("p-b")])
    no_patient = bundle([fhir.encounter("e2", "p-z")])
    missing = '{"resourceType":"Bundle","type":"transaction","entry":[{"resource":{"id":"q"}}]}'
    wh = Warehouse(spark, file_rows=file_rows(spark, [("f_g_1.json", text), ("n_p_1.json", no_patient),
                                                      ("m_m_1.json", missing)]))
    rows = rows_of(wh.entries, "file_name", "entry_index", "resource_type", "resource_id", "patient_id", "full_url")
    assert rows == [
        ("f_g_1.json", 0, "Patient", "p-a", "p-b", "urn:uuid:p-a"),
        ("f_g_1.json", 1, "Encounter", "e1", "p-b", "urn:uuid:e1"),
        ("f_g_1.json", 2, "Patient", "p-b", "p-b", "urn:uuid:p-b"),
        ("m_m_1.json", 0, None, "q", None, None),
        ("n_p_1.json", 0, "Encounter", "e2", None, "urn:uuid:e2"),
    ]


def test_second_route_counts_match_entries(spark):
    files = file_rows(spark, [("a_b_1.json", bundle([fhir.patient("p"), fhir.encounter("e", "p")])),
                              ("bad_x_1.json", "{oops")])
    wh = Warehouse(spark, file_rows=files)
    second = scan_json_records(wh.bronze)
    assert rows_of(second.groupBy("file_name").count(), "file_name", "count") == [("a_b_1.json", 2)]
    assert second.count() == wh.entries.count()


def test_landing_folder_scan_gives_the_same_rows(spark, scratch):
    import os

    from carestar.sources.files import scan_whole_files
    from carestar.sources.records import scan_json_folder

    texts = {"A_B_1.json": bundle([fhir.patient("p1"), fhir.encounter("e1", "p1")]),
             "Jürg_C_2.json": bundle([fhir.patient("p2")]), "bad_x_3.json": "{nope"}
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = scan_whole_files(spark, scratch)
    assert sorted(r["file_name"] for r in rows.collect()) == sorted(texts), rows.collect()
    wh = Warehouse(spark, file_rows=rows)
    assert rows_of(wh.entries.groupBy("file_name").count(), "file_name", "count") == [
        ("A_B_1.json", 2), ("Jürg_C_2.json", 1)]
    folder = scan_json_folder(spark, scratch)
    assert rows_of(folder.groupBy("file_name").count(), "file_name", "count") == [
        ("A_B_1.json", 2), ("Jürg_C_2.json", 1)]


def test_whole_files_are_read_a_few_at_a_time(spark, data_root):
    session = spark.newSession()
    read_file_rows(session, f"{data_root}/sf0.001")
    large_file = 4 << 20
    assert int(session.conf.get("spark.sql.parquet.columnarReaderBatchSize")) * large_file <= 256 << 20
