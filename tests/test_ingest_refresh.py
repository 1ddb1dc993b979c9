"""Streaming ingest into bronze, refresh, gated publish and batch-by-batch loading."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

from pyspark.sql import functions as F

from carestar.plans.changes import LoadedTables
from carestar.plans.incremental import load_in_batches
from carestar.plans.refresh import ingest_and_refresh, published_version, read_published
from carestar.streaming.ingest import append_new_files, bronze_rows, file_rows_stream, ingest_new_files
from tests import fhir
from tests.conftest import T0, bundle, file_rows, rows_of


def _land(spark, feed, files, part):
    """Append file rows to a landing feed folder, as a copy job would."""
    file_rows(spark, files).coalesce(1).write.mode("append").parquet(f"{feed}/part={part}")


def _ingest(spark, feed, root, **kw):
    ingest_new_files(file_rows_stream(spark, feed, "part=*/*.parquet", **kw), f"{root}/bronze", f"{root}/ck")
    return bronze_rows(spark, f"{root}/bronze")


def test_each_path_loads_once_across_restarts(spark, scratch):
    feed, root = f"{scratch}/feed", f"{scratch}/lake"
    one = bundle([fhir.patient("p1")])
    _land(spark, feed, [("A_B_1.json", one), ("C_D_2.json", bundle([fhir.patient("p2")]))], 1)
    first = _ingest(spark, feed, root)
    assert first.count() == 2
    # nothing new: a restart loads nothing again
    assert _ingest(spark, feed, root).count() == 2
    # an overwrite of a seen path is ignored; a renamed copy is a new path and loads
    _land(spark, feed, [("A_B_1.json", bundle([fhir.patient("changed")]), T0 + dt.timedelta(days=9)),
                        ("A_B_1_copy.json", one)], 2)
    after = _ingest(spark, feed, root)
    assert rows_of(after, "file_name", "record_count") == [("A_B_1.json", 1), ("A_B_1_copy.json", 1),
                                                          ("C_D_2.json", 1)]
    kept = after.where(F.col("file_name") == "A_B_1.json").select("raw_text").first()[0]
    assert kept == one


def test_small_triggers_give_the_same_bronze(spark, scratch):
    feed = f"{scratch}/feed"
    files = [(f"F_{i}_x.json", bundle([fhir.patient(f"p{i}")])) for i in range(5)]
    for i, f in enumerate(files):
        _land(spark, feed, [f], i)
    one_go = _ingest(spark, feed, f"{scratch}/a")
    step = _ingest(spark, feed, f"{scratch}/b", max_files_per_trigger=2)
    cols = ["file_path", "file_name", "file_size", "record_count", "is_valid_bundle"]
    assert rows_of(one_go, *cols) == rows_of(step, *cols)
    assert step.select("load_id").distinct().count() == 3


def _clean_files():
    recs = [fhir.patient("p1"), fhir.encounter("e1", "p1"),
            {"resourceType": "DocumentReference", "id": "n1", "subject": fhir.ref("p1")},
            {"resourceType": "ExplanationOfBenefit", "id": "b1", "patient": fhir.ref("p1")},
            fhir.claim("c1", "p1", "e1")]
    return [("Ann_Example_p1.json", bundle(recs))] + fhir.directory(
        [fhir.organization("o1", "org-key-1")], [fhir.location("l1", "loc-key-1")], [fhir.practitioner("d1", "111")])


def test_refresh_publishes_only_a_passing_version(spark, scratch):
    feed, root = f"{scratch}/feed", f"{scratch}/lake"
    _land(spark, feed, _clean_files(), 1)
    run = ingest_and_refresh(spark, feed, root, glob="part=*/*.parquet").first()
    assert run["published"] and run["failed_fail_rules"] == "" and run["quarantined_issues"] == 0
    good = published_version(spark, root)
    assert read_published(spark, root, "gold_fact_encounter").count() == 1
    # a second patient file without a note breaks the gate: nothing new is published
    _land(spark, feed, [("Bob_Example_p2.json", bundle([fhir.patient("p2"), fhir.encounter("e2", "p2")]))], 2)
    run2 = ingest_and_refresh(spark, feed, root, glob="part=*/*.parquet").first()
    assert not run2["published"] and run2["files_in_bronze"] == 4
    assert published_version(spark, root) == good
    assert read_published(spark, root, "gold_fact_encounter").count() == 1
    # a full refresh over the same folder gives the same counts
    full = ingest_and_refresh(spark, feed, root, full=True, glob="part=*/*.parquet").first()
    assert {k: full[k] for k in full.asDict()} == {k: run2[k] for k in run2.asDict()}


def test_fail_rule_stops_the_update(spark, scratch):
    feed, root = f"{scratch}/feed", f"{scratch}/lake"
    files = _clean_files() + [("No_Url_x.json",
                               '{"resourceType":"Bundle","type":"transaction","entry":[{"resource":{"id":"z"}}]}')]
    _land(spark, feed, files, 1)
    run = ingest_and_refresh(spark, feed, root, glob="part=*/*.parquet").first()
    assert run["failed_fail_rules"] == "has_full_url,has_resource_type" and not run["published"]
    assert published_version(spark, root) is None


def test_batches_load_incrementally_and_end_like_one_load(spark, scratch):
    files = _clean_files() + [("Bob_Example_p2.json", bundle([fhir.patient("p2")])),
                              ("Cy_Example_p3.json", bundle([fhir.patient("p3")]))]
    batches = spark.createDataFrame([("Ann_Example_p1.json", 1), ("hospitalInformation1.json", 1),
                                     ("practitionerInformation1.json", 1), ("Bob_Example_p2.json", 2)],
                                    "name string, batch int")
    out, changes = load_in_batches(file_rows(spark, files), batches, f"{scratch}/lake")
    rows = rows_of(out, "batch", "new_files", "total_files", "published")
    assert rows == [(1, 3, 3, True), (2, 1, 4, True), (3, 1, 5, True)]
    # after the last batch the published tables equal those of one load of all files
    from carestar.plans.warehouse import Warehouse

    once = Warehouse(spark, file_rows=file_rows(spark, files))
    for table in ["silver_entries", "silver_patient", "gold_fact_encounter", "gold_dim_patient", "quarantine"]:
        stored = LoadedTables(spark, f"{scratch}/lake/tables").published("entries" if table == "silver_entries" else table)
        direct = once.entries if table == "silver_entries" else once.table(table)
        cols = [c for c in direct.columns if c not in ("resource", "ingest_ts")]
        assert rows_of(stored, *cols) == rows_of(direct, *cols), table
    patients = changes.where("table_name = 'silver_patient'")
    assert rows_of(patients, "batch", "rows_before", "rows_added", "rows_removed", "rows_after") == [
        (1, 0, 1, 0, 1), (2, 1, 1, 0, 2), (3, 2, 1, 0, 3)]


def test_stream_from_a_landing_folder_of_json_files(spark, scratch):
    import os

    from carestar.streaming.ingest import landed_files_stream

    landing = f"{scratch}/landing"
    os.makedirs(landing)
    with open(f"{landing}/A_B_1.json", "w", encoding="utf-8") as fh:
        fh.write(bundle([fhir.patient("p1"), fhir.encounter("e1", "p1")]))
    ingest_new_files(landed_files_stream(spark, landing), f"{scratch}/bronze", f"{scratch}/ck")
    with open(f"{landing}/C_D_2.json", "w", encoding="utf-8") as fh:
        fh.write(bundle([fhir.patient("p2")]))
    ingest_new_files(landed_files_stream(spark, landing), f"{scratch}/bronze", f"{scratch}/ck")
    got = rows_of(bronze_rows(spark, f"{scratch}/bronze"), "file_name", "record_count", "load_id")
    assert got == [("A_B_1.json", 2, 0), ("C_D_2.json", 1, 1)]


def test_each_load_records_its_warning_count(spark, scratch):
    feed, root = f"{scratch}/feed", f"{scratch}/lake"
    _land(spark, feed, [("A_B_1.json", bundle([fhir.patient("p1")])), ("bad_x_2.json", "{")], 1)
    _ingest(spark, feed, root)
    _land(spark, feed, [("C_D_3.json", '{"resourceType":"Patient"}')], 2)
    _ingest(spark, feed, root)
    warn = rows_of(spark.read.parquet(f"{root}/bronze_warnings"), "load_id", "files", "not_bundles")
    assert warn == [(0, 2, 1), (1, 1, 1)]


def test_files_dated_long_before_the_last_load_are_loaded(spark, scratch):
    feed, root = f"{scratch}/feed", f"{scratch}/lake"
    _land(spark, feed, [("A_B_1.json", bundle([fhir.patient("p1")]))], 1)
    assert _ingest(spark, feed, root).count() == 1
    _land(spark, feed, [("C_D_2.json", bundle([fhir.patient("p2")]))], 2)
    month_ago = time.time() - 30 * 86400
    for name in glob.glob(f"{feed}/part=2/*"):
        os.utime(name, (month_ago, month_ago))
    assert rows_of(_ingest(spark, feed, root), "file_name") == [("A_B_1.json",), ("C_D_2.json",)]


def test_an_interrupted_load_is_written_anew(spark, scratch):
    bronze = f"{scratch}/bronze"
    files = file_rows(spark, [(f"F_{i}_x.json", bundle([fhir.patient(f"p{i}")])) for i in range(3)])
    append_new_files(files.limit(1), bronze, 0)
    # made up for the test: the load stopped after its first file
    for mark in glob.glob(f"{bronze}/load_id=0/attempt=*/_SUCCESS"):
        os.rename(mark, mark + ".missing")
    append_new_files(files, bronze, 0)
    append_new_files(files, bronze, 0)
    assert rows_of(bronze_rows(spark, bronze), "file_name") == [(f"F_{i}_x.json",) for i in range(3)]


def test_a_new_checkpoint_over_an_old_bronze_loses_no_files(spark, scratch):
    feed, root = f"{scratch}/feed", f"{scratch}/lake"
    _land(spark, feed, [("A_B_1.json", bundle([fhir.patient("p1")]))], 1)
    _ingest(spark, feed, root)
    _land(spark, feed, [("C_D_2.json", bundle([fhir.patient("p2")]))], 2)
    ingest_new_files(file_rows_stream(spark, feed, "part=*/*.parquet"), f"{root}/bronze", f"{root}/another")
    assert rows_of(bronze_rows(spark, f"{root}/bronze"), "file_name", "load_id") == [("A_B_1.json", 0), ("C_D_2.json", 1)]
