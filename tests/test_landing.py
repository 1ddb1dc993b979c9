"""Manifest, systematic sample, batch plan, copy plan and the executor-side copy."""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import quote

import pytest

from carestar import jobs
from carestar.sources import landing
from tests.conftest import T0, file_rows, rows_of

OBJ = "object_name string, object_size bigint, object_path string, last_modified timestamp"
T = dt.datetime(2022, 12, 17)


def _objects(spark, names_sizes):
    return spark.createDataFrame([(n, s, f"https://bucket.example.org/src/{n}", T) for n, s in names_sizes], OBJ)


def test_manifest_decodes_names_and_flags_directory_files(spark):
    objs = _objects(spark, [("Jos%C3%A9_Ruiz_1.json", 10), ("A+B_C_2.json", 5), ("van%20Dam_X_3.json", 0),
                            ("hospitalInformation1.json", 7), ("notes.csv", 3), ("_SUCCESS", 0),
                            ("bad%ZZ_Y_4.json", 1), ("upper.JSON", 2)])
    got = rows_of(landing.file_manifest(objs), "name", "size", "is_reference")
    assert got == [("A+B_C_2.json", 5, False), ("José_Ruiz_1.json", 10, False), ("bad%ZZ_Y_4.json", 1, False),
                   ("hospitalInformation1.json", 7, True), ("van Dam_X_3.json", 0, False)]


def test_sample_takes_evenly_spaced_files_by_size(spark):
    manifest = landing.file_manifest(_objects(spark, [("E_E_5.json", 50), ("A_A_1.json", 10), ("D_D_4.json", 40),
                                                      ("B_B_2.json", 20), ("C_C_3.json", 30)]))
    # places 0, floor(1.67) and floor(3.33) of five
    assert rows_of(landing.systematic_sample(manifest, 3), "name") == [("A_A_1.json",), ("B_B_2.json",), ("D_D_4.json",)]


def test_batches_hold_sample_and_directory_first_then_equal_chunks(spark):
    names = [("A_A_1.json", 10), ("B_B_2.json", 20), ("C_C_3.json", 30), ("D_D_4.json", 40), ("E_E_5.json", 50),
             ("hospitalInformation9.json", 60)]
    manifest = landing.file_manifest(_objects(spark, names))
    got = rows_of(landing.assign_batches(manifest, 2, 2), "name", "batch")
    # the sample is places 0 and 3 of six
    assert got == [("A_A_1.json", 1), ("B_B_2.json", 2), ("C_C_3.json", 2), ("D_D_4.json", 1), ("E_E_5.json", 3),
                   ("hospitalInformation9.json", 1)]


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_names_with_accents_blanks_and_signs_are_copied(spark, scratch, scheme):
    source, target = f"{scratch}/source", f"{scratch}/target"
    os.makedirs(source)
    os.makedirs(target)
    names = ["José van Dam_1.json", "A+B_C_2.json", "100%_X_3.json", "a#b?_Y_4.json"]
    for name in names:
        with open(f"{source}/{name}", "w") as f:
            f.write(name)
    rows = [(n, f"{scheme}{source}/{n}", "copied") for n in names]
    plan = spark.createDataFrame(rows, "name string, path string, action string")
    landing.copy_files(plan, scheme + target).collect()
    assert sorted(os.listdir(target)) == sorted(names)
    assert all(open(f"{target}/{n}").read() == n for n in names)


def test_sample_of_fewer_files_than_n_repeats_nothing(spark):
    manifest = landing.file_manifest(_objects(spark, [("A_B_1.json", 1), ("C_D_2.json", 2)]))
    assert rows_of(landing.systematic_sample(manifest, 50), "name") == [("A_B_1.json",), ("C_D_2.json",)]


def test_copy_plan_and_copy(spark, scratch):
    src = f"{scratch}/source"
    os.makedirs(src)
    content = {"A_B_1.json": b'{"a":1}', "C_D_2.json": b'{"c":22}', "E_F_3.json": b"{}"}
    for name, data in content.items():
        with open(f"{src}/{name}", "wb") as fh:
            fh.write(data)
    target = f"{scratch}/landing"
    os.makedirs(target)
    with open(f"{target}/C_D_2.json", "wb") as fh:
        fh.write(b"old")
    with open(f"{target}/E_F_3.json", "wb") as fh:
        fh.write(b"{}")

    def plan():
        manifest = landing.file_manifest(landing.list_source(spark, src))
        batches = landing.assign_batches(manifest, 2, 1)
        planned = landing.batch_files(manifest, batches, 1).unionByName(landing.batch_files(manifest, batches, 2))
        there = landing.list_source(spark, target).selectExpr("object_name as name", "object_size as size")
        return planned, landing.plan_copy(planned, there)

    planned, first = plan()
    assert rows_of(first, "name", "action") == [("A_B_1.json", "copied"), ("C_D_2.json", "replaced"),
                                                ("E_F_3.json", "skipped")]
    written = landing.copy_files(first, target)
    assert rows_of(written, "name", "bytes") == [("A_B_1.json", 7), ("C_D_2.json", 8)]
    for name, data in content.items():
        with open(f"{target}/{name}", "rb") as fh:
            assert fh.read() == data
    _, again = plan()
    assert {r["action"] for r in again.collect()} == {"skipped"}
    there = landing.list_source(spark, target).selectExpr("object_name as name")
    assert landing.missing_after_copy(planned, there).count() == 0


def test_land_batch_copies_verifies_and_reports(spark, scratch):
    src, target = f"{scratch}/source", f"{scratch}/landing"
    os.makedirs(src)
    os.makedirs(target)
    for i in range(5):
        with open(f"{src}/P{i}_Q_{i}.json", "wb") as fh:
            fh.write(b"{}" * (i + 1))
    manifest = landing.file_manifest(landing.list_source(spark, src))
    batches = landing.assign_batches(manifest, 2, 1)
    first = {r["action"]: r["files"] for r in landing.land_batch(spark, manifest, batches, 1, target).collect()}
    assert first == {"copied": 2}
    again = {r["action"]: r["files"] for r in landing.land_batch(spark, manifest, batches, 1, target).collect()}
    assert again == {"skipped": 2}
    assert sorted(os.listdir(target)) == sorted(r["name"] for r in batches.where("batch = 1").collect())


def test_batch_job_copies_from_a_source_folder(spark, scratch):
    # made-up listing and landing folder: one file is landed with its size, one with another
    names = ["A B_1.json", "C_D_2.json", "É_F_3.json"]
    source, target, data = f"{scratch}/source", f"{scratch}/landing", f"{scratch}/data"
    os.makedirs(source)
    os.makedirs(target)
    for i, name in enumerate(names):
        with open(f"{source}/{name}", "w") as fh:
            fh.write("{}" * (i + 1))
    listed = [(quote(n), 2 * (i + 1), f"https://example.org/{quote(n)}", T0) for i, n in enumerate(names)]
    spark.createDataFrame(listed, "object_name string, object_size long, object_path string, last_modified timestamp").write.parquet(
        f"{data}/source_objects.parquet")
    file_rows(spark, [(quote(names[0]), "{}")]).write.parquet(f"{data}/bundle_files.parquet")
    file_rows(spark, [(quote(names[1]), "old text")]).write.parquet(f"{data}/directory_files.parquet")
    expected = [(names[0], "skipped"), (names[1], "replaced"), (names[2], "copied")]
    assert rows_of(jobs.land_source_batch(spark, data), "name", "action") == expected  # a web source is planned only
    assert rows_of(jobs.land_source_batch(spark, data, source=source, landing_dir=target), "name", "action") == expected
    assert sorted(os.listdir(target)) == names[1:] and open(f"{target}/{names[2]}").read() == "{}" * 3
    again = jobs.land_source_batch(spark, data, source=source, landing_dir=target)
    assert {r["action"] for r in again.collect()} == {"skipped"}
    os.rename(f"{target}/{names[2]}", f"{scratch}/moved")
    os.rename(f"{source}/{names[2]}", f"{scratch}/gone")
    with pytest.raises(Exception):
        jobs.land_source_batch(spark, data, source=source, landing_dir=target)
