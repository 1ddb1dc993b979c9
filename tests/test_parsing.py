"""What counts as a document, a date, an instant and a number."""

from __future__ import annotations

import datetime as dt
import statistics

from pyspark.sql import functions as F

from carestar.functions.dates import to_instant, to_tolerant_date
from carestar.functions.json import as_number, parse_document
from carestar.operators.ranking import exact_median
from carestar.plans.entries import explode_entries
from carestar.plans.quality import quarantine_files
from carestar.plans.warehouse import Warehouse
from carestar.sources.bronze import parse_bundles
from carestar.sources.files import scan_whole_files
from carestar.sources.records import scan_json_records
from tests import fhir
from tests.conftest import bundle, file_rows, rows_of


def _applied(spark, function, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(function(F.col("v"))).collect()]


def test_text_behind_a_document_makes_it_invalid(spark):
    texts = ['{"a":1}', ' {"a":1} \n', '{"a":1}{"a":2}', '{"a":1} junk', '{"a":1},{"a":2}', "", None, "{", '{"a":1}] junk', '{"a":1},1] junk']
    valid = _applied(spark, lambda v: parse_document(v).isNotNull(), texts)
    assert valid == [True, True] + [False] * 8


def test_second_route_reads_only_whole_documents(spark):
    good = bundle([{"resourceType": "Patient", "id": "p1"}])
    files = file_rows(spark, [("a.json", good), ("b.json", good + good), ("c.json", good + " junk"), ("d.json", ""), ("e.json", good + "} junk"), ("f.json", good + "] junk")])
    assert rows_of(scan_json_records(files), "file_name", "resource_type") == [("a.json", "Patient")]


def test_instants_need_a_date(spark):
    values = ["2020-01-02T03:04:05Z", "2020-01-02T03:04:05-05:00", "2020-01-02", "12:30", "T12:30", "not recorded", ""]
    assert _applied(spark, to_instant, values) == [
        dt.datetime(2020, 1, 2, 3, 4, 5), dt.datetime(2020, 1, 2, 8, 4, 5), dt.datetime(2020, 1, 2), None, None, None, None]


def test_dates_are_whole_or_cut_short(spark):
    values = ["1980-01-31", "1980-02", "1980", "1980-01-01Txx", "1980-02-30", "19xx-01-01", ""]
    assert _applied(spark, to_tolerant_date, values) == [
        dt.date(1980, 1, 31), dt.date(1980, 2, 1), dt.date(1980, 1, 1), None, None, None, None]


def test_numbers_have_the_shape_of_numbers(spark):
    texts = ['{"v":1.5}', '{"v":"72.5"}', '{"v":"-1e3"}', '{"v":"5d"}', '{"v":"NaN"}', '{"v":"Infinity"}', '{"v":"72,5"}', '{"v":true}']
    assert _applied(spark, lambda v: as_number(F.parse_json(v), "$.v"), texts) == [1.5, 72.5, -1000.0, None, None, None, None, None]


def test_stored_entries_keep_an_empty_type(spark):
    text = bundle([{"resourceType": "", "id": "a"}, {"id": "b"}, {"resourceType": "Patient", "id": "p"}])
    wh = Warehouse(spark, file_rows=file_rows(spark, [("A_B_1.json", text)]))
    assert rows_of(wh.entries, "resource_id", "resource_type") == [("a", ""), ("b", None), ("p", "Patient")]


def test_large_documents_are_read_record_by_record(spark):
    good = bundle([fhir.patient("p1"), fhir.encounter("e1", "p1"), {"resourceType": "Patient", "id": "p0"}])
    texts = [good, good + " junk", good[:-9], "[1]", "{}", '{"resourceType":"Bundle","entry":{"a":1}}', '{"resourceType":"Bundle","entry":[null]}',
             '{"resourceType":"Bundle","entry":[{"a":1,"a":2}]}', '{"resourceType":"Bundle","resourceType":"Bundle"}', '{"resourceType":null,"type":"x"}']
    files = file_rows(spark, [(f"F_{i}.json", t) for i, t in enumerate(texts)])
    whole, parts = parse_bundles(files), parse_bundles(files, one_value=1)
    columns = ["file_name", "is_json", "bundle_resource_type", "bundle_type", "record_count", "is_valid_bundle", "bundle_patient_id"]
    assert rows_of(parts, *columns) == rows_of(whole, *columns)
    assert parts.where("bundle is not null").count() == 0
    columns = ["file_name", "entry_index", "full_url", "resource_type", "resource_id", "patient_id", "resource"]
    as_text = lambda df: rows_of(explode_entries(df).withColumn("resource", F.to_json("resource")), *columns)
    assert as_text(parts) == as_text(whole) and len(as_text(parts)) == 4


def test_files_without_records_are_quarantined(spark, scratch):
    good = bundle([fhir.patient("p1")])
    texts = {"a.json": good, "b.json": "", "c.json": " \n", "d.json": good + "]", "e.json": "null", "f.json": '{"resourceType":"bundle"}',
             "g.json": '{"resourceType":"Bundle","entry":[]}', "h.json": '{"resourceType":"Bundle"}'}
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    files = scan_whole_files(spark, scratch)
    assert files.count() == len(texts)
    found = quarantine_files(parse_bundles(files))
    assert rows_of(found, "file_name", "reason") == [
        ("b.json", "empty file"), ("c.json", "empty file"), ("d.json", "invalid JSON"), ("e.json", "not a Bundle"),
        ("f.json", "not a Bundle"), ("g.json", "no records"), ("h.json", "no records")]


def test_exact_median(spark):
    for values in ([], [None], [3], [1, 2], [5, 1, 1, 9, None], [1] * 50 + [2] * 50, list(range(101)) * 3):
        df = spark.createDataFrame([(v,) for v in values], "v int").repartition(3)
        kept = [v for v in values if v is not None]
        assert exact_median(df, "v") == (statistics.median(kept) if kept else None)


def test_a_document_is_parsed_once(spark):
    """Parsing is most of the work on a file, and each parse of a large one takes several times its size in memory."""
    parsed = spark.range(1).select(parse_document(F.col("id").cast("string")))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") == 1
