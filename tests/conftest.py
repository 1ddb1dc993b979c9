"""Shared fixtures: one local Spark session and helpers to build landed files."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 input tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from carestar.session import build_session

    work = tempfile.mkdtemp(prefix="carestar-tests-")
    session = build_session("local[4]", app_name="carestar-tests", **{
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": work,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="carestar-case-")


T0 = dt.datetime(2023, 1, 2, 6, 0, 0)


def bundle(entries: list[dict], kind: str = "transaction") -> str:
    """A bundle file as delivered: one entry per line."""
    lines = ",\n".join(json.dumps({"fullUrl": f"urn:uuid:{e['id']}", "resource": e}
                                  if "fullUrl" not in e else e, separators=(",", ":")) for e in entries)
    return '{"resourceType":"Bundle","type":"%s","entry":[\n%s]}' % (kind, lines)


def file_rows(spark, files: list[tuple]):
    """Landed file rows from ``(name, text)`` or ``(name, text, modified)`` tuples."""
    rows = []
    for i, f in enumerate(files):
        name, text = f[0], f[1]
        modified = f[2] if len(f) > 2 else T0 + dt.timedelta(minutes=i)
        rows.append((f"/landing/fhir/{name}", name, len(text.encode("utf-8")), modified, text))
    return spark.createDataFrame(
        rows, "file_path string, file_name string, file_size bigint, file_modified timestamp, raw_text string")


def rows_of(df, *cols, order=None):
    """Collected rows as tuples, sorted for stable comparison."""
    out = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=lambda t: tuple((x is not None, str(x)) for x in t)) if order is None else out
