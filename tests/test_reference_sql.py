"""Each job that has reference SQL gives the same rows as DuckDB over the input tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from carestar import jobs
from carestar.reference_sql import statements

INPUTS = ["bundle_files", "directory_files", "source_objects", "expected_counts"]
STATEMENTS = statements()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "is_integer") or hasattr(v, "as_integer_ratio"):
        return float(v) if not isinstance(v, bool) else v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    cols, expected = _duck(data_dir, STATEMENTS[name])
    df = getattr(jobs, name)(spark, data_dir)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert len(got) == len(expected)
    for g, e in zip(sorted(got, key=_key), sorted(expected, key=_key)):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)
