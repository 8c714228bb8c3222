"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

import glob
import os

import pytest

from compare import diff, duckdb_rows, same
from hearth import jobs

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "hearth", "plans", "sql")
NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


def _check(spark, root, name):
    df = getattr(jobs, name)(spark, root)
    rows = [tuple(r) for r in df.collect()]
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        cols, expected = duckdb_rows(root, f.read())
    assert df.columns == cols
    assert same(rows, expected), diff(rows, expected)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd_rows(spark, odd, name):
    _check(spark, odd, name)
