"""Every deterministic job agrees with its independent DuckDB statement.

Both engines read the same raw tables; results are compared as multisets of
rows with the same column names. The tables with deliberate oddities (nulls,
repeated rows and keys) and a regular scale are both checked.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from mercado.plans import jobs
from mercado.plans.expected_sql import QUERY_SQL
from mercado.sources.schemas import TABLE_NAMES
from tests.compare import same_rows

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield path, con
    con.close()


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_job_matches_sql(spark, folder, name):
    path, duck = folder
    df = getattr(jobs, name)(spark, path)
    got = [tuple(r) for r in df.collect()]
    cur = duck.execute(QUERY_SQL[name])
    expected = cur.fetchall()
    assert df.columns == [d[0] for d in cur.description]
    ok, why = same_rows(got, expected)
    assert ok, why
