"""Jobs against their reference SQL, run by DuckDB over the same landed tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest

from carstar import jobs
from carstar.operators.currency import RESOLVED_RATES_SQL
from carstar.sources.tables import RAW_TABLES


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return str(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_resolved_rates_match_reference_sql(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    got = _rows(jobs.resolve_exchange_rates(spark, folder).collect())
    assert got == _rows(_duck(folder, RESOLVED_RATES_SQL))
