"""Physical plans: no Python in the hot path, no pair-forming joins, pruned scans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from carstar import jobs

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")

JOBS = [
    "clean_offers", "clean_registrations", "offer_file_ingest", "currency_enrich", "fact_offers",
    "kpi", "offers_vs_registrations", "market_comparison", "offers_vs_registrations_pairs",
    "top_filtered_offers", "resolve_exchange_rates", "expand_fallback_registrations",
    "price_quantiles_by_brand", "price_estimate_model", "etl_run_log", "paged_json_scan",
    "incremental_offer_load", "offers_page",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_pair_joins(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(getattr(jobs, name)(spark, folder))
    for word in BANNED:
        assert word not in plan, f"{name}: {word}"


def test_listing_scan_reads_only_needed_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(jobs.normalize_brand(spark, folder))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("description" not in line and "price_in_pln" not in line for line in read)


def test_filters_reach_the_scan(spark):
    from pyspark.sql import functions as F

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(jobs.etl_run_log(spark, folder).where(F.col("run_id") == 3))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,3)]" in plan
