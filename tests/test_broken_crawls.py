"""Reports over a registry in which one crawl has no usable first page."""

from __future__ import annotations

import json
import tempfile

import pytest

from carstar import jobs
from carstar.sources.tables import table_path
from tests import fixtures

QUERIES = (
    "avg_mileage_by_brand",
    "avg_price_by_brand",
    "constraint_check",
    "dashboard_snapshot",
    "dim_fuel",
    "csv_sink",
    "dim_gearbox",
    "dim_time",
    "avg_price_by_brand_unweighted",
    "dim_location",
    "engine_capacity_buckets",
    "dim_vehicle",
    "etl_row_metrics",
    "fact_registrations",
    "filter_facets",
    "fuel_share",
    "fact_offers",
    "filter_offers",
    "kpi_derived",
    "kpi",
    "kpi_unweighted",
    "offers_by_province",
    "offers_by_city",
)


def _landed(spark, pages) -> str:
    folder = tempfile.mkdtemp(prefix="carstar-landed-")
    inputs = fixtures.inputs(spark)
    tables = {"listings": inputs.listings, "province_codes": inputs.provinces, "rate_docs": inputs.rate_docs,
              "registration_pages": spark.createDataFrame(pages, fixtures.PAGES_SCHEMA)}
    for name, df in tables.items():
        df.coalesce(1).write.parquet(table_path(folder, name))
    return folder


@pytest.fixture(scope="module")
def folders(spark):
    """The same landed tables with and without a broken crawl; its body is cut off for the test."""
    body = json.dumps(fixtures.REGISTRY_PAGE)
    whole = (1, 1, "02", "20230301", "20230331", 1, fixtures.T0, 200, body)
    broken = (2, 2, "04", "20230301", "20230331", 1, fixtures.T0, 200, body[:200])
    return _landed(spark, [whole, broken]), _landed(spark, [whole])


@pytest.mark.parametrize("query", QUERIES)
def test_a_broken_crawl_does_not_stop_reports(spark, folders, query):
    found, expected = (sorted(map(repr, getattr(jobs, query)(spark, folder).collect())) for folder in folders)
    assert found == expected and found


def test_broken_crawls_are_listed_with_the_staging(spark, folders):
    left_out = jobs.loaded_store(spark, folders[0]).read("staging", "crawls_left_out")
    assert [row["crawl_id"] for row in left_out.collect()] == [2]
    assert jobs.etl_full_load(spark, folders[0]).first()["status"] == "FAILED"  # a strict load still refuses


def test_reports_without_any_registry_page(spark):
    row = jobs.kpi(spark, _landed(spark, [])).first()
    assert (row["total_offers"], row["total_registrations"]) == (5, 0)
