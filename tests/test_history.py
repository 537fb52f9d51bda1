"""Warehouses that live on: scheduled loads, daily versions, windows crawled again, published snapshots."""

from __future__ import annotations

import datetime
import json

import pytest

from carstar.operators.cleanse import clean_offers
from carstar.operators.star import DIMENSIONS, FACT_OFFERS_COLUMNS, build_dimensions, fact_offers, offer_cells
from carstar.plans import load
from carstar.plans.load import Inputs, WarehouseLoad
from carstar.plans.refresh import refresh_registrations
from carstar.plans.schedule import Schedule, quarter_ends
from carstar.plans.storage import REGISTRATIONS, STAGING, WAREHOUSE, Store
from carstar.sources.rates import fx_rates_scan
from tests import fixtures

DAY = datetime.timedelta(days=1)


def moved(rows, landed_at):
    return [(*row[:3], landed_at, *row[4:]) for row in rows]


def page(page_id, crawl_id, day, items, region="02", page_no=1, following=None, status=200, month="202303"):
    """A made-up registry page whose items are registrations of the given models."""
    data = [{"attributes": {"marka": "FIAT", "model": m, "year": 2020, "rodzaj-paliwa": "BENZYNA"}} for m in items]
    body = json.dumps({"data": data, "links": {"next": following}}) if status == 200 else "<html>busy</html>"
    return (page_id, crawl_id, region, f"{month}01", f"{month}28", page_no, day, status, body)


def test_failed_run_keeps_the_last_good_version(spark, scratch):
    start = datetime.datetime(2024, 5, 1)
    base = fixtures.inputs(spark)
    rows = fixtures.listings_rows()
    landed = [start, datetime.datetime(2024, 8, 1), datetime.datetime(2024, 12, 31, 23, 59, 59)]
    listings = spark.createDataFrame([r for at in landed for r in moved(rows, at)], fixtures.LISTINGS_SCHEMA)
    broken = spark.createDataFrame([page(9, 9, datetime.datetime(2024, 9, 1), [], status=503)], fixtures.PAGES_SCHEMA)
    inputs = Inputs(listings, base.pages.union(broken), base.provinces, base.rate_docs)
    dates = quarter_ends(listings)
    assert dates == [datetime.date(2024, 7, 1), datetime.date(2024, 10, 1), datetime.date(2025, 1, 1)]
    schedule = Schedule(spark, scratch)
    schedule.run(inputs, dates[:2])
    runs = schedule.run(inputs, dates).orderBy("run_date").collect()  # goes on after the second run
    assert [(r["run_date"], r["status"], r["current_run_date"]) for r in runs] == [
        (dates[0], "SUCCESS", dates[0]), (dates[1], "FAILED", dates[0]), (dates[2], "SUCCESS", dates[2])
    ]
    assert [(r["csv_rows_raw"], r["csv_rows_clean"]) for r in runs] == [(9, 6), (18, 12), (27, 18)]
    assert [r["registry_rows_raw"] for r in runs] == [6, 0, 6]
    assert [r["fact_offers_rows"] for r in runs] == [4, 0, 4]
    store = Store(spark, scratch)
    assert store.read(STAGING, "crawls_left_out").select("crawl_id").collect() == [(9,)]
    assert store.read(WAREHOUSE, "fact_offers").selectExpr("sum(offers_count)").first()[0] == 15


def test_due_runs_share_cleaned_listings(spark, scratch, monkeypatch):
    base = fixtures.inputs(spark)
    rows = fixtures.listings_rows()
    next_model = [(*row[:-2], "2025", row[-1]) for row in rows if row[4] == "tesla"]  # made up: newer than its first run
    landed = moved(rows + next_model, datetime.datetime(2024, 5, 1)) + moved(rows, datetime.datetime(2024, 12, 31))
    listings = spark.createDataFrame(landed + moved(rows, datetime.datetime(2024, 8, 1)), fixtures.LISTINGS_SCHEMA)
    cleaned = []
    monkeypatch.setattr(load, "clean_offers", lambda *args, **options: cleaned.append(args) or clean_offers(*args, **options))
    inputs = Inputs(listings, base.pages, base.provinces, base.rate_docs)
    runs = Schedule(spark, scratch).run(inputs, quarter_ends(listings)).orderBy("run_date").collect()
    assert [(r["status"], r["csv_rows_raw"], r["csv_rows_clean"]) for r in runs] == [
        ("SUCCESS", 10, 6), ("SUCCESS", 19, 12), ("SUCCESS", 28, 19)
    ]
    assert len(cleaned) == 1


def test_latest_complete_crawl_counts(spark, scratch):
    t = datetime.datetime(2024, 5, 1)
    pages = [
        page(1, 1, t, ["A", "A", "B"]),
        page(2, 2, t + DAY, ["C"], region="2"),  # replaces crawl 1 though it brings less
        page(3, 3, t + 2 * DAY, ["D"], following="next"),  # broken off after its first page
        page(4, 4, t, ["E"], region="04", following="next"), page(5, 4, t, ["F"], region="04", page_no=2),
        page(6, 5, t, ["G"], region="04"),  # same moment as crawl 4: the larger id counts
        page(7, 6, t, [], region="06"),  # no item
        page(8, 7, t, ["H"], region="08", status=503),
        page(9, 8, t, ["I"], month="202304"),
    ]
    provinces = spark.createDataFrame(fixtures.PROVINCES, "code string, name string")
    results = []
    for order in (pages, pages[::-1]):
        fact = refresh_registrations(spark, scratch, spark.createDataFrame(order, fixtures.PAGES_SCHEMA), provinces, 2027)
        results.append(sorted((r["model"], r["voivodeship"], r["registrations_count"]) for r in fact.collect()))
    assert results[0] == results[1] == [("C", "Dolnoslaskie", 1), ("G", "Kujawsko-Pomorskie", 1), ("I", "Dolnoslaskie", 1)]
    store = Store(spark, scratch)
    states = {r["crawl_id"]: (r["state"], r["current_crawl_id"]) for r in store.read(REGISTRATIONS, "crawls").collect()}
    assert states == {
        1: ("replaced", 2), 2: ("current", 2), 3: ("incomplete", 2), 4: ("replaced", 5), 5: ("current", 5),
        6: ("incomplete", None), 7: ("incomplete", None), 8: ("current", 8),
    }
    assert sorted(r["region_code"] for r in store.read(REGISTRATIONS, "open_windows").collect()) == ["06", "08"]


def test_crawling_again_with_the_same_items_changes_nothing(spark, scratch):
    t = datetime.datetime(2024, 5, 1)
    provinces = spark.createDataFrame(fixtures.PROVINCES, "code string, name string")
    facts = []
    for pages in ([page(1, 1, t, ["A", "A", "B"])], [page(1, 1, t, ["A", "A", "B"]), page(2, 2, t + DAY, ["A", "A", "B"])]):
        fact = refresh_registrations(spark, scratch, spark.createDataFrame(pages, fixtures.PAGES_SCHEMA), provinces, 2027)
        facts.append(sorted(map(tuple, fact.collect()), key=repr))
    assert facts[0] == facts[1] and len(facts[0]) == 2


@pytest.fixture(scope="module")
def loaded(spark):
    import tempfile

    load = WarehouseLoad(spark, tempfile.mkdtemp(prefix="carstar-history-"), as_of_year=2026)
    inputs = fixtures.inputs(spark)
    assert load.run(inputs).status == "SUCCESS"
    return load.store, fx_rates_scan(inputs.rate_docs)


def test_one_table_of_the_staging_can_be_replaced(spark, loaded):
    store, _ = loaded
    run = WarehouseLoad(spark, store.root, as_of_year=2026)
    inputs = fixtures.inputs(spark)
    inputs.listings = inputs.listings.where("brand = 'tesla'")
    registrations = store.current(STAGING, "stg_registrations")
    run.ingest_offers(inputs)
    run.publish_staging("stg_offers")
    assert store.read(STAGING, "stg_offers").count() == 1
    assert store.current(STAGING, "stg_registrations") == registrations
