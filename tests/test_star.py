"""Star-schema operations, derived rows and estimates, against direct statements of their rules."""

from __future__ import annotations

import datetime
import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from carstar.operators import cleanse, quality, reports, star
from carstar.sources.tables import read_table


@pytest.fixture(scope="module")
def listings(spark):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "listings")


def _fact(spark, listings_df):
    offers = cleanse.clean_offers(listings_df, keys=())
    return star.fact_offers(star.offer_cells(offers)).select(*star.FACT_OFFERS_COLUMNS)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_surrogate_keys_keep_nulls_apart(spark):
    df = spark.createDataFrame([(1, None), (None, 1), (1, None)], "a int, b int")
    keys = df.select(star.surrogate_key("dim_x", ["a", "b"]).alias("k"), star.natural_key_json(["a", "b"]).alias("j")).collect()
    assert keys[0].k != keys[1].k and keys[0].k == keys[2].k
    assert keys[0].j == '{"a":1,"b":null}'


def test_fact_upsert_replaces_and_is_idempotent(spark, listings):
    cutoff = datetime.datetime(2025, 6, 1)
    old = _fact(spark, listings.where(F.col("landed_at") < cutoff))
    new = _fact(spark, listings.where(F.col("landed_at") >= cutoff))
    once = star.fact_upsert(old, new)
    twice = star.fact_upsert(once, new)
    assert _rows(once) == _rows(twice)
    key = list(star.FACT_OFFERS_KEY)
    merged = {tuple(r[k] for k in key): r.offers_count for r in once.collect()}
    for r in new.collect():
        assert merged.pop(tuple(r[k] for k in key)) == r.offers_count
    before = {tuple(r[k] for k in key): r.offers_count for r in old.collect()}
    assert merged and merged == {k: n for k, n in before.items() if k in merged}
    assert len(merged) + new.count() == once.count()


def test_dim_insert_missing(spark):
    existing = star.with_surrogate_key(
        spark.createDataFrame([("A", "x", 2020, None), ("B", "y", 2021, 1600)], "brand string, model string, year int, engine_capacity int"),
        "dim_vehicle",
    )
    cand = spark.createDataFrame([("A", "x", 2020, None), ("C", "z", 2022, None), ("C", "z", 2022, None)],
                                 "brand string, model string, year int, engine_capacity int")
    out = star.dim_insert_missing(existing, cand)
    rows = {(r.brand, r.is_new) for r in out.collect()}
    assert rows == {("A", False), ("B", False), ("C", True)}
    again = star.dim_insert_missing(out.drop("is_new"), cand)
    assert again.where("is_new").count() == 0
    before = {r.brand: r.vehicle_key for r in existing.collect()}
    assert all(before[r.brand] == r.vehicle_key for r in out.collect() if r.brand in before)


def test_constraint_check_finds_violations(spark):
    dim = spark.createDataFrame([("Diesel", 1), ("Diesel", 2), ("x" * 51, 3)], "fuel_type string, fuel_key bigint")
    fact = spark.createDataFrame([(1, 1), (9, 2)], "fuel_key bigint, registrations_count bigint")
    report = {(r.table_name, r.rule): r.violations
              for r in quality.constraint_check({"dim_fuel": dim, "fact_registrations": fact}).collect()}
    assert report[("dim_fuel", "unique:natural_key")] == 1
    assert report[("dim_fuel", "max_length:fuel_type")] == 1
    assert report[("dim_fuel", "unique:fuel_key")] == 0
    assert report[("fact_registrations", "reference:fuel_key")] == 1


def test_fallback_expansion_laws(spark, listings):
    offers = cleanse.clean_offers(listings)
    out = cleanse.expand_fallback_registrations(offers)
    g = list(cleanse.FALLBACK_GROUP)
    n = offers.groupBy(*g).count().toPandas().fillna({"engine_capacity": -1})
    k = out.groupBy(*g).count().toPandas().fillna({"engine_capacity": -1}).rename(columns={"count": "k"})
    both = n.merge(k, on=g)
    assert len(both) == len(n) == len(k)
    lo = both["count"].map(lambda x: min(30, max(1, math.floor(0.6 * x))))
    hi = both["count"].map(lambda x: min(30, max(1, math.floor(1.8 * x))))
    assert ((lo <= both.k) & (both.k <= hi)).all()
    dates = out.select("year", "first_registration_date", "source").toPandas()
    assert (dates.first_registration_date.map(lambda d: d.year) == dates.year).all()
    assert dates.first_registration_date.map(lambda d: d.day <= 28).all() and (dates.source == "cepik_fallback").all()
    again = cleanse.expand_fallback_registrations(offers.repartition(3).orderBy(F.rand(7)))
    assert _rows(out) == _rows(again)


def test_price_trend_adds_up_to_the_offer_fact(spark, listings):
    offers = cleanse.clean_offers(listings, keys=(), carry=("scraped_at",))
    trend = reports.price_trend_by_month(offers).toPandas()
    assert not trend.duplicated(["capture_month", "brand"]).any()
    assert trend.offers_count.sum() == _fact(spark, listings).agg(F.sum("offers_count")).first()[0]
    month, brand = trend.capture_month[0], trend.brand[0]
    own = listings.where(F.date_format("scraped_at", "yyyy-MM") == f"{month:%Y-%m}")
    cells = [r for r in _fact(spark, own).collect() if r.brand == brand]
    n = sum(r.offers_count for r in cells)
    assert n == trend.offers_count[0]
    assert float(trend.avg_price[0]) == pytest.approx(float(sum(r.avg_price_pln * r.offers_count for r in cells)) / n, abs=0.0051)


def test_registrations_by_province_month(spark):
    # Made-up cells: two of one month, and one of a province that differs by an accent only.
    cells = [("Śląskie", 2020, 1, 2), ("Śląskie", 2020, 1, 3), ("Slaskie", 2020, 1, 4), ("Śląskie", 2021, 1, 5)]
    fact = spark.createDataFrame(cells, "voivodeship string, calendar_year int, month int, registrations_count bigint")
    got = set(map(tuple, reports.registrations_by_province_month(fact).collect()))
    assert got == {("Śląskie", 2020, 1, 5), ("Slaskie", 2020, 1, 4), ("Śląskie", 2021, 1, 5)}


def test_cells_with_untidy_labels_stay_out_of_the_fact_and_keys_match_the_dimensions(spark):
    # Made-up offers: the second has no gearbox, the third a brand with an edge space.
    rows = [("A", "m", "manual"), ("A", "m", None), (" A", "m", "manual")]
    offers = spark.createDataFrame(rows, "brand string, model string, gearbox string").selectExpr(
        "*", "2020 as year", "cast(null as string) as city", "'P' as voivodeship", "cast(null as int) as engine_capacity",
        "'Diesel' as fuel_type", "cast(10 as decimal(12,2)) as price_in_pln", "5 as mileage",
    )
    cells = star.offer_cells(offers)
    fact = star.fact_offers(cells).collect()
    assert [(r.brand, r.offers_count) for r in fact] == [("A", 1)]
    regs = spark.createDataFrame([], "brand string, model string, year int, fuel_type string, engine_capacity int, "
                                     "voivodeship string, first_registration_date date")
    for name, dim in star.build_dimensions(cells, regs).items():
        key = star.DIMENSIONS[name][1]
        assert fact[0][key] in {r[key] for r in dim.collect()}
