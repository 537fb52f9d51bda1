"""Reports and cleansing on empty or one-sided inputs."""

from __future__ import annotations

from carstar.operators import cleanse, reports
from carstar.operators.star import FACT_OFFERS_COLUMNS

FO_SCHEMA = (
    "year int, city string, voivodeship string, brand string, model string, engine_capacity int, fuel_type string, "
    "gearbox string, avg_price_pln decimal(12,2), avg_mileage int, avg_engine_capacity int, offers_count bigint"
)
FR_SCHEMA = (
    "calendar_year int, month int, quarter int, voivodeship string, brand string, model string, year int, "
    "engine_capacity int, fuel_type string, registrations_count bigint"
)


def test_kpi_of_empty_warehouse(spark):
    fo = spark.createDataFrame([], FO_SCHEMA)
    fr = spark.createDataFrame([], FR_SCHEMA)
    assert tuple(reports.kpi(fo, fr).first()) == (0, 0, 0.0, 0.0, 0.0, "N/A", "N/A")
    assert tuple(reports.kpi_unweighted(fo).first()) == (None, None, None)
    assert reports.fuel_share(fo).count() == 0 and reports.top_brands(fo).count() == 0


def test_offers_without_registrations(spark):
    from decimal import Decimal

    fo = spark.createDataFrame(
        [(2020, "", "Slaskie", "Kia", "Rio", None, "Benzyna", "Manual", Decimal("100.00"), None, None, 3)], FO_SCHEMA
    )
    fr = spark.createDataFrame([], FR_SCHEMA)
    k = reports.kpi(fo, fr).first()
    assert (k.total_offers, k.offers_to_registrations_ratio, k.avg_price, k.avg_mileage) == (3, 0.0, 100.0, 0.0)
    row = reports.offers_vs_registrations(fo, fr).first()
    assert tuple(row) == ("Kia", 3, 0, 100.0, None, 0.0)
    mc = reports.market_comparison(fo, fr).first()
    assert (mc.offers_count, mc.registrations_count, mc.offers_to_registrations) == (3, 0, None)
    assert fo.columns == list(FACT_OFFERS_COLUMNS)


def test_cleaning_empty_inputs_keeps_columns(spark):
    listings = spark.createDataFrame(
        [], "source_file string, line_no int, brand string, model string, price_in_pln string, mileage string, "
            "gearbox string, engine_capacity string, fuel_type string, city string, voivodeship string, year string"
    )
    assert cleanse.clean_offers(listings).columns == ["source_file", "line_no", *cleanse.OFFER_COLUMNS, "source"]
    assert cleanse.clean_offers(listings).count() == 0
    items = spark.createDataFrame(
        [], "page_id bigint, item_index int, brand string, model string, year string, fuel_type string, "
            "engine_capacity string, voivodeship string, first_registration_date string, source string"
    )
    regs = cleanse.clean_registrations(items)
    assert regs.count() == 0 and regs.columns == ["page_id", "item_index", *cleanse.REGISTRATION_COLUMNS, "source"]
    assert cleanse.expand_fallback_registrations(cleanse.clean_offers(listings)).count() == 0
