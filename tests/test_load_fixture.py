"""End to end on the hand-made fixture: cleansing, star schema, reports."""

from __future__ import annotations

from decimal import Decimal

import pytest

from carstar.operators import reports
from carstar.plans.load import WarehouseLoad, warehouse_tables
from carstar.plans.runlog import etl_run_log
from tests import fixtures


@pytest.fixture(scope="module")
def loaded(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="carstar-fixture-")
    load = WarehouseLoad(spark, root, as_of_year=2026)
    result = load.run(fixtures.inputs(spark))
    return load, result


def test_run_succeeds_with_counts(loaded):
    _, result = loaded
    assert result.status == "SUCCESS", result.notes
    c = result.counters
    assert (c["csv_rows_raw"], c["csv_rows_clean"]) == (9, 6)
    assert (c["registry_rows_raw"], c["registry_rows_clean"], c["registry_api_rows_raw"]) == (6, 4, 6)
    assert (c["fact_offers_rows"], c["fact_registrations_rows"]) == (4, 4)
    assert result.notes == "source_counts={'cepik_api': 6}"


def test_dimension_sizes(loaded):
    load, _ = loaded
    t = warehouse_tables(load.store)
    sizes = [t[n].count() for n in ("dim_time", "dim_location", "dim_vehicle", "dim_fuel", "dim_gearbox")]
    assert sizes == [6, 4, 5, 4, 2]


def test_fact_offers_cells(loaded):
    load, _ = loaded
    fo = warehouse_tables(load.store)["fact_offers"]
    got = sorted((r.avg_price_pln, r.avg_mileage, r.offers_count) for r in fo.collect())
    assert got == sorted([
        (Decimal("45000.25"), 110001, 2),
        (Decimal("60000.00"), None, 1),
        (Decimal("150000.00"), 30000, 1),
        (Decimal("200000.00"), 10000, 1),
    ], key=lambda x: (x[0], x[1] or 0, x[2]))
    assert all(r.brand != "Fiat" for r in fo.collect())


def test_fact_registrations_cells(loaded):
    load, _ = loaded
    fr = warehouse_tables(load.store)["fact_registrations"]
    rows = fr.collect()
    assert len(rows) == 4 and all(r.registrations_count == 1 for r in rows)


def _facts(load):
    t = warehouse_tables(load.store)
    return t["fact_offers"], t["fact_registrations"]


def test_kpi(loaded):
    load, _ = loaded
    k = reports.kpi(*_facts(load)).first()
    assert (k.total_offers, k.total_registrations) == (5, 4)
    assert k.offers_to_registrations_ratio == 1.25
    assert k.avg_price == 100000.10
    assert k.avg_mileage == 52000.40
    assert (k.top_brand, k.top_fuel) == ("Skoda", "Diesel")


def test_kpi_unweighted(loaded):
    load, _ = loaded
    k = reports.kpi_unweighted(_facts(load)[0]).first()
    assert (k.total_offers, k.avg_price, k.avg_mileage) == (5, 113750.06, 50000.0)


def test_offers_vs_registrations(loaded):
    load, _ = loaded
    rows = [tuple(r) for r in reports.offers_vs_registrations(*_facts(load)).collect()]
    assert rows == [
        ("Skoda", 3, 2, 60.00, 66.67, 666.67),
        ("Mercedes Benz", 1, 0, 20.00, 0.00, 0.00),
        ("Tesla", 1, 1, 20.00, 33.33, 1000.00),
    ]


def test_offers_vs_registrations_pairs(loaded):
    load, _ = loaded
    rows = [tuple(r) for r in reports.offers_vs_registrations_pairs(*_facts(load)).collect()]
    assert rows == [("Skoda", 6, 4), ("Mercedes Benz", 1, 0), ("Tesla", 1, 1)]


def test_market_comparison(loaded):
    load, _ = loaded
    rows = reports.market_comparison(*_facts(load)).collect()
    got = sorted((r.calendar_year, r.brand, r.offers_count, r.registrations_count, r.offers_to_registrations) for r in rows)
    assert got == [
        (2018, "Skoda", 3, 0, None),
        (2021, "Mercedes Benz", 1, 0, None),
        (2022, "Tesla", 1, 1, 1.0),
        (2023, "Skoda", 0, 2, 0.0),
        (2023, "Toyota", 0, 1, 0.0),
    ]


def test_currency_columns(loaded):
    load, _ = loaded
    stg = load.store.read("staging", "stg_offers")
    r = stg.where("brand = 'Tesla'").first()
    assert r.exchange_rate_eur == Decimal("4.2434") and r.exchange_rate_usd == Decimal("3.6451")
    from decimal import ROUND_HALF_UP

    def convert(amount, rate):
        return (Decimal(amount) / Decimal(rate)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    assert r.price_in_eur == convert("200000.00", "4.2434") == Decimal("47132.02")
    assert r.price_in_usd == convert("200000.00", "3.6451") == Decimal("54868.18")
    # The documented conversion of 100000 PLN.
    assert convert("100000", "4.2434") == Decimal("23566.01") and convert("100000", "3.6451") == Decimal("27434.09")


def test_run_log_records_success(spark, loaded):
    load, result = loaded
    state = etl_run_log(spark.read.parquet(load.store.run_log_path)).collect()
    assert len(state) == 1
    assert state[0].status == "SUCCESS" and state[0].csv_rows_clean == 6
    assert state[0].started_at <= state[0].finished_at


def test_rerun_gives_the_same_warehouse(spark, loaded):
    load, _ = loaded
    before = {n: sorted(map(tuple, df.drop(*[c for c in df.columns if c.endswith("_key")]).collect()), key=str)
              for n, df in warehouse_tables(load.store).items()}
    again = WarehouseLoad(spark, load.store.root, as_of_year=2026)
    result = again.run(fixtures.inputs(spark))
    assert result.status == "SUCCESS"
    after = {n: sorted(map(tuple, df.drop(*[c for c in df.columns if c.endswith("_key")]).collect()), key=str)
             for n, df in warehouse_tables(again.store).items()}
    assert before == after
    assert again.store.current("warehouse") == again.run_id


def test_strict_mode_fails_without_registry_rows_and_keeps_version(spark, loaded):
    load, _ = loaded
    import json

    inputs = fixtures.inputs(spark)
    empty_page = spark.createDataFrame(
        [(9, 9, "02", "20230301", "20230331", 1, fixtures.T0, 200, json.dumps({"data": [], "links": {"next": None}}))],
        fixtures.PAGES_SCHEMA,
    )
    inputs.pages = empty_page
    current = load.store.current("warehouse")
    failing = WarehouseLoad(spark, load.store.root, as_of_year=2026)
    result = failing.run(inputs)
    assert result.status == "FAILED" and "strict" in result.notes
    assert load.store.current("warehouse") == current
    lenient = WarehouseLoad(spark, load.store.root, as_of_year=2026, mode="lenient", require_api_rows=False)
    assert lenient.run(inputs).status == "SUCCESS"


def test_csv_export_round_trip(spark, loaded):
    from carstar.operators.currency import ENRICHED_COLUMNS
    from carstar.plans.load import RAW_REGISTRATION_COLUMNS, read_export

    load, _ = loaded
    store = load.store
    run = store.current("export")
    for folder, table, cols in (
        ("offers_clean", "stg_offers", ENRICHED_COLUMNS),
        ("registrations_clean", "stg_registrations", RAW_REGISTRATION_COLUMNS),
    ):
        staged = store.read("staging", table, run).select(*cols)
        back = read_export(spark, store.path("export", run, folder), staged.schema)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, staged.collect()), key=repr)
        header = spark.read.text(store.path("export", run, folder)).first()[0]
        assert header == ",".join(cols)
