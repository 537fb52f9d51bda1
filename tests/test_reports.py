"""Reports and dashboard queries against brute-force pandas over the same facts."""

from __future__ import annotations

import math
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from carstar.operators import currency, reports
from carstar.plans.load import Inputs, WarehouseLoad, warehouse_tables
from carstar.sources.rates import fx_rates_scan
from carstar.sources.tables import read_table


def half_up(x: Decimal, places: int = 2) -> float:
    return float(x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def facts(spark, data_dir):
    root = tempfile.mkdtemp(prefix="carstar-reports-")
    load = WarehouseLoad(spark, root)
    assert load.run(Inputs.read(spark, data_dir)).status == "SUCCESS"
    t = warehouse_tables(load.store)
    return t["fact_offers"], t["fact_registrations"]


@pytest.fixture(scope="module")
def frames(facts):
    fo, fr = facts
    o = fo.toPandas()
    o["price"] = o.avg_price_pln.map(Decimal)
    return o, fr.toPandas()


def _weighted(g):
    n = int(g.offers_count.sum())
    s = sum((p * int(c) for p, c in zip(g.price, g.offers_count)), Decimal(0))
    return half_up(s / n)


def test_kpi(facts, frames):
    o, r = frames
    k = reports.kpi(*facts).first()
    total = int(o.offers_count.sum())
    regs = int(r.registrations_count.sum())
    assert (k.total_offers, k.total_registrations) == (total, regs)
    assert k.offers_to_registrations_ratio == half_up(Decimal(total) / Decimal(regs))
    assert k.avg_price == _weighted(o)
    mileage = sum(int(m) * int(c) for m, c in zip(o.avg_mileage.fillna(0), o.offers_count))
    assert k.avg_mileage == half_up(Decimal(mileage) / Decimal(total))
    brands = o.groupby("brand").offers_count.sum().reset_index().sort_values(["offers_count", "brand"], ascending=[False, True])
    assert k.top_brand == brands.iloc[0].brand


def test_brand_reports(facts, frames):
    o, _ = frames
    fo, _ = facts
    by = o.groupby("brand")
    counts = sorted(((b, int(n)) for b, n in by.offers_count.sum().items()), key=lambda x: (-x[1], x[0]))
    assert [tuple(r) for r in reports.top_brands(fo).collect()] == counts[:10]
    prices = sorted(((b, _weighted(g)) for b, g in by), key=lambda x: (-x[1], x[0]))
    assert [tuple(r) for r in reports.avg_price_by_brand(fo).collect()] == prices[:20]
    plain = sorted(((b, half_up(sum(g.price, Decimal(0)) / len(g))) for b, g in by), key=lambda x: (-x[1], x[0]))
    assert [tuple(r) for r in reports.avg_price_by_brand_unweighted(fo).collect()] == plain


def test_fuel_share_and_years(facts, frames):
    o, _ = frames
    fo, _ = facts
    total = int(o.offers_count.sum())
    want = sorted(((f, int(n), half_up(Decimal(int(n)) * 100 / total)) for f, n in o.groupby("fuel_type").offers_count.sum().items()),
                  key=lambda x: (-x[1], x[0]))
    assert [tuple(r) for r in reports.fuel_share(fo).collect()] == want
    years = [(int(y), _weighted(g)) for y, g in sorted(o.groupby("year"), key=lambda x: x[0])]
    assert [tuple(r) for r in reports.price_by_year(fo).collect()] == years


def test_offers_vs_registrations(facts, frames):
    o, r = frames
    offers = o.groupby("brand").offers_count.sum()
    regs = r.groupby("brand").registrations_count.sum()
    cand = [(b, int(n), int(regs.get(b, 0))) for b, n in offers.items()]
    t_o, t_r = sum(c[1] for c in cand), sum(c[2] for c in cand)
    want = sorted(
        ((b, n, g, half_up(Decimal(n) * 100 / t_o), half_up(Decimal(g) * 100 / t_r) if t_r else None,
          half_up(Decimal(g) * 1000 / n)) for b, n, g in cand),
        key=lambda x: (-x[1], x[0]),
    )[:15]
    assert [tuple(x) for x in reports.offers_vs_registrations(*facts).collect()] == want


def test_pairs_report_equals_explicit_pairs(facts, frames):
    o, r = frames
    keys = ["brand", "model", "year", "engine_capacity", "fuel_type"]
    oo = o[keys + ["offers_count"]].fillna({"engine_capacity": -1})
    rr = r[keys + ["registrations_count"]].fillna({"engine_capacity": -1})
    pairs = oo.merge(rr, on=keys, how="left")
    pairs["registrations_count"] = pairs.registrations_count.fillna(0)
    sums = pairs.groupby("brand")[["offers_count", "registrations_count"]].sum()
    want = sorted(((b, int(v.offers_count), int(v.registrations_count)) for b, v in sums.iterrows()), key=lambda x: (-x[1], x[0]))[:15]
    assert [tuple(x) for x in reports.offers_vs_registrations_pairs(*facts).collect()] == want


def test_market_comparison(facts, frames):
    o, r = frames
    keys = ["calendar_year", "voivodeship", "brand", "model", "fuel_type"]
    oo = o.rename(columns={"year": "calendar_year"}).groupby(keys).offers_count.sum()
    rr = r.groupby(keys).registrations_count.sum()
    both = pd.concat([oo, rr], axis=1).fillna(0)
    want = sorted(
        (int(k[0]), *k[1:], int(v.offers_count), int(v.registrations_count),
         half_up(Decimal(int(v.offers_count)) / Decimal(int(v.registrations_count))) if v.registrations_count else None)
        for k, v in both.iterrows()
    )
    got = sorted(tuple(x) for x in reports.market_comparison(*facts).collect())
    assert got == want


def test_resolve_codes(spark, data_dir):
    fx = fx_rates_scan(read_table(spark, data_dir, "rate_docs"))
    staged = spark.createDataFrame([(4.5, 3.9, None)], "eur double, usd double, extracted_at timestamp_ntz")
    fx_no_eur = fx.where("code <> 'EUR'")
    req = spark.createDataFrame(
        [(1, " eur,USD,usd,xx1"), (2, None), (3, "zzz,qqq"), (4, "eur")], "request_id bigint, codes string"
    )
    got = {}
    for r in currency.resolve_codes(req, fx_no_eur, staged).collect():
        got.setdefault(r.request_id, {})[r.code] = (r.rate, r.source)
    assert got[1]["EUR"] == (4.5, "nbp_api_with_staging_fallback") and set(got[1]) == {"EUR", "USD"}
    assert "EUR" in got[2] and len(got[2]) == 7
    assert got[3] == {"EUR": (1.0, "default_fallback"), "USD": (1.0, "default_fallback")}
    assert got[4] == {"EUR": (4.5, "nbp_api_with_staging_fallback")}
