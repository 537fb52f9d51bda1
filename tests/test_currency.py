"""Currency columns and staged rates on hand-made offers."""

from __future__ import annotations

import datetime
from decimal import Decimal

from carstar.operators.cleanse import clean_offers
from carstar.operators.currency import currency_enrich, staged_exchange_rates
from carstar.sources.rates import fx_rates_scan
from tests import fixtures


def test_offers_without_one_rate_get_empty_columns(spark):
    inputs = fixtures.inputs(spark)
    offers = clean_offers(inputs.listings, 2026)
    both = currency_enrich(offers, fx_rates_scan(inputs.rate_docs)).where("brand = 'Tesla'").first()
    assert (both["exchange_rate_eur"], both["price_in_eur"]) == (Decimal("4.2434"), Decimal("47132.02"))
    assert (both["exchange_rate_usd"], both["price_in_usd"]) == (Decimal("3.6451"), Decimal("54868.18"))
    only_eur = currency_enrich(offers, fx_rates_scan(inputs.rate_docs.where("code = 'EUR'")))
    columns = ("exchange_rate_eur", "exchange_rate_usd", "price_in_eur", "price_in_usd")
    assert only_eur.count() == offers.count()
    assert only_eur.select(*columns).distinct().collect() == [(None,) * 4]
    kinds = dict(only_eur.select(*columns).dtypes)
    assert kinds == {"exchange_rate_eur": "decimal(10,4)", "exchange_rate_usd": "decimal(10,4)", "price_in_eur": "decimal(12,2)", "price_in_usd": "decimal(12,2)"}


def test_staged_rates_are_means_over_complete_rows(spark):
    early, late = datetime.datetime(2024, 5, 1), datetime.datetime(2024, 6, 1)
    rows = [
        (Decimal("4.2000"), Decimal("3.9000"), early), (Decimal("4.2001"), Decimal("4.0000"), early),
        (Decimal("9.0000"), None, late), (None, None, late),
    ]
    schema = "exchange_rate_eur decimal(10,4), exchange_rate_usd decimal(10,4), extracted_at timestamp_ntz"
    assert staged_exchange_rates(spark.createDataFrame(rows, schema)).collect() == [(4.2001, 3.95, early)]
    assert staged_exchange_rates(spark.createDataFrame(rows[2:], schema)).collect() == [(None, None, None)]
