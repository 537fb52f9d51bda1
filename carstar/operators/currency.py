"""Exchange rates: enriching offers, staged fallback rates, resolving requested codes.

Rates are a handful of values per run, so the few numbers a job needs are fetched to
the driver as scalars (at most one row per currency) and applied as literals; no
offer-sized data ever crosses to the driver and no join is needed for them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carstar.functions.numbers import PRICE_TYPE, RATE_TYPE, round_ratio
from carstar.sources.rates import CURRENCY_CODE, normalize_code

# Codes used when a request names none: the currencies the rate feed publishes.
DEFAULT_CODES = ("EUR", "USD", "GBP", "CHF", "CZK", "NOK", "SEK")

ENRICHED_COLUMNS = (
    "brand",
    "model",
    "price_in_pln",
    "exchange_rate_eur",
    "exchange_rate_usd",
    "price_in_eur",
    "price_in_usd",
    "mileage",
    "gearbox",
    "engine_capacity",
    "fuel_type",
    "city",
    "voivodeship",
    "year",
    "source",
)


def rate_values(fx: DataFrame, codes=("EUR", "USD")) -> dict[str, Decimal]:
    """The latest rate of each named code present in ``fx`` (at most one row per code)."""
    rows = fx.where(F.col("code").isin(*codes)).select("code", "rate").collect()
    return {r["code"]: r["rate"] for r in rows if r["rate"] is not None}


def _enriched(offers: DataFrame, eur: Column, usd: Column, price_eur: Column, price_usd: Column, keys) -> DataFrame:
    cols = []
    for c in keys:
        cols.append(F.col(c))
    for c in ENRICHED_COLUMNS:
        if c == "exchange_rate_eur":
            cols.append(eur.alias(c))
        elif c == "exchange_rate_usd":
            cols.append(usd.alias(c))
        elif c == "price_in_eur":
            cols.append(price_eur.alias(c))
        elif c == "price_in_usd":
            cols.append(price_usd.alias(c))
        else:
            cols.append(F.col(c))
    extra = [c for c in offers.columns if c not in ENRICHED_COLUMNS and c not in keys]
    return offers.select(*cols, *extra)


def convert(price: Column, rate: Column) -> Column:
    """``price / rate`` rounded half away from zero to cents, exactly.

    ``decimal(12,2) / decimal(10,4)`` keeps 13 fractional digits, far more than a
    two-place tie on such operands can need.
    """
    return F.round(price / rate, 2).try_cast(PRICE_TYPE)


def currency_enrich_missing(offers: DataFrame, keys=("source_file", "line_no")) -> DataFrame:
    """Offers with empty, typed currency columns."""
    null_rate = F.lit(None).cast(RATE_TYPE)
    null_price = F.lit(None).cast(PRICE_TYPE)
    keys = tuple(k for k in keys if k in offers.columns)
    return _enriched(offers, null_rate, null_rate, null_price, null_price, keys)


def currency_enrich(offers: DataFrame, fx: DataFrame, keys=("source_file", "line_no")) -> DataFrame:
    """Add EUR and USD rates and converted prices; empty columns if either rate is missing."""
    if "price_in_pln" not in offers.columns:
        raise ValueError("currency_enrich needs a price_in_pln column")
    rates = rate_values(fx)
    keys = tuple(k for k in keys if k in offers.columns)
    if "EUR" not in rates or "USD" not in rates:
        return currency_enrich_missing(offers, keys)
    eur = F.lit(rates["EUR"]).cast(RATE_TYPE)
    usd = F.lit(rates["USD"]).cast(RATE_TYPE)
    price = F.col("price_in_pln")
    return _enriched(offers, eur, usd, convert(price, eur), convert(price, usd), keys)


def staged_exchange_rates(staged_offers: DataFrame) -> DataFrame:
    """Mean staged EUR and USD rates (four places) and the latest staging time; one row."""
    both = staged_offers.where(
        F.col("exchange_rate_eur").isNotNull() & F.col("exchange_rate_usd").isNotNull()
    )
    n = F.count(F.lit(1)) * 10000
    eur = round_ratio(F.sum(F.col("exchange_rate_eur") * 10000), n, 4)
    usd = round_ratio(F.sum(F.col("exchange_rate_usd") * 10000), n, 4)
    return both.agg(
        eur.cast("double").alias("eur"),
        usd.cast("double").alias("usd"),
        F.max("extracted_at").alias("extracted_at"),
    )


def requested_codes(codes: Column) -> Column:
    """Normalized distinct three-letter codes of a raw comma list, or the default list."""
    parts = F.transform(F.split(F.coalesce(codes, F.lit("")), ",", -1), lambda x: normalize_code(x))
    valid = F.array_distinct(F.filter(parts, lambda x: x.rlike(CURRENCY_CODE)))
    default = F.array(*[F.lit(c) for c in DEFAULT_CODES])
    return F.when(F.size(valid) == 0, default).otherwise(valid)


def resolve_codes(requests: DataFrame, fx: DataFrame, staged: DataFrame) -> DataFrame:
    """Resolve each request's codes to a fresh rate, else a staged EUR/USD rate.

    ``requests`` needs ``request_id`` and ``codes``. The staged rates are one row and
    the fresh rates at most one row per three-letter code, so both are small by
    construction: the staged pair is read as two scalars and the fresh rates are
    joined, which Spark broadcasts from their size.
    """
    s = staged.select("eur", "usd").first()
    staged_eur = None if s is None else s["eur"]
    staged_usd = None if s is None else s["usd"]
    exploded = requests.select("request_id", F.explode(requested_codes(F.col("codes"))).alias("code"))
    fresh = fx.select("code", F.col("rate").cast("double").alias("_fresh"), "effective_date")
    joined = exploded.join(fresh, "code", "left")
    staged_rate = (
        F.when(F.col("code") == "EUR", F.lit(staged_eur).cast("double"))
        .when(F.col("code") == "USD", F.lit(staged_usd).cast("double"))
    )
    rate = F.coalesce(F.col("_fresh"), staged_rate)
    from_stage = F.col("_fresh").isNull() & staged_rate.isNotNull()
    resolved = joined.select(
        "request_id", "code", rate.alias("rate"),
        F.when(F.col("_fresh").isNotNull(), F.col("effective_date")).alias("effective_date"),
        from_stage.alias("_staged"),
    )
    per_request = resolved.groupBy("request_id").agg(
        F.count("rate").alias("_n"), F.bool_or("_staged").alias("_any_staged")
    )
    hits = resolved.where(F.col("rate").isNotNull()).join(per_request, "request_id").select(
        "request_id", "code", "rate", "effective_date",
        F.when(F.col("_any_staged"), F.lit("nbp_api_with_staging_fallback")).otherwise(F.lit("nbp_api")).alias("source"),
    )
    fallback = per_request.where(F.col("_n") == 0).select(
        "request_id",
        F.explode(F.array(F.lit("EUR"), F.lit("USD"))).alias("code"),
        F.lit(1.0).alias("rate"),
        F.lit(None).cast("date").alias("effective_date"),
        F.lit("default_fallback").alias("source"),
    )
    return hits.unionByName(fallback).withColumn("base_currency", F.lit("PLN"))


def resolve_exchange_rates(requests: DataFrame, fx: DataFrame, staged: DataFrame) -> DataFrame:
    """Answer every exchange-rate request in the request log."""
    wanted = requests.where(F.col("route") == "/reports/exchange-rates").select("request_id", "codes")
    return resolve_codes(wanted, fx, staged)


def default_rates(spark, fx: DataFrame, staged: DataFrame) -> dict[str, float]:
    """Rates resolved for the default code list (at most seven codes)."""
    req = spark.range(1).select(F.lit(0).cast("bigint").alias("request_id"), F.lit(None).cast("string").alias("codes"))
    rows = resolve_codes(req, fx, staged).select("code", "rate").collect()
    return {r["code"]: r["rate"] for r in rows}


def rate_used(currency: str | None, rates: dict[str, float]) -> float:
    """Display rate: 1 for PLN, a missing code or a rate not above 0."""
    if currency is None or currency == "PLN":
        return 1.0
    r = rates.get(currency)
    return float(r) if r is not None and r > 0 else 1.0


def rate_map(rates: dict[str, float]) -> Column:
    """Literal map from display currency to the rate used for it (PLN is 1)."""
    used = {code: rate_used(code, rates) for code in rates}
    used["PLN"] = 1.0
    pairs = []
    for code, r in sorted(used.items()):
        pairs.extend([F.lit(code), F.lit(float(r))])
    return F.create_map(*pairs)


def rate_for(currency: Column, rates: dict[str, float]) -> Column:
    """Per-row display rate by the same rules as :func:`rate_used`."""
    return F.coalesce(F.try_element_at(rate_map(rates), currency), F.lit(1.0))


# Reference SQL (DuckDB, over ``report_requests`` and ``rate_docs``): each exchange-rate
# request's normalized codes resolved to the latest fresh rate. Staged rates come from
# the same rate documents (offers are staged with both rates or with none), so they can
# only stand in for EUR or USD when those are missing fresh, and then they are missing
# too: the staged fallback never resolves a code here.
def _resolved_rates_sql() -> str:
    from carstar.sources.rates import LATEST_RATES_SQL

    defaults = ", ".join(f"('{c}')" for c in DEFAULT_CODES)
    return f"""
WITH fx AS ({LATEST_RATES_SQL}),
req AS (SELECT request_id, codes FROM report_requests WHERE route = '/reports/exchange-rates'),
parts AS (SELECT request_id, upper(trim(unnest(string_split(coalesce(codes, ''), ',')))) AS code FROM req),
named AS (SELECT DISTINCT request_id, code FROM parts WHERE regexp_full_match(code, '[A-Z]{{3}}')),
wanted AS (
    SELECT request_id, code FROM named
    UNION ALL
    SELECT r.request_id, d.code FROM req r CROSS JOIN (VALUES {defaults}) AS d(code)
    WHERE r.request_id NOT IN (SELECT request_id FROM named)
),
hits AS (
    SELECT w.request_id, w.code, CAST(f.rate AS DOUBLE) AS rate, f.effective_date
    FROM wanted w JOIN fx f ON f.code = w.code
)
SELECT request_id, code, rate, effective_date, 'nbp_api' AS source, 'PLN' AS base_currency FROM hits
UNION ALL
SELECT r.request_id, d.code, 1.0 AS rate, CAST(NULL AS DATE) AS effective_date, 'default_fallback' AS source,
       'PLN' AS base_currency
FROM req r CROSS JOIN (VALUES ('EUR'), ('USD')) AS d(code)
WHERE r.request_id NOT IN (SELECT request_id FROM hits)
"""


RESOLVED_RATES_SQL = _resolved_rates_sql()



def _enriched_offers_sql() -> str:
    from carstar.operators.cleanse import CLEAN_OFFERS_SQL
    from carstar.sources.rates import LATEST_RATES_SQL

    def convert(rate: str) -> str:
        units = f"CAST({rate} * 10000 AS HUGEINT)"
        cents = "CAST(o.price_in_pln * 100 AS HUGEINT)"
        q = f"(2 * {cents} * 10000 + {units}) // (2 * {units})"
        return f"CASE WHEN both_rates THEN CAST(CAST({q} AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2)) END"

    return f"""
WITH o AS ({CLEAN_OFFERS_SQL}),
fx AS ({LATEST_RATES_SQL}),
r AS (
    SELECT max(CASE WHEN code = 'EUR' THEN rate END) AS eur, max(CASE WHEN code = 'USD' THEN rate END) AS usd,
           max(CASE WHEN code = 'EUR' THEN rate END) IS NOT NULL AND max(CASE WHEN code = 'USD' THEN rate END) IS NOT NULL AS both_rates
    FROM fx
)
SELECT o.source_file, o.line_no, o.brand, o.model, o.price_in_pln,
       CASE WHEN both_rates THEN r.eur END AS exchange_rate_eur, CASE WHEN both_rates THEN r.usd END AS exchange_rate_usd,
       {convert('r.eur')} AS price_in_eur, {convert('r.usd')} AS price_in_usd,
       o.mileage, o.gearbox, o.engine_capacity, o.fuel_type, o.city, o.voivodeship, o.year, o.source
FROM o CROSS JOIN r
"""


# Clean offers with EUR and USD rates and converted prices (empty when either rate is missing).
ENRICHED_OFFERS_SQL = _enriched_offers_sql()
