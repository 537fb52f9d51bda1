"""Market reports over the two facts.

Reports read the facts' natural labels directly, so no star join is needed at query
time. Means are weighted by a cell's offer count unless the name says *unweighted*;
both start from the cells' already rounded means. All roundings are exact half away
from zero on integer sums (cents, counts), and every ordering ends in a unique key so
results never depend on partitioning. Grand totals are scalar subqueries: computed
once, with partial aggregation, and never a single-partition window over fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carstar.functions.numbers import cents, half_up_div, round_ratio, wide
from carstar.operators.star import fact_offers, offer_cells


def _n() -> Column:
    return F.col("offers_count")


def _weighted_price(num_alias: str = "avg_price") -> Column:
    """Count-weighted mean cell price, rounded to cents, as a double (aggregate)."""
    s = F.sum(cents("avg_price_pln") * wide(_n()))
    n = F.sum(wide(_n()))
    return round_ratio(s, n * 100, 2).cast("double").alias(num_alias)


def _plain_price(alias: str = "avg_price") -> Column:
    """Plain mean of cell prices, each cell once, rounded to cents (aggregate)."""
    return round_ratio(F.sum(cents("avg_price_pln")), F.count("avg_price_pln") * 100, 2).cast("double").alias(alias)


def _plain_mileage(alias: str = "avg_mileage") -> Column:
    """Plain mean of cell mileage over cells that have one, rounded to an integer."""
    return half_up_div(F.sum(wide("avg_mileage")), F.count("avg_mileage")).cast("double").alias(alias)


def _leader(fo: DataFrame, label: str) -> Column:
    """The label with the largest offer total, ties to the alphabetically first."""
    totals = fo.groupBy(label).agg(F.sum(_n()).alias("t"))
    best = totals.agg(F.min(F.struct((-F.col("t")).alias("neg"), F.col(label).alias("v")))["v"])
    return best.scalar()


def kpi(fo: DataFrame, fr: DataFrame) -> DataFrame:
    """One-row market summary with weighted means and the leading brand and fuel."""
    spark = fo.sparkSession
    offers = fo.agg(
        F.sum(_n()).alias("total_offers"),
        F.sum(cents("avg_price_pln") * wide(_n())).alias("price_sum"),
        F.sum(wide(F.coalesce(F.col("avg_mileage"), F.lit(0))) * wide(_n())).alias("mileage_sum"),
    )
    total_offers = offers.select("total_offers").scalar()
    price_sum = offers.select("price_sum").scalar()
    mileage_sum = offers.select("mileage_sum").scalar()
    total_regs = fr.agg(F.sum("registrations_count")).scalar()
    t_o = F.coalesce(total_offers, F.lit(0)).cast("bigint")
    t_r = F.coalesce(total_regs, F.lit(0)).cast("bigint")
    zero = F.lit(0.0)
    return spark.range(1).select(
        t_o.alias("total_offers"),
        t_r.alias("total_registrations"),
        F.coalesce(round_ratio(t_o, t_r, 2).cast("double"), zero).alias("offers_to_registrations_ratio"),
        F.coalesce(round_ratio(price_sum, t_o * 100, 2).cast("double"), zero).alias("avg_price"),
        F.coalesce(round_ratio(mileage_sum, t_o, 2).cast("double"), zero).alias("avg_mileage"),
        F.coalesce(_leader(fo, "brand"), F.lit("N/A")).alias("top_brand"),
        F.coalesce(_leader(fo, "fuel_type"), F.lit("N/A")).alias("top_fuel"),
    )


def kpi_derived(fo: DataFrame, fr: DataFrame, non_pln_currencies: int) -> DataFrame:
    """The top brand's share of offers, registrations per thousand offers, and the number of other currencies."""
    top = top_brands(fo, 1).select("offers_count").scalar()
    t_o = F.col("total_offers")
    share = round_ratio(wide(F.coalesce(top, F.lit(0))) * 100, t_o, 2)
    per_1000 = round_ratio(wide(F.col("total_registrations")) * 1000, t_o, 2)
    return kpi(fo, fr).select(
        F.coalesce(share.cast("double"), F.lit(0.0)).alias("top_brand_share_pct"),
        F.coalesce(per_1000.cast("double"), F.lit(0.0)).alias("registrations_per_1000_offers"),
        F.lit(non_pln_currencies).cast("int").alias("non_pln_currencies"),
    )


def top_brands(fo: DataFrame, limit: int = 10) -> DataFrame:
    """Brands with the most offers."""
    return (
        fo.groupBy("brand").agg(F.sum(_n()).alias("offers_count"))
        .orderBy(F.desc("offers_count"), F.asc("brand"))
        .limit(limit)
    )


def avg_price_by_brand(fo: DataFrame, limit: int = 20) -> DataFrame:
    """Brands by count-weighted mean cell price, highest first."""
    return (
        fo.groupBy("brand").agg(_weighted_price())
        .orderBy(F.desc("avg_price"), F.asc("brand"))
        .limit(limit)
    )


def fuel_share(fo: DataFrame) -> DataFrame:
    """Offer counts and percentage share per fuel type."""
    total = fo.agg(F.sum(_n())).scalar()
    by_fuel = fo.groupBy("fuel_type").agg(F.sum(_n()).alias("offers_count"))
    return by_fuel.select(
        "fuel_type",
        "offers_count",
        round_ratio(wide("offers_count") * 100, total, 2).cast("double").alias("share_pct"),
    ).orderBy(F.desc("offers_count"), F.asc("fuel_type"))


def price_by_year(fo: DataFrame) -> DataFrame:
    """Count-weighted mean cell price per production year."""
    return fo.groupBy("year").agg(_weighted_price()).orderBy("year")


def offers_vs_registrations(fo: DataFrame, fr: DataFrame, limit: int = 15) -> DataFrame:
    """Per brand with offers: counts, shares and registrations per thousand offers.

    Shares are taken over all brands with offers before the limit. Each fact is
    aggregated to brands before the join, so the join sees one row per brand.
    """
    offers = fo.groupBy("brand").agg(F.sum(_n()).alias("offers_count"))
    regs = fr.groupBy("brand").agg(F.sum("registrations_count").alias("_r"))
    cand = offers.join(regs, "brand", "left").select(
        "brand", "offers_count", F.coalesce("_r", F.lit(0)).cast("bigint").alias("registrations_count")
    )
    total_o = cand.agg(F.sum("offers_count")).scalar()
    total_r = cand.agg(F.sum("registrations_count")).scalar()
    return cand.select(
        "brand",
        "offers_count",
        "registrations_count",
        round_ratio(wide("offers_count") * 100, total_o, 2).cast("double").alias("offers_share_pct"),
        round_ratio(wide("registrations_count") * 100, total_r, 2).cast("double").alias("registrations_share_pct"),
        round_ratio(wide("registrations_count") * 1000, F.col("offers_count"), 2).cast("double").alias("registrations_per_1000_offers"),
    ).orderBy(F.desc("offers_count"), F.asc("brand")).limit(limit)


def market_comparison(fo: DataFrame, fr: DataFrame) -> DataFrame:
    """Offers against registrations per year, province, brand, model and fuel.

    For offers the year is the production year; for registrations the registration
    year. Both sides are aggregated to the five labels first, then fully outer-joined.
    """
    keys = ["calendar_year", "voivodeship", "brand", "model", "fuel_type"]
    offers = fo.groupBy(F.col("year").alias("calendar_year"), "voivodeship", "brand", "model", "fuel_type").agg(
        F.sum(_n()).alias("_o")
    )
    regs = fr.groupBy(*keys).agg(F.sum("registrations_count").alias("_r"))
    both = offers.join(regs, keys, "full")
    o = F.coalesce("_o", F.lit(0)).cast("bigint")
    r = F.coalesce("_r", F.lit(0)).cast("bigint")
    return both.select(
        F.col("calendar_year").cast("int"), "voivodeship", "brand", "model", "fuel_type",
        o.alias("offers_count"),
        r.alias("registrations_count"),
        F.when(r == 0, F.lit(None).cast("double")).otherwise(round_ratio(o, r, 2).cast("double")).alias("offers_to_registrations"),
    )


def kpi_unweighted(fo: DataFrame) -> DataFrame:
    """Total offers and plain means of cell price and mileage; NULLs with no cells."""
    return fo.agg(
        F.sum(_n()).cast("bigint").alias("total_offers"),
        _plain_price(),
        _plain_mileage(),
    )


def avg_price_by_brand_unweighted(fo: DataFrame) -> DataFrame:
    """Plain mean of cell prices per brand, highest first, all brands."""
    return fo.groupBy("brand").agg(_plain_price()).orderBy(F.desc("avg_price"), F.asc("brand"))


def price_by_year_unweighted(fo: DataFrame) -> DataFrame:
    """Plain mean of cell prices per production year."""
    return fo.groupBy("year").agg(_plain_price()).orderBy("year")


def avg_mileage_by_brand(fo: DataFrame) -> DataFrame:
    """Plain mean of cell mileage per brand, NULLs first, then highest first."""
    return fo.groupBy("brand").agg(_plain_mileage()).orderBy(F.desc_nulls_first("avg_mileage"), F.asc("brand"))


def offers_by_city(fo: DataFrame) -> DataFrame:
    """Offer counts per city across provinces; the empty city is its own row."""
    return (
        fo.groupBy("city").agg(F.sum(_n()).alias("offers_count"))
        .orderBy(F.desc("offers_count"), F.asc("city"))
    )


def offers_vs_registrations_pairs(fo: DataFrame, fr: DataFrame, limit: int = 15) -> DataFrame:
    """The saved comparison that pairs every offer cell with every registration cell.

    Cells pair on vehicle (capacity null-safe) and fuel, which multiplies each side by
    the other's number of matching cells. The same totals come without forming pairs:
    per vehicle and fuel, offers x partner-cell count and registrations x offer-cell
    count; an offer group without partners counts once with 0 registrations.
    """
    g = ["brand", "model", "year", "engine_capacity", "fuel_type"]
    offers = fo.groupBy(*g).agg(F.sum(_n()).alias("_o"), F.count(F.lit(1)).alias("_oc"))
    regs = fr.groupBy(*g).agg(F.sum("registrations_count").alias("_r"), F.count(F.lit(1)).alias("_rc")).select(
        *[F.col(k).alias(f"_p_{k}") for k in g], "_r", "_rc"
    )
    cond = None
    for k in g:
        c = F.col(k).eqNullSafe(F.col(f"_p_{k}"))
        cond = c if cond is None else cond & c
    joined = offers.join(regs, cond, "left")
    pairs = joined.select(
        "brand",
        (F.col("_o") * F.coalesce("_rc", F.lit(1))).alias("o"),
        (F.coalesce("_r", F.lit(0)) * F.col("_oc")).alias("r"),
    )
    return (
        pairs.groupBy("brand").agg(
            F.sum("o").cast("bigint").alias("offers_count"), F.sum("r").cast("bigint").alias("registrations_count")
        )
        .orderBy(F.desc("offers_count"), F.asc("brand"))
        .limit(limit)
    )


def offers_by_province(fo: DataFrame) -> DataFrame:
    """Offer counts and count-weighted mean cell price per province, largest first."""
    return (
        fo.groupBy("voivodeship").agg(F.sum(_n()).alias("offers_count"), _weighted_price())
        .orderBy(F.desc("offers_count"), F.asc("voivodeship"))
    )


def price_trend_by_month(offers: DataFrame) -> DataFrame:
    """Offer counts and count-weighted mean cell price per capture month and brand.

    ``offers`` are clean offers with their ``scraped_at``. The offers of each month form
    cells of their own, as if each month had its own offer fact.
    """
    by_month = ("capture_month",)
    dated = offers.withColumn("capture_month", F.trunc(F.to_date("scraped_at"), "month"))
    cells = fact_offers(offer_cells(dated, by_month), by_month)
    return cells.groupBy("capture_month", "brand").agg(F.sum(_n()).alias("offers_count"), _weighted_price())


def registrations_by_province_month(fr: DataFrame) -> DataFrame:
    """Registrations per province and registration month; months without any give no row."""
    return fr.groupBy("voivodeship", "calendar_year", "month").agg(F.sum("registrations_count").alias("registrations_count"))



# -- reference SQL (DuckDB, over the landed tables) for the reports ---------------------

def _half_up(num: str, den: str, places: int) -> str:
    """``num / den`` rounded half away from zero (non-negative operands), as a DOUBLE."""
    scale = 10**places
    return (f"CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST((2 * CAST({num} AS HUGEINT) * {scale} + ({den})) // (2 * ({den})) AS DOUBLE) / {scale} END")


def _report_sql() -> dict[str, str]:
    from carstar.operators.star import FACT_OFFERS_SQL, FACT_REGISTRATIONS_SQL

    base = f"WITH fo AS ({FACT_OFFERS_SQL}), fr AS ({FACT_REGISTRATIONS_SQL})\n"
    cents = "CAST(avg_price_pln * 100 AS HUGEINT)"
    weighted = _half_up(f"sum({cents} * offers_count)", "sum(offers_count) * 100", 2)
    plain = _half_up(f"sum({cents})", "count(avg_price_pln) * 100", 2)
    plain_mileage = _half_up("sum(avg_mileage)", "count(avg_mileage)", 0)
    leader = "(SELECT {c} FROM fo GROUP BY {c} ORDER BY sum(offers_count) DESC, {c} LIMIT 1)"
    return {
        "kpi": base + f"""
SELECT coalesce(sum(offers_count), 0) AS total_offers,
       coalesce((SELECT sum(registrations_count) FROM fr), 0) AS total_registrations,
       coalesce({_half_up("coalesce(sum(offers_count), 0)", "coalesce((SELECT sum(registrations_count) FROM fr), 0)", 2)}, 0.0),
       coalesce({_half_up(f"sum({cents} * offers_count)", "coalesce(sum(offers_count), 0) * 100", 2)}, 0.0),
       coalesce({_half_up("sum(coalesce(avg_mileage, 0) * offers_count)", "coalesce(sum(offers_count), 0)", 2)}, 0.0),
       coalesce({leader.format(c="brand")}, 'N/A'), coalesce({leader.format(c="fuel_type")}, 'N/A')
FROM fo""",
        "top_brands": base + "SELECT brand, sum(offers_count) FROM fo GROUP BY brand ORDER BY 2 DESC, brand LIMIT 10",
        "avg_price_by_brand": base + f"SELECT brand, {weighted} AS p FROM fo GROUP BY brand ORDER BY p DESC, brand LIMIT 20",
        "fuel_share": base + f"""
SELECT fuel_type, sum(offers_count) AS n, {_half_up("sum(offers_count) * 100", "(SELECT sum(offers_count) FROM fo)", 2)}
FROM fo GROUP BY fuel_type""",
        "price_by_year": base + f"SELECT year, {weighted} FROM fo GROUP BY year",
        "offers_vs_registrations": base + f"""
, cand AS (
    SELECT o.brand, o.n AS offers_count, coalesce(r.n, 0) AS registrations_count
    FROM (SELECT brand, sum(offers_count) AS n FROM fo GROUP BY brand) o
    LEFT JOIN (SELECT brand, sum(registrations_count) AS n FROM fr GROUP BY brand) r ON r.brand = o.brand
)
SELECT brand, offers_count, registrations_count,
       {_half_up("offers_count * 100", "(SELECT sum(offers_count) FROM cand)", 2)},
       {_half_up("registrations_count * 100", "(SELECT sum(registrations_count) FROM cand)", 2)},
       {_half_up("registrations_count * 1000", "offers_count", 2)}
FROM cand ORDER BY offers_count DESC, brand LIMIT 15""",
        "market_comparison": base + f"""
, o AS (SELECT year AS calendar_year, voivodeship, brand, model, fuel_type, sum(offers_count) AS n FROM fo GROUP BY ALL),
r AS (SELECT calendar_year, voivodeship, brand, model, fuel_type, sum(registrations_count) AS n FROM fr GROUP BY ALL)
SELECT coalesce(o.calendar_year, r.calendar_year), coalesce(o.voivodeship, r.voivodeship), coalesce(o.brand, r.brand),
       coalesce(o.model, r.model), coalesce(o.fuel_type, r.fuel_type), coalesce(o.n, 0), coalesce(r.n, 0),
       CASE WHEN coalesce(r.n, 0) = 0 THEN NULL ELSE {_half_up("coalesce(o.n, 0)", "r.n", 2)} END
FROM o FULL JOIN r ON o.calendar_year = r.calendar_year AND o.voivodeship = r.voivodeship AND o.brand = r.brand
                  AND o.model = r.model AND o.fuel_type = r.fuel_type""",
        "kpi_unweighted": base + f"SELECT sum(offers_count), {plain}, {plain_mileage} FROM fo",
        "avg_price_by_brand_unweighted": base + f"SELECT brand, {plain} FROM fo GROUP BY brand",
        "price_by_year_unweighted": base + f"SELECT year, {plain} FROM fo GROUP BY year",
        "avg_mileage_by_brand": base + f"SELECT brand, {plain_mileage} FROM fo GROUP BY brand",
        "offers_by_city": base + "SELECT city, sum(offers_count) FROM fo GROUP BY city",
        "offers_vs_registrations_pairs": base + """
, pairs AS (
    SELECT o.brand, o.offers_count AS o_n, coalesce(r.registrations_count, 0) AS r_n
    FROM fo o LEFT JOIN fr r ON r.brand = o.brand AND r.model = o.model AND r.year = o.year
         AND r.engine_capacity IS NOT DISTINCT FROM o.engine_capacity AND r.fuel_type = o.fuel_type
)
SELECT brand, sum(o_n) AS n, sum(r_n) FROM pairs GROUP BY brand ORDER BY n DESC, brand LIMIT 15""",
        "fact_offers": FACT_OFFERS_SQL,
        "fact_registrations": FACT_REGISTRATIONS_SQL,
    }


def _derived_sql(reports_sql: dict[str, str]) -> dict[str, str]:
    from carstar.operators.cleanse import CLEAN_OFFERS_SQL, CLEAN_REGISTRATIONS_SQL
    from carstar.operators.currency import DEFAULT_CODES
    from carstar.operators.star import FACT_OFFERS_SQL, FACT_REGISTRATIONS_SQL
    from carstar.sources.rates import LATEST_RATES_SQL
    from carstar.sources.registry import FLATTENED_ITEMS_SQL

    cents = "CAST(avg_price_pln * 100 AS HUGEINT)"
    weighted = _half_up(f"sum({cents} * offers_count)", "sum(offers_count) * 100", 2)
    defaults = ", ".join(f"('{c}')" for c in DEFAULT_CODES)
    base = f"WITH fo AS ({FACT_OFFERS_SQL}), fr AS ({FACT_REGISTRATIONS_SQL})\n"
    return {
        "report_in_currency": base + f"""
, k AS (SELECT coalesce({_half_up(f"sum({cents} * offers_count)", "coalesce(sum(offers_count), 0) * 100", 2)}, 0.0) AS p FROM fo),
b AS (SELECT brand, {weighted} AS p FROM fo GROUP BY brand ORDER BY p DESC, brand LIMIT 20),
y AS (SELECT year, {weighted} AS p FROM fo GROUP BY year)
SELECT 'kpi', 'avg_price', p, 'PLN', CAST(1.0 AS DOUBLE), p FROM k
UNION ALL SELECT 'avg_price_by_brand', brand, p, 'PLN', CAST(1.0 AS DOUBLE), p FROM b
UNION ALL SELECT 'price_by_year', CAST(year AS VARCHAR), p, 'PLN', CAST(1.0 AS DOUBLE), p FROM y""",
        "kpi_derived": base + f"""
, fx AS ({LATEST_RATES_SQL}),
resolved AS (SELECT d.code FROM (VALUES {defaults}) AS d(code) JOIN fx f ON f.code = d.code),
t AS (SELECT sum(offers_count) AS total, (SELECT sum(registrations_count) FROM fr) AS regs,
             (SELECT max(n) FROM (SELECT sum(offers_count) AS n FROM fo GROUP BY brand)) AS top FROM fo)
SELECT coalesce({_half_up("top * 100", "total", 2)}, 0.0), coalesce({_half_up("coalesce(regs, 0) * 1000", "total", 2)}, 0.0),
       CASE WHEN (SELECT count(*) FROM resolved) = 0 THEN 2 ELSE (SELECT count(*) FROM resolved) END
FROM t""",
        "offers_by_province": base + f"SELECT voivodeship, sum(offers_count), {weighted} FROM fo GROUP BY voivodeship",
        "etl_row_metrics": f"""
WITH o AS ({CLEAN_OFFERS_SQL}), r AS ({CLEAN_REGISTRATIONS_SQL}), flat AS ({FLATTENED_ITEMS_SQL}),
fo AS ({FACT_OFFERS_SQL}), fr AS ({FACT_REGISTRATIONS_SQL})
SELECT (SELECT count(*) FROM listings), (SELECT count(*) FROM o), (SELECT count(*) FROM flat), (SELECT count(*) FROM r),
       (SELECT count(*) FROM flat WHERE source = 'cepik_api'), (SELECT count(*) FROM fo), (SELECT count(*) FROM fr),
       (SELECT count(*) FROM o) - (SELECT sum(offers_count) FROM fo),
       (SELECT count(*) FROM r) - (SELECT sum(registrations_count) FROM fr)""",
    }


# Reference SQL of each report, by query name.
REPORT_SQL = _report_sql()
REPORT_SQL.update(_derived_sql(REPORT_SQL))
