"""Cleansing of offers and registrations: value rules, row filters, derived rows.

All rules are narrow projections and filters, so cleansing needs no shuffle. Cleaned
values leave the projection through a generator (``inline``): Catalyst does not push
filters into a generator, so each cleaning expression runs once per row and the row
filters test finished values, in whatever stage (and with whatever parallelism) the
cleaning runs.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carstar.functions.dates import calendar_date, parse_date
from carstar.functions.numbers import parse_int, parse_price
from carstar.functions.text import normalize_brand, normalize_text

OFFER_COLUMNS = (
    "brand",
    "model",
    "price_in_pln",
    "mileage",
    "gearbox",
    "engine_capacity",
    "fuel_type",
    "city",
    "voivodeship",
    "year",
)

REGISTRATION_COLUMNS = (
    "brand",
    "model",
    "year",
    "fuel_type",
    "engine_capacity",
    "voivodeship",
    "first_registration_date",
)

# Columns every kept offer or registration must have.
REQUIRED = ("brand", "model", "year", "fuel_type", "voivodeship")

MIN_YEAR = 1950


def default_as_of_year() -> int:
    """The year of the run date (UTC)."""
    return datetime.datetime.now(datetime.timezone.utc).year


def offer_value_columns() -> list[Column]:
    """Cleaned offer fields, in staging order, from raw text columns of the same names."""
    return [
        normalize_brand("brand").alias("brand"),
        normalize_text("model", keep_case=True).alias("model"),
        parse_price("price_in_pln").alias("price_in_pln"),
        parse_int("mileage").alias("mileage"),
        normalize_text("gearbox").alias("gearbox"),
        parse_int("engine_capacity").alias("engine_capacity"),
        normalize_text("fuel_type").alias("fuel_type"),
        normalize_text("city", keep_case=True).alias("city"),
        normalize_text("voivodeship").alias("voivodeship"),
        parse_int("year").alias("year"),
    ]


def as_rows(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Project ``columns`` as generated rows, a boundary filters are not pushed through."""
    return df.select(F.inline(F.array(F.struct(*columns))))


def clean_offer_values(raw: DataFrame, keys=("source_file", "line_no"), carry=()) -> DataFrame:
    """Typed offer values before any row filter.

    ``keys`` lead the output and ``carry`` columns follow it unchanged. A raw
    ``source`` column is kept with NULL becoming ``'csv_offers'``; without one every
    row gets that tag.
    """
    source = F.coalesce(F.col("source"), F.lit("csv_offers")) if "source" in raw.columns else F.lit("csv_offers")
    cols = [F.col(k) for k in keys] + offer_value_columns() + [source.alias("source")] + [F.col(c) for c in carry]
    return as_rows(raw, cols)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows whose brand, model, year, fuel type and province are all present."""
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_positive_price(df: DataFrame) -> DataFrame:
    """Keep rows with a price above zero."""
    return df.where(F.col("price_in_pln") > 0)


def filter_year_range(df: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Keep rows whose production year lies in 1950..``as_of_year`` inclusive."""
    top = default_as_of_year() if as_of_year is None else as_of_year
    return df.where(F.col("year").between(MIN_YEAR, top))


def clean_offers(raw: DataFrame, as_of_year: int | None = None, keys=("source_file", "line_no"), carry=()) -> DataFrame:
    """Typed, filtered offers; repeated raw rows stay repeated."""
    values = clean_offer_values(raw, keys, carry)
    return filter_year_range(filter_positive_price(drop_incomplete(values)), as_of_year)


def fill_region_from_code(items: DataFrame, provinces: DataFrame, code_col: str = "region_code") -> DataFrame:
    """Fill a missing province from the requested region code.

    Short codes are left-padded with '0' to two characters (``2`` is ``02``); longer
    codes are used as they are, since ``lpad`` would cut them. Unknown codes give NULL.
    The province lookup is a fixed list of sixteen rows, so the join is planned as a
    broadcast from its size.
    """
    code = F.col(code_col)
    padded = F.when(F.length(code) < 2, F.lpad(code, 2, "0")).otherwise(code)
    lookup = provinces.select(F.col("code").alias("_code"), F.col("name").alias("_province"))
    joined = items.withColumn("_padded", padded).join(
        lookup, F.col("_padded") == F.col("_code"), "left"
    )
    return joined.withColumn(
        "voivodeship", F.coalesce(F.col("voivodeship"), F.col("_province"))
    ).drop("_padded", "_code", "_province")


def registration_value_columns() -> list[Column]:
    return [
        normalize_brand("brand").alias("brand"),
        normalize_text("model", keep_case=True).alias("model"),
        parse_int("year").alias("year"),
        normalize_text("fuel_type").alias("fuel_type"),
        parse_int("engine_capacity").alias("engine_capacity"),
        normalize_text("voivodeship").alias("voivodeship"),
        parse_date("first_registration_date").alias("first_registration_date"),
    ]


def clean_registrations(items: DataFrame, as_of_year: int | None = None, keys=("page_id", "item_index"), carry=()) -> DataFrame:
    """Typed, filtered registrations from flattened items (province already filled)."""
    source = F.coalesce(F.col("source"), F.lit("cepik_api")) if "source" in items.columns else F.lit("cepik_api")
    cols = [F.col(k) for k in keys] + registration_value_columns() + [source.alias("source")] + [F.col(c) for c in carry]
    values = as_rows(items, cols)
    return filter_year_range(drop_incomplete(values), as_of_year)


def calendar_parts(registrations: DataFrame) -> DataFrame:
    """Add ``calendar_year``, ``month`` and ``quarter`` of the registration date.

    A missing date counts as 1 January of the production year.
    """
    d = calendar_date("first_registration_date", "year")
    return registrations.withColumns(
        {
            "calendar_year": F.year(d),
            "month": F.month(d),
            "quarter": F.quarter(d),
        }
    )


FALLBACK_GROUP = ("brand", "model", "year", "fuel_type", "voivodeship", "engine_capacity")
MAX_FALLBACK_ROWS = 30


def _draw(key_json: Column, salt: str, *extra: Column) -> Column:
    """A repeatable draw in [0, 1) from a hash of the group key."""
    h = F.xxhash64(key_json, F.lit(salt), *extra)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def expand_fallback_registrations(offers: DataFrame) -> DataFrame:
    """Stand-in registrations derived from clean offers.

    Offers are counted per group of brand, model, year, fuel, province and capacity
    (NULL being a value of its own). A group of ``n`` rows yields
    ``k = min(30, max(1, floor(n * u)))`` rows, with ``u`` in [0.6, 1.8) drawn from the
    group key alone; each row gets a registration date in the production year with a
    month 1..12 and day 1..28 drawn from the key and the row number. Draws come from
    hashes, so the output does not depend on row order or partitioning. Counting is a
    grouped aggregate with map-side combining, so a hot group costs one counter per
    partition, and a group never yields more than thirty rows.
    """
    groups = offers.groupBy(*FALLBACK_GROUP).agg(F.count(F.lit(1)).alias("n"))
    key_json = F.to_json(F.struct(*FALLBACK_GROUP), {"ignoreNullFields": "false"})
    u = F.lit(0.6) + F.lit(1.2) * _draw(key_json, "u")
    k = F.least(F.lit(MAX_FALLBACK_ROWS), F.greatest(F.lit(1), F.floor(F.col("n") * u))).cast("int")
    rows = groups.select(*FALLBACK_GROUP, F.to_json(F.struct(*FALLBACK_GROUP), {"ignoreNullFields": "false"}).alias("_key"),
                         F.explode(F.sequence(F.lit(1), k)).alias("_i"))
    key = F.col("_key")
    month = (F.lit(1) + F.floor(_draw(key, "m", F.col("_i")) * 12)).cast("int")
    day = (F.lit(1) + F.floor(_draw(key, "d", F.col("_i")) * 28)).cast("int")
    return rows.select(
        "brand",
        "model",
        "year",
        "fuel_type",
        "engine_capacity",
        "voivodeship",
        F.make_date(F.col("year"), month, day).alias("first_registration_date"),
        F.lit("cepik_fallback").alias("source"),
    )


# -- reference SQL (DuckDB, over ``listings``) for the offer rules ---------------------

def _offer_values_sql(carry: tuple[str, ...] = ()) -> str:
    from carstar.functions.numbers import sql_int
    from carstar.functions.text import sql_collapse, sql_repair, sql_title

    texts = ("brand", "model", "gearbox", "fuel_type", "city", "voivodeship")
    repaired = ", ".join(f"{sql_repair(c)} AS {c}" for c in texts)
    collapsed = ", ".join(f"{sql_collapse(c)} AS {c}" for c in texts)
    price = (
        "CASE WHEN raw_price IS NULL OR (head = '' AND tail = '') THEN NULL "
        "ELSE TRY_CAST(round(TRY_CAST(CASE WHEN head = '' THEN '0' ELSE head END || '.' || "
        "rpad(substr(tail, 1, 3), 3, '0') AS DECIMAL(38, 3)), 2) AS DECIMAL(12, 2)) END"
    )
    return f"""
WITH repaired AS (
    SELECT source_file, line_no, {repaired}, price_in_pln AS raw_price,
           replace(regexp_replace(price_in_pln, '[^0-9,.]', '', 'g'), ',', '.') AS k,
           mileage, engine_capacity, year{"".join(", " + c for c in carry)}
    FROM listings
),
collapsed AS (
    SELECT source_file, line_no, {collapsed}, raw_price,
           CASE WHEN strpos(k, '.') > 0 THEN split_part(k, '.', 1) ELSE k END AS head,
           CASE WHEN strpos(k, '.') > 0 THEN replace(substr(k, strpos(k, '.') + 1), '.', '') ELSE '' END AS tail,
           mileage, engine_capacity, year{"".join(", " + c for c in carry)}
    FROM repaired
)
SELECT source_file, line_no, replace({sql_title('brand')}, '-', ' ') AS brand, model, {price} AS price_in_pln,
       {sql_int('mileage')} AS mileage, {sql_title('gearbox')} AS gearbox,
       {sql_int('engine_capacity')} AS engine_capacity, {sql_title('fuel_type')} AS fuel_type, city,
       {sql_title('voivodeship')} AS voivodeship, {sql_int('year')} AS year, 'csv_offers' AS source{"".join(", " + c for c in carry)}
FROM collapsed
"""


def _text_rules_sql():
    from carstar.functions.text import sql_collapse, sql_repair, sql_title

    texts = ("brand", "model", "gearbox", "fuel_type", "city", "voivodeship")
    repaired = ", ".join(f"{sql_repair(c)} AS {c}" for c in texts)
    collapsed = ", ".join(f"{sql_collapse(c)} AS {c}" for c in ("brand", *texts[1:]))
    base = f"""
WITH repaired AS (SELECT source_file, line_no, {repaired} FROM listings),
collapsed AS (SELECT source_file, line_no, {collapsed} FROM repaired)
"""
    repaired_sql = f"SELECT source_file, line_no, {repaired} FROM listings"
    normalized_sql = base + (
        f"SELECT source_file, line_no, {sql_title('gearbox')} AS gearbox, {sql_title('fuel_type')} AS fuel_type, "
        f"{sql_title('voivodeship')} AS voivodeship, model, city FROM collapsed"
    )
    brands_sql = base + f"SELECT source_file, line_no, replace({sql_title('brand')}, '-', ' ') AS brand FROM collapsed"
    return repaired_sql, normalized_sql, brands_sql


# Offer text with mojibake repaired, every listing row.
REPAIRED_TEXT_SQL, NORMALIZED_TEXT_SQL, NORMALIZED_BRANDS_SQL = _text_rules_sql()

# Cleaned values of every listing row, before any filter.
OFFER_VALUES_SQL = _offer_values_sql()

# Listing rows with every required field present.
COMPLETE_OFFERS_SQL = f"""
SELECT * FROM ({OFFER_VALUES_SQL})
WHERE brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL AND fuel_type IS NOT NULL AND voivodeship IS NOT NULL
"""

# Listing rows with a price above zero.
PRICED_OFFERS_SQL = f"SELECT * FROM ({OFFER_VALUES_SQL}) WHERE price_in_pln > 0"

# Listing rows with a production year from 1950 to the current year.
OFFERS_IN_YEAR_RANGE_SQL = f"SELECT * FROM ({OFFER_VALUES_SQL}) WHERE year BETWEEN 1950 AND year(current_date)"

# Clean offers: complete, priced and in the year range.
CLEAN_OFFERS_SQL = f"""
SELECT * FROM ({COMPLETE_OFFERS_SQL}) WHERE price_in_pln > 0 AND year BETWEEN 1950 AND year(current_date)
"""


def _clean_registrations_sql() -> str:
    from carstar.functions.dates import sql_parse_date
    from carstar.functions.numbers import sql_int
    from carstar.functions.text import sql_collapse, sql_repair, sql_title
    from carstar.sources.registry import FLATTENED_ITEMS_SQL

    flat = FLATTENED_ITEMS_SQL.replace("SELECT page_id, item_index, ", "SELECT page_id, region_code, item_index, ", 1)
    texts = ("brand", "model", "fuel_type", "voivodeship")
    return f"""
WITH flat AS ({flat}),
filled AS (
    SELECT f.page_id, f.item_index, f.brand, f.model, f.year, f.fuel_type, f.engine_capacity,
           coalesce(f.voivodeship, pc.name) AS voivodeship, f.first_registration_date, f.source
    FROM flat f LEFT JOIN province_codes pc
      ON pc.code = CASE WHEN length(f.region_code) < 2 THEN lpad(f.region_code, 2, '0') ELSE f.region_code END
),
repaired AS (
    SELECT page_id, item_index, {", ".join(f"{sql_repair(c)} AS {c}" for c in texts)},
           year, engine_capacity, first_registration_date, source
    FROM filled
),
collapsed AS (
    SELECT page_id, item_index, {", ".join(f"{sql_collapse(c)} AS {c}" for c in texts)},
           year, engine_capacity, first_registration_date, source
    FROM repaired
),
vals AS (
    SELECT page_id, item_index, replace({sql_title('brand')}, '-', ' ') AS brand, model,
           {sql_int('year')} AS year, {sql_title('fuel_type')} AS fuel_type,
           {sql_int('engine_capacity')} AS engine_capacity, {sql_title('voivodeship')} AS voivodeship,
           {sql_parse_date('first_registration_date')} AS first_registration_date,
           coalesce(source, 'cepik_api') AS source
    FROM collapsed
)
SELECT * FROM vals
WHERE brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL AND fuel_type IS NOT NULL
  AND voivodeship IS NOT NULL AND year BETWEEN 1950 AND year(current_date)
"""


# Clean registrations of every reached registry item.
CLEAN_REGISTRATIONS_SQL = _clean_registrations_sql()

# Calendar parts of clean registrations (1 January of the production year without a date).
REGISTRATION_CALENDAR_SQL = f"""
SELECT page_id, item_index, year, first_registration_date,
       CAST(year(d) AS INTEGER) AS calendar_year, CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter
FROM (SELECT *, coalesce(first_registration_date, make_date(year, 1, 1)) AS d FROM ({CLEAN_REGISTRATIONS_SQL}))
"""


# Clean offers with their capture and landing times.
TIMED_CLEAN_OFFERS_SQL = f"""
SELECT * FROM ({_offer_values_sql(("scraped_at", "landed_at"))})
WHERE brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL AND fuel_type IS NOT NULL AND voivodeship IS NOT NULL
  AND price_in_pln > 0 AND year BETWEEN 1950 AND year(current_date)
"""

# Clean offers per capture day and brand: kept rows, their mean price, and rows that
# landed more than seven days after capture.
DAILY_OFFER_COUNTS_SQL = f"""
WITH o AS (SELECT *, landed_at > scraped_at + INTERVAL 7 DAYS AS late FROM ({TIMED_CLEAN_OFFERS_SQL}))
SELECT CAST(scraped_at AS DATE) AS day, brand, count(*) FILTER (WHERE NOT late) AS offers_count,
       CASE WHEN count(*) FILTER (WHERE NOT late) = 0 THEN NULL ELSE
            CAST(CAST((2 * sum(CAST(price_in_pln * 100 AS HUGEINT)) FILTER (WHERE NOT late) + count(*) FILTER (WHERE NOT late))
                      // (2 * count(*) FILTER (WHERE NOT late)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2)) END AS mean_price,
       count(*) FILTER (WHERE late) AS late_rows
FROM o GROUP BY ALL
"""
