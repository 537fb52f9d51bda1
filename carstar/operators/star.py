"""Dimensional load: five shared dimensions, surrogate keys, two aggregate facts.

Facts are aggregated to cells of natural labels. A surrogate key is a hash of the labels, so
a cell's keys follow from the cell itself and no dimension is joined to find them. Dimensions
hold trimmed labels only: a cell with a blank label, or one with an edge space, is in no
dimension and is left out of the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carstar.functions.dates import calendar_date
from carstar.functions.numbers import PRICE_TYPE, cents, half_up_div, round_ratio, wide

# Natural keys of each dimension, in table order, and the name of its surrogate key.
DIMENSIONS = {
    "dim_time": (("calendar_year", "month", "quarter"), "time_key"),
    "dim_location": (("city", "voivodeship"), "location_key"),
    "dim_vehicle": (("brand", "model", "year", "engine_capacity"), "vehicle_key"),
    "dim_fuel": (("fuel_type",), "fuel_key"),
    "dim_gearbox": (("gearbox",), "gearbox_key"),
}

FACT_OFFERS_KEY = ("year", "city", "voivodeship", "brand", "model", "engine_capacity", "fuel_type", "gearbox")
FACT_OFFERS_COLUMNS = FACT_OFFERS_KEY + ("avg_price_pln", "avg_mileage", "avg_engine_capacity", "offers_count")
FACT_REGISTRATIONS_KEY = (
    "calendar_year", "month", "quarter", "voivodeship", "brand", "model", "year", "engine_capacity", "fuel_type",
)
FACT_REGISTRATIONS_COLUMNS = FACT_REGISTRATIONS_KEY + ("registrations_count",)
FACT_KEYS = {
    "fact_offers": ("time_key", "location_key", "vehicle_key", "fuel_key", "gearbox_key"),
    "fact_registrations": ("time_key", "location_key", "vehicle_key", "fuel_key"),
}


def natural_key_json(cols) -> Column:
    """The natural key as compact JSON with explicit nulls, in column order."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def surrogate_key(dimension: str, cols) -> Column:
    """A stable 64-bit key from the dimension name and its natural key.

    The JSON text keeps NULLs and field positions, so ``(1, NULL)`` and ``(NULL, 1)``
    differ; a hash collision would show up in the uniqueness rule of the constraint check.
    """
    return F.xxhash64(F.lit(dimension), natural_key_json(cols))


def with_surrogate_key(dim: DataFrame, dimension: str) -> DataFrame:
    cols, key = DIMENSIONS[dimension]
    return dim.select(*cols, surrogate_key(dimension, cols).alias(key))


def _blank(c: Column) -> Column:
    return F.coalesce(F.trim(c), F.lit("")) == ""


def offer_labels(offers: DataFrame, dimension: str, keep=()) -> DataFrame:
    """The natural keys that ``offers`` bring to a dimension, one per row, beside the columns to ``keep``."""
    city, one = F.coalesce(F.trim("city"), F.lit("")), F.lit(1)
    known, labels = {
        "dim_time": (F.col("year").isNotNull(), (F.col("year"), one, one)),
        "dim_location": (~_blank(F.col("voivodeship")), (city, F.trim("voivodeship"))),
        "dim_vehicle": (
            F.col("brand").isNotNull() & F.col("model").isNotNull() & F.col("year").isNotNull(),
            (F.trim("brand"), F.trim("model"), F.col("year"), F.col("engine_capacity")),
        ),
        "dim_fuel": (~_blank(F.col("fuel_type")), (F.trim("fuel_type"),)),
        "dim_gearbox": (~_blank(F.col("gearbox")), (F.trim("gearbox"),)),
    }[dimension]
    names = DIMENSIONS[dimension][0]
    return offers.where(known).select(*keep, *[label.alias(name) for label, name in zip(labels, names, strict=True)])


def dim_time(stg_offers: DataFrame, stg_registrations: DataFrame) -> DataFrame:
    """Production years of offers as (year, 1, 1) and calendar parts of registrations."""
    d = calendar_date("first_registration_date", "year")
    regs = stg_registrations.select(
        F.year(d).alias("calendar_year"), F.month(d).alias("month"), F.quarter(d).alias("quarter")
    ).where(F.col("calendar_year").isNotNull())
    return with_surrogate_key(offer_labels(stg_offers, "dim_time").unionByName(regs).distinct(), "dim_time")


def dim_location(stg_offers: DataFrame, stg_registrations: DataFrame) -> DataFrame:
    """Trimmed (city, province) pairs; registrations and offers without a city get ''."""
    regs = offer_labels(stg_registrations.withColumn("city", F.lit("")), "dim_location")
    return with_surrogate_key(offer_labels(stg_offers, "dim_location").unionByName(regs).distinct(), "dim_location")


def dim_fuel(stg_offers: DataFrame, stg_registrations: DataFrame) -> DataFrame:
    """Distinct trimmed non-blank fuel types of both sides."""
    parts = [offer_labels(df, "dim_fuel") for df in (stg_offers, stg_registrations)]
    return with_surrogate_key(parts[0].unionByName(parts[1]).distinct(), "dim_fuel")


def dim_gearbox(stg_offers: DataFrame) -> DataFrame:
    """Distinct trimmed non-blank gearboxes of offers."""
    return with_surrogate_key(offer_labels(stg_offers, "dim_gearbox").distinct(), "dim_gearbox")


def dim_vehicle(stg_offers: DataFrame, stg_registrations: DataFrame) -> DataFrame:
    """Distinct (brand, model, year, capacity); a NULL capacity is one value, not many."""
    parts = [offer_labels(df, "dim_vehicle") for df in (stg_offers, stg_registrations)]
    return with_surrogate_key(parts[0].unionByName(parts[1]).distinct(), "dim_vehicle")


def build_dimensions(stg_offers: DataFrame, stg_registrations: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_time": dim_time(stg_offers, stg_registrations),
        "dim_location": dim_location(stg_offers, stg_registrations),
        "dim_vehicle": dim_vehicle(stg_offers, stg_registrations),
        "dim_fuel": dim_fuel(stg_offers, stg_registrations),
        "dim_gearbox": dim_gearbox(stg_offers),
    }


def surrogate_keys(dims: dict[str, DataFrame]) -> DataFrame:
    """Every dimension row as (dimension, natural key JSON, surrogate key)."""
    parts = []
    for name, (cols, key) in DIMENSIONS.items():
        parts.append(
            dims[name].select(
                F.lit(name).alias("dimension"),
                natural_key_json(cols).alias("natural_key"),
                F.col(key).alias("surrogate_key"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _in_dimensions(*labels: str) -> Column:
    """Whether the dimensions hold a cell's labels: filled, and without spaces at the edges."""
    return reduce(lambda a, b: a & b, [~_blank(F.col(c)) & (F.col(c) == F.trim(c)) for c in labels])


def _cell_key(dimension: str, **labels: Column) -> Column:
    """The surrogate key of the dimension row with these natural labels; the cell's own by default."""
    cols, key = DIMENSIONS[dimension]
    return surrogate_key(dimension, [labels.get(c, F.col(c)).alias(c) for c in cols]).alias(key)


def offer_cells(stg_offers: DataFrame, extra_keys=()) -> DataFrame:
    """Offers aggregated per cell of natural labels, with exact sums for the means.

    ``extra_keys`` split cells further (for example by load batch). Partial
    aggregation runs before the shuffle, so a hot cell costs one row per partition.
    """
    o = stg_offers.select(
        *extra_keys,
        "year",
        F.coalesce(F.col("city"), F.lit("")).alias("city"),
        "voivodeship", "brand", "model", "engine_capacity", "fuel_type", "gearbox",
        "price_in_pln", "mileage",
    )
    return o.groupBy(*extra_keys, *FACT_OFFERS_KEY).agg(
        F.sum(cents("price_in_pln")).alias("_price_cents"),
        F.count("price_in_pln").alias("_price_n"),
        F.sum(wide("mileage")).alias("_mileage_sum"),
        F.count("mileage").alias("_mileage_n"),
        F.sum(wide("engine_capacity")).alias("_capacity_sum"),
        F.count("engine_capacity").alias("_capacity_n"),
        F.count(F.lit(1)).alias("offers_count"),
    )


def fact_offers(cells: DataFrame, extra_keys=()) -> DataFrame:
    """The offer fact from :func:`offer_cells`: rounded means, a count and the surrogate keys.

    Offers without a gearbox, or with a label that has an edge space, are left out.
    """
    known = _in_dimensions("voivodeship", "brand", "model", "fuel_type", "gearbox")
    return cells.where(known & F.col("year").isNotNull() & (F.col("city") == F.trim("city"))).select(
        *extra_keys,
        *FACT_OFFERS_KEY,
        round_ratio(F.col("_price_cents"), F.col("_price_n") * 100, 2).cast(PRICE_TYPE).alias("avg_price_pln"),
        half_up_div(F.col("_mileage_sum"), F.col("_mileage_n")).cast("int").alias("avg_mileage"),
        half_up_div(F.col("_capacity_sum"), F.col("_capacity_n")).cast("int").alias("avg_engine_capacity"),
        F.col("offers_count").cast("bigint"),
        _cell_key("dim_time", calendar_year=F.col("year"), month=F.lit(1), quarter=F.lit(1)),
        *[_cell_key(d) for d in ("dim_location", "dim_vehicle", "dim_fuel", "dim_gearbox")],
    )


def fact_registrations(stg_registrations: DataFrame) -> DataFrame:
    """Registration counts per cell of calendar time, province, vehicle and fuel."""
    d = calendar_date("first_registration_date", "year")
    r = stg_registrations.select(
        F.year(d).alias("calendar_year"), F.month(d).alias("month"), F.quarter(d).alias("quarter"),
        "voivodeship", "brand", "model", "year", "engine_capacity", "fuel_type",
    )
    cells = r.groupBy(*FACT_REGISTRATIONS_KEY).agg(F.count(F.lit(1)).alias("registrations_count"))
    known = _in_dimensions("voivodeship", "brand", "model", "fuel_type")
    return cells.where(known & F.col("calendar_year").isNotNull() & F.col("year").isNotNull()).select(
        *FACT_REGISTRATIONS_KEY,
        F.col("registrations_count").cast("bigint"),
        _cell_key("dim_time"),
        _cell_key("dim_location", city=F.lit("")),
        _cell_key("dim_vehicle"),
        _cell_key("dim_fuel"),
    )


def null_safe_anti_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Rows of ``left`` whose key has no null-safe match in ``right``.

    The right side is renamed first, so both sides may come from the same source.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(r, cond, "left_anti")


def fact_upsert(existing: DataFrame, new: DataFrame, keys=FACT_OFFERS_KEY) -> DataFrame:
    """Cells of ``new`` replace the same cells of ``existing``; other cells stay.

    Keys compare null-safely. Measures are replaced, never added, so applying the same
    batch twice equals applying it once.
    """
    kept = null_safe_anti_join(existing, new, keys)
    return new.unionByName(kept.select(*new.columns))


def dim_insert_missing(existing: DataFrame, candidates: DataFrame, dimension: str = "dim_vehicle") -> DataFrame:
    """Add unseen natural keys to a dimension; existing rows and keys stay as they are."""
    cols, key = DIMENSIONS[dimension]
    new = null_safe_anti_join(candidates.select(*cols).distinct(), existing, cols)
    return existing.select(*cols, key, F.lit(False).alias("is_new")).unionByName(
        new.select(*cols, surrogate_key(dimension, cols).alias(key), F.lit(True).alias("is_new"))
    )



# -- reference SQL (DuckDB, over the landed tables): the star schema's facts ------------

def _star_sql() -> tuple[str, str, str]:
    from carstar.operators.cleanse import CLEAN_OFFERS_SQL, CLEAN_REGISTRATIONS_SQL

    def mean(col: str) -> str:
        n = f"count({col})"
        return f"CAST(CASE WHEN {n} > 0 THEN (2 * sum(CAST({col} AS HUGEINT)) + {n}) // (2 * {n}) END AS INTEGER)"

    def tidy(*labels: str) -> str:
        return " AND ".join(f"{c} = nullif(trim({c}), '')" for c in labels)

    offers = f"""
SELECT year, coalesce(city, '') AS city, voivodeship, brand, model, engine_capacity, fuel_type, gearbox,
       CAST(CAST((2 * sum(CAST(price_in_pln * 100 AS HUGEINT)) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01
            AS DECIMAL(12, 2)) AS avg_price_pln,
       {mean('mileage')} AS avg_mileage, {mean('engine_capacity')} AS avg_engine_capacity, count(*) AS offers_count
FROM ({CLEAN_OFFERS_SQL})
WHERE {tidy('brand', 'model', 'voivodeship', 'fuel_type', 'gearbox')} AND coalesce(city, '') = trim(coalesce(city, ''))
GROUP BY ALL
"""
    registrations = f"""
SELECT CAST(year(day) AS INTEGER) AS calendar_year, CAST(month(day) AS INTEGER) AS month, CAST(quarter(day) AS INTEGER) AS quarter,
       voivodeship, brand, model, year, engine_capacity, fuel_type, count(*) AS registrations_count
FROM (SELECT *, coalesce(first_registration_date, make_date(year, 1, 1)) AS day FROM ({CLEAN_REGISTRATIONS_SQL}))
WHERE {tidy('brand', 'model', 'voivodeship', 'fuel_type')} AND day IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
"""
    kinds = {
        "dim_time": ("year(day), month(day), quarter(day)", "day IS NOT NULL"),
        "dim_location": ("city, province", "province <> ''"),
        "dim_vehicle": ("brand, model, year, engine_capacity", "brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL"),
        "dim_fuel": ("fuel", "fuel <> ''"),
        "dim_gearbox": ("gearbox", "gearbox <> ''"),
    }
    counts = f"""
WITH o AS ({CLEAN_OFFERS_SQL}), r AS ({CLEAN_REGISTRATIONS_SQL}),
labels AS (
    SELECT make_date(year, 1, 1) AS day, coalesce(trim(city), '') AS city, trim(voivodeship) AS province, trim(brand) AS brand,
           trim(model) AS model, year, engine_capacity, trim(fuel_type) AS fuel, trim(gearbox) AS gearbox
    FROM o
    UNION ALL
    SELECT coalesce(first_registration_date, make_date(year, 1, 1)), '', trim(voivodeship), trim(brand),
           trim(model), year, engine_capacity, trim(fuel_type), NULL
    FROM r
)
""" + "\nUNION ALL ".join(
        [f"SELECT '{name}' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT {labels} FROM labels WHERE {known})" for name, (labels, known) in kinds.items()]
        + [f"SELECT '{name}', count(*) FROM ({source})" for name, source in (("fact_offers", offers), ("fact_registrations", registrations))]
        + ["SELECT 'stg_offers', count(*) FROM o", "SELECT 'stg_registrations', count(*) FROM r"]
    )
    return offers, registrations, counts


# The offer fact, the registration fact, and the row counts of every table a default load
# publishes, from the cleaned landed tables. A row belongs to a fact when all its labels are
# filled and trimmed, because then the dimensions hold them.
FACT_OFFERS_SQL, FACT_REGISTRATIONS_SQL, STAR_TABLE_COUNTS_SQL = _star_sql()
