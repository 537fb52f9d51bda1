"""Accounts for landed offers that never reach the offer fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carstar.operators.cleanse import MIN_YEAR, OFFER_COLUMNS, REQUIRED, clean_offer_values, default_as_of_year


def _reasons(*named: tuple[str, Column]) -> Column:
    """The names of the conditions that hold, in order."""
    return F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in named]))


def offer_losses(listings: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """One row per lost listing: where it was lost, every reason there, and its fields as landed (``raw``).

    ``stage`` is ``cleansing`` for rows that cleansing drops, and ``fact`` for clean offers that no
    fact cell can hold. Each row is judged by itself, so nothing is shuffled.
    """
    top = default_as_of_year() if as_of_year is None else as_of_year
    raw = listings.withColumn("raw", F.struct(*OFFER_COLUMNS))
    values = clean_offer_values(raw, carry=("raw",))
    brand, price, year = F.col("brand"), F.col("price_in_pln"), F.col("year")
    cleansing = _reasons(
        *[(f"{column}_missing", F.col(column).isNull()) for column in REQUIRED],
        ("price_not_positive", price.isNull() | (price <= 0)),
        ("year_out_of_range", year.isNotNull() & ~year.between(MIN_YEAR, top)),
    )
    fact = _reasons(("gearbox_missing", F.col("gearbox").isNull()), ("brand_edge_space", brand != F.trim(brand)))
    judged = values.select("source_file", "line_no", "raw", cleansing.alias("cleansing"), fact.alias("fact"))
    dropped = F.size("cleansing") > 0
    return judged.where(dropped | (F.size("fact") > 0)).select(
        "source_file", "line_no",
        F.when(dropped, F.lit("cleansing")).otherwise(F.lit("fact")).alias("stage"),
        F.when(dropped, F.col("cleansing")).otherwise(F.col("fact")).alias("reasons"),
        "raw",
    )
