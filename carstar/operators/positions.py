"""Where an offer's price stands among comparable offers: same brand, model and year.

Offers are not sorted. They are counted per price first, so a popular model shrinks to its distinct
prices. Those are cut into bands of ``BAND_PLN``, and running totals go over the bands of a model and
over the prices of a band. Both are bounded, whatever the number of offers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carstar.functions.numbers import PRICE_TYPE, cents, round_ratio
from carstar.operators.cleanse import CLEAN_OFFERS_SQL
from carstar.operators.ranking import join_counted

PEERS = ("brand", "model", "year")
#: A band has at most a million prices, and there are at most a million bands.
BAND_PLN = 10_000


def price_table(offers: DataFrame) -> DataFrame:
    """Per peer group and price: its offers, the group's offers, how many are cheaper, and the mean price."""
    prices = offers.groupBy(*PEERS, "price_in_pln").agg(F.count("*").alias("same_price"))
    prices = prices.withColumn("band", F.floor(F.col("price_in_pln") / BAND_PLN).cast("long"))
    amount = F.sum(cents("price_in_pln") * F.col("same_price"))
    bands = prices.groupBy(*PEERS, "band").agg(F.sum("same_price").alias("offers"), amount.alias("amount"))
    peers = Window.partitionBy(*PEERS)
    earlier = (Window.unboundedPreceding, -1)

    def running(column: str, order: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window.orderBy(order).rowsBetween(*earlier)), F.lit(0))

    count = F.sum("offers").over(peers)
    bands = bands.select(
        *PEERS, "band", running("offers", "band", peers).alias("in_lower_bands"), count.alias("peer_count"),
        round_ratio(F.sum("amount").over(peers), count * 100, 2).cast(PRICE_TYPE).alias("mean_price"),
    )
    in_band = running("same_price", "price_in_pln", Window.partitionBy(*PEERS, "band"))
    return prices.withColumn("lower_in_band", in_band).join(bands, [*PEERS, "band"]).select(
        *PEERS, "price_in_pln", "same_price", "peer_count",
        (F.col("in_lower_bands") + F.col("lower_in_band")).alias("cheaper_count"), "mean_price",
    )


def offer_price_position(offers: DataFrame) -> DataFrame:
    """Every clean offer with the number of its peers, of cheaper ones, and their mean price.

    ``offers`` is read twice, so it should be a stored table. Repeated offers count and are
    returned each time.
    """
    placed = join_counted(offers, price_table(offers), [*PEERS, "price_in_pln"], "same_price")
    return placed.select("source_file", "line_no", *PEERS, "price_in_pln", "peer_count", "cheaper_count", "mean_price")


# Reference SQL (DuckDB, over ``listings``): every clean offer ranked among all its peers.
PRICE_POSITION_SQL = f"""
WITH o AS ({CLEAN_OFFERS_SQL})
SELECT source_file, line_no, brand, model, year, price_in_pln, count(*) OVER peers AS peer_count,
       rank() OVER (PARTITION BY brand, model, year ORDER BY price_in_pln) - 1 AS cheaper_count,
       CAST(CAST((2 * sum(CAST(price_in_pln * 100 AS HUGEINT)) OVER peers + count(*) OVER peers) // (2 * count(*) OVER peers)
                 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2)) AS mean_price
FROM o
WINDOW peers AS (PARTITION BY brand, model, year)
"""
