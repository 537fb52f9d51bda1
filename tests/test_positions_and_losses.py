"""Price positions, lost offers and skewed joins against plain Python."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from carstar.operators.cleanse import clean_offers
from carstar.operators.losses import offer_losses
from carstar.operators.positions import offer_price_position
from carstar.operators.ranking import join_counted
from carstar.operators.star import fact_offers, offer_cells
from tests import fixtures

OFFERS = "source_file string, line_no int, brand string, model string, year int, price_in_pln decimal(12,2)"


def plain_positions(offers):
    out = []
    for file, line, brand, model, year, price in offers:
        peers = [o[5] for o in offers if o[2:5] == (brand, model, year)]
        mean = (sum(peers) / len(peers)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        out.append((file, line, brand, model, year, price, len(peers), sum(p < price for p in peers), mean))
    return sorted(out)


def test_positions_equal_comparing_all_peers(spark):
    prices = ["10000", "9999.99", "10000.01", "5", "9999999999.99", "20000", "10000", "0.01"]
    offers = [("f", i, "B" if i % 3 else "b", "m", 2000 + i % 2, Decimal(prices[i * i % 8])) for i in range(60)]
    offers += offers[:7]
    found = offer_price_position(spark.createDataFrame(offers, OFFERS).repartition(3))
    assert sorted(map(tuple, found.collect())) == plain_positions(offers)


def test_positions_of_landed_offers(spark, data_dir):
    clean = clean_offers(spark.read.parquet(f"{data_dir}/listings.parquet"), 2027)
    offers = clean.select("source_file", "line_no", "brand", "model", "year", "price_in_pln").checkpoint()
    found = offer_price_position(offers)
    assert sorted(map(tuple, found.collect())) == plain_positions([tuple(r) for r in offers.collect()])


def test_hot_keys_are_dealt_over_parts(spark):
    rows = spark.range(1000).select((F.when(F.col("id") < 900, 0).otherwise(F.col("id"))).alias("k"), "id")
    table = rows.groupBy("k").agg(F.count("*").alias("n"))
    joined = join_counted(rows, table, ["k"], "n", rows_per_task=100)
    assert joined.count() == 1000 and joined.where("k = 0").agg(F.sum("n")).first()[0] == 900 * 900


def test_every_listing_is_lost_or_counted(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        listings = spark.read.parquet(f"{folder}/listings.parquet")
        stages = dict(offer_losses(listings, 2027).groupBy("stage").count().collect())
        clean = clean_offers(listings, 2027)
        counted = fact_offers(offer_cells(clean)).agg(F.sum("offers_count")).first()[0]
        assert stages["cleansing"] + clean.count() == listings.count()
        assert sum(stages.values()) + counted == listings.count()
        assert offer_losses(listings, 2027).where("size(reasons) = 0").count() == 0


def test_reasons_of_lost_offers(spark):
    text = """brand,model,price_in_pln,mileage,gearbox,engine_capacity,fuel_type,city,voivodeship,year
-opel,Astra,100,1,manual,1,diesel,x,y,2015
-opel,Astra,100,1,,1,diesel,x,y,2015
,,0,1,manual,1,,x,,1925
fiat,Panda,none,1,manual,1,diesel,x,y,none
"""
    lost = offer_losses(spark.createDataFrame(fixtures.listings_rows(text), fixtures.LISTINGS_SCHEMA), 2026).orderBy("line_no").collect()
    assert [(r["stage"], r["reasons"]) for r in lost] == [
        ("fact", ["brand_edge_space"]),
        ("fact", ["gearbox_missing", "brand_edge_space"]),
        ("cleansing", ["brand_missing", "model_missing", "fuel_type_missing", "voivodeship_missing", "price_not_positive", "year_out_of_range"]),
        ("cleansing", ["year_missing", "price_not_positive"]),
    ]
    assert lost[0]["raw"]["brand"] == "-opel" and Counter(r["stage"] for r in lost)["fact"] == 2
