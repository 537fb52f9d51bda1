"""Small hand-made inputs whose expected results are worked out by hand.

All rows are invented for the tests.
"""

from __future__ import annotations

import csv
import datetime
import io
import json

# Offers as one CSV file: repeated vehicles, units, case, a hyphenated brand,
# mojibake, no gearbox, a zero price, an old year and a missing brand.
OFFERS_CSV = """brand,model,price_in_pln,mileage,gearbox,engine_capacity,fuel_type,city,voivodeship,year
skoda,Octavia,40 000 PLN,100 000 km,manual,1 598 cm3,diesel,Wrocław,dolnoslaskie,2018
SKODA,Octavia,"50000,50",120 001 km,MANUAL,1598,Diesel,Wrocław,Dolnoslaskie,2018
skoda,Octavia,60000,,automatic,1598,diesel,,dolnoslaskie,2018
mercedes-benz,C 200,150000,30 000 km,automatic,1 991 cm3,benzyna+LPG,KrakÃ³w,malopolskie,2021
tesla,Model 3,200000,10000,automatic,,elektryczny,Wrocław,dolnoslaskie,2022
fiat,Panda,15000,90000,,1200,benzyna,Legnica,dolnoslaskie,2012
opel,Astra,0,1000,manual,1400,benzyna,Legnica,dolnoslaskie,2015
ford,T,90000,1000,manual,2900,benzyna,Legnica,dolnoslaskie,1925
,Golf,30000,1000,manual,1400,benzyna,Legnica,dolnoslaskie,2015
"""

# One registry page requested for province code 02: alias spellings, a float
# capacity, a missing year and an element that is not an object.
REGISTRY_PAGE = {
    "data": [
        {"attributes": {"marka": "SKODA", "model": "Octavia", "rok-produkcji": "2018", "rodzaj-paliwa": "DIESEL",
                        "pojemnosc-silnika": 1598.0, "data-pierwszej-rejestracji-w-kraju": "2023-03-15"}},
        {"attributes": {"marka": "", "brand": "skoda", "model": "Octavia", "year": 2018, "fuel_type": "diesel",
                        "engine_capacity": 1598, "voivodeship": "dolnoslaskie", "first_registration_date": "2023-07-01"}},
        {"attributes": {"marka": "TESLA", "model": "Model 3", "rok_produkcji": 2022, "rodzaj_paliwa": "ELEKTRYCZNY"}},
        {"attributes": {"marka": "TOYOTA", "model": "YARIS", "rok-produkcji": "2020", "rodzaj-paliwa": "BENZYNA",
                        "pojemnosc-silnika": 1490, "data-pierwszej-rejestracji": "2023-03-20"}},
        {"attributes": {"marka": "KIA", "model": "RIO", "rok-produkcji": None, "rodzaj-paliwa": "BENZYNA"}},
        7,
    ],
    "links": {"next": None},
}

# Province codes and names as the registry uses them.
PROVINCES = [
    ("02", "Dolnoslaskie"), ("04", "Kujawsko-pomorskie"), ("06", "Lubelskie"), ("08", "Lubuskie"),
    ("10", "Lodzkie"), ("12", "Malopolskie"), ("14", "Mazowieckie"), ("16", "Opolskie"),
    ("18", "Podkarpackie"), ("20", "Podlaskie"), ("22", "Pomorskie"), ("24", "Slaskie"),
    ("26", "Swietokrzyskie"), ("28", "Warminsko-mazurskie"), ("30", "Wielkopolskie"), ("32", "Zachodniopomorskie"),
]

LISTINGS_SCHEMA = (
    "source_file string, line_no int, scraped_at timestamp_ntz, landed_at timestamp_ntz, brand string, "
    "model string, price_in_pln string, mileage string, gearbox string, engine_capacity string, "
    "fuel_type string, city string, voivodeship string, year string, description string"
)
PAGES_SCHEMA = (
    "page_id bigint, crawl_id bigint, region_code string, date_from string, date_to string, page_no int, "
    "fetched_at timestamp_ntz, http_status int, body string"
)
RATE_DOCS_SCHEMA = "doc_id bigint, fetched_at timestamp_ntz, code string, http_status int, body string"

T0 = datetime.datetime(2024, 5, 1, 10, 0, 0)


def listings_rows(text: str = OFFERS_CSV, file_name: str = "offers_fixture.csv"):
    """Rows as the listings table lands them: every field as text, empty as NULL."""
    reader = csv.reader(io.StringIO(text))
    header = next(reader)
    rows = []
    for i, values in enumerate(reader, start=2):
        rec = dict(zip(header, [v if v != "" else None for v in values]))
        rows.append((file_name, i, T0, T0 + datetime.timedelta(hours=1), *[rec.get(c) for c in header], None))
    return rows


def rate_body(code: str, mid, day: str = "2024-05-01") -> str:
    return json.dumps({"table": "A", "currency": code.lower(), "code": code,
                       "rates": [{"no": "001/A/NBP/2024", "effectiveDate": day, "mid": mid}]})


def inputs(spark):
    """The fixture as the four landed tables a load reads."""
    from carstar.plans.load import Inputs

    listings = spark.createDataFrame(listings_rows(), LISTINGS_SCHEMA)
    pages = spark.createDataFrame(
        [(1, 1, "02", "20230301", "20230331", 1, T0, 200, json.dumps(REGISTRY_PAGE))], PAGES_SCHEMA
    )
    provinces = spark.createDataFrame(PROVINCES, "code string, name string")
    rate_docs = spark.createDataFrame(
        [(1, T0, "EUR", 200, rate_body("EUR", 4.2434)), (2, T0, "usd", 200, rate_body("USD", 3.6451))],
        RATE_DOCS_SCHEMA,
    )
    return Inputs(listings=listings, pages=pages, provinces=provinces, rate_docs=rate_docs)
