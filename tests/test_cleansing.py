"""Cleansing rules: table-driven cases and comparisons with plain-Python statements of the rules."""

from __future__ import annotations

import itertools
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carstar.functions import dates, numbers, text

# -- plain-Python statements of the rules, used as references -------------------

HINTS = set("ĹĂÅâÃÂ")


def py_repair(v):
    if v is None or not (set(v) & HINTS) or any(ord(ch) > 0xFF for ch in v):
        return v
    try:
        return v.encode("latin-1").decode("utf-8")
    except UnicodeDecodeError:
        return v


def py_title(v):
    out = []
    for is_letter, group in itertools.groupby(v, key=str.isalpha):
        run = "".join(group)
        out.append(run[0].upper() + run[1:].lower() if is_letter else run)
    return "".join(out)


def py_normalize(v, keep_case=False):
    if v is None:
        return None
    v = py_repair(v)
    v = " ".join(v.split())
    if v == "":
        return None
    return v if keep_case else py_title(v)


def py_int(v):
    if v is None:
        return None
    m = re.search(r"[0-9][0-9\s]*", v)
    if not m:
        return None
    n = int("".join(ch for ch in m.group(0) if ch.isdigit()))
    return n if n <= 2**31 - 1 else None


def py_price(v):
    if v is None:
        return None
    kept = re.sub(r"[^0-9,.]", "", v).replace(",", ".")
    if "." in kept:
        head, rest = kept.split(".", 1)
        kept = head + "." + rest.replace(".", "")
    if kept in ("", "."):
        return None
    try:
        d = Decimal(kept).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if d < Decimal("1e10") else None


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr("v").alias("r")).first()["r"]


def _many(spark, expr, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["r"] for r in df.select("i", expr("v").alias("r")).orderBy("i").collect()]


# -- table-driven cases --------------------------------------------------------

@pytest.mark.parametrize("raw, expected", [
    ("KrakÃ³w", "Kraków"),
    ("WrocÅ\x82aw", "Wrocław"),
    ("WrocĹ‚aw", "WrocĹ‚aw"),
    ("Château", "Château"),
    ("DÄ\x99bica", "DÄ\x99bica"),
    (None, None),
])
def test_repair_mojibake(spark, raw, expected):
    assert _one(spark, text.repair_mojibake, raw) == expected


@pytest.mark.parametrize("raw, keep, expected", [
    ("benzyna+LPG", False, "Benzyna+Lpg"),
    ("4x4 a4b", False, "4X4 A4B"),
    ("\xa0a\xa0 b\t", False, "A B"),
    ("\t", False, None),
    ("", False, None),
    ("  Sterno  Sedan ", True, "Sterno Sedan"),
    ("x\x1cy", True, "x y"),
    (None, False, None),
])
def test_normalize_text(spark, raw, keep, expected):
    assert _one(spark, lambda c: text.normalize_text(c, keep_case=keep), raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("mercedes-benz", "Mercedes Benz"),
    ("-koral", " Koral"),
    ("meridan- lux", "Meridan  Lux"),
    ("\xa0Halvo", "Halvo"),
    ("  ", None),
])
def test_normalize_brand(spark, raw, expected):
    assert _one(spark, text.normalize_brand, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("133 760 km", 133760), ("1 998 cm3", 1998), ("1998.0", 1998), ("1,598", 1), ("-5", 5),
    ("rok 2015", 2015), ("brak", None), ("nan", None), ("99999999999", None), (None, None), ("2147483647", 2147483647),
])
def test_parse_int(spark, raw, expected):
    assert _one(spark, numbers.parse_int, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("45 900 PLN", "45900.00"), ("45900,50", "45900.50"), ("1.234,56", "1.23"), ("12 500 zł.", "12500.00"),
    ("-100", "100.00"), ("abc", None), ("do negocjacji", None), (".", None), ("0", "0.00"),
    ("1.005", "1.01"), ("1.0049", "1.00"), ("123456789012", None), ("9999999999.994", "9999999999.99"),
    ("9999999999.995", None), (None, None),
])
def test_parse_price(spark, raw, expected):
    got = _one(spark, numbers.parse_price, raw)
    assert got == (None if expected is None else Decimal(expected))


@pytest.mark.parametrize("raw, expected", [
    ("2025-03-15", "2025-03-15"), ("2025-03-15T10:20:30", "2025-03-15"), ("2025-03-15 08:00", "2025-03-15"),
    ("15.03.2025", "2025-03-15"), ("20250315", "2025-03-15"), (" 2025-03-15 ", "2025-03-15"),
    ("2025-02-30", None), ("2025-3-5", None), ("", None), ("n/a", None), (None, None),
])
def test_parse_date(spark, raw, expected):
    got = _one(spark, dates.parse_date, raw)
    assert (None if got is None else got.isoformat()) == expected


# -- properties against the plain-Python rules -----------------------------------

TEXT = st.lists(
    st.sampled_from(list("abcXYZąćęłńóśźżĄŁŚ 09+-.,\t\xa0") + ["Ã³", "Å\x82", "Ĺ"]),
    max_size=12,
).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_normalize_matches_python(spark, values):
    assert _many(spark, text.normalize_text, values) == [py_normalize(v) for v in values]
    assert _many(spark, lambda c: text.normalize_text(c, keep_case=True), values) == \
        [py_normalize(v, keep_case=True) for v in values]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("0123456789 ,.-kmPLNzł\xa0")), max_size=16), min_size=1, max_size=40))
def test_numbers_match_python(spark, values):
    assert _many(spark, numbers.parse_int, values) == [py_int(v) for v in values]
    assert _many(spark, numbers.parse_price, values) == [py_price(v) for v in values]


def test_normalize_is_idempotent_on_listings(spark, data_dir):
    from carstar.sources.tables import read_table

    listings = read_table(spark, data_dir, "listings")
    once = listings.select(text.normalize_text("city", keep_case=True).alias("c"))
    twice = once.select(text.normalize_text("c", keep_case=True).alias("c2"), "c")
    assert twice.where("NOT (c <=> c2)").count() == 0


def test_cleansing_matches_python_on_odd_rows(spark, odd_dir):
    """Every value rule on the odd sample (NULLs, repeats, dirty text) against Python."""
    from carstar.operators.cleanse import clean_offer_values
    from carstar.sources.tables import read_table

    raw = read_table(spark, odd_dir, "listings").orderBy("source_file", "line_no")
    cleaned = clean_offer_values(raw).orderBy("source_file", "line_no").collect()
    originals = raw.collect()
    assert len(cleaned) == len(originals)
    for o, c in zip(originals, cleaned):
        assert c.brand == (None if py_normalize(o.brand) is None else py_normalize(o.brand).replace("-", " "))
        assert c.model == py_normalize(o.model, keep_case=True)
        assert c.city == py_normalize(o.city, keep_case=True)
        assert c.gearbox == py_normalize(o.gearbox)
        assert c.fuel_type == py_normalize(o.fuel_type)
        assert c.voivodeship == py_normalize(o.voivodeship)
        assert c.price_in_pln == py_price(o.price_in_pln)
        assert (c.mileage, c.engine_capacity, c.year) == (py_int(o.mileage), py_int(o.engine_capacity), py_int(o.year))
