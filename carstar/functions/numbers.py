"""Number parsing and exact rounding as native Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carstar.functions.text import WHITESPACE_CHAR, _col

PRICE_TYPE = "decimal(12,2)"
RATE_TYPE = "decimal(10,4)"
WIDE_INT = "decimal(38,0)"


def parse_int(c) -> Column:
    """Integer from the first run of ASCII digits and white space.

    Signs, decimal parts and units are ignored: ``'133 760 km'`` is 133760,
    ``'1,598'`` is 1 and ``'-5'`` is 5. No digit, or a value beyond the int range,
    gives NULL.
    """
    c = _col(c)
    run = F.regexp_extract(c, r"(?U)([0-9][0-9\s\x1c-\x1f]*)", 1)
    digits = F.regexp_replace(run, WHITESPACE_CHAR, "")
    return F.nullif(digits, F.lit("")).try_cast("int")


def parse_price(c) -> Column:
    """Price text to ``decimal(12,2)``, reading the first separator as the decimal point.

    Keeps digits, commas and dots; commas become dots; dots after the first are
    dropped. The value is rounded half away from zero to two places. Half-up rounding
    at two places depends only on the third decimal digit, so three digits are kept
    before the cast and no earlier rounding can change the result. An empty result,
    a lone dot, or a value beyond ``decimal(12,2)`` gives NULL.
    """
    c = _col(c)
    kept = F.translate(F.regexp_replace(c, r"[^0-9,.]", ""), ",", ".")
    dot = F.instr(kept, ".")
    head = F.when(dot > 0, F.substring_index(kept, ".", 1)).otherwise(kept)
    rest = F.when(dot > 0, F.substr(kept, dot + 1)).otherwise(F.lit(""))
    tail = F.replace(rest, F.lit("."), F.lit(""))
    text = F.concat(
        F.when(head == "", F.lit("0")).otherwise(head),
        F.lit("."),
        F.rpad(F.substring(tail, 1, 3), 3, "0"),
    )
    rounded = F.round(text.try_cast("decimal(38,3)"), 2).try_cast(PRICE_TYPE)
    empty = (head == "") & (tail == "")
    return F.when(empty, F.lit(None).cast(PRICE_TYPE)).otherwise(rounded)


def wide(c) -> Column:
    """Exact integer view of a numeric column, wide enough for sums of products."""
    return _col(c).cast(WIDE_INT)


def cents(c) -> Column:
    """Integer cents of a ``decimal(…,2)`` amount."""
    return (_col(c) * 100).cast(WIDE_INT)


def half_up_div(num, den) -> Column:
    """``num / den`` rounded half away from zero to a whole number, computed exactly.

    Both operands must be integer-valued; the result is a ``bigint``, NULL when
    ``den`` is 0 or NULL. Decimal division in Spark keeps only six fractional digits
    on wide operands, which can tip a tie the wrong way; integral division cannot.
    """
    n = wide(num)
    d = wide(den)
    twice = n * 2
    shifted = F.when(n >= 0, twice + d).otherwise(twice - d)
    return F.when(d == 0, F.lit(None).cast("bigint")).otherwise(
        F.call_function("div", shifted, d * 2)
    )


def round_ratio(num, den, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    ``num`` and ``den`` must be integer-valued (counts, cents, summed products).
    Returns ``decimal(38, places)``; NULL when ``den`` is 0 or NULL.
    """
    scale = F.lit(10**places).cast(WIDE_INT)
    q = half_up_div(wide(num) * scale, den)
    return (wide(q) / scale).cast(f"decimal(38,{places})")


# White space as the number rules see it (Unicode white space), for reference SQL.
_SQL_WHITESPACE = r"[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"


def sql_int(col: str) -> str:
    """Integer of the first run of digits and white space, as DuckDB SQL."""
    return _sql_int(col)


def _sql_int(col: str) -> str:
    run = f"regexp_extract({col}, '[0-9][0-9{_SQL_WHITESPACE[1:-1]}]*')"
    return f"TRY_CAST(NULLIF(regexp_replace({run}, '{_SQL_WHITESPACE}', '', 'g'), '') AS INTEGER)"


# Reference SQL (DuckDB, over the landed ``listings`` table): integers of the number fields.
LISTING_INTEGERS_SQL = f"""
SELECT source_file, line_no,
       {_sql_int('mileage')} AS mileage,
       {_sql_int('engine_capacity')} AS engine_capacity,
       {_sql_int('year')} AS year
FROM listings
"""

# Reference SQL (DuckDB, over ``listings``): prices in PLN. Half-up rounding to cents
# depends only on the third decimal, so the fraction is cut to three digits before the cast.
LISTING_PRICES_SQL = """
WITH kept AS (
    SELECT source_file, line_no, price_in_pln AS raw,
           replace(regexp_replace(price_in_pln, '[^0-9,.]', '', 'g'), ',', '.') AS k
    FROM listings
),
split AS (
    SELECT *, CASE WHEN strpos(k, '.') > 0 THEN split_part(k, '.', 1) ELSE k END AS head,
              CASE WHEN strpos(k, '.') > 0 THEN replace(substr(k, strpos(k, '.') + 1), '.', '') ELSE '' END AS tail
    FROM kept
)
SELECT source_file, line_no,
       CASE WHEN raw IS NULL OR (head = '' AND tail = '') THEN NULL
            ELSE TRY_CAST(round(TRY_CAST(CASE WHEN head = '' THEN '0' ELSE head END || '.' || rpad(substr(tail, 1, 3), 3, '0')
                                       AS DECIMAL(38, 3)), 2) AS DECIMAL(12, 2)) END AS price_in_pln
FROM split
"""
