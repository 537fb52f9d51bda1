"""Date parsing and calendar parts as native Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carstar.functions.text import _col

# Accepted date spellings: ISO date, ISO date with a time of day, day.month.year,
# and compact year-month-day.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}.*$"
DOTTED_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
COMPACT_DATE = r"^[0-9]{8}$"


def parse_date(c) -> Column:
    """Date from one of a fixed set of formats; anything else, or an impossible day, is NULL.

    Each value is parsed on its own, so the result never depends on other rows.
    """
    t = F.trim(_col(c))
    return F.coalesce(
        F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd")),
        F.when(t.rlike(ISO_DATE_TIME), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")),
        F.when(t.rlike(DOTTED_DATE), F.try_to_date(t, "dd.MM.yyyy")),
        F.when(t.rlike(COMPACT_DATE), F.try_to_date(t, "yyyyMMdd")),
    )


def calendar_date(first_registration_date, year) -> Column:
    """The registration date, or 1 January of the production year when it is missing."""
    return F.coalesce(_col(first_registration_date), F.make_date(_col(year), F.lit(1), F.lit(1)))


def sql_parse_date(col: str) -> str:
    """The accepted date spellings of a trimmed text column, as DuckDB SQL."""
    v = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({v} AS DATE) "
        f"WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}.*') "
        f"THEN TRY_CAST(substr({v}, 1, 10) AS DATE) "
        f"WHEN regexp_full_match({v}, '[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}') THEN CAST(try_strptime({v}, '%d.%m.%Y') AS DATE) "
        f"WHEN regexp_full_match({v}, '[0-9]{{8}}') THEN CAST(try_strptime({v}, '%Y%m%d') AS DATE) END"
    )
