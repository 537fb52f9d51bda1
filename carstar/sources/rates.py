"""Landed exchange-rate documents to one rate per currency code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carstar.functions.dates import parse_date
from carstar.functions.numbers import RATE_TYPE

# ``mid`` is read as an exact decimal so that rounding to four places works on the
# number as written, not on its binary approximation.
_RATE_DOC_SCHEMA = T.StructType(
    [
        T.StructField(
            "rates",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("effectiveDate", T.StringType()),
                        T.StructField("mid", T.DecimalType(38, 18)),
                    ]
                )
            ),
        ),
        T.StructField("_corrupt", T.StringType()),
    ]
)

CURRENCY_CODE = r"^[A-Z]{3}\z"


def normalize_code(c):
    """Request code with spaces trimmed and upper-cased."""
    return F.upper(F.trim(c))


def fx_rates_scan(rate_docs: DataFrame) -> DataFrame:
    """One row per currency code: the latest usable document's first rate.

    A document counts when its status is 200, the body parses, ``rates`` is not empty
    and its first ``mid`` is a number above 0. Only the requested code counts, and it
    must be three letters. The latest effective date wins, then the latest fetch, then
    the largest document id. ``rate`` is PLN per unit, rounded half up to four places.
    """
    doc = F.from_json(F.col("body"), _RATE_DOC_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"})
    first = F.try_element_at(doc["rates"], F.lit(1))
    code = normalize_code(F.col("code"))
    rate = F.round(first["mid"], 4).try_cast(RATE_TYPE)
    mid = F.try_variant_get(F.try_parse_json("body"), "$.rates[0].mid", "variant")
    usable = (
        (F.col("http_status") == 200)
        & F.schema_of_variant(mid).rlike("^(BIGINT|DECIMAL|DOUBLE)")  # a number, not text that looks like one
        & doc.isNotNull()
        & doc["_corrupt"].isNull()
        & (first["mid"] > 0)
        & rate.isNotNull()
        & code.rlike(CURRENCY_CODE)
    )
    docs = rate_docs.select(
        code.alias("code"),
        rate.alias("rate"),
        parse_date(first["effectiveDate"]).alias("effective_date"),
        "fetched_at",
        "doc_id",
        F.coalesce(usable, F.lit(False)).alias("usable"),
    ).where("usable")
    latest = F.max(F.struct("effective_date", "fetched_at", "doc_id", "rate")).alias("latest")
    return docs.groupBy("code").agg(latest).select(
        "code", "latest.rate", "latest.effective_date", "latest.doc_id"
    )


# Reference SQL (DuckDB, over the landed ``rate_docs`` table): one latest usable rate per code.
LATEST_RATES_SQL = """
WITH docs AS (
    SELECT doc_id, fetched_at, upper(trim(code)) AS code,
           CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.rates') = 'ARRAY' AND json_array_length(body, '$.rates') > 0
                THEN json_extract(body, '$.rates[0]') END AS first_rate
    FROM rate_docs
),
rates AS (
    SELECT doc_id, fetched_at, code,
           CASE WHEN json_type(first_rate, '$.mid') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'INTEGER')
                THEN round(CAST(CAST(json_extract(first_rate, '$.mid') AS VARCHAR) AS DECIMAL(38, 18)), 4) END AS rate,
           TRY_CAST(json_extract_string(first_rate, '$.effectiveDate') AS DATE) AS effective_date
    FROM docs
    WHERE first_rate IS NOT NULL AND regexp_full_match(code, '[A-Z]{3}')
)
SELECT code, CAST(rate AS DECIMAL(10, 4)) AS rate, effective_date, doc_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY effective_date DESC NULLS LAST, fetched_at DESC, doc_id DESC) AS rn
    FROM rates WHERE rate > 0
) WHERE rn = 1
"""
