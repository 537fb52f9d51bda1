"""Constraint checks over staging, dimensions and facts.

Parquet enforces no constraints, so a load checks them itself before it publishes.
All rules of one table are counted in one aggregate pass (uniqueness as rows minus
distinct keys); the reference rules of a fact are one pass over the fact left-joined to
each dimension's keys. Every rule reports a row, with 0 when nothing violates it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carstar.operators.star import DIMENSIONS, FACT_KEYS, FACT_OFFERS_KEY, FACT_REGISTRATIONS_KEY

# Maximum text lengths of the warehouse columns, in characters.
MAX_LENGTH = {
    "brand": 100,
    "model": 150,
    "gearbox": 50,
    "fuel_type": 50,
    "city": 100,
    "voivodeship": 100,
    "source": 50,
}

# Decimal columns and the (precision, scale) they must fit.
PRECISION = {
    "price_in_pln": (12, 2),
    "price_in_eur": (12, 2),
    "price_in_usd": (12, 2),
    "avg_price_pln": (12, 2),
    "exchange_rate_eur": (10, 4),
    "exchange_rate_usd": (10, 4),
}

STAGING_NOT_NULL = ("brand", "model", "source", "extracted_at")

KEY_TO_DIMENSION = {key: name for name, (_, key) in DIMENSIONS.items()}


def _fits(c, precision: int, scale: int):
    """Whether a number fits ``decimal(precision, scale)`` without rounding."""
    bound = F.lit(10 ** (precision - scale)).cast("decimal(38,0)")
    exact = c.cast("decimal(38,10)") == F.round(c.cast("decimal(38,10)"), scale)
    return (F.abs(c.cast("decimal(38,10)")) < bound) & exact


def _row_checks(df: DataFrame, not_null) -> list[tuple[str, Column]]:
    checks = []
    for c in not_null:
        if c in df.columns:
            checks.append((f"not_null:{c}", F.count_if(F.col(c).isNull())))
    for c, n in MAX_LENGTH.items():
        if c in df.columns:
            checks.append((f"max_length:{c}", F.count_if(F.char_length(c) > n)))
    for c, (p, s) in PRECISION.items():
        if c in df.columns:
            checks.append((f"precision:{c}", F.count_if(F.col(c).isNotNull() & ~_fits(F.col(c), p, s))))
    return checks


def _unique_check(rule: str, cols) -> tuple[str, Column]:
    """Rows beyond the first per key. Distinct structs compare NULLs as equal, as GROUP BY does."""
    return rule, F.count(F.lit(1)) - F.count_distinct(F.struct(*cols))


def _table_rules(table: str, df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """All of a table's rules in one aggregate pass, one output row per rule."""
    counts = df.agg(*[expr.alias(f"v{i}") for i, (_, expr) in enumerate(checks)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.coalesce(F.col(f"v{i}"), F.lit(0)).cast("bigint").alias("violations"))
        for i, (rule, _) in enumerate(checks)
    ]))
    return counts.select(stack.alias("r")).select(F.lit(table).alias("table_name"), "r.rule", "r.violations")


def _reference_rules(table: str, fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows without a matching dimension row, for each dimension key, in one pass."""
    keyed = fact
    checks = []
    for key, dim in dims.items():
        marker = f"_has_{key}"
        keyed = keyed.join(dim.select(key).distinct().withColumn(marker, F.lit(True)), key, "left")
        checks.append((f"reference:{key}", F.count_if(F.col(marker).isNull())))
    return _table_rules(table, keyed, checks)


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per (table, rule) over whichever warehouse tables are given."""
    parts = []
    for name in ("stg_offers", "stg_registrations"):
        if name in tables:
            checks = _row_checks(tables[name], STAGING_NOT_NULL)
            if checks:
                parts.append(_table_rules(name, tables[name], checks))
    for name, (cols, key) in DIMENSIONS.items():
        if name not in tables:
            continue
        dim = tables[name]
        not_null = [c for c in (*cols, key) if c != "engine_capacity"]
        checks = _row_checks(dim, not_null)
        checks.append(_unique_check("unique:natural_key", cols))
        checks.append(_unique_check(f"unique:{key}", [key]))
        parts.append(_table_rules(name, dim, checks))
    cell_keys = {"fact_offers": FACT_OFFERS_KEY, "fact_registrations": FACT_REGISTRATIONS_KEY}
    for name, keys in FACT_KEYS.items():
        if name not in tables:
            continue
        fact = tables[name]
        checks = _row_checks(fact, ())
        if all(c in fact.columns for c in cell_keys[name]):
            checks.append(_unique_check("unique:cell_key", cell_keys[name]))
        if checks:
            parts.append(_table_rules(name, fact, checks))
        dims = {key: tables[KEY_TO_DIMENSION[key]] for key in keys
                if KEY_TO_DIMENSION[key] in tables and key in fact.columns}
        if dims:
            parts.append(_reference_rules(name, fact, dims))
    return reduce(DataFrame.unionByName, parts)


def total_violations(report: DataFrame) -> int:
    """Sum of all violation counts (one small aggregate)."""
    row = report.agg(F.sum("violations")).first()
    return int(row[0] or 0)
