"""The warehouse load: ingest, stage, export, rebuild the star, check, publish, log.

Each step is a lazy DataFrame plan ending in a write; only counts and a few
decisions (is the registry empty, did a crawl fail) come back to the driver. Every
run writes its own folders and publishes them only when the whole build has passed
the constraint check, so a failed run leaves the previous version current.
"""

from __future__ import annotations

import datetime
import traceback
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carstar.operators.cleanse import (
    REGISTRATION_COLUMNS,
    clean_offers,
    clean_registrations,
    default_as_of_year,
    expand_fallback_registrations,
    fill_region_from_code,
    filter_year_range,
)
from carstar.operators.currency import ENRICHED_COLUMNS, currency_enrich
from carstar.operators.quality import constraint_check, total_violations
from carstar.operators.star import build_dimensions, fact_offers, fact_registrations, offer_cells
from carstar.plans.runlog import COUNTERS, append_events, event_rows
from carstar.plans.storage import EXPORT, STAGING, WAREHOUSE, Store, new_run_id, now
from carstar.sources.rates import fx_rates_scan
from carstar.sources.registry import flatten_parsed, json_flatten_aliases, parsed_pages, stored_pages, walk
from carstar.sources.tables import read_table

MODES = ("strict", "lenient", "fallback_only", "available")

STG_OFFERS_COLUMNS = ENRICHED_COLUMNS + ("extracted_at",)
STG_REGISTRATIONS_COLUMNS = REGISTRATION_COLUMNS + ("source", "extracted_at")
WAREHOUSE_TABLES = (
    "dim_time", "dim_location", "dim_vehicle", "dim_fuel", "dim_gearbox", "fact_offers", "fact_registrations",
)


class FailoverError(RuntimeError):
    """The registry gave no usable rows and the mode does not allow a fallback."""


class ProvenanceError(RuntimeError):
    """Registry rows are required but none were chosen."""


class ConstraintError(RuntimeError):
    """The rebuilt warehouse violates its constraints and is not published."""


@dataclass
class Inputs:
    """The landed raw tables a load reads.

    ``offers`` and ``parsed`` hold clean offers and parsed pages that several loads share.
    """

    listings: DataFrame
    pages: DataFrame
    provinces: DataFrame
    rate_docs: DataFrame
    listings_scan: DataFrame | None = None
    settled_before: datetime.datetime | None = None
    offers: DataFrame | None = None
    parsed: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        return cls(
            listings=read_table(spark, data_dir, "listings", spread_out=True),
            pages=read_table(spark, data_dir, "registration_pages", spread_out=True),
            provinces=read_table(spark, data_dir, "province_codes"),
            rate_docs=read_table(spark, data_dir, "rate_docs"),
            listings_scan=read_table(spark, data_dir, "listings"),
        )

    def prepared(self, path: str, as_of_year: int) -> "Inputs":
        """These inputs with offers cleaned and pages parsed once, stored below ``path``.

        They serve loads of any moment whose own ``as_of_year`` is not later.
        """
        spark = self.listings.sparkSession
        tables = {
            "offers": clean_offers(self.listings, as_of_year, keys=(), carry=("landed_at",)),
            "parsed": parsed_pages(self.pages, carry=("fetched_at",)),
        }
        run_concurrently({
            name: (lambda df=df, name=name: df.write.mode("errorifexists").parquet(f"{path}/{name}"))
            for name, df in tables.items()
        })
        return replace(self, **{name: spark.read.parquet(f"{path}/{name}") for name in tables})

    def clean_offers(self, as_of_year: int) -> DataFrame:
        """Clean offers of the listings, from the shared ones if there are any."""
        if self.offers is None:
            return clean_offers(self.listings, as_of_year)
        return filter_year_range(self.offers, as_of_year)

    def landed_before(self, day: datetime.date, settled_before: datetime.date | None = None) -> "Inputs":
        """What had landed before a day began (UTC).

        Crawls first fetched before ``settled_before`` may be broken without failing the load.
        """
        start = F.lit(day).cast("timestamp_ntz")
        return Inputs(
            listings=self.listings.where(F.col("landed_at") < start),
            pages=self.pages.where(F.col("fetched_at") < start),
            provinces=self.provinces,
            rate_docs=self.rate_docs.where(F.col("fetched_at") < start),
            listings_scan=None if self.listings_scan is None else self.listings_scan.where(F.col("landed_at") < start),
            settled_before=None if settled_before is None else datetime.datetime.combine(settled_before, datetime.time()),
            offers=None if self.offers is None else self.offers.where(F.col("landed_at") < start),
            parsed=None if self.parsed is None else self.parsed.where(F.col("fetched_at") < start),
        )

    def raw_offer_count(self) -> int:
        """Listing rows, repeats included; counted from the plain scan (file footers)."""
        return (self.listings_scan if self.listings_scan is not None else self.listings).count()


def registry_rows(pages: DataFrame, provinces: DataFrame) -> DataFrame:
    """Flattened registry items with provinces filled."""
    return fill_region_from_code(json_flatten_aliases(pages), provinces)


def fallback_rows_as_text(offers: DataFrame) -> DataFrame:
    """Stand-in registrations with every value written as text (dates ISO)."""
    rows = expand_fallback_registrations(offers)
    return rows.select(
        "brand", "model", F.col("year").cast("string").alias("year"), "fuel_type",
        F.col("engine_capacity").cast("string").alias("engine_capacity"), "voivodeship",
        F.date_format("first_registration_date", "yyyy-MM-dd").alias("first_registration_date"),
        "source",
    )


RAW_REGISTRATION_COLUMNS = REGISTRATION_COLUMNS + ("source",)


def crawls_left_out(pages: DataFrame, failed: DataFrame, settled_before: datetime.datetime | None = None) -> DataFrame:
    """Those ``failed`` crawls that were first fetched before ``settled_before`` (if given), so no load fails for them."""
    first = pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("first_fetched_at"))
    left_out = failed.join(first, "crawl_id")
    if settled_before is None:
        return left_out
    return left_out.where(F.col("first_fetched_at") < F.lit(settled_before).cast("timestamp_ntz"))


def source_failover(
    pages: DataFrame,
    provinces: DataFrame,
    offers: DataFrame,
    mode: str = "strict",
    require_api_rows: bool = True,
    meta: DataFrame | None = None,
    settled_before: datetime.datetime | None = None,
) -> DataFrame:
    """Choose the registration rows of a load: registry rows or offer-derived stand-ins.

    ``offers`` are clean offers (used only for stand-ins). Registry rows are used when
    there is at least one and no crawl failed; otherwise strict mode fails and lenient
    mode uses stand-ins; fallback-only mode always uses stand-ins. Available mode takes the
    registry rows there are, be it none, and leaves failed crawls out. With
    ``require_api_rows``, a choice without any registry row fails. ``meta`` may hold
    the already materialized :func:`parsed_pages` of ``pages``; then no body is parsed
    again. Failed crawls first fetched before ``settled_before`` are left out instead of counted.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    # Registry rows all carry the registry source and stand-ins never do, so whether
    # the choice holds registry rows follows from the choice itself.
    has_api_rows = False
    if mode == "fallback_only":
        chosen = fallback_rows_as_text(offers)
    else:
        meta = stored_pages(pages) if meta is None else meta
        reached, failed = walk(meta)
        if settled_before is not None:
            failed = failed.join(crawls_left_out(pages, failed, settled_before).select("crawl_id"), "crawl_id", "left_anti")
        stats = reached.agg(F.coalesce(F.sum("item_count"), F.lit(0)).alias("items")).select(
            "items", failed.agg(F.count(F.lit(1))).scalar().alias("failed")
        ).first()
        usable = stats["items"] > 0 and stats["failed"] == 0
        if usable or mode == "available":
            items = fill_region_from_code(flatten_parsed(meta, reached), provinces)
            chosen = items.select(*RAW_REGISTRATION_COLUMNS)
            has_api_rows = stats["items"] > 0
        elif mode == "strict":
            raise FailoverError("registry returned no rows or a crawl failed (strict mode)")
        else:
            chosen = fallback_rows_as_text(offers)
    if require_api_rows and not has_api_rows:
        raise ProvenanceError("registry rows are required but none were loaded")
    return chosen


def source_distribution(rows: DataFrame, require_api_rows: bool = True) -> DataFrame:
    """Raw registration rows per source (NULL its own value); fails without registry rows."""
    counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("row_count"))
    if require_api_rows:
        api = counts.where(F.col("source") == "cepik_api").select("row_count").collect()
        if not api or api[0]["row_count"] == 0:
            raise ProvenanceError("registry rows are required but none were loaded")
    return counts


def source_counts_note(counts) -> str:
    """Per-source counts (rows or a DataFrame) as a note, e.g. ``source_counts={'cepik_api': 120}``."""
    rows = counts.collect() if isinstance(counts, DataFrame) else counts
    rows = sorted(rows, key=lambda r: (r["source"] is None, r["source"] or ""))
    inner = ", ".join(f"{r['source']!r}: {r['row_count']}" for r in rows)
    return "source_counts={" + inner + "}"


def staged_offers(clean: DataFrame, rate_docs: DataFrame, extracted_at: datetime.datetime) -> DataFrame:
    """Clean offers with currency columns and the run's load time."""
    enriched = currency_enrich(clean, fx_rates_scan(rate_docs), keys=())
    return enriched.select(*ENRICHED_COLUMNS, F.lit(extracted_at).cast("timestamp_ntz").alias("extracted_at"))


def staged_registrations(chosen: DataFrame, as_of_year: int, extracted_at: datetime.datetime) -> DataFrame:
    clean = clean_registrations(chosen, as_of_year, keys=())
    return clean.select(*REGISTRATION_COLUMNS, "source", F.lit(extracted_at).cast("timestamp_ntz").alias("extracted_at"))


def export_csv(df: DataFrame, path: str) -> None:
    """Headed UTF-8 CSV; NULL is an empty field, dates ISO, decimals plain."""
    df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").csv(path)


def read_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


def run_concurrently(tasks: dict):
    """Run independent Spark actions as concurrent jobs; returns their results by name.

    Independent writes (the dimensions, the two facts, the two exports) share the
    cluster instead of queueing one after another; the first error is raised.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


@dataclass
class RunResult:
    run_id: int
    status: str
    counters: dict = field(default_factory=dict)
    notes: str | None = None


class WarehouseLoad:
    """One load run against a warehouse root."""

    def __init__(self, spark: SparkSession, root: str, as_of_year: int | None = None,
                 mode: str = "strict", require_api_rows: bool = True):
        self.spark = spark
        self.store = Store(spark, root)
        self.as_of_year = default_as_of_year() if as_of_year is None else as_of_year
        self.mode = mode
        self.require_api_rows = require_api_rows
        self.run_id = new_run_id()
        self.extracted_at = now()
        self.counters = {c: 0 for c in COUNTERS}
        self._event_seq = 0

    # -- run log -------------------------------------------------------------
    def log(self, status: str, notes: str | None = None) -> None:
        self._event_seq += 1
        event = {
            "event_id": self.run_id * 100 + self._event_seq,
            "run_id": self.run_id,
            "event_at": now(),
            "status": status,
            "notes": notes,
            **self.counters,
        }
        append_events(event_rows(self.spark, [event]), self.store.run_log_path)

    # -- steps ---------------------------------------------------------------
    def ingest_offers(self, inputs: Inputs) -> DataFrame:
        """Stage cleaned, enriched offers; record raw and clean counts."""
        stg = staged_offers(inputs.clean_offers(self.as_of_year), inputs.rate_docs, self.extracted_at)
        self.store.write(stg, STAGING, self.run_id, "stg_offers")
        self.counters["csv_rows_raw"] = inputs.raw_offer_count()
        staged = self.store.read(STAGING, "stg_offers", self.run_id)
        self.counters["csv_rows_clean"] = staged.count()
        return staged

    def ingest_registrations(self, inputs: Inputs, offers: DataFrame | None = None) -> tuple[DataFrame, str]:
        """Stage registrations chosen by the failover rules; record counts and sources.

        ``offers`` are the clean offers stand-in rows come from; by default they are
        cleaned from the listings (only when stand-ins are actually used).
        """
        if offers is None:
            offers = inputs.clean_offers(self.as_of_year)
        offers_for_fallback = offers.select("brand", "model", "year", "fuel_type", "voivodeship", "engine_capacity")
        meta = inputs.parsed
        if meta is None:
            self.store.write(parsed_pages(inputs.pages), STAGING, self.run_id, "_parsed_pages")
            meta = self.store.read(STAGING, "_parsed_pages", self.run_id)
        chosen = source_failover(
            inputs.pages, inputs.provinces, offers_for_fallback, self.mode, self.require_api_rows, meta, inputs.settled_before
        )
        if inputs.settled_before is not None or self.mode == "available":
            left_out = crawls_left_out(inputs.pages, walk(meta)[1], inputs.settled_before)
            self.store.write(left_out, STAGING, self.run_id, "crawls_left_out")
        chosen_path = self.store.path(STAGING, self.run_id, "_chosen_registrations")
        chosen.write.mode("errorifexists").parquet(chosen_path)
        chosen = self.spark.read.parquet(chosen_path)
        counts = source_distribution(chosen, require_api_rows=False).collect()
        if self.require_api_rows and not any(r["source"] == "cepik_api" and r["row_count"] > 0 for r in counts):
            raise ProvenanceError("registry rows are required but none were loaded")
        note = source_counts_note(counts)
        self.counters["registry_rows_raw"] = sum(r["row_count"] for r in counts)
        self.counters["registry_api_rows_raw"] = sum(r["row_count"] for r in counts if r["source"] == "cepik_api")
        stg = staged_registrations(chosen, self.as_of_year, self.extracted_at)
        self.store.write(stg, STAGING, self.run_id, "stg_registrations")
        staged = self.store.read(STAGING, "stg_registrations", self.run_id)
        self.counters["registry_rows_clean"] = staged.count()
        return staged, note

    def publish_staging(self, table: str | None = None) -> None:
        """Makes this run's staging current: both tables, or only one."""
        self.store.publish(STAGING, self.run_id, table)

    def export(self, offers: DataFrame, registrations: DataFrame, counts: tuple[int, int] | None = None) -> DataFrame:
        """Write both clean tables as headed CSV folders of this run and publish them.

        ``counts`` are the row counts of the two tables when already known.
        """
        targets = (
            ("offers_clean", offers, ENRICHED_COLUMNS),
            ("registrations_clean", registrations, RAW_REGISTRATION_COLUMNS),
        )
        run_concurrently({
            folder: (lambda df=df, cols=cols, folder=folder:
                     export_csv(df.select(*cols), self.store.path(EXPORT, self.run_id, folder)))
            for folder, df, cols in targets
        })
        out = [(folder, counts[i] if counts else df.count(), len(cols)) for i, (folder, df, cols) in enumerate(targets)]
        self.store.publish(EXPORT, self.run_id)
        return self.spark.createDataFrame(out, "folder string, row_count bigint, column_count int")

    def build_warehouse(self, offers: DataFrame, registrations: DataFrame) -> dict[str, DataFrame]:
        """Write dimensions and facts of this run; check them; publish on success."""
        self.store.write(offer_cells(offers), WAREHOUSE, self.run_id, "_offer_cells")
        cells = self.store.read(WAREHOUSE, "_offer_cells", self.run_id)
        tables = {
            **build_dimensions(cells, registrations),
            "fact_offers": fact_offers(cells),
            "fact_registrations": fact_registrations(registrations),
        }
        run_concurrently({
            name: (lambda df=df, name=name: self.store.write(df, WAREHOUSE, self.run_id, name))
            for name, df in tables.items()
        })
        written = {name: self.store.read(WAREHOUSE, name, self.run_id) for name in tables}
        report = constraint_check({"stg_offers": offers, "stg_registrations": registrations, **written})
        violations = total_violations(report)
        if violations:
            raise ConstraintError(f"{violations} constraint violations; warehouse version not published")
        self.counters["fact_offers_rows"] = written["fact_offers"].count()
        self.counters["fact_registrations_rows"] = written["fact_registrations"].count()
        self.store.publish(WAREHOUSE, self.run_id)
        return written

    # -- the whole load ------------------------------------------------------
    def run(self, inputs: Inputs) -> RunResult:
        """Log, stage, export, rebuild and publish; the result carries the final log state."""
        self.log("RUNNING")
        try:
            staged = run_concurrently({
                "offers": lambda: self.ingest_offers(inputs),
                "registrations": lambda: self.ingest_registrations(inputs),
            })
            offers = staged["offers"]
            registrations, note = staged["registrations"]
            self.publish_staging()
            self.export(offers, registrations, (self.counters["csv_rows_clean"], self.counters["registry_rows_clean"]))
            self.build_warehouse(offers, registrations)
        except Exception as exc:  # the run log records every failure, then the caller decides
            text = "".join(traceback.format_exception_only(type(exc), exc)).strip()
            self.log("FAILED", text)
            return RunResult(self.run_id, "FAILED", dict(self.counters), text)
        self.log("SUCCESS", note)
        return RunResult(self.run_id, "SUCCESS", dict(self.counters), note)

    def result_frame(self, result: RunResult) -> DataFrame:
        row = [(result.status, *[int(result.counters[c]) for c in COUNTERS], result.notes)]
        schema = "status string, " + ", ".join(f"{c} bigint" for c in COUNTERS) + ", notes string"
        return self.spark.createDataFrame(row, schema)


def warehouse_tables(store: Store) -> dict[str, DataFrame]:
    """The current published warehouse version."""
    rid = store.current(WAREHOUSE)
    return {name: store.read(WAREHOUSE, name, rid) for name in WAREHOUSE_TABLES}


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of each table; Parquet counts come from file footers."""
    rows = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")



def _load_sql() -> dict[str, str]:
    from carstar.operators.star import STAR_TABLE_COUNTS_SQL
    from carstar.sources.registry import FLATTENED_ITEMS_SQL

    counts = f"WITH c AS ({STAR_TABLE_COUNTS_SQL})\n"
    return {
        "staging_overwrite": counts + "SELECT table_name, row_count FROM c WHERE table_name LIKE 'stg_%'",
        "warehouse_full_refresh": counts + "SELECT table_name, row_count FROM c WHERE table_name NOT LIKE 'stg_%'",
        "csv_sink": counts + f"""
SELECT 'offers_clean', row_count, {len(ENRICHED_COLUMNS)} FROM c WHERE table_name = 'stg_offers'
UNION ALL SELECT 'registrations_clean', row_count, {len(RAW_REGISTRATION_COLUMNS)} FROM c WHERE table_name = 'stg_registrations'""",
        "etl_full_load": counts + f"""
, flat AS ({FLATTENED_ITEMS_SQL})
SELECT 'SUCCESS', (SELECT count(*) FROM listings), (SELECT row_count FROM c WHERE table_name = 'stg_offers'),
       (SELECT count(*) FROM flat), (SELECT row_count FROM c WHERE table_name = 'stg_registrations'),
       (SELECT count(*) FROM flat), (SELECT row_count FROM c WHERE table_name = 'fact_offers'),
       (SELECT row_count FROM c WHERE table_name = 'fact_registrations'),
       'source_counts={{''cepik_api'': ' || (SELECT count(*) FROM flat) || '}}'""",
    }


# Reference SQL (DuckDB, over the landed tables) of the load steps' returned counts.
LOAD_SQL = _load_sql()
