"""Runnable jobs: each takes a Spark session and the folder of landed tables.

Every job reads the landed Parquet tables it needs (``listings``, ``csv_files``,
``registration_pages``, ``rate_docs``, ``province_codes``, ``report_requests``,
``run_events``), runs one operation of the library over all of their rows, and returns
a DataFrame.

Loads, ingests and reports of one data folder share one warehouse root, with its staging, versions
and run log. :func:`remember_warehouse` names a lasting one; otherwise the application makes its own
below the session's ``spark.checkpoint.dir``. The first report on an empty root runs the full load
over what is there: registry crawls without a usable first page are left out and listed with the staging.
"""

from __future__ import annotations

import datetime
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carstar.functions import dates, numbers, text
from carstar.operators import cleanse, currency, dashboard, estimates, losses, positions, quality, reports, star
from carstar.plans import incremental, load, refresh, runlog, schedule, snapshot
from carstar.plans.storage import STAGING, WAREHOUSE, Store, new_run_id
from carstar.session import scratch_root
from carstar.sources import offer_files, rates, registry
from carstar.sources.tables import read_table

OFFER_OUTPUT = ("source_file", "line_no") + cleanse.OFFER_COLUMNS + ("source",)
REGISTRATION_OUTPUT = ("page_id", "item_index") + cleanse.REGISTRATION_COLUMNS + ("source",)
ENRICHED_OUTPUT = ("source_file", "line_no") + currency.ENRICHED_COLUMNS

_ROOTS: dict[tuple[str, str], str] = {}
_LOADED: set[str] = set()  # roots with a published version; versions never go away
_LOADING = threading.Lock()


# -- shared inputs -------------------------------------------------------------

def _listings(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "listings", spread_out=True)


def _offer_values(spark, data_dir) -> DataFrame:
    return cleanse.clean_offer_values(_listings(spark, data_dir))


def _clean_offers(spark, data_dir) -> DataFrame:
    return cleanse.clean_offers(_listings(spark, data_dir))


def _pages(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "registration_pages", spread_out=True)


def _filled_items(spark, data_dir) -> DataFrame:
    return load.registry_rows(_pages(spark, data_dir), read_table(spark, data_dir, "province_codes"))


def _clean_registrations(spark, data_dir) -> DataFrame:
    return cleanse.clean_registrations(_filled_items(spark, data_dir))


def _fx(spark, data_dir) -> DataFrame:
    return rates.fx_rates_scan(read_table(spark, data_dir, "rate_docs"))


def remember_warehouse(spark: SparkSession, data_dir: str, root: str) -> None:
    """Let jobs on ``data_dir`` use the warehouse under ``root``, which may exist already."""
    _ROOTS[(spark.sparkContext.applicationId, data_dir)] = root


def warehouse_store(spark: SparkSession, data_dir: str) -> Store:
    """The warehouse of ``data_dir``, loaded or not."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _ROOTS:
        _ROOTS[key] = scratch_root(spark, "warehouse")
    return Store(spark, _ROOTS[key])


def loaded_store(spark: SparkSession, data_dir: str) -> Store:
    """The warehouse of ``data_dir``, with a published version.

    Reports need the clean registrations at hand, not a complete registry, so a broken crawl does not stop them.
    """
    with _LOADING:
        store = warehouse_store(spark, data_dir)
        if store.root not in _LOADED and store.current(WAREHOUSE) is None:
            run = load.WarehouseLoad(spark, store.root, mode="available", require_api_rows=False)
            result = run.run(load.Inputs.read(spark, data_dir))
            if result.status != "SUCCESS":
                raise RuntimeError(f"warehouse load failed: {result.notes}")
        _LOADED.add(store.root)
    return store


def _tables(spark, data_dir) -> dict[str, DataFrame]:
    return load.warehouse_tables(loaded_store(spark, data_dir))


def _facts(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    t = _tables(spark, data_dir)
    return t["fact_offers"], t["fact_registrations"]


def _cells(spark, data_dir) -> DataFrame:
    return dashboard.offer_cells_view(_facts(spark, data_dir)[0])


def _staged(spark, data_dir, table) -> DataFrame:
    return loaded_store(spark, data_dir).read(STAGING, table)


def _staged_rates(spark, data_dir) -> DataFrame:
    return currency.staged_exchange_rates(_staged(spark, data_dir, "stg_offers"))


def _default_rates(spark, data_dir) -> dict[str, float]:
    return currency.default_rates(spark, _fx(spark, data_dir), _staged_rates(spark, data_dir))


def _store_report(rows: DataFrame, name: str, report_dir: str | None) -> None:
    """Keep what a job rejected, as table ``name`` of ``report_dir`` or of a new scratch folder."""
    rows.write.mode("errorifexists").parquet(f"{report_dir or scratch_root(rows.sparkSession, 'reports')}/{name}")


def _requests(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "report_requests")


# -- cleansing -----------------------------------------------------------------

def clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, filtered offers of every listing row."""
    return _clean_offers(spark, data_dir).select(*OFFER_OUTPUT)


def clean_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, filtered registrations of every reached registry item."""
    return _clean_registrations(spark, data_dir).select(*REGISTRATION_OUTPUT)


def expand_fallback_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in registrations derived from the clean offers."""
    return cleanse.expand_fallback_registrations(_clean_offers(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listing values without a brand, model, year, fuel type or province are dropped."""
    return cleanse.drop_incomplete(_offer_values(spark, data_dir)).select(*OFFER_OUTPUT)


def filter_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listing values whose price is present and above zero."""
    return cleanse.filter_positive_price(_offer_values(spark, data_dir)).select(*OFFER_OUTPUT)


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listing values whose production year is 1950 to the current year."""
    return cleanse.filter_year_range(_offer_values(spark, data_dir)).select(*OFFER_OUTPUT)


def repair_mojibake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer text fields with UTF-8 read as Latin-1 repaired; other text unchanged."""
    cols = ("brand", "model", "gearbox", "fuel_type", "city", "voivodeship")
    return _listings(spark, data_dir).select("source_file", "line_no", *[text.repair_mojibake(c).alias(c) for c in cols])


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer text fields with white space collapsed, blanks as NULL, title case where labels need it."""
    norm = text.normalize_text
    return _listings(spark, data_dir).select(
        "source_file", "line_no",
        norm("gearbox").alias("gearbox"), norm("fuel_type").alias("fuel_type"),
        norm("voivodeship").alias("voivodeship"),
        norm("model", keep_case=True).alias("model"), norm("city", keep_case=True).alias("city"),
    )


def normalize_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer brands title-cased with hyphens turned into spaces."""
    return _listings(spark, data_dir).select("source_file", "line_no", text.normalize_brand("brand").alias("brand"))


def parse_int_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mileage, engine capacity and year of every listing as integers."""
    cols = ("mileage", "engine_capacity", "year")
    return _listings(spark, data_dir).select("source_file", "line_no", *[numbers.parse_int(c).alias(c) for c in cols])


def parse_price_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of every listing in PLN with two decimals."""
    return _listings(spark, data_dir).select(
        "source_file", "line_no", numbers.parse_price("price_in_pln").alias("price_in_pln")
    )


def parse_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """First registration dates of every reached registry item."""
    items = registry.json_flatten_aliases(_pages(spark, data_dir))
    return items.select(
        "page_id", "item_index", dates.parse_date("first_registration_date").alias("first_registration_date")
    )


def fill_region_from_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provinces of registry items, filled from the requested region code when missing."""
    return _filled_items(spark, data_dir).select("page_id", "item_index", "voivodeship")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year, month and quarter of every clean registration."""
    regs = cleanse.calendar_parts(_clean_registrations(spark, data_dir))
    return regs.select("page_id", "item_index", "year", "first_registration_date", "calendar_year", "month", "quarter")


# -- sources -------------------------------------------------------------------

def csv_scan_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered offer file decoded with its own encoding, split into named fields per line."""
    return offer_files.csv_scan_encodings(read_table(spark, data_dir, "csv_files", spread_out=True))


def csv_contract(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Lines of delivered offer files that carry all required columns; stores the list of rejected files."""
    path = f"{scratch_root(spark, 'offer_files')}/decoded"
    offer_files.decode_files(read_table(spark, data_dir, "csv_files", spread_out=True)).write.parquet(path)
    rows, rejected = offer_files.check_columns(spark.read.parquet(path))
    _store_report(rejected, "rejected_files", report_dir)
    return rows


def csv_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files rejected for missing columns, with the names they lack."""
    _, rejected = offer_files.csv_contract(read_table(spark, data_dir, "csv_files", spread_out=True))
    return rejected


def offer_file_ingest(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Clean offers of every accepted delivered file; stores the list of rejected files."""
    rows = csv_contract(spark, data_dir, report_dir)
    clean = cleanse.clean_offers(rows, keys=("file_name", "line_no"))
    return clean.select("file_name", "line_no", *cleanse.OFFER_COLUMNS, "source")


def paged_json_scan(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Registry pages reached by walking each crawl's chain of pages; stores the list of failed crawls."""
    reached, failed = registry.paged_json_scan(_pages(spark, data_dir))
    _store_report(failed, "failed_crawls", report_dir)
    return reached


def json_flatten_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of registration fields per element of every reached registry page."""
    items = registry.json_flatten_aliases(_pages(spark, data_dir))
    return items.select("page_id", "item_index", *registry.REGISTRY_FIELDS, "source")


def failed_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry crawls whose first page never had a usable fetch."""
    _, failed = registry.paged_json_scan(_pages(spark, data_dir))
    return failed


def registry_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry pages to fetch again: failed first pages and broken chains."""
    return registry.registry_refetch_list(_pages(spark, data_dir))


def fx_rates_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest usable exchange rate per currency code from the landed rate documents."""
    return _fx(spark, data_dir)


def source_failover(spark: SparkSession, data_dir: str, mode: str = "strict", require_api_rows: bool = True) -> DataFrame:
    """Registration rows a load would use (strict mode, registry rows required)."""
    inputs = load.Inputs.read(spark, data_dir)
    offers = cleanse.clean_offers(inputs.listings)
    return load.source_failover(inputs.pages, inputs.provinces, offers, mode, require_api_rows)


def source_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration rows a load takes, counted per source."""
    return load.source_distribution(source_failover(spark, data_dir), True)


# -- currency ------------------------------------------------------------------

def currency_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean offers with EUR and USD rates and converted prices (empty when a rate is missing)."""
    return currency.currency_enrich(_clean_offers(spark, data_dir), _fx(spark, data_dir)).select(*ENRICHED_OUTPUT)


def staged_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean staged EUR and USD rates and the latest staging time."""
    return _staged_rates(spark, data_dir)


def resolve_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exchange-rate request answered with rates per requested code."""
    return currency.resolve_exchange_rates(_requests(spark, data_dir), _fx(spark, data_dir), _staged_rates(spark, data_dir))


def report_in_currency(spark: SparkSession, data_dir: str, currency_code: str = "PLN") -> DataFrame:
    """Report prices restated in a display currency (PLN by default)."""
    fo, fr = _facts(spark, data_dir)
    used = currency.rate_used(currency_code, _default_rates(spark, data_dir))
    parts = [
        reports.kpi(fo, fr).select(F.lit("kpi").alias("report"), F.lit("avg_price").alias("label"), F.col("avg_price").alias("amount_pln")),
        reports.avg_price_by_brand(fo).select(F.lit("avg_price_by_brand").alias("report"), F.col("brand").alias("label"), F.col("avg_price").alias("amount_pln")),
        reports.price_by_year(fo).select(F.lit("price_by_year").alias("report"), F.col("year").cast("string").alias("label"), F.col("avg_price").alias("amount_pln")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    amount = F.coalesce(F.col("amount_pln").cast("double"), F.lit(0.0))
    return rows.select(
        "report", "label", amount.alias("amount_pln"),
        F.lit(currency_code).alias("currency"), F.lit(float(used)).alias("rate_used"),
        (amount / F.lit(float(used))).alias("amount"),
    )


# -- pipeline ------------------------------------------------------------------

def etl_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load, as a new version of the warehouse; returns the run's final log row."""
    run = load.WarehouseLoad(spark, warehouse_store(spark, data_dir).root)
    result = run.run(load.Inputs.read(spark, data_dir))
    if result.status == "SUCCESS":
        _LOADED.add(run.store.root)
    return run.result_frame(result)


def scheduled_loads(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """A full load after each quarter with new listings, into one lasting warehouse; returns all runs.

    With the ``root`` of an earlier schedule, only the quarters after its last run are loaded.
    """
    inputs = load.Inputs.read(spark, data_dir)
    runs = schedule.Schedule(spark, root or scratch_root(spark, "schedule"))
    return runs.run(inputs, schedule.quarter_ends(read_table(spark, data_dir, "listings")))


def offers_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the staged offers by clean, enriched ones; log raw and clean counts; export them."""
    run = load.WarehouseLoad(spark, warehouse_store(spark, data_dir).root)
    run.log("RUNNING")
    staged = run.ingest_offers(load.Inputs.read(spark, data_dir))
    run.publish_staging("stg_offers")
    path = run.store.path("export", run.run_id, "offers_clean")
    load.export_csv(staged.select(*currency.ENRICHED_COLUMNS), path)
    run.log("SUCCESS")
    return staged


def registrations_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the staged registrations by those the failover rules choose; log counters and sources."""
    run = load.WarehouseLoad(spark, warehouse_store(spark, data_dir).root)
    inputs = load.Inputs.read(spark, data_dir)
    run.log("RUNNING")
    try:
        offers = cleanse.clean_offers(inputs.listings)
        staged, note = run.ingest_registrations(inputs, offers)
    except (load.FailoverError, load.ProvenanceError) as exc:
        run.log("FAILED", str(exc))
        raise
    run.publish_staging("stg_registrations")
    path = run.store.path("export", run.run_id, "registrations_clean")
    load.export_csv(staged.select(*load.RAW_REGISTRATION_COLUMNS), path)
    run.log("SUCCESS", note)
    return staged


def staging_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new staging version of both tables; returns their row counts."""
    store = loaded_store(spark, data_dir)
    run = load.WarehouseLoad(spark, store.root, mode="available", require_api_rows=False)
    inputs = load.Inputs.read(spark, data_dir)
    offers = run.ingest_offers(inputs)
    regs, _ = run.ingest_registrations(inputs, offers)
    run.publish_staging()
    return load.table_counts(spark, {"stg_offers": offers, "stg_registrations": regs})


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current staged offers and registrations as a new CSV version."""
    store = loaded_store(spark, data_dir)
    run = load.WarehouseLoad(spark, store.root)
    return run.export(store.read(STAGING, "stg_offers"), store.read(STAGING, "stg_registrations"))


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild dimensions and facts from current staging as a new published version."""
    store = loaded_store(spark, data_dir)
    run = load.WarehouseLoad(spark, store.root)
    written = run.build_warehouse(store.read(STAGING, "stg_offers"), store.read(STAGING, "stg_registrations"))
    return load.table_counts(spark, written)


def etl_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of every load run from the run-log events."""
    return runlog.etl_run_log(read_table(spark, data_dir, "run_events"))


def close_stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing events for the landed log's stopped runs, appended to the warehouse's run log.

    Their event ids follow from the landed log, so closing the same runs again repeats the same
    events, which readers of the log count once.
    """
    events = read_table(spark, data_dir, "run_events")
    closing = runlog.close_stopped_runs(events)
    runlog.append_events(runlog.with_event_ids(closing, events), warehouse_store(spark, data_dir).run_log_path)
    return closing


def etl_row_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of the default load."""
    store = loaded_store(spark, data_dir)
    listings = _listings(spark, data_dir)
    raw_items = _filled_items(spark, data_dir)
    stg_o = store.read(STAGING, "stg_offers")
    stg_r = store.read(STAGING, "stg_registrations")
    fo = store.read(WAREHOUSE, "fact_offers")
    fr = store.read(WAREHOUSE, "fact_registrations")
    counts = {
        "csv_rows_raw": listings.count(),
        "csv_rows_clean": stg_o.count(),
        "registry_rows_raw": raw_items.count(),
        "registry_rows_clean": stg_r.count(),
        "registry_api_rows_raw": raw_items.where(F.col("source") == "cepik_api").count(),
        "fact_offers_rows": fo.count(),
        "fact_registrations_rows": fr.count(),
    }
    in_fact_o = fo.agg(F.sum("offers_count")).first()[0] or 0
    in_fact_r = fr.agg(F.sum("registrations_count")).first()[0] or 0
    counts["offers_lost_at_fact"] = counts["csv_rows_clean"] - in_fact_o
    counts["registrations_lost_at_fact"] = counts["registry_rows_clean"] - in_fact_r
    schema = ", ".join(f"{k} bigint" for k in counts)
    return spark.createDataFrame([tuple(int(v) for v in counts.values())], schema)


def incremental_offer_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily landed batches as versions of the offer fact; returns the latest.

    With the ``root`` of an earlier load, only days after its last version are added.
    """
    history = incremental.OfferHistory(spark, root or scratch_root(spark, "incremental"))
    history.load(_listings(spark, data_dir))
    return history.fact().select(*incremental.INCREMENTAL_COLUMNS)


# -- dimensional load ----------------------------------------------------------

def _dim(spark, data_dir, name) -> DataFrame:
    cols, key = star.DIMENSIONS[name]
    return _tables(spark, data_dir)[name].select(*cols, key)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension of the loaded warehouse."""
    return _dim(spark, data_dir, "dim_time")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension (city, province) of the loaded warehouse."""
    return _dim(spark, data_dir, "dim_location")


def dim_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fuel dimension of the loaded warehouse."""
    return _dim(spark, data_dir, "dim_fuel")


def dim_gearbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gearbox dimension of the loaded warehouse."""
    return _dim(spark, data_dir, "dim_gearbox")


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle dimension (brand, model, year, capacity) of the loaded warehouse."""
    return _dim(spark, data_dir, "dim_vehicle")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dimension row's natural key and its surrogate key."""
    return star.surrogate_keys(_tables(spark, data_dir))


def fact_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offer fact: cells with rounded mean price, mileage and capacity and a count."""
    return _facts(spark, data_dir)[0].select(*star.FACT_OFFERS_COLUMNS)


def fact_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registration fact: counts per calendar time, province, vehicle and fuel."""
    return _facts(spark, data_dir)[1].select(*star.FACT_REGISTRATIONS_COLUMNS)


def _cutoff(listings: DataFrame) -> datetime.datetime:
    """Midpoint of the landing times: splits the listings into an earlier and a later load."""
    row = listings.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    return row["lo"] + (row["hi"] - row["lo"]) // 2


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer cells of listings landed from the midpoint on, merged into the earlier fact.

    The earlier fact and the merged one are published as two versions of one warehouse.
    """
    listings = _listings(spark, data_dir)
    late = F.col("landed_at") >= F.lit(_cutoff(listings))
    offers = cleanse.clean_offers(listings, keys=(), carry=("landed_at",)).withColumn("is_late", late)
    store = Store(spark, scratch_root(spark, "fact_upsert"))
    earlier, merged = new_run_id(), new_run_id() + 1000
    batches = star.fact_offers(star.offer_cells(offers, ("is_late",)), ("is_late",)).select("is_late", *star.FACT_OFFERS_COLUMNS)
    store.write(batches, STAGING, merged, "offer_batches")
    batches = store.read(STAGING, "offer_batches", merged)
    store.write(batches.where("not is_late").drop("is_late"), WAREHOUSE, earlier, "fact_offers")
    store.publish(WAREHOUSE, earlier)
    existing = store.read(WAREHOUSE, "fact_offers")
    store.write(star.fact_upsert(existing, batches.where("is_late").drop("is_late")), WAREHOUSE, merged, "fact_offers")
    store.publish(WAREHOUSE, merged)
    return store.read(WAREHOUSE, "fact_offers")


def registry_window_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registration fact in which a window's latest complete crawl replaces its earlier ones."""
    root, provinces = warehouse_store(spark, data_dir).root, read_table(spark, data_dir, "province_codes")
    fact = refresh.refresh_registrations(spark, root, _pages(spark, data_dir), provinces)
    return fact.select(*star.FACT_REGISTRATIONS_COLUMNS)


def dim_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles of rows landed or fetched from the midpoint on, added to the earlier dimension.

    Page chains are walked over all fetches first, so a chain that crosses the midpoint stays whole.
    """
    listings, pages = _listings(spark, data_dir), _pages(spark, data_dir)
    cutoff = F.lit(_cutoff(listings))
    labels = star.DIMENSIONS["dim_vehicle"][0]
    offers = cleanse.clean_offers(listings, keys=(), carry=("landed_at",)).withColumnRenamed("landed_at", "seen_at")
    fetched = pages.select("page_id", F.col("fetched_at").alias("seen_at"))
    regs = cleanse.clean_registrations(_filled_items(spark, data_dir), keys=("page_id",)).join(fetched, "page_id")
    seen = offers.select(*labels, "seen_at").unionByName(regs.select(*labels, "seen_at")).groupBy(*labels)
    root = scratch_root(spark, "dim_insert_missing")
    seen.agg(F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")).write.parquet(f"{root}/vehicles")
    vehicles = spark.read.parquet(f"{root}/vehicles")
    none = vehicles.where("false")
    before = star.dim_vehicle(vehicles.where(F.col("first_seen") < cutoff), none)
    after = star.dim_vehicle(vehicles.where(F.col("last_seen") >= cutoff), none)
    return star.dim_insert_missing(before, after)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint violations of the staged tables and the published warehouse."""
    store = loaded_store(spark, data_dir)
    tables = {
        "stg_offers": store.read(STAGING, "stg_offers"),
        "stg_registrations": store.read(STAGING, "stg_registrations"),
        **load.warehouse_tables(store),
    }
    return quality.constraint_check(tables)


# -- reports -------------------------------------------------------------------

def kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row market summary with count-weighted means and the leading brand and fuel."""
    return reports.kpi(*_facts(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten brands with the most offers."""
    return reports.top_brands(_facts(spark, data_dir)[0])


def avg_price_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty brands with the highest count-weighted mean price."""
    return reports.avg_price_by_brand(_facts(spark, data_dir)[0])


def fuel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer counts and percentage share per fuel type."""
    return reports.fuel_share(_facts(spark, data_dir)[0])


def price_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-weighted mean price per production year."""
    return reports.price_by_year(_facts(spark, data_dir)[0])


def offers_vs_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers, registrations and shares per brand with offers; top fifteen."""
    return reports.offers_vs_registrations(*_facts(spark, data_dir))


def offers_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first page of fact cells in listing order."""
    return dashboard.offers_page(_cells(spark, data_dir))


def market_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers against registrations per year, province, brand, model and fuel."""
    return reports.market_comparison(*_facts(spark, data_dir))


def kpi_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total offers and plain means of cell price and mileage."""
    return reports.kpi_unweighted(_facts(spark, data_dir)[0])


def avg_price_by_brand_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean of cell prices per brand."""
    return reports.avg_price_by_brand_unweighted(_facts(spark, data_dir)[0])


def price_by_year_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean of cell prices per production year."""
    return reports.price_by_year_unweighted(_facts(spark, data_dir)[0])


def avg_mileage_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean of cell mileage per brand."""
    return reports.avg_mileage_by_brand(_facts(spark, data_dir)[0])


def offers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer counts per city, the empty city included."""
    return reports.offers_by_city(_facts(spark, data_dir)[0])


def offers_vs_registrations_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair-inflated brand comparison of offer and registration cells; top fifteen."""
    return reports.offers_vs_registrations_pairs(*_facts(spark, data_dir))


def filter_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact cells after the dashboard filters (none given: all cells)."""
    return dashboard.filter_offers(_cells(spark, data_dir))


def top_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer counts of the top eight cities, blank as 'Brak'."""
    return dashboard.top_by(_cells(spark, data_dir))


def engine_capacity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer counts per engine-capacity band."""
    return dashboard.engine_capacity_buckets(_cells(spark, data_dir))


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brands and fuel types offered as filter choices."""
    return dashboard.filter_facets(_cells(spark, data_dir))


def top_filtered_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard request answered with its forty largest matching cells."""
    return dashboard.top_filtered_offers(_requests(spark, data_dir), _cells(spark, data_dir), _default_rates(spark, data_dir))


def offers_page_requests(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Every listing request answered with its page of cells; stores the list of rejected requests."""
    rows, rejected = dashboard.offers_page_requests(_requests(spark, data_dir), _cells(spark, data_dir))
    _store_report(rejected, "rejected_requests", report_dir)
    return rows


def rejected_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing requests rejected for a limit outside 1..500 or a negative offset."""
    _, rejected = dashboard.page_requests(_requests(spark, data_dir))
    return rejected


def offers_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer counts and weighted mean price per province."""
    return reports.offers_by_province(_facts(spark, data_dir)[0])


def price_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer counts and weighted mean price per capture month and brand."""
    offers = cleanse.clean_offers(_listings(spark, data_dir), keys=(), carry=("scraped_at",))
    return reports.price_trend_by_month(offers)


def registrations_by_province_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per province and registration month."""
    return reports.registrations_by_province_month(_facts(spark, data_dir)[1])


def kpi_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top brand's share, registrations per thousand offers and non-PLN rate count."""
    non_pln = sum(1 for code in _default_rates(spark, data_dir) if code != "PLN")
    return reports.kpi_derived(*_facts(spark, data_dir), non_pln)


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's ten reports, published together as tables; returns their figures in long form."""
    store = loaded_store(spark, data_dir)
    return snapshot.long_form(snapshot.publish_reports(store, snapshot.dashboard_reports(store, _fx(spark, data_dir))))


# -- estimates -----------------------------------------------------------------

def offer_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean offer among the offers of the same brand, model and year: cheaper ones and mean price."""
    path = f"{scratch_root(spark, 'price_position')}/offers"
    columns = ("source_file", "line_no", *positions.PEERS, "price_in_pln")
    _clean_offers(spark, data_dir).select(*columns).write.parquet(path)
    return positions.offer_price_position(spark.read.parquet(path))


def offer_loss_audit(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Every listing that never reaches the offer fact, with the reasons; stores them with their landed fields."""
    path = f"{report_dir or scratch_root(spark, 'reports')}/quarantine"
    losses.offer_losses(_listings(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).drop("raw")


def price_quantiles_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per brand."""
    return estimates.price_quantiles_by_brand(_clean_offers(spark, data_dir))


def distinct_models_by_brand_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct models and cities per brand."""
    return estimates.distinct_models_by_brand_approx(_clean_offers(spark, data_dir))


def price_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of later offers predicted from earlier offers."""
    path = f"{scratch_root(spark, 'price_model')}/offers"
    offers = cleanse.clean_offers(_listings(spark, data_dir), carry=("scraped_at",))
    offers.select("source_file", "line_no", "brand", "model", "year", "mileage", "price_in_pln", "scraped_at").write.parquet(path)
    return estimates.price_estimate_model(spark.read.parquet(path))


# -- streaming -----------------------------------------------------------------

def offers_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listings through cleansing into staged offers; returns what was staged."""
    from carstar.streaming import jobs as streams

    root = scratch_root(spark, "offers_stream")
    streams.offers_stream_ingest(streams.table_stream(spark, data_dir, "listings"), f"{root}/stg_offers", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/stg_offers")


def daily_offer_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listings into running counts per capture day and brand."""
    from carstar.streaming import jobs as streams

    root = scratch_root(spark, "daily_counts_stream")
    streams.daily_offer_counts_stream(streams.table_stream(spark, data_dir, "listings"), root, f"{root}/_checkpoint")
    return streams.read_daily_offer_counts(spark, root)


def fact_offers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listings into the offer fact, updating touched cells per batch."""
    from carstar.streaming import jobs as streams

    root = scratch_root(spark, "fact_offers_stream")
    streams.fact_offers_stream(streams.table_stream(spark, data_dir, "listings"), root, f"{root}/_checkpoint")
    return streams.read_fact_offers_stream(spark, root)


def offer_files_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream delivered offer files through decoding, the column check and cleansing."""
    from carstar.streaming import jobs as streams

    root = scratch_root(spark, "offer_files_stream")
    streams.offer_files_stream_ingest(streams.table_stream(spark, data_dir, "csv_files"), root, f"{root}/_checkpoint")
    return streams.read_offer_file_rows(spark, root)


def registrations_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream registry pages into clean registrations as their chains reach them."""
    from carstar.streaming import jobs as streams

    root = scratch_root(spark, "registrations_stream")
    provinces = read_table(spark, data_dir, "province_codes")
    streams.registrations_stream_ingest(
        streams.table_stream(spark, data_dir, "registration_pages"), provinces, root, f"{root}/_checkpoint"
    )
    return streams.read_registrations(spark, root)
