"""Registrations by registry window: a window that was crawled again replaces its earlier crawl.

A window is a province and a period. Of its complete crawls, the one whose first page was fetched
last is current; what the others brought no longer counts. Which crawl that is follows from all
landed pages, not from the order in which they are processed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carstar.operators.cleanse import clean_registrations, fill_region_from_code
from carstar.operators.star import fact_registrations
from carstar.plans.storage import REGISTRATIONS, Store, new_run_id
from carstar.session import checkpoint_dir
from carstar.sources.registry import MAX_PAGES, crawls, flatten_parsed, parsed_pages, walk

WINDOW = ("region_code", "date_from", "date_to")


def _padded(code: Column) -> Column:
    return F.when(F.length(code) < 2, F.lpad(code, 2, "0")).otherwise(code)


def crawl_states(meta: DataFrame, fetched: DataFrame) -> DataFrame:
    """Every crawl with its window and ``state``: ``current``, ``replaced`` or ``incomplete``.

    A crawl is complete when it brought an item and its chain of pages ended by itself or at the
    last page allowed. ``current_crawl_id`` is the window's current crawl, null if it has none;
    ties go to the larger id. ``fetched`` has ``page_id`` and ``fetched_at``.
    """
    reached, _ = walk(meta)
    last = F.max(F.struct("page_no", "has_next"))
    first_page = F.min(F.when(F.col("page_no") == 1, F.col("page_id")))
    walked = reached.groupBy("crawl_id").agg(F.sum("item_count").alias("items"), last.alias("last"), first_page.alias("page_id"))
    ended = ~F.col("last.has_next") | (F.col("last.page_no") == MAX_PAGES)
    complete = walked.where((F.col("items") > 0) & ended).join(fetched, "page_id").select("crawl_id", F.col("fetched_at").alias("first_fetched_at"))
    every = crawls(meta).withColumn("region_code", _padded(F.col("region_code"))).join(complete, "crawl_id", "left")
    newest = F.max(F.when(F.col("first_fetched_at").isNotNull(), F.struct("first_fetched_at", "crawl_id")))
    current = every.groupBy(*WINDOW).agg(newest["crawl_id"].alias("current_crawl_id"))
    state = (
        F.when(F.col("crawl_id") == F.col("current_crawl_id"), "current")
        .when(F.col("first_fetched_at").isNull(), "incomplete").otherwise("replaced")
    )
    return every.join(current, list(WINDOW)).select("crawl_id", *WINDOW, "first_fetched_at", state.alias("state"), "current_crawl_id")


def refresh_registrations(
    spark: SparkSession, root: str, pages: DataFrame, provinces: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Publishes the registration fact of the current crawls as a new version, and returns it.

    The same version holds ``crawls``, every crawl with its state, and ``open_windows``, the windows
    without a complete crawl. Page bodies are parsed once; only their fields are joined.
    """
    checkpoint_dir(spark)
    store, run_id = Store(spark, root), new_run_id()
    store.write(parsed_pages(pages), REGISTRATIONS, run_id, "_parsed_pages")
    parsed = store.read(REGISTRATIONS, "_parsed_pages", run_id)
    store.write(crawl_states(parsed.drop("attrs"), pages.select("page_id", "fetched_at")), REGISTRATIONS, run_id, "crawls")
    states = store.read(REGISTRATIONS, "crawls", run_id)
    store.write(states.where("current_crawl_id is null").select(*WINDOW).distinct(), REGISTRATIONS, run_id, "open_windows")
    reached, _ = walk(parsed.drop("attrs"))
    kept = reached.join(states.where("state = 'current'").select("crawl_id"), "crawl_id", "left_semi")
    items = fill_region_from_code(flatten_parsed(parsed, kept), provinces)
    store.write(fact_registrations(clean_registrations(items, as_of_year)), REGISTRATIONS, run_id, "fact_registrations")
    store.publish(REGISTRATIONS, run_id)
    return store.read(REGISTRATIONS, "fact_registrations", run_id)
