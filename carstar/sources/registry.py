"""Vehicle-registry API pages as fetched: page chains, item flattening, refetch list.

A *crawl* requests one province and one month and follows ``links.next`` from page 1.
Fetched pages land in a table, failed fetches and refetches included. The page walk
is solved per crawl with a window over at most twenty kept pages, so no crawl is ever
walked in a driver loop and no body is shuffled: bodies are only read back for pages
that the walk reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carstar.session import scratch_root

MAX_PAGES = 20

# Attribute keys of a registry item, per output field, in priority order.
FIELD_ALIASES = {
    "brand": ("marka", "brand"),
    "model": ("model",),
    "year": ("rok-produkcji", "rok_produkcji", "year"),
    "fuel_type": ("rodzaj-paliwa", "rodzaj_paliwa", "fuel_type"),
    "engine_capacity": ("pojemnosc-silnika", "pojemnosc_silnika", "engine_capacity"),
    "voivodeship": ("wojewodztwo", "voivodeship"),
    "first_registration_date": (
        "data-pierwszej-rejestracji-w-kraju",
        "data-pierwszej-rejestracji",
        "data_pierwszej_rejestracji",
        "first_registration_date",
    ),
}

REGISTRY_FIELDS = tuple(FIELD_ALIASES)

# The page envelope: every member is read as raw JSON text, so no member can make the
# body unreadable.
_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("data", T.StringType()),
        T.StructField("links", T.StringType()),
    ]
)

_ITEM_SCHEMA = T.StructType(
    [
        T.StructField(
            "attributes",
            T.StructType(
                [T.StructField(k, T.StringType()) for keys in FIELD_ALIASES.values() for k in keys]
            ),
        )
    ]
)


def _envelope() -> Column:
    """The body's members, or NULL if the body is anything but one JSON object.

    It is parsed as the only element of an array, because text after an object would
    otherwise go unnoticed.
    """
    whole = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), T.ArrayType(_PAGE_SCHEMA))
    return F.when(F.size(whole) == 1, whole[0])


def page_meta(pages: DataFrame) -> DataFrame:
    """Per fetch: whether it is usable, whether it links onward, and its item count.

    A fetch is usable when the status is 200 and the body is a JSON object.
    """
    env = _envelope()
    items = F.from_json(env["data"], "array<string>")
    usable = F.coalesce((F.col("http_status") == 200) & env.isNotNull(), F.lit(False))
    return pages.select(
        "page_id",
        "crawl_id",
        "region_code",
        "date_from",
        "date_to",
        "page_no",
        usable.alias("usable"),
        F.get_json_object(env["links"], "$.next").isNotNull().alias("has_next"),
        F.when(items.isNull(), F.lit(0)).otherwise(F.size(items)).alias("item_count"),
    )


def parsed_pages(pages: DataFrame, carry=()) -> DataFrame:
    """Page metadata plus every item's attributes, parsed once.

    ``attrs`` holds one struct of alias fields per element of ``data`` (NULL for
    elements that are not objects), so a load can walk the chains on the metadata
    columns and unnest the items of reached pages without parsing bodies again.
    ``carry`` columns follow unchanged.
    """
    env = _envelope()
    items = F.from_json(env["data"], "array<string>")
    usable = F.coalesce((F.col("http_status") == 200) & env.isNotNull(), F.lit(False))
    attrs = F.transform(items, lambda it: F.from_json(it, _ITEM_SCHEMA)["attributes"])
    return pages.select(
        "page_id",
        "crawl_id",
        "region_code",
        "date_from",
        "date_to",
        "page_no",
        usable.alias("usable"),
        F.get_json_object(env["links"], "$.next").isNotNull().alias("has_next"),
        F.when(items.isNull(), F.lit(0)).otherwise(F.size(items)).alias("item_count"),
        F.when(usable, attrs).alias("attrs"),
        *carry,
    )


def _item_rows(exploded: DataFrame) -> DataFrame:
    attrs = F.col("attrs")
    return exploded.select(
        "page_id",
        F.col("item_index").cast("int"),
        *[_pick(attrs, keys).alias(name) for name, keys in FIELD_ALIASES.items()],
        F.lit("cepik_api").alias("source"),
        "crawl_id",
        "region_code",
    )


def flatten_parsed(parsed: DataFrame, reached: DataFrame) -> DataFrame:
    """Items of reached pages from :func:`parsed_pages` output, as :func:`flatten_items` gives them."""
    kept = parsed.select("page_id", "attrs").join(reached.select("page_id", "crawl_id", "region_code"), "page_id")
    exploded = kept.select("page_id", "crawl_id", "region_code", F.posexplode("attrs").alias("item_index", "attrs"))
    return _item_rows(exploded)


def kept_fetches(meta: DataFrame) -> DataFrame:
    """Per crawl and page number, the usable fetch with the smallest ``page_id``."""
    best = F.min(F.struct("page_id", "has_next", "item_count")).alias("k")
    return (
        meta.where(F.col("usable") & F.col("page_no").between(1, MAX_PAGES))
        .groupBy("crawl_id", "page_no")
        .agg(best, F.first("region_code").alias("region_code"),
             F.first("date_from").alias("date_from"), F.first("date_to").alias("date_to"))
        .select("crawl_id", "region_code", "date_from", "date_to", "page_no", "k.*")
    )


def reached_pages(meta: DataFrame) -> DataFrame:
    """Pages the walk reaches: page ``p`` is reached when pages 1..p-1 are kept and link on.

    Kept page numbers are unique per crawl, so counting earlier kept pages that link
    onward equals ``p - 1`` exactly when the chain is unbroken up to ``p``.
    """
    kept = kept_fetches(meta)
    w = Window.partitionBy("crawl_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    linked_before = F.coalesce(F.sum(F.col("has_next").cast("int")).over(w), F.lit(0))
    return (
        kept.withColumn("_linked_before", linked_before)
        .where(F.col("_linked_before") == F.col("page_no") - 1)
        .drop("_linked_before")
    )


def crawls(meta: DataFrame) -> DataFrame:
    """One row per crawl with its request window."""
    return meta.groupBy("crawl_id").agg(
        F.first("region_code").alias("region_code"),
        F.first("date_from").alias("date_from"),
        F.first("date_to").alias("date_to"),
    )


def paged_json_scan(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Walk every crawl's chain. Returns ``(reached, failed_crawls)``.

    ``reached`` has one row per reached page; ``failed_crawls`` lists crawls without
    a usable first page.
    """
    return walk(page_meta(pages))


def walk(meta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The page walk over per-fetch metadata (see :func:`page_meta`).

    Metadata is one small row per fetch, so a load can materialize it once and walk,
    check and count without parsing page bodies again.
    """
    reached = reached_pages(meta).select(
        "crawl_id", "region_code", "date_from", "date_to",
        F.col("page_no").cast("int"), "page_id", F.col("item_count").cast("int"), "has_next",
    )
    first_pages = reached.where(F.col("page_no") == 1).select("crawl_id")
    failed = crawls(meta).join(first_pages, "crawl_id", "left_anti")
    return reached, failed


def registry_refetch_list(pages: DataFrame) -> DataFrame:
    """Pages to fetch again: failed first pages and chains broken before their end."""
    meta = page_meta(pages)
    reached = reached_pages(meta)
    last = reached.groupBy("crawl_id").agg(F.max(F.struct("page_no", "has_next")).alias("last"))
    per_crawl = crawls(meta).join(last, "crawl_id", "left")
    todo = per_crawl.select(
        "crawl_id", "region_code", "date_from", "date_to",
        F.when(F.col("last").isNull(), F.lit(1))
        .when(F.col("last.has_next") & (F.col("last.page_no") < MAX_PAGES), F.col("last.page_no") + 1)
        .alias("page_no"),
        F.when(F.col("last").isNull(), F.lit("first_page_failed")).otherwise(F.lit("chain_broken")).alias("reason"),
    ).where(F.col("page_no").isNotNull())
    attempts = meta.groupBy("crawl_id", "page_no").agg(F.count(F.lit(1)).alias("attempts"))
    return todo.join(attempts, ["crawl_id", "page_no"], "left").select(
        "crawl_id", "region_code", "date_from", "date_to",
        F.col("page_no").cast("int"), "reason",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
    )


def _pick(attrs: Column, keys) -> Column:
    return F.coalesce(*[F.nullif(attrs[k], F.lit("")) for k in keys])


def flatten_items(pages: DataFrame, reached: DataFrame) -> DataFrame:
    """One row per element of ``data`` on every reached page, fields chosen by alias.

    Elements that are not objects still give a row, with NULL fields. Non-string
    values arrive as their JSON text. Carries the page's ``crawl_id`` and
    ``region_code`` for the province fill.
    """
    bodies = pages.select("page_id", "body").join(
        reached.select("page_id", "crawl_id", "region_code"), "page_id"
    )
    items = F.from_json(_envelope()["data"], "array<string>")
    # Items are parsed inside the page row and unnested by the generator, so each item
    # is parsed once and later filters cannot be pushed into the parsing.
    parsed = F.transform(items, lambda it: F.from_json(it, _ITEM_SCHEMA)["attributes"])
    exploded = bodies.select(
        "page_id", "crawl_id", "region_code", F.posexplode(parsed).alias("item_index", "attrs")
    )
    return _item_rows(exploded)


def stored_pages(pages: DataFrame) -> DataFrame:
    """:func:`parsed_pages` in a new scratch folder.

    Bodies are parsed once and stay where they are read; later joins only move their fields.
    """
    path = f"{scratch_root(pages.sparkSession, 'registry')}/parsed_pages"
    parsed_pages(pages).write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def json_flatten_aliases(pages: DataFrame) -> DataFrame:
    """Registry items of all reached pages, with the page's request code."""
    parsed = stored_pages(pages)
    reached, _ = walk(parsed)
    return flatten_parsed(parsed, reached)


# Reference SQL (DuckDB, over ``registration_pages``): usable fetches, the kept fetch per
# page, and a recursive walk from page 1 along links.next up to page 20.
_WALK_SQL = """
WITH RECURSIVE meta AS (
    SELECT page_id, crawl_id, region_code, date_from, date_to, page_no,
           CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS usable,
           CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.links.next') NOT IN ('NULL'), false) ELSE false END AS has_next,
           CASE WHEN json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
                THEN CAST(json_array_length(body, '$.data') AS INTEGER) ELSE 0 END AS item_count
    FROM registration_pages
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY crawl_id, page_no ORDER BY page_id) AS rn
        FROM meta WHERE usable AND page_no BETWEEN 1 AND 20
    ) WHERE rn = 1
),
walk AS (
    SELECT * FROM kept WHERE page_no = 1
    UNION ALL
    SELECT k.* FROM walk w JOIN kept k ON k.crawl_id = w.crawl_id AND k.page_no = w.page_no + 1
    WHERE w.has_next AND w.page_no < 20
)
"""

REACHED_PAGES_SQL = _WALK_SQL + """
SELECT crawl_id, region_code, date_from, date_to, page_no, page_id, item_count, has_next FROM walk
"""

# Reference SQL (DuckDB): crawls whose walk stopped early, with the page to fetch again.
REFETCH_PAGES_SQL = _WALK_SQL + """,
crawls AS (
    SELECT crawl_id, any_value(region_code) AS region_code, any_value(date_from) AS date_from,
           any_value(date_to) AS date_to
    FROM registration_pages GROUP BY crawl_id
),
last AS (SELECT crawl_id, max(page_no) AS last_page, arg_max(has_next, page_no) AS last_next FROM walk GROUP BY crawl_id),
todo AS (
    SELECT c.crawl_id, c.region_code, c.date_from, c.date_to,
           CASE WHEN l.crawl_id IS NULL THEN 1 WHEN l.last_next AND l.last_page < 20 THEN l.last_page + 1 END AS page_no,
           CASE WHEN l.crawl_id IS NULL THEN 'first_page_failed' ELSE 'chain_broken' END AS reason
    FROM crawls c LEFT JOIN last l ON l.crawl_id = c.crawl_id
)
SELECT t.crawl_id, t.region_code, t.date_from, t.date_to, t.page_no, t.reason,
       (SELECT count(*) FROM registration_pages p WHERE p.crawl_id = t.crawl_id AND p.page_no = t.page_no) AS attempts
FROM todo t WHERE t.page_no IS NOT NULL
"""


# Reference SQL (DuckDB): crawls without a usable first page.
FAILED_CRAWLS_SQL = _WALK_SQL + """
SELECT crawl_id, any_value(region_code) AS region_code, any_value(date_from) AS date_from, any_value(date_to) AS date_to
FROM registration_pages
WHERE crawl_id NOT IN (SELECT crawl_id FROM walk WHERE page_no = 1)
GROUP BY crawl_id
"""


def _alias_sql(keys) -> str:
    """First alias whose value is present and not '': strings as text, other values as JSON text."""
    picks = []
    for k in keys:
        v = f"json_extract(item, '$.attributes.\"{k}\"')"
        picks.append(
            f"NULLIF(CASE WHEN json_type({v}) = 'VARCHAR' THEN json_extract_string(item, '$.attributes.\"{k}\"') "
            f"WHEN json_type({v}) = 'NULL' THEN NULL ELSE CAST({v} AS VARCHAR) END, '')"
        )
    return "coalesce(" + ", ".join(picks) + ")" if len(picks) > 1 else picks[0]


# Reference SQL (DuckDB): one row per element of data on every reached page.
FLATTENED_ITEMS_SQL = _WALK_SQL + """,
elements AS (
    SELECT p.page_id, p.region_code, CAST(e.i AS INTEGER) AS item_index,
           json_extract(p.body, '$.data[' || e.i || ']') AS raw_item
    FROM registration_pages p JOIN walk w ON w.page_id = p.page_id,
         LATERAL (SELECT unnest(range(w.item_count)) AS i) e
),
items AS (
    SELECT page_id, region_code, item_index,
           CASE WHEN json_type(raw_item) = 'OBJECT' AND json_type(raw_item, '$.attributes') = 'OBJECT'
                THEN raw_item END AS item
    FROM elements
)
SELECT page_id, item_index, """ + ",\n       ".join(
    f"{_alias_sql(keys)} AS {name}" for name, keys in FIELD_ALIASES.items()
) + """, 'cepik_api' AS source
FROM items
"""

# Reference SQL (DuckDB): registry rows per source, as a load takes them (all from the registry).
SOURCE_COUNTS_SQL = _WALK_SQL + """
SELECT 'cepik_api' AS source, CAST(sum(item_count) AS BIGINT) AS row_count FROM walk HAVING sum(item_count) > 0
"""


# Reference SQL (DuckDB): first registration dates of the flattened items, by the
# accepted spellings (ISO date, ISO date with a time, day.month.year, compact).
ITEM_DATES_SQL = """
WITH flat AS (""" + FLATTENED_ITEMS_SQL + """),
t AS (SELECT page_id, item_index, trim(first_registration_date) AS v FROM flat)
SELECT page_id, item_index,
       CASE WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(v AS DATE)
            WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}.*') THEN TRY_CAST(substr(v, 1, 10) AS DATE)
            WHEN regexp_full_match(v, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') THEN CAST(try_strptime(v, '%d.%m.%Y') AS DATE)
            WHEN regexp_full_match(v, '[0-9]{8}') THEN CAST(try_strptime(v, '%Y%m%d') AS DATE)
       END AS first_registration_date
FROM t
"""

# Reference SQL (DuckDB): provinces of the flattened items, filled from the requested code.
FILLED_PROVINCES_SQL = """
WITH flat AS (""" + FLATTENED_ITEMS_SQL.replace(
    "SELECT page_id, item_index, ", "SELECT page_id, region_code, item_index, ", 1
) + """)
SELECT f.page_id, f.item_index, coalesce(f.voivodeship, pc.name) AS voivodeship
FROM flat f
LEFT JOIN province_codes pc
  ON pc.code = CASE WHEN length(f.region_code) < 2 THEN lpad(f.region_code, 2, '0') ELSE f.region_code END
"""


# Reference SQL (DuckDB): registry rows a strict load takes, as text, provinces filled.
CHOSEN_REGISTRY_ROWS_SQL = """
WITH flat AS (""" + FLATTENED_ITEMS_SQL.replace(
    "SELECT page_id, item_index, ", "SELECT page_id, region_code, item_index, ", 1
) + """)
SELECT f.brand, f.model, f.year, f.fuel_type, f.engine_capacity, coalesce(f.voivodeship, pc.name) AS voivodeship,
       f.first_registration_date, f.source
FROM flat f
LEFT JOIN province_codes pc
  ON pc.code = CASE WHEN length(f.region_code) < 2 THEN lpad(f.region_code, 2, '0') ELSE f.region_code END
"""
