"""The load run log as append-only events, and its latest state per run."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTERS = (
    "csv_rows_raw",
    "csv_rows_clean",
    "registry_rows_raw",
    "registry_rows_clean",
    "registry_api_rows_raw",
    "fact_offers_rows",
    "fact_registrations_rows",
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("event_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        *[T.StructField(c, T.IntegerType()) for c in COUNTERS],
        T.StructField("notes", T.StringType()),
    ]
)

FINAL_STATUSES = ("SUCCESS", "FAILED")
STOPPED_NOTE = "stopped before finishing"


def event_rows(spark: SparkSession, events: list[dict]) -> DataFrame:
    rows = []
    for e in events:
        rows.append(
            (
                int(e["event_id"]),
                int(e["run_id"]),
                e["event_at"],
                e["status"],
                *[int(e.get(c, 0) or 0) for c in COUNTERS],
                e.get("notes"),
            )
        )
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def append_events(events: DataFrame, log_path: str) -> None:
    """Append events to a run-log folder (one small file per append)."""
    events.select(*[f.name for f in EVENT_SCHEMA.fields]).coalesce(1).write.mode("append").parquet(log_path)


def etl_run_log(events: DataFrame) -> DataFrame:
    """Latest state of every run.

    Redelivered events repeat the whole row, and both the earliest start and the
    latest final event are insensitive to repeats, so no deduplication pass is needed:
    one grouped aggregate per run, in any arrival order.
    """
    final = F.col("status").isin(*FINAL_STATUSES)
    last = F.max(F.when(final, F.struct("event_at", "event_id", "status", *COUNTERS, "notes"))).alias("last")
    started = F.min(F.when(F.col("status") == "RUNNING", F.col("event_at"))).alias("started_at")
    per_run = events.groupBy("run_id").agg(started, last)
    has_final = F.col("last").isNotNull()
    return per_run.select(
        "run_id",
        "started_at",
        F.col("last.event_at").alias("finished_at"),
        F.when(has_final, F.col("last.status")).otherwise(F.lit("RUNNING")).alias("status"),
        *[F.when(has_final, F.col(f"last.{c}")).otherwise(F.lit(0)).cast("int").alias(c) for c in COUNTERS],
        F.col("last.notes").alias("notes"),
    )


def close_stopped_runs(events: DataFrame, as_of: datetime.datetime | None = None,
                       timeout: datetime.timedelta = datetime.timedelta(hours=6)) -> DataFrame:
    """Events that close runs which started before ``as_of - timeout`` and never finished.

    ``as_of`` defaults to the latest event time in the log.
    """
    as_of_col = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else events.agg(F.max("event_at")).scalar()
    limit = as_of_col - F.make_dt_interval(secs=F.lit(timeout.total_seconds()))
    state = etl_run_log(events)
    stopped = state.where((F.col("status") == "RUNNING") & (F.col("started_at") < limit))
    return stopped.select(
        "run_id",
        as_of_col.alias("event_at"),
        F.lit("FAILED").alias("status"),
        *[F.lit(0).cast("int").alias(c) for c in COUNTERS],
        F.lit(STOPPED_NOTE).alias("notes"),
    )


def with_event_ids(closing: DataFrame, events: DataFrame) -> DataFrame:
    """Number closing events after the largest event id in the log.

    There is one closing event per stopped run, so numbering them in one ordered
    window touches run-log rows only.
    """
    top = events.agg(F.max("event_id")).scalar()
    number = F.row_number().over(Window.orderBy("run_id"))
    return closing.select((F.coalesce(top, F.lit(0)) + number).cast("bigint").alias("event_id"), *closing.columns)


# Reference SQL (DuckDB, over the landed ``run_events`` table): latest state per run.
RUN_LOG_STATE_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_events),
final AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, event_id DESC) AS rn
    FROM ev WHERE status IN ('SUCCESS', 'FAILED')
),
runs AS (
    SELECT run_id, min(CASE WHEN status = 'RUNNING' THEN event_at END) AS started_at
    FROM ev GROUP BY run_id
)
SELECT r.run_id, r.started_at, f.event_at AS finished_at, coalesce(f.status, 'RUNNING') AS status,
       coalesce(f.csv_rows_raw, 0) AS csv_rows_raw, coalesce(f.csv_rows_clean, 0) AS csv_rows_clean,
       coalesce(f.registry_rows_raw, 0) AS registry_rows_raw, coalesce(f.registry_rows_clean, 0) AS registry_rows_clean,
       coalesce(f.registry_api_rows_raw, 0) AS registry_api_rows_raw, coalesce(f.fact_offers_rows, 0) AS fact_offers_rows,
       coalesce(f.fact_registrations_rows, 0) AS fact_registrations_rows, f.notes
FROM runs r LEFT JOIN final f ON f.run_id = r.run_id AND f.rn = 1
"""

# Reference SQL (DuckDB): closing events for runs still RUNNING six hours before the
# latest event in the log.
STOPPED_RUNS_SQL = f"""
WITH state AS ({RUN_LOG_STATE_SQL}),
clock AS (SELECT max(event_at) AS as_of FROM run_events)
SELECT s.run_id, c.as_of AS event_at, 'FAILED' AS status,
       0 AS csv_rows_raw, 0 AS csv_rows_clean, 0 AS registry_rows_raw, 0 AS registry_rows_clean,
       0 AS registry_api_rows_raw, 0 AS fact_offers_rows, 0 AS fact_registrations_rows,
       'stopped before finishing' AS notes
FROM state s, clock c
WHERE s.status = 'RUNNING' AND s.started_at < c.as_of - INTERVAL 6 HOURS
"""
