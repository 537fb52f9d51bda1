"""Versioned storage of a warehouse root.

Layout under a root folder::

    staging/<run_id>/stg_offers, stg_registrations      typed clean rows of one run
    export/<run_id>/offers_clean, registrations_clean   headed CSV of one run
    versions/<run_id>/<table>                           dimensions and facts of one run
    registrations/<run_id>/<table>                      registration fact by registry window
    reports/<run_id>/<report>                           the dashboard's reports of one moment
    published/                                          append-only log of publications
    run_log/                                            append-only run-log events

Nothing is ever overwritten or deleted. A run writes its own folders and then appends
one row to ``published``; readers resolve the latest published run per kind. A run
that fails before publishing leaves the previous version current, and readers never
see a half-written version.
"""

from __future__ import annotations

import datetime
import random
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carstar.session import path_exists

STAGING = "staging"
EXPORT = "export"
WAREHOUSE = "warehouse"
REGISTRATIONS = "registrations"
REPORTS = "reports"

_PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)


def new_run_id() -> int:
    """A run id that grows with wall-clock time (milliseconds, plus a random tail)."""
    return int(time.time() * 1000) * 1000 + random.randrange(1000)


def now() -> datetime.datetime:
    """The current UTC time without zone, as the warehouse stores it."""
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)


class Store:
    """Paths and publication of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, kind: str, run_id: int, table: str) -> str:
        folder = "versions" if kind == WAREHOUSE else kind
        return f"{self.root}/{folder}/{run_id}/{table}"

    @property
    def published_path(self) -> str:
        return f"{self.root}/published"

    @property
    def run_log_path(self) -> str:
        return f"{self.root}/run_log"

    def publish(self, kind: str, run_id: int, table: str | None = None) -> None:
        """Makes a run's tables of a kind current, or only one ``table``."""
        row = [(kind if table is None else f"{kind}/{table}", int(run_id), now())]
        self.spark.createDataFrame(row, _PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(self.published_path)

    def current(self, kind: str, table: str | None = None) -> int | None:
        """The latest published run of a kind (or of one of its tables), or None."""
        if not path_exists(self.spark, self.published_path):
            return None
        row = (
            self.spark.read.schema(_PUBLISHED_SCHEMA).parquet(self.published_path)
            .where(F.col("kind").isin(kind, f"{kind}/{table}"))
            .agg(F.max(F.struct("published_at", "run_id")).alias("m"))
            .first()
        )
        return None if row is None or row["m"] is None else int(row["m"]["run_id"])

    def read(self, kind: str, table: str, run_id: int | None = None) -> DataFrame:
        """A table of the given run, or of the current published run."""
        rid = self.current(kind, table) if run_id is None else run_id
        if rid is None:
            raise FileNotFoundError(f"nothing published yet for {kind} under {self.root}")
        return self.spark.read.parquet(self.path(kind, rid, table))

    def write(self, df: DataFrame, kind: str, run_id: int, table: str) -> str:
        """Write a table of a run into its own new folder."""
        p = self.path(kind, run_id, table)
        df.write.mode("errorifexists").parquet(p)
        return p
