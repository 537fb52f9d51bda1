"""Full loads on a schedule, into one lasting warehouse with one run log.

Each run takes what had landed before its run date. Every run appends to the same log and, if it
succeeds, publishes a new version; a failed one leaves the last good version current. After each
run the schedule notes which version readers see. Listings are cleaned and registry pages parsed once
for all runs that are due; each run takes its share of them. A schedule that stopped goes on after the last
run it noted.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carstar.plans.load import Inputs, WarehouseLoad
from carstar.plans.runlog import COUNTERS, etl_run_log
from carstar.plans.storage import WAREHOUSE, Store, new_run_id
from carstar.session import path_exists

_SCHEDULE_SCHEMA = "run_id bigint, run_date date, current_run_id bigint"


def quarter_ends(listings: DataFrame) -> list[datetime.date]:
    """The first day after each calendar quarter (UTC) in which a listing landed, in order."""
    start = F.trunc(F.col("landed_at").cast("date"), "quarter")
    ends = listings.select(F.add_months(start, 3).alias("run_date")).distinct().orderBy("run_date")
    return [row["run_date"] for row in ends.collect()]


class Schedule:
    """The scheduled runs of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = Store(spark, root)
        self.path = f"{self.store.root}/schedule"

    def noted(self) -> DataFrame:
        """Run id, run date, and the run whose version was current afterwards."""
        if path_exists(self.spark, self.path):
            return self.spark.read.schema(_SCHEDULE_SCHEMA).parquet(self.path)
        return self.spark.createDataFrame([], _SCHEDULE_SCHEMA)

    def run(self, inputs: Inputs, run_dates: list[datetime.date], **options) -> DataFrame:
        """Runs the loads that are due, in order, and returns the state of all runs.

        Registry crawls that were already broken at the previous run no longer make a run fail;
        they are left out until they have a usable first page, and listed with the run's staging.
        ``options`` go to every :class:`~carstar.plans.load.WarehouseLoad`.
        """
        previous = self.noted().agg(F.max("run_date")).first()[0]
        due = sorted(d for d in run_dates if previous is None or d > previous)
        if due:
            inputs = inputs.prepared(f"{self.store.root}/schedule_inputs/{new_run_id()}", due[-1].year)
        for run_date in due:
            load = WarehouseLoad(self.spark, self.store.root, as_of_year=run_date.year, **options)
            load.run(inputs.landed_before(run_date, previous))
            note = [(load.run_id, run_date, self.store.current(WAREHOUSE))]
            self.spark.createDataFrame(note, _SCHEDULE_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
            previous = run_date
        return self.state()

    def state(self) -> DataFrame:
        """One row per run: its date, status and counters, and the run date of the version current after it."""
        noted = self.noted()
        current = noted.select(F.col("run_id").alias("current_run_id"), F.col("run_date").alias("current_run_date"))
        runs = etl_run_log(self.spark.read.parquet(self.store.run_log_path)) if path_exists(self.spark, self.store.run_log_path) else None
        if runs is None:
            return self.spark.createDataFrame(
                [], "run_date date, status string, " + ", ".join(f"{c} bigint" for c in COUNTERS) + ", current_run_date date"
            )
        return noted.join(runs, "run_id").join(current, "current_run_id", "left").select(
            "run_date", "status", *[F.col(c).cast("bigint").alias(c) for c in COUNTERS], "current_run_date"
        )
