"""Reading the landed raw tables.

Each raw input is one Parquet table named after its content; readers take the folder
that holds them. Column pruning and filters reach the Parquet scan because every job
selects only what it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "listings",
    "csv_files",
    "registration_pages",
    "rate_docs",
    "province_codes",
    "report_requests",
    "run_events",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


#: Session setting: partitions that tables with costly rows are dealt over after reading.
SCAN_PARTITIONS = "spark.carstar.scanPartitions"


def read_table(spark: SparkSession, data_dir: str, name: str, spread_out: bool = False) -> DataFrame:
    """One landed table; a missing table is an error, never an empty result.

    Cleansing and parsing cost far more CPU than reading. A table that landed as one small file
    is read by one task, so with ``spread_out`` it is dealt over as many partitions as the
    session's ``spark.carstar.scanPartitions`` says. Unset, as it should be for tables of many
    files, the table stays as it was read and nothing is shuffled.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    partitions = spark.conf.get(SCAN_PARTITIONS, None) if spread_out else None
    return df.repartition(int(partitions)) if partitions else df
