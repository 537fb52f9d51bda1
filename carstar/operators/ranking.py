"""Positions in a total order without funnelling all rows through one task.

A window ``row_number()`` without a partition sorts every row in a single task. Here
rows are range-partitioned and sorted in parallel; each partition then counts its
rows, the (few) partition counts give each partition's starting position, and every
row's position is its start plus its index within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carstar.session import checkpoint_dir


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column following ``order`` (which must be total).

    The sorted, numbered rows are checkpointed to the shared checkpoint folder, so the
    partition contents that the counts describe are the ones that get numbered, even
    if tasks are retried. The per-partition counts are at most one row per partition.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    pos = F.col("_start") + (F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)) + 1
    return numbered.join(F.broadcast(starts), "_part").withColumn(name, pos).drop("_part", "_row", "_start")


def page(df: DataFrame, order: list[Column], limit: int, offset: int, name: str = "position") -> DataFrame:
    """Rows at positions ``offset + 1 .. offset + limit`` of ``order``, with positions."""
    rows = df.orderBy(*order).offset(offset).limit(limit)
    return rows.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + offset).cast("bigint"))


#: Rows with one key that a join gives to one task.
ROWS_PER_TASK = 1_000_000


def join_counted(rows: DataFrame, table: DataFrame, keys: list[str], count: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Joins ``rows`` with the one row of ``table`` that has their keys, without a task for a hot key.

    The column ``count`` of ``table`` says how many rows have a key. Keys with more than
    ``rows_per_task`` are dealt over several tasks, each with its own copy of the table's row.
    There is at most one such key for that many rows, so the list of them is small and every
    task gets it.
    """
    parts = F.ceil(F.col(count) / rows_per_task).cast("int")
    hot = table.where(F.col(count) > rows_per_task).select(*keys, parts.alias("_parts"))
    part = F.pmod(F.monotonically_increasing_id(), F.coalesce(F.col("_parts"), F.lit(1))).cast("int")
    dealt = rows.join(F.broadcast(hot), keys, "left").withColumn("_part", part).drop("_parts")
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    return dealt.join(copies, [*keys, "_part"]).drop("_part")
