"""Small helpers around DataFrames that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

FILTER_BITS = 1 << 22


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def most_common(df: DataFrame, count: str, most: int) -> DataFrame:
    """The rows with the highest ``count``, at most ``most``; rows with nearly equal counts come or go together.

    A histogram finds the least count, so no task sends rows to the driver that don't make it.
    """
    step = F.floor(F.log2(count) * 16)
    least, rows = None, 0
    for row in df.where(F.col(count) > 0).groupBy(step.alias("step")).agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect():
        rows += row["n"]
        if rows > most:
            break
        least = row["step"]
    return df.where((F.col(count) > 0) & (step >= least)) if least is not None else df.limit(0)


def may_be_in(key: Column, keys: DataFrame) -> Column:
    """False for most values of ``key`` that the only column of ``keys`` doesn't have, else true.

    It keeps rows that a join would drop from being shuffled. The filter is a literal of half a
    megabyte for any number of keys; with very many it lets more rows through, and the join
    itself still decides.
    """
    place = F.pmod(F.xxhash64(F.col(keys.columns[0]).cast("long")), F.lit(FILTER_BITS))
    words = (
        keys.select(place.alias("place")).groupBy(F.expr("cast(place div 64 as int)").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).collect()
    )
    of_word = {row["word"]: row["bits"] for row in words}
    filled = F.split(F.lit(",".join(str(of_word.get(i, 0)) for i in range(FILTER_BITS // 64))), ",").cast("array<bigint>")
    own = F.pmod(F.xxhash64(key.cast("long")), F.lit(FILTER_BITS))
    return F.getbit(F.element_at(filled, (F.floor(own / 64) + 1).cast("int")), F.pmod(own, F.lit(64)).cast("int")) == 1


def tidy(function: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``function`` for ``mapInArrow``, with freed memory handed back to the system when a task ends.

    Spark keeps Python workers for later tasks. Without this, idle ones hold as much as their
    largest batch took while other steps need the executor's memory.
    """

    def run(batches: Batches) -> Batches:
        yield from function(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return run
