"""Deals documents over shards of equal size and keeps linked documents together.

Balanced label propagation: every document starts in a shard given by a hash. In each round the
documents of a linked group ask for the shard that holds most of the group. All wishes of a round
are weighed together, so groups can change places between full shards: a shard admits what its
quota allows once those that leave it are gone. Every second round, groups that were refused ask
for shards with free room instead. Unlinked documents give way, so quotas count linked ones only;
groups that find no place within a shard's even share may go beyond it. Afterwards surplus
documents, unlinked ones first, fill the shards that are short, so that shard sizes differ by one
row at most.

Documents are linked when their texts are equal. A group that is large beside a shard is split
into parts by a hash of the document ids; each part stays together. Only rows of ids and hashes are
shuffled, never texts. Rows of large groups meet their group's row in a broadcast instead of a
shuffle; there are at most ``LARGE_GROUPS`` such groups, whatever the size of the table. Quotas are
enforced with a histogram, and positions are counted within buckets, so no task sees a whole shard.

A null text has the size of an empty one, and both are linked. Rows that repeat an id are separate
rows. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carstar.session import checkpoint_dir
from carstar.sources.tables import read_table

SHARDS = 40
BUCKETS = 1024
#: Groups with more than one in so many of all rows are large.
LARGE_GROUPS = 4096
#: How far linked documents may exceed a shard's even share, at first and if their group fits nowhere else.
SLACK = (0.02, 0.5)
#: Buckets that a large group's rows are counted in.
SPREAD = 32
#: The wishes for one shard are admitted or refused in so many portions.
PORTIONS = 32


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per row: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (0, 1, ... in its shard)."""
    checkpoint_dir(documents.sparkSession)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = documents.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")
    ).checkpoint()
    total = rows.count()
    groups = rows.groupBy("group").agg(F.count("*").alias("members")).where("members > 1").checkpoint()
    large = F.broadcast(groups.where(F.col("members") > total // LARGE_GROUPS))
    small = groups.where(F.col("members") <= total // LARGE_GROUPS)
    counted = rows.join(large, "group").withColumn("large", F.lit(True)).unionByName(
        rows.join(large, "group", "left_anti").join(small, "group", "left").withColumn("large", F.lit(False))
    )
    parts = F.ceil(F.col("members") / max(1.0, total / shards / 2))
    state = counted.select(
        "doc_id", "size", "text_crc32", "large",
        F.when(F.col("members") > 1, F.xxhash64("group", F.pmod(F.xxhash64("doc_id"), parts))).alias("unit"),
        F.pmod(F.xxhash64("doc_id", "group"), F.lit(shards)).cast("int").alias("shard"),
    ).checkpoint()
    linked = state.where("unit is not null")
    targets = _gather(linked, total, shards).checkpoint()
    moved = linked.where("large").join(F.broadcast(targets.where("large").drop("large")), "unit", "left").unionByName(
        linked.where("not large").join(targets.where("not large").drop("large"), "unit", "left")
    ).withColumn("shard", F.coalesce("target", "shard")).drop("target")
    # Unlinked documents stay out of the join: their null would be one key.
    return _levelled(moved.unionByName(state.where("unit is null")).checkpoint(), total, shards)


def _gather(linked: DataFrame, total: int, shards: int) -> DataFrame:
    """``unit``, ``large`` and ``target`` of the units that move into one shard."""
    held = linked.groupBy("unit", "large", "shard").agg(F.count("*").alias("held")).checkpoint()
    load = [0] * shards
    for row in held.groupBy("shard").agg(F.sum("held").alias("n")).collect():
        load[row["shard"]] = row["n"]
    whole = held.groupBy("unit").agg(F.sum("held").alias("members"), F.count("*").alias("places")).where("places > 1").drop("places")
    scattered = held.join(whole, "unit").checkpoint()
    gathered, number = scattered.select("unit", "large", F.col("shard").alias("target")).limit(0), 0
    left = scattered.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    for slack in SLACK:
        quota, idle = int(total / shards * (1 + slack)) + 1, 0
        while left and idle < 2:  # until neither kind of round moves a hundredth of what is left
            wanted = _targets(scattered, [quota - n for n in load], number)
            asked = scattered.join(wanted, "unit", "left").checkpoint()
            last, load = _admitted(asked, load, quota)
            admitted = F.coalesce(F.col("portion") <= _of(last, F.col("target")), F.lit(False))
            gathered = gathered.union(asked.where(admitted).select("unit", "large", "target").distinct())
            scattered = asked.where(~admitted).drop("target", "portion")
            before, left = left, scattered.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
            idle = idle + 1 if before - left < before / 100 else 0
            number += 1
    return gathered


def _targets(scattered: DataFrame, room: list[int], number: int) -> DataFrame:
    """The shard that each scattered unit asks for, and the portion of wishes it belongs to.

    In even rounds it is the one with most of the unit. In odd ones it must have room for the rest of
    it; if no shard with a part of the unit has, any with room for all of it will do.
    """
    tie = F.xxhash64("unit", "shard", F.lit(number))
    own = F.struct("held", tie.alias("tie"), "shard")
    if number % 2:
        own = F.when(F.col("members") - F.col("held") <= _of(room, F.col("shard")), own)
    fitting = F.filter(F.sequence(F.lit(0), F.lit(len(room) - 1)), lambda shard: _of(room, shard) >= F.col("members"))
    other = F.get(fitting, F.pmod(F.xxhash64("unit", F.lit(number)), F.greatest(F.size(fitting), F.lit(1))).cast("int"))
    return (
        scattered.groupBy("unit").agg(F.max("members").alias("members"), F.max(own).alias("own"))
        .select("unit", F.coalesce("own.shard", other).alias("target"), F.pmod(F.xxhash64("unit", F.lit(-1 - number)), F.lit(PORTIONS)).alias("portion"))
    )


def _admitted(asked: DataFrame, load: list[int], quota: int) -> tuple[list[int], list[int]]:
    """The last portion of wishes that each shard admits, and the loads after these moves.

    At first all wishes are granted. Shards above the quota then refuse portion after portion, which
    sends documents back to where they were, until no shard is above it or has anything to refuse.
    """
    load, last = list(load), [PORTIONS - 1] * len(load)
    flows: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for row in asked.where("target <> shard").groupBy("target", "portion", "shard").agg(F.sum("held").alias("n")).collect():
        flows.setdefault((row["target"], row["portion"]), []).append((row["shard"], row["n"]))
        load[row["target"]] += row["n"]
        load[row["shard"]] -= row["n"]
    while above := [shard for shard, n in enumerate(load) if n > quota and last[shard] >= 0]:
        for shard in above:
            for source, n in flows.get((shard, last[shard]), []):
                load[shard] -= n
                load[source] += n
            last[shard] -= 1
    return last, load


def _of(values: list[int], shard: Column) -> Column:
    return F.element_at(F.array(*(F.lit(v).cast("long") for v in values)), shard + 1)


def _levelled(state: DataFrame, total: int, shards: int) -> DataFrame:
    """Exact positions in each shard; rows beyond its share fill the shards that are short."""
    half = BUCKETS // 2  # linked documents come first, so unlinked ones are the surplus
    bucket = F.when(F.col("unit").isNotNull(), F.pmod(F.xxhash64("unit"), F.lit(half))).otherwise(half + F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(half)))
    # Large units are spread over buckets of their own size, so that none is sorted in one task.
    spread = F.when(F.col("unit").isNotNull() & F.col("large"), F.pmod(F.xxhash64("doc_id", "text_crc32", "unit"), F.lit(SPREAD))).otherwise(0)
    placed = state.withColumn("bucket", bucket * SPREAD + spread)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n")).withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    load = {r["shard"]: r["n"] for r in starts.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    loads = [load.get(s, 0) for s in range(shards)]
    shares = [total // shards + (s < total % shards) for s in range(shards)]
    surplus, missing = [0], [0]  # running totals over the shards
    for have, share in zip(loads, shares, strict=True):
        surplus.append(surplus[-1] + max(0, have - share))
        missing.append(missing[-1] + max(0, share - have))

    inside = Window.partitionBy("shard", "bucket").orderBy("unit", "doc_id", "text_crc32")
    ranked = placed.withColumn("rank", F.row_number().over(inside)).join(F.broadcast(starts.drop("n")), ["shard", "bucket"]).withColumn("at", F.col("start") + F.col("rank") - 1)
    over = F.col("at") - _of(shares, F.col("shard"))
    ranked = ranked.withColumn("moved", F.when(over >= 0, _of(surplus, F.col("shard")) + over))
    filled = F.size(F.filter(F.array(*(F.lit(v).cast("long") for v in missing[1:])), lambda end: end <= F.col("moved")))
    ranked = ranked.withColumn("new", F.when(F.col("moved").isNotNull(), filled))
    return ranked.select(
        "doc_id", "size", "text_crc32",
        F.coalesce("new", "shard").cast("int").alias("shard"),
        F.when(F.col("new").isNull(), F.col("at")).otherwise(_of(loads, F.col("new")) + F.col("moved") - _of(missing, F.col("new"))).cast("long").alias("slot"),
    )


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot; row counts of shards differ by one at most."""
    return assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
