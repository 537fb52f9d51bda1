"""Decides which web pages may be used, by rules on hosts and paths and a list of blocked hosts.

The block list is a cascade of Bloom filters. The first filter holds the listed hosts. The second
holds those other hosts of the corpus that the first one reports by mistake, the third those listed
hosts that the second one reports by mistake, and so on until no mistake is left. A host is listed
if the first filter that doesn't know it has an even number. Because all hosts of the corpus took
part in building the cascade, the answer is exact for each of them, and looking up a page takes no
join.

Filters become literals of the query. To bound them, hosts are dealt over as many cascades as their
list needs, at ``KEYS_PER_CASCADE`` listed hosts each, by a hash. One cascade after the other judges its
pages, and only its own filters are held meanwhile. Null urls and those without ``://`` have an empty host and path; no rule fits them. A host
outside the corpus that built a cascade may be misjudged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carstar.session import checkpoint_dir
from carstar.sources.tables import read_table

KEYS_PER_CASCADE = 1_000_000
BITS_PER_KEY, HASHES = 10, 4

#: Verdict by host and path. A rule holds for its host, all subdomains and all longer paths.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Site names, the label before the domain, whose hosts are blocked unless a rule says otherwise.
BLOCKED_SITES = ("adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _UPPER.lower()), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


class BloomCascade:
    """Exact membership of the keys of ``universe`` in ``listed``, both with a ``key`` column."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[tuple[Column, int]] = []
        inside = listed.select("key").where("key is not null").distinct()
        outside = universe.select("key").where("key is not null").distinct().join(inside, "key", "left_anti")
        while count := inside.count():
            self._add_level(inside, count)
            known = self._known(len(self.levels) - 1, F.col("key"))
            inside, outside = outside.where(known), inside

    def _places(self, level: int, bits: int, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]

    def _add_level(self, keys: DataFrame, count: int) -> None:
        level, bits = len(self.levels), 64 * (1 + count * BITS_PER_KEY // 64)
        place = F.explode(F.array(*self._places(level, bits, F.col("key")))).alias("place")
        words = (
            keys.select(place).groupBy(F.floor(F.col("place") / 64).cast("int").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).collect()
        )
        of_word = {row["word"]: row["bits"] for row in words}
        listed = ",".join(str(of_word.get(i, 0)) for i in range(bits // 64))
        self.levels.append((F.split(F.lit(listed), ",").cast("array<bigint>"), bits))

    def _known(self, level: int, key: Column) -> Column:
        words, bits = self.levels[level]
        tests = [
            F.getbit(F.element_at(words, (F.floor(p / 64) + 1).cast("int")), F.pmod(p, F.lit(64)).cast("int")) == 1
            for p in self._places(level, bits, key)
        ]
        return reduce(Column.__and__, tests)

    def contains(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._known(level, key), answer).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(answer, F.lit(False))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str] = RULES, keys_per_cascade: int = KEYS_PER_CASCADE) -> DataFrame:
    """Per row: ``page_id``, ``host``, ``path``, the fitting ``rule`` and the ``verdict``.

    ``listed`` has the blocked hosts as ``key``.
    """
    checkpoint_dir(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    cascades = max(1, -(-listed.count() // keys_per_cascade))
    judged = []
    for number in range(cascades):
        keys, hosts, own = (df.where(F.pmod(F.xxhash64(key), F.lit(cascades)) == number) for df, key in ((listed, "key"), (split.select(F.col("host").alias("key")), "key"), (split, "host")))
        judged.append(own.withColumn("blocked", BloomCascade(keys, hosts).contains(F.col("host"))).checkpoint())
    split = reduce(DataFrame.union, judged)
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items())) if rules else F.lit(None)
    return split.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict")
    )


def blocked_hosts(pages: DataFrame, sites: tuple[str, ...] = BLOCKED_SITES) -> DataFrame:
    """Hosts of the pages that have a blocked site name among their labels."""
    host = host_and_path(F.col("url"))[0].alias("key")
    return pages.select(host).distinct().where(F.arrays_overlap(F.split("key", r"\."), F.array(*map(F.lit, sites))))


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, blocked_hosts(pages))
