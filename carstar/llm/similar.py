"""Joins documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Two such sets differ in few shingles: in at most a seventh of their joint size. So all shingles
are dealt over numbered segments by a hash. If there are more segments than differences, two
similar sets agree on at least one whole segment (the pigeonhole principle). Each document is
filed under hashes of its segments, and only documents that share an entry are compared. The
comparison counts shared shingles exactly.

How many segments there are depends on the size band of a set. A set also uses the segments of
the band below, where its smaller partners are. Sets of three to six shingles differ in one
shingle at most. They form one segment each and are filed under the whole set and under every
set that lacks one shingle (its one-deletion neighbourhood).

Larger bands have more segments than they need, so each document can leave out expensive ones.
It allots its entries to the segments that fewest documents share: those with the rarest
shingles come first, in one order for all documents. A passage that thousands of documents have
in common therefore brings no two of them together, and still no similar pair is lost.

Documents under an entry are compared with one of them, its head, not with each other. Groups of
near copies share most entries, and those entries pick their heads from ``LANES`` candidates, so a
large group has few of them. Each document is first compared with the head it shares most entries
with, then with those of its other heads that it is not connected to by then; mostly none is left.
Where a document stays apart from a head, it may still be similar to others under the same entry.
They are compared too, unless they are already connected or can be told apart without their texts.
Two things tell: their distances to the head (Jaccard distance obeys the triangle inequality), and a
fixed number of parity bits per set. Each shingle flips one bit, so two sets differ in at least as
many shingles as bits. A large set fills those bits whatever it holds, so it has a second row of
them, as long as the set, which is asked before any text travels.

Equal sets are one node of the graph. Null and empty texts have no shingles and link with
nothing; texts of fewer than five words have one shingle, the whole text. A row without an id is
returned with a null component. Rows that share an id but not the text are judged separately.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carstar.llm.components import connected_components
from carstar.llm.frames import may_be_in, most_common, spare_name, tidy
from carstar.llm.words import SPACED, Slab, find_words, mix, slabs, window_hashes
from carstar.session import checkpoint_dir
from carstar.sources.tables import read_table

SHINGLE_WORDS = 5
#: Shingles whose frequency is known to all tasks when they order segments by cost.
COMMON_SHINGLES = 200_000
#: Similar documents compared with one copy of their partner's text.
PARTNERS_PER_TEXT = 256
#: Texts that a task unpacks at once.
UNPACKED_TEXTS = 500
#: Numbers of 64 parity bits kept for each set.
PARITY_WORDS = 16
#: Heads that a group of documents with the same entries is compared with.
LANES = 8
#: Bytes kept of an entry's hash. Two entries with equal bytes cost a comparison, no result.
ENTRY_BYTES = 5

_SMALLEST, _ONE_SEGMENT = 3, 6  # sets below differ in no shingle; sets up to here in one
_NEVER = np.int64(2**62)


def _bands() -> np.ndarray:
    """Smallest set size of each band; a set's larger partners are at most one band up."""
    edges = [_SMALLEST, _ONE_SEGMENT]
    while edges[-1] < 2**40:
        edges.append(4 * edges[-1] // 3 + 1)
    return np.array(edges)


BANDS = _bands()


def shingle_sets(slab: Slab) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = find_words(slab, SPACED)
    every = window_hashes(words.hashes, SHINGLE_WORDS)
    sets = []
    for start, end in zip(words.of_text[:-1].tolist(), words.of_text[1:].tolist(), strict=True):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(every[start : end - SHINGLE_WORDS + 1]))
        else:
            sets.append(window_hashes(words.hashes[start:end], end - start) if end > start else every[:0])
    return sets


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    place = np.arange(len(shingles), dtype=np.uint64)
    return int(mix(np.array([mix(shingles + mix(place)).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def parity_bits(shingles: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """One bit per group of shingle hashes: whether the set has an odd number of the group."""
    group = (shingles % np.uint64(64 * words)).astype(np.int64)
    return np.packbits((np.bincount(group, minlength=64 * words) & 1).astype(np.uint8)).view(np.int64)


def wide_parity(shingles: np.ndarray) -> np.ndarray | None:
    """Parity bits of a large set, at least one per shingle and a power of two; None for other sets."""
    size = len(shingles)
    return parity_bits(shingles, 1 << ((size - 1) // 64).bit_length()) if size > 64 * PARITY_WORDS else None


def _may_be_similar(left: str, right: str) -> Column:
    """Whether parity and sizes allow a similarity of 0.75; the columns end in the given suffixes."""
    bits = " + ".join(f"bit_count(parity{left}[{i}] ^ parity{right}[{i}])" for i in range(PARITY_WORDS))
    sizes = f"size{left}", f"size{right}"
    return F.expr(f"3 * greatest({', '.join(sizes)}) <= 4 * least({', '.join(sizes)}) and 7 * ({bits}) <= {' + '.join(sizes)}")


def _not_told_apart(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``head``, ``other``) without those of large sets whose wide parity rules a similarity of 0.75 out."""
    large = sets.where("wide is not null").select("set_id", "size", "wide")
    both = (
        pairs.select("head", "other").join(large.toDF("head", "size_head", "wide_head"), "head", "left")
        .join(large.toDF("other", "size", "wide"), "other", "left")
    )
    width = "least(size(wide_head), size(wide))"  # sets of similar size: one has as many bits as the other, or twice as many
    head, other = (
        f"if(size({c}) > {width}, zip_with(slice({c}, 1, {width}), slice({c}, {width} + 1, {width}), (x, y) -> x ^ y), {c})"
        for c in ("wide_head", "wide")
    )
    bits = f"aggregate(zip_with({head}, {other}, (x, y) -> bit_count(x ^ y)), 0, (n, x) -> n + x)"
    return both.where(f"wide_head is null or wide is null or 7 * {bits} <= size_head + size").select("head", "other")


def _entries(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hashes that a set is filed under."""
    size = len(shingles)
    own = int(np.searchsorted(BANDS, size, "right")) - 1
    if size < _SMALLEST:
        return shingles[:0]
    found = []
    if size <= _ONE_SEGMENT:
        whole = mix(shingles).sum(dtype=np.uint64)
        found.append(mix(np.append(whole - mix(shingles), whole)))
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        frequency = np.where(common[at] == shingles, counts[at], 0)
    else:
        frequency = np.zeros(size, np.int64)
    for band in (own, own - 1):
        below = int(BANDS[band + 1]) - 1  # the largest set of the band
        if band < 1 or (band < own and size > 4 * below // 3):
            continue
        partner = 4 * size // 3 if band == own else below
        needed = (size + partner) // 7 + 1
        segments = max(24, 6 * int(BANDS[band + 1]) // 10)
        salt = mix(np.array([band], np.uint64) + np.uint64(977))[0]
        values = mix(shingles ^ salt)
        segment = (values >> np.uint64(20)) % np.uint64(segments)
        order = np.argsort(segment)
        edge = np.flatnonzero(np.diff(segment[order], prepend=np.uint64(segments)))
        sums = np.add.reduceat(values[order], edge)
        cost = np.minimum.reduceat(frequency[order], edge)
        hashes = mix(sums ^ mix(segment[order][edge] + salt))
        if len(hashes) < needed:  # empty segments come last, as the most common ones
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), segment)
            hashes = np.append(hashes, mix(mix(empty + salt)))
            cost = np.append(cost, np.full(len(empty), _NEVER))
        found.append(hashes[np.lexsort((hashes, cost))[:needed]])
    return np.concatenate(found)


def _describe(documents: DataFrame) -> DataFrame:
    """One row per document (id, set size, set id), and rows with how common a shingle is."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_hash", "n_shingles", "set_id", "parity", "wide", "shingle", "texts"]
        for batch in batches:
            for slab in slabs(batch["text"]):
                sets = shingle_sets(slab)
                ids = [set_id(s) if len(s) else None for s in sets]
                keys = [batch[k].slice(slab.first, len(slab)) for k in ("doc_id", "text_hash")]
                nothing = pa.nulls(len(slab), pa.int64())
                yield pa.RecordBatch.from_arrays([*keys, pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()), pa.array([parity_bits(x) for x in sets], pa.list_(pa.int64())), pa.array([wide_parity(x) for x in sets], pa.list_(pa.int64())), nothing, nothing], names=names)
                once = list(dict(zip(ids, sets, strict=True)).values())
                shingle, count = np.unique(np.concatenate(once), return_counts=True)
                often = count >= 3
                nothing = pa.nulls(int(often.sum()), pa.int64())
                yield pa.RecordBatch.from_arrays([nothing, nothing, nothing, nothing, *[pa.nulls(len(nothing), pa.list_(pa.int64()))] * 2, pa.array(shingle[often].view(np.int64)), pa.array(count[often].astype(np.int64))], names=names)

    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        tidy(describe), "doc_id long, text_hash long, n_shingles long, set_id long, parity array<long>, wide array<long>, shingle long, texts long"
    )


def _planes(values: np.ndarray, width: int = 8) -> bytes:
    """The low ``width`` bytes of 64-bit values: all first bytes, then all second bytes; these compress."""
    return values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(data: bytes, dtype: type, width: int = 8) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :width] = planes.T
    return values.view(dtype).ravel()


def _candidates(documents: DataFrame, common: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Pairs of documents that share an entry: its head, and each other one.

    ``entries`` has a bit for each entry that brought them together, by a hash of the entry.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((common, counts))
    drawers = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = np.asarray(batch["doc_id"])
            seen: set[int] = set()
            for slab in slabs(batch["text"]):
                entries, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for row, shingles in enumerate(shingle_sets(slab)):
                    if len(shingles) >= _SMALLEST and (name := set_id(shingles)) not in seen:
                        seen.add(name)
                        entries.append(_entries(shingles, *shared.value))
                        owners.append(np.full(len(entries[-1]), doc_ids[slab.first + row], np.int64))
                entry, owner = np.concatenate(entries), np.concatenate(owners)
                drawer = entry % np.uint64(drawers)
                order = np.argsort(drawer, kind="stable")
                entry, owner, drawer = mix(entry[order]), owner[order], drawer[order]  # bits that the drawer doesn't tell
                edges = np.append(np.flatnonzero(np.diff(drawer, prepend=np.uint64(drawers))), len(drawer)).tolist()
                spans = list(zip(edges[:-1], edges[1:], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(drawer[a]) for a, _ in spans], pa.int64()), pa.array([_planes(entry[a:b], ENTRY_BYTES) for a, b in spans], pa.binary()), pa.array([_planes(owner[a:b]) for a, b in spans], pa.binary())],
                    names=["drawer", "entries", "owners"],
                )

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, size = None, [], 0
        known, first = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # entries of this drawer so far

        def settle() -> pa.RecordBatch:
            nonlocal known, first, waiting, size
            entry = np.concatenate([_from_planes(e, np.uint64, ENTRY_BYTES) for e, _ in waiting])
            owner = np.concatenate([_from_planes(o, np.int64) for _, o in waiting])
            waiting, size = [], 0
            every, heads = np.append(known, entry), np.append(first, owner)
            lane = mix(np.array([current % LANES + 31], np.uint64))
            priority = np.append(np.zeros(len(known), np.uint64), mix(owner.view(np.uint64) ^ lane) | np.uint64(1))
            order = np.lexsort((priority, every))  # entries known before keep their head
            every, heads = every[order], heads[order]
            edge = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
            head = np.repeat(heads[edge], np.diff(np.append(edge, len(every))))
            known, first = every[edge], heads[edge]
            other = head != heads
            head, heads, bits = head[other], heads[other], np.uint64(1) << (mix(every[other]) & np.uint64(63))
            order = np.lexsort((heads, head))
            head, heads, bits = head[order], heads[order], bits[order]
            edge = np.flatnonzero((np.diff(head, prepend=-1) != 0) | (np.diff(heads, prepend=-1) != 0) | (np.arange(len(head)) == 0))
            bits = np.bitwise_or.reduceat(bits, edge) if len(edge) else bits
            return pa.RecordBatch.from_arrays([pa.array(head[edge]), pa.array(heads[edge]), pa.array(bits.view(np.int64))], names=["head", "other", "entries"])

        for batch in batches:
            for drawer, entries, owners in zip(batch["drawer"].to_pylist(), batch["entries"].to_pylist(), batch["owners"].to_pylist(), strict=True):
                if waiting and (drawer != current or size > 4 << 20):
                    yield settle()
                if drawer != current:
                    current, known, first = drawer, known[:0], first[:0]
                waiting.append((entries, owners))
                size += len(entries)
        if waiting:
            yield settle()

    filed = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tidy(file), "drawer long, entries binary, owners binary"
    )
    return filed.repartition("drawer").sortWithinPartitions("drawer").mapInArrow(tidy(pair), "head long, other long, entries long")


def _compared(documents: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` of sets (``head``, ``other``) with the number of shingles both have, but for those told apart before.

    Texts travel, compressed, to the text of their pair's head. A head with many partners is sent to
    several tasks, each with a share of the partners.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        for batch in batches:
            packed = [packer.compress(text.as_buffer()) for text in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["of_doc"], pa.array(packed, pa.binary())], names=["of_doc", "packed"])

    pairs = _not_told_apart(pairs, sets).checkpoint()
    parts = pairs.groupBy("head").agg((F.floor(F.count("*") / PARTNERS_PER_TEXT) + 1).alias("parts"))
    others = pairs.join(parts, "head").select("head", F.pmod(F.xxhash64("other"), "parts").alias("part"), F.col("other").alias("set_id"))
    heads = parts.select("head", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("head").alias("set_id"))
    wanted = others.union(heads).join(sets.select("set_id", F.col("doc_id").alias("of_doc")), "set_id")
    named = documents.select(F.col("doc_id").cast("long").alias("of_doc"), "text").where("text is not null")
    packed = named.where(may_be_in(F.col("of_doc"), wanted.select("of_doc"))).mapInArrow(tidy(pack), "of_doc long, packed binary")
    texts = wanted.join(packed, "of_doc")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own = None, np.zeros(0, np.uint64)
        packer = zstandard.ZstdDecompressor()
        for batch in (whole.slice(at, UNPACKED_TEXTS) for whole in batches for at in range(0, len(whole), UNPACKED_TEXTS)):
            rows = []
            heads, names = batch["head"].to_pylist(), batch["set_id"].to_pylist()
            for slab in slabs(pa.array([packer.decompress(text.as_buffer()) for text in batch["packed"]], pa.large_binary())):
                for row, shingles in enumerate(shingle_sets(slab), slab.first):
                    if not len(shingles) or set_id(shingles) != names[row]:
                        continue  # another text under the same document id
                    if names[row] == heads[row]:
                        current, own = heads[row], shingles
                    elif heads[row] == current:
                        at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
                        rows.append((current, names[row], int((own[at] == shingles).sum()), len(own), len(shingles)))
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["head", "other", "shared", "head_size", "size"])

    dealt = texts.select("head", "part", "set_id", "packed").repartition("head", "part")
    return (
        dealt.sortWithinPartitions("head", "part", F.col("set_id") != F.col("head"))
        .mapInArrow(tidy(compare), "head long, other long, shared long, head_size long, size long")
        .withColumn("similarity", F.col("shared") / (F.col("head_size") + F.col("size") - F.col("shared")))
        .withColumn("linked", F.expr("100 * shared >= 75 * (head_size + size - shared)"))
    )


def similar_components(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` and ``text_hash``.

    The component is named by the least document id that links reach.
    """
    checkpoint_dir(documents.sparkSession)
    described = _describe(documents).checkpoint()
    rows = described.where("shingle is null").select("doc_id", "text_hash", "n_shingles", "set_id")
    common = most_common(described.where("shingle is not null").groupBy("shingle").agg(F.sum("texts").alias("texts")), "texts", COMMON_SHINGLES).collect()
    shingle = np.array([r[0] for r in common], np.int64).view(np.uint64)
    order = np.argsort(shingle)
    counts = np.array([r[1] for r in common], np.int64)[order]
    del common
    named = described.where("shingle is null and set_id is not null and doc_id is not null")
    sets = named.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("parity").alias("parity"), F.first("wide").alias("wide")).checkpoint()
    of_document = named.select("doc_id", "set_id").distinct()
    pairs = (
        _candidates(documents, shingle[order], counts)
        .join(of_document.toDF("head", "head_set"), "head").join(of_document.toDF("other", "other_set"), "other").where("head_set <> other_set")
        .groupBy(F.col("head_set").alias("head"), F.col("other_set").alias("other")).agg(F.bit_or("entries").alias("entries"))
        .join(sets.select(F.col("set_id").alias("head"), F.col("size").alias("size_head"), F.col("parity").alias("parity_head")), "head")
        .join(sets.select(F.col("set_id").alias("other"), "size", "parity"), "other")
        .select("head", "other", "entries", "size", "parity", _may_be_similar("", "_head").alias("possible")).checkpoint()
    )
    possible = pairs.where("possible")
    nearest = possible.groupBy("other").agg(F.max_by("head", F.struct(F.bit_count("entries"), "head")).alias("head"))
    compared = _compared(documents, sets, nearest.select("head", "other")).checkpoint()
    component = _joined(compared).checkpoint()
    apart = _with_roots(possible.join(compared, ["head", "other"], "left_anti"), component).where("root <> head_root")
    others = _compared(documents, sets, apart.select("head", "other")).checkpoint()
    component = _joined(others, component).checkpoint()
    rest = _still_possible(pairs, compared.union(others), component).checkpoint()
    if not rest.isEmpty():
        component = _joined(_compared(documents, sets, rest), component).checkpoint()
    smallest = (
        component.join(sets, F.col("node") == F.col("set_id")).groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    of_set = (
        sets.join(component, F.col("set_id") == F.col("node"), "left").join(smallest, "root", "left")
        .select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
    return rows.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"), "text_hash"
    )


def _joined(compared: DataFrame, component: DataFrame | None = None) -> DataFrame:
    """Components (``node``, ``root``) of the links found, and of those known before."""
    links = compared.where("linked").select(F.col("head").alias("a"), F.col("other").alias("b"))
    return connected_components(links if component is None else links.union(component.select("root", "node")))


def _with_roots(pairs: DataFrame, component: DataFrame) -> DataFrame:
    """``pairs`` with the components of both sets (``root`` and ``head_root``); a set without links is its own."""
    return (
        pairs.join(component.select(F.col("node").alias("other"), "root"), "other", "left")
        .join(component.select(F.col("node").alias("head"), F.col("root").alias("head_root")), "head", "left")
        .withColumns({"root": F.coalesce("root", "other"), "head_root": F.coalesce("head_root", "head")})
    )


def _still_possible(pairs: DataFrame, compared: DataFrame, component: DataFrame) -> DataFrame:
    """Pairs that were filed with the same head, may be similar, and are not yet connected."""
    near = (
        _with_roots(pairs, component).join(compared.select("head", "other", "similarity"), ["head", "other"], "left")
        .select("head", "other", "entries", "size", "parity", "similarity", "root", (F.col("root") == F.col("head_root")).alias("joined"))
    )
    failed = near.where("not joined").drop("joined")
    failed = failed.toDF(*(c if c == "head" else f"{c}_left" for c in failed.columns))
    return (
        near.join(failed, "head")
        .where("root <> root_left and entries & entries_left <> 0 and (joined or other < other_left)")
        .where("coalesce(abs(similarity - similarity_left) <= 0.25 + 1e-9, true)").where(_may_be_similar("", "_left"))
        .select(F.least("other", "other_left").alias("head"), F.greatest("other", "other_left").alias("other")).distinct()
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each component, the one with the least id.

    Of rows that repeat an id and its text, one stays. Rows without an id all stay.
    """
    hashed, kept_id, kept_hash = (spare_name(documents, name) for name in ("text_hash", "kept_id", "kept_hash"))
    kept = (
        similar_components(documents).where("doc_id is not null").withColumn("alone", F.expr("if(n_shingles = 0, text_hash, null)"))
        .groupBy("component_id", "alone").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept"))
        .select(F.col("kept.doc_id").alias(kept_id), F.col("kept.text_hash").alias(kept_hash))
    )
    named = documents.where("doc_id is not null").withColumn(hashed, F.xxhash64("text"))
    stay = named.join(kept, (F.col("doc_id") == F.col(kept_id)) & (F.col(hashed) == F.col(kept_hash)), "left_semi")
    return stay.dropDuplicates(["doc_id", hashed]).drop(hashed).union(documents.where("doc_id is null"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its set size and the component of documents it is linked with."""
    return similar_components(read_table(spark, data_dir, "documents")).drop("text_hash")
