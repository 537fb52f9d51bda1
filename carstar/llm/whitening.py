"""Whitens embeddings: projects them on their principal components, each scaled to unit variance.

Entries become whole numbers, ``floor(64 * entry) + 1000000``, so that all sums are exact, whatever
order they are added in. The products of dimensions are summed without multiplying rows. Within a
slice of rows each dimension is shifted to start from 0, and its values are cut into bit planes: one
bit per row, packed into 64-bit words. Two planes have as many ones in common as the population
count of their AND, and each such count weighs two to the power of both planes' places. Tasks add up
their slices; Spark adds up the tasks. The scatter is then centred in whole numbers, and only the
finished covariance becomes floating point for its eigenvectors.

Left out are null vectors, those with null or non-finite entries, and those whose length is not the
most common one (the longest, if several are). Entries beyond ``LARGEST`` count as that. A component
without variance gives 0 for every vector. Vectors with equal or null ids are separate ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carstar.sources.tables import read_table

SCALE, OFFSET = 64, 1_000_000
#: Bound of an entry's size after scaling; sums over 10^10 rows then fit 38 digits.
LARGEST = 2**45
#: Rows whose planes are counted at once.
SLICE = 1 << 14
COMPONENTS = 32


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be whitened."""
    entries = F.col("embedding").cast("array<double>")
    whole = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.select("vec_id", entries.alias("vector")).where(whole & (F.size(entries) > 0))
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    common = lengths.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    return rows.where(F.size("vector") == F.lit(common))


def _whole_numbers(batch: pa.RecordBatch) -> np.ndarray:
    """Entries less ``OFFSET``, a row per vector."""
    flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(batch), -1)


def scatter(rows: np.ndarray) -> np.ndarray:
    """Sums of products of each two columns of non-negative whole numbers, exactly, by bit planes."""
    dims = rows.shape[1]
    planes = max(int(rows.max()).bit_length(), 1)
    bits = (rows.T[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    packed = np.packbits(bits.astype(np.uint8).reshape(dims * planes, -1), axis=1)
    words = np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)
    common = np.zeros((len(words), len(words)), np.int64)
    for k, plane in enumerate(words):
        common[k, k:] = common[k:, k] = np.bitwise_count(plane & words[k:]).sum(axis=1, dtype=np.int64)
    weights = np.array([1 << k for k in range(planes)], object)
    by_dimension = common.reshape(dims, planes, dims, planes).astype(object)
    return np.tensordot(np.tensordot(by_dimension, weights, (3, 0)), weights, (1, 0))


@dataclass
class Whitening:
    """Statistics of ``n`` fitted vectors and their leading components."""

    n: int
    sums: np.ndarray  # whole numbers: per dimension, over all vectors, less n * OFFSET
    components: np.ndarray  # a unit vector per column
    variances: np.ndarray
    explained: np.ndarray

    def project(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whitened rows, and for each row the sum of squares of ``n * x - sums``."""
        centred = rows.astype(object) * self.n - self.sums
        squares = (centred * centred).sum(axis=1)
        scale = np.where(self.variances > 0, self.variances, np.inf) ** -0.5
        return (centred / self.n).astype(float) @ self.components * scale, squares


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of all ``vectors``, or None if there are none.

    What reaches the driver is one number for each two dimensions.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, 0, 0
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                rows = _whole_numbers(batch.slice(at, SLICE))
                least = rows.min(axis=0)
                shifted = rows - least
                low, above = least.astype(object), shifted.sum(axis=0, dtype=object)
                crossed = np.outer(low, above)
                products = products + scatter(shifted) + crossed + crossed.T + np.outer(low, low) * len(rows)
                sums, count = sums + above + low * len(rows), count + len(rows)
        if count:
            dims = len(sums)
            i, j = np.triu_indices(dims)
            left = np.concatenate([[-1], np.full(dims, -1), i])
            right = np.concatenate([[-1], np.arange(dims), j])
            totals = [count, *sums, *products[i, j]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(left, pa.int32()), pa.array(right, pa.int32()), pa.array([str(t) for t in totals])], names=["i", "j", "total"]
            )

    parts = vectors.select("vector").mapInArrow(add_up, "i int, j int, total string")
    totals = parts.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    if not totals:
        return None
    total = {(r["i"], r["j"]): int(r["total"]) for r in totals}
    n = total[-1, -1]
    dims = max(j for _, j in total) + 1
    sums = np.array([total[-1, j] for j in range(dims)], object)
    # Python divides whole numbers of any size with one rounding.
    covariance = np.array(
        [[(n * total[min(i, j), max(i, j)] - sums[i] * sums[j]) / (n * n) for j in range(dims)] for i in range(dims)], float
    )
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    least = values[0] * dims * np.finfo(float).eps  # below this a value is rounding error
    values = np.where(values > least, values, 0)
    trace = np.trace(covariance)
    return Whitening(n, sums, axes[:, :components], values[:components], values[:components] / trace if trace > 0 else values[:components])


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest difference.

    Components without variance don't count.
    """
    kept = np.flatnonzero(fitted.variances > 0)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = products = None
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                white = fitted.project(_whole_numbers(batch.slice(at, SLICE)))[0][:, kept]
                sums = white.sum(axis=0) + (0 if sums is None else sums)
                products = white.T @ white + (0 if products is None else products)
        if sums is not None:
            values = np.concatenate([sums, products.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "value"])

    if not len(kept):
        return 0.0
    totals = vectors.select("vector").mapInArrow(add_up, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    values = np.array([r["value"] for r in totals.orderBy("place").collect()]) / fitted.n
    means, products = values[: len(kept)], values[len(kept) :].reshape(len(kept), len(kept))
    return float(np.abs(products - np.outer(means, means) - np.eye(len(kept))).max())


WHITENED = "vec_id {id_type}, deviation decimal(38,0), whitened array<double>"


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Per vector: ``vec_id``, ``deviation`` (exact sum of squares of ``n * x - sums``) and ``whitened``, an entry per component."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                white, squares = fitted.project(_whole_numbers(part))
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"], pa.array([str(s) for s in squares]), pa.array(list(white), pa.list_(pa.float64()))],
                    names=["vec_id", "deviation", "whitened"],
                )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    done = vectors.mapInArrow(project, f"vec_id {kind}, deviation string, whitened array<double>")
    return done.withColumn("deviation", F.expr("try_cast(deviation as decimal(38,0))"))


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector on each of the leading components, with how well the whitening fits.

    ``deviation`` is null where it needs more than 64 bits.
    """
    vectors = usable(read_table(spark, data_dir, "embeddings"))
    fitted = fit_whitening(vectors)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], schema)
    shares = F.array(*(F.lit(float(e)) for e in fitted.explained))
    rows = whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"), "whitened",
        F.element_at(shares, F.col("place") + 1).alias("explained"), F.lit(identity_error(vectors, fitted)).alias("identity_error"),
    )
