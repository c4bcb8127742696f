"""Whitening of embeddings, with a covariance from exact integer cross-products.

Entries are quantised to integers and shifted to start at zero in every
dimension. A task packs each bit plane of each dimension across its rows into
64-bit words. The bits that two planes share are then counted by AND and
popcount, and weighting these counts by the planes' powers of two gives the
dimensions' cross-product. One more dimension that is always 1 yields the sums
and the number of rows the same way.

Spark adds up the counts of all tasks. Only one number per pair of dimensions
and power of two reaches the driver, which centres the products as integers of
any size. So rounding first occurs in the eigenvectors.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE, SHIFT = 64, 1_000_000
LARGEST = 2.0**55  # of an entry; beyond it the quantised value leaves the range of a long
COUNTS = "a int, b int, power int, n long"
WHITENED = "struct<deviation:long,whitened:array<double>>"
LONGEST = np.iinfo(np.int64).max


class Whitening(NamedTuple):
    """The quantised vectors' count, lowest entries and sums (exact), and their components."""

    n: int
    low: np.ndarray
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    bits: int


def usable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows that can be whitened: without null, non-finite or enormous entries, all of the same length.

    Of several lengths the most frequent counts, on a tie the greater.
    """
    vector = F.col(vector_col)
    good = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    rows = vectors.where(vector.isNotNull() & good & (F.size(vector) > 0))
    lengths = rows.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    length = lengths.first()
    return rows.where(F.size(vector_col) == (length["length"] if length else 0))


def _quantised(vectors: pa.Array) -> np.ndarray:
    """Rows of long integers floor(64 x) + 1,000,000."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * entries).astype(np.int64).reshape(len(vectors), -1) + SHIFT


def _ranges(vectors: DataFrame) -> list[tuple[int, int]]:
    """The least and greatest quantised entry of each dimension."""

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _quantised(batch.column(0))
                columns = [np.arange(x.shape[1]), x.min(0), x.max(0)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["dimension", "low", "high"])

    found = vectors.mapInArrow(extremes, "dimension long, low long, high long")
    merged = found.groupBy("dimension").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return [(r.low, r.high) for r in merged.orderBy("dimension").collect()]


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit planes of non-negative integers (rows x dimensions): one row of 64-bit words per bit and dimension."""
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.uint64)
    padded[: len(values)] = values
    planes = [np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=0).T for b in range(bits)]
    return np.ascontiguousarray(np.concatenate(planes)).view(np.uint64)


def shared_bits(planes: np.ndarray) -> np.ndarray:
    """For each pair of planes, in how many rows both have a one."""
    counts = np.zeros((len(planes), len(planes)), np.int64)
    for k, plane in enumerate(planes):
        counts[k, k:] = np.bitwise_count(plane & planes[k:]).sum(1, dtype=np.int64)
    return np.maximum(counts, counts.T)


def cross_products(vectors: DataFrame, low: np.ndarray, bits: int) -> list[list[int]]:
    """Exact sums of products of all pairs of dimensions, each less its lowest entry; the last one is always 1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                values = _quantised(batch.column(0)) - low
                total = total + shared_bits(bit_planes(np.column_stack([values, np.ones(len(values), np.int64)]), bits))
        if np.ndim(total):
            size = len(total) // bits
            by_bit = total.reshape(bits, size, bits, size)
            a, b = np.triu_indices(size)
            for power in range(2 * bits - 1):
                n = sum(by_bit[i, a, power - i, b] for i in range(max(0, power - bits + 1), min(power, bits - 1) + 1))
                columns = [pa.array(c, pa.int32()) for c in (a, b, np.full(len(a), power))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int64())], ["a", "b", "power", "n"])

    size = len(low) + 1
    products = [[0] * size for _ in range(size)]
    for a, b, power, n in vectors.mapInArrow(count, COUNTS).groupBy("a", "b", "power").agg(F.sum("n")).collect():
        products[a][b] += n << power
        if a != b:
            products[b][a] += n << power
    return products


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 32) -> Whitening | None:
    """Fit on all rows of `vectors`, which `usable` has chosen; None if there are none.

    Directions without variance, as far as double precision can tell, are not
    components: nothing can be scaled to unit variance there.
    """
    column = vectors.select(vector_col)
    ranges = _ranges(column)
    if not ranges:
        return None
    low = np.array([r[0] for r in ranges])
    bits = max(1, *(int(high - least).bit_length() for least, high in ranges))
    products = cross_products(column, low, bits)
    n, sums, size = products[-1][-1], products[-1][:-1], len(low)
    centred = [[n * products[a][b] - sums[a] * sums[b] for b in range(size)] for a in range(size)]
    covariance = np.array([[c / (n * n) for c in row] for row in centred])
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions[:, ::-1]
    kept = variances[:components] > max(variances[0], 0) * size * 2.0**-48
    kept = slice(0, int(kept.sum()))
    total = sum(centred[a][a] for a in range(size)) / (n * n)
    return Whitening(n, low, sums, variances[kept], directions[:, kept], total, bits)


def whitened(model: Whitening) -> Column:
    """A function of the vector column: its squared deviation from the mean (times n squared), and its components.

    The deviation is exact; it is null where it exceeds a long.
    """
    # The least type that holds n times an entry and the sum of squares: longs, or Python's integers.
    reach = model.n << model.bits
    kind = np.int64 if len(model.low) * reach**2 <= LONGEST else object
    weights = model.directions / np.sqrt(model.variances)

    @F.arrow_udf(WHITENED)
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            centred = np.zeros((0, len(model.low)), kind)
            if len(vectors):
                centred = (_quantised(vectors) - model.low).astype(kind) * model.n - np.array(model.sums, kind)
            deviation = [int(d) if d <= LONGEST else None for d in (centred * centred).sum(1)]
            scores = (centred / model.n).astype(np.float64) @ weights
            bounds = np.arange(len(vectors) + 1) * weights.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(scores.ravel()))
            yield pa.StructArray.from_arrays([pa.array(deviation, pa.int64()), lists], ["deviation", "whitened"])

    return project


def identity_error(scores: DataFrame, n: int) -> float:
    """The largest absolute entry of the covariance less the identity, of centred vectors in the only column."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                total = total + x.T @ x
        if np.ndim(total):
            a, b = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total.ravel())], ["a", "b", "product"])

    sums = scores.mapInArrow(products, "a long, b long, product double").groupBy("a", "b").agg(F.sum("product").alias("s"))
    errors = F.abs(F.col("s") / n - F.when(F.col("a") == F.col("b"), 1.0).otherwise(0.0))
    return sums.agg(F.max(errors)).first()[0] or 0.0


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Every usable embedding on its first whitened components, one row for each, with the quality of the fit.

    Null ids and repeated rows are kept. A table without usable vectors gives
    an empty result.
    """
    table = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).select("vec_id", "embedding")
    vectors = usable(table)
    model = fit_whitening(vectors, components=components)
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        kind = table.schema["vec_id"].dataType.simpleString()
        return spark.createDataFrame([], f"vec_id {kind}, {columns}")
    scored = vectors.select("vec_id", whitened(model)("embedding").alias("w"))
    error = identity_error(scored.select("w.whitened"), model.n)
    rows = scored.select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("place", "whitened"))
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
