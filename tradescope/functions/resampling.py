"""Means of many bootstrap replicates at once, in numpy.

A row's draws come from a hash of (seed, replicate, row key), the same as
Spark's ``xxhash64``. They depend on nothing else, so sums over any parts of a
group add up to those of the whole group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

_NUMBERS = "n long, {} double, least double, greatest double"
PARTIAL_SUMS = f"{_NUMBERS.format('total')}, sums array<double>, drawn array<long>"
MERGED_BOUNDS = f"{_NUMBERS.format('mean')}, bounds array<double>"

# Draws that are held in memory at once.
BLOCK = 500_000

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _finished(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _P2
    x = (x ^ (x >> np.uint64(29))) * _P3
    return x ^ (x >> np.uint64(32))


def _hashed_int(x: np.ndarray, state: np.ndarray) -> np.ndarray:
    x = (x & np.uint64(0xFFFFFFFF)) * _P1
    return _finished(_rotated((state + _P5 + np.uint64(4)) ^ x, 23) * _P2 + _P3)


def _hashed_long(x: np.ndarray, state: np.ndarray) -> np.ndarray:
    x = _rotated(x * _P2, 31) * _P1
    return _finished(_rotated((state + _P5 + np.uint64(8)) ^ x, 27) * _P1 + _P4)


def replicate_states(seed: int, n_boot: int) -> np.ndarray:
    """The hash of (seed, replicate) for the replicates 1 to n_boot."""
    hashed = _hashed_int if -(2**31) <= seed < 2**31 else _hashed_long
    start = hashed(np.array([seed], np.int64).view(np.uint64), np.array([42], np.uint64))
    return _hashed_int(np.arange(1, n_boot + 1, dtype=np.uint64), start)


def _poisson1_bounds() -> list[np.uint64]:
    """The least 53-bit numbers at which a row is drawn once, twice, ... (inverse CDF of Poisson(1))."""
    total, term, bounds = 0.0, math.exp(-1.0), []
    for k in range(10):
        total += term
        bounds.append(np.uint64(math.ceil(total * 2**53)))
        term /= k + 1
    return bounds


POISSON1 = _poisson1_bounds()


def draws(keys: np.ndarray, states: np.ndarray) -> np.ndarray:
    """How often each row (64-bit key) is drawn in each replicate.  Shape: rows, replicates."""
    uniform = _hashed_long(keys.view(np.uint64)[:, None], states) & np.uint64(2**53 - 1)
    times = np.zeros(uniform.shape, np.uint8)
    for bound in POISSON1:
        reached = uniform >= bound
        if not reached.any():
            break
        times += reached
    return times


def partial_sums(n_group: int, seed: int, n_boot: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums per run of rows of one group, for ``mapInArrow``.

    Rows are the group's columns, the value and the key. Columns returned:
    group..., n, total, least, greatest, sums (of drawn values, by replicate),
    drawn (rows drawn, by replicate).
    """
    size = max(1, BLOCK // n_boot)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = replicate_states(seed, n_boot)
        for batch in batches:
            for first in range(0, batch.num_rows, size):
                rows = batch.slice(first, size)
                head = np.zeros(rows.num_rows, bool)
                head[0] = True
                for column in rows.columns[:n_group]:
                    codes = column.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
                    head[1:] |= codes[1:] != codes[:-1]
                starts = np.flatnonzero(head)
                v, keys = (c.to_numpy(zero_copy_only=False) for c in rows.columns[n_group:])
                times = draws(keys, states)
                drawn = np.multiply(v[:, None], times, out=np.zeros(times.shape), where=times > 0)
                offsets = pa.array(np.arange(len(starts) + 1, dtype=np.int32) * n_boot)
                yield pa.RecordBatch.from_arrays(
                    [
                        *[c.take(pa.array(starts)) for c in rows.columns[:n_group]],
                        pa.array(np.diff([*starts, len(v)]), pa.int64()),
                        *[pa.array(f.reduceat(v, starts)) for f in (np.add, np.fmin, np.maximum)],
                        pa.ListArray.from_arrays(offsets, np.add.reduceat(drawn, starts, 0).ravel()),
                        pa.ListArray.from_arrays(offsets, np.add.reduceat(times, starts, 0, np.int64).ravel()),
                    ],
                    [*rows.schema.names[:n_group], "n", "total", "least", "greatest", "sums", "drawn"],
                )

    return summed


def percentile(ordered: np.ndarray, fraction: float) -> float:
    """Percentile of sorted values, with linear interpolation between neighbours."""
    place = fraction * (len(ordered) - 1)
    below, above = math.floor(place), math.ceil(place)
    low, high = ordered[below], ordered[above]
    return float(low if low == high else (above - place) * low + (place - below) * high)


def merged_bounds(fractions: Sequence[float], names: Sequence[str]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """One row per group from its partial sums, for ``applyInArrow``.

    Columns returned: group..., n, mean, least, greatest, bounds (the
    percentiles of the replicates' means; empty if no row was ever drawn).
    """

    def merged(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, least, greatest, sums, drawn = 0, 0.0, math.nan, -math.inf, 0.0, 0
        for batch in batches:
            part = {c: batch.column(c).to_numpy() for c in ("n", "total", "least", "greatest")}
            n, total = n + int(part["n"].sum()), total + float(part["total"].sum())
            least, greatest = np.fmin(least, np.fmin.reduce(part["least"])), np.maximum(greatest, part["greatest"].max())
            sums = sums + batch.column("sums").flatten().to_numpy().reshape(batch.num_rows, -1).sum(0)
            drawn = drawn + batch.column("drawn").flatten().to_numpy().reshape(batch.num_rows, -1).sum(0)
        means = np.sort(sums[drawn > 0] / drawn[drawn > 0])
        bounds = [percentile(means, f) for f in fractions] if len(means) else []
        found = [[n], [total / n], [float(least)], [float(greatest)], pa.array([bounds], pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(
            [*[pa.array([k.as_py()], k.type) for k in key], *[pa.array(c) if isinstance(c, list) else c for c in found]],
            [*names, "n", "mean", "least", "greatest", "bounds"],
        )

    return merged
