"""Benchmark items inside documents, by MinHash containment search over size partitions.

An item is much shorter than a document, so their MinHash signatures hardly
ever agree. Items are therefore partitioned by size, and for each partition
documents are read as overlapping windows a few times as long as its items:
any copy lies whole in one window, where it makes up a good part of the
shingles. A window that shares a minimum with an item under one of the hash
functions is a candidate. Exact containment of the item's shingles in the whole
document decides.

Items are the stated query set and are broadcast in blocks of bounded size.
Every block reads the documents once, and no document is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.llm.hashing import WORD_BYTES, Words, byte_runs, hashed_words, lower_ascii, shingles

FUNCTIONS = 64
MULTIPLIERS = np.random.default_rng(17).integers(1, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
GROWTH = 1.5
BLOCK_ITEMS = 20_000
FOUND = "array<struct<item_id:long,containment:double>>"


class Partition(NamedTuple):
    """Items of like size that are compared on shingles of the same length."""

    shingle: int
    longest: int
    items: np.ndarray  # positions in the block
    minima: list[tuple[np.ndarray, np.ndarray]]  # for each hash function sorted minima and their items


class Block(NamedTuple):
    ids: list[int]
    sets: list[np.ndarray]
    partitions: list[Partition]


def _words(content: np.ndarray, bounds: np.ndarray) -> Words:
    return hashed_words(lower_ascii(content), bounds, WORD_BYTES)


def _block(ids: list[int], texts: pa.Array, size: int) -> Block:
    """Shingle sets and signatures of items; items without a word are left out."""
    sets, grams = [], []
    for _, content, bounds in byte_runs(texts):
        words = _words(content, bounds)
        for i in range(len(bounds) - 1):
            own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
            grams.append(min(size, len(own)))
            sets.append(np.unique(shingles(Words(own, np.array([0, len(own)])), max(grams[-1], 1)).hashes))
    classes: dict[tuple[int, int], list[int]] = {}
    for i, (gram, own) in enumerate(zip(grams, sets, strict=True)):
        if gram:
            classes.setdefault((gram, int(np.log(len(own)) / np.log(GROWTH))), []).append(i)
    partitions = []
    for (gram, _), members in sorted(classes.items()):
        minima = []
        for a in MULTIPLIERS:
            lowest = np.array([(sets[i] * a).min() for i in members], np.uint64)
            order = np.argsort(lowest, kind="stable")
            minima.append((lowest[order], np.array(members)[order]))
        partitions.append(Partition(gram, max(len(sets[i]) for i in members), np.array(members), minima))
    return Block(ids, sets, partitions)


def _candidates(found: Words, part: Partition) -> set[tuple[int, int]]:
    """(row, item) pairs where a window of the row shares a minimum with the item."""
    hashes, bounds = found
    counts = np.diff(bounds)
    stride = part.longest
    steps = -(-counts // stride)
    if not steps.sum():
        return set()
    rows = np.repeat(np.arange(len(counts)), steps)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(steps) - steps, steps)
    begins = np.repeat(bounds[:-1], steps) + nth * stride
    joins = np.append(rows[1:] == rows[:-1], False)  # a window is a step and the next one of the same row
    pairs = set()
    for a, (lowest, items) in zip(MULTIPLIERS, part.minima, strict=True):
        step = np.minimum.reduceat(hashes * a, begins)
        window = np.where(joins, np.minimum(step, np.append(step[1:], 0)), step)
        left, right = np.searchsorted(lowest, window, "left"), np.searchsorted(lowest, window, "right")
        for w in np.flatnonzero(right > left):
            pairs.update((int(rows[w]), int(i)) for i in items[left[w] : right[w]])
    return pairs


def _search(texts: pa.Array, block: Block, threshold: float) -> pa.Array:
    out: list[list[dict]] = []
    for _, content, bounds in byte_runs(texts):
        words = _words(content, bounds)
        hits: list[list[dict]] = [[] for _ in range(len(bounds) - 1)]
        for gram in sorted({p.shingle for p in block.partitions}):
            found = shingles(words, gram)
            pairs = set().union(*(_candidates(found, p) for p in block.partitions if p.shingle == gram))
            for row, item in sorted(pairs):
                own = found.hashes[found.bounds[row] : found.bounds[row + 1]]
                share = float(np.isin(block.sets[item], own).mean())
                if share >= threshold:
                    hits[row].append({"item_id": block.ids[item], "containment": share})
        out += hits
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
    return pa.array(out, kind)


def _search_column(spark: SparkSession, block: Block, threshold: float):
    shared = spark.sparkContext.broadcast(block)

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _search(texts, shared.value, threshold)

    return search


def benchmark_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle: int = 5, text_col: str = "text"
) -> Column:
    """A column with the items of which at least `threshold` of the shingles are in the row's text.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case. `items` has item_id and text. An item with fewer words than a shingle
    is looked for as one run of its words; one without words is never found.
    Items without an identifier are found too, with a null item_id.
    Null and empty texts hold nothing.
    """
    spark = docs.sparkSession
    lists, ids, texts = [], [], []

    def flush():
        if ids:
            search = _search_column(spark, _block(list(ids), pa.array(texts, pa.string()), shingle), threshold)
            lists.append(search(text_col))
            ids.clear()
            texts.clear()

    for row in items.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        if len(ids) == BLOCK_ITEMS:
            flush()
    flush()
    return F.concat(*lists) if lists else F.array().cast(FOUND)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, with the share of the item's shingles."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    items = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    found = docs.select("doc_id", benchmark_items(docs, items).alias("_found"))
    return found.select("doc_id", F.inline("_found"))
