"""Phrases whose words stand together more often than their parts suggest, for each language.

Words are numbered by falling frequency over the whole corpus, and texts are
rewritten as runs: a few megabytes of one language, as arrays of numbers. Only
frequent words and phrases can be part of a frequent phrase, so phrases grow
word by word. Within a run, pairs of neighbouring numbers are counted. Those
that are frequent in the corpus are numbered again by frequency, and pairs of
these overlapping pairs are the phrases of one more word.

Pairs are counted in square tiles of numbers. The tiles of frequent numbers,
where most pairs fall, are addressed directly; the other pairs are sorted.
Spark adds up the counts of all runs. Which phrases are frequent is sent to
the tasks as a filter of fixed size; what it lets through by mistake is
counted exactly like the rest and then dropped.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradescope.functions.ranking import global_position
from tradescope.llm.columns import briefly_stored, parked

RUN_BYTES = 8_000_000
BREAKS = b".,;:!?\n\x0b\x0c\r"
# Lower-cases A-Z, turns tabs into spaces and all breaks into line feeds.
CLEANED = bytes(ord("\n") if b in BREAKS else ord(" ") if b == 9 else b + 32 * (65 <= b <= 90) for b in range(256))
SIDE = 1024  # of a tile, in numbers
CORNER = 8  # tiles along the edge of the area where tiles may be addressed directly
FILTER_BITS = 26
FACTORS = (1_000_000_007, 805_459_861, 715_827_883)  # below 2^30, so that the sum of three products fits in a long
LONGEST = 4


def _coded(docs: DataFrame) -> DataFrame:
    """Runs of texts as the places of their words in a list of the run's words; 0 stands between pieces."""

    def run_of(lang: str, texts: list[bytes]) -> tuple:
        numbers = defaultdict(count().__next__, {b"\n": 0, b"": 1})
        numbers.default_factory = count(2).__next__
        words = b"\n".join(texts).translate(CLEANED).replace(b"\n", b" \n ").split(b" ")
        codes = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        codes = np.maximum(codes[codes != 1] - 1, 0)
        found = [w for w, n in numbers.items() if n > 1]
        return lang, _packed(codes), found, np.bincount(codes, minlength=len(found) + 1)[1:]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0

        def flushed() -> Iterator[pa.RecordBatch]:
            for lang, texts in held.items():
                lang, codes, words, n = run_of(lang, texts)
                words = pa.array(words, pa.binary()).cast(pa.string())
                bounds = pa.array([0, len(words)], pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, x) for x in (words, pa.array(n, pa.int64()))]
                yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([codes]), *lists], ["lang", "codes", "words", "counts"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                content = text.as_py()
                held[lang.as_py()].append(content)
                size += len(content)
                if size >= RUN_BYTES:
                    yield from flushed()
                    size = 0
        yield from flushed()

    texts = docs.select(F.coalesce("lang", F.lit("und")), F.coalesce("text", F.lit("")).cast("binary"))
    runs = texts.mapInArrow(code, "lang string, codes binary, words array<string>, counts array<long>")
    return runs.withColumn("run", F.monotonically_increasing_id())


def pair_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of numbers and how often each occurs. Numbers start at 0, frequent ones first."""
    tile = np.where(np.maximum(left, right) < CORNER * SIDE, left // SIDE * CORNER + right // SIDE, CORNER**2)
    full = np.bincount(tile, minlength=CORNER**2 + 1)[:-1] >= SIDE**2 // 8
    lefts, rights, counts = [], [], []
    for k in np.flatnonzero(full):
        own = tile == k
        cells = np.bincount(left[own] % SIDE * SIDE + right[own] % SIDE, minlength=SIDE**2)
        used = np.flatnonzero(cells)
        lefts.append(used // SIDE + k // CORNER * SIDE)
        rights.append(used % SIDE + k % CORNER * SIDE)
        counts.append(cells[used])
    sparse = ~np.append(full, False)[tile]
    keys, n = np.unique(left[sparse].astype(np.int64) << 32 | right[sparse], return_counts=True)
    return np.concatenate([*lefts, keys >> 32]), np.concatenate([*rights, keys & 0xFFFFFFFF]), np.concatenate([*counts, n])


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers with their high bytes apart from the low ones, which compresses better."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def _looked_up(values: np.ndarray, keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """For each value the number of its key, 0 where there is none."""
    if not len(keys):
        return np.zeros(len(values), np.int64)
    order = np.argsort(keys)
    at = np.minimum(np.searchsorted(keys, values, sorter=order), len(keys) - 1)
    return np.where(keys[order[at]] == values, numbers[order[at]], 0)


def _word_columns(length: int) -> list[str]:
    return [f"w{k}" for k in range(1, length + 1)]


def _slot(words: list) -> Column | np.ndarray:
    """The bit of the filter that stands for a phrase, given each word's numbers as columns of Spark or numpy."""
    mixed = sum(w * f for w, f in zip(words, FACTORS, strict=False))
    if isinstance(mixed, Column):
        return F.shiftright(mixed, 20).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    return mixed >> 20 & (1 << FILTER_BITS) - 1


def _filter(phrases: DataFrame, length: int) -> np.ndarray:
    """Bits that are set for all phrases, in an array of fixed size."""
    slot = _slot([F.col(w).cast("long") for w in _word_columns(length)])
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    words = phrases.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits


def _grown(numbers: np.ndarray, length: int, filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The run's phrases of `length` words that may be frequent, as rows of word numbers, and their counts."""
    words, numbers = np.unique(np.append(numbers, 0), return_inverse=True)
    words, numbers = words.astype(np.int64)[:, None], numbers[:-1]
    for size in range(2, length + 1):
        whole = (numbers[:-1] > 0) & (numbers[1:] > 0)
        left, right, n = pair_counts(numbers[:-1][whole] - 1, numbers[1:][whole] - 1)
        found = np.column_stack([words[left + 1], words[right + 1][:, -1]])
        if size == length:
            return found, n
        slots = _slot(list(found.T))
        kept = np.flatnonzero(filters[size - 2][slots >> 6] >> (slots & 63) & 1)
        kept = kept[np.argsort(-n[kept], kind="stable")]
        pairs = np.where(whole, numbers[:-1].astype(np.int64) << 32 | numbers[1:], 0)
        numbers = _looked_up(pairs, left[kept] + 1 << 32 | right[kept] + 1, np.arange(1, len(kept) + 1))
        words = np.concatenate([np.zeros((1, size), np.int64), found[kept]])
    raise ValueError("phrases have two words at least")


def _counted(runs: DataFrame, length: int, filters: list[np.ndarray]) -> DataFrame:
    """Phrases of each run by the numbers of their words, with their counts there."""
    shared = runs.sparkSession.sparkContext.broadcast(filters)
    columns = _word_columns(length)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes in batch.column(0):
                found, n = _grown(_numbers(codes), length, shared.value)
                yield pa.RecordBatch.from_arrays([*(pa.array(w, pa.int32()) for w in found.T), pa.array(n, pa.int64())], [*columns, "n"])

    return runs.select("codes").mapInArrow(phrases, ", ".join(f"{w} int" for w in columns) + ", n long")


def _renumbered(runs: DataFrame, names: DataFrame) -> DataFrame:
    """The runs with the corpus-wide numbers of frequent words, 0 for others.

    `names` has run, place (in the run's list of words) and w1 for every frequent word of a run.
    """

    def renumber(runs: pa.Table, names: pa.Table) -> pa.Table:
        places, numbers = names["place"].to_numpy(), names["w1"].to_numpy()
        out = [_packed(_looked_up(_numbers(codes), places, numbers)) for chunk in runs["codes"].chunks for codes in chunk]
        return pa.table({"codes": pa.array(out, pa.binary())})

    wanted = names.select(F.col("run").alias("of"), "place", "w1").groupBy("of")
    return runs.select("run", "codes").groupBy("run").cogroup(wanted).applyInArrow(renumber, "codes binary")


def frequent_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, list[DataFrame]]:
    """The number of words of each language, and for each length the phrases that occur at least `least` times.

    Phrases have the numbers of their words (w1, w2, ...), lang, phrase, last
    (word), n, heads and tails: how often their first and last 1, 2, ... words
    occur.
    """
    with briefly_stored(_coded(docs), "coded-texts") as coded:
        words = coded.select("run", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w"))
        words = words.select("run", "lang", (F.col("place") + 1).alias("place"), F.col("w.words").alias("phrase"), "w.counts")
        total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
        sizes = parked(coded.groupBy("lang").agg(F.sum(total).alias("n")))
        found = parked(words.groupBy("lang", "phrase").agg(F.sum("counts").alias("n")).where(F.col("n") >= least))
        found = global_position(found, [F.desc("n"), F.col("lang"), F.col("phrase")], "w1")
        one = F.array("n")
        lengths = [parked(found.select("w1", "lang", "phrase", F.col("phrase").alias("last"), "n", one.alias("heads"), one.alias("tails")))]
        names = words.drop("counts").join(lengths[0].select("lang", "phrase", "w1"), ["lang", "phrase"])
        with briefly_stored(_renumbered(coded, names), "numbered-texts") as runs:
            filters = []
            for length in range(2, LONGEST + 1):
                columns = _word_columns(length)
                counted = _counted(runs, length, filters).groupBy(*columns).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
                shorter = lengths[-1]
                left = shorter.select(*columns[:-1], "lang", "phrase", "heads")
                right = shorter.select(*(F.col(a).alias(b) for a, b in zip(columns, columns[1:], strict=False)), "last", "tails")
                longer = counted.join(left, columns[:-1]).join(right, columns[1:])
                phrase = F.concat_ws(" ", "phrase", "last").alias("phrase")
                sums = [F.concat(c, F.array("n")).alias(c) for c in ("heads", "tails")]
                lengths.append(parked(longer.select(*columns, "lang", phrase, "last", "n", *sums)))
                if length < LONGEST:
                    filters.append(_filter(lengths[-1], length))
    return sizes, lengths


def _lowest_cut(length: int) -> Column:
    """Of the ways to cut a phrase in two, the one with the lowest score: score, words before it, and both parts' counts."""
    cuts = []
    for k in range(1, length):
        first, rest = F.get("heads", F.lit(k - 1)), F.get("tails", F.lit(length - k - 1))
        wide = [c.cast("decimal(19,0)") for c in (F.col("n"), first, rest)]
        score = F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * wide[0], wide[1] + wide[2])
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), first.alias("l"), rest.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The best phrases of 2 to 4 words of each language, with lang, rank, phrase, a, l, r, n and score.

    `docs` has lang (null: 'und') and text (null: empty); other columns are
    not read. A phrase occurs a times, and the parts of its weakest cut l and r
    times. The score is 2,000,000 a / (l + r), rounded down. Phrases with
    `covered` percent of their places inside one longer phrase are left out.
    Repeated rows count each time; an empty table gives an empty result.
    """
    sizes, lengths = frequent_phrases(docs, least)
    kept = []
    for length, phrases in enumerate(lengths[1:], 2):
        scored = phrases.withColumn("cut", _lowest_cut(length))
        if length < LONGEST:
            # What covers a phrase from further up also covers it from the next length.
            own, longer = _word_columns(length), _word_columns(length + 1)
            parts = [F.struct(*(F.col(a).alias(b) for a, b in zip(c, own, strict=True))) for c in (longer[:-1], longer[1:])]
            inside = lengths[length].select(F.explode(F.array(*parts)).alias("part"), F.col("n").alias("above")).select("part.*", "above")
            scored = scored.join(inside.groupBy(*own).agg(F.max("above").alias("above")), own, "left")
            wide = [F.coalesce(F.col(c), F.lit(0)).cast("decimal(19,0)") for c in ("above", "n")]
            scored = scored.where(100 * wide[0] < covered * wide[1])
        kept.append(scored.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"))
    rows = kept[0].union(kept[1]).union(kept[2])
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of every language of the documents."""
    return collocations(spark.read.parquet(os.path.join(folder, "documents.parquet")).select("lang", "text"))
