"""Cross-entropy difference of texts between a target corpus and the whole corpus.

Two bigram models of the same form are counted: one on the target documents,
one on all documents. They share one vocabulary, the words of all documents. A
text's score is its loss per token under the target model minus that under the
background model: the lower, the more it reads like the target. Both models
leave out what they counted in the text itself, so being part of the target
doesn't make a text look like it. The target model starts from the shares of the
background model, so words that it has not seen don't look likelier there.

Every word and every pair of neighbours has a count of its own, named by a
64-bit hash. Texts are handled in runs of a few megabytes. A run sends each of
its words and pairs once, cut into ranges of hashes. The counts of a range are
summed over all runs, and each run gets back the sums for what it sent. So no
task holds more than one range or one run, and a frequent word weighs no more
than a rare one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.llm.columns import briefly_stored, parked, stored
from tradescope.llm.hashing import FACTORS, WORD_BYTES, byte_runs, hashed_words, lower_ascii, mixed

RANGE_BYTES = 16_000_000  # of text for each range of hashes
LEAST_RANGE_BITS = 10
SCORED = "n_tokens long, target_loss double, background_loss double"


def _runs(docs: DataFrame) -> DataFrame:
    """Runs of documents: their identifiers, the ends of their texts in bytes, and the compressed texts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, content, bounds in byte_runs(batch.column(1)):
                ids = batch.column(0).slice(first, len(bounds) - 1)
                columns = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (ids, pa.array(bounds[1:]))]
                text = pa.compress(content.tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([*columns, pa.array([text], pa.binary())], ["doc_ids", "ends", "texts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = docs.select("doc_id", "text").mapInArrow(pack, f"doc_ids array<{kind}>, ends array<long>, texts binary")
    return runs.withColumn("run", F.monotonically_increasing_id())


def _texts(ends: pa.Scalar, texts: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a run's texts and their bounds."""
    bounds = np.append(0, ends.values.to_numpy())
    return np.frombuffer(pa.decompress(texts.as_buffer(), int(bounds[-1]), "zstd"), np.uint8), bounds


def _marked(places: pa.Scalar, rows: int) -> np.ndarray:
    """Which of a run's rows are in the target, given their places (null: none)."""
    marked = np.zeros(rows, bool)
    if places.is_valid:
        marked[places.values.to_numpy()] = True
    return marked


def _grams(content: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words (even), then of all pairs (odd); the word that ends each pair; and the rows' bounds in the words."""
    hashes, own = hashed_words(lower_ascii(content), bounds, WORD_BYTES)
    follows = np.ones(len(hashes), bool)
    follows[own[:-1][own[:-1] < own[1:]]] = False
    ends = np.flatnonzero(follows)
    pairs = mixed(hashes[ends - 1] * FACTORS[0] + hashes[ends] * FACTORS[1])
    return np.concatenate([hashes & ~np.uint64(1), pairs | np.uint64(1)]), ends, own


def _heads(ordered: np.ndarray) -> np.ndarray:
    """Which of some sorted values differ from the one before."""
    heads = np.ones(len(ordered), bool)
    heads[1:] = ordered[1:] != ordered[:-1]
    return heads


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ordered = np.sort(grams)
    starts = np.flatnonzero(_heads(ordered))
    return ordered[starts], np.diff(np.append(starts, len(ordered)))


def _planes(values: np.ndarray) -> bytes:
    """Numbers with their high bytes apart from the low ones, which compresses better."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(packed: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _sent(runs: DataFrame, bits: int) -> DataFrame:
    """For each run and range of hashes, the words and pairs with their counts in target and all documents."""
    borders = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, places, *packed in zip(*(batch.column(c) for c in ("run", "places", "ends", "texts")), strict=True):
                content, bounds = _texts(*packed)
                grams, ends, own = _grams(content, bounds)
                if not len(grams):
                    continue
                chosen = np.repeat(_marked(places, len(bounds) - 1), np.diff(own))
                keys, n = _counted(grams)
                counts = np.zeros((2, len(keys)), np.int32)
                found, n_target = _counted(grams[np.concatenate([chosen, chosen[ends]])])
                counts[0, np.searchsorted(keys, found)] = n_target
                counts[1] = n
                edges = np.concatenate([[0], np.searchsorted(keys, borders), [len(keys)]])
                used = np.flatnonzero(np.diff(edges))
                parts = [slice(edges[k], edges[k + 1]) for k in used]
                # Hashes are sorted, so their differences are smaller than themselves.
                hashes = [_planes(np.diff(keys[p], prepend=np.uint64(0))) for p in parts]
                blobs = [pa.array(b, pa.binary()) for b in (hashes, [_planes(counts[:, p].ravel()) for p in parts])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run.as_py()] * len(used)), pa.array(used), *blobs], ["run", "range", "grams", "counts"]
                )

    return runs.mapInArrow(send, "run long, range long, grams binary, counts binary")


def _summed(sent: pa.Table) -> pa.Table:
    """The counts of one range over all runs, for each run in the order of what it sent."""
    keys = [np.cumsum(_from_planes(x, np.uint64), dtype=np.uint64) for x in sent["grams"]]
    counts = [_from_planes(x, np.int32).reshape(2, -1) for x in sent["counts"]]
    joined = np.concatenate(keys)
    order = np.argsort(joined)
    heads = _heads(joined[order])
    sums = np.add.reduceat(np.concatenate(counts, 1)[:, order], np.flatnonzero(heads), 1, np.int64)
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(heads) - 1
    back = np.split(sums[:, place], np.cumsum([len(k) for k in keys])[:-1], 1)
    words = sums[:, joined[order][heads] & np.uint64(1) == 0]
    # What the range adds to the size of the vocabulary and of both corpora stands in one row.
    totals = [pa.array([int(x), *[0] * (len(keys) - 1)], pa.int64()) for x in (words.shape[1], *words.sum(1))]
    return pa.table(
        [sent["run"], sent["range"], pa.array([_planes(b.ravel()) for b in back], pa.binary()), *totals],
        ["run", "range", "counts", "vocabulary", "target_words", "words"],
    )


def _in_own_text(grams: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How often each word or pair occurs in its own row, given numbers of grams and rows."""
    keys = grams * (int(rows.max()) + 1) + rows
    order = np.argsort(keys)
    starts = np.flatnonzero(_heads(keys[order]))
    n = np.diff(np.append(starts, len(keys)))
    found = np.empty(len(keys), np.int64)
    found[order] = np.repeat(n, n)
    return found


def _word_shares(counts: np.ndarray, ends: np.ndarray, size: np.ndarray, prior: tuple, weight: float) -> tuple:
    """Share of each word in a model, alone and after the word before.

    `counts` has those of all words and then those of the pairs, `size` the
    number of words that each word's model has seen, `prior` the counts that
    words have before any is seen and their sum.
    """
    words, pairs = np.split(counts, [len(counts) - len(ends)])
    alone = (words + prior[0]) / (size + prior[1])
    after, before = alone.copy(), words[ends - 1]
    after[ends] = np.where(before > 0, weight * pairs / np.maximum(before, 1) + (1 - weight) * alone[ends], alone[ends])
    return alone, after


def losses(docs: DataFrame, target: DataFrame, pair_weight: float = 0.4) -> DataFrame:
    """doc_id, n_tokens and the loss per token under the models of the target and of all documents.

    `docs` has doc_id and text, `target` the doc_id of the target documents;
    other columns are not read. Neither model counts the text that it scores.
    Rows that repeat an identifier are texts of their own. Null identifiers
    are not in the target. Texts without a word have no loss (null).
    """
    with briefly_stored(_runs(docs), "runs-of-texts") as runs:
        listed = runs.select("run", F.posexplode("doc_ids").alias("place", "doc_id"))
        chosen = listed.join(target.select("doc_id"), "doc_id", "left_semi")
        places = parked(chosen.groupBy("run").agg(F.collect_list("place").alias("places")))
        marked = runs.join(places, "run", "left")
        n_bytes = runs.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
        bits = max(LEAST_RANGE_BITS, (n_bytes // RANGE_BYTES).bit_length())
        totals = "vocabulary long, target_words long, words long"
        summed = _sent(marked, bits).groupBy("range").applyInArrow(_summed, f"run long, range long, counts binary, {totals}")
        with briefly_stored(summed, "counts-of-runs") as counts:
            vocabulary, *sizes = (x or 0 for x in counts.agg(*map(F.sum, ("vocabulary", "target_words", "words"))).first())

            def score(run: pa.Table, counts: pa.Table) -> pa.Table:
                content, bounds = _texts(run["ends"][0], run["texts"][0])
                grams, ends, own = _grams(content, bounds)
                n = np.diff(own)
                means = np.zeros((2, len(n)))
                if len(grams):
                    order = np.argsort(grams)
                    place = np.empty(len(order), np.int64)
                    place[order] = np.cumsum(_heads(grams[order])) - 1
                    row = np.repeat(np.arange(len(n)), n)
                    inside = _in_own_text(place, np.append(row, row[ends]))
                    sums = [_from_planes(x, np.int64).reshape(2, -1) for x in counts.sort_by("range")["counts"]]
                    found = np.concatenate(sums, 1)[:, place]
                    # The background comes first, as the target starts from it.
                    prior = 0.5, 0.5 * vocabulary
                    for k, counted in ((1, np.ones(len(n), bool)), (0, _marked(run["places"][0], len(n)))):
                        others = found[k] - inside * np.append(counted[row], counted[row[ends]])
                        alone, after = _word_shares(others, ends, sizes[k] - (n * counted)[row], prior, pair_weight)
                        total = np.append(0, np.cumsum(-np.log(after)))
                        means[k] = (total[own[1:]] - total[own[:-1]]) / np.maximum(n, 1)
                        prior = alone * prior[1], prior[1]
                scores = [pa.array(m, mask=n == 0) for m in means]
                return pa.table([run["doc_ids"][0].values, pa.array(n), *scores], ["doc_id", "n_tokens", "target_loss", "background_loss"])

            kind = docs.schema["doc_id"].dataType.simpleString()
            scored = marked.groupBy("run").cogroup(counts.select("run", "range", "counts").groupBy("run"))
            return stored(scored.applyInArrow(score, f"doc_id {kind}, {SCORED}"), "text-losses")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document reads like those labelled as good than like the corpus (lower is closer)."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    good = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("quality = 1")
    return losses(docs, good).withColumn("difference", F.col("target_loss") - F.col("background_loss"))
