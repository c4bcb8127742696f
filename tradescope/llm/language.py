"""Languages of texts, also of texts that mix several.

Each word gets a score for every learned language from byte trigrams. Scripts
narrow the choice: a language that never uses the word's script in training is
ruled out, unless all are. A Viterbi pass over the words of a text then finds
the best sequence of languages, where each change of language costs a penalty,
so one odd word doesn't split a sentence. A text's language is the one that
holds most of its words.

The model is fitted on a bounded number of labelled texts per language and is
a table of fixed size; labelling needs no shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradescope.llm.hashing import byte_runs, lower_ascii, word_starts

SLOTS = 1 << 17
UNKNOWN = "und"
LETTERS = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])
# Scripts by the first byte of their characters in UTF-8: Latin, Greek, Cyrillic, Armenian and Hebrew,
# Arabic and its neighbours, Indic and other three-byte scripts, Kana and symbols, Han, Hangul, the rest.
SCRIPT_STARTS = (0x00, 0xCD, 0xD0, 0xD5, 0xD8, 0xE0, 0xE3, 0xE4, 0xEA, 0xEE)
SCRIPT_OF = np.where(
    (np.arange(256) >= 0x80) & (np.arange(256) < 0xC0), 0, np.searchsorted(SCRIPT_STARTS, np.arange(256), "right") - 1
).astype(np.int8)
LABELLED = "struct<lang:string,score:double,spans:array<struct<lang:string,first_word:int,n_words:int>>>"


class LanguageModel(NamedTuple):
    """Log probabilities of trigram slots for each language, and the scripts that each one uses."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _features(content: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of words, the trigram slot at each byte, and the script of each word."""
    low = lower_ascii(content)
    low[1:] |= ((low[:-1] == 0xC3) & (low[1:] < 0x9F)).astype(np.uint8) << np.uint8(5)  # À-Þ to à-þ
    inside = LETTERS[low]
    here = np.where(inside, low, 0).astype(np.uint32)
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    before = np.concatenate([here[:1] * 0, here[:-1]])
    before[heads] = 0
    earlier = np.concatenate([before[:1] * 0, before[:-1]])
    earlier[before == 0] = 0
    slots = ((here * np.uint32(0x9E3779B1) ^ before * np.uint32(0x85EBCA77)) + earlier * np.uint32(0xC2B2AE3D)) >> 15
    slots[(here == 0) & (before == 0)] = 0
    starts = word_starts(inside, bounds)
    scripts = np.maximum.reduceat(SCRIPT_OF[content] * inside, starts) if len(starts) else starts
    return starts, slots, scripts


def fit_languages(labelled: DataFrame, rows_per_language: int = 400) -> LanguageModel:
    """Learn from up to `rows_per_language` distinct texts of each language, those with the smallest hashes.

    `labelled` has text and lang; rows where one is null teach nothing. No more
    texts than these come to the driver, however often one is repeated.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    smallest = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = rows.select("lang", "hash").distinct().withColumn("nth", smallest).where(F.col("nth") <= rows_per_language)
    texts = rows.join(F.broadcast(chosen.select("lang", "hash")), ["lang", "hash"], "left_semi")
    sample = texts.groupBy("lang", "hash").agg(F.min("text").alias("text")).select("lang", "text").toArrow()
    languages = sorted(pa.compute.unique(sample["lang"]).to_pylist())
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32), np.zeros((len(SCRIPT_STARTS), 0), bool))
    grams = np.zeros((SLOTS, len(languages)))
    scripts = np.zeros((len(SCRIPT_STARTS), len(languages)))
    for k, language in enumerate(languages):
        own = sample.filter(pa.compute.equal(sample["lang"], language))["text"].combine_chunks()
        for _, content, bounds in byte_runs(own):
            _, slots, used = _features(content, bounds)
            grams[:, k] += np.bincount(slots, minlength=SLOTS)
            scripts[:, k] += np.bincount(used, minlength=len(SCRIPT_STARTS))
    grams[0] = 0
    scores = np.log((grams + 0.1) / (grams.sum(0) + 0.1 * SLOTS))
    scores[0] = 0
    return LanguageModel(languages, scores.astype(np.float32), scripts > 0.001 * scripts.sum(0))


def _best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word; all rows take each step together, the longest ones on to their end."""
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    first, length = bounds[:-1][order], length[order]
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    own = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(first), scores.shape[1]), np.float32)
    came_from = np.zeros(scores.shape, np.int16)
    for step, n in enumerate(active):
        so_far = total[:n]
        best = so_far.argmax(1)
        # Totals count from the best change of language, so they stay small and exact in long texts.
        ahead = so_far - (so_far[np.arange(n), best] - penalty)[:, None]
        came_from[first[:n] + step] = np.where(ahead >= 0, own, best[:, None])
        total[:n] = np.maximum(ahead, 0) + scores[first[:n] + step]
    path = np.zeros(len(scores), np.int16)
    state = total.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = first[:n] + step
        path[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return path


def _label(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    out = []
    names = pa.array([*model.languages, UNKNOWN])
    n_languages = len(model.languages)
    for row, content, bounds in byte_runs(texts):
        starts, slots, scripts = _features(content, bounds)
        words = np.searchsorted(starts, bounds)
        rows = len(bounds) - 1
        ascii_letters = np.concatenate([[0], np.cumsum(LETTERS[content] & (content < 128))])
        lettered = ascii_letters[bounds[1:]] > ascii_letters[bounds[:-1]]
        for i in np.flatnonzero(~lettered & (words[1:] > words[:-1])):
            lettered[i] = any(map(str.isalpha, texts[row + int(i)].as_py()))
        lettered &= n_languages > 0
        if len(starts) and n_languages:
            scores = np.stack([np.add.reduceat(model.scores[slots, k], starts) for k in range(n_languages)], 1)
            fits = model.scripts[scripts]
            scores[~fits & fits.any(1)[:, None]] -= 50
            path = _best_path(scores, words, penalty)
        else:
            path = np.full(len(starts), n_languages, np.int16)
        of = np.repeat(np.arange(rows), np.diff(words))
        votes = np.bincount(of * (n_languages + 1) + path, minlength=rows * (n_languages + 1))
        votes = votes.reshape(rows, -1)
        best = np.where(lettered, votes.argmax(1), n_languages)
        score = np.where(lettered, votes.max(1) / np.maximum(votes.sum(1), 1), 0.0)

        change = np.ones(len(path), bool)
        change[1:] = path[1:] != path[:-1]
        change[words[:-1][words[:-1] < words[1:]]] = True
        begins = np.flatnonzero(change)
        lengths = np.diff(np.append(begins, len(path)))
        spans = pa.StructArray.from_arrays(
            [
                names.take(pa.array(path[begins])),
                pa.array(begins - words[:-1][of[begins]], pa.int32()),
                pa.array(lengths, pa.int32()),
            ],
            ["lang", "first_word", "n_words"],
        )
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, words), pa.int32()), spans)
        out.append(pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score), lists], ["lang", "score", "spans"]))
    return pa.concat_arrays(out)


def language_of(docs: DataFrame, model: LanguageModel, penalty: float = 8.0) -> Column:
    """A column with lang, score (the share of its words) and spans, from the text column given to it.

    Null texts and texts without a letter are 'und' with score 0. So is every
    text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(LABELLED)
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _label(texts, shared.value, penalty) if len(texts) else pa.array([], _label(pa.array([""]), shared.value, penalty).type)

    return label


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    labelled = docs.select("doc_id", held_out.alias("held_out"), language_of(docs, model)("text").alias("l"))
    return labelled.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"))
