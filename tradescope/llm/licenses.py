"""Licence statements by an exact set-similarity join with short templates.

A text is cut into overlapping blocks of words, twice as long as the longest
template, so that every statement lies whole in one block. A block matches a
template when it holds the required share of the template's distinct words.

The join follows the prefix-filter family of set-similarity joins. Template
words are ordered by the number of documents that hold them, rarest first. A
matching block must hold one of the rarest words of the template (its prefix),
which leaves out almost all texts at once. The join on prefix words then tests
the block's length and the place of the shared word in both orders before the
overlap is counted. Templates are parameters of a few words each; only they and
the counts of their words are broadcast. Phrases are templates that must be
held whole; their places are read off the matching blocks.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.llm.columns import whole_text, words_of


class Template(NamedTuple):
    """Words to look for; a phrase must stand word by word, other templates in any order."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
)
# Notices that public licences tell their users to put into a work.
NOTICES = (
    Template("cc-by-nc", "licensed under cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("gpl", "this work is licensed under the gnu general public license version"),
    Template("apache", "licensed under the apache license version"),
)


def _literal(words: Sequence[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def _index(spark: SparkSession, templates: Sequence[Template], order: list[str], containment: float) -> DataFrame:
    """One row for each word in a template's prefix, with the template's words in global order."""
    rank = {w: i for i, w in enumerate(order)}
    rows = []
    for number, t in enumerate(templates):
        words = sorted(set(t.text.split()), key=rank.get)
        needed = len(words) if t.phrase else math.ceil(containment * len(words) - 1e-9)
        for place, word in enumerate(words[: len(words) - needed + 1]):
            rows.append(
                F.struct(
                    F.lit(word).alias("word"),
                    F.lit(place).alias("place"),
                    F.lit(number).alias("template"),
                    F.lit(t.label).alias("label"),
                    _literal(t.text.split() if t.phrase else []).alias("phrase"),
                    _literal(words).alias("tokens"),
                    F.lit(needed).alias("needed"),
                )
            )
    return spark.range(1).select(F.inline(F.array(*rows)))


def license_matches(
    docs: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    containment: float = 0.9,
    text_col: str = "text",
) -> DataFrame:
    """Add `template`, `label`, `start` and `share` to each row of `docs` for every block that matches.

    Phrases give one row for each place, `start` being its first word counted
    from 0. For other templates `start` is null. The text column is left out.
    Null and empty texts match nothing.
    """
    spark = docs.sparkSession
    others = [c for c in docs.columns if c != text_col]
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    held = F.array_intersect(_literal(vocabulary), words_of(whole_text(text_col)))
    counts = dict(docs.select(F.explode(held).alias("word")).groupBy("word").count().collect())
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    index = _index(spark, templates, order, containment)
    rare = _literal([r.word for r in index.select("word").distinct().collect()])

    stride = max(len(t.text.split()) for t in templates)
    texts = docs.select(*others, words_of(whole_text(text_col)).alias("_words")).where(
        F.arrays_overlap("_words", rare)
    )
    last = F.floor((F.size("_words") - 1) / stride).cast("int")
    blocks = (
        texts.select("*", F.explode(F.sequence(F.lit(0), last)).alias("_block"))
        .select(*others, "_block", F.slice("_words", F.col("_block") * stride + 1, F.lit(2 * stride)).alias("_span"))
        .where(F.arrays_overlap("_span", rare))
        .withColumn("_marks", F.array_intersect(_literal(order), "_span"))  # in global order
    )
    size = F.size("_marks")
    left = F.least(F.size("tokens") - F.col("place"), size - F.col("_place"))
    pairs = (
        blocks.select("*", F.posexplode("_marks").alias("_place", "_word"))
        .join(F.broadcast(index), F.col("_word") == F.col("word"))
        .where((size >= F.col("needed")) & (left >= F.col("needed")))
    )
    overlap = F.size(F.array_intersect("tokens", "_marks"))
    spots = F.filter(
        F.sequence(F.lit(0), F.lit(stride - 1)),
        lambda i: F.slice("_span", i + 1, F.size("phrase")) == F.col("phrase"),
    )
    return (
        pairs.withColumn("_overlap", overlap)
        .where(F.col("_overlap") >= F.col("needed"))
        .withColumn("_spots", F.when(F.size("phrase") > 0, spots).otherwise(F.array(F.lit(None).cast("int"))))
        .withColumn("_spot", F.explode("_spots"))
        .select(
            *others,
            "template",
            "label",
            (F.col("_block").cast("long") * stride + F.col("_spot")).alias("start"),
            (F.col("_overlap") / F.size("tokens")).alias("share"),
        )
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document, with the number of words and the places of phrases."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    keyed = docs.withColumn("_digest", F.xxhash64("text"))
    places = license_matches(keyed).groupBy("doc_id", "_digest", "template", "label", "start").agg(
        F.max("share").alias("share")
    )
    phrase = F.col("start").isNotNull()
    found = places.groupBy("doc_id", "_digest").agg(
        F.count("start").alias("n_base"),
        F.min("start").alias("first_word"),
        F.max("start").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    sizes = keyed.select("doc_id", "_digest", F.size(words_of(whole_text("text"))).cast("long").alias("n_words"))
    same = sizes["doc_id"].eqNullSafe(found["doc_id"]) & (sizes["_digest"] == found["_digest"])
    return sizes.join(found, same, "left").select(
        sizes["doc_id"],
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
