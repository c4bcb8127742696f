"""Operators with Python stages against brute force, the tokenizer itself and held-out labels."""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest

from tests.llm.rows import documents, edited, odd_texts, prose, saved
from tradescope.llm import decontamination, language, near_duplicates, token_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    out = odd_texts(rng)
    passage = prose(rng, 60)
    for _ in range(60):
        base = prose(rng, rng.choice((9, 10, 40, 200, 600)))
        out += [edited(rng, base, k) for k in range(rng.randint(1, 5))]
        out.append(f"{passage} {prose(rng, 8)}")
    group = prose(rng, 150)
    out += [edited(rng, group, rng.randint(0, 6)) for _ in range(120)] + [group.upper(), group.replace(" ", "\n")]
    # Each text links with slightly longer ones, so the chain leads through several ranges of sizes.
    growing = prose(rng, 90).split()
    out += [" ".join(growing[:n]) for n in range(12, 90, 2)]
    out += ["a b c d", "a b c e", "A\tB  c d", "one two", "one two", "one two three"]
    return out


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    return saved(documents(spark, texts), tmp_path_factory.mktemp("python"))


def brute_groups(texts, size, percent):
    sets = []
    for t in texts:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", (t or "").translate(LOWER)) if x]
        sets.append({tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, min(len(w), 1)))})
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: (len(sets[i]), find(i)) for i in range(len(texts))}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_groups(spark, folder, texts, size, percent):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.similar_groups(docs, size, percent).collect()}
    assert got == brute_groups(texts, size, percent)


def test_token_counts(spark, folder, texts, tmp_path):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in token_counts.document_tokens(spark, folder).collect()}
    for i, t in enumerate(texts):
        n = len(model.encode(t or ""))
        assert tuple(got[i])[1:] == (len((t or "").encode()), n, n > 4096)
    # A second run adds only texts that are new, and another tokenizer counts for itself.
    docs, cache = spark.read.parquet(f"{folder}/documents.parquet").limit(20), str(tmp_path / "cache")
    token_counts.count_tokens(docs, path, cache)
    first = spark.read.parquet(cache).count()
    again = token_counts.count_tokens(docs, path, cache)
    assert spark.read.parquet(cache).count() == first and again.count() == 20
    other = token_counts.count_tokens(docs, path.replace("piece_bpe_32k.model", "byte_bpe_50k.json"), cache)
    assert spark.read.parquet(cache).count() == 2 * first and other.where("n_tokens is null").count() == 0


def test_benchmark_items(spark, tmp_path):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (*range(1, 30), 60, 61, 200)] + [None, "", "...", prose(rng, 40)]
    texts = odd_texts(rng)
    for item in filter(None, items):
        texts.append(f"{prose(rng, rng.randint(0, 3000))} {item.upper()}, {prose(rng, 50)}")
        texts.append(f"{prose(rng, 300)} {edited(rng, item, 1)} {prose(rng, 50)}")
    saved(documents(spark, texts), tmp_path)
    saved(spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), tmp_path, "benchmark")
    got = {(r.doc_id, r.item_id): r.containment for r in decontamination.contaminated_documents(spark, str(tmp_path)).collect()}

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))

    def grams(w, n):
        return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}

    want = {}
    split = [words(t) for t in texts]
    for k, item in enumerate(items):
        n = min(5, len(words(item)))
        for i, w in enumerate(split):
            if n and len(grams(words(item), n) & grams(w, n)) >= 0.8 * len(grams(words(item), n)):
                want[i, k] = len(grams(words(item), n) & grams(w, n)) / len(grams(words(item), n))
    assert got == pytest.approx(want)


def test_benchmark_items_without_identifier(spark, tmp_path):
    rng = random.Random(5)
    item = prose(rng, 30)
    saved(documents(spark, [f"{prose(rng, 50)} {item}", prose(rng, 80)]), tmp_path)
    saved(spark.createDataFrame([(None, item)], "item_id long, text string"), tmp_path, "benchmark")
    got = decontamination.contaminated_documents(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [(0, None, 1.0)]


def test_languages(spark, tmp_path, small_dir):
    docs = spark.read.parquet(f"{small_dir}/../sf0.01/documents.parquet")
    truth = {r.doc_id: r.lang for r in docs.collect()}
    rows = language.document_languages(spark, f"{small_dir}/../sf0.01").collect()
    assert len(rows) == len(truth)
    held = [r for r in rows if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)

    # Texts in two languages fall into two spans; texts without letters are undetermined.
    text = {x: next(r.text for r in docs.collect() if r.lang == x and len(r.text) > 3000) for x in ("en", "fr")}
    odd = [" ".join(text["en"].split()[:40]) + " " + " ".join(text["fr"].split()[:60]), None, "", "12 — …", "日本語"]
    model = language.fit_languages(docs)
    mixed = documents(spark, odd)
    labels = [r.l for r in mixed.select(language.language_of(mixed, model)("text").alias("l")).collect()]
    assert [s.lang for s in labels[0].spans] == ["en", "fr"] and labels[0].lang == "fr"
    assert abs(labels[0].spans[1].first_word - 40) <= 3
    assert [(x.lang, x.score) for x in labels[1:4]] == [("und", 0.0)] * 3
    assert labels[4].lang in model.languages


def test_paths_of_long_texts_equal_a_plain_viterbi():
    rng = np.random.default_rng(4)
    scores = rng.normal(0, 4, (9010, 3)).astype(np.float32)
    found = language._best_path(scores, np.array([0, 0, 9000, 9010]), 8.0)
    for begin, end in ((0, 9000), (9000, 9010)):
        total, steps = scores[begin].astype(float), []
        for row in scores[begin + 1 : end]:
            best = int(total.argmax())
            steps.append([k if total[k] >= total[best] - 8 else best for k in range(3)])
            total = np.maximum(total, total[best] - 8) + row
        path = [int(total.argmax())]
        for step in reversed(steps):
            path.append(step[path[-1]])
        assert (found[begin:end] != path[::-1]).mean() < 0.001  # near ties may go either way in single precision


def test_languages_with_few_distinct_texts(spark):
    few = [("xx", f"zaq wsx {x}") for x in ("cde", "vfr")] * 1000
    many = [("en", f"the word and number {i}") for i in range(500)]
    docs = spark.createDataFrame(few + many, "lang string, text string")
    model = language.fit_languages(docs, rows_per_language=3)
    assert model.languages == ["en", "xx"] and (model.scores != model.scores[1]).any(0).all()


def test_odd_and_empty_tables(spark, odd_texts_folder, tmp_path):
    folder, n = odd_texts_folder
    assert language.document_languages(spark, folder).count() == n
    empty = saved(documents(spark, []), tmp_path)
    saved(spark.createDataFrame([], "item_id long, text string"), tmp_path, "benchmark")
    for query in (
        near_duplicates.near_duplicates,
        token_counts.document_tokens,
        decontamination.contaminated_documents,
        language.document_languages,
    ):
        assert query(spark, empty).count() == 0


@pytest.fixture(scope="module")
def odd_texts_folder(spark, tmp_path_factory):
    texts = odd_texts(random.Random(1))
    return saved(documents(spark, texts), tmp_path_factory.mktemp("odd")), len(texts)
