"""Collocations against plain counting of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import documents, odd_texts, prose, saved
from tradescope.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least=30, covered=80, top=2000):
    out = set()
    for lang in {lang or "und" for lang, _ in rows}:
        counts = Counter()
        for own, text in rows:
            if (own or "und") != lang:
                continue
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
                words = re.findall(r"[^\x20\x09]+", piece)
                counts.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {
            p[i:j]
            for p, a in found.items()
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= covered * counts[p[i:j]]
        }
        scored = []
        for p, a in found.items():
            cuts = [(2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        n = sum(a for p, a in counts.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    words = [prose(rng, 1) for _ in range(40)] + ["É", "é", "x\x00y", "…"]
    weights = [1 / (k + 1) for k in range(len(words))]
    fixed = ["New York City hall", "new\tyork  city", "a a a a a a", "of the people, by the people; for the people!", "one\rtwo\x0bthree"]
    out = odd_texts(rng)
    for _ in range(900):
        parts = [rng.choices(words, weights, k=rng.randint(1, 30)), [rng.choice(fixed)]]
        rng.shuffle(parts)
        out.append(rng.choice([" ", ", ", "\n"]).join(" ".join(p) for p in parts))
    return out


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations(spark, texts, top):
    docs = documents(spark, texts)
    expected = plain_collocations([(r.lang, r.text) for r in docs.collect()], top=top)
    got = [tuple(r) for r in collocations.collocations(docs, top=top).collect()]
    assert len(got) == len(set(got)) > 0
    assert set(got) == expected


def test_several_runs_and_full_tiles(spark, texts, monkeypatch, tmp_path):
    monkeypatch.setattr(collocations, "RUN_BYTES", 2_000)
    monkeypatch.setattr(collocations, "SIDE", 4)
    docs = spark.read.parquet(f"{saved(documents(spark, texts[14:400]), tmp_path)}/documents.parquet")
    expected = plain_collocations([(r.lang, r.text) for r in docs.collect()], least=10)
    assert {tuple(r) for r in collocations.collocations(docs, least=10).collect()} == expected


def test_pair_counts():
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.zipf(1.3, 400_000), 30_000).astype(np.int32) - 1 for _ in range(2))
    got = collocations.pair_counts(left, right)
    expected = Counter(zip(left.tolist(), right.tolist(), strict=True))
    assert dict(zip(zip(got[0].tolist(), got[1].tolist(), strict=True), got[2].tolist(), strict=True)) == expected


def test_no_documents(spark, tmp_path):
    assert collocations.document_collocations(spark, saved(documents(spark, []), tmp_path)).count() == 0
