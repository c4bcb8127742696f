"""Encoding and decoding against the SentencePiece library itself."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.rows import documents, odd_texts, prose, saved
from tradescope.llm import pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
CHARACTERS = "  ab▁ the in er aaa xx\t\n.,éü中文字🙂\x00İ<s></s>0123456789"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def vocabulary():
    with open(PATH, "rb") as file:
        return pieces.Vocabulary(file.read())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = [t or "" for t in odd_texts(rng)] + [prose(rng, rng.randint(1, 80)) for _ in range(300)]
    out += ["".join(rng.choices(CHARACTERS, k=rng.randint(0, 60))) for _ in range(5000)]
    out += [" " * k + "the" + " " * k for k in range(60)] + [" " * 100_000, "aA" * 9_000, "acgt" * 2_000]
    return [*out, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9_000))]


def test_encode_and_decode(library, vocabulary, texts):
    ids, bounds = pieces.encode(texts, vocabulary)
    expected = library.encode(texts, add_eos=True)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == expected
    assert [pieces.decode(i, vocabulary) for i in expected] == library.decode(expected)


def test_decoding_any_ids(library, vocabulary):
    rng = random.Random(6)
    kinds = [range(32_000), range(3, 259), range(3), range(259, 262)]
    for _ in range(5000):
        ids = [rng.choice(rng.choice(kinds)) for _ in range(rng.randint(0, 8))]
        assert pieces.decode(ids, vocabulary) == library.decode(ids)


def test_document_pieces(spark, library, texts, tmp_path):
    some = [None, *texts[:400], texts[7], texts[7]]
    got = {r.doc_id: r for r in pieces.document_pieces(spark, saved(documents(spark, some), tmp_path)).collect()}
    for i, text in enumerate(some):
        ids = library.encode(text or "", add_eos=True)
        digests = [sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids))]
        assert tuple(got[i]) == (i, len(ids), *digests)


def test_no_documents(spark, tmp_path):
    assert pieces.document_pieces(spark, saved(documents(spark, []), tmp_path)).count() == 0
