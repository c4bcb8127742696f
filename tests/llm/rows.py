"""Documents that the tests of the corpus operators build: odd rows, ties, repeated and very long texts.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
PARTS = ("th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve").split()


def word(rng: random.Random) -> str:
    return "".join(rng.choices(PARTS, k=rng.randint(1, 4)))


def prose(rng: random.Random, words: int) -> str:
    return " ".join(word(rng) for _ in range(words))


def edited(rng, text, times):
    words = text.split(" ")
    for _ in range(times):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def odd_texts(rng: random.Random) -> list[str | None]:
    return [
        None,
        "",
        " ",
        "\n\t \x0b",
        "a",
        "É é K ſ İ",
        "…—… 12 ٣",
        "日本語 のテキスト です",
        "emoji 👩‍👩‍👧 and \U0001f600 text",
        "x" * 20_000,
        "7" * 20_000,
        "a." * 10_000,
        "1 " * 10_000,
        prose(rng, 20_000),
    ]


def documents(spark, texts, sources=("a", "b", None)):
    rows = [
        (i, t, None if i % 5 == 0 else "en", sources[i % len(sources)], len(t) if t else None) for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT)


def saved(df, folder, name="documents") -> str:
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
