"""Licences, exact copies, personal data and mixing against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.rows import documents, odd_texts, prose, saved
from tradescope.llm import exact_dedup, licenses, mixing, personal_data

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = odd_texts(rng)
    for i in range(150):
        t = prose(rng, rng.choice((3, 20, 90)))
        extra = (
            "Released under the MIT License.",
            "This work is licensed under the GNU General Public\nLicense, version 3. MIT mit-license",
            "Licensed under CC BY-NC 4.0.",
            "mail a.b@x.example.com%y@z.example.org, a@b..c d@e.f. @ x@y",
            "1.2.3.4.5.6.7.8 300.1.1.1 0007.0.0.255 1.2.3",
            "card 4539 1488 0343 6467 and 4539-1488-0343-6468 or 1--2",
            "+1 (131) 555-7634 +12 +49 30 1234567890123456",
            "",
        )[i % 8]
        out.append(f"{t} {extra} {prose(rng, 5)}")
    out += [out[20], out[20].replace(" ", "\n\t"), out[30], None, "", out[13]]
    return out


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    return saved(documents(spark, texts), tmp_path_factory.mktemp("native"))


def test_license_places(spark, folder, texts):
    got = {r.doc_id: r for r in licenses.license_scan(spark, folder).collect()}
    assert len(got) == len(texts)
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
        at = [
            (s, label)
            for phrase, label in phrases.items()
            for s in range(len(words))
            if words[s : s + len(phrase.split())] == phrase.split()
        ]
        r, starts = got[i], [s for s, _ in at]
        assert (r.n_words, r.n_base) == (len(words), len(at))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if at else (None, None))
        assert r.base_labels == ",".join(sorted({x for _, x in at}))
        assert {x for _, x in at} <= set(filter(None, r.labels.split(",")))
        assert 0 <= r.score <= 1
        if t and "CC BY-NC" in t:
            assert "cc-by-nc" in r.labels


def test_exact_copies(spark, folder, texts, monkeypatch):
    groups = defaultdict(list)
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, t in enumerate(norm):
        groups[t].append(i)

    def check():
        got = {r.doc_id: r for r in exact_dedup.exact_duplicates(spark, folder).collect()}
        assert len(got) == len(texts)
        for i, t in enumerate(norm):
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (groups[t][0], len(groups[t]), groups[t][0] == i)
            assert r.text_sha256 == hashlib.sha256(t.encode()).hexdigest()

    check()
    # The same rows with crowded texts spread over slices.
    hashes = documents(spark, ["", texts[20]]).select(exact_dedup.F.xxhash64(exact_dedup.normalised("text")).alias("h"))
    crowded = [r.h for r in hashes.collect()]
    monkeypatch.setattr(exact_dedup, "_crowded", lambda _: crowded)
    check()


def luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def base_spans(t: str) -> list[tuple[int, int, str, int]]:
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    out = []
    for place, (kind, pattern) in enumerate(kinds.items()):
        if kind == "email" and "@" not in t or kind == "ip" and "." not in t:
            continue
        for m in re.finditer(pattern, t):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                out.append((m.start(), place, kind, m.end()))
    return sorted(out)


def test_the_whole_word_before_a_match_is_its_context(spark):
    # Addresses made up for the test.
    texts = [(0, f"see {'Contact' * 9} \n{' ' * 60}a@b.example"), (1, "a@b.example"), (2, f"{'x' * 30_000} one: c@d.example")]
    found = personal_data.find_identifiers(spark.createDataFrame(texts, "_row long, text string")).where("kind = 'email'")
    assert {r._row: r.word for r in found.collect()} == {0: "contact" * 9, 1: "", 2: "one:"}


def test_personal_data(spark, folder, texts):
    got = {r.doc_id: r for r in personal_data.personal_data(spark, folder).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        spans, r = base_spans(t or ""), got[i]
        for kind in ("email", "ip", "card", "phone"):
            assert r[f"n_{kind}"] == sum(s[2] == kind for s in spans), (i, kind)
        shown = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(shown).encode()).hexdigest(), (i, shown, r.spans)
        assert set(shown) <= set(filter(None, r.spans.split(",")))


def test_contexts_reveal_more_identifiers(spark, tmp_path):
    """Numbers without a plus sign, after a word that else only precedes phone numbers, are found."""
    rng = random.Random(2)
    texts = [f"{prose(rng, 9)} hotline +1 (555) {100 + i}-{2000 + i} {prose(rng, 9)}" for i in range(40)]
    texts += ["please try hotline 555 0100 222 today", "please try number 555 0100 222 today"]
    got = {r.doc_id: r for r in personal_data.personal_data(spark, saved(documents(spark, texts), tmp_path)).collect()}
    assert got[40].spans == "phone:19:31" and got[40].n_phone == 0
    assert got[41].spans == ""


def test_mix_reaches_its_targets(spark, folder, texts):
    rows = mixing.source_mix(spark, folder).collect()
    again = mixing.source_mix(spark, folder).collect()
    assert sorted(rows) == sorted(again) and len(rows) == len(texts)
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    source = [("a", "b", None)[i % 3] for i in range(len(texts))]
    total = {s: sum(n for n, x in zip(sizes, source) if x == s) for s in ("a", "b", None)}
    weight, target = {"a": 3, "b": 1, None: 2}, {}
    left, free = 1.5 * sum(sizes), dict(weight)
    while free:
        level = left / sum(free.values())
        full = [s for s in free if 2 * total[s] < level * weight[s]]
        for s in full:
            target[s], left = 2 * total[s], left - 2 * total[s]
            del free[s]
        if not full:
            target |= {s: level * weight[s] for s in free}
            break
    taken = defaultdict(int)
    for r in rows:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (sizes[r.doc_id], total[s]) and r.taken <= 2 * r.size
        assert r.target == pytest.approx(target[s])
        taken[s] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_repeated_texts_hold_the_words_taken(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mixing.mix(docs.withColumn("size", docs.doc_id), mixing.cyclic_weights(docs))
    taken = mixed.groupBy().sum("taken").first()[0]
    copies = mixing.repeat_taken(mixed)
    words = copies.select(mixing.count_words(copies.text).alias("n")).groupBy().sum("n").first()[0]
    assert words == taken


def test_empty_tables(spark, tmp_path):
    folder = saved(documents(spark, []), tmp_path)
    for query in (
        licenses.license_scan,
        exact_dedup.exact_duplicates,
        personal_data.personal_data,
        mixing.source_mix,
    ):
        assert query(spark, folder).count() == 0


def test_contexts_over_a_long_chain(spark):
    # Each word is followed by a string known from the word before it and by a new one. All are made up.
    marks = [(f"word{i}", "phone" if k == 0 else "number", f"string{k}") for i in range(7) for k in (i, i + 1)]
    table = spark.createDataFrame(marks, "word string, kind string, found string")
    found = personal_data.trusted_contexts(table, confidence=0.5, support=1).collect()
    assert {(r.word, r.learned) for r in found} == {(f"word{i}", "phone") for i in range(7)}
