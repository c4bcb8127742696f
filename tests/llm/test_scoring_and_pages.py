"""Language-model scores, main texts of pages and the pipeline."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_texts, prose, saved
from tradescope.llm import lm_scoring, main_text

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_scores_match_plain_bigram_models(spark, tmp_path):
    rng = random.Random(3)
    texts = odd_texts(rng)[:9] + [prose(rng, 80) for _ in range(20)] + ["good words stand here " * 9] * 6
    docs = saved(documents(spark, texts), tmp_path)
    labels = [(i, int(i >= 29), 0) for i in range(0, len(texts), 2)] + [(30, 1, 0), (None, 1, 0)]
    saved(spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), tmp_path, "labels")
    got = {r.doc_id: r for r in lm_scoring.quality_scores(spark, docs).collect()}
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER)) for t in texts]
    target = {i for i, good, _ in labels if good and i is not None}

    def model(rows):
        single = Counter(w for i in rows for w in words[i])
        return single, Counter(p for i in rows for p in zip(words[i], words[i][1:]))

    vocabulary = len(model(range(len(texts)))[0])
    assert len(got) == len(texts)
    for i, own in enumerate(words):
        assert got[i].n_tokens == len(own)
        if not own:
            assert got[i].difference is None
            continue
        # Neither model counts the text itself, and the target starts from the background.
        losses, start = [], dict.fromkeys(own, 1 / vocabulary)
        for single, pairs in (model(set(range(len(texts))) - {i}), model(target - {i})):
            total = 0.0
            share = {w: (single[w] + 0.5 * vocabulary * start[w]) / (sum(single.values()) + 0.5 * vocabulary) for w in own}
            for k, w in enumerate(own):
                seen = single[own[k - 1]] if k else 0
                total -= math.log(0.6 * share[w] + 0.4 * pairs[own[k - 1], w] / seen if seen else share[w])
            losses.append(total / len(own))
            start = share
        assert [got[i].background_loss, got[i].target_loss] == pytest.approx(losses, rel=0.01)
    assert got[30].difference < min(got[i].difference for i in range(9, 29))


def test_texts_of_the_target_score_like_others_of_their_kind(spark):
    rng = random.Random(5)
    docs = documents(spark, [prose(rng, 60) for _ in range(400)])
    scores = lm_scoring.losses(docs, docs.where("doc_id % 2 = 0"))
    difference = F.avg(F.col("target_loss") - F.col("background_loss"))
    means = {r[0]: r[1] for r in scores.groupBy(F.col("doc_id") % 2).agg(difference).collect()}
    assert means[0] == pytest.approx(means[1], abs=0.1)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
<header><a href="/">Home of the site</a></header><nav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies for everything that you do on this page, and more.</div>
{}<aside>See also our other fine texts</aside><form>Name <input name=n></form>
<div id="comments"><p>First! What a wonderful text this was, I have read it twice.</p></div>
<footer>&copy; nobody</footer><script>if (a < b) document.write("<p>no</p>")</script></body></html>"""
LONG = "A paragraph with <b>bold</b>&nbsp;words &amp; more, long enough to be the text."


def test_main_text():
    article = f"<article><header><h1>Title</h1></header><p>{LONG}<p>Short.\n  Line<br>two<!-- x --></article>"
    want = "Title\nA paragraph with bold words & more, long enough to be the text.\nShort. Line two"
    assert main_text.main_text(PAGE.format(article)) == want
    plain = f"<div><div class=text><h1>Title</h1><p>{LONG}</p><p>Short.\n  Line<br>two</p></div></div>"
    assert main_text.main_text(PAGE.format(plain)) == want
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text(PAGE.format("")) == ""
    assert main_text.main_text("just text") == "just text"
    assert main_text.main_text("<div>" * 50_000 + "deep" + "<p") == "deep"


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="content has-sidebar">{}</div>',
        '<div id="page" class="no-sidebar">{}</div>',
        '<div class="share-page widget">{}</div>',
        '<div id="comments-page"><article>{}</article></div>',
        '<article class="post comments-open">{}</article>',
        '<article class="post related">{}</article>',
        '<form id="all" action="/">{}</form>',
    ],
)
def test_wrappers_of_the_whole_text_stay(wrapper):
    text = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
    line = "A paragraph with bold words & more, long enough to be the text."
    thread = f'<div id="comments"><article class="comment"><p>{"So true. " * 90}</p></article></div>'
    related = '<div class="related"><article><p>Another fine text.</p></article></div>'
    for page in (text, f"{text}{thread}{related}"):
        assert main_text.main_text(f"<body>{wrapper.format(page)}</body>") == f"Title\n{line}\n{line}"
    assert main_text.main_text(f"<body>{wrapper.format(text)}{thread}{related}</body>") == f"Title\n{line}\n{line}"


def test_only_hidden_elements_are_hidden():
    text = "<p>Inside the hidden valley stands a house.</p>"
    for shown in ('data-title="Inside the hidden valley"', "title='no display: none here'", 'class="hidden-valley"', "data-hidden=1"):
        assert main_text.main_text(f"<article {shown}>{text}</article>") == "Inside the hidden valley stands a house."
    for hidden in ("hidden", 'class=x HIDDEN=""', "style='color: red; display : none'", "id=a hidden"):
        assert main_text.main_text(f"<article>{text}<p {hidden}>Not shown.</p></article>") == "Inside the hidden valley stands a house."


def test_drawings_and_formulas():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x = 2</annotation></semantics></math>"
    page = f'<article><p>Before<svg class="icon" /> and <math/>after, {formula} holds.<svg><text>no</text></svg></p><p>End</article>'
    assert main_text.main_text(page) == "Before and after, x=2 holds.\nEnd"


def test_pages_keep_every_row(spark, tmp_path):
    rows = [(1, "u", f"<p>{'x ' * 50_000}</p>"), (2, None, None), (2, "v", ""), (None, "w", "<p>é</p>")]
    saved(spark.createDataFrame(rows, "page_id long, url string, html string"), tmp_path, "pages")
    got = sorted(((r.url or "", r.n_chars) for r in main_text.page_texts(spark, str(tmp_path)).collect()))
    assert got == [("", 0), ("u", 99_999), ("v", 0), ("w", 1)]
