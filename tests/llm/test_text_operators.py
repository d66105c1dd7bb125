"""Operators that judge texts one by one, against plain restatements of their rules."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditmart.llm import languages, licenses, main_text, repetition, token_counts
from creditmart.llm.jobs import tokenizer_file

ODD_TEXTS = [None, "", " ", "\n\n", "a", "word " * 3000, "x" * 50_000, "\x00 \x1c\x85", "same text", "same text"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows with nulls, repeated ids and a column named like many results."""
    rows = [(None if i % 4 == 0 else i // 2, text, "own", i) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int")


def plain_repetition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = (text or "").split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(inside)


def test_repetition_matches_plain_count():
    pick = random.Random(5)
    texts = ["".join(pick.choices(["a", "b ", "c\n", " ", "é", "# ", "a b c "], k=pick.randint(0, 60))) for _ in range(400)]
    for text in [*texts, *ODD_TEXTS]:
        assert repetition.measure(text)[:5] == plain_repetition(text)


def test_repetition_verdicts():
    prose = " ".join(f"word{i}" for i in range(120))
    assert repetition.measure(prose)[-1]
    assert repetition.measure(f"{prose}\n{prose[:90]}")[-1]  # closes with its opening words
    assert not repetition.measure("too short")[-1]
    assert not repetition.measure("\n".join([" ".join(f"w{i}" for i in range(12))] * 12))[-1]
    assert not repetition.measure(prose.replace(" ", " | "))[-1]


def test_paragraphs_that_occur_twice():
    """Made-up paragraphs; later copies make up a quarter of the text, on lines of their own or not."""
    a, b, *others = (" ".join(f"p{i}w{k}" for k in range(10, 40)) for i in range(6))
    for between in ("\n", " "):
        assert repetition.measure(between.join([a, b, *others]))[-1]
        measures = repetition.measure(between.join([a, b, *others, a, b]))
        assert not measures[-2] and not measures[-1]


def test_opening_line_may_return_once():
    opening, rest = (" ".join(f"{x}{k}" for k in range(10, 10 + n)) for x, n in (("o", 12), ("r", 40)))
    assert repetition.measure(f"{opening}\n{rest}\n{opening}")[-1]
    assert not repetition.measure(f"{opening}\n{rest} {rest}\n{opening}\n{opening}")[-1]


def test_odd_rows_pass_through(spark, odd_docs):
    model = languages.fit([("the cat", "en"), ("le chat", "fr")] * 5)
    path = tokenizer_file("piece_bpe_32k.model")
    for run in (
        repetition.measure_repetition,
        licenses.scan_licenses,
        lambda d: languages.identify_languages(d, model),
        lambda d: token_counts.count_tokens(d, path),
        lambda d: main_text.extract_main_text(d, page="text"),
    ):
        rows = run(odd_docs).collect()
        assert len(rows) == len(ODD_TEXTS)
        assert Counter(r.text for r in rows) == Counter(ODD_TEXTS)
        assert run(odd_docs.limit(0)).count() == 0
    # A result takes the place of an input column with its name.
    assert dict(repetition.measure_repetition(odd_docs).dtypes)["kept"] == "boolean"


def test_languages_on_held_out_rows(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("lang is not null")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = languages.learn_languages(docs.where(~held))
    found = languages.identify_languages(docs.where(held), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] >= 0.95
    assert model.predict([None, "12 !?", ""]) == (["und"] * 3, [0.0] * 3)
    assert (model.weights == 0).mean() > 0.5  # the penalty leaves most weights at zero


def test_no_labels_give_no_language():
    assert languages.fit([]).predict(["some text"]) == (["und"], [0.0])
    model = languages.fit([("the cat", "en"), ("le chat", "fr")] * 5)
    assert model.predict(["½ ²", "12 _", "é"])[0][:2] == ["und", "und"] and model.predict(["é"])[0] != ["und"]


def test_licence_places_match_plain_search():
    pick = random.Random(2)
    parts = ["MIT License", "mit", "license", "Apache License", "General Public License", "general", "x", "é", "."]
    index = licenses.build_index({"license": 40, "mit": 3}, 50)
    for _ in range(500):
        text = " ".join(pick.choices(parts, k=pick.randint(0, 12)))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [
            i for phrase in licenses.COUNTED for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        n_words, n_base, first, last, *_ = licenses._scan(text, index)
        assert (n_words, n_base, first, last) == (
            len(words), len(places), min(places, default=None), max(places, default=None)
        )


def test_licence_labels(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0", "GNU Lesser General Public License", "by the cc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert labels == {0: "cc-by-nc", 1: "cc-by", 2: "gpl,lgpl", 3: ""}


# A made-up page with menus, notices, adverts, forms and comments around its article.
PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<nav><ul><li><a href=a>One</a></li></ul></nav><div class="cookie-notice"><p>We use cookies on this site to make it
better for all of you.</p></div><{tag}><h1>The title</h1><p>This is the first paragraph of the article, and it is
long enough to be judged by its own words, as it has a lot of the small words that are in any text. It goes on and on,
so that the rules have enough of it to decide on.</p><p>Short.</p><div class=ad><p>Buy now</p></div>
<script>if (a < b) document.write("<p>no</p>")</script><p>Caf&eacute; &amp;&nbsp;<b>bar</b></p></{tag}>
<aside>Most read in the news of the day</aside><form><p>Sign up</p></form><div id="comments"><p>I think that this is
the best of all the articles that I have read in a long time, and I hope that there will be more of it.</p></div>
<footer>&copy; the site</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text(tag):
    text = main_text.main_text(PAGE.replace("{tag}", tag))
    assert text.startswith("The title This is the first paragraph") and text.endswith("decide on. Short. Café & bar")


def test_links_and_topics_inside_an_article():
    page = """<article><p>Read <a href=r>the full annual report</a>.</p><section id="discussion"><p>The results are
    open to doubt.</p></section><div class="related"><a href=a>More news</a> <a href=b>Old news</a></div></article>"""
    assert main_text.main_text(page) == "Read the full annual report. The results are open to doubt."


@pytest.mark.parametrize("sentence", ["Банк опубликовал годовой отчёт о кредитах. ", "银行公布了关于消费贷款的年度报告。"])
def test_languages_without_stop_words(sentence):
    text = (sentence * 8).strip()
    page = f"<div><a href=a>{sentence * 6}</a></div><div>{text}</div><div class=footer>{text}</div>"
    assert main_text.main_text(page) == text


def test_short_blocks_follow_their_neighbours():
    rules = main_text.Rules()
    long_good, linked = "this is the text of it and " * 12, "menu entry of the site " * 5
    found = [main_text.Block(text=t, linked=n) for t, n in [(long_good, 0), ("Short", 0), (linked, 110), ("Tiny", 0)]]
    assert main_text.label(found, rules) == [True, True, False, False]


def test_unigram_counts_match_the_library():
    from tokenizers import Tokenizer, models

    counter = token_counts.load_counter(tokenizer_file("piece_bpe_32k.model"))
    pieces = [("<unk>", counter.unknown), *counter.scores.items(), *((f"<0x{i:02X}>", counter.unknown) for i in range(256))]
    library = Tokenizer(models.Unigram(pieces, 0, True))
    pick = random.Random(1)
    texts = ["".join(pick.choices(["the", " of", "ing", " ", "\n", "é", "日", "a", "zq", "."], k=20)) for _ in range(300)]
    _, counts = counter.count(texts)
    assert counts == [len(library.encode(f" {text}").ids) for text in texts]


def test_stray_quotes_and_unclosed_tags():
    """Made-up markup errors: none reaches the text, and a long page of them takes no time."""
    words = "the disc that was in the box is the one that we have had for a year"
    page = f"<article><p title=\"a 5\" disc\">{words}</p><p data-x='a > b'>{words}.</p></article>"
    assert main_text.main_text(page) == f"{words} {words}."
    for tag in ("<a ", "</ ", "<script ", "<p title=\"", "<!"):
        assert main_text.main_text(f"<article><p>{words}</p>" + tag * 300_000) == words
