"""Ranked search against scores worked out for every item and document."""

import math
import random
import re
from collections import Counter

import pytest

from creditmart.llm import jobs, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), term) for term in TERM.findall(text or "")]


def plain_ranking(items, docs, best):
    """Every document scored for every item, in plain integers."""
    texts = [(key, terms_of(text)) for key, text in docs]
    total, length = sum(1 for _, t in texts if t), sum(len(t) for _, t in texts)
    holding = Counter(term for _, t in texts for term in set(t))
    wanted = {}
    for key, text in items:
        wanted.setdefault(key, set()).update(terms_of(text))
    found = []
    for item, terms in wanted.items():
        scores = []
        for key, own in texts:
            often = Counter(own)
            half = 100 - 50 + (50 * len(own) * total) // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                * ((1000000000 * often[t]) // (1000 * often[t] + 20 * half))
                for t in terms if often[t]
            )
            if score > 0:
                scores.append((-score, math.inf if key is None else key, key))
        found += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found, key=str)


def ranked(frame):
    return sorted(map(tuple, frame.select("item_id", "rank", "doc_id", "score").collect()), key=str)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents and items over a small set of words, with odd and repeated ones."""
    pick = random.Random(4)
    words = [f"w{int(pick.expovariate(0.02))}" for _ in range(3000)]
    docs = [(i, " ".join(pick.choices(words, k=pick.randint(1, 120)))) for i in range(700)]
    docs += [(700 + i, docs[i % 3][1]) for i in range(40)] + [(None, docs[5][1]), (7, docs[8][1])]
    docs += [(800, None), (801, ""), (802, "?!"), (803, "É_é W1-w2É"), (804, "w3 " * 90_000)]
    items = [(i, ", ".join(pick.choices(words, k=pick.randint(1, 30)))) for i in range(30)]
    return items + [(30, None), (31, "never seen"), (32, "é W1"), (5, "w2 w3"), (None, "w3")], docs


@pytest.mark.parametrize("terms_at_once", [50_000, 60])
def test_equals_scoring_everything(spark, texts, terms_at_once, monkeypatch):
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", terms_at_once)
    items, docs = (spark.createDataFrame(t, s) for t, s in zip(texts, ("item_id int, text string", "doc_id long, text string")))
    found = ranked_search.rank_documents(items, docs.repartition(2), best=12)
    assert ranked(found) == plain_ranking(*texts, 12)


def test_trees_of_any_size_find_the_same(texts, monkeypatch):
    share = ranked_search.Share([1, 2], {b"a": 0, b"b": 1, b"c": 2}, [ranked_search.np.array([0, 1]), ranked_search.np.array([2])])
    np = ranked_search.np
    row, place = np.repeat(np.arange(500), 2), np.tile([0, 2, 1, 2], 250)
    documents = ranked_search.Documents(np.arange(500), row, place, np.random.default_rng(1).integers(1, 99, 1000))
    results = []
    for leaf in (1, 7, 1000):
        monkeypatch.setattr(ranked_search, "LEAF_DOCUMENTS", leaf)
        search = ranked_search.Search(share, 20)
        search.visit(ranked_search.document_tree(documents, 3), [search.root])
        results.append([a.tolist() for a in search.keys + search.scores])
    assert results[0] == results[1] == results[2] and len(results[0][0]) == 20


def test_empty_tables(spark, texts):
    items, docs = (spark.createDataFrame(t, s) for t, s in zip(texts, ("item_id int, text string", "doc_id long, text string")))
    assert ranked_search.rank_documents(items, docs.limit(0)).count() == 0
    assert ranked_search.rank_documents(items.limit(0), docs).count() == 0


def test_job_over_whole_table(spark, small):
    items = [tuple(r) for r in jobs.read_table(spark, small, "benchmark").select("item_id", "text").collect()]
    docs = [tuple(r) for r in jobs.read_table(spark, small, "documents").select("doc_id", "text").collect()]
    assert ranked(jobs.ranked_documents(spark, small)) == plain_ranking(items, docs, 50)
