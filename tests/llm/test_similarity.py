"""Near-duplicate groups and fingerprints, against brute force over small tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditmart.llm import edit_fingerprints, near_duplicates
from creditmart.llm.components import connected_components


def plain_groups(texts, size, share):
    """The group of each text by comparing all pairs of shingle sets; None for texts without words."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        n = min(size, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= share * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group, [len(s) for s in sets]


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: families of edited copies, exact copies, short and blank ones."""
    pick = random.Random(8)
    texts = [None, "", " \n", "one", "ONE", "one two", "one two", "é É"]
    for family in range(12):
        base = [f"w{pick.randint(0, 400)}" for _ in range(pick.randint(5, 90))]
        for _ in range(10):
            words = [w if pick.random() > 0.03 else f"x{pick.randint(0, 99)}" for w in base]
            texts.append(" ".join(words))
    pick.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [2, 5])
@pytest.mark.parametrize("block", [2000, 4])
def test_groups_match_brute_force(spark, copies, size, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(copies)], "doc_id long, text string, bands binary")
    rows = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs, size=size).collect()}
    group, sizes = plain_groups(copies, size, 80)
    first = {g: min(i for i, x in enumerate(group) if x == g) for g in group}
    assert [rows[i].component_id for i in range(len(copies))] == [first[g] for g in group]
    assert [rows[i].n_shingles for i in range(len(copies))] == sizes
    assert all(r.first_of_group == (r.doc_id == r.component_id) for r in rows.values())


def test_repeated_and_null_keys(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "A b c"), (None, None)], "doc_id long, text string")
    rows = near_duplicates.group_near_duplicates(docs).collect()
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.first_of_group for r in rows)
    assert sorted((r.component_id or 0, r.first_of_group) for r in rows) == [(0, True), (4, False), (4, False), (4, True)]
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_texts_of_other_documents_stay_where_they_are(spark):
    node = F.monotonically_increasing_id().alias("node")
    rows = spark.range(0, 70_000, 1, 3).select(node, F.col("id").cast("string").alias("text"))
    members = rows.where("xxhash64(node) % 7 = 0 or text = '0'").select("node")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = near_duplicates._only_members(rows, members)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {r.node for r in found.collect()} == {r.node for r in members.collect()}
    assert plan.count("Exchange hashpartitioning") == 1  # that of the bitmap


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 99), (98, 99), (98, 98), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {99: 98, 100: 98}


def test_fingerprints_follow_edits():
    pick = random.Random(6)
    text = "".join(pick.choices("abcdefgh  ", k=3000))
    other = "".join(pick.choices("abcdefgh  ", k=3000))
    edited = text[:1500] + "zz" + text[1503:]
    a, b, c, again = edit_fingerprints.fingerprints([text, edited, other, text])
    assert a == again and edit_fingerprints.likeness(a, a) == 1
    assert edit_fingerprints.likeness(a, b) > 0.8 > 0.2 > edit_fingerprints.likeness(a, c)
    # A fingerprint depends on its text alone, not on those walked beside it.
    assert edit_fingerprints.fingerprints(["", text, "x"])[1] == a


def test_changes_count_wherever_they_are():
    """Made-up texts of 200 characters with five of them changed at the start, in the middle or at the end."""
    pick = random.Random(8)
    texts = ["".join(pick.choices("abcdefgh  ", k=200)) for _ in range(200)]
    before = edit_fingerprints.fingerprints(texts)
    for at in (0, 97, 195):
        after = edit_fingerprints.fingerprints([t[:at] + "QRSTU" + t[at + 5 :] for t in texts])
        assert sum(a == b for a, b in zip(before, after)) <= 6


def test_long_texts_are_walked_in_stretches(monkeypatch):
    monkeypatch.setattr(edit_fingerprints, "STRETCH", 100)
    text = "".join(random.Random(1).choices("abcdef ", k=950))
    a, b = edit_fingerprints.fingerprints([text, text[:940] + "q" * 10])
    assert edit_fingerprints.likeness(a, b) > 0.85


def test_compare_with_next(spark):
    texts = ["first text of all", None, "b", "the fourth text here", ""] * 9
    keys = [None, *range(len(texts) - 2, -1, -1)]
    docs = spark.createDataFrame(list(zip(keys, texts)), "doc_id long, text string").repartition(5)
    ordered = [t or "" for _, t in sorted(zip(keys, texts), key=lambda x: -1 if x[0] is None else x[0])]
    expected = edit_fingerprints._compare(ordered + ordered[:1])
    rows = edit_fingerprints.compare_with_next(docs).collect()
    rows.sort(key=lambda r: -1 if r.doc_id is None else r.doc_id)
    assert [tuple(r)[1:] for r in rows] == expected
    alone = edit_fingerprints.compare_with_next(docs.where("doc_id = 3")).collect()
    assert len(alone) == 1 and alone[0].near_next == 1
    assert edit_fingerprints.compare_with_next(docs.limit(0)).count() == 0


def test_groups_by_fingerprint(spark):
    text = "".join(random.Random(2).choices("abcdefgh  ", k=4000))
    texts = [text, text[:900] + text[905:2500] + "zz" + text[2500:], text[::-1], ""]
    prints = edit_fingerprints.fingerprints(texts)
    docs = spark.createDataFrame([(p,) for p in [*prints, prints[0], None]], "fingerprint string")
    alike = {r.fingerprint: r.alike for r in edit_fingerprints.group_by_fingerprint(docs).collect()}
    assert len(alike) == 4 and alike[prints[0]] == alike[prints[1]] and len(set(alike.values())) == 3


@pytest.mark.parametrize("block", [1000, 7])
def test_copies_meet_in_a_crowded_band(spark, block, monkeypatch):
    """Made-up fingerprints that agree on their first band; only the pairs of copies are alike."""
    monkeypatch.setattr(edit_fingerprints, "BLOCK", block)
    pick = random.Random(4)
    crowd = ["01234567" + "".join(pick.choices("0123456789abcdef", k=120)) for _ in range(60)]
    # One digit of each further band differs, so copies meet in the first band alone.
    copies = [p[:8] + "".join(f"{15 - int(d, 16):x}" if i % 8 == 0 else d for i, d in enumerate(p[8:])) for p in crowd[:6]]
    docs = spark.createDataFrame([(p,) for p in crowd + copies], "fingerprint string")
    alike = {r.fingerprint: r.alike for r in edit_fingerprints.group_by_fingerprint(docs).collect()}
    assert [alike[p] for p in copies] == [alike[p] for p in crowd[:6]]
    assert len(set(alike.values())) == 60


def test_links_connect_what_all_pairs_connect():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 500, (4, 40), np.uint64)
    sets = [np.unique(np.where(draw.random(40) < 0.06, draw.integers(500, 900, 40, np.uint64), base[i % 4])) for i in range(60)]
    group = list(range(60))
    for a, b in near_duplicates.find_links(sets, 80):
        group = [group[a] if g == group[b] else g for g in group]
    for i in range(60):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            if 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
                assert group[i] == group[j]
