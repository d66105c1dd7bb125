"""Hard negatives against a comparison of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from creditmart.llm import hard_negatives


def plain_negatives(rows, every, positives=5, negatives=5, least_percent=80):
    """All results worked out pair by pair."""
    usable = {}
    for key, vector, label in rows:
        if None in (key, label, vector) or not all(x is not None and abs(x) < 40_000 for x in vector):
            continue
        row = (len(vector), label, [math.floor(256 * x) for x in vector])
        usable[key] = min(usable.get(key, row), row)
    found = set()
    for anchor, (size, label, vector) in usable.items():
        if anchor % every:
            continue
        near = sorted(
            (-sum(a * b for a, b in zip(vector, v)), key, own) for key, (n, own, v) in usable.items()
            if key != anchor and n == size
        )
        for score, positive, _ in [n for n in near if n[2] == label][:positives]:
            window = [n for n in near if n[2] != label and least_percent * -score <= 100 * -n[0] <= 100 * -score]
            for rank, (other, key, _) in enumerate(window[:negatives], 1):
                found.add((anchor, positive, rank, key, -score, -other))
    return found


def made_up_rows(count, size, seed, scale=0.2):
    pick = random.Random(seed)
    return [(i, [pick.gauss(0, scale) for _ in range(size)], pick.choice([0, 0, 1, 2, 3])) for i in range(count)]


ODD = [
    (1000, None, 1), (1010, [0.1] * 20, None), (None, [0.1] * 20, 1), (1020, [0.1] * 19 + [None], 1),
    (1030, [0.1] * 19 + [math.nan], 1), (1040, [math.inf] * 20, 1), (1050, [1e30] * 20, 1), (1060, [], 1),
    (1070, [], 2), (1080, [0.5, 0.5], 1), (1081, [0.5, 0.5], 1), (1082, [0.5, 0.45], 2), (1090, [0.0] * 20, 1),
    (1100, [0.3] * 20, 1), (1100, [0.3] * 20, 1), (1101, [0.3] * 20, 1), (1102, [0.3] * 20, 0), (1103, [0.3] * 20, 2),
]


@pytest.mark.parametrize("scale", [0.2, 300.0])
def test_equals_comparison_of_all_pairs(spark, scale):
    rows = made_up_rows(900, 20, 3, scale) + ODD
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("size", F.lit("x"))
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows, 10)


def test_blocks_change_nothing(spark, monkeypatch):
    rows = made_up_rows(300, 40, 5)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    rows = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", 1000)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0, least_percent=50)
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows, 20, least_percent=50)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
