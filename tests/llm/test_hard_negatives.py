"""Hard negatives against a full sort of all scores."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from regimenflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_negatives(rows, anchors, positives=5, negatives=10, low=30, high=90):
    """Expected rows for (id, vector, label) tuples."""
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    out = set()
    for a in anchors:
        va, la = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, (v, label) in whole.items()
                        if i != a and len(v) == len(va))
        for p, pid, _ in [r for r in scored if r[2] == la][:positives]:
            band = [(n, nid) for n, nid, label in scored if label != la and low * -p <= 100 * -n <= high * -p]
            out |= {(a, pid, rank, nid, -p, -n) for rank, (n, nid) in enumerate(band[:negatives], 1)}
    return out


def made_up_vectors(count, seed, copies=0):
    rng = random.Random(seed)
    rows = [(i, [rng.randint(-64, 192) / 128 for _ in range(4)], rng.randint(0, 3)) for i in range(count)]
    return rows + [(count + i, rows[0][1], i % 4) for i in range(copies)]


@pytest.mark.parametrize("together", [1_000, 70])
def test_equals_full_sort(spark, monkeypatch, together):
    monkeypatch.setattr(hard_negatives, "ROWS_TOGETHER", together)
    monkeypatch.setattr(hard_negatives, "ANCHORS_TOGETHER", 15)
    rows = made_up_vectors(250, 3, copies=60)  # many equal scores
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 9 == 0)
    listed = list(map(tuple, found.collect()))
    expected = plain_negatives(rows, range(0, 310, 9))
    assert expected and len(listed) == len(set(listed)) and set(listed) == expected


def test_few_rows_and_other_bands(spark):
    rows = made_up_vectors(12, 4)
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True), positives=2, negatives=3,
                                               low=0, high=100)
    assert set(map(tuple, found.collect())) == plain_negatives(rows, range(12), 2, 3, 0, 100)


def test_rows_that_take_no_part(spark):
    good = made_up_vectors(40, 5)
    bad = [(100, None, 1), (101, [1.0, None, 1.0, 1.0], 1), (102, [math.nan, 9.0, 9.0, 9.0], 2),
           (103, [math.inf, 9.0, 9.0, 9.0], 2), (104, [9.0] * 4, None), (None, [9.0] * 4, 1), (105, [9.0] * 3, 2)]
    df = spark.createDataFrame(good + good[:5] + bad, SCHEMA).withColumn("id", F.lit("x")).withColumn("anchor", F.lit(1))
    found = hard_negatives.mine_hard_negatives(df, F.coalesce(F.col("vec_id"), F.lit(0)) % 10 == 0)
    assert set(map(tuple, found.collect())) == plain_negatives(good, range(0, 40, 10))
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.lit(True)).isEmpty()


def test_large_components_stay_exact(spark):
    rows = [(0, [2.0 ** 20, 3.0], 1), (1, [2.0 ** 20, 5.0], 1), (2, [2.0 ** 19, 7.0], 2), (3, [2.0 ** 19, 6.0], 2)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert set(map(tuple, found.collect())) == plain_negatives(rows, [0])
