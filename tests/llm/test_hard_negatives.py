"""Hard negatives against all inner products, with ties, repeated keys and unusable rows."""

import random

import numpy as np
import pytest

from shelfwise.llm import hard_negatives
from shelfwise.llm.hard_negatives import Codes, mine_hard_negatives, rotation


def plain(rows, positives=5, negatives=5):
    best = {}
    for i, v, label in rows:
        if None not in (i, v, label) and None not in v:
            best[i] = min(best.get(i, (v, label)), (v, label))
    found = set()
    for a, (v, label) in best.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (w, other) in best.items() if i != a)
        for s, p, _ in [x for x in scored if x[2]][:positives]:
            fit = [x for x in scored if not x[2] and 80 * -s <= 100 * -x[0] <= 100 * -s][:negatives]
            found |= {(a, p, n, i, -s, -t) for n, (t, i, _) in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("block", [8192, 100])
@pytest.mark.parametrize("width", [3, 70])
def test_equals_all_products(spark, monkeypatch, block, width):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = random.Random(width)
    rows = [(i, [rng.randrange(-9, 30) for _ in range(width)], f"l{rng.randrange(3)}") for i in range(250)]
    rows += [(i, [5] * width, "l1") for i in range(250, 400)]  # one very common vector and label
    rows += [(900, None, "l1"), (910, [1, None, 2], "l1"), (920, [3] * width, None), (None, [3] * width, "l1"), (930, [3] * width, "alone"),
             rows[20], (30, [9] * width, "l2"), (940, [], "l1"), (950, [0] * width, "l2"), (960, [7], "l0")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>, label string").repartition(3)
    expected = plain(rows)
    assert {tuple(r) for r in mine_hard_negatives(df, df.vec_id % 10 == 0).collect()} == expected and len(expected) > 100
    assert mine_hard_negatives(df.limit(0), df.vec_id % 10 == 0).count() == 0


@pytest.mark.parametrize("width", [1, 8, 64, 65, 200])
def test_intervals_hold_the_inner_product(width):
    rng = np.random.default_rng(width)
    vectors, turn = rng.integers(-256, 257, (500, width)), rotation(width)
    vectors[:3] = [[0], [1], [-256]]
    codes = Codes(vectors, turn)
    for anchor in vectors[:50]:
        low, high = codes.interval(anchor @ turn)
        assert (low <= vectors @ anchor).all() and (vectors @ anchor <= high).all()
