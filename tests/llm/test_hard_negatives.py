"""Hard negatives against a plain search through small made-up vectors."""

import math
import random

import numpy as np
import pytest

from lotwise.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<float>, label int"


def _expected(rows, every=50):
    usable = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            vector = [float(np.float32(x)) for x in vector]
            usable[vec_id] = min(usable.get(vec_id, (label, vector)), (label, vector))
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in usable.items()}
    for anchor, (label, own) in whole.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, (other, v) in whole.items() if i != anchor and len(v) == len(own))
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            found = [s for s in scores if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            yield from ((anchor, i, rank, s[1], -positive, -s[0]) for rank, s in enumerate(found, 1))


def _rows(rng, size, n):
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    for i in range(n):
        centre, near = rng.randrange(6), rng.choice([0.05, 0.3, 1])
        vector = [c + near * rng.gauss(0, 1) for c in centres[centre]]
        length = math.hypot(*vector) or 1
        yield i, [x / length for x in vector], centre if rng.random() < 0.8 else rng.randrange(6)


@pytest.mark.parametrize("size, least", [(64, hard.LEAST), (70, 40), (3, 40)])
def test_same_as_a_plain_search(spark, monkeypatch, size, least):
    monkeypatch.setattr(hard, "LEAST", least)
    rng = random.Random(size)
    rows = list(_rows(rng, size, 400))
    copied = rows[100][1]
    rows += [(i, copied, i % 2) for i in range(400, 460)]
    rows += [(500, None, 1), (550, copied, None), (None, copied, 1), (600, [None] * size, 1), (650, [float("nan")] * size, 1), (700, [float("inf")] * size, 1),
             (750, [0.0] * size, 1), (800, [], 1), (850, [1.0, 2.0], 2), (851, [2.0, 1.0], 2), (852, [1.0, 0.5], 3), (100, copied, 0), (150, rows[7][1], 5), (150, rows[7][1], 5),
             (-50, copied, 1)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as size", "2 as band", "'x' as code", "3 as anchor_id")
    got = sorted(map(tuple, hard.mine_hard_negatives(df).collect()))
    assert got == sorted(_expected(rows)) and got


def test_without_vectors(spark):
    assert hard.mine_hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bounds_hold_every_score():
    rng = np.random.default_rng(4)
    rows = np.floor(rng.normal(0, 40, (300, 100)))
    rows[:3] = [[0] * 100, [1] * 100, [2**20] * 100]
    low, high = hard.Anchors(rows).bounds(slice(0, 300), *hard.codes(rows))
    scores = rows @ rows.T
    assert (low <= scores).all() and (scores <= high).all()
    usual = np.abs(scores[3:, 3:]).max()
    assert np.median((high - low)[3:, 3:]) < 1.5 * usual  # and they say something
