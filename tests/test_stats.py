"""Exact medians against a brute-force median, including a hot group."""

import random
import statistics

import pytest

from lotwise.functions.stats import exact_median


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(30000):
        group = "hot" if i % 3 else rng.choice(["a", "b", None])
        x = rng.choice([None, rng.randint(0, 500), rng.random() * 1e6, 42])
        rows.append((group, float(x) if x is not None else None))
    # odd groups: a single value, an even count, only nulls
    rows += [("one", 5.0), ("two", 1.0), ("two", 2.0), ("nulls", None)]
    return rows


def _brute(rows):
    by_group = {}
    for g, x in rows:
        if x is not None:
            by_group.setdefault(g, []).append(x)
    return {g: statistics.median(v) for g, v in by_group.items()}


@pytest.mark.parametrize("parts", [None, 1, 2, 23, 400])
def test_exact_median_matches_brute_force(spark, parts):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["m"] for r in exact_median(df, ["g"], "x", "m", parts).collect()}
    assert got == _brute(rows)
    overall = exact_median(df, [], "x", "m", parts).collect()
    assert [r["m"] for r in overall] == [statistics.median([x for _, x in rows if x is not None])]


def test_exact_median_of_integers_and_empty_input(spark):
    df = spark.createDataFrame([("k", v) for v in (3, 1, 2, 2, 10**12)], "g string, x long")
    assert exact_median(df, ["g"], "x", "m").collect()[0]["m"] == 2.0
    empty = df.where("x < 0")
    assert exact_median(empty, ["g"], "x", "m").count() == 0
    assert exact_median(empty, [], "x", "m").collect()[0]["m"] is None


def test_only_partitions_with_middle_ranks_are_shuffled_for_ranking(spark):
    """With few groups, the rows of all other partitions are dropped before the shuffle."""
    rows = spark.range(1_000_000).selectExpr("concat('g', id % 7) AS g", "id % 999 AS x")
    medians = exact_median(rows, ["g"], "x", "m")
    plan = medians._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {r["g"]: r["m"] for r in medians.collect()} == {f"g{k}": 499.0 for k in range(7)}
