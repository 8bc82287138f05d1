"""Approximate jobs against exact brute-force answers, within their stated error bounds."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from lotwise.operators.sketches import DISTINCT_COLUMNS
from lotwise.operators import valuation
from lotwise.plans import listing_reports, valuation_jobs


def test_distinct_counts_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    approx = {(r.source_site, r.column_name): r.n_distinct
              for r in valuation_jobs.approx_distinct_counts(spark, root).collect()}
    exact = (spark.read.parquet(root + "/listings.parquet").groupBy("source_site")
             .agg(*[F.count_distinct(c).alias(c) for c in DISTINCT_COLUMNS]).collect())
    for row in exact:
        for c in DISTINCT_COLUMNS:
            e, a = row[c], approx[(row.source_site, c)]
            assert (a == e) if e < 100 else abs(a - e) <= 0.05 * e


def _rank_ok(values, reported, q):
    values = sorted(values)
    n = len(values)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return bool(ranks) and min(abs(r - q * n) for r in ranks) <= tol + 1


def test_price_quantiles_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    features = listing_reports.load_features(spark, root)
    prices = defaultdict(list)
    for r in features.select("brand", "price_lkr").collect():
        prices[r.brand].append(r.price_lkr)
    for r in valuation_jobs.approx_price_quantiles(spark, root).collect():
        assert r.n == len(prices[r.brand]) and r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(prices[r.brand], v, q)


def test_approx_market_medians_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    features = listing_reports.load_features(spark, root)
    exact = {(r.dimension, r.band): r for r in valuation.fit_market_medians(features).collect()}
    approx = {(r.dimension, r.band): r for r in valuation.fit_market_medians(features, approximate=True).collect()}
    assert exact.keys() == approx.keys()
    values = defaultdict(list)
    for r in valuation._market_long(features).collect():
        values[(r.dimension, r.band)].append(r.log_price)
    for key, row in approx.items():
        if key[1] == "*":
            continue
        assert row.rows == exact[key].rows
        assert _rank_ok(values[key], row.median_log, 0.5)
