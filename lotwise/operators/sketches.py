"""Approximate statistics with stated error bounds, for inputs too large to rank exactly.

All sketches are mergeable aggregates: each task builds a bounded-size sketch
and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_COLUMNS = ["seller_hash", "brand", "model", "url", "listing_id"]


def approx_distinct_counts(listings: DataFrame, cols=DISTINCT_COLUMNS, lg_k: int = 14) -> DataFrame:
    """Distinct non-null values per (site, column) from HLL sketches.

    With ``lg_k`` 14 the relative standard error is about 0.8 %; small sets
    are held as exact coupon lists by the sketch, so low counts come out exact.
    Values enter the sketch as 64-bit hashes, so the empty string counts as a
    value like any other (the sketch would skip an empty string).
    """
    def hashed(c):
        return F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c)))
    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(hashed(c), lg_k)).alias(c) for c in cols]
    parts = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in cols)
    return (listings.groupBy("source_site").agg(*aggs)
            .selectExpr("source_site", f"stack({len(cols)}, {parts}) AS (column_name, n_distinct)"))


def approx_price_quantiles(features: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """10th, 50th and 90th percentile price per brand, each an actual price of the brand."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    q = F.percentile_approx(F.col("price_lkr"), [0.1, 0.5, 0.9], accuracy)
    return (features.groupBy("brand")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("brand", "n", F.col("_q")[0].cast("bigint").alias("p10"),
                    F.col("_q")[1].cast("bigint").alias("p50"),
                    F.col("_q")[2].cast("bigint").alias("p90")))
