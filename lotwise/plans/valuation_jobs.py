"""Valuation jobs: prepare requests, fit market medians, value requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import sketches
from lotwise.operators import valuation as val
from lotwise.plans.listing_reports import load_features
from lotwise.session import new_snapshot_path
from lotwise.sources.tables import read_table, write_snapshot


def _prepared(spark, root):
    return val.prepare_requests(read_table(spark, root, "valuation_requests"))


def prepare_requests(spark: SparkSession, root: str) -> DataFrame:
    return _prepared(spark, root)


def assign_bands(spark: SparkSession, root: str) -> DataFrame:
    return val.assign_bands(_prepared(spark, root))


def fit_market_medians(spark: SparkSession, root: str) -> DataFrame:
    return val.fit_market_medians(load_features(spark, root))


def approx_market_medians(spark: SparkSession, root: str) -> DataFrame:
    return val.fit_market_medians(load_features(spark, root), approximate=True)


def _market_medians(spark, root):
    """The medians, computed once: the lookups by brand, age and mileage all read them."""
    return val.fit_market_medians(load_features(spark, root)).checkpoint(eager=True)


def baseline_value(spark: SparkSession, root: str) -> DataFrame:
    return val.baseline_value(_prepared(spark, root), _market_medians(spark, root))


def adjust_value(spark: SparkSession, root: str) -> DataFrame:
    return val.adjust_value(_prepared(spark, root))


def value_requests(spark: SparkSession, root: str, deflator: float = 1.0) -> DataFrame:
    """Fit the medians, value every request, write the result."""
    medians = _market_medians(spark, root)
    valued = val.value_requests(read_table(spark, root, "valuation_requests"), None,
                                deflator=deflator, medians=medians)
    path = write_snapshot(valued, new_snapshot_path(spark, "valued_requests"))
    return spark.read.parquet(path)


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_counts(read_table(spark, root, "listings"))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_price_quantiles(load_features(spark, root))


def underpriced_ads(spark: SparkSession, root: str) -> DataFrame:
    """Current ads that ask less than similar vehicles are worth on the market."""
    return val.underpriced_ads(load_features(spark, root), _market_medians(spark, root))
