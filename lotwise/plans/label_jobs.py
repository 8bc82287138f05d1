"""Label-bag jobs: parse the raw values of known labels and resolve bags into fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import crawl, labels
from lotwise.sources.tables import read_table


def _bags(spark, root):
    return read_table(spark, root, "label_bags")


def normalize_prices(spark: SparkSession, root: str) -> DataFrame:
    return labels.normalize_prices(_bags(spark, root))


def normalize_mileage(spark: SparkSession, root: str) -> DataFrame:
    return labels.normalize_mileage(_bags(spark, root))


def normalize_integers(spark: SparkSession, root: str) -> DataFrame:
    return labels.normalize_integers(_bags(spark, root))


def normalize_engine(spark: SparkSession, root: str) -> DataFrame:
    return labels.normalize_engine(_bags(spark, root))


def normalize_condition(spark: SparkSession, root: str) -> DataFrame:
    return labels.normalize_condition(_bags(spark, root))


def normalize_body_type(spark: SparkSession, root: str) -> DataFrame:
    frontier = crawl.merge_frontier(read_table(spark, root, "frontier", missing_ok=True))
    return labels.normalize_body_type(_bags(spark, root), frontier)


def resolve_fields(spark: SparkSession, root: str) -> DataFrame:
    return labels.resolve_fields(_bags(spark, root))
