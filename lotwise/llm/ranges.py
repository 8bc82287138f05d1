"""Cutting a table into ranges of doc_id, so that work in id order is spread over tasks."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def number_ranges(docs: DataFrame, count: int, name: str) -> DataFrame:
    """Add the int column ``name``: ranges 0 to ``count`` - 1 of ``doc_id`` in ascending order.

    The ranges hold about as many rows each; rows with equal ids share one.
    Rows without an id are in the range after the last one used.
    """
    cuts = docs.where("doc_id is not null").stat.approxQuantile(
        "doc_id", [i / count for i in range(1, count)], 0.2 / count) if count > 1 else []
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    return Bucketizer(splits=splits, inputCol="id as double", outputCol=name, handleInvalid="keep").transform(
        docs.withColumn("id as double", F.col("doc_id").cast("double"))).withColumn(
        name, F.coalesce(F.col(name).cast("int"), F.lit(len(splits) - 1))).drop("id as double")
