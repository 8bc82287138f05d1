"""Helpers shared by the text operators: reading batches in bounded slabs and keeping Arrow batches small."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotwise.session import bound_arrow_batches, new_snapshot_path
from lotwise.sources.tables import write_snapshot

#: Bytes of text that one Arrow batch carries to a Python worker, at most (or one row, if that is longer).
BATCH_BYTES = 8 << 20


def bounded_batches(spark: SparkSession, most: int = BATCH_BYTES) -> None:
    """Prepare a session for Python on its executors.

    Arrow batches are kept to ``most`` bytes, so that very long texts do not add
    up in a worker, and workers look for this package where the driver found
    it (a cluster's executors need it there or installed).
    """
    folder = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if folder not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [folder, *paths]))
    bound_arrow_batches(spark, most)


def slabs(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = 2 << 20) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into slices of about ``limit`` characters; yields each slice and its texts (null as empty)."""
    for batch in batches:
        texts = [x or "" for x in batch.column(batch.schema.get_field_index(text)).to_pylist()]
        start, size = 0, 0
        for i, one in enumerate(texts):
            size += len(one)
            if size >= limit or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), texts[start:i + 1]
                start, size = i + 1, 0


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, so that later steps neither
    recompute it nor depend on an executor that held it."""
    spark = df.sparkSession
    schema = df.schema
    path = write_snapshot(df, new_snapshot_path(spark, name))
    return spark.read.schema(schema).parquet(path)
