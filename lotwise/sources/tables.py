"""Parquet table access with declared schemas.

A data root holds one ``<name>.parquet`` per table.  Reading with the declared
schema keeps column types stable and lets Catalyst push filters and column
pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.schemas import TABLES
from lotwise.session import new_snapshot_path


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    With ``missing_ok`` a table that does not exist yet (a first crawl has no
    page store or frontier) reads as empty instead of failing.
    """
    path = table_path(root, name)
    if missing_ok:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hadoop_path):
            return spark.createDataFrame([], TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(path)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet snapshot at ``path`` (which must be new)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a new snapshot called ``name`` and read back from it, for tables that rows are looked up in.

    Spark plans joins by the size of their sides.  For an aggregate it assumes
    about the size of its input, so that a few hundred groups of a large table
    count as large, and the join shuffles every row.  The size of a written
    table is known: a small one is broadcast, a large one is still shuffled.
    """
    path = write_snapshot(df, new_snapshot_path(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)
