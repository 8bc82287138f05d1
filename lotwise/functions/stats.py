"""Exact and approximate order statistics that stay distributed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import kept
from lotwise.sources.tables import written


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of a one-row aggregate to each row of ``df``.

    Each column becomes a scalar subquery: Spark runs the aggregate once
    (subqueries over the same plan are merged) and inlines its values as
    constants, so there is no join and nothing that grows with ``df``.
    ``one_row`` must hold exactly one row, as a global aggregation always does.
    """
    return df.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns.

    The right side's keys are renamed first, so joining a table with an
    aggregate of itself is unambiguous.  With no keys, ``right`` is a one-row
    table (a global statistic) whose columns are added to every row.
    """
    if not keys:
        return with_scalars(left, right)
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def exact_median(df: DataFrame, by: list[str], value: str, out: str = "median", parts: int | None = None) -> DataFrame:
    """One row per group of ``by`` with the exact median of the non-null ``value``.

    The median is the middle value, or the mean of the two middle values; every
    repeated value counts.  Groups whose values are all null do not appear.
    Without ``by``, the result is one row, null for empty input.

    ``df`` is read once, to (group, value, count).  These rows are put in order
    over ``parts`` partitions (default: as many as shuffles have) and kept.  A
    running count over the partitions' totals then tells which one or two of
    them hold a group's middle ranks, and only values there are ranked.  So
    no task has to hold a group, however large it is.  With few groups, this
    list of partitions is small and goes to the rows, and the other partitions'
    rows are dropped where they are.
    """
    keys = by or ["_all"]
    present = df.where(F.col(value).isNotNull())
    counted = (present if by else present.withColumn("_all", F.lit(0))).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = counted.repartitionByRange(parts, *keys, value) if parts else counted.repartitionByRange(*keys, value)
    placed = kept(ordered.withColumn("_part", F.spark_partition_id()))

    over_parts = Window.partitionBy(*keys).orderBy("_part")
    totals = placed.groupBy(*keys, "_part").agg(F.sum("_c").alias("_here")).withColumns({
        "_before": F.sum("_here").over(over_parts.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_here"),
        "_n": F.sum("_here").over(Window.partitionBy(*keys))})
    middle = [F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1]
    holds = lambda rank, before, n: (before < rank) & (rank <= before + n)
    targets = written(totals.where(reduce(lambda a, b: a | b, [holds(k, F.col("_before"), F.col("_here")) for k in middle])), "middles")

    inside = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = join_on_keys(placed, targets, [*keys, "_part"], "inner").withColumn("_before", F.col("_before") + F.sum("_c").over(inside) - F.col("_c"))
    at = [F.max(F.when(holds(k, F.col("_before"), F.col("_c")), F.col(value).cast("double"))) for k in middle]
    medians = ranked.groupBy(*keys).agg(((at[0] + at[1]) / 2).alias(out))
    return medians if by else medians.agg(F.max(out).alias(out))


def approx_median(df: DataFrame, by: list[str], value: str, out: str = "median",
                  relative_error: float = 0.001) -> DataFrame:
    """Median with bounded rank error, one bounded-size sketch per group."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    return (df.where(F.col(value).isNotNull()).groupBy(*by)
              .agg(F.percentile_approx(value, 0.5, accuracy).cast("double").alias(out)))
