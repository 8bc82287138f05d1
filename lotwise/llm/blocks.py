"""Pairs of 64-bit fingerprints within a few bits of each other, without comparing all pairs.

Two fingerprints that differ in at most ``distance`` bits agree on at least two
of ``distance + 2`` blocks of bits.  Each fingerprint is therefore filed once
under every choice of two blocks, and only fingerprints filed together are
compared.  A file that still holds more than ``full`` fingerprints is split
again over the bits that are not fixed yet, so no comparison group grows with
the data, and no pair is lost.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fingerprints that are compared with each other in one file, at most (except in the last split).
FULL = 1000
#: After so many splits the free bits allow only a few hundred different fingerprints in one file.
SPLITS = 4


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _masks(fixed: int, distance: int) -> list[int]:
    """Bit masks that fix, beyond ``fixed``, every choice of two blocks of the free bits."""
    free = [i for i in range(64) if not fixed >> i & 1]
    parts = distance + 2
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    blocks = [sum(1 << b for b in free[i:j]) for i, j in zip(cuts, cuts[1:])]
    return [fixed | a | b for a, b in combinations(blocks, 2)]


def close_pairs(fingerprints: DataFrame, distance: int = 3, full: int = FULL) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct values in column ``fp`` that differ in 1 to ``distance`` bits.

    A pair may be returned more than once.  An empty table gives no pairs.
    """
    spark = fingerprints.sparkSession
    masks = [0]
    filed = fingerprints.select("fp", F.lit(0).cast("long").alias("mask"))
    found = None
    for split in range(SPLITS):
        children = {m: _masks(m, distance) for m in masks}
        masks = sorted({x for xs in children.values() for x in xs})
        if split == 0:
            finer = filed.select("fp", F.explode(F.array(*[F.lit(_signed(x)) for x in children[0]])).alias("mask"))
        else:
            table = spark.createDataFrame(
                [(_signed(m), _signed(x)) for m, xs in children.items() for x in xs], "mask long, finer long")
            finer = filed.join(F.broadcast(table), "mask").select("fp", F.col("finer").alias("mask")).distinct()
        rows = finer.select("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("part"), "fp")
        sizes = rows.groupBy("mask", "part").agg(F.count("*").alias("n")).where("n > 1")
        last = split == SPLITS - 1
        shared = rows.join(sizes if last else sizes.where(F.col("n") <= full), ["mask", "part"])
        left, right = shared.select("mask", "part", F.col("fp").alias("a")), shared.select("mask", "part", F.col("fp").alias("b"))
        near = F.expr(f"a < b and bit_count(a ^ b) <= {int(distance)}")
        pairs = left.join(right, ["mask", "part"]).where(near).select("a", "b")
        found = pairs if found is None else found.unionByName(pairs)
        if last:
            return found
        filed = rows.join(sizes.where(F.col("n") > full), ["mask", "part"]).select("fp", "mask")
        if filed.isEmpty():
            return found
    return found
