"""Near-duplicate documents by SimHash: word shingles vote on 64 bits, close fingerprints are linked."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.blocks import close_pairs
from lotwise.llm.components import connected_components
from lotwise.llm.texts import bounded_batches, slabs, stored

SEED = 42


def fingerprint(text: str, words: int = 3) -> int:
    """64-bit SimHash of a text's shingles of ``words`` words; bit i is set if more than half the hashes set it.

    Only A-Z are lower-cased and only ASCII white space separates words.  A
    shorter text is one shingle; a text without words gives 0.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    if len(parts) < words:
        shingles: Iterable[bytes] = [b" ".join(parts)]
    else:
        shingles = map(b" ".join, zip(*(parts[i:] for i in range(words))))
    hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(SEED))), dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big", signed=True)


def add_fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fp`` (signed 64-bit SimHash of ``text``) for every row of ``docs``."""
    bounded_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slabs(batches):
            fps = pa.array([fingerprint(x, words) for x in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), fps], ["doc_id", "text_hash", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, "doc_id long, text_hash long, fp long")


def _grouped(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """``near_duplicates`` with ``root``, the fingerprint that stands for the group: unlike ids, no two groups share it."""
    marked = stored(add_fingerprints(docs, words), "fingerprints")
    firsts = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = connected_components(close_pairs(firsts.select("fp"), distance), "a", "b")
    rooted = firsts.join(groups, firsts.fp == groups.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(least, "root").select("fp", "component_id", "root"), "fp").select(
        "doc_id", "text_hash", "fp", "component_id", "root")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``text_hash``, ``fp`` and ``component_id`` (the least
    doc_id of the group) for every row.  Documents with equal fingerprints, empty and null
    texts included, are one group.  Links are sought between different
    fingerprints only, so copies are never paired.  Repeated doc_ids keep a
    row each; a null doc_id is never a component_id unless its whole group
    has none.
    """
    return _grouped(docs, words, distance).drop("root")


def without_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with its own columns: the one with the least doc_id.

    Rows without an id come last.  Of rows that share an id, the one with the least text hash stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    chosen = _grouped(docs, words, distance).groupBy("root").agg(F.min(order).alias("row")).select(
        F.col("row.doc_id").alias("id kept"), F.col("row.text_hash").alias("hash kept"))
    keyed = docs.withColumn("hash of row", F.xxhash64("text"))
    return (keyed.join(chosen, F.col("doc_id").cast("long").eqNullSafe(F.col("id kept")) & (F.col("hash of row") == F.col("hash kept")))
            .dropDuplicates(["doc_id", "hash of row"]).select(*(F.col(f"`{c}`") for c in docs.columns)))
