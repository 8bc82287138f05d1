"""Benchmark passages in documents, found by a prefix-filtered join of word windows, in DataFrame operations only.

A window occurs only where all its shingles do, so looking for its rarest one
finds every place that can hold it.  Shingles are therefore ordered by how
often the documents hold them, and only the first of each window is joined.
The place of the shingle in the window then says where the window would have
to start, and the words there are compared with it, one by one.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.texts import stored

#: Words of a window, and of a shingle.
WINDOW, SHINGLE = 10, 3
#: Shingle keys that are broadcast at once, at most (16 bytes each, about); more of them take several passes.
KEYS = 4_000_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: str) -> F.Column:
    """The words of a text column: runs of digits, letters and all other characters beyond ASCII, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_count(text: str) -> F.Column:
    """The number of ``words``, without making them."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long")


def _key(words: str, at: F.Column, length: int) -> F.Column:
    """A hash of the ``length`` words from position ``at``; beyond the end there are fewer."""
    return F.xxhash64(F.lit(length), *(F.get(F.col(words), at + i) for i in range(length)))


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id`` and every ``window`` of its words; an item of fewer words is one window, one without words has none."""
    found = benchmark.select(F.col("item_id").cast("string"), words("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    return found.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), F.lit(window)).alias("window"))


def _places(docs: DataFrame, keys: DataFrame, lengths: list[int]) -> DataFrame:
    """Where the shingles ``key`` of ``keys`` may occur in ``docs``: ``key``, ``at`` and the ``words`` of the document."""
    # The outer form keeps Spark from splitting every text twice, once only to see that it has words.
    each = docs.select("*", F.posexplode_outer("words").alias("at", "word"))
    blocks = max(1, math.ceil(keys.count() / KEYS))
    found = [each.withColumn("key", _key("words", F.col("at"), n)).join(F.broadcast(keys.where(F.pmod("key", F.lit(blocks)) == block)), "key")
             for n in lengths for block in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every place in ``docs`` that holds a window of ``benchmark``: ``doc_id``, ``text_hash``, ``start``, ``length``, ``window``.

    ``start`` counts words from 0.  Documents that share id and text come once.
    """
    split = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), words("text").alias("words"))
    windows = item_windows(benchmark, window).select("window").distinct()
    size = F.least(F.size("window"), F.lit(SHINGLE))
    key = F.coalesce(*(F.when(size == n, _key("window", F.col("offset"), n)) for n in range(1, SHINGLE + 1)))
    shingles = stored(windows.select("window", F.explode(F.sequence(F.lit(0), F.size("window") - size)).alias("offset"))
                      .select("window", "offset", size.alias("size"), key.alias("key")), "window-shingles")
    lengths = sorted(r[0] for r in shingles.select("size").distinct().collect())  # at most 1, 2, 3
    if not lengths:
        return split.where("false").select("doc_id", "text_hash", F.lit(0).alias("start"), F.lit(0).alias("length"), "words").withColumnRenamed("words", "window")
    uses = _places(split, shingles.select("key").distinct(), lengths).groupBy("key").agg(F.count("*").alias("uses"))
    # A window with a shingle that no document holds occurs nowhere.
    rarest = F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "key", "offset")).alias("rarest")
    probes = stored(shingles.join(uses, "key", "left").groupBy("window").agg(rarest).where("rarest.uses > 0")
                    .select("window", "rarest.key", "rarest.offset"), "window-probes")
    first = F.greatest(F.col("at") - (window - 1), F.lit(0))
    near = _places(split, probes.select("key").distinct(), lengths).select(
        "doc_id", "text_hash", "key", "at", first.alias("first"), F.slice("words", first + 1, F.lit(2 * window - 1)).alias("around"))
    start = F.col("at") - F.col("offset")
    return (near.join(probes, "key").withColumn("start", start).where("start >= 0")
            .where(F.slice("around", F.greatest(F.col("start") - F.col("first") + 1, F.lit(1)), F.size("window")) == F.col("window"))
            .select("doc_id", "text_hash", "start", F.size("window").alias("length"), "window").distinct())


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of every document comes from the items of ``benchmark`` (``item_id``, ``text``).

    Returns for each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    an occurrence of an item's window), ``n_items`` (items with such windows) and
    ``items`` (their ids, sorted as strings).  Null texts have no words.  Items
    that share an id count as one; items without an id hit words but are not
    listed.  Other columns are ignored.
    """
    found = stored(benchmark_passages(docs, benchmark, window), "benchmark-passages")
    # Windows in order, with the end of all before: each adds the words that lie beyond it.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "length"))), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, w: F.struct(F.greatest(a["end"], w["start"] + w["length"]).alias("end"),
                              (a["n"] + F.greatest(w["start"] + w["length"] - F.greatest(a["end"], w["start"]), F.lit(0))).alias("n")),
        lambda a: a["n"])
    ids = [F.col("doc_id").alias("of"), F.col("text_hash").alias("hash")]
    hits = found.groupBy(*ids).agg(covered.alias("n_hit"))
    items = (found.select("doc_id", "text_hash", "window").distinct().join(item_windows(benchmark, window).distinct(), "window")
             .groupBy(F.col("doc_id").alias("in"), F.col("text_hash").alias("as")).agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    both = hits.join(items, F.col("of").eqNullSafe(F.col("in")) & (F.col("hash") == F.col("as"))).drop("in", "as")
    counted = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), word_count("text").alias("n_words"))
    none = F.array().cast("array<string>")
    return counted.join(both, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("long").alias("n_items"), F.coalesce("items", none).alias("items"))
