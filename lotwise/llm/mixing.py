"""Mixing sources to target weights by a low-discrepancy schedule, in DataFrame operations only.

Every source's documents are shuffled and cut into blocks of equal word
counts.  A schedule of slots deals the blocks out: slot i stands at the i-th
golden-ratio point of [0, 1), and the cumulative targets say which source lies
there.  So any stretch of the mix, not only the whole, is near the targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.texts import stored

#: Words of a block.
BLOCK_WORDS = 1024
#: No document is used more often than this.
MOST_PASSES = 3
#: A source is shuffled, and slots are ranked, in so many independent parts; [0, 1) is searched in so many cells.
PARTS, CELLS = 256, 1024
GOLDEN = 0.6180339887498949


def word_count(text: str) -> F.Column:
    """Words of a text column: stretches without ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, passes: int = MOST_PASSES) -> DataFrame:
    """Target words of every source, from ``source`` and ``source_size``.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, ... and
    share the total size.  No target exceeds ``passes`` times its source's
    size; what is above goes to the others by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", (F.row_number().over(ordered) - 1) % 3 + 1).withColumn(
        "most", F.col("source_size") * passes)
    # Filling the sources up in the order in which they reach their limit settles all of them in one pass.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.sum("most").over(before) + F.col("most")) / F.sum("weight").over(after)
    levels = weighed.withColumn("level", level).withColumn("free", F.col("most") > F.col("weight") * F.col("level"))
    shared = F.min(F.when(F.col("free"), F.struct(F.col("most") / F.col("weight"), "level"))).over(Window.partitionBy())["level"]
    return levels.withColumn("shared", shared).select(
        "source", "source_size", F.when(F.col("shared").isNull(), F.col("most").cast("double")).otherwise(
            F.least(F.col("most").cast("double"), F.col("weight") * F.col("shared"))).alias("target"))


def schedule(targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``slot`` (position), ``source`` and ``turn`` (0, 1, ... within the source).

    A source that has all its blocks steps aside; one that the points leave a
    few blocks short gets them at the end.
    """
    spark = targets.sparkSession
    needs = targets.withColumn("need", F.ceil(F.round("target") / block)).where("need > 0")
    upto = F.sum("target").over(Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0))
    spans = (needs.withColumn("total", F.sum("target").over(Window.partitionBy()))
             .withColumn("high", upto / F.col("total")).withColumn("low", F.col("high") - F.col("target") / F.col("total"))
             .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)))))
    slots = needs.agg(F.coalesce(F.sum("need"), F.lit(0))).first()[0]
    # The high and low digits of the slot are turned apart, which keeps the fraction exact for long schedules.
    unit = 1 << 20
    point = (F.floor(F.col("id") / unit) * ((GOLDEN * unit) % 1) + (F.col("id") % unit) * GOLDEN) % 1
    dealt = (spark.range(slots).withColumn("point", point).withColumn("cell", F.floor(F.col("point") * CELLS))
             .join(spans, "cell").where("point >= low and point < high")
             .select(F.col("id").alias("slot"), "source", "need", F.floor(F.col("id") * PARTS / max(slots, 1)).alias("part")))
    counts = dealt.groupBy("source", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("source").alias("of"), F.col("part").alias("in"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    ranked = (dealt.withColumn("rank", F.row_number().over(Window.partitionBy("source", "part").orderBy("slot")) - 1)
              .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
              .withColumn("turn", F.col("rank") + F.col("offset")).where("turn < need").select("slot", "source", "turn"))
    had = counts.groupBy(F.col("source").alias("of")).agg(F.sum("n").alias("had"))
    closing = (needs.join(had, F.col("source").eqNullSafe(F.col("of")), "left").withColumn("had", F.coalesce("had", F.lit(0))).where("had < need")
               .select("source", F.explode(F.sequence("had", F.col("need") - 1)).alias("turn"))
               .select((F.lit(slots) + F.col("turn")).alias("slot"), "source", "turn"))
    return ranked.unionByName(closing)


def mix(docs: DataFrame, block: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix the documents of all sources.

    Returns the documents (``doc_id``, ``source``, ``text_hash``, ``size``,
    ``start`` among its source's shuffled words, ``source_size``, ``target``)
    and the mix: for every ``slot`` the documents that fill it (``source``,
    ``start``), the first word taken and how many.  A source's words are used in
    shuffled order, from the first again when they run out, until its target
    is reached.  The shuffle depends on ids and texts only, so reruns agree.
    Null sources are one source; texts without words take no part.
    """
    order = F.xxhash64("doc_id", "text")
    sized = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), order.alias("text_hash"),
                               word_count("text").alias("size")).withColumn("part", F.pmod("text_hash", F.lit(PARTS))), "document-sizes")
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(F.col("source").alias("of"), F.col("part").alias("in"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    targets = stored(source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size"))), "source-targets")
    within = Window.partitionBy("source", "part").orderBy("text_hash", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = stored(
        sized.withColumn("upto", F.sum("size").over(within))
        .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
        .withColumn("start", F.col("upto") - F.col("size") + F.col("offset"))
        .join(F.broadcast(targets.withColumnRenamed("source", "named")) if targets.count() <= 10_000 else targets.withColumnRenamed("source", "named"),
              F.col("source").eqNullSafe(F.col("named")))
        .select("doc_id", "source", "text_hash", "size", "start", "source_size", "target"), "placed-documents")
    goal = F.round("target").cast("long")
    used = (placed.where("size > 0")
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1))))
            .withColumn("from", F.col("start") + F.col("pass") * F.col("source_size"))
            .withColumn("to", F.least(F.col("from") + F.col("size"), goal)).where("from < to")
            .withColumn("turn", F.explode(F.sequence(F.floor(F.col("from") / block), F.floor((F.col("to") - 1) / block))))
            .withColumn("begin", F.greatest("from", F.col("turn") * block))
            .select(F.col("source").alias("of"), "turn", "start", (F.col("begin") - F.col("from")).alias("first_word"),
                    (F.least("to", (F.col("turn") + 1) * block) - F.col("begin")).alias("words")))
    slots = schedule(targets, block)
    mixed = slots.join(used, F.col("source").eqNullSafe(F.col("of")) & (slots.turn == used.turn)).select(
        "slot", "source", "start", "first_word", "words")
    return placed, mixed


def taken_words(docs: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """Every document with its ``size``, ``source_size``, ``target`` and the words that the mix takes of it."""
    placed, mixed = mix(docs, block)
    taken = mixed.groupBy(F.col("source").alias("of"), F.col("start").alias("at")).agg(F.sum("words").alias("taken"))
    return placed.join(taken, F.col("source").eqNullSafe(F.col("of")) & (F.col("start") == F.col("at")) & (F.col("size") > 0), "left").select(
        "doc_id", "source", "text_hash", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their own columns.

    A document taken 1.4 times appears once or twice, by a fixed hash of its
    content, so that each source's total stays near its target.  Documents
    that the mix does not reach are left out.  Columns of any name pass through.
    """
    fraction = F.pmod(F.xxhash64("text_hash", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    times = (taken_words(docs).groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"))
             .agg(F.try_divide(F.sum("taken"), F.sum("size")).alias("share"), F.first("text_hash").alias("text_hash"))
             .withColumn("copies", F.floor(F.col("share") + fraction).cast("int")).where("copies > 0").select("of", "hash", "copies"))
    # Whole rows travel as one struct, so that no column of theirs can clash with those added here.
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("doc_id").cast("long").alias("id"),
                        F.xxhash64(F.col("doc_id").cast("long"), "text").alias("hash of row"))
    return (keyed.join(times, F.col("id").eqNullSafe(F.col("of")) & (F.col("hash of row") == F.col("hash")))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
