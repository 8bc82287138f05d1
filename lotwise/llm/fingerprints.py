"""SimHash fingerprints of whole documents, and search for fingerprints within a few bits.

Every distinct word votes for or against each of 256 bits; long and repeated
words weigh more.  Documents that share most of their words share most bits.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.ranges import number_ranges
from lotwise.llm.texts import bounded_batches

BITS = 256
#: Letters of a word that add to its weight, at most.
WEIGHTY = 12
#: Characters of text that are fingerprinted together.
SLAB = 1 << 20
#: A search compares a query with at most so many fingerprints of one block value in one piece.
FULL = 4096
#: Block values that are cut into pieces, about and at most: their list goes to every task.
MOST_HOT = 50_000


def fingerprints(texts: list[str]) -> np.ndarray:
    """Fingerprints as rows of ``BITS`` / 8 bytes.  Texts without words give zeros; equal texts give equal rows."""
    counts = [Counter(x.encode("utf-8", "surrogatepass").lower().split()) for x in texts]
    place: dict[bytes, int] = {}
    for terms in counts:
        for word in terms:
            place.setdefault(word, len(place))
    digests = b"".join([xxhash.xxh3_128_digest(w, seed) for w in place for seed in range(BITS // 128)])
    votes = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(len(place), BITS // 8), axis=1)
    length = np.minimum(np.fromiter(map(len, place), np.int64, len(place)), WEIGHTY) ** 2
    out = np.zeros((len(texts), BITS // 8), dtype=np.uint8)
    for i, terms in enumerate(counts):
        if terms:  # whole numbers that single precision holds exactly, so that sums do not depend on their order
            rows = np.fromiter(map(place.__getitem__, terms), np.int64, len(terms))
            often = np.fromiter(terms.values(), np.float64, len(terms))
            weights = length[rows] * np.rint(8 + 8 * np.log(often))
            for_bit = np.zeros(BITS)
            for start in range(0, len(rows), 512):
                part = slice(start, start + 512)
                for_bit += weights[part].astype(np.float32) @ votes[rows[part]].astype(np.float32)
            out[i] = np.packbits(2 * for_bit > weights.sum())
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits of fingerprints, row by row."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64) / (8 * a.shape[1])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hex) of every row of ``docs``; null texts count as empty."""
    bounded_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprints([x or "" for x in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes().hex() for x in prints], pa.string())],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint string")


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 8, full: int = FULL) -> DataFrame:
    """All pairs of a query and a stored fingerprint that differ in at most ``radius`` bits.

    Both tables have ``fingerprint`` (hex); returns each pair of different values once, as ``query``,
    ``match`` and ``distance``, with ``copies``, the rows of ``prints`` that hold the match.  Null
    fingerprints match nothing.  ``prints`` is read three times, so pass a stored table.

    The bits are cut into ``radius`` + 1 blocks, and each table of the index
    brings another block to the front as its key: two fingerprints within the
    radius agree on one block at least.  A block value that more than ``full``
    fingerprints share is cut into pieces, and its queries visit each of them.
    """
    digits = BITS // 4
    if not 0 <= radius < digits:
        raise ValueError(f"radius must be from 0 to {digits - 1}")
    cuts = [digits * i // (radius + 1) for i in range(radius + 2)]
    blocks = list(zip(cuts, cuts[1:]))
    words = range(BITS // 64)

    def tables(df: DataFrame, name: str) -> DataFrame:
        """Each distinct fingerprint as 64-bit numbers, once for each block."""
        values = F.array(*[F.xxhash64(F.substring("fingerprint", a + 1, b - a)) for a, b in blocks])
        return df.where("fingerprint is not null").groupBy("fingerprint").agg(F.count("*").alias("copies")).select(
            *[F.conv(F.substring("fingerprint", 16 * i + 1, 16), 16, -10).cast("long").alias(f"{name}{i}") for i in words],
            "copies", F.posexplode(values).alias("block", "value"))

    def agree(a: int, b: int) -> str:
        mask = ((1 << 4 * (b - a)) - 1) << 4 * (digits - b)
        parts = {i: mask >> 64 * (len(words) - 1 - i) & (1 << 64) - 1 for i in words}
        return " and ".join(f"((query{i} ^ match{i}) & {m - (m >> 63 << 64)}L) = 0" for i, m in parts.items() if m)

    asked, filed = tables(queries, "query").drop("copies"), tables(prints, "match")
    # Sizes only decide how values are cut, so every 16th fingerprint will do.  At most MOST_HOT values are that large.
    full = max(full, prints.count() * len(blocks) // MOST_HOT)
    sizes = filed.where(F.pmod(F.xxhash64("match0", "match1"), F.lit(16)) == 0).groupBy("block", "value").agg((16 * F.count("*")).alias("size"))
    hot = F.broadcast(sizes.where(F.col("size") > full).select("block", "value", F.ceil(F.col("size") / full).alias("pieces")))
    pieces = F.coalesce("pieces", F.lit(1))
    asked = asked.join(hot, ["block", "value"], "left").withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))).drop("pieces")
    filed = filed.join(hot, ["block", "value"], "left").withColumn(
        "piece", F.pmod(F.xxhash64(*[f"match{i}" for i in words]), pieces)).drop("pieces")

    distance = F.expr(" + ".join(f"bit_count(query{i} ^ match{i})" for i in words))
    first = F.expr("case " + " ".join(f"when {agree(a, b)} then {i}" for i, (a, b) in enumerate(blocks)) + " end")
    text = lambda name: F.lower(F.concat(*[F.lpad(F.hex(f"{name}{i}"), 16, "0") for i in words]))
    return (asked.join(filed, ["block", "value", "piece"]).where((distance <= radius) & (first == F.col("block")))
            .select(text("query").alias("query"), text("match").alias("match"), distance.alias("distance"), "copies"))


def count_near(docs: DataFrame, prints: DataFrame, radius: int = 8) -> DataFrame:
    """``docs`` with ``n_near``: rows of ``prints`` whose ``fingerprint`` is within ``radius`` bits of their own.

    A row of ``docs`` that is also in ``prints`` counts itself.  Without a fingerprint, or near none, it has 0.
    """
    near = within_radius(docs, prints, radius).groupBy("query").agg(F.sum("copies").alias("rows near"))
    return (docs.join(near, docs.fingerprint == near["query"], "left")
            .select(*(docs[f"`{c}`"] for c in docs.columns), F.coalesce("rows near", F.lit(0).cast("long")).alias("n_near")))


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How alike each document is to an edited version of itself, and to the next document.

    Documents stand in descending doc_id order (repeated ids: by text; missing
    ids last), and the first follows the last.  The edited text has its last
    third (in code points, rounded down) replaced by as many code points from the
    start of the next document.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Ids are cut into ranges that tasks walk in order.  The first document of
    each range is also sent to the range before, where it is the last one's next.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ranged = number_ranges(plain, count, "up")
    place = F.when(F.col("doc_id").isNull(), F.lit(count)).otherwise(F.lit(count - 1) - F.col("up"))
    rows = ranged.select("doc_id", "text", place.alias("place"))
    tops = rows.groupBy("place").agg(F.max("doc_id").alias("top"))
    around = Window.orderBy("place")
    before = tops.select("place", "top", F.coalesce(F.lag("place").over(around), F.max("place").over(Window.partitionBy())).alias("to"))
    # one row per range, so that the texts are filtered where they are read, not shuffled
    heads = (rows.withColumnRenamed("place", "at").join(F.broadcast(before), (F.col("at") == F.col("place")) & F.col("doc_id").eqNullSafe(F.col("top")))
             .groupBy("to").agg(F.min("text").alias("text")).select(F.lit(None).cast("long").alias("doc_id"), "text", F.col("to").alias("place"), F.lit(True).alias("head")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int | None, str]] = []
        size = 0

        def told(following: str) -> pa.RecordBatch:
            texts = [t for _, t in held] + [following]
            edited = [t[:len(t) - len(t) // 3] + n[:len(t) // 3] for t, n in zip(texts, texts[1:])]
            prints = fingerprints(texts + edited)
            own, after, other = prints[:len(held)], prints[1:len(held) + 1], prints[len(texts):]
            values = [pa.array([d for d, _ in held], pa.int64()), pa.array([len(t) for _, t in held], pa.int64()),
                      pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]),
                      pa.array([x.tobytes().hex() for x in own]), pa.array([x.tobytes().hex() for x in other]),
                      pa.array(likeness(own, other)), pa.array(likeness(own, after))]
            return pa.RecordBatch.from_arrays(values, ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

        for batch in batches:
            for doc_id, text, head in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if held and (head or size > SLAB):
                    yield told(text)
                    held, size = [], 0
                if not head:
                    held.append((doc_id, text))
                    size += len(text)

    return (rows.withColumn("head", F.lit(False)).unionByName(heads).repartitionById(count + 1, F.col("place"))
            .sortWithinPartitions("place", "head", F.col("doc_id").desc_nulls_last(), "text").select("doc_id", "text", "head")
            .mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"))
