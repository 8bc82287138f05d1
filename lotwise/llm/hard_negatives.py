"""Hard negatives for training embeddings: rows of other labels that score high, yet clearly below a positive.

Every vector is turned by a fixed random rotation and stored with one bit for
each turned component, the sign.  Also stored is how well the vector agrees
with that code, and how much of it the code leaves out.  An anchor's product
with a code is a few bit counts.  By the inequality of Cauchy and Schwarz, the
part left out can move the true score only so far, so the counts give an
interval that surely holds it.  Whole-number scores are worked out only where
that interval can still matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.texts import bounded_batches, stored

#: Components are scaled by this and rounded down before they are multiplied.
SCALE = 256
#: Vectors of about this length (after scaling) could have scores whose hundredfold exceeds 64 bits.
LONGEST = 2.0**28
#: Bits for each component of a turned anchor.
DEPTH = 6
#: A task compares so many parts of a table with each other at least, if they keep LEAST rows, and holds MOST components of each side at most.
SHARES, LEAST, MOST = 48, 1000, 1 << 21
NO_LIMIT = 2**63 - 1


def turned(vectors: np.ndarray) -> np.ndarray:
    """Rows under a random rotation, the same on every machine; they are padded to a power of two, 64 at least."""
    width = max(64, 1 << max(0, vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), width))
    out[:, :vectors.shape[1]] = vectors
    rng = np.random.Generator(np.random.PCG64(width))
    for _ in range(3):
        out *= rng.integers(0, 2, width) * 2 - 1
        half = 1
        while half < width:
            pairs = out.reshape(len(out), width // (2 * half), 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
            half *= 2
        out /= math.sqrt(width)
    return out


def _bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=1).view(np.uint64)


def codes(whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row: its signs as bits, its product with the unit vector that these stand for, and the length of the rest."""
    spun = turned(whole)
    along = np.abs(spun).sum(axis=1) / math.sqrt(spun.shape[1])
    return _bits(spun >= 0), along, np.sqrt(np.maximum(0, (spun**2).sum(axis=1) - along**2))


class Anchors:
    """Anchors as whole numbers of a few bits, one bit plane each, to be compared with codes by counting bits."""

    def __init__(self, whole: np.ndarray):
        spun = turned(whole)
        top = 1 << (DEPTH - 1)
        self.step = np.maximum(np.abs(spun).max(axis=1, keepdims=True, initial=0), 1e-9) / (top - 1)
        levels = np.rint(spun / self.step)
        self.missed = np.linalg.norm(spun - levels * self.step, axis=1)[:, None]
        self.squared = ((levels * self.step)**2).sum(axis=1)[:, None]
        self.total, self.width, self.top = levels.sum(axis=1)[:, None], spun.shape[1], top
        raised = (levels + top).astype(np.int64)
        self.planes = [_bits((raised >> b & 1).astype(bool)) for b in range(DEPTH)]

    def bounds(self, some: slice, code: np.ndarray, along: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of the anchors ``some`` with every coded row."""
        counts = np.zeros((len(self.total[some]), len(code)), np.int64)
        for b, plane in enumerate(self.planes):
            for word in range(code.shape[1]):
                counts += np.bitwise_count(plane[some, word][:, None] & code[:, word]).astype(np.int64) << b
        signed = 2 * (counts - self.top * np.bitwise_count(code).sum(axis=1, dtype=np.int64)) - self.total[some]
        product = signed * (self.step[some] / math.sqrt(self.width))
        length = np.sqrt(along**2 + rest**2)
        spread = rest * np.sqrt(np.maximum(0, self.squared[some] - product**2)) + length * self.missed[some]
        spread += 1e-9 * length * np.sqrt(self.squared[some]) + 1e-3  # for rounding
        return along * product - spread, along * product + spread


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _best(keep: int, same_label: bool):
    """For every band of every anchor in a unit: the ``keep`` best rows whose score lies in the band."""
    def run(unit: pa.Table) -> pa.Table:
        asks = unit["asks"].to_numpy()
        anchors, rows = unit.filter(pa.array(asks)), unit.filter(pa.array(~asks))
        ids, labels, whole = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["whole"], np.int64)
        code, along, rest = _matrix(rows["code"], np.int64).view(np.uint64), rows["along"].to_numpy(), rows["rest"].to_numpy()
        own, own_ids, own_labels = _matrix(anchors["whole"], np.int64), anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        bands = anchors["bands"].to_pylist()
        most = max(map(len, bands), default=0)
        floor, ceiling = np.full((2, len(bands), most), NO_LIMIT, np.int64)
        ceiling[:] = -NO_LIMIT  # a band that is not there holds nothing
        for i, of_anchor in enumerate(bands):
            for k, band in enumerate(of_anchor):
                floor[i, k], ceiling[i, k] = band["low"], band["high"]
        least = floor.copy()  # rises to the score of the last of ``keep`` rows found
        slots = scores = found = np.zeros(0, np.int64)
        coded = Anchors(own)
        for a in range(0, len(own) if most else 0, 256):
            some = slice(a, a + 256)
            for r in range(0, len(ids), 1024):
                part = slice(r, r + 1024)
                low, high = coded.bounds(some, code[part], along[part], rest[part])
                able = ((own_labels[some, None] == labels[part]) == same_label) & (own_ids[some, None] != ids[part])
                near = np.zeros_like(able)
                for k in range(most):
                    near |= (high >= least[some, k, None]) & (low <= ceiling[some, k, None])
                i, j = np.nonzero(near & able)
                i, j = i + a, j + r
                exact = np.concatenate([np.zeros(0, np.int64), *(np.einsum("ij,ij->i", own[i[s:s + 8192]], whole[j[s:s + 8192]]) for s in range(0, len(i), 8192))])
                at, k = np.nonzero((exact[:, None] >= least[i]) & (exact[:, None] <= ceiling[i]))
                if not len(at):
                    continue
                slots, scores, found = (np.concatenate(x) for x in ((slots, i[at] * most + k), (scores, exact[at]), (found, ids[j[at]])))
                order = np.lexsort((found, -scores, slots))
                slots, scores, found = slots[order], scores[order], found[order]
                rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
                last = rank == keep - 1
                least.reshape(-1)[slots[last]] = scores[last]
                slots, scores, found = (x[rank < keep] for x in (slots, scores, found))
        return pa.table({"anchor_id": own_ids[slots // max(most, 1)], "band": pa.array([bands[s // most][s % most]["band"] for s in slots.tolist()], pa.int64()),
                         "score": scores, "vec_id": found})
    return run


def _search(rows: DataFrame, anchors: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """The ``keep`` best rows in every band of every anchor, numbered by ``rank``; of equal scores, the smaller vec_id comes first.

    Blocks of anchors meet parts of the rows, each pair in a task of its own, so no task grows with the table.
    """
    room = F.lit(MOST) / F.greatest("size", F.lit(1))
    needed = lambda n: F.ceil(F.col(n) / F.least(room, F.greatest(F.col(n) / SHARES, F.lit(LEAST)))).cast("int")
    before = Window.orderBy("size").rowsBetween(Window.unboundedPreceding, -1)  # a row for each size of vectors, no more
    parts = stored(rows.groupBy("size").agg(F.count("*").alias("rows")).join(anchors.groupBy("size").agg(F.count("*").alias("anchors")), "size")
                   .select("size", needed("rows").alias("parts"), needed("anchors").alias("blocks"))
                   .withColumn("first", F.coalesce(F.sum(F.col("parts") * F.col("blocks")).over(before), F.lit(0))), "search-parts")
    units = parts.agg(F.sum(F.col("parts") * F.col("blocks"))).first()[0] or 1
    one = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    unit = (F.col("first") + F.col("block") * F.col("parts") + F.col("part")).cast("int").alias("unit")
    columns = [unit, "vec_id", "label", "whole", "code", "along", "rest", "bands", "asks"]
    no_bands = F.lit(None).cast(anchors.schema["bands"].dataType)
    asking = anchors.join(parts, "size").withColumn("block", one("blocks")).withColumn("part", every("parts")).withColumn("asks", F.lit(True))
    asked = rows.join(parts, "size").withColumn("part", one("parts")).withColumn("block", every("blocks")).withColumns({"bands": no_bands, "asks": F.lit(False)})
    best = _best(keep, same_label)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            yield from best(pa.Table.from_batches(held)).to_batches()

    found = (asking.select(columns).unionByName(asked.select(columns)).repartitionById(units, F.col("unit"))
             .mapInArrow(run, "anchor_id long, band long, score long, vec_id long"))
    best_first = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= keep)


def _coded(vectors: DataFrame) -> DataFrame:
    """Vectors in whole numbers (``whole``), with their ``code``, ``along`` and ``rest``."""
    def run(batches):
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                whole = np.floor(SCALE * _matrix(pa.chunked_array([same["vector"]]), np.float64).reshape(len(same), size))
                code, along, rest = codes(whole)
                rows = lambda x: pa.array(list(x), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([same["vec_id"], same["label"], same["size"], rows(whole.astype(np.int64)), rows(code.view(np.int64)), pa.array(along), pa.array(rest)],
                                                 ["vec_id", "label", "size", "whole", "code", "along", "rest"])
    return vectors.select("vec_id", "label", F.size("vector").alias("size"), "vector").mapInArrow(
        run, "vec_id long, label long, size int, whole array<long>, code array<long>, along double, rest double")


def mine_hard_negatives(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives for the anchors among ``vectors`` (``vec_id``, ``embedding``, ``label``): rows whose id is divisible by ``every``.

    Scores are inner products of the vectors in whole numbers.  An anchor's
    positives are the ``positives`` best other rows of its label.  For each of
    them, the ``negatives`` best rows of other labels are returned whose score is
    ``low`` to ``high`` percent of the positive's: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.  Of
    equal scores, the smaller vec_id comes first.

    Rows without id, label or vector, with missing or non-finite components,
    or with components so large that scores could exceed 64 bits, take no
    part.  Of rows that share a vec_id one counts, the least by label and
    vector.  Vectors are compared with those of the same size.  Other columns
    are ignored.
    """
    bounded_batches(vectors.sparkSession)
    plain = vectors.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector")).alias("row"))
    squares = F.aggregate("row.vector", F.lit(0.0), lambda total, x: total + x * x)
    # Missing and infinite components and those that are no number make the sum null or too large.
    usable = F.col("vec_id").isNotNull() & F.col("row.label").isNotNull() & (squares < ((LONGEST / SCALE) / 2)**2)
    rows = stored(_coded(plain.where(usable).groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")), "vector-codes")
    anchors = rows.where(F.col("vec_id") % every == 0)

    band = lambda name, least, most: F.struct(name.cast("long").alias("band"), least.cast("long").alias("low"), most.cast("long").alias("high"))
    all_scores = F.array(band(F.lit(None), F.lit(-NO_LIMIT), F.lit(NO_LIMIT)))
    best = stored(_search(rows, anchors.withColumn("bands", all_scores), positives, True).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                  "positives")
    # Whole-number bounds: low * p <= 100 * n <= high * p.
    bands = best.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_list(
        band(F.col("positive_id"), F.expr(f"(positive_score * {int(low)} + 99) div 100"), F.expr(f"positive_score * {int(high)} div 100"))).alias("bands"))
    found = _search(rows, anchors.join(bands, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), negatives, False)
    return found.withColumnRenamed("band", "positive_id").join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
