"""Near-duplicate vectors by an exact range join in metric space.

On the unit sphere a cosine threshold is a distance r.  Pivots, drawn from
the vectors, divide each label into cells; a vector lives in the cell of its
nearest pivot.  By the triangle inequality, its partners can only live in
cells whose pivot is at most 2r farther away than the nearest one, so it is
copied to those.  Then every cell finds its links on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.components import connected_components
from lotwise.llm.texts import bounded_batches, stored

#: Different vectors that a cell is meant to hold.
CELL = 4000
#: All labels together have no more pivots than about twice this, so that they can be broadcast.
PIVOTS = 2048
#: A task compares so many vectors of a cell with as many others, about.
CHUNK = 2048


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one size as rows of length 1."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _usable(vector: str) -> F.Column:
    """Whether a vector has a direction: no missing or non-finite parts, not all zero."""
    v, limit = F.col(vector), F.lit(float("inf"))
    return F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)) & F.exists(v, lambda x: x != 0), F.lit(False))


def _cells(kinds: DataFrame, reach: float, cell: int) -> DataFrame:
    """``kinds`` with a row for its own ``cell`` (``home``) and for each cell that may hold partners."""
    spark = kinds.sparkSession
    counts = kinds.groupBy("label", "size").agg(F.count("*").alias("n"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    least = max(cell, total // PIVOTS)
    wanted = counts.where(F.col("n") > least).withColumn("pivots", F.ceil(F.col("n") / least))
    drawn = (kinds.join(wanted, ["label", "size"]).withColumn("draw", F.xxhash64("kind"))
             .groupBy("label", "size", F.pmod("draw", "pivots").alias("cell")).agg(F.min_by("vector", "draw").alias("vector")).collect())
    pivots: dict[tuple, list] = {}
    for row in drawn:  # at most 2 * PIVOTS rows, by the choice of ``least``
        pivots.setdefault((row.label, row.size), []).append(row.vector)
    units = spark.sparkContext.broadcast({k: _units(pa.array(v, pa.list_(pa.float64()))) for k, v in pivots.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch["label"].to_pylist(), batch["size"].to_pylist()))
            rows, cells, home = [], [], []
            for key in set(keys):
                own = np.array([i for i, k in enumerate(keys) if k == key])
                if key not in units.value:
                    found, near = np.arange(len(own)), np.zeros(len(own), np.int64)
                    nearest = near
                else:
                    cosines = _units(batch["vector"].take(pa.array(own))) @ units.value[key].T
                    away = np.sqrt(np.maximum(0, 2 - 2 * cosines))
                    nearest = away.argmin(axis=1)
                    found, near = np.nonzero(away <= away.min(axis=1, keepdims=True) + 2 * reach + 1e-6)
                rows.append(own[found])
                cells.append(near)
                home.append(near == nearest[found])
            if rows:
                taken = batch.take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(np.concatenate(cells), pa.int32()), pa.array(np.concatenate(home))],
                                                 [*taken.schema.names, "cell", "home"])

    schema = "label int, size int, kind long, copies long, vector array<double>, cell int, home boolean"
    return kinds.select("label", "size", "kind", "copies", "vector").mapInArrow(run, schema)


def _link(threshold: float):
    def run(unit: pa.Table) -> pa.Table:
        """Links between a part's residents and others: a count for each resident, and a spanning forest."""
        unit = unit.combine_chunks()
        ids, copies, asks = unit["kind"].to_numpy(), unit["copies"].to_numpy(), unit["asks"].to_numpy(zero_copy_only=False)
        units = _units(unit["vector"].combine_chunks())
        mine, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        names, place = np.unique(ids, return_inverse=True)
        group = np.arange(len(names))
        out_ids, out_links = [], []
        for start in range(0, len(mine), 256):
            part = mine[start:start + 256]
            near = (units[part] @ units[others].T >= threshold) & (ids[part][:, None] != ids[others][None, :])
            links = near @ copies[others]
            out_ids.append(ids[part][links > 0])
            out_links.append(links[links > 0])
            for i in np.flatnonzero(links > 0):
                joined = np.unique(group[np.append(place[others[near[i]]], place[part[i]])])
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
        ends = np.flatnonzero(group != np.arange(len(names)))
        linked = np.concatenate([*out_ids, names[ends]]) if len(out_ids) else names[ends]
        counts = sum(map(len, out_ids))
        return pa.table({"kind": pa.array(linked, pa.int64()),
                         "other": pa.array([None] * counts + names[group[ends]].tolist(), pa.int64()),
                         "links": pa.array([*(int(x) for part in out_links for x in part), *[0] * len(ends)], pa.int64())})
    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.93, cell: int = CELL, chunk: int = CHUNK) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns for every row
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (least
    vec_id reachable) and ``kept`` (whether that is its own).  Copies of a vector
    are compared once and counted as often as they occur.  Vectors without a
    direction or label, or of different sizes, link with nothing.  Rows that
    repeat a vec_id belong to one component; rows without one stay unlinked.
    """
    bounded_batches(vectors.sparkSession)
    plain = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable("vector")
    kinds = stored(plain.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("kind"), F.count("*").alias("copies"))
                   .withColumn("size", F.size("vector")), "vector-kinds")
    members = stored(_cells(kinds, math.sqrt(2 - 2 * threshold), cell), "vector-cells")
    parts = members.groupBy("label", "size", "cell").agg(
        F.ceil(F.count_if("home") / chunk).cast("int").alias("homes"), F.ceil(F.count("*") / chunk).cast("int").alias("all")).where("homes > 0")
    sized = members.join(parts, ["label", "size", "cell"])
    part = lambda n: F.pmod(F.xxhash64("kind", F.lit(n)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["label", "size", "cell", "a", "b", "kind", "copies", "vector", "asks"]
    asking = sized.where("home").withColumn("a", part("homes")).withColumn("b", every("all")).withColumn("asks", F.lit(True))
    asked = sized.withColumn("b", part("all")).withColumn("a", every("homes")).withColumn("asks", F.lit(False))
    found = stored(asking.select(columns).unionByName(asked.select(columns)).groupBy("label", "size", "cell", "a", "b")
                   .applyInArrow(_link(threshold), "kind long, other long, links long"), "vector-links")
    groups = connected_components(found.where("other is not null"), "kind", "other")
    links = found.where("other is null").groupBy("kind").agg(F.sum("links").alias("links"))
    # One kind may name two vectors where a vec_id is repeated: then its links are those of both.
    named = (kinds.join(links, "kind", "left").join(groups, F.col("kind") == F.col("node"), "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "kind").alias("component_id")))
    linked = plain.where(usable).join(named, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = plain.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
