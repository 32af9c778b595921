"""Near-equal embedding vectors by a pivot-permutation index.

Each vector is described by its nearest reference points (pivots), in order. Near-equal
vectors have mostly the same ones, so each vector is filed under its pivots, and within a
pivot's list those that share at least two pivots are compared exactly.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.graph import connected_components, stored

COSINE = 0.93
# Vectors of each length drawn as reference points, and how many describe a vector.
PIVOTS = 64
NEAREST = 6
SHARED = 2
# Members of a pivot's list that one task compares with as many others.
LIST_BLOCK = 2048


def _describe(pivots: dict[int, np.ndarray], batches):
    """One row for each of a vector's nearest pivots, with the set of all of them as bits."""
    for batch in batches:
        rows = [np.array(v, np.float64) for v in batch["vector"].to_pylist()]
        out = [np.argsort(-(pivots[len(v)] @ (v / np.linalg.norm(v))), kind="stable")[:NEAREST] for v in rows]
        sizes = [len(x) for x in out]
        where = pa.array(np.repeat(np.arange(len(rows)), sizes))
        bits = np.array([sum(1 << int(p) for p in near) for near in out], np.uint64).view(np.int64)
        flat = np.concatenate([*out, np.zeros(0, np.int64)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch[n].take(where) for n in ("unit", "label", "copies")] + [pa.array(flat), pa.array(bits).take(where),
             pa.array([v.tobytes() for v in rows], pa.binary()).take(where)],
            names=["unit", "label", "copies", "pivot", "pivots", "vector"])


def _compare(table: pa.Table) -> pa.Table:
    """Links within one pair of blocks: for each vector, linked rows and a member of its local group."""
    unit, copies, bits = (table[n].to_numpy() for n in ("unit", "copies", "pivots"))
    bits = bits.view(np.uint64)
    vectors = np.stack([np.frombuffer(v) for v in table["vector"].to_pylist()])
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    block, pivot = table["block"].to_numpy(), np.uint64(1 << int(table["pivot"][0].as_py()))
    one = block == table["low"][0].as_py()
    two = block == table["high"][0].as_py()
    left, right = np.flatnonzero(one), np.flatnonzero(two)
    common = bits[left][:, None] & bits[right]
    few = min(SHARED, int(bits[0]).bit_count())
    # A pair is compared in the list of its first common pivot only.
    listed = (common & (~common + np.uint64(1))) == pivot
    if few > 1:
        listed &= (common & (common - np.uint64(1))) > 0
    if table["low"][0].as_py() == table["high"][0].as_py():
        listed &= np.triu(np.ones(listed.shape, bool), 1)
    a, b = np.nonzero(listed)
    near = np.concatenate([(vectors[left[a[i:i + 500_000]]] * vectors[right[b[i:i + 500_000]]]).sum(axis=1) >= COSINE
                           for i in range(0, len(a), 500_000)] or [np.zeros(0, bool)])
    a, b = left[a[near]], right[b[near]]
    links = np.bincount(a, copies[b], len(unit)) + np.bincount(b, copies[a], len(unit))
    group = unit.copy()
    while True:
        before = group.copy()
        np.minimum.at(group, a, before[b])
        np.minimum.at(group, b, group[a])
        if (group == before).all():
            break
    seen = np.flatnonzero(links)
    return pa.table({"unit": unit[seen], "links": links[seen].astype(np.int64), "group": group[seen]})


def vector_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least 0.93.

    Returns one row per row of ``vectors``: the key, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest key it can reach by links) and ``kept`` (whether
    that is its own). Vectors that are null, empty or zero or hold null or non-finite
    components, and rows with a null label or key, link with nothing; so do vectors of
    different lengths. Equal vectors are compared once.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    sound = F.expr("""id is not null and label is not null and size(vector) > 0 and
        forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x != 0)""")
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    units = stored(rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("id").alias("unit"), F.count("*").alias("copies")), "units")
    draw = Window.partitionBy(F.size("vector")).orderBy(F.xxhash64("vector"), "unit")
    drawn = defaultdict(list)
    for row in units.withColumn("draw", F.row_number().over(draw)).where(F.col("draw") <= PIVOTS).orderBy("draw").select("vector").collect():
        drawn[len(row.vector)].append(np.array(row.vector) / np.linalg.norm(row.vector))
    pivots = {n: np.stack(own) for n, own in drawn.items()}

    listed = stored(units.mapInArrow(
        lambda batches: _describe(pivots, batches),
        units.select("unit", "label", "copies").schema.add("pivot", "integer").add("pivots", "long").add("vector", "binary")), "lists")
    place = ["label", "pivot", F.length("vector").alias("width")]
    sizes = listed.groupBy(*place).agg(F.ceil(F.count("*") / LIST_BLOCK).cast("int").alias("blocks"))
    spread = (listed.withColumn("width", F.length("vector")).join(sizes, ["label", "pivot", "width"])
              .withColumn("block", F.pmod(F.xxhash64("unit"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    partial = stored(spread.groupBy("label", "pivot", "width", "low", "high").applyInArrow(
        _compare, "unit long, links long, group long"), "links")
    links = partial.groupBy("unit").agg(F.sum("links").alias("links"))
    groups = connected_components(partial.select(F.col("unit").alias("a"), F.col("group").alias("b")))
    known = (units.join(links, "unit", "left").join(groups, units["unit"] == groups["node"], "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "unit").alias("component_id")))
    return (rows.join(known, ["label", "vector"], "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))
