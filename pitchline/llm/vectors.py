"""Near-duplicate embeddings by an exact metric range join.

Vectors with the same label are compared by the angle between them, which is a
metric.  Pivots drawn from the vectors partition them into cells around the
nearest pivot.  By the triangle inequality a vector can only have a neighbour
in another cell if that cell's pivot is at most twice the search angle farther
away than its own, so it is copied to those cells and to no others, and every
cell is then joined by itself.  Every label has at least two cells, unless it
holds less than about a two-thousandth of all vectors; large ones are joined in
blocks.

Equal vectors are compared once and count as often as they occur.  A task holds
one block and streams the rest of the cell past it; it reports how many links
each vector has and a few links that connect the same vectors as all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import tables
from pitchline.operators.graph import connected_components

#: Vectors aimed at in a cell, most pivots in all (they are sent to every task), vectors a task holds, and those it compares with them at once.
CELL, PIVOTS, BLOCK, STRETCH = 8192, 4096, 8192, 1024


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a list column of one length."""
    v = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    v = v / np.abs(v).max(1, keepdims=True)  # keeps very small and very large components in range
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _cells(vectors: DataFrame, angle: float) -> DataFrame:
    """``space, cell, home, node, copies, vector``: each vector in its own cell
    and in those where it may have neighbours."""
    spaces = vectors.groupBy("space").agg(F.count("*").alias("n"))
    total = max(1, vectors.count())
    wanted = spaces.select("space", F.least(1 + F.ceil(F.col("n") / CELL), F.floor(F.col("n") * PIVOTS / total)).alias("cells")).where("cells > 1")
    # Vectors are dealt at random into as many lots as pivots are wanted, and each lot gives one.
    lot = F.pmod(F.xxhash64("node"), "cells").alias("lot")
    chosen = vectors.join(wanted, "space").groupBy("space", lot).agg(F.min_by("vector", "node").alias("vector")).orderBy("space", "lot")
    pivots: dict[str, list] = {}
    for r in chosen.collect():  # at most PIVOTS rows
        pivots.setdefault(r.space, []).append(r.vector)
    shared = vectors.sparkSession.sparkContext.broadcast({s: _matrix(pa.array(v)) for s, v in pivots.items()})

    def deal(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            names = np.array(batch.column("space").to_pylist(), object)
            for space in dict.fromkeys(names):
                part = batch.take(pa.array(np.flatnonzero(names == space)))
                near = np.zeros((part.num_rows, 1))
                if space in shared.value:
                    near = np.arccos(np.clip(_matrix(part.column("vector")) @ shared.value[space].T, -1, 1))
                home = near.argmin(1)
                row, cell = np.nonzero(near <= near.min(1, keepdims=True) + 2 * angle + 1e-9)
                part = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([part.column("space"), pa.array(cell), pa.array(cell == home[row]), part.column("node"),
                                                  part.column("copies"), part.column("vector")], ["space", "cell", "home", "node", "copies", "vector"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(deal, f"space string, cell bigint, home boolean, node bigint, copies bigint, vector {kind}")


def _compare(least: float):
    """Join each block with the vectors that follow it in the sorted rows."""
    def runs(rows: Iterator[pa.RecordBatch]):
        for batch in rows:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("space", "cell", "block", "role"))))
            cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                for at in range(a, b, STRETCH):
                    part = batch.slice(at, min(STRETCH, b - at))
                    yield keys[a][:3], keys[a][3], part.column("node").to_numpy(), part.column("copies").to_numpy(), _matrix(part.column("vector"))

    def out(nodes, others, counts=None) -> pa.RecordBatch:
        counts = pa.nulls(len(nodes), pa.int64()) if counts is None else pa.array(counts, pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(others, pa.int64()), counts], ["node", "other", "links"])

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, links = None, None, None
        for at, role, nodes, copies, vectors in runs(rows):
            if at != key:
                if held:
                    yield out(held[0], held[0], links)
                key, held, links = at, None, None
            if role == 0:
                held = (np.append(held[0], nodes), np.vstack([held[1], vectors])) if held else (nodes, vectors)
                links = np.zeros(len(held[0]), np.int64)
                continue
            near = (held[1] @ vectors.T >= least) & (held[0][:, None] != nodes)
            row, col = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
            if len(row):
                links += near @ copies
                near = near[np.ix_(row, col)]
                yield out(nodes[col], held[0][row[near.argmax(0)]])
                # The held vectors that this stretch connects all point to the first of them.
                root, before = np.arange(len(row)), None
                while before is None or (root != before).any():
                    before = root
                    shared = np.where(near, root[:, None], len(row)).min(0)
                    root = np.minimum(root, np.where(near, shared, len(row)).min(1))
                yield out(held[0][row], held[0][row[root]])
        if held:
            yield out(held[0], held[0], links)

    return compare


def near_vectors(rows: DataFrame, least: float = 0.93, vector: str = "embedding", label: str = "label",
                 key: str = "vec_id") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    Returns one row per vector: ``key``, ``n_links`` (others linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether it is that
    vector).  Rows without a label, and vectors that are null, empty, zero or
    hold a null or non-finite component, link with nothing, as do vectors of
    different lengths.
    """
    v = F.col(vector)
    usable = F.col(label).isNotNull() & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    all_rows = rows.select(F.col(key).alias("id"), v.alias("vector"), F.when(F.coalesce(usable, F.lit(False)),
                           F.concat_ws(":", F.size(v), F.col(label).cast("string"))).alias("space"))
    distinct = tables.materialised(all_rows.where("space IS NOT NULL").groupBy("space", "vector")
                                   .agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    cells = tables.materialised(_cells(distinct, math.acos(least)))
    sizes = cells.where("home").groupBy("space", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    member = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(b.cast("long").alias("block"), F.lit(1).alias("role")))
    held = F.array(F.struct(F.pmod(F.xxhash64("node"), "blocks").alias("block"), F.lit(0).alias("role")))
    dealt = cells.join(sizes, ["space", "cell"]).withColumn("at", F.explode(F.when(F.col("home"), F.concat(held, member)).otherwise(member)))
    dealt = dealt.select("space", "cell", "at.block", "at.role", "node", "copies", "vector")
    found = tables.materialised(dealt.repartition("space", "cell", "block").sortWithinPartitions("space", "cell", "block", "role")
                                .mapInArrow(_compare(least), "node bigint, other bigint, links bigint"))
    parts = connected_components(found.where("links IS NULL AND node != other"), "node", "other")
    known = found.where("links IS NOT NULL").select("node", "links").join(parts, "node", "left")
    classes = distinct.join(known, "node").select("space", "vector", (F.col("links") + F.col("copies") - 1).alias("n_links"),
                                                  F.coalesce("component_id", "node").alias("component_id"))
    linked = all_rows.where("space IS NOT NULL").join(classes, ["space", "vector"]).select("id", "n_links", "component_id")
    alone = all_rows.where("space IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its links and group."""
    return near_vectors(tables.read(spark, root, "embeddings"))
