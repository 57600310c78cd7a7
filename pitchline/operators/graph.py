"""Connected components by alternating star contraction.

Links are kept as (greater id, smaller id).  Each round first points every
link's greater end at the smallest neighbour of its smaller end, then links all
smaller neighbours of a node to their minimum.  Both steps are one grouped
minimum and one join, so a hub's links are never gathered in one task and no
pair of neighbours is materialised.  Distances to the component's smallest id
shrink by a constant factor a round, so long chains need few rounds; the loop
ends when a round changes nothing.  Every round is written to the shared
checkpoint folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.sources import fs


def _links(a, b) -> tuple:
    return F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")),
                           F.sum(F.xxhash64("lo", "hi").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component_id`` for every node of ``edges``; the component id is
    the smallest node id reachable.  Self-links keep their node as a component
    of its own; links with a null end are ignored."""
    ends = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(*_links(F.col(a), F.col(b)))
    links = fs.written(ends.distinct(), "links")
    before = None
    while (now := _signature(links)) != before:
        before = now
        lowest = links.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("low"))
        links = links.join(lowest, "lo", "left") \
                     .select("hi", F.coalesce("low", "lo").alias("lo")).distinct()
        lowest = links.groupBy("hi").agg(F.min("lo").alias("low"))
        links = links.join(lowest, "hi").select(F.explode(F.array(
            F.struct(*_links(F.col("lo"), F.col("low"))), F.struct(*_links(F.col("hi"), F.col("low"))))).alias("e"))
        links = fs.written(links.select("e.*").distinct(), "links")
    return links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component_id"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``left, component_id``: the component id is the smallest ``left`` id
    reachable through shared ``right`` nodes.  Each right node links its left
    nodes to the smallest of them, so it costs one row per link."""
    first = edges.groupBy(right).agg(F.min(left).alias("_first"))
    comp = connected_components(edges.join(first, right), left, "_first")
    return comp.withColumnRenamed("node", left)
