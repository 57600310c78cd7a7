"""A stored curated match table kept current by merging batches of raw rows.

Each stored match keeps the raw ``id`` it came from (``source_id``), so a
merge keeps whichever version is newer: a late or repeated row never replaces
a newer one, and merging the same batch twice changes nothing.  The table is
bucketed by a hash of the match id; a merge reads and rewrites only the
buckets its batch touches, and commits atomically (see
:mod:`pitchline.sources.store`).

Additive aggregates over the current matches (standings, weekly goals) are
kept beside the table and updated by signed deltas: the replaced version of a
match is subtracted and the new one added, so a correction retracts its old
counts without recomputing history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitchline.operators.cleaning import current_matches
from pitchline.plans.curated import MATCH_FACT_COLUMNS, match_from_current
from pitchline.schemas import CURATED_SCHEMAS, MATCH_COLUMNS
from pitchline.sources import store

STORED_MATCH_SCHEMA = StructType(CURATED_SCHEMAS["match"].fields + [StructField("source_id", LongType())])
DEFAULT_BUCKETS = 16


def current_from_batch(raw_batch: DataFrame) -> DataFrame:
    """Curated rows of a batch of raw match rows, with the raw ``id`` kept as
    ``source_id`` so a later merge can tell which version is newer."""
    m = current_matches(raw_batch, MATCH_FACT_COLUMNS)
    return match_from_current(m, extra=(F.col("id").alias("source_id"),))


def newer_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Rows of ``incoming`` that are new matches or newer than the stored version."""
    old = stored.select("match_id", F.col("source_id").alias("_old"))
    return incoming.join(old, "match_id", "left") \
        .where(F.col("_old").isNull() | (F.col("source_id") > F.col("_old"))).drop("_old")


class Aggregate:
    """An additive aggregate over current matches: per-match contributions
    keyed by ``keys`` and summed; a group whose ``count_col`` reaches zero is dropped."""

    def __init__(self, schema: StructType, keys: tuple[str, ...], count_col: str,
                 contributions: Callable[[DataFrame], DataFrame]):
        self.schema, self.keys, self.count_col, self.contributions = schema, keys, count_col, contributions

    def apply(self, old: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
        measures = [c for c in self.schema.fieldNames() if c not in self.keys]
        plus = self.contributions(added)
        minus = self.contributions(removed).select(*self.keys, *[(-F.col(c)).alias(c) for c in measures])
        out = old.unionByName(plus).unionByName(minus).groupBy(*self.keys) \
                 .agg(*[F.sum(c).cast(self.schema[c].dataType).alias(c) for c in measures])
        return out.where(F.col(self.count_col) != 0).select(*self.schema.fieldNames())


def merge_matches(spark: SparkSession, store_dir: str, raw_batch: DataFrame, aggregates: dict[str, Aggregate] | None = None,
                  buckets: int = DEFAULT_BUCKETS, delivery: tuple[str, int] | None = None) -> int | None:
    """Merge a batch of raw match rows into the store; returns its latest version.

    Matched rows are replaced when the batch holds a newer complete version,
    new matches are inserted, other stored rows stay untouched on disk.
    ``buckets`` holds for a new store.  ``delivery`` names the stream and
    micro-batch the rows come from; one merged before changes nothing.
    """
    aggregates = aggregates or {}
    base = store.latest_version(spark, store_dir)
    state = store.begin(spark, store_dir, buckets, delivery)
    if state is None:
        return base
    new_version = store.next_version(spark, store_dir)
    bucket = store.bucket_of("match_id", state["buckets"])
    incoming = current_from_batch(raw_batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = store.touched_buckets(incoming.select(bucket))
        stored = store.read_table(spark, store_dir, "match", STORED_MATCH_SCHEMA, base, set(touched))
        newer = newer_versions(stored, incoming).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            keys = newer.select("match_id")
            replaced = stored.join(keys, "match_id", "left_semi")
            merged = store.spread(stored.join(keys, "match_id", "left_anti").unionByName(newer).select("*", bucket))
            tables = {}
            for name, agg in aggregates.items():
                prev = store.read_table(spark, store_dir, name, agg.schema, base)
                tables[name] = agg.apply(prev, newer.drop("source_id"), replaced.drop("source_id"))
            store.commit(spark, store_dir, new_version, tables, {"match": (merged, touched)}, base, state)
        finally:
            newer.unpersist()
    finally:
        incoming.unpersist()
    return new_version


def read_stored_matches(spark: SparkSession, store_dir: str) -> DataFrame:
    """The latest committed match table of a store, in curated-match columns."""
    return store.read_table(spark, store_dir, "match", STORED_MATCH_SCHEMA).select(*MATCH_COLUMNS)


def read_stored_aggregate(spark: SparkSession, store_dir: str, name: str, agg: Aggregate) -> DataFrame:
    return store.read_table(spark, store_dir, name, agg.schema)
