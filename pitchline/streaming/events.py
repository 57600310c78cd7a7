"""Stream of raw match rows parsed into goal events.

The store keeps two tables: ``versions`` (the raw id each match's events come
from, also for matches whose latest row has no goal document) and ``events``.
A batch row replaces a match's events only when its id is greater than the
stored one, so a correction's events replace the earlier ones and a repeated
or late row adds nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from pitchline.operators.cleaning import latest_match_rows
from pitchline.plans.events import GOAL_FIELDS, explode_events
from pitchline.functions.xml import as_long
from pitchline.sources import store
from pitchline.streaming.matches import raw_stream, run_available

VERSIONS_SCHEMA = StructType([StructField("match_id", LongType()), StructField("source_id", LongType())])
EVENTS_SCHEMA = StructType([StructField(n, t) for n, t in [
    ("match_id", LongType()), ("seq", IntegerType()), ("team_id", LongType()), ("minute", LongType()),
    ("player_id", LongType()), ("goal_type", StringType())]])


def _events_of(rows: DataFrame) -> DataFrame:
    ev = explode_events(rows.where(F.col("goal").isNotNull()), "goal", GOAL_FIELDS)
    return ev.select("match_id", "seq", as_long(F.col("_e.team")).alias("team_id"),
                     as_long(F.col("_e.minute")).alias("minute"), as_long(F.col("_e.player")).alias("player_id"),
                     F.col("_e.type").alias("goal_type"))


def maintain_goal_events(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str,
                         files_per_batch: int = 1, buckets: int = 16) -> None:
    """Run the goal-event stream over every file available now.

    Both tables are bucketed by match id; a micro-batch reads and rewrites
    only the buckets of the matches it brings.
    """

    def batch(df: DataFrame, delivery: tuple[str, int]) -> None:
        state = store.begin(spark, store_dir, buckets, delivery)
        if state is None:
            return
        base, version = store.latest_version(spark, store_dir), store.next_version(spark, store_dir)
        latest = latest_match_rows(df, ("goal",)).select(
            F.col("match_api_id").alias("match_id"), F.col("id").alias("source_id"), "goal",
            store.bucket_of("match_api_id", state["buckets"])).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = store.touched_buckets(latest)
            versions = store.read_table(spark, store_dir, "versions", VERSIONS_SCHEMA, base, set(touched))
            events = store.read_table(spark, store_dir, "events", EVENTS_SCHEMA, base, set(touched))
            old = versions.select("match_id", F.col("source_id").alias("_old"))
            newer = latest.drop(store.BUCKET_COLUMN).join(old, "match_id", "left") \
                .where(F.col("_old").isNull() | (F.col("source_id") > F.col("_old"))).drop("_old")
            keys = newer.select("match_id")
            new_versions = versions.join(keys, "match_id", "left_anti") \
                .unionByName(newer.select("match_id", "source_id"))
            new_events = events.join(keys, "match_id", "left_anti") \
                .unionByName(_events_of(newer.withColumnRenamed("match_id", "match_api_id")))

            def bucketed(t: DataFrame) -> DataFrame:
                return store.spread(t.select("*", store.bucket_of("match_id", state["buckets"])))

            store.commit(spark, store_dir, version, {},
                         {"versions": (bucketed(new_versions), touched), "events": (bucketed(new_events), touched)},
                         base, state)
        finally:
            latest.unpersist()

    run_available(raw_stream(spark, source_dir, "raw_matches", files_per_batch), batch, checkpoint)


def stored_goal_events(spark: SparkSession, store_dir: str) -> DataFrame:
    return store.read_table(spark, store_dir, "events", EVENTS_SCHEMA)
