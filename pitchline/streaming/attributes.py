"""Stream of attribute snapshots: keep each player's latest complete snapshot.

State is one row per player, bucketed by a hash of the player id.  Each
micro-batch reduces its own rows to the latest per player first (a partial
group limit, so a player with many rows in the batch costs one row after the
map side), then merges with the stored state of the buckets it touches, by
(date, id).  A late row with an older date loses the comparison and changes
nothing; a repeated row ties on (date, id) and changes nothing either.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from pitchline.operators.cleaning import latest_by
from pitchline.plans.players import latest_snapshots
from pitchline.sources import store
from pitchline.streaming.matches import raw_stream, run_available

LATEST_SCHEMA = StructType([StructField(n, t) for n, t in [
    ("player_id", LongType()), ("snapshot_id", LongType()), ("snapshot_ts", TimestampNTZType()),
    ("overall_rating", LongType()), ("potential", LongType()), ("sprint_speed", LongType()),
    ("shot_power", LongType())]])


def merge_latest(stored: DataFrame, batch_latest: DataFrame) -> DataFrame:
    return latest_by(stored.unionByName(batch_latest), "player_id", ("snapshot_ts", "snapshot_id"))


def maintain_latest_attributes(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str,
                               files_per_batch: int = 1, buckets: int = 16) -> None:
    """Run the snapshot stream over every file available now."""

    def batch(df: DataFrame, delivery: tuple[str, int]) -> None:
        state = store.begin(spark, store_dir, buckets, delivery)
        if state is None:
            return
        base, version = store.latest_version(spark, store_dir), store.next_version(spark, store_dir)
        incoming = latest_snapshots(df).select("*", store.bucket_of("player_id", state["buckets"])) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = store.touched_buckets(incoming)
            stored = store.read_table(spark, store_dir, "latest", LATEST_SCHEMA, base, set(touched))
            merged = store.spread(merge_latest(stored, incoming.drop(store.BUCKET_COLUMN))
                                  .select("*", store.bucket_of("player_id", state["buckets"])))
            store.commit(spark, store_dir, version, {}, {"latest": (merged, touched)}, base, state)
        finally:
            incoming.unpersist()

    run_available(raw_stream(spark, source_dir, "raw_player_attributes", files_per_batch), batch, checkpoint)


def stored_latest_attributes(spark: SparkSession, store_dir: str) -> DataFrame:
    return store.read_table(spark, store_dir, "latest", LATEST_SCHEMA)
