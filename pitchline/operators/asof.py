"""As-of lookup: the latest snapshot at or before an event, per player.

Spark has no as-of join, so it is composed from windows.  Events and
snapshots are unioned and ordered in time per (player, year); a running
``last(..., ignorenulls)`` carries the latest snapshot forward inside the
year.  The value entering each year comes from a small per-(player, year)
table of each year's final snapshot, carried across years by a second window.
Splitting by year keeps a player with a very long history from landing in a
single task, and snapshots are first reduced to one per player and instant
(the greatest id wins), which for day-stamped snapshots bounds a player-year
to a few hundred snapshot rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.operators.cleaning import latest_by


def latest_at_or_before(events: DataFrame, snapshots: DataFrame, value_cols: tuple[str, ...]) -> DataFrame:
    """Attach to each event the ``value_cols`` of its player's latest snapshot.

    ``events`` has ``player_id`` and ``ts``; all its columns are returned.
    ``snapshots`` has ``player_id``, ``ts``, ``id`` and ``value_cols``; of
    snapshots on the same instant the greatest ``id`` wins.  Events with no
    earlier snapshot get nulls.
    """
    evt = F.struct(*[F.col(c) for c in events.columns])
    evt_type = events.select(evt.alias("e")).schema["e"].dataType
    snaps = latest_by(snapshots.select("player_id", "ts", "id", *value_cols), ["player_id", "ts"])
    packed = F.struct(*[F.col(c) for c in value_cols])
    s = snaps.select("player_id", "ts", F.lit(0).alias("_kind"), F.lit(None).cast(evt_type).alias("_evt"),
                     packed.alias("_val"), F.year("ts").alias("_y"))
    e = events.select("player_id", "ts", F.lit(1).alias("_kind"), evt.alias("_evt"),
                      F.lit(None).cast(s.schema["_val"].dataType).alias("_val"), F.year("ts").alias("_y"))
    both = s.unionByName(e)
    w_in_year = Window.partitionBy("player_id", "_y").orderBy("ts", "_kind") \
                      .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = both.withColumn("_in_year", F.last("_val", ignorenulls=True).over(w_in_year)) \
                  .where(F.col("_kind") == 1)

    year_last = snaps.groupBy("player_id", F.year("ts").alias("_y")).agg(
        F.max_by(packed, F.struct("ts", "id")).alias("_last"))
    event_years = events.select("player_id", F.year("ts").alias("_y")).distinct() \
                        .withColumn("_last", F.lit(None).cast(s.schema["_val"].dataType))
    years = year_last.unionByName(event_years)
    w_before = Window.partitionBy("player_id").orderBy("_y") \
                     .rowsBetween(Window.unboundedPreceding, -1)
    carry = years.groupBy("player_id", "_y").agg(F.max("_last").alias("_last")) \
                 .withColumn("_carry", F.last("_last", ignorenulls=True).over(w_before)) \
                 .select("player_id", "_y", "_carry")

    out = running.join(carry, ["player_id", "_y"], "left") \
                 .withColumn("_v", F.coalesce("_in_year", "_carry"))
    return out.select("_evt.*", *[F.col("_v")[c].alias(c) for c in value_cols])
