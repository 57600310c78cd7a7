"""Approximate summaries: distinct starters, potential quantiles, heavy players.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch behind ``percentile_approx``; both merge fixed-size
partial states, so their cost does not grow with group size.  The share of
snapshots per player is counted exactly with a partial aggregation, which is
as cheap as a sketch here and gives exact shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators.cleaning import current_matches
from pitchline.operators.reshape import lineup_slots
from pitchline.plans.curated import curated_player_attribute
from pitchline.schemas import AWAY_SLOTS, HOME_SLOTS
from pitchline.sources.raw import read_raw


def approx_distinct_players_by_season(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct starters per season, all leagues (HyperLogLog++)."""
    m = current_matches(read_raw(spark, root, "raw_matches"),
                        ("season", "home_team_api_id", "away_team_api_id", *HOME_SLOTS, *AWAY_SLOTS))
    slots = lineup_slots(m, ("season",))
    return slots.groupBy("season").agg(F.approx_count_distinct("player_id", rsd).alias("approx_players"))


def approx_potential_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of potential per snapshot year."""
    a = curated_player_attribute(spark, root)
    q = F.percentile_approx("potential", [0.5, 0.9], accuracy)
    out = a.groupBy(F.year("snapshot_ts").alias("year")).agg(
        F.count(F.lit(1)).alias("snapshots"), q.alias("_q"))
    return out.select("year", "snapshots", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_heavy_players(spark: SparkSession, root: str, threshold: float = 0.0095) -> DataFrame:
    """Players holding at least about 1% of all delivered snapshot rows.

    Counts per player are exact (partial aggregation absorbs a hot player
    before the shuffle); the total is a scalar subquery.
    """
    a = read_raw(spark, root, "raw_player_attributes")
    per = a.groupBy(F.col("player_api_id").alias("player_id")).agg(F.count(F.lit(1)).alias("n"))
    shares = spark.sql("SELECT player_id, n / (SELECT count(*) FROM {a}) AS approx_share FROM {p}", a=a, p=per)
    return shares.where(F.col("approx_share") >= threshold)
