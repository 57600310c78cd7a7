"""Elo ratings: a running team rating updated match by match.

Expected scores follow rating periods, as chess federations use them: within a
period of some months a match is judged by the ratings both teams had when the
period began, and each team's rating moves after every match.  All matches of
a period are therefore rated at once by joins and sums, however many there
are, and the loop is as long as the history has periods.

Model: every team starts at ``start``; the home side's expected score is
``1 / (1 + 10 ** ((away - home - home_bonus) / 400))``; a win scores 1, a
draw 0.5, a loss 0; both ratings move by ``k`` times the home side's surprise,
in opposite directions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.config import DRAW, HOME_WIN
from pitchline.plans.curated import build_match
from pitchline.sources import fs
from pitchline.sources.raw import read_raw


def _rated(matches: DataFrame, gains: DataFrame, by: list[str], k: float, home_bonus: float) -> DataFrame:
    """``matches`` with both teams' ``home_gain`` and ``away_gain`` over the start
    rating, looked up in ``gains`` by team and ``by``, and the home side's ``change``."""
    for side in ("home", "away"):
        known = gains.withColumnsRenamed({"team_id": f"{side}_team_id", "gain": f"{side}_gain"})
        matches = matches.join(known, [f"{side}_team_id", *by], "left").fillna(0.0, [f"{side}_gain"])
    expected = 1 / (1 + F.pow(F.lit(10.0), (F.col("away_gain") - F.col("home_gain") - home_bonus) / 400))
    score = F.when(F.col("result") == HOME_WIN, 1.0).when(F.col("result") == DRAW, 0.5).otherwise(0.0)
    return matches.withColumn("change", k * (score - expected))


def elo_ratings(spark: SparkSession, root: str, k: float = 20.0, home_bonus: float = 60.0,
                start: float = 1500.0, months: int = 6) -> DataFrame:
    """Each team's rating before and after every match it played.

    ``months`` is the length of a rating period.  A match of a team against
    itself is skipped.
    """
    store = fs.scratch_dir(spark, "elo-matches")
    month = F.year("match_ts") * 12 + F.month("match_ts") - 1
    build_match(read_raw(spark, root, "raw_matches")).where(F.col("home_team_id") != F.col("away_team_id")) \
        .withColumn("period", F.floor(month / months).cast("int")).hint("rebalance", F.col("period")) \
        .write.partitionBy("period").parquet(store)
    # Each step reads its own period's folder.  A history has a few periods a year.
    periods = [int(name.partition("=")[2]) for name in fs.list_dirs(spark, store) if name.startswith("period=")]
    schema = "match_id bigint, match_ts timestamp_ntz, season string, home_team_id bigint, away_team_id bigint, " \
             "result string, league_id bigint, home_goals bigint, away_goals bigint, period int"
    matches = spark.read.schema(schema).parquet(store)
    gains = spark.createDataFrame([], "team_id bigint, gain double")
    history = [gains.withColumn("period", F.lit(0))]
    for period in sorted(periods):
        history.append(gains.withColumn("period", F.lit(period)))
        rated = _rated(matches.where(F.col("period") == period), gains, [], k, home_bonus)
        moves = rated.select(F.inline(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.col("change").alias("gain")),
            F.struct(F.col("away_team_id").alias("team_id"), (-F.col("change")).alias("gain")))))
        gains = fs.written(gains.unionByName(moves).groupBy("team_id").agg(F.sum("gain").alias("gain")), "elo-gains")

    rated = _rated(matches, reduce(DataFrame.unionByName, history), ["period"], k, home_bonus)
    teams = rated.select("match_id", "league_id", "season", "match_ts", "period", F.inline(F.array(*[
        F.struct(F.col(f"{side}_team_id").alias("team_id"), F.lit(side).alias("side"), F.col(f"{side}_gain").alias("gain"),
                 (sign * F.col("change")).alias("change")) for side, sign in (("home", 1), ("away", -1))])))
    so_far = Window.partitionBy("team_id", "period").orderBy("match_ts", "match_id")
    after = start + F.col("gain") + F.sum("change").over(so_far)
    return teams.withColumn("rating_after", after).select(
        "match_id", "team_id", "side", "league_id", "season", "match_ts",
        (F.col("rating_after") - F.col("change")).alias("rating_before"), "rating_after")
