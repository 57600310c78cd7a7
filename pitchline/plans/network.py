"""Team networks: clusters of teams linked by shared players, and Colley
ratings of teams within each league season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators.graph import bipartite_components
from pitchline.operators.reshape import sides
from pitchline.plans.curated import CURATED_ROSTER_CTE, build_match, curated_roster
from pitchline.sources import fs
from pitchline.sources.raw import read_raw


def transfer_components(spark: SparkSession, root: str) -> DataFrame:
    """Each roster team with the smallest team id of its cluster and the cluster size."""
    comp = bipartite_components(curated_roster(spark, root), "team_id", "player_id")
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select("team_id", "component_id", "component_size")


#: Largest error left in an equation of the Colley system when the ratings are final.
COLLEY_RESIDUAL = 1e-10


def _colley_system(match: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The equations, one row per pair of teams that met (and per team with
    itself), and each team's right side less that of a rating of one half."""
    season = ["league_id", "season"]
    games = sides(match, tuple(season)).select(*season, "team_id", "opponent_id", (F.col("won") - F.col("lost")).alias("edge"))
    met = games.groupBy(*season, "team_id", "opponent_id").agg(F.count(F.lit(1)).alias("n"), F.sum("edge").alias("edge"))
    teams = met.groupBy(*season, "team_id").agg(F.sum("n").alias("n"), (F.sum("edge") / 2).alias("error"))
    pairs = met.select(*season, "team_id", "opponent_id", (-F.col("n")).alias("weight")).unionByName(
        teams.select(*season, "team_id", F.col("team_id").alias("opponent_id"), (F.col("n") + 2).alias("weight")))
    return pairs, teams.select(*season, "team_id", "error")


def colley_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Colley rating of every team in each league season.

    The linear systems of all league seasons are solved together by conjugate
    gradients.  A step joins the pairs of teams that met with the teams' current
    search direction and sums per team, so no task holds a league's matrix, and
    nothing is broadcast, because all teams would pass through the driver in
    every step; it ends when every equation holds.  Each step is written to the checkpoint folder.  A match of a
    team against itself adds nothing to the system and is skipped.
    """
    match = build_match(read_raw(spark, root, "raw_matches")).where(F.col("home_team_id") != F.col("away_team_id"))
    pairs, teams = _colley_system(match)
    pairs = fs.written(pairs, "colley-pairs")
    season, own = ["league_id", "season"], F.col("team_id") == F.col("opponent_id")
    state = fs.written(teams.select(*season, "team_id", F.lit(0.5).alias("rating"), "error", F.col("error").alias("step")),
                       "colley-step")
    while (state.agg(F.max(F.abs("error"))).first()[0] or 0.0) > COLLEY_RESIDUAL:
        values = ["rating", "error", "step"]
        moved = pairs.join(state.withColumnRenamed("team_id", "opponent_id").hint("merge"), [*season, "opponent_id"]) \
                     .groupBy(*season, "team_id").agg(F.sum(F.col("weight") * F.col("step")).alias("change"),
                                                      *[F.max(F.when(own, F.col(c))).alias(c) for c in values])
        dot = lambda a, b: F.sum(F.col(a) * F.col(b))
        length = F.coalesce(F.try_divide("ee", "sc"), F.lit(0.0))
        # The next errors' squares follow from this step's sums, which saves a pass.
        scale = moved.groupBy(*season).agg(dot("error", "error").alias("ee"), dot("step", "change").alias("sc"),
                                           dot("error", "change").alias("ec"), dot("change", "change").alias("cc")) \
                     .withColumn("length", length) \
                     .withColumn("left", F.col("ee") - 2 * F.col("length") * F.col("ec") + F.col("length") ** 2 * F.col("cc")) \
                     .select(*season, "length", F.greatest(F.coalesce(F.try_divide("left", "ee"), F.lit(0.0)), F.lit(0.0)).alias("keep"))
        error = F.col("error") - F.col("length") * F.col("change")
        state = fs.written(moved.join(scale.hint("merge"), season).select(
            *season, "team_id", (F.col("rating") + F.col("length") * F.col("step")).alias("rating"), error.alias("error"),
            (error + F.col("keep") * F.col("step")).alias("step")), "colley-step")
    return state.select(*season, "team_id", "rating")


TRANSFER_COMPONENTS_SQL = "WITH RECURSIVE " + CURATED_ROSTER_CTE + """,
links AS (SELECT DISTINCT a.team_id AS t1, b.team_id AS t2 FROM curated_roster a
          JOIN curated_roster b USING (player_id)),
reach(t1, t2) AS (SELECT t1, t2 FROM links UNION SELECT r.t1, l.t2 FROM reach r JOIN links l ON r.t2 = l.t1),
comp AS (SELECT t1 AS team_id, min(t2) AS component_id FROM reach GROUP BY t1)
SELECT team_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp"""
