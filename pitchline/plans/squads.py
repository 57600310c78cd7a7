"""Who plays together: team-mates by date, squads that stay together, and the
three players at a team's core."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.operators.pairing import overlapping_spans, similar_sets
from pitchline.plans.curated import CURATED_ROSTER_CTE, curated_roster
from pitchline.plans.lineups import _ELEVENS, elevens
from pitchline.sources import fs
from pitchline.sources.raw import read_raw


def dated_roster(raw_matches: DataFrame) -> DataFrame:
    """``player_id, team_id, first_day, last_day`` of every spell: the longest
    runs of a player's consecutive starts for one team.  A player's starts are
    few enough for one window."""
    starts = elevens(raw_matches).select(F.explode("starters").alias("player_id"), "team_id", "match_ts", "match_id", "side")
    career = Window.partitionBy("player_id").orderBy("match_ts", "match_id", F.desc("side"))
    moved = F.coalesce(F.col("team_id") != F.lag("team_id").over(career), F.lit(True)).cast("int")
    return starts.withColumn("moved", moved).withColumn("spell", F.sum("moved").over(career)) \
                 .groupBy("player_id", "team_id", "spell").agg(F.min("match_ts").cast("date").alias("first_day"), F.max("match_ts").cast("date").alias("last_day")) \
                 .drop("spell")


def teammates(spark: SparkSession, root: str) -> DataFrame:
    """Players who were at the same team at the same time, and for how many days.
    Writes the dated roster first and pairs its spells."""
    roster = fs.written(dated_roster(read_raw(spark, root, "raw_matches")), "dated-roster")
    shared = overlapping_spans(roster, ["team_id"], "player_id", "first_day", "last_day")
    spans = F.array_sort(F.collect_list(F.struct(F.unix_date("first_day").alias("first"), F.unix_date("last_day").alias("last"))))
    # Two stretches may meet on one day, which counts once.
    days = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("days"), F.lit(-2**31).alias("last")), lambda done, s: F.struct(
        (done["days"] + F.greatest(s["last"] - F.greatest(s["first"] - 1, done["last"]), F.lit(0))).alias("days"),
        F.greatest(done["last"], s["last"]).alias("last")), lambda done: done["days"])
    return shared.groupBy("a", "b", "team_id").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), spans.alias("spans")) \
                 .select(F.col("a").alias("player_a"), F.col("b").alias("player_b"), "team_id", "first_day", "last_day", days.alias("days"))


def alike_squads(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Squads of a team and season that have at least ``threshold`` of their players in common."""
    squads = curated_roster(spark, root).groupBy(F.struct("team_id", "season").alias("squad")).agg(F.collect_list("player_id").alias("players"))
    return similar_sets(squads, "squad", "players", threshold).select(
        F.col("a.team_id").alias("team_a"), F.col("a.season").alias("season_a"), F.col("b.team_id").alias("team_b"),
        F.col("b.season").alias("season_b"), "shared", "similarity")


def core_trios(spark: SparkSession, root: str) -> DataFrame:
    """The three players who started together most often for each team, ties included.

    How often a team's three most used players start together is a count that
    the core reaches.  Players with fewer starts cannot belong to it and are
    left out before trios are formed."""
    sides = fs.written(elevens(read_raw(spark, root, "raw_matches")).select("team_id", "starters", (F.col("goal_diff") > 0).alias("won")), "sides")
    starts = sides.select("team_id", F.explode("starters").alias("player")).groupBy("team_id", "player").agg(F.count("*").alias("starts"))
    most = F.row_number().over(Window.partitionBy("team_id").orderBy(F.desc("starts"), "player"))
    top = starts.withColumn("rank", most).where("rank <= 3").groupBy("team_id").agg(F.collect_list("player").alias("top"))
    together = F.count_if((F.size("top") == 3) & (F.size(F.array_intersect("starters", "top")) == 3))
    floor = sides.join(top, "team_id").groupBy("team_id").agg(together.alias("floor"))
    regulars = starts.join(floor, "team_id").where("starts >= floor").groupBy("team_id").agg(F.collect_list("player").alias("regulars"))
    some = sides.join(regulars, "team_id").select("team_id", "won", F.array_intersect("starters", "regulars").alias("p"))
    trios = some.select("*", F.explode("p").alias("a")).select("*", F.explode("p").alias("b")).where("a < b") \
                .select("*", F.explode("p").alias("c")).where("b < c")
    counted = trios.groupBy("team_id", "a", "b", "c").agg(F.count("*").alias("matches"), F.count_if("won").alias("wins"))
    best = F.rank().over(Window.partitionBy("team_id").orderBy(F.desc("matches")))
    return counted.withColumn("rank", best).where("rank = 1").select("team_id", F.array("a", "b", "c").alias("players"), "matches", "wins")


# ----------------------------------------------------------------- reference SQL

TEAMMATES_SQL = _ELEVENS + """,
starts AS (SELECT DISTINCT team_id, match_id, date, side, unnest(eleven) AS player_id FROM sides),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY date, match_id, side DESC)
            - row_number() OVER (PARTITION BY player_id, team_id ORDER BY date, match_id, side DESC) AS spell FROM starts),
spells AS (SELECT player_id, team_id, min(date)::DATE AS first_day, max(date)::DATE AS last_day
           FROM numbered GROUP BY player_id, team_id, spell),
days AS (SELECT DISTINCT player_id, team_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM spells)
SELECT a.player_id AS player_a, b.player_id AS player_b, a.team_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days
FROM days a JOIN days b USING (team_id, day) WHERE a.player_id < b.player_id GROUP BY 1, 2, 3"""

ALIKE_SQUADS_SQL = "WITH " + CURATED_ROSTER_CTE + """,
sizes AS (SELECT team_id, season, count(*) AS n FROM curated_roster GROUP BY ALL),
pairs AS (
  SELECT a.team_id AS team_a, a.season AS season_a, b.team_id AS team_b, b.season AS season_b, count(*) AS shared
  FROM curated_roster a JOIN curated_roster b ON a.player_id = b.player_id AND (a.team_id, a.season) < (b.team_id, b.season) GROUP BY ALL)
SELECT p.*, shared / (x.n + y.n - shared) AS similarity
FROM pairs p JOIN sizes x ON (x.team_id, x.season) = (team_a, season_a) JOIN sizes y ON (y.team_id, y.season) = (team_b, season_b)
WHERE shared / (x.n + y.n - shared) >= 0.5"""

CORE_TRIOS_SQL = _ELEVENS + """,
starts AS (SELECT DISTINCT team_id, match_id, side, diff > 0 AS won, unnest(eleven) AS p FROM sides),
trios AS (
  SELECT a.team_id, [a.p, b.p, c.p] AS players, count(*) AS matches, count(*) FILTER (a.won) AS wins
  FROM starts a JOIN starts b ON (a.match_id, a.side) = (b.match_id, b.side) AND a.p < b.p
  JOIN starts c ON (a.match_id, a.side) = (c.match_id, c.side) AND b.p < c.p GROUP BY 1, 2)
SELECT * FROM trios QUALIFY rank() OVER (PARTITION BY team_id ORDER BY matches DESC) = 1"""
