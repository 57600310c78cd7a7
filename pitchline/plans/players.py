"""Player questions: attribute scores, consistency of potential, snapshots
as of a time, appearances and transfers.

The snapshot table is the largest input and one player can hold a large share
of it.  Per-player results are therefore built from aggregations (partial
before the shuffle) or from ``row_number() = 1`` windows, which Spark limits
map-side, never from collecting a player's rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.config import DEFAULT_LEAGUE, SEASONS_A, SEASONS_AB
from pitchline.functions.fractions import sample_variance_parts
from pitchline.functions.labels import name_key
from pitchline.operators.asof import latest_at_or_before
from pitchline.operators.cleaning import complete_rows, current_matches, latest_by
from pitchline.operators.reshape import lineup_slots
from pitchline.operators.rolling import with_previous
from pitchline.operators.selection import rows_at_extreme_fraction
from pitchline.plans.curated import (
    CURATED_PLAYER_ATTRIBUTE_CTE,
    PLAYER_ROWS_CTE,
    CURATED_ROSTER_CTE,
    CURATED_TEAM_CTE,
    CURRENT_MATCHES_CTE,
    player_rows,
    curated_player_attribute,
    league_slice_teams,
    season_roster,
)
from pitchline.plans.teams import goals_by_team
from pitchline.schemas import AWAY_SLOTS, HOME_SLOTS
from pitchline.sources.raw import read_raw

# ----------------------------------------------------------------- attribute scores


def player_attribute_score(spark: SparkSession, root: str) -> DataFrame:
    """height + weight + summed potential + summed sprint speed over all snapshots.

    Snapshots are summed per player first (one partial aggregate), so the join
    with the player dimension sees one row per player.
    """
    sums = curated_player_attribute(spark, root).groupBy("player_id").agg(
        F.sum("potential").alias("sp"), F.sum("sprint_speed").alias("ss"))
    p = player_rows(spark, root)
    return p.join(sums, "player_id", "inner").select(
        "player_id", (F.col("height") + F.col("weight") + F.col("sp") + F.col("ss")).alias("score"))


def team_attribute_score(spark: SparkSession, root: str, league: int = DEFAULT_LEAGUE,
                         seasons: Sequence[str] = SEASONS_A, distinct_players: bool = False) -> DataFrame:
    """Sum of the roster's player scores per team of the league, selected seasons."""
    teams = league_slice_teams(spark, root, league).select("team_id")
    roster = season_roster(spark, root, seasons) \
        .join(teams, "team_id", "left_semi")
    if distinct_players:
        roster = roster.select("team_id", "player_id").distinct()
    scored = roster.join(player_attribute_score(spark, root), "player_id", "inner")
    return scored.groupBy("team_id").agg(F.sum("score").alias("score"))


def goals_vs_attributes(spark: SparkSession, root: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Squad score (list A) beside goals scored (list B) per team."""
    score = team_attribute_score(spark, root, league)
    goals = goals_by_team(spark, root, league)
    return score.join(goals, "team_id", "inner").select("team_id", "score", "goals")


def goals_attribute_fit(spark: SparkSession, root: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Least-squares line of goals on squad score, and their correlation."""
    g = goals_vs_attributes(spark, root, league)
    x, y = F.col("score"), F.col("goals").cast("double")
    s = g.agg(F.count(F.lit(1)).alias("teams"),
              F.avg(x).alias("mx"), F.avg(y).alias("my"),
              F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
              F.covar_pop(x, y).alias("cxy"))
    ok = (F.col("teams") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    return s.select(
        "teams",
        slope.alias("slope"),
        F.when(ok, F.col("my") - F.col("cxy") / F.col("vx") * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("vy") > 0), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).alias("pearson_r"),
    )


# ----------------------------------------------------------------- consistency of potential

def cohort_from_roster(roster: DataFrame, seasons: Sequence[str], n: int | None = None) -> DataFrame:
    """Players with exactly ``n`` distinct seasons of ``seasons`` in the roster."""
    n = len(seasons) if n is None else n
    r = roster.where(F.col("season").isin(list(seasons))).select("player_id", "season").distinct()
    return r.groupBy("player_id").agg(F.count(F.lit(1)).alias("_n")) \
            .where(F.col("_n") == n).select("player_id")


def season_cohort(spark: SparkSession, root: str, seasons: Sequence[str] = SEASONS_AB,
                  n: int = 3) -> DataFrame:
    """Players who started in exactly ``n`` distinct seasons of the list, any league."""
    return cohort_from_roster(season_roster(spark, root, seasons), seasons, n)


def cohort_history(spark: SparkSession, root: str, seasons: Sequence[str] = SEASONS_AB,
                   n: int = 3) -> DataFrame:
    """Every potential snapshot of the cohort; players without one keep a null row."""
    cohort = season_cohort(spark, root, seasons, n)
    attrs = curated_player_attribute(spark, root).select("player_id", "potential", "snapshot_ts")
    # The snapshot side is the streamed (left) side of a semi join, so adaptive
    # execution can split a heavy player's partition; cohort players without a
    # snapshot are added from an anti join against distinct snapshot players.
    with_snapshots = attrs.join(cohort, "player_id", "left_semi")
    without = cohort.join(attrs.select("player_id").distinct(), "player_id", "left_anti").select(
        "player_id", F.lit(None).cast("bigint").alias("potential"),
        F.lit(None).cast("timestamp_ntz").alias("snapshot_ts"))
    return with_snapshots.unionByName(without)


def variation_by_player(attrs: DataFrame, measure: str = "potential") -> DataFrame:
    """Sample standard deviation of ``measure`` per player, with the exact
    variance as a fraction ``_num / _den`` of integers; players with fewer than
    two non-null values have no row.

    The deviation is computed from exact integer sums, so it does not depend on
    the order partial results are merged in.
    """
    x = F.col(measure)
    sums = attrs.where(x.isNotNull()).groupBy("player_id").agg(
        F.count(x).alias("_n"), F.sum(x).alias("_s1"), F.sum(x * x).alias("_s2"))
    num, den = sample_variance_parts(F.col("_n"), F.col("_s1"), F.col("_s2"))
    return sums.where(F.col("_n") >= 2).select(
        "player_id", num.alias("_num"), den.alias("_den"),
        F.sqrt(num.cast("double") / den.cast("double")).alias("variation"))


def named_extreme_variation(variation: DataFrame, players: DataFrame, mode: str) -> DataFrame:
    """Players at the maximum (or minimum) exact variance, named; unnamed ones drop out."""
    top = rows_at_extreme_fraction(variation, "_num", "_den", mode)
    return top.join(players, "player_id", "inner").select("player_id", "player_name", "variation")


def _cohort_variation(spark: SparkSession, root: str, seasons: Sequence[str], n: int, measure: str) -> DataFrame:
    v = variation_by_player(curated_player_attribute(spark, root), measure)
    return v.join(season_cohort(spark, root, seasons, n), "player_id", "left_semi")


def potential_variation(spark: SparkSession, root: str, seasons: Sequence[str] = SEASONS_AB,
                        n: int = 3, measure: str = "potential") -> DataFrame:
    """Sample standard deviation of potential (or ``measure``) per cohort player."""
    return _cohort_variation(spark, root, seasons, n, measure).select("player_id", "variation")


def most_variable_players(spark: SparkSession, root: str, seasons: Sequence[str] = SEASONS_AB,
                          n: int = 3, measure: str = "potential") -> DataFrame:
    """Cohort players whose potential varied most, ties judged on the exact variance."""
    return named_extreme_variation(_cohort_variation(spark, root, seasons, n, measure),
                                   player_rows(spark, root), "max")


def least_variable_players(spark: SparkSession, root: str, seasons: Sequence[str] = SEASONS_AB,
                           n: int = 3, measure: str = "potential") -> DataFrame:
    """Cohort players whose potential varied least, ties judged on the exact variance."""
    return named_extreme_variation(_cohort_variation(spark, root, seasons, n, measure),
                                   player_rows(spark, root), "min")


def potential_range(spark: SparkSession, root: str,
                    start: datetime = datetime(2011, 1, 1),
                    end: datetime = datetime(2015, 12, 31, 23, 59, 59, 999999)) -> DataFrame:
    """Maximum minus minimum potential per player within a date range (inclusive)."""
    a = curated_player_attribute(spark, root).where(
        (F.col("snapshot_ts") >= F.lit(str(start)).cast("timestamp_ntz"))
        & (F.col("snapshot_ts") <= F.lit(str(end)).cast("timestamp_ntz")))
    return a.groupBy("player_id").agg(
        (F.max("potential") - F.min("potential")).alias("potential_range"),
        F.count(F.lit(1)).alias("snapshots"))


# ----------------------------------------------------------------- snapshots

SNAPSHOT_VALUES = ("overall_rating", "potential", "sprint_speed", "shot_power")


def latest_snapshots(raw_attributes: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Per player the complete snapshot with the greatest date (then id) up to ``as_of``."""
    # Delivered copies are equal in every column, and one row per player is
    # kept anyway, so no separate de-duplication shuffle is needed.
    s = complete_rows(raw_attributes).select("id", "player_api_id", "date", *SNAPSHOT_VALUES)
    if as_of is not None:
        s = s.where(F.col("date") <= F.lit(str(as_of)).cast("timestamp_ntz"))
    s = latest_by(s, "player_api_id", ("date", "id"))
    return s.select(F.col("player_api_id").alias("player_id"), F.col("id").alias("snapshot_id"),
                    F.col("date").alias("snapshot_ts"), *SNAPSHOT_VALUES)


def latest_player_attributes(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Each player's most recent complete snapshot as of a time (default: all)."""
    return latest_snapshots(read_raw(spark, root, "raw_player_attributes"), as_of)


def player_attribute_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly snapshot count and mean potential and sprint speed per player."""
    a = curated_player_attribute(spark, root)
    return a.groupBy("player_id", F.year("snapshot_ts").alias("year")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("potential").alias("avg_potential"),
        F.avg("sprint_speed").alias("avg_sprint_speed"))


def rated_starters(spark: SparkSession, root: str) -> DataFrame:
    """One row per lineup slot of every current match with the starter's latest
    ``potential`` at kick-off ``ts``, null when there is no earlier snapshot."""
    m = current_matches(read_raw(spark, root, "raw_matches"),
                        ("date", "home_team_api_id", "away_team_api_id", *HOME_SLOTS, *AWAY_SLOTS))
    slots = lineup_slots(m.withColumnRenamed("match_api_id", "match_id")
                          .withColumnRenamed("date", "ts"), ("match_id", "ts"))
    # Copies need no removal here: the lookup keeps one snapshot per player and instant.
    snaps = complete_rows(read_raw(spark, root, "raw_player_attributes")) \
        .select(F.col("player_api_id").alias("player_id"), F.col("date").alias("ts"), "id", "potential")
    return latest_at_or_before(slots, snaps, ("potential",))


def squad_rating_at_match(spark: SparkSession, root: str) -> DataFrame:
    """Each side's mean potential at kick-off from every starter's latest snapshot."""
    return rated_starters(spark, root).groupBy("match_id", "side", "team_id").agg(
        F.count("potential").cast("int").alias("rated_players"),
        F.avg("potential").alias("avg_potential"))


# ----------------------------------------------------------------- appearances

def _starts(spark: SparkSession, root: str) -> DataFrame:
    m = current_matches(read_raw(spark, root, "raw_matches"),
                        ("season", "date", "home_team_api_id", "away_team_api_id", *HOME_SLOTS, *AWAY_SLOTS))
    return lineup_slots(m, ("match_api_id", "season", "date"))


def player_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Starts per (player, team, season) with first and last start."""
    s = _starts(spark, root).select("player_id", "team_id", "season", "match_api_id", "date").distinct()
    return s.groupBy("player_id", "team_id", "season").agg(
        F.count(F.lit(1)).alias("starts"),
        F.min("date").alias("first_match_ts"),
        F.max("date").alias("last_match_ts"))


def player_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Each change of team between consecutive starts of a player.

    Consecutive starts are paired per player and year, with the previous
    year's last start carried in, so a long career is not one task.
    """
    s = _starts(spark, root).select("player_id", "team_id", "match_api_id", "date",
                                    (F.col("side") == "away").cast("int").alias("_side")).distinct()
    s = with_previous(s, "player_id", ("date", "match_api_id", "_side"), ("team_id", "date"))
    return s.where(F.col("prev_team_id").isNotNull() & (F.col("prev_team_id") != F.col("team_id"))).select(
        "player_id", F.col("prev_team_id").alias("from_team"), F.col("team_id").alias("to_team"),
        F.col("prev_date").alias("last_from_ts"), F.col("date").alias("first_to_ts"))


def namesake_players(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by two or more players once case and spacing are ignored."""
    p = read_raw(spark, root, "raw_players")
    g = p.select(name_key(F.col("player_name")).alias("name_key"), "player_api_id").distinct() \
         .groupBy("name_key").agg(F.count(F.lit(1)).alias("player_count"),
                                  F.sort_array(F.collect_list("player_api_id")).alias("player_ids"))
    return g.where(F.col("player_count") >= 2)


# ----------------------------------------------------------------- reference SQL

def _in_list(values: Sequence[str]) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


_SCORE = "WITH " + PLAYER_ROWS_CTE + ",\n" + CURATED_PLAYER_ATTRIBUTE_CTE + """,
player_attribute_score AS (
  SELECT p.player_id, p.height + p.weight + sum(a.potential) + sum(a.sprint_speed) AS score
  FROM player_rows p JOIN curated_player_attribute a USING (player_id)
  GROUP BY p.player_id, p.height, p.weight)"""

PLAYER_ATTRIBUTE_SCORE_SQL = _SCORE + " SELECT * FROM player_attribute_score"

_TEAM_SCORE = (_SCORE + ",\n" + CURATED_ROSTER_CTE + ",\n"
               + CURATED_TEAM_CTE.replace(CURRENT_MATCHES_CTE + ",", "") + f""",
team_attribute_score AS (
  SELECT r.team_id, sum(s.score) AS score FROM curated_roster r
  JOIN player_attribute_score s USING (player_id)
  WHERE r.season IN {_in_list(SEASONS_A)}
    AND r.team_id IN (SELECT team_id FROM curated_team WHERE league_id = {DEFAULT_LEAGUE})
  GROUP BY r.team_id)""")

TEAM_ATTRIBUTE_SCORE_SQL = _TEAM_SCORE + " SELECT * FROM team_attribute_score"

_B = _in_list(("2011/2012", "2012/2013", "2013/2014", "2014/2015"))
_GOALS_VS = _TEAM_SCORE + f""",
cm AS (SELECT * FROM current_matches WHERE league_id = {DEFAULT_LEAGUE} AND season IN {_B}),
hg AS (SELECT home_team_api_id AS team_id, sum(home_team_goal) AS g FROM cm GROUP BY 1),
ag AS (SELECT away_team_api_id AS team_id, sum(away_team_goal) AS g FROM cm GROUP BY 1),
goals_vs_attributes AS (
  SELECT t.team_id, t.score, CAST(hg.g + ag.g AS BIGINT) AS goals
  FROM team_attribute_score t JOIN hg USING (team_id) JOIN ag USING (team_id))"""

GOALS_VS_ATTRIBUTES_SQL = _GOALS_VS + " SELECT * FROM goals_vs_attributes"

GOALS_ATTRIBUTE_FIT_SQL = _GOALS_VS + """
SELECT count(*) AS teams,
       CASE WHEN count(*) >= 2 AND var_pop(score) > 0 THEN covar_pop(score, goals) / var_pop(score) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(score) > 0
            THEN avg(goals) - covar_pop(score, goals) / var_pop(score) * avg(score) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(score) > 0 AND var_pop(goals) > 0
            THEN corr(score, goals) END AS pearson_r
FROM goals_vs_attributes"""

_COHORT = "WITH " + CURATED_ROSTER_CTE + f""",
season_cohort AS (
  SELECT player_id FROM curated_roster WHERE season IN {_in_list(SEASONS_AB)}
  GROUP BY player_id HAVING count(DISTINCT season) = 3)"""

SEASON_COHORT_SQL = _COHORT + " SELECT * FROM season_cohort"

_HISTORY = _COHORT + ",\n" + CURATED_PLAYER_ATTRIBUTE_CTE + """,
cohort_history AS (
  SELECT c.player_id, a.potential, a.snapshot_ts FROM season_cohort c
  LEFT JOIN curated_player_attribute a USING (player_id))"""

COHORT_HISTORY_SQL = _HISTORY + " SELECT * FROM cohort_history"

_VARIATION = _HISTORY + """,
potential_variation AS (
  SELECT player_id, sqrt(num::DOUBLE / den::DOUBLE) AS variation, num, den FROM (
    SELECT player_id,
           count(potential)::HUGEINT * sum(potential::HUGEINT * potential)
             - sum(potential)::HUGEINT * sum(potential) AS num,
           count(potential)::HUGEINT * (count(potential) - 1) AS den
    FROM cohort_history WHERE potential IS NOT NULL GROUP BY player_id HAVING count(potential) >= 2))"""

POTENTIAL_VARIATION_SQL = _VARIATION + " SELECT player_id, variation FROM potential_variation"

MOST_VARIABLE_PLAYERS_SQL = _VARIATION + ",\n" + PLAYER_ROWS_CTE + """
SELECT v.player_id, p.player_name, v.variation FROM potential_variation v
JOIN player_rows p USING (player_id)
WHERE NOT EXISTS (SELECT 1 FROM potential_variation o WHERE o.num * v.den > v.num * o.den)"""

LEAST_VARIABLE_PLAYERS_SQL = _VARIATION + ",\n" + PLAYER_ROWS_CTE + """
SELECT v.player_id, p.player_name, v.variation FROM potential_variation v
JOIN player_rows p USING (player_id)
WHERE NOT EXISTS (SELECT 1 FROM potential_variation o WHERE o.num * v.den < v.num * o.den)"""

POTENTIAL_RANGE_SQL = "WITH " + CURATED_PLAYER_ATTRIBUTE_CTE + """
SELECT player_id, max(potential) - min(potential) AS potential_range, count(*) AS snapshots
FROM curated_player_attribute
WHERE snapshot_ts BETWEEN TIMESTAMP '2011-01-01 00:00:00' AND TIMESTAMP '2015-12-31 23:59:59.999999'
GROUP BY player_id"""

LATEST_PLAYER_ATTRIBUTES_SQL = """
SELECT player_api_id AS player_id, id AS snapshot_id, date AS snapshot_ts,
       overall_rating, potential, sprint_speed, shot_power
FROM (SELECT DISTINCT * FROM raw_player_attributes WHERE COLUMNS(*) IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY player_api_id ORDER BY date DESC, id DESC) = 1"""

PLAYER_ATTRIBUTE_TREND_SQL = "WITH " + CURATED_PLAYER_ATTRIBUTE_CTE + """
SELECT player_id, CAST(year(snapshot_ts) AS INTEGER) AS year, count(*) AS snapshots,
       avg(potential) AS avg_potential, avg(sprint_speed) AS avg_sprint_speed
FROM curated_player_attribute GROUP BY 1, 2"""

_SLOTS = "WITH " + CURRENT_MATCHES_CTE + """,
slots AS (
  SELECT match_api_id, season, date, 'home' AS side, home_team_api_id AS team_id,
         unnest([home_player_1, home_player_2, home_player_3, home_player_4, home_player_5, home_player_6,
                 home_player_7, home_player_8, home_player_9, home_player_10, home_player_11]) AS player_id,
         unnest(range(1, 12)) AS slot
  FROM current_matches
  UNION ALL
  SELECT match_api_id, season, date, 'away', away_team_api_id,
         unnest([away_player_1, away_player_2, away_player_3, away_player_4, away_player_5, away_player_6,
                 away_player_7, away_player_8, away_player_9, away_player_10, away_player_11]),
         unnest(range(1, 12))
  FROM current_matches)"""

SQUAD_RATING_AT_MATCH_SQL = _SLOTS + """,
snaps AS (
  SELECT player_api_id, date, potential FROM (SELECT DISTINCT * FROM raw_player_attributes WHERE COLUMNS(*) IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY player_api_id, date ORDER BY id DESC) = 1),
rated AS (
  SELECT s.match_api_id, s.side, s.team_id, a.potential FROM slots s
  ASOF LEFT JOIN snaps a ON s.player_id = a.player_api_id AND s.date >= a.date)
SELECT match_api_id AS match_id, side, team_id, CAST(count(potential) AS INTEGER) AS rated_players,
       avg(potential) AS avg_potential
FROM rated GROUP BY 1, 2, 3"""

PLAYER_APPEARANCES_SQL = _SLOTS + """
SELECT player_id, team_id, season, count(DISTINCT match_api_id) AS starts,
       min(date) AS first_match_ts, max(date) AS last_match_ts
FROM slots GROUP BY 1, 2, 3"""

PLAYER_TRANSFERS_SQL = _SLOTS + """,
starts AS (SELECT DISTINCT player_id, team_id, match_api_id, date, CASE WHEN side = 'away' THEN 1 ELSE 0 END AS s
           FROM slots),
seq AS (SELECT *, lag(team_id) OVER w AS from_team, lag(date) OVER w AS last_from_ts FROM starts
        WINDOW w AS (PARTITION BY player_id ORDER BY date, match_api_id, s))
SELECT player_id, from_team, team_id AS to_team, last_from_ts, date AS first_to_ts
FROM seq WHERE from_team IS NOT NULL AND from_team <> team_id"""

NAMESAKE_PLAYERS_SQL = """
WITH k AS (SELECT DISTINCT lower(regexp_replace(regexp_replace(player_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS name_key,
                  player_api_id FROM raw_players)
SELECT name_key, count(*) AS player_count, list_sort(list(player_api_id)) AS player_ids
FROM k GROUP BY 1 HAVING count(*) >= 2"""
