"""Team questions: wins, goals, standings, head-to-head records and form.

Home and away figures come from ``sides`` (two rows per match), so a team's
home and away totals are two conditional sums of one aggregation rather than
two aggregations joined back together.  Aggregations are partial (map-side)
then final, so a team with many matches never concentrates raw rows in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.config import DEFAULT_LEAGUE, DRAW, HOME_LOSS, HOME_WIN, SEASONS_A, SEASONS_B
from pitchline.operators.reshape import sides
from pitchline.operators.rolling import trailing_sums
from pitchline.operators.selection import rows_at_extreme
from pitchline.plans.curated import (
    CURATED_MATCH_CTE,
    PLAYER_ROWS_CTE,
    CURATED_ROSTER_CTE,
    CURATED_TEAM_CTE,
    CURRENT_MATCHES_CTE,
    build_match,
    curated_store,
    player_rows,
    curated_team,
    league_slice_teams,
    season_roster,
    selected_matches,
)
from pitchline.sources.raw import read_raw


def side_totals(match: DataFrame, by: Sequence[str] = ("team_id",)) -> DataFrame:
    s = sides(match)
    return s.groupBy(*by).agg(
        F.sum(F.when(F.col("side") == "home", F.col("won")).otherwise(0)).alias("home_wins"),
        F.sum(F.when(F.col("side") == "away", F.col("won")).otherwise(0)).alias("away_wins"),
        F.count_if(F.col("side") == "home").alias("home_matches"),
        F.count_if(F.col("side") == "away").alias("away_matches"),
        F.sum(F.when(F.col("side") == "home", F.col("goals_for")).otherwise(0)).alias("home_goals"),
        F.sum(F.when(F.col("side") == "away", F.col("goals_for")).otherwise(0)).alias("away_goals"),
    )


# ----------------------------------------------------------------- wins

def home_wins(spark: SparkSession, root: str, league: int = DEFAULT_LEAGUE,
              seasons: Sequence[str] = SEASONS_A) -> DataFrame:
    """Home wins per team; teams without one have no row."""
    m = selected_matches(spark, root, league, seasons).where(F.col("result") == HOME_WIN)
    return m.groupBy(F.col("home_team_id").alias("team_id")).agg(F.count(F.lit(1)).alias("home_wins"))


def away_wins(spark: SparkSession, root: str, league: int = DEFAULT_LEAGUE,
              seasons: Sequence[str] = SEASONS_A) -> DataFrame:
    """Away wins (home losses) per team; teams without one have no row."""
    m = selected_matches(spark, root, league, seasons).where(F.col("result") == HOME_LOSS)
    return m.groupBy(F.col("away_team_id").alias("team_id")).agg(F.count(F.lit(1)).alias("away_wins"))


def wins_from_matches(match: DataFrame, both_sides: bool = True) -> DataFrame:
    """Home plus away wins per team.  With ``both_sides`` a team needs at least
    one home win and one away win to be listed, as the project's inner join of
    the two counts implies; otherwise every team that played is listed."""
    t = side_totals(match)
    if both_sides:
        t = t.where((F.col("home_wins") > 0) & (F.col("away_wins") > 0))
    return t.select("team_id", (F.col("home_wins") + F.col("away_wins")).alias("wins"))


def total_wins(spark: SparkSession, root: str, league: int = DEFAULT_LEAGUE,
               seasons: Sequence[str] = SEASONS_A, both_sides: bool = True) -> DataFrame:
    """Total wins per team in one league over a season list."""
    return wins_from_matches(selected_matches(spark, root, league, seasons), both_sides)


def home_away_winner_sets_equal(spark: SparkSession, root: str, league: int = DEFAULT_LEAGUE,
                                seasons: Sequence[str] = SEASONS_A) -> DataFrame:
    """Whether the teams with a home win and those with an away win are one set."""
    t = side_totals(selected_matches(spark, root, league, seasons))
    out = t.agg(
        F.count_if((F.col("home_wins") > 0) & (F.col("away_wins") == 0)).alias("home_only"),
        F.count_if((F.col("away_wins") > 0) & (F.col("home_wins") == 0)).alias("away_only"),
    )
    return out.select(((F.col("home_only") == 0) & (F.col("away_only") == 0)).alias("equal"),
                      "home_only", "away_only")


def most_wins(spark: SparkSession, root: str, league: int = DEFAULT_LEAGUE,
              seasons: Sequence[str] = SEASONS_A, both_sides: bool = True) -> DataFrame:
    """Every team tied on the most wins.  Reads the curated store for ``root``,
    building it first when it is not there yet."""
    match = curated_store(spark, root, league)["match"]
    m = match.where((F.col("league_id") == league) & F.col("season").isin(list(seasons)))
    return rows_at_extreme(wins_from_matches(m, both_sides), "wins", "max")


def winning_team_players(spark: SparkSession, root: str, league: int = DEFAULT_LEAGUE,
                         seasons: Sequence[str] = SEASONS_A, both_sides: bool = True) -> DataFrame:
    """Players who started for a team with the most wins in the selected seasons."""
    leaders = rows_at_extreme(
        total_wins(spark, root, league, seasons, both_sides), "wins", "max"
    ).select("team_id")
    roster = season_roster(spark, root, seasons)
    players = roster.join(leaders, "team_id", "left_semi").select("player_id").distinct()
    return players.join(player_rows(spark, root), "player_id", "inner") \
                  .select("player_id", "player_name")


# ----------------------------------------------------------------- goals

def goals_by_team_season(spark: SparkSession, root: str, league: int = DEFAULT_LEAGUE,
                         seasons: Sequence[str] = SEASONS_B, both_sides: bool = True) -> DataFrame:
    """Home plus away goals per team and season."""
    t = side_totals(selected_matches(spark, root, league, seasons), ("team_id", "season"))
    if both_sides:
        t = t.where((F.col("home_matches") > 0) & (F.col("away_matches") > 0))
    return t.select("team_id", "season", (F.col("home_goals") + F.col("away_goals")).alias("goals"))


def avg_season_goals(spark: SparkSession, root: str, league: int = DEFAULT_LEAGUE,
                     seasons: Sequence[str] = SEASONS_B, both_sides: bool = True) -> DataFrame:
    """Mean of each team's season goal totals, named from the league's teams."""
    g = goals_by_team_season(spark, root, league, seasons, both_sides)
    avg = g.groupBy("team_id").agg(F.avg("goals").alias("avg_goals"))
    teams = league_slice_teams(spark, root, league).select("team_id", "team_name")
    return avg.join(teams, "team_id", "inner").select("team_id", "team_name", "avg_goals")


def goals_by_team(spark: SparkSession, root: str, league: int = DEFAULT_LEAGUE,
                  seasons: Sequence[str] = SEASONS_B, both_sides: bool = True) -> DataFrame:
    """Home plus away goals per team over a season list."""
    t = side_totals(selected_matches(spark, root, league, seasons))
    if both_sides:
        t = t.where((F.col("home_matches") > 0) & (F.col("away_matches") > 0))
    return t.select("team_id", (F.col("home_goals") + F.col("away_goals")).alias("goals"))


# ----------------------------------------------------------------- league tables

def season_standings(spark: SparkSession, root: str) -> DataFrame:
    """League table per season, every league."""
    s = sides(build_match(read_raw(spark, root, "raw_matches")))
    return s.groupBy("league_id", "season", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum("won").cast("bigint").alias("won"),
        F.sum("drawn").cast("bigint").alias("drawn"),
        F.sum("lost").cast("bigint").alias("lost"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    )


def home_advantage(spark: SparkSession, root: str) -> DataFrame:
    """Shares of home wins, draws and away wins per league and season."""
    m = build_match(read_raw(spark, root, "raw_matches"))
    out = m.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("result") == HOME_WIN).alias("home_wins"),
        F.count_if(F.col("result") == DRAW).alias("draws"),
        F.count_if(F.col("result") == HOME_LOSS).alias("away_wins"),
    )
    return out.withColumn("home_win_share", F.col("home_wins") / F.col("matches"))


def league_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Goals per match and scoring extremes per league and season."""
    m = build_match(read_raw(spark, root, "raw_matches"))
    total = F.col("home_goals") + F.col("away_goals")
    out = m.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(total).alias("total_goals"),
        F.max(total).alias("max_match_goals"),
        F.count_if(total == 0).alias("goalless"),
    )
    return out.select("league_id", "season", "matches", "total_goals",
                      (F.col("total_goals") / F.col("matches")).alias("goals_per_match"),
                      "max_match_goals", "goalless")


def result_counts(spark: SparkSession, root: str) -> DataFrame:
    """Curated matches per result label."""
    m = build_match(read_raw(spark, root, "raw_matches"))
    return m.groupBy("result").agg(F.count(F.lit(1)).alias("match_count"))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Record of every pair of teams that met, smaller id first."""
    m = build_match(read_raw(spark, root, "raw_matches")).where(
        F.col("home_team_id") != F.col("away_team_id"))
    a_home = F.col("home_team_id") < F.col("away_team_id")
    a_goals = F.when(a_home, F.col("home_goals")).otherwise(F.col("away_goals"))
    b_goals = F.when(a_home, F.col("away_goals")).otherwise(F.col("home_goals"))
    return m.groupBy(
        F.least("home_team_id", "away_team_id").alias("team_a"),
        F.greatest("home_team_id", "away_team_id").alias("team_b"),
    ).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(a_goals > b_goals).alias("team_a_wins"),
        F.count_if(a_goals < b_goals).alias("team_b_wins"),
        F.count_if(a_goals == b_goals).alias("draws"),
        F.sum(a_goals).alias("team_a_goals"),
        F.sum(b_goals).alias("team_b_goals"),
    )


def team_form_rolling(spark: SparkSession, root: str, window: int = 5) -> DataFrame:
    """Wins and goals over each team's current and previous four matches.

    Windows run per team and year with the previous matches carried in, so a
    team with a very long history is not windowed in a single task.
    """
    s = sides(build_match(read_raw(spark, root, "raw_matches"))) \
        .select("team_id", "match_id", "match_ts", "won", "goals_for")
    r = trailing_sums(s, "team_id", ("match_ts", "match_id"), window,
                      {"window_wins": "won", "window_goals": "goals_for"}, "window_matches")
    return r.select("team_id", "match_id", "match_ts", F.col("window_matches").cast("int"),
                    F.col("window_wins").cast("bigint"), F.col("window_goals").cast("bigint"))


def teams_in_two_leagues(spark: SparkSession, root: str) -> DataFrame:
    """Teams listed in more than one league of the curated team table."""
    t = curated_team(spark, root)
    out = t.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("league_count"),
        F.sort_array(F.collect_set("league_id")).alias("league_ids"),
    )
    return out.where(F.col("league_count") >= 2)


# ----------------------------------------------------------------- reference SQL

def _in_list(values: Sequence[str]) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


_SEL_A = (f"league_id = {DEFAULT_LEAGUE} AND season IN {_in_list(SEASONS_A)}")
_SEL_B = (f"league_id = {DEFAULT_LEAGUE} AND season IN {_in_list(SEASONS_B)}")

HOME_WINS_SQL = "WITH " + CURATED_MATCH_CTE + f"""
SELECT home_team_id AS team_id, count(*) AS home_wins FROM curated_match
WHERE {_SEL_A} AND result = 'Ganado' GROUP BY 1"""

AWAY_WINS_SQL = "WITH " + CURATED_MATCH_CTE + f"""
SELECT away_team_id AS team_id, count(*) AS away_wins FROM curated_match
WHERE {_SEL_A} AND result = 'Perdido' GROUP BY 1"""

_HOME_AWAY_WINS = "WITH " + CURATED_MATCH_CTE + f""",
h AS (SELECT home_team_id AS team_id, count(*) AS home_wins FROM curated_match
      WHERE {_SEL_A} AND result = 'Ganado' GROUP BY 1),
a AS (SELECT away_team_id AS team_id, count(*) AS away_wins FROM curated_match
      WHERE {_SEL_A} AND result = 'Perdido' GROUP BY 1),
total_wins AS (SELECT h.team_id, h.home_wins + a.away_wins AS wins FROM h JOIN a USING (team_id))"""

TOTAL_WINS_SQL = _HOME_AWAY_WINS + " SELECT * FROM total_wins"

MOST_WINS_SQL = _HOME_AWAY_WINS + """
SELECT team_id, wins FROM total_wins WHERE wins = (SELECT max(wins) FROM total_wins)"""

HOME_AWAY_WINNER_SETS_EQUAL_SQL = _HOME_AWAY_WINS + """,
c AS (SELECT (SELECT count(*) FROM h WHERE team_id NOT IN (SELECT team_id FROM a)) AS home_only,
             (SELECT count(*) FROM a WHERE team_id NOT IN (SELECT team_id FROM h)) AS away_only)
SELECT home_only = 0 AND away_only = 0 AS equal, home_only, away_only FROM c"""

WINNING_TEAM_PLAYERS_SQL = (_HOME_AWAY_WINS + ",\n"
    + CURATED_ROSTER_CTE.replace(CURRENT_MATCHES_CTE + ",", "") + ",\n" + PLAYER_ROWS_CTE + f"""
SELECT DISTINCT r.player_id, p.player_name FROM curated_roster r
JOIN player_rows p USING (player_id)
WHERE r.season IN {_in_list(SEASONS_A)}
  AND r.team_id IN (SELECT team_id FROM total_wins WHERE wins = (SELECT max(wins) FROM total_wins))""")

_GOALS_BY_TEAM_SEASON = "WITH " + CURATED_MATCH_CTE + f""",
hg AS (SELECT home_team_id AS team_id, season, sum(home_goals) AS g FROM curated_match
       WHERE {_SEL_B} GROUP BY 1, 2),
ag AS (SELECT away_team_id AS team_id, season, sum(away_goals) AS g FROM curated_match
       WHERE {_SEL_B} GROUP BY 1, 2),
goals_by_team_season AS (
  SELECT team_id, season, CAST(hg.g + ag.g AS BIGINT) AS goals FROM hg JOIN ag USING (team_id, season))"""

GOALS_BY_TEAM_SEASON_SQL = _GOALS_BY_TEAM_SEASON + " SELECT * FROM goals_by_team_season"

AVG_SEASON_GOALS_SQL = (_GOALS_BY_TEAM_SEASON + ",\n"
    + CURATED_TEAM_CTE.replace(CURRENT_MATCHES_CTE + ",", "") + f"""
SELECT g.team_id, t.team_name, avg(g.goals) AS avg_goals
FROM goals_by_team_season g JOIN curated_team t ON t.team_id = g.team_id AND t.league_id = {DEFAULT_LEAGUE}
GROUP BY g.team_id, t.team_name""")

_GOALS_BY_TEAM = "WITH " + CURATED_MATCH_CTE + f""",
hg AS (SELECT home_team_id AS team_id, sum(home_goals) AS g FROM curated_match WHERE {_SEL_B} GROUP BY 1),
ag AS (SELECT away_team_id AS team_id, sum(away_goals) AS g FROM curated_match WHERE {_SEL_B} GROUP BY 1),
goals_by_team AS (SELECT team_id, CAST(hg.g + ag.g AS BIGINT) AS goals FROM hg JOIN ag USING (team_id))"""

GOALS_BY_TEAM_SQL = _GOALS_BY_TEAM + " SELECT * FROM goals_by_team"

_SIDES = "WITH " + CURATED_MATCH_CTE + """,
sides AS (
  SELECT league_id, season, match_id, match_ts, home_team_id AS team_id, home_goals AS gf, away_goals AS ga,
         (result = 'Ganado')::INT AS won, (result = 'Empate')::INT AS drawn, (result = 'Perdido')::INT AS lost
  FROM curated_match
  UNION ALL
  SELECT league_id, season, match_id, match_ts, away_team_id, away_goals, home_goals,
         (result = 'Perdido')::INT, (result = 'Empate')::INT, (result = 'Ganado')::INT
  FROM curated_match)"""

SEASON_STANDINGS_SQL = _SIDES + """
SELECT league_id, season, team_id, count(*) AS played, CAST(sum(won) AS BIGINT) AS won,
       CAST(sum(drawn) AS BIGINT) AS drawn, CAST(sum(lost) AS BIGINT) AS lost,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
FROM sides GROUP BY 1, 2, 3"""

HOME_ADVANTAGE_SQL = "WITH " + CURATED_MATCH_CTE + """
SELECT league_id, season, count(*) AS matches, CAST(count_if(result = 'Ganado') AS BIGINT) AS home_wins,
       CAST(count_if(result = 'Empate') AS BIGINT) AS draws, CAST(count_if(result = 'Perdido') AS BIGINT) AS away_wins,
       CAST(count_if(result = 'Ganado') AS BIGINT) / count(*) AS home_win_share
FROM curated_match GROUP BY 1, 2"""

LEAGUE_SEASON_SUMMARY_SQL = "WITH " + CURATED_MATCH_CTE + """
SELECT league_id, season, count(*) AS matches, CAST(sum(home_goals + away_goals) AS BIGINT) AS total_goals,
       sum(home_goals + away_goals) / count(*) AS goals_per_match,
       max(home_goals + away_goals) AS max_match_goals,
       CAST(count_if(home_goals + away_goals = 0) AS BIGINT) AS goalless
FROM curated_match GROUP BY 1, 2"""

RESULT_COUNTS_SQL = "WITH " + CURATED_MATCH_CTE + """
SELECT result, count(*) AS match_count FROM curated_match GROUP BY 1"""

HEAD_TO_HEAD_SQL = "WITH " + CURATED_MATCH_CTE + """,
p AS (SELECT least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
             CASE WHEN home_team_id < away_team_id THEN home_goals ELSE away_goals END AS ag,
             CASE WHEN home_team_id < away_team_id THEN away_goals ELSE home_goals END AS bg
      FROM curated_match WHERE home_team_id <> away_team_id)
SELECT team_a, team_b, count(*) AS matches, CAST(count_if(ag > bg) AS BIGINT) AS team_a_wins,
       CAST(count_if(ag < bg) AS BIGINT) AS team_b_wins, CAST(count_if(ag = bg) AS BIGINT) AS draws,
       CAST(sum(ag) AS BIGINT) AS team_a_goals, CAST(sum(bg) AS BIGINT) AS team_b_goals
FROM p GROUP BY 1, 2"""

TEAM_FORM_ROLLING_SQL = _SIDES + """
SELECT team_id, match_id, match_ts,
       CAST(count(*) OVER w AS INTEGER) AS window_matches,
       CAST(sum(won) OVER w AS BIGINT) AS window_wins,
       CAST(sum(gf) OVER w AS BIGINT) AS window_goals
FROM sides
WINDOW w AS (PARTITION BY team_id ORDER BY match_ts, match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

TEAMS_IN_TWO_LEAGUES_SQL = "WITH " + CURATED_TEAM_CTE + """
SELECT team_id, count(*) AS league_count, list_sort(list(DISTINCT league_id)) AS league_ids
FROM curated_team GROUP BY 1 HAVING count(*) >= 2"""
