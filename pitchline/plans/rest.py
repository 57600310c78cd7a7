"""Runs of matches that a team played with too little rest between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.operators.reshape import sides

#: Rest that is enough, in hours from kick-off to kick-off.
REST_HOURS = 72


def short_rest_runs(match: DataFrame, hours: int = REST_HOURS) -> DataFrame:
    """``team_id, first_ts, last_ts, matches, wins`` of every run of two or more
    curated matches that each began less than ``hours`` after the one before.

    A run is a session of the team's kick-offs, so it is put together from
    partial runs, and a match that arrives late can join two of them."""
    gap = hours * 3_600_000_000 - 1  # a session's gap still belongs to it
    run = F.session_window("match_ts", f"{gap} microseconds")
    return sides(match).groupBy("team_id", run.alias("run")).agg(
        F.min("match_ts").alias("first_ts"), F.max("match_ts").alias("last_ts"), F.count("*").alias("matches"), F.sum("won").alias("wins")) \
        .where("matches > 1").drop("run")


SHORT_REST_RUNS_SQL = """
WITH current_matches AS (
  SELECT * FROM raw_matches WHERE COLUMNS(*) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_api_id ORDER BY id DESC) = 1),
s AS (SELECT home_team_api_id AS team_id, match_api_id, date, home_team_goal > away_team_goal AS won FROM current_matches
      UNION ALL SELECT away_team_api_id, match_api_id, date, away_team_goal > home_team_goal FROM current_matches),
r AS (SELECT *, coalesce(date - lag(date) OVER w >= INTERVAL 72 HOUR, true) AS rested FROM s WINDOW w AS (PARTITION BY team_id ORDER BY date, match_api_id)),
n AS (SELECT *, count(*) FILTER (rested) OVER (PARTITION BY team_id ORDER BY date, match_api_id) AS run FROM r)
SELECT team_id, min(date) AS first_ts, max(date) AS last_ts, count(*) AS matches, count(*) FILTER (won) AS wins
FROM n GROUP BY team_id, run HAVING count(*) > 1"""
