"""Goal and card events parsed from the XML columns, and what is built on them.

Parsing is Spark's built-in ``from_xml`` followed by ``posexplode``: it runs
in the JVM inside the scan's stage, with no Python worker.  Events come from
the latest row of each match (complete or not), so a correction's events
replace the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.labels import goal_period
from pitchline.functions.xml import as_long, event_array
from pitchline.operators.cleaning import current_matches, latest_match_rows
from pitchline.plans.curated import CURRENT_MATCHES_CTE, LATEST_MATCH_ROWS_CTE
from pitchline.sources.raw import read_raw

GOAL_FIELDS = ("team", "minute", "player", "type")
CARD_FIELDS = ("team", "minute", "player", "color")


def explode_events(rows: DataFrame, doc: str, fields: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``event`` element of the XML in ``doc``, with its 1-based ``seq``."""
    ev = rows.select("match_api_id", *keep, F.posexplode(event_array(F.col(doc), fields)).alias("_pos", "_e"))
    return ev.select(F.col("match_api_id").alias("match_id"), *keep,
                     (F.col("_pos") + 1).cast("int").alias("seq"), "_e")


def goal_events_from(raw_matches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    latest = latest_match_rows(raw_matches, ("goal", *keep)).where(F.col("goal").isNotNull())
    ev = explode_events(latest, "goal", GOAL_FIELDS, keep)
    return ev.select("match_id", "seq", *keep,
                     as_long(F.col("_e.team")).alias("team_id"),
                     as_long(F.col("_e.minute")).alias("minute"),
                     as_long(F.col("_e.player")).alias("player_id"),
                     F.col("_e.type").alias("goal_type"))


def goal_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per goal of each match's latest row."""
    return goal_events_from(read_raw(spark, root, "raw_matches")).select(
        "match_id", "seq", "team_id", "minute", "player_id", "goal_type")


def card_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per card of each match's latest row."""
    latest = latest_match_rows(read_raw(spark, root, "raw_matches"), ("card",)) \
        .where(F.col("card").isNotNull())
    ev = explode_events(latest, "card", CARD_FIELDS)
    return ev.select("match_id", "seq",
                     as_long(F.col("_e.team")).alias("team_id"),
                     as_long(F.col("_e.minute")).alias("minute"),
                     as_long(F.col("_e.player")).alias("player_id"),
                     F.col("_e.color").alias("color"))


def top_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Goals, penalties and scoring matches per player and season (own goals excluded)."""
    ev = goal_events_from(read_raw(spark, root, "raw_matches"), ("season",)).where(
        F.col("goal_type").isin("n", "p") & F.col("player_id").isNotNull())
    return ev.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("goals"),
        F.count_if(F.col("goal_type") == "p").alias("penalties"),
        F.count_distinct("match_id").alias("matches_scored"))


def goal_minute_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Goals per league and fifteen-minute period, own goals included."""
    ev = goal_events_from(read_raw(spark, root, "raw_matches"), ("league_id",)).where(
        F.col("minute").isNotNull() & (F.col("minute") >= 1))
    return ev.groupBy("league_id", goal_period(F.col("minute")).alias("period")) \
             .agg(F.count(F.lit(1)).alias("goals"))


def comeback_wins(spark: SparkSession, root: str) -> DataFrame:
    """Matches won by a team that was behind, from the minutes of the goal events.

    Events are put in order of minute, then of place in the document, and the
    winner's lead is followed from one to the next.  Matches with an event
    without a minute or a team of the match, or whose events do not add up to
    the score, are left out.
    """
    m = current_matches(read_raw(spark, root, "raw_matches"), (
        "goal", "home_team_api_id", "away_team_api_id", "home_team_goal", "away_team_goal")).where("home_team_goal != away_team_goal")
    home = F.col("home_team_goal") > F.col("away_team_goal")
    m = m.select(F.col("match_api_id").alias("match_id"), F.when(home, F.col("home_team_api_id")).otherwise(F.col("away_team_api_id")).alias("team_id"),
                 F.when(home, F.col("away_team_api_id")).otherwise(F.col("home_team_api_id")).alias("loser"),
                 F.greatest("home_team_goal", "away_team_goal").alias("scored"), F.least("home_team_goal", "away_team_goal").alias("conceded"),
                 event_array(F.col("goal"), ("team", "minute")).alias("events"))
    m = m.withColumn("goals", F.array_sort(F.transform("events", lambda e, i: F.struct(
        as_long(e["minute"]).alias("minute"), i.alias("place"), as_long(e["team"]).alias("team")))))
    goals_of = lambda team: F.size(F.filter("goals", lambda g: g["team"] == F.col(team)))
    m = m.where(~F.exists("goals", lambda g: g["minute"].isNull() | g["team"].isNull()) & (goals_of("team_id") == F.col("scored"))
                & (goals_of("loser") == F.col("conceded")) & (F.size("goals") == F.col("scored") + F.col("conceded")))
    start = F.struct(F.lit(0).alias("lead"), F.lit(0).alias("deficit"), F.lit(0).cast("long").alias("deficit_minute"), F.lit(0).cast("long").alias("lead_minute"))

    def after(so_far, goal):
        lead = so_far["lead"] + F.when(goal["team"] == F.col("team_id"), 1).otherwise(-1)
        return F.struct(lead.alias("lead"), F.greatest(so_far["deficit"], -lead).alias("deficit"),
                        F.when(-lead > so_far["deficit"], goal["minute"]).otherwise(so_far["deficit_minute"]).alias("deficit_minute"),
                        F.when((lead == 1) & (so_far["lead"] == 0), goal["minute"]).otherwise(so_far["lead_minute"]).alias("lead_minute"))

    return m.select("match_id", "team_id", F.aggregate("goals", start, after).alias("course")).where("course.deficit > 0") \
            .select("match_id", "team_id", "course.deficit", "course.deficit_minute", "course.lead_minute")


def card_minute_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Yellow and red cards per league and fifteen-minute period, from the card
    events of each match's latest row; events without a minute of 1 or more
    are left out."""
    latest = latest_match_rows(read_raw(spark, root, "raw_matches"), ("card", "league_id")) \
        .where(F.col("card").isNotNull())
    ev = explode_events(latest, "card", CARD_FIELDS, ("league_id",)) \
        .select("league_id", as_long(F.col("_e.minute")).alias("minute"), F.col("_e.color").alias("color")) \
        .where(F.col("minute").isNotNull() & (F.col("minute") >= 1))
    return ev.groupBy("league_id", goal_period(F.col("minute")).alias("period")).agg(
        F.count_if(F.col("color") == "y").alias("yellow_cards"),
        F.count_if(F.col("color") == "r").alias("red_cards"))


def team_discipline(spark: SparkSession, root: str) -> DataFrame:
    """Yellow and red cards per team, league and season, from the card events
    of each match's latest row; the team is the one the event names."""
    latest = latest_match_rows(read_raw(spark, root, "raw_matches"), ("card", "league_id", "season")) \
        .where(F.col("card").isNotNull())
    ev = explode_events(latest, "card", CARD_FIELDS, ("league_id", "season"))
    ev = ev.select("match_id", "league_id", "season", as_long(F.col("_e.team")).alias("team_id"),
                   F.col("_e.color").alias("color")).where(F.col("team_id").isNotNull())
    return ev.groupBy("league_id", "season", "team_id").agg(
        F.count_if(F.col("color") == "y").alias("yellow_cards"),
        F.count_if(F.col("color") == "r").alias("red_cards"),
        F.count_distinct("match_id").alias("matches_carded"))


def goal_xml_score_check(spark: SparkSession, root: str) -> DataFrame:
    """Current complete matches whose goal events disagree with the score.

    Each document is parsed once, in a ``Generate`` (``explode_outer`` keeps
    matches without events), and events are counted per match.  The count
    groups by the match key the current-version window already partitioned
    on, so it adds no shuffle.
    """
    m = current_matches(read_raw(spark, root, "raw_matches"),
                        ("home_team_api_id", "away_team_api_id", "home_team_goal", "away_team_goal", "goal"))
    ev = m.select("match_api_id", "home_team_api_id", "away_team_api_id", "home_team_goal", "away_team_goal",
                  F.explode_outer(event_array(F.col("goal"), ("team",))).alias("_e"))
    team = as_long(F.col("_e.team"))
    out = ev.groupBy("match_api_id", "home_team_api_id", "away_team_api_id", "home_team_goal", "away_team_goal") \
        .agg(F.count_if(team == F.col("home_team_api_id")).alias("xml_home"),
             F.count_if(team == F.col("away_team_api_id")).alias("xml_away"))
    out = out.where((F.col("xml_home") != F.col("home_team_goal")) | (F.col("xml_away") != F.col("away_team_goal")))
    return out.select(F.col("match_api_id").alias("match_id"), F.col("home_team_goal").alias("home_goals"),
                      F.col("away_team_goal").alias("away_goals"), "xml_home", "xml_away")


# ----------------------------------------------------------------- reference SQL

def _events_cte(source: str, doc: str, fields: tuple[str, ...], name: str) -> str:
    cols = ",\n         ".join(
        f"regexp_extract(ev, '<{f}>(.*?)</{f}>', 1, 's') AS x_{f}" for f in fields)
    return f"""{name} AS (
  SELECT match_api_id AS match_id, CAST(seq AS INTEGER) AS seq, season, league_id,
         {cols}
  FROM (SELECT match_api_id, season, league_id,
               unnest(regexp_extract_all({doc}, '<event>(.*?)</event>', 1, 's')) AS ev,
               unnest(range(1, 1 + len(regexp_extract_all({doc}, '<event>(.*?)</event>', 1, 's')))) AS seq
        FROM {source} WHERE {doc} IS NOT NULL))"""


GOAL_EVENTS_SQL = ("WITH " + LATEST_MATCH_ROWS_CTE + ",\n"
                   + _events_cte("latest_match_rows", "goal", GOAL_FIELDS, "ev") + """
SELECT match_id, seq, TRY_CAST(x_team AS BIGINT) AS team_id, TRY_CAST(x_minute AS BIGINT) AS minute,
       TRY_CAST(x_player AS BIGINT) AS player_id, x_type AS goal_type
FROM ev""")

CARD_EVENTS_SQL = ("WITH " + LATEST_MATCH_ROWS_CTE + ",\n"
                   + _events_cte("latest_match_rows", "card", CARD_FIELDS, "ev") + """
SELECT match_id, seq, TRY_CAST(x_team AS BIGINT) AS team_id, TRY_CAST(x_minute AS BIGINT) AS minute,
       TRY_CAST(x_player AS BIGINT) AS player_id, x_color AS color
FROM ev""")

TOP_SCORERS_SQL = ("WITH " + LATEST_MATCH_ROWS_CTE + ",\n"
                   + _events_cte("latest_match_rows", "goal", GOAL_FIELDS, "ev") + """,
g AS (SELECT match_id, season, x_type AS goal_type, TRY_CAST(x_player AS BIGINT) AS player_id FROM ev)
SELECT player_id, season, count(*) AS goals, CAST(count_if(goal_type = 'p') AS BIGINT) AS penalties,
       count(DISTINCT match_id) AS matches_scored
FROM g WHERE goal_type IN ('n', 'p') AND player_id IS NOT NULL GROUP BY 1, 2""")

GOAL_MINUTE_DISTRIBUTION_SQL = ("WITH " + LATEST_MATCH_ROWS_CTE + ",\n"
                                + _events_cte("latest_match_rows", "goal", GOAL_FIELDS, "ev") + """,
g AS (SELECT league_id, TRY_CAST(x_minute AS BIGINT) AS minute FROM ev)
SELECT league_id, CAST(CASE WHEN minute > 90 THEN 7 ELSE (minute - 1) // 15 + 1 END AS INTEGER) AS period,
       count(*) AS goals
FROM g WHERE minute >= 1 GROUP BY 1, 2""")

GOAL_XML_SCORE_CHECK_SQL = ("WITH " + CURRENT_MATCHES_CTE + ",\n"
                            + _events_cte("current_matches", "goal", ("team",), "ev") + """,
c AS (SELECT m.match_api_id AS match_id, m.home_team_goal AS home_goals, m.away_team_goal AS away_goals,
             count(CASE WHEN TRY_CAST(e.x_team AS BIGINT) = m.home_team_api_id THEN 1 END) AS xml_home,
             count(CASE WHEN TRY_CAST(e.x_team AS BIGINT) = m.away_team_api_id THEN 1 END) AS xml_away
      FROM current_matches m LEFT JOIN ev e ON e.match_id = m.match_api_id
      GROUP BY 1, 2, 3)
SELECT * FROM c WHERE xml_home <> home_goals OR xml_away <> away_goals""")

TEAM_DISCIPLINE_SQL = ("WITH " + LATEST_MATCH_ROWS_CTE + ",\n"
                       + _events_cte("latest_match_rows", "card", CARD_FIELDS, "ev") + """
SELECT league_id, season, TRY_CAST(x_team AS BIGINT) AS team_id, CAST(count_if(x_color = 'y') AS BIGINT) AS yellow_cards,
       CAST(count_if(x_color = 'r') AS BIGINT) AS red_cards, count(DISTINCT match_id) AS matches_carded
FROM ev WHERE TRY_CAST(x_team AS BIGINT) IS NOT NULL GROUP BY 1, 2, 3""")

CARD_MINUTE_DISTRIBUTION_SQL = ("WITH " + LATEST_MATCH_ROWS_CTE + ",\n"
                                + _events_cte("latest_match_rows", "card", CARD_FIELDS, "ev") + """,
c AS (SELECT league_id, TRY_CAST(x_minute AS BIGINT) AS minute, x_color AS color FROM ev)
SELECT league_id, CAST(CASE WHEN minute > 90 THEN 7 ELSE (minute - 1) // 15 + 1 END AS INTEGER) AS period,
       CAST(count_if(color = 'y') AS BIGINT) AS yellow_cards, CAST(count_if(color = 'r') AS BIGINT) AS red_cards
FROM c WHERE minute >= 1 GROUP BY 1, 2""")

COMEBACK_WINS_SQL = ("WITH " + CURRENT_MATCHES_CTE + ",\n"
                     + _events_cte("current_matches", "goal", ("team", "minute"), "ev") + """,
m AS (SELECT match_api_id AS match_id, home_team_goal AS hg, away_team_goal AS ag, home_team_api_id AS home, away_team_api_id AS away,
             CASE WHEN home_team_goal > away_team_goal THEN home_team_api_id ELSE away_team_api_id END AS team_id
      FROM current_matches WHERE home_team_goal <> away_team_goal),
g AS (SELECT m.*, e.seq, TRY_CAST(x_minute AS BIGINT) AS minute, TRY_CAST(x_team AS BIGINT) AS team FROM m JOIN ev e USING (match_id)),
good AS (SELECT match_id FROM g GROUP BY match_id, hg, ag
         HAVING count(*) = count(minute) AND count(*) = hg + ag AND count(*) FILTER (team = home) = hg AND count(*) FILTER (team = away) = ag),
course AS (SELECT match_id, team_id, minute, seq, team = team_id AS ours, sum(CASE WHEN team = team_id THEN 1 ELSE -1 END)
                  OVER (PARTITION BY match_id ORDER BY minute, seq) AS lead FROM g JOIN good USING (match_id)),
low AS (SELECT match_id, min(lead) AS low FROM course GROUP BY 1 HAVING min(lead) < 0)
SELECT match_id, team_id, CAST(-low AS INTEGER) AS deficit, arg_min(minute, (minute, seq)) FILTER (lead = low) AS deficit_minute,
       arg_max(minute, (minute, seq)) FILTER (lead = 1 AND ours) AS lead_minute
FROM course JOIN low USING (match_id) GROUP BY match_id, team_id, low""")
