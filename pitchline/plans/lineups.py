"""Questions about starting elevens: what a player's presence goes with, how a
team's eleven changes from match to match, and how old it is.

A match is read as two sides, each with its team, its eleven starters as one
array and its goal difference, so a question about a whole eleven needs no
join of lineup slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.operators.cleaning import complete_rows, current_matches, latest_by
from pitchline.plans.curated import CURRENT_MATCHES_CTE
from pitchline.plans.players import SQUAD_RATING_AT_MATCH_SQL, rated_starters
from pitchline.schemas import AWAY_SLOTS, HOME_SLOTS
from pitchline.sources.raw import read_raw


def elevens(raw_matches: DataFrame) -> DataFrame:
    """Two rows per current complete match: ``match_id, match_ts, season, side,
    team_id, starters`` (distinct players, ascending) and ``goal_diff``."""
    m = current_matches(raw_matches, ("date", "season", "home_team_api_id", "away_team_api_id", "home_team_goal",
                                      "away_team_goal", *HOME_SLOTS, *AWAY_SLOTS))

    def one(side, team, slots, scored, conceded):
        return F.struct(F.lit(side).alias("side"), F.col(team).alias("team_id"),
                        F.array_sort(F.array_distinct(F.array(*slots))).alias("starters"),
                        (F.col(scored) - F.col(conceded)).alias("goal_diff"))

    return m.select(F.col("match_api_id").alias("match_id"), F.col("date").alias("match_ts"), "season", F.inline(F.array(
        one("home", "home_team_api_id", HOME_SLOTS, "home_team_goal", "away_team_goal"),
        one("away", "away_team_api_id", AWAY_SLOTS, "away_team_goal", "home_team_goal"))))


def player_impact(spark: SparkSession, root: str) -> DataFrame:
    """Each player's team results in a season with the player starting and without.

    The matches without are the team's season totals minus the matches with, so
    no player is paired with the matches missed.
    """
    sides = elevens(read_raw(spark, root, "raw_matches"))
    results = [F.count(F.lit(1)), F.count_if(F.col("goal_diff") > 0), F.sum("goal_diff")]
    names = ("matches", "wins", "goal_diff")
    team = sides.groupBy("team_id", "season").agg(*[r.alias(f"all_{n}") for r, n in zip(results, names)])
    player = sides.select(F.explode("starters").alias("player_id"), "team_id", "season", "goal_diff") \
                  .groupBy("player_id", "team_id", "season").agg(*[r.alias(f"{n}_with") for r, n in zip(results, names)])
    both = player.join(team, ["team_id", "season"]) \
                 .withColumns({f"{n}_without": F.col(f"all_{n}") - F.col(f"{n}_with") for n in names})
    return both.select(
        "player_id", "team_id", "season", *[f"{n}_with" for n in names], *[f"{n}_without" for n in names],
        (F.col("wins_with") / F.col("matches_with")).alias("win_share_with"),
        F.try_divide("wins_without", "matches_without").alias("win_share_without"))


def lineup_changes(spark: SparkSession, root: str) -> DataFrame:
    """Players who came into and went out of a team's starting eleven since its
    previous match of the season.  A team's first match of a season has no row."""
    season = Window.partitionBy("team_id", "season").orderBy("match_ts", "match_id", F.col("side").desc())
    s = elevens(read_raw(spark, root, "raw_matches")).drop("goal_diff") \
        .withColumns({"previous_match_id": F.lag("match_id").over(season), "before": F.lag("starters").over(season)})
    return s.where(F.col("before").isNotNull()).select(
        "match_id", "side", "team_id", "season", "previous_match_id",
        F.size(F.array_intersect("starters", "before")).alias("kept"),
        F.array_except("starters", "before").alias("players_in"),
        F.array_except("before", "starters").alias("players_out"))


def squad_age_at_match(spark: SparkSession, root: str) -> DataFrame:
    """Mean age in years of each side's starters at kick-off, beside their rating.

    An age is the number of days since the birthday divided by 365.25; starters
    without a complete player row have none and do not count.
    """
    born = latest_by(complete_rows(read_raw(spark, root, "raw_players")).select("id", "player_api_id", "birthday"),
                     "player_api_id").select(F.col("player_api_id").alias("player_id"), "birthday")
    days = F.date_diff(F.col("ts").cast("date"), F.col("birthday").cast("date"))
    return rated_starters(spark, root).join(born, "player_id", "left").groupBy("match_id", "side", "team_id").agg(
        F.count("birthday").cast("int").alias("aged_players"), (F.avg(days) / 365.25).alias("avg_age"),
        F.count("potential").cast("int").alias("rated_players"), F.avg("potential").alias("avg_potential"))


# ----------------------------------------------------------------- reference SQL

_ELEVENS = "WITH " + CURRENT_MATCHES_CTE + f""",
sides AS (
  SELECT match_api_id AS match_id, date, season, 'home' AS side, home_team_api_id AS team_id,
         [{", ".join(HOME_SLOTS)}] AS eleven, home_team_goal - away_team_goal AS diff FROM current_matches
  UNION ALL
  SELECT match_api_id, date, season, 'away', away_team_api_id,
         [{", ".join(AWAY_SLOTS)}], away_team_goal - home_team_goal FROM current_matches)"""

PLAYER_IMPACT_SQL = _ELEVENS + """,
starters AS (SELECT DISTINCT team_id, season, unnest(eleven) AS player_id FROM sides),
paired AS (SELECT player_id, team_id, season, diff, list_contains(eleven, player_id) AS there
           FROM starters JOIN sides USING (team_id, season)),
counted AS (
  SELECT player_id, team_id, season,
         count(*) FILTER (there) AS matches_with, count(*) FILTER (there AND diff > 0) AS wins_with,
         CAST(sum(CASE WHEN there THEN diff ELSE 0 END) AS BIGINT) AS goal_diff_with,
         count(*) FILTER (NOT there) AS matches_without, count(*) FILTER (NOT there AND diff > 0) AS wins_without,
         CAST(sum(CASE WHEN there THEN 0 ELSE diff END) AS BIGINT) AS goal_diff_without
  FROM paired GROUP BY ALL)
SELECT *, wins_with / matches_with AS win_share_with,
       CASE WHEN matches_without > 0 THEN wins_without / matches_without END AS win_share_without
FROM counted"""

LINEUP_CHANGES_SQL = _ELEVENS + """,
paired AS (
  SELECT *, lag(match_id) OVER w AS previous_match_id, lag(eleven) OVER w AS before FROM sides
  WINDOW w AS (PARTITION BY team_id, season ORDER BY date, match_id, CASE side WHEN 'home' THEN 0 ELSE 1 END))
SELECT match_id, side, team_id, season, previous_match_id,
       CAST(len(list_distinct(list_intersect(eleven, before))) AS INTEGER) AS kept,
       list_sort(list_distinct(list_filter(eleven, lambda p: NOT list_contains(before, p)))) AS players_in,
       list_sort(list_distinct(list_filter(before, lambda p: NOT list_contains(eleven, p)))) AS players_out
FROM paired WHERE previous_match_id IS NOT NULL"""

SQUAD_AGE_AT_MATCH_SQL = _ELEVENS + """,
born AS (SELECT player_api_id AS player_id, birthday FROM raw_players WHERE COLUMNS(*) IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY player_api_id ORDER BY id DESC) = 1),
starters AS (SELECT match_id, side, team_id, date, unnest(eleven) AS player_id FROM sides),
ages AS (
  SELECT match_id, side, team_id, CAST(count(birthday) AS INTEGER) AS aged_players,
         avg(date_diff('day', birthday::DATE, date::DATE) / 365.25) AS avg_age
  FROM starters LEFT JOIN born USING (player_id) GROUP BY ALL),
ratings AS (""" + SQUAD_RATING_AT_MATCH_SQL + """)
SELECT match_id, side, team_id, aged_players, avg_age, rated_players, avg_potential
FROM ages JOIN ratings USING (match_id, side, team_id)"""
