"""The whole project from delivered CSV files to its four answers.

1. Which teams win most?  2. Which players' potential varied most, and least?
3. How many goals does each team score in a season?  4. How do a team's goals
compare with its players' attributes?

Deliveries are parsed once into typed Parquet tables, which every query of the
library reads.  All leagues are answered together: each figure is grouped by
league, so the number of jobs does not grow with the number of leagues.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.config import SEASONS_A, SEASONS_B
from pitchline.plans.curated import CURATED_INPUTS, computed_tables, curated_team, season_roster, selected_matches
from pitchline.plans.players import least_variable_players, most_variable_players, player_attribute_score
from pitchline.plans.teams import side_totals
from pitchline.schemas import RAW_SCHEMAS
from pitchline.sources import fs
from pitchline.sources.csv import NULL_TOKENS, read_csv, write_csv
from pitchline.sources.raw import raw_path


def load_delivery(spark: SparkSession, delivery: str, root: str, multiline: bool = True) -> None:
    """Turn the header CSV tables ``<delivery>/<name>.csv`` (a file or a folder of
    files each) into raw tables below ``root``, which must not hold them yet.

    Columns are found by name.  Texts that stand for a missing value become null.
    Without ``multiline`` no value may hold a line break, and a large file is
    read by many tasks instead of one.
    """
    for name in CURATED_INPUTS:
        read_csv(spark, f"{delivery.rstrip('/')}/{name}.csv", RAW_SCHEMAS[name], multiline, null_tokens=NULL_TOKENS) \
            .write.parquet(raw_path(root, name))


def league_leaders(spark: SparkSession, root: str) -> DataFrame:
    """``league_id, team_id, wins``: every team with the most wins of its league,
    among those that won at home and away."""
    t = side_totals(selected_matches(spark, root, seasons=SEASONS_A), ("league_id", "team_id")) \
        .where("home_wins > 0 AND away_wins > 0").select("league_id", "team_id", (F.col("home_wins") + F.col("away_wins")).alias("wins"))
    return t.join(t.groupBy("league_id").agg(F.max("wins").alias("wins")), ["league_id", "wins"], "left_semi")


def season_goal_averages(spark: SparkSession, root: str, teams: DataFrame) -> DataFrame:
    """``league_id, team_id, team_name, avg_goals``: mean goals a season of the
    teams in ``teams``, over seasons with matches at home and away."""
    t = side_totals(selected_matches(spark, root, seasons=SEASONS_B), ("league_id", "team_id", "season")) \
        .where("home_matches > 0 AND away_matches > 0")
    averages = t.groupBy("league_id", "team_id").agg(F.avg(F.col("home_goals") + F.col("away_goals")).alias("avg_goals"))
    return averages.join(teams, ["league_id", "team_id"]).select("league_id", "team_id", "team_name", "avg_goals")


def goals_beside_scores(spark: SparkSession, root: str, teams: DataFrame) -> DataFrame:
    """``league_id, team_id, score, goals``: the summed attribute scores of each
    team's rosters beside the goals it scored in the league."""
    scores = season_roster(spark, root, SEASONS_A).join(player_attribute_score(spark, root), "player_id") \
        .groupBy("team_id").agg(F.sum("score").alias("score"))
    goals = side_totals(selected_matches(spark, root, seasons=SEASONS_B), ("league_id", "team_id")) \
        .where("home_matches > 0 AND away_matches > 0") \
        .select("league_id", "team_id", (F.col("home_goals") + F.col("away_goals")).alias("goals"))
    return teams.select("league_id", "team_id").join(goals, ["league_id", "team_id"]).join(scores, "team_id")


def export_tables(tables: dict[str, DataFrame], averages: DataFrame, out_dir: str) -> None:
    """Write the curated tables, each league's matches and teams, and the goal
    averages as header CSV below ``out_dir``, replacing earlier output.

    Rosters are ordered by team and season, averages from highest to lowest.
    """
    ordered = {"roster": tables["roster"].orderBy("team_id", "season"),
               "season_goal_averages": averages.orderBy(F.desc("avg_goals"), "league_id", "team_id")}
    for name, df in (tables | ordered).items():
        write_csv(df, f"{out_dir}/{name}")
    for name in ("match", "team"):
        by_league = tables[name].withColumn("league", F.col("league_id")).hint("rebalance", F.col("league"))
        write_csv(by_league, f"{out_dir}/league_{name}", folders=("league",))


def answers_from_csv(spark: SparkSession, delivery: str, out_dir: str | None = None) -> DataFrame:
    """Load the CSV tables in ``delivery``, export the curated tables to ``out_dir``
    (a new folder below the checkpoint folder by default) and answer the four
    questions for every league.

    One row per question and team or player: ``question``, ``league_id`` (null for
    players), ``subject_id``, ``subject_name``, ``value`` and ``goals``.
    """
    root = fs.scratch_dir(spark, "delivery")
    load_delivery(spark, delivery, root)
    with computed_tables(spark, root) as tables:
        export_tables(tables, season_goal_averages(spark, root, tables["team"]), out_dir or fs.scratch_dir(spark, "answers-csv"))
    teams = fs.written(curated_team(spark, root), "teams")

    def answer(question: str, df: DataFrame, subject: str, value: str, league: str = "league_id",
               name: str = "CAST(NULL AS STRING)", goals: str = "CAST(NULL AS BIGINT)") -> DataFrame:
        return df.selectExpr(f"'{question}' AS question", f"{league} AS league_id", f"{subject} AS subject_id",
                             f"{name} AS subject_name", f"CAST({value} AS DOUBLE) AS value", f"{goals} AS goals")

    players = {"subject": "player_id", "value": "variation", "league": "CAST(NULL AS BIGINT)", "name": "player_name"}
    return reduce(DataFrame.unionByName, [
        answer("most_wins", league_leaders(spark, root), "team_id", "wins"),
        answer("avg_season_goals", season_goal_averages(spark, root, teams), "team_id", "avg_goals", name="team_name"),
        answer("goals_vs_attributes", goals_beside_scores(spark, root, teams), "team_id", "score", goals="goals"),
        answer("most_variable_players", most_variable_players(spark, root), **players),
        answer("least_variable_players", least_variable_players(spark, root), **players),
    ])
