"""Long forms of the match table.

``sides`` turns each match into two rows, one per team, so home and away
statistics come from a single aggregation instead of two aggregations and a
join.  ``lineup_slots`` turns the 22 slot columns into rows.  Both are a
``Generate`` over an inline array: no shuffle, and the work stays in one
whole-stage-codegen stage with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.config import DRAW, HOME_LOSS, HOME_WIN
from pitchline.schemas import AWAY_SLOTS, HOME_SLOTS


def sides(match: DataFrame, keep: tuple[str, ...] = ("match_id", "match_ts", "season", "league_id")) -> DataFrame:
    """Two rows per curated match: ``team_id, opponent_id, side, goals_for,
    goals_against, won, drawn, lost`` plus the ``keep`` columns."""
    def one(side, team, opp, gf, ga, win_label, loss_label):
        return F.struct(
            F.lit(side).alias("side"),
            F.col(team).alias("team_id"),
            F.col(opp).alias("opponent_id"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
            (F.col("result") == win_label).cast("int").alias("won"),
            (F.col("result") == DRAW).cast("int").alias("drawn"),
            (F.col("result") == loss_label).cast("int").alias("lost"),
        )

    both = F.array(
        one("home", "home_team_id", "away_team_id", "home_goals", "away_goals", HOME_WIN, HOME_LOSS),
        one("away", "away_team_id", "home_team_id", "away_goals", "home_goals", HOME_LOSS, HOME_WIN),
    )
    return match.select(*keep, F.inline(both))


def lineup_slots(matches: DataFrame, keep: tuple[str, ...],
                 home_team: str = "home_team_api_id", away_team: str = "away_team_api_id") -> DataFrame:
    """One row per lineup slot: ``keep`` columns plus ``side, slot, team_id, player_id``.

    Null slots are kept; callers filter them when they need filled slots only.
    """
    structs = [
        F.struct(F.lit("home").alias("side"), F.lit(i + 1).alias("slot"),
                 F.col(home_team).alias("team_id"), F.col(c).alias("player_id"))
        for i, c in enumerate(HOME_SLOTS)
    ] + [
        F.struct(F.lit("away").alias("side"), F.lit(i + 1).alias("slot"),
                 F.col(away_team).alias("team_id"), F.col(c).alias("player_id"))
        for i, c in enumerate(AWAY_SLOTS)
    ]
    return matches.select(*keep, F.inline(F.array(*structs)))
