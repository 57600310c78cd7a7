"""Result labels and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchline.config import DRAW, HOME_LOSS, HOME_WIN


def result_label(home_goals: Column, away_goals: Column,
                 labels: tuple[str, str, str] = (HOME_WIN, HOME_LOSS, DRAW)) -> Column:
    """Label a score from the home side: won, lost or drawn.

    A missing score gives NULL rather than falling through to a draw.
    """
    won, lost, drawn = labels
    diff = home_goals - away_goals
    return (F.when(diff > 0, F.lit(won))
             .when(diff < 0, F.lit(lost))
             .when(diff == 0, F.lit(drawn)))


def week_start(ts: Column) -> Column:
    """Monday 00:00 of the calendar week holding ``ts`` (timestamp without zone)."""
    return F.date_trunc("week", ts).cast("timestamp_ntz")


def goal_period(minute: Column) -> Column:
    """Fifteen-minute period of play: 1 for minutes 1-15 ... 6 for 76-90, 7 beyond."""
    return F.when(minute > 90, F.lit(7)).otherwise(
        F.floor((minute - 1) / 15).cast("int") + 1
    )


def name_key(name: Column) -> Column:
    """A name without regard to case and spacing; accents stay."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))
