"""When the completeness of a league's match data changed.

Months are first counted over all matches.  What is left of a league is one
short list of months, and its best division into stretches is found by dynamic
programming: the best division up to a month extends the best one up to some
month before it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators.cleaning import latest_by
from pitchline.sources.raw import read_raw


def best_stretches(n: np.ndarray, c: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the stretches that months with ``n`` matches, ``c`` of
    them complete, fall into at the least cost.

    A stretch costs ``c - c * c / n``, the spread of completeness within it, and
    half the logarithm of all matches, so that a division must be worth it."""
    total, full = (np.concatenate([[0], np.cumsum(x)]) for x in (n, c))
    cost, before = np.zeros(len(total)), np.zeros(len(total), int)
    for end in range(1, len(total)):
        complete = full[end] - full[:end]
        costs = cost[:end] + complete - complete * complete / (total[end] - total[:end]) + np.log(total[-1]) / 2
        before[end] = np.argmin(costs)
        cost[end] = costs[before[end]]
    ends = [len(n)]
    while ends[-1]:
        ends.append(int(before[ends[-1]]))
    return list(zip(ends[:0:-1], ends[-2::-1]))


def _stretches(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values("month", ignore_index=True)
    n, c = (months[name].to_numpy(np.int64) for name in ("matches", "complete"))
    rows = [(months["league_id"].iloc[0], months["month"].iloc[a], months["month"].iloc[b - 1], n[a:b].sum(), c[a:b].sum() / n[a:b].sum())
            for a, b in best_stretches(n, c)]
    return pd.DataFrame(rows, columns=["league_id", "first_month", "last_month", "matches", "complete_share"])


def data_quality_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The stretches of months in which a league's match data was evenly complete.
    A match counts by its latest row, which is complete when it has no null."""
    raw = read_raw(spark, root, "raw_matches")
    whole = F.forall(F.array(*[F.col(c).isNotNull() for c in raw.columns]), lambda filled: filled)
    latest = latest_by(raw.select("match_api_id", "id", "league_id", "date", whole.alias("whole")), "match_api_id")
    months = latest.groupBy("league_id", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("matches"), F.count_if("whole").alias("complete"))
    return months.groupBy("league_id").applyInPandas(
        _stretches, "league_id long, first_month date, last_month date, matches long, complete_share double")
