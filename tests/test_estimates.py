"""Queries without an exact SQL statement: approximate summaries and Colley
ratings, checked against brute-force answers computed from the same tables."""

import numpy as np
import pytest
import pandas as pd

from pitchline.plans import network, sketches
from pitchline.plans.curated import CURATED_MATCH_SQL, CURATED_PLAYER_ATTRIBUTE_SQL
from pitchline.plans.players import _SLOTS
from tests.oracle import duck


def test_approx_distinct_players_within_five_percent(spark, sf001):
    got = {r.season: r.approx_players for r in sketches.approx_distinct_players_by_season(spark, sf001).collect()}
    exact = duck(sf001).execute(_SLOTS + " SELECT season, count(DISTINCT player_id) FROM slots GROUP BY 1").fetchall()
    assert set(got) == {s for s, _ in exact}
    for season, n in exact:
        assert abs(got[season] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, odd):
    got = sketches.approx_potential_quantiles(spark, odd).toPandas()
    attrs = duck(odd).execute(CURATED_PLAYER_ATTRIBUTE_SQL).df()
    attrs["year"] = attrs["snapshot_ts"].dt.year
    assert len(got) == attrs["year"].nunique()
    for row in got.itertuples():
        vals = np.sort(attrs.loc[attrs["year"] == row.year, "potential"].to_numpy())
        n = len(vals)
        assert row.snapshots == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            lo = np.searchsorted(vals, v, "left")
            hi = np.searchsorted(vals, v, "right")
            assert lo < hi, "returned value must be present"
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_players_meet_bounds(spark, sf001):
    got = {r.player_id: r.approx_share for r in sketches.approx_heavy_players(spark, sf001).collect()}
    shares = duck(sf001).execute(
        "SELECT player_api_id, count(*) / (SELECT count(*) FROM raw_player_attributes) AS s "
        "FROM raw_player_attributes GROUP BY 1").fetchall()
    for pid, share in shares:
        if share >= 0.01:
            assert pid in got and abs(got[pid] - share) <= 0.001
        if share < 0.009:
            assert pid not in got
    assert 100000 in got


def test_colley_ratings_solve_the_system(spark, sf001):
    got = network.colley_ratings(spark, sf001).toPandas()
    m = duck(sf001).execute(CURATED_MATCH_SQL).df()
    m = m[m.home_team_id != m.away_team_id]
    for (league, season), g in m.groupby(["league_id", "season"]):
        r = got[(got.league_id == league) & (got.season == season)].set_index("team_id")["rating"]
        teams = sorted(set(g.home_team_id) | set(g.away_team_id))
        assert sorted(r.index) == teams
        assert abs(r.mean() - 0.5) < 1e-9
        for t in teams:
            games = g[(g.home_team_id == t) | (g.away_team_id == t)]
            opp = pd.concat([games.away_team_id[games.home_team_id == t], games.home_team_id[games.away_team_id == t]])
            gd = np.where(games.home_team_id == t, games.home_goals - games.away_goals,
                          games.away_goals - games.home_goals)
            lhs = (2 + len(games)) * r[t] - r[opp.to_numpy()].sum()
            rhs = 1 + ((gd > 0).sum() - (gd < 0).sum()) / 2
            assert abs(lhs - rhs) < 1e-9


def test_elo_ratings_follow_the_update_by_periods(spark, sf001):
    from pitchline.plans import ratings

    got = ratings.elo_ratings(spark, sf001).toPandas().set_index(["match_id", "team_id"])
    m = duck(sf001).execute(CURATED_MATCH_SQL).df()
    m = m[m.home_team_id != m.away_team_id].sort_values(["match_ts", "match_id"])
    assert len(got) == 2 * len(m)
    current, opening, period = {}, {}, None
    for r in m.itertuples():
        if (r.match_ts.year, r.match_ts.month > 6) != period:
            period, opening = (r.match_ts.year, r.match_ts.month > 6), dict(current)
        expected = 1 / (1 + 10 ** ((opening.get(r.away_team_id, 1500.0) - opening.get(r.home_team_id, 1500.0) - 60) / 400))
        d = 20 * ({"Ganado": 1.0, "Empate": 0.5, "Perdido": 0.0}[r.result] - expected)
        h, a = current.get(r.home_team_id, 1500.0), current.get(r.away_team_id, 1500.0)
        current[r.home_team_id], current[r.away_team_id] = h + d, a - d
        assert got.loc[(r.match_id, r.home_team_id), "rating_after"] == pytest.approx(h + d, abs=1e-9)
        assert got.loc[(r.match_id, r.away_team_id), "rating_before"] == pytest.approx(a, abs=1e-9)
