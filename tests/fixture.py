"""A small hand-built league, made up for the tests.

Two leagues (10 and 20), six teams (team 4 lacks its second id, so it fails
the completeness rule), nine matches and eleven attribute snapshots.  Slot
``i`` of team ``t`` holds player ``100 * t + i`` except where noted.  Match 8
has no goal record, so it is incomplete; the 2014 snapshot of player 301
lacks shot power.
"""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from pitchline.schemas import AWAY_SLOTS, HOME_SLOTS

I64, STR, F64, TS = pa.int64(), pa.string(), pa.float64(), pa.timestamp("us")

# id, season, league, home, away, home goals, away goals
MATCHES = [
    (1, "2011/2012", 10, 1, 2, 2, 0),
    (2, "2011/2012", 10, 2, 1, 1, 3),
    (3, "2012/2013", 10, 2, 3, 1, 0),
    (4, "2012/2013", 10, 3, 2, 0, 2),
    (5, "2013/2014", 10, 1, 3, 1, 1),
    (6, "2014/2015", 10, 3, 1, 4, 0),
    (7, "2014/2015", 10, 4, 3, 2, 2),
    (8, "2015/2016", 10, 1, 2, 5, 0),
    (9, "2011/2012", 20, 5, 6, 0, 1),
]

# player: height, weight, [(year, potential, sprint_speed, shot_power)]
PLAYERS = {
    101: (180.0, 170.0, [(2011, 70, 60, 50), (2013, 80, 62, 50), (2016, 90, 64, 50)]),
    102: (175.5, 160.0, [(2012, 75, 50, 50), (2013, 75, 50, 50)]),
    103: (190.0, 180.0, [(2012, 60, 55, 50)]),
    104: (170.0, 150.0, [(2012, 66, 70, 50), (2014, 66, 70, 50)]),
    301: (185.0, 175.0, [(2012, 50, 40, 50), (2013, 54, 41, 50), (2014, 99, 42, None)]),
}


def _write(root: str, name: str, table: pa.Table) -> None:
    pq.write_table(table, os.path.join(root, f"{name}.parquet"))


def _goals(home: int, away: int, hg: int, ag: int) -> str:
    events = [(home, 10 * (k + 1)) for k in range(hg)] + [(away, 10 * (hg + k + 1)) for k in range(ag)]
    body = "".join(f"<event><team>{t}</team><minute>{m}</minute><type>n</type></event>" for t, m in events)
    return f"<goals>{body}</goals>"


def write_fixture(root: str) -> str:
    _write(root, "raw_countries", pa.table({"id": pa.array([10, 20], I64),
                                            "name": pa.array(["Land Ten", "Land Twenty"], STR)}))
    _write(root, "raw_leagues", pa.table({"id": pa.array([10, 20], I64), "country_id": pa.array([10, 20], I64),
                                          "name": pa.array(["Liga Diez", "Liga Veinte"], STR)}))
    teams = list(range(1, 7))
    _write(root, "raw_teams", pa.table({
        "id": pa.array(teams, I64), "team_api_id": pa.array(teams, I64),
        "team_fifa_api_id": pa.array([None if t == 4 else 1000 + t for t in teams], I64),
        "team_long_name": pa.array([f"Team {t}" for t in teams], STR),
        "team_short_name": pa.array([f"T0{t}" for t in teams], STR)}))
    pids = [100 * t + i for t in teams for i in range(1, 12)]
    _write(root, "raw_players", pa.table({
        "id": pa.array(range(1, len(pids) + 1), I64), "player_api_id": pa.array(pids, I64),
        "player_name": pa.array([f"Player {p}" for p in pids], STR),
        "player_fifa_api_id": pa.array([5000 + p for p in pids], I64),
        "birthday": pa.array([datetime(1990, 1, 1)] * len(pids), TS),
        "height": pa.array([PLAYERS.get(p, (172.0, 150.0, []))[0] for p in pids], F64),
        "weight": pa.array([PLAYERS.get(p, (172.0, 150.0, []))[1] for p in pids], F64)}))

    cols = {c: [] for c in ("id", "country_id", "league_id", "season", "stage", "date", "match_api_id",
                            "home_team_api_id", "away_team_api_id", "home_team_goal", "away_team_goal",
                            *HOME_SLOTS, *AWAY_SLOTS, "goal", "card")}
    for mid, season, league, home, away, hg, ag in MATCHES:
        row = {"id": mid, "country_id": league, "league_id": league, "season": season, "stage": 1,
               "date": datetime(int(season[:4]), 10, 1), "match_api_id": mid, "home_team_api_id": home,
               "away_team_api_id": away, "home_team_goal": hg, "away_team_goal": ag,
               "goal": None if mid == 8 else _goals(home, away, hg, ag), "card": "<cards></cards>"}
        for i in range(1, 12):
            row[f"home_player_{i}"] = 100 * home + i
            row[f"away_player_{i}"] = 100 * away + i
        if mid == 4:
            row["home_player_2"] = 102
        if mid == 7:
            row["away_player_1"] = 101  # a mid-season transfer
        for c in cols:
            cols[c].append(row[c])
    types = {"season": STR, "date": TS, "goal": STR, "card": STR}
    _write(root, "raw_matches", pa.table({c: pa.array(v, types.get(c, I64)) for c, v in cols.items()}))

    snaps = [(p, y, pot, spd, shot) for p, (_, _, ss) in PLAYERS.items() for y, pot, spd, shot in ss]
    n = len(snaps)
    _write(root, "raw_player_attributes", pa.table({
        "id": pa.array(range(1, n + 1), I64),
        "player_fifa_api_id": pa.array([5000 + s[0] for s in snaps], I64),
        "player_api_id": pa.array([s[0] for s in snaps], I64),
        "date": pa.array([datetime(s[1], 2, 1) for s in snaps], TS),
        "overall_rating": pa.array([60] * n, I64),
        "potential": pa.array([s[2] for s in snaps], I64),
        "preferred_foot": pa.array(["right"] * n, STR),
        "attacking_work_rate": pa.array(["medium"] * n, STR),
        "defensive_work_rate": pa.array(["medium"] * n, STR),
        "sprint_speed": pa.array([s[3] for s in snaps], I64),
        "shot_power": pa.array([s[4] for s in snaps], I64),
        "stamina": pa.array([60] * n, I64), "finishing": pa.array([60] * n, I64),
        "acceleration": pa.array([60] * n, I64)}))
    return root
