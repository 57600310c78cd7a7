"""From CSV files to the four answers, against SQL over the same tables."""

import csv

import duckdb

from pitchline.config import DEFAULT_LEAGUE
from pitchline.plans import answers, players, teams
from pitchline.plans.curated import CURATED_INPUTS, CURATED_MATCH_SQL
from pitchline.schemas import AWAY_SLOTS, CURATED_SCHEMAS, HOME_SLOTS, RAW_SCHEMAS
from pitchline.sources.csv import NULL_TOKENS, read_csv
from tests.oracle import duck, rows_of, spark_rows

NO_LEAGUE, NO_NAME, NO_GOALS = "NULL::BIGINT", "NULL::VARCHAR", "NULL::BIGINT"


def _deliver(root: str, folder: str) -> duckdb.DuckDBPyConnection:
    """Write the raw tables as CSV, and return them with missing-value texts as null."""
    con = duck(root)
    for table in CURATED_INPUTS:
        delivered, read = [], []
        for name, kind in ((f.name, f.dataType.simpleString()) for f in RAW_SCHEMAS[table].fields):
            if name in HOME_SLOTS + AWAY_SLOTS:
                delivered.append(f"{name}::DOUBLE AS {name}")
            elif kind == "timestamp_ntz":
                delivered.append(f"CASE WHEN {name} = {name}::DATE THEN strftime({name}, '%Y-%m-%d') "
                                 f"ELSE strftime({name}, '%Y-%m-%d %H:%M:%S') END AS {name}")
            else:
                delivered.append(name)
            read.append(f"CASE WHEN {name} NOT IN {NULL_TOKENS} THEN {name} END AS {name}" if kind == "string" else name)
        con.execute(f"COPY (SELECT {', '.join(delivered)} FROM {table}) TO '{folder}/{table}.csv' (HEADER)")
        con.execute(f"CREATE TABLE loaded_{table} AS SELECT {', '.join(read)} FROM {table}")
        con.execute(f"DROP VIEW {table}")
        con.execute(f"ALTER TABLE loaded_{table} RENAME TO {table}")
    return con


def test_answers_equal_sql_for_every_league(spark, odd, tmp_path):
    con = _deliver(odd, str(tmp_path))
    leagues = [r[0] for r in con.execute(f"SELECT DISTINCT league_id FROM ({CURATED_MATCH_SQL})").fetchall()]
    parts = []
    for league in leagues:
        for name, sql, value, label, goals in [
                ("most_wins", teams.MOST_WINS_SQL, "wins", NO_NAME, NO_GOALS),
                ("avg_season_goals", teams.AVG_SEASON_GOALS_SQL, "avg_goals", "team_name", NO_GOALS),
                ("goals_vs_attributes", players.GOALS_VS_ATTRIBUTES_SQL, "score", NO_NAME, "goals")]:
            one = sql.replace(str(DEFAULT_LEAGUE), str(league))
            parts.append(f"SELECT '{name}', {league}, team_id, {label}, {value}::DOUBLE, {goals} FROM ({one})")
    for name, sql in [("most_variable_players", players.MOST_VARIABLE_PLAYERS_SQL),
                      ("least_variable_players", players.LEAST_VARIABLE_PLAYERS_SQL)]:
        parts.append(f"SELECT '{name}', {NO_LEAGUE}, player_id, player_name, variation, {NO_GOALS} FROM ({sql})")
    expected = [row for part in parts for row in con.execute(part).fetchall()]
    out = str(tmp_path / "out")
    got = answers.answers_from_csv(spark, str(tmp_path), out)
    rounded = [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in expected]
    assert spark_rows(got) == sorted(rounded, key=lambda r: tuple((x is None, str(x)) for x in r))

    match = read_csv(spark, f"{out}/match", CURATED_SCHEMAS["match"])
    assert spark_rows(match) == rows_of(con.sql(CURATED_MATCH_SQL).df())
    by_league = read_csv(spark, f"{out}/league_match", CURATED_SCHEMAS["match"])
    assert spark_rows(by_league.where("league = league_id").drop("league")) == spark_rows(match)
    ordered = [row for part in sorted((tmp_path / "out" / "roster").glob("part-*.csv"))
               for row in csv.DictReader(part.open(encoding="utf-8"))]
    teams_seasons = [(int(r["team_id"]), r["season"]) for r in ordered]
    assert teams_seasons and teams_seasons == sorted(teams_seasons)
