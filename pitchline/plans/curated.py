"""Curated tables: the normalised model every analysis reads.

* ``match``: one row per match, the latest complete version, with the result
  labelled from the home side.
* ``team``: one row per (team, league) the team played a complete match in.
* ``league``: league id taken from the country id, as the project defines it.
* ``roster``: distinct (player, team, season) from both starting elevens.
* ``player`` and ``player_attribute``: player dimension and dated snapshots.

The builders take raw DataFrames; the ``(spark, root)`` functions read the raw
tables from ``root`` first.  ``build_curated_tables`` writes all eight tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.config import DEFAULT_LEAGUE
from pitchline.functions.labels import result_label
from pitchline.operators.cleaning import complete_rows, complete_snapshots, current_matches, latest_by
from pitchline.operators.reshape import lineup_slots
from pitchline.schemas import AWAY_SLOTS, CURATED_SCHEMAS, HOME_SLOTS, MATCH_COLUMNS
from pitchline.sources import fs, store
from pitchline.sources.csv import read_csv, write_csv
from pitchline.sources.raw import raw_path, read_raw

MATCH_FACT_COLUMNS = (
    "league_id", "season", "date", "home_team_api_id", "away_team_api_id",
    "home_team_goal", "away_team_goal",
)
TEAM_COLUMNS = ("league_id", "home_team_api_id", "away_team_api_id")
ROSTER_COLUMNS = ("season", "home_team_api_id", "away_team_api_id", *HOME_SLOTS, *AWAY_SLOTS)


# --------------------------------------------------------------------------
# Builders over DataFrames
# --------------------------------------------------------------------------

def match_from_current(m: DataFrame, extra: tuple = ()) -> DataFrame:
    """Curated match columns from current complete raw match rows."""
    return m.select(
        F.col("match_api_id").alias("match_id"),
        F.col("date").alias("match_ts"),
        "season",
        F.col("home_team_api_id").alias("home_team_id"),
        F.col("away_team_api_id").alias("away_team_id"),
        result_label(F.col("home_team_goal"), F.col("away_team_goal")).alias("result"),
        "league_id",
        F.col("home_team_goal").alias("home_goals"),
        F.col("away_team_goal").alias("away_goals"),
        *extra,
    )


def build_match(raw_matches: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """Curated matches.  ``required`` narrows the completeness rule to the
    named raw columns; a match whose score is then missing gets a NULL result."""
    return match_from_current(current_matches(raw_matches, MATCH_FACT_COLUMNS, required))


def team_from_current(m: DataFrame, raw_teams: DataFrame) -> DataFrame:
    """(team, league) pairs from current complete matches, named from each
    team's latest complete row."""
    pairs = m.select(
        "league_id",
        F.explode(F.array("home_team_api_id", "away_team_api_id")).alias("team_id"),
    ).distinct()
    named = latest_by(complete_rows(raw_teams).select("id", "team_api_id", "team_long_name"), "team_api_id")
    teams = named.select(F.col("team_api_id").alias("team_id"), F.col("team_long_name").alias("team_name"))
    return pairs.join(teams, "team_id", "inner").select("team_id", "league_id", "team_name")


def build_team(raw_teams: DataFrame, raw_matches: DataFrame) -> DataFrame:
    m = current_matches(raw_matches, TEAM_COLUMNS)
    return team_from_current(m, raw_teams)


def build_league(raw_leagues: DataFrame) -> DataFrame:
    return complete_rows(raw_leagues).select(
        F.col("country_id").alias("league_id"), F.col("name").alias("league_name")
    )


def roster_from_current(m: DataFrame) -> DataFrame:
    slots = lineup_slots(m, ("season",))
    return slots.select("player_id", "team_id", "season").distinct()


def build_roster(raw_matches: DataFrame) -> DataFrame:
    return roster_from_current(current_matches(raw_matches, ROSTER_COLUMNS))


def build_player(raw_players: DataFrame) -> DataFrame:
    return complete_rows(raw_players).select(
        F.col("player_api_id").alias("player_id"), "player_name", "height", "weight"
    )


def build_player_attribute(raw_attributes: DataFrame) -> DataFrame:
    s = complete_snapshots(raw_attributes, ("player_api_id", "potential", "sprint_speed", "date"))
    return s.select(
        F.col("player_api_id").alias("player_id"), "potential", "sprint_speed",
        F.col("date").alias("snapshot_ts"),
    )


# --------------------------------------------------------------------------
# Queries over a raw folder
# --------------------------------------------------------------------------

def curated_match(spark: SparkSession, root: str, required: Sequence[str] | None = None) -> DataFrame:
    """Match facts, latest complete version per match, result from the home side."""
    return build_match(read_raw(spark, root, "raw_matches"), required)


def curated_team(spark: SparkSession, root: str) -> DataFrame:
    """Team dimension by league: teams with a complete match in a league."""
    return build_team(read_raw(spark, root, "raw_teams"), read_raw(spark, root, "raw_matches"))


def curated_league(spark: SparkSession, root: str) -> DataFrame:
    """League dimension keyed by the country id."""
    return build_league(read_raw(spark, root, "raw_leagues"))


def curated_roster(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (player, team, season) from the starting lineups."""
    return build_roster(read_raw(spark, root, "raw_matches"))


def curated_player(spark: SparkSession, root: str) -> DataFrame:
    """Player dimension with body measures."""
    return build_player(read_raw(spark, root, "raw_players"))


def player_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per player, the latest complete one, for joins that must not count a player twice."""
    columns = ("player_name", "height", "weight")
    latest = latest_by(complete_rows(read_raw(spark, root, "raw_players")).select("id", "player_api_id", *columns), "player_api_id")
    return latest.select(F.col("player_api_id").alias("player_id"), *columns)


def curated_player_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Dated potential and sprint-speed history, one row per snapshot."""
    return build_player_attribute(read_raw(spark, root, "raw_player_attributes"))


def curated_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six curated tables of all leagues by name."""
    return {
        "team": curated_team(spark, root),
        "league": curated_league(spark, root),
        "match": curated_match(spark, root),
        "roster": curated_roster(spark, root),
        "player": curated_player(spark, root),
        "player_attribute": curated_player_attribute(spark, root),
    }


def select_current_matches(raw: DataFrame, columns: Sequence[str], league: int | None = None,
                           seasons: Sequence[str] | None = None) -> DataFrame:
    """Current complete match rows that belong to one league and/or some seasons.

    A correction may move a match to another league or season, so a match
    counts where its latest complete version says.  The selection is filtered
    in the scan and reduced to one row per match first; a match is then left
    out when a later complete version lies outside the selection.  Of the rows
    outside, only the match and its greatest id are shuffled.
    """
    inside = F.lit(True)
    if league is not None:
        inside = inside & (F.col("league_id") == league)
    if seasons is not None:
        inside = inside & F.col("season").isin(list(seasons))
    chosen = current_matches(raw.where(inside), columns)
    moved = complete_rows(raw.where(~inside)).groupBy(F.col("match_api_id").alias("_match")) \
                                             .agg(F.max("id").alias("_newest"))
    return chosen.join(moved, (F.col("match_api_id") == F.col("_match")) & (F.col("_newest") > F.col("id")), "left_anti")


def selected_matches(spark: SparkSession, root: str, league: int | None = None,
                     seasons: Sequence[str] | None = None) -> DataFrame:
    """Curated matches of one league and/or some seasons."""
    return match_from_current(select_current_matches(read_raw(spark, root, "raw_matches"), MATCH_FACT_COLUMNS,
                                                     league, seasons))


def season_roster(spark: SparkSession, root: str, seasons: Sequence[str]) -> DataFrame:
    """Curated roster rows of some seasons."""
    return roster_from_current(select_current_matches(read_raw(spark, root, "raw_matches"), ROSTER_COLUMNS,
                                                      seasons=seasons))


def league_slice_matches(spark: SparkSession, root: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Curated matches of one league."""
    return selected_matches(spark, root, league)


def league_slice_teams(spark: SparkSession, root: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Curated teams of one league."""
    m = select_current_matches(read_raw(spark, root, "raw_matches"), TEAM_COLUMNS, league)
    return team_from_current(m, read_raw(spark, root, "raw_teams"))


# --------------------------------------------------------------------------
# Stores
# --------------------------------------------------------------------------

CURATED_INPUTS = ("raw_leagues", "raw_teams", "raw_matches", "raw_players", "raw_player_attributes")


def _store_for(spark: SparkSession, root: str, job: str) -> str:
    """Store folder for ``root``: named after the raw folder and a digest of its
    input files, so changed inputs get a fresh store instead of stale tables."""
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    digest = fs.fingerprint(spark, [raw_path(root, t) for t in CURATED_INPUTS])
    return f"{fs.checkpoint_root(spark)}/pitchline/{job}/{tag}-{digest}"


LEAGUE_TABLES = ("match", "team")


@contextmanager
def computed_tables(spark: SparkSession, root: str) -> Iterator[dict[str, DataFrame]]:
    """The six curated tables for a job that writes them all.  Current complete
    matches feed three of them, so they are computed once and persisted (memory,
    spilling to disk) until the job is done."""
    m = current_matches(read_raw(spark, root, "raw_matches"), (*MATCH_FACT_COLUMNS, *HOME_SLOTS, *AWAY_SLOTS))
    m = m.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield curated_tables(spark, root) | {
            "match": match_from_current(m), "roster": roster_from_current(m),
            "team": team_from_current(m, read_raw(spark, root, "raw_teams"))}
    finally:
        m.unpersist()


def _league_slices(tables: dict[str, DataFrame], league: int) -> dict[str, DataFrame]:
    return {f"league_{n}": tables[n].where(F.col("league_id") == league) for n in LEAGUE_TABLES}


def write_curated_tables(spark: SparkSession, root: str, out_dir: str,
                         league: int = DEFAULT_LEAGUE) -> int:
    """Write the curated tables and one league's matches and teams as one new
    version of the store ``out_dir``.

    The version becomes visible only after all eight tables are written (see
    :mod:`pitchline.sources.store`): a run stopped midway leaves the previous
    version in place, and a rerun commits a complete new one.  Returns the
    committed version.
    """
    with computed_tables(spark, root) as tables:
        slices = {f"{n}-{league}": df for n, df in _league_slices(tables, league).items()}
        version = store.next_version(spark, out_dir)
        store.commit(spark, out_dir, version, tables | slices)
    return version


def _read_curated(spark: SparkSession, out_dir: str, version: int, league: int) -> dict[str, DataFrame]:
    shared = ("team", "league", "match", "roster", "player", "player_attribute")
    read = lambda name, table: store.read_table(spark, out_dir, name, CURATED_SCHEMAS[table], version)
    return {n: read(n, n) for n in shared} | {f"league_{n}": read(f"league_{n}-{league}", n) for n in LEAGUE_TABLES}


def build_curated_tables(spark: SparkSession, root: str, league: int = DEFAULT_LEAGUE,
                         out_dir: str | None = None) -> DataFrame:
    """Batch job: write the eight curated tables and report each one's row count,
    counted by reading the written table back."""
    out_dir = out_dir or _store_for(spark, root, "curated")
    version = write_curated_tables(spark, root, out_dir, league)
    counts = None
    for name, df in _read_curated(spark, out_dir, version, league).items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def curated_store(spark: SparkSession, root: str, league: int = DEFAULT_LEAGUE,
                  out_dir: str | None = None) -> dict[str, DataFrame]:
    """The curated tables for ``root``: the latest committed version of the
    store when there is one, otherwise built and committed first.

    One store serves all leagues.  A league asked for the first time adds only
    its own matches and teams, cut from the tables that are there."""
    out_dir = out_dir or _store_for(spark, root, "curated")
    version = store.latest_version(spark, out_dir)
    if version is None:
        version = write_curated_tables(spark, root, out_dir, league)
    elif f"league_match-{league}" not in store.manifest(spark, out_dir, version):
        slices = _league_slices(_read_curated(spark, out_dir, version, league), league)
        base, version = version, store.next_version(spark, out_dir)
        store.commit(spark, out_dir, version, {f"{n}-{league}": df for n, df in slices.items()}, base_version=base)
    return _read_curated(spark, out_dir, version, league)


def league_partitioned_matches(spark: SparkSession, root: str, league: int = DEFAULT_LEAGUE,
                               out_dir: str | None = None) -> DataFrame:
    """Write curated matches split by league, then read back one league.

    The read names the partition value, so Spark lists and scans only that
    league's folder (partition pruning).
    """
    out_dir = out_dir or fs.scratch_dir(spark, "matches-by-league")
    # Rebalancing gathers a small league in one file and splits a large one over many tasks.
    build_match(read_raw(spark, root, "raw_matches")).hint("rebalance", F.col("league_id")) \
        .write.mode("overwrite").partitionBy("league_id").parquet(out_dir)
    back = spark.read.schema(CURATED_SCHEMAS["match"]).parquet(out_dir)
    return back.where(F.col("league_id") == league).select(*MATCH_COLUMNS)


def curated_csv_export(spark: SparkSession, root: str, out_dir: str | None = None,
                       league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Export the eight curated tables as header CSV, rosters in order of team and
    season, replacing earlier output in ``out_dir``; read the match table back."""
    out_dir = out_dir or fs.scratch_dir(spark, "curated-csv")
    with computed_tables(spark, root) as tables:
        ordered = {"roster": tables["roster"].orderBy("team_id", "season")}
        for name, df in (tables | ordered | _league_slices(tables, league)).items():
            write_csv(df, f"{out_dir}/{name}")
    return read_csv(spark, f"{out_dir}/match", CURATED_SCHEMAS["match"])


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, raw tables registered under their names)
# --------------------------------------------------------------------------

CURRENT_MATCHES_CTE = """current_matches AS (
  SELECT * FROM raw_matches WHERE COLUMNS(*) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_api_id ORDER BY id DESC) = 1
)"""

LATEST_MATCH_ROWS_CTE = """latest_match_rows AS (
  SELECT * FROM raw_matches
  QUALIFY row_number() OVER (PARTITION BY match_api_id ORDER BY id DESC) = 1
)"""

CURATED_MATCH_CTE = CURRENT_MATCHES_CTE + """,
curated_match AS (
  SELECT match_api_id AS match_id, date AS match_ts, season,
         home_team_api_id AS home_team_id, away_team_api_id AS away_team_id,
         CASE WHEN home_team_goal > away_team_goal THEN 'Ganado'
              WHEN home_team_goal < away_team_goal THEN 'Perdido'
              ELSE 'Empate' END AS result,
         league_id, home_team_goal AS home_goals, away_team_goal AS away_goals
  FROM current_matches
)"""

CURATED_TEAM_CTE = CURRENT_MATCHES_CTE + """,
curated_team AS (
  SELECT DISTINCT p.team_id, p.league_id, t.team_long_name AS team_name
  FROM (SELECT home_team_api_id AS team_id, league_id FROM current_matches
        UNION SELECT away_team_api_id, league_id FROM current_matches) p
  JOIN (SELECT * FROM raw_teams WHERE COLUMNS(*) IS NOT NULL) t ON t.team_api_id = p.team_id
)"""

CURATED_ROSTER_CTE = CURRENT_MATCHES_CTE + """,
curated_roster AS (
  SELECT DISTINCT player_id, team_id, season FROM (
    SELECT season, home_team_api_id AS team_id,
           unnest([home_player_1, home_player_2, home_player_3, home_player_4, home_player_5,
                   home_player_6, home_player_7, home_player_8, home_player_9, home_player_10,
                   home_player_11]) AS player_id FROM current_matches
    UNION ALL
    SELECT season, away_team_api_id,
           unnest([away_player_1, away_player_2, away_player_3, away_player_4, away_player_5,
                   away_player_6, away_player_7, away_player_8, away_player_9, away_player_10,
                   away_player_11]) FROM current_matches)
)"""

CURATED_PLAYER_CTE = """curated_player AS (
  SELECT player_api_id AS player_id, player_name, height, weight
  FROM raw_players WHERE COLUMNS(*) IS NOT NULL
)"""

PLAYER_ROWS_CTE = """player_rows AS (
  SELECT player_api_id AS player_id, player_name, height, weight FROM raw_players WHERE COLUMNS(*) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_api_id ORDER BY id DESC) = 1
)"""

CURATED_PLAYER_ATTRIBUTE_CTE = """curated_player_attribute AS (
  SELECT player_api_id AS player_id, potential, sprint_speed, date AS snapshot_ts
  FROM (SELECT DISTINCT * FROM raw_player_attributes WHERE COLUMNS(*) IS NOT NULL)
)"""

CURATED_MATCH_SQL = "WITH " + CURATED_MATCH_CTE + " SELECT * FROM curated_match"
CURATED_TEAM_SQL = "WITH " + CURATED_TEAM_CTE + " SELECT * FROM curated_team"
CURATED_LEAGUE_SQL = """SELECT country_id AS league_id, name AS league_name
FROM raw_leagues WHERE COLUMNS(*) IS NOT NULL"""
CURATED_ROSTER_SQL = "WITH " + CURATED_ROSTER_CTE + " SELECT * FROM curated_roster"
CURATED_PLAYER_SQL = "WITH " + CURATED_PLAYER_CTE + " SELECT * FROM curated_player"
CURATED_PLAYER_ATTRIBUTE_SQL = ("WITH " + CURATED_PLAYER_ATTRIBUTE_CTE
                                + " SELECT * FROM curated_player_attribute")
LEAGUE_SLICE_MATCHES_SQL = ("WITH " + CURATED_MATCH_CTE
                            + f" SELECT * FROM curated_match WHERE league_id = {DEFAULT_LEAGUE}")
LEAGUE_SLICE_TEAMS_SQL = ("WITH " + CURATED_TEAM_CTE
                          + f" SELECT * FROM curated_team WHERE league_id = {DEFAULT_LEAGUE}")
LEAGUE_PARTITIONED_MATCHES_SQL = LEAGUE_SLICE_MATCHES_SQL
BUILD_CURATED_TABLES_SQL = (
    "WITH " + CURATED_MATCH_CTE + ",\n" + CURATED_TEAM_CTE.replace(CURRENT_MATCHES_CTE + ",", "")
    + ",\n" + CURATED_ROSTER_CTE.replace(CURRENT_MATCHES_CTE + ",", "")
    + ",\n" + CURATED_PLAYER_CTE + ",\n" + CURATED_PLAYER_ATTRIBUTE_CTE + """
SELECT 'team' AS table_name, count(*) AS row_count FROM curated_team
UNION ALL SELECT 'league', count(*) FROM raw_leagues WHERE COLUMNS(*) IS NOT NULL
UNION ALL SELECT 'match', count(*) FROM curated_match
UNION ALL SELECT 'roster', count(*) FROM curated_roster
UNION ALL SELECT 'player', count(*) FROM curated_player
UNION ALL SELECT 'player_attribute', count(*) FROM curated_player_attribute
UNION ALL SELECT 'league_match', count(*) FROM curated_match WHERE league_id = """
    + str(DEFAULT_LEAGUE) + """
UNION ALL SELECT 'league_team', count(*) FROM curated_team WHERE league_id = """
    + str(DEFAULT_LEAGUE)
)
