"""Data-quality profiles of the raw tables, and quick lineup views.

The column profiles (null counts, types, yearly null cells) are one scan with
one aggregation each: every column's count lives in a single ``agg`` (partial
per partition, merged once) and the wide result is unpivoted into a long
``(table, column, value)`` table, so they stay one pass at any size.  The key
checks group by the candidate key; the reference check compares distinct
referenced ids with their targets before fetching the referencing rows; the
quarantine writes the rows the completeness rule drops to a side table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.config import WORK_RATES
from pitchline.operators.cleaning import latest_match_rows
from pitchline.operators.reshape import lineup_slots
from pitchline.plans.curated import CURRENT_MATCHES_CTE, LATEST_MATCH_ROWS_CTE, select_current_matches
from pitchline.schemas import AWAY_SLOTS, HOME_SLOTS, RAW_TABLES
from pitchline.sources import fs
from pitchline.sources.raw import read_raw

CLEANED_TABLES = ("raw_leagues", "raw_teams", "raw_matches", "raw_players", "raw_player_attributes")


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """``table_name, column_name, position, null_count`` for every column of ``df``."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(df.columns)])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_{i}").alias("null_count"))
        for i, c in enumerate(df.columns)]))
    return wide.select(F.lit(table).alias("table_name"), stacked)


def raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column of the six raw tables, ranked within each table."""
    counts = _union_all([null_counts(read_raw(spark, root, t), t) for t in RAW_TABLES])
    w = Window.partitionBy("table_name").orderBy("null_count")
    return counts.select("table_name", "column_name", "null_count",
                         F.rank().over(w).cast("int").alias("null_rank"))


KEY_COLUMNS = (("raw_player_attributes", "player_api_id"), ("raw_players", "player_api_id"),
               ("raw_teams", "team_api_id"), ("raw_leagues", "country_id"))


def key_null_audit(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in the four candidate key columns."""
    return _union_all([
        read_raw(spark, root, t).agg(F.count_if(F.col(c).isNull()).alias("null_count"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "null_count")
        for t, c in KEY_COLUMNS])


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types, non-null counts and row count of each raw table."""
    frames = []
    for t in RAW_TABLES:
        df = read_raw(spark, root, t)
        wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count(F.col(c)).alias(f"_{i}") for i, c in enumerate(df.columns)])
        stacked = F.inline(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_{i}").alias("non_null"))
            for i, f in enumerate(df.schema.fields)]))
        frames.append(wide.select(F.lit(t).alias("table_name"), stacked, F.col("_rows").alias("row_count")))
    return _union_all(frames)


def _row_nulls(df: DataFrame, skip: Sequence[str] = ()):
    return sum((F.col(c).isNull().cast("bigint") for c in df.columns if c not in skip), F.lit(0).cast("bigint"))


def null_cells_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Null cells over all columns of the snapshots, per calendar year of the date."""
    a = read_raw(spark, root, "raw_player_attributes").where(F.col("date").isNotNull())
    return a.groupBy(F.year("date").alias("year")).agg(
        F.sum(_row_nulls(a)).alias("null_cells"), F.count(F.lit(1)).alias("rows"))


def null_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column and calendar year of the snapshot date, zeros included."""
    a = read_raw(spark, root, "raw_player_attributes").where(F.col("date").isNotNull())
    wide = a.groupBy(F.year("date").alias("year")).agg(
        *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(a.columns)])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("nulls")) for i, c in enumerate(a.columns)]))
    return wide.select("year", stacked)


def cleanest_window(by_year: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` consecutive years with the fewest null cells, the latest on a tie.

    ``by_year`` has one row per calendar year, so the ordered window over it
    holds a few dozen rows at any data size.
    """
    w = Window.orderBy("year").rangeBetween(0, k - 1)
    win = by_year.select("year", F.sum("null_cells").over(w).alias("null_cells"),
                         F.count(F.lit(1)).over(w).alias("_years"))
    full = win.where(F.col("_years") == k)
    return full.orderBy(F.col("null_cells").asc(), F.col("year").desc()).limit(1).select(
        F.col("year").alias("first_year"), (F.col("year") + (k - 1)).cast("int").alias("last_year"),
        "null_cells")


def cleanest_season_window(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Run of ``k`` consecutive snapshot years with the fewest missing cells."""
    return cleanest_window(null_cells_by_year(spark, root), k)


def snapshot_date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest snapshot date, and the row count as delivered."""
    a = read_raw(spark, root, "raw_player_attributes")
    return a.agg(F.min("date").alias("first_snapshot"), F.max("date").alias("last_snapshot"),
                 F.count(F.lit(1)).alias("rows"))


def incomplete_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``df`` with a null in at least one column (unchanged)."""
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def incomplete_row_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw rows the completeness rule drops to a side table per raw
    table, and list each distinct (table, id) with its null columns."""
    out_dir = out_dir or fs.scratch_dir(spark, "quarantine")
    frames = []
    for t in CLEANED_TABLES:
        path = f"{out_dir}/{t}"
        rows = incomplete_rows(read_raw(spark, root, t), t)
        rows.write.mode("overwrite").parquet(path)
        q = spark.read.schema(rows.schema).parquet(path)
        names = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in q.columns]),
                         lambda x: x.isNotNull())
        frames.append(q.select(F.lit(t).alias("table_name"), F.col("id").alias("row_id"),
                               names.alias("null_columns")))
    return _union_all(frames).distinct()


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Match and snapshot rows whose team, player or league is absent from its table.

    Distinct referenced ids are checked against the targets first (a small
    anti join), then the referencing rows are fetched with a semi join, so a
    heavily referenced id costs one comparison, not one per row.
    """
    m = read_raw(spark, root, "raw_matches")
    a = read_raw(spark, root, "raw_player_attributes")
    refs_m = m.select(F.col("id").alias("source_id"), F.inline(F.array(
        F.struct(F.lit("league_id").alias("column_name"), F.col("league_id").alias("ref"), F.lit("league").alias("target")),
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("ref"), F.lit("team").alias("target"))
          for c in ("home_team_api_id", "away_team_api_id")],
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("ref"), F.lit("player").alias("target"))
          for c in (*HOME_SLOTS, *AWAY_SLOTS)],
    ))).select(F.lit("raw_matches").alias("source_table"), "*")
    refs_a = a.select(F.lit("raw_player_attributes").alias("source_table"), F.col("id").alias("source_id"),
                      F.lit("player_api_id").alias("column_name"), F.col("player_api_id").alias("ref"),
                      F.lit("player").alias("target"))
    refs = refs_m.unionByName(refs_a).where(F.col("ref").isNotNull())
    targets = _union_all([
        read_raw(spark, root, "raw_leagues").select(F.lit("league").alias("target"), F.col("id").alias("ref")),
        read_raw(spark, root, "raw_teams").select(F.lit("team").alias("target"), F.col("team_api_id").alias("ref")),
        read_raw(spark, root, "raw_players").select(F.lit("player").alias("target"), F.col("player_api_id").alias("ref")),
    ])
    missing = refs.select("target", "ref").distinct().join(targets, ["target", "ref"], "left_anti")
    out = refs.join(missing, ["target", "ref"], "left_semi")
    return out.select("source_table", "source_id", "column_name", F.col("ref").alias("missing_id")).distinct()


CANDIDATE_KEYS = (("raw_leagues", "country_id"), ("raw_teams", "team_api_id"), ("raw_players", "player_api_id"),
                  ("raw_matches", "id"), ("raw_matches", "match_api_id"), ("raw_player_attributes", "id"))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null candidate-key value held by more than one delivered row."""
    return _union_all([
        read_raw(spark, root, t).where(F.col(c).isNotNull()).groupBy(F.col(c).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "key_value", "row_count")
        for t, c in CANDIDATE_KEYS])


def work_rate_value_audit(spark: SparkSession, root: str) -> DataFrame:
    """Values of the two work-rate columns, with counts and an allowed-set flag."""
    a = read_raw(spark, root, "raw_player_attributes") \
        .select("id", "attacking_work_rate", "defensive_work_rate").distinct()
    long = a.select(F.inline(F.array(
        F.struct(F.lit("attacking_work_rate").alias("column_name"), F.col("attacking_work_rate").alias("value")),
        F.struct(F.lit("defensive_work_rate").alias("column_name"), F.col("defensive_work_rate").alias("value")))))
    out = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    return out.withColumn("valid", F.coalesce(F.col("value").isin(list(WORK_RATES)), F.lit(False)))


def lineup_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per league and season: matches, full lineups, goal records, complete rows."""
    raw = read_raw(spark, root, "raw_matches")
    full = F.lit(True)
    for c in (*HOME_SLOTS, *AWAY_SLOTS):
        full = full & F.col(c).isNotNull()
    complete = F.lit(True)
    for c in raw.columns:
        complete = complete & F.col(c).isNotNull()
    flagged = raw.select("id", "match_api_id", "league_id", "season", full.alias("_full"),
                         F.col("goal").isNotNull().alias("_goal"), complete.alias("_complete"))
    latest = latest_match_rows(flagged, ("league_id", "season", "_full", "_goal", "_complete"))
    out = latest.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if("_full").alias("full_lineups"),
        F.count_if("_goal").alias("with_goal_xml"), F.count_if("_complete").alias("complete"))
    return out.withColumn("full_share", F.col("full_lineups") / F.col("matches"))


def match_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` distinct raw match rows by id, for a look at the goal XML."""
    m = read_raw(spark, root, "raw_matches").select("id", "match_api_id", "season", "date", "goal")
    # The few smallest ids are found first, so only their goal documents are compared and sorted.
    first = m.select("id").distinct().orderBy("id").limit(n)
    return m.join(F.broadcast(first), "id", "left_semi").distinct().orderBy("id").limit(n)


def distinct_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Season values of the raw matches with their raw row counts."""
    return read_raw(spark, root, "raw_matches").groupBy("season").agg(F.count(F.lit(1)).alias("row_count"))


# ----------------------------------------------------------------- lineups

def season_home_lineups(spark: SparkSession, root: str, season: str = "2015/2016",
                        team: int | None = None) -> DataFrame:
    """Home starting elevens of one season's current complete matches."""
    m = select_current_matches(read_raw(spark, root, "raw_matches"), ("home_team_api_id", *HOME_SLOTS),
                               seasons=[season])
    if team is not None:
        m = m.where(F.col("home_team_api_id") == team)
    return m.select(F.col("match_api_id").alias("match_id"), F.col("home_team_api_id").alias("team_id"),
                    F.array(*HOME_SLOTS).alias("lineup"))


def teams_in_season(spark: SparkSession, root: str, season: str = "2015/2016") -> DataFrame:
    """Teams with at least one current complete home match in a season."""
    m = select_current_matches(read_raw(spark, root, "raw_matches"), ("home_team_api_id",), seasons=[season])
    return m.select(F.col("home_team_api_id").alias("team_id")).distinct()


def dated_lineups(spark: SparkSession, root: str) -> DataFrame:
    """One row per filled lineup slot of each match's latest row, with side and slot."""
    latest = latest_match_rows(read_raw(spark, root, "raw_matches"),
                               ("date", "home_team_api_id", "away_team_api_id", *HOME_SLOTS, *AWAY_SLOTS))
    slots = lineup_slots(latest, ("match_api_id", "date"))
    return slots.where(F.col("player_id").isNotNull()).select(
        F.col("match_api_id").alias("match_id"), F.col("date").alias("match_ts"), "side",
        F.col("slot").cast("int").alias("slot"), "team_id", "player_id")


# ----------------------------------------------------------------- reference SQL

def _null_profile_sql(table: str, columns: Sequence[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) - count(\"{c}\") AS null_count FROM {table}"
        for c in columns)


# Column lists of the raw tables as delivered (file order).
RAW_COLUMNS = {
    "raw_countries": ("id", "name"),
    "raw_leagues": ("id", "country_id", "name"),
    "raw_teams": ("id", "team_api_id", "team_fifa_api_id", "team_long_name", "team_short_name"),
    "raw_players": ("id", "player_api_id", "player_name", "player_fifa_api_id", "birthday", "height", "weight"),
    "raw_matches": ("id", "country_id", "league_id", "season", "stage", "date", "match_api_id",
                    "home_team_api_id", "away_team_api_id", "home_team_goal", "away_team_goal",
                    *HOME_SLOTS, *AWAY_SLOTS, "goal", "card"),
    "raw_player_attributes": ("id", "player_fifa_api_id", "player_api_id", "date", "overall_rating", "potential",
                              "preferred_foot", "attacking_work_rate", "defensive_work_rate", "sprint_speed",
                              "shot_power", "stamina", "finishing", "acceleration"),
}

RAW_NULL_PROFILE_SQL = "WITH c AS (" + " UNION ALL ".join(
    _null_profile_sql(t, cols) for t, cols in RAW_COLUMNS.items()) + """)
SELECT table_name, column_name, null_count,
       CAST(rank() OVER (PARTITION BY table_name ORDER BY null_count) AS INTEGER) AS null_rank
FROM c"""

KEY_NULL_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_count FROM {t}"
    for t, c in KEY_COLUMNS)

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i + 1} AS position, "
    f"CASE typeof(any_value(\"{c}\")) WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' "
    f"ELSE lower(typeof(any_value(\"{c}\"))) END AS data_type, "
    f"count(\"{c}\") AS non_null, count(*) AS row_count FROM {t}"
    for t, cols in RAW_COLUMNS.items() for i, c in enumerate(cols)
)

_NULLS_IN_ROW = " + ".join(f"(\"{c}\" IS NULL)::BIGINT" for c in RAW_COLUMNS["raw_player_attributes"])

NULL_CELLS_BY_YEAR_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(sum({_NULLS_IN_ROW}) AS BIGINT) AS null_cells, count(*) AS rows
FROM raw_player_attributes WHERE date IS NOT NULL GROUP BY 1"""

NULL_COUNTS_BY_YEAR_SQL = " UNION ALL ".join(
    f"SELECT CAST(year(date) AS INTEGER) AS year, '{c}' AS column_name, count(*) - count(\"{c}\") AS nulls "
    f"FROM raw_player_attributes WHERE date IS NOT NULL GROUP BY 1"
    for c in RAW_COLUMNS["raw_player_attributes"])

CLEANEST_SEASON_WINDOW_SQL = f"""
WITH y AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(sum({_NULLS_IN_ROW}) AS BIGINT) AS null_cells
           FROM raw_player_attributes WHERE date IS NOT NULL GROUP BY 1),
w AS (SELECT a.year AS first_year, a.year + 3 AS last_year, CAST(sum(b.null_cells) AS BIGINT) AS null_cells,
             count(*) AS n
      FROM y a JOIN y b ON b.year BETWEEN a.year AND a.year + 3 GROUP BY a.year)
SELECT first_year, CAST(last_year AS INTEGER) AS last_year, null_cells FROM w WHERE n = 4
ORDER BY null_cells, first_year DESC LIMIT 1"""

SNAPSHOT_DATE_COVERAGE_SQL = """
SELECT min(date) AS first_snapshot, max(date) AS last_snapshot, count(*) AS rows FROM raw_player_attributes"""

INCOMPLETE_ROW_QUARANTINE_SQL = " UNION ".join(
    f"SELECT '{t}' AS table_name, id AS row_id, "
    f"list_filter([{', '.join(f'CASE WHEN \"{c}\" IS NULL THEN {chr(39)}{c}{chr(39)} END' for c in cols)}], "
    f"lambda x: x IS NOT NULL) AS null_columns FROM {t} "
    f"WHERE {' OR '.join(f'{chr(34)}{c}{chr(34)} IS NULL' for c in cols)}"
    for t, cols in RAW_COLUMNS.items() if t in CLEANED_TABLES)

ORPHAN_REFERENCES_SQL = " UNION ".join(
    [f"SELECT 'raw_matches' AS source_table, id AS source_id, 'league_id' AS column_name, league_id AS missing_id "
     f"FROM raw_matches WHERE league_id IS NOT NULL AND league_id NOT IN (SELECT id FROM raw_leagues WHERE id IS NOT NULL)"]
    + [f"SELECT 'raw_matches', id, '{c}', {c} FROM raw_matches WHERE {c} IS NOT NULL "
       f"AND {c} NOT IN (SELECT team_api_id FROM raw_teams WHERE team_api_id IS NOT NULL)"
       for c in ("home_team_api_id", "away_team_api_id")]
    + [f"SELECT 'raw_matches', id, '{c}', {c} FROM raw_matches WHERE {c} IS NOT NULL "
       f"AND {c} NOT IN (SELECT player_api_id FROM raw_players WHERE player_api_id IS NOT NULL)"
       for c in (*HOME_SLOTS, *AWAY_SLOTS)]
    + ["SELECT 'raw_player_attributes', id, 'player_api_id', player_api_id FROM raw_player_attributes "
       "WHERE player_api_id IS NOT NULL "
       "AND player_api_id NOT IN (SELECT player_api_id FROM raw_players WHERE player_api_id IS NOT NULL)"])

DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS key_value, count(*) AS row_count "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in CANDIDATE_KEYS)

WORK_RATE_VALUE_AUDIT_SQL = """
WITH a AS (SELECT DISTINCT id, attacking_work_rate, defensive_work_rate FROM raw_player_attributes),
l AS (SELECT 'attacking_work_rate' AS column_name, attacking_work_rate AS value FROM a
      UNION ALL SELECT 'defensive_work_rate', defensive_work_rate FROM a)
SELECT column_name, value, count(*) AS row_count, coalesce(value IN ('low', 'medium', 'high'), false) AS valid
FROM l GROUP BY 1, 2"""

LINEUP_COMPLETENESS_SQL = "WITH " + LATEST_MATCH_ROWS_CTE + f"""
SELECT league_id, season, count(*) AS matches,
       CAST(count_if({' AND '.join(f'{c} IS NOT NULL' for c in (*HOME_SLOTS, *AWAY_SLOTS))}) AS BIGINT) AS full_lineups,
       CAST(count_if(goal IS NOT NULL) AS BIGINT) AS with_goal_xml,
       CAST(count_if({' AND '.join(f'"{c}" IS NOT NULL' for c in RAW_COLUMNS['raw_matches'])}) AS BIGINT) AS complete,
       CAST(count_if({' AND '.join(f'{c} IS NOT NULL' for c in (*HOME_SLOTS, *AWAY_SLOTS))}) AS BIGINT) / count(*) AS full_share
FROM latest_match_rows GROUP BY 1, 2"""

MATCH_PREVIEW_SQL = """
SELECT DISTINCT id, match_api_id, season, date, goal FROM raw_matches ORDER BY id LIMIT 5"""

DISTINCT_SEASONS_SQL = "SELECT season, count(*) AS row_count FROM raw_matches GROUP BY 1"

SEASON_HOME_LINEUPS_SQL = "WITH " + CURRENT_MATCHES_CTE + f"""
SELECT match_api_id AS match_id, home_team_api_id AS team_id, [{', '.join(HOME_SLOTS)}] AS lineup
FROM current_matches WHERE season = '2015/2016'"""

TEAMS_IN_SEASON_SQL = "WITH " + CURRENT_MATCHES_CTE + """
SELECT DISTINCT home_team_api_id AS team_id FROM current_matches WHERE season = '2015/2016'"""

DATED_LINEUPS_SQL = "WITH " + LATEST_MATCH_ROWS_CTE + f""",
s AS (SELECT match_api_id, date, 'home' AS side, home_team_api_id AS team_id,
             unnest([{', '.join(HOME_SLOTS)}]) AS player_id, unnest(range(1, 12)) AS slot FROM latest_match_rows
      UNION ALL
      SELECT match_api_id, date, 'away', away_team_api_id,
             unnest([{', '.join(AWAY_SLOTS)}]), unnest(range(1, 12)) FROM latest_match_rows)
SELECT match_api_id AS match_id, date AS match_ts, side, CAST(slot AS INTEGER) AS slot, team_id, player_id
FROM s WHERE player_id IS NOT NULL"""
