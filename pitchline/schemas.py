"""Declared schemas of the raw tables and the curated tables.

Raw tables are read with these types, matched by column name.  Columns a file
carries beyond the declared ones are kept, because the completeness rule (a
row with a null anywhere is dropped) looks at every column.
"""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

L, S, D, T = LongType(), StringType(), DoubleType(), TimestampNTZType()


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


LINEUP_SLOTS = tuple(range(1, 12))
HOME_SLOTS = tuple(f"home_player_{i}" for i in LINEUP_SLOTS)
AWAY_SLOTS = tuple(f"away_player_{i}" for i in LINEUP_SLOTS)

RAW_SCHEMAS = {
    "raw_countries": _schema(("id", L), ("name", S)),
    "raw_leagues": _schema(("id", L), ("country_id", L), ("name", S)),
    "raw_teams": _schema(
        ("id", L),
        ("team_api_id", L),
        ("team_fifa_api_id", L),
        ("team_long_name", S),
        ("team_short_name", S),
    ),
    "raw_players": _schema(
        ("id", L),
        ("player_api_id", L),
        ("player_name", S),
        ("player_fifa_api_id", L),
        ("birthday", T),
        ("height", D),
        ("weight", D),
    ),
    "raw_matches": _schema(
        ("id", L),
        ("country_id", L),
        ("league_id", L),
        ("season", S),
        ("stage", L),
        ("date", T),
        ("match_api_id", L),
        ("home_team_api_id", L),
        ("away_team_api_id", L),
        ("home_team_goal", L),
        ("away_team_goal", L),
        *((c, L) for c in HOME_SLOTS),
        *((c, L) for c in AWAY_SLOTS),
        ("goal", S),
        ("card", S),
    ),
    "raw_player_attributes": _schema(
        ("id", L),
        ("player_fifa_api_id", L),
        ("player_api_id", L),
        ("date", T),
        ("overall_rating", L),
        ("potential", L),
        ("preferred_foot", S),
        ("attacking_work_rate", S),
        ("defensive_work_rate", S),
        ("sprint_speed", L),
        ("shot_power", L),
        ("stamina", L),
        ("finishing", L),
        ("acceleration", L),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

CURATED_SCHEMAS = {
    "team": _schema(("team_id", L), ("league_id", L), ("team_name", S)),
    "league": _schema(("league_id", L), ("league_name", S)),
    "match": _schema(
        ("match_id", L),
        ("match_ts", T),
        ("season", S),
        ("home_team_id", L),
        ("away_team_id", L),
        ("result", S),
        ("league_id", L),
        ("home_goals", L),
        ("away_goals", L),
    ),
    "roster": _schema(("player_id", L), ("team_id", L), ("season", S)),
    "player": _schema(("player_id", L), ("player_name", S), ("height", D), ("weight", D)),
    "player_attribute": _schema(
        ("player_id", L), ("potential", L), ("sprint_speed", L), ("snapshot_ts", T)
    ),
}

MATCH_COLUMNS = tuple(CURATED_SCHEMAS["match"].fieldNames())
