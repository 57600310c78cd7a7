"""Every query equals its reference SQL (run by DuckDB) on the sf0.01 tables and
on the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from pitchline.plans import curated, events, lineups, players, quality, squads, teams
from tests.oracle import assert_same

CASES = [
    (mod, name, f"{name.upper()}_SQL")
    for mod, names in [
        (curated, ["curated_match", "curated_team", "curated_league", "curated_roster", "curated_player",
                   "curated_player_attribute", "league_slice_matches", "league_slice_teams",
                   "league_partitioned_matches", "build_curated_tables"]),
        (teams, ["home_wins", "away_wins", "total_wins", "most_wins", "home_away_winner_sets_equal",
                 "winning_team_players", "goals_by_team_season", "avg_season_goals", "goals_by_team",
                 "season_standings", "home_advantage", "league_season_summary", "result_counts",
                 "head_to_head", "team_form_rolling", "teams_in_two_leagues"]),
        (players, ["player_attribute_score", "team_attribute_score", "goals_vs_attributes",
                   "goals_attribute_fit", "season_cohort", "cohort_history", "potential_variation",
                   "most_variable_players", "least_variable_players", "potential_range",
                   "latest_player_attributes", "player_attribute_trend", "squad_rating_at_match",
                   "player_appearances", "player_transfers", "namesake_players"]),
        (squads, ["teammates", "alike_squads", "core_trios"]),
        (lineups, ["player_impact", "lineup_changes", "squad_age_at_match"]),
        (events, ["goal_events", "card_events", "top_scorers", "goal_minute_distribution",
                  "goal_xml_score_check", "team_discipline", "card_minute_distribution", "comeback_wins"]),
        (quality, ["raw_null_profile", "key_null_audit", "table_profile", "null_cells_by_year",
                   "null_counts_by_year", "cleanest_season_window", "snapshot_date_coverage",
                   "incomplete_row_quarantine", "orphan_references", "duplicate_key_report",
                   "work_rate_value_audit", "lineup_completeness", "match_preview", "distinct_seasons",
                   "season_home_lineups", "teams_in_season", "dated_lineups"]),
    ]
    for name in names
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, tables, mod, name, sql):
    root = request.getfixturevalue(tables)
    assert_same(getattr(mod, name)(spark, root), getattr(mod, sql), root)
