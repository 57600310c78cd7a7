"""Golden values on the hand-built league in tests/fixture.py."""

from datetime import datetime

import pytest

from pitchline.config import SEASONS_AB, SEASONS_B
from pitchline.plans import curated, events, players, teams
from pitchline.sources.raw import read_raw
from tests.fixture import MATCHES, write_fixture


@pytest.fixture(scope="module")
def hand(tmp_path_factory):
    return write_fixture(str(tmp_path_factory.mktemp("hand")))


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_completeness_rule(spark, hand):
    assert curated.curated_match(spark, hand).count() == 8
    assert curated.curated_player_attribute(spark, hand).count() == 10
    assert sorted(r.team_id for r in curated.curated_team(spark, hand).collect()) == [1, 2, 3, 5, 6]


def test_results_and_roster(spark, hand):
    assert as_map(teams.result_counts(spark, hand), "result", "match_count") == \
        {"Ganado": 3, "Perdido": 3, "Empate": 2}
    assert curated.curated_roster(spark, hand).count() == 123


def test_wins_and_leaders(spark, hand):
    assert as_map(teams.total_wins(spark, hand, 10, SEASONS_B), "team_id", "wins") == {1: 2, 2: 2}
    assert as_map(teams.total_wins(spark, hand, 10, SEASONS_B, both_sides=False), "team_id", "wins") == \
        {1: 2, 2: 2, 3: 1, 4: 0}
    assert sorted(r.team_id for r in teams.most_wins(spark, hand, 10, SEASONS_B).collect()) == [1, 2]


def test_cohort(spark, hand):
    assert players.season_cohort(spark, hand, SEASONS_B, 3).count() == 21
    assert [r.player_id for r in players.season_cohort(spark, hand, SEASONS_B, 4).collect()] == [102]
    assert [r.player_id for r in players.season_cohort(spark, hand, SEASONS_AB, 3).collect()] == [102]


def test_variation_over_all_players(spark, hand):
    attrs = curated.build_player_attribute(read_raw(spark, hand, "raw_player_attributes"))
    v = as_map(players.variation_by_player(attrs), "player_id", "variation")
    assert set(v) == {101, 102, 104, 301}
    assert v[101] == pytest.approx(10.0) and v[102] == 0.0 and v[104] == 0.0
    assert v[301] == pytest.approx(2.828427, abs=1e-6)
    names = curated.build_player(read_raw(spark, hand, "raw_players"))
    most = players.named_extreme_variation(players.variation_by_player(attrs), names, "max")
    least = players.named_extreme_variation(players.variation_by_player(attrs), names, "min")
    assert [r.player_id for r in most.collect()] == [101]
    assert sorted(r.player_id for r in least.collect()) == [102, 104]


def test_potential_range_all_dates(spark, hand):
    r = as_map(players.potential_range(spark, hand, datetime(2000, 1, 1), datetime(2030, 1, 1)),
               "player_id", "potential_range")
    assert r == {101: 20, 102: 0, 103: 0, 104: 0, 301: 4}


def test_goals(spark, hand):
    assert as_map(teams.avg_season_goals(spark, hand, 10, SEASONS_B), "team_id", "avg_goals") == \
        {1: 5.0, 2: 2.0, 3: 3.0}
    loose = as_map(teams.avg_season_goals(spark, hand, 10, SEASONS_B, both_sides=False), "team_id", "avg_goals")
    assert loose[1] == 2.0 and loose[2] == 2.0 and loose[3] == pytest.approx(2.333333, abs=1e-6)
    assert as_map(teams.goals_by_team(spark, hand, 10, SEASONS_B), "team_id", "goals") == {1: 6, 2: 4, 3: 7}
    assert as_map(teams.goals_by_team(spark, hand, 10, SEASONS_B, both_sides=False), "team_id", "goals") == \
        {1: 6, 2: 4, 3: 7, 4: 2}


def test_attribute_scores(spark, hand):
    assert as_map(players.player_attribute_score(spark, hand), "player_id", "score") == \
        {101: 776.0, 102: 585.5, 103: 485.0, 104: 592.0, 301: 545.0}
    assert as_map(players.team_attribute_score(spark, hand, 10, SEASONS_B), "team_id", "score") == \
        {1: 7315.5, 3: 2996.5}
    assert as_map(players.team_attribute_score(spark, hand, 10, SEASONS_B, distinct_players=True),
                  "team_id", "score") == {1: 2438.5, 3: 1906.5}


def test_goal_xml_agrees_with_scores(spark, hand):
    assert events.goal_xml_score_check(spark, hand).count() == 0
    assert events.goal_events(spark, hand).count() == sum(m[5] + m[6] for m in MATCHES if m[0] != 8)
