"""Physical-plan properties that matter at scale."""

import pytest

from pitchline.plans import curated, events, network, players, quality, sketches, teams
from pitchline.sources import csv, raw
from tests.test_oracles import CASES


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NO_SIDE_EFFECTS = [c for c in CASES if c[1] not in (
    "build_curated_tables", "league_partitioned_matches", "incomplete_row_quarantine", "most_wins")]


@pytest.mark.parametrize("mod,name,sql", NO_SIDE_EFFECTS, ids=[c[1] for c in NO_SIDE_EFFECTS])
def test_no_python_udf_or_cartesian_join(spark, sf001, mod, name, sql):
    plan = plan_of(getattr(mod, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_current_version_is_limited_before_the_shuffle(spark, sf001):
    plan = plan_of(curated.curated_match(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_event_parsing_reads_only_needed_columns(spark, sf001):
    df = events.card_events(spark, sf001)
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
            if "FileScan parquet" in line][0]
    assert "card" in scan and "goal," not in scan and "home_player_1" not in scan


def test_score_check_parses_each_document_once(spark, sf001):
    plan = plan_of(events.goal_xml_score_check(spark, sf001))
    assert plan.count("from_xml") == 1


def test_league_store_read_prunes_partitions(spark, sf001):
    df = curated.league_partitioned_matches(spark, sf001)
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(league_id" in plan and "= 3001" in plan


def test_heavy_player_aggregates_are_partial(spark, sf001):
    for df in (players.player_attribute_score(spark, sf001), sketches.approx_heavy_players(spark, sf001),
               quality.null_cells_by_year(spark, sf001)):
        assert "partial_" in plan_of(df)


def _global_windows(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Window [" in line and "], [], [" in line]


def test_extremes_use_a_scalar_subquery_not_a_global_window(spark, sf001):
    for df in (teams.most_wins(spark, sf001), players.least_variable_players(spark, sf001),
               players.most_variable_players(spark, sf001)):
        plan = plan_of(df)
        assert "Subquery" in plan
        assert not _global_windows(plan)


def test_league_and_season_filters_reach_the_scan(spark, sf001):
    plan = plan_of(teams.total_wins(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(league_id,3001)" in scan and "In(season" in scan


def test_colley_steps_broadcast_nothing(spark, sf001, monkeypatch):
    plans, written = [], network.fs.written
    monkeypatch.setattr(network.fs, "written", lambda df, job: plans.append(plan_of(df)) or written(df, job))
    network.colley_ratings(spark, sf001)
    assert len(plans) > 3 and not any("Broadcast" in p for p in plans)


def test_numbers_with_a_point_skip_the_cast_that_fails(spark, tmp_path):
    (tmp_path / "t.csv").write_text("n\n101.0\n12.\n1e3\n 7 \n-5\n")
    df = csv.read_csv(spark, f"{tmp_path}/t.csv", spark.createDataFrame([], "n bigint").schema)
    assert [r.n for r in df.collect()] == [101, 12, 1000, 7, -5]
    assert "NOT Contains(" in plan_of(df)


def test_rows_are_compared_in_one_pass(spark):
    rows = [(1, "a", "b" * 90), (1, "a", "b" * 90), (2, None, ""), (3, "1:a", "")]
    same = lambda a, b: csv.same_rows(*[spark.createDataFrame(r, "n int, s string, t string") for r in (a, b)])
    assert plan_of(same(rows, rows)).count("Exchange hashpartitioning") == 1
    assert same(rows, rows[::-1]).first().same_rows
    for other in (rows[1:], [*rows, rows[2]], [*rows[:3], (3, "1", ":a")], [*rows[:2], (2, "", None), rows[3]], [(1, "a", "b" * 89 + "c"), *rows[1:]]):
        assert not same(rows, other).first().same_rows


def test_a_range_of_rows_reads_only_its_files(spark, tmp_path):
    for i in range(4):
        spark.createDataFrame([(10 * i + k, f"c{k}") for k in range(5)], "id bigint, name string").coalesce(1) \
             .write.mode("append").parquet(f"{tmp_path}/raw_countries.parquet")
    files = raw.raw_files(spark, str(tmp_path), "raw_countries")
    assert [n for _, n in files] == [5] * 4
    parts = [raw.read_raw_range(spark, str(tmp_path), "raw_countries", files, i, i + 7) for i in (0, 7, 14)]
    assert [p.count() for p in parts] == [7, 7, 6] and [len(p.inputFiles()) for p in parts] == [2, 2, 2]
    assert sorted(r.id for p in parts for r in p.collect()) == [10 * i + k for i in range(4) for k in range(5)]
    assert raw.read_raw_range(spark, str(tmp_path), "raw_countries", files, 20, 27).count() == 0
