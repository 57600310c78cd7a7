"""Every query accepts empty raw tables: profiles still list every column,
one-row summaries still give their row, and everything else is empty."""

import pytest

from pitchline.plans import models, network, ratings, sketches
from pitchline.schemas import RAW_SCHEMAS
from tests.test_oracles import CASES

SUMMARIES = {"home_away_winner_sets_equal": 1, "goals_attribute_fit": 1, "raw_null_profile": 66,
             "key_null_audit": 4, "table_profile": 66, "snapshot_date_coverage": 1, "build_curated_tables": 8}
OTHERS = [(m, n) for m, names in [
    (sketches, ["approx_distinct_players_by_season", "approx_potential_quantiles", "approx_heavy_players"]),
    (network, ["transfer_components", "colley_ratings"]), (ratings, ["elo_ratings"]),
    (models, ["result_prediction_model", "potential_forecast"])] for n in names]
ALL = [(m, n) for m, n, _ in CASES] + OTHERS


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("mod,name", ALL, ids=[n for _, n in ALL])
def test_query_on_empty_tables(spark, empty, mod, name):
    df = getattr(mod, name)(spark, empty)
    expected = SUMMARIES.get(name, 0)
    if name == "build_curated_tables":
        assert all(r.row_count == 0 for r in df.collect())
    assert df.count() == expected
