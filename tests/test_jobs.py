"""Jobs that write: reruns replace their output."""

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pitchline.plans import curated
from pitchline.plans.answers import load_delivery
from pitchline.sources import fs
from pitchline.sources.csv import write_csv
from pitchline.sources.raw import read_raw


def test_curated_build_rerun_replaces_output(spark, sf0001, tmp_path):
    out = str(tmp_path / "curated")
    first = {r.table_name: r.row_count for r in curated.build_curated_tables(spark, sf0001, out_dir=out).collect()}
    second = {r.table_name: r.row_count for r in curated.build_curated_tables(spark, sf0001, out_dir=out).collect()}
    assert first == second
    assert set(first) == {"team", "league", "match", "roster", "player", "player_attribute",
                          "league_match", "league_team"}
    assert first["match"] == curated.curated_match(spark, sf0001).count()
    store = curated.curated_store(spark, sf0001, out_dir=out)
    assert store["league_match"].count() == first["league_match"]


def test_league_store_holds_every_league(spark, sf0001, tmp_path):
    out = str(tmp_path / "by-league")
    curated.league_partitioned_matches(spark, sf0001, out_dir=out).count()
    back = spark.read.schema(curated.CURATED_SCHEMAS["match"]).parquet(out).select(*curated.MATCH_COLUMNS)
    whole = curated.curated_match(spark, sf0001)
    assert back.exceptAll(whole).count() == 0 and whole.exceptAll(back).count() == 0


def test_one_store_serves_all_leagues(spark, sf0001, tmp_path):
    out = str(tmp_path / "curated")
    leagues = [r.league_id for r in curated.curated_match(spark, sf0001).select("league_id").distinct().collect()][:3]
    for league in leagues + leagues[:1]:
        tables = curated.curated_store(spark, sf0001, league, out)
        assert tables["league_match"].count() == curated.league_slice_matches(spark, sf0001, league).count()
        assert tables["league_team"].count() == curated.league_slice_teams(spark, sf0001, league).count()
    written = [len(fs.list_dirs(spark, f"{out}/v={v:010d}")) for v in range(1, len(leagues) + 2)]
    assert written == [8, *[2] * (len(leagues) - 1), 0]


def test_a_file_with_one_row_a_line_is_split(spark, odd, tmp_path):
    for table in curated.CURATED_INPUTS:
        write_csv(read_raw(spark, odd, table).withColumns({c: F.lit(None).cast("string") for c in ("goal", "card") if table == "raw_matches"}).coalesce(1),
                  str(tmp_path / f"{table}.csv"))
    load_delivery(spark, str(tmp_path), str(tmp_path / "raw"), multiline=False)
    assert read_raw(spark, str(tmp_path / "raw"), "raw_players").count() == read_raw(spark, odd, "raw_players").count()
