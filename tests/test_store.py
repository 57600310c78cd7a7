"""The match store stays whole through cut-short writes, replays, restarts and
changed settings; streams feed it file by file.  All rows are made up."""

import os

import pytest

from pitchline.plans.match_store import merge_matches, read_stored_matches
from pitchline.sources import store
from pitchline.streaming import attributes, events, matches
from pitchline.schemas import RAW_SCHEMAS
from tests.test_odd_rows import matches_df, raw_match


def goals_of(spark, base):
    return {r.match_id: (r.home_goals, r.away_goals) for r in read_stored_matches(spark, base).collect()}


def test_marker_cut_short_leaves_the_old_version(spark, tmp_path):
    base = str(tmp_path / "s")
    merge_matches(spark, base, matches_df(spark, [raw_match(1, 10, 1, 0)]))
    os.makedirs(f"{base}/v=0000000002")
    open(f"{base}/v=0000000002/{store.MARKER}", "w").close()
    assert goals_of(spark, base) == {10: (1, 0)}
    merge_matches(spark, base, matches_df(spark, [raw_match(2, 20, 0, 3)]))
    assert goals_of(spark, base) == {10: (1, 0), 20: (0, 3)}


def test_committed_version_is_never_rewritten(spark, tmp_path):
    base = str(tmp_path / "s")
    one = spark.createDataFrame([(1,)], "a bigint")
    store.commit(spark, base, 1, {"t": one})
    with pytest.raises(ValueError, match="already committed"):
        store.commit(spark, base, 1, {"t": one.limit(0)})
    assert store.read_table(spark, base, "t", one.schema).count() == 1


def test_bucket_count_is_fixed_by_the_first_merge(spark, tmp_path):
    base = str(tmp_path / "s")
    merge_matches(spark, base, matches_df(spark, [raw_match(i, 100 + i, 1, 0) for i in range(1, 41)]), buckets=4)
    merge_matches(spark, base, matches_df(spark, [raw_match(50 + i, 100 + i, 2, 0) for i in range(1, 41)]), buckets=8)
    rows = read_stored_matches(spark, base).collect()
    assert len(rows) == 40 and {r.home_goals for r in rows} == {2}


def test_large_bucket_is_written_by_several_tasks(spark, tmp_path):
    base = str(tmp_path / "s")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    try:
        many = spark.range(0, 50000, 1, 8).selectExpr("id", "0 AS bucket")
        store.commit(spark, base, 1, {}, {"t": (store.spread(many), [0])})
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = [f for f in os.listdir(f"{base}/v=0000000001/t/bucket=0") if f.endswith(".parquet")]
    assert len(files) > 1


def test_stream_stopped_mid_batch_resumes_whole(spark, tmp_path, monkeypatch):
    source, base, progress = (str(tmp_path / n) for n in ("in", "store", "progress"))
    aggs = {"standings": matches.STANDINGS}
    matches_df(spark, [raw_match(1, 10, 1, 0)]).coalesce(1).write.mode("append").parquet(source)
    matches.maintain_matches(spark, source, base, progress, aggs)
    matches_df(spark, [raw_match(2, 20, 0, 3), raw_match(3, 10, 2, 2)]).coalesce(1).write.mode("append").parquet(source)

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as m:
        m.setattr(store.fs, "write_text", stop)
        with pytest.raises(Exception, match="stopped before the commit"):
            matches.maintain_matches(spark, source, base, progress, aggs)
    assert goals_of(spark, base) == {10: (1, 0)}
    matches.maintain_matches(spark, source, base, progress, aggs)
    assert goals_of(spark, base) == {10: (2, 2), 20: (0, 3)}
    # A second stream with its own progress folder adds to what is stored.
    other = str(tmp_path / "other")
    matches_df(spark, [raw_match(9, 30, 1, 1)]).coalesce(1).write.parquet(other)
    matches.maintain_matches(spark, other, base, str(tmp_path / "progress2"), aggs)
    assert goals_of(spark, base) == {10: (2, 2), 20: (0, 3), 30: (1, 1)}
    table = {r.team_id: (r.played, r.won, r.drawn, r.lost) for r in
             matches.stored_aggregate(spark, base, "standings", matches.STANDINGS).collect()}
    assert table == {1: (3, 0, 2, 1), 2: (3, 1, 2, 0)}


def test_goal_and_snapshot_streams_keep_the_latest(spark, tmp_path):
    source, base = str(tmp_path / "in"), str(tmp_path / "goals")
    goal = "<goals><event><team>1</team><minute>{}</minute><player>7</player><type>n</type></event></goals>"
    for mid, minute in ((5, 30), (3, 12)):  # the older row arrives last
        matches_df(spark, [raw_match(mid, 10, 1, 0, goal.format(minute))]).coalesce(1).write.mode("append").parquet(source)
    events.maintain_goal_events(spark, source, base, str(tmp_path / "p1"))
    assert [r.minute for r in events.stored_goal_events(spark, base).collect()] == [30]

    schema = RAW_SCHEMAS["raw_player_attributes"]
    source, base = str(tmp_path / "snapshots"), str(tmp_path / "latest")
    for day, potential in ((20, 80), (10, 70)):
        filled = {"string": "'x'", "timestamp_ntz": f"timestamp_ntz'2015-01-{day} 00:00:00'"}
        row = [f"CAST({filled.get(f.dataType.simpleString(), potential)} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
        spark.range(1).selectExpr(*row).withColumn("player_api_id", matches.F.lit(7).cast("long")) \
             .write.mode("append").parquet(source)
    attributes.maintain_latest_attributes(spark, source, base, str(tmp_path / "p2"))
    assert [(r.player_id, r.potential) for r in attributes.stored_latest_attributes(spark, base).collect()] == [(7, 80)]
