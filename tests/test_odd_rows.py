"""Small made-up rows that exercise repeated rows, corrections, messy text and ties."""

from datetime import datetime

import pytest
from pyspark.sql import Row

from pitchline.functions.xml import as_long, event_array
from pitchline.operators.asof import latest_at_or_before
from pitchline.operators.cleaning import current_matches
from pitchline.operators.selection import rows_at_extreme_fraction
from pitchline.plans.curated import build_match, build_team, select_current_matches
from pitchline.plans.match_store import merge_matches, read_stored_matches
from pitchline.plans.players import variation_by_player
from pitchline.schemas import AWAY_SLOTS, HOME_SLOTS, RAW_SCHEMAS
from pitchline.sources import store
from pitchline.sources.csv import read_csv, same_rows, write_csv
from pyspark.sql import functions as F


def raw_match(mid, api, hg, ag, goal="<goals></goals>", league=1):
    row = {f.name: None for f in RAW_SCHEMAS["raw_matches"].fields}
    row.update(id=mid, country_id=league, league_id=league, season="2012/2013", stage=1,
               date=datetime(2012, 9, 1), match_api_id=api, home_team_api_id=1, away_team_api_id=2,
               home_team_goal=hg, away_team_goal=ag, goal=goal, card="<cards></cards>")
    for i, c in enumerate(HOME_SLOTS + AWAY_SLOTS):
        row[c] = 1000 + i
    return row


def matches_df(spark, rows):
    return spark.createDataFrame([Row(**r) for r in rows], RAW_SCHEMAS["raw_matches"])


def test_copies_and_corrections(spark):
    rows = [raw_match(1, 50, 1, 0), raw_match(1, 50, 1, 0),       # delivered twice
            raw_match(2, 60, None, None),                          # not played
            raw_match(3, 70, 0, 0), raw_match(9, 70, 1, 0),        # corrected later
            raw_match(4, 80, 2, 2), dict(raw_match(10, 80, 2, 3), goal=None)]  # incomplete correction
    got = {r.match_id: (r.home_goals, r.away_goals, r.result)
           for r in build_match(matches_df(spark, rows)).collect()}
    assert got == {50: (1, 0, "Ganado"), 70: (1, 0, "Ganado"), 80: (2, 2, "Empate")}
    narrowed = build_match(matches_df(spark, rows), required=["match_api_id", "date"])
    assert {r.match_id: r.result for r in narrowed.collect()}[60] is None


def test_upsert_keeps_the_newest_version(spark, tmp_path):
    base = str(tmp_path / "matches")
    merge_matches(spark, base, matches_df(spark, [raw_match(9, 70, 1, 0), raw_match(4, 80, 2, 2)]), buckets=4)
    merge_matches(spark, base, matches_df(spark, [raw_match(3, 70, 0, 0), raw_match(11, 90, 0, 1)]), buckets=4)
    merge_matches(spark, base, matches_df(spark, [raw_match(3, 70, 0, 0), raw_match(11, 90, 0, 1)]), buckets=4)
    got = {r.match_id: (r.home_goals, r.away_goals) for r in read_stored_matches(spark, base).collect()}
    assert got == {70: (1, 0), 80: (2, 2), 90: (0, 1)}


def test_xml_events_tolerate_layout_and_junk(spark):
    docs = [
        ("<goals>\n  <event><team>5</team><minute>7</minute><player>11</player><type>n</type></event>\n</goals>",),
        ("<goals><event><team>5</team><minute>x</minute><type>p</type><note>long, free text</note></event>"
         "<event><minute>90</minute><player>12</player><type>o</type></event></goals>",),
        ("<goals></goals>",),
        ("<goals><event><team>5</team>",),
    ]
    df = spark.createDataFrame(docs, "goal string")
    ev = df.select(F.posexplode(event_array(F.col("goal"), ("team", "minute", "player", "type"))))
    got = [(r.pos, r.col.team and int(r.col.team), r.col.type) for r in ev.collect()]
    assert sorted(got, key=str) == sorted([(0, 5, "n"), (0, 5, "p"), (1, None, "o")], key=str)
    vals = df.select(F.explode(event_array(F.col("goal"), ("minute",))).alias("e")) \
             .select(as_long(F.col("e.minute")).alias("m")).collect()
    assert sorted(r.m for r in vals if r.m is not None) == [7, 90] and sum(r.m is None for r in vals) == 1


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    rows = [(1, 'comma, and "quotes"', datetime(2020, 1, 2, 3, 4, 5, 678901), 1.5),
            (2, "line\nbreak and ünïcödé", None, None),
            (3, "  padded  ", datetime(2021, 1, 1), -0.25),
            (4, "", datetime(2021, 1, 1), 2.0),
            (5, None, datetime(2021, 1, 1), 3.0)]
    schema = "id bigint, name string, ts timestamp_ntz, x double"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    write_csv(df.select("x", "ts", "name", "id"), path)          # columns in another order
    back = read_csv(spark, path, df.schema)
    assert back.columns[:4] == df.columns
    assert same_rows(df, back).first().same_rows


def test_csv_rejects_a_bad_value(spark, tmp_path):
    path = str(tmp_path / "bad")
    spark.createDataFrame([("1",), ("one",)], "id string").write.option("header", "true").csv(path)
    with pytest.raises(Exception, match="cannot parse"):
        read_csv(spark, path, spark.createDataFrame([], "id bigint").schema).collect()


def test_uncommitted_version_is_invisible(spark, tmp_path):
    base = str(tmp_path / "store")
    store.commit(spark, base, 1, {"t": spark.createDataFrame([(1,)], "a bigint")})
    spark.createDataFrame([(2,)], "a bigint").write.parquet(f"{base}/v=0000000002/t")  # no marker
    assert store.latest_version(spark, base) == 1
    schema = spark.createDataFrame([], "a bigint").schema
    assert [r.a for r in store.read_table(spark, base, "t", schema).collect()] == [1]


def test_as_of_lookup_ties_and_year_boundaries(spark):
    snaps = spark.createDataFrame([
        (7, datetime(2011, 6, 1), 1, 60), (7, datetime(2012, 3, 1), 2, 70), (7, datetime(2012, 3, 1), 5, 72),
        (7, datetime(2012, 9, 1, 15), 3, 80), (8, datetime(2013, 1, 1), 4, 50)],
        "player_id bigint, ts timestamp_ntz, id bigint, potential bigint")
    events = spark.createDataFrame([
        (1, 7, datetime(2011, 1, 1)), (2, 7, datetime(2012, 1, 5)), (3, 7, datetime(2012, 3, 1)),
        (4, 7, datetime(2012, 9, 1, 15)), (5, 7, datetime(2014, 2, 2)), (6, 8, datetime(2012, 12, 31))],
        "k bigint, player_id bigint, ts timestamp_ntz")
    got = {r.k: r.potential for r in latest_at_or_before(events, snaps, ("potential",)).collect()}
    assert got == {1: None, 2: 60, 3: 72, 4: 80, 5: 80, 6: None}


def test_exact_variance_ties(spark):
    attrs = spark.createDataFrame(
        [(1, 70), (1, 80), (2, 75), (2, 85), (3, 60), (3, 70), (3, 80), (4, 50)],
        "player_id bigint, potential bigint")
    v = variation_by_player(attrs)
    assert sorted(r.player_id for r in rows_at_extreme_fraction(v, "_num", "_den", "min").collect()) == [1, 2]
    assert [r.player_id for r in rows_at_extreme_fraction(v, "_num", "_den", "max").collect()] == [3]


def test_current_matches_narrow_projection(spark):
    df = current_matches(matches_df(spark, [raw_match(1, 50, 1, 0)]), ("season",))
    assert df.columns == ["match_api_id", "id", "season"]


def test_replayed_batch_is_idempotent(spark, tmp_path):
    base = str(tmp_path / "replay")
    first = matches_df(spark, [raw_match(1, 10, 1, 0), raw_match(2, 20, 0, 0)])
    second = matches_df(spark, [raw_match(5, 10, 2, 0), raw_match(6, 30, 0, 3)])
    merge_matches(spark, base, first, buckets=4, delivery=("feed", 0))
    merge_matches(spark, base, second, buckets=4, delivery=("feed", 1))
    once = sorted(tuple(r) for r in read_stored_matches(spark, base).collect())
    merge_matches(spark, base, second, buckets=4, delivery=("feed", 1))   # the same micro-batch delivered again
    assert sorted(tuple(r) for r in read_stored_matches(spark, base).collect()) == once
    assert {r[0]: r[7] for r in once} == {10: 2, 20: 0, 30: 0}


def test_trailing_window_reaches_across_short_years(spark):
    from pitchline.operators.rolling import trailing_sums

    # Made-up history: key 1 has a year with a single match between busier years.
    dates = [datetime(2010, 3, d) for d in (1, 2, 3, 4, 5)] + [datetime(2011, 6, 1)] + \
            [datetime(2012, 1, d) for d in (1, 2, 3)] + [datetime(2015, 5, 5)]
    rows = [(1, i, ts, i % 2, i) for i, ts in enumerate(dates)] + [(2, 100, datetime(2011, 1, 1), 1, 7)]
    df = spark.createDataFrame(rows, "k bigint, mid bigint, ts timestamp_ntz, w bigint, g bigint")
    got = {r.mid: (r.n, r.ws, r.gs) for r in trailing_sums(df, "k", ("ts", "mid"), 5,
                                                            {"ws": "w", "gs": "g"}, "n").collect()}
    expected = {}
    for k in (1, 2):
        hist = sorted([r for r in rows if r[0] == k], key=lambda r: (r[2], r[1]))
        for i, r in enumerate(hist):
            win = hist[max(0, i - 4): i + 1]
            expected[r[1]] = (len(win), sum(x[3] for x in win), sum(x[4] for x in win))
    assert got == expected


def test_bucket_emptied_by_a_version_disappears(spark, tmp_path):
    base = str(tmp_path / "buckets")
    schema = spark.createDataFrame([], "k bigint").schema
    first = spark.createDataFrame([(1, 0), (2, 1)], "k bigint, bucket int")
    store.commit(spark, base, 1, {}, {"t": (first, [0, 1])})
    emptied = spark.createDataFrame([], "k bigint, bucket int")
    store.commit(spark, base, 2, {}, {"t": (emptied, [1])}, base_version=1)
    assert [r.k for r in store.read_table(spark, base, "t", schema).collect()] == [1]
    assert sorted(r.k for r in store.read_table(spark, base, "t", schema, version=1).collect()) == [1, 2]


def test_csv_null_tokens_are_opt_in(spark, tmp_path):
    from pitchline.sources.csv import NULL_TOKENS

    path = str(tmp_path / "tokens")
    # Made-up delivery that spells missing values as text.
    spark.createDataFrame([("1", "NA", "x"), ("N/A", "2", "NULL")], "a string, b string, c string") \
        .write.option("header", "true").csv(path)
    schema = spark.createDataFrame([], "a bigint, b bigint, c string").schema
    got = sorted((tuple(r) for r in read_csv(spark, path, schema, null_tokens=NULL_TOKENS).collect()), key=str)
    assert got == sorted([(1, None, "x"), (None, 2, None)], key=str)
    with pytest.raises(Exception, match="cannot parse"):
        read_csv(spark, path, schema).collect()


def test_csv_whole_numbers_with_zero_fraction(spark, tmp_path):
    path = str(tmp_path / "floats")
    # Made-up delivery where integer ids were written as floats.
    spark.createDataFrame([("101.0", "a"), ("7", "b"), (None, "c")], "id string, tag string") \
        .write.option("header", "true").csv(path)
    schema = spark.createDataFrame([], "id bigint, tag string").schema
    got = {r.tag: r.id for r in read_csv(spark, path, schema).collect()}
    assert got == {"a": 101, "b": 7, "c": None}
    bad = str(tmp_path / "fraction")
    spark.createDataFrame([("101.5",)], "id string").write.option("header", "true").csv(bad)
    with pytest.raises(Exception, match="cannot parse"):
        read_csv(spark, bad, spark.createDataFrame([], "id bigint").schema).collect()


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    from pitchline.sources import fs

    base = str(tmp_path / "touched")
    many = matches_df(spark, [raw_match(i, 100 + i, 1, 0) for i in range(1, 41)])
    merge_matches(spark, base, many, buckets=8)
    merge_matches(spark, base, matches_df(spark, [raw_match(99, 105, 2, 2)]), buckets=8)
    written = [n for n in fs.list_dirs(spark, f"{base}/v=0000000002/match") if n.startswith("bucket=")]
    assert len(written) == 1
    got = {r.match_id: r.home_goals for r in read_stored_matches(spark, base).collect()}
    assert len(got) == 40 and got[105] == 2


def test_correction_that_moves_a_match_counts_where_it_went(spark):
    # Made-up corrections: match 10 moves to the next season, match 20 to another
    # league, and match 30 has an incomplete later row, which moves nothing.
    rows = [raw_match(1, 10, 1, 0), dict(raw_match(5, 10, 1, 0), season="2013/2014"),
            raw_match(2, 20, 1, 0), raw_match(6, 20, 1, 0, league=2),
            raw_match(3, 30, 1, 0), dict(raw_match(7, 30, 1, 0, league=2), goal=None)]
    raw = matches_df(spark, rows)
    whole = current_matches(raw, ("league_id", "season"))
    for league in (None, 1, 2):
        for seasons in (None, ["2012/2013"], ["2013/2014"]):
            want = {r.id for r in whole.collect() if league in (None, r.league_id) and (not seasons or r.season in seasons)}
            got = select_current_matches(raw, ("league_id",), league, seasons)
            assert {r.id for r in got.collect()} == want


def test_team_delivered_twice_is_listed_once(spark):
    # Made-up team rows: the second delivery renames the team.
    teams = spark.createDataFrame([(1, 1, 11, "Old", "O"), (2, 1, 11, "New", "N"), (3, 2, 12, "Other", "T")],
                                  "id bigint, team_api_id bigint, team_fifa_api_id bigint, team_long_name string, team_short_name string")
    got = build_team(teams, matches_df(spark, [raw_match(1, 10, 1, 0)])).collect()
    assert sorted(r.team_name for r in got) == ["New", "Other"]


def test_csv_dates_need_no_time_and_ignore_the_session_zone(spark, tmp_path):
    path = str(tmp_path / "dates")
    # The second time does not exist on New York's clocks.
    spark.createDataFrame([("1", "2016-02-18"), ("2", "2015-03-08 02:30:00")], "id string, at string") \
        .write.option("header", "true").csv(path)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for df in (read_csv(spark, path, spark.createDataFrame([], "id bigint, at timestamp_ntz").schema),
                   read_csv(spark, path, timestamp_columns=("at",))):
            assert {int(r.id): r.at for r in df.collect()} == {1: datetime(2016, 2, 18), 2: datetime(2015, 3, 8, 2, 30)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_extreme_of_very_large_fractions(spark):
    df = spark.createDataFrame([(1, "9" * 27, "7" * 23), (2, "9" * 26 + "8", "7" * 23)], "k int, n string, d string") \
              .selectExpr("k", "CAST(n AS decimal(38,0)) AS n", "CAST(d AS decimal(38,0)) AS d")
    assert [r.k for r in rows_at_extreme_fraction(df, "n", "d", "max").collect()] == [1]
    assert [r.k for r in rows_at_extreme_fraction(df, "n", "d", "min").collect()] == [2]
