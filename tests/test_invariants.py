"""Invariants that hold for any input, and results that do not depend on how
the work is partitioned."""


from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchline.functions.fractions import fraction_order
from pitchline.operators.reshape import sides
from pitchline.plans import curated, players, quality, teams


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partition_count(spark, odd):
    queries = [teams.season_standings, players.player_transfers, teams.team_form_rolling,
               players.least_variable_players, players.squad_rating_at_match]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([rows(q(spark, odd)) for q in queries])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_standings_balance(spark, odd):
    s = teams.season_standings(spark, odd)
    assert s.where(F.col("played") != F.col("won") + F.col("drawn") + F.col("lost")).count() == 0
    m = curated.curated_match(spark, odd)
    total = m.agg(F.sum(F.col("home_goals") + F.col("away_goals"))).first()[0]
    assert s.agg(F.sum("goals_for")).first()[0] == total == s.agg(F.sum("goals_against")).first()[0]
    assert s.agg(F.sum("played")).first()[0] == 2 * m.count()
    assert sides(m).count() == 2 * m.count()


def test_wins_draws_and_matches_agree(spark, odd):
    counts = {r.result: r.match_count for r in teams.result_counts(spark, odd).collect()}
    assert sum(counts.values()) == curated.curated_match(spark, odd).count()
    s = teams.season_standings(spark, odd).agg(F.sum("won"), F.sum("drawn"), F.sum("lost")).first()
    assert s[0] == s[2] == counts["Ganado"] + counts["Perdido"]
    assert s[1] == 2 * counts["Empate"]


def test_full_lineups_give_22_rows(spark, odd):
    from pitchline.operators.cleaning import latest_match_rows
    from pitchline.schemas import AWAY_SLOTS, HOME_SLOTS
    from pitchline.sources.raw import read_raw

    latest = latest_match_rows(read_raw(spark, odd, "raw_matches"), (*HOME_SLOTS, *AWAY_SLOTS))
    full = latest.dropna(subset=[*HOME_SLOTS, *AWAY_SLOTS]).select(F.col("match_api_id").alias("match_id"))
    per_match = quality.dated_lineups(spark, odd).groupBy("match_id").count()
    assert per_match.where(F.col("count") > 22).count() == 0
    assert rows(per_match.where(F.col("count") == 22).select("match_id")) == rows(full)


def test_roster_equals_appearance_triples(spark, odd):
    roster = curated.curated_roster(spark, odd)
    triples = players.player_appearances(spark, odd).select("player_id", "team_id", "season")
    assert rows(roster) == rows(triples)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**15), st.integers(1, 10**15)), min_size=1, max_size=8))
def test_fractions_are_ordered_exactly(spark, pairs):
    pairs = [*pairs, *((3 * a, 3 * b) for a, b in pairs)]
    df = spark.createDataFrame([(i, str(a), str(b)) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    got = {r.i: [int(t) for t in r.f] for r in
           df.select("i", fraction_order(F.col("a").cast("decimal(38,0)"), F.col("b").cast("decimal(38,0)")).alias("f")).collect()}
    for i, (a, b) in enumerate(pairs):
        for j, (c, d) in enumerate(pairs):
            assert (got[i] < got[j], got[i] == got[j]) == (a * d < c * b, a * d == c * b)
