"""Pairs of alike rows against a comparison of every two, on rows made up for the tests."""

import itertools
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from pitchline.operators import pairing
from pitchline.plans import breaks, names, rest


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_near_texts(spark):
    r = random.Random(5)
    texts = {"", "a", "ab", "é", "🎈b", "bé"}
    for n in [2, 3, 5, 9, *range(pairing.SHORT - 1, pairing.SHORT + 5), 60, 200]:
        for _ in range(3):
            base = "".join(r.choice("abé ") for _ in range(n))
            for changes in (0, 1, 2, 2, 3):
                t = list(base)
                for _ in range(changes):
                    at = r.randrange(len(t))
                    t[at:at + r.randrange(2)] = r.choice(["", "x", "é"])
                texts.add("".join(t))
    rows = [(k, t) for k in (1, 2) for t in sorted(texts) if k == 1 or len(t) % 2] + [(1, "ab")]
    got = sorted(tuple(x) for x in pairing.near_texts(spark.createDataFrame(rows, "k int, t string"), ["k"], "t").collect())
    want = sorted((k, a, b, d) for (k, a), (j, b) in itertools.combinations(sorted(set(rows)), 2)
                  if k == j and abs(len(a) - len(b)) < 3 and (d := _distance(a, b)) < 3)
    assert got == want and {len(a) > pairing.SHORT for _, a, _, _ in want} == {True, False}


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_similar_sets(spark, threshold):
    r = random.Random(8)
    base = [r.sample(range(60), r.randrange(1, 12)) for _ in range(25)]
    sets = {i: set(b) ^ set(r.sample(range(60), k)) or {1} for i, (b, k) in enumerate(itertools.product(base, range(4)))}
    df = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "name int, members array<int>")
    got = {(x.a, x.b, x.shared, x.similarity) for x in pairing.similar_sets(df, "name", "members", threshold).collect()}
    assert got == {(a, b, len(x & y), len(x & y) / len(x | y)) for (a, x), (b, y) in itertools.combinations(sets.items(), 2)
                   if len(x & y) / len(x | y) >= threshold}


def test_overlapping_spans(spark):
    r = random.Random(2)
    start = [date(1969, 6, 1) + timedelta(r.randrange(900)) for _ in range(60)]
    rows = [(i % 2, i % 17, d, d + timedelta(r.choice([0, 1, 40, 800]))) for i, d in enumerate(start)]
    df = spark.createDataFrame(rows, "team int, who int, first date, last date")
    got = sorted(tuple(x) for x in pairing.overlapping_spans(df, ["team"], "who", "first", "last", width=30).collect())
    assert got == sorted((t, a, b, max(f, g), min(x, y)) for (t, a, f, x), (u, b, g, y) in itertools.product(rows, rows)
                         if t == u and a < b and max(f, g) <= min(x, y))


def test_misspelt_names(spark, odd):
    rows = names.misspelt_names(spark, odd).collect()
    assert len({(r.kind, r.name_a, r.name_b) for r in rows}) == len(rows)
    assert all(r.name_a < r.name_b and _distance(r.name_a, r.name_b) == r.distance <= 2 and r.ids_a == sorted(set(r.ids_a)) for r in rows)
    keys = {k: set() for k in ("player", "team")}
    for kind, table, column, _ in names.NAMES:
        keys[kind] = {" ".join(x[0].split()).lower() for x in spark.read.parquet(f"{odd}/{table}.parquet").select(column).distinct().collect() if x[0] is not None}
    near = {(k, a, b) for k, ns in keys.items() for a, b in itertools.combinations(sorted(ns), 2) if abs(len(a) - len(b)) < 3 and _distance(a, b) < 3}
    assert {(r.kind, r.name_a, r.name_b) for r in rows} == near


def test_best_stretches():
    def cost(n, c, cuts):
        return sum(c[a:b].sum() - c[a:b].sum() ** 2 / n[a:b].sum() + np.log(n.sum()) / 2 for a, b in cuts)

    r = np.random.default_rng(4)
    for _ in range(30):
        n = r.integers(1, 40, 8)
        c = r.binomial(n, np.repeat(r.random(4), 2))
        borders = [[0, *x, 8] for k in range(8) for x in itertools.combinations(range(1, 8), k)]
        found = breaks.best_stretches(n, c)
        assert found[0][0] == 0 and found[-1][1] == 8 and all(a[1] == b[0] for a, b in zip(found, found[1:]))
        assert np.isclose(cost(n, c, found), min(cost(n, c, list(zip(b, b[1:]))) for b in borders))
    assert breaks.best_stretches(np.array([5, 6, 7]), np.array([5, 6, 7])) == [(0, 3)]


def test_quality_breaks_hold_all_matches(spark, odd):
    rows = sorted(breaks.data_quality_breaks(spark, odd).collect())
    newest = spark.read.parquet(f"{odd}/raw_matches.parquet").groupBy("match_api_id").count().count()
    assert sum(r.matches for r in rows) == newest and all(0 <= r.complete_share <= 1 for r in rows)
    assert all(a.last_month < b.first_month for a, b in zip(rows, rows[1:]) if a.league_id == b.league_id)


def test_exactly_enough_rest_ends_a_run(spark):
    hours = [0, 71, 143, 150, 222]  # the third match comes 72 hours after the second
    rows = [(i, datetime(2015, 1, 1) + timedelta(hours=h), 1, 2, "Ganado", 1, 0) for i, h in enumerate(hours)]
    match = spark.createDataFrame(rows, "match_id long, match_ts timestamp_ntz, home_team_id long, away_team_id long, result string, home_goals long, away_goals long") \
                 .selectExpr("*", "'s' AS season", "1 AS league_id")
    assert sorted((r.team_id, r.matches, r.wins) for r in rest.short_rest_runs(match).collect()) == [(1, 2, 2), (1, 2, 2), (2, 2, 0), (2, 2, 0)]
