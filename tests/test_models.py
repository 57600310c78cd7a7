"""Learned estimates judged on held-out data against simple baselines."""

import math

from pitchline.plans import models
from pitchline.plans.curated import CURATED_MATCH_SQL
from tests.oracle import duck

PROB = {"Ganado": "p_home", "Empate": "p_draw", "Perdido": "p_away"}


def test_result_model_beats_majority_and_prior(spark, sf001):
    pred = models.result_prediction_model(spark, sf001).toPandas().set_index("match_id")
    m = duck(sf001).execute(CURATED_MATCH_SQL).df().set_index("match_id")
    test, train = m[m.season > "2013/2014"], m[m.season <= "2013/2014"]
    assert sorted(pred.index) == sorted(test.index)
    assert ((pred.p_home + pred.p_draw + pred.p_away - 1).abs() < 1e-9).all()
    j = pred.join(test["result"])
    accuracy = (j.predicted == j.result).mean()
    assert accuracy >= test.result.value_counts(normalize=True).max()
    log_loss = -sum(math.log(r[PROB[r.result]]) for _, r in j.iterrows()) / len(j)
    prior = train.result.value_counts(normalize=True)
    assert log_loss < -sum(math.log(prior[r]) for r in test.result) / len(test)


def test_potential_forecast_beats_last_value(spark, sf001):
    f = models.potential_forecast(spark, sf001).toPandas().set_index("player_id")
    s = duck(sf001).execute(
        "SELECT player_api_id AS player_id, id, date, potential "
        "FROM (SELECT DISTINCT * FROM raw_player_attributes WHERE COLUMNS(*) IS NOT NULL)").df()
    s = s.sort_values(["date", "id"])
    target = s[s.date.dt.year == 2016].groupby("player_id").tail(1).set_index("player_id")
    last = s[s.date.dt.year < 2016].groupby("player_id").tail(1).set_index("player_id")
    players = sorted(set(target.index) & set(last.index))
    assert sorted(f.index) == players
    assert (f.loc[players, "target_ts"] == target.loc[players, "date"]).all()
    mae = (f.loc[players, "forecast"] - target.loc[players, "potential"]).abs().mean()
    baseline = (last.loc[players, "potential"] - target.loc[players, "potential"]).abs().mean()
    assert mae <= 1.05 * baseline
