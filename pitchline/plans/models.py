"""Learned estimates: match results from the starting elevens' ratings, and a
player's next potential from the player's earlier snapshots.

Both use Spark ML, so features are built and models fitted and applied on the
cluster.  Features only use what is known before the predicted event: ratings
dated at or before kick-off, and snapshots dated before the forecast year.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.config import DRAW, HOME_LOSS, HOME_WIN
from pitchline.operators.cleaning import complete_snapshots, current_matches
from pitchline.plans.curated import match_from_current
from pitchline.plans.curated import MATCH_FACT_COLUMNS
from pitchline.plans.players import squad_rating_at_match
from pitchline.sources import fs
from pitchline.sources.raw import read_raw

LABELS = (HOME_WIN, DRAW, HOME_LOSS)
RESULT_SCHEMA = "match_id bigint, predicted string, p_home double, p_draw double, p_away double"
FORECAST_SCHEMA = "player_id bigint, target_ts timestamp_ntz, forecast double"


def _match_features(spark: SparkSession, root: str) -> DataFrame:
    m = match_from_current(current_matches(read_raw(spark, root, "raw_matches"), MATCH_FACT_COLUMNS))
    r = squad_rating_at_match(spark, root)
    home = r.where(F.col("side") == "home").select("match_id", F.col("avg_potential").alias("home_pot"),
                                                   F.col("rated_players").alias("home_rated"))
    away = r.where(F.col("side") == "away").select("match_id", F.col("avg_potential").alias("away_pot"),
                                                   F.col("rated_players").alias("away_rated"))
    f = m.select("match_id", "season", "result").join(home, "match_id").join(away, "match_id")
    # Declared as a three-valued label so the model always has three classes,
    # even when a training set lacks one of them.
    label = F.when(F.col("result") == HOME_WIN, 0.0).when(F.col("result") == DRAW, 1.0).otherwise(2.0) \
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": len(LABELS), "name": "label"}})
    # A side without any rated starter contributes 0 and sets the `unrated` flag.
    return f.select(
        "match_id", "season", label,
        F.coalesce(F.col("home_pot") - F.col("away_pot"), F.lit(0.0)).alias("pot_diff"),
        F.coalesce(F.col("home_pot"), F.lit(0.0)).alias("home_pot"),
        F.coalesce(F.col("away_pot"), F.lit(0.0)).alias("away_pot"),
        (F.col("home_pot").isNull() | F.col("away_pot").isNull()).cast("double").alias("unrated"),
        (F.col("home_rated") - F.col("away_rated")).cast("double").alias("rated_diff"))


def result_prediction_model(spark: SparkSession, root: str, last_training_season: str = "2013/2014") -> DataFrame:
    """Probabilities of home win, draw and away win for every match after the
    training seasons, from a multinomial logistic regression on ratings."""
    # Features feed several passes of the optimiser and the scoring; they are
    # written to the shared checkpoint folder once instead of being recomputed.
    fs.ensure_checkpoint_dir(spark)
    f = _match_features(spark, root).checkpoint()
    assembler = VectorAssembler(inputCols=["pot_diff", "home_pot", "away_pot", "unrated", "rated_diff"],
                                outputCol="features")
    train = assembler.transform(f.where(F.col("season") <= last_training_season))
    test = assembler.transform(f.where(F.col("season") > last_training_season))
    if train.isEmpty():
        return spark.createDataFrame([], RESULT_SCHEMA)
    model = LogisticRegression(family="multinomial", maxIter=100, regParam=0.001,
                               standardization=True).fit(train)
    p = vector_to_array(F.col("probability"))
    pred = model.transform(test)
    return pred.select(
        "match_id",
        F.element_at(F.array(*[F.lit(x) for x in LABELS]), F.col("prediction").cast("int") + 1).alias("predicted"),
        p[0].alias("p_home"), p[1].alias("p_draw"), p[2].alias("p_away"))


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    s = complete_snapshots(read_raw(spark, root, "raw_player_attributes"),
                           ("player_api_id", "date", "potential", "overall_rating"))
    return s.select(F.col("player_api_id").alias("player_id"), "id", "date", "potential", "overall_rating")


def _lagged(df: DataFrame, w: Window) -> DataFrame:
    return df.select(
        "player_id", "date", "potential", "overall_rating",
        F.lag("potential", 1).over(w).alias("prev_pot"),
        F.lag("overall_rating", 1).over(w).alias("prev_overall"),
        F.lag("potential", 2).over(w).alias("prev2_pot"),
        F.lag("date", 1).over(w).alias("prev_date"))


def _forecast_features(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        (F.col("prev_pot") - F.coalesce(F.col("prev2_pot"), F.col("prev_pot"))).cast("double").alias("trend"),
        (F.col("prev_pot") - F.col("prev_overall")).cast("double").alias("headroom"))


def potential_forecast(spark: SparkSession, root: str, target_year: int = 2016) -> DataFrame:
    """Forecast each player's potential at the latest snapshot of ``target_year``
    from snapshots dated before that year.

    The forecast is the last potential plus a predicted change.  The change is
    learned on consecutive snapshot pairs before ``target_year`` (windows per
    player and year, so no player's whole history lands in one task) by a
    Huber-loss linear regression on the recent trend of potential and the gap
    between potential and overall rating.
    """
    s = _snapshots(spark, root)
    start = F.make_timestamp_ntz(F.lit(target_year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    before = s.where(F.col("date") < start)
    w = Window.partitionBy("player_id", F.year("date")).orderBy("date", "id")
    pairs = _forecast_features(_lagged(before, w)).where(F.col("prev_pot").isNotNull())
    pairs = pairs.select("trend", "headroom", (F.col("potential") - F.col("prev_pot")).cast("double").alias("label"))
    assembler = VectorAssembler(inputCols=["trend", "headroom"], outputCol="features")

    target = s.where(F.year("date") == target_year)
    target = target.groupBy("player_id").agg(F.max_by(F.struct("date", "id"), F.struct("date", "id")).alias("t")) \
                   .select("player_id", F.col("t.date").alias("target_ts"))
    w_last = Window.partitionBy("player_id").orderBy(F.col("date").desc(), F.col("id").desc())
    last_two = before.withColumn("_rn", F.row_number().over(w_last)).where(F.col("_rn") <= 2)
    last = last_two.groupBy("player_id").agg(
        F.max_by(F.struct("potential", "overall_rating"), F.struct(F.lit(0) - F.col("_rn"))).alias("a"),
        F.min_by(F.col("potential"), F.struct(F.lit(0) - F.col("_rn"))).alias("older_pot"),
        F.count(F.lit(1)).alias("_n"))
    feats = last.select(
        "player_id", F.col("a.potential").alias("last_pot"),
        (F.col("a.potential") - F.when(F.col("_n") == 2, F.col("older_pot")).otherwise(F.col("a.potential")))
        .cast("double").alias("trend"),
        (F.col("a.potential") - F.col("a.overall_rating")).cast("double").alias("headroom"))
    scored = feats.join(target, "player_id", "inner")
    if pairs.isEmpty():  # no change to learn from: the last potential is the forecast
        scored = scored.withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(loss="huber", regParam=0.0, maxIter=50).fit(assembler.transform(pairs))
        scored = model.transform(assembler.transform(scored))
    return scored.select("player_id", "target_ts",
                         (F.col("last_pot") + F.col("prediction")).alias("forecast"))
