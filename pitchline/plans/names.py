"""Names that are probably one name in two spellings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.labels import name_key
from pitchline.operators.pairing import near_texts
from pitchline.sources.raw import read_raw

#: Kind of name, its table, and the columns of the name and of who bears it.
NAMES = (("player", "raw_players", "player_name", "player_api_id"), ("team", "raw_teams", "team_long_name", "team_api_id"))


def misspelt_names(spark: SparkSession, root: str) -> DataFrame:
    """Player names, and team names, that differ by one or two letters once case
    and spacing are ignored, with the ids that bear each."""
    named = reduce(DataFrame.unionByName, [read_raw(spark, root, table).select(
        F.lit(kind).alias("kind"), name_key(F.col(name)).alias("name"), F.col(key).alias("id")) for kind, table, name, key in NAMES])
    bearers = named.where("name IS NOT NULL").groupBy("kind", "name").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    side = lambda s: bearers.withColumnsRenamed({"name": s, "ids": f"ids_{s}"})
    return near_texts(bearers, ["kind"], "name").join(side("a"), ["kind", "a"]).join(side("b"), ["kind", "b"]).select(
        "kind", F.col("a").alias("name_a"), F.col("b").alias("name_b"), "distance", "ids_a", "ids_b")
