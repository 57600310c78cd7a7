"""Streams of raw match rows.

Raw match rows arrive as files in a folder and are read with Structured
Streaming.  Each micro-batch is merged into a match store
(:mod:`pitchline.plans.match_store`) by ``foreachBatch``: the newest complete
version of every match is kept, and league standings or weekly goals are
updated by signed deltas, so a correction retracts its old counts.

The store remembers the last micro-batch merged from each stream, so a restart
after a stop neither loses nor repeats rows, and a stream started anew from an
empty checkpoint folder merges into what is there.  Streaming progress lives in
the checkpoint folder given by the caller.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchline.functions.labels import week_start
from pitchline.operators.reshape import sides
from pitchline.plans.match_store import (
    DEFAULT_BUCKETS,
    Aggregate,
    merge_matches,
    read_stored_aggregate,
    read_stored_matches,
)
from pitchline.schemas import RAW_SCHEMAS


def raw_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of the raw rows of ``table`` delivered as Parquet files in ``source_dir``."""
    return (spark.readStream.schema(RAW_SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def run_available(stream: DataFrame, batch_fn: Callable[[DataFrame, tuple[str, int]], None], checkpoint: str) -> None:
    """Process every file available now in micro-batches, then stop.

    ``batch_fn`` gets the rows and their delivery: the stream's id, which lasts
    as long as its checkpoint folder, and the number of the micro-batch.
    """
    stream_id: Future[str] = Future()
    q = (stream.writeStream.foreachBatch(lambda df, epoch: batch_fn(df, (stream_id.result(), epoch)))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    stream_id.set_result(str(q.id))
    q.awaitTermination()


def _schema(*fields: tuple[str, str]) -> StructType:
    return StructType.fromJson({"type": "struct", "fields": [
        {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in fields]})


STANDINGS_SCHEMA = _schema(("league_id", "long"), ("season", "string"), ("team_id", "long"), ("played", "long"),
                           ("won", "long"), ("drawn", "long"), ("lost", "long"), ("goals_for", "long"),
                           ("goals_against", "long"))

WEEKLY_GOALS_SCHEMA = _schema(("league_id", "long"), ("week_start", "timestamp_ntz"), ("matches", "long"),
                              ("goals", "long"))


def _standings_rows(m: DataFrame) -> DataFrame:
    s = sides(m)
    return s.select("league_id", "season", "team_id", F.lit(1).cast("long").alias("played"),
                    F.col("won").cast("long").alias("won"), F.col("drawn").cast("long").alias("drawn"),
                    F.col("lost").cast("long").alias("lost"), F.col("goals_for").alias("goals_for"),
                    F.col("goals_against").alias("goals_against"))


def _weekly_rows(m: DataFrame) -> DataFrame:
    return m.select("league_id", week_start(F.col("match_ts")).alias("week_start"),
                    F.lit(1).cast("long").alias("matches"),
                    (F.col("home_goals") + F.col("away_goals")).alias("goals"))


STANDINGS = Aggregate(STANDINGS_SCHEMA, ("league_id", "season", "team_id"), "played", _standings_rows)
WEEKLY_GOALS = Aggregate(WEEKLY_GOALS_SCHEMA, ("league_id", "week_start"), "matches", _weekly_rows)


def maintain_matches(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str,
                     aggregates: dict[str, Aggregate] | None = None, files_per_batch: int = 1,
                     buckets: int = DEFAULT_BUCKETS) -> None:
    """Run the match stream over every file available now, maintaining the
    curated match table and ``aggregates`` in ``store_dir``."""

    def batch(df: DataFrame, delivery: tuple[str, int]) -> None:
        merge_matches(spark, store_dir, df, aggregates, buckets, delivery)

    run_available(raw_stream(spark, source_dir, "raw_matches", files_per_batch), batch, checkpoint)


def stored_matches(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_stored_matches(spark, store_dir)


def stored_aggregate(spark: SparkSession, store_dir: str, name: str, agg: Aggregate) -> DataFrame:
    return read_stored_aggregate(spark, store_dir, name, agg)


# Reference SQL: what the maintained aggregates equal once every row has arrived.
STREAM_WEEKLY_GOALS_SQL = """
WITH current_matches AS (
  SELECT * FROM raw_matches WHERE COLUMNS(*) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_api_id ORDER BY id DESC) = 1)
SELECT league_id, CAST(date_trunc('week', date) AS TIMESTAMP) AS week_start, count(*) AS matches,
       CAST(sum(home_team_goal + away_team_goal) AS BIGINT) AS goals
FROM current_matches GROUP BY 1, 2"""
