"""Shared steps of the corpus operators: reading, materialising, removing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.sources import fs

#: Most ids sent to every executor when rows are removed; longer lists are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One Parquet table of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    later steps, and tasks repeated after a lost executor, read it back."""
    fs.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def kept_documents(docs: DataFrame, decisions: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id has a true ``kept`` in ``decisions``.

    ``decisions`` has one row per document.  An id delivered in several equal
    rows comes out once.  Documents without an id cannot be named by a
    decision and stay.
    """
    odd = decisions.groupBy(key).agg(F.max("kept").alias("kept"), F.count("*").alias("n")) \
                   .where(F.col(key).isNotNull() & (~F.col("kept") | (F.col("n") > 1)))
    odd = materialised(odd.select(key, "kept"))
    repeated = odd.where("kept").select(key)
    small = odd.count() <= BROADCAST_IDS
    ids, again = (F.broadcast(odd.select(key)), F.broadcast(repeated)) if small else (odd.select(key), repeated)
    out = docs.join(ids, key, "left_anti")
    if repeated.isEmpty():
        return out
    return out.unionByName(docs.join(again, key, "left_semi").distinct())
