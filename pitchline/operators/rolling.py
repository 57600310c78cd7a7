"""Trailing windows over each key's history, split by calendar year.

A window over a key's whole history puts all of that key's rows in one task.
Here the rows are windowed per (key, year) instead.  The first rows of a year
need up to ``size - 1`` rows from before it; those come from a small table of
the last ``size - 1`` rows of every (key, year) (a group limit, reduced before
the shuffle), in which the rows just before a year's first entry are exactly
the ones needed.  That table has at most ``size - 1`` rows per key and year,
so its own per-key window stays small however long the history is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trailing_sums(df: DataFrame, key: str, order: Sequence[str], size: int,
                  sums: dict[str, str], count_name: str) -> DataFrame:
    """For every row: the number of rows in the window of this row and up to
    ``size - 1`` rows before it (by ``order``, first column a timestamp), and
    the sums of ``sums`` (output name -> input column) over that window."""
    cols = list(dict.fromkeys([key, *order, *sums.values()]))
    d = df.withColumn("_y", F.year(F.col(order[0])))
    before = size - 1
    asc = [F.col(c) for c in order]
    desc = [F.col(c).desc() for c in order]
    tail = d.withColumn("_rd", F.row_number().over(Window.partitionBy(key, "_y").orderBy(*desc))) \
            .where(F.col("_rd") <= before)
    prev = tail.withColumn("_prev", F.collect_list(F.struct(*[F.col(c) for c in cols])).over(
        Window.partitionBy(key).orderBy(*asc).rowsBetween(-before, -1)))
    first = prev.withColumn("_ra", F.row_number().over(Window.partitionBy(key, "_y").orderBy(*asc))) \
                .where(F.col("_ra") == 1)
    carry = first.select("_y", F.explode("_prev").alias("_r")).select("_y", "_r.*") \
                 .withColumn("_carry", F.lit(True))
    rows = d.select(*cols, "_y", F.lit(False).alias("_carry")).unionByName(carry)
    w = Window.partitionBy(key, "_y").orderBy(*asc).rowsBetween(-before, Window.currentRow)
    out = rows.select("*", F.count(F.lit(1)).over(w).alias(count_name),
                      *[F.sum(c).over(w).alias(name) for name, c in sums.items()])
    return out.where(~F.col("_carry")).drop("_carry", "_y")


def with_previous(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Add ``prev_<col>`` for each of ``cols``: the value in the key's previous
    row by ``order`` (first column a timestamp), null for the key's first row.

    Rows are ordered per (key, year); the first row of a year takes its
    predecessor from the last row of the key's latest earlier year.
    """
    fields = list(dict.fromkeys([key, *order, *cols]))
    d = df.withColumn("_y", F.year(F.col(order[0])))
    asc = [F.col(c) for c in order]
    last = d.withColumn("_rd", F.row_number().over(
        Window.partitionBy(key, "_y").orderBy(*[F.col(c).desc() for c in order]))).where(F.col("_rd") == 1)
    carry = last.select("_y", F.lag(F.struct(*[F.col(c) for c in fields])).over(
        Window.partitionBy(key).orderBy("_y")).alias("_p")).where(F.col("_p").isNotNull()) \
        .select("_y", "_p.*").withColumn("_carry", F.lit(True))
    rows = d.select(*fields, "_y", F.lit(False).alias("_carry")).unionByName(carry)
    w = Window.partitionBy(key, "_y").orderBy(*asc)
    out = rows.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols])
    return out.where(~F.col("_carry")).drop("_carry", "_y")
