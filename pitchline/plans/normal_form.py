"""Functional dependencies in the curated tables.

A table is in third normal form when its columns depend on its keys and on
nothing else.  The audit tests which single columns and pairs of columns
determine which others.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitchline.plans import curated
from pitchline.sources import fs


def _violations(df: DataFrame, number: dict[tuple[str, ...], int]) -> DataFrame:
    """``_set, _column, violations`` for the determinants in ``number``.

    All of them are grouped in one pass by grouping sets.  A group keeps only
    the least and greatest value of each column, so a frequent value is reduced
    before the shuffle and repeated rows change nothing.  Texts are compared by
    two independent 64-bit hashes: numbers are aggregated in place, while the
    least text of a group would need all rows sorted first.
    """
    names, values, many = df.columns, [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        parts = [F.when(c.isNotNull(), h) for h in (F.xxhash64(c), F.xxhash64(F.lit(1), c))] if isinstance(f.dataType, StringType) else [c]
        values += [p.alias(f"_value_{i}_{k}") for k, p in enumerate(parts)]
        many.append(reduce(Column.__or__, [F.min(f"_value_{i}_{k}") != F.max(f"_value_{i}_{k}") for k in range(len(parts))]).alias(f"_many_{i}"))
    groups = df.select("*", *values).groupingSets([[F.col(c) for c in s] for s in number], *names).agg(F.grouping_id().alias("_set"), *many)
    counts = groups.groupBy("_set").agg(*[F.count_if(f"_many_{i}").alias(f"_many_{i}") for i in range(len(names))])
    return counts.select("_set", F.posexplode(F.array(*[f"_many_{i}" for i in range(len(names))])).alias("_column", "violations"))


def dependencies(df: DataFrame, table_name: str) -> DataFrame:
    """One row per determinant (one or two columns of ``df``) and other column.

    ``violations`` counts the determinant's values that occur with more than one
    value of the other column, ``holds`` says there are none, and ``is_key`` that
    no two distinct rows share a determinant value, which is so exactly when the
    determinant determines every other column.  Equal rows count once.

    Single columns are tested first.  A column added to a key is still a key, so
    pairs with one need no grouping, which would have a group for every row.
    """
    df, names = fs.written(df, "audited"), df.columns
    # Spark numbers a grouping set by the columns it leaves out, the first column as the highest bit.
    number = {s: sum(1 << (len(names) - 1 - i) for i, c in enumerate(names) if c not in s)
              for n in (1, 2) for s in combinations(names, n) if len(s) < len(names)}
    known = {(r["_set"], r["_column"]): r["violations"]
             for r in _violations(df, {s: g for s, g in number.items() if len(s) == 1}).collect()}
    keys = {c for c in names if not any(known.get((number[(c,)], i)) for i in range(len(names)))}
    open_pairs = {s: g for s, g in number.items() if len(s) == 2 and not keys & set(s)}
    out = df.sparkSession.createDataFrame(
        [(g, i, list(s), c, known.get((g, i), 0)) for s, g in number.items() for i, c in enumerate(names) if c not in s],
        "_set bigint, _column int, determinant array<string>, dependent string, _known bigint")
    if open_pairs:
        out = out.join(_violations(df, open_pairs), ["_set", "_column"], "left").withColumn("violations", F.coalesce("violations", "_known"))
    else:
        out = out.withColumnRenamed("_known", "violations")
    return out.select(
        F.lit(table_name).alias("table_name"), "determinant", "dependent", "violations",
        (F.col("violations") == 0).alias("holds"), (F.sum("violations").over(Window.partitionBy("_set")) == 0).alias("is_key"))


def normal_form_audit(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the six curated tables determine which others."""
    return reduce(DataFrame.unionByName, [dependencies(df, name) for name, df in curated.curated_tables(spark, root).items()])
