"""All rows at an extreme, ties included.

The extreme is an uncorrelated scalar subquery: Spark computes it in its own
job and filters with the resulting literal, so no single task ever holds the
whole input (unlike a global window).  ``max_by`` is not used because it keeps
only one of several tied rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.fractions import fraction_order


def rows_at_extreme(df: DataFrame, column: str, mode: str = "max") -> DataFrame:
    """Rows whose ``column`` equals its maximum (or minimum); empty input gives none."""
    fn = {"max": "max", "min": "min"}[mode]
    return df.sparkSession.sql(
        f"SELECT * FROM {{t}} WHERE `{column}` = (SELECT {fn}(`{column}`) FROM {{t}})", t=df
    )


def rows_at_extreme_fraction(df: DataFrame, num: str, den: str, mode: str = "max") -> DataFrame:
    """Rows whose fraction ``num / den`` is extreme, ties judged exactly.

    A correctly rounded double is monotone in the exact value, so the exact
    extreme lies among the rows at the extreme double; only those are compared
    exactly.
    """
    d = df.withColumn("_v", F.col(num).cast("double") / F.col(den).cast("double"))
    near = rows_at_extreme(d, "_v", mode).withColumn("_order", fraction_order(F.col(num), F.col(den)))
    return rows_at_extreme(near, "_order", mode).drop("_v", "_order")
