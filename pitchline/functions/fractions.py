"""Exact comparison of sample variances.

A sample variance of integer values is the ratio
``(n * sum(x^2) - sum(x)^2) / (n * (n - 1))`` of two integers.  Its continued
fraction (the quotients of Euclid's algorithm) is the same for equal ratios,
whatever order the partial sums were merged in, and comparing quotients in turn
orders ratios exactly without multiplying large numbers.  The algorithm runs
inside one SQL ``aggregate`` over a fixed-length sequence, which keeps it in the
JVM (by the Fibonacci bound, 190 steps cover 38-digit operands).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"
_EUCLID_STEPS = 190


def sample_variance_parts(n: Column, s1: Column, s2: Column) -> tuple[Column, Column]:
    """Numerator and denominator of the sample variance from count, sum, sum of squares."""
    n = n.cast(EXACT)
    num = (n * s2.cast(EXACT) - s1.cast(EXACT) * s1.cast(EXACT)).cast(EXACT)
    den = (n * (n - 1)).cast(EXACT)
    return num, den


def fraction_order(num: Column, den: Column) -> Column:
    """Array that sorts like the non-negative fraction ``num / den``.

    Quotients at odd places count downwards, so their sign is turned.  An
    expansion that ends stands for an endless next quotient.
    """
    start = F.struct(num.cast(EXACT).alias("a"), den.cast(EXACT).alias("b"), F.lit(1).cast(EXACT).alias("sign"),
                     F.array().cast(f"array<{EXACT}>").alias("terms"))
    endless = F.lit("9" * 38).cast(EXACT)

    def step(acc, _):
        rest = (acc["a"] % acc["b"]).cast(EXACT)
        term = ((acc["a"] - rest).cast(EXACT) / acc["b"]).cast(EXACT)
        return F.when(acc["b"] == 0, acc).otherwise(
            F.struct(acc["b"].alias("a"), rest.alias("b"), (-acc["sign"]).cast(EXACT).alias("sign"),
                     F.concat(acc["terms"], F.array((acc["sign"] * term).cast(EXACT))).alias("terms")))

    end = F.aggregate(F.sequence(F.lit(1), F.lit(_EUCLID_STEPS)), start, step,
                      lambda acc: F.concat(acc["terms"], F.array((acc["sign"] * endless).cast(EXACT))))
    return end
