"""Steps the trained operators share: who may be learnt from, bounded samples,
and turning a raw score into a probability."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(key.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, most: int,
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """``id, text, label`` of a fixed pseudorandom sample of labelled documents:
    at most ``per_class`` of each label and ``most`` in all.

    ``labels`` has ``key`` and ``label``; null labels teach nothing.  The ids are
    chosen first, so only the sampled texts are gathered.  Of a large label only
    the ids with small hashes, about four times as many as wanted, are ranked, so
    no task gathers a whole label.
    """
    order = [F.xxhash64(key), F.col(key)]
    known = labels.where(F.col("label").isNotNull()).select(key, "label")
    large = known.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") > 4 * per_class) \
                 .orderBy(F.desc("n"), "label").limit(most)
    share = F.xxhash64(key) / 2.0 ** 64 + 0.5
    drawn = known.join(F.broadcast(large), "label", "left").where(F.col("n").isNull() | (share < 4 * per_class / F.col("n")))
    chosen = drawn.select(key, "label") \
                  .withColumn("turn", F.row_number().over(Window.partitionBy("label").orderBy(*order))) \
                  .where(F.col("turn") <= per_class).orderBy("turn", *order).limit(most)
    return docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text")) \
               .join(F.broadcast(chosen.select(F.col(key).alias("id"), "label")), "id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def calibration(scores: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the probability that a score's label is positive,
    by ridge-penalised logistic regression (Newton steps).  The penalty keeps
    the slope finite where the classes separate, and gives the base rate's odds
    when there is nothing to learn from."""
    x = np.column_stack([scores, np.ones(len(scores))])
    w, ridge = np.zeros(2), np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = sigmoid(x @ w)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (positive - p) - ridge @ w)
        w = w + step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])
