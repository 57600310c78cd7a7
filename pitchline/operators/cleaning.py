"""Completeness rule and current-version selection.

The raw feeds repeat rows and deliver corrections.  Two rules recur:

* A raw row with a null in any of its columns is incomplete and is left out
  of every curated table.
* Per natural key only the row with the greatest ``id`` counts.  The choice is
  a ``row_number() = 1`` window, which Spark plans with a partial group limit
  before the shuffle, so a key repeated many times is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def complete_rows(df: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null in any column (or in ``required`` when given)."""
    return df.dropna(how="any", subset=list(required) if required else None)


def latest_by(df: DataFrame, key: str | Sequence[str], order: Sequence = ("id",)) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (descending, in turn)."""
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [F.col(c).desc() if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def current_matches(raw_matches: DataFrame, columns: Sequence[str],
                    required: Sequence[str] | None = None) -> DataFrame:
    """Complete match rows, the greatest ``id`` per ``match_api_id``.

    A row is complete when none of its columns is null, or, when ``required``
    is given, none of those.  Only ``columns`` (plus the keys) travel through
    the shuffle; the XML columns are read for the completeness test and
    dropped right after it.
    """
    keep = list(dict.fromkeys(["match_api_id", "id", *columns]))
    m = complete_rows(raw_matches, required).select(*keep)
    return latest_by(m, "match_api_id")


def latest_match_rows(raw_matches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The greatest-``id`` row per ``match_api_id``, complete or not."""
    keep = list(dict.fromkeys(["match_api_id", "id", *columns]))
    return latest_by(raw_matches.select(*keep), "match_api_id")


def complete_snapshots(raw_attributes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Complete attribute snapshots, one per ``id`` (delivered copies merged).

    Copies of a snapshot are equal in every column, so a distinct over the
    projection that includes ``id`` removes them with a plain hash aggregate.
    Its shuffle is keyed by the whole row, so a player holding a large share
    of the snapshots is spread over many tasks; per-player aggregation then
    runs on de-duplicated rows with its own partial (map-side) step.
    """
    keep = list(dict.fromkeys(["id", *columns]))
    return complete_rows(raw_attributes).select(*keep).distinct()
