"""Versioned table store with atomic commits.

A store is a folder of versions ``v=0000000001/``.  A version becomes visible
only when its manifest (``_COMMITTED``, written last) exists, so a job stopped
mid-write leaves the previous version current, never a mix.  A committed
version is never written again.  The manifest also remembers the last
micro-batch merged from each stream, so a replayed one changes nothing, and
the number of buckets.

The manifest says where each table's data lives.  A *whole* table is
rewritten by the version that changes it.  A *bucketed* table is split by a
hash of its key into buckets, and a version rewrites only the buckets it
touches; the manifest maps every bucket to the version that last wrote it.
An upsert therefore costs in proportion to the buckets a batch touches, not
to the whole table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchline.sources import fs

MARKER = "_COMMITTED"
BUCKET_COLUMN = "bucket"
STATE = "_state"


def _vdir(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/v={version:010d}"


def _versions(spark: SparkSession, base: str) -> list[int]:
    """Numbers of all versions begun, committed or not, newest first."""
    return sorted((int(n[2:]) for n in fs.list_dirs(spark, base) if n.startswith("v=")), reverse=True)


def manifest(spark: SparkSession, base: str, version: int | None) -> dict | None:
    """What a version holds; ``None`` when it was never committed."""
    text = None if version is None else fs.read_text(spark, f"{_vdir(base, version)}/{MARKER}")
    try:
        return json.loads(text) if text else None
    except json.JSONDecodeError:  # a marker cut short commits nothing
        return None


def latest_version(spark: SparkSession, base: str) -> int | None:
    """The newest committed version.  Versions are checked from the newest
    down, so the cost does not grow with the store's history."""
    return next((v for v in _versions(spark, base) if manifest(spark, base, v) is not None), None)


def next_version(spark: SparkSession, base: str) -> int:
    """A number that no earlier run has written under."""
    return max(_versions(spark, base), default=0) + 1


def begin(spark: SparkSession, base: str, buckets: int, delivery: tuple[str, int] | None = None) -> dict | None:
    """State for the next version of a store kept by merges, to be passed to
    :func:`commit`; ``None`` when ``delivery`` is already merged.

    The bucket count is the one the store was made with, whatever is asked for
    later.  ``delivery`` names a stream and the number of its micro-batch.
    """
    state = (manifest(spark, base, latest_version(spark, base)) or {}).get(STATE, {})
    merged = dict(state.get("merged", {}))
    if delivery:
        stream, number = delivery
        if number <= merged.get(stream, -1):
            return None
        merged[stream] = number
    return {"buckets": state.get("buckets", buckets), "merged": merged}


def read_table(spark: SparkSession, base: str, table: str, schema: StructType,
               version: int | None = None, buckets: set[int] | None = None) -> DataFrame:
    """A table of the given (default: latest committed) version, optionally only
    some of its buckets; empty when the store or the table does not exist."""
    v = latest_version(spark, base) if version is None else version
    entry = (manifest(spark, base, v) or {}).get(table)
    if not entry:
        return spark.createDataFrame([], schema)
    if "whole" in entry:
        paths = [f"{_vdir(base, entry['whole'])}/{table}"]
    else:
        paths = [f"{_vdir(base, ver)}/{table}/{BUCKET_COLUMN}={b}" for b, ver in sorted(entry["buckets"].items())
                 if buckets is None or int(b) in buckets]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def commit(spark: SparkSession, base: str, version: int, tables: dict[str, DataFrame],
           bucketed: dict[str, tuple[DataFrame, list[int]]] | None = None,
           base_version: int | None = None, state: dict | None = None) -> None:
    """Write ``version``: whole ``tables``, and for each bucketed table the rows
    of the touched buckets (a ``bucket`` column names them); then the manifest.

    Tables and buckets not written here are carried over from ``base_version``.
    A committed version is never written again.
    """
    vdir = _vdir(base, version)
    if manifest(spark, base, version) is not None:
        raise ValueError(f"{vdir} is already committed")
    entries = dict(manifest(spark, base, base_version) or {})
    if state is not None:
        entries[STATE] = state
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{vdir}/{name}")
        entries[name] = {"whole": version}
    for name, (df, touched) in (bucketed or {}).items():
        buckets = {b: v for b, v in entries.get(name, {}).get("buckets", {}).items() if int(b) not in touched}
        if touched:
            df.write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(f"{vdir}/{name}")
            # A touched bucket left without rows has no folder; it is dropped.
            written = [n.split("=", 1)[1] for n in fs.list_dirs(spark, f"{vdir}/{name}")
                       if n.startswith(f"{BUCKET_COLUMN}=")]
            buckets.update({b: version for b in written})
        entries[name] = {"buckets": buckets}
    fs.write_text(spark, f"{vdir}/{MARKER}", json.dumps(entries, sort_keys=True))


def spread(df: DataFrame) -> DataFrame:
    """Rows dealt by bucket for writing: small buckets share a task, a large one
    is split over as many tasks as its size needs."""
    return df.hint("rebalance", F.col(BUCKET_COLUMN))


def bucket_of(column: str, buckets: int):
    """The bucket of a key column: a hash of the key modulo ``buckets``."""
    return F.pmod(F.xxhash64(column), F.lit(buckets)).alias(BUCKET_COLUMN)


def touched_buckets(df: DataFrame) -> list[int]:
    """Bucket numbers present in ``df`` (at most the bucket count, a few small integers)."""
    return sorted(r[0] for r in df.select(BUCKET_COLUMN).distinct().collect())
