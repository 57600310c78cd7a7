"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

A fingerprint summarises a document's word shingles in 64 bits.  Linking works
on distinct fingerprints, so copies cost nothing more, in three steps:

1. *Pivot table.*  The Hamming distance of every fingerprint to sixteen fixed
   reference fingerprints is computed once.  By the triangle inequality two
   fingerprints within ``max_bits`` of each other differ by no more than that
   in any of these distances.
2. *Blocks.*  The 64 bits are cut into ``max_bits + 2`` bands.  Fingerprints
   within ``max_bits`` agree on two whole bands at least, so only pairs that
   share a pair of bands are looked at, and no such pair is missed.
3. *Discard and verify.*  Within a block, pairs whose pivot distances differ by
   more than ``max_bits`` are discarded; the survivors' bits are compared.

Both tests run inside the join, which passes on true links only.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import tables
from pitchline.operators.graph import connected_components

BITS = 64
SEED = 42
#: Reference fingerprints of the pivot table, eight distances to a 64-bit column.
_random = random.Random(SEED)
PIVOTS = [_random.getrandbits(BITS) for _ in range(16)]
#: Shingles hashed at a time, which bounds memory on very long texts.
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, words: int) -> int:
    """64-bit SimHash of UTF-8 ``text``: A-Z lower-cased, shingles of ``words``
    words split at ASCII white space, repeats counted.  A bit is set when it is
    set in over half the shingles' XXH64 values.  Without words it is zero."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    shingles = max(1, len(tokens) - words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, shingles, _CHUNK):
        part = tokens[at:min(at + _CHUNK, shingles) + words - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(words)))) if len(part) >= words else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in joined], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``id, fp`` (the 64 bits as a signed long) for every row of ``docs``."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column("text").cast(pa.large_binary())
            fps = [fingerprint(t.as_py(), words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(fps, pa.int64())], ["id", "fp"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(batches, f"id {docs.schema[key].dataType.simpleString()}, fp bigint")


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _distances(fp: Column, pivots: list[int]) -> Column:
    """Hamming distances to eight pivots, one byte each."""
    one = [F.shiftleft(F.bit_count(fp.bitwiseXOR(F.lit(_signed(p)))).cast("long"), 8 * i) for i, p in enumerate(pivots)]
    return reduce(Column.bitwiseOR, one)


def _near(a: Column, b: Column, most: int) -> Column:
    """Whether no byte of ``a`` and ``b`` differs by more than ``most``."""
    byte = lambda c, i: F.shiftright(c, 8 * i).bitwiseAND(F.lit(255))
    return reduce(Column.__and__, [F.abs(byte(a, i) - byte(b, i)) <= most for i in range(8)])


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: pairs of ``node`` whose ``fp`` differ in 1 to ``max_bits`` bits.
    ``prints`` has one row per distinct fingerprint.  A pair may come out once
    for every block it shares."""
    bands = np.array_split(np.arange(BITS), max_bits + 2)
    masks = [_signed(sum(1 << int(i) for band in two for i in band)) for two in combinations(bands, 2)]
    table = prints.withColumns({"near": _distances(F.col("fp"), PIVOTS[:8]), "far": _distances(F.col("fp"), PIVOTS[8:])})
    blocks = table.withColumn("block", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])))
    x, y = blocks.alias("x"), blocks.alias("y")
    return x.join(y, (F.col("x.block") == F.col("y.block")) & (F.col("x.fp") < F.col("y.fp"))
                  & _near(F.col("x.near"), F.col("y.near"), max_bits) & _near(F.col("x.far"), F.col("y.far"), max_bits)
                  & (F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits)) \
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """Group documents linked by fingerprints that differ in at most ``max_bits`` bits.

    Returns one row per document: ``key``, ``fingerprint`` (16 hex digits),
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (whether it is that document).  Null and empty texts have
    fingerprint zero and link like any other.  Rows without an id are grouped
    too but never give a component its id.  An empty table gives none.
    """
    prints = tables.materialised(fingerprints(docs, words, text, key))
    distinct = tables.materialised(prints.groupBy("fp").agg(F.min("id").alias("node")))
    parts = connected_components(links(distinct.where("node IS NOT NULL"), max_bits), "a", "b")
    groups = distinct.join(parts, "node", "left").select("fp", F.coalesce("component_id", "node").alias("component_id"))
    return prints.join(groups, "fp").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(tables.read(spark, root, "documents"))
