"""From raw documents to packed training sequences, one stage after another.

Toxic documents go, then exact copies, then near copies; the rest is mixed to
the sources' target weights and packed into sequences.  Each stage works on
everything the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import exact_dedup, mixing, packing, simhash, tables, toxicity
from pitchline.sources import fs


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    judged = toxicity.judged_documents(docs, tables.read(spark, sf_dir, "labels"))
    return tables.kept_documents(docs, judged.select("doc_id", (F.col("predicted") == 0).alias("kept")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return tables.kept_documents(docs, exact_dedup.exact_duplicates(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints."""
    return tables.kept_documents(docs, simhash.near_duplicates(docs, words=3, max_bits=2))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, cut and repeated so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' tokens in sequences of 4096."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared
    checkpoint folder and read back by the next."""
    docs = tables.read(spark, sf_dir, "documents")
    out = fs.scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
