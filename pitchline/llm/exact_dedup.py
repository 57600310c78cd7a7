"""Exact duplicates: documents whose texts agree once white space is removed.

A few texts can make up a large share of a corpus, and grouping by digest
would send all copies of such a text to one task.  A Misra-Gries summary
(``approx_top_k``) of the digests therefore names the frequent ones first.
Their winners are computed exactly by a partial-then-final aggregate and
broadcast (at most ``FREQUENT`` rows), so copies of frequent texts are settled
where they lie; only the remaining digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.llm import tables

#: Frequent digests settled by broadcast, and counters the summary keeps to find them.
FREQUENT = 1000
COUNTERS = 10_000


def squeezed(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and return."""
    out = F.coalesce(text, F.lit(""))
    for c in " \t\n\v\f\r":
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group documents with equal squeezed texts.

    Returns one row per document: ``key``, ``keep_id`` (the id of the row that
    stays: most code points in the original text, then smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the squeezed text.  A null
    text counts as empty.  Rows without an id stay only if no copy has one.
    Among rows equal in id and text one is kept.  An empty table gives none.
    """
    digests = tables.materialised(docs.select(
        F.col(key).alias("id"), F.sha2(squeezed(F.col(text)), 256).alias("digest"),
        F.struct((-F.char_length(F.coalesce(text, F.lit("")))).alias("shortness"), F.col(key).isNull().alias("no_id"),
                 F.col(key).alias("id"), F.monotonically_increasing_id().alias("row")).alias("rank")))
    frequent = digests.agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {COUNTERS})").alias("top")) \
                      .select(F.explode("top.item").alias("digest"))
    winners = digests.join(F.broadcast(frequent), "digest", "left_semi") \
                     .groupBy("digest").agg(F.min("rank").alias("best"), F.count("*").alias("size"))
    winners = F.broadcast(tables.materialised(winners))
    same = Window.partitionBy("digest")
    rest = digests.join(winners, "digest", "left_anti") \
                  .withColumns({"best": F.min("rank").over(same), "size": F.count("*").over(same)})
    settled = digests.join(winners, "digest").unionByName(rest)
    return settled.select(F.col("id").alias(key), F.col("best.id").alias("keep_id"), F.col("size").alias("group_size"),
                          (F.col("rank.row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(tables.read(spark, root, "documents"))


DUPLICATE_DOCUMENTS_SQL = """
WITH t AS (SELECT doc_id, coalesce(text, '') AS text,
                  sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256 ORDER BY length(text) DESC, doc_id)"""
