"""How the sources of a language differ in the terms they use.

Texts repeat the same pieces between white space over and over.  So documents
are only cut at white space, their pieces are counted, and each distinct piece
is split into terms once for the whole corpus.  The terms are then joined back
to the counts, which gives the occurrences of every term by language and source
and the documents it is found in.

Whether a term is in enough documents is decided exactly without listing them
all: a piece seen in one or two documents of a batch names them, and one seen in
more settles the matter.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.llm import tables
from pitchline.sources import fs

#: Runs of letters; every character beyond ASCII counts as one.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: A term is kept from this many documents of a language on.
MIN_DOCUMENTS = 3
#: Probabilities are whole numbers of this fraction.
UNIT = 1_000_000_000
TOP_TERMS = 200
#: Documents cut at once, and counts a task holds before it sends them on; both bound its memory.
DOCUMENTS, HELD = 2048, 1_000_000


def _counted(batch: pa.RecordBatch) -> pa.Table:
    """``lang, source, piece, n, docs, first, last``: occurrences of each piece, its documents, and the first and last of them."""
    lang, source, doc, text = batch.columns
    lang, source, words = lang.dictionary_encode(), source.dictionary_encode(), pc.ascii_split_whitespace(text)
    at, pieces = pc.list_parent_indices(words).to_numpy(), words.flatten().dictionary_encode()
    size = max(len(pieces.dictionary), 1)
    pair, n = np.unique(at * size + pieces.indices.to_numpy(), return_counts=True)
    at, piece = np.divmod(pair, size)
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    key = group[at] * size + piece
    order = np.argsort(key, kind="stable")  # keeps the documents of a piece in order
    start = np.flatnonzero(np.diff(key[order], prepend=-1))
    end = np.append(start[1:], len(order))[:len(start)]
    first, last = pa.array(at[order[start]]), pa.array(at[order[end - 1]])
    return pa.table({"lang": batch.column(0).take(first), "source": batch.column(1).take(first),
                     "piece": pieces.dictionary.take(pa.array(piece[order[start]])), "n": np.add.reduceat(n[order], start) if len(start) else n,
                     "docs": end - start, "first": doc.take(first), "last": doc.take(last)}).filter(pc.field("piece") != "")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pieces of some documents at a time and add the counts up before they are sent."""
    def added(tables: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(tables).group_by(["lang", "source", "piece"]).aggregate(
            [("n", "sum"), ("docs", "sum"), ("first", "min"), ("last", "max")])
        # Rows of one source side by side take less room.
        return sums.rename_columns(["lang", "source", "piece", "n", "docs", "first", "last"]) \
                   .sort_by([("lang", "ascending"), ("source", "ascending")]).select(["piece", "lang", "source", "n", "docs", "last", "first"])

    held = []
    for batch in (b.slice(at, DOCUMENTS) for b in batches for at in range(0, b.num_rows, DOCUMENTS)):
        held.append(_counted(batch))
        if sum(map(len, held)) > HELD:
            held = [added(held)]
            if len(held[0]) > HELD // 2:
                yield from held.pop().to_batches(10_000)
    if held:
        yield from added(held).to_batches(10_000)


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, term, count, sources`` for every term in at least
    ``MIN_DOCUMENTS`` rows of its language: its occurrences, and a list with
    those in each ``source`` that has it."""
    numbered = docs.select("lang", "source", F.monotonically_increasing_id().alias("doc"), "text")
    pieces = numbered.mapInArrow(_pieces, "piece string, lang string, source string, n long, docs long, last long, first long")
    # All counts of a piece lie in one partition, where it is split once and its terms join them.
    # One document needs no second name, and three or more need none.
    names = {"first": F.when(F.col("docs") <= 2, F.col("first")), "last": F.when(F.col("docs") == 2, F.col("last"))}
    pieces = pieces.withColumns(names).repartition("piece").groupBy("piece", "lang", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.min("first").alias("first"), F.max(F.coalesce("last", "first")).alias("last")).withColumns(names)
    lower = F.translate("piece", string.ascii_uppercase, string.ascii_lowercase)
    terms = pieces.groupBy("piece").agg(F.collect_list(F.struct("lang", "source", "n", "docs", "first", "last")).alias("counts")) \
                  .select("counts", F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term")) \
                  .select("term", F.inline("counts"))
    terms = terms.repartition("term")  # all counts of a term lie in one partition too, for every sum that follows
    # The count goes with the first document named; three or more need no names.
    named = F.when(F.col("docs") == 2, F.array(F.struct("n", F.col("first").alias("doc")), F.struct(F.lit(0).alias("n"), F.col("last").alias("doc")))) \
             .otherwise(F.array(F.struct("n", F.when(F.col("docs") == 1, F.col("first")).alias("doc"))))
    found = terms.select("lang", "source", "term", "docs", F.inline(named)).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("count"), F.greatest(F.max("docs"), F.count_distinct("doc")).alias("docs"))
    # A document has one source, so the documents of a language are the sum over its sources.
    return found.groupBy("lang", "term").agg(F.sum("count").alias("count"), F.collect_list(F.struct("source", "count")).alias("sources"),
                                             F.sum("docs").alias("docs")).where(F.col("docs") >= MIN_DOCUMENTS).drop("docs")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's share of all occurrences in whole ``UNIT``s, every term counted once more."""
    return 1 + F.call_function("div", (count + 1).cast("decimal(20,0)") * UNIT, F.nullif(total + terms, F.lit(0)).cast("decimal(20,0)"))


def _gap(p: Column, q: Column) -> Column:
    """How far share ``p`` lies from share ``q``, relative to ``q``."""
    return F.call_function("div", (p - q) * (p - q), q)


def _source_pairs(found: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the gaps of all kept terms between any two sources of a language.

    Most terms are absent from most sources, where they have the share ``none``.
    So every pair starts with all terms absent from both; terms that one of them
    has are corrected by share, and only those that both have one by one."""
    side = lambda name: F.struct("source", "none").alias(name)
    pairs = groups.select("lang", "terms", side("a")).join(groups.select("lang", side("b")), "lang").where("a.source != b.source")
    a, b = F.col("a.none"), F.col("b.none")
    absent = pairs.select("lang", "a.source", F.col("b.source").alias("item"), (F.col("terms") * _gap(a, b)).alias("value"))
    shares = found.groupBy("lang", "source", "share").agg(F.count("*").alias("n"))
    one = shares.join(pairs.select("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"), a.alias("a"), b.alias("b")),
                      ["lang", "source"])
    share, a, b = F.col("share"), F.col("a"), F.col("b")
    ours = one.select("lang", "source", "item", (F.col("n") * (_gap(share, b) - _gap(a, b))).alias("value"))
    theirs = one.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                        (F.col("n") * (_gap(b, share) - _gap(b, a))).alias("value"))
    have = F.collect_list(F.struct("source", "share", "none"))
    both = found.groupBy("lang", "term").agg(have.alias("x")).select("lang", "x", F.explode("x").alias("a")) \
                .select("lang", "a", F.explode("x").alias("b")).where("a.source != b.source")
    p, a, q, b = (F.col(c) for c in ("a.share", "a.none", "b.share", "b.none"))
    shared = both.select("lang", "a.source", F.col("b.source").alias("item"),
                         (_gap(p, q) - _gap(p, b) - _gap(a, q) + _gap(a, b)).alias("value"))
    return absent.unionByName(ours).unionByName(theirs).unionByName(shared) \
                 .groupBy("lang", "source", "item").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))


def audit(docs: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language of ``docs`` (``text, lang, source``).

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has one
    row for each other source of the language: how far this source's shares of
    all kept terms lie from that one's.  Part ``term`` has the ``top`` terms
    that the source uses more than its language does.  Greater values come
    first, equal ones by item.

    Every row counts as a document of its own.  Null texts, languages and
    sources count as empty ones.  A source whose texts hold no kept term is
    compared all the same, a language without kept terms has values of 0, and
    an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = fs.written(term_counts(docs), "terms")
    each = found.select("lang", "term", F.col("count").alias("usual"), F.inline("sources"))
    total = each.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    language = found.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(total, ["lang", "source"], "left").join(language, "lang", "left")
    groups = groups.fillna({"total": 0, "lang_total": 0, "terms": 0})
    groups = fs.written(groups.withColumn("none", _share(F.lit(0), F.col("total"), F.col("terms"))), "sources")
    shares = each.join(groups, ["lang", "source"]).withColumns({
        "share": _share(F.col("count"), F.col("total"), F.col("terms")), "usual": _share(F.col("usual"), F.col("lang_total"), F.col("terms"))})
    terms = shares.where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("share"), F.col("usual")).alias("value"))
    pairs = _source_pairs(shares, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def audited_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of ``documents`` differ, language by language."""
    return audit(tables.read(spark, root, "documents"))


AUDITED_SOURCES_SQL = r"""
WITH docs AS (SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, doc_id,
                     regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
found AS (SELECT lang, source, doc_id, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM found GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT g.lang, g.source, k.term, k.n AS lang_n,
                  (SELECT count(*) FROM found f WHERE f.lang = g.lang AND f.source = g.source AND f.term = k.term) AS n
           FROM groups g JOIN kept k USING (lang)),
shares AS (SELECT lang, source, term, n,
                  1 + (1000000000 * (n + 1)) // CAST(sum(n) OVER g + count(*) OVER g AS BIGINT) AS p,
                  1 + (1000000000 * (lang_n + 1)) // CAST(sum(lang_n) OVER g + count(*) OVER g AS BIGINT) AS q
           FROM counts WINDOW g AS (PARTITION BY lang, source)),
pairs AS (SELECT a.lang, a.source, b.source AS item, CAST(coalesce((
              SELECT sum((x.p - y.p) * (x.p - y.p) // y.p) FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term
              WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS BIGINT) AS value
          FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source),
ranked AS (SELECT lang, source, 'pair' AS part, item, value FROM pairs
           UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT *, CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM ranked QUALIFY part = 'pair' OR rank <= 200"""
