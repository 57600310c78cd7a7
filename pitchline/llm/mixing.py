"""Mixing sources to target weights.

The documents of a source, laid end to end, form a stream of words that is cut
into blocks of fixed length.  A mix is a set of output shards whose slots each
take one block:

1. every slot of a shard draws a source, so a shard's source counts follow a
   multinomial distribution with the target shares;
2. the slots a source received are numbered through all shards.  Numbers above
   its target are given up, missing ones are added in a closing shard, so every
   source contributes exactly its target;
3. a pseudorandom permutation of the source's block numbers turns slot numbers
   into blocks; each full pass over the source uses every block once;
4. slots and document pieces are joined on the block number.

Streams are numbered by sums over hashed parts of a source and then within a
part, so a source holding much of the corpus is never gathered in one task.
Everything is computed from hashes of ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.llm import tables

WORD = r"[^ \t-\r]+"
#: Relative weights, dealt to the sources in order of name.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the corpus, and most uses of a source's words.
SIZE, MOST = 1.5, 2
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
#: Hashed parts a source is numbered in, and cells of the lookup from draw to source.
_PARTS, _CELLS = 4096, 1024
#: Most steps back into a permutation's range; more would be needed once in 64 ** 64 cases.
_STEPS = 64


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, size: float = SIZE,
                   most: int = MOST) -> DataFrame:
    """``source, rank, source_size, target`` for each source of ``sized``.

    Targets share ``size`` times all words by weight.  None exceeds ``most``
    times its source; what is cut off is shared among the others by weight.
    That level of words per weight is the greatest one any number of capped
    sources allows, which takes one pass over the sources in order of room.
    """
    s = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    s = s.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    s = s.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("rank") % len(weights) + 1)) \
         .withColumn("room", F.col("source_size") * float(most))
    everything = Window.partitionBy()
    smaller = Window.orderBy(F.col("room") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    capped = F.coalesce(F.sum("room").over(smaller), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(smaller), F.lit(0))
    s = s.withColumn("level", (size * F.sum("source_size").over(everything) - capped) / sharing)
    target = F.least(F.col("room"), F.max("level").over(everything) * F.col("weight"))
    return s.select("source", "rank", "source_size", target.alias("target"))


def _permuted(i: Column, n: Column, *key: str) -> Column:
    """The place of number ``i`` in a pseudorandom order of the numbers below ``n``, another one for each ``key``.

    A small Feistel network: ``i`` is a cell of a nearly square table whose row
    and column are shifted in turn by a hash of the other.  The table may have a
    few more cells than ``n``; from those the next step leads on."""
    div = lambda x, y: F.call_function("div", x, y)
    width = F.ceil(F.sqrt(n))
    height = div(n + width - 1, width)

    def step(x: Column) -> Column:
        column, row = x % width, div(x, width)
        for turn in range(2):
            column = (column + F.pmod(F.xxhash64(*key, F.lit(turn), row), width)) % width
            row = (row + F.pmod(F.xxhash64(*key, F.lit(turn), column), height)) % height
        return row * width + column

    return F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), step(i), lambda x, _: F.when(x < n, x).otherwise(step(x)))


def _document_pieces(sized: DataFrame, block_words: int) -> DataFrame:
    """Each document's words, numbered within its source's stream and cut at block borders."""
    # The row only tells apart what has one id or none, so other splits of the table give the same stream.
    order = F.coalesce(F.when(F.col("id").isNotNull(), F.xxhash64("id")), F.xxhash64("row"))
    rows = sized.where("size > 0").withColumn("order", order).withColumn("part", F.pmod("order", F.lit(_PARTS)))
    before = Window.partitionBy("rank").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("rank", "part").agg(F.sum("size").alias("words")) \
                .select("rank", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("rank", "part").orderBy("order", "id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(parts, ["rank", "part"]) \
               .withColumn("start", F.col("start") + F.col("base")).withColumn("end", F.col("start") + F.col("size"))
    whole = lambda c: F.floor(c / block_words)
    rows = rows.withColumn("block", F.explode(F.sequence(whole(F.col("start")), whole(F.col("end") - 1))))
    base = F.col("block") * block_words
    return rows.select("rank", "block", "id", "row", "start", F.greatest("start", base).alias("from"),
                       F.least("end", base + block_words).alias("to"))


def _slots(sources: DataFrame, block_words: int, shard_slots: int) -> DataFrame:
    """``shard, rank, slot, pass, block, words``: the blocks each shard takes, and
    how many words of each (all but for a source's last slot)."""
    b = F.lit(block_words)
    s = sources.where("target >= 0.5").withColumn("goal", F.round("target").cast("long")) \
               .withColumn("blocks", F.ceil(F.col("source_size") / b)) \
               .withColumn("full", F.floor(F.col("goal") / F.col("source_size"))) \
               .withColumn("slots", F.col("full") * F.col("blocks")
                           + F.ceil((F.col("goal") - F.col("full") * F.col("source_size")) / b))
    s = s.withColumn("high", F.sum("slots").over(Window.orderBy("rank"))).withColumn("low", F.col("high") - F.col("slots"))
    s = tables.materialised(s)
    total = s.agg(F.coalesce(F.max("high"), F.lit(0))).first()[0]
    width = total // _CELLS + 1
    owners = s.select("rank", "low", "high", F.explode(
        F.sequence(F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width))).alias("cell"))
    draws = s.sparkSession.range(total).select(
        F.floor(F.col("id") / shard_slots).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(max(total, 1))).alias("draw"))
    counts = draws.withColumn("cell", F.floor(F.col("draw") / width)).join(owners, "cell") \
                  .where("draw >= low AND draw < high").groupBy("rank", "shard").agg(F.count("*").alias("n"))
    closing = s.select("rank", F.lit(total // shard_slots + 1).alias("shard"), F.col("slots").alias("n"))
    earlier = Window.partitionBy("rank").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    dealt = counts.unionByName(closing).withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))) \
                  .join(s, "rank").withColumn("last", F.least(F.col("first") + F.col("n"), "slots") - 1) \
                  .where("last >= first").withColumn("slot", F.explode(F.sequence("first", "last")))
    turn = dealt.withColumn("pass", F.floor(F.col("slot") / F.col("blocks"))) \
                .withColumn("i", F.col("slot") % F.col("blocks"))
    # The short last block keeps its place, so the words before a slot are known without a sum.
    last = F.col("blocks") - 1
    moved = _permuted(F.col("i"), F.greatest(last, F.lit(1)), "rank", "pass")
    left = F.col("goal") - F.col("pass") * F.col("source_size") - F.col("i") * b
    return turn.select("shard", "rank", "slot", "pass", F.least(b, left).alias("words"),
                       F.when(F.col("i") == last, last).otherwise(moved).alias("block"))


def _sized(docs: DataFrame, text: str, key: str, source: str) -> DataFrame:
    return tables.materialised(docs.select(
        F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        F.monotonically_increasing_id().alias("row")))


def _spans(sized: DataFrame, sources: DataFrame, block_words: int, shard_slots: int) -> DataFrame:
    """The mix: for every slot and document piece in its block, the words taken
    (``first`` counts from 0 in the document)."""
    ranked = sized.join(sources.select("source", "rank"), sized["source"].eqNullSafe(sources["source"])).drop("source")
    pieces = _document_pieces(ranked, block_words)
    end = F.least("to", F.col("block") * block_words + F.col("words"))
    return pieces.join(_slots(sources, block_words, shard_slots), ["rank", "block"]).where(end > F.col("from")).select(
        "shard", "rank", "slot", "pass", "id", "row", (F.col("from") - F.col("start")).alias("first"),
        (end - F.col("from")).alias("words"))


def mix(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source",
        weights: tuple[int, ...] = WEIGHTS, size: float = SIZE, most: int = MOST,
        block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents' sizes, the sources' targets, and the spans of the mix.

    A null text has no words, a null source is a source of its own, ordered
    last; rows that repeat an id count each.  Empty tables give empty results.
    """
    sized = _sized(docs, text, key, source)
    sources = tables.materialised(source_targets(sized, weights, size, most))
    return sized, sources, _spans(sized, sources, block_words, shard_slots)


def mixed_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source",
                    **options) -> DataFrame:
    """The mix as documents: one row of ``docs`` for each pass that takes words of
    it, its text reduced to those words (unchanged where all are taken).

    Rows that share an id share the fate of the first of them; documents
    without words have nothing to give and are left out.
    """
    sized, _, spans = mix(docs, text, key, source, **options)
    first = sized.groupBy("id").agg(F.min("row").alias("row"), F.min_by("size", "row").alias("size"))
    taken = spans.groupBy("row", "pass").agg(F.sort_array(F.collect_list(F.struct("first", "words"))).alias("spans"),
                                             F.sum("words").alias("taken"))
    taken = taken.join(first, "row").select(F.col("id").alias("_id"), "spans", (F.col("taken") == F.col("size")).alias("whole"))
    words = F.regexp_extract_all(F.col(text), F.lit(r"[ \t-\r]*" + WORD), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("_spans", lambda s: F.slice(words, s["first"].cast("int") + 1, s["words"].cast("int")))), "")
    rows = docs.join(taken.withColumnsRenamed({"spans": "_spans", "whole": "_whole"}), F.col(key).eqNullSafe(F.col("_id")))
    rows = rows.withColumn(text, F.when(F.col("_whole"), F.col(text)).otherwise(cut))
    return rows.select(*docs.columns)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document, beside its source's target."""
    sized, sources, spans = mix(tables.read(spark, root, "documents"))
    taken = spans.groupBy("row").agg(F.sum("words").alias("taken"))
    return sized.join(taken, "row", "left").join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
