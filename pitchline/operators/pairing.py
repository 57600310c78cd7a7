"""Joins that pair alike rows of one table without comparing every two of them.

* :func:`overlapping_spans`: stretches of days that overlap,
* :func:`similar_sets`: sets that share most of their members,
* :func:`near_texts`: texts a few letters apart.

Each gives its rows short keys that any matching pair must have in common, joins
on the keys, and checks the pairs found.  Keys can outnumber the rows they come
from many times, which size estimates do not see, so these joins are never
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Texts up to this length are found by deleted letters, longer ones by unchanged parts.
SHORT = 24


def overlapping_spans(spans: DataFrame, keys: Sequence[str], who: str, first: str, last: str, width: int = 365) -> DataFrame:
    """``keys, a, b, first, last``: the days that spans of two different ``who``
    (``a`` the smaller) share, both ends included.

    Time is cut into periods of ``width`` days, and a span joins those of its
    key in every period it touches.  A pair is reported in the period where its
    overlap begins, so once, however many periods the two share."""
    period = lambda day: F.floor(F.unix_date(day) / width)
    s = spans.select(*keys, who, first, last, F.explode(F.sequence(period(F.col(first)), period(F.col(last)))).alias("_period"))
    a = s.select(*keys, "_period", F.col(who).alias("a"), F.col(first).alias("_a0"), F.col(last).alias("_a1"))
    b = s.select(*keys, "_period", F.col(who).alias("b"), F.col(first).alias("_b0"), F.col(last).alias("_b1"))
    both = a.hint("merge").join(b.hint("merge"), [*keys, "_period"]).where("a < b").withColumns({first: F.greatest("_a0", "_b0"), last: F.least("_a1", "_b1")})
    return both.where((F.col(first) <= F.col(last)) & (F.col("_period") == period(F.col(first)))).select(*keys, "a", "b", first, last)


def similar_sets(sets: DataFrame, name: str, members: str, threshold: float) -> DataFrame:
    """``a, b, shared, similarity`` for every two sets whose common members are
    at least ``threshold`` of all their members (0 < ``threshold`` <= 1).

    ``sets`` has one row per set: a ``name`` that can be ordered and an array of
    distinct ``members``.  Members are ranked from the rarest.  Two such sets
    share one of their first few members, for so many must be common that the
    rest cannot hold them all.  So only these are joined, and a pair counts at
    the first they have in common."""
    member = sets.select(F.col(name).alias("_set"), F.explode(members).alias("m"))
    rarest = F.row_number().over(Window.partitionBy("_set").orderBy("n", "m"))
    size = F.count("*").over(Window.partitionBy("_set"))
    ranked = member.join(member.groupBy("m").agg(F.count("*").alias("n")), "m").withColumns({"at": rarest, "size": size})
    whole = ranked.groupBy("_set", "size").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "m"))), lambda x: x["m"]).alias("all"))
    few = F.col("size") - F.ceil(F.col("size") * threshold - 1e-9) + 1
    keyed = whole.withColumn("head", F.slice("all", F.lit(1), few.cast("int"))).withColumn("m", F.explode("head"))
    a, b = (keyed.select("m", *[F.col(c).alias(f"{side}_{c}") for c in ("_set", "size", "all", "head")]) for side in "ab")
    pairs = a.hint("merge").join(b.hint("merge"), "m").where((F.col("a__set") < F.col("b__set"))
                                 & (F.least("a_size", "b_size") >= F.greatest("a_size", "b_size") * threshold - 1e-9)
                                 & (F.array_intersect("a_head", "b_head")[0] == F.col("m")))
    shared = F.size(F.array_intersect("a_all", "b_all")).cast("long")
    out = pairs.select(F.col("a__set").alias("a"), F.col("b__set").alias("b"), shared.alias("shared"), "a_size", "b_size")
    return out.withColumn("similarity", F.col("shared") / (F.col("a_size") + F.col("b_size") - F.col("shared"))) \
              .where(F.col("similarity") >= threshold).drop("a_size", "b_size")


def _without_letters(text: Column) -> Column:
    """Hashes of ``text`` and of what is left of it without any one or two of its letters."""
    cut = lambda t, i: F.concat(F.substring(t, F.lit(1), i), F.substring(t, i + 2, F.char_length(t)))
    places = F.sequence(F.lit(0), F.char_length(text) - 1)
    one = F.when(F.char_length(text) > 0, F.transform(places, lambda i: cut(text, i))).otherwise(F.array())
    two = F.when(F.char_length(text) > 1, F.flatten(F.transform(places, lambda i: F.transform(
        F.filter(places, lambda j: j < i), lambda j: cut(cut(text, i), j))))).otherwise(F.array())
    return F.array_distinct(F.transform(F.concat(F.array(text), one, two), lambda t: F.xxhash64(t)))


def _thirds(length: Column) -> Column:
    """Start and length of the three parts of a text of ``length`` letters."""
    third = F.floor(length / 3).cast("int")
    return F.array(*[F.struct((third * i).alias("at"), (third if i < 2 else length - third * 2).alias("size"), F.lit(i).alias("part")) for i in range(3)])


def near_texts(texts: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """``keys, a, b, distance`` for every two distinct texts (``a`` the smaller)
    that one or two insertions, deletions or replacements of a letter turn into
    each other.

    Such texts are equal once each has lost at most two letters, so short ones
    are joined on what is left of them.  A long text would leave too many, but
    two changes leave one third of it as it was, at most two places away."""
    t = texts.select(*keys, F.col(text).alias("t")).distinct()
    n = F.char_length("t")
    short = t.where(n <= SHORT + 2).select(*keys, "t", F.explode(_without_letters(F.col("t"))).alias("hash")) \
             .select(*keys, "t", F.lit(-1).alias("part"), F.lit(0).alias("length"), "hash")
    long = t.where(n > SHORT)
    own = long.select(*keys, "t", n.alias("length"), F.inline(_thirds(n)))
    own = own.select(*keys, "t", "part", "length", F.xxhash64(F.substring("t", F.col("at") + 1, F.col("size"))).alias("hash"))
    other = long.select(*keys, "t", F.explode(F.sequence(n - 2, n + 2)).alias("length")) \
                .select(*keys, "t", "length", F.inline(_thirds(F.col("length")))) \
                .select("*", F.explode(F.sequence(F.greatest(F.col("at") - 2, F.lit(0)), F.col("at") + 2)).alias("from"))
    other = other.select(*keys, "t", "part", "length", F.xxhash64(F.substring("t", F.col("from") + 1, F.col("size"))).alias("hash"))
    a = short.unionByName(own).withColumnRenamed("t", "a")
    b = short.unionByName(other).withColumnRenamed("t", "b")
    pairs = a.hint("merge").join(b.hint("merge"), [*keys, "part", "length", "hash"]).where("a != b").select(*keys, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return pairs.distinct().withColumn("distance", F.levenshtein("a", "b", 2)).where("distance > 0")
