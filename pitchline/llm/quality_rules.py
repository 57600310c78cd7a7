"""Quality rules for documents, compiled into one projection.

A rule bounds the ratio of two measures of a text, such as symbols per word.
The rules stand in a table of thresholds, which is compiled into the columns of
a single projection: every document is judged where it lies, by built-in
functions alone, and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import tables
from pitchline.llm.mixing import WORD

SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
a an and are as at be by for from in is it of on that the this to was with
als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
au avec dans de des du en est et la le les par pas pour que qui sur un une
al con de del el en es la las lo los no para por que se su un una y
""".split())
#: Rule, measure, what it is counted per, and the least and most allowed of that ratio.
RULES = (
    ("word_length", "word_chars", "n_words", 3, 10),
    ("symbols", "n_symbols", "n_words", 0, 0.1),
    ("stop_words", "n_stop_words", "n_words", 0.05, 1),
    ("repeated_lines", "n_dup_lines", "n_lines", 0, 0.4),
)
#: Fewest words of a document, and the greatest share of them in repeated three-word windows.
MIN_WORDS, MOST_REPEATED = 50, 0.5


def _windows(words: Column) -> Column:
    """A 64-bit hash of every window of three words."""
    return F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                   1, F.greatest(F.size(words) - 2, F.lit(0)))


def _sorted(windows: Column) -> Column:
    """The windows with their places, in order of hash; null where none occurs twice."""
    places = F.transform(windows, lambda w, i: F.struct(w.alias("hash"), i.alias("at")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(places))


def _repeated(windows: Column) -> Column:
    """Places of the windows that occur twice or more; ``windows`` are sorted, so equal ones are neighbours."""
    return F.sort_array(F.transform(F.filter(windows, lambda w, i: (w["hash"] == F.get(windows, i + 1)["hash"])
                                             | (w["hash"] == F.get(windows, i - 1)["hash"])), lambda w: w["at"]))


def _covered(places: Column) -> Column:
    """Words in the windows at ``places``: each covers those up to the next window, three at most."""
    return F.aggregate(F.transform(places, lambda at, i: F.least(F.get(places, i + 1) - at, F.lit(3))),
                       F.lit(0), lambda total, n: total + n)


def measured(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and the measures that rules can name, for every row of ``docs``.

    ``n_repeat_words`` counts the words in three-word windows that occur twice
    or more in the text, the first time included.
    """
    length = lambda t, without="": F.char_length(F.translate(t, without, "") if without else t)
    text = F.coalesce(text, F.lit(""))
    split = docs.select(
        F.col(key), length(text, " \t\n\v\f\r").alias("word_chars"), (length(text) - length(text, SYMBOLS)).alias("n_symbols"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != "").alias("lines"))
    # One step of the window count a projection, so that no step is computed twice.
    steps = split.withColumn("windows", _windows(F.col("words"))) \
                 .withColumn("windows", _sorted(F.col("windows"))).withColumn("places", _repeated(F.col("windows")))
    counts = {
        "n_words": F.size("words"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"), "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_stop_words": F.size(F.filter("words", lambda w: F.lower(w).isin(*sorted(set(STOP_WORDS))))),
        "n_repeat_words": F.coalesce(_covered(F.col("places")), F.lit(0))}
    return steps.select(key, *[c.cast("long").alias(name) for name, c in counts.items()])


def judged(docs: DataFrame, rules: tuple[tuple, ...] = RULES, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Apply the table ``rules`` to every row of ``docs``.

    Adds to the measures ``base_failed`` (too short, or mostly repeated
    phrases), ``failed_rules`` (the names of the rules a text breaks) and
    ``kept``.  A null text counts as empty, which is too short.  Rows that
    repeat are judged each, texts of any length are read whole, and an empty
    table gives none.
    """
    broken = [F.when(~F.col(part).between(F.col(whole) * least, F.col(whole) * most), F.lit(name))
              for name, part, whole, least, most in rules]
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured(docs, text, key).withColumns({"base_failed": base, "failed_rules": F.array_compact(F.array(*broken))}) \
                                    .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def ruled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its measures and the rules' verdict."""
    return judged(tables.read(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules")
