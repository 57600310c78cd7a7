"""Toxicity of documents whose insults may be disguised.

Disguised words are read as the output of a noisy channel: somebody wrote a
plain word, then swapped letters for look-alikes (``1d10t``), stretched it
(``idiooot``) or spaced it out (``i d i o t``).  The possible originals form a
lattice of characters, and the Viterbi path under a character language model
of the whole corpus is the restored word.

What counts as toxic is learnt from labelled documents: every word and word
stem gets the least log-odds its document counts support, and a document is as
toxic as its most telling restored word.  That makes the score independent of
length, so an insult in a long text is not diluted.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import tables
from pitchline.llm.training import calibration, fold, labelled_sample

#: Documents of each label that the classifier is fitted on; they bound the terms it keeps.
SAMPLE_PER_CLASS = 4000
#: Characters and the letters they stand in for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou", "#": "h"}
#: Log-probabilities of the channel: a look-alike, a dropped sign, a stretched letter, a lost space.
SWAP, DROP, STRETCH, JOIN = -1.0, -8.0, -0.5, -1.0
#: Symbols of the language model: a-z and everything else (a word border).
LETTERS = 27
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)

#: Signs that stand for letters.  A star does so in a spelled-out word only if it stands alone; else it separates.
_SIGNS = re.escape("".join(c for c in LOOKALIKES if not c.isalnum()))
_LETTER = rf"(?:[^\W_]|(?!\*)[{_SIGNS}]|(?<=\s)\*(?=\s))"
_BETWEEN = r"(?:[\s._\-]|(?<!\s)\*|\*(?!\s))"
_SPACED = re.compile(rf"(?<!\w){_LETTER}(?:{_BETWEEN}++{_LETTER}){{3,}}(?!\w)")
_SEPARATOR = re.compile(_BETWEEN)
#: Signs that stand for no letter, and what lies between signs of any kind.
_BREAK = re.compile(rf"(?:[^\w{_SIGNS}]|_)+")
_PIECE = re.compile(r"[^\W_]+")
_REPEAT = re.compile(r"(.)\1+")
_EDGE = re.compile(r"^[^\w@$!|(€£]+|[\W_]+$")


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probability of each letter after the two before it, from all texts of ``docs``."""
    def counts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS ** 3, np.int64)
        for batch in rows:
            for t in batch.column(0).cast(pa.large_binary()):
                s = _SYMBOL[np.frombuffer(b"  " + (t.as_py() or b"") + b" ", np.uint8)]
                total += np.bincount((s[:-2] * LETTERS + s[1:-1]) * LETTERS + s[2:], minlength=LETTERS ** 3)
        seen = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    found = docs.select(text).mapInArrow(counts, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
    n = np.full(LETTERS ** 3, 0.01)
    for row in found.collect():  # at most 27^3 counts
        n[row.code] += row.n
    n = n.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(n / n.sum(2, keepdims=True))


class Restorer:
    """Reads disguised words by the language model ``model``."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()

    @staticmethod
    def _symbol(letter: str) -> int:
        plain = unicodedata.normalize("NFD", letter)[0]
        return ord(plain) - 96 if "a" <= plain <= "z" else 0

    def _options(self, char: str, before: str, spaced: bool) -> list[tuple[str, float]]:
        """What may have been written where ``char`` stands, and its cost."""
        if char.isalpha():
            options = [(char, 0.0)] + ([("", STRETCH)] if char == before else [])
        else:
            options = [(c, SWAP - math.log(len(LOOKALIKES[char]))) for c in LOOKALIKES.get(char, "")] + [("", DROP)]
        return options + [(" " + c, cost + JOIN) for c, cost in options if c] if spaced else options

    def restore(self, chars: Iterable[str], spaced: bool = False) -> str:
        """The likeliest original; ``spaced`` allows word borders between the characters."""
        paths = {(0, 0): (0.0, None)}  # last two symbols -> score, (text before, what was written last)
        before = ""
        for char in chars:
            reached: dict[tuple[int, int], tuple[float, str]] = {}
            options = self._options(char, before, spaced)
            for (a, b), (score, text) in paths.items():
                for written, cost in options:
                    state, total = (a, b), score + cost
                    for letter in written:
                        s = self._symbol(letter)
                        total += self.model[state[0]][state[1]][s]
                        state = (state[1], s)
                    if state not in reached or total > reached[state][0]:
                        reached[state] = (total, (text, written) if written else text)
            paths, before = reached, char
        text = max(paths.items(), key=lambda p: p[1][0] + self.model[p[0][0]][p[0][1]][0])[1][1]
        letters = []
        while text:
            text, written = text
            letters.append(written)
        return "".join(reversed(letters))

    def _plain(self, core: str) -> str:
        return _REPEAT.sub(r"\1", core if core.isalpha() else self.restore(core))

    def words(self, token: str) -> list[str]:
        """The plain words behind one lower-case token: read as one word, and each part
        between signs that stand for no letter; numbers and signs have none."""
        core = _EDGE.sub("", token)
        if core.isalpha():
            return [self._plain(core)]
        parts = _BREAK.split(core)
        # Single letters are spelling, not words.
        readings = ["".join(parts), *(part for p in parts if len(part := _EDGE.sub("", p)) > 1)]
        return list(dict.fromkeys(self._plain(r) for r in dict.fromkeys(readings) if any(map(str.isalpha, r))))

    def pieces(self, token: str) -> list[str]:
        """The words of a token whose signs, look-alikes too, are only punctuation."""
        return [] if token.isalpha() else [self._plain(p) for p in _PIECE.findall(token) if any(map(str.isalpha, p))]

    def spaced_words(self, text: str) -> list[str]:
        """Words spelled out with white space or signs between their letters."""
        words: dict[str, None] = {}
        for match in _SPACED.findall(text):
            run = _SEPARATOR.sub("", f" {match} ")
            if any(map(str.isalpha, run)):  # signs at its ends and stars may also be just that
                for reading in dict.fromkeys((run, _EDGE.sub("", run), run.replace("*", ""))):
                    words.update(dict.fromkeys(_REPEAT.sub(r"\1", w) for w in self.restore(reading, spaced=True).split()))
        return list(words)


def terms(word: str) -> set[str]:
    """A word and its stems (marked by a hyphen), which carry the evidence."""
    return {word} | {word[:n] + "-" for n in (4, 5, 6) if len(word) >= n}


class Judge:
    """The greatest evidence among a text's restored words."""

    LIMIT = 500_000

    def __init__(self, model: np.ndarray, evidence: dict[str, float]):
        self.restorer, self.evidence, self.known = Restorer(model), evidence, {}

    def _word(self, word: str) -> float:
        return max(self.evidence.get(t, 0.0) for t in terms(word))

    def _token(self, token: str) -> float:
        if len(self.known) >= self.LIMIT:
            self.known.clear()
        score = self.known[token] = max(map(self._word, self.restorer.words(token) + self.restorer.pieces(token)), default=0.0)
        return score

    def score(self, text: str | None) -> float:
        text, known = (text or "").lower(), self.known
        best = max((known[t] if t in known else self._token(t) for t in set(text.split())), default=0.0)
        return max([best, *map(self._word, self.restorer.spaced_words(text))])


def _scored(docs: DataFrame, judge, keep: list[str]) -> DataFrame:
    """``keep`` and the raw score of each text; ``judge`` is a broadcast (model, evidence)."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = Judge(*judge.value).score
        for batch in rows:
            raw = pa.array([score(t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), raw], [*keep, "raw"])

    schema = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select("text", *keep).mapInArrow(batches, f"{schema}, raw double")


def _evidence(sample: DataFrame, model: np.ndarray) -> dict[str, float]:
    """Terms found mostly in toxic documents, with the log-odds their counts
    support after one standard error is taken off."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def found(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value)
        for batch in rows:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = {w for t in set(text.lower().split()) for w in restorer.words(t)}
                seen = sorted(set().union(*map(terms, words)))
                yield pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array([label] * len(seen), pa.int64())],
                                                 ["term", "label"])

    toxic, clean = (F.sum(F.when(F.col("label") == v, 1).otherwise(0)) for v in (1, 0))
    total = sample.agg(toxic.alias("t"), clean.alias("c")).first()
    t, c = F.col("t") + 0.5, F.col("c") + 0.5
    odds = F.log(t / ((total.t or 0) + 1)) - F.log(c / ((total.c or 0) + 1)) - F.sqrt(1 / t + 1 / c)
    counted = sample.select("text", F.col("label").cast("long")).mapInArrow(found, "term string, label bigint") \
                    .groupBy("term").agg(toxic.alias("t"), clean.alias("c")).where("t > 1")
    return {r.term: r.odds for r in counted.select("term", odds.alias("odds")).where("odds > 0.5").collect()}


def toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
             per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every row of ``docs``.

    ``labels`` holds the rows to learn from: ``key`` and ``label`` (1 toxic, 0
    not).  The language model counts all texts; the classifier is fitted on at
    most ``per_class`` documents of each label.  Null and empty texts, and all
    texts when there is nothing to learn from, score near the lowest.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    model = character_model(named)
    sample = tables.materialised(labelled_sample(named, labels.withColumnRenamed(key, "id"), per_class, 2 * per_class, key="id"))
    held = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(4)) == 0
    judge = spark.sparkContext.broadcast((model, _evidence(sample.where(~held), model)))
    known = _scored(sample.where(held), judge, ["label"]).toPandas()
    # A score of zero is known to be harmless: it anchors the curve where labels are few.
    slope, base = calibration(np.append(known["raw"], [0.0] * 8), np.append(known["label"], [0] * 8).astype(float))
    score = 1 / (1 + F.exp(-(F.lit(max(slope, 0.0)) * F.col("raw") + F.lit(base))))
    return _scored(named, judge, ["id"]).select(F.col("id").alias(key), score.alias("score"))


FOLDS, HELD_OUT, TOXIC = 3, 1, 0.7


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of ``docs``, learnt from the ``toxic`` labels outside the held-out third."""
    learn = labels.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT).select("doc_id", F.col("toxic").alias("label"))
    return toxicity(docs, learn).select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
                                        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return judged_documents(tables.read(spark, root, "documents"), tables.read(spark, root, "labels"))
