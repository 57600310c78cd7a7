"""Language identification from character n-grams.

Texts become TF-IDF vectors over hashed runs of one to three letters.  A sparse
multinomial logistic regression, trained online by follow-the-regularised-leader
with elastic-net penalties, gives every known language a score, and a
temperature fitted on texts kept out of the training turns the scores into
probabilities that can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import tables
from pitchline.llm.training import fold, labelled_sample

#: Hashed n-gram features, and the bounds of the sample the classifier is fitted on.
BITS = 13
SAMPLE_PER_LANGUAGE, SAMPLE = 800, 8000
#: Follow-the-regularised-leader: learning rate, its delay, and the two penalties.
RATE, DELAY, L1, L2 = 0.5, 1.0, 0.02, 0.01
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed letter n-grams of a whole text; none without a letter."""
    s = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32)
    letter = _letters()[s]
    if not letter.any():
        return None
    s = np.where(letter, s, np.uint32(32))
    one = s * np.uint32(0x9E3779B1)
    two = one[:-1] + s[1:] * np.uint32(0x85EBCA77)
    three = two[:-1] + s[2:] * np.uint32(0xC2B2AE3D)
    return sum(np.bincount((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BITS), minlength=1 << BITS)
               for h in (one, two, three))


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many of ``docs`` each feature occurs, and (last) their number."""
    def counts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BITS) + 1, np.int64)
        for batch in rows:
            for t in batch.column(0):
                if (n := ngram_counts(t.as_py())) is not None:
                    total[:-1] += n > 0
                    total[-1] += 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["feature", "n"])

    out = np.zeros((1 << BITS) + 1)
    for r in docs.select("text").mapInArrow(counts, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        out[r.feature] = r.n
    return out


class Classifier:
    """Languages, inverse document frequencies, weights and temperature."""

    def __init__(self, languages: list[str], frequencies: np.ndarray):
        self.languages = languages
        self.idf = (np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1).astype(np.float32)
        self.weights = np.zeros((1 << BITS, len(languages)), np.float32)
        self.temperature = 1.0

    def vectors(self, counts: list[np.ndarray]) -> np.ndarray:
        x = np.log1p(np.array(counts, np.float32)) * self.idf
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        s = x @ self.weights / self.temperature
        e = np.exp(s - s.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def train(self, counts: list[np.ndarray], labels: np.ndarray, passes: int = 3) -> "Classifier":
        """Learn from four fifths of the texts and fit the temperature on the rest."""
        order = np.random.default_rng(5).permutation(len(counts))
        kept, learn = order[::5], np.setdiff1d(order, order[::5]) if len(order) > 20 else order
        z, n = np.zeros(self.weights.shape), np.zeros(self.weights.shape)
        for i in np.concatenate([np.random.default_rng(p).permutation(learn) for p in range(passes)]):
            x = self.vectors([counts[i]])[0]
            on = np.flatnonzero(x)
            zi, ni = z[on], n[on]
            w = np.where(np.abs(zi) > L1, (np.sign(zi) * L1 - zi) / ((DELAY + np.sqrt(ni)) / RATE + L2), 0)
            s = np.exp((s := x[on] @ w) - s.max())
            g = np.outer(x[on], s / s.sum() - (np.arange(len(s)) == labels[i]))
            grown = ni + g * g
            z[on] += g - (np.sqrt(grown) - np.sqrt(ni)) / RATE * w
            n[on] = grown
        self.weights = np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((DELAY + np.sqrt(n)) / RATE + L2), 0).astype(np.float32)
        x, y = self.vectors([counts[i] for i in kept]), labels[kept]
        losses = {}
        for self.temperature in np.geomspace(0.02, 5, 60):
            losses[self.temperature] = -np.log(self.probabilities(x)[np.arange(len(y)), y] + 1e-9).mean()
        self.temperature = min(losses, key=losses.get)
        return self

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [(i, n) for i, t in enumerate(texts) if (n := ngram_counts(t)) is not None]
        if known and self.languages:
            p = self.probabilities(self.vectors([n for _, n in known]))
            for (i, _), best, row in zip(known, p.argmax(1), p):
                languages[i], scores[i] = self.languages[best], float(row[best])
        return languages, scores


def identify(docs: DataFrame, known: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, lang_pred, score`` of every row of ``docs``.

    ``known`` holds the documents to learn from (``key, text, label``): feature
    statistics come from all of them, the classifier from at most
    ``SAMPLE_PER_LANGUAGE`` a language and ``SAMPLE`` in all.  Texts that are
    null or have no letter, and all texts when nothing is known, are ``und``
    with score 0.
    """
    known = known.where("label IS NOT NULL")
    sample = [(n, r.label) for r in sorted(labelled_sample(known, known, SAMPLE_PER_LANGUAGE, SAMPLE).collect())
              if (n := ngram_counts(r.text)) is not None]
    languages = sorted({label for _, label in sample})
    model = Classifier(languages, _document_frequencies(known))
    if languages:
        model.train([n for n, _ in sample], np.array([languages.index(label) for _, label in sample]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                found, scores = shared.value.predict(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found), pa.array(scores, pa.float64())],
                                                 [key, "lang_pred", "score"])

    return docs.select(key, text).mapInArrow(batches, f"`{key}` {docs.schema[key].dataType.simpleString()}, lang_pred string, score double")


FOLDS, HELD_OUT = 3, 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from the known languages outside the held-out third."""
    docs = tables.read(spark, root, "documents")
    learn = docs.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT).select("doc_id", "text", F.col("lang").alias("label"))
    return identify(docs, learn).select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score")
