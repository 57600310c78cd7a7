"""Text quality by a byte-level convolutional network in NumPy.

Learned filters slide over the UTF-8 bytes of a document.  Their mean response
in overlapping chunks, which together cover the whole document, goes through a
small layer of units; each unit keeps its greatest value over all chunks, and
these maxima combine into one probability.  The network is trained on a
bounded sample of labelled documents and applied where the documents lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import tables
from pitchline.llm.training import fold, labelled_sample, sigmoid

#: Bytes a filter sees, filters, and units over their chunk means.
WIDTH, FILTERS, UNITS = 5, 16, 16
#: A chunk is two neighbouring blocks of this many bytes, so chunks overlap by half.
BLOCK = 128
#: Bounds of the training: documents of each label, and passes over them.
SAMPLE_PER_CLASS, EPOCHS = 1500, 5
#: Blocks computed at once when scoring.
_SLAB = 4096


def blocks(text: bytes) -> np.ndarray:
    """The bytes in rows of ``BLOCK``, at least two, padded with zeros."""
    rows = max(2, -(-len(text) // BLOCK))
    return np.frombuffer(text.ljust(rows * BLOCK, b"\0"), np.uint8).reshape(rows, BLOCK)


class Network:
    """Parameters and passes of the classifier."""

    def __init__(self, seed: int = 7):
        r = np.random.default_rng(seed)
        self.p = {"filters": r.normal(0, 0.5, (WIDTH, 256, FILTERS)), "bias": np.zeros(FILTERS),
                  "units": r.normal(0, 1.5, (FILTERS, UNITS)), "shift": r.normal(0, 0.5, UNITS),
                  "out": r.normal(0, 0.3, UNITS), "base": np.zeros(1)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _respond(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Filter responses at every byte (zero on padding), and the number of bytes in each row."""
        flat = np.concatenate([rows.ravel(), np.zeros(WIDTH - 1, np.uint8)])
        a = self.p["filters"][0][flat[:rows.size]]
        for k in range(1, WIDTH):
            a += self.p["filters"][k][flat[k:k + rows.size]]
        a += self.p["bias"]
        np.maximum(a, 0, out=a)
        a[flat[:rows.size] == 0] = 0
        return a, (rows > 0).sum(1)

    def _chunks(self, sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Mean response of each block with its successor."""
        return (sums[:-1] + sums[1:]) / np.maximum(sizes[:-1] + sizes[1:], 1)[:, None]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each whole text."""
        parts = [blocks(t) for t in texts]
        if not parts:
            return np.zeros(0)
        starts = np.cumsum([0] + [len(b) for b in parts])
        rows = np.concatenate(parts)
        sums, sizes = np.empty((len(rows), FILTERS), np.float32), np.empty(len(rows))
        for at in range(0, len(rows), _SLAB):
            a, sizes[at:at + _SLAB] = self._respond(rows[at:at + _SLAB])
            sums[at:at + _SLAB] = a.reshape(-1, BLOCK, FILTERS).sum(1)
        hidden = np.maximum(self._chunks(sums, sizes) @ self.p["units"] + self.p["shift"], 0)
        hidden[starts[1:-1] - 1] = 0  # the chunk that would join two documents
        pooled = np.maximum.reduceat(hidden, starts[:-1])
        return sigmoid(pooled @ self.p["out"] + self.p["base"][0])

    def _gradients(self, docs: list[np.ndarray], y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the log loss over a batch of documents given as blocks."""
        rows, p = np.concatenate(docs), self.p
        starts = np.cumsum([0] + [len(d) for d in docs])
        a, sizes = self._respond(rows)
        means = self._chunks(a.reshape(-1, BLOCK, FILTERS).sum(1), sizes)
        z = np.maximum(means @ p["units"] + p["shift"], 0)
        z[starts[1:-1] - 1] = 0
        best = np.stack([s + z[s:e].argmax(0) for s, e in zip(starts[:-1], [*starts[1:-1], len(z)])])
        units = np.arange(UNITS)
        pooled = z[best, units]
        error = ((sigmoid(pooled @ p["out"] + p["base"][0]) - y) / len(y)).astype(np.float32)
        dz = np.zeros_like(z)
        np.add.at(dz, (best, units), error[:, None] * p["out"] * (pooled > 0))
        dmeans = (dz @ p["units"].T) / np.maximum(sizes[:-1] + sizes[1:], 1)[:, None]
        dsums = np.zeros((len(rows), FILTERS), np.float32)
        dsums[:-1] += dmeans
        dsums[1:] += dmeans
        live = np.flatnonzero(dsums.any(1))  # only chunks that won a maximum pass anything back
        da = (np.repeat(dsums[live], BLOCK, 0) * (a.reshape(-1, BLOCK, FILTERS)[live].reshape(-1, FILTERS) > 0))
        at = (live[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        flat = np.concatenate([rows.ravel(), np.zeros(WIDTH - 1, np.uint8)]).astype(np.int64)
        filters = np.arange(FILTERS)
        table = [np.bincount((flat[at + k][:, None] * FILTERS + filters).ravel(), da.ravel(), 256 * FILTERS)
                 .reshape(256, FILTERS) for k in range(WIDTH)]
        return {"filters": np.stack(table), "bias": da.sum(0), "units": means.T @ dz, "shift": dz.sum(0),
                "out": error @ pooled, "base": np.array([error.sum()])}

    def train(self, texts: list[bytes], labels: list[int], seed: int = 7) -> "Network":
        """Fit by Adam on whole texts, both labels drawn alike."""
        r, y = np.random.default_rng(seed), np.array(labels, float)
        parts = [blocks(t) for t in texts]
        if len(set(labels)) < 2:
            self.p["base"][0] = {(): 0.0, (0,): -2.0, (1,): 2.0}[tuple(set(labels))]
            self.p["out"][:] = 0
            return self
        moments = {k: [np.zeros_like(v, np.float64), np.zeros_like(v, np.float64)] for k, v in self.p.items()}
        steps, batch = EPOCHS * max(20, -(-len(parts) // 64)), 64
        classes = [np.flatnonzero(y == c) for c in (0, 1)]
        for step in range(1, steps + 1):
            chosen = np.concatenate([r.choice(c, batch // 2) for c in classes])
            grads = self._gradients([parts[i] for i in chosen], y[chosen])
            rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                self.p[k] -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self


def quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
            per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every row of ``docs``, its whole text read.

    ``labels`` holds the rows to learn from: ``key`` and ``label`` (1 good, 0
    poor), of which at most ``per_class`` documents of each label are used.
    Null and empty texts get the score of an empty document.  With one label
    only, every score leans to it; with none it is a half.
    """
    sample = labelled_sample(docs, labels, per_class, 2 * per_class, text, key)
    known = sorted((r.id, r.label, r.text) for r in sample.collect())
    network = Network().train([t.encode() for _, _, t in known], [int(label) for _, label, _ in known])
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t.as_py() or b"" for t in part.column(1).cast(pa.large_binary())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shared.value.scores(texts), pa.float64())], [key, "score"])

    return docs.select(key, text).mapInArrow(batches, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")


FOLDS, HELD_OUT, GOOD = 4, 2, 0.7


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the ``quality`` labels outside the held-out fourth."""
    learn = tables.read(spark, root, "labels").where(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    scored = quality(tables.read(spark, root, "documents"), learn.select("doc_id", F.col("quality").alias("label")))
    return scored.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
