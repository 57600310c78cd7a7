"""Packing documents into training sequences of a fixed token length.

Documents are tokenized where they lie and cut into full sequences and one
remainder each.  The pieces are then dealt at random into groups of bounded
size, and each group is packed by itself by first-fit decreasing.  A tournament
tree over the bins' free space finds the first bin with room in logarithmic
time.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchline.llm import tables

#: Tokens a sequence holds, and the id that ends a document.
SEQUENCE, END = 4096, 2
#: Expected pieces packed together; with token ids a group holds fewer.
GROUP, GROUP_WITH_IDS = 16384, 2048


class WordTokens:
    """Token ids (little-endian 32-bit) of words between white space, remembered.

    For tokenizers that drop white space, split letters and digits from
    punctuation and mark word ends, a text's ids are those of its words in
    turn.  The new words of a text are encoded together, without the normalizer
    where it would change nothing."""

    LIMIT = 1_000_000

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self._coder, self._bare = Tokenizer.from_str(tokenizer), Tokenizer.from_str(tokenizer)
        letters = "a b c d e f g h i j k l m n o p q r s t u v w x y z é"
        if self._coder.normalizer and self._coder.normalizer.normalize_str(letters) == letters:
            self._bare.normalizer = None
        self._ends = np.zeros(self._coder.get_vocab_size(), bool)
        self._ends[[i for token, i in self._coder.get_vocab().items() if token.endswith("</w>")]] = True
        self._known = {"": b""}

    @staticmethod
    def _ids(text: str, coder: Tokenizer) -> np.ndarray:
        return np.array(coder.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _word(self, word: str) -> bytes:
        ids = self._known.get(word)
        if ids is None:
            stem = word.rstrip(".,")
            if stem != word and stem.lower()[-1:].isalnum():  # the small form of a capital can end in a mark that joins the sign
                ids = self._word(stem) + self._word(word[len(stem):])
            elif word.isascii() and word != word.lower() and "<" not in word:  # special tokens are such only as they are written
                ids = self._word(word.lower())
            else:
                ids = self._ids(word, self._coder).tobytes()
            self._known[word] = ids
        return ids

    def _learn_plain(self, words: list[str], coder: Tokenizer) -> None:
        """Encode words of letters, each of which ends in one word-end token."""
        ids = self._ids(" ".join(words), coder)
        ends = np.flatnonzero(self._ends[ids]) + 1
        if len(ends) == len(words):
            raw, ends = ids.tobytes(), (4 * ends).tolist()
            self._known.update(zip(words, [raw[a:b] for a, b in zip([0, *ends], ends)]))

    def _learn(self, words: set[str]) -> None:
        stems = {w.lower() if w.isascii() else w for w in [w.rstrip(".,") for w in words]}.difference(self._known)
        plain = [w for w in stems if w.isalpha()]
        small = [w for w in plain if w.isascii() or w == w.lower() and unicodedata.is_normalized("NFKC", w)]
        self._learn_plain(small, self._bare)
        self._learn_plain([w for w in plain if w not in self._known], self._coder)
        for w in words:
            self._word(w)

    def text(self, text: str | None) -> bytes:
        # Only white space that every tokenizer knows splits here; the rest is left to it.
        words = (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        if len(self._known) >= self.LIMIT:
            self._known = {"": b""}
        if new := set(words).difference(self._known):
            self._learn(new)
        return b"".join(map(self._known.__getitem__, words))


@lru_cache(maxsize=1)
def _word_tokens(tokenizer: str) -> WordTokens:
    """One table a worker process, kept from task to task."""
    return WordTokens(tokenizer)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE, end: int = END,
                 text: str = "text", key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Documents as runs of at most ``length`` tokens, the end id included:
    ``key, start, length, ids_crc32, doc_tokens`` and, if asked, ``ids``
    (little-endian 32-bit).  A null text has only the end id."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    last = np.array([end], "<u4").tobytes()
    names = [key, "start", "length", "ids_crc32", "doc_tokens", "ids"][:6 if with_ids else 5]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(tokenizer.value)
        for batch in rows:
            out = []
            for at, t in enumerate(batch.column(1)):
                ids = words.text(t.as_py()) + last
                for start in range(0, len(ids), 4 * length):
                    part = ids[start:start + 4 * length]
                    out.append((at, start // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4, part)[:len(names)])
            columns = list(zip(*out)) or [()] * len(names)
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(columns[0], pa.int64()))]
                                             + [pa.array(c, k) for c, k in zip(columns[1:], kinds)], names)

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    return docs.select(key, text).mapInArrow(batches, schema + ", ids binary" * with_ids)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, none over ``capacity``: from the longest
    down, each goes to the first bin with room.

    ``free`` is a tournament tree: leaves hold the bins' free space, each inner
    node the greater of its two children."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[item]), 1
        while node < leaves:
            node = 2 * node + (free[2 * node] < size)
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most
    ``capacity``; the rows of a sequence lie end to end from offset 0."""
    pieces = tables.materialised(pieces)
    groups = pieces.count() // group + 1
    columns = pieces.columns

    def packed(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values([c for c in columns if c != "ids"], ignore_index=True)
        bins, part["offset"] = first_fit_decreasing(part["length"].to_numpy(), capacity)
        return part.assign(sequence_id=part["_group"] * (1 << 32) + bins)[[*columns, "sequence_id", "offset"]]

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*[c for c in columns if c != "ids"]), F.lit(groups)))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return dealt.groupBy("_group").applyInPandas(packed, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE, end: int = END,
                   text: str = "text", key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Every token of ``docs`` in one piece of one sequence.

    One row per piece, as :func:`token_pieces` describes it, with its
    ``sequence_id`` and ``offset`` there.  Null and empty texts take one token,
    repeated rows are packed each, and an empty table gives no sequence.
    """
    pieces = token_pieces(docs, tokenizer_file, length, end, text, key, with_ids)
    return pack(pieces, length, GROUP_WITH_IDS if with_ids else GROUP)


def token_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids`` (little-endian 32-bit, unpadded) from pieces packed with their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"))


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens."""
    return pack_documents(tables.read(spark, root, "documents"), default_tokenizer())
