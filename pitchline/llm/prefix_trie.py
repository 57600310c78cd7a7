"""Prefix trie of conversations: which openings are shared, and what sharing saves.

Conversations are sorted by their turns, so those that begin alike are
neighbours.  A sparse table over the number of turns that neighbours share
answers range minima at once.  With it the members of every prefix are found by
two binary searches, one to the left and one to the right, without walking a
tree or keeping a stack.

The order is cut into blocks that are searched apart.  Only a prefix that
reaches the edge of a block can have members elsewhere.  Those edge prefixes,
at most two conversations' worth a block, are added up over all blocks first,
and each block then reports its prefixes with the totals at hand.  A group of
equal conversations may therefore span any number of blocks.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.llm import tables

#: Turns aimed at in a block, hex digits that stand for a turn, and ids in one piece of a list of ends.
BLOCK_TURNS, DIGITS, IDS = 200_000, 32, 512
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_EDGE = "block int, node long, prefix string, n long, conv long, ends long"


class SparseTable:
    """Minima over any stretch of an array, for many stretches at a time."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 1 << len(self.rows) <= len(values):
            half, last = 1 << len(self.rows) - 1, self.rows[-1]
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def right(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """First position after ``at`` with a value below ``least``."""
        at = at + 1
        for k in reversed(range(len(self.rows))):
            row = self.rows[k]
            at = at + (((at < len(row)) & (row[np.minimum(at, len(row) - 1)] >= least)) << k)
        return at

    def left(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Last position up to ``at`` with a value below ``least``; the first value must be."""
        for k in reversed(range(len(self.rows))):
            low = at - (1 << k) + 1
            at = at - (((low >= 0) & (self.rows[k][np.maximum(low, 0)] >= least)) << k)
        return at

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Least value of each stretch from ``start`` up to ``end``."""
        out = np.empty(len(start), self.rows[0].dtype)
        level = np.log2(end - start).astype(int)
        for k, row in enumerate(self.rows):
            at = level == k
            out[at] = np.minimum(row[start[at]], row[end[at] - (1 << k)])
        return out


class _Prefixes:
    """The distinct prefixes of a block of sorted conversations.

    A prefix is numbered at the first row it belongs to, so the prefixes that
    continue it have the numbers from its own up to ``first[end]``."""

    def __init__(self, block: pd.DataFrame):
        self.paths, self.ids = block["path"].tolist(), block["conv_id"].to_numpy()
        turns = np.array([len(p) for p in self.paths]) // DIGITS
        shared = np.array([-1, *map(_shared_turns, self.paths, self.paths[1:])])
        table = SparseTable(shared)
        self.first = np.concatenate([[0], np.cumsum(turns - shared)])
        self.row = np.repeat(np.arange(len(turns)), turns - shared)
        self.depth = np.arange(len(self.row)) - self.first[self.row] + shared[self.row] + 1
        self.end = table.right(self.row, self.depth)
        self.n, self.conv = self.end - self.row, SparseTable(self.ids).least(self.row, self.end)
        # A row's first new prefix continues one that it shares with the row before it.
        opening = table.left(self.row, np.maximum(self.depth - 1, 0))
        self.parent = np.maximum(self.first[opening] + self.depth - shared[opening] - 2, 0)
        copy = (shared == turns) & (np.roll(turns, 1) == turns)
        originals, copies = np.flatnonzero(~copy), np.zeros(len(turns), int)
        copies[originals] = np.diff(np.append(originals, len(turns)))
        self.ends = np.where(self.depth == turns[self.row], copies[self.row], 0)
        self.edge = np.flatnonzero((self.row == 0) | (self.end == len(turns)))


def _shared_turns(a: str, b: str) -> int:
    """Turns that two conversations have in common from the start."""
    return bisect_left(range(min(len(a), len(b)) // DIGITS), True, key=lambda n: a[:DIGITS * (n + 1)] != b[:DIGITS * (n + 1)])


def _prefix_names(path: str) -> list[str]:
    """A digest for each prefix of a conversation, the empty one first."""
    digest = hashlib.sha256()
    names = [digest.hexdigest()]
    for at in range(0, len(path), DIGITS):
        digest.update(path[at:at + DIGITS].encode())
        names.append(digest.hexdigest())
    return names


def _edges(block: pd.DataFrame) -> pd.DataFrame:
    """The prefixes of one block that may have members in others."""
    block = block.sort_values(["path", "conv_id"], ignore_index=True)
    p = _Prefixes(block)
    names = {0: _prefix_names(p.paths[0]), 1: _prefix_names(p.paths[-1])}
    return pd.DataFrame({"block": block["block"].iloc[0], "node": p.edge,
                         "prefix": [names[int(p.row[i] > 0)][p.depth[i]] for i in p.edge],
                         "n": p.n[p.edge], "conv": p.conv[p.edge], "ends": p.ends[p.edge]})


def _joined(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def _report(block: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """The prefixes of one block.  Those at its edges bear their name, have only
    this block's share of the sums, and list their ends in numbered parts."""
    block = block.sort_values(["path", "conv_id"], ignore_index=True)
    p = _Prefixes(block)
    at, ends, mine = edges["node"].to_numpy(), p.ends.copy(), np.ones(len(p.row), bool)
    p.n[at], p.conv[at], ends[at], mine[at] = (edges[c].to_numpy() for c in ("n", "conv", "ends", "owned"))
    sizes = block["chars"].map(len).to_numpy()
    chars = np.concatenate([[0], *block["chars"]]).astype(np.int64)
    last_text = np.where(p.depth > 0, chars[(np.cumsum(sizes) - sizes)[p.row] + p.depth], 0)

    def subtree(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[p.first[p.end]] - total[:-1]

    out = pd.DataFrame({
        "conv_id": p.conv, "depth": p.depth, "parent_conv_id": p.conv[p.parent], "n_convs": p.n,
        "n_children": np.bincount(p.parent[mine & (p.depth > 0)], minlength=len(p.n)),
        "n_leaves": subtree(mine & (p.n == ends)), "saved_tokens": subtree(mine * (p.n - 1) * last_text),
        "ends_sha256": hashlib.sha256().hexdigest(), "prefix": "", "block": block["block"].iloc[0], "part": 0, "ends": b""})
    out.loc[at, "prefix"] = edges["prefix"].to_numpy()
    ended = {node: p.ids[p.row[node]:p.row[node] + p.ends[node]] for node in np.flatnonzero(p.ends)}
    lists = []
    for node in at:
        ids = ended.pop(node, [])
        lists += [{"prefix": out.at[node, "prefix"], "part": i + 1, "ends": _joined(ids[i:i + IDS])} for i in range(0, len(ids), IDS)]
    out.loc[list(ended), "ends_sha256"] = [hashlib.sha256(_joined(ids)).hexdigest() for ids in ended.values()]
    return pd.concat([out, out.iloc[[0] * len(lists)].assign(**pd.DataFrame(lists).to_dict("list"))])


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each prefix from its rows in all blocks, which follow each other."""
    names = [c.split()[0] for c in NODE.split(", ")]
    node, prefix, digest = None, None, None
    for batch in batches:
        done = []
        for row in batch.to_dict("records"):
            if row["prefix"] != prefix:
                done += [node] * (node is not None)
                node, prefix, digest = {c: row[c] for c in names}, row["prefix"], hashlib.sha256()
            elif not row["part"]:
                node.update({c: node[c] + row[c] for c in ("n_children", "n_leaves", "saved_tokens")})
            if row["part"]:
                digest.update(b"," * (node["ends_sha256"] != hashlib.sha256().hexdigest()) + row["ends"])
                node["ends_sha256"] = digest.hexdigest()
        yield pd.DataFrame(done, columns=names)
    yield pd.DataFrame([node] * (node is not None), columns=names)


def gathered(turns: DataFrame, *keys: str) -> DataFrame:
    """``keys, turns``: one row per conversation from rows with ``turn, role,
    text``.  Turns are in order of ``turn``, null first, then role and text; a
    null role or text becomes empty."""
    row = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return turns.groupBy(*keys).agg(F.transform(F.sort_array(F.collect_list(row)), lambda t: t.dropFields("turn")).alias("turns"))


def prefix_trie(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every distinct opening of the conversations ``conv_id, turns``.

    A node is a sequence of first turns, from the empty one at depth 0.  Its
    members are the conversations that begin so.  One row per node: its
    smallest member and that of its parent, the numbers of members, of children
    and of childless nodes below it (itself included), ``saved_tokens`` (code
    points that sharing each text below it would save) and ``ends_sha256``, a
    digest of the members that end there.

    Conversations without turns belong to the root alone, equal ones share all
    their nodes, and rows without an id are left out.  Roles and texts may be
    of any length.  An empty table gives no node.
    """
    turn = lambda t: F.left(F.sha2(F.concat(F.char_length(t["role"]), F.lit(" "), t["role"], t["text"]), 256), F.lit(DIGITS))
    paths = tables.materialised(conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.array_join(F.transform("turns", turn), "").alias("path"),
        F.transform("turns", lambda t: F.char_length(t["text"])).alias("chars")))
    blocks = (paths.agg(F.sum(F.size("chars") + 1)).first()[0] or 0) // block_turns + 1
    ordered = tables.materialised(paths.repartitionByRange(blocks, "path", "conv_id").withColumn("block", F.spark_partition_id()))
    edges = ordered.groupBy("block").applyInPandas(_edges, _EDGE)
    same = Window.partitionBy("prefix")
    edges = edges.select("block", "node", "prefix", (F.col("block") == F.min("block").over(same)).alias("owned"),
                         F.sum("n").over(same).alias("n"), F.min("conv").over(same).alias("conv"), F.sum("ends").over(same).alias("ends"))
    nodes = tables.materialised(ordered.groupBy("block").cogroup(edges.groupBy("block")).applyInPandas(
        _report, NODE + ", prefix string, block int, part int, ends binary"))
    names = [c.split()[0] for c in NODE.split(", ")]
    shared = nodes.where("prefix != ''").repartition("prefix").sortWithinPartitions("prefix", "block", "part").mapInPandas(
        _add_up, NODE)
    return nodes.where("prefix = ''").select(names).unionByName(shared) \
                .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
