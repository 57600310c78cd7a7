"""License texts and notices in documents.

The templates' letters and digits are fingerprinted by winnowing, and the
fingerprints form an inverted index.  Every position of a document is looked up
in it, so any passage that shares enough characters with a template makes that
template a candidate near a known place.  A banded alignment of the words there
then decides how much of the notice is present and where.  Words that tell
variants apart (versions, Lesser, Affero, ND, SA) must be the notice's own.

Whole license texts are candidates where half of their fingerprints lie close
together; they are compared word by word, whatever was put in or left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitchline.llm import tables

#: Whole texts, by SPDX identifier.
TEXTS = {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
_GNU = {"GPL": ("General", ("1.0", "2.0", "3.0")), "LGPL": ("Lesser General", ("2.1", "3.0")),
        "AGPL": ("Affero General", ("3.0",)), "GFDL": ("Free Documentation", ("1.1", "1.2", "1.3"))}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _notices() -> dict[str, list[str]]:
    """Usual notices, by SPDX identifier."""
    names = {"Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"], "MIT": ["MIT License"],
             "ISC": ["ISC License"], "Zlib": ["zlib License"], "BSL-1.0": ["Boost Software License, Version 1.0"],
             "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
             "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
             "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0"],
             "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0"]}
    more = {"LicenseRef-BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                               "provided that the following conditions are met"],  # the opening that all variants share
            "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files"]}
    for version in ("1.1", "2.0"):
        names[f"MPL-{version}"] = [f"Mozilla Public License, {v} {version}" for v in ("version", "v.")] + [f"Mozilla Public License {version}"]
        more[f"MPL-{version}"] = [f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}"]
    for short, (kind, versions) in _GNU.items():
        for v in versions:
            n = v.removesuffix(".0")
            full = [f"GNU {kind}{' Public' * (short != 'GFDL')} License"]
            full += ["GNU Library General Public License"] * (short == "LGPL")
            names[f"{short}-{v}"] = [f"{f}{mark}{n}" for f in full for mark in (", version ", " v", " ")] + [f"{short}v{n}", f"{short} {n}", f"{short} version {n}"]
            more[f"{short}-{v}"] = [f"{f} Version {n}" for f in full] + [f"This work is licensed under the {f}, version {n}" for f in full] + [
                f"under the terms of the {f} as published by the Free Software Foundation, {which} {n} of the License"
                for f in full for which in ("either version", "version")]
    names["LGPL-2.0"] = ["GNU Library General Public License, version 2", "LGPLv2", "LGPL 2"]
    more["LGPL-2.0"] = ["under the terms of the GNU Library General Public License as published by the Free Software Foundation, "
                        "either version 2 of the License"]
    for code, long in _CC.items():
        for v, where in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")):
            names[f"CC-{code}-{v}"] = [f"CC {code} {v}", f"Creative Commons {long} {v} {where} License", f"Creative Commons {long} {v}"]
    verbs = ("Licensed under", "Released under", "Distributed under", "Available under", "Under the terms of")
    return {name: [f"SPDX-License-Identifier: {name}", *more.get(name, []),
                   *(f"{verb} {article}{n}" for n in names.get(name, []) for verb in verbs for article in ("", "the ", "a "))]
            for name in names.keys() | more.keys() | TEXTS.keys()}


TEMPLATES = _notices()
#: Characters hashed together, fingerprints a window chooses from, and words the alignment may drift.
GRAM, WINDOW, BAND = 10, 4, 6
#: Share of a notice's words that must be present in order.
COVERAGE = 0.9

_PLAIN = np.zeros(256, np.uint8)
for _c in b"abcdefghijklmnopqrstuvwxyz0123456789":
    _PLAIN[_c] = _PLAIN[bytes([_c]).upper()[0]] = _c
#: Words that tell the variants of a license apart; those in a title name its family.
_VARIANT = re.compile(rb"v?[0-9][0-9.]*|affero|lesser|library|n[cd]|sa|noncommercial|noderiv[a-z]*|sharealike|[al]?gplv?[0-9.]*")
_FAMILY = {b"affero", b"lesser", b"library"}
_WORD = re.compile(rb"[A-Za-z0-9]+(?:\.[0-9]+)?")


def _hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``GRAM`` letters and digits, and the byte where it starts."""
    plain = _PLAIN[np.frombuffer(text, np.uint8)]
    at = np.flatnonzero(plain)
    chars = plain[at].astype(np.uint64)
    n = len(chars) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64), at[:0]
    h = np.zeros(n, np.uint64)
    for i in range(GRAM):
        h = h * np.uint64(1_000_003) + chars[i:n + i]
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h, at[:n]


def _words(text: bytes) -> list[bytes]:
    return [w.lower().removesuffix(b".0") for w in _WORD.findall(text)]


def _variant(words: list[bytes]) -> list[bytes]:
    return [w for w in words if _VARIANT.fullmatch(w)]


class Index:
    """Winnowed fingerprints of all notices, sorted, with a bit table in front."""

    def __init__(self, templates: dict[str, list[str]], texts: dict[str, str]):
        self.notices = [(name, text.encode()) for name, texts in sorted(templates.items()) for text in texts]
        self.words = [_words(text) for _, text in self.notices]
        self.sets = [set(words) for words in self.words]
        self.reach = max((2 * len(text) + 200 for _, text in self.notices), default=0)
        entries = set()
        for notice, (_, text) in enumerate(self.notices):
            h, at = _hashes(text)
            for i in range(max(1, len(h) - WINDOW + 1)):
                best = i + int(h[i:i + WINDOW].argmin())
                entries.add((int(h[best]), notice, len(_WORD.findall(text[:at[best]]))))
        self.entries = sorted(entries)
        self.keys = np.array([e[0] for e in self.entries], np.uint64)
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self.keys >> np.uint64(48)] = True
        self.texts = []  # name, words, letters, fingerprints
        for name, text in sorted(texts.items()):
            h, _ = _hashes(text.encode())
            chosen = {int(h[i:i + WINDOW].min()) for i in range(max(1, len(h) - WINDOW + 1))}
            self.texts.append((name, _words(text.encode()), len(h) + GRAM, np.array(sorted(chosen), np.uint64)))
        self.in_texts = np.zeros(1 << 22, bool)
        for *_, prints in self.texts:
            self.in_texts[prints >> np.uint64(42)] = True

    def scan(self, text: bytes, least: float) -> list[tuple[str, float, int, int]]:
        """``(license, coverage, start, end)`` of each notice, as byte offsets; of
        overlapping findings the one with the most matched words stays."""
        h, at = _hashes(text)
        maybe = np.flatnonzero(self.seen[h >> np.uint64(48)])
        first, last = (np.searchsorted(self.keys, h[maybe], side) for side in ("left", "right"))
        found, done = [], {}
        for i, a, b in zip(maybe.tolist(), first.tolist(), last.tolist()):
            near = set(_words(text[max(0, int(at[i]) - self.reach):int(at[i]) + self.reach])) if a < b else set()
            for _, notice, word in self.entries[a:b]:
                # Too many words missing nearby: no alignment can reach the coverage.
                if at[i] >= done.get(notice, 0) and len(self.sets[notice] - near) <= (1 - least) * len(self.words[notice]) + 1e-9:
                    hit = self._align(text, int(at[i]), notice, word)
                    wanted = self.words[notice]
                    if hit[0] >= least * len(wanted) and _variant(_words(text[hit[1]:hit[2]])) == _variant(wanted):
                        found.append((*hit, self.notices[notice][0], len(wanted)))
                        done[notice] = hit[2]
        found += self._whole(text, h, at, least)
        kept: list[tuple] = []
        for words, start, end, name, length in sorted(found, key=lambda f: (-f[0], -f[0] / f[4], f[1], f[3])):
            if all(end <= s or start >= e for _, _, s, e in kept):
                kept.append((name, words / length, start, end))
        return sorted(kept, key=lambda k: k[2])

    def _whole(self, text: bytes, h: np.ndarray, at: np.ndarray, least: float) -> Iterator[tuple[int, int, int, str, int]]:
        """``(matched words, start, end, license, its words)`` of each whole license text."""
        maybe = np.flatnonzero(self.in_texts[h >> np.uint64(42)])
        for name, wanted, letters, prints in self.texts:
            if 2 * len(maybe) < len(prints):
                continue
            places = maybe[np.isin(h[maybe], prints)]
            i = 0
            while 2 * (len(places) - i) >= len(prints):
                first, last = int(places[i]), int(places[i]) + letters * 3 // 2
                here = places[i:np.searchsorted(places, last)]
                i = int(np.searchsorted(places, first + letters // 4 + 1))
                if 2 * len(np.unique(h[here])) < len(prints):
                    continue
                low, high = int(at[max(0, first - 100)]), int(at[last]) if last < len(at) else len(text)
                around = [(m.group().lower().removesuffix(b".0"), low + m.start(), low + m.end()) for m in _WORD.finditer(text[low:high])]
                blocks = SequenceMatcher(None, wanted, [w for w, _, _ in around]).get_matching_blocks()
                runs = [b for b in blocks if b.size >= 3]
                matches = sum(b.size for b in runs)
                if matches < least * len(wanted):
                    continue
                start, end = runs[0].b, runs[-1].b + runs[-1].size
                title = {w for w, _, _ in around[max(0, start - 3):start + 12]} & _FAMILY
                if title <= set(wanted[:12]):
                    yield matches, around[start][1], around[end - 1][2], name, len(wanted)
                i = max(i, int(np.searchsorted(places, np.searchsorted(at, around[end - 1][2]))))

    def _align(self, text: bytes, at: int, notice: int, word: int) -> tuple[int, int, int]:
        """Most words of a notice found in order near ``at``, where its word number
        ``word`` is expected, and the bytes they span."""
        wanted = self.words[notice]
        reach = 2 * len(self.notices[notice][1]) + 200
        low = max(0, at - reach)
        around = [(m.group().lower().removesuffix(b".0"), low + m.start(), low + m.end()) for m in _WORD.finditer(text[low:at + reach])]
        here = next((i for i, w in enumerate(around) if w[2] > at), len(around))
        base = here - word
        best = {}  # words of the document used so far -> (matches, -start, end)
        for i, w in enumerate(wanted):
            now, left = {}, (0, -len(text), 0)
            for j in range(max(0, base + i - BAND), min(len(around), base + i + BAND + 1)):
                token, start, end = around[j]
                new = max(best.get(j, (0, -len(text), 0)), left)
                if token == w:
                    before = best.get(j - 1, (0, -len(text), 0))
                    new = max(new, (before[0] + 1, before[1] if before[0] else -start, end))
                now[j] = left = new
            best = now
        matches, start, end = max(best.values(), default=(0, 0, 0))
        return matches, -start, end


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = COVERAGE,
                  text: str = "text", key: str = "doc_id", texts: dict[str, str] = TEXTS) -> DataFrame:
    """One row per notice found in ``docs``: ``key, license, coverage`` (share of
    the notice's words present in order) and its span ``start, end`` in code points.

    Null and empty texts have none; a notice that occurs twice is listed twice.
    """
    index = docs.sparkSession.sparkContext.broadcast(Index(templates, texts))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = []
            for i, t in enumerate(batch.column(1).cast(pa.large_binary())):
                raw = t.as_py() or b""
                for name, share, start, end in index.value.scan(raw, least):
                    first = len(raw[:start].decode())
                    found.append((i, name, share, first, first + len(raw[start:end].decode())))
            i, *columns = zip(*found) if found else [()] * 5
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(i, pa.int64())), *map(pa.array, columns, kinds)],
                                             [key, "license", "coverage", "start", "end"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(batches, f"`{key}` {kind}, license string, coverage double, start bigint, end bigint")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(tables.read(spark, root, "documents"))
