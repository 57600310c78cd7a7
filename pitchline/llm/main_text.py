"""Main text of web pages by tag-path ratios.

A page is read as blocks of text, each with the path of tags that leads to it.
For every path the text length and the punctuation per block are summed up,
smoothed over neighbouring paths and multiplied: running prose scores high,
menus and captions low.  The paths above a threshold mark where the article is.
Its blocks are all those of the ``article`` or ``main`` element around, or of the
element that all prose lies in: titles and short sections belong to it too.
Parts that their tag names as furniture (menus, buttons) never count.  A class,
id or role can name a part too (adverts, comments), but also the page around one
("has-sidebar"), and a form can be one or hold the whole page.  So such elements
are left out only where they do not hold the best prose.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitchline.llm import tables

#: Elements inside a line of text, elements without content, and elements that are never article text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = set("head script style noscript template nav footer aside button select textarea iframe svg dialog menu "
                "object".split())
#: All that can stand in a head; anything else ends it, as its end tag may be left out.
_HEAD = set("base basefont bgsound head link meta noscript script style template title".split())
#: Words in a class, id or role that may name such parts.
_NAMED = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|"
                    r"modal|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|"
                    r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Elements whose names say nothing about them, and those that only what holds the article contains.
_WHOLE, _TITLES = {"html", "body", "article", "main"}, {"h1", "main"}
#: Blocks that end an open block of the same family, as browsers do.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？¿¡]")
#: Share of the best path's score that a path of prose reaches.
THRESHOLD = 0.2


class _Blocks(HTMLParser):
    """Collects ``(path, furniture, text)`` in page order, and the paths of elements
    that are a form or have a name from ``_NAMED``: true where nothing speaks against it.

    Paths are numbered, and ``parents`` has the path and name that each continues."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks, self.text, self.named = [], [], {}
        self.parents, self.numbers = [(-1, "")], {}
        self.open = [("", 0, False)]  # tag, path, inside furniture

    def path(self, number: int) -> list[int]:
        """A path's number after those of all it continues, but for the page itself."""
        out = []
        while number > 0:
            out.append(number)
            number = self.parents[number][0]
        return out[::-1]

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1][1], self.open[-1][2], text))
        self.text = []

    def leave_head(self) -> None:
        tags = [self._tag(at) for at in range(len(self.open))]
        if "head" in tags:
            self.flush()
            del self.open[tags.index("head"):]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self._tag(-1) == "head" and tag not in _HEAD:
            self.leave_head()
        if tag in INLINE:
            self.text.append(" " * (tag == "br"))
            return
        self.flush()
        if tag in VOID:
            return
        if tag not in INLINE and self._tag(-1) == "p":  # any block ends a paragraph
            self.open.pop()
        while self._tag(-1) in _CLOSES.get(tag, ()):
            self.open.pop()
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        _, parent, inside = self.open[-1]
        top = tag == "header" and not {"article", "main"} & {name for name, _, _ in self.open}
        number = self.numbers.setdefault((parent, tag, named), len(self.parents))
        if number == len(self.parents):
            self.parents.append((parent, tag))
        self.open.append((tag, number, inside or tag in FURNITURE or top))
        if tag in _TITLES and not self.open[-1][2]:
            self.named.update((n, False) for _, n, _ in self.open[:-1] if n in self.named)
        if tag == "form" or tag not in _WHOLE and _NAMED.search(named):
            self.named.setdefault(number, tag == "form" or all(map(_NAMED.match, named.split())))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            return
        self.flush()
        for at in range(len(self.open) - 1, 0, -1):
            if self._tag(at) == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if self._tag(-1) == "head" and data.strip():
            self.leave_head()
        if self._tag(-1) not in ("script", "style"):
            self.text.append(data)

    def _tag(self, at: int) -> str:
        return self.open[at][0]


def _prose(blocks: list[tuple[int, str]]) -> dict[int, float]:
    """The paths of running text and their scores."""
    paths: dict[int, list[int]] = {}
    for path, text in blocks:
        total = paths.setdefault(path, [0, 0, 0])
        for i, n in enumerate((1, len(text), len(_PUNCTUATION.findall(text)))):
            total[i] += n
    nodes, chars, signs = np.array(list(paths.values()), float).T
    smooth = lambda x: np.convolve(np.pad(x, 1, mode="edge"), [0.15, 0.7, 0.15], "valid")
    score = smooth(chars / nodes) * np.log1p(smooth(signs / nodes)) * np.sqrt(chars) + 1e-9
    return {path: s for path, s in zip(paths, score.tolist()) if s >= THRESHOLD * score.max()}


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one a line, white space in each
    reduced to single spaces.  Empty when the page is null or has no such text."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    blocks = [(path, text) for path, furniture, text in parser.blocks if not furniture]
    if not blocks:
        return ""
    paths = {path: parser.path(path) for path, _ in blocks}
    tag = lambda number: parser.parents[number][1]
    if parser.named:
        around = {path: {n for n in whole if n in parser.named} for path, whole in paths.items()}
        # The best prose shows which of these elements hold the article.  Prose in an element with no other
        # name (a long thread of comments) is the article only where there is none outside, however short.
        prose = {path: 0.0 for path, whole in paths.items() if "article" in map(tag, whole)} | _prose(blocks)
        best = min(prose, key=lambda path: (sum(parser.named[n] for n in around[path]), -prose[path]))
        blocks = [(path, text) for path, text in blocks if around[path] <= around[best]]
    # All prose lies in one element, a lone path's in its parent; the article may begin further out.
    root = commonprefix([paths[path][:-1] for path in _prose(blocks)])
    while root and not {"article", "main"}.isdisjoint(map(tag, root)) and tag(root[-1]) not in ("article", "main"):
        root.pop()
    return "\n".join(text for path, text in blocks if paths[path][:len(root)] == root)


def extract(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep``, ``text`` and ``n_chars`` (code points) for every row of ``pages``."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = [main_text(h.as_py()) for h in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*map(batch.column, range(len(keep))), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], [*keep, "text", "n_chars"])

    kinds = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    return pages.select(*keep, html).mapInArrow(batches, f"{kinds}, text string, n_chars bigint")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract(tables.read(spark, root, "pages"))
