"""Main text of web pages by tag-path ratios.

Each block of text belongs to the path of elements from the root to it.  Text length
and punctuation are added up per path and divided by the path's blocks; main text has
long, punctuated blocks.  The two ratios are smoothed along the page and multiplied.
Paths through navigation, forms, adverts and the like count as nothing, those through
article and main elements a little more.  Blocks that share the container of a path above
the threshold belong to the same text, so that headings and short paragraphs stay; an
article inside it needs a ratio of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>")
_OTHER = re.compile(r"<!--.*?(?:-->|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section "
             "summary table tbody td tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe svg xmp noembed".split())
#: Elements, and words in class, id or role, that hold no main text.
ASIDE = set("nav header footer aside form head button select menu dialog".split())
ASIDE_NAMES = set("ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice nav "
                  "menu navbar navigation sidebar complementary header masthead footer contentinfo comment comments "
                  "disqus share sharing social related breadcrumb breadcrumbs newsletter subscribe popup modal toolbar "
                  "pagination pager widget disclaimer search alert".split())
MAIN = {"article", "main"}
#: Elements that end an open one of the same group.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}


class Paths:
    """Paths of block elements from the root, as a tree: each is its parent's path and one more tag.

    A name that speaks against main text is part of the path; other names are not, so that
    paragraphs with ids of their own share their path.  Path 0 is empty; parents come first.
    """

    def __init__(self):
        self.parent, self.tag, self.named = [0], [""], [False]
        self._known: dict[tuple[int, str, bool], int] = {}

    def below(self, parent: int, tag: str, names: str) -> int:
        named = tag not in ("html", "body") and not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names.lower()))
        at = self._known.setdefault((parent, tag, named), len(self.tag))
        if at == len(self.tag):
            self.parent.append(parent)
            self.tag.append(tag)
            self.named.append(named)
        return at

    def inherit(self, own: Callable[[int], object]) -> list:
        """For each path ``own`` of it, or where that is None, what its parent has."""
        out = [own(0)]
        for i in range(1, len(self.tag)):
            found = own(i)
            out.append(out[self.parent[i]] if found is None else found)
        return out


def text_blocks(html: str) -> tuple[Paths, list[tuple[int, str]]]:
    """The page's blocks of text in order, each with the number of its path."""
    paths, out, pieces, stack, at = Paths(), [], [], [("", 0)], 0
    open_tags: Counter[str] = Counter()

    def end_block() -> None:
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                out.append((stack[-1][1], text))
            pieces.clear()

    def close(tags: set[str], stops: set[str]) -> None:
        if not any(open_tags[t] for t in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                open_tags.subtract(t for t, _ in stack[i:])
                del stack[i:]
                return
            if stack[i][0] in stops:
                return

    while at < len(html):
        start = html.find("<", at)
        pieces.append(html[at:start if start >= 0 else len(html)])
        if start < 0:
            break
        m = _TAG.match(html, start)
        if not m:
            other = _OTHER.match(html, start)
            if not other and html[start + 1:start + 2].isalpha() and html.find(">", start) < 0:
                break  # a tag cut off by the end of the page
            pieces.append("" if other else "<")
            at = other.end() if other else start + 1
            continue
        at, tag = m.end(), m[2].lower()
        if tag == "br":
            pieces.append(" ")
        if tag in BLOCKS:
            end_block()
        if m[1]:
            close({tag}, set() if tag in BLOCKS else BLOCKS)
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            if tag in BLOCKS:
                close(_CLOSES.get(tag, set()) | {"p"}, BLOCKS - {"p"} - _CLOSES.get(tag, set()))
            path = stack[-1][1]
            if tag in BLOCKS or tag in ASIDE:
                path = paths.below(path, tag, " ".join(a or b or c for _, a, b, c in _NAMED.findall(m[3])) if m[3] else "")
            stack.append((tag, path))
            open_tags[tag] += 1
    end_block()
    return paths, out


def _smoothed(ratios: np.ndarray, containers: list[int]) -> np.ndarray:
    """Ratios with a quarter of each neighbour's along the page, within the same container."""
    out = ratios.copy()
    for i, own in enumerate(containers):
        near = [ratios[k] if 0 <= k < len(ratios) and containers[k] == own else ratios[i] for k in (i - 1, i + 1)]
        out[i] = 0.5 * ratios[i] + 0.25 * near[0] + 0.25 * near[1]
    return out


def main_text(html: str | None, threshold: float = 0.3, weight: float = 1.5) -> str:
    """Blocks of the main text, one per line; empty for a missing page or one without such text.

    ``threshold`` is the share of the best path's ratio that another path needs; ratios
    inside article and main elements count ``weight`` times.  Headers go, an article's own
    included, so a headline stays only where it stands outside of them.
    """
    tree, blocks = text_blocks(html) if html else (None, [])
    paths = list(dict.fromkeys(p for p, _ in blocks))
    if not paths:
        return ""
    at = {p: i for i, p in enumerate(paths)}
    sums = np.zeros((len(paths), 3))
    for path, text in blocks:
        sums[at[path]] += len(text), sum(map(text.count, ".,;:!?")), 1

    parent, tag, named = tree.parent, tree.tag, tree.named
    # Of each path: its innermost article or main element, or 0; whether an element or a name on it holds no main text.
    inner = tree.inherit(lambda i: i if tag[i] in MAIN else None if i else 0)
    aside = tree.inherit(lambda i: True if tag[i] in ASIDE else None if i else False)
    off = tree.inherit(lambda i: True if named[i] else None if i else False)
    containers = [inner[p] or parent[p] or p for p in paths]
    inside = np.array([inner[p] > 0 for p in paths])
    score = _smoothed(np.column_stack([sums[:, 0], sums[:, 1] + 1]) / sums[:, 2:], containers).prod(1)
    score *= np.where(inside, weight, 1) * [not aside[p] for p in paths]
    fine = (score > 0) & [not off[p] for p in paths]
    best = int((score * inside).argmax())
    if score[best] and inside[best] and not (fine & inside).any() and (score * fine).max() < threshold * score[best]:
        # Names such as "with-sidebar" on elements around the whole text say nothing about it.
        around, above = set(), inner[paths[best]]
        while above:
            around.add(above)
            above = parent[above]
        off = tree.inherit(lambda i: True if named[i] and i not in around else None if i else False)
        fine = (score > 0) & [not off[p] for p in paths]
    score *= fine
    if not score.max():
        return ""
    chosen = {c for c, s in zip(containers, score) if s >= threshold * score.max()}
    # A path belongs to the text if it lies in a chosen container, not in a further article there, or shares its article.
    within = tree.inherit(lambda i: True if i in chosen else False if tag[i] in MAIN or not i else None)
    holds = [i in chosen for i in range(len(tag))]
    for i in range(len(tag) - 1, 0, -1):
        holds[parent[i]] |= holds[i]
    kept = {p for p, f in zip(paths, fine) if f and (within[p] or inner[p] and holds[inner[p]])}
    return "\n".join(t for p, t in blocks if p in kept)


def extract_main_text(pages: DataFrame, html_column: str = "html", threshold: float = 0.3) -> DataFrame:
    """The pages with the main text of each whole page in ``text`` instead of the HTML column.

    Every row is handled on its own; the other columns, whatever their values, stay as they
    are, except that one named ``text`` is replaced.
    """
    def extract(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(x, threshold) for x in column], dtype=object)

    kept = [c for c in pages.columns if c not in (html_column, "text")]
    return pages.select(*kept, F.pandas_udf(extract, "string")(F.col(html_column)).alias("text"))
