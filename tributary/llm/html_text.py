"""Main text of web pages by wrapper induction.

Pages of one host are aligned with a reference page of that host by simple tree
matching.  Nodes whose text stays the same from page to page belong to the host's template;
slots whose text varies are content, unless the markup says what they are (a menu, an advert, a form).
A class name is only a hint: it sets nothing aside that holds the article or most of the varying text.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved

#: Elements nested deeper hang from their ancestor at this depth.
DEEPEST = 60
#: A slot is template when this share of the host's other pages, and this many, repeat the reference.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.8, 4

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=[^\s>\"']*)*+)>", re.S | re.I)
#: A tag that the page ends in.
_CUT_OFF = re.compile(r"<[/!?a-zA-Z][^>]*\Z")
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"\shidden\b|display\s*:\s*none|aria-hidden\s*=\s*.?true", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in a class, id or role, that mark what is not part of an article.
ASIDE_TAGS = frozenset("head nav footer aside form button select dialog menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice popup promo promotion related search share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split())
#: An open element of the first kind ends where one of the second kind starts.
ENDS = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
        "th": {"td", "th", "tr"}, "option": {"option"}}


class Node:
    """An element with its children, the text blocks right inside it, and whether it is set aside, for sure or by its name."""

    __slots__ = ("tag", "symbol", "children", "blocks", "aside", "named", "main")

    def __init__(self, tag: str, symbol: str, aside: bool, named: bool, main: bool):
        self.tag, self.symbol, self.aside, self.named, self.main = tag, symbol, aside, named, main
        self.children: list[Node] = []
        self.blocks: list[int] = []


def parse(page: str) -> tuple[Node, list[str]]:
    """The tree of block elements and the page's text blocks in order; copes with unclosed tags."""
    root = Node("", "", False, False, False)
    stack, texts, now, at, opened = [root], [], [], 0, Counter()

    def close_block():
        text = " ".join(html.unescape("".join(now)).split())
        if text:
            stack[-1].blocks.append(len(texts))
            texts.append(text)
        now.clear()

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            now.append(page[at:m.start()])
        at, tag = m.end(), (m[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag == "br":
            now.append(" ")
            continue
        close_block()
        if tag in VOID:
            continue
        if m[2]:
            while opened[tag]:
                last = stack.pop().tag
                opened[last] -= 1
                if last == tag:
                    break
            continue
        while len(stack) > 1 and stack[-1].tag in ENDS and (ENDS[stack[-1].tag] is None or tag in ENDS[stack[-1].tag]):
            opened[stack.pop().tag] -= 1
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])).lower() if m[4] else ""
        above = stack[-1]
        aside = (tag in ASIDE_TAGS or (tag == "header" and not above.main) or bool(m[4]) and bool(_HIDDEN.search(m[4])))
        named = bool(names) and not ASIDE_WORDS.isdisjoint(re.split(r"[\s_-]+", names))
        if tag in ("body", "main", "article") and not above.main:  # an article inside another one can be a comment
            named = False
            for outer in stack if tag != "body" else ():
                outer.named = False
        node = Node(tag, tag + "." + re.sub(r"\d+", "#", names), aside, named, above.main or tag in ("article", "main"))
        if len(stack) > DEEPEST:
            node.aside, node.named = aside or above.aside, named or above.named
        stack[:DEEPEST][-1].children.append(node)
        stack.append(node)
        opened[tag] += 1
    now.append(_CUT_OFF.sub("", page[at:]))
    close_block()
    return root, texts


def _outline(node: Node, texts: list[str]) -> list:
    """``[symbol, text, children]`` with neighbours of one kind taken together, as in a list of paragraphs."""
    children: list = []
    for child in node.children:
        part = _outline(child, texts)
        if children and children[-1][0] == part[0] and not children[-1][2] and not part[2]:
            children[-1][1] += " " + part[1]
            children[-1][3].append(child)
        else:
            children.append([*part, [child]])
    return [node.symbol, " ".join(texts[i] for i in node.blocks), children]


def _slots(outline: list, found: list) -> None:
    """Number the nodes of a reference: each gets its place in ``found`` as its slot."""
    for child in outline[2]:
        found.append(child)
        child.append(len(found) - 1)
        _slots(child, found)


def _compact(outline: list) -> list:
    return [outline[0], hash_text(outline[1]), [_compact(c) for c in outline[2]], outline[4] if len(outline) > 4 else -1]


def hash_text(text: str) -> str:
    """128 bits that stand for the whole text; nothing for an empty one."""
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest() if text else ""


def matched(one: list, two: list) -> tuple[int, list]:
    """Simple tree matching: the most nodes that two trees share in order, and the pairs of nodes.

    Subtrees of one shape count as one: each pair of shapes is aligned once, however often it comes.
    """
    numbers: dict[tuple, int] = {}
    shapes: list[tuple[str, tuple[int, ...]]] = []
    aligned: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}
    pairs: list = []

    def shape(node: list) -> int:
        known = (node[0], tuple(map(shape, node[2])))
        if known not in numbers:
            numbers[known] = len(shapes)
            shapes.append(known)
        return numbers[known]

    def align(s: int, t: int) -> tuple[int, list[tuple[int, int]]]:
        if (s, t) not in aligned:
            a, b = shapes[s][1], shapes[t][1]
            i, j, size, places = len(a), len(b), 1, []
            while i and j and a[i - 1] == b[j - 1]:  # equal ends always belong together
                i, j = i - 1, j - 1
                places.append((i, j))
            if i and j:
                places += _heaviest(a[:i], b[:j], lambda x, y: align(x, y)[0] if shapes[x][0] == shapes[y][0] else 0)
            aligned[s, t] = size + sum(align(a[i], b[j])[0] for i, j in places), places
        return aligned[s, t]

    def collect(x: list, s: int, y: list, t: int) -> None:
        for i, j in align(s, t)[1]:
            pairs.append((x[2][i], y[2][j]))
            collect(x[2][i], shapes[s][1][i], y[2][j], shapes[t][1][j])

    top = shape(one), shape(two)
    collect(one, top[0], two, top[1])
    return align(*top)[0], pairs


def _heaviest(a: tuple[int, ...], b: tuple[int, ...], weight: Callable[[int, int], int]) -> list[tuple[int, int]]:
    """The places of the common subsequence with the largest total weight, last first.

    Of the table of best totals, only every so many rows are kept; the rows between are computed again on the
    way back, so memory grows with the length of the lists and not with its square.
    """
    of_a, of_b = ({s: k for k, s in enumerate(dict.fromkeys(x))} for x in (a, b))
    weights = np.array([[weight(x, y) for y in of_b] for x in of_a])
    if not weights.any():
        return []
    rows, columns = [of_a[s] for s in a], np.array([of_b[s] for s in b])

    def following(best: np.ndarray, i: int) -> np.ndarray:
        below = best.copy()
        np.maximum(best[1:], best[:-1] + weights[rows[i]][columns], out=below[1:])
        return np.maximum.accumulate(below)

    step = isqrt(len(a)) + 1
    best = np.zeros(len(b) + 1, dtype=np.int64)
    kept = [best]
    for i in range(len(a) - 1):
        best = following(best, i)
        if (i + 1) % step == 0:
            kept.append(best)
    i, j, places, part, table = len(a), len(b), [], -1, []
    while i and j:
        if (i - 1) // step != part:
            part = (i - 1) // step
            table = [kept[part]]
            for row in range(part * step, i):
                table.append(following(table[-1], row))
        above, here = table[i - 1 - part * step], table[i - part * step]
        size = weights[rows[i - 1], columns[j - 1]]
        if size and above[j - 1] + size >= here[j]:
            i, j = i - 1, j - 1
            places.append((i, j))
        elif here[j - 1] >= above[j]:
            j -= 1
        else:
            i -= 1
    return places


def carriers(outline: list, size: Callable[[list], int]) -> list:
    """The nodes of an outline that hold more than half of its text, themselves or further down."""
    found = []

    def total(node: list) -> int:
        found.append((size(node) + sum(map(total, node[2])), node))
        return found[-1][0]

    whole = total(outline)
    return [node for held, node in found if 2 * held > whole and node is not outline]


def _references(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        outlines = []
        for page in frame["html"]:
            outline = _outline(*parse(page or ""))
            _slots(outline, [])
            outlines.append(json.dumps(_compact(outline)))
        yield pd.DataFrame({"host": frame["host"], "outline": outlines})


def _slot_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each slot of a host: pages that have it, pages where it reads as in the reference, and the length of all other texts."""
    for frame in frames:
        seen, same, changed, known = Counter(), Counter(), Counter(), {}
        for host, page, outline in zip(frame["host"], frame["html"], frame["outline"]):
            reference = known.get(host) or known.setdefault(host, json.loads(outline))
            pairs = [(r[3], r[1] == hash_text(p[1]), len(p[1])) for r, p in matched(reference, _outline(*parse(page or "")))[1]
                     if r[1]]
            if all(equal for _, equal, _ in pairs):
                continue  # a copy of the reference tells nothing
            for slot, equal, length in pairs:
                seen[host, slot] += 1
                same[host, slot] += equal
                changed[host, slot] += 0 if equal else length
        yield pd.DataFrame([(h, s, n, same[h, s], changed[h, s]) for (h, s), n in seen.items()],
                           columns=["host", "slot", "seen", "same", "changed"])


def _extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        known, out = {}, []
        for host, page, outline, slots in zip(frame["host"], frame["html"], frame["outline"], frame["slots"]):
            root, texts = parse(page or "")
            dropped: set[int] = set()
            own = _outline(root, texts)
            if slots is None or not len(slots):
                held = [p[3] for p in carriers(own, lambda node: len(node[1]))]
            else:
                if host not in known:
                    reference, changed = json.loads(outline), {s["slot"]: s["changed"] for s in slots}
                    known[host] = (reference, {s["slot"] for s in slots if s["template"]},
                                   {r[3] for r in carriers(reference, lambda node: changed.get(node[3], 0))})
                reference, constant, content = known[host]
                held = []
                for r, p in matched(reference, own)[1]:
                    if r[3] in constant and r[1] == hash_text(p[1]):
                        dropped.update(i for node in p[3] for i in node.blocks)
                    if r[3] in content:
                        held.append(p[3])
            for node in (node for nodes in held for node in nodes):
                node.named = False
            out.append(main_text(root, texts, dropped))
        yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": out})


def main_text(root: Node, texts: list[str], template: set[int]) -> str:
    """Blocks outside the template and outside what the markup sets aside; of the article, where there is one."""
    chosen: list[tuple[int, bool]] = []
    stack = [root]
    while stack:
        node = stack.pop()
        if not (node.aside or node.named):
            chosen += [(i, node.main) for i in node.blocks if i not in template]
            stack += node.children
    article = any(main for _, main in chosen)
    return " ".join(texts[i] for i, main in sorted(chosen) if main or not article)


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined
    in page order by one space.  A null or empty page has an empty text.  Pages without a
    host count as one host.  Rows that repeat an id are read each on their own; other
    columns are ignored; an empty table gives an empty result.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    first = pages.where("html <> ''").groupBy("host").agg(F.min_by("html", F.struct("page_id", F.length("html"))).alias("html"))
    outlines = saved(first.mapInPandas(_references, "host string, outline string"), "reference-pages")
    counts = (pages.select("host", "html").join(outlines, "host")
              .mapInPandas(_slot_counts, "host string, slot int, seen long, same long, changed long")
              .groupBy("host", "slot").agg(F.sum("seen").alias("seen"), F.sum("same").alias("same"),
                                          F.sum("changed").alias("changed")))
    template = (F.col("same") >= TEMPLATE_PAGES) & (F.col("same") >= TEMPLATE_SHARE * F.col("seen"))
    slots = counts.groupBy("host").agg(F.collect_list(F.struct("slot", "changed", template.alias("template"))).alias("slots"))
    wrappers = saved(outlines.join(slots, "host", "left"), "wrappers")
    return pages.join(wrappers, "host", "left").mapInPandas(_extract, "page_id long, url string, text string")
