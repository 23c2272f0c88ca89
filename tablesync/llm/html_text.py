"""Main text of web pages by minimum-cut labelling.

A page becomes a row of text blocks. A linear classifier says how much each block
looks like content or boilerplate; that cost is the capacity of its edge to one of
two terminals. Blocks that follow each other or lie near each other in the
document tree are joined by smoothness edges. The minimum cut separates content
from boilerplate at the least total cost, so a short paragraph between long ones
stays and a long notice between menus goes.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote opens a value only after an equals sign. A tag, declaration or comment that never ends takes the rest of
# the page. Nothing here goes back over text it has read.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"""
                   r"""((?>[^>=]++|=\s*+(?>"[^"]*+"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose inside is never text of the page. Raw ones hold no tags and run to the page's end if not closed.
RAW = {"script", "style", "title", "textarea", "iframe"}
SILENT = RAW | {"noscript", "template", "select", "datalist", "option", "button", "svg", "object", "canvas", "audio", "video",
                "annotation", "annotation-xml"}
OPTION_END = re.compile(r"</option\s*>|(?=<(?:option|optgroup|/optgroup|/datalist|/select)\b)", re.IGNORECASE)
# Elements that never have an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that run along within a line; all others begin a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr",
          "math", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom",
          "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd",
          "mtext", "mtr", "munder", "munderover", "semantics", "annotation", "annotation-xml"}
# Start tags that end an open paragraph or item of the same kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}}

# Classifier: what an enclosing element or its class, id or role adds.
CONTENT_TAGS = {"article": 4.0, "main": 2.0}
OTHER_TAGS = {"nav": -12.0, "header": -6.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0, "dialog": -12.0}
CONTENT_NAMES = {"article": 2.0, "content": 1.0, "entry": 1.0, "post": 1.0, "story": 2.0, "main": 1.0}
# In the singular; plurals and compounds such as "user-comments" and "mainNav" count too.
OTHER_NAMES = dict.fromkeys(
    ["ad", "advert", "advertisement", "banner", "breadcrumb", "byline", "comment", "consent", "cookie", "disclaimer", "footer",
     "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup",
     "promo", "promoted", "recommended", "related", "reply", "respond", "search", "share", "sharing", "sidebar", "signup",
     "social", "sponsor", "sponsored", "subscribe", "tag", "toolbar"], -12.0)
# Beside "header": that of the site and not of an article.
SITE = {"global", "site", "top"}
# A name with one of these says what is near or inside, as "with-sidebar" does.
ABOUT_OTHERS = {"has", "hide", "no", "show", "with", "without"}
# Comments are often articles too, so an article inside doesn't make them a wrapper of the page's own one.
OF_READERS = {"comment", "reply", "respond"}
HEADING = {"h1", "h2", "h3", "h4", "h5", "h6"}
PER_WORD, MOST_WORDS, LINKED, BIAS = 0.05, 40, -4.0, 0.5
# Smoothness: between neighbours, and more for those under one parent.
NEXT_TO, SAME_PARENT = 0.2, 0.6
_NONE = 1e-9


@dataclass
class Region:
    """An element whose name speaks against its text."""

    outer: Region | None
    weight: float
    of_readers: bool


@dataclass
class Element:
    """An open element: evidence summed over it and all around it, and its nearest container in the stack."""

    name: str
    number: int = 0
    evidence: float = 0.0
    linked: bool = False
    region: Region | None = None
    box: int = 0


@dataclass
class Block:
    """A stretch of text without a block boundary, with what encloses it."""

    parent: int
    place: float
    heading: bool
    region: Region | None
    text: list[str] = field(default_factory=list)
    linked: int = 0


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; unclosed and stray tags are forgiven."""
    stack, opened, found, regions = [Element("")], Counter(), [], []
    open_block, at, number = None, 0, 0
    silent_ends: dict[str, dict[int, int]] = {}
    # Where the page's own text is: the regions around the first main element, article and heading.
    around: dict[str, Region | None] = {}

    def say(raw: str) -> None:
        nonlocal open_block
        if not raw or open_block is None and raw.isspace():
            return
        top = stack[-1]
        if open_block is None:
            outer = stack[top.box]
            open_block = Block(outer.number, top.evidence, outer.name in HEADING, top.region)
            found.append(open_block)
        open_block.text.append(raw)
        if top.linked:
            open_block.linked += len(raw)

    def close_from(place: int) -> None:
        for element in stack[place:]:
            opened[element.name] -= 1
        del stack[place:]

    while token := TOKEN.search(page, at):
        say(page[at:token.start()])
        at = token.end()
        if token[2] is None:
            continue
        name, closing = token[2].lower(), bool(token[1])
        if name in SILENT and not closing:
            if name in RAW:
                end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            else:
                if name not in silent_ends:
                    silent_ends[name] = _silent_ends(page, name)
                at = silent_ends[name].get(at, at)
            continue
        if name not in INLINE:
            open_block = None
        elif name in VOID:
            say(" ")
        if closing:
            if opened[name]:
                place = len(stack) - 1
                while stack[place].name != name:
                    place -= 1
                close_from(place)
        elif name not in VOID and not token[3].endswith("/"):
            if name not in INLINE:
                ended = {"p"} | HEADING if name not in SIBLINGS else SIBLINGS[name] | {"p"}
                if stack[stack[-1].box].name in ended:
                    close_from(stack[-1].box)
            number += 1
            top = stack[-1]
            weight, against, of_readers = _evidence(name, token[3], top.evidence)
            region = top.region
            if name in ("main", "h1") or name == "article" and name not in around and not _of_readers(region):
                around.setdefault(name, region)
            if against:
                region = Region(region, against, of_readers)
                regions.append(region)
            box = stack[-1].box if name in INLINE else len(stack)
            stack.append(Element(name, number, top.evidence + weight, top.linked or name == "a", region, box))
            opened[name] += 1
    say(page[at:])
    _judge_names(regions, around)
    return found


def _silent_ends(page: str, name: str) -> dict[int, int]:
    """Where each silent element of this name ends, by the end of its start tag.

    One without an end tag of its own ends at the next one; if there is none, it may hold text of the page.
    """
    if name == "option":
        # It needs no end tag: the next option or the end of its list ends it.
        starts = re.compile(r"<option(?=[\s/>])[^>]*>", re.IGNORECASE)
        ends = [(m.start(), m.end()) for m in OPTION_END.finditer(page)]
        begins = [start for start, _ in ends]
        return {m.end(): ends[i][1] for m in starts.finditer(page) if (i := bisect_left(begins, m.end())) < len(ends)}
    found, waiting, closes = {}, [], []
    for tag in re.compile(rf"<(/?){name}(?=[\s/>])[^>]*?(/?)>", re.IGNORECASE).finditer(page):
        if tag[1]:
            closes.append(tag.end())
            if waiting:
                found[waiting.pop()] = tag.end()
        elif not (name == "svg" and tag[2]):
            waiting.append(tag.end())
    for start in waiting:
        if (i := bisect_right(closes, start)) < len(closes):
            found[start] = closes[i]
    return found


def _singular(part: str) -> str:
    part = part.lower()
    return part[:-3] + "y" if part.endswith("ies") else part[:-1] if part.endswith("s") and part[:-1] in OTHER_NAMES else part


def _evidence(name: str, attributes: str, around: float) -> tuple[float, float, bool]:
    """What an element adds to the evidence, what its class, id and role say against its text, and if readers wrote it."""
    weight, against, of_readers = CONTENT_TAGS.get(name, 0.0) + OTHER_TAGS.get(name, 0.0), 0.0, False
    if name == "header" and around > 0:
        weight = 0.0  # an article's own header holds its title
    if attributes and name not in ("html", "body"):  # whose names tell the kind of page
        for value in NAMES.findall(attributes):
            for whole in "".join(value).split():
                parts = {_singular(part) for part in PARTS.findall(whole)}
                other = parts & OTHER_NAMES.keys()
                if (other or "header" in parts and parts & SITE) and not parts & ABOUT_OTHERS:
                    against += OTHER_NAMES[min(other)] if other else OTHER_TAGS["footer"]
                    of_readers |= bool(other & OF_READERS)
                else:
                    weight += sum(CONTENT_NAMES.get(part, 0.0) for part in parts)
    return weight, against, of_readers


def _of_readers(region: Region | None) -> bool:
    while region and not region.of_readers:
        region = region.outer
    return region is not None


def _judge_names(regions: list[Region], around: dict[str, Region | None]) -> None:
    """Sum up what all names around a region's text say, less those of wrappers around the page's own text.

    A page's own text is in its first main element and article, or where its first heading is if it has neither.
    """
    for name in ("main", "article") if around.keys() & {"main", "article"} else ("h1",):
        region = around.get(name)
        while region:
            region.weight, region = 0.0, region.outer
    for region in regions:
        if region.outer:
            region.weight += region.outer.weight


def content_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes by a minimum cut; true is the side of the positive costs.

    A node on the wrong side pays its absolute cost, a cut edge its weight. The maximum flow runs
    from nodes with positive cost left to nodes with negative cost left. Each search measures all
    distances to the latter at once, and flow is pushed along every shortest path before the next one.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    left = list(costs)
    while True:
        steps = {node: 0 for node, cost in enumerate(left) if cost < -_NONE}
        queue = deque(steps)
        while queue:
            node = queue.popleft()
            for other in near[node]:
                if other not in steps and near[other][node] > _NONE:
                    steps[other] = steps[node] + 1
                    queue.append(other)
        sources = [node for node in steps if left[node] > _NONE]
        if not sources:
            # What flow can still reach from the content terminal is content.
            reached = {node for node, cost in enumerate(left) if cost > _NONE}
            queue = deque(reached)
            while queue:
                for other, room in near[queue[0]].items():
                    if room > _NONE and other not in reached:
                        reached.add(other)
                        queue.append(other)
                queue.popleft()
            return [node in reached for node in range(len(costs))]
        ways = {node: iter(list(near[node])) for node in steps}
        for source in sources:
            path = [source]
            while path and left[source] > _NONE:
                node = path[-1]
                if left[node] < -_NONE:
                    hops = list(zip(path, path[1:]))
                    flow = min(left[source], -left[node], *(near[a][b] for a, b in hops))
                    left[source] -= flow
                    left[node] += flow
                    for a, b in hops:
                        near[a][b] -= flow
                        near[b][a] += flow
                    # Go on from the first edge that is full, or from the start.
                    full = next((i for i, (a, b) in enumerate(hops) if near[a][b] <= _NONE), len(hops) - 1)
                    del path[full + 1:]
                    continue
                for other in ways[node]:
                    if steps.get(other) == steps[node] - 1 and near[node][other] > _NONE:
                        # Keep this edge for the next path too.
                        ways[node] = chain((other,), ways[node])
                        path.append(other)
                        break
                else:
                    path.pop()
                    steps[node] = -2


def main_text(page: str) -> str:
    """The content blocks of a page, one per line, character references decoded and white space collapsed."""
    kept = [(block, text) for block in blocks(page) if (text := " ".join(html.unescape("".join(block.text)).split()))]
    costs, edges, last = [], [], {}
    for i, (block, text) in enumerate(kept):
        words = min(text.count(" ") + 1, MOST_WORDS)
        place = block.place + (block.region.weight if block.region else 0.0)
        costs.append(BIAS + place + PER_WORD * words + LINKED * min(1.0, block.linked / len(text)) + block.heading)
        if i:
            edges.append((i - 1, i, NEXT_TO))
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_PARENT))
        last[block.parent] = i
    return "\n".join(text for (_, text), content in zip(kept, content_cut(costs, edges)) if content)


def extracted_text(page: str = "html") -> Column:
    """The main text of the whole page in column ``page``; empty for null pages and pages without content."""

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(main_text)

    return extract(F.coalesce(F.col(page), F.lit("")))
