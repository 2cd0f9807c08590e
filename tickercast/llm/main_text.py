"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page becomes a list of text blocks. A simple classifier gives each block a cost of being called
boilerplate or content: capacities to the two terminals of a flow network. Neighbouring blocks are joined by edges,
stronger within one parent element, that cost something if the cut separates them. The cheapest labelling
is the minimum cut, found by maximum flow, so that a short line between paragraphs stays with them.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickercast.llm.frames import fields_of, whole_row
from tickercast.session import prepare

# Comments, elements whose content is no text of the page, and single tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|template|textarea|iframe|noscript|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][a-z0-9]*)([^>]*)>", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements of main text, the innermost kind with the highest level.
ARTICLE = {"main": 1, "article": 2}
BOILERPLATE = frozenset("nav footer aside form menu dialog button select label".split())
# Elements that hold one block each; its neighbours are those of the element around them.
SINGLE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre td th".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs sidebar "
    "footer masthead comment comments disqus cookie cookies consent notice popup modal newsletter subscribe share sharing "
    "social related recommended widget login pagination pager copyright complementary contentinfo search".split())

# Boilerplate that has articles of its own, such as comments and teasers. Other names also mark wrappers of the whole page.
NO_ARTICLE = frozenset("nav footer aside menu dialog".split())
NO_ARTICLE_NAMES = frozenset("comment comments disqus related recommended".split())

# Elements whose end tag may be left out: which open elements a start tag closes, and inside which element they must lie.
_SECTIONS = ("ul ol menu dl table td th caption article aside section nav main header footer form fieldset blockquote figure details "
             "select button dialog").split()
CLOSES = {
    "li": (["li"], _SECTIONS), "dt": (["dt", "dd"], _SECTIONS), "dd": (["dt", "dd"], _SECTIONS),
    "option": (["option"], ["select", "datalist", "optgroup"]), "optgroup": (["option", "optgroup"], ["select"]),
    "td": (["td", "th"], ["table", "tr"]), "th": (["td", "th"], ["table", "tr"]), "tr": (["tr"], ["table"]),
}

IN_ARTICLE, IN_BOILERPLATE = 4.0, -10.0
NEIGHBOUR, SAME_PARENT = 0.5, 1.0


def text_blocks(html: str) -> list[tuple[str, float, int]]:
    """The text blocks of a page in order: text, how much it looks like content, and its parent element."""
    blocks, parts, linked = [], [], 0
    # Open elements: name, number, value of its surroundings, level of the article around it, whether articles count there.
    stack = [("", 0, 0.0, 0, True)]
    # Where the open elements of each name are in the stack.
    places: dict[str, list[int]] = defaultdict(list)
    opened = links = at = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            parent = next(e for e in reversed(stack) if e[0] not in SINGLE)
            length = text.count(" ") + 1
            blocks.append((text, stack[-1][2] + min(length / 10, 3.0) - 0.5 - 4.0 * min(linked / len(text), 1.0), parent[1]))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(unescape(text) if "&" in text else text)
            linked += len(text.strip()) if links else 0

    def last(names: list[str]) -> int:
        return max((places[name][-1] for name in names if places[name]), default=0)

    def close(depth: int) -> None:
        while depth and len(stack) > depth:
            places[stack.pop()[0]].pop()

    for tag in MARKUP.finditer(html):
        add(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if tag[2] else 1
        if name not in INLINE:
            close_block()
        if tag[2]:
            close(last([name]))
        elif name not in EMPTY and name not in INLINE:
            if name == "p" and stack[-1][0] == "p":
                close(len(stack) - 1)
            if name in CLOSES:
                closed, around = CLOSES[name]
                while last(closed) > last(around):
                    close(last(closed))
            _, _, value, inside, open_to_articles = stack[-1]
            words = {w for found in NAMES.findall(tag[4]) for w in re.split("[^a-z]+", "".join(found).lower())} if tag[4] else ()
            if name in ("html", "body", "main") or (name == "article" and inside < ARTICLE[name]):
                # Their names describe the page or the topic.
                words = ()
            if name in BOILERPLATE or not BOILERPLATE_NAMES.isdisjoint(words) or (
                    not inside and (name == "header" or "header" in words)):
                value = IN_BOILERPLATE
                open_to_articles = open_to_articles and name not in NO_ARTICLE and NO_ARTICLE_NAMES.isdisjoint(words)
            elif name in ARTICLE and (value >= 0 or (open_to_articles and inside < ARTICLE[name])):
                value, inside = IN_ARTICLE, max(inside, ARTICLE[name])
            opened += 1
            places[name].append(len(stack))
            stack.append((name, opened, value, inside, open_to_articles))
    add(html[at:])
    close_block()
    return blocks


def minimum_cut(value: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes lie on the content side of the cheapest cut.

    A node with value v > 0 costs v if it is cut from content, one with v < 0 costs -v if it stays there, and an edge
    costs its weight if its ends are separated.
    """
    n = len(value)
    near: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for (a, b), weight in edges.items():
        near[a][b] = near[b][a] = weight
    # A node whose value outweighs all its edges is decided; its edges then pull on its neighbours.
    value, label = list(value), [None] * n
    queue = deque(range(n))
    while queue:
        node = queue.popleft()
        if label[node] is None and abs(value[node]) >= sum(near[node].values()):
            label[node] = value[node] > 0
            for other, weight in near[node].items():
                value[other] += weight if label[node] else -weight
                del near[other][node]
                queue.append(other)
            near[node].clear()
    open_nodes = [node for node in range(n) if label[node] is None]
    source, sink = n, n + 1
    for node in open_nodes:
        near[source][node] = max(value[node], 0.0)
        near[node][source] = 0.0
        near[node][sink] = max(-value[node], 0.0)
        near[sink][node] = 0.0
    while open_nodes:
        before = {source: source}
        queue = deque([source])
        while queue and sink not in before:
            node = queue.popleft()
            for other, room in near[node].items():
                if room > 1e-9 and other not in before:
                    before[other] = node
                    queue.append(other)
        if sink not in before:
            for node in open_nodes:
                label[node] = node in before
            break
        path = [sink]
        while path[-1] != source:
            path.append(before[path[-1]])
        flow = min(near[a][b] for b, a in zip(path, path[1:]))
        for b, a in zip(path, path[1:]):
            near[a][b] -= flow
            near[b][a] += flow
    return label


def main_text(html: str | None) -> str:
    """The content blocks of a page, joined by spaces; empty for a null page or one without content."""
    blocks = text_blocks(html or "")
    edges: dict[tuple[int, int], float] = {}
    last_of: dict[int, int] = {}
    for i, (_, _, parent) in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEIGHBOUR
        if parent in last_of:
            pair = last_of[parent], i
            edges[pair] = edges.get(pair, 0.0) + SAME_PARENT
        last_of[parent] = i
    content = minimum_cut([value for _, value, _ in blocks], edges)
    return " ".join(text for (text, _, _), keep in zip(blocks, content) if keep)


def _main_texts(html: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in html], pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The pages with the main text of their column `html` as `text`, which replaces an input column of that name."""
    return pages.select(whole_row(pages).alias("row"), F.arrow_udf(_main_texts, "string")(pages["html"]).alias("text")).select(
        *fields_of("row", pages.columns, without=("text",)), "text")


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = prepare(spark).read.parquet(f"{tables_dir}/pages.parquet")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
