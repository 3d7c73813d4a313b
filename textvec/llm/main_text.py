"""Main text of web pages by minimum cut.

A page's blocks of text are nodes between a source, content, and a sink, boilerplate.
What a block's words, links and surrounding elements say of it are the capacities of
its edges to both. Blocks that follow each other, and blocks under the same element,
are tied by further edges: the closer in the document tree, the stronger. The minimum
cut is the labelling that breaks the least.

The classifier of words and links learns from pages of the input that mark their
article and navigation with elements made for it; the marks themselves are kept from
it, so it also judges pages without any.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textvec.session import materialize

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|select|svg|iframe|object|audio|video|canvas|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)(?:hidden(?=[\s=]|$)|aria-hidden\s*=\s*[\"']?true|style\s*=\s*[\"'][^\"']*display\s*:\s*none)", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements without content, and elements that begin and end a block of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that end an open one of the same kind when they begin, and what they do not look beyond.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"form"}),
}

#: How much an element speaks for content (above 0) or boilerplate.
MARKS = {
    "article": 8.0, "main": 6.0, "nav": -15.0, "footer": -15.0, "aside": -15.0, "form": -15.0, "menu": -15.0, "dialog": -15.0, "header": -15.0,
}
#: The same for words in an element's class, id or role.
CONTENT_NAMES = frozenset("article articlebody content entry main post story text body".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs combx comment comments consent cookie cookies copyright disqus "
    "footer footnav gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice notification outbrain overlay pager pagination "
    "paywall popup promo promoted promotion recommended related reply replies respond search share sharing shoutbox sidebar signup skip social sponsor "
    "sponsored subscribe subscription taboola tags toolbar widget".split()
)
NAMED_CONTENT, NAMED_BOILERPLATE = 3.0, -15.0

#: Ties between neighbouring blocks, by steps from one's element to the other's, and between blocks of one element.
NEXT, SIBLING = 3.0, 1.0
#: Weights, where no page marks its parts, of: 1, the logarithm of the words, the share of
#: links, an end as of a sentence, commas, and being a heading.
WEIGHTS = (-2.0, 1.2, -4.0, 0.8, 0.5, 0.0)


class Blocks:
    """The blocks of one page in order: their texts, features, marks and places in the
    document tree (the element around theirs, and the steps from the block before)."""

    def __init__(self, html: str):
        self.texts: list[str] = []
        self.features: list[tuple[float, ...]] = []
        self.marks: list[float] = []
        self.places: list[tuple[int, int]] = []
        self.parts, self.linked = [], 0
        # Open elements: (name, mark, hidden, number). Inner marks count before outer ones.
        self.open: list[tuple[str, float, bool, int]] = [("", 0.0, False, 0)]
        self.names: Counter = Counter()  # of open elements
        self.depth = self.lowest = 1  # of the last block, and of the tree since then
        self.links, self.count = 0, 0
        at = 0
        for match in TAG.finditer(html):
            if match.start() > at:
                self.text(html[at : match.start()])
            at = match.end()
            _, end, name, attributes, end_, name_, attributes_ = match.groups()
            name = name or name_
            if name:
                (self.end if end or end_ else self.begin)(name.lower(), attributes or attributes_ or "")
        self.text(html[at:])
        self.close()

    def text(self, raw: str) -> None:
        if not self.open[-1][2]:
            text = unescape(raw) if "&" in raw else raw
            self.parts.append(text)
            if self.links:
                self.linked += len(text)

    def close(self) -> None:
        """End the block that is being read."""
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        if text:
            words, element = text.count(" ") + 1, self.open[-1]
            self.texts.append(text)
            self.features.append((
                1.0, math.log1p(words), min(1.0, self.linked / len(text)), float(text[-1] in ".!?…。！？:\"”»"),
                min(1.0, 10 * (text.count(",") + text.count("，")) / words), float(element[0] in ("h1", "h2", "h3", "h4", "h5", "h6")),
            ))
            self.marks.append(element[1])
            depth = len(self.open)
            self.places.append((self.open[-2][3] if depth > 1 else -1, self.depth + depth - 2 * self.lowest))
            self.depth = self.lowest = depth
        self.parts, self.linked = [], 0

    def begin(self, name: str, attributes: str) -> None:
        if name == "br":
            self.parts.append(" ")
            return
        if name in BLOCKS:
            self.close()
            if self.open[-1][0] == "p":
                self.leave({"p"})
            if name in ENDS:
                self.leave(*ENDS[name])
        if name in VOID:
            return
        if name == "a":
            self.links = 1
        elif name in BLOCKS:
            _, mark, hidden, _ = self.open[-1]
            self.count += 1
            self.names[name] += 1
            self.open.append((name, self.mark(name, attributes, mark), hidden or bool(attributes and HIDDEN.search(attributes)), self.count))

    def mark(self, name: str, attributes: str, outer: float) -> float:
        own = MARKS.get(name, 0.0)
        if name == "header" and outer > 0:
            own = 0.0  # an article's own header holds its title
        if attributes and name not in ("html", "body"):
            words = {w.lower() for found in NAMES.findall(attributes) for w in WORD.findall("".join(found))}
            if words & BOILERPLATE_NAMES and not (words & CONTENT_NAMES and own > 0):
                own = NAMED_BOILERPLATE
            elif words & CONTENT_NAMES and own == 0:
                own = NAMED_CONTENT
        if own == 0 or (own > 0 and outer < 0):
            return outer  # nothing within boilerplate is content again
        return own if own < 0 else max(own, outer)

    def end(self, name: str, _: str) -> None:
        if name == "a":
            self.links = 0
        elif name in BLOCKS:
            self.close()
            self.leave({name})

    def leave(self, names: set[str], beyond: set[str] = frozenset()) -> None:
        """Close the innermost open element of these names and all in it, unless one of ``beyond`` is nearer."""
        if not any(self.names[name] for name in names):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in beyond:
                return
            if self.open[depth][0] in names:
                self.names.subtract(e[0] for e in self.open[depth:])
                del self.open[depth:]
                self.lowest = min(self.lowest, depth)
                return

    def ties(self) -> list[tuple[int, int, float]]:
        """Edges (block, later block, weight) between neighbours and between blocks of one element."""
        found, last = [], {}
        for i, (above, steps) in enumerate(self.places):
            if i:
                found.append((i - 1, i, NEXT / max(1, steps - 1)))
            if above in last:
                found.append((last[above], i, SIBLING))
            last[above] = i
        return found


def minimum_cut(leanings: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A node with a ``leaning`` above 0 has an edge of that capacity from the source, one
    below 0 an edge to the sink; ``ties`` join nodes both ways. Nodes whose leaning
    outweighs all their ties are settled first, which makes others lean; what is left
    is settled by maximum flow.
    """
    n = len(leanings)
    lean, side, weight = list(leanings), [None] * n, [0.0] * n
    near: list[list[tuple[int, float]]] = [[] for _ in range(n)]
    for a, b, w in ties:
        near[a].append((b, w))
        near[b].append((a, w))
        weight[a] += w
        weight[b] += w
    todo = list(range(n))
    while todo:
        i = todo.pop()
        if side[i] is None and abs(lean[i]) >= weight[i]:
            side[i] = lean[i] > 0
            for j, w in near[i]:
                if side[j] is None:
                    lean[j] += w if side[i] else -w
                    weight[j] -= w
                    todo.append(j)
    left = [i for i in range(n) if side[i] is None]
    if left:
        number = {i: k for k, i in enumerate(left)}
        open_ties = [(number[a], number[b], w) for a, b, w in ties if a in number and b in number]
        for i, held in zip(left, source_side([lean[i] for i in left], open_ties)):
            side[i] = held
    return side


def source_side(leanings: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Maximum flow along shortest paths, level by level; then what the source still reaches."""
    n, tiny = len(leanings), 1e-9
    source, sink = n, n + 1
    to, capacity, edges = [], [], [[] for _ in range(n + 2)]

    def tie(a: int, b: int, there: float, back: float) -> None:
        edges[a].append(len(to))
        edges[b].append(len(to) + 1)
        to.extend((b, a))
        capacity.extend((there, back))

    for i, value in enumerate(leanings):
        if value > 0:
            tie(source, i, value, 0.0)
        elif value < 0:
            tie(i, sink, -value, 0.0)
    for a, b, w in ties:
        tie(a, b, w, w)
    while True:
        level = [-1] * (n + 2)
        level[source], queue = 0, deque([source])
        while queue:
            i = queue.popleft()
            for e in edges[i]:
                if capacity[e] > tiny and level[to[e]] < 0:
                    level[to[e]] = level[i] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        at, path = [0] * (n + 2), []
        while True:
            i = to[path[-1]] if path else source
            if i == sink:
                flow = min(capacity[e] for e in path)
                for e in path:
                    capacity[e] -= flow
                    capacity[e ^ 1] += flow
                path = path[: next(k for k, e in enumerate(path) if capacity[e] <= tiny)]
                continue
            while at[i] < len(edges[i]):
                e = edges[i][at[i]]
                if capacity[e] > tiny and level[to[e]] == level[i] + 1:
                    path.append(e)
                    break
                at[i] += 1
            else:
                if not path:
                    break
                at[to[path.pop() ^ 1]] += 1


def main_text(html: str | None, weights: tuple[float, ...] = WEIGHTS) -> str:
    """The content blocks of a page, one on each line."""
    blocks = Blocks(html or "")
    leanings = [
        mark + max(-4.0, min(4.0, sum(w * x for w, x in zip(weights, features)))) for mark, features in zip(blocks.marks, blocks.features)
    ]
    return "\n".join(text for text, held in zip(blocks.texts, minimum_cut(leanings, blocks.ties())) if held)


def learned_weights(pages: DataFrame, sample: int, html_col: str) -> tuple[float, ...]:
    """The classifier's weights, from the blocks inside and outside the articles of
    ``sample`` pages at most, chosen by hash among those of up to 100,000 characters."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    def marked(batches):
        import pyarrow as pa

        for batch in batches:
            rows = [
                (features, float(mark > 0)) for value in batch.column(0)
                for blocks in [Blocks(value.as_py())] for features, mark in zip(blocks.features, blocks.marks) if mark
            ]
            features = pa.array([f[1:] for f, _ in rows], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([features, pa.array([y for _, y in rows], pa.float64())], names=["values", "label"])

    size = F.length(html_col)
    hashed = pages.filter((size > 0) & (size <= 100_000)).select(html_col, F.xxhash64(html_col).alias("hash"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    chosen = hashed.filter(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).select(html_col)
    rows = materialize(chosen.mapInArrow(marked, "values array<double>, label double"), "marked_blocks")
    kinds = rows.agg(F.min("label"), F.max("label")).first()
    if kinds[0] == kinds[1]:
        return WEIGHTS
    model = LogisticRegression(regParam=0.01, maxIter=20).fit(rows.select(array_to_vector("values").alias("features"), "label"))
    return (float(model.intercept), *map(float, model.coefficients))


def extract_main_text(
    pages: DataFrame, sample: int = 500, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """One row per page: id, url, ``text`` and ``n_chars``.

    ``text`` is the article without menus, headers, footers, sidebars, notices,
    adverts, forms, comments and code: its blocks in page order, one a line, each with
    character references decoded and white space made single spaces. Null and empty
    pages, and pages without content, give an empty text. Repeated rows stay.
    ``sample`` bounds the pages that the classifier learns from.
    """
    weights = learned_weights(pages, sample, html_col)

    def extract(batches):
        import pyarrow as pa

        for batch in batches:
            texts = [main_text(value.as_py(), weights) for value in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=[id_col, url_col, "text", "n_chars"],
            )

    rows = pages.select(id_col, url_col, html_col)
    schema = rows.select(id_col, url_col, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return rows.mapInArrow(extract, schema)
