"""Main text of web pages by the container that pages of one host agree on.

1. Every page scores its containers by the text they hold outside links.  The
   best one is widened to the article, headline or text that it stands in.
2. It votes for its path, a list of tags and classes with numbers generalised
   (``body>div.post-#``); Spark counts the votes per host.  A host with several
   kinds of pages has several winning paths: up to eight, each with a tenth or
   more of the votes of the first.
3. Every page is read again, taking the text under the winning path that scores
   best on it, or under its own best container where that holds far more.

Scripts, styles, forms, menus, site headers and footers, sidebars, notices,
adverts and reader comments are left out, by tag or by class name.  A class
name that marks most of the article's text (``with-sidebar``) says nothing on
that page and is ignored, and so does a form that holds nearly all of it.
Menus without an end tag end where other content begins.  Blocks keep page
order, one per line.  A null or empty page gives an empty text; a page without
a host (null URL) belongs to the host ``''``.  Time and memory grow with the
length of a page, however deep its elements are nested.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hazeline.llm.storage import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A host's winning paths: at most so many, each with at least this share of the votes of the first.
PATHS_PER_HOST = 8
LEAST_VOTES = 0.1

# Comments, elements whose content is never text, tags, declarations, and a tag cut off by the end.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|noscript|template|textarea|iframe|(?:style|title)\b(?![^>]*/>))\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9]*+)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<(?P<end2>/?)(?P<tag2>[a-z][a-z0-9]*+)(?P<attrs2>[^>]*+)>
    |<[!?][^>]*+>
    |</?[a-z!?][^>]*+\Z""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_DIGITS = re.compile(r"\d+")
_CONTAINERS = {"body", "main", "article", "section", "div", "td", "center", "header"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
           "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th"}
_LEFT_OUT = {"nav", "footer", "aside", "head", "menu", "dialog", "svg", "button", "select", "object"}
# Of these, the ones that may stand inside a line of text; and the elements that are empty when written <svg/>.
_WITHIN_LINES = {"svg", "button", "select", "object"}
_SELF_CLOSED = {"svg", "style", "title"}
# Names of fields, which are never the text of a page that stands in a form.
_FIELD_NAMES = {"label", "legend"}
# Elements often left open, and what ends each then.
_ENDED_BY = dict.fromkeys(("footer", "aside", "menu", "dialog"), {"article", "main", "h1"}) | {
    "nav": {"article", "main", "section", "header", "footer", "aside", "form", "div", "p", "table", "h1", "h2", "h3", "h4", "h5", "h6"},
}
# Tags that end a drawing left open.
_NOT_DRAWN = {"p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "table", "blockquote", "pre", "article", "section", "main"}
_LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|header|masthead|footer|sidebar|aside|ad|ads|advert|adverts|advertisement|banner|promo|promotion"
    r"|sponsor|sponsored|cookie|cookies|consent|notice|alert|popup|modal|comment|comments|disqus|share|sharing|social|related|recommended"
    r"|breadcrumb|breadcrumbs|pagination|newsletter|subscribe|login|signup|search|widget|contentinfo|complementary)(?=$|[\s_-])", re.I,
)
_READERS = ("comment", "comments", "disqus")
_HEADERS = ("header", "masthead")
_FORM = "form"


class Page(NamedTuple):
    """Containers as (parent, kind), and blocks as (container, text, characters in links, whether a headline).

    Containers with the same path are of one kind; ``kinds`` has the kind around each one and its own label.
    """

    containers: list[tuple[int, int]]
    blocks: list[tuple[int, str, int, bool]]
    kinds: list[tuple[int, str]]

    def label(self, container: int) -> str:
        return self.kinds[self.containers[container][1]][1]

    def tag(self, container: int) -> str:
        return self.label(container).partition(".")[0]

    def path(self, container: int) -> str:
        labels, kind = [], self.containers[container][1]
        while kind > 0:
            kind, label = self.kinds[kind]
            labels.append(label)
        return ">".join(reversed(labels))

    def kinds_on(self, paths: list[str]) -> set[int]:
        """The kinds of containers that have one of these paths."""
        known, found = {kind: i for i, kind in enumerate(self.kinds)}, set()
        for path in paths:
            kind = 0
            for label in path.split(">"):
                kind = known.get((kind, label), -1)
            found.add(kind)
        return found - {-1}


class Doubt(NamedTuple):
    """An element whose class names speak against it: the doubtful element around it, and those names."""

    around: int
    names: frozenset[str]


class Block(NamedTuple):
    """A block of text as in ``Page``, with the innermost doubtful element that holds it."""

    container: int
    text: str
    links: int
    headline: bool
    doubt: int
    in_article: bool


def doubtful_names(names: str) -> frozenset[str]:
    """Class names that speak against an element, each up to the word that does: ``site-sidebar`` of ``site-sidebar-left``."""
    return frozenset(name[: m.end()] for name in names.lower().split() for m in _LEFT_OUT_NAMES.finditer(name))


def weight(text: str, links: int) -> float:
    """Characters of a block, fewer the more of them are in links."""
    return len(text) * (1 - links / len(text)) ** 2


def shares_of_names(doubts: list[Doubt], held: list[float]) -> Counter[str]:
    """The weight that each name marks, given what each doubtful element holds; nested elements count once."""
    marked, around, open_names = Counter(), [], Counter()
    for i, doubt in enumerate(doubts):
        while around and around[-1] != doubt.around:
            open_names.subtract(doubts[around.pop()].names)
        for name in doubt.names:
            if not open_names[name]:
                marked[name] += held[i]
        open_names.update(doubt.names)
        around.append(i)
    return marked


def without_boilerplate(blocks: list[Block], doubts: list[Doubt]) -> list[tuple[int, str, int, bool]]:
    """The blocks outside doubtful elements, once names that mark the article itself are cleared."""
    if not doubts:
        return [b[:4] for b in blocks]
    weights = [weight(b.text, b.links) for b in blocks]
    of_readers: list[bool] = []
    for doubt in doubts:
        of_readers.append(any(n.endswith(_READERS) for n in doubt.names) or (doubt.around >= 0 and of_readers[doubt.around]))
    # The article is what stands in article or main elements, unless more plain text stands outside them.
    article = [b.in_article and not (b.doubt >= 0 and of_readers[b.doubt]) for b in blocks]
    inside = sum(w for w, a in zip(weights, article) if a)
    if inside <= sum(w for w, b in zip(weights, blocks) if not b.in_article and b.doubt < 0):
        article = [True] * len(blocks)
    if not any(w for w, a in zip(weights, article) if a):
        article = [True] * len(blocks)
    whole, held = 0.0, [0.0] * len(doubts)
    for w, a, b in zip(weights, article, blocks):
        if a:
            whole += w
            if b.doubt >= 0:
                held[b.doubt] += w
    for i in range(len(doubts) - 1, -1, -1):
        if doubts[i].around >= 0:
            held[doubts[i].around] += held[i]
    # Readers may write more than the author, and forms hold fields: they are only cleared when they are nearly everything.
    most = lambda name: 0.9 if name == _FORM or name.endswith(_READERS) else 0.5
    cleared = {name for name, w in shares_of_names(doubts, held).items() if w > whole * most(name)}

    def kept() -> list[bool]:
        clear: list[bool] = []
        for doubt in doubts:
            clear.append(doubt.names <= cleared and (doubt.around < 0 or clear[doubt.around]))
        return [b.doubt < 0 or clear[b.doubt] for b in blocks]

    keep = kept()
    headlines = [i for i, b in enumerate(blocks) if b.headline]
    if headlines and not any(keep[i] for i in headlines):  # no headline is left: the last one in a header is the article's
        at = blocks[headlines[-1]].doubt
        while at >= 0:
            cleared |= {name for name in doubts[at].names if name.endswith(_HEADERS)}
            at = doubts[at].around
        keep = kept()
    return [b[:4] for b, k in zip(blocks, keep) if k]


def never_ended(source: str) -> set[int]:
    """Where those elements begin that are often left open, and have no end tag."""
    lower = source.lower()
    if all(lower.count(f"<{tag}") <= lower.count(f"</{tag}") for tag in _ENDED_BY):
        return set()
    begun: dict[str, list[int]] = {tag: [] for tag in _ENDED_BY}
    for m in _TOKEN.finditer(source):
        places = begun.get((m["tag"] or m["tag2"] or "").lower())
        if places is not None:
            if not (m["end"] or m["end2"]):
                places.append(m.start())
            elif places:
                places.pop()
    return {at for places in begun.values() for at in places}


def parse(source: str) -> Page:
    """The containers and the text blocks of a page, without what is never main text."""
    containers, blocks = [(-1, 0)], []
    kinds = {(-1, ""): 0}
    doubts: list[Doubt] = []
    # Tag, container, left out, innermost doubtful element, inside an article, inside a headline.
    stack: list[tuple[str, int, bool, int, bool, bool]] = [("", 0, False, -1, False, False)]
    opened: Counter[str] = Counter()  # tags on the stack
    left_open, unended = never_ended(source), []  # places in the page, and depths on the stack
    pieces: list[str] = []
    links, in_link, at = 0, 0, 0

    def flush() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            _, container, _, doubt, in_article, headline = stack[-1]
            blocks.append(Block(container, text, min(links, len(text)), headline, doubt, in_article))
        pieces.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text and not stack[-1][2]:
            pieces.append(text)
            if in_link:
                links += len(text)

    def leave(depth: int) -> None:
        for entry in stack[depth:]:
            opened[entry[0]] -= 1
        del stack[depth:]
        while unended and unended[-1] >= depth:
            unended.pop()

    for m in _TOKEN.finditer(source):
        add(source[at : m.start()])
        at = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if not tag:
            continue
        closing = m["end"] or m["end2"]
        if not closing and unended and tag in _ENDED_BY[stack[unended[-1]][0]]:
            leave(unended[-1])
        if stack[-1][2] and not closing and tag in _NOT_DRAWN and opened["svg"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in ("svg", "foreignobject"):
                    if stack[depth][0] == "svg":
                        leave(depth)
                    break
        if tag not in _INLINE and tag not in _WITHIN_LINES and not stack[-1][2]:
            flush()
        elif tag == "br":
            add(" ")
        if tag == "a":
            in_link = 0 if closing else 1
        if closing:
            if not opened[tag]:
                continue
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    if tag not in _INLINE and tag not in _WITHIN_LINES:
                        flush()
                    leave(depth)
                    break
            continue
        attrs = m["attrs"] or m["attrs2"] or ""
        if tag in _VOID or (tag in _SELF_CLOSED and attrs.endswith("/")):
            continue
        if tag not in _INLINE and (opened["p"] or (tag in _CLOSED_BY_NEXT and opened[tag])):
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = stack[depth][0]
                if open_tag == tag and tag in _CLOSED_BY_NEXT or open_tag == "p":
                    leave(depth)
                    break
                if open_tag not in _INLINE:
                    break
        _, container, out, doubt, in_article, headline = stack[-1]
        out = out or tag in _LEFT_OUT or (tag in _FIELD_NAMES and opened[_FORM] > 0)
        in_article = in_article or tag in ("article", "main")
        headline = headline or tag == "h1"
        if (attrs or tag in ("header", _FORM)) and not out and tag not in _INLINE and tag not in ("body", "html", "main", "article"):
            names = doubtful_names(" ".join(x.strip("\"'") for x in _NAMES.findall(attrs)))
            if in_article:
                names = frozenset(n for n in names if not n.endswith(_HEADERS))
            elif tag == "header" and not names:
                names = frozenset(["header"])
            if tag == _FORM:
                names |= {_FORM}
            if names:
                doubts.append(Doubt(doubt, names))
                doubt = len(doubts) - 1
        if tag in _CONTAINERS and not out:
            label = tag
            if (found := _CLASS.search(attrs)) is not None:
                label += "".join(f".{c}" for c in sorted(_DIGITS.sub("#", found[1].strip("\"'").lower()).replace(">", "").split()))
            containers.append((container, kinds.setdefault((containers[container][1], label), len(kinds))))
            container = len(containers) - 1
        if m.start() in left_open:
            unended.append(len(stack))
        stack.append((tag, container, out, doubt, in_article, headline))
        opened[tag] += 1
    add(source[at:])
    flush()
    return Page(containers, without_boilerplate(blocks, doubts), list(kinds))


def container_scores(page: Page) -> list[float]:
    """Characters outside links in each container's own blocks, plus half of what its children score."""
    scores = [0.0] * len(page.containers)
    for container, text, links, _ in page.blocks:
        scores[container] += weight(text, links)
    for i in range(len(scores) - 1, 0, -1):
        scores[page.containers[i][0]] += scores[i] / 2
    return scores


def around_columns(page: Page, around: list[int]) -> int:
    """The innermost of these nested containers with text in columns: another one in it holds half as much as the inner one, or more."""
    held = [0.0] * len(page.containers)
    for container, text, links, _ in page.blocks:
        held[container] += weight(text, links)
    for i in range(len(held) - 1, 0, -1):
        held[page.containers[i][0]] += held[i]
    place = {container: n for n, container in enumerate(around)}
    beside = [0.0] * len(around)
    for i in range(1, len(held)):
        n = place.get(page.containers[i][0])
        if n and i != around[n - 1]:
            beside[n] = max(beside[n], held[i])
    return next((i for n, i in enumerate(around) if n and 2 * beside[n] >= held[around[n - 1]]), around[0])


def widened(page: Page, best: int, columns: bool = True) -> int:
    """The container that holds the best one's whole article.

    That is the article or main element around it; without one, the outermost
    container below the body with text of its own, or the one around its
    ``columns``.  A headline further out is taken in as well.
    """
    parents = [parent for parent, _ in page.containers]
    own, headlines = [False] * len(parents), [False] * len(parents)
    for container, text, links, headline in page.blocks:
        own[container] |= 2 * links < len(text)
        headlines[container] |= headline
    for i in range(len(parents) - 1, 0, -1):
        headlines[parents[i]] |= headlines[i]
    around, i = [], best
    while i > 0:
        around.append(i)
        i = parents[i]
    articles = [i for i in around if page.tag(i) in ("article", "main")]
    if articles:
        best = articles[0]
    else:
        best = next((i for i in reversed(around) if own[i] and page.tag(i) != "body"), best)
        if columns and best:
            best = around_columns(page, around[around.index(best) :])
    if not headlines[best]:
        best = next((i for i in around if i < best and headlines[i]), best)
    return best


def best_container(scores: list[float]) -> int:
    return max(range(len(scores)), key=lambda i: (scores[i], -i))


def best_path(source: str | None) -> str | None:
    """The path of the container that holds a page's article; null for pages without text or containers."""
    page = parse(source or "")
    return page.path(widened(page, best_container(container_scores(page)))) or None if page.blocks else None


def main_text(source: str | None, winners: list[str] | None) -> str:
    """The blocks under the winning path that suits the page, or under the page's own best container."""
    page = parse(source or "")
    if not page.blocks:
        return ""
    scores = container_scores(page)
    best = best_container(scores)
    agreed = page.kinds_on(winners or [])
    known = [i for i, (_, kind) in enumerate(page.containers) if kind in agreed]
    voted = max(known, key=lambda i: (scores[i], -i)) if known else best
    # What the host's pages agree on has its columns already; on this page, something else may stand beside it.
    suits = bool(known) and 2 * scores[voted] >= scores[best]
    chosen = page.containers[widened(page, voted if suits else best, columns=not suits)][1]
    inside = [False] * len(page.containers)
    for i, (parent, kind) in enumerate(page.containers):
        inside[i] = (parent >= 0 and inside[parent]) or kind == chosen
    return "\n".join(text for container, text, _, _ in page.blocks if inside[container])


@F.arrow_udf(StringType())
def _vote(pages: pa.Array) -> pa.Array:
    return pa.array([best_path(x.as_py()) for x in pages], pa.string())


@F.arrow_udf(StringType())
def _main_text(pages: pa.Array, winners: pa.Array) -> pa.Array:
    return pa.array([main_text(x.as_py(), w.as_py()) for x, w in zip(pages, winners)], pa.string())


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def winning_paths(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """One row ``(host, paths)`` per host: the container paths with most votes (ties: first by name)."""
    votes = pages.select(host_of(F.col(url)).alias("host"), _vote(F.col(source)).alias("path"))
    counted = votes.groupBy("host", "path").agg(F.count("path").alias("votes")).where("path is not null")
    order = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    first = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PATHS_PER_HOST)
    ranked = first.groupBy("host").agg(F.max("votes").alias("most"), F.sort_array(F.collect_list(F.struct("place", "path", "votes"))).alias("all"))
    kept = F.filter("all", lambda x: x["votes"] >= LEAST_VOTES * F.col("most"))
    return ranked.select("host", F.transform(kept, lambda x: x["path"]).alias("paths"))


def extract_main_text(pages: DataFrame, url: str = "url", source: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in column ``to`` (a column of that name is replaced)."""
    winners = written(winning_paths(pages, url, source), "host-paths").toDF("_host", "_paths")
    joined = pages.withColumn("_host", host_of(F.col(url))).join(winners, "_host", "left")
    return joined.withColumn(to, _main_text(F.col(source), F.col("_paths"))).drop("_host", "_paths")
