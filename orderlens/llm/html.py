"""Main text of web pages, found by a vote among the pages of a host.

Each page scores its containers by the text that they hold outside links.  The path of the
best one, written with tags and classes and without digits, is the page's vote.  Pages are
then read again with the paths that won on their host, so that a page with hardly any text
is read like its neighbours.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import read_table
from orderlens.operators.sales import bounded_broadcast
from orderlens.session import write_and_read_back

#: A path needs this share of a host's votes to be used there.
LEAST_SHARE = 0.1
#: Winning paths are sent to all tasks up to this number, and joined by host beyond it.
SENT_PATHS = 50_000

#: A marked element with so many times the text outside such elements wraps the article.
WRAPPED = 2
#: Characters that a block of a notice or advert has at most.
NOTICE = 300

#: Text beside the best container is a part of the article from this share of the text inside.
BESIDE = 0.2

#: Elements deeper than this are taken as siblings, as browsers do at some depth.
DEEPEST = 80

#: Tags end at the next ``>`` if a quote in them is never closed.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:[\"'][^>]*)?(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without content that a page's head may hold.
HEAD = frozenset("base link meta".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements that end at the start of the named one, if no list or table begins between them.
ENDED_BY = {"li": ("li",), "tr": ("tr",), **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
            **dict.fromkeys(("td", "th"), ("td", "th")),
            **dict.fromkeys(("thead", "tbody", "tfoot"), ("thead", "tbody", "tfoot", "caption", "colgroup"))}
LISTS = frozenset("dl menu ol table ul".split())
CONTAINERS = frozenset("article body div main section td".split())
#: Elements that never hold article text.
ASIDE = frozenset("aside button dialog footer head menu nav select".split())
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice popup promo "
    "promotion related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())


@dataclass(slots=True)
class _Marked:
    """A form, or an element whose class, id or role has a word of menus, notices, comments and the like."""

    depth: int  # open elements with it
    comment: bool
    form: bool = False
    main: bool = False  # holds the page's main element, or, of a form, a title or an article


_Block = tuple[tuple[str, ...], str, int]


def _blocks(html: str) -> list[_Block]:
    """The text blocks of a page in order: path, text and characters inside links.

    Leaves out everything inside elements that never hold article text, and inside marked
    ones that are no wrappers of the article.
    """
    found = list(_all_blocks(html))
    if all(not around for _, around in found):
        return [block for block, _ in found]
    return _unwrap(found)


def _unwrap(found: list[tuple[_Block, tuple[_Marked, ...]]]) -> list[_Block]:
    """The blocks outside marked elements, after opening those that wrap the article.

    A class such as ``with-sidebar`` may stand on an element around the whole page.  An element
    is opened if it holds the main element, or more than ``WRAPPED`` times the text outside all
    marked elements; one marked for comments, which are often longer than the article, only if
    there is no text outside.  Notices are not opened: their text is short and directly in them.
    Pages made by some servers lie in a form as a whole: a form is opened if it holds a title, an
    article or long text.
    """
    opened: set[int] = set()
    while True:
        free, held, outer = 0, Counter(), {}
        for (where, text, linked), around in found:
            closed = [x for x in around if id(x) not in opened]
            plain = max(0, len(text) - 2 * linked)
            if not closed:
                free += plain
                continue
            first, last = closed[0], closed[-1]
            outer[id(first)] = first
            contains = not last.form and any(x.partition(".")[0] in CONTAINERS for x in where[last.depth :])
            wraps = contains or plain > NOTICE
            if wraps and not any(x.comment for x in closed[1:]):
                held[id(first)] += plain
        wrappers = {k for k, x in outer.items() if x.main}
        if not wrappers:
            k = max(held, key=lambda k: (not outer[k].comment, held[k]), default=None)
            if k is not None and held[k] > (free * WRAPPED if not outer[k].comment else 0 if not free else math.inf):
                wrappers = {k}
        if not wrappers:
            return [block for block, around in found if all(id(x) in opened for x in around)]
        opened |= wrappers


def _all_blocks(html: str) -> Iterator[tuple[_Block, tuple[_Marked, ...]]]:
    """The text blocks outside elements that never hold article text, each with the marked elements around it."""
    names: list[str] = []  # open elements
    path: list[str] = []  # the same with their classes
    hidden = 0  # open elements from the first one left out
    text: list[str] = []
    linked = at = 0
    where: tuple[str, ...] = ()
    marked: list[_Marked] = []  # open ones
    around: tuple[_Marked, ...] = ()

    def close(to: int) -> None:
        nonlocal hidden
        del names[to:], path[to:]
        hidden = 0 if hidden > to else hidden
        while marked and marked[-1].depth > to:
            marked.pop()

    def close_ended(tag: str) -> None:
        """Closes what the start of ``tag`` ends, where end tags may be missing."""
        for k in range(len(names) - 1, -1, -1):
            if names[k] in LISTS:
                return
            if names[k] in ENDED_BY[tag]:
                return close(k)

    def block() -> Iterator[tuple[_Block, tuple[_Marked, ...]]]:
        nonlocal linked
        if text and (joined := " ".join(unescape("".join(text)).split())):
            yield (where, joined, linked), around
        text.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        if names and names[-1] == "head":  # text and elements of the body end the head
            begun = token["tag"] and not token["end"] and token["tag"].lower() not in HEAD
            if begun or html[at : token.start()].strip():
                close(len(names) - 1)
        if token.start() > at and not hidden:
            if not text:
                where, around = tuple(path), tuple(marked)
            text.append(html[at : token.start()])
            linked += (token.start() - at) * ("a" in names)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in INLINE and tag != "a":
            if tag in ("br", "img") and text:
                text.append(" ")
            continue
        if not tag:
            continue
        if tag != "a":
            yield from block()
        if token["end"]:
            if tag in names:
                close(len(names) - 1 - names[::-1].index(tag))
            continue
        if tag in VOID:
            continue
        if tag != "a" and "p" in names:  # a block ends an open paragraph
            close(len(names) - 1 - names[::-1].index("p"))
        if tag in ENDED_BY:
            close_ended(tag)
        named = _NAMES.findall(token["rest"]) if token["rest"] else []
        marks = set(_WORD.findall(" ".join([x.lower() for _, x in named])))
        roles = [x.strip("\"' ").lower() for name, x in named if name.lower() == "role"]
        inside = "article" in names or "main" in names
        if len(names) >= DEEPEST:
            close(DEEPEST - 1)
        names.append(tag)
        path.append(".".join([tag, *sorted(marks)]))
        if hidden:
            continue
        if tag in ("h1", "article"):
            for x in marked:
                x.main |= x.form
        if tag == "form":
            marked.append(_Marked(len(names), "comment" in marks or "comments" in marks, form=True))
        elif tag in ASIDE or tag == "header" and not inside:
            hidden = len(names)
        elif tag == "main" or "main" in roles:
            for x in marked:
                x.main = True
        elif marks and tag not in ("body", "html"):
            # An article of the class comments-open is a post, one of the class comment is not.
            comment = "comment" in marks or "comments" in marks and tag != "article"
            if comment or tag != "article" and (marks & ASIDE_WORDS or "header" in marks and not inside):
                marked.append(_Marked(len(names), comment))
    if names and names[-1] == "head" and html[at:].strip():
        close(len(names) - 1)
    if not hidden:
        if not text:
            where, around = tuple(path), tuple(marked)
        text.append(html[at:])
    yield from block()


def _containers(where: tuple[str, ...]) -> list[int]:
    """The places of the containers in a path, outermost first."""
    return [k for k, x in enumerate(where) if x.partition(".")[0] in CONTAINERS]


def best_path(html: str | None) -> str | None:
    """The path of the container that holds the article; none for a page without text.

    A block counts fully for the container around it and half for the next one.  The best
    container is then widened to those around it that hold more of the article.
    """
    return _vote(_blocks(html or ""))


def _vote(blocks: list[_Block]) -> str | None:
    plain: dict[tuple[str, ...], int] = {}  # unlinked text by path
    for where, text, linked in blocks:
        plain[where] = plain.get(where, 0) + max(0, len(text) - 2 * linked)
    scores: dict[tuple[str, ...], float] = {}
    for where, size in plain.items():
        for share, k in zip((1.0, 0.5), reversed(_containers(where))):
            key = where[: k + 1]
            bonus = 2.0 if where[k].startswith(("article", "main")) else 1.0
            scores[key] = scores.get(key, 0.0) + share * bonus * size
    return ">".join(_widen(max(sorted(scores), key=scores.get), plain)) if scores else None


def _titled(where: tuple[str, ...]) -> bool:
    return any(x.partition(".")[0] == "h1" for x in where)


def _widen(best: tuple[str, ...], plain: dict[tuple[str, ...], int]) -> tuple[str, ...]:
    """The outermost container around ``best`` that adds a part of the article.

    An article element is whole, and so is a container inside the body that has the title.
    Others add a part if sections lie beside a section, or if what lies beside has at least
    ``BESIDE`` of the text inside.
    """
    for k in reversed(_containers(best)[:-1]):
        outer = best[: k + 1]
        inside = beside = 0
        sections = False
        titles = set()  # whether titles are inside
        for where, size in plain.items():
            if where[: k + 1] != outer or not size:
                continue
            if _titled(where):
                titles.add(where[: len(best)] == best)
            if where[: len(best)] == best:
                inside += size
            elif _containers(where)[-1] > k:  # text directly in the outer one is added when a page is read
                beside += size
                sections |= best[k + 1].startswith("section") and where[k + 1].startswith("section")
        whole = outer[-1].startswith("article") or titles == {False} and not outer[-1].startswith("body")
        if beside and (whole or sections or beside >= BESIDE * inside):
            best = outer
    return best


def main_text(html: str | None, paths: list[str]) -> str:
    """The blocks under the first of ``paths`` that the page has, else under its own best path.

    Titles and leads often stand before the container of the article, so unlinked titles, and
    unlinked text that lies directly in a container around it, are added.
    """
    blocks = _blocks(html or "")
    keys = {where: ">".join(where) + ">" for where, _, _ in blocks}
    for path in paths:
        if any(key.startswith(path + ">") for key in keys.values()):
            break
    else:
        path = _vote(blocks)
    if path is None:
        return "\n".join(text for _, text, _ in blocks)
    inside = {where for where, key in keys.items() if key.startswith(path + ">")}
    beside = set()
    for where in keys.keys() - inside:
        around = _containers(where)
        holder = ">".join(where[: around[-1] + 1]) + ">" if around else ""
        if _titled(where) or (path + ">").startswith(holder):
            beside.add(where)
    return "\n".join(text for where, text, linked in blocks if where in inside or where in beside and len(text) > 2 * linked)


def host_paths(pages: DataFrame) -> DataFrame:
    """The paths that won on each host of ``host, html``: host, paths (most votes first)."""

    @F.pandas_udf("string")
    def vote(html: pd.Series) -> pd.Series:
        return html.map(best_path, na_action=None)

    votes = (pages.select("host", vote.asNondeterministic()("html").alias("path")).where("path is not null")
             .groupBy("host", "path").agg(F.count("*").alias("votes")))
    share = F.col("votes") / F.sum("votes").over(Window.partitionBy("host"))
    won = votes.withColumn("share", share).where(F.col("share") >= LEAST_SHARE)
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path")))  # 10 at most
    return won.groupBy("host").agg(F.transform(ranked, lambda x: x["path"]).alias("paths"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of ``page_id, url, html``: page_id, url, text.

    Blocks are in page order, one to a line, with character references decoded and white
    space inside them reduced to single spaces.  A null or empty html gives an empty text;
    pages with a null url share one host.  Other columns are left out.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://(?:www\.)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    paths = bounded_broadcast(write_and_read_back(host_paths(pages), "host-paths"), SENT_PATHS)

    @F.pandas_udf("string")
    def read(html: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(x, [] if p is None else list(p)) for x, p in zip(html, paths)], dtype=object)

    return pages.join(paths, "host", "left").select("page_id", "url", read("html", "paths").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_pages(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
