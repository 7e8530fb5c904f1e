"""Main text of web pages by tag-path ratios.

All text blocks that share a root-to-leaf path of tags play the same part on a page.
Per path the text length and the punctuation are added up and divided by the number
of blocks. Both ratios are smoothed over the blocks in page order and multiplied; blocks
that are nothing but links score 0. ``<article>`` and ``<main>`` raise the score of what
they hold. The paths that score above a share of the mean hold the content; an article
that has some is taken whole, but for lists of links, and a heading belongs to the text
under it. Blocks that the page itself marks as something else, such as menus and adverts,
take no part, unless the mark is on a wrapper of the article or of most of the text.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.common import read_source

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:=\s*(?:\"[^\"]*\"(?=[\s/>])|'[^']*'(?=[\s/>])|[^\s>]*+)|[^<>=])*+)"
    r"(?:>|\Z)", re.S)
_MARK = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[A-Za-z]+")
_ANY_WORD = re.compile(r"\w")
_PUNCTUATION = re.compile(r"[.,;:!?]")

#: Elements whose content is not markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
#: Elements within a line of text; they neither end a block nor belong to its path.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements that a new one of the given kind closes.
CLOSED_BY = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
             "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
             "option": {"option"}}
#: Elements in which a lone link is part of the text.
PROSE = {"p", "blockquote", "pre", "figcaption", "dd"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: End of the path of blocks that are nothing but links.
LINK = "/a"
ARTICLE = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "form", "header", "button", "select", "dialog", "menu", "head"}
#: Whole names in a class, id or role that mark a part of the page as no main text.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "menu", "nav",
    "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share",
    "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
    "ad-banner", "ad-container", "cookie-banner", "cookie-consent", "cookie-notice", "main-menu",
    "main-navigation", "nav-menu", "post-navigation", "related-posts", "search-form",
    "share-buttons", "site-footer", "site-header", "site-navigation", "social-links",
    "social-share", "widget-area",
}
#: The same for readers' comments, which can be longer than the text they are about.
COMMENT_NAMES = {"comment", "comments", "comment-list", "comments-area", "disqus", "disqus_thread"}
SMOOTHED_BLOCKS = 1
MIN_SCORE_SHARE = 0.5
#: Factor for text where the content is expected; it keeps lists and other short blocks.
ARTICLE_WEIGHT = 16


class _Element:
    __slots__ = ("tag", "path", "asides", "article", "comments")

    def __init__(self, tag: str, marks: str, parent: "_Element | None"):
        self.tag = tag
        words = {w.lower() for w in _WORDS.findall(marks)}
        self.path = (parent.path if parent else "") + f"/{tag}" + "".join(f".{w}" for w in sorted(words))
        self.article = self if tag in ARTICLE else parent and parent.article
        names = set(marks.lower().split()) if tag not in ARTICLE | {"html", "body"} else set()
        self.comments = not names.isdisjoint(COMMENT_NAMES)
        inside = tag == "header" and self.article is not None  # it holds the article's heading
        #: The elements marked as no main text that hold this one, itself included.
        self.asides = parent.asides if parent else ()
        if tag in ASIDE and not inside or self.comments or not names.isdisjoint(ASIDE_NAMES):
            self.asides += (self,)


def blocks(page: str) -> list[tuple[_Element, str, str]]:
    """The page's text blocks in order: the element that holds each, its path and its text."""
    root = _Element("", "", None)
    open_elements, found, parts, plain, at = [root], [], [], [], 0
    in_link = False

    def end_block():
        nonlocal in_link
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            element = open_elements[-1]
            linked = len(plain) < len(parts) and not _ANY_WORD.search(html.unescape("".join(plain)))
            found.append((element, element.path + LINK if linked else element.path, text))
        parts.clear()
        plain.clear()
        in_link = False  # a link that is never closed must not take in the rest of the page

    def add(text: str):
        parts.append(text)
        if not in_link:
            plain.append(text)

    while token := _TOKEN.search(page, at):
        add(page[at : token.start()])
        at = token.end()
        closing, tag, rest = token[1], (token[2] or "").lower(), token[3] or ""
        if not tag:
            continue
        if tag in RAW and not closing:
            end = re.compile(f"</{tag}[^>]*(?:>|\\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in INLINE:
            if tag == "a":
                in_link = not closing and "href" in rest.lower()
        elif tag in VOID:
            add(" ")
        elif closing:
            end_block()
            depth = next((i for i in range(len(open_elements) - 1, 0, -1)
                          if open_elements[i].tag == tag), None)
            if depth:
                del open_elements[depth:]
        else:
            end_block()
            while open_elements[-1].tag in CLOSED_BY.get(tag, {"p"}):
                open_elements.pop()
            marks = " ".join(m[2] or m[3] or m[4] or "" for m in _MARK.finditer(rest))
            open_elements.append(_Element(tag, marks, open_elements[-1]))
    add(page[at:])
    end_block()
    return found


def _scores(found: list[tuple[_Element, str, str]]) -> list[float]:
    """The fused, smoothed tag-path ratio of each block."""
    totals = defaultdict(lambda: [0, 0, 0])
    for _, path, text in found:
        total = totals[path]
        total[0] += len(text)
        total[1] += len(_PUNCTUATION.findall(text)) + 1
        total[2] += 1
    ratios = [[totals[path][i] / totals[path][2] for _, path, _ in found] for i in (0, 1)]
    smooth = []
    for ratio in ratios:
        near = [ratio[max(0, i - SMOOTHED_BLOCKS) : i + SMOOTHED_BLOCKS + 1] for i in range(len(ratio))]
        smooth.append([sum(x) / len(x) for x in near])
    return [0.0 if path.endswith(LINK) else length * marks
            for length, marks, (_, path, _) in zip(*smooth, found)]


def _content(body: list[tuple[_Element, str, str]]) -> list[bool]:
    """Which of the blocks are on a path that holds content."""
    scores = _scores(body)
    if not any(scores):
        return [True] * len(body)
    least = MIN_SCORE_SHARE * sum(scores) / len(scores)

    def chosen(weights: list[float]) -> list[bool]:
        paths = defaultdict(list)
        for (_, path, _), score, weight in zip(body, scores, weights):
            paths[path].append(score * weight)
        return [sum(paths[path]) / len(paths[path]) >= least for _, path, _ in body]

    in_articles = sum(score for (element, _, _), score in zip(body, scores) if element.article)
    if in_articles:  # the more of the page they hold, the less likely is content elsewhere
        elsewhere = 1 - in_articles / sum(scores)
        content = chosen([ARTICLE_WEIGHT if element.article else elsewhere for element, _, _ in body])
        # An article with content is taken whole, short quotes and listings too, but for lists of links.
        articles = {element.article for (element, _, _), kept in zip(body, content) if kept} - {None}
        links = [False, *(path.endswith(LINK) for _, path, _ in body), False]
        return [kept or element.article in articles and (
                    not links[i] or element.tag in PROSE and not links[i - 1] and not links[i + 1])
                for i, ((element, _, _), kept) in enumerate(zip(body, content), 1)]
    held = [i for i, content in enumerate(chosen([1] * len(body))) if content]
    return [content and held[0] <= i <= held[-1]
            for i, content in enumerate(chosen([ARTICLE_WEIGHT] * len(body)))]


def _wrappers(found: list[tuple[_Element, str, str]]) -> set[_Element]:
    """Elements marked as no main text that hold the article or most of the scored text."""
    inside, free, with_article, total = defaultdict(list), [0.0], set(), 0.0
    for score, (element, _, _) in zip(_scores(found), found):
        article = element.article
        if article and article.asides:  # the article, or a teaser or comment marked up as one
            with_article.update(article.asides)
        elif article:
            score *= ARTICLE_WEIGHT
        total += score
        for aside in element.asides:
            inside[aside].append(score)
        if not element.asides:
            free.append(score)
    wrappers = set()
    for aside, scores in inside.items():
        most = sum(scores) > total / 2
        better = sum(scores) / len(scores) > max(free)
        if most and (better or not aside.comments) or better and aside in with_article:
            wrappers.add(aside)
    return wrappers


def main_text(page: str | None) -> str:
    """The page's main text, its blocks joined by a space; empty if there is none."""
    found = blocks(page or "")
    wrappers = _wrappers(found) if any(element.asides for element, _, _ in found) else set()
    candidates = [block for block in found if wrappers.issuperset(block[0].asides)]
    body = [block for block in candidates if block[0].tag not in HEADINGS]
    if not body:
        return " ".join(text for _, _, text in candidates)
    content = _content(body)
    kept, headed, next_kept = [], 0, False
    for element, _, text in reversed(candidates):
        if element.tag not in HEADINGS:
            next_kept = content.pop()
            headed = 7 if next_kept else headed
        else:  # kept if there is content before the next heading of its level or above
            level = int(element.tag[1])
            next_kept = next_kept or level < headed
            headed = min(headed, level)
        if next_kept:
            kept.append(text)
    return " ".join(reversed(kept))


@F.arrow_udf(T.StringType())
def main_text_of(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page's main text.

    Null and empty pages have an empty text; an empty table gives an empty result.
    """
    return pages.select("page_id", "url", main_text_of("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_pages(read_source(spark, folder, "pages"))
