"""Main text of web pages by text-to-tag ratios.

A page is read as a stream of parser events and cut into lines at block
elements.  Each line has a ratio of text to tags; the ratios are smoothed over
neighbouring lines, and a threshold between their two clusters marks content.
The page's text is that of the element which holds the marked lines, without
the parts whose tag, role or name says that they are something else.  Such a
part that holds most of the text wraps the content, and counts as any other.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is not shown as such.
UNSEEN = set("head script style noscript template svg iframe object button select textarea".split())
#: Elements that hold an article's text only if they wrap most of the page.
ASIDE = set("nav footer aside form dialog menu".split())
ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar".split())
#: Names of parts, as classes or ids give them.
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|"
    r"masthead|comments?|replies|disqus|share|sharing|social|related|newsletter|subscribe|popup|modal|widget)(?:$|[\s_-])", re.IGNORECASE)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|replies|disqus)(?:$|[\s_-])", re.IGNORECASE)
CONTAINERS = {"html", "body", "div", "section", "article", "main", "table", "tbody", "tr", "td", "center"}
#: Of the marked text, what an element holds that contains the content.
MOST = 0.7
#: Marks of elements.
PLAIN, WRAPPER, REMARKS, NEVER = range(4)


class _Lines(HTMLParser):
    """Collects ``lines``: the innermost element, the text and the number of tags of each.

    Element ``i`` has the tag ``names[i]`` and the mark ``marks[i]``, and lies in
    element ``parents[i]``, which has a smaller number; 0 holds the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.names, self.marks, self.parents = [""], [PLAIN], [0]
        self.open, self.n_open = [0], Counter()
        self.lines: list[tuple[int, str, int]] = []
        self.text: list[str] = []
        self.tags = 0

    def end_line(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((self.open[-1], text, self.tags))
        self.text, self.tags = [], 0

    def close_elements(self, first: int):
        self.n_open.subtract(self.names[i] for i in self.open[first:])
        del self.open[first:]

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_line()
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and self.names[self.open[-1]] == tag:
                self.close_elements(-1)
        if tag in VOID:
            return
        named = {k: v or "" for k, v in attrs}
        names = [named.get(k, "") for k in ("class", "id")] if tag not in ("html", "body", "article", "main") else []
        if (tag in UNSEEN or "hidden" in named or named.get("aria-hidden") == "true"
                or "display:none" in named.get("style", "").replace(" ", "").lower()):
            mark = NEVER
        elif any(map(COMMENTS.search, names)):
            mark = REMARKS
        elif (tag in ASIDE or tag == "header" and not (self.n_open["article"] or self.n_open["main"])
              or named.get("role", "").lower() in ROLES or any(map(NAMES.search, names))):
            mark = WRAPPER
        else:
            mark = PLAIN
        if tag in INLINE:
            if mark == PLAIN:
                return
            self.end_line()
        self.open.append(len(self.names))
        self.n_open[tag] += 1
        for column, value in ((self.names, tag), (self.marks, mark), (self.parents, self.open[-2])):
            column.append(value)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if self.n_open[tag]:
            self.end_line()
            self.close_elements(next(i for i in range(len(self.open) - 1, 0, -1) if self.names[self.open[i]] == tag))

    def handle_data(self, data):
        self.text.append(data)


def content_lines(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines belong to the cluster of high smoothed ratios."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), "valid")
    limit = smooth.mean()
    for _ in range(100):
        high = smooth >= limit
        new = (smooth[high].mean() + smooth[~high].mean()) / 2 if high.any() and not high.all() else limit
        if new == limit:
            break
        limit = new
    return smooth >= limit


def inherit(page: _Lines, own: list[bool]) -> list[bool]:
    """Whether an element or one around it is so."""
    out = own[:1]
    for mine, parent in zip(own[1:], page.parents[1:], strict=True):
        out.append(mine or out[parent])
    return out


def add_up(page: _Lines, own: list[int]) -> list[int]:
    """By element, the sum over it and all that it holds."""
    out = list(own)
    for i in range(len(out) - 1, 0, -1):
        out[page.parents[i]] += out[i]
    return out


def weigh(page: _Lines, lines: list[tuple[int, str, int]]) -> list[int]:
    """By element, the length of the content lines that it holds."""
    weight = [0] * len(page.names)
    content = content_lines(np.array([len(text) / (1 + tags) for _, text, tags in lines], float))
    for (element, text, _), marked in zip(lines, content.tolist(), strict=True):
        weight[element] += len(text) if marked else 0
    return add_up(page, weight)


def without_asides(page: _Lines) -> list[tuple[int, str, int]]:
    """The lines outside marked elements, except marks that most of the text contradicts.

    An article outside all marks is the content, however short.  Otherwise a
    marked element with most of the text wraps the content; one named after
    comments does so only around an article.
    """
    unseen = inherit(page, [mark == NEVER for mark in page.marks])
    lines = [x for x in page.lines if not unseen[x[0]]]
    marked = inherit(page, [mark != PLAIN for mark in page.marks])
    plain = [x for x in lines if not marked[x[0]]]
    is_article = [name in ("article", "main") for name in page.names]
    in_article = inherit(page, is_article)
    if len(plain) == len(lines) or any(in_article[element] for element, _, _ in plain):
        return plain
    weight, held = weigh(page, lines), [0] * len(page.names)
    for element, _, _ in lines:
        held[element] = 1
    articles = add_up(page, [int(a and n > 0) for a, n in zip(is_article, add_up(page, held), strict=True)])
    most = MOST * weight[0]
    drops = inherit(page, [mark != PLAIN and not (w >= most and (mark != REMARKS or n > 0))
                           for mark, w, n in zip(page.marks, weight, articles, strict=True)])
    return [x for x in lines if not drops[x[0]]]


def main_text(html: str | None) -> str:
    """The article of a page, a line for each of its blocks; empty if there is none."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = without_asides(page)
    if not lines:
        return ""
    weight = weigh(page, lines)
    # At most one element in another can hold so much of the text.
    inner = {parent: i for i, parent in enumerate(page.parents)
             if i and weight[i] >= MOST * weight[0] and (page.names[i] in CONTAINERS or page.marks[i])}
    top = 0
    while page.names[top] not in ("article", "main") and top in inner:
        top = inner[top]
    inside = inherit(page, [i == top for i in range(len(page.names))])
    return "\n".join(text for element, text, _ in lines if inside[element])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page, from its whole ``html``.

    Character references are decoded, white space within a block is one space,
    and blocks follow each other on lines.  A null or empty page gives an empty
    text; repeated rows give repeated results; other columns are ignored.
    """
    text = F.udf(main_text, "string", useArrow=True)
    pages = pages.select("page_id", "url", text(F.col("html").cast("string")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
