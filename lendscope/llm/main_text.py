"""The main text of a web page, as the best-scoring run of its words and tags.

Labelled pages tell how often each kind of tag stands inside or around an
article's text, in which elements text belongs to it, and how much of it is links.
From that, words score above zero in article text and below it in menus, adverts or
lists of links, and tags score below zero. The run of words and tags with the highest
sum is the article. Elements inside it that never hold article text, such as forms or
comments, are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from lendscope.llm.batches import map_slices

# Invented pages. The elements with the attribute "main" hold the article.
LABELLED_PAGES = [
    """<body><header class="header"><a>Home</a></header><nav><ul><li><a>World</a><li><a>Sport</a></ul></nav>
    <div class="ad">Buy two lamps today</div><article main><h1>Harbour opens</h1><p>The new harbour opened on Monday.</p>
    <p>Ships from <b>nine</b> ports came.</p></article><aside class="sidebar">Most read today</aside><footer>All rights reserved</footer></body>""",
    """<body><div id="menu"><a>Start</a> <a>Shop</a></div><div class="cookie-notice">We use cookies. <button>Accept</button></div>
    <main><div class="content" main><h2>Bread at home</h2><p>Mix flour and water.</p><ul><li>Knead it</li><li>Let it rest</li></ul>
    <blockquote>Patience is all.</blockquote></div><form class="newsletter">Your mail <input></form></main>
    <section class="comments"><p>Great recipe, thank you!</p><p>Mine burnt.</p></section><footer>Imprint</footer></body>""",
    """<body><nav class="navbar"><a>News</a></nav><div class="banner advert">Cheap flights</div><div id="article" main><h1>Old maps</h1>
    <p>Maps were drawn by hand.</p><pre>scale 1:5000</pre><table><tr><td>1790</td></tr></table></div><div class="related">Read more: Globes</div>
    <div id="comments"><p>I own one of these.</p></div><div class="footer">Contact</div></body>""",
    """<body><header><h1>The Daily Page</h1></header><div class="breadcrumbs">Home / Garden</div><section class="post" main><h2>Roses</h2>
    <p>Cut them in March.<br>Water them well.</p><h3>Soil</h3><p>Loam is <em>best</em>.</p></section><div class="share social">Share this</div>
    <aside><p>About the author of this site</p></aside><div class="popup modal notice">Subscribe now</div><footer><p>Terms of use</p></footer></body>""",
    """<body><div class="skip"><a>Skip to text</a></div><div class="masthead">Evening Post</div><div class="topbar"><a>Log in</a></div>
    <div class="toolbar"><a>Print</a> <a>Save</a></div><article main><header><h1>Night trains</h1><p>By Ana Ruiz</p></header>
    <p>They run again, as <a>we wrote</a> in May.</p></article><div class="tags"><a>Rail</a></div><div class="pagination"><a>Next</a></div>
    <ol class="replies"><li>I took one.</li></ol><div class="sponsored promo">Beds for less</div><div class="colophon">Made in Lyon</div></body>""",
    """<body><div role="banner">City Voice</div><div role="navigation"><a>Arts</a></div><div class="consent gdpr">Your privacy</div>
    <div class="story entry" main><div class="headline"><h1>A new bridge</h1></div><p>It is made of wood.</p><ol><li>Look</li>
    <li>Cross</li></ol><figure><figcaption>At dusk</figcaption></figure><dl><dt>Length</dt><dd>90 m</dd></dl><p>It opens in June.</p></div>
    <div class="responses discussion"><p>At last!</p></div><div class="widget trending popular"><a>Ten towers</a></div><div role="search">Find</div>
    <div class="recommended">For you</div><div role="complementary">Weather</div><div class="copyright legal">2020</div>
    <div class="advertisement">Sofas</div><div class="subscribe signup login">Join us</div><p class="reply respond">Nice</p><div role="contentinfo">Write to us</div></body>""",
]

# A quote opens a value only after "=". What is left open runs to the end of the page, so nothing is read twice.
TOKEN = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
MAIN = re.compile(r"\smain(?=\s|$)")
# Parts of class names; "has-sidebar" and the like tell of something elsewhere on the page.
NAME = re.compile(r"(?<![a-z])(?:has|with|no)-[^\s]*|([a-z]+)")
# Elements whose content is never shown as text, up to their end tag.
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "title", "select"}
# Of these, the ones that hold no elements: without an end tag they go on to the end of the page.
RAW = {"script", "style", "iframe", "textarea", "title"}
END_TAG = {name: re.compile(rf"</{name}(?![^\s/>])[^>]*>?", re.I | re.A) for name in HIDDEN}
VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "em", "font", "i", "kbd", "mark", "q", "s", "samp", "small", "span", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Their class names describe the page or the article, not a part to leave out.
WHOLE = {"html", "body", "main", "article"}
ARTICLE = {"article", "post", "entry", "story"}


class Part(NamedTuple):
    """A tag with its names, or text. ``around`` sums up the elements around it; ``joined`` text goes on in the same block."""

    names: tuple[str, ...]
    text: str | None
    around: Any
    joined: bool = False
    linked: bool = False
    main: bool = False


def _names(element: str, attributes: str, in_article: bool) -> tuple[str, ...]:
    """The element's name and the words in its class, id and role, in the singular."""
    if element in WHOLE:
        return (element,)
    words = (word.rstrip("s") for found in ATTRIBUTE.findall(attributes) for word in NAME.findall("".join(found).lower()) if word)
    names = (element, *words)
    if "header" in names and (in_article or ARTICLE & set(names)):
        # An article's own header holds its headline.
        names = tuple(n for n in names if n != "header") + ("headline",)
    return names


def _parts(page: str, enter: Callable[[Any, tuple[str, ...]], Any], outside: Any) -> list[Part]:
    """The page's visible text and tags in order. A missing end tag ends with its parent's.

    ``enter`` gives what is known inside an element from what is known around it, and
    from its names; ``outside`` is what is known at the top.
    """
    parts: list[Part] = []
    stack: list[tuple[str, tuple[str, ...], Any, bool]] = [("", (), outside, False)]
    opened: Counter[str] = Counter()
    endless: set[str] = set()
    at, joined, linked = 0, False, False

    while at < len(page):
        tag = TOKEN.search(page, at)
        start = tag.start() if tag else len(page)
        _, _, around, main = stack[-1]
        if start > at:
            parts.append(Part((), page[at:start], around, joined, linked, main))
            joined = True
        if not tag:
            break
        at = tag.end()
        closing, element, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if element in HIDDEN and not closing:
            # What looks like a tag in there, such as "i<n" in a script, isn't one.
            end = None if element in endless else END_TAG[element].search(page, at)
            if end:
                at = end.end()
            elif element in RAW:
                at = len(page)
            else:
                endless.add(element)
        if element == "a":
            linked = not closing
        if not element or element in HIDDEN or element in INLINE:
            continue
        joined = joined and element == "br"
        if element == "br":
            parts.append(Part((), " ", around, True, linked, main))
            continue
        names = (element,)
        if closing:
            if opened[element]:
                while stack[-1][0] != element:
                    opened[stack.pop()[0]] -= 1
                names = stack.pop()[1]
                opened[element] -= 1
        else:
            names = _names(element, attributes, opened["article"] > 0)
            if element not in VOID:
                if element in ("p", "li") and stack[-1][0] == element:
                    opened[stack.pop()[0]] -= 1
                _, _, around, main = stack[-1]
                stack.append((element, names, enter(around, names), main or bool(MAIN.search(attributes))))
                opened[element] += 1
        parts.append(Part(names, None, None, main=stack[-1][3]))
    return parts


class Weights(NamedTuple):
    """Log-odds of article text by the name of an element around it, the cost of a tag by name, and the score of a linked word."""

    inside: dict[str, float]
    tag: dict[str, float]
    link: float


@lru_cache(maxsize=4)
def learn(pages: tuple[str, ...] = tuple(LABELLED_PAGES)) -> Weights:
    """Weights from pages whose article elements carry the attribute ``main``."""
    counts = {True: Counter(), False: Counter()}
    tags = {True: Counter(), False: Counter()}
    links = Counter()
    for page in pages:
        for part in _parts(page, lambda around, names: around | set(names), frozenset()):
            if part.text is None:
                tags[part.main].update(set(part.names))
            elif part.text.strip():
                counts[part.main].update(part.around)
                links[part.main] += part.linked
    odds = lambda table, name: math.log((table[True][name] + 0.2) / (table[False][name] + 0.2))
    return Weights(
        {n: odds(counts, n) for n in counts[True] | counts[False]},
        {n: min(-0.1, odds(tags, n)) for n in tags[True] | tags[False]},
        max(-1.0, min(1.0, math.log((links[True] + 0.2) / (links[False] + 0.2)))),
    )


class Around(NamedTuple):
    """Whether some element around text speaks clearly against an article, and whether one is found in articles alone."""

    foreign: bool
    article: bool


def page_parts(page: str, weights: Weights) -> list[Part]:
    """The page's parts, each text with what the elements around it say."""

    def enter(around: Around, names: tuple[str, ...]) -> Around:
        odds = [weights.inside.get(n, 0.0) for n in names]
        return Around(around.foreign or min(odds) < -1.0, around.article or max(odds) >= 2.0)

    return _parts(page, enter, Around(False, False))


def score(part: Part, weights: Weights) -> float:
    """Above zero for article text, below it for tags and other text."""
    if part.text is None:
        return min(weights.tag.get(n, -0.1) for n in part.names)
    # Links inside an article's own elements are as good as its other words.
    word = -1.0 if part.around.foreign else weights.link if part.linked and not part.around.article else 1.0
    return word * len(part.text.split())


def best_run(scores: list[float]) -> tuple[int, int]:
    """Where the run with the highest sum begins and ends; an empty run if no score is above zero."""
    best = (0.0, 0, 0)
    total, start = 0.0, 0
    for at, value in enumerate(scores):
        total += value
        if total <= 0:
            total, start = 0.0, at + 1
        elif total > best[0]:
            best = (total, start, at + 1)
    return best[1:]


def main_text(page: str | None, weights: Weights) -> str:
    """The article's text, with one space between blocks and for any white space inside them."""
    parts = page_parts(page or "", weights)
    low, high = best_run([score(part, weights) for part in parts])
    if high:
        low, high = _extended(parts, low - 1, -1) + 1, _extended(parts, high, 1)
    blocks: list[list[str]] = []
    for part in parts[low:high]:
        if part.text is not None and not part.around.foreign:
            if part.joined and blocks:
                blocks[-1].append(part.text)
            else:
                blocks.append([part.text])
    return " ".join(" ".join(html.unescape("".join(block)) for block in blocks).split())


def _extended(parts: list[Part], at: int, step: int) -> int:
    """Where the article ends if a form or an advert cut its last lines off.

    Text beyond the run still belongs to it if it stands in an element that
    articles alone have.
    """
    end = at
    while 0 <= at < len(parts):
        part = parts[at]
        if part.text is not None and not part.around.foreign and part.text.strip():
            if not part.around.article:
                break
            end = at + step
        at += step
    return end


def extract_main_text(pages: DataFrame, labelled: list[str] = LABELLED_PAGES) -> DataFrame:
    """``pages`` with ``text``, the main text of column ``html``.

    Character references are decoded. A null or empty page, and one without an
    article, has an empty text. A column ``text`` is replaced.
    """
    weights = learn(tuple(labelled))
    return map_slices(
        pages, "html", "text string", lambda batch: {"text": [main_text(p, weights) for p in batch["html"].to_pylist()]}
    )
