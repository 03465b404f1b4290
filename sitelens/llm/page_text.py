"""Main text of web pages by a conditional random field over their blocks.

A page is read into leaf blocks: stretches of text between block-level tags.
Each block is described by the tags it lies in, by what their class and id
names speak of, and by the text itself. The field labels all blocks of a page
together, since articles and their surroundings come in runs. It is trained on
labelled pages that :func:`labelled_pages` lays out by rule.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import map_batches, slices
from sitelens.llm.crf import Chain
from sitelens.sources.tables import read_table

# Tags whose text is never shown as text, and tags that do not end a block.
HIDDEN = frozenset("head script style template noscript svg math iframe object canvas select "
                   "textarea datalist button title".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd "
                   "label mark meter nobr output picture progress q ruby rp rt s samp small "
                   "source span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open tag that the start of another closes.
CLOSES = {"p": ("p",), "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"),
          "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p"),
          "option": ("option",)}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure "
                           "footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section "
                           "table ul".split())
TAGS = ("article", "main", "section", "nav", "header", "footer", "aside", "form", "figure",
        "table", "ul", "ol", "li", "blockquote", "pre", "p", "h1", "h2", "h3", "dialog",
        "address", "details", "dl")
# What class and id names of a block's ancestors speak of.
TOPICS = {
    "advert": r"\b(ads?|advert\w*|sponsor\w*|promo\w*|banner|affiliate)\b",
    "menu": r"\b(nav\w*|menu\w*|breadcrumbs?|toc|tabs|pagination|pager|skip)\b",
    "footer": r"\b(footer|foot|copyright|legal|colophon)\b",
    "header": r"\b(header|masthead|topbar|logo|branding)\b",
    "side": r"\b(sidebar|side|aside|related|widgets?|recommended|trending|popular|more)\b",
    "notice": r"\b(cookies?|consent|notice|alert|popup|modal|overlay|gdpr|newsletter|"
              r"subscri\w+|signup|paywall)\b",
    "comment": r"\b(comments?|disqus|repl(y|ies)|respond|discussion|reviews?)\b",
    "share": r"\b(share|sharing|social|follow)\b",
    "form": r"\b(form|search|login|register|contact)\b",
    "body": r"\b(article|post|entry|story|content|body|text|prose|main)\b",
}
_TOPIC_PATTERNS = [re.compile(p) for p in TOPICS.values()]
FEATURES = (*TAGS, *TOPICS, "linked", "half_linked", "short", "medium", "long", "very_long",
            "ends_sentence", "has_comma", "rights", "many_marks", "first", "last", "bias")
_PLACE = {name: i for i, name in enumerate(FEATURES)}


@lru_cache(maxsize=10_000)
def _tag_features(tag: str, names: str) -> int:
    """Bits for a tag and for the topics of its class, id and role names."""
    bits = 1 << _PLACE[tag] if tag in TAGS else 0
    if names:
        words = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names)
        words = re.sub(r"[^a-z]+", " ", words.lower())
        for topic, pattern in zip(TOPICS, _TOPIC_PATTERNS):
            if pattern.search(words):
                bits |= 1 << _PLACE[topic]
    return bits


class Blocks(HTMLParser):
    """Collects (text, feature bits, linked characters) of a page's leaf blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, int]] = []
        self.counts: dict[str, int] = {}
        self.bits = self.hidden = 0
        self.parts: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.bits, self.linked))
        self.parts, self.linked = [], 0

    def _pop(self, at: int) -> None:
        """Close the open tag at a depth and all within it."""
        for tag, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.counts[tag] -= 1
        self.bits = self.open[at][1]
        del self.open[at:]

    def _close_nearest(self, tags) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            tag = self.open[at][0]
            if tag in tags:
                self._pop(at)
                return
            if tag not in INLINE:
                return

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end_block()
            if tag in CLOSES:
                self._close_nearest(CLOSES[tag])
            elif tag in ENDS_PARAGRAPH and self.counts.get("p"):
                self._close_nearest(("p",))
            if tag == "body" and self.hidden and self.counts.get("head"):
                self._pop(next(i for i, (t, _) in enumerate(self.open) if t == "head"))
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        self.open.append((tag, self.bits))
        self.counts[tag] = self.counts.get(tag, 0) + 1
        self.bits |= _tag_features(tag, names)
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        if self.counts.get(tag):
            at = len(self.open) - 1
            while self.open[at][0] != tag:
                at -= 1
            self._pop(at)

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)
            if self.counts.get("a"):
                self.linked += len(data)


def block_features(blocks: list[tuple[str, int, int]]) -> np.ndarray:
    """One row of :data:`FEATURES` per block."""
    bits = []
    for i, (text, own, linked) in enumerate(blocks):
        size = len(text)
        found = ["bias", "short" if size < 25 else "medium" if size < 80
                 else "long" if size < 300 else "very_long"]
        if linked > 0.8 * size:
            found.append("linked")
        elif linked > 0.3 * size:
            found.append("half_linked")
        if text[-1] in ".!?…。\"”»":
            found.append("ends_sentence")
        if "," in text:
            found.append("has_comma")
        if "©" in text or "rights reserved" in text.lower():
            found.append("rights")
        if size < 300 and 4 * sum(text.count(c) for c in "|·»›/•") > text.count(" ") + 1:
            found.append("many_marks")
        if i == 0:
            found.append("first")
        if i == len(blocks) - 1:
            found.append("last")
        bits.append(own | sum(1 << _PLACE[f] for f in found))
    table = np.array(bits, np.uint64)[:, None]
    return ((table >> np.arange(len(FEATURES), dtype=np.uint64)) & np.uint64(1)).astype(np.float32)


def labelled_pages(count: int = 400, seed: int = 11) -> list[list[tuple[str, int]]]:
    """Training pages as (html, is main text) pieces, laid out by rule.

    The layouts vary what real sites vary: semantic tags or plain ``div`` with
    telling or silent names, which parts there are and in what order. The
    words are made up, so that only layout and shape of text can be learnt.
    """
    rng = random.Random(seed)
    sounds = "ba co di fe gu lo ma ne pi ro su ta ve".split()

    def words(low, high):
        return " ".join("".join(rng.choices(sounds, k=rng.randint(1, 4)))
                        for _ in range(rng.randint(low, high)))

    def sentences(low, high):
        return " ".join(words(3, 14).capitalize() + rng.choice((".", ".", ".", "!", ", " + words(2, 6) + "."))
                        for _ in range(rng.randint(low, high)))

    def links(tag="li"):
        return "".join(f"<{tag}><a href='#'>{words(1, 3)}</a></{tag}>"
                       for _ in range(rng.randint(2, 8)))

    def box(tags, names, inner):
        tag = rng.choice(tags)
        name = rng.choice(names)
        named = f" {rng.choice(('class', 'id'))}='{name}'" if name else ""
        return f"<{tag}{named}>{inner}</{tag}>"

    def menu():
        return box(("nav", "div"), ("menu", "main-nav", "navbar"), f"<ul>{links()}</ul>")

    def banner():
        return box(("header", "div"), ("header", "masthead", "site-header"),
                   f"<div>{words(1, 4)}</div>" + (menu() if rng.random() < 0.5 else ""))

    def advert():
        return box(("div", "aside", "section"), ("ad", "ads", "advert", "sponsored", "promo-box"),
                   rng.choice((sentences(1, 3), f"<p>{sentences(1, 2)}</p>")))

    def side():
        return box(("aside", "div"), ("sidebar", "related", "widget"),
                   f"<h3>{words(1, 3)}</h3>" + rng.choice((f"<ul>{links()}</ul>",
                                                           f"<p>{sentences(1, 3)}</p>")))

    def notice():
        return box(("div", "section", "dialog"), ("cookie-notice", "consent", "newsletter", "alert"),
                   f"<p>{sentences(1, 3)}</p><button>{words(1, 2)}</button>")

    def form():
        return box(("form",), ("", "search", "contact-form"),
                   f"<label>{words(1, 3)}</label><input><p>{sentences(1, 1)}</p>")

    def comments():
        return box(("section", "div", "ol"), ("comments", "comment-list", "discussion"),
                   f"<h3>{words(1, 3)}</h3>" + "".join(
                       f"<div><b>{words(1, 2)}</b><p>{sentences(1, 4)}</p></div>"
                       for _ in range(rng.randint(1, 5))))

    def footer():
        return box(("footer", "div"), ("footer", "site-footer", "copyright"),
                   rng.choice((f"&copy; {words(1, 3)} &middot; {sentences(1, 2)}",
                               f"<p>&copy; {words(1, 3)}</p><ul>{links()}</ul>",
                               f"<p>{sentences(1, 2)}</p>")))

    def article():
        parts = [f"<h1>{words(2, 12)}</h1>"] if rng.random() < 0.9 else []
        for _ in range(rng.randint(1, 12)):
            kind = rng.random()
            if kind < 0.78:
                parts.append(f"<p>{sentences(1, 9)}</p>")
            elif kind < 0.86:
                parts.append(f"<h2>{words(1, 6)}</h2>")
            elif kind < 0.92:
                parts.append("<ul>" + "".join(f"<li>{words(1, 9)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.96:
                parts.append(f"<blockquote>{sentences(1, 3)}</blockquote>")
            else:
                parts.append(f"<p>{words(1, 2)}.</p>")
        return parts

    pages = []
    for _ in range(count):
        page = [(part(), 0) for part in (notice, banner, menu, advert) if rng.random() < 0.5]
        outer = rng.choice(("article", "main", "article", "section", "div"))
        name = rng.choice(("", "content", "post", "entry-content", "story")) if outer != "div" else (
            rng.choice(("content", "post-body", "article", "story", "wrap")))
        page.append((f"<{outer} class='{name}'>", 0))
        for piece in article():
            page.append((piece, 1))
            if rng.random() < 0.06:
                page.append((rng.choice((advert, side, notice, form))(), 0))
        if rng.random() < 0.2:
            page.append((comments(), 0))
        page.append((f"</{outer}>", 0))
        page += [(part(), 0) for part in (side, form, comments, advert, footer)
                 if rng.random() < 0.5]
        pages.append(page)
    return pages


@lru_cache(maxsize=1)
def trained() -> Chain:
    """The field learnt from the labelled pages; the same in every run."""
    rows, labels = [], []
    for page in labelled_pages():
        # a mark in the text tells which piece each block came from
        html = "".join(re.sub(r">(?=[^<])", ">\x02", piece) if main else piece
                       for piece, main in page)
        blocks = Blocks(html).blocks
        labels.append(np.array([int("\x02" in text) for text, _, _ in blocks]))
        rows.append(block_features([(text.replace("\x02", ""), bits, linked)
                                    for text, bits, linked in blocks]))
    return Chain.fit(rows, labels)


def main_text(html: str, field: Chain) -> str:
    """Blocks of the main text in page order, with an empty line between them."""
    blocks = Blocks(html).blocks
    if not blocks:
        return ""
    labels = field.decode(block_features(blocks))
    return "\n\n".join(text for (text, _, _), label in zip(blocks, labels) if label)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of whole pages (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` (empty if there is none) and
    ``n_chars`` for every row, repeated rows included. A NULL page counts as
    empty; broken markup is read as browsers do, as far as blocks go; other
    columns are ignored.
    """
    field = trained()

    def make(batches):
        for part in slices(batches, "html"):
            texts = [main_text(html, field) for html in part.column("html").to_pylist()]
            yield [part.column("page_id"), part.column("url"), texts, [len(t) for t in texts]]

    return map_batches(pages.select(F.col("page_id").cast("bigint"), "url", "html"), make,
                       "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract(read_table(spark, data_dir, "pages"))
