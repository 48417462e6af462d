"""Main text of web pages by two passes of rules over their text blocks.

The first pass decides the clear blocks by stop-word density, length and link density; blocks in places that never
hold an article's text, such as menus or footers, are out.  An article keeps all its blocks but lists of links.  On
pages without one, the second pass gives each undecided block the label of its nearest decided neighbour.  Where no block
is clearly text, as on pages of short blocks or in a language without known stop words, undecided blocks stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import read_table

# Common short words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their there
they this to was we were what when which who will with you your
als am auch auf aus bei bin bis das dass dem den der des die du ein eine einem einen einer er es für hat ich ihr im
ist kann mit nach nicht noch nur oder sich sie sind so um und uns von vor war wie wird wir zu zum zur über
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour
que qui sa se ses son sont sur un une vous été être
al como con del desde el ella ellos era esta este fue ha hay las lo los más me muy no nos para pero por porque se sin
sobre su sus también una uno y ya
""".split())

BLOCK_TAGS = frozenset("""
address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section select
summary table tbody td tfoot th thead title tr ul
""".split())
UNSEEN_TAGS = frozenset("head script style noscript template iframe svg math object canvas audio video select textarea button title".split())
RAW_TAGS = frozenset("script style textarea title iframe noscript xmp".split())
OUTSIDE_TAGS = frozenset("nav footer aside form menu dialog search".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words of class names and ids that mark what is no article, and words that such names add to them.
OUTSIDE_WORDS = frozenset("""
ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookiebar
cookieconsent cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
share sharing sidebar skip social sponsor sponsored subscribe toolbar widget widgets
""".split())
ADDED_WORDS = frozenset("""
area article articles aside bar block blog body bottom box btn button buttons center consent container content desktop entry
form global google header icons inner item items left line link links list main media mobile outer overlay page panel post posts
primary right row secondary section signup site slot sticky thread top unit wrap wrapper
""".split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
OUTSIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?>\"[^\"]*\"|'[^']*'|[^>])*+)(?:>|\Z)|([^<]+|<)", re.S)
ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role|hidden|aria-hidden)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
SPACE = re.compile(r"\s+")
WORD = re.compile(r"[^\W\d_]+")
HEADING = re.compile(r"h[1-6]")
SENTENCE_END = re.compile(r"[.!?…。！？؟।][\"'»”’)\]]*$")

LINKS = 0.3  # share of characters inside links from which a block is no text
STOPS = 0.1  # share of stop words from which a long enough block is text
LONG = 60  # characters of a block that can be decided by its words
KNOWN = 0.2  # share of stop words in a page's long blocks from which its language is a known one


@dataclass
class Block:
    """The text between two block boundaries."""

    outside: int = 0  # inside its article, or without one; see _outside
    article: int = 0  # number of the article or main part around it, 0 if none
    around: int = 0  # as outside, of the article itself
    parts: list[str] = field(default_factory=list)
    unlinked: list[str] = field(default_factory=list)  # the parts outside links
    linked: int = 0
    heading: bool = False

    @cached_property
    def text(self) -> str:
        return SPACE.sub(" ", unescape("".join(self.parts))).strip()

    @cached_property
    def words(self) -> tuple[int, int]:
        """Number of stop words and of all words."""
        return count_words(self.text)

    @property
    def is_long(self) -> bool:
        return len(self.text) >= LONG

    @property
    def has_links(self) -> bool:
        """Whether links make up much of the text."""
        return self.linked > LINKS * len(self.text)


def count_words(text: str) -> tuple[int, int]:
    """Number of stop words and of all words."""
    words = WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words), len(words)


def names_outside(names: str) -> bool:
    """Whether one of the class names says that an element is no part of an article.

    Each is judged as a whole: ``site-footer`` is one, but ``share-price`` is none, nor is ``no-sidebar`` or ``has-comments``,
    which tell of other elements.
    """
    for name in names.split():
        words = [w.lower() for w in NAME_WORD.findall(name)]
        if any(w in OUTSIDE_WORDS for w in words) and all(w in OUTSIDE_WORDS or w in ADDED_WORDS for w in words):
            return True
    return False


def _outside(tag: str, attributes: str, in_article: bool) -> int:
    """Whether an element is no part of an article: 2 by what it is, 1 by its name, else 0."""
    if tag in OUTSIDE_TAGS or tag == "header" and not in_article:
        return 2
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
    if "hidden" in found or found.get("aria-hidden") == "true" or found.get("role", "").lower() in OUTSIDE_ROLES:
        return 2
    return int(tag not in ("html", "body", "main") and any(names_outside(found.get(k, "")) for k in ("class", "id")))


def _last(open_tags: list[tuple], tag: str) -> int:
    return next((i for i in reversed(range(len(open_tags))) if open_tags[i][0] == tag), -1)


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with what the tags around them say."""
    found, articles = [Block()], 0
    # tag, and if it is unseen, outside, in which article, how that stands, in a link
    open_tags: list[tuple[str, bool, int, int, int, bool]] = []
    at = 0
    while at < len(html):
        m = TOKEN.match(html, at)
        at = m.end()
        if m[4]:
            if not (open_tags and open_tags[-1][1]):
                found[-1].parts.append(m[4])
                if open_tags and open_tags[-1][5]:
                    found[-1].linked += len(m[4].strip())
                else:
                    found[-1].unlinked.append(m[4])
            continue
        if not m[2]:
            continue
        tag = m[2].lower()
        if not m[1]:
            if tag in RAW_TAGS:
                end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
                continue
            if tag not in EMPTY_TAGS and not m[0].endswith("/>"):
                if tag in BLOCK_TAGS and (last := _last(open_tags, "head" if tag == "body" else "p")) >= 0:
                    del open_tags[last:]  # its end tag may be left out
                _, unseen, outside, inside, around, link = open_tags[-1] if open_tags else ("", False, 0, 0, 0, False)
                outside = max(outside, _outside(tag, m[3], bool(inside)))
                if tag in ("article", "main") and not inside:
                    articles += 1
                    inside, around, outside = articles, outside, 0
                open_tags.append((tag, unseen or tag in UNSEEN_TAGS, outside, inside, around, link or tag == "a"))
        elif (last := _last(open_tags, tag)) >= 0:
            del open_tags[last:last + 1 if tag not in BLOCK_TAGS else None]
        if tag == "br":
            found[-1].parts.append(" ")
        if tag in BLOCK_TAGS:
            found.append(Block(*open_tags[-1][2:5]) if open_tags else Block())
            found[-1].heading = not m[1] and HEADING.fullmatch(tag) is not None
    return [b for b in found if b.text]


def _is_text(stops: int, words: int) -> bool:
    return words > 0 and stops >= STOPS * words


def _runs_through_links(block: Block, known: bool) -> bool:
    """Whether a block with many links is running text and no list of them.

    In an article a sentence around the links is enough; elsewhere the words outside them must be text on their own.
    """
    around = unescape(" ".join(block.unlinked))
    stops, words = count_words(around)
    if block.article:
        return (stops if known else words) > 0 or block.is_long and _is_text(*block.words)
    return len(SPACE.sub(" ", around).strip()) >= LONG and (not known or _is_text(stops, words))


def classify(found: list[Block]) -> list[bool]:
    """Whether each block belongs to the main text."""
    size = lambda around: sum(len(b.text) for b in found if b.article and not b.outside and b.around == around)
    # a name must not hide the article itself: if all stand in elements named as outside, those with most of the text count
    loose = sum(len(b.text) for b in found if not b.article and not b.outside)
    most = 1 if not size(0) and size(1) > loose else 0
    has_article = any(b.article and not b.outside and b.around <= most for b in found)
    inside = [not b.outside and b.around <= most and (b.article > 0 or not has_article) for b in found]
    long = [b.words for b, x in zip(found, inside) if x and b.is_long and not b.has_links]
    known = sum(stops for stops, _ in long) >= KNOWN * sum(words for _, words in long)
    labels: list[bool | None] = []
    for b, x in zip(found, inside):
        if not x or b.has_links and not _runs_through_links(b, known):
            labels.append(False)
        elif b.article:
            labels.append(True)
        elif b.is_long and known and _is_text(*b.words):
            labels.append(True)
        else:  # headings and sentences can do without stop words, or be in another language than the page
            labels.append(False if b.is_long and known and not b.heading and not SENTENCE_END.search(b.text) else None)
    decided = [i for i, x in enumerate(labels) if x is not None and inside[i]]
    if not any(labels):
        return [x is None for x in labels]
    return [labels[min(decided, key=lambda k: (abs(k - i), not labels[k]))] if x is None else x for i, x in enumerate(labels)]


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty if there is none."""
    found = blocks(html or "")
    return "\n".join(b.text for b, keep in zip(found, classify(found)) if keep)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of the html: each page's main text without menus, headers, footers, notices,
    adverts, forms, scripts and comments.  White space inside a block becomes one space.  Null, empty and cut-off
    pages give what text they have; a column named ``text`` is replaced."""
    kept = [c for c in pages.columns if c not in (html_col, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch[html_col]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), texts], names=[*kept, "text"])

    fields = [pages.schema[c] for c in kept]
    return pages.select(*kept, html_col).mapInArrow(extract, type(pages.schema)(fields).add("text", "string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.selectExpr("page_id", "url", "text", "CAST(char_length(text) AS BIGINT) AS n_chars")
