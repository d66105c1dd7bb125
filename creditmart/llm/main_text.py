"""Main text of web pages by two-pass block rules.

A page is cut into blocks of text at block-level tags. The first pass judges each block by
its length, share of stop words and share of linked text; blocks in menus, footers, forms,
adverts, notices or comment threads are out whatever they say. The second pass gives short
undecided blocks the label of the nearest decided blocks in the same part of the page.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from creditmart.llm.texts import map_texts

RESULTS = "main_text string"

#: Comments, whole elements without readable text, and single tags. A quote opens a value only after
#: an equals sign, and a tag that never closes runs to the end of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?false)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

#: Tags that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
#: Block tags that hold other blocks; the others end when the next block starts.
CONTAINERS = frozenset(
    "article aside blockquote body center dialog details div dl fieldset figure footer form header main menu "
    "nav ol section table ul".split()
)
#: Containers that never hold the article's own text.
SIDE_TAGS = frozenset("aside dialog fieldset footer form menu nav".split())
#: Words in class, id or role that mark such containers.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments "
    "consent contentinfo cookie cookies discussion disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice notices notification pagination pager popup promo promotion recommended related replies "
    "reply respond search share sharing sidebar social sponsor sponsored subscribe subscription tags toolbar "
    "widget widgets".split()
)
#: Those that may as well name a section of an article: inside one, they count only if it is mostly links.
TOPIC_WORDS = frozenset("discussion navigation promotion related search social".split())
ARTICLE_TAGS = frozenset("article main".split())

#: Frequent function words of the languages the pages come in.
STOP_WORDS = frozenset(
    (
        "a an and are as at be been but by for from had has have he her his i in is it its not of on or she that "
        "the their there they this to was we were which who will with you "
        "au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas pour "
        "qu que qui sa se ses son sont sur un une vous "
        "als am auch auf aus bei das dass dem den der die ein eine einem einen einer er es für hat ich ihr im in "
        "ist mit nach nicht noch oder sich sie sind so über um und von vor war werden wie wir wird zu zum zur "
        "al como con del el ella ellos era ese esta este fue ha hay las lo los más muy no nos para pero por se "
        "ser si sin sobre son su sus también una uno y ya "
        "che da dei della di gli ha il nel per più sono una "
        "ao com da do dos e em foi na não nas no nos o os ou pela pelo um uma "
        "dat de een en het hij ik is met niet op te van voor wat zijn"
    ).split()
)
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Rules:
    """Limits of the first pass: lengths in characters, shares from 0 to 1."""

    short: int = 70
    long: int = 200
    stop_words_low: float = 0.12
    stop_words_high: float = 0.25
    most_linked: float = 0.35


@dataclass
class Block:
    """Text of one block, how much of it is linked, and the part of the page it lies in."""

    parts: list[str] = field(default_factory=list)
    linked: int = 0
    side: bool = False
    region: int = 0
    in_article: bool = False
    topic: bool = False
    heading: bool = False
    text: str = ""


def blocks(page: str) -> list[Block]:
    """Cut a page into blocks of readable text, in page order."""
    found: list[Block] = []
    # Open containers: tag, side matter or not, region number, inside an article or not.
    open_tags: list[tuple[str, bool, int, bool]] = [("", False, 0, False)]
    topics: set[int] = set()  # regions that are side matter if mostly linked
    regions, links, heading, at = 0, 0, False, 0
    block = Block()

    def start() -> Block:
        nonlocal block
        if block.parts:
            found.append(block)
        _, side, region, in_article = open_tags[-1]
        block = Block(side=side, region=region, in_article=in_article, topic=region in topics, heading=heading)
        return block

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            _add(block, page[at : tag.start()], links)
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            links = 0 if tag[2] else 1
        elif name == "br":
            block.parts.append(" ")
        if name not in BLOCK_TAGS:
            continue
        links = 0 if name in CONTAINERS else links
        heading = not tag[2] and name in ("h1", "h2", "h3", "h4", "h5", "h6")
        if name in CONTAINERS:
            if tag[2]:
                last = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == name), 0)
                del open_tags[last or len(open_tags) :]
            elif not tag[4].endswith("/"):
                if name in ARTICLE_TAGS and not open_tags[-1][3]:
                    # An article never lies inside a menu or an advert: those were left open.
                    while len(open_tags) > 1 and open_tags[-1][1]:
                        open_tags.pop()
                _, side, region, in_article = open_tags[-1]
                if not side and _is_side(name, tag[4], in_article):
                    regions, side = regions + 1, True
                    region = regions
                elif not side and in_article and name not in ARTICLE_TAGS and _labels(tag[4]) & TOPIC_WORDS:
                    regions += 1
                    region = regions
                    topics.add(region)
                elif name in ARTICLE_TAGS and not in_article and not side:
                    regions, in_article = regions + 1, True
                    region = regions
                open_tags.append((name, side, region, in_article))
        start()
    if at < len(page):
        _add(block, page[at:], links)
    start()
    for b in found:
        b.text = " ".join(html.unescape("".join(b.parts)).split())
    return [b for b in found if b.text]


def _add(block: Block, text: str, links: int) -> None:
    block.parts.append(text)
    if links:
        block.linked += len(text.strip())


def _is_side(name: str, attributes: str, in_article: bool) -> bool:
    if name in SIDE_TAGS or (name == "header" and not in_article):
        return True
    if name in ("body", *ARTICLE_TAGS):
        return False
    if HIDDEN.search(attributes):
        return True
    return not (SIDE_WORDS - TOPIC_WORDS if in_article else SIDE_WORDS).isdisjoint(_labels(attributes))


def _labels(attributes: str) -> set[str]:
    """Words in class, id and role."""
    words = " ".join(a or b or c for a, b, c in LABELS.findall(attributes)).lower()
    return set(re.split(r"[^a-z]+", words))


def judge(block: Block, rules: Rules) -> bool | None:
    """First pass: True for article text, False for side matter, None if undecided."""
    if block.side:
        return False
    size = len(block.text)
    if block.linked > rules.most_linked * size:
        return None if block.in_article else False
    if size < rules.short:
        return None
    words = LETTERS.findall(block.text.lower())
    stops = sum(w in STOP_WORDS for w in words) / max(len(words), 1)
    if stops >= rules.stop_words_high:
        return True if size > rules.long or block.in_article else None
    if stops >= rules.stop_words_low:
        return True if size > rules.long else None
    return None if block.in_article else False


def label(found: list[Block], rules: Rules) -> list[bool]:
    """Second pass: undecided blocks take the label of the nearest decided ones.

    Only blocks of the same part of the page count, so a menu or footer has no say about an
    article. Where the nearest on both sides differ, a heading goes with what follows it and
    other blocks with the article. Without any decided block, text inside an ``article`` or
    ``main`` element stays, and so does a plain page of nothing but undecided blocks. A page
    without such an element whose blocks all lack stop words is in a language the list does not
    cover; length and links alone decide there.
    """
    for region in {b.region for b in found if b.topic}:
        own = [b for b in found if b.region == region]
        if sum(b.linked for b in own) > rules.most_linked * sum(len(b.text) for b in own):
            for b in own:
                b.side = True
    first = [judge(b, rules) for b in found]
    if not any(b.in_article for b in found):
        plain = [
            i for i, b in enumerate(found)
            if not b.side and len(b.text) >= rules.short and b.linked <= rules.most_linked * len(b.text)
        ]
        if all(first[i] is False for i in plain):
            for i in plain:
                first[i] = True
    before: list[bool | None] = []
    last: dict[int, bool] = {}
    for b, decided in zip(found, first, strict=True):
        before.append(last.get(b.region))
        if decided is not None:
            last[b.region] = decided
    after: list[bool | None] = []
    last = {}
    for b, decided in zip(reversed(found), reversed(first), strict=True):
        after.append(last.get(b.region))
        if decided is not None:
            last[b.region] = decided
    after.reverse()
    article = any(b.in_article for b in found)
    out = []
    for b, decided, x, y in zip(found, first, before, after, strict=True):
        if decided is None:
            near = [v for v in (x, y) if v is not None]
            if b.heading and y is not None:
                decided = y
            elif b.in_article:
                decided = True
            else:
                decided = any(near) if near else not article
        out.append(decided)
    return out


def main_text(page: str | None, rules: Rules | None = None) -> str:
    """The article's blocks joined by single spaces; empty if the page has none."""
    found = blocks(page or "")
    return " ".join(b.text for b, good in zip(found, label(found, rules or Rules()), strict=True) if good)


def extract_main_text(
    pages: DataFrame, page: str = "html", keep: list[str] | None = None, rules: Rules | None = None
) -> DataFrame:
    """Add ``main_text`` to each page: its article without menus, notices, adverts or markup.

    Null and empty pages, and pages without an article, get an empty text. Pages are read
    whole and one by one, so repeated rows get equal texts.
    """
    return map_texts(pages, lambda texts: [[main_text(t, rules) for t in texts]], RESULTS, page, keep)
