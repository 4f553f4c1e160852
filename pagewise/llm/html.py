"""Extract the main text of web pages by tag-path ratios.

The text blocks of a page are grouped by their tag path from the root.  A path
that holds an article has long blocks with punctuation; menus and notices have
short ones without.  Both ratios are smoothed over neighbouring paths, fused
into one score and held against a threshold.  The sections that hold the text
of the paths above it are the article, so their short paragraphs stay.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.texts import per_text

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is not text of the page.
_RAW = frozenset("script style noscript template textarea title iframe svg object select button canvas audio video".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark math mfrac mi mn mo mrow msqrt msub msup mtext q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements beside the article, and words that name such elements: their text may read like an article.
_BESIDE = frozenset("nav footer aside form menu dialog head".split())
_MENUS = _BESIDE - {"form"}
_BESIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer gdpr login masthead menu menubar modal nav navbar navigation newsletter pager pagination popup promo "
    "promoted respond signup skyscraper sponsor sponsored subscribe toolbar".split()
)
#: Words that also name parts of articles: the scores of such elements decide.
_DOUBTFUL_WORDS = frozenset("header notice notification related search share sharing sidebar social widget widgets".split())
#: Inside an article these may name its topic, too.
_TOPIC_WORDS = frozenset("banner login menu modal popup signup toolbar".split())
#: Elements that an opening tag of the same kind ends.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SECTIONS = frozenset("article main section div td body html".split())
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：]")
#: A path is content if its score reaches this share of the mean, weighted by text.
THRESHOLD = 0.5


def with_main_text(pages: DataFrame, markup: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with a column ``into``: the article of each page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out.  Character references are
    decoded; white space inside a block becomes one space, and so do the
    breaks between blocks.  Null, empty and textless pages give an empty text.
    Rows and other columns stay as they are; a column ``into`` is replaced.
    """
    return pages.withColumn(into, per_text(lambda: lambda page: (main_text(page.decode("utf-8", "replace")),), "text string")(F.col(markup))["text"])


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    beside: bool = False
    path: str = ""
    doubtful: bool = False
    held: int = 0
    depth: int = 0
    order: int = 0


@dataclass
class _Block:
    element: _Element
    parts: list[str] = field(default_factory=list)
    text: str = ""


def main_text(page: str) -> str:
    """The text of the article in a page's markup."""
    blocks = _without_beside(_blocks(page))
    if not blocks:
        return ""
    content = _content_paths(blocks)
    blocks = [b for b in blocks if not b.element.doubtful or b.element.path in content]
    chosen = [b for b in blocks if b.element.path in content]
    article = _enclosing(chosen)
    while article.parent and all(
        article in around or b.element.tag in _HEADINGS or article.parent not in around
        for b, around in ((b, set(_ancestors(b.element))) for b in blocks)
    ):
        article = article.parent  # its heading may stand beside the text
    inside = any(e.tag in ("article", "main") for e in _ancestors(article))
    prose = {b.element.path for b in chosen if _PUNCTUATION.search(b.text)}  # menus beside an article share its smoothed score
    sections = set() if inside else {_section(b.element) for b in chosen if b.element.path in prose}
    parts = {article}
    if article.tag == "article":  # one that is published in several elements side by side
        parts |= {e for b in chosen for e in _ancestors(b.element) if e.tag == "article" and e.parent is article.parent}
    return " ".join(b.text for b in blocks if _section(b.element) in sections or not parts.isdisjoint(_ancestors(b.element)))


def _section(element: _Element) -> _Element:
    return next(e for e in _ancestors(element) if e.tag in _SECTIONS)


def _without_beside(blocks: list[_Block]) -> list[_Block]:
    """The blocks that no menu, notice, advert or the like holds.

    An element around the page's article is none of these, whatever its name,
    and on a page without one, neither is an element with most of the text.
    """
    elements: dict[_Element, None] = {}
    for b in blocks:
        for e in _ancestors(b.element):
            if e in elements:
                break
            elements[e] = None
    inner_first = sorted(elements, key=lambda e: -e.depth)
    for b in blocks:
        b.element.held += len(b.text)
    for e in inner_first:
        if e.tag in _MENUS:
            e.held = 0
        if e.parent:
            e.parent.held += e.held
    total = inner_first[-1].held if inner_first else 0
    mains = [e for e in elements if e.tag in ("article", "main") and e.held and not any(a.tag in _MENUS for a in _ancestors(e))]
    lead = min(mains, key=lambda e: (e.tag != "main", e.order), default=None)
    around = set(_ancestors(lead))
    for e in reversed(inner_first):
        most = lead is None and e.tag not in _MENUS and 2 * e.held > total
        e.beside = e.beside and e not in around and not most or bool(e.parent and e.parent.beside)
        e.doubtful = e.doubtful and e not in around and not most or bool(e.parent and e.parent.doubtful)
    return [b for b in blocks if not b.element.beside]


def _blocks(page: str) -> list[_Block]:
    """The page's text blocks in order, each with the element that holds it."""
    here = root = _Element("html")
    block, blocks, at = _Block(root), [], 0
    while True:
        tag = _TAG.search(page, at)
        block.parts.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        closing, name, rest = tag[1] or tag[4], (tag[2] or tag[5] or "").lower(), tag[3] or tag[6] or ""
        if not name:
            continue
        if name in _RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if closing:
            if name not in _INLINE and any(e.tag == name for e in _ancestors(here)):
                while here.tag != name:
                    here = here.parent
                here = here.parent or root
        elif name not in _VOID and name not in _INLINE and name not in ("html", "body") or name in _INLINE and any(_beside(name, rest, here)):
            while here.parent and here.tag in _CLOSES.get(name, ()):
                here = here.parent
            beside, doubtful = _beside(name, rest, here)
            path = f"{here.path}/{name}{'?' if doubtful else ''}"  # doubtful elements have scores of their own
            here = _Element(name, here, beside, path, doubtful, depth=here.depth + 1, order=at)
        if name not in _INLINE or here is not block.element:
            blocks.append(block)
            block = _Block(here)
    blocks.append(block)
    for b in blocks:
        b.text = " ".join(html.unescape("".join(b.parts)).split())
    return [b for b in blocks if b.text]


def _ancestors(element: _Element | None):
    while element:
        yield element
        element = element.parent


def _beside(name: str, rest: str, parent: _Element) -> tuple[bool, bool]:
    """Is the element a menu, notice, advert or the like, and if not, may it be?

    A header inside an article holds its title.  Ids of headings, and of
    sections inside an article, name their topic.
    """
    if name in ("article", "main", "body"):
        return False, False
    inside = any(e.tag in ("article", "main") for e in _ancestors(parent))
    within = name in ("header", "section") and inside
    if name in _BESIDE or name == "header" and not within:
        return True, False
    topic = name in _HEADINGS or name == "section" and within
    names = [m for m in _NAMES.finditer(rest) if not (topic and m[0][:2].lower() == "id")]
    words = {w for m in names for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
    certain = _BESIDE_WORDS - _TOPIC_WORDS if inside else _BESIDE_WORDS
    return not words.isdisjoint(certain), not words.isdisjoint(_DOUBTFUL_WORDS | _TOPIC_WORDS)


def _content_paths(blocks: list[_Block]) -> set[str]:
    """Paths whose blocks are long and punctuated, next to such paths."""
    sizes: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for b in blocks:
        counts = sizes[b.element.path]
        counts[0] += len(b.text)
        counts[1] += len(_PUNCTUATION.findall(b.text))
        counts[2] += 1
    length = _smooth([chars / many for chars, _, many in sizes.values()])
    marks = _smooth([(1 + marks) / many for _, marks, many in sizes.values()])
    scores = [(a * b) ** 0.5 for a, b in zip(length, marks)]
    texts = [chars for chars, _, _ in sizes.values()]
    mean = sum(s * t for s, t in zip(scores, texts)) / sum(texts)
    return {path for path, score in zip(sizes, scores) if score >= THRESHOLD * mean}


def _smooth(values: list[float]) -> list[float]:
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]


def _enclosing(blocks: list[_Block]) -> _Element:
    """The article element around the content, or else the innermost section with nearly all of it."""
    held: dict[_Element, int] = defaultdict(int)
    for b in blocks:
        for e in _ancestors(b.element):
            held[e] += len(b.text)
    total = sum(len(b.text) for b in blocks)
    main = [e for e in held if e.tag in ("article", "main")]
    if main and (best := max(main, key=held.get)) and held[best] >= 0.3 * total:
        return best
    return max((e for e in held if e.tag in _SECTIONS and held[e] >= 0.8 * total), key=lambda e: e.path.count("/"))
