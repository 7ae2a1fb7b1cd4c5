"""A small reader of HTML pages: text blocks and the elements they stand in."""

from __future__ import annotations

import re
from html import unescape

import xxhash

# comments, elements whose content is no text, and tags with their attributes
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|textarea|select|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>"
    r"|<[!?/a-z][^>]*+>", re.I | re.S)
# a whole attribute, so that nothing inside a value is taken for a name
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q
    rp rt ruby s samp small span strike strong sub sup time tt u var td th""".split())
#: An opening tag ends an open element of one of these kinds, up to the nearest container.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}
CONTAINERS = frozenset("ul ol dl table".split())

#: Elements that hold no part of an article.
NOISE_TAGS = frozenset("nav footer aside form button dialog menu head".split())
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Parts of class names and ids that mark menus, notices, adverts, comments and the like.
NOISE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disclaimer discussion disqus footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice notification pager pagination popup promo promotion recommended related replies respond share
    sharing sidebar signup social sponsor sponsored subscribe subscription teaser toolbar topbar widget""".split())
HEADERS = frozenset(["header"])
#: Words that class names add to those above without another meaning.
BOX_WORDS = frozenset("""area bar block box buttons container content form icons inner item items link links list
    post posts section slot unit wrap wrapper""".split())
#: Noise names that are also titles of chapters, from which ids are made.
TITLES = frozenset("discussion disclaimer navigation notice notification pagination promotion recommended related subscription".split())
#: Elements that can be a box; ids of others inside an article come from its headings.
BOXES = frozenset("div ul ol".split())
#: Elements nested deeper are put beside one another, as browsers do from some depth on.
MOST_DEPTH = 64
#: Marks of the element that holds the article, from the widest to the narrowest.
ARTICLE_MARKS = ("main", "article", "articlebody")


class Element:
    """An open or closed element; ``key`` is the same at the same place of pages with one template.

    ``plain_noise`` tells whether a tag, role or style makes it noise,
    ``names`` are its class names and ids that do, and ``mark`` is its article mark, if any.
    """

    __slots__ = ("tag", "parent", "key", "plain_noise", "names", "noise", "mark", "article", "children", "depth", "_style")

    def __init__(self, tag: str, parent: Element | None, key: int, plain_noise: bool = False,
                 names: frozenset[str] = frozenset(), mark: str = "") -> None:
        self.tag, self.parent, self.key, self.names, self.mark = tag, parent, key, names, mark
        self.plain_noise = plain_noise or parent is not None and parent.plain_noise
        self.article = bool(mark) or parent is not None and parent.article
        self.children: list[str] = []
        self.depth = 0 if parent is None else parent.depth + 1
        self._style: int | None = None
        self.judge()

    def judge(self) -> None:
        """Set ``noise`` from the element's own signs and its parent's."""
        self.noise = self.plain_noise or bool(self.names) or self.parent is not None and self.parent.noise

    def left_out(self) -> bool:
        """Whether the element is noise inside a sentence."""
        at = self
        while at.tag in INLINE and (at.mark or not at.names):
            at = at.parent
        return self.tag in INLINE and (self.plain_noise or at.tag in INLINE)

    def chain(self) -> list[Element]:
        """The element and those around it, innermost first."""
        found, at = [], self
        while at is not None:
            found.append(at)
            at = at.parent
        return found

    def style(self) -> int:
        """Hash of the kinds of children in order, repeats counted once; asked for when the page is read."""
        if self._style is None:
            kinds = [k for i, k in enumerate(self.children) if not i or k != self.children[i - 1]]
            self._style = signed_hash("|".join(kinds))
        return self._style


def signed_hash(text: str) -> int:
    """A 64-bit hash in the range of a signed long."""
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _boxes_in_article(tag: str, classes: str, id_: str) -> set[str]:
    """Noise names of an element inside the article.

    There a class like "share-price" can belong to the text, so a name counts
    only if it says nothing else than that the element is such a box.
    """
    found = set()
    for name, names in [(c, NOISE_NAMES) for c in classes.split()] + [(id_, NOISE_NAMES - TITLES)] * (tag in BOXES):
        words = {w.lower() for w in NAME_PART.findall(name)}
        if words <= names | BOX_WORDS:
            found |= words & names
    return found


def _open(tag: str, attributes: str, parent: Element) -> Element:
    """The element that a tag begins, judged by its name and attributes."""
    values = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if attributes else {}
    names = {p.lower() for p in NAME_PART.findall(values.get("class", "") + " " + values.get("id", ""))}
    role, itemprop = values.get("role"), values.get("itemprop", "").lower()
    mark = "main" if "main" in (tag, role) else "article" if "article" in (tag, role) else \
        "articlebody" if "articlebody" in itemprop else ""
    noise = tag in NOISE_TAGS or role in NOISE_ROLES or "hidden" in values \
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    if tag in ("html", "body"):
        names = set()
    elif parent.article and not mark:
        names = _boxes_in_article(tag, values.get("class", ""), values.get("id", ""))
    elif mark:
        names &= NOISE_NAMES
    else:
        # a header with the title inside the article belongs to it, one around or before it doesn't
        noise = noise or tag == "header"
        names &= NOISE_NAMES | HEADERS
    return Element(tag, parent, signed_hash(f"{parent.key} {tag} {values.get('class', '')}"), noise, frozenset(names), mark)


def _clear_article(elements: list[Element], blocks: list[tuple[str, Element]]) -> None:
    """Let no name make noise of the page's article or of what encloses it.

    Comments and teasers may be marked as articles too.  The page's own is the
    first with at least half as much text as the longest.  Articles beside it
    may bear the names it bears, as in a list of posts.
    """
    marked = [e for e in elements if e.mark and not e.plain_noise]
    if not any(e.noise for e in marked):
        return
    sizes = dict.fromkeys(marked, 0)
    for text, element in blocks:
        if not element.plain_noise:
            for around in element.chain():
                if around in sizes:
                    sizes[around] += len(text)
    within = elements[0].parent
    for mark in ARTICLE_MARKS:
        inside = [e for e in marked if e.mark == mark and within in e.chain()]
        if inside:
            longest = max(sizes[e] for e in inside)
            within = next(e for e in inside if 2 * sizes[e] >= longest)
            for other in inside:
                if other.parent is within.parent and other is not within:
                    other.names -= within.names
            for around in within.chain():
                around.names = frozenset()
    for element in elements:
        element.judge()


def read_page(html: str) -> list[tuple[str, Element]]:
    """Text blocks of a page in order, each with the element it stands in.

    Character references are decoded and white space is collapsed.  Missing
    end tags are tolerated: a paragraph ends where the next block begins.
    Inline elements are looked at only if they have attributes.
    """
    root = Element("", None, 0)
    here, elements, blocks, pieces, end = root, [], [], [], 0

    def flush() -> None:
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                blocks.append((text, here))

    # nothing after the last ">" is a tag, but a comment may begin there
    last = html.rfind(">") + 1
    comment = html.find("<!--", last)
    html = html if comment < 0 else html[:comment]
    for token in TOKEN.finditer(html, 0, last):
        # an advert or note inside a sentence is left out; other noise keeps its text, as a block of its own
        if token.start() > end and not (here.noise and here.left_out()):
            pieces.append(html[end:token.start()])
        end = token.end()
        closing, tag, attributes = token.group(2, 3, 4)
        if not tag:
            continue
        tag = tag.lower()
        if tag in VOID:
            if tag == "hr":
                flush()
            elif tag != "wbr":
                pieces.append(" ")
            continue
        inline = tag in INLINE
        if tag in ("td", "th"):
            pieces.append(" ")
        if closing:
            at = here
            while at is not root and at.tag != tag and (not inline or at.tag in INLINE):
                at = at.parent
            if not inline:
                flush()
            if at is not root and at.tag == tag:
                here = at.parent
            continue
        if inline and (not attributes or "class" not in attributes and "id=" not in attributes and "hidden" not in attributes):
            continue
        if not inline:
            flush()
            at = here
            while at is not root and at.tag in INLINE:
                at = at.parent
            if at.tag == "p":
                here = at.parent
            at = here
            while tag in ENDS and at is not root and at.tag not in CONTAINERS:
                if at.tag in ENDS[tag]:
                    here = at.parent
                at = at.parent
        while here.depth >= MOST_DEPTH:
            here = here.parent
        opened = _open(tag, attributes, here)
        elements.append(opened)
        here.children.append(tag)
        if not attributes.endswith("/") or not inline:
            here = opened
    if end < len(html):
        pieces.append(html[end:])
    flush()
    if elements:
        _clear_article(elements, blocks)
    return blocks
