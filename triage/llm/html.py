"""Text runs of a web page with the elements around them, from one pass over its markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
                 re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")

#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that begin and end a block of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir",
          "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "head", "header", "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "search",
          "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
#: Elements that an open one of the same kind ends, up to the element that holds them.
SIBLINGS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
            "th": {"tr", "table"}, "option": {"select"}, "p": BLOCKS - {"p"}}
#: Elements that never hold the text of an article.
CHROME = {"nav", "footer", "aside", "form", "script", "style", "noscript", "iframe", "head", "title", "template", "menu",
          "button", "select", "textarea", "svg", "dialog", "object", "canvas", "search", "xmp"}
CHROME_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
#: Words in class names and ids of page parts around an article.
CHROME_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
                "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu",
                "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "promotion",
                "related", "replies", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor",
                "sponsored", "subscribe", "toolbar", "widget", "widgets"}
ARTICLE_WORDS = {"article", "entry", "post", "story", "content"}
#: Words that go with those of page parts in a name, such as "share-buttons"; others make it a name of its own.
PART_WORDS = {"", "area", "articles", "bar", "block", "bottom", "box", "buttons", "container", "content", "form", "inline", "inner",
              "items", "left", "links", "list", "main", "posts", "right", "section", "site", "slot", "stories", "top", "unit", "wrap",
              "wrapper"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}


@dataclass
class Run:
    """Text between two tags: decoded, with where it stands."""

    text: str
    block: int  # runs with equal numbers are one block
    path: str  # names of the open elements
    chrome: bool
    article: bool
    linked: bool
    marks: frozenset[int] = frozenset()  # elements around it whose class or id names a page part
    around: tuple[str, ...] = ()  # the open elements by path, class, id and place, each on its own


@dataclass
class Element:
    """An open element, and what holds for text in it."""

    name: str
    chrome: bool = False
    article: bool = False
    linked: bool = False
    marks: frozenset[int] = frozenset()
    body: str = ""  # "main" or "article" if it is one
    path: str = ""
    around: tuple[str, ...] = ()
    children: Counter[str] = field(default_factory=Counter)


def runs(html: str | None) -> list[Run]:
    """All text runs of a page in order; markup errors are taken as browsers mostly do.

    Class names and ids such as ``has-sidebar`` also stand on wrappers of the whole page,
    so they don't count on elements that hold the main element or the first article,
    unless unmarked articles have more text.
    """
    found: list[Run] = []
    stack = [Element("")]
    wrappers: dict[str, frozenset[int]] = {}  # marked elements around the first main element and article
    html, at, block = html or "", 0, 0
    while at < len(html):
        tag = TAG.search(html, at)
        end = tag.start() if tag else len(html)
        if end > at:
            found.append(_run(unescape(html[at:end]), block, stack[-1].path, stack[-1]))
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        block += name in BLOCKS
        if name in ("br", "td", "th"):
            found.append(_run(" ", block, "", stack[-1]))
        if tag[1] or tag[4]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name == name:
                    del stack[i:]
                    break
            continue
        _close_siblings(stack, name)
        if name not in VOID:
            stack.append(_opened(stack[-1], name, tag[3] or tag[6] or "", at))
            body = stack[-1].body
            if body == "main" and "main" not in wrappers:
                wrappers = {"main": stack[-1].marks}  # articles before it are teasers
            elif body and not stack[-1].chrome:
                wrappers.setdefault("article", stack[-1].marks)
        if name in RAW:
            close = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else len(html)
            stack.pop()
    lifted = frozenset().union(*wrappers.values())
    if "main" not in wrappers:
        # A sidebar can come first, with a teaser: then the articles outside it have more text.
        inside, outside = (sum(len(r.text) for r in found if r.article and not r.chrome and bool(r.marks) == marked
                               and r.marks <= lifted) for marked in (True, False))
        lifted = lifted if inside > outside else frozenset()
    for run in found:
        run.chrome = run.chrome or not run.marks <= lifted
    return found


def _run(text: str, block: int, path: str, around: Element) -> Run:
    return Run(text, block, path, around.chrome, around.article, around.linked, around.marks, around.around)


def _close_siblings(stack: list[Element], name: str) -> None:
    """A new element ends an open one that cannot hold it."""
    kinds = {"p"} if name in BLOCKS else set()
    if name in SIBLINGS:
        kinds |= {"dt", "dd"} if name in ("dt", "dd") else {"td", "th"} if name in ("td", "th") else {name}
    for kind in kinds:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].name == kind:
                del stack[i:]
                break
            if stack[i].name in SIBLINGS[kind]:
                break


@lru_cache(1 << 16)
def _name_words(name: str) -> frozenset[str]:
    """Words of a class name or id, as in ``share-buttons`` or ``relatedPosts``."""
    return frozenset(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))


def _opened(parent: Element, name: str, attributes: str, number: int) -> Element:
    found = {k.lower(): unescape(a or b or c or "") for k, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
    role = found.get("role", "").lower()
    names = [_name_words(n) for n in f"{found.get('class', '')} {found.get('id', '')}".split()]
    if parent.article:
        # Sections of an article are named after what they are about, and headings have such ids.
        marks = set() if name in HEADINGS else set().union(*(n & CHROME_WORDS for n in names if n <= CHROME_WORDS | PART_WORDS)) - {"header", "banner"}
    else:
        marks = set().union(*names) & CHROME_WORDS
    if marks <= {"header", "banner"} and set().union(*names) & ARTICLE_WORDS:
        marks = set()  # the heading of the article itself
    body = "main" if "main" in (name, role) else "article" if "article" in (name, role) else ""
    if name in ("html", "body", "main", "article") or role == "main":
        marks = set()
    chrome = parent.chrome or name in CHROME or role in CHROME_ROLES or "hidden" in found
    if name == "header":
        chrome = chrome or not parent.article
    path = f"{parent.path}/{name}"
    parent.children[name] += 1
    # Classes stand alone, as pages often have one of their own among those of the template.
    around = (path, f"{path}:{parent.children[name]}", *(f"{path}.{c}" for c in found.get("class", "").split()),
              *(f"{path}#{i}" for i in found.get("id", "").split()))
    return Element(name, chrome, parent.article or bool(body), parent.linked or name == "a",
                   parent.marks | {number} if marks else parent.marks, body, path, parent.around + around)
