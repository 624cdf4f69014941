"""A forgiving HTML reader for per-page extraction inside Spark tasks.

Pages are parsed with the standard library's ``html.parser`` into a light
element tree: entities are decoded, script and style contents and comments
are not text, void elements have no content, an end tag closes everything
opened since its start tag and stray end tags are ignored. A truncated page
yields what precedes the cut.

Two text modes exist: ``trim`` joins all descendant text and strips white
space at both ends; ``compact`` strips each run of text between tags or
comments, drops empty runs and joins the rest with no separator.

This module is a per-row helper: Spark partitions the pages, and the forum
operators call it from Arrow batches (``mapInArrow``).
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements that never have content (HTML void elements plus legacy ones).
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr", "basefont", "bgsound", "frame", "keygen",
})
# Elements whose content is raw text that is never part of extracted text.
RAW_TEXT_ELEMENTS = frozenset({"script", "style"})


class Element:
    """An element knows its children but not its parent: without such circles a
    page's tree is freed as soon as the page is done."""
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def get(self, name: str, default=None):
        return self.attrs.get(name, default)

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _Text(str):
    """A run of text; ``hidden`` runs (script/style) are not extracted."""
    __slots__ = ()
    hidden = False


class _HiddenText(_Text):
    __slots__ = ()
    hidden = True


class _Comment:
    __slots__ = ()


_COMMENT = _Comment()


_UNFINISHED_TAG = re.compile(r"</?[a-zA-Z][^>]*\Z")


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.open = [self.root]
        self._pending: list[str] = []

    @property
    def current(self) -> Element:
        return self.open[-1]

    def _flush(self):
        if self._pending:
            text = "".join(self._pending)
            self._pending = []
            cls = _HiddenText if self.current.tag in RAW_TEXT_ELEMENTS else _Text
            self.current.children.append(cls(text))

    def handle_starttag(self, tag, attrs):
        self._flush()
        values = {}
        for name, value in attrs:
            values[name] = "" if value is None else value
        el = Element(tag, values)
        self.current.children.append(el)
        if tag not in VOID_ELEMENTS:
            self.open.append(el)

    def handle_startendtag(self, tag, attrs):
        self._flush()
        values = {}
        for name, value in attrs:
            values[name] = "" if value is None else value
        self.current.children.append(Element(tag, values))

    def handle_endtag(self, tag):
        self._flush()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                break

    def handle_data(self, data):
        self._pending.append(data)

    def handle_comment(self, data):
        self._flush()
        self.current.children.append(_COMMENT)

    def close(self):
        # A page may be cut off inside a tag; what is there of it isn't text.
        if _UNFINISHED_TAG.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._flush()


def parse(html: str | None) -> Element:
    """Parse a page into an element tree (an empty tree for NULL)."""
    builder = _TreeBuilder()
    if html:
        try:
            builder.feed(html)
            builder.close()
        except Exception:
            builder._flush()
    return builder.root


def iter_descendants(el: Element):
    """All descendant nodes in document order (iterative, any depth)."""
    stack = [iter(el.children)]
    while stack:
        for child in stack[-1]:
            yield child
            if isinstance(child, Element):
                stack.append(iter(child.children))
                break
        else:
            stack.pop()


def matcher(tag: str | tuple, css_class: str | None = None, exact_classes: tuple | None = None):
    tags = (tag,) if isinstance(tag, str) else tuple(tag)
    tags = tuple(t.lower() for t in tags)

    def match(el: Element) -> bool:
        if el.tag not in tags:
            return False
        if exact_classes is not None:
            return tuple(el.classes) == exact_classes
        return css_class is None or css_class in el.classes
    return match


def find_all(el: Element, match) -> list[Element]:
    return [n for n in iter_descendants(el) if isinstance(n, Element) and match(n)]


def find(el: Element | None, match) -> Element | None:
    if el is None:
        return None
    for n in iter_descendants(el):
        if isinstance(n, Element) and match(n):
            return n
    return None


def text_trim(el: Element | None) -> str:
    """All descendant text joined, white space stripped at both ends."""
    if el is None:
        return ""
    parts = [n for n in iter_descendants(el) if isinstance(n, _Text) and not n.hidden]
    return "".join(parts).strip()


def text_compact(el: Element | None) -> str:
    """Each text run stripped, empty runs dropped, joined with no separator."""
    if el is None:
        return ""
    parts = [n.strip() for n in iter_descendants(el) if isinstance(n, _Text) and not n.hidden]
    return "".join(p for p in parts if p)


def text_of(el: Element | None, mode: str) -> str:
    if mode == "trim":
        return text_trim(el)
    if mode == "compact":
        return text_compact(el)
    raise ValueError(f"unknown text mode {mode!r}")
