"""Element trees of HTML pages, built as the HTML standard says.

Pages are read as browsers read them: elements close where the standard implies
it, misnested formatting is opened again, and what a table cannot hold moves in
front of it.  ``html``, ``head`` and ``body`` get no elements of their own, since
nothing here looks for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.entities import html5
from itertools import takewhile
from typing import NamedTuple

#: Elements that never have content.
VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
#: Elements whose content is text only; in the second group it has character references.
RAW_TEXT = frozenset("style script xmp iframe noembed noframes plaintext".split())
REFERENCE_TEXT = frozenset("textarea title".split())
#: Start tags that end an open paragraph, and end tags that close all they hold.
BLOCKS = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
    "header hgroup listing main menu nav ol p pre search section summary ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
CELLS = frozenset("td th caption".split())
SECTIONS = frozenset("tbody tfoot thead".split())
TABLE_PARTS = SECTIONS | {"table", "tr"}
#: Elements that hide what is around them from tags inside.
SCOPES = frozenset("#document applet marquee object table td th caption template".split())
#: Elements that stray end tags cannot close from inside.
SPECIAL = BLOCKS | HEADINGS | SCOPES | SECTIONS | VOID | RAW_TEXT | REFERENCE_TEXT | frozenset(
    "button colgroup dd dt li noscript p select tr".split())
#: What limits the search for an open paragraph and for an open list item or term.
PARAGRAPH_SCOPES = SCOPES | {"button"}
ITEM_STOPS = SPECIAL - {"address", "div", "p"}
TEXT_ONLY = RAW_TEXT | REFERENCE_TEXT
INSIDE_TABLES = SECTIONS | CELLS | {"tr", "col", "colgroup"}
ENDS_PARAGRAPH = BLOCKS | HEADINGS | {"hr", "xmp", "plaintext"}
#: Start tags before which closed formatting is not opened again.
KEEPS_FORMATTING_CLOSED = BLOCKS | HEADINGS | RAW_TEXT | frozenset(
    "li dd dt hr table param source track link meta base".split())
TABLE_ENDS = TABLE_PARTS | CELLS
BLOCK_ENDS = BLOCKS | {"dd", "dt", "button", "applet", "marquee", "object"}
COMMENT = "#comment"

_REST = r"""(?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|(?P<comment>.*?)(?:--!?>|\Z))"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>{_REST})(?:>|\Z)"
    r"|<!doctype[^>]*(?:>|\Z)|<(?:!|(?=\?)|/(?!\Z))(?P<odd>[^>]*)(?:>|\Z)", re.IGNORECASE | re.DOTALL | re.ASCII)
_ATTRIBUTE = re.compile(r"""[\s/]*(=?[^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.ASCII)
_REFERENCE = re.compile(r"&(?:#\w+;?|([a-z][a-z0-9]*(?:;|(?![=a-z0-9]))))", re.IGNORECASE | re.ASCII)
_STANDARD_PAGE = re.compile(r"\s*(?:<!--.*?-->\s*)*<!doctype\s+html", re.IGNORECASE | re.DOTALL)


class Token(NamedTuple):
    """A piece of a page: text, a comment, or a start or end tag."""
    kind: str
    value: str
    attrs: str = ""


def tokens(page: str) -> Iterator[Token]:
    """The page's texts, comments and tags in order."""
    page = page.replace("\r\n", "\n").replace("\r", "\n")
    at = 0
    while found := _MARKUP.search(page, at):
        if found.start() > at:
            yield Token("text", unescape(page[at:found.start()]))
        at = found.end()
        if not found["tag"]:
            note = found["comment"] if found["comment"] is not None else found["odd"]
            if note is not None or found[0].startswith("<!--"):
                yield Token("comment", note or "")
            continue
        tag = found["tag"].lower()
        yield Token("end" if found["end"] else "start", tag, found["attrs"])
        if not found["end"] and tag in TEXT_ONLY:
            close = None if tag == "plaintext" else re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE | re.ASCII).search(page, at)
            stop = close.start() if close else len(page)
            if stop > at:
                yield Token("text", unescape(page[at:stop]) if tag in REFERENCE_TEXT else page[at:stop])
            at = stop
    if at < len(page):
        yield Token("text", unescape(page[at:]))


def _attributes(source: str) -> dict[str, str]:
    """Attributes of a tag; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(source):
        value = _REFERENCE.sub(lambda m: html5.get(m[1], m[0]) if m[1] else unescape(m[0]), "".join(values))
        found.setdefault(name.lower(), value)
    return found


_ESCAPES = {"&": "&amp;", "\u00a0": "&nbsp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def _escape(text: str, marks: str) -> str:
    """Escape ampersands, no-break spaces and ``marks``."""
    for mark in "&\u00a0" + marks:
        text = text.replace(mark, _ESCAPES[mark])
    return text


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str] | None = None) -> None:
        self.tag = tag
        self.attrs = attrs or {}
        self.children: list[Element | str] = []
        self.parent: Element | None = None

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def is_a(self, tag: str | None = None, cls: str | None = None) -> bool:
        return (tag is None or self.tag == tag) and (cls is None or cls in self.classes())

    def elements(self) -> Iterator[Element]:
        """Elements inside, in document order."""
        stack = self.children[::-1]
        while stack:
            if isinstance(node := stack.pop(), Element):
                yield node
                stack.extend(reversed(node.children))

    def first(self, tag: str | None = None, cls: str | None = None, where=None) -> Element | None:
        return next((e for e in self.elements() if e.is_a(tag, cls) and (where is None or where(e))), None)

    def text(self) -> str:
        out: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            if isinstance(node := stack.pop(), str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def inner_html(self) -> str:
        return self._markup([(c, self.tag in RAW_TEXT) for c in reversed(self.children)])

    def outer_html(self) -> str:
        """The element as markup: open elements closed, text escaped."""
        return self._markup([(self, False)])

    @staticmethod
    def _markup(stack: list[tuple[Element | str, bool]]) -> str:
        out: list[str] = []
        while stack:
            node, raw = stack.pop()
            if isinstance(node, str):
                out.append(node if raw else _escape(node, "<>"))
            elif node.tag == COMMENT:
                out.append(f"<!--{node.attrs['text']}-->")
            else:
                attrs = "".join(f' {k}="{_escape(v, chr(34))}"' for k, v in node.attrs.items())
                out.append(f"<{node.tag}{attrs}>")
                if node.tag not in VOID:
                    stack.append((f"</{node.tag}>", True))
                    stack.extend((c, node.tag in RAW_TEXT) for c in reversed(node.children))
        return "".join(out)

    def later_siblings(self) -> list[Element]:
        siblings = [c for c in self.parent.children if isinstance(c, Element)] if self.parent else [self]
        return siblings[siblings.index(self) + 1:]

    def insert(self, node: Element | str, before: Element | None = None) -> None:
        """Add a child, at the end or before another one; texts side by side are one."""
        if isinstance(node, Element) and node.parent:
            node.parent.children = [c for c in node.parent.children if c is not node]
        at = len(self.children)
        if before is not None:
            while self.children[at - 1] is not before:
                at -= 1
            at -= 1
        if isinstance(node, Element):
            node.parent = self
        elif at and isinstance(self.children[at - 1], str):
            self.children[at - 1] += node
            return
        self.children.insert(at, node)


class _Builder:
    """Open elements, and the formatting that goes on after misnested ends
    (None marks where a cell or an object starts afresh)."""

    def __init__(self, standard_page: bool) -> None:
        self.root = Element("#document")
        self.open = [self.root]
        self.formatting: list[Element | None] = []
        self.standard_page = standard_page
        self.tables = 0

    def place(self, node: Element | str, parent: Element | None = None) -> None:
        """Add a node to an open element, or before the table if that cannot hold it."""
        parent = parent or self.open[-1]
        if parent.tag in TABLE_PARTS:
            at = max(i for i, e in enumerate(self.open) if e.tag == "table")
            table = self.open[at]
            if table.parent:
                table.parent.insert(node, table)
            else:
                self.open[at - 1].insert(node)
        else:
            parent.insert(node)

    def push(self, tag: str, attrs: dict[str, str] | None = None, in_table: bool = False) -> Element:
        element = Element(tag, attrs)
        if in_table:
            self.open[-1].insert(element)
        else:
            self.place(element)
        if tag not in VOID:
            self.open.append(element)
            self.tables += tag == "table"
            if tag in CELLS or tag in ("applet", "marquee", "object"):
                self.formatting.append(None)
        return element

    def pop(self) -> Element:
        element = self.open.pop()
        self.tables -= element.tag == "table"
        if element.tag in CELLS or element.tag in ("applet", "marquee", "object"):
            while self.formatting and self.formatting.pop() is not None:
                pass
        return element

    def find(self, tags: frozenset[str] | set[str], stops: frozenset[str] = SCOPES) -> int | None:
        """Place of the innermost open element of ``tags`` that is in scope."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                return at
            if self.open[at].tag in stops:
                return None
        return None

    def close(self, tags: frozenset[str] | set[str], stops: frozenset[str] = SCOPES) -> bool:
        at = self.find(tags, stops)
        while at and len(self.open) > at:
            self.pop()
        return at is not None

    def close_paragraph(self) -> None:
        self.close({"p"}, PARAGRAPH_SCOPES)

    def resume_formatting(self) -> None:
        """Open again the formatting whose elements were closed from outside."""
        at = len(self.formatting)
        while at and self.formatting[at - 1] is not None and not self.is_open(self.formatting[at - 1]):
            at -= 1
        for i in range(at, len(self.formatting)):
            self.formatting[i] = self.push(self.formatting[i].tag, dict(self.formatting[i].attrs))

    def is_open(self, element: Element) -> bool:
        return any(e is element for e in reversed(self.open))

    def active(self, tag: str) -> Element | None:
        """The latest formatting element of a tag since the last mark."""
        for element in reversed(self.formatting):
            if element is None or element.tag == tag:
                return element
        return None

    def forget(self, element: Element) -> None:
        self.formatting = [e for e in self.formatting if e is not element]

    def end_formatting(self, tag: str) -> None:
        """End a formatting element.  Blocks opened inside it stay open, and the
        formatting is split between what is before them and what is in them."""
        for _ in range(8):
            ended = self.active(tag)
            if ended is None:
                self.end_other(tag)
                return
            if not self.is_open(ended):
                self.forget(ended)
                return
            at = next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i] is ended)
            if any(e.tag in SCOPES for e in self.open[at:]):
                return
            block = next((i for i in range(at + 1, len(self.open)) if self.open[i].tag in SPECIAL), None)
            if block is None:
                del self.open[at:]
                self.forget(ended)
                return
            inner = last = self.open[block]
            mark: Element | None = None
            for depth, i in enumerate(range(block - 1, at, -1), 1):
                element = self.open[i]
                if depth > 3:
                    self.forget(element)
                if not any(e is element for e in self.formatting):
                    del self.open[i]
                    continue
                copy = Element(element.tag, dict(element.attrs))
                self.open[i] = copy
                self.formatting = [copy if e is element else e for e in self.formatting]
                mark = mark or copy
                copy.insert(last)
                last = copy
            self.place(last, self.open[at - 1])
            copy = Element(ended.tag, dict(ended.attrs))
            for child in inner.children:
                if isinstance(child, Element):
                    child.parent = copy
            copy.children, inner.children = inner.children, []
            inner.insert(copy)
            if mark:
                self.forget(ended)
                self.formatting.insert(next(i for i, e in enumerate(self.formatting) if e is mark) + 1, copy)
            else:
                self.formatting = [copy if e is ended else e for e in self.formatting]
            self.open = [e for e in self.open if e is not ended]
            self.open.insert(next(i for i, e in enumerate(self.open) if e is inner) + 1, copy)

    def start_in_table(self, tag: str, attrs: dict[str, str]) -> bool:
        """Open a part of a table; False if the tag is none or there is no table."""
        if tag == "table" and self.open[-1].tag in TABLE_PARTS:
            self.close({"table"}, frozenset())
            return False
        if tag not in INSIDE_TABLES or not self.tables:
            return False
        into = {"td": {"tr"}, "th": {"tr"}, "tr": SECTIONS, "col": {"colgroup"}}.get(tag, {"table"})
        # Whatever is open inside the part that takes the new one ends here.
        at = max(i for i, e in enumerate(self.open) if e.tag in into | {"table"})
        while len(self.open) > at + 1:
            self.pop()
        for missing in {"td": ("tbody", "tr"), "th": ("tbody", "tr"), "tr": ("tbody",), "col": ("colgroup",)}.get(tag, ()):
            if self.open[-1].tag == "table" or missing == "tr" and self.open[-1].tag in SECTIONS:
                self.push(missing, in_table=True)
        self.push(tag, attrs, in_table=True)
        return True

    def start(self, tag: str, source: str) -> None:
        attrs = _attributes(source)
        tag = "img" if tag == "image" else tag
        if tag in ("html", "head", "body", "frame", "frameset") or self.start_in_table(tag, attrs):
            return
        if tag in INSIDE_TABLES:
            return
        if self.find({"select"}) and tag not in ("option", "optgroup", "hr", "script", "template"):
            if tag in ("select", "input", "keygen", "textarea"):
                self.close({"select"})
            if tag not in ("input", "keygen", "textarea"):
                return
        if tag in ENDS_PARAGRAPH or tag == "table" and self.standard_page:
            self.close_paragraph()
        if tag in HEADINGS and self.open[-1].tag in HEADINGS:
            self.pop()
        elif tag in ("li", "dd", "dt"):
            self.close({"li"} if tag == "li" else {"dd", "dt"}, ITEM_STOPS)
            self.close_paragraph()
        elif tag in ("option", "optgroup"):
            while self.open[-1].tag == "option" or self.open[-1].tag == tag:
                self.pop()
        elif tag == "button":
            self.close({"button"})
        elif tag in ("a", "nobr") and (earlier := self.active(tag)):
            self.end_formatting(tag)
            self.forget(earlier)
            self.open = [e for e in self.open if e is not earlier]
        if tag not in KEEPS_FORMATTING_CLOSED:
            self.resume_formatting()
        kept_by_table = tag in ("script", "style", "template") or tag == "input" and attrs.get("type", "").lower() == "hidden"
        element = self.push(tag, attrs, in_table=kept_by_table)
        if tag in FORMATTING:
            recent = takewhile(lambda e: e is not None, reversed(self.formatting))
            same = [e for e in recent if (e.tag, e.attrs) == (tag, attrs)]
            if len(same) >= 3:
                self.forget(same[-1])
            self.formatting.append(element)
        elif source.endswith("/") and tag not in VOID and any(e.tag in ("svg", "math") for e in self.open):
            self.pop()

    def end(self, tag: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in FORMATTING:
            self.end_formatting(tag)
        elif tag in ("p", "br"):
            if tag == "br" or not self.find({"p"}, PARAGRAPH_SCOPES):
                self.start(tag, "")
            self.close_paragraph()
        elif tag in TABLE_ENDS:
            self.close({tag}, frozenset({"table", "template"}))
        elif tag == "li":
            self.close({"li"}, SCOPES | {"ol", "ul"})
        elif tag in HEADINGS:
            self.close(HEADINGS)
        elif tag in BLOCK_ENDS:
            self.close({tag})
        else:
            self.end_other(tag)

    def end_other(self, tag: str) -> None:
        self.close({tag}, SPECIAL)

    def text(self, text: str) -> None:
        if self.open[-1].tag in TEXT_ONLY:
            self.open[-1].insert(text)
        elif self.open[-1].tag in TABLE_PARTS and not text.strip(" \t\n\f"):
            self.open[-1].insert(text)
        else:
            if self.open[-1].tag == "colgroup":
                self.pop()
            self.resume_formatting()
            self.place(text)


def parse_tree(page: str) -> Element:
    """The element tree of a page or of a part of one."""
    builder = _Builder(bool(_STANDARD_PAGE.match(page)))
    opened = ""
    for kind, value, attrs in tokens(page):
        if kind == "text":
            # A line break right after these start tags is not content.
            value = value.removeprefix("\n") if opened in ("pre", "listing", "textarea") else value
            if value:
                builder.text(value)
        elif kind == "comment":
            builder.open[-1].insert(Element(COMMENT, {"text": value}))
        elif kind == "start":
            builder.start(value, attrs)
        else:
            builder.end(value)
        opened = value if kind == "start" else ""
    return builder.root
