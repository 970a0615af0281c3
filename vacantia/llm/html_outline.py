"""Parse a web page into a tree of containers and a list of text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# Elements that define the page layout.
_CONTAINERS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav "
    "ol section table td ul".split()
)
# Block-level text elements. They end a block, and are containers only with a class, id or role.
_FLOW = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary th tr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles and class name tokens that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer form masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies search share "
    "sidebar social sponsor sponsored subscribe".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\d")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{99,};?")

PLAIN, ARTICLE, HEADER, FURNITURE = range(4)


@dataclass
class _Element:
    label: str
    kind: int
    children: list["_Element"] = field(default_factory=list)
    has_headline: bool = False
    place: int = 0


@dataclass
class Node:
    """The containers of a page that map to the same position in the site style tree.

    ``element`` identifies that position, and ``style`` the sequence of child containers. ``parent``
    is an index into the page's nodes. ``contents`` holds hashes of the node's own text blocks.
    """

    element: int
    style: int
    parent: int
    kind: int
    has_headline: bool = False
    chars: int = 0
    link_chars: int = 0
    contents: set[int] = field(default_factory=set)


def fingerprint(*parts: object) -> int:
    """Return a hash of ``parts`` that fits Spark's long type."""
    return xxhash.xxh3_64_intdigest(repr(parts).encode()) >> 1


def _make_element(tag: str, attributes: dict[str, str | None]) -> _Element:
    """Classify an element and label it with its tag and first digit-free class, id or role.

    Names with digits are skipped because they tend to differ between pages.
    """
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    tokens = {tag, *map(str.lower, _NAME_WORD.findall(names))}
    if tokens & _BOILERPLATE_NAMES:
        kind = FURNITURE
    elif "header" in tokens:
        kind = HEADER
    else:
        kind = ARTICLE if {tag, attributes.get("role")} & {"article", "main"} else PLAIN
    label_suffix = next(
        (f".{name}" for name in names.split() if not _NUMBER.search(name)), ""
    )
    return _Element(tag + label_suffix, kind)


class _OutlineParser(HTMLParser):
    """Collects containers and text blocks, tolerating unclosed and stray tags as browsers do."""

    def __init__(self) -> None:
        super().__init__()
        self.root = _Element("body", PLAIN)
        self.blocks: list[tuple[_Element, str, int]] = []
        # Open tags paired with the container that receives their text, or None if it is hidden.
        self._stack: list[tuple[str, _Element | None]] = [("", self.root)]
        self._open: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def end_block(self) -> None:
        """Flush the buffered text as a block of the current container."""
        container = self._stack[-1][1]
        if self._text and container:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append((container, text, min(self._link_chars, len(text))))
            self._text, self._link_chars = [], 0

    def close(self) -> None:
        super().close()
        while self._stack[-1][1] is None:
            self._pop()
        self.end_block()

    def _pop(self) -> str:
        tag = self._stack[-1][0]
        if tag in _CONTAINERS or tag in _FLOW:
            self.end_block()
            self._in_link = False
        self._stack.pop()
        self._open[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.end_block()
            return
        is_block = tag in _CONTAINERS or tag in _FLOW
        while is_block and self._stack[-1][0] in (
            "p",
            *_IMPLICITLY_CLOSED_BY.get(tag, ()),
        ):
            self._pop()
        attributes = dict(attrs)
        container = self._stack[-1][1]
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        if (
            container is None
            or tag in _NON_CONTENT_TAGS
            or (hidden and tag not in ("html", "body"))
        ):
            container = None
        elif is_block:
            self.end_block()
            element = (
                _make_element(tag, attributes) if attrs or tag in _CONTAINERS else None
            )
            if element and (
                tag in _CONTAINERS or element.label != tag or element.kind != PLAIN
            ):
                container.children.append(element)
                container = element
            container.has_headline |= tag == "h1"
        else:
            self._in_link |= tag == "a" and "href" in attributes
            return
        self._stack.append((tag, container))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open.get(tag):
            while self._pop() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if self._stack[-1][1]:
            self._text.append(data)
            self._link_chars += self._in_link * len(data)


def _positions(children: list[_Element]) -> tuple[list[tuple[str, int]], list[int]]:
    """Return a parent's style and each child's position in it.

    Consecutive named children with the same label and kind share one position.
    """
    style, positions = [], []
    for child in children:
        if "." not in child.label or style[-1:] != [(child.label, child.kind)]:
            style.append((child.label, child.kind))
        positions.append(len(style))
    return style, positions


def parse_outline(host: str, html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Return a page's nodes, parents first, and its (node index, text) blocks in document order."""
    # Unlike browsers, Python's parser fails on a malformed "<![" or an overlong numeric reference.
    parser = _OutlineParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("&#xFFFD;", html.replace("<![", "<! [")))
    parser.close()

    nodes: list[Node] = []
    index_by_style: dict[int, int] = {}
    queue = [(parser.root, fingerprint(host), -1)]
    for element, key, parent in queue:
        labels, positions = _positions(element.children)
        style = fingerprint(key, labels)
        element.place = index_by_style.setdefault(style, len(nodes))
        if element.place == len(nodes):
            nodes.append(Node(key, style, parent, element.kind))
        nodes[element.place].has_headline |= element.has_headline
        for child, position in zip(element.children, positions):
            queue.append((child, fingerprint(style, position), element.place))

    for element, text, link_chars in parser.blocks:
        node = nodes[element.place]
        node.chars += len(text)
        node.link_chars += link_chars
        node.contents.add(xxhash.xxh3_64_intdigest(text.encode()) >> 1)
    return nodes, [(element.place, text) for element, text, _ in parser.blocks]
