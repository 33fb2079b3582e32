"""Parse HTML, even if malformed, into text blocks with their root-to-leaf tag paths."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a block and extend the path. Inline elements, such as links, do neither.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup li main menu nav ol p pre section summary table "
    "td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Without a class or role these differ only by position, so each gets its own path.
_REGION_TAGS = frozenset("article div dl ol section td ul".split())


@dataclass(eq=False)
class TagPath:
    """A path of block elements, shared by elements with the same tags and names from the root.

    ``names`` holds classes and roles but not ids. A container's id is stored in ``anchor``.
    ``elements`` counts the elements at this path, and ``is_leaf`` means none has a block child.
    """

    parent: TagPath | None
    tag: str
    names: str
    anchor: str = ""
    elements: int = 0
    is_leaf: bool = True


class Block(NamedTuple):
    """Decoded text with whitespace collapsed, and its non-link portion."""

    path: TagPath
    text: str
    unlinked: str


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return a page's paths, parents first, and its visible blocks in document order."""
    parser = _BlockParser()
    # The standard parser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    parser.merge_bare_lines()
    return parser.paths, parser.blocks


class _Element(NamedTuple):
    tag: str
    path: TagPath
    hidden: bool
    linked: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.paths = [TagPath(None, "body", "", elements=1)]
        self.blocks: list[Block] = []
        self._shared: dict[tuple[TagPath, str, str, str], TagPath] = {}
        self._stack = [_Element("", self.paths[0], False, False)]
        self._open: Counter[str] = Counter()
        self._text: list[str] = []
        self._unlinked: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag in BLOCK_TAGS:
            while (
                open_tag := self._stack[-1].path.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        _, path, is_hidden, in_link = self._stack[-1]
        if tag in BLOCK_TAGS:
            names = " ".join(
                attributes[name] for name in ("class", "role") if name in attributes
            )
            anchor = (
                "" if tag == "p" or tag in HEADING_TAGS else attributes.get("id", "")
            )
            path = self._step(path, tag, names, anchor)
        in_link = "href" in attributes if tag == "a" else in_link
        is_hidden = is_hidden or tag in _HIDDEN_TAGS or "hidden" in attributes
        if "style" in attributes and _HIDING_STYLE.search(attributes["style"]):
            is_hidden = True
        self._stack.append(_Element(tag, path, is_hidden, in_link))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if self._stack[-1].tag in BLOCK_TAGS:
                if tag not in BLOCK_TAGS and tag not in _HIDDEN_TAGS:
                    return
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._text.append(data)
            if not self._stack[-1].linked:
                self._unlinked.append(data)

    def end_block(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            has_links = len(self._unlinked) < len(self._text)
            unlinked = " ".join("".join(self._unlinked).split()) if has_links else text
            self.blocks.append(Block(self._stack[-1].path, text, unlinked))
        self._text, self._unlinked = [], []

    def merge_bare_lines(self) -> None:
        """Treat a single-line ``div`` with no class, role or id as a paragraph."""
        line_counts = Counter(block.path for block in self.blocks)
        for index, (path, text, unlinked) in enumerate(self.blocks):
            is_bare_div = path.tag == "div" and not path.names and not path.anchor
            if is_bare_div and path.is_leaf and line_counts[path] == 1:
                self.blocks[index] = Block(
                    self._step(path.parent, "p", ""), text, unlinked
                )

    def _step(self, parent: TagPath, tag: str, names: str, anchor: str = "") -> TagPath:
        path = self._shared.get((parent, tag, names, anchor))
        if path is None or (tag in _REGION_TAGS and not names):
            path = self._shared[parent, tag, names, anchor] = TagPath(
                parent, tag, names, anchor
            )
            self.paths.append(path)
        parent.is_leaf = False
        path.elements += 1
        return path
