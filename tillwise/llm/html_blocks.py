"""Parse an HTML page into a sequence of text blocks, each annotated with its ancestor tags."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML elements, grouped by how they affect text flow.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop"])

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# State and taxonomy classes such as 'has-sidebar' or 'tag-cookies' do not describe an element's role.
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A run of text between two block-level tags.

    `path` holds the tags of all enclosing elements and the tokens from their naming attributes,
    such as 'nav' and '.menu'. `tag` is the innermost enclosing tag. `climb` is the number of tree
    levels from the previous block up to the lowest common ancestor of the two blocks.
    """

    text: str
    tag: str
    path: frozenset[str]
    depth: int
    climb: int
    link_share: float


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, whereas HTMLParser rejects some of them.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    # Some frameworks wrap the whole page in a form, in which case the tag carries no signal.
    if all("form" in block.path for block in blocks) and any(
        block.tag == "h1" for block in blocks
    ):
        return [block._replace(path=block.path - {"form", ".form"}) for block in blocks]
    return blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [("", frozenset())]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0
        self._skipped_tag, self._skipped_depth = "", 0
        self._last_depth = self._lowest_depth = 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._skipped_depth:
            self._skipped_depth += tag == self._skipped_tag
        elif tag in HIDDEN_TAGS:
            self._skipped_tag, self._skipped_depth = tag, 1
        elif tag in INLINE_TAGS:
            self._in_link |= tag == "a"
        elif tag == "br":
            self._pieces.append(" ")
        else:
            self.end_block()
            while self._open[-1][0] in ("p", "head", *IMPLIED_END_TAGS.get(tag, ())):
                self._close_innermost()
            if tag not in VOID_TAGS:
                path = self._open[-1][1]
                element_tokens = _get_element_tokens(tag, attrs)
                self._open.append(
                    (tag, path if element_tokens <= path else path | element_tokens)
                )
                self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._skipped_depth:
            self._skipped_depth -= tag == self._skipped_tag
        elif tag in INLINE_TAGS:
            self._in_link &= tag != "a"
        elif tag in HEADING_TAGS and self._open[-1][0] in HEADING_TAGS:
            self.end_block()
            self._close_innermost()
        elif self._open_tags[tag]:
            self.end_block()
            while self._close_innermost() != tag:
                continue
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._skipped_depth:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link

    def end_block(self) -> None:
        """Flush the buffered text, if any, into a new block."""
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        if text:
            depth = len(self._open)
            levels_up = self._last_depth - self._lowest_depth
            link_density = min(self._link_chars / len(text), 1)
            self.blocks.append(
                Block(text, *self._open[-1], depth, levels_up, link_density)
            )
            self._last_depth = self._lowest_depth = depth
        self._pieces, self._link_chars = [], 0

    def _close_innermost(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._lowest_depth = min(self._lowest_depth, len(self._open))
        self._in_link = False
        return tag


def _get_element_tokens(tag: str, attributes: list[tuple[str, str | None]]) -> set[str]:
    if tag in ("html", "body"):
        return set()
    tokens = {tag}
    for name, value in attributes:
        if name in NAMING_ATTRIBUTES and value:
            parts = _NAME_PART.findall(_STATE_CLASS_PATTERN.sub("", value))
            tokens.update(f".{part.lower()}" for part in parts)
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            tokens.add(".hidden")
    return tokens
