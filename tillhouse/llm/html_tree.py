"""Parse HTML, including malformed markup, into a tree of block elements and their text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape

import xxhash

from tillhouse.llm.markup_hints import Hint, classify_element, names

HEADINGS = names("h1 h2 h3 h4 h5 h6")
# Blocks that contain body text. Any number of matching siblings map to a single node in the site tree.
TEXT_BLOCKS = HEADINGS | names(
    "p li dt dd tr pre blockquote figure figcaption caption address summary"
)
# Blocks that structure body text, as opposed to layout containers.
FLOW_BLOCKS = TEXT_BLOCKS | names("hgroup ul ol dl table thead tbody tfoot td th")
BLOCKS = FLOW_BLOCKS | names(
    "article main section div center details fieldset nav header footer aside form menu dialog"
)
VOID_ELEMENTS = names(
    "area base br col embed hr img input link meta param source track wbr"
)
# Elements whose content is neither markup nor page text.
CODE_ELEMENTS = names("script style")
RAW_ELEMENTS = CODE_ELEMENTS | names("title textarea noscript iframe noframes")
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    |<[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_END_TAG = re.compile(r"</([a-z][^\s/>]*+)", re.IGNORECASE | re.ASCII)
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE | re.ASCII)
    for tag in RAW_ELEMENTS
}


@dataclass(slots=True)
class Node:
    """An HTML element. ``key`` is a hash of its path, shared by corresponding elements across a site's pages."""

    tag: str
    parent: int
    key: int
    look: str
    hint: Hint
    in_article: bool
    child_looks: Counter = field(default_factory=Counter)

    @property
    def style(self) -> int:
        """A hash of the element's layout: the signatures and counts of its children."""
        return _hash(repr(list(self.child_looks.items())))


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries, with whitespace collapsed."""

    node: int
    text: str
    link_chars: int

    @property
    def content(self) -> int:
        return _hash(self.text)


@dataclass(slots=True)
class _Inline:
    """An open inline element whose text is skipped or treated as boilerplate, and the tags open inside it."""

    tag: str
    spans_blocks: bool
    open_tags: Counter


class Page:
    """A parsed page. ``nodes`` lists parents before children, with the root at 0. ``blocks`` are in document order.

    Text in controls and hidden inline elements is dropped. Other inline elements never split a
    sentence, regardless of their class, but a block containing only inline boilerplate is also dropped.
    A missing end tag discards the rest of the page only for a script or style, where it implies truncation.
    """

    def __init__(self, html: str):
        self.nodes = [Node("", -1, 0, "", Hint.NONE, False)]
        self.blocks: list[Block] = []
        self._html = html
        self._open = [0]
        self._open_tags = Counter()
        self._text: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self._has_own_text = False
        self._skipped: _Inline | None = None
        self._furniture: _Inline | None = None
        self._unclosed: set[str] = set()

        position = 0
        while match := _MARKUP.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            is_end_tag, tag, attributes = match.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in RAW_ELEMENTS:
                position = self._after_raw_element(tag, attributes, position)
            elif tag:
                self._start(tag, attributes, position)
        self._add_text(html[position:])
        self._end_block()

    @cached_property
    def _last_end_tags(self) -> dict[str, int]:
        return {
            match[1].lower(): match.start() for match in _END_TAG.finditer(self._html)
        }

    def _is_closed_after(self, tag: str, position: int) -> bool:
        return self._last_end_tags.get(tag, 0) >= position

    def _after_raw_element(self, tag: str, attributes: str, position: int) -> int:
        # Only these endings mark a self-closing tag. Any other trailing slash is part of an unquoted URL.
        if attributes[-2:] in ("/", " /", '"/', "'/"):
            return position
        if tag not in self._unclosed and (
            end_tag := _RAW_END_TAG_PATTERNS[tag].search(self._html, position)
        ):
            return end_tag.end()
        self._unclosed.add(tag)
        next_markup = tag not in CODE_ELEMENTS and _MARKUP.search(self._html, position)
        return next_markup.start() if next_markup else len(self._html)

    def _add_text(self, text: str) -> None:
        if not self._skipped:
            self._text.append(text := unescape(text))
            self._link_chars += len(" ".join(text.split())) if self._in_link else 0
            self._has_own_text |= not self._furniture and bool(text.strip())

    def _start(self, tag: str, attributes: str, position: int) -> None:
        is_empty = (
            tag in VOID_ELEMENTS
            or attributes.endswith("/")
            and tag != "a"
            and tag not in BLOCKS
        )
        if self._skipped and (self._skipped.spans_blocks or tag not in BLOCKS):
            self._skipped.open_tags[tag] += not is_empty
        elif tag in ("br", "hr"):
            self._text.append(" ")
        elif (
            tag in BLOCKS
            or "-" in tag
            and not is_empty
            and self._is_custom_box(tag, attributes, position)
        ):
            self._start_block(tag, attributes, position)
        elif not is_empty and tag not in ("html", "head", "body"):
            self._start_inline(tag, attributes, position)

    def _is_custom_box(self, tag: str, attributes: str, position: int) -> bool:
        """Check whether a custom element is a block: it needs a hint and an end tag, and must be outside body text."""
        block = self.nodes[self._open[-1]]
        if (
            self._has_own_text
            or block.tag in TEXT_BLOCKS
            or not self._is_closed_after(tag, position)
        ):
            return False
        return classify_element(tag, attributes, block.in_article)[1] is not Hint.NONE

    def _start_block(self, tag: str, attributes: str, position: int) -> None:
        self._end_block()
        while (
            innermost_tag := self.nodes[self._open[-1]].tag
        ) == "p" or innermost_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        if tag in ("article", "main"):
            self._close_abandoned(position)
        parent = self.nodes[self._open[-1]]
        signature, hint = classify_element(tag, attributes, parent.in_article)
        if tag == "footer" and parent.tag in ("blockquote", "figure"):
            # This footer is the attribution for a quotation or figure.
            hint = Hint.NONE
        parent.child_looks[signature] += 1
        key = _hash(
            f"{parent.key} {signature} {0 if tag in TEXT_BLOCKS else parent.child_looks[signature]}"
        )
        self.nodes.append(
            Node(
                tag,
                self._open[-1],
                key,
                signature,
                hint,
                parent.in_article or hint is Hint.CONTENT,
            )
        )
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _start_inline(self, tag: str, attributes: str, position: int) -> None:
        block = self.nodes[self._open[-1]]
        hint = classify_element(tag, attributes, block.in_article)[1]
        if hint in (Hint.LANDMARK, Hint.HIDDEN):
            # An unclosed control must not cause the rest of the page to be skipped.
            is_closed = self._is_closed_after(tag, position)
            self._skipped = _Inline(
                tag,
                is_closed or hint is Hint.HIDDEN and block.tag != "p",
                Counter([tag]),
            )
            return
        if self._furniture:
            self._furniture.open_tags[tag] += 1
        elif hint in (Hint.NAMED, Hint.COMMENTS) and block.tag != "pre":
            self._furniture = _Inline(tag, False, Counter([tag]))
        self._in_link |= tag == "a" and self._is_closed_after(tag, position)

    def _end(self, tag: str) -> None:
        if self._skipped and (self._skipped.open_tags[tag] or not self._open_tags[tag]):
            self._skipped = _handle_end_tag(self._skipped, tag)
        elif tag in BLOCKS or tag == "br" or self._open_tags.get(tag):
            self._end_block()
            if self._open_tags[tag]:
                while self._close() != tag:
                    pass
        else:
            self._furniture = self._furniture and _handle_end_tag(self._furniture, tag)
            self._in_link &= tag != "a"

    def _close_abandoned(self, position: int) -> None:
        """Close any nav, menu or header with a missing end tag, so the article is not nested inside it."""
        for tag in ("nav", "menu", "header"):
            while self._open_tags.get(tag) and not self._is_closed_after(tag, position):
                self._close()

    def _close(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._has_own_text:
            self.blocks.append(
                Block(
                    self._open[-1],
                    " ".join("".join(self._text).split()),
                    self._link_chars,
                )
            )
        self._text, self._link_chars, self._has_own_text = [], 0, False
        self._skipped = self._furniture = None


def _handle_end_tag(inline: _Inline, tag: str) -> _Inline | None:
    """Apply an end tag and return the inline element, or None if the tag closes it."""
    inline.open_tags[tag] -= inline.open_tags[tag] > 0
    return inline if inline.open_tags[inline.tag] else None


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
