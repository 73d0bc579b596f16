"""Parse an HTML page into a tree of block elements and text, removing boilerplate by markup."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

MAX_DEPTH = 128

# HTML tags, grouped by role.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
PROSE_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary"
    " ul".split()
)
BOILERPLATE_TAGS = set("aside dialog fieldset footer form header menu nav".split())
LAYOUT_TAGS = set(
    "article body center details div hgroup main section table tbody td tfoot th thead tr".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | LAYOUT_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs byline comment comments"
    " complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related share sidebar social sponsor"
    " sponsored subscribe widget".split()
)
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
NUMBERED_NAME_PATTERN = re.compile(r"(?<!\S)[^\s\d]*+\d\S*")
# Numeric character references far outside the Unicode range, which Python may fail to parse.
OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Text(NamedTuple):
    """A text node between block boundaries. ``linked`` counts its characters inside links."""

    text: str
    linked: int


@dataclass(eq=False)
class Element:
    """A block element. ``label`` is its tag plus any class, id and role names without digits."""

    tag: str
    label: str
    furniture: bool = False
    children: list[Element | Text] = field(default_factory=list)

    def elements(self) -> list[Element]:
        """Return the child elements, excluding text nodes."""
        return [child for child in self.children if isinstance(child, Element)]

    def walk(self) -> Iterator[Element]:
        """Yield this element and its descendants in document order."""
        yield self
        for child in self.elements():
            yield from child.walk()

    def texts(self) -> Iterator[str]:
        """Yield all text in this subtree in document order."""
        for child in self.children:
            yield from child.texts() if isinstance(child, Element) else (child.text,)


def parse_page(html: str) -> Element:
    """Parse possibly malformed HTML into an element tree with boilerplate removed."""
    builder = _TreeBuilder()
    builder.feed(OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    builder.end_text()
    _remove_boilerplate(builder.root, _size(builder.root))
    return builder.root


def _size(element: Element) -> int:
    return sum(map(len, element.texts()))


def _remove_boilerplate(parent: Element, page_size: int) -> None:
    def should_keep(child: Element | Text) -> bool:
        if isinstance(child, Text) or not child.furniture:
            return True
        # A class such as "has-sidebar" may be set on a wrapper around the article or its headline.
        subtree_tags = {element.tag for element in child.walk()}
        if subtree_tags & {"body", "main"} or (
            "h1" in subtree_tags and "header" in child.label
        ):
            return True
        return ("h1" in subtree_tags or subtree_tags >= {"nav", "footer"}) and (
            "article" in subtree_tags or 2 * _size(child) > page_size
        )

    parent.children = list(filter(should_keep, parent.children))
    for element in parent.elements():
        _remove_boilerplate(element, page_size)


class _OpenElement(NamedTuple):
    tag: str
    block: Element
    unread: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    """HTML parser that closes elements as browsers do.

    Elements nested deeper than ``MAX_DEPTH`` are flattened, and their text is preserved.
    """

    def __init__(self) -> None:
        super().__init__()
        self.root = Element("html", "html")
        self._open = [_OpenElement("", self.root, False, False)]
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self.end_text()
        if tag in VOID_TAGS or tag == "html":
            return
        if tag in BLOCK_TAGS:
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)

        _, block, in_skipped, in_link = self._open[-1]
        label_suffix, is_boilerplate, is_hidden = (
            _classify_attributes(dict(attrs)) if attrs else ("", False, False)
        )
        skip_text = (
            tag in SKIPPED_TAGS
            or is_hidden
            or (is_boilerplate and tag not in BLOCK_TAGS)
        )
        if len(self._open) >= MAX_DEPTH and (in_skipped or not skip_text):
            return
        if tag in BLOCK_TAGS:
            block.children.append(
                Element(
                    tag, tag + label_suffix, is_boilerplate or tag in BOILERPLATE_TAGS
                )
            )
            block = block.children[-1]
        self._open.append(
            _OpenElement(tag, block, in_skipped or skip_text, in_link or tag == "a")
        )

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                if self._open[depth - 1].block is not self._open[-1].block:
                    self.end_text()
                del self._open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._pieces.append(data)
            self._linked += self._open[-1].linked * len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class would raise."""
        return self.parse_bogus_comment(i)

    def end_text(self) -> None:
        """Flush the text buffered since the last block boundary to the innermost open block."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._open[-1].block.children.append(
                    Text(text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0


def _classify_attributes(attributes: dict[str, str | None]) -> tuple[str, bool, bool]:
    """Return an element's label suffix, whether it is boilerplate, and whether it is hidden."""
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).strip()
    style = (attributes.get("style") or "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
    if not names:
        return "", False, is_hidden
    parts = (part.rstrip("0123456789") for part in re.split(r"[\s_-]", names))
    words = {
        word.lower()
        for part in parts
        if part.isalpha()
        for word in NAME_TOKEN_PATTERN.findall(part)
    }
    label_suffix = "".join(
        f".{name}" for name in sorted(NUMBERED_NAME_PATTERN.sub("", names).split())
    )
    return label_suffix, not words.isdisjoint(BOILERPLATE_KEYWORDS), is_hidden
