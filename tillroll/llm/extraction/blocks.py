"""Split a web page into text blocks annotated with features from the markup.

Parsing is a single linear-time pass, even for malformed HTML. An end tag also closes any unclosed
descendants of its element, and unmatched end tags are ignored.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<unseen>script|style|title|textarea|iframe|noscript)(?=[\s/>])
                 .*?(?:</(?P=unseen)\s*>|\Z)
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
                 (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects very long integer strings, and eight digits already exceed the largest code point.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q ruby"
    " s samp small span strike strong sub sup time tt u var wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template"
    " video".split()
)

# ARIA roles and class or id tokens that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb"
    " breadcrumbs comment comments consent cookie cookies copyright disclaimer disqus foot footer"
    " gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo recommended related replies reply share sharing sidebar signup social sponsor sponsored"
    " subscribe toolbar topbar widget".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
# Names such as "has-sidebar" or "tag-social" are modifiers and don't identify the element's role.
_MODIFIER_NAMES = frozenset("category has layout no tag with without".split())


class Block(NamedTuple):
    """A block of text with its link density and its element's tag.

    ``parent`` is the character offset in the page at which the parent element opens.
    ``is_furniture`` flags boilerplate.
    """

    text: str
    link_density: float
    tag: str
    parent: int
    is_furniture: bool


class Container(NamedTuple):
    """An element that contains a title or is marked as content, with its block index range."""

    tag: str
    blocks: range
    is_marked: bool


class _Element(NamedTuple):
    """An open element on the parser stack.

    ``within`` is its region: ``furniture`` (boilerplate), ``header``, ``form``, ``content`` or empty.
    """

    tag: str
    within: str
    block_tag: str
    block_number: int
    parent_number: int
    first_block: int = 0
    is_container: bool = False


def split_blocks(page: str) -> tuple[list[Block], list[Container]]:
    """Return the page's visible text blocks in document order, and its content containers.

    An element containing the title and most of the page's text is treated as a wrapper, even if it
    is a form or has a name such as "content-sidebar-wrap". Such pages are parsed a second time
    with their wrappers marked as content.
    """
    reader = _parse_html(page, _Reader())
    cumulative_lengths = [
        0,
        *accumulate(
            len(block.text) * (1 - block.link_density) for block in reader.blocks
        ),
    ]
    wrappers = {
        offset
        for offset, block_range in reader.around_titles.items()
        if 2
        * (cumulative_lengths[block_range.stop] - cumulative_lengths[block_range.start])
        > cumulative_lengths[-1]
    }
    if wrappers and not any(
        block.tag == "h1" and not block.is_furniture for block in reader.blocks
    ):
        reader = _parse_html(page, _Reader(wrappers))
    return reader.blocks, reader.containers


def _parse_html(page: str, reader: "_Reader") -> "_Reader":
    offset = 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > offset:
            reader.add_text(page[offset : markup.start()])
        offset = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            reader.close(tag.lower())
        elif tag:
            reader.open(tag.lower(), attributes, offset)
    reader.add_text(page[offset:])
    reader.finish()
    return reader


def _classify_element(tag: str, attributes: str) -> str:
    """Classify an element as ``furniture``, ``header``, ``form``, ``content`` or empty (unknown)."""
    parsed_attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    role = parsed_attrs.get("role", "").lower()
    is_hidden = "hidden" in parsed_attrs or _INVISIBLE_STYLE.search(
        parsed_attrs.get("style", "")
    )
    if tag in ("html", "body"):
        return ""
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or is_hidden:
        return "furniture"
    name_tokens = set()
    for name in f"{parsed_attrs.get('class', '')} {parsed_attrs.get('id', '')}".split():
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        name_tokens |= set() if parts & _MODIFIER_NAMES else parts
    if name_tokens & _BOILERPLATE_NAMES and tag != "main":
        return "furniture"
    if tag in ("header", "form") or "header" in name_tokens:
        return "form" if tag == "form" else "header"
    return (
        "content"
        if {tag, role} & {"article", "main"} or name_tokens & _CONTENT_NAMES
        else ""
    )


@dataclass
class _Reader:
    wrappers: set[int] = field(default_factory=set)
    around_titles: dict[int, range] = field(default_factory=dict)
    blocks: list[Block] = field(default_factory=list)
    containers: list[Container] = field(default_factory=list)
    _stack: list[_Element] = field(default_factory=lambda: [_Element("", "", "", 0, 0)])
    _open_tags: Counter = field(default_factory=Counter)
    _texts: list[str] = field(default_factory=list)
    _linked: int = 0
    _last_title: int = -1

    def add_text(self, text: str) -> None:
        text = (
            html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
            if "&" in text
            else text
        )
        self._texts.append(text)
        if self._open_tags["a"]:
            self._linked += len(" ".join(text.split()))

    def open(self, tag: str, attributes: str, offset: int) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
            if self._stack[-1].block_tag == "p":
                self.close("p")
        if (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            self._texts.append(" " if tag == "br" else "")
            return
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].tag == tag:
            self.close(tag)

        # Ignore span attributes in code blocks, where class names come from syntax highlighting.
        category = _classify_element(
            tag, "" if self._open_tags["pre"] and tag == "span" else attributes
        )
        category = "content" if offset in self.wrappers else category
        parent = self._stack[-1]
        region = self._region(tag, category)
        if region != parent.within and "content" not in (region, category):
            self._end_block()
        if tag in _INLINE_TAGS:
            self._stack.append(
                parent._replace(tag=tag, within=region, is_container=False)
            )
        else:
            location = (offset, parent.block_number, len(self.blocks))
            self._stack.append(
                _Element(tag, region, tag, *location, category == region == "content")
            )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass

    def finish(self) -> None:
        self._end_block()
        while len(self._stack) > 1:
            self._pop()

    def _region(self, tag: str, category: str) -> str:
        parent_region = self._stack[-1].within
        if tag == "main":
            return category
        if tag == "article" and self._open_tags["article"]:
            return "furniture"  # Treat nested articles as user comments.
        if parent_region == "header" and tag in HEADING_TAGS and self._is_in_article():
            return category or "content"
        if parent_region == "form" and category == "content":
            return category  # Some sites wrap the whole page in one form.
        if parent_region in ("", "content") and not (
            category == "content" and tag in _INLINE_TAGS
        ):
            return category or parent_region
        return parent_region

    def _is_in_article(self) -> bool:
        return bool(self._open_tags["article"] or self._open_tags["main"])

    def _pop(self) -> _Element:
        element = self._stack[-1]
        is_block = element.tag not in _INLINE_TAGS
        ends_region = element.within != self._stack[-2].within
        if is_block or ends_region:
            self._end_block()
        block_range = range(element.first_block, len(self.blocks))
        has_title = is_block and self._last_title in block_range
        if element.is_container or (
            has_title and element.tag not in ("h1", "body", "html")
        ):
            self.containers.append(
                Container(element.tag, block_range, element.is_container)
            )
        is_wrapper_candidate = (
            element.within in ("furniture", "form")
            and element.tag not in _BOILERPLATE_TAGS
        )
        if is_wrapper_candidate and has_title:
            self.around_titles[element.block_number] = block_range
        self._open_tags[element.tag] -= 1
        return self._stack.pop()

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            element = self._stack[-1]
            is_boilerplate = element.within not in ("", "content")
            link_density = self._linked / len(text)
            self._last_title = (
                len(self.blocks) if element.block_tag == "h1" else self._last_title
            )
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    element.block_tag,
                    element.parent_number,
                    is_boilerplate,
                )
            )
        self._texts, self._linked = [], 0
