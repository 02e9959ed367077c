"""Parse HTML into a tree of block elements with text blocks as leaves, tolerating malformed markup."""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# Tags grouped by layout role. Any other block element defaults to the "div" role.
ROLES = (
    "div",
    "#text",
    "html body",
    "article",
    "main",
    "section",
    "nav menu",
    "header",
    "footer",
    "aside",
    "form fieldset dialog",
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tfoot tr",
    "td th",
    "blockquote pre figure figcaption caption",
)
# Keywords in tag names and class, id and role attributes, grouped by content type. The first indicates main content.
ATTRIBUTE_CUES = (
    "article content entry main post story prose",
    "nav navbar navigation menu menubar breadcrumb pagination pager tag link toolbar",
    "header masthead topbar logo brand",
    "footer foot copyright legal colophon contentinfo",
    "aside sidebar side widget rail complementary related recommended popular trending teaser share sharing social",
    "ad advert advertisement advertising adsbygoogle sponsor sponsored promo promotion banner",
    "cookie consent gdpr notice alert popup modal dialog overlay disclaimer announcement",
    "form search login signup subscribe subscription newsletter label",
    "comment commentlist reply replies respond response discussion disqus feedback",
)

_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark math nobr picture q rp rt ruby
    s samp small span strike strong sub sup time tt u var""".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Every block element closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_TAG_TO_ROLE = {tag: role for role, tags in enumerate(ROLES) for tag in tags.split()}
_WORD_TO_CUE = {
    word: 1 << cue for cue, words in enumerate(ATTRIBUTE_CUES) for word in words.split()
}
TEXT, HEADLINE, PARAGRAPH = _TAG_TO_ROLE["#text"], _TAG_TO_ROLE["h1"], _TAG_TO_ROLE["p"]

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:(?<=--)>|\Z)
           | (script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Node(NamedTuple):
    """A DOM node. ``parent`` indexes the page's node list; the root is its own parent. ``cues`` is a bitmask."""

    parent: int
    role: int
    cues: int
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    """An unclosed element. ``node`` and ``block_depth`` locate the nearest block element, which may be this one."""

    tag: str
    node: int
    block_depth: int
    inline_cues: int
    in_link: bool
    in_control: bool
    hidden: bool


@lru_cache(maxsize=1024)
def _parse_attributes(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's cue bitmask and whether its content is hidden."""
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    cues = 0
    for word in map(str.lower, _NAME_PART_PATTERN.findall(f"{tag} {names}")):
        cues |= _WORD_TO_CUE.get(word) or _WORD_TO_CUE.get(word.removesuffix("s"), 0)
    return cues, tag in _NON_TEXT_TAGS or "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(0, _TAG_TO_ROLE["html"], 0)]
        self._open = [_OpenElement("", 0, 0, 0, False, False, False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars, self._cues = 0, -1

    def text(self, raw: str) -> None:
        parent, is_blank = self._open[-1], raw.isspace()
        if parent.hidden or is_blank and not self._pieces:
            return
        fragment = (
            html.unescape(
                _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw)
            )
            if "&" in raw
            else raw
        )
        self._pieces.append(fragment)
        self._link_chars += len(fragment) * parent.in_link
        if not is_blank:
            self._cues &= parent.inline_cues

    def start(self, tag: str, attributes: str) -> None:
        cues, hidden = _parse_attributes(tag, attributes)
        parent = self._open[-1]
        in_control = parent.in_control or tag in _NON_TEXT_TAGS
        if in_control or tag in _INLINE_TAGS:
            block_position = (parent.node, parent.block_depth)
            cues = cues | parent.inline_cues
        else:
            self.end_block()
            while self._open[parent.block_depth].tag in _IMPLIED_END_TAGS.get(
                tag, ("p", "head")
            ):
                self.end(self._open[parent.block_depth].tag)
                parent = self._open[-1]
            self.nodes.append(Node(parent.node, _TAG_TO_ROLE.get(tag, 0), cues))
            block_position = (len(self.nodes) - 1, len(self._open))
            cues = 0
        self._open.append(
            _OpenElement(
                tag,
                *block_position,
                cues,
                parent.in_link or tag == "a",
                in_control,
                parent.hidden or hidden,
            )
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        """Close the element and its open descendants. Unmatched end tags are ignored."""
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if self._pieces and self._open[-1].block_depth == len(self._open) - 1:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def end_block(self) -> None:
        """Flush buffered text to a leaf node, which inherits the inline cues that apply to all of the text."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.nodes.append(
                    Node(
                        self._open[-1].node,
                        TEXT,
                        self._cues,
                        text,
                        min(self._link_chars, len(text)),
                    )
                )
            self._pieces, self._link_chars, self._cues = [], 0, -1


def parse(page: str) -> list[Node]:
    """Parse a page into nodes in document order.

    Text in scripts, styles, comments, controls and hidden elements is dropped.
    """
    builder = _TreeBuilder()
    offset = int(page.startswith("\N{BYTE ORDER MARK}"))
    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > offset:
            builder.text(page[offset : markup.start()])
        offset, (_, is_end_tag, tag, attributes) = markup.end(), markup.groups("")
        tag = tag.lower()
        if tag in _BREAK_TAGS:
            builder.end_block()
        elif is_end_tag:
            builder.end(tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and not (tag in _NON_TEXT_TAGS and attributes.endswith("/"))
        ):
            builder.start(tag, attributes)
    if offset < len(page):
        builder.text(page[offset:])
    builder.end_block()
    return builder.nodes
