"""Parse possibly malformed HTML into blocks of visible text and their containing elements."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption address".split()
)
TABLE_TAGS = set("table caption thead tbody tfoot tr td th".split())
_BOILERPLATE_TAGS = set("nav aside footer header menu dialog form".split())
_SECTION_TAGS = set(
    "html body main article section div center details summary hgroup".split()
)
_BLOCK_TAGS = (
    PROSE_TAGS
    | TABLE_TAGS
    | _BOILERPLATE_TAGS
    | _SECTION_TAGS
    | {"fieldset", "br", "hr"}
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "title script style template noscript svg canvas iframe object video audio "
    "button select textarea label legend datalist".split()
)
# Maps a start tag to the open tags it implicitly closes and the tags that bound the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# Keywords in a class, id or role attribute that indicate boilerplate or main content.
_BOILERPLATE_KEYWORDS = set(
    "nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs pagination pager "
    "header masthead footer foot contentinfo copyright legal byline "
    "sidebar side aside complementary widget related recommended share sharing social "
    "ad ads adv advert adverts advertisement advertising adsbygoogle "
    "banner promo sponsor sponsored "
    "cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login "
    "comment comments commentlist reply replies respond responses discussion disqus".split()
)
_CONTENT_KEYWORDS = set("main article content post entry story".split())
# Classes such as "has-sidebar" or "comments-open" describe an element's state, not its role.
_DESCRIPTIVE_CLASS = re.compile(
    r"\b(?:(?:has|with|no|tag|category)-\S+|comments-(?:open|closed))"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``step`` is its tag path segment: the tag plus class, id and role tokens."""

    tag: str
    step: str
    parent: "Element | None"
    is_furniture: bool = False
    is_content: bool = False
    is_unseen: bool = False
    in_link: bool = False
    # The nearest block-level ancestor, or the element itself if it is block-level.
    block: "Element | None" = None


class Block(NamedTuple):
    """A text block such as a paragraph or heading, with markup removed and whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's block-level elements (parents first) and text blocks (in document order)."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html))
    # Any buffered input is trailing text or a truncated tag or comment. Only flush text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("body", "body", None)
        root.block = root
        self.elements, self.blocks = [root], []
        # The stack of open elements, and the stack depths at which each tag is open.
        self.open, self.depths = [root], defaultdict(list)
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        if is_block and self.open[-1].block.tag == "p":
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            self._end_sibling(*_IMPLIED_END_TAGS[tag])

        parent, attributes = self.open[-1], dict(attrs)
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        segment, is_boilerplate, is_content = _classify_element(
            tag, names, bool(self.depths["article"])
        )
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "") is not None
        )
        is_ignored = (
            parent.is_unseen
            or is_hidden
            or tag in _IGNORED_TAGS
            or (is_boilerplate and not is_block)
        )
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element = Element(
            tag, segment, parent.block, is_boilerplate, is_content, is_ignored, in_link
        )
        element.block = element if is_block else parent.block
        if is_block:
            self.elements.append(element)
        self.depths[tag].append(len(self.open))
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        depth = self._innermost(tag)
        while 0 < depth < len(self.open):
            if self.open[-1].block is self.open[-1]:
                self.end_block()
            self.depths[self.open.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].is_unseen:
            self.parts.append(data)
            self.link_chars += len(data.strip()) if self.open[-1].in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![`` as a comment, as browsers do. ``HTMLParser`` raises on unknown sections."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        """Flush the buffered text, emitting a block unless it is blank."""
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(
                Block(self.open[-1].block, text, min(self.link_chars, len(text)))
            )
        self.parts, self.link_chars = [], 0

    def _end_sibling(self, sibling_tags: set[str], scope_tags: set[str]) -> None:
        nearest_tag = max(sibling_tags | scope_tags, key=self._innermost)
        if nearest_tag in sibling_tags and self.depths[nearest_tag]:
            self.handle_endtag(nearest_tag)

    def _innermost(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self.depths[tag]
        return depths[-1] if depths else 0


@lru_cache(4096)
def _classify_element(tag: str, names: str, in_article: bool) -> tuple[str, bool, bool]:
    """Return an element's tag path segment and its boilerplate and content flags."""
    raw_tokens = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", _DESCRIPTIVE_CLASS.sub("", names))
    tokens = {token.lower() for token in raw_tokens}
    # Exempt article headers, which hold the headline, and headings, whose ids derive from their text.
    markers = (
        set()
        if tag in HEADINGS
        else {tag} & _BOILERPLATE_TAGS | tokens & _BOILERPLATE_KEYWORDS
    )
    is_boilerplate = bool(
        markers - {"header"} if in_article or tokens & _CONTENT_KEYWORDS else markers
    )
    return (
        ".".join([tag, *sorted(tokens)]),
        is_boilerplate,
        bool({tag, *tokens} & _CONTENT_KEYWORDS),
    )
