"""Parse a web page into blocks of visible text and assign each a zone based on its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags grouped by their role in page layout.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_FORM_CONTROL_TAGS = frozenset("button datalist select textarea".split())
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())

# Tags, roles and class or id keywords that commonly identify articles, headers and boilerplate.
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
_HEADER_NAMES = frozenset("header masthead".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion footer form gdpr menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)-\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Zone(Enum):
    """Page region of a block, inferred from the markup. ``FURNITURE`` is boilerplate such as menus and ads."""

    ARTICLE = auto()
    ARTICLE_HEADER = auto()
    FURNITURE = auto()
    BESIDE_ARTICLE = auto()
    UNMARKED = auto()


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    parent: "Element | None"
    names: frozenset[str] = frozenset()
    is_hidden: bool = False
    is_link: bool = False
    # The nearest block-level ancestor and the nearest paragraph container. Either may be this element itself.
    box: "Element | None" = None
    container: "Element | None" = None
    prose: int = 0
    holds_title: bool = False
    holds_main: bool = False
    zone: Zone = Zone.UNMARKED


@dataclass(slots=True)
class Block:
    text: str
    link_share: float
    element: Element

    @property
    def prose(self) -> int:
        """The number of characters outside links."""
        return round(len(self.text) * (1 - self.link_share))

    @property
    def container(self) -> Element:
        """The element that contains this block and its sibling paragraphs."""
        return (self.element.parent or self.element).container


def parse_blocks(html: str) -> list[Block]:
    """Return blocks in document order, with entities decoded and whitespace collapsed. Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    _assign_zones(parser.elements, parser.blocks)
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.top = Element("", None)
        self.top.box = self.top.container = self.top
        self.elements = [self.top]
        self.blocks = []
        self.open = Counter()
        self.parts, self.linked = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if (
            tag not in _INLINE_TAGS
            and tag not in _INVISIBLE_TAGS
            and tag not in _FORM_CONTROL_TAGS
            and self.top.box.tag == "p"
        ):
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (self.top.tag, self.top.box.tag):
            self.handle_endtag(tag)

        parent = self.top
        attributes = {name: value or "" for name, value in attrs}
        element = Element(tag, parent, _extract_element_names(tag, attributes))
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        hidden = (
            tag in _INVISIBLE_TAGS
            or tag in _FORM_CONTROL_TAGS
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
        )
        element.is_hidden = (
            parent.is_hidden
            or hidden
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        element.box = (
            parent.box if tag in _INLINE_TAGS and not element.is_hidden else element
        )
        element.container = (
            parent.container
            if tag in _INLINE_TAGS or tag in _PARAGRAPH_TAGS
            else element
        )
        if element.box is element and not element.is_hidden:
            self.end_block()
        self.elements.append(element)
        self.open[tag] += 1
        self.top = element

    def handle_endtag(self, tag: str) -> None:
        while self.open[tag]:
            element = self.top
            if element.box is element and not element.is_hidden:
                self.end_block()
            self.open[element.tag] -= 1
            self.top = element.parent
            if element.tag == tag:
                return
        if tag in ("br", "p"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self.top.is_hidden:
            self.parts.append(data)
            if self.top.is_link:
                self.linked.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the standard parser raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if words := "".join(self.parts).split():
            link_density = sum(map(len, "".join(self.linked).split())) / sum(
                map(len, words)
            )
            self.blocks.append(Block(" ".join(words), link_density, self.top.box))
        self.parts, self.linked = [], []


def _extract_element_names(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Extract keywords from the tag and attributes. Page-level and inline elements are skipped: they set no zone."""
    if tag in ("html", "body") or tag in _INLINE_TAGS:
        return frozenset()
    raw_names = " ".join(
        [
            tag,
            *(attributes.get(name, "") for name in ("class", "id", "role", "itemprop")),
        ]
    )
    return frozenset(
        map(
            str.lower,
            _NAME_PART_PATTERN.findall(_DESCRIPTIVE_CLASS_PATTERN.sub("", raw_names)),
        )
    )


def _assign_zones(elements: list[Element], blocks: list[Block]) -> None:
    """Assign zones and propagate them down the tree. ``elements`` must list parents before their children."""
    for block in blocks:
        block.element.prose += block.prose
    for element in reversed(elements[1:]):
        element.parent.prose += element.prose
        element.parent.holds_title |= element.holds_title or element.tag == "h1"
        element.parent.holds_main |= element.holds_main or element.tag == "main"

    for element in elements[1:]:
        parent_zone = element.parent.zone
        # Layouts are often named after their sidebar, and some sites wrap the whole page in a form.
        wraps_page = element.holds_main or (
            element.holds_title and 2 * element.prose > elements[0].prose
        )
        if parent_zone is Zone.FURNITURE or (
            element.names & _BOILERPLATE_NAMES and not wraps_page
        ):
            element.zone = Zone.FURNITURE
        elif element.names & _HEADER_NAMES and (
            element.tag == "header" or not wraps_page
        ):
            element.zone = (
                Zone.FURNITURE if parent_zone is Zone.UNMARKED else Zone.ARTICLE_HEADER
            )
        else:
            element.zone = (
                Zone.ARTICLE
                if parent_zone is Zone.UNMARKED and element.names & _ARTICLE_NAMES
                else parent_zone
            )

    chars_by_zone = Counter()
    for block in blocks:
        chars_by_zone[block.element.zone] += block.prose
    if (
        chars_by_zone[Zone.ARTICLE]
        and 3 * chars_by_zone[Zone.ARTICLE] >= chars_by_zone[Zone.UNMARKED]
    ):
        for element in elements:
            if element.zone is Zone.UNMARKED:
                element.zone = Zone.BESIDE_ARTICLE
