"""Parse an HTML page into blocks of visible text annotated with markup metadata.

Real pages have unclosed tags and unmatched end tags, so malformed HTML is never an error. Parsing
time is linear in the page size, regardless of nesting depth.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = ("iframe", "noscript", "script", "style", "textarea", "title")
_HIDDEN_TAGS = frozenset("audio button canvas object select svg template video".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_GROUPING_TAGS = frozenset(
    "blockquote dl figure li ol p table tbody tfoot thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# The open elements that each start tag implicitly closes. Any block tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Modifier classes such as has-sidebar or tag-social describe the article, not boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. The block and character counts include all its descendants."""

    tag: str
    parent: "Element | None" = None
    names: str = ""
    cues: frozenset[str] = frozenset()
    unseen: bool = False
    in_link: bool = False
    box: "Element | None" = None
    blocks: int = 0
    chars: int = 0
    has_headline: bool = False
    is_article: bool = False
    is_main: bool = False
    content: "Element | None" = None
    section: "Element | None" = None


@dataclass(eq=False, slots=True)
class Block:
    """A text block, such as a paragraph, heading or list item, and its containing element."""

    text: str
    element: Element
    mostly_links: bool

    @property
    def in_article(self) -> bool:
        """Whether the markup declares this block to be part of an article."""
        return self.element.content is not None and self.element.content.is_article

    @property
    def is_furniture(self) -> bool:
        """Whether the markup flags this block as boilerplate, such as a menu, ad or comment."""
        cues = self.element.cues
        if self.element.content and self.element.tag in _HEADING_TAGS:
            cues -= {"header"}
        return bool(cues)


def read_blocks(page: str, start_tags: dict | None = None) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed.

    Each block's element records its `cues` (own and inherited boilerplate markers), its `content`
    (the enclosing article or main element) and its `section` (the nearest element with multiple
    blocks that is not just a list, table or quotation). Sites repeat their start tags, so share a
    `start_tags` cache across calls to parse each distinct tag only once.
    """
    parser = _BlockParser({} if start_tags is None else start_tags)
    for text, is_end, tag, attributes in _tokenize_html(page):
        if text:
            parser.add_text(text)
        if is_end:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes)
    parser.end_block()
    _propagate_properties(parser.elements)
    return parser.blocks


def layout_of(blocks: list[Block]) -> tuple[list, list]:
    """Flatten the markup metadata of a page's blocks into JSON-serializable lists."""
    indices, elements = {None: 0}, []
    for block in blocks:
        path, element = [], block.element
        while element not in indices:
            path.append(element)
            element = element.parent
        for node in reversed(path):
            indices[node] = len(indices)
            refs = indices[node.parent], indices[node.content], indices[node.section]
            flags = node.has_headline, node.is_article
            elements.append((node.tag, node.names, sorted(node.cues), *flags, *refs))
    return elements, [(indices[block.element], block.mostly_links) for block in blocks]


def restore_blocks(layout: tuple[list, list], texts: Iterator[str]) -> list[Block]:
    """Rebuild blocks from `layout_of` output, consuming one text each. Omits parser-only fields."""
    element_records, block_records = layout
    elements = [None]
    for (
        tag,
        names,
        cues,
        has_headline,
        is_article,
        parent,
        content,
        section,
    ) in element_records:
        elements.append(
            element := Element(tag, elements[parent], names, frozenset(cues))
        )
        element.has_headline, element.is_article = has_headline, is_article
        element.content, element.section = elements[content], elements[section]
    return [
        Block(next(texts), elements[index], mostly_links)
        for index, mostly_links in block_records
    ]


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments get an empty tag; scripts are skipped."""
    position = int(page.startswith("\N{BYTE ORDER MARK}"))
    while markup := _MARKUP_PATTERN.search(page, position):
        text = page[position : markup.start()]
        position = markup.end()
        slash, tag, attributes = markup.groups("")
        is_end, tag = slash == "/", tag.lower()
        if tag in _RAW_TEXT_END_PATTERNS:
            if not is_end and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
            is_end, tag = False, ""
        yield text, is_end, tag, attributes
    yield page[position:], False, "", ""


class _BlockParser:
    """Parser that tracks open elements and buffers the text of the current block."""

    def __init__(self, start_tags: dict):
        self._start_tags = start_tags
        self.current = Element("")
        self.current.box = self.current.section = self.current
        self.elements, self.blocks = [self.current], []
        self._open_tags = Counter()
        self._texts = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if not self.current.unseen:
            text = (
                html.unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("&#0;", text))
                if "&" in text
                else text
            )
            self._texts.append(text)
            self._link_chars += len(text.strip()) if self.current.in_link else 0

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := _collapse_whitespace("".join(self._texts)):
            container = self.current.box
            container.blocks += 1
            container.chars += len(text)
            container.has_headline = container.tag == "h1"
            self.blocks.append(Block(text, container, 2 * self._link_chars > len(text)))
        self._texts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                self.current.box.tag == "p"
                or self.current.box.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close(self.current.box.tag)
        elif tag == "a" and self.current.tag == "a":
            self.close(tag)
        if tag in _VOID_TAGS or attributes.endswith("/") and tag != "a":
            return
        if (start_tag := self._start_tags.get((tag, attributes))) is None:
            start_tag = self._start_tags[tag, attributes] = _parse_start_tag(
                tag, attributes
            )
        element = _create_element(tag, start_tag, self.current)
        if element.box is element:
            self.end_block()
        self.elements.append(element)
        self._open_tags[tag] += 1
        self.current = element

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            if self.current.box is self.current:
                self.end_block()
            self._open_tags[self.current.tag] -= 1
            self.current = self.current.parent


def _collapse_whitespace(text: str) -> str:
    """Trim and collapse whitespace. Most text needs no split, as only the space is printable."""
    text = text.strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _create_element(tag: str, start_tag: tuple, parent: Element) -> Element:
    names, cues, is_hidden, is_link, is_article, is_main = start_tag
    element = Element(
        tag, parent, names, cues, parent.unseen or is_hidden, parent.in_link or is_link
    )
    element.is_article, element.is_main = is_article, is_main
    # A boilerplate element starts its own block, unless it is inline within a paragraph.
    starts_block = bool(cues) and parent.box.tag not in ("p", "pre")
    element.box = element if tag in _BLOCK_TAGS or starts_block else parent.box
    return element


def _parse_start_tag(
    tag: str, attribute_text: str
) -> tuple[str, frozenset, bool, bool, bool, bool]:
    """Parse a start tag into `(names, cues, is_hidden, is_link, is_article, is_main)`."""
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    cues = _BOILERPLATE_TAGS & {tag}
    if names and tag not in ("html", "body", "main"):
        # A heading's id is a slug of its text, so it does not indicate the heading's role.
        cue_text = attributes.get("class", "") if tag in _HEADING_TAGS else names
        words = _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", cue_text))
        cues |= _BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
    is_link = tag == "a" and "href" in attributes
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    is_main = tag == "main" or attributes.get("role") == "main"
    return names, cues, is_hidden or tag in _HIDDEN_TAGS, is_link, is_article, is_main


def _propagate_properties(elements: list[Element]) -> None:
    """Aggregate counts bottom-up, then propagate cues, content and sections top-down."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.blocks += element.blocks
        element.parent.chars += element.chars
        element.parent.has_headline |= element.has_headline
    for element in descendants:
        parent = element.parent
        # A form or a "sidebar-layout" around the headline and most of the text is only a wrapper.
        is_landmark = element.tag in _BOILERPLATE_TAGS and element.tag != "form"
        if not is_landmark and element.has_headline and 2 * element.chars > root.chars:
            element.cues = frozenset()
        element.cues |= parent.cues
        in_article = parent.content is not None and parent.content.is_article
        # In HTML, a nested article represents a comment on the outer article.
        if in_article and element.tag == "article" and not element.has_headline:
            element.cues |= {"comment"}
        is_content_root = (element.is_article or element.is_main) and not in_article
        element.content = (
            element if is_content_root and not element.cues else parent.content
        )
        can_be_section = element.box is element and element.tag not in _GROUPING_TAGS
        element.section = (
            element if can_be_section and element.blocks > 1 else parent.section
        )
