"""Split an HTML page into text blocks annotated with features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction: block-level, void, ignored or boilerplate.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose end tag may be omitted before a sibling with the same tag.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# ARIA roles and class/id keywords that sites use to mark boilerplate and main content.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element and the features used to classify its text.

    ``prose`` counts its non-link characters. ``holds_content_mark`` is set if it is or contains an ``h1`` or main
    element. ``block_depth`` is the ``depth`` of the nearest enclosing block element, which may be the element itself.
    """

    tag: str
    parent: "Element | None"
    depth: int = 1
    block_depth: int = 1
    is_furniture: bool = False
    is_unread: bool = False
    in_article: bool = False
    in_main: bool = False
    in_named_content: bool = False
    in_heading: bool = False
    holds_content_mark: bool = False
    prose: int = 0


@dataclass
class Block:
    """A text block. ``shared_depth`` is the depth of the lowest common ancestor of this block and the previous one."""

    text: str
    link_chars: int
    element: Element
    shared_depth: int

    @property
    def link_density(self) -> float:
        return self.link_chars / len(self.text)


def split_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    _propagate_boilerplate(parser.elements)
    return parser.blocks


def _propagate_boilerplate(elements: list[Element]) -> None:
    """Propagate the boilerplate flag to descendants. Layout wrappers, such as a form around the article, are exempt."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.prose += element.prose
        element.parent.holds_content_mark |= element.holds_content_mark
    for element in descendants:
        is_wrapper = element.holds_content_mark and 2 * element.prose > root.prose
        element.is_furniture = element.parent.is_furniture or (
            element.is_furniture and not is_wrapper
        )


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    role = attributes.get("role")
    is_article = tag == "article" or role == "article"
    is_main = tag == "main" or role == "main"
    attr_names = () if tag in ("html", "body") else ("class", "id")
    words = {
        word.lower()
        for name in attr_names
        for word in _NAME_WORDS.findall(attributes.get(name) or "")
    }
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_WORDS)
        # A header inside an article is kept because it contains the title. A nested article is treated as a comment.
        or (is_article if parent.in_article else tag == "header" or "header" in words)
    )
    is_hidden = "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style") or "")
    )
    return Element(
        tag,
        parent,
        depth=parent.depth + 1,
        block_depth=parent.depth + 1 if tag in _BLOCK_TAGS else parent.block_depth,
        is_furniture=is_boilerplate,
        is_unread=parent.is_unread or tag in _IGNORED_TAGS or is_hidden,
        in_article=parent.in_article
        or is_article
        or attributes.get("itemprop") == "articleBody",
        in_main=parent.in_main or is_main,
        in_named_content=parent.in_named_content
        or not words.isdisjoint(_CONTENT_WORDS),
        in_heading=parent.in_heading or tag in _HEADING_TAGS,
        holds_content_mark=is_main or tag == "h1",
    )


class _BlockParser(HTMLParser):
    """Tracks the stack of open elements like a browser, tolerating missing and unmatched end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", None)]
        self.blocks: list[Block] = []
        self._open = self.elements.copy()
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._owner: Element | None = None
        self._link_chars = self._least_depth = self._shared_depth = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        innermost_tag = self._open[-1].tag
        if (innermost_tag == "p" and tag in _BLOCK_TAGS) or (
            innermost_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
        ):
            self.handle_endtag(innermost_tag)
        element = _build_element(tag, dict(attrs), self._open[-1])
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
        self._least_depth = min(self._least_depth, len(self._open))

    def handle_data(self, data: str) -> None:
        if self._open[-1].is_unread:
            return
        self._pieces.append(data)
        if data.strip():
            if self._owner is None:
                self._owner, self._shared_depth = self._open[-1], self._least_depth
            self._least_depth, self._after_break = len(self._open), False
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would fail on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._owner is not None:
            text = " ".join("".join(self._pieces).split())
            self._owner.prose += len(text) - self._link_chars
            self.blocks.append(
                Block(text, self._link_chars, self._owner, self._shared_depth)
            )
        self._pieces, self._owner, self._link_chars = [], None, 0
