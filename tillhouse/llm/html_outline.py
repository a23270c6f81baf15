"""Parse a web page into text blocks and a tree of hashed elements, and extract its main content."""

import re
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import xxhash


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tag categories.
_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _parse_name_set(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption"
)
_BLOCK_TAGS = _PROSE_TAGS | _parse_name_set(
    "address article aside center details dialog div fieldset footer form header hgroup main menu "
    "nav section summary"
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _parse_name_set(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video"
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags and class/id/role keywords that explicitly mark an element as boilerplate.
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer form header menu nav")
_BOILERPLATE_KEYWORDS = _parse_name_set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe"
)
_MENU_LINK_DENSITY = 0.8
# Minimum text size, relative to the largest container, for an earlier one to be chosen as the article.
_CONTENT_RATIO_AFTER_TITLE = 0.15
_CONTENT_RATIO_WITHOUT_TITLE = 0.6

# Match modifiers such as "has-comments" as one token, since they do not identify the element itself.
_NAME_TOKEN_PATTERN = re.compile(
    r"\b(?:has|with|without|no)[-_]\S*|[A-Z]?[a-z]+|[A-Z]+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKED_SECTION_PATTERN = re.compile(r"<!\[")
_TRUNCATED_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")


@dataclass(eq=False)
class Element:
    """A block-level element spanning the page's blocks in the range ``[first, stop)``.

    ``digest`` hashes the tags and text of its subtree. Attributes are excluded because a site's menu
    attributes vary between pages. ``holder`` is the enclosing container if the element is a
    paragraph, and the element itself otherwise.
    """

    tag: str
    names: str
    parent: "Element | None"
    first: int
    stop: int = 0
    digest: int = 0
    is_furniture: bool = False
    in_article: bool = False
    has_title: bool = False
    holder: "Element | None" = None
    n_breaks: int = 0
    parts: list[str] = field(default_factory=list)


@dataclass
class Block:
    """The text between two block-level tags, with whitespace collapsed."""

    text: str
    n_links: int
    link_chars: int
    element: Element

    def is_menu(self) -> bool:
        """Return whether link density is high, excluding headings and paragraphs with a single link."""
        is_single_link_prose = (
            self.element.tag in ("p", *_HEADING_TAGS) and self.n_links == 1
        )
        return (
            self.link_chars >= _MENU_LINK_DENSITY * len(self.text)
            and not is_single_link_prose
        )

    def is_headline(self) -> bool:
        """Return whether the block is an ``h1`` heading."""
        return self.element.tag == "h1"

    def is_body(self) -> bool:
        """Return whether the block is body text rather than a heading."""
        return self.element.tag not in _HEADING_TAGS

    def style(self) -> tuple:
        """Return a tag and class signature that distinguishes article paragraphs from inset boxes."""
        element = self.element
        container = self.element.holder
        wrapper = (
            ()
            if element.tag in _PROSE_TAGS or element is container
            else (element.tag, element.names)
        )
        return container.tag, container.names, *wrapper


class Outline:
    """A page's ``elements`` and ``blocks`` in document order. Tolerates any malformed HTML."""

    def __init__(self, html: str):
        parser = _OutlineParser()
        # Browsers treat "<![" as the start of a comment, but some HTMLParser versions raise on it.
        parser.feed(_MARKED_SECTION_PATTERN.sub("<! [", html))
        parser.close()
        self.elements = parser.elements
        self.blocks = parser.blocks
        for element in self.elements:
            element.holder = (
                element.parent.holder if self._is_paragraph(element) else element
            )
        size_totals = _ElementTotals(len(block.text) for block in self.blocks)
        page_size = size_totals.of(self.elements[0])
        # Exempt whole-page wrappers, which may be a <form> or have a class like "sidebar-layout".
        self._declared = self._within(
            elem
            for elem in self.elements
            if elem.is_furniture
            and not (elem.has_title and 2 * size_totals.of(elem) > page_size)
        )

    def subtrees(self) -> list[int]:
        """Return the distinct digests of the elements that contain text."""
        return list(
            {elem.digest for elem in self.elements[1:] if elem.first < elem.stop}
        )

    def content_digest(self) -> int:
        """Return a hash that matches for duplicate pages, ignoring explicitly marked boilerplate."""
        texts = (
            block.text
            for block, is_boilerplate in zip(self.blocks, self._declared)
            if not is_boilerplate
        )
        return _digest(texts)

    def article(
        self, recurring_digests: Collection[int], site_wide_digests: Collection[int]
    ) -> str:
        """Extract the page's main text, given the subtree digests that recur on its site.

        Recurring subtrees, marked boilerplate and link menus are removed, and the article is located
        from the remaining text. Since articles quote and reprint each other, an article paragraph is
        removed only if it is in ``site_wide_digests``, and a recurring headline indicates a reprint.
        """
        recurring_mask = self._within(
            elem for elem in self.elements if elem.digest in recurring_digests
        )
        template_mask = self._within(
            elem for elem in self.elements if elem.digest in site_wide_digests
        )
        sizes = [
            0 if is_template or is_boilerplate or block.is_menu() else len(block.text)
            for block, is_template, is_boilerplate in zip(
                self.blocks, template_mask, self._declared
            )
        ]
        unique_sizes = [
            0 if is_recurring else size
            for size, is_recurring in zip(sizes, recurring_mask)
        ]
        headline_indices = [
            i for i, size in enumerate(sizes) if size and self.blocks[i].is_headline()
        ]
        is_reprint = not any(
            unique_sizes[i] for i in headline_indices or range(len(unique_sizes))
        )
        weights = sizes if is_reprint else unique_sizes
        if not any(weights):
            return ""

        article_elements = self._marked_article(
            weights, sizes
        ) or self._first_body_of_text(weights)
        article_mask = self._within(article_elements)
        candidate_indices = [
            i for i, size in enumerate(sizes) if size and article_mask[i]
        ]
        body_indices = [
            i for i in candidate_indices if weights[i] and self.blocks[i].is_body()
        ]
        size_by_style: Counter[tuple] = Counter()
        for i in body_indices or candidate_indices:
            size_by_style[self.blocks[i].style()] += sizes[i]
        [(dominant_style, _)] = size_by_style.most_common(1)
        candidates = ((self.blocks[i], unique_sizes[i] > 0) for i in candidate_indices)
        return " ".join(
            block.text
            for block, is_unique in candidates
            if is_unique or block.style() == dominant_style or block.is_headline()
        )

    def _is_paragraph(self, element: Element) -> bool:
        """Return whether the element is a paragraph. Layout cells and divs must hold a single line."""
        if element.tag in _PROSE_TAGS and element.tag != "td":
            return True
        if element.parent is None or element.stop != element.first + 1:
            return False
        return self.blocks[element.first].element is element and element.n_breaks == 0

    def _within(self, elements: Iterable[Element]) -> list[bool]:
        depth_deltas = [0] * (len(self.blocks) + 1)
        for element in elements:
            depth_deltas[element.first] += 1
            depth_deltas[element.stop] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]

    def _marked_article(self, weights: list[int], sizes: list[int]) -> list[Element]:
        """Find the best ``article`` or ``main`` element, unless it is only a teaser."""
        weight_totals = _ElementTotals(weights)
        size_totals = _ElementTotals(sizes)
        for tag in ("article", "main"):
            candidates = [
                elem
                for elem in self.elements
                if elem.tag == tag and size_totals.of(elem)
            ]
            best = max(
                candidates,
                key=lambda elem: (elem.has_title, weight_totals.of(elem)),
                default=None,
            )
            if best and (
                best.has_title
                or 5 * size_totals.of(best) >= weight_totals.of(self.elements[0])
            ):
                return [best]
        return []

    def _first_body_of_text(self, weights: list[int]) -> list[Element]:
        """Return the article's title, its main container and any sibling containers that continue it.

        User comments can be longer than the article, so the first sufficiently large container
        after the title is preferred over the largest one.
        """
        weighted_blocks = [
            (block, size) for block, size in zip(self.blocks, weights) if size
        ]
        titles = [block.element for block, _ in weighted_blocks if block.is_headline()][
            :1
        ]
        start = titles[0].stop if titles else 0
        body_blocks = [
            (block, size)
            for block, size in weighted_blocks
            if block.is_body() and block.element.stop > start
        ]
        container_sizes: Counter[Element] = Counter()
        for block, size in body_blocks or weighted_blocks:
            container_sizes[block.element.holder] += size
        min_size = max(container_sizes.values()) * (
            _CONTENT_RATIO_AFTER_TITLE if titles else _CONTENT_RATIO_WITHOUT_TITLE
        )
        primary = next(
            container for container, size in container_sizes.items() if size >= min_size
        )

        def is_continuation(other: Element) -> bool:
            is_matching_sibling = (other.parent, other.tag, other.names) == (
                primary.parent,
                primary.tag,
                primary.names,
            )
            return is_matching_sibling and (
                primary.tag == "section" or primary.names != ""
            )

        return [*titles, primary, *filter(is_continuation, container_sizes)]


class _ElementTotals:
    """Prefix sums for totaling per-block values over an element."""

    def __init__(self, block_values: Iterable[int]):
        self._before = [0, *accumulate(block_values)]

    def of(self, element: Element) -> int:
        return self._before[element.stop] - self._before[element.first]


def _digest(parts: Iterable[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(parts).encode()) - 2**63


class _OutlineParser(HTMLParser):
    """Collects elements and blocks, approximating browser rules for closing open elements."""

    def __init__(self):
        super().__init__()
        self.elements = [Element("", "", None, 0)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open: list[tuple[str, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._hiding = 0
        self._pieces: list[str] = []
        self._n_links = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.handle_data(" ")
                self._current.n_breaks += 1
            return
        self._n_links += tag == "a"
        attributes = {name: value or "" for name, value in attrs}
        names = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        boilerplate_keywords = {
            word.lower() for word in _NAME_TOKEN_PATTERN.findall(names)
        } & _BOILERPLATE_KEYWORDS
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        hides_text = tag in _IGNORED_TAGS or bool(is_hidden)
        if tag in _BLOCK_TAGS:
            self._begin(tag, attributes, boilerplate_keywords)
        elif (
            boilerplate_keywords
            and tag in ("span", "ins")
            and not self._open_tags["pre"]
        ):
            hides_text = True
        self._open.append((tag, hides_text))
        self._open_tags[tag] += 1
        self._hiding += hides_text

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
        if not self._open_tags[tag]:
            return
        # The end tag of a misnested inline element does not close block elements opened inside it.
        while (
            tag in _BLOCK_TAGS
            or tag in _IGNORED_TAGS
            or self._open[-1][0] not in _BLOCK_TAGS
        ):
            if self._end_innermost() == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._pieces.append(data)
            # Count separators between links as link text.
            if self._n_links and (
                self._open_tags["a"] or not any(map(str.isalnum, data))
            ):
                self._link_chars += len(" ".join(data.split())) + 1

    def close(self) -> None:
        if not _TRUNCATED_MARKUP_PATTERN.match(self.rawdata):
            super().close()
        while self._open:
            self._end_innermost()
        self._end_element()

    def _begin(
        self, tag: str, attributes: dict[str, str], boilerplate_keywords: set[str]
    ) -> None:
        while (
            self._current.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            and not self._is_embedded()
        ):
            self._end_innermost()
        self._flush()
        boilerplate_markers = boilerplate_keywords | ({tag} & _BOILERPLATE_TAGS)
        if attributes.get("role") in ("article", "main"):
            tag = attributes["role"]
        element = Element(
            tag, attributes.get("class", ""), self._current, len(self.blocks)
        )
        element.in_article = tag in ("article", "main") or self._current.in_article
        element.has_title = tag in ("h1", "main")
        # A header inside an article contains the headline, so it is not boilerplate.
        element.is_furniture = bool(
            boilerplate_markers - {"header"}
            if element.in_article
            else boilerplate_markers
        )
        self.elements.append(element)
        self._current = element

    def _is_embedded(self) -> bool:
        return bool(self._hiding) and any(self._open_tags[tag] for tag in _IGNORED_TAGS)

    def _end_innermost(self) -> str:
        tag, hides_text = self._open.pop()
        self._open_tags[tag] -= 1
        self._hiding -= hides_text
        if tag in _BLOCK_TAGS:
            self._end_element()
        return tag

    def _end_element(self) -> None:
        self._flush()
        element = self._current
        element.stop, element.digest = len(self.blocks), _digest(
            [element.tag, *element.parts]
        )
        if element.parent:
            self._current = element.parent
            self._current.parts.append(f"<{element.digest}>")
            self._current.has_title |= element.has_title

    def _flush(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._n_links, self._link_chars, self._current)
            )
            self._current.parts.append(text)
        self._pieces, self._n_links, self._link_chars = [], 0, 0
