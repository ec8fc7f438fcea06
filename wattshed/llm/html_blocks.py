"""Parse a web page into a flat list of text blocks, with shallow features of each block and its neighbours.

Markup is scanned once, in linear time, and need not be well formed: an unclosed element closes with
its parent, and a truncated tag, comment or script extends to the end of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from itertools import chain, dropwhile, islice, takewhile
from typing import NamedTuple

# Standard HTML tags, grouped by their effect on text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": BLOCK_TAGS}

# Tags, and keywords in the naming attributes, that identify an element as boilerplate or content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert alertdialog aside banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion disqus foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
NAMING_ATTRIBUTES = ("class", "id", "role", "aria-label")

# Container scores. Outside an article element, CORE (main container) and MARKED (content keyword) are additive.
MARKED, CORE, ARTICLE = 1, 2, 4
CORE_TAGS = frozenset("center div main td".split())

MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | (?P<raw>{"|".join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
            | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
              (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
            | [!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as has-comments and tag-social describe an element's contents or topic, not its role.
QUALIFIER = re.compile(r"(?<![\w-])(?:category|has|no|tag|with|without)[-_]\S*+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


class BlockFeatures(NamedTuple):
    """Classifier input features for one text block.

    ``container`` scores the enclosing elements, from no content signal (0) to an article element.
    ``outranked`` means other text on the page has a higher score. ``furniture`` flags boilerplate.
    ``title`` flags a non-boilerplate heading that scores higher than the previous block.
    """

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    heading: bool
    title: bool
    furniture: bool
    container: int
    outranked: bool


@dataclass(eq=False)
class Element:
    """An HTML element and the state it inherits from its ancestors.

    ``block`` is the tag of the nearest block element, and ``article`` is the nearest article element.
    """

    tag: str
    parent: Element | None = None
    block: str = ""
    unseen: bool = False
    link: bool = False
    article: Element | None = None
    container: int = 0
    furniture: bool = False
    holds_title: bool = False
    characters: int = 0

    def __post_init__(self) -> None:
        self.article = (
            self if self.tag == "article" else self.parent and self.parent.article
        )


TextRun = tuple[str, Element]


def _parse_element(tag: str, raw_attributes: str, parent: Element) -> Element:
    attributes = (
        {name.lower(): value for name, value in ATTRIBUTE.findall(raw_attributes)}
        if raw_attributes
        else {}
    )
    keywords = set()
    if attributes and tag not in ("html", "body"):
        attribute_text = " ".join(attributes.get(key, "") for key in NAMING_ATTRIBUTES)
        keywords = set(
            map(str.lower, NAME_WORD.findall(QUALIFIER.sub("", attribute_text)))
        )
    is_hidden = "hidden" in attributes or (
        "style" in attributes and bool(HIDDEN_STYLE.search(attributes["style"]))
    )
    # Exempt article headers, which contain the title, and headings, whose id often repeats their text.
    is_page_header = (
        (tag == "header" or "header" in keywords)
        and not parent.container
        and not keywords & CONTENT_WORDS
    )
    is_boilerplate = tag not in HEADINGS and (
        is_page_header or tag in BOILERPLATE_TAGS or bool(keywords & BOILERPLATE_WORDS)
    )
    is_heading_anchor = parent.block in HEADINGS and attributes.get("href", "").lstrip(
        "'\""
    ).startswith("#")
    return Element(
        tag,
        parent,
        block=tag if tag in BLOCK_TAGS else parent.block,
        unseen=parent.unseen or is_hidden or tag in NON_TEXT_TAGS,
        link=parent.link
        or (tag == "a" and "href" in attributes and not is_heading_anchor),
        container=max(
            parent.container,
            (
                ARTICLE
                if tag == "article"
                else MARKED * bool({tag, *keywords} & CONTENT_WORDS)
            ),
        ),
        furniture=is_boilerplate,
        holds_title=tag in ("h1", "main"),
    )


class _Page:
    """A parsed page: its elements in document order and its visible text runs, grouped into blocks."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("")]
        self.blocks: list[list[TextRun]] = [[]]
        self._current = self.elements[0]
        self._open = Counter()
        position = 0
        for match in MARKUP.finditer(html):
            self._text(html[position : match.start()])
            position = match.end()
            if match["tag"]:
                self._tag(
                    match["tag"].lower(), bool(match["closing"]), match["attributes"]
                )
        self._text(html[position:])
        self._settle_furniture()
        self._mark_side_articles()
        if all(
            element.container < ARTICLE or element.furniture
            for element in self.elements
        ):
            self._grade_core()

    def _text(self, text: str) -> None:
        if text and not self._current.unseen:
            # Truncate character references beyond the Unicode range: Python rejects integers with thousands of digits.
            text = (
                unescape(NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            self.blocks[-1].append((text, self._current))
            self._current.characters += len(text.strip())

    def _tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "br":
            self._text(" ")
        elif tag in BLOCK_TAGS and self.blocks[-1]:
            self.blocks.append([])
        if is_closing or tag == "a":
            self._close(tag)
        if is_closing:
            return
        while tag in IMPLICITLY_CLOSED_BY.get(self._current.block, ()):
            self._close(self._current.block)
        if tag not in VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self._current = _parse_element(tag, attributes, self._current)
            self.elements.append(self._current)
            self._open[tag] += 1

    def _close(self, tag: str) -> None:
        remaining = max(self._open[tag] - 1, 0)
        while self._open[tag] > remaining:
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _settle_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants, except into the main element or from a wrapper.

        A wrapper contains the title, and either is an article or contains most of the page's text.
        """
        root, *descendants = self.elements
        for element in reversed(descendants):
            element.parent.characters += element.characters
            element.parent.holds_title |= element.holds_title
        for element in descendants:
            is_wrapper = element.holds_title and (
                element.tag == "article" or 2 * element.characters > root.characters
            )
            inherits_boilerplate = element.parent.furniture and element.tag != "main"
            element.furniture = inherits_boilerplate or (
                element.furniture and not is_wrapper
            )

    def _characters_under_title(self) -> int:
        """Count plain-text characters from the first title to the next article boundary. Linked logos are not titles."""
        runs = [
            run
            for run in chain.from_iterable(self.blocks)
            if not run[1].furniture and not run[0].isspace()
        ]
        runs = list(
            dropwhile(
                lambda run: run[1].block != "h1"
                or (run[1].link and not run[1].container),
                runs,
            )
        )
        lead_runs = takewhile(lambda run: run[1].article is runs[0][1].article, runs)
        return sum(
            len(text.strip())
            for text, element in lead_runs
            if not element.link and element.block not in HEADINGS
        )

    def _mark_side_articles(self) -> None:
        """Flag untitled articles shorter than the text under the title as boilerplate (likely teasers or comments)."""
        untitled = [
            element
            for element in self.elements
            if element.tag == "article" and not element.holds_title
        ]
        if untitled:
            lead_chars = self._characters_under_title()
            for element in self._within(
                article for article in untitled if article.characters < lead_chars
            ):
                element.furniture = True

    def _grade_core(self) -> None:
        """On a page with no article, boost the smallest sub-container holding the title and most of the plain text."""
        root, *descendants = self.elements
        plain_chars = Counter()
        for text, element in chain.from_iterable(self.blocks):
            plain_chars[element] += (
                0 if element.link or element.furniture else len(text.strip())
            )
        for element in reversed(descendants):
            plain_chars[element.parent] += plain_chars[element]
        containers = (
            node
            for node in reversed(descendants)
            if node.tag in CORE_TAGS and node.characters < root.characters
        )
        candidates = (
            node
            for node in containers
            if node.holds_title and 2 * plain_chars[node] > plain_chars[root]
        )
        for element in self._within(islice(candidates, 1)):
            element.container = min(element.container + CORE, ARTICLE)

    def _within(self, roots: Iterable[Element]) -> set[Element]:
        """Return ``roots`` and all their descendants."""
        subtree_elements = set(roots)
        for element in self.elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements


class _Block(NamedTuple):
    text: str = ""
    words: int = 0
    link_density: float = 0.0
    heading: bool = False
    furniture: bool = False
    container: int = 0


def _block(runs: list[TextRun]) -> _Block | None:
    words = "".join(text for text, _ in runs).split()
    if not words:
        return None
    run_lengths = [
        (length, element) for text, element in runs if (length := len(text.strip()))
    ]
    return _Block(
        " ".join(words),
        len(words),
        sum(length for length, element in run_lengths if element.link)
        / sum(length for length, _ in run_lengths),
        run_lengths[0][1].block in HEADINGS,
        all(element.furniture for _, element in run_lengths),
        min(element.container for _, element in run_lengths),
    )


def extract_text_blocks(html: str | None) -> list[tuple[str, BlockFeatures]]:
    """Return ``(text, features)`` per block in page order, with character references decoded and whitespace collapsed."""
    blocks = list(filter(None, map(_block, _Page(html or "").blocks)))
    max_score = max(
        (
            block.container
            for block in blocks
            if not block.furniture and block.link_density < 0.5
        ),
        default=0,
    )
    padded = [_Block(), *blocks, _Block()]
    return [
        (
            block.text,
            BlockFeatures(
                *(
                    feature
                    for b in (block, prev_block, next_block)
                    for feature in (b.words, b.link_density)
                ),
                block.heading,
                block.heading
                and not block.furniture
                and block.container > prev_block.container,
                block.furniture,
                block.container,
                block.container < max_score,
            ),
        )
        for prev_block, block, next_block in zip(padded, blocks, padded[2:])
    ]
