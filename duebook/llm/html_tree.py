"""Parse HTML into block elements and visible text blocks, annotated with boilerplate hints.

The parser tolerates malformed HTML, which is common, and runs in linear time on any input.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Confidence that an element is boilerplate, from lowest to highest: no evidence; one word of a
# name that may mean something else; a tag or name also used by page wrappers; an explicit name;
# an explicit tag or role. A "name" is a class, id, role, itemprop or custom element tag.
CLEAR, MENTIONED, AMBIGUOUS, NAMED, DECLARED = range(5)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|noframes|noembed|template|iframe)(?=[\s>])
        (?![^<>]*+(?<=["'\s]/)>).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
# A trailing slash in an unquoted value, as in "href=/news/", does not make a tag self-closing.
_SELF_CLOSING_PATTERN = re.compile(r"""(?<![^"'\s])/\Z""")
_HREF_ONLY_PATTERN = re.compile(r'\s+href="[^"#][^"]*"')
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INPUT_TYPE_PATTERN = re.compile(r"""type\s*=\s*["']?(\w+)""", re.IGNORECASE)
# No code point has this many digits, and Python refuses to parse integers with thousands of digits.
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")
# Sites reuse a few start tags, so their hints are cached. Longer tags are skipped to bound memory.
_MAX_CACHED_CHARS = 256

# HTML tag groups: void elements, block-level elements, and elements that never contain the article.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
ROOT_TAGS = {"", "html", "body"}
# Open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}
_BOILERPLATE_TAGS = set(
    """aside audio button canvas datalist dialog footer header menu nav object search select svg
    video""".split()
)
_HINT_TAGS = _BOILERPLATE_TAGS | {"a", "article", "form", "label", "main"}
# ARIA roles of UI controls. These words are ignored when used as a class or id.
_CONTROL_ROLES = set("alertdialog menubar search tablist toolbar tooltip".split())
_INPUT_FIELD_TYPES = set("email password search text textarea".split())
# Boilerplate keywords in classes, ids and roles: ads and comments (whose text is inherently
# unique), layout sections, and words that could also be the topic of an article.
_AD_AND_COMMENT_WORDS = set(
    """ad ads adsbygoogle advert adverts advertisement comment comments disqus promo
    sponsored""".split()
)
_PAGE_SECTION_WORDS = set(
    """breadcrumb breadcrumbs contentinfo footer header masthead nav navbar newsletter pager
    pagination popup sidebar widget""".split()
)
_AMBIGUOUS_WORDS = set(
    """advertising alert banner complementary consent cookie cookies dialog menu modal navigation
    notice related replies respond share sharing social sponsor subscribe""".split()
)
_BOILERPLATE_WORDS = _AD_AND_COMMENT_WORDS | _PAGE_SECTION_WORDS | _AMBIGUOUS_WORDS
# These do not trigger removal on their own; they identify a comment section after the article.
_COMMENT_THREAD_WORDS = set("comment comments discussion replies".split())
# A name with one of these words (e.g. "has-sidebar") refers to boilerplate without marking it.
_QUALIFIERS = set("has with without no tag category".split())
_ARTICLE_NAMES = set(
    "article articlebody article-body article-content entry-content post-body post-content".split()
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element spanning ``Page.texts[first:end]``, with its input types in ``fields``.

    ``claim`` is the confidence that it is boilerplate. ``thread`` is the confidence that it is a
    comment thread, which is higher when its first name matches than when a later one does.
    """

    tag: str
    parent: Element | None
    number: int = 0
    path: int = 0
    first: int = 0
    end: int = 0
    claim: int = CLEAR
    thread: int = CLEAR
    is_header: bool = False
    is_main: bool = False
    is_article: bool = False
    fields: frozenset[str] = frozenset()

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


class TextBlock(NamedTuple):
    """A block of text with normalized whitespace.

    ``is_mentioned`` is true if all of the text is inside inline elements with a boilerplate hint.
    """

    text: str
    element: Element
    is_link: bool
    is_mentioned: bool


@dataclass
class Page:
    """A page's elements and text blocks, in document order.

    ``joints[i]`` is the number of elements that stay open from the previous text block to block i.
    """

    elements: list[Element] = field(default_factory=lambda: [Element("", None)])
    texts: list[TextBlock] = field(default_factory=list)
    joints: list[int] = field(default_factory=lambda: [0])


@dataclass(slots=True)
class _OpenElement:
    tag: str
    block: Element
    is_link: bool
    is_mentioned: bool
    is_silent: bool
    attributes: str = ""


class _ElementHints(NamedTuple):
    """An element's names, with their boilerplate confidence and matched keywords."""

    names: tuple[str, ...]
    claim: int
    words: frozenset[str]
    thread: int
    is_hidden: bool


def parse_page(html: str) -> Page:
    """Parse an HTML page, skipping scripts, styles, comments and hidden elements."""
    parser, offset = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        start, end = match.span()
        if start > offset:
            parser.add_text(html[offset:start])
        offset = end
        skipped_tag, is_end_tag, tag, attributes = match.groups()
        if is_end_tag and tag.lower() != "br":
            parser.end(tag.lower())
        elif tag:
            parser.begin(tag.lower(), attributes)
        elif skipped_tag:
            parser.add_field(skipped_tag.lower())
    parser.add_text(html[offset:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._page = Page()
        self._stack = [_OpenElement("", self._page.elements[0], False, False, False)]
        self._open: dict[str, int] = defaultdict(int)
        self._parts: list[str] = []
        self._link_chars = self._unmentioned_chars = 0

    def add_text(self, text: str) -> None:
        parent = self._stack[-1]
        if not parent.is_silent:
            if "&" in text:
                text = unescape(
                    _OVERLONG_REFERENCE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._parts.append(text)
            n_chars = len(text.strip())
            self._link_chars += n_chars * parent.is_link
            self._unmentioned_chars += n_chars * (not parent.is_mentioned)

    def add_field(self, field_type: str) -> None:
        if field_type in _INPUT_FIELD_TYPES:
            self._stack[-1].block.fields |= {field_type}

    def begin(self, tag: str, attributes: str) -> None:
        if _is_block(tag):
            if self._parts or self._open["p"]:
                self.end("p")
            for unclosed_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self._stack[-1].block.tag == unclosed_tag:
                    self.end(unclosed_tag)
        elif tag == "br":
            self.add_text(" ")
        elif tag == "input":
            type_match = _INPUT_TYPE_PATTERN.search(attributes)
            self.add_field(type_match[1].lower() if type_match else "text")
        if tag not in _VOID_TAGS and not (
            attributes and _SELF_CLOSING_PATTERN.search(attributes[-2:])
        ):
            self._stack.append(self._opened(tag, attributes))
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        if self._parts and _is_block(tag):
            self._end_text()
        n_open = self._open[tag]
        while n_open and self._open[tag] == n_open:
            self._close()
        if len(self._stack) < self._page.joints[-1]:
            self._page.joints[-1] = len(self._stack)

    def finish(self) -> Page:
        self._end_text()
        while len(self._stack) > 1:
            self._close()
        self._page.elements[0].end = len(self._page.texts)
        return self._page

    def _opened(self, tag: str, attributes: str) -> _OpenElement:
        parent = self._stack[-1]
        if tag == "a" and _HREF_ONLY_PATTERN.fullmatch(attributes):
            return _OpenElement(
                tag, parent.block, True, parent.is_mentioned, parent.is_silent
            )
        if not attributes and tag not in _HINT_TAGS and "-" not in tag:
            block = self._new_element(tag) if tag in _BLOCK_TAGS else parent.block
            return _OpenElement(
                tag, block, parent.is_link, parent.is_mentioned, parent.is_silent
            )

        is_cacheable = len(tag) + len(attributes) <= _MAX_CACHED_CHARS
        hints = (
            _get_cached_hints(tag, attributes)
            if is_cacheable
            else _extract_hints(tag, _values(attributes))
        )
        names, confidence, keywords, thread_confidence, is_hidden = hints
        # Names on root tags describe the whole page; those in code are for syntax highlighting.
        if tag in ROOT_TAGS or parent.block.tag == "pre" or "code" in (tag, parent.tag):
            confidence, keywords = CLEAR, set()
        is_attribution = tag == "footer" and parent.block.tag in (
            "blockquote",
            "figure",
        )
        if tag in _BOILERPLATE_TAGS and not is_attribution:
            confidence, keywords = DECLARED, keywords | {tag}
        is_link = parent.is_link or (
            tag == "a" and _is_outgoing_link(attributes, parent.block)
        )
        # Keep the text of a fully hidden page, since a script is expected to reveal it.
        is_suppressed = parent.is_silent or (is_hidden and tag not in ROOT_TAGS)
        if not _is_block(tag):
            is_boilerplate = confidence == DECLARED or (
                confidence == NAMED and bool(keywords & _AD_AND_COMMENT_WORDS)
            )
            has_hint = parent.is_mentioned or confidence > CLEAR or tag == "label"
            return _OpenElement(
                tag, parent.block, is_link, has_hint, is_suppressed or is_boilerplate
            )

        element = self._new_element(tag)
        element.claim = max(confidence, AMBIGUOUS) if tag == "form" else confidence
        element.thread = thread_confidence
        element.is_header = keywords == {"header"}
        element.is_main = tag == "main" or ("main" in names and confidence <= MENTIONED)
        element.is_article = tag == "article" or not _ARTICLE_NAMES.isdisjoint(names)
        return _OpenElement(
            tag, element, is_link, parent.is_mentioned, is_suppressed, attributes
        )

    def _new_element(self, tag: str) -> Element:
        parent, page = self._stack[-1].block, self._page
        path_hash = zlib.crc32(tag.encode(), parent.path)
        page.elements.append(
            Element(tag, parent, len(page.elements), path_hash, len(page.texts))
        )
        return page.elements[-1]

    def _close(self) -> None:
        tag = self._stack[-1].tag
        element = self._stack[-1].block
        if tag == element.tag:
            self._end_text()
            element.end = len(self._page.texts)
            if element.fields:
                element.parent.fields |= element.fields
            elif tag == "section" and MENTIONED < element.claim < DECLARED:
                self._reread_as_chapter(element, _values(self._stack[-1].attributes))
        self._open[self._stack.pop().tag] -= 1

    def _reread_as_chapter(self, section: Element, attrs: dict[str, str]) -> None:
        """Rescore a section whose id repeats its heading, if a paragraph follows that heading.

        Such an id is a link anchor, so it is only weak evidence of boilerplate.
        """
        if section.end - section.first < 2:
            return
        heading, body = self._page.texts[section.first : section.first + 2]
        id_words = _words(attrs.pop("id", ""))
        is_content_section = (
            heading.element.tag in HEADING_TAGS and body.element.tag == "p"
        )
        if is_content_section and not body.is_link and id_words - _AD_AND_COMMENT_WORDS:
            if id_words == _words(heading.text):
                section.claim = max(_extract_hints(section.tag, attrs).claim, MENTIONED)

    def _end_text(self) -> None:
        if self._parts:
            if text := _normalize_whitespace("".join(self._parts)):
                is_link = 3 * self._link_chars > 2 * len(text)
                element = self._stack[-1].block
                self._page.texts.append(
                    TextBlock(text, element, is_link, not self._unmentioned_chars)
                )
                self._page.joints.append(len(self._stack))
            self._parts, self._link_chars, self._unmentioned_chars = [], 0, 0


def _normalize_whitespace(text: str) -> str:
    """Strip the text and collapse each run of whitespace to a single space.

    The space is the only printable whitespace character, so most texts can skip the split.
    """
    text = text.strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


@lru_cache(maxsize=4096)
def _get_cached_hints(tag: str, attributes: str) -> _ElementHints:
    return _extract_hints(tag, _values(attributes))


@lru_cache(maxsize=1024)
def _is_block(tag: str) -> bool:
    """Return whether a tag is block-level. Custom tags are inline unless they name boilerplate."""
    return tag in _BLOCK_TAGS or (
        "-" in tag and _score_boilerplate_name(_words(tag), is_first=True) > MENTIONED
    )


def _words(name: str) -> set[str]:
    """Split a name into lowercase words, or return an empty set if it contains a qualifier."""
    words = set(map(str.lower, _NAME_WORD_PATTERN.findall(name)))
    return set() if words & _QUALIFIERS else words


def _values(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }


def _is_outgoing_link(attributes: str, block: Element) -> bool:
    """Return whether an anchor is a link, excluding link targets and heading permalinks."""
    attrs = _values(attributes)
    if "href" not in attrs:
        return "name" not in attrs and "id" not in attrs
    return not (block.tag in HEADING_TAGS and attrs["href"].startswith("#"))


def _extract_hints(tag: str, attrs: dict[str, str]) -> _ElementHints:
    """Extract hints from an element's attributes. A custom element's tag also counts as a name."""
    if tag in HEADING_TAGS:
        # Ignore a heading's id, which just repeats its text, as in "related-work".
        attrs.pop("id", None)
    attrs["tag"] = tag if "-" in tag else ""
    names, keywords = [], set()
    confidence = DECLARED if attrs.get("role", "").lower() in _CONTROL_ROLES else CLEAR
    thread_confidence = (
        NAMED if attrs.get("itemtype", "").endswith("/Comment") else CLEAR
    )
    for key in ("tag", "class", "id", "role", "itemprop"):
        for index, name in enumerate(attrs.get(key, "").split()):
            names.append(name.lower())
            words = _words(name)
            if words & _BOILERPLATE_WORDS:
                keywords |= words & _BOILERPLATE_WORDS
                confidence = max(
                    confidence,
                    (
                        DECLARED
                        if key == "role"
                        else _score_boilerplate_name(words, index == 0)
                    ),
                )
            if words & _COMMENT_THREAD_WORDS:
                thread_confidence = max(
                    thread_confidence, MENTIONED if index else NAMED
                )
    style = attrs.get("style", "").lower().replace(" ", "")
    label_words = set(attrs.get("aria-label", "").lower().split())
    is_soft_hidden = attrs.get("aria-hidden") == "true" or "visibility:hidden" in style
    if tag in _BLOCK_TAGS and (
        is_soft_hidden or (label_words and label_words <= _BOILERPLATE_WORDS)
    ):
        confidence = max(confidence, AMBIGUOUS)
    is_hidden = "hidden" in attrs or "display:none" in style
    return _ElementHints(
        tuple(names), confidence, frozenset(keywords), thread_confidence, is_hidden
    )


def _score_boilerplate_name(words: set[str], is_first: bool) -> int:
    """Return the boilerplate confidence for the words of one name.

    A short first name identifies the element ("ad-slot"), while later names are only modifiers.
    """
    if not words & _BOILERPLATE_WORDS:
        return CLEAR
    if words <= _BOILERPLATE_WORDS:
        return NAMED
    if not is_first or len(words) > 2 or words & _AMBIGUOUS_WORDS:
        return MENTIONED
    return NAMED if words & _AD_AND_COMMENT_WORDS else AMBIGUOUS
