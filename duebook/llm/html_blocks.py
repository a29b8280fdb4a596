"""Parse a page into text blocks and assign each a zone based on the structure of the whole page.

Tags, roles and exact class or ID names mark an element as boilerplate (``FURNITURE``), unless it
wraps the main content. A keyword inside a longer name ("share-price", "content sidebar-left") only
flags the element as ambiguous, which is resolved later using repetition across the host. There is
no minimum article length; length only decides when structure cannot tell an article from a teaser.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Set
from itertools import accumulate
from typing import NamedTuple

from duebook.llm.html_tree import (
    AMBIGUOUS,
    CLEAR,
    DECLARED,
    HEADING_TAGS,
    MENTIONED,
    NAMED,
    ROOT_TAGS,
    Element,
    Page,
    parse_page,
)

# Zones assigned from the markup, ordered from least to most likely to be main content.
FURNITURE, UNDECLARED, MAIN, ARTICLE = range(4)

# Shorter text cannot be reliably classified as unique or repeated. It is treated as a label unless
# it ends with a full stop.
MIN_RUN_WORDS = 6

_SENTENCE_TERMINATORS = (".", "。", "।")
_LIST_TAGS = ("li", "ol", "section", "ul")
_COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ )?(?:comments|replies|(?<=1 )comment)( \(\d+\))?:?", re.I
)


class Block(NamedTuple):
    """Whitespace-normalized text with a hash of its DOM path and its zone.

    ``kinship`` is the number of ancestors shared with the page's headline, if there is one.
    ``doubt`` is a group ID shared by blocks under the same possible boilerplate element, or 0 for
    unambiguous blocks.
    """

    text: str
    path: int
    zone: int
    kinship: int
    doubt: int


class _TextContext(NamedTuple):
    """Classification that a text inherits from its element and ancestors.

    ``zone`` applies unless the text is boilerplate, ``claim`` is the strength of the boilerplate
    signal, and ``doubt`` is the ambiguous group ID.
    """

    zone: int
    claim: int
    doubt: int


def is_prose(text: str) -> bool:
    """Return whether the text looks like prose rather than a label, name or date."""
    return text.count(" ") + 1 >= MIN_RUN_WORDS or text.endswith(_SENTENCE_TERMINATORS)


def parse_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, skipping scripts, styles, comments and hidden elements."""
    page = parse_page(html)
    contexts = _compute_text_contexts(page)
    headline = _find_headline(page, contexts)
    ancestor_counts = _count_shared_ancestors(page, headline)
    if wrappers := _find_layout_wrappers(page, contexts, headline):
        contexts = _compute_text_contexts(page, wrappers)
    main, excluded = _classify_articles(page, contexts, headline, ancestor_counts)
    for find_threads in (
        _find_comment_threads,
        _find_threads_by_heading,
        _find_threads_by_name,
    ):
        excluded |= find_threads(page, contexts, headline)
    if excluded or (main and any(element.claim for element in main.lineage())):
        contexts = _compute_text_contexts(
            page, wrappers | set(main.lineage() if main else ()), excluded
        )
    blocks = [
        Block(
            text.text,
            text.element.path,
            FURNITURE if signal > MENTIONED else zone,
            n_shared,
            group_id,
        )
        for text, (zone, signal, group_id), n_shared in zip(
            page.texts, contexts, ancestor_counts, strict=True
        )
    ]
    return (
        blocks
        if headline is None
        else _attach_headline_and_lead(blocks, headline, page)
    )


def _compute_text_contexts(
    page: Page,
    wrappers: Set[Element] = frozenset(),
    excluded: Set[Element] = frozenset(),
) -> list[_TextContext]:
    """Compute the context of each text.

    Boilerplate signals on ``wrappers`` are ignored, and ``excluded`` elements are not treated as
    the article.
    """
    element_contexts = [_TextContext(UNDECLARED, CLEAR, 0)]
    headers = _find_story_headers(page)
    for element in page.elements[1:]:
        zone, signal, group_id = element_contexts[element.parent.number]
        own_signal = CLEAR if element in wrappers else element.claim
        if element.tag == "main":
            own_signal = signal = group_id = CLEAR
        elif element.is_header and (zone >= MAIN or element in headers):
            # A negative group ID marks an article header, which may contain both lead and byline.
            own_signal = min(own_signal, MENTIONED)
            group_id = group_id or -element.number
        if element in excluded:
            own_signal = (
                own_signal
                if element.is_article and element.tag != "article"
                else DECLARED
            )
        elif element.is_article or element.is_main:
            zone = ARTICLE if element.is_article else max(zone, MAIN)
        element_contexts.append(
            _TextContext(
                zone,
                max(signal, own_signal),
                group_id or (element.number if own_signal else 0),
            )
        )

    contexts, seen_heading = [], False
    for n, text in enumerate(page.texts, len(element_contexts)):
        zone, signal, group_id = element_contexts[text.element.number]
        if (
            group_id < 0
            and signal <= MENTIONED
            and text.element.tag in HEADING_TAGS | {"th"}
        ):
            signal = group_id = CLEAR
        elif group_id < 0 and not is_prose(text.text):
            signal = DECLARED
        elif text.is_link and (zone < ARTICLE or group_id):
            # The headline may link to its own page; later linked headings point to other articles.
            if seen_heading or group_id or text.element not in headers:
                signal = DECLARED
        elif text.is_mentioned:
            signal = max(signal, MENTIONED)
            group_id = group_id or n
        contexts.append(_TextContext(zone, signal, abs(group_id)))
        seen_heading = seen_heading or (not signal and text.element.tag in HEADING_TAGS)
    return contexts


def _find_story_headers(page: Page) -> set[Element]:
    """Find article headers and headings, skipping site headers that precede an article or h1."""
    last_start = max(
        (e.first for e in page.elements if e.is_article or e.tag == "h1"), default=0
    )
    candidates = (e for e in page.elements if e.is_header or e.tag in HEADING_TAGS)
    return {e for e in candidates if e.end > last_start and _is_story_header(page, e)}


def _is_story_header(page: Page, element: Element) -> bool:
    """Return whether an element starts with a heading and shares a container with the next paragraph."""
    container = element.parent
    if container.tag in ROOT_TAGS or not element.first < element.end < container.end:
        return False
    heading = page.texts[element.first]
    paragraph = page.texts[element.end]
    shares_container = paragraph.element.parent is container or container.tag in (
        "main",
        "section",
    )
    is_paragraph = paragraph.element.tag == "p" and is_prose(paragraph.text)
    return heading.element.tag in ("h1", "h2") and shares_container and is_paragraph


def _find_headline(page: Page, places: list[_TextContext]) -> int | None:
    """Return the index of the first unflagged h1, or else the last h1 before the longest candidate text."""
    candidates = [n for n, context in enumerate(places) if context.claim < DECLARED]
    headings = [n for n in candidates if page.texts[n].element.tag == "h1"]
    if not headings:
        return None
    longest = max(candidates, key=lambda n: len(page.texts[n].text))
    unflagged = (n for n in headings if places[n].claim == CLEAR)
    return next(
        unflagged, max((n for n in headings if n < longest), default=headings[0])
    )


def _count_shared_ancestors(page: Page, headline: int | None) -> list[int]:
    if headline is None:
        return [0] * len(page.texts)
    before = list(accumulate(page.joints[headline:0:-1], min))[::-1]
    after = list(accumulate(page.joints[headline + 1 : -1], min))
    return [*before, max(before + after, default=0), *after]


def _get_body_texts(
    page: Page, places: list[_TextContext], max_signal: int
) -> list[int]:
    """Return the indices of non-heading texts with a boilerplate signal of at most ``max_signal``."""
    pairs = enumerate(zip(page.texts, places, strict=True))
    return [
        n
        for n, (text, context) in pairs
        if context.claim <= max_signal and text.element.tag not in HEADING_TAGS
    ]


def _find_layout_wrappers(
    page: Page, places: list[_TextContext], headline: int | None
) -> set[Element]:
    """Find elements flagged as boilerplate that wrap the main content, such as a page-wide form.

    A wrapper contains the headline, the first paragraph and more text than all unflagged prose.
    An ambiguous element also qualifies if it contains the page's only prose or only article. A
    single paragraph next to input fields is treated as form help text if it has no headline or
    the fields include a password.
    """
    prose = [
        n
        for n in _get_body_texts(page, places, DECLARED - 1)
        if is_prose(page.texts[n].text)
    ]
    unflagged_chars = sum(
        len(page.texts[n].text) for n in prose if places[n].claim == CLEAR
    )
    char_offsets = list(accumulate((len(text.text) for text in page.texts), initial=0))
    wrappers = set()
    if headline is not None and (
        first_paragraph := next((n for n in prose if n > headline), None)
    ):
        ancestors = [
            e for e in page.texts[headline].element.lineage() if first_paragraph < e.end
        ]
        if "password" in ancestors[0].fields and len(prose) == 1:
            return set()
        for element in ancestors:
            has_more_text = (
                char_offsets[element.end] - char_offsets[element.first]
                > unflagged_chars
            )
            if has_more_text or (element.tag == "form" and not element.fields):
                wrappers.add(element)
        # A declared article with no heading of its own uses the header immediately before it.
        if first_paragraph == headline + 1 and places[first_paragraph] == (
            ARTICLE,
            CLEAR,
            0,
        ):
            wrappers.update(
                e for e in page.texts[headline].element.lineage() if e.is_header
            )

    article_texts = [
        n for n in _get_body_texts(page, places, AMBIGUOUS) if places[n].zone == ARTICLE
    ]
    candidates = article_texts or [n for n in prose if places[n].claim <= AMBIGUOUS]
    if (
        candidates
        and not any(e.claim for e in wrappers)
        and all(places[n].claim for n in candidates)
    ):
        best_candidate = max(
            candidates, key=lambda n: (-places[n].claim, len(page.texts[n].text))
        )
        paragraph = page.texts[best_candidate].element
        if (
            article_texts
            or len(candidates) > 1
            or not (paragraph.parent or paragraph).fields
        ):
            wrappers.update(paragraph.lineage())
    return {element for element in wrappers if CLEAR < element.claim < DECLARED}


def _classify_articles(
    page: Page,
    places: list[_TextContext],
    headline: int | None,
    ancestor_counts: list[int],
) -> tuple[Element | None, set[Element]]:
    """Return the main article element, if any, and the teaser and comment elements to exclude."""
    body = _get_body_texts(page, places, MENTIONED)
    nearest_article: list[Element | None] = [None]
    for element in page.elements[1:]:
        parent_article = nearest_article[element.parent.number]
        starts_article = element.tag == "article" or (
            element.is_article and not parent_article
        )
        nearest_article.append(element if starts_article else parent_article)
    texts_by_article: dict[Element | None, list[int]] = {}
    for n in body:
        texts_by_article.setdefault(
            nearest_article[page.texts[n].element.number], []
        ).append(n)
    non_article_texts = texts_by_article.pop(None, [])
    headline_article = (
        None
        if headline is None
        else nearest_article[page.texts[headline].element.number]
    )
    if not texts_by_article:
        return headline_article, set()
    if (
        headline_article
        and headline_article not in texts_by_article
        and any(
            headline_article.first <= e.first < headline_article.end
            for e in texts_by_article
        )
    ):
        # An article with no body text of its own consists of its nested articles.
        return headline_article, {
            e
            for e in texts_by_article
            if not headline_article.first <= e.first < headline_article.end
        }

    def count_chars(indices: list[int]) -> int:
        return sum(len(page.texts[n].text) for n in indices)

    def is_teaser(element: Element) -> bool:
        first_text = page.texts[element.first]
        is_subheading = first_text.element.tag in HEADING_TAGS - {"h1", "h2"}
        return (first_text.is_link or is_subheading) and len(
            texts_by_article[element]
        ) <= 1 + first_text.is_link

    def rank_candidate(element: Element) -> tuple:
        precedes_headline = headline is not None and element.first < headline
        return (
            precedes_headline,
            is_teaser(element),
            places[texts_by_article[element][-1]].claim,
            element.number,
        )

    main = (
        headline_article
        if headline_article in texts_by_article
        else min(texts_by_article, key=rank_candidate)
    )
    if headline_article and is_teaser(main):
        main = headline_article
    lead = [
        n
        for n in non_article_texts
        if headline is not None and n > headline and not places[n].claim
    ]
    if (
        main is not headline_article
        and lead
        and (lead[0] < main.first or main.first < headline)
    ):
        near_headline = [
            n for n in lead if ancestor_counts[n] >= ancestor_counts[lead[0]]
        ]
        n_siblings = sum(
            e.tag == "article" and e.parent is main.parent for e in texts_by_article
        )
        # Detect a single-entry list by its own heading or its distance from the headline.
        has_heading = lead[0] < main.parent.first < main.first
        is_separate = (
            len(texts_by_article[main]) == 1
            and ancestor_counts[main.first] < ancestor_counts[lead[0]]
        )
        is_list = main.parent.tag in _LIST_TAGS and (has_heading or is_separate)
        is_list_entry = n_siblings > (0 if is_list else 1)
        has_prose = any(is_prose(page.texts[n].text) for n in near_headline)
        competing_texts = [
            n for n in near_headline if n < main.first or main.first < headline
        ]
        if (has_prose and (is_teaser(main) or is_list_entry)) or count_chars(
            competing_texts
        ) > count_chars(texts_by_article[main]):
            return None, _add_enclosing_sections(
                {e for e in page.elements if e.is_article}, non_article_texts
            )
    main_lineage = set(main.lineage())
    excluded = {
        e for e in page.elements if e.tag == "article" and e not in main_lineage
    }
    return (
        main,
        _add_enclosing_sections(excluded, texts_by_article.get(main, []))
        - main_lineage,
    )


def _get_story_texts(
    page: Page, places: list[_TextContext], headline: int | None
) -> list[int]:
    """Return the indices of texts after the headline, excluding headings and boilerplate."""
    return [
        n
        for n in _get_body_texts(page, places, MENTIONED)
        if headline is None or n > headline
    ]


def _find_comment_threads(
    page: Page, places: list[_TextContext], headline: int | None
) -> set[Element]:
    """Find a comment thread after the article based on its structure.

    A ``section`` qualifies if it has a reply field or every entry starts with an author name. Any
    other element must meet both conditions, and the article must have a headline.
    """
    body = _get_story_texts(page, places, headline)
    last_element = page.texts[body[-1]].element if body else page.elements[0]
    section = next((e for e in last_element.lineage() if e.tag == "section"), None)
    section = section or next(
        (e for e in last_element.lineage() if "textarea" in e.fields), None
    )
    section_start = bisect_left(body, section.first) if section else 0
    preceding_texts = (
        page.texts[n].text
        for n in body[:section_start]
        if places[n].zone >= places[body[-1]].zone
    )
    if not any(map(is_prose, preceding_texts)):
        return set()
    entries: dict[Element, list[str]] = {}
    for text in (page.texts[n] for n in body[section_start:]):
        entry = text.element.parent if text.element.tag == "p" else text.element
        entries.setdefault(entry, []).append(text.text)
    has_authors = all(
        entry.tag in ("div", "li")
        and message
        and not is_prose(author)
        and author[-1] not in "?:"
        for entry, (author, *message) in entries.items()
    )
    has_reply_field = "textarea" in section.fields and section not in entries
    if section.tag == "section":
        return {section} if has_authors or has_reply_field else set()
    return (
        {section} if has_authors and has_reply_field and headline is not None else set()
    )


def _find_threads_by_heading(
    page: Page, places: list[_TextContext], headline: int | None
) -> set[Element]:
    """Find elements after the article, from a heading like "12 comments" to its container's end.

    A heading without a count must be the last on the page, since an article may be about comments.
    Text with the same DOM path as the article's first paragraph is treated as a continuation.
    """
    texts = page.texts
    candidates = [n for n, context in enumerate(places) if context.claim <= MENTIONED]
    headings = [n for n in candidates if texts[n].element.tag in HEADING_TAGS]
    prose = (
        n for n in _get_story_texts(page, places, headline) if is_prose(texts[n].text)
    )
    first_paragraph = next(
        (n for n in prose if headings and n > headings[0]), len(texts)
    )
    for n in headings[1:]:
        match = _COMMENT_HEADING_PATTERN.fullmatch(texts[n].text)
        if match and n > first_paragraph and (any(match.groups()) or n == headings[-1]):
            if (
                n + 1 < len(texts)
                and texts[n + 1].element.path == texts[first_paragraph].element.path
            ):
                continue
            container = next(
                (e for e in texts[n].element.lineage() if e.end > n + 1),
                texts[n].element,
            )
            return {
                e for e in page.elements if container in (e, e.parent) and e.first >= n
            }
    return set()


def _find_threads_by_name(
    page: Page, places: list[_TextContext], headline: int | None
) -> set[Element]:
    """Find containers after the article's last paragraph that are named as comments or discussion.

    A container whose heading has the same DOM path as an earlier one is the article's final section.
    A secondary name may just be a modifier on the article's own container ("body comments-open"),
    so it only counts if the element contains a list of entries.
    """
    candidates = [e for e in page.elements if e.thread and e.first < e.end]
    candidates = [
        e
        for e in candidates
        if e.tag in ("div", *_LIST_TAGS) and not (e.is_article or e.is_main)
    ]
    if not candidates:
        return set()
    # Outer elements come first, so each text is marked once.
    covered = set()
    covered_end = 0
    body = _get_story_texts(page, places, headline)
    for element in (e for e in candidates if body and e.first > body[0]):
        covered.update(range(max(element.first, covered_end), element.end))
        covered_end = max(covered_end, element.end)
    unflagged = [n for n in body if n not in covered and not places[n].claim]
    zone = max((places[n].zone for n in body), default=UNDECLARED)
    prose = [
        n for n in unflagged if places[n].zone == zone and is_prose(page.texts[n].text)
    ]
    if not prose:
        return set()
    preceding_elements = (text.element for text in page.texts[: prose[-1]])
    heading_paths = {e.path for e in preceding_elements if e.tag in HEADING_TAGS}

    def is_thread(element: Element) -> bool:
        first, last = (page.texts[n].element for n in (element.first, element.end - 1))
        is_list = (last.parent if last.tag == "p" else last) is not element
        return first.path not in heading_paths and (element.thread == NAMED or is_list)

    return {e for e in candidates if e.first > prose[-1] and is_thread(e)}


def _add_enclosing_sections(excluded: set[Element], body: list[int]) -> set[Element]:
    """Add excluded articles' parent sections that have no main content, to drop their headings too."""
    sections = {
        e.parent for e in excluded if e.tag == "article" and e.parent.tag == "section"
    }
    return excluded | {
        e for e in sections if bisect_left(body, e.first) == bisect_left(body, e.end)
    }


def _attach_headline_and_lead(
    blocks: list[Block], headline: int, page: Page
) -> list[Block]:
    """Promote the headline and lead to the following content's zone, even from outside its element."""
    zone = blocks[headline].zone
    body_start = next(
        (n for n in range(headline, len(blocks)) if blocks[n].zone > zone), None
    )
    if (
        zone == FURNITURE
        or body_start is None
        or page.texts[body_start].element.tag == "h1"
    ):
        return blocks
    lead_candidates = [
        n for n in range(headline + 1, body_start) if blocks[n].zone != FURNITURE
    ]
    # If the content has its own heading, the preceding blocks are the site name and tagline.
    if lead_candidates and page.texts[body_start].element.tag in HEADING_TAGS:
        return blocks
    blocks[headline] = blocks[headline]._replace(zone=blocks[body_start].zone)
    for n in lead_candidates:
        if is_prose(blocks[n].text):
            blocks[n] = blocks[n]._replace(
                zone=blocks[body_start].zone, doubt=len(page.elements) + n
            )
    return blocks
