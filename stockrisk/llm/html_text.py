"""Main content extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line is scored by its characters per tag, excluding link text and text marked up as boilerplate
(menus, adverts, comments and so on). The ratios are smoothed with a Gaussian kernel, and a threshold
classifies each line as dense or sparse.

Smoothing blurs region boundaries, which could drop a short first paragraph or include the footer. To
avoid this, the content region is aligned to the container whose dense lines have the highest total
weight. Other containers inside the region keep only their dense lines. If a headline precedes the
region, the region is extended to the other parts of the article under that headline.
"""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockrisk.llm.arrays import lengths_to_offsets
from stockrisk.llm.documents import map_texts, text_or_empty
from stockrisk.llm.html_lines import HEADINGS, Element, Line, read_lines

# Weight multiplier for text in <article> or <main>, applied again for text in a headline's container.
_PROMINENCE_WEIGHT = 5.0

# Lines above this link density are treated as navigation, except for paragraphs and headings.
_MAX_LINK_DENSITY = 0.7

# Minimum number of navigation lines that form a menu. A headline above a menu is the site title.
_MENU_LINES = 3

_ROOT_TAGS = ("", "html", "body")

# Containers of the same article must share an ancestor within this many levels.
_MAX_ANCESTOR_DEPTH = 3

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? |user )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|\d+ responses?|leave a (?:comment|reply)",
    re.IGNORECASE,
)


def extract_main_text(
    pages: DataFrame, smoothing: float = 1.5, threshold: float = 1.0
) -> DataFrame:
    """Replace the ``html`` column with the ``text`` extracted by :func:`main_text`, without a shuffle.

    Returns one row per input row. Null HTML and pages with no content produce an empty string.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")

    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, smoothing, threshold) for html in html_batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text", map_texts(text_or_empty("html"), extract, "string")
    ).drop("html")


def main_text(html: str, smoothing: float = 1.5, threshold: float = 1.0) -> str:
    """Extract a page's article text, one block per line, with entities decoded and whitespace collapsed.

    ``smoothing`` is the kernel's standard deviation, in lines. A line is dense if its smoothed ratio is
    at least ``threshold`` times the standard deviation of the page's smoothed ratios.
    """
    lines, elements = read_lines(html)
    char_counts = np.array(
        [len(line.text) - line.n_link_chars for line in lines], dtype=float
    )
    is_boilerplate, is_header = _find_boilerplate_and_header_lines(
        elements, char_counts
    )
    is_boilerplate |= _find_comment_lines(lines)
    char_counts[is_boilerplate | is_header] = 0
    if not char_counts.any():
        return ""
    weights = char_counts * _compute_line_weights(lines, elements, char_counts)
    ratios = weights / np.maximum([line.n_tags for line in lines], 1)
    smoothed = gaussian_smooth(ratios, smoothing)
    is_dense = smoothed >= min(threshold * smoothed.std(), smoothed[ratios > 0].max())

    main_container = _find_densest_container(lines, weights * is_dense)
    content = _find_content_elements(main_container, elements)
    in_main_flow = np.array(
        [not _is_in_other_container(line, main_container) for line in lines]
    )
    if content[0].tag != "article":
        # Without an enclosing <article>, lines in other containers must also be dense before smoothing.
        is_dense &= ratios >= np.average(ratios, weights=weights * in_main_flow) / 2
    in_region = _build_line_mask(content, len(lines)) & (in_main_flow | is_dense)
    in_region |= _find_remaining_article_lines(
        content[0], lines, ~is_boilerplate, is_dense
    )

    is_heading = np.array([line.element.tag in HEADINGS for line in lines])
    is_navigation = np.array(
        [_is_navigation(line, in_text) for line, in_text in zip(lines, in_main_flow)]
    )
    keep_mask = (
        in_region & ~is_boilerplate & (is_heading | ~(is_header | is_navigation))
    )
    keep_mask &= ~_find_orphan_headings(
        lines, keep_mask & is_heading, keep_mask & ~is_heading
    )
    return "\n".join(lines[index].text for index in np.flatnonzero(keep_mask))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Compute a Gaussian-weighted moving average, renormalising the kernel at the array boundaries."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def _build_line_mask(elements: list[Element], n_lines: int) -> np.ndarray:
    """Return a boolean mask of the lines inside any of the elements."""
    mask = np.zeros(n_lines, dtype=bool)
    for element in elements:
        mask[element.start : element.stop] = True
    return mask


def _find_boilerplate_and_header_lines(
    elements: list[Element], char_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the boilerplate lines and of the header lines that may contain the article title."""
    flagged = [element for element in elements if element.role not in ("", "main")]
    wrappers = _find_article_wrappers(flagged, elements, char_counts)
    boilerplate, headers = [], []
    for element in (element for element in flagged if element not in wrappers):
        is_nested = element.parent.tag not in _ROOT_TAGS
        (headers if element.role == "header" and is_nested else boilerplate).append(
            element
        )
    return _build_line_mask(boilerplate, len(char_counts)), _build_line_mask(
        headers, len(char_counts)
    )


def _find_article_wrappers(
    flagged: list[Element], elements: list[Element], char_counts: np.ndarray
) -> set[Element]:
    """Find elements flagged as boilerplate that actually wrap the whole article.

    These false positives come from forms, layout classes and unclosed tags.
    """
    is_headline = _build_line_mask(
        [element for element in elements if element.tag == "h1"], len(char_counts)
    )
    in_article = _build_line_mask(
        [element for element in elements if element.tag == "article"], len(char_counts)
    )
    in_main = _build_line_mask(
        [element for element in elements if element.role == "main"], len(char_counts)
    )
    depth = np.zeros(len(char_counts), dtype=int)
    for element in flagged:
        depth[element.start : element.stop] += 1
    n_unflagged_chars = char_counts[depth == 0].sum()
    half_total_chars = char_counts.sum() / 2
    has_content_markup_elsewhere = (is_headline | in_article | in_main)[
        depth == 0
    ].any()

    def wraps_article(element: Element) -> bool:
        span = slice(element.start, element.stop)
        if (is_headline[span] | in_main[span]).any() and char_counts[
            span
        ].sum() > half_total_chars:
            return True
        if (
            has_content_markup_elsewhere
            or element.role == "comments"
            or element.tag not in ("div", "form", "article")
        ):
            return False
        if (is_headline[span] & in_article[span] | in_main[span]).any():
            return True
        # Without content markup, require nested boilerplate and far more text than the rest of the page.
        is_nested = depth[span] > depth[span].min()
        return is_nested.any() and char_counts[span][~is_nested].sum() > max(
            half_total_chars, _PROMINENCE_WEIGHT * n_unflagged_chars
        )

    return {
        element
        for element in flagged
        if element.tag != "header" and wraps_article(element)
    }


def _find_comment_lines(lines: list[Line]) -> np.ndarray:
    """Return a mask of the lines from a heading such as "12 comments" to the end of its container."""
    is_comment = np.zeros(len(lines), dtype=bool)
    for index, line in enumerate(lines):
        if line.element.tag in HEADINGS - {"h1"} and _COMMENTS_HEADING.fullmatch(
            line.text
        ):
            is_comment[index : line.element.container.stop] = True
    return is_comment


def _compute_line_weights(
    lines: list[Line], elements: list[Element], char_counts: np.ndarray
) -> np.ndarray:
    """Compute each line's weight. If the markup identifies a single article, lines outside it get zero."""
    headlines = [
        line
        for line, n_chars in zip(lines, char_counts)
        if n_chars and line.element.tag == "h1"
    ]
    articles = [element for element in elements if element.tag == "article"]
    main_elements = [element for element in elements if element.role == "main"]
    in_headline_container = _build_line_mask(
        [_get_container(line) for line in headlines], len(lines)
    )
    weights = _PROMINENCE_WEIGHT ** (
        _build_line_mask(articles + main_elements, len(lines)).astype(int)
        + in_headline_container
    )
    for candidates in (main_elements, articles):
        non_empty = [
            element
            for element in candidates
            if char_counts[element.start : element.stop].any()
        ]
        if len(non_empty) == 1 and all(
            _contains_line(non_empty[0], line.element.start) for line in headlines
        ):
            return weights * _build_line_mask(non_empty, len(lines))
    return weights


def _contains_line(element: Element, line_number: int) -> bool:
    return element.start <= line_number < element.stop


def _get_container(line: Line) -> Element:
    """Return a line's layout container. A single-line <div> counts as a paragraph unless its parent is <body>."""
    element = line.element
    if (
        element.tag == "div"
        and element.stop - element.start == 1
        and element.parent.tag != "body"
    ):
        element = element.parent
    return element.container


def _find_densest_container(lines: list[Line], weights: np.ndarray) -> Element:
    scores = Counter()
    for index in np.flatnonzero(weights):
        scores[_get_container(lines[index])] += weights[index]
    return max(scores, key=scores.get)


def _find_content_elements(
    main_container: Element, elements: list[Element]
) -> list[Element]:
    """Return the enclosing <article>, or else ``main_container`` with its title and matching siblings."""
    ancestor = main_container
    while ancestor is not None:
        if ancestor.tag == "article":
            return [ancestor]
        ancestor = ancestor.parent
    siblings = [other for other in elements if other.parent is main_container.parent]
    titles = [
        other
        for other in siblings
        if other.tag in HEADINGS and other.stop == main_container.start
    ]
    sections = [
        other
        for other in siblings
        if _has_same_tag_and_classes(other, main_container)
        and (main_container.classes or main_container.tag == "section")
    ]
    return [main_container, *titles, *sections]


def _find_remaining_article_lines(
    section: Element, lines: list[Line], is_eligible: np.ndarray, is_dense: np.ndarray
) -> np.ndarray:
    """For a ``section`` with no headline, return a mask of the headline above it and the rest of its article.

    This covers the paragraphs of their common ancestor, and the containers within that ancestor that are
    dense or have the same structure as ``section``.
    """
    mask = np.zeros(len(lines), dtype=bool)
    headline_index = _find_headline_above(section, lines, is_eligible)
    if headline_index is None:
        return mask
    mask[headline_index] = True
    common_ancestor = next(
        ancestor
        for ancestor in _get_self_and_ancestors(section)
        if _contains_line(ancestor, headline_index)
    )
    if common_ancestor.tag in _ROOT_TAGS or section.tag == "article":
        return mask
    containers = {
        index: _get_container(lines[index])
        for index in range(headline_index + 1, common_ancestor.stop)
        if is_eligible[index]
    }
    dense_siblings = {
        container
        for index, container in containers.items()
        if is_dense[index] and container.parent is section.parent
    }
    can_match_structure = section.classes or section.stop - section.start == 1
    for index, container in containers.items():
        is_direct_paragraph = (
            container is common_ancestor and lines[index].element.tag != "div"
        )
        has_same_structure = can_match_structure and all(
            map(
                _has_same_tag_and_classes,
                _get_self_and_ancestors(container),
                _get_self_and_ancestors(section),
            )
        )
        mask[index] = (
            is_direct_paragraph or has_same_structure or container in dense_siblings
        )
    return mask


def _find_headline_above(
    section: Element, lines: list[Line], is_eligible: np.ndarray
) -> int | None:
    """Return the line index of the headline that belongs to ``section`` but precedes it, if any."""
    headlines = [
        index
        for index in range(section.stop)
        if is_eligible[index] and lines[index].element.tag == "h1"
    ]
    if not headlines or _contains_line(section, headline_index := headlines[-1]):
        return None
    n_navigation_lines = sum(
        _is_navigation(line, in_text=False)
        for line in lines[headline_index : section.start]
    )
    if lines[headline_index].n_link_chars or n_navigation_lines >= _MENU_LINES:
        return None
    if (
        lines[section.start].element.tag in HEADINGS
        and lines[headline_index].element.parent is not section.parent
    ):
        return None
    return (
        headline_index
        if any(
            _contains_line(ancestor, headline_index)
            for ancestor in _get_self_and_ancestors(section)
        )
        else None
    )


def _get_self_and_ancestors(element: Element) -> list[Element]:
    """Return the element and up to ``_MAX_ANCESTOR_DEPTH`` ancestors, nearest first."""
    chain = [element]
    while len(chain) <= _MAX_ANCESTOR_DEPTH and chain[-1].parent is not None:
        chain.append(chain[-1].parent)
    return chain


def _find_orphan_headings(
    lines: list[Line], is_heading: np.ndarray, is_body: np.ndarray
) -> np.ndarray:
    """Return a mask of the headings whose containers retain no body text, such as link lists.

    Only containers after the start of the body text are considered.
    """
    is_orphan = np.zeros(len(lines), dtype=bool)
    n_body_before = lengths_to_offsets(is_body)
    for index in np.flatnonzero(is_heading):
        container = lines[index].element.container
        has_content_below = not is_heading[index : container.stop].all()
        is_orphan[index] = (
            has_content_below
            and 0 < n_body_before[container.start] == n_body_before[container.stop]
        )
    return is_orphan


def _has_same_tag_and_classes(one: Element, other: Element) -> bool:
    return (one.tag, one.classes) == (other.tag, other.classes)


def _is_in_other_container(line: Line, main_container: Element) -> bool:
    """Check whether a line is paragraph text in a <div> that differs from ``main_container`` in tag or classes.

    Headings, lists and similar blocks never match.
    """
    container = _get_container(line)
    return (
        container.tag == "div"
        and not _has_same_tag_and_classes(container, main_container)
        and line.element.tag in ("p", "div")
    )


def _is_navigation(line: Line, in_text: bool) -> bool:
    """Check whether a line is mostly links and is not a paragraph of the main text."""
    mostly_links = line.n_link_chars > _MAX_LINK_DENSITY * len(line.text)
    return mostly_links and not (in_text and line.element.tag == "p")
