"""Split a web page into lines of text using the standard library's event-based HTML parser.

A line is the text between two block boundaries, regardless of line breaks in the source. No DOM
tree is built: each element only records the range of lines it contains.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADINGS = _parse_name_set("h1 h2 h3 h4 h5 h6")

# Block-level tags, split into layout containers and text blocks.
_CONTAINERS = _parse_name_set(
    "article aside body center div footer form header html main menu nav section td"
)
_TEXT_BLOCKS = HEADINGS | _parse_name_set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li ol p pre "
    "summary table tbody tfoot th thead tr ul"
)
_BLOCKS = _CONTAINERS | _TEXT_BLOCKS
_LINE_BREAKS = _BLOCKS | _parse_name_set("br hr")
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HIDDEN_TAGS = _parse_name_set(
    "audio button canvas datalist dialog iframe noscript object script select style svg template "
    "textarea title video"
)
# Maps a start tag to the tags it implicitly closes when they are the innermost open element.
_IMPLICITLY_CLOSED_BY = {
    "li": _parse_name_set("li"),
    "dd": _parse_name_set("dd dt"),
    "dt": _parse_name_set("dd dt"),
    "td": _parse_name_set("td th"),
    "th": _parse_name_set("td th"),
    "tr": _parse_name_set("td th tr"),
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = _parse_name_set("aside footer form menu nav")
_HEADER_WORDS = _parse_name_set("header masthead")
_BOILERPLATE_WORDS = _parse_name_set(
    "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar topbar "
    "contentinfo copyright foot footer "
    "aside complementary recommended related share sharing side sidebar social widget "
    "alert banner consent cookie cookies dialog gdpr modal notice popup "
    "ad ads advert advertisement adverts promo sponsor sponsored "
    "login newsletter search signup subscribe"
)
_COMMENT_WORDS = _parse_name_set("comment comments discussion replies reply")
# Prefixes and suffixes stripped to find the keyword in names such as "topnav" or "commentlist".
_AFFIXES = re.compile(
    r"^(?:main|page|site|sub|top)|(?:area|bar|block|box|links|list|slot|unit|wrap)$"
)
# Class names like "has-sidebar", "tag-cookies" or "comments-open" describe a state or a topic.
_DESCRIPTIVE_CLASS = re.compile(
    r"\b(?:has|with|without|no|category|tag)[-_]\S+|(?<!\S)\S+[-_](?:enabled|disabled|open|closed|free)\b"
)
_WORD_IN_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the lines from ``start`` to ``stop`` (exclusive).

    ``role`` is inferred from the markup: "main", "header", "comments", "furniture" (boilerplate) or empty.
    """

    tag: str
    classes: str
    role: str
    parent: "Element | None"
    unseen: bool
    start: int
    stop: int = 0
    container: "Element | None" = None


@dataclass(slots=True)
class Line:
    """A block of text, with the number of tags since the previous line and its link character count."""

    text: str
    n_tags: int
    n_link_chars: int
    element: Element


def read_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into its visible lines and the elements containing them. Malformed markup never raises."""
    reader = _LineReader()
    reader.feed(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
    reader.close()
    return reader.lines, reader.elements


class _LineReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements: list[Element] = []
        self._innermost = Element("", "", "", None, unseen=False, start=0)
        self._innermost.container = self._innermost
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_tags = self._n_link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _LINE_BREAKS and not self._innermost.unseen:
            self._end_line()
        if (
            tag in _BLOCKS
            and self._n_open["p"]
            and self._innermost.tag not in _HIDDEN_TAGS
        ):
            self._leave("p")
        while self._innermost.tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._leave(self._innermost.tag)
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _LINE_BREAKS and not self._innermost.unseen:
            self._end_line()
        if self._n_open[tag]:
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        if not self._innermost.unseen and (self._pieces or not data.isspace()):
            self._pieces.append(data)
            if self._n_open["a"]:
                self._n_link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method rejects unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Discard unterminated markup as browsers do; the inherited method parses it in quadratic time."""
        if self.rawdata.startswith("<") and len(self.rawdata) > 1:
            self.rawdata = ""
        super().close()
        self._end_line()
        self._leave("")

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        # Per the HTML standard, a nested <article> is a comment or a related article.
        role = (
            "furniture"
            if tag == "article" and self._n_open[tag]
            else _classify_element(tag, attributes)
        )
        hides_content = (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        if tag not in _BLOCKS:
            # In the middle of a line or in a code block, a name such as "comment" is only styling.
            starts_line = not self._pieces and not self._n_open["pre"]
            hides_content = hides_content or (
                role in ("furniture", "comments") and starts_line
            )
            if not (
                hides_content
                or self._n_open[tag]
                or (tag == "a" and "href" in attributes)
            ):
                return
        parent = self._innermost
        is_hidden = parent.unseen or (
            bool(hides_content) and tag not in ("html", "body")
        )
        element = Element(
            tag,
            attributes.get("class", ""),
            role,
            parent,
            is_hidden,
            start=len(self.lines),
        )
        element.container = element if tag in _CONTAINERS else parent.container
        self._innermost = element
        self._n_open[tag] += 1

    def _leave(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        while True:
            element = self._innermost
            element.stop = len(self.lines)
            if element.stop > element.start:
                self.elements.append(element)
            self._n_open[element.tag] -= 1
            self._innermost = element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(
                    text,
                    self._n_tags,
                    min(self._n_link_chars, len(text)),
                    self._innermost,
                )
            )
            self._n_tags = 0
        self._pieces, self._n_link_chars = [], 0


def _classify_element(tag: str, attributes: dict[str, str]) -> str:
    if tag == "main" or attributes.get("role") == "main":
        return "main"
    if tag in _BOILERPLATE_TAGS:
        return "furniture"
    words = (
        _extract_attribute_words(tag, attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    if words & _COMMENT_WORDS:
        return "comments"
    if words & _BOILERPLATE_WORDS or attributes.get("aria-hidden") == "true":
        return "furniture"
    return "header" if tag == "header" or words & _HEADER_WORDS else ""


def _extract_attribute_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Extract the words in an element's class, role, id and aria-label.

    Heading ids and long labels are ignored because they only repeat the element's text.
    """
    label = attributes.get("aria-label", "")
    values = [
        attributes.get("class", ""),
        attributes.get("role", ""),
        "" if tag in HEADINGS else attributes.get("id", ""),
        "" if len(label.split()) > 2 else label,
    ]
    words = {
        word.lower()
        for word in _WORD_IN_NAME.findall(_DESCRIPTIVE_CLASS.sub("", " ".join(values)))
    }
    return words | {_AFFIXES.sub("", word) for word in words}
