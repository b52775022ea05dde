"""Parse HTML, including malformed markup, into a tree of block elements and a list of text blocks."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Elements that delimit text blocks: layout containers and text flow elements.
CONTAINERS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section td th".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FLOW = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary table tr ul".split()
)
_BLOCKS = CONTAINERS | _FLOW
# Elements whose content is never rendered as text, and the end tag pattern for each.
_NON_TEXT_TAGS = "audio button canvas iframe noscript object script select style svg template textarea title video"
_NON_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _NON_TEXT_TAGS.split()
}
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Truncate to eight digits: that already exceeds the Unicode range, and Python rejects integers with thousands of digits.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_SERIAL_NUMBER = re.compile(r"\d{3,}|(?<=[-_])\d+")


class Page(NamedTuple):
    """A parsed page: its block elements in document order, starting with the body, and its text blocks.

    Per element: `parents`, `tags` and `names` (class, id and role values with serial numbers removed). Per text
    block: `holders` (index of the directly enclosing element), `texts` and `plain_chars` (non-link character count).
    """

    parents: list[int]
    tags: list[str]
    names: list[str]
    holders: list[int]
    texts: list[str]
    plain_chars: list[int]


def _extract_element_names(attributes: str) -> str:
    """Return an element's normalized class, id and role names, or `hidden` if the element is hidden."""
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        return "hidden"
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    return " ".join(sorted(set(_SERIAL_NUMBER.sub("", names).split())))


class _PageBuilder:
    def __init__(self):
        self.page = Page([-1], ["body"], [""], [], [], [])
        self._open, self._open_tags = [0], Counter()
        self._parts = []
        self._linked = 0
        self._hidden = []
        self._in_link = self._after_break = False

    def text(self, raw_text: str) -> None:
        self._after_break &= raw_text.isspace()
        if not self._hidden:
            self._parts.append(
                unescape(
                    _NUMERIC_CHAR_REFERENCE.sub(r"&#\1", raw_text)
                    if "&#" in raw_text
                    else raw_text
                )
            )
            self._linked += len(self._parts[-1]) if self._in_link else 0

    def end_block(self) -> None:
        self._hidden.clear()
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.page.holders.append(self._open[-1])
                self.page.texts.append(text)
                self.page.plain_chars.append(max(len(text) - self._linked, 0))
            self._parts, self._linked = [], 0

    def inline(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self.text(" ")
            self._after_break = True
        elif is_end_tag:
            if tag in self._hidden[-1:]:
                self._hidden.pop()
        elif tag not in _VOID:
            may_be_hidden = "hidden" in attributes or "none" in attributes
            if tag in self._hidden[-1:] or (
                may_be_hidden and _extract_element_names(attributes) == "hidden"
            ):
                self._hidden.append(tag)

    def start(self, tag: str, attributes: str) -> None:
        self.end_block()
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (open_tag := self.page.tags[self._open[-1]]) == "p"
            or open_tag in HEADINGS
            or open_tag in tags_to_close
        ):
            self._close_last()
        self.page.parents.append(self._open[-1])
        self._open.append(len(self.page.tags))
        self._open_tags[tag] += 1
        self.page.tags.append(tag)
        self.page.names.append(_extract_element_names(attributes) if attributes else "")

    def end(self, tag: str) -> None:
        self.end_block()
        if self._open_tags[tag]:
            while self._close_last() != tag:
                pass

    def _close_last(self) -> str:
        tag = self.page.tags[self._open.pop()]
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag


def parse(html: str) -> Page:
    """Parse a full HTML page without recursion.

    Character references are decoded. Whitespace and single line breaks within a block collapse to one space.
    Unclosed elements are closed where a browser would close them; unmatched end tags and double breaks end the block.
    """
    builder = _PageBuilder()
    position = 0
    unclosed_tags = set()
    while markup_match := _MARKUP.search(html, position):
        if markup_match.start() > position:
            builder.text(html[position : markup_match.start()])
        position = markup_match.end()
        slash, tag, attributes = markup_match.groups("")
        tag = tag.lower()
        if tag in _BLOCKS and slash:
            builder.end(tag)
        elif tag in _BLOCKS:
            builder.start(tag, attributes)
        elif (
            tag in _NON_TEXT_END_PATTERNS
            and not slash
            and not attributes.endswith("/")
            and tag not in unclosed_tags
        ):
            if end_tag_match := _NON_TEXT_END_PATTERNS[tag].search(html, position):
                position = end_tag_match.end()
            elif tag in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
        elif tag:
            builder.inline(tag, attributes, bool(slash))
    builder.text(html[position:])
    builder.end_block()
    return builder.page
