"""Parse possibly malformed HTML into leaf text blocks, each linked to its enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Elements that delimit a block. All others are treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table td th tr "
    "ul".split()
)
# Elements whose content is not readable page text.
SKIPPED_TAGS = "script style title textarea select noscript noframes template iframe object svg canvas audio video"
# Elements whose text is clickable.
CONTROL_TAGS = frozenset(("a", "button", "label"))
# Open elements that each start tag implicitly closes. In addition, any block tag closes an open paragraph.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}

MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?|!--.*?(?:-->|\Z)|[!?][^>]*>?)""",
    re.DOTALL,
)
SKIPPED_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?(?:>|\Z)", re.IGNORECASE)
    for tag in SKIPPED_TAGS.split()
}
NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"\shidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*.?true", re.IGNORECASE
)
# Numeric references that are too long for any code point and may exceed Python's int conversion limit.
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` holds its tag, then the dot-prefixed tokens of its class, id and role."""

    names: tuple[str, ...]
    parent: "Element | None"
    depth: int
    prose: int = 0  # number of characters in the subtree, excluding links and controls


@dataclass(slots=True)
class Block:
    """A span of text that contains no block boundary."""

    text: str
    element: Element
    clickable_share: float
    shared_depth: (
        int  # depth of the lowest common ancestor of this block and the previous one
    )


class Page:
    """A parsed page: its ``title``, and its ``elements`` and ``blocks`` in document order.

    Within a block, character references are decoded and whitespace is collapsed. A single ``<br>`` becomes a space,
    and two in a row end the block. Missing end tags are inferred, and unmatched ones are ignored.
    """

    def __init__(self, html: str):
        self.title = ""
        self.blocks = []
        self.elements = [Element(("body",), None, 0)]
        self._current = self.elements[0]
        self._open = Counter()
        self._shallowest = 0
        self._pieces = []
        self._clickable = 0
        self._in_control = False
        self._after_break = False
        self._never_ended = set()
        position = 0
        while match := MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = self._take_tag(match) if match[2] else match.end()
        self._add_text(html[position:])
        self._end_block()
        for element in reversed(self.elements[1:]):
            element.parent.prose += element.prose

    def _take_tag(self, match: re.Match) -> int:
        """Handle a tag and return the position at which parsing resumes."""
        is_end_tag = match[1]
        tag = match[2].lower()
        attributes = match[3]
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close(tag) if is_end_tag else self._start(tag, attributes)
        elif tag in CONTROL_TAGS:
            self._in_control = not is_end_tag and (
                tag != "a" or "href" in attributes.lower()
            )
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif (
            tag in SKIPPED_END_TAG_PATTERNS
            and not is_end_tag
            and not attributes.endswith("/")
        ):
            return self._skip(tag, match.string, match.end())
        return match.end()

    def _skip(self, tag: str, html: str, start: int) -> int:
        end_tag = (
            None
            if tag in self._never_ended
            else SKIPPED_END_TAG_PATTERNS[tag].search(html, start)
        )
        if end_tag is None:
            self._never_ended.add(tag)
            return len(html) if tag in ("script", "style") else start
        if tag == "title":
            self.title = " ".join(
                _decode_char_refs(html[start : end_tag.start()]).split()
            )
        return end_tag.end()

    def _start(self, tag: str, attributes: str) -> None:
        while (
            current_tag := self._current.names[0]
        ) == "p" or current_tag in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._close(current_tag)
        self._current = Element(
            (tag, *_parse_attribute_names(attributes)),
            self._current,
            self._current.depth + 1,
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, self._current = self._current.names[0], self._current.parent
            self._open[closed_tag] -= 1
        self._shallowest, self._in_control = (
            min(self._shallowest, self._current.depth),
            False,
        )

    def _add_text(self, text: str) -> None:
        self._pieces.append(text := _decode_char_refs(text))
        self._clickable += self._in_control * len(text)
        self._after_break = self._after_break and text.isspace()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            clickable_chars = min(self._clickable, len(text))
            self.blocks.append(
                Block(
                    text, self._current, clickable_chars / len(text), self._shallowest
                )
            )
            self._current.prose += len(text) - clickable_chars
            self._shallowest = self._current.depth
        self._pieces, self._clickable, self._after_break = [], 0, False


def _decode_char_refs(text: str) -> str:
    return (
        unescape(OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


def _parse_attribute_names(attributes: str) -> list[str]:
    if not attributes:
        return []
    words = NAME_WORD_PATTERN.findall(
        " ".join(NAME_ATTRIBUTE_PATTERN.findall(attributes))
    )
    return [f".{word.lower()}" for word in words] + [".hidden"] * bool(
        HIDDEN_ATTRIBUTE_PATTERN.search(attributes)
    )
