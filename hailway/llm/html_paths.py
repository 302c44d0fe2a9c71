"""Parse an HTML page into text blocks, each annotated with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Tags grouped by HTML layout or parsing behaviour. All other tags are treated as inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre summary".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol section "
    "table tbody td tfoot th thead tr ul".split()
)
_WIDGET_TAGS = frozenset("audio button canvas object select svg template video".split())
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | _CONTAINER_TAGS

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class TagPath:
    """A group of elements that share the same path of tags and class names from the root."""

    parent: "TagPath | None" = field(repr=False)
    tag: str
    names: frozenset[str] = frozenset()
    elements: int = 0


@dataclass(frozen=True)
class Block:
    """The text between two block boundaries. ``link_chars`` counts the characters inside links."""

    path: TagPath
    text: str
    link_chars: int


class Page:
    """A parsed page with ``blocks`` in document order and ``paths`` ordered parents first. Tolerates malformed HTML."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.paths = [TagPath(None, "body")]
        self._known: dict[tuple, TagPath] = {}
        self._path, self._open = self.paths[0], Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._widgets = 0
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            closing_slash, tag, attributes = markup.groups("")
            tag, position = tag.lower(), markup.end()
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(html, position).end()
            else:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._path.tag == "p" or self._path.tag in _IMPLICITLY_CLOSED_BY.get(
                tag, ()
            ):
                self._leave()
            self._enter(
                tag,
                _extract_attribute_tokens(attributes) if attributes else frozenset(),
            )
        elif tag in _WIDGET_TAGS and not attributes.endswith("/"):
            self._enter(tag, frozenset())
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._texts.append(" ")

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_block()
            self._in_link = self._in_link and tag in PARAGRAPH_TAGS and tag != "li"
        if self._open[tag]:
            while self._leave() != tag:
                pass

    def _enter(self, tag: str, names: frozenset[str]) -> None:
        path_key = (self._path, tag, names)
        if path_key not in self._known:
            self._known[path_key] = TagPath(*path_key)
            self.paths.append(self._known[path_key])
        self._path = self._known[path_key]
        self._path.elements += 1
        self._open[tag] += 1
        self._widgets += tag in _WIDGET_TAGS

    def _leave(self) -> str:
        tag, self._path = self._path.tag, self._path.parent
        self._open[tag] -= 1
        self._widgets -= tag in _WIDGET_TAGS
        return tag

    def _add_text(self, text: str) -> None:
        if text and not self._widgets:
            if "&" in text:
                text = unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text))
            self._texts.append(text)
            self._link_chars += len(text.strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if self._texts:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", "".join(self._texts)).strip()
            if text:
                self.blocks.append(
                    Block(self._path, text, min(self._link_chars, len(text)))
                )
            self._texts, self._link_chars = [], 0


def _extract_attribute_tokens(attributes: str) -> frozenset[str]:
    """Return the lowercased tokens in an element's class, id and role, plus 'hidden' if the element is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    ):
        labels += " hidden"
    return frozenset(token.lower() for token in _NAME_PART.findall(labels))
