"""Fault-tolerant HTML parser that produces text blocks and a tree of their tag paths."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Tag categories: void elements, non-prose elements to skip, and inline elements.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio canvas iframe noframes noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# <main> cannot be nested in these elements, so any still open at <main> is missing its end tag.
_OUTSIDE_MAIN_TAGS = ("aside", "footer", "header", "nav")
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-comments" or "tag-social" describe an element's contents or topic, not its role.
_QUALIFIED_NAME = re.compile(
    r"(?<![A-Za-z])(?:category|has|no|overflow|tag|with|without)(?:[-_]|(?=[A-Z]))\S*"
)
# A trailing slash in an unquoted attribute value is part of the value.
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# References with thousands of digits exceed Python's integer string conversion limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class TagPath:
    """All elements that share the same sequence of tags and names from the root.

    An unnamed ``div`` or ``td`` gets its own path, since only its position distinguishes it from its siblings.
    """

    parent: "TagPath | None"
    tag: str
    names: frozenset[str]
    # Number of direct child elements per (tag, names).
    elements: defaultdict = field(default_factory=lambda: defaultdict(int))
    children: dict[tuple, "TagPath"] = field(default_factory=dict)


class TextNode(NamedTuple):
    block: int
    path: TagPath
    text: str
    is_link: bool


def parse_page(html: str) -> tuple[list[TagPath], list[TextNode]]:
    """Return the tag paths (parents first) and text nodes (in document order, with character references decoded)."""
    state, position = _ParserState(), 0
    while markup := _MARKUP.search(html, position):
        state.add_text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing:
            state.close(tag)
        elif tag in _SKIPPED_TAGS:
            if not _SELF_CLOSING.search(attributes):
                end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, position)
                position = end_tag.start() if end_tag else len(html)
        elif tag and tag not in _DOCUMENT_TAGS:
            state.open(tag, attributes)
    state.add_text(html[position:])
    return state.paths, state.nodes


class _ParserState:
    """Tracks the stack of open elements and the paths and text nodes parsed so far."""

    def __init__(self):
        self.paths = [TagPath(None, "body", frozenset())]
        self.nodes: list[TextNode] = []
        self._stack = [self.paths[0]]
        self._block_tags = ["body"]
        self._open_tags = Counter()
        self._block = 0

    def add_text(self, text: str) -> None:
        if text:
            decoded = (
                unescape(_OVERSIZED_CHAR_REF.sub("�", text)) if "&" in text else text
            )
            self.nodes.append(
                TextNode(
                    self._block, self._stack[-1], decoded, self._open_tags["a"] > 0
                )
            )

    def open(self, tag: str, attributes: str) -> None:
        if not is_inline(tag):
            self._block += 1
            while tag not in _VOID_TAGS and self._block_tags[-1] in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.close(self._block_tags[-1])
        if tag == "main":
            for unclosed_tag in _OUTSIDE_MAIN_TAGS:
                self.close(unclosed_tag)
        if tag in _VOID_TAGS or (tag == "a" and not self._leads_away(attributes)):
            return
        # Inside code blocks, class names such as "comment" are only used for syntax highlighting.
        is_code = is_inline(tag) and (self._open_tags["code"] or self._open_tags["pre"])
        parent = self._stack[-1]
        names = (
            frozenset()
            if tag == "a" or is_code
            else _extract_attribute_words(attributes)
        )
        child_key = (
            tag,
            names,
            self._block if tag in ("div", "td") and not names else None,
        )
        if child_key not in parent.children:
            parent.children[child_key] = TagPath(parent, tag, names)
            self.paths.append(parent.children[child_key])
        self._stack.append(parent.children[child_key])
        parent.elements[tag, names] += 1
        self._open_tags[tag] += 1
        if not is_inline(tag):
            self._block_tags.append(tag)

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if not is_inline(closed_tag):
                self._block_tags.pop()
                self._block += 1

    def _leads_away(self, attributes: str) -> bool:
        """Return whether an anchor has an ``href``, excluding fragment links in headings (permalinks)."""
        hrefs = [
            value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
            if name.lower() == "href"
        ]
        return bool(hrefs) and not (
            hrefs[0].startswith("#") and self._block_tags[-1] in HEADING_TAGS
        )


def is_inline(tag: str) -> bool:
    return tag in _INLINE_TAGS


def _extract_attribute_words(attributes: str) -> frozenset[str]:
    """Return the words in an element's class, id and role, plus "hidden" if the element is hidden."""
    words = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words.update(
                part.lower()
                for part in _NAME_PART.findall(_QUALIFIED_NAME.sub("", value))
            )
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            words.add("hidden")
        elif name == "aria-hidden" and "true" in value:
            words.add("hidden")
    return frozenset(words)
