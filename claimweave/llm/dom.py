"""Parse the block structure of an HTML page in linear time, tolerating unclosed and unmatched tags."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Roles inferred from an element's own tag and attributes. FURNITURE marks boilerplate.
PLAIN, FURNITURE, ARTICLE, HEADLINE, MAIN = range(5)
_ROLES = {"article": ARTICLE, "h1": HEADLINE, "main": MAIN}

_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|template|iframe)(?=[\s>]) .*? (?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
      | !-- .*? (?:-->|\Z)
      | [!?] [^>]*+ >?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|(?<=[A-Za-z])\d{1,2}(?!\d)")
_OUTBOUND_HREF = re.compile(r"""href\s*+=\s*+["']?+(?!#\w)""", re.IGNORECASE)
# Modifiers such as "has-comments" and "tag-social" describe an element's contents or topic, not its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Matching siblings with these tags collapse into one node, since their count varies from page to page.
_TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption caption".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_CONTAINER_TAGS = frozenset(
    "div section article main ul ol dl table tr td th figure address details summary center".split()
)

# Block element kinds. LIST covers structures embedded in body text, including tables and figures.
BOX, SECTION, LIST, PARAGRAPH, HEADING = range(5)
_KINDS = {"section": SECTION} | dict.fromkeys(
    "ul ol dl table tr td th figure".split(), LIST
)
_KINDS |= dict.fromkeys(_TEXT_TAGS, PARAGRAPH) | dict.fromkeys(
    "h1 h2 h3 h4 h5 h6".split(), HEADING
)

_BLOCK_TAGS = _TEXT_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_CONTROL_TAGS = frozenset("button select svg object canvas audio video".split())
_NO_CONTENT_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in class names, ids and roles that indicate boilerplate, regardless of the words before them.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement breadcrumb breadcrumbs comment comments complementary contentinfo footer masthead
    modal nav navbar navigation newsletter pagination popup sidebar widget""".split()
)
# These can also name a topic ("social-history", "share-price"), so only count alone or with layout/boilerplate words.
_AMBIGUOUS_WORDS = frozenset(
    """banner consent cookie cookies menu notice promo related replies reply share social sponsor sponsored
    subscribe""".split()
)
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box button buttons container content form icons inline item items left
    link links list main media page panel posts primary right section signup site slot stories top unit wrap
    wrapper""".split()
)


class Node(NamedTuple):
    """An element with its parent index, label (tag and class words) and ordinal among siblings with that label.

    ``begins`` is the number of text blocks that precede it.
    """

    parent: int
    label: str
    ordinal: int
    kind: int
    role: int
    begins: int


class Block(NamedTuple):
    """A run of text directly inside a node, with the number of its characters that link to other pages."""

    node: int
    text: str
    linked: int


class Page:
    """A parsed page: its block-level ``nodes`` (parents first, root at 0) and text ``blocks`` in document order."""

    def __init__(self, html: str | None):
        self.nodes = [Node(-1, "", 0, BOX, PLAIN, 0)]
        self.blocks: list[Block] = []
        self._siblings: dict[tuple[int, str, int], list[int]] = defaultdict(list)
        self._open = [("", 0)]
        self._open_tags: dict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self._muted: list[str] = []

        parts = _MARKUP.split((html or "").removeprefix("\ufeff"))
        self._add_text(parts[0])
        for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text and not self._muted:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        self._pieces.append(text := unescape(text))
        if self._in_link:
            self._linked += len(text)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag == "a":
            self._in_link = bool(_OUTBOUND_HREF.search(attributes))
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _NO_CONTENT_TAGS or attributes.endswith("/"):
            return
        elif (
            tag in self._muted[-1:]
            or tag in _CONTROL_TAGS
            or _get_label_and_role(tag, attributes)[1] == FURNITURE
        ):
            self._muted.append(tag)

    def _start_block(self, tag: str, attributes: str) -> None:
        self._end_block()
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        # A <header> inside <article> or <main> is part of the content, not site boilerplate.
        is_content_header = tag == "header" and (
            self._open_tags["article"] or self._open_tags["main"]
        )
        label, role = _get_label_and_role(
            "div" if is_content_header else tag, attributes
        )
        parent = self._open[-1][1]
        siblings = self._siblings[parent, label, role]
        if not (siblings and tag in _TEXT_TAGS):
            self.nodes.append(
                Node(
                    parent,
                    label,
                    len(siblings),
                    _KINDS.get(tag, BOX),
                    role,
                    len(self.blocks),
                )
            )
            siblings.append(len(self.nodes) - 1)
        self._open.append((tag, siblings[-1]))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open_tags.get(tag):
            self._end_block()
            while self._close() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in self._muted[-1:]:
            self._muted.pop()

    def _close(self) -> str:
        """Close the innermost block element and any unclosed inline elements, and return the block's tag."""
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._in_link, self._muted = False, []
        return tag


@lru_cache(4096)
def _get_label_and_role(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's label and role. The label omits long numbers and modifier classes, which vary by page."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = _MODIFIER_CLASS.sub(
        "", " ".join(attrs.get(name, "") for name in ("id", "class", "role"))
    ).split()
    names = [[word.lower() for word in _NAME_WORD.findall(name)] for name in names]
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or is_hidden or any(map(_is_boilerplate_name, names))
    )
    label = ".".join([tag, *(word for words in names for word in words)])
    return label, FURNITURE if is_boilerplate else _ROLES.get(tag, PLAIN)


def _is_boilerplate_name(words: list[str]) -> bool:
    terms = [word for word in words if word not in _LAYOUT_WORDS and not word.isdigit()]
    return bool(terms) and (
        terms[-1] in _BOILERPLATE_WORDS
        or {*terms} <= _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS
    )
