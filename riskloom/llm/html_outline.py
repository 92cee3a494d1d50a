"""Parse an HTML page into a tree of layout nodes and their text blocks. Malformed markup is tolerated."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

CLUTTER = "clutter"
MAIN = "main"
ARTICLE = "article"

# Tags grouped by their effect on text extraction: containers, text blocks, block breaks and skipped content.
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol section "
    "table td ul".split()
)
_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary th tr".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_SKIPPED_TAGS_PATTERN = (
    "script|style|title|noscript|template|textarea|select|iframe|svg"
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_CELLS, _TERMS = ("td", "th"), ("dt", "dd")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}

# Tags, and words in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Classes containing these words describe a state or topic (e.g. 'has-sidebar', 'tag-ads'), not boilerplate.
_STATE_WORDS = frozenset("category has is no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|({_SKIPPED_TAGS_PATTERN})(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python refuses to parse integers with thousands of digits, and such values are not valid code points anyway.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")


def fingerprint(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


@dataclass
class Branch:
    """A container, or a block with a class or id. ``node`` hashes its path and is stable across a host's pages."""

    node: int
    parent: int | None
    name: str = ""
    role: str | None = None
    has_title: bool = False
    children: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0


def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, str | None, bool]:
    """Return an element's name in the style tree, the role implied by its markup, and whether it is hidden."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    names = [
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    ]
    markers = {
        word for words in names if _STATE_WORDS.isdisjoint(words) for word in words
    } & _BOILERPLATE_WORDS
    markers |= {tag} & _BOILERPLATE_TAGS
    if markers - ({"header"} if in_article else set()):
        role = CLUTTER
    else:
        role = next(
            (
                candidate
                for candidate in (ARTICLE, MAIN)
                if candidate in (tag, attrs.get("role"))
            ),
            None,
        )
    hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    # Use only the first name, without digits: later classes and digits are often page-specific rather than layout.
    return ".".join([tag, *names[0]]) if names else tag, role, hidden


class Outline:
    """A parsed page: ``branches`` (parents first) and ``blocks`` as (branch index, text) in document order."""

    def __init__(self, host: str, markup: str):
        self.branches = [Branch(fingerprint(host), None)]
        self.blocks: list[tuple[int, str]] = []
        # Stack of open elements: (tag, index of the branch receiving its text, is in an article, is hidden).
        self._open = [("", 0, False, False)]
        self._open_tags = Counter()
        self._siblings = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._muted_by = None

        parts = _MARKUP_PATTERN.split(
            _OVERLONG_CHAR_REF_PATTERN.sub(
                "\N{REPLACEMENT CHARACTER}", markup.removeprefix("\N{BOM}")
            )
        )
        self._add_text(parts[0])
        for end_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if tag:
                self._read_tag(tag.lower(), bool(end_slash), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not (self._muted_by or self._open[-1][3]):
            self._pieces.append(html.unescape(text))
            self._link_chars += self._in_link * len(text)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            tag, branch_index, *_ = self._open[-1]
            self.blocks.append((branch_index, text))
            self.branches[branch_index].chars += len(text)
            self.branches[branch_index].link_chars += (
                0 if tag == "h1" else min(self._link_chars, len(text))
            )
        self._pieces, self._link_chars, self._muted_by = [], 0, None

    def _read_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
            if not is_end_tag:
                self._start(tag, attributes)
            elif self._open_tags[tag]:
                while self._close_innermost() != tag:
                    pass
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif is_end_tag and tag == self._muted_by:
            self._muted_by = None
        elif not is_end_tag and (
            tag == "button"
            or (tag == "span" and _classify_element(tag, attributes, False)[2])
        ):
            self._muted_by = self._muted_by or tag

    def _close_innermost(self) -> str:
        tag = self._open.pop()[0]
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_innermost()
        _, branch_index, in_article, in_hidden = self._open[-1]
        is_plain = tag in _BLOCK_TAGS and not attributes
        name, role, hidden = (
            (tag, None, False)
            if is_plain
            else _classify_element(tag, attributes, in_article)
        )
        parent = self.branches[branch_index]
        if parent.children[-1:] != [name]:
            parent.children.append(name)
        # Inside an article, table cells hold data rather than layout columns.
        is_container = tag in _CONTAINER_TAGS and not (tag == "td" and in_article)
        if is_container or name != tag:
            self._siblings[branch_index, name] += is_container
            node = fingerprint(
                f"{name} {self._siblings[branch_index, name]}", parent.node
            )
            self.branches.append(Branch(node, branch_index, name, role))
            branch_index = len(self.branches) - 1
        self.branches[branch_index].has_title |= tag == "h1"
        self._open.append(
            (tag, branch_index, in_article or role == ARTICLE, in_hidden or hidden)
        )
        self._open_tags[tag] += 1
