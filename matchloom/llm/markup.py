"""Parse possibly malformed HTML as a stream of block-level tags and text blocks."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter

from matchloom.llm.wrappers import TEXT, Node, collapse_repeats

# Elements that start a new text block. All other tags are stripped in place.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BREAKS = frozenset("br hr".split())
_BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLICITLY_CLOSES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSES["tr"] = {"td", "th", "tr"}

# Tags and class, id or role keywords that indicate boilerplate. Keywords for third-party content are listed first.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
AD_AND_COMMENT_WORDS = frozenset(
    "ad ads advert advertisement comment comments promo replies sponsor sponsored".split()
)
BOILERPLATE_WORDS = AD_AND_COMMENT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright discussion footer"
    " header hidden masthead menu modal nav navbar navigation newsletter notice pagination popup related share sidebar"
    " signup social subscribe widget".split()
)

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|noscript|template|textarea|select|button|iframe|svg)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
      | <[!?][^>]*>?
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN = re.compile(
    r"""\shidden(?:\s*=|\s*$|\s+[\w-]+=)|display:\s*none|aria-hidden=["']?true""",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integers with thousands of digits, so long numeric character references are truncated.
# Eight significant digits are already outside the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def checksum(block: str) -> int:
    """Return the CRC-32 checksum that wrappers use to identify a text block."""
    return zlib.crc32(block.encode())


def read_page(markup: str) -> tuple[Node, list[str]]:
    """Parse HTML into a wrapper matching only this page and a list of unescaped, whitespace-normalized text blocks.

    Each element is labelled with its tag followed by the words in its class, id, role and itemprop attributes.
    Elements without text are omitted.
    """
    builder = _PageBuilder()
    leading_text, *parts = _TOKEN.split(markup)
    builder.add_text(leading_text)
    for closing_slash, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish(), builder.blocks


class _PageBuilder:
    """Incremental builder for a page's node tree and text blocks."""

    def __init__(self) -> None:
        self.blocks: list[str] = []
        self._open: list[tuple[str, str, list[Node]]] = [("", "page", [])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._muted_by: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._muted_by:
            self._pieces.append(
                html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._link_chars += self._in_link * len(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            while (
                (inner := self._open[-1][0]) == "p"
                or inner in HEADINGS
                or inner in _IMPLICITLY_CLOSES.get(tag, ())
            ):
                self._pop()
            self._open.append((tag, " ".join([tag, *_attribute_words(attributes)]), []))
            self._open_tags[tag] += 1
        elif tag in _BREAKS:
            self._end_block()
        elif tag in self._muted_by[:1] or (
            tag in ("a", "span")
            and not BOILERPLATE_WORDS.isdisjoint(_attribute_words(attributes))
        ):
            self._muted_by.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._end_block()
            self._in_link = False
            while self._pop() != tag:
                pass
        elif tag in self._muted_by[-1:]:
            self._muted_by.pop()
        elif tag == "a":
            self._in_link = False

    def finish(self) -> Node:
        self._end_block()
        while len(self._open) > 1:
            self._pop()
        _, label, children = self._open[0]
        return Node(label, collapse_repeats(children))

    def _end_block(self) -> None:
        self._muted_by.clear()
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                char_counts = {
                    "chars": len(text),
                    "link_chars": min(self._link_chars, len(text)),
                }
                node = Node(
                    TEXT,
                    **char_counts,
                    texts={checksum(text): 1},
                    blocks=(len(self.blocks),),
                )
                self._open[-1][2].append(node)
                self.blocks.append(text)
            self._pieces, self._link_chars = [], 0

    def _pop(self) -> str:
        """Close the innermost open element and return its tag."""
        tag, label, children = self._open.pop()
        self._open_tags[tag] -= 1
        if children:
            self._open[-1][2].append(Node(label, collapse_repeats(children)))
        return tag


def _attribute_words(attributes: str) -> list[str]:
    """Extract the words in class, id, role and itemprop attributes. Digits tend to vary by page and are dropped."""
    if not attributes:
        return []
    words = {
        word.lower()
        for word in _NAME_WORD.findall(" ".join(_NAMING_ATTRIBUTE.findall(attributes)))
    }
    return sorted(words | {"hidden"} if _HIDDEN.search(attributes) else words)
