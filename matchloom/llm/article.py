"""Main content extraction: select the wrapper slots that contain the article.

The wrapper identifies the site's template text, each slot's average text length, and repeated structures. Tag names and
attribute keywords are only secondary signals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from matchloom.llm.markup import (
    AD_AND_COMMENT_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    HEADINGS,
    checksum,
)
from matchloom.llm.wrappers import TEXT, Node

# Tags used in body text, and the tags and attribute keywords that indicate an article.
_LIST_TAGS = frozenset("dl ol ul".split())
_PROSE_TAGS = (
    HEADINGS | _LIST_TAGS | {TEXT, "blockquote", "dd", "dt", "figure", "li", "p", "pre"}
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

_NAMED_ARTICLE_FACTOR = 3
_WEIGHT_PENALTY_FACTOR = 10
_DOMINANT_SHARE = 0.6
_TITLED_SHARE = 0.15
_MIN_TEMPLATE_PAGES = 3
# Minimum fraction of a site's pages for text to count as template: as a slot's only value, and as one of several.
_FIXED_SHARE, _FIXED_SHARE_IN_SLOT = 0.5, 0.9


@dataclass(slots=True)
class _ContentNode:
    """A node with text on the current page, annotated with features aggregated over its subtree."""

    node: Node
    tag: str
    parts: list[_ContentNode] = field(default_factory=list)
    weight: float = 0
    """Content score, based on the site-wide average length of its non-template blocks, excluding link text."""
    first: int = 0
    last: int = 0
    """Indices of its first and last blocks."""
    landmarks: frozenset[str] = frozenset()
    """Features present: `main`, `heading`, `title`, `own title`, `paragraphs`, `body`, `varies` (non-template text)."""
    body_blocks: int = 0
    only_links: bool = False
    lists_records: bool = False
    """Whether it is a repeated record, or contains only records and their heading."""
    is_suspect: bool = False
    """Whether it has a boilerplate name but the structure of an article."""


def extract_article_text(page: Node, blocks: Sequence[str]) -> str:
    """Extract the article text from a standalone page or one matched against its site's wrapper.

    The article is the highest-weighted `article` or `main` element, falling back to the innermost container with most of
    the non-template text. Ties go to the first candidate. Boilerplate is removed, along with menus and record lists
    around the prose, and any text other than the title that is identical on most of the site's pages.
    """
    checksums = list(map(checksum, blocks))

    def is_template_block(slot: Node, index: int) -> bool:
        occurrences = slot.texts.get(checksums[index], 0)
        min_share = _FIXED_SHARE if occurrences == slot.count else _FIXED_SHARE_IN_SLOT
        return occurrences >= max(_MIN_TEMPLATE_PAGES, min_share * page.pages)

    template_blocks = {
        index
        for slot in page.walk()
        for index in slot.blocks
        if is_template_block(slot, index)
    }
    if not (tree := _build_content_tree(page, template_blocks)):
        return ""
    selected = sorted(_article_blocks(_find_article_root(tree)))
    all_texts = [blocks[index] for index, _ in selected]
    filtered_texts = [
        blocks[index]
        for index, in_title in selected
        if in_title or index not in template_blocks
    ]
    # If most of the text looks like template, the site's pages are near-duplicates and template detection is unreliable.
    return "\n".join(
        filtered_texts
        if 2 * sum(map(len, filtered_texts)) >= sum(map(len, all_texts))
        else all_texts
    )


def _build_content_tree(page: Node, template_blocks: set[int]) -> _ContentNode | None:
    """Prune obvious boilerplate top-down, then annotate the remaining nodes bottom-up, without recursion."""
    roots: list[_ContentNode] = []
    stack, visited = [(page, False, roots)], []
    while stack:
        node, in_article, siblings = stack.pop()
        part, children, names = (
            _ContentNode(node, node.tag),
            node.children,
            [node.tag, *node.names],
        )
        if in_article and "header" in names and node.tag not in HEADINGS:
            part.tag, children = "hgroup", [
                descendant for descendant in node.walk() if descendant.tag in HEADINGS
            ]
        elif part.tag in BOILERPLATE_TAGS or "hidden" in names:
            continue
        visited.append((part, siblings))
        stack += [
            (child, in_article or not _ARTICLE_WORDS.isdisjoint(names), part.parts)
            for child in children
        ]

    for part, siblings in reversed(visited):
        if (
            _annotate_text(part, template_blocks)
            if part.tag == TEXT
            else _annotate_element(part)
        ):
            siblings.append(part)
    return roots[0] if roots else None


def _annotate_text(part: _ContentNode, template_blocks: set[int]) -> bool:
    slot = part.node
    part.first, part.last, part.body_blocks = (
        min(slot.blocks),
        max(slot.blocks),
        len(slot.blocks),
    )
    part.only_links, part.landmarks = 3 * slot.link_chars > 2 * slot.chars, frozenset(
        ["body"]
    )
    avg_length = 0 if part.only_links else (slot.chars - slot.link_chars) / slot.count
    part.weight = avg_length * sum(
        1 / slot.pages**2 if index in template_blocks else 1 for index in slot.blocks
    )
    if not template_blocks.issuperset(slot.blocks):
        part.landmarks |= {"varies"}
    return True


def _annotate_element(part: _ContentNode) -> bool:
    """Compute an element's features from its children. Return False if it has no children or is boilerplate."""
    node = part.node
    tag = part.tag
    children = part.parts
    if not children:
        return False
    part.first, part.last = min(child.first for child in children), max(
        child.last for child in children
    )
    part.only_links = all(child.only_links for child in children)
    part.body_blocks = (
        0 if tag == "h1" else sum(child.body_blocks for child in children)
    )
    landmarks = set().union(*(child.landmarks for child in children))
    if tag in HEADINGS:
        landmarks = landmarks - {"body"} | {"heading"}
    if tag == "h1":
        landmarks |= {"title", "own title"} if "varies" in landmarks else {"title"}
    if tag == "main" or (tag == "p" and node.repeated):
        landmarks.add("main" if tag == "main" else "paragraphs")
    part.landmarks = frozenset(landmarks)

    is_record = _is_record(part)
    record_flags = [
        child.lists_records for child in children if child.tag not in HEADINGS
    ]
    part.lists_records = is_record or (bool(record_flags) and all(record_flags))
    part.is_suspect = _has_boilerplate_name(part)
    part.weight = sum(child.weight for child in children) / _WEIGHT_PENALTY_FACTOR ** (
        is_record + part.is_suspect
    )
    if not _ARTICLE_WORDS.isdisjoint([tag, *node.names]):
        part.weight *= _NAMED_ARTICLE_FACTOR
    has_article_structure = "main" in landmarks or (
        {"heading", "body"} <= landmarks and not part.lists_records
    )
    return (
        not part.is_suspect
        or has_article_structure
        or (tag == "article" and "paragraphs" in landmarks)
    )


def _is_record(part: _ContentNode) -> bool:
    """Check for a repeated multi-field node with no section heading or nested list, such as a comment or teaser."""
    is_candidate = (
        part.node.repeated
        and part.tag in ("article", "div", "li")
        and len(part.parts) > 1
    )
    return is_candidate and not any(
        child.tag in ("h1", "h2", "h3", "ol", "ul") for child in part.parts
    )


def _has_boilerplate_name(part: _ContentNode) -> bool:
    """Check whether a node is a form or has a boilerplate keyword among its names.

    Headings and prose-only sections are named after their topic, which can be any word, so headings are exempt and
    prose-only sections are checked only for ad and comment keywords.
    """
    if part.tag in HEADINGS or part.tag in ("hgroup", "main"):
        return False
    is_prose_section = part.tag == "section" and all(
        child.tag in _PROSE_TAGS for child in _flatten_children(part)
    )
    keywords = (
        AD_AND_COMMENT_WORDS
        if is_prose_section and not (part.only_links or part.lists_records)
        else BOILERPLATE_WORDS
    )
    return part.tag == "form" or not keywords.isdisjoint(part.node.names)


def _find_article_root(page: _ContentNode) -> _ContentNode:
    """Return the root of the subtree that contains the article."""
    root = _find_best_element(page, "main") or page
    if article := _find_best_element(
        root, "article", "title" if "own title" in root.landmarks else "body"
    ):
        return article
    while root.tag != "article":
        total_weight = sum(part.weight for part in root.parts)
        titled_parts = [
            part
            for part in root.parts
            if "title" in part.landmarks and part.body_blocks > 1
        ]
        titled_parts = [
            part for part in titled_parts if part.weight >= _TITLED_SHARE * total_weight
        ]
        best = max(titled_parts or root.parts, key=lambda part: part.weight)
        has_headline = any(
            "varies" in part.landmarks and _is_headline(part) for part in root.parts
        )
        if best.tag in _PROSE_TAGS or not best.tag:
            break
        if not titled_parts and (
            best.weight < _DOMINANT_SHARE * total_weight or has_headline
        ):
            break
        root = best
    return root


def _is_headline(part: _ContentNode) -> bool:
    return part.tag in HEADINGS or "own title" in part.landmarks


def _find_best_element(
    root: _ContentNode, tag: str, landmark: str = "body"
) -> _ContentNode | None:
    """Return the highest-weighted outermost `tag` element with `landmark` or a title, penalizing suspect ancestors."""
    stack, candidates = [(root, 1.0)], []
    while stack:
        part, multiplier = stack.pop()
        if part.tag != tag:
            stack += [
                (child, multiplier / _WEIGHT_PENALTY_FACTOR**part.is_suspect)
                for child in reversed(part.parts)
            ]
        elif landmark in part.landmarks or "title" in part.landmarks:
            candidates.append((multiplier * part.weight, part))
    return (
        max(candidates, key=lambda candidate: candidate[0])[1] if candidates else None
    )


def _article_blocks(root: _ContentNode) -> Iterator[tuple[int, bool]]:
    """Yield the index of each article block and whether it is part of the title."""
    stack = [(root, False)]
    while stack:
        part, in_title = stack.pop()
        yield from ((index, in_title) for index in part.node.blocks)
        children, total_weight = _flatten_children(part), sum(
            child.weight for child in part.parts
        )
        children = [
            child
            for child in children
            if not child.is_suspect or child.weight >= _DOMINANT_SHARE * total_weight
        ]
        if part.tag not in _PROSE_TAGS:
            children = _trim_boilerplate(children, root.tag == "article")
        stack += [(child, in_title or part.tag == "h1") for child in children]


def _trim_boilerplate(
    siblings: list[_ContentNode], in_article: bool
) -> list[_ContentNode]:
    """Drop leading and trailing menus and record lists. A list with sibling paragraphs counts as prose."""
    has_paragraphs = any(part.tag == "p" for part in siblings)

    def is_prose(part: _ContentNode) -> bool:
        if (
            part.tag in _LIST_TAGS
            and has_paragraphs
            and (in_article or not part.only_links)
        ):
            return True
        return (
            part.tag in _PROSE_TAGS - _LIST_TAGS
            or _is_headline(part)
            or not (part.only_links or part.lists_records)
        )

    prose = list(filter(is_prose, siblings))
    if not any("body" in part.landmarks for part in prose):
        return siblings
    first = min(part.first for part in prose)
    last = max(part.last for part in prose)
    keep_records = not any("paragraphs" in part.landmarks for part in prose)
    return [
        part
        for part in siblings
        if (first <= part.last and part.first <= last)
        or (keep_records and not part.only_links)
    ]


def _flatten_children(part: _ContentNode) -> list[_ContentNode]:
    """Return a node's children, recursively flattening untagged group nodes."""
    return [
        member
        for child in part.parts
        for member in ([child] if child.tag else _flatten_children(child))
    ]
