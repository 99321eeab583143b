"""Wrappers: union-free regular expressions over the tags and texts of a site's pages (Crescenzi et al., 2001).

A single page is represented as a wrapper that matches only that page. Aligning two wrappers produces one that matches
the pages of both: differing texts become slots, consecutive repeats become repeated groups, and nodes present on only
one side become optional.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate, groupby

TEXT = "#text"
WILDCARD = "#any"

RARE_NODE_THRESHOLD = 1 / 16
"""Optional nodes and texts found on less than this fraction of pages are generalised, which bounds a wrapper's size."""

# Skipping a node costs less if it is already optional.
_SKIP_COSTS = {True: 1, False: 3}


@dataclass(slots=True)
class Node:
    """An element, a `TEXT` node, a `WILDCARD`, or a group of siblings labelled with the tuple of their labels."""

    label: str | tuple
    children: Sequence[Node] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    count: int = 1
    """The total number of occurrences of the node across all its `pages`."""
    chars: int = 0
    link_chars: int = 0
    texts: Mapping[int, int] = field(default_factory=dict)
    """Page counts by checksum for the texts seen at this node, excluding rare ones."""
    blocks: tuple[int, ...] = ()
    """The indices of the current page's text blocks that belong to this text node."""

    @property
    def tag(self) -> str:
        """The first token of the label, or an empty string for a group."""
        return self.label.partition(" ")[0] if isinstance(self.label, str) else ""

    @property
    def names(self) -> list[str]:
        """The tokens of the label after the tag."""
        return self.label.split()[1:] if isinstance(self.label, str) else []

    def walk(self) -> Iterator[Node]:
        """Yield this node and all its descendants, depth first."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(node.children)

    def __str__(self) -> str:
        """Render the wrapper in regular expression notation."""
        rendered: dict[int, str] = {}
        for node in reversed(list(self.walk())):
            body = "".join(rendered[id(child)] for child in node.children)
            if node.label == TEXT:
                body = (
                    "#fixed" if list(node.texts.values()) == [node.count] else "#slot"
                )
            elif node.tag:
                body = "." if node.label == WILDCARD else f"<{node.label}>{body}</>"
            quantifier = ("", "?", "+", "*")[node.optional + 2 * node.repeated]
            rendered[id(node)] = f"({body}){quantifier}" if quantifier else body
        return rendered[id(self)]


_NodeMerger = Callable[[Node, Node], Node]


def align(one: Node, other: Node) -> Node:
    """Merge two wrappers into one that matches the pages of both."""
    min_pages = RARE_NODE_THRESHOLD * (one.pages + other.pages)

    def merge_nodes(ours: Node, theirs: Node) -> Node:
        pages = ours.pages + theirs.pages
        texts = dict(ours.texts)
        for checksum, page_count in theirs.texts.items():
            texts[checksum] = texts.get(checksum, 0) + page_count
        return _merge_node_stats(
            ours,
            theirs,
            pages,
            {text: n for text, n in texts.items() if n >= min_pages},
            (),
        )

    wrapper = _align_trees(one, other, merge_nodes)
    for node in wrapper.walk() if min_pages > 1 else ():
        node.children = _mask_rare_nodes(node.children, min_pages)
    return wrapper


def align_all(wrappers: Sequence[Node], merge: _NodeMerger = align) -> Node:
    """Tree-reduce the wrappers to one by repeatedly merging adjacent pairs."""
    while len(wrappers) > 1:
        wrappers = [
            *map(merge, wrappers[0::2], wrappers[1::2]),
            *wrappers[len(wrappers) // 2 * 2 :],
        ]
    return wrappers[0]


def match(page: Node, wrapper: Node) -> Node:
    """Return the wrapper nodes that a page matches, with its blocks in their slots, plus its unmatched nodes."""

    def fill_node(ours: Node, theirs: Node) -> Node:
        stats = (
            theirs.pages,
            theirs.count,
            theirs.chars,
            theirs.link_chars,
            theirs.texts,
        )
        return Node(
            ours.label,
            ours.children,
            theirs.optional,
            ours.repeated or theirs.repeated,
            *stats,
            ours.blocks,
        )

    return _align_trees(page, wrapper, fill_node, keep_theirs=False)


def collapse_repeats(siblings: Sequence[Node]) -> Sequence[Node]:
    """Collapse consecutive repeats of a node or node sequence into one repeated node or group."""
    siblings = _collapse_runs(siblings) if len(siblings) > 1 else siblings
    width = 2
    labels = _get_labels(siblings)
    while 2 * width <= len(labels):
        if patterns := set(_find_tandem_repeats(labels, width)):
            siblings = _group_siblings(siblings, patterns)
            labels = _get_labels(siblings)
        width += 1
    return siblings


def to_json(wrapper: Node) -> str:
    """Serialize a wrapper to a single line of JSON."""

    def encode_node(node: Node) -> list:
        fields = [
            node.tag and node.label,
            len(node.children),
            node.optional + 2 * node.repeated,
            node.pages,
            node.count,
        ]
        return fields + (
            [node.chars, node.link_chars, list(node.texts.items()), node.blocks]
            if node.chars
            else []
        )

    return json.dumps(list(map(encode_node, wrapper.walk())), separators=(",", ":"))


def from_json(text: str) -> Node:
    """Deserialize a wrapper written by `to_json`."""
    stack: list[Node] = []
    for label, n_children, flags, pages, count, *extras in reversed(json.loads(text)):
        children = stack[(start := len(stack) - n_children) :]
        node = Node(
            label or _get_labels(children),
            children,
            bool(flags & 1),
            bool(flags & 2),
            pages,
            count,
        )
        if extras:
            node.chars, node.link_chars, node.texts, node.blocks = (
                *extras[:2],
                dict(extras[2]),
                tuple(extras[3]),
            )
        stack[start:] = [node]
    return stack[0]


def _merge_node_stats(
    ours: Node,
    theirs: Node,
    pages: int,
    texts: Mapping[int, int],
    blocks: tuple[int, ...],
) -> Node:
    label = ours.label
    if label != theirs.label:
        label = " ".join([ours.tag, *sorted(set(ours.names) & set(theirs.names))])
    flags = ours.optional or theirs.optional, ours.repeated or theirs.repeated
    sums = (
        ours.count + theirs.count,
        ours.chars + theirs.chars,
        ours.link_chars + theirs.link_chars,
    )
    return Node(label, ours.children, *flags, pages, *sums, texts, blocks)


def _mask_rare_nodes(siblings: Sequence[Node], min_pages: float) -> list[Node]:
    """Replace each run of siblings found on fewer than `min_pages` pages with a single wildcard."""
    runs = groupby(siblings, lambda node: node.pages < min_pages)
    return [
        node
        for is_rare, run in runs
        for node in ([Node(WILDCARD, (), True, True, 0, 0)] if is_rare else run)
    ]


def _align_trees(
    one: Node, other: Node, merge: _NodeMerger, keep_theirs: bool = True
) -> Node:
    """Merge two roots and all their corresponding descendants.

    Uses an explicit stack because pages may nest deeper than Python's recursion limit.
    """
    stack: list[tuple[Node, Node]] = []

    def merge_and_push(ours: Node, theirs: Node) -> Node:
        merged = merge(ours, theirs)
        if ours.children or theirs.children:
            stack.append((merged, theirs))
        return merged

    aligned = merge_and_push(one, other)
    while stack:
        node, their_node = stack.pop()
        node.children = _align_siblings(
            node.children, their_node.children, merge_and_push, keep_theirs
        )
    return aligned


def _align_siblings(
    ours: Sequence[Node], theirs: Sequence[Node], merge: _NodeMerger, keep_theirs: bool
) -> list[Node]:
    """Align two sibling lists, resolving mismatches as repeated groups, differing names, or else optional nodes."""
    if _get_labels(ours) == _get_labels(theirs):
        return list(map(merge, ours, theirs))
    patterns = {node.label for node in (*ours, *theirs) if not node.tag}
    ours, theirs, aligned = (
        _group_siblings(ours, patterns),
        _group_siblings(theirs, patterns),
        [],
    )

    def add_optional(left: Sequence[Node], right: Sequence[Node]) -> None:
        aligned.extend(
            replace(node, optional=True)
            for node in ([*left, *right] if keep_theirs else left)
        )

    for our_gap, their_gap, label_match in _resynchronise(
        ours, theirs, lambda node: node.label
    ):
        for left, right, tag_match in _resynchronise(
            our_gap, their_gap, lambda node: node.tag or node.label
        ):
            add_optional(left, right)
            if tag_match and (
                tag_match[0].tag != "div"
                or set(tag_match[0].names) & set(tag_match[1].names)
            ):
                aligned.append(merge(*tag_match))
            elif tag_match:
                add_optional(tag_match[:1], tag_match[1:])
        if label_match:
            aligned.append(merge(*label_match))
    return aligned


def _resynchronise(
    ours: Sequence[Node], theirs: Sequence[Node], key: Callable[[Node], Hashable]
) -> Iterator[tuple[Sequence[Node], Sequence[Node], tuple[Node, ...]]]:
    """Greedily align two sequences by `key`, advancing each time to the match with the lowest skip cost.

    Yields the nodes skipped on each side and the matching pair; the last item holds the unmatched tails and no pair.
    Ties go to the match that leaves the remaining lengths closest to equal.
    """
    positions_by_key = defaultdict(list)
    our_pos = 0
    their_pos = 0
    for pos, node in enumerate(theirs if ours else ()):
        positions_by_key[key(node)].append(pos)
    our_costs, their_costs = (
        [0, *accumulate(_SKIP_COSTS[node.optional] for node in side)]
        for side in (ours, theirs)
    )
    while True:
        best = None
        for our_end in range(
            our_pos, len(ours) if their_pos < len(theirs) else our_pos
        ):
            if best and our_costs[our_end] + their_costs[their_pos] > best[0]:
                break
            positions = positions_by_key.get(key(ours[our_end]), ())
            if (idx := bisect_left(positions, their_pos)) < len(positions):
                their_end = positions[idx]
                imbalance = abs(len(ours) - our_end - (len(theirs) - their_end))
                candidate = (
                    our_costs[our_end] + their_costs[their_end],
                    imbalance,
                    our_end,
                    their_end,
                )
                best = min(best or candidate, candidate)
        if best is None:
            yield ours[our_pos:], theirs[their_pos:], ()
            return
        *_, our_end, their_end = best
        yield ours[our_pos:our_end], theirs[their_pos:their_end], (
            ours[our_end],
            theirs[their_end],
        )
        our_pos, their_pos = our_end + 1, their_end + 1


def _get_labels(siblings: Sequence[Node]) -> tuple:
    return tuple([node.label for node in siblings])


def _find_tandem_repeats(labels: tuple, width: int) -> Iterator[tuple]:
    """Yield the label patterns of length `width` that repeat consecutively.

    Every such pattern spans an index that is a multiple of `width`, so only those indices are probed.
    """
    end = 0
    for pos in range(0, len(labels) - width, width):
        if pos >= end and labels[pos] == labels[pos + width]:
            start = end = pos
            while start and labels[start - 1] == labels[start - 1 + width]:
                start -= 1
            while end + width < len(labels) and labels[end] == labels[end + width]:
                end += 1
            if end - start >= width:
                yield labels[start : start + width]


def _group_siblings(siblings: Sequence[Node], patterns: set[tuple]) -> Sequence[Node]:
    """Group each span of siblings whose labels match one of `patterns`, then collapse consecutive repeats."""
    if not patterns:
        return siblings
    labels, widths, grouped, pos = (
        _get_labels(siblings),
        sorted(set(map(len, patterns))),
        [],
        0,
    )
    while pos < len(labels):
        pattern = next(
            (
                span
                for width in widths
                if (span := labels[pos : pos + width]) in patterns
            ),
            None,
        )
        members = siblings[pos : pos + len(pattern) if pattern else pos + 1]
        grouped.append(
            Node(pattern, members, pages=min(node.pages for node in members))
            if pattern
            else members[0]
        )
        pos += len(members)
    return _collapse_runs(grouped)


def _collapse_runs(siblings: Sequence[Node]) -> list[Node]:
    def merge_nodes(ours: Node, theirs: Node) -> Node:
        texts = {
            **theirs.texts,
            **{
                text: max(n, theirs.texts.get(text, 0))
                for text, n in ours.texts.items()
            },
        }
        return _merge_node_stats(
            ours,
            theirs,
            max(ours.pages, theirs.pages),
            texts,
            ours.blocks + theirs.blocks,
        )

    def merge_as_repeated(one: Node, other: Node) -> Node:
        merged = _align_trees(one, other, merge_nodes)
        merged.repeated = True
        return merged

    return [
        align_all(list(run), merge_as_repeated)
        for _, run in groupby(siblings, lambda node: node.label)
    ]
