"""Wrapper induction: infer union-free regular expressions over tags and texts by aligning pages.

A wrapper is a sequence of groups, and each element in it contains another such sequence. There is no alternation. When
two wrappers are aligned, every mismatch is resolved by generalizing the expression (Crescenzi, Mecca and
Merialdo, 2001):

- differing texts become a *slot*, which tracks the length and cardinality of its texts;
- an element that only repeats its neighbor is merged with it into a *repeated* group, ``(...)+``;
- any other element missing from one side becomes *optional*, ``...?``.
"""

from __future__ import annotations

import json
from array import array
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple
from zlib import crc32

import xxhash

from zoneflow.llm.markup import Element, Tag, Text

TEXT_SLOT = Tag("#text")
# Prose block tags. Unlike layout containers, these can appear in any number and order.
PROSE_TAGS = {
    TEXT_SLOT.name,
    *"blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split(),
}

# Size of the k-minimum-values (KMV) sketch that estimates the number of distinct texts in a slot.
_SKETCH_SIZE = 16
_MAX_TANDEM_REPEAT_LENGTH = 4
# Alignment is quadratic, so when both sequences exceed this length they are aligned in segments between anchors.
_LONG_SEQUENCE_THRESHOLD = 48


@dataclass(slots=True)
class WrapperNode:
    """An element or slot observed ``count`` times. Slots track the total ``chars`` and ``link_chars`` of their texts.

    ``texts`` is None unless the node occurs in the current page, in which case a slot stores that page's texts there.
    """

    tag: Tag
    groups: list[NodeGroup]
    count: int
    optional: bool = False
    chars: int = 0
    link_chars: int = 0
    sketch: Sequence[int] = ()
    texts: Sequence[Text] | None = None

    def children(self) -> list[WrapperNode]:
        """Return the direct children of this node."""
        return [child for group in self.groups for child in group.parts]

    def walk(self) -> Iterator[WrapperNode]:
        """Yield this node and all its descendants, depth first."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children()

    def variety(self) -> float:
        """Estimate the fraction of a slot's texts that are distinct: near 0 for boilerplate, 1 if all are unique."""
        distinct_count = (
            len(self.sketch)
            if len(self.sketch) < _SKETCH_SIZE
            else (_SKETCH_SIZE - 1) * 2**32 / self.sketch[-1]
        )
        return min(1, distinct_count / self.count)

    def __str__(self) -> str:
        name = ".".join([self.tag.name, *self.tag.words.split()])
        return (
            name
            if self.tag == TEXT_SLOT
            else f"<{name}>{''.join(map(str, self.groups))}</>"
        ) + "?" * self.optional


class NodeGroup(NamedTuple):
    """A single node, or a ``repeated`` sequence of nodes with distinct tags."""

    parts: list[WrapperNode]
    repeated: bool

    def __str__(self) -> str:
        return (
            f"({''.join(map(str, self.parts))})+"
            if self.repeated
            else str(self.parts[0])
        )


def build_wrapper(page: Element) -> WrapperNode:
    """Build the wrapper for a single page, collapsing repeated elements and storing its texts in the slots."""
    return _merge_siblings([page])


def _merge_siblings(nodes: list[Element] | list[Text]) -> WrapperNode:
    """Merge siblings with the same tag into one wrapper node."""
    if isinstance(nodes[0], Text):
        sketch = sorted({crc32(text.value.encode()) for text in nodes})[:_SKETCH_SIZE]
        chars = sum(len(text.value) for text in nodes)
        link_chars = sum(text.link_chars for text in nodes)
        return WrapperNode(
            TEXT_SLOT, [], len(nodes), False, chars, link_chars, sketch, nodes
        )
    if all(
        len(node.children) == 1 and isinstance(node.children[0], Text) for node in nodes
    ):
        return WrapperNode(
            nodes[0].tag,
            [NodeGroup([_merge_siblings([node.children[0] for node in nodes])], False)],
            len(nodes),
            texts=(),
        )
    if len(nodes) == 1:
        return WrapperNode(
            nodes[0].tag,
            list(map(_build_group, _split_repeated_runs(nodes[0].children))),
            1,
            texts=(),
        )
    return generalize(
        _merge_siblings(nodes[: len(nodes) // 2]),
        _merge_siblings(nodes[len(nodes) // 2 :]),
    )


def _get_tag(node: Element | Text) -> Tag:
    return node.tag if isinstance(node, Element) else TEXT_SLOT


def _split_repeated_runs(siblings: list[Element | Text]) -> list[list[Element | Text]]:
    """Split siblings into runs: spans between prose blocks with the same tag, or tandem repeats of containers."""
    if len(siblings) < 2:
        return [siblings] if siblings else []
    tags = list(map(_get_tag, siblings))
    last_prose_index = {
        tag: index for index, tag in enumerate(tags) if tag.name in PROSE_TAGS
    }
    child_tag_sets = (
        set(map(_get_tag, node.children)) if isinstance(node, Element) else None
        for node in siblings
    )
    signatures = [
        tag if tag in last_prose_index else (tag, child_tags)
        for tag, child_tags in zip(tags, child_tag_sets, strict=True)
    ]
    runs, run_end = [], -1
    for index, node in enumerate(siblings):
        if index > run_end:
            runs.append([])
        runs[-1].append(node)
        if tags[index] in last_prose_index:
            run_end = max(run_end, last_prose_index[tags[index]])
            continue
        for size in range(1, _MAX_TANDEM_REPEAT_LENGTH + 1):
            if (
                signatures[index : index + size]
                == signatures[index + size : index + 2 * size]
            ):
                run_end = max(run_end, index + 2 * size - 1)
    return runs


def _build_group(run: list[Element | Text]) -> NodeGroup:
    if len(run) == 1:
        return NodeGroup([_merge_siblings(run)], False)
    nodes_by_tag = defaultdict(list)
    for node in run:
        nodes_by_tag[_get_tag(node)].append(node)
    merged_nodes = list(map(_merge_siblings, nodes_by_tag.values()))
    if list(map(_get_tag, run)) != list(nodes_by_tag) * (len(run) // len(nodes_by_tag)):
        merged_nodes = [
            replace(merged_node, optional=True) for merged_node in merged_nodes
        ]
    return NodeGroup(merged_nodes, True)


def generalize(ours: WrapperNode, theirs: WrapperNode) -> WrapperNode:
    """Merge two wrappers with the same tag into one that matches anything either does, combining their statistics."""
    return WrapperNode(
        ours.tag,
        _merge_sequences(ours.groups, theirs.groups),
        ours.count + theirs.count,
        ours.optional or theirs.optional,
        ours.chars + theirs.chars,
        ours.link_chars + theirs.link_chars,
        ours.sketch and sorted({*ours.sketch, *theirs.sketch})[:_SKETCH_SIZE],
        theirs.texts if ours.texts is None else [*ours.texts, *(theirs.texts or ())],
    )


def _merged(ours: NodeGroup, theirs: NodeGroup) -> NodeGroup:
    unmatched = {node.tag: node for node in theirs.parts}
    merged_nodes = [
        (
            generalize(node, unmatched.pop(node.tag))
            if node.tag in unmatched
            else replace(node, optional=True)
        )
        for node in ours.parts
    ]
    return NodeGroup(
        merged_nodes + [replace(node, optional=True) for node in unmatched.values()],
        ours.repeated or theirs.repeated,
    )


def _inner_tags(group: NodeGroup) -> set[tuple[Tag, Tag]]:
    return {
        (node.tag, child.tag)
        for node in group.parts
        for child in node.children() or [node]
    }


def _match_features(group: NodeGroup) -> set:
    """Return the features used to score a match beyond the tag: descendant tags, link density and text hashes."""
    subtree_nodes = [descendant for node in group.parts for descendant in node.walk()]
    text_hashes = {node.sketch[0] for node in subtree_nodes if node.sketch}
    return {
        (node.tag, 2 * node.link_chars > node.chars) for node in subtree_nodes
    } | text_hashes


def _jaccard_similarity(ours: set, theirs: set) -> float:
    return len(ours & theirs) / len(ours | theirs)


def _merge_sequences(ours: list[NodeGroup], theirs: list[NodeGroup]) -> list[NodeGroup]:
    """Align two sequences and resolve their mismatches."""
    if [group.parts[0].tag for group in ours] == [
        group.parts[0].tag for group in theirs
    ]:
        return list(map(_merged, ours, theirs))
    groups, after_mismatch = [], False
    for our_group, their_group in _align_sequences(ours, theirs):
        is_mismatch = not (our_group and their_group)
        group = (
            (our_group or their_group)
            if is_mismatch
            else _merged(our_group, their_group)
        )
        if (
            groups
            and (is_mismatch or after_mismatch)
            and _jaccard_similarity(_inner_tags(groups[-1]), _inner_tags(group)) > 0.5
        ):
            groups[-1] = NodeGroup(_merged(groups[-1], group).parts, True)
        else:
            groups.append(
                _merged(group, NodeGroup([], False)) if is_mismatch else group
            )
        after_mismatch = is_mismatch
    return groups


def _align_sequences(
    ours: list[NodeGroup], theirs: list[NodeGroup]
) -> Iterator[tuple[NodeGroup | None, NodeGroup | None]]:
    """Yield the groups of both sequences in order, each paired with its match or None."""
    our_start = their_start = 0
    for i, j in (
        _find_anchors(ours, theirs)
        if min(len(ours), len(theirs)) > _LONG_SEQUENCE_THRESHOLD
        else ()
    ):
        yield from _find_best_alignment(ours[our_start:i], theirs[their_start:j])
        yield ours[i], theirs[j]
        our_start, their_start = i + 1, j + 1
    yield from _find_best_alignment(ours[our_start:], theirs[their_start:])


def _index_unique_features(groups: list[NodeGroup]) -> dict[tuple, int]:
    """Map each (tag, feature) pair that occurs in exactly one group to that group's index."""
    occurrences = [
        ((group.parts[0].tag, feature), index)
        for index, group in enumerate(groups)
        for feature in _match_features(group)
    ]
    counts = Counter(feature for feature, _ in occurrences)
    return {feature: index for feature, index in occurrences if counts[feature] == 1}


def _find_anchors(
    ours: list[NodeGroup], theirs: list[NodeGroup]
) -> list[tuple[int, int]]:
    """Return the longest increasing subsequence of index pairs whose groups share a unique feature."""
    our_index = _index_unique_features(ours)
    their_index = _index_unique_features(theirs)
    matches = {
        (our_index[feature], their_index[feature])
        for feature in our_index.keys() & their_index.keys()
    }
    tails, predecessors = [], {}
    for match in sorted(matches, key=lambda match: (match[0], -match[1])):
        length = bisect_left(tails, match[1], key=lambda tail: tail[1])
        predecessors[match] = tails[length - 1] if length else None
        tails[length : length + 1] = [match]
    anchors = tails[-1:]
    while anchors and predecessors[anchors[-1]]:
        anchors.append(predecessors[anchors[-1]])
    return anchors[::-1]


def _find_best_alignment(
    ours: list[NodeGroup], theirs: list[NodeGroup]
) -> Iterator[tuple[NodeGroup | None, NodeGroup | None]]:
    """Yield the group pairs of the alignment that maximizes total similarity, in order, with None marking a gap."""
    left, right = (
        [
            ({node.tag for node in group.parts}, _match_features(group))
            for group in groups
        ]
        for groups in (ours, theirs)
    )
    scores = [array("d", [0]) * (len(theirs) + 1) for _ in range(len(ours) + 1)]
    for i, (our_tags, our_features) in reversed(list(enumerate(left))):
        for j, (their_tags, their_features) in reversed(list(enumerate(right))):
            match_score = (
                scores[i + 1][j + 1]
                + 0.1
                + _jaccard_similarity(our_features, their_features)
                if our_tags & their_tags
                else 0
            )
            scores[i][j] = max(match_score, scores[i + 1][j], scores[i][j + 1])
    i = j = 0
    while i < len(ours) or j < len(theirs):
        skip_ours = i < len(ours) and scores[i][j] == scores[i + 1][j]
        skip_theirs = not skip_ours and scores[i][j] == scores[i][j + 1]
        yield None if skip_theirs else ours[i], None if skip_ours else theirs[j]
        i, j = i + (not skip_theirs), j + (not skip_ours)


def _path(parent_hash: int, tag: Tag) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(tag).encode(), parent_hash) >> 1


def get_path_hashes(wrapper: WrapperNode) -> set[int]:
    """Return the hash of the tag path to each descendant. Alignment only merges nodes with the same path."""
    path_hashes, stack = set(), [(wrapper, 0)]
    while stack:
        node, parent_hash = stack.pop()
        for child in node.children():
            path_hashes.add(path_hash := _path(parent_hash, child.tag))
            stack.append((child, path_hash))
    return path_hashes


def prune_paths(wrapper: WrapperNode, path_hashes: Container[int]) -> WrapperNode:
    """Return the wrapper without the subtrees at ``path_hashes``, as computed by :func:`get_path_hashes`."""

    def prune(node: WrapperNode, parent_hash: int) -> WrapperNode:
        groups = []
        for children, repeated in node.groups:
            if remaining_children := [
                prune(child, path_hash)
                for child in children
                if (path_hash := _path(parent_hash, child.tag)) not in path_hashes
            ]:
                groups.append(NodeGroup(remaining_children, repeated))
        return replace(node, groups=groups)

    return prune(wrapper, 0) if path_hashes else wrapper


def to_json(wrapper: WrapperNode) -> str:
    """Serialize a wrapper and its statistics to JSON, excluding page texts."""

    def serialize_node(node: WrapperNode) -> list:
        groups = [
            [list(map(serialize_node, group.parts)), group.repeated]
            for group in node.groups
        ]
        return [
            node.tag,
            groups,
            node.count,
            node.optional,
            node.chars,
            node.link_chars,
            node.sketch,
        ]

    return json.dumps(serialize_node(wrapper), separators=(",", ":"))


def from_json(stored: str) -> WrapperNode:
    """Deserialize a wrapper produced by :func:`to_json`."""

    def deserialize_node(fields: list) -> WrapperNode:
        tag, groups, *stats = fields
        return WrapperNode(
            Tag(*tag),
            [
                NodeGroup(list(map(deserialize_node, children)), repeated)
                for children, repeated in groups
            ],
            *stats,
        )

    return deserialize_node(json.loads(stored))
