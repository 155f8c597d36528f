"""Simple tree matching (Yang, 1991) and template tree induction (Zhai and Liu, WWW 2005)."""

from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from math import isqrt
from typing import NamedTuple

import numpy as np

from kithstars.llm.page_trees import Node

# Match weight for two nodes with equal hints. Nodes with different hints have weight 1.
FULL_MATCH = 3


class Template:
    """An ordered tree of *slots* that the page trees of a single host are aligned to."""

    def __init__(self, trees: Sequence[Sequence[Node]]):
        self.slots = list(trees[0])
        self._children = _build_child_lists(self.slots)
        for tree in trees[1:]:
            self._absorb(tree)

    def align(self, tree: Sequence[Node]) -> dict[int, int]:
        """Map nodes to slots by a maximum-weight matching preserving ancestry and sibling order.

        Only nodes with equal tags can match. Equal hints triple the weight of a match.
        """
        children = _build_child_lists(tree)
        matcher = _Matcher()
        node_shapes = matcher.shapes_of(tree, children)
        slot_shapes = matcher.shapes_of(self.slots, self._children)
        node_to_slot, stack = {}, [(0, 0)]
        while stack:
            node, slot = stack.pop()
            node_to_slot[node] = slot
            nodes, slots = children[node], self._children[slot]
            pairs = matcher.pairs(
                [node_shapes[n] for n in nodes], [slot_shapes[n] for n in slots]
            )
            stack += [(nodes[left], slots[right]) for left, right in pairs]
        return node_to_slot

    def as_tree(self) -> list[Node]:
        """Return the slots in document order. ``Template([tree])`` rebuilds the template."""
        tree, stack = [], [(0, -1)]
        while stack:
            slot, parent = stack.pop()
            stack += [(child, len(tree)) for child in reversed(self._children[slot])]
            tree.append(self.slots[slot]._replace(parent=parent))
        return tree

    def _absorb(self, tree: Sequence[Node]) -> None:
        """Insert a new slot for each unmatched node, directly after its previous sibling's slot."""
        node_to_slot = self.align(tree)
        for node, children in enumerate(_build_child_lists(tree)):
            insertions, previous_slot = {}, None
            for child in children:
                if child in node_to_slot:
                    previous_slot = node_to_slot[child]
                else:
                    node_to_slot[child] = len(self.slots)
                    insertions.setdefault(previous_slot, []).append(len(self.slots))
                    self.slots.append(tree[child]._replace(parent=node_to_slot[node]))
                    self._children.append([])
            siblings = insertions.get(None, [])
            for slot in self._children[node_to_slot[node]]:
                siblings += [slot, *insertions.get(slot, ())]
            self._children[node_to_slot[node]] = siblings


class _Shape(NamedTuple):
    """A subtree signature: its root label, child shape ids and node count."""

    tag: str
    hints: str
    children: tuple[int, ...]
    size: int


class _Matcher:
    """Aligns sibling lists. Identical subtrees share a shape id and its memoized match weights."""

    def __init__(self):
        self._shapes: list[_Shape] = []
        self._numbers: dict[_Shape, int] = {}
        self._weight = lru_cache(maxsize=65_536)(self._weigh)

    def shapes_of(self, tree: Sequence[Node], children: list[list[int]]) -> list[int]:
        """Return the shape id of each node. ``tree`` must list parents before their children."""
        shape_ids = [0] * len(tree)
        for node in reversed(range(len(tree))):
            child_shape_ids = tuple(shape_ids[child] for child in children[node])
            size = 1 + sum(self._shapes[shape_id].size for shape_id in child_shape_ids)
            shape = _Shape(tree[node].tag, tree[node].hints, child_shape_ids, size)
            shape_ids[node] = self._numbers.setdefault(shape, len(self._shapes))
            if shape_ids[node] == len(self._shapes):
                self._shapes.append(shape)
        return shape_ids

    def pairs(
        self, left: Sequence[int], right: Sequence[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield the index pairs of a maximum-weight matching between two lists of shape ids.

        Ties resolve to the earliest indices. To limit memory on long lists, only checkpoint rows of
        the dynamic programming table are stored, and the rest are recomputed during traceback.
        """
        prefix_length = _common_prefix_length(left, right)
        yield from zip(range(prefix_length), range(prefix_length))
        left = left[prefix_length:]
        right = right[prefix_length:]
        if not left or not right:
            return
        step, column = isqrt(len(left)) + 1, len(right)
        checkpoints = islice(self._rows(left, right), 0, None, step)
        for start, checkpoint in reversed(
            list(zip(range(0, len(left), step), checkpoints))
        ):
            rows = list(self._rows(left[start : start + step], right, checkpoint))
            for i in reversed(range(len(rows) - 1)):
                previous, row = rows[i], rows[i + 1]
                column = int(row.searchsorted(row[column]))
                if previous[column] < row[column]:
                    column -= 1
                    yield prefix_length + start + i, prefix_length + column

    def _weigh(self, left_id: int, right_id: int) -> int:
        left_shape = self._shapes[left_id]
        right_shape = self._shapes[right_id]
        if left_shape.tag != right_shape.tag:
            return 0
        prefix_length = _common_prefix_length(left_shape.children, right_shape.children)
        weight = FULL_MATCH if left_shape.hints == right_shape.hints else 1
        weight += FULL_MATCH * sum(
            self._shapes[child].size for child in left_shape.children[:prefix_length]
        )
        left = left_shape.children[prefix_length:]
        right = right_shape.children[prefix_length:]
        if left and right:
            weight += int(deque(self._rows(left, right), maxlen=1)[0][-1])
        return weight

    def _rows(
        self,
        left: Sequence[int],
        right: Sequence[int],
        initial_row: np.ndarray | None = None,
    ) -> Iterator[np.ndarray]:
        """Yield one row per prefix of ``left``: its best weight against each ``right`` prefix."""
        shape_to_index: dict[int, int] = {}
        indices = np.array(
            [shape_to_index.setdefault(shape, len(shape_to_index)) for shape in right]
        )
        yield (
            row := (
                np.zeros(len(right) + 1, np.int32)
                if initial_row is None
                else initial_row
            )
        )
        for shape in left:
            weights = np.array(
                [self._weight(shape, other) for other in shape_to_index], np.int32
            )
            previous, row = row, row.copy()
            np.maximum(previous[1:], previous[:-1] + weights[indices], out=row[1:])
            yield np.maximum.accumulate(row, out=row)


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _build_child_lists(tree: Sequence[Node]) -> list[list[int]]:
    children = [[] for _ in tree]
    for index, node in enumerate(tree[1:], start=1):
        children[node.parent].append(index)
    return children
