"""Decision trees on binned features, grown best first by Spark jobs.

Every feature value is one of 64 bins, the last of them for missing values or
rare category codes.  A split is the set of bins that go left, so numbers,
categories and the side of missing values are handled alike.

Nodes with many rows are split from histograms that Spark adds up over all
tasks; of two siblings only the smaller one is counted, as the other is the
rest of their parent.  Once a node has at most ``LOCAL_ROWS`` rows they all go to
one task, which grows the whole subtree.  All trees of a call grow in the same
jobs.  The leaf with the largest gain is always split next, until the tree has its
leaves, so later passes only look at nodes that can still be among them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

BINS = 64
#: Bin of missing numbers and of category codes without a bin of their own.
OTHER = BINS - 1
#: Rows of a node from which one task grows the subtree; they take some 15 MB.
LOCAL_ROWS = 250_000

LEAF = -1


@dataclass
class Limits:
    leaves: int = 100
    rows: int = 40
    l2: float = 2.0


@dataclass
class Tree:
    """Nodes in the order in which they were made; node 0 is the root."""

    feature: list[int] = field(default_factory=list)      # LEAF where there is no split
    left_bins: list[int] = field(default_factory=list)    # bit b is set if bin b goes left
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)       # fall in training loss; of a leaf: by its best split
    sums: list[tuple[float, float, float]] = field(default_factory=list)  # rows, gradients, second derivatives

    def add(self, sums: Sequence[float]) -> int:
        for column, value in ((self.feature, LEAF), (self.left_bins, 0), (self.left, 0), (self.right, 0), (self.gain, 0.0)):
            column.append(value)
        self.sums.append(tuple(map(float, sums)))
        return len(self.sums) - 1

    def split(self, node: int, found: "Split") -> tuple[int, int]:
        self.feature[node], self.left_bins[node], self.gain[node] = found.feature, found.left_bins, found.gain
        self.left[node], self.right[node] = self.add(found.left), self.add(np.subtract(self.sums[node], found.left))
        return self.left[node], self.right[node]

    def values(self, l2: float) -> np.ndarray:
        """The Newton step of every node."""
        _, g, h = np.array(self.sums).T
        return -g / (h + l2)

    def best_first(self, leaves: int) -> "Tree":
        """The tree that splits the leaf with the largest gain first and stops at ``leaves`` leaves."""
        kept = Tree()
        heap = [(-self.gain[0], kept.add(self.sums[0]), 0)]
        while heap and len(kept.sums) < 2 * leaves - 1:
            _, new, old = heapq.heappop(heap)
            if self.feature[old] == LEAF:
                continue
            sides = self.left[old], self.right[old]
            kept.feature[new], kept.left_bins[new], kept.gain[new] = self.feature[old], self.left_bins[old], self.gain[old]
            kept.left[new], kept.right[new] = (kept.add(self.sums[side]) for side in sides)
            for at, side in zip((kept.left[new], kept.right[new]), sides):
                heapq.heappush(heap, (-self.gain[side], at, side))
        return kept


class Router:
    """A tree as arrays, to find the leaf of many rows at once."""

    def __init__(self, feature: Sequence[int], left_bins: Sequence[int], left: Sequence[int], right: Sequence[int]):
        feature = np.asarray(feature)
        own = np.arange(len(feature))
        self.feature = np.where(feature == LEAF, 0, feature)
        self.left_bins = np.array(left_bins, np.uint64)
        self.side = np.stack([np.where(feature == LEAF, own, right), np.where(feature == LEAF, own, left)], 1)  # leaves stay
        depth = np.zeros(len(feature), int)
        for node in own[feature != LEAF]:  # children come after their parents
            depth[self.side[node]] = depth[node] + 1
        self.depth = int(depth.max())

    def __call__(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of every row of ``bins`` (rows, features)."""
        at, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
        for _ in range(self.depth):
            left = self.left_bins[at] >> bins[rows, self.feature[at]].astype(np.uint64) & np.uint64(1)
            at = self.side[at, left.astype(np.int64)]
        return at


@dataclass
class Split:
    gain: float
    feature: int
    left_bins: int
    left: np.ndarray


def histogram(bins: np.ndarray, g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Rows, gradients and second derivatives by feature and bin, for ``bins`` (features, rows)."""
    found = np.empty((3, len(bins), BINS))
    for i, column in enumerate(bins):
        found[0, i] = np.bincount(column, minlength=BINS)
        found[1, i] = np.bincount(column, g, BINS)
        found[2, i] = np.bincount(column, h, BINS)
    return found


def best_split(counted: np.ndarray, categorical: np.ndarray, limits: Limits) -> Split | None:
    """The split with the largest gain, if any leaves enough rows on both sides.

    Numbers split at a bin, with missing values on the better side.  Category codes
    are ordered by their mean step first; rare codes always go right.
    """
    order = np.tile(np.arange(OTHER), (len(categorical), 1))
    n, g, h = counted[:, :, :OTHER]
    step = np.where(n > 0, g / (h + limits.l2), np.inf)  # codes without rows come last
    order[categorical] = np.argsort(step[categorical], axis=1, kind="stable")
    left = np.cumsum(np.take_along_axis(counted[:, :, :OTHER], order[None], 2), 2)
    left = np.stack([left, left + counted[:, :, OTHER:]], 1)
    whole = counted[:, :1].sum(2)[:, :, None, None]
    right = whole - left
    score = lambda side: side[1] ** 2 / (side[2] + limits.l2)
    gain = (score(left) + score(right) - score(whole)) / 2
    gain[np.minimum(left[0], right[0]) < limits.rows] = -np.inf
    gain[1, categorical] = -np.inf
    best = int(gain.argmax())
    missing_left, feature, last = np.unravel_index(best, gain.shape)
    if not gain.flat[best] > 1e-9:
        return None
    bits = [int(b) for b in order[feature, :last + 1] if not categorical[feature] or n[feature, b]]
    return Split(float(gain.flat[best]), int(feature), sum(1 << b for b in [*bits, *[OTHER] * int(missing_left)]),
                 left[:, missing_left, feature, last])


def grow_here(bins: np.ndarray, g: np.ndarray, h: np.ndarray, categorical: np.ndarray, limits: Limits) -> Tree:
    """Grow a tree from rows that are all at hand; ``bins`` is (features, rows)."""
    tree = Tree()
    tree.add((len(g), g.sum(), h.sum()))
    heap: list = []

    def look(node: int, rows: np.ndarray, counted: np.ndarray) -> None:
        if found := best_split(counted, categorical, limits):
            tree.gain[node] = found.gain
            heapq.heappush(heap, (-found.gain, node, rows, counted, found))

    look(0, np.arange(len(g)), histogram(bins, g, h))
    while heap and len(tree.sums) < 2 * limits.leaves - 1:
        _, node, rows, counted, found = heapq.heappop(heap)
        goes_left = (np.uint64(found.left_bins) >> bins[found.feature, rows].astype(np.uint64) & np.uint64(1)).astype(bool)
        sides = rows[goes_left], rows[~goes_left]
        small = int(len(sides[0]) > len(sides[1]))
        own = histogram(bins[:, sides[small]], g[sides[small]], h[sides[small]])
        each = (own, counted - own) if small == 0 else (counted - own, own)
        for child, part, hist in zip(tree.split(node, found), sides, each):
            look(child, part, hist)
    return tree


# --- many trees at once, over a table of rows ---------------------------------------------------

#: Rows for growing: bins is (features, rows) of bytes; g and h are doubles.
ROWS = "tree int, bins binary, g binary, h binary"
_NODES = [(c, pa.int64()) for c in ("tree", "top", "feature", "left_bins", "left", "right")] + [
    (c, pa.float64()) for c in ("gain", "n", "g", "h")]
_KINDS = {pa.int64(): "long", pa.float64(): "double"}


def _arrays(batch: pa.RecordBatch | pa.Table, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    g, h = (np.frombuffer(batch[c][row].as_buffer(), np.float64) for c in ("g", "h"))
    return np.frombuffer(batch["bins"][row].as_buffer(), np.uint8).reshape(-1, len(g)), g, h


def _open_nodes(tree: Tree, seen: set[int], leaves: int) -> list[int]:
    """Nodes not looked at yet that best-first growth may still split."""
    heap, made, found = [(-np.inf, 0)], 1, []
    while heap:
        _, node = heapq.heappop(heap)
        if node not in seen:
            found.append(node)
        elif tree.feature[node] != LEAF and made < leaves:
            made += 1
            for side in (tree.left[node], tree.right[node]):
                heapq.heappush(heap, (-tree.gain[side] if side in seen else -np.inf, side))
    return found


def grow_trees(rows: DataFrame, categorical: Sequence[np.ndarray], limits: Limits, about_rows: int,
               local_rows: int = LOCAL_ROWS) -> list[Tree]:
    """One tree for each item of ``categorical``, which marks the features of that tree that hold category codes.

    ``rows`` (see ``ROWS``) holds the tree number with blocks of its rows.  ``about_rows`` is the most that any tree
    has: if one task can take them, everything happens in a single job.
    """
    trees, seen = [Tree() for _ in categorical], [set() for _ in categorical]
    for tree in trees:
        tree.add((about_rows, 0, 0))
    known: dict[tuple[int, int], np.ndarray] = {}  # histograms of nodes whose children are still to be looked at
    if about_rows > local_rows:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while True:
            waiting = [(t, node) for t, tree in enumerate(trees) for node in _open_nodes(tree, seen[t], limits.leaves)]
            if not waiting:
                return [tree.best_first(limits.leaves) for tree in trees]
            large = [(t, node) for t, node in waiting if trees[t].sums[node][0] > local_rows]
            if large:
                _split_by_histogram(rows, trees, seen, known, large, categorical, limits)
            else:
                _split_locally(rows, trees, seen, waiting, categorical, limits)
    finally:
        if about_rows > local_rows:
            rows.unpersist()


def _routers(trees: list[Tree]) -> list[Router]:
    return [Router(t.feature, t.left_bins, t.left, t.right) for t in trees]


def _split_by_histogram(rows: DataFrame, trees: list[Tree], seen: list[set[int]], known: dict, large: list[tuple[int, int]],
                        categorical: Sequence[np.ndarray], limits: Limits) -> None:
    """Find the best split of the ``large`` nodes and their siblings, and make their children."""
    siblings = {}
    for t, tree in enumerate(trees):
        siblings |= {(t, a): (t, b, p) for p in range(len(tree.sums)) if tree.feature[p] != LEAF
                     for a, b in ((tree.left[p], tree.right[p]), (tree.right[p], tree.left[p]))}
    size = lambda key: (trees[key[0]].sums[key[1]][0], key)
    count = {min(key, siblings[key][:2], key=size) if key in siblings else key for key in large}
    routers = _routers(trees)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for row, t in enumerate(batch["tree"].to_pylist()):
                bins, g, h = _arrays(batch, row)
                leaf = routers[t](bins.T)
                for key in count:
                    if key[0] == t and len(at := np.flatnonzero(leaf == key[1])):
                        total[key] = total.get(key, 0) + histogram(bins[:, at], g[at], h[at])
        yield pa.RecordBatch.from_pydict({
            "tree": pa.array([t for t, _ in total], pa.int32()), "node": pa.array([n for _, n in total], pa.int32()),
            "sums": pa.array([x.tobytes() for x in total.values()], pa.binary())})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, first = 0, None
        for batch in batches:
            first = first or batch.slice(0, 1)
            for sums in batch["sums"]:
                total = total + np.frombuffer(sums.as_buffer())
        yield pa.RecordBatch.from_pydict({"tree": first["tree"], "node": first["node"], "sums": pa.array([total.tobytes()], pa.binary())})

    kind = "tree int, node int, sums binary"
    counted = rows.mapInArrow(partial, kind).groupBy("tree", "node").applyInArrow(add_up, kind).toArrow()
    for t, node, sums in zip(*(counted[c].to_pylist() for c in ("tree", "node", "sums"))):
        known[t, node] = np.frombuffer(sums).reshape(3, -1, BINS)
        if (t, node) in siblings:
            _, other, parent = siblings[t, node]
            known[t, other] = known.pop((t, parent)) - known[t, node]
    for t, node in {*large, *count, *(siblings[key][:2] for key in count if key in siblings)}:
        tree = trees[t]
        if (t, node) not in known:  # no rows at all
            tree.sums[node] = (0.0, 0.0, 0.0)
        elif node == 0:
            tree.sums[0] = tuple(known[t, 0][:, 0].sum(1))
        found = best_split(known[t, node], categorical[t], limits) if (t, node) in known else None
        seen[t].add(node)
        if found:
            tree.split(node, found)
        else:
            known.pop((t, node), None)


def _split_locally(rows: DataFrame, trees: list[Tree], seen: list[set[int]], waiting: list[tuple[int, int]],
                   categorical: Sequence[np.ndarray], limits: Limits) -> None:
    """Grow the subtrees of the ``waiting`` nodes, each in one task."""
    routers, wanted = _routers(trees), set(waiting)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, t in enumerate(batch["tree"].to_pylist()):
                bins, g, h = _arrays(batch, row)
                leaf = routers[t](bins.T)
                tops = [node for node in np.unique(leaf).tolist() if (t, node) in wanted]
                parts = [np.flatnonzero(leaf == node) for node in tops]
                yield pa.RecordBatch.from_pydict({
                    "tree": pa.array([t] * len(tops), pa.int32()), "top": pa.array(tops, pa.int32()),
                    **{name: pa.array([np.ascontiguousarray(x[..., at]).tobytes() for at in parts], pa.binary())
                       for name, x in (("bins", bins), ("g", g), ("h", h))}})

    def grow(table: pa.Table) -> pa.Table:
        t, top = table["tree"][0].as_py(), table["top"][0].as_py()
        parts = [_arrays(table, row) for row in range(table.num_rows)]
        made = grow_here(*(np.concatenate(x, -1) for x in zip(*parts)), categorical[t], limits)
        n, g, h = zip(*made.sums)
        return pa.table([np.full(len(n), t), np.full(len(n), top), made.feature, np.array(made.left_bins, np.uint64).view(np.int64),
                         made.left, made.right, made.gain, n, g, h], pa.schema(_NODES))

    grown = (rows.mapInArrow(deal, ROWS.replace("bins", "top int, bins", 1)).groupBy("tree", "top")
             .applyInArrow(grow, ", ".join(f"{c} {_KINDS[k]}" for c, k in _NODES)).toArrow().to_pandas())
    for (t, top), nodes in grown.groupby(["tree", "top"]):
        tree = trees[t]
        place = [top, *range(len(tree.sums), len(tree.sums) + len(nodes) - 1)]
        for _ in place[1:]:
            tree.add((0, 0, 0))
        for at, node in zip(place, nodes.itertuples()):
            tree.sums[at], tree.gain[at], tree.feature[at] = (node.n, node.g, node.h), node.gain, node.feature
            tree.left_bins[at] = node.left_bins % (1 << BINS)
            tree.left[at], tree.right[at] = place[node.left], place[node.right]
        seen[t].update(place)
    for t, top in waiting:
        if top not in seen[t]:  # the bag of this tree is empty
            trees[t].sums[top] = (0.0, 0.0, 0.0)
            seen[t].add(top)
