"""Compressing vectors to short codes: one codebook entry for each part of a vector.

Codebooks are learned by Lloyd's algorithm on integers, so results don't depend on
how rows are spread. Each slice of vectors keeps a cover tree for every part
position. A node stands for all points below it, which lie within its radius. If
the entry nearest to its centre is nearer by more than twice that radius than any
other, the whole subtree belongs to it, and cumulative sums over the points in tree
order give its share of the new entry. Only where that is open do the children
decide, and below the lowest nodes every point is compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.batches import saved

STEPS = 4096  # steps per unit that components are rounded down to
# Components beyond this would overflow squared distances.
LARGEST = 1 << 15
TREE_POINTS = 2048
# A node of no more points has no children.
LEAF_POINTS = 16


class Tree(NamedTuple):
    """Points in tree order: ``order`` says which point is where.

    Node i stands for the points at ``first[i]`` to ``last[i]``, the first of which
    is its centre; its children are the nodes ``child[i]`` to ``child_end[i]``.
    """

    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    child_end: np.ndarray


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def _children(points: np.ndarray, order: np.ndarray, node: np.ndarray, reach: float) -> np.ndarray:
    """The centre of each place in ``order``: those of a node are more than ``reach`` apart and have all its points within it."""
    centre = np.full(len(order), -1)
    left = np.arange(len(order))
    while len(left):
        _, first, which = np.unique(node[left], return_index=True, return_inverse=True)
        chosen = left[first][which]
        near = _squared(points[order[left]], points[order[chosen]]) <= reach * reach
        centre[left[near]] = chosen[near]
        left = left[~near]
    return centre


def cover_tree(points: np.ndarray) -> Tree:
    """A tree in which the reach of a level is half that of the one above."""
    order = np.arange(len(points))
    level = (np.zeros(1, np.int64), np.array([len(points)]))
    done: list[list[np.ndarray]] = []
    above = 0  # nodes in the levels before this one
    while len(level[0]):
        first, last = level
        sizes = last - first
        place = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        away = _squared(points[order[place]], np.repeat(points[order[first]], sizes, 0))
        radius = np.sqrt(np.maximum.reduceat(away, np.cumsum(sizes) - sizes))
        split = (sizes > LEAF_POINTS) & (radius > 0)
        child = np.zeros((2, len(first)), np.int64)
        level = (first[:0], last[:0])
        if split.any():
            inner = np.repeat(split, sizes)
            node = np.repeat(np.arange(len(first)), sizes)[inner]
            place = place[inner]
            centre = _children(points, order[place], node, float(radius[split].max()) / 2)
            by_centre = np.argsort(centre, kind="stable")  # a node's centres lie within its range, so nodes stay apart
            order[place] = order[place[by_centre]]
            begin = np.flatnonzero(np.diff(centre[by_centre], prepend=-1))
            level = (place[begin], np.append(place[begin[1:] - 1], place[-1]) + 1)
            parent = node[begin]
            child[0, split] = above + len(first) + np.searchsorted(parent, np.flatnonzero(split))
            child[1, split] = above + len(first) + np.searchsorted(parent, np.flatnonzero(split), "right")
        done.append([first, last, radius, *child])
        above += len(first)
    return Tree(order, *(np.concatenate(column) for column in zip(*done)))


def nearest(points: np.ndarray, tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``first, last, entry``: ranges of the tree order and the entry that is nearest to all points there, of equal ones the first."""
    found = []
    nodes = np.zeros(min(len(points), 1), np.int64)
    while len(nodes):
        first, last = tree.first[nodes], tree.last[nodes]
        away = _squared(points[tree.order[first], None], entries)
        two = np.sqrt(np.partition(away, 1, axis=1)[:, :2]) if len(entries) > 1 else np.array([[0, np.inf]])
        # A little more than needed, for what square roots are rounded by.
        settled = two[:, 1] - two[:, 0] > 2 * tree.radius[nodes] + 1e-6 * (1 + two[:, 1])
        found.append((first[settled], last[settled], away[settled].argmin(1)))
        child, end = tree.child[nodes], tree.child_end[nodes]
        lowest, inner = ~settled & (child == end), ~settled & (child < end)
        for begin, stop, into in ((first[lowest], last[lowest], None), (child[inner], end[inner], "nodes")):
            sizes = stop - begin
            each = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            if into:
                nodes = each
            else:
                found.append((each, each + 1, _squared(points[tree.order[each], None], entries).argmin(1)))
    return tuple(np.concatenate(column) if found else np.zeros(0, np.int64) for column in zip(*found)) if found else (nodes, nodes, nodes)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows whose ``embedding`` has finite components only, as whole steps."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull() & finite).where(
        F.forall("embedding", lambda x: F.abs(x) <= LARGEST) | F.raise_error(F.lit(f"vector components beyond {LARGEST}")).cast("boolean")
    )
    return kept.select("vec_id", "label", steps.alias("vector"))


def _matrix(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """The vectors as one array of (part, row, component)."""
    rows = vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), parts, width)
    return np.ascontiguousarray(rows.transpose(1, 0, 2))


def grow_trees(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """The vectors in rows of up to ``TREE_POINTS``, each with the cover tree of every part position."""
    fields = ["vec_id", "label"]
    lists = ", ".join(f"{name}s array<{vectors.schema[name].dataType.simpleString()}>" for name in fields)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TREE_POINTS):
                some = batch.slice(at, TREE_POINTS)
                points = _matrix(some["vector"], parts, width)
                trees = [[column.tobytes() for column in cover_tree(part)] for part in points]
                whole = pa.array([0, len(some)], pa.int32())
                columns = [pa.ListArray.from_arrays(whole, some[name]) for name in fields]
                columns += [pa.array([points.tobytes()]), pa.array([trees], pa.list_(pa.list_(pa.binary())))]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_ids", "labels", "points", "trees"])

    return vectors.mapInArrow(grow, f"{lists}, points binary, trees array<array<binary>>")


def _each_tree(batch: pa.RecordBatch, parts: int, width: int) -> Iterator[tuple[int, np.ndarray, list[Tree]]]:
    """The row, its points and their trees."""
    kinds = [np.float64 if name == "radius" else np.int64 for name in Tree._fields]
    for row in range(len(batch)):
        points = np.frombuffer(batch["points"][row].as_py(), np.int64).reshape(parts, -1, width)
        trees = batch["trees"][row].as_py()
        yield row, points, [Tree(*map(np.frombuffer, tree, kinds)) for tree in trees]


def improved(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the mean of the parts nearest to it, rounded down."""
    parts, size, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, size, width + 1), np.int64)  # the last is the number of points
        for batch in batches:
            for _, points, grown in _each_tree(batch, parts, width):
                for part, tree in enumerate(grown):
                    ones = np.ones((len(tree.order), 1), np.int64)
                    sums = np.cumsum(np.append(points[part][tree.order], ones, 1), 0)
                    sums = np.insert(sums, 0, 0, 0)
                    first, last, entry = nearest(points[part], tree, codebooks[part])
                    np.add.at(total[part], entry, sums[last] - sums[first])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    summed = trees.select("points", "trees").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(parts * size * (width + 1), np.int64)
    total[summed["place"].to_numpy()] = summed["total"].to_numpy()
    total = total.reshape(parts, size, width + 1)
    return np.where(total[..., -1:] > 0, total[..., :-1] // np.maximum(total[..., -1:], 1), codebooks)


def encoded(trees: DataFrame, codebooks: np.ndarray, id_type: str, label_type: str) -> DataFrame:
    """``vec_id, label, code, error``: the entry of each part, and the squared distances to them added up."""
    parts, _, width = codebooks.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, points, grown in _each_tree(batch, parts, width):
                codes = np.empty((points.shape[1], parts), np.uint8)
                for part, tree in enumerate(grown):
                    first, last, entry = nearest(points[part], tree, codebooks[part])
                    begin = np.argsort(first)
                    codes[tree.order, part] = np.repeat(entry[begin], (last - first)[begin])
                error = sum(_squared(points[part], codebooks[part][codes[:, part]]) for part in range(parts))
                names = ["vec_id", "label", "code", "error"]
                columns = [batch["vec_ids"][row].values, batch["labels"][row].values, pa.array([c.tobytes() for c in codes]), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return trees.mapInArrow(encode, f"vec_id {id_type}, label {label_type}, code binary, error long")


class Compressed(NamedTuple):
    """``codes`` has ``vec_id, label, code, error``; ``codebooks`` is an array of (part, entry, component)."""

    codes: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers between commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Compressed:
    """Codes for the rows of ``vectors`` (vec_id, embedding, label) and the codebooks that they refer to.

    Components are rounded down to whole 4096ths. A codebook starts as that part of
    the vectors with the smallest ids and is improved ``rounds`` times; an entry
    that is nearest to no part stays. Of equally near entries the first counts.
    Rows without an id or a vector, with a component that is null or not finite, or
    with another number of components than the first vector by id are left out. If
    that number can't be cut into equal ``parts``, or a component is beyond 32768,
    an error is raised. Repeated rows count as often as they occur. Without usable
    rows there are no codes and the codebooks are empty. Other columns are ignored.
    """
    whole = whole_vectors(vectors.where("vec_id is not null"))
    first = whole.orderBy("vec_id", "vector").limit(1).select(F.size("vector")).first()
    size = first[0] if first else 0
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    whole = whole.where(F.size("vector") == size)
    start = [row.vector for row in whole.orderBy("vec_id", "vector").limit(entries).select("vector").collect()]
    codebooks = np.array(start, np.int64).reshape(len(start), parts, size // parts).transpose(1, 0, 2)
    trees = saved(grow_trees(whole, parts, size // parts), "cover-trees", compression="zstd")
    if size:
        for _ in range(rounds):
            codebooks = improved(trees, codebooks)
    types = (whole.schema[name].dataType.simpleString() for name in ("vec_id", "label"))
    return Compressed(saved(encoded(trees, codebooks, *types), "vector-codes"), codebooks)
