"""Hard negatives: rows of other labels that score almost as high against an anchor as one of its own label.

Vectors are compared by inner product of whole numbers. All rows are indexed in cover trees, one per few thousand
rows, which are stored as a table. For the trees, each vector gets one more component that brings it to the
length of the longest, so the nearest vector is the one with the highest inner product. A node covers its vectors
within a radius; the product with its centre and that radius bound the score of everything below it.

A task takes some anchors through one tree after another, best node first. It passes over nodes whose bounds lie
outside an anchor's window of scores or below what it has found, and scores the vectors of leaves exactly. So
results are exact however well the bounds work; vectors without clusters cost a comparison with every row.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.dataset
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.llm.storage import shared_folder

POSITIVES, NEGATIVES = 5, 5
#: A negative scores at least this many percent of the positive, and no more than it.
LOWEST_PERCENT = 80
#: Components are multiplied by this and rounded down.
SCALE = 256
TREE_ROWS, LEAF_ROWS = 8192, 64
#: A ball is split only if this share of its vectors, as centres, covers it at half the radius.
MOST_CENTRES = 1 / 16
#: Anchors of one task, and those compared with a node at once.
TASK_ANCHORS, ANCHORS_AT_ONCE = 256, 128
_LOWEST = np.iinfo(np.int64).min


def whole_numbers(vectors: pa.ListArray, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """Rows that have a vector of finite components, and floor(scale * x) of these; shorter vectors end in zeros."""
    lists = vectors.cast(pa.list_(pa.float64()))
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    sound = lists.is_valid().to_numpy(zero_copy_only=False)
    sound[row[~np.isfinite(flat)]] = False
    matrix = np.zeros((len(sizes), max(sizes, default=0)))
    matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return np.flatnonzero(sound), np.floor(scale * matrix[sound]).astype(np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, exact; the shorter rows count as ending in zeros."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < 2 ** 53:  # exact, and much faster
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


@dataclass
class CoverTree:
    """Vectors in tree order; a node has a centre, a radius and the range of its vectors, or of its children."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    ranges: np.ndarray
    leaf: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        squares = (vectors.astype(float) ** 2).sum(axis=1)
        points = np.column_stack([vectors, np.sqrt(squares.max(initial=0) - squares)])
        order: list[np.ndarray] = []
        nodes = [(0, 0.0, np.arange(len(ids)))]
        centres, radii, ranges, leaf, placed, at = [], [], [], [], 0, 0
        while at < len(nodes):
            centre, _, rows = nodes[at]
            away = np.linalg.norm(points[rows] - points[centre], axis=1) if len(rows) else np.zeros(0)
            radius = away.max(initial=0)
            balls = cls._cover(points, rows, radius / 2) if len(rows) > LEAF_ROWS and radius > 0 else []
            if balls:
                ranges.append((len(nodes), len(nodes) + len(balls)))
                nodes += balls
            else:
                ranges.append((placed, placed + len(rows)))
                order.append(rows)
                placed += len(rows)
            centres.append(centre)
            radii.append(radius)
            leaf.append(not balls)
            at += 1
        rows = np.concatenate(order)
        middle = vectors[centres] if len(ids) else np.zeros((1, vectors.shape[1]), np.int64)
        return cls(ids[rows], labels[rows], vectors[rows], middle, np.array(radii), np.array(ranges), np.array(leaf))

    @staticmethod
    def _cover(points: np.ndarray, rows: np.ndarray, radius: float) -> list[tuple[int, float, np.ndarray]]:
        """Balls of ``radius`` around some of the rows that hold all of them; none if that takes too many."""
        balls, most = [], max(4, int(MOST_CENTRES * len(rows)))
        while len(rows) and len(balls) < most:
            near = np.linalg.norm(points[rows] - points[rows[0]], axis=1) <= radius
            balls.append((int(rows[0]), radius, rows[near]))
            rows = rows[~near]
        return [] if len(rows) else balls


class Search:
    """The best rows so far of some queries: vectors with a label, a window of scores and a relation to that label."""

    def __init__(self, own: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool, k: int,
                 low: np.ndarray | None = None, high: np.ndarray | None = None):
        n = len(own)
        self.own, self.labels, self.vectors, self.same_label, self.k = own, labels, vectors, same_label, k
        self.lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        self.low = np.full(n, _LOWEST) if low is None else low
        self.high = np.full(n, np.iinfo(np.int64).max) if high is None else high
        self.query, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.needed = self.low.copy()  # a lower score can't be among the first k any more

    def visit(self, tree: CoverTree) -> None:
        """Take up the tree's rows: nodes with the highest bounds first, none that can't hold a row that counts."""
        everyone = np.arange(len(self.own))
        heap = [(0.0, 0, everyone, np.full(len(self.own), np.inf))]
        while heap:
            _, node, who, highest = heapq.heappop(heap)
            who = who[highest >= self.needed[who]]
            if not len(who):
                continue
            start, end = tree.ranges[node]
            if tree.leaf[node]:
                self._score(tree, start, end, who)
                continue
            middle = products(self.vectors[who], tree.centres[start:end])
            reach = self.lengths[who][:, None] * tree.radii[start:end] * (1 + 1e-9) + 1e-3
            upper, lower = middle + reach, middle - reach
            upper[(lower > self.high[who][:, None]) | (upper < self.needed[who][:, None])] = -np.inf
            for child in range(end - start):
                inside = upper[:, child] > -np.inf
                if inside.any():
                    bound = upper[inside, child]
                    heapq.heappush(heap, (-float(np.minimum(bound, self.high[who[inside]]).max()), int(start + child), who[inside], bound))

    def _score(self, tree: CoverTree, start: int, end: int, who: np.ndarray) -> None:
        scores = products(self.vectors[who], tree.vectors[start:end])
        related = (tree.labels[start:end] == self.labels[who][:, None]) == self.same_label
        related &= (tree.ids[start:end] != self.own[who][:, None]) & (scores <= self.high[who][:, None])
        scores = np.where(related, scores, _LOWEST)
        if scores.shape[1] > self.k:
            least = np.maximum(self.needed[who], np.partition(scores, -self.k, axis=1)[:, -self.k])
        else:
            least = self.needed[who]
        query, row = np.nonzero((scores >= least[:, None]) & related)
        query, score, found = (np.concatenate(x) for x in (
            (self.query, who[query]), (self.score, scores[query, row]), (self.id, tree.ids[start:end][row])))
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.query, self.score, self.id = query[kept], score[kept], found[kept]
        full = rank == self.k - 1
        self.needed[query[full]] = np.maximum(self.needed[query[full]], score[full])


def _usable(batch: pa.RecordBatch, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """vec_id, label and whole-number vector of a batch's rows that have all three."""
    rows, vectors = whole_numbers(batch.column(2), scale)
    return batch.column(0).take(pa.array(rows)).to_numpy(), batch.column(1).take(pa.array(rows)).to_numpy(), vectors


def _rows(embeddings: DataFrame) -> DataFrame:
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                              F.col("embedding").cast("array<double>").alias("embedding"))
            .where("vec_id is not null and label is not null and embedding is not null"))


def store_trees(embeddings: DataFrame, scale: int = SCALE, tree_rows: int = TREE_ROWS) -> str:
    """Index all usable rows in cover trees of about ``tree_rows`` rows; returns the folder of the stored trees."""
    rows = _rows(embeddings)
    folder = f"{shared_folder(embeddings.sparkSession)}/trees-{uuid.uuid4().hex}"
    kinds = {"ids": np.int64, "labels": np.int64, "vectors": np.int64, "centres": np.int64, "radii": float, "ranges": np.int64,
             "leaf": bool}

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_usable(b, scale) for b in batches]
        if sum(len(p[0]) for p in parts):
            width = max(p[2].shape[1] for p in parts)
            wide = [np.pad(p[2], ((0, 0), (0, width - p[2].shape[1]))) for p in parts]
            tree = CoverTree.build(*(np.concatenate(x) for x in zip(*((i, lab) for i, lab, _ in parts))), np.concatenate(wide))
            yield pa.RecordBatch.from_arrays([pa.array([getattr(tree, c).astype(k).tobytes()]) for c, k in kinds.items()], list(kinds))

    trees = max(1, -(-rows.count() // tree_rows))
    (rows.repartition(trees, "vec_id").mapInArrow(build, ", ".join(f"{c} binary" for c in kinds)).write.parquet(folder))
    return folder


def read_trees(folder: str) -> Iterator[CoverTree]:
    """The trees of a folder that :func:`store_trees` wrote, one at a time."""
    system, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    for part in pyarrow.dataset.dataset(base, filesystem=system, format="parquet").get_fragments():
        for row in part.to_table().to_pylist():
            ids, labels, vectors, centres, ranges = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "vectors", "centres", "ranges"))
            leaf = np.frombuffer(row["leaf"], bool)
            yield CoverTree(ids, labels, vectors.reshape(len(ids), -1), centres.reshape(len(leaf), -1),
                            np.frombuffer(row["radii"]), ranges.reshape(-1, 2), leaf)


def hard_negatives(embeddings: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest_percent: int = LOWEST_PERCENT, scale: int = SCALE) -> DataFrame:
    """The best negatives for each anchor and each of its best positives, out of all ``embeddings``.

    Both tables have vec_id, label and embedding. A score is the inner product of components floor(scale * x), which
    must fit a long. An anchor's positives are its first ``positives`` other rows of the same label, by falling score
    and then by vec_id. For each, ranks 1 to ``negatives`` go to the first rows of other labels that score at
    most as high and at least ``lowest_percent`` percent of it; a positive with a negative score has none. Rows
    without a vec_id, a label or a vector, or with a NULL or infinite component or NaN, take no part. An anchor given
    twice gives its rows twice; rows of equal vec_id don't count as each other's positives or negatives.
    """
    folder = store_trees(embeddings, scale)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

    def mine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, vectors = _usable(batch, scale)
            parts = [slice(k, k + ANCHORS_AT_ONCE) for k in range(0, len(ids), ANCHORS_AT_ONCE)]
            near = [Search(ids[p], labels[p], vectors[p], True, positives) for p in parts]
            for tree in read_trees(folder) if parts else ():
                for search in near:
                    search.visit(tree)
            # The score is at least lowest_percent of the positive's, so round that bound up.
            hard = [Search(s.own[s.query], s.labels[s.query], s.vectors[s.query], False, negatives,
                           -(-s.score * lowest_percent // 100), s.score) for s in near]
            for tree in read_trees(folder) if parts else ():
                for search in hard:
                    search.visit(tree)
            for s, h in zip(near, hard):
                rank = np.arange(len(h.query)) - np.searchsorted(h.query, h.query) + 1
                columns = [h.own[h.query], s.id[h.query], rank.astype(np.int32), h.id, s.score[h.query], h.score]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [x.split()[0] for x in schema.split(", ")])

    chosen = _rows(anchors)
    return chosen.repartition(max(1, -(-chosen.count() // TASK_ANCHORS)), "vec_id").mapInArrow(mine, schema)
