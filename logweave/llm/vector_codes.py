"""Short codes for vectors: one codebook entry for each of several equal parts.

Codebooks are learned by rounds of assigning every part to its nearest entry
and moving the entries to the mean of their parts.  Tasks keep their vectors in
blocks, and every block has one metric tree per part, built from the middle
out: about as many anchors as the square root of the points each own the points
nearest to them, are merged upwards into larger balls and divided downwards in
the same way.  A ball caches the sum and the number of its points.  On the way
down it inherits the entries that may still be nearest to one of its points;
once a single entry is left, the ball belongs to it as a whole.

All components are whole numbers, so that results do not depend on the order in
which Spark adds them up.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.shared import saved

SCALE = 1024
BLOCK_ROWS = 4096
LEAF_ROWS = 48


@dataclass
class BallTree:
    """Balls over the rows of ``points``, which are sorted so that each ball is a range of them.

    ``order`` has the original place of every row.  Ball i covers rows
    ``first[i]`` to ``last[i]``; ``below[i]`` are its two halves, -1 in leaves.
    The last ball holds all rows.
    """

    points: np.ndarray
    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    below: np.ndarray
    radius: np.ndarray
    sums: np.ndarray


def _anchors(points: np.ndarray, count: int) -> np.ndarray:
    """The anchor that owns each point; every new anchor is the point farthest from its own."""
    owner = np.zeros(len(points), np.int64)
    away = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    anchors = [0]
    while len(anchors) < count:
        far = int(away.argmax())
        if not away[far]:
            break
        # A point nearer to its anchor than half the way to the new one stays where it is.
        between = np.sqrt(((points[anchors] - points[far]) ** 2).sum(axis=1))
        at = np.flatnonzero(away > between[owner] / 2)
        new = np.sqrt(((points[at] - points[far]) ** 2).sum(axis=1))
        closer = new < away[at]
        owner[at[closer]], away[at[closer]] = len(anchors), new[closer]
        anchors.append(far)
    return owner


def _joined_radius(i: int, size: np.ndarray, centre: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Radius around the common mean that holds ball i and each other ball."""
    apart = np.sqrt(((centre - centre[i]) ** 2).sum(axis=1))
    share = size / (size + size[i])
    return np.maximum(radius[i] + apart * share, radius + apart * (1 - share))


def _merged(points: np.ndarray, groups: list[np.ndarray]) -> tuple:
    """Groups of rows as nested pairs: the two balls that give the smallest one are joined first."""
    parts: list = list(groups)
    size = np.array([len(g) for g in groups], np.float64)
    centre = np.array([points[g].mean(axis=0) for g in groups])
    radius = np.array([math.sqrt(((points[g] - c) ** 2).sum(axis=1).max())
                       for g, c in zip(groups, centre, strict=True)])
    joined = np.array([_joined_radius(i, size, centre, radius) for i in range(len(groups))])
    np.fill_diagonal(joined, np.inf)
    for _ in range(len(groups) - 1):
        a, b = sorted(int(i) for i in np.unravel_index(joined.argmin(), joined.shape))
        radius[a] = joined[a, b]
        centre[a] = (size[a] * centre[a] + size[b] * centre[b]) / (size[a] + size[b])
        size[a] += size[b]
        parts[a] = (parts[a], parts[b])
        joined[b] = joined[:, b] = np.inf
        others = np.isfinite(joined[a])
        joined[a, others] = joined[others, a] = _joined_radius(a, size, centre, radius)[others]
        if not others.any():
            return parts[a]
    return parts[0]


def build_ball_tree(points: np.ndarray) -> BallTree:
    """Tree over the rows of a matrix of whole numbers (at least one row)."""
    values = points.astype(np.float64)
    balls: list[tuple] = []

    def ball(rows: np.ndarray, first: int, left: int = -1, right: int = -1) -> tuple[int, np.ndarray]:
        total = points[rows].sum(axis=0, dtype=np.int64)
        radius = math.sqrt(((values[rows] - total / len(rows)) ** 2).sum(axis=1).max())
        balls.append((first, first + len(rows), (left, right), radius, total))
        return len(balls) - 1, rows

    def build(part: np.ndarray | tuple, first: int) -> tuple[int, np.ndarray]:
        """Number of the ball made of ``part``, and its rows in order."""
        if not isinstance(part, tuple):
            if len(part) <= LEAF_ROWS:
                return ball(part, first)
            owner = _anchors(values[part], math.isqrt(len(part)))
            groups = [part[owner == a] for a in np.unique(owner)]
            if len(groups) == 1:  # all points are equal
                return ball(part, first)
            part = _merged(values, groups)
        left, before = build(part[0], first)
        right, after = build(part[1], first + len(before))
        return ball(np.concatenate((before, after)), first, left, right)

    _, order = build(np.arange(len(points)), 0)
    first, last, below, radius, sums = map(np.array, zip(*balls, strict=True))
    return BallTree(points[order], order, first, last, below, radius, sums)


@dataclass
class Owners:
    """Balls that belong to one entry as a whole, and the entries of all other rows."""

    balls: np.ndarray
    ball_entries: np.ndarray
    rows: np.ndarray
    row_entries: np.ndarray


def nearest_entries(tree: BallTree, entries: np.ndarray) -> Owners:
    """The nearest of ``entries`` for every row of a tree, of equally near ones the first."""
    known = entries.astype(np.float64)
    norms = (known ** 2).sum(axis=1)
    apart = np.sqrt(np.maximum(norms[:, None] + norms - 2 * known @ known.T, 0))
    _, distinct = np.unique(entries, axis=0, return_index=True)
    may_win = np.zeros((1, len(entries)), bool)
    may_win[0, distinct] = True
    balls = np.array([len(tree.first) - 1])
    owned, owners, rows, candidates = [], [], [], []
    while len(balls):
        centre = tree.sums[balls] / (tree.last - tree.first)[balls, None]
        lengths = (centre ** 2).sum(axis=1)[:, None]
        away = np.where(may_win, lengths + norms - 2 * centre @ known.T, np.inf)
        best = away.argmin(axis=1)
        # An entry is out if the best one is nearer to every point of the ball; the margin covers rounding.
        reach = 2 * tree.radius[balls, None] * apart[best] + 1e-9 * (lengths + norms + 1)
        may_win &= away - away[np.arange(len(balls)), best][:, None] <= reach
        whole = may_win.sum(axis=1) == 1
        owned.append(balls[whole])
        owners.append(best[whole])
        leaf = ~whole & (tree.below[balls, 0] < 0)
        for ball, allowed in zip(balls[leaf], may_win[leaf], strict=True):
            rows.append(np.arange(tree.first[ball], tree.last[ball]))
            candidates.append(np.broadcast_to(allowed, (len(rows[-1]), len(entries))))
        down = ~whole & ~leaf
        balls, may_win = tree.below[balls[down]].ravel(), np.repeat(may_win[down], 2, axis=0)
    at = np.concatenate([np.empty(0, np.int64), *rows])
    # Whole numbers below 2**53: these sums are exact, and so are ties.
    away = norms - 2 * tree.points[at].astype(np.float64) @ known.T
    nearest = (np.where(np.concatenate(candidates), away, np.inf).argmin(axis=1) if rows
               else np.empty(0, np.int64))
    return Owners(np.concatenate(owned), np.concatenate(owners), at, nearest)


def entry_totals(tree: BallTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the points nearest to each entry; whole balls add their cached sums."""
    found = nearest_entries(tree, entries)
    sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    np.add.at(sums, found.ball_entries, tree.sums[found.balls])
    np.add.at(counts, found.ball_entries, (tree.last - tree.first)[found.balls])
    np.add.at(sums, found.row_entries, tree.points[found.rows])
    np.add.at(counts, found.row_entries, 1)
    return sums, counts


def entry_of_points(tree: BallTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every point in its original place, and the squared distance to it."""
    found = nearest_entries(tree, entries)
    sorted_codes = np.empty(len(tree.order), np.int64)
    for ball, entry in zip(found.balls, found.ball_entries, strict=True):
        sorted_codes[tree.first[ball]:tree.last[ball]] = entry
    sorted_codes[found.rows] = found.row_entries
    errors = ((tree.points.astype(np.int64) - entries[sorted_codes]) ** 2).sum(axis=1)
    codes, distances = np.empty_like(sorted_codes), np.empty_like(errors)
    codes[tree.order], distances[tree.order] = sorted_codes, errors
    return codes, distances


@dataclass
class VectorCodes:
    """``codes`` has ``vec_id, label, code, error``; ``codebooks`` is parts x entries x components."""

    codes: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and position, as decimal numbers with commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def whole_numbers(values: np.ndarray, n_dims: int) -> np.ndarray:
    """Rows of ``n_dims`` components in units of 1/1024, rounded down."""
    scaled = np.floor(values.astype(np.float64) * SCALE).reshape(-1, n_dims)
    if len(scaled) and np.abs(scaled).max() > math.sqrt(2 ** 51 / n_dims):
        raise ValueError("a vector has components too large for exact distances")
    return scaled.astype(np.int32)


def encode_vectors(vectors: DataFrame, n_parts: int = 4, n_entries: int = 256, rounds: int = 4,
                   vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> VectorCodes:
    """Learn codebooks from all vectors and code every vector with them.

    Vectors that are null, hold null or non-finite components, or differ in
    length from the one with the smallest id get no code and no row.  Codebooks
    start with the parts of the ``n_entries`` smallest ids (null last, equal ids
    by vector), or of all vectors if there are fewer.  An entry that no part is
    nearest to stays.  Codes list one entry per part as hexadecimal numbers;
    ``error`` is the squared distance to the entries.  Repeated rows are coded
    one by one.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    rows = (vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
                           F.col(vector).alias("vector")).where(finite & (F.size("vector") > 0)))
    start = [r.vector for r in rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(n_entries).collect()]
    id_type, label_type = (rows.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    if not start:
        return VectorCodes(spark.createDataFrame([], f"vec_id {id_type}, label {label_type}, code string, error bigint"),
                           np.empty((n_parts, 0, 0), np.int64))
    n_dims = len(start[0])
    if n_dims % n_parts:
        raise ValueError(f"vectors of {n_dims} components have no {n_parts} equal parts")
    books = np.stack(np.split(whole_numbers(np.array([v for v in start if len(v) == n_dims]), n_dims).astype(np.int64),
                              n_parts, axis=1))
    forest = saved(rows.where(F.size("vector") == n_dims).mapInArrow(
        _plant(n_dims, n_parts), T.StructType([
            T.StructField("vec_id", T.ArrayType(rows.schema["vec_id"].dataType)),
            T.StructField("label", T.ArrayType(rows.schema["label"].dataType)),
            T.StructField("trees", T.BinaryType())])), "vector-trees")
    width = n_dims // n_parts
    for _ in range(rounds):
        totals = (forest.select("trees").mapInArrow(_add_up(books), "part int, entry int, n bigint, sums array<bigint>")
                  .groupBy("part", "entry")
                  .agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(width)]))
        books = books.copy()
        for part, entry, n, *sums in totals.collect():  # one row per entry
            books[part, entry] = np.array(sums) // n
    codes = forest.mapInArrow(_code(books, len(f"{n_entries - 1:x}")),
                              T.StructType([rows.schema["vec_id"], rows.schema["label"],
                                            T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))
    return VectorCodes(saved(codes, "vector-codes"), books)


def _plant(n_dims: int, n_parts: int):
    """Blocks of rows with one tree per part."""
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                points = whole_numbers(block.column("vector").flatten().to_numpy(), n_dims)
                trees = [build_ball_tree(part) for part in np.split(points, n_parts, axis=1)]
                lists = [pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column(c))
                         for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([pickle.dumps(trees)], pa.binary())],
                                                 ["vec_id", "label", "trees"])

    return plant


def _add_up(books: np.ndarray):
    """Totals of every entry over all blocks of a task."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for trees in batch.column("trees"):
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    more, n = entry_totals(tree, books[part])
                    sums[part] += more
                    counts[part] += n
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "part": part.astype(np.int32), "entry": entry.astype(np.int32), "n": counts[part, entry],
            "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    return add_up


def _code(books: np.ndarray, digits: int):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(batch.column("trees")):
                found = [entry_of_points(tree, books[part]) for part, tree in enumerate(pickle.loads(trees.as_py()))]
                codes = ["".join([f"{e:0{digits}x}" for e in row])
                         for row in np.stack([c for c, _ in found], axis=1).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id")[i].values, batch.column("label")[i].values, pa.array(codes),
                     pa.array(sum(errors for _, errors in found))], ["vec_id", "label", "code", "error"])

    return code


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the errors of all vectors with the same label; nulls count as one."""
    totals = saved(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).drop("of")
