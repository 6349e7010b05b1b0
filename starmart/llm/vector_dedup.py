"""Near-duplicate vectors through an inverted multi-index.

Each half of the vectors has its own codebook, and the pairs of codewords form a
grid of cells.  Every vector lives in one cell and visits the cells nearest to it,
as many as it takes to meet neighbours at the threshold angle with the target
recall; that number is measured on the sample that the codebooks are learned
from.  Links are then checked exactly, cell by cell, as matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.session import materialize


# Pairs of codewords compared at once, which bounds the memory of a search over many cells.
_BLOCK_PAIRS = 1 << 22


@dataclass(frozen=True)
class Index:
    """Index settings.

    Codebooks grow with the square root of the rows, so that a cell holds about ``cell_rows`` vectors.
    ``sample_rows`` bounds the vectors that they are learned from, and so the codewords too: raise it for
    more than ``cell_rows`` * ``sample_rows`` ** 2 vectors (a hundred billion by default).
    """

    cell_rows: int = 256
    sample_rows: int = 20_000
    recall: float = 0.995
    block_rows: int = 2048


@dataclass(frozen=True)
class Grid:
    """Two codebooks and the number of nearest cells that each vector visits."""

    books: tuple[np.ndarray, np.ndarray]
    visits: int

    def nearest_cells(self, vectors: np.ndarray, count: int | None = None) -> np.ndarray:
        """The ``count`` nearest cells of each vector, nearest first.

        The m-th nearest cell combines codewords of ranks i and j with i * j <= m,
        so only those pairs of ranks are compared.
        """
        count = count or self.visits
        sizes = [len(book) for book in self.books]
        pairs = [(i, j) for i in range(min(sizes[0], count)) for j in range(min(sizes[1], count // (i + 1)))]
        i, j = np.array(pairs).T
        block = max(1, _BLOCK_PAIRS // len(pairs))
        found = [self._nearest(vectors[k : k + block], count, i, j) for k in range(0, len(vectors), block)]
        return np.concatenate(found)

    def _nearest(self, vectors: np.ndarray, count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        half = self.books[0].shape[1]
        ranked, distances = [], []
        for book, part in zip(self.books, (vectors[:, :half], vectors[:, half:]), strict=True):
            far = (book**2).sum(axis=1) - 2 * part @ book.T
            order = far.argsort(axis=1)[:, :count]
            ranked.append(order)
            distances.append(np.take_along_axis(far, order, axis=1))
        order = (distances[0][:, i] + distances[1][:, j]).argsort(axis=1, kind="stable")[:, :count]
        return ranked[0][:, i][np.arange(len(vectors))[:, None], order] * len(self.books[1]) + (
            ranked[1][:, j][np.arange(len(vectors))[:, None], order]
        )


def _codebook(points: np.ndarray, size: int, random: np.random.Generator) -> np.ndarray:
    book = points[random.choice(len(points), size, replace=False)]
    block = max(1, _BLOCK_PAIRS * 8 // size)
    for _ in range(12):
        length = (book**2).sum(axis=1)
        blocks = (points[k : k + block] for k in range(0, len(points), block))
        own = np.concatenate([(length - 2 * part @ book.T).argmin(axis=1) for part in blocks])
        held = np.bincount(own, minlength=size)
        sums = np.zeros_like(book)
        np.add.at(sums, own, points)
        book = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], book)
    return book


def learn_grid(sample: np.ndarray, rows: int, threshold: float, index: Index) -> Grid:
    """Codebooks for ``rows`` unit vectors, and the visits that reach the target recall."""
    random = np.random.default_rng(17)
    size = min(max(1, round(math.sqrt(rows / index.cell_rows))), len(sample))
    half = sample.shape[1] // 2
    books = (_codebook(sample[:, :half], size, random), _codebook(sample[:, half:], size, random))
    # Neighbours at exactly the threshold angle, in random directions, are the hardest to meet.
    points = sample[random.choice(len(sample), min(2000, len(sample)), replace=False)]
    aside = random.normal(size=points.shape)
    aside -= (aside * points).sum(axis=1, keepdims=True) * points
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    near = threshold * points + math.sqrt(max(0.0, 1 - threshold**2)) * aside
    rank = np.full(len(points), size * size)
    most = min(size * size, 256)
    grid = Grid(books, most)
    apart = np.arange(len(points))
    while len(apart):
        there, back = grid.nearest_cells(points[apart], most), grid.nearest_cells(near[apart], most)
        met = (there == back[:, :1]) | (back == there[:, :1])
        found = met.any(axis=1)
        rank[apart[found]] = met[found].argmax(axis=1)
        apart = apart[~found]
        visits = int(np.quantile(rank, index.recall, method="higher")) + 1
        if visits <= most:
            break
        most = min(2 * most, size * size)
    return Grid(books, visits)


def _compare(cell: pa.Table, threshold: float) -> pa.Table:
    """Links between the visitors and the residents of one block of a cell."""
    vectors = np.stack(cell["vector"].to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, copies = cell["id"].to_numpy(), cell["copies"].to_numpy()
    cells = np.stack(cell["cells"].to_numpy())
    lives = cell["lives"].to_numpy()
    guests, hosts = np.flatnonzero(~lives), np.flatnonzero(lives)
    links = vectors[guests] @ vectors[hosts].T >= threshold
    keep_guests, keep_hosts = links.any(axis=1), links.any(axis=0)
    links = links[keep_guests][:, keep_hosts]
    guests, hosts = guests[keep_guests], hosts[keep_hosts]
    # Two vectors that visit each other's cells meet twice; one of the meetings counts.
    home = cells[guests, 0]
    for other in np.unique(home):
        mutual = (cells[hosts] == other).any(axis=1)
        rows = np.flatnonzero(home == other)
        here = cells[hosts, 0]
        first = (other < here) | ((other == here) & (ids[guests[rows]][:, None] < ids[hosts]))
        links[rows] &= first | ~mutual
    names = np.concatenate([ids[guests], ids[hosts]])
    counts = np.concatenate([links @ copies[hosts], links.T @ copies[guests]])
    labels = names.copy()
    top, far = len(guests), np.iinfo(np.int64).max
    while links.any():
        before = labels.copy()
        reach = np.where(links, labels[top:], far).min(axis=1)
        labels[:top] = np.minimum(labels[:top], reach)
        reach = np.where(links, labels[:top, None], far).min(axis=0)
        labels[top:] = np.minimum(labels[top:], reach)
        if (before == labels).all():
            break
    linked = counts > 0
    return pa.table({"a": names[linked], "b": labels[linked], "n": counts[linked].astype(np.int64)})


def _links(distinct: DataFrame, rows: int, threshold: float, index: Index) -> DataFrame:
    """Links among ``rows`` distinct vectors of one length: node ``a``, a node ``b`` of its group, ``n`` links."""
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(index.sample_rows).select("vector").toPandas()["vector"]
    points = np.stack(sample).astype(np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    grid = learn_grid(points, rows, threshold, index)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = np.stack(batch.column(0).to_numpy(zero_copy_only=False)).astype(np.float64)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            cells = pa.array(list(grid.nearest_cells(vectors).astype(np.int32)), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=["vector", "id", "copies", "cells"])

    placed = distinct.mapInArrow(visit, "vector array<float>, id long, copies long, cells array<int>")
    placed = materialize(placed, "placed-vectors")
    # Crowded cells are compared in blocks: each visitor block meets each resident block.
    homes = placed.groupBy(F.col("cells")[0].alias("cell")).agg(F.count(F.lit(1)).alias("residents"))
    crowd = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("visitors"))
    blocks = F.broadcast(  # at most one row per cell of the grid
        homes.join(crowd, "cell").select(
            "cell",
            F.ceil(F.col("visitors") / index.block_rows).alias("left"),
            F.ceil(F.col("residents") / index.block_rows).alias("right"),
        )
    )
    columns = ["vector", "id", "copies", "cells"]
    visitors = placed.withColumn("cell", F.explode("cells")).join(blocks, "cell").select(
        *columns, "cell", F.lit(False).alias("lives"), F.pmod(F.xxhash64("id"), "left").alias("i"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("right") - 1)).alias("j"),
    )
    residents = placed.withColumn("cell", F.col("cells")[0]).join(blocks, "cell").select(
        *columns, "cell", F.lit(True).alias("lives"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("left") - 1)).alias("i"),
        F.pmod(F.xxhash64("id"), "right").alias("j"),
    )
    return materialize(
        visitors.unionByName(residents)
        .groupBy("cell", "i", "j")
        .applyInArrow(lambda cell: _compare(cell, threshold), "a long, b long, n long"),
        "vector-links",
    )


def link_near_vectors(
    df: DataFrame, id_column: str, vector_column: str, threshold: float = 0.95, index: Index = Index()
) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold`` and group them.

    Returns one row per vector: id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether that is its
    own).  Every pair that is found is checked in double precision.  Equal vectors
    are compared once and counted as often as they occur.  Vectors that are null,
    zero, or hold a null or non-finite component link with nothing.  Vectors of
    different lengths are never linked: each length has an index of its own.
    Ids are unique whole numbers.
    """
    rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    usable = rows.filter(sound)
    distinct = materialize(
        usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors"
    )
    found = df.sparkSession.createDataFrame([], "a long, b long, n long")
    for length in distinct.groupBy(F.size("vector").alias("length")).count().filter("count > 1").collect():
        same = distinct.filter(F.size("vector") == length["length"])
        found = found.unionByName(_links(same, length["count"], threshold, index))
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "id")
    known = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        "vector",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    joined = usable.join(known, "vector").select("id", "n_links", "component_id")
    rest = rows.filter(~sound).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.unionByName(rest).select(
        F.col("id").alias(id_column), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
