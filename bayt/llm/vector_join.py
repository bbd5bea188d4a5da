"""Near-duplicate vectors: an exact range join by cosine over pivot cells.

1. Equal vectors become one class; the rest of the work sees each vector once.
2. Every vector has its home in the cell of its nearest pivot. On the unit sphere a cosine
   of c means a distance of r = sqrt(2 - 2c), and by the triangle inequality a vector can
   have partners in another cell only if it is near enough to that cell's border, and as far
   from other pivots as that cell's vectors are; only these cells it visits. Clustered vectors
   have few cells to visit. Directions without any clusters leave nothing to rule out: every
   vector then visits every cell, and the join compares all pairs.
3. Large cells are cut into blocks. Each pair of blocks is compared once, with those vectors of
   either that visit the other, so the memory of a task depends on the size of a block alone.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayt.llm.words import grouped
from bayt.operators.components import connected_components
from bayt.operators.joins import join_spread
from bayt.session import materialize

#: Most pivots (their table goes to every task), least vectors per cell aimed at, and vectors per block.
PIVOTS, CELL_ROWS, BLOCK_ROWS = 1024, 2000, 8192
#: Cells aimed at until they are as large as a block: a vector is sent to each cell that it visits.
CELLS = 64
#: Vectors that a task measures or compares at a time.
STEP_ROWS = 512
#: Vectors per pivot that pivots are fitted on, and pivots whose distances bound every cell.
SAMPLED, WITNESSES = 16, 24


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # the squares of very large or small numbers stay finite
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def exact_links(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which unit rows have a cosine of at least the threshold; close calls are summed without rounding."""
    cosine = a @ b.T
    linked = cosine >= threshold
    cosine -= threshold
    for i, j in np.argwhere(np.abs(cosine, out=cosine) < 1e-12):
        linked[i, j] = math.fsum(a[i] * b[j]) >= threshold
    return linked


def compare_blocks(a: np.ndarray, b: np.ndarray | None, copies_a: np.ndarray, copies_b: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
    """Links between two blocks of unit rows, or inside the first if ``b`` is None.

    Returns the number of links of each row of either block, and their groups as in :func:`block_groups`.
    """
    inside = b is None
    b = a if inside else b
    linked = np.empty((len(a), len(b)), dtype=bool)
    for k in range(0, len(a), STEP_ROWS):
        linked[k:k + STEP_ROWS] = exact_links(a[k:k + STEP_ROWS], b, threshold)
    if inside:
        np.fill_diagonal(linked, False)
    links_a, links_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    for i in np.flatnonzero(linked.any(axis=1)):
        links_a[i] = copies_b[linked[i]].sum()
        if not inside:
            links_b[linked[i]] += copies_a[i]
    return links_a, links_b, *block_groups(linked)


def block_groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers of the rows and columns of a link matrix: equal where links connect them."""
    rows = np.arange(len(linked))
    columns = np.full(linked.shape[1], len(linked))
    some = np.flatnonzero(linked.any(axis=1))
    while True:
        old = rows.copy()
        for i in some:
            columns[linked[i]] = np.minimum(columns[linked[i]], rows[i])
        for i in some:
            rows[i] = min(rows[i], columns[linked[i]].min())
        if (rows == old).all():
            return rows, columns


def fit_pivots(classes: DataFrame, wanted: int) -> np.ndarray:
    """``wanted`` unit vectors in the middle of the clusters of a bounded sample, found in one task by spherical k-means."""

    def cluster(batches):
        x = _unit(np.concatenate([_matrix(batch["v"]) for batch in batches if len(batch)] or [np.ones((1, 1))]))
        # Start far apart: each pivot is the sampled vector least like those before it.
        pivots, most = [x[0]], x @ x[0]
        for _ in range(1, min(wanted, len(x))):
            pivots.append(x[most.argmin()])
            most = np.maximum(most, x @ pivots[-1])
        pivots = np.array(pivots)
        for _ in range(6):
            cell = (x @ pivots.T).argmax(axis=1)
            sums = np.zeros_like(pivots)
            np.add.at(sums, cell, x)
            some = (sums * sums).sum(axis=1) > 1e-12
            pivots[some] = _unit(sums[some])
        yield pa.RecordBatch.from_arrays([pa.array(list(pivots), pa.list_(pa.float64()))], names=["v"])

    sample = classes.orderBy(F.xxhash64("key"), "key").limit(wanted * SAMPLED).select("v").repartition(1).sortWithinPartitions("v")
    return np.array([r[0] for r in sample.mapInArrow(cluster, "v array<double>").collect()])


def cell_bounds(classes: DataFrame, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest distance of each cell's own vectors from the first WITNESSES pivots: rows are cells."""
    shape = len(pivots), min(WITNESSES, len(pivots))

    def measure(batches):
        low, high = np.full(shape, np.inf), np.full(shape, -np.inf)
        for batch in batches:
            for k in range(0, len(batch), STEP_ROWS):
                square = np.maximum(2 - 2 * _unit(_matrix(batch["v"].slice(k, STEP_ROWS))) @ pivots.T, 0)
                home = square.argmin(axis=1)
                distance = np.sqrt(square[:, :shape[1]])
                np.minimum.at(low, home, distance)
                np.maximum.at(high, home, distance)
        some = np.flatnonzero(np.isfinite(low[:, 0]))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(list(low[some]), pa.list_(pa.float64())), pa.array(list(high[some]), pa.list_(pa.float64()))], names=["cell", "low", "high"])

    parts = classes.select("v").mapInArrow(measure, "cell bigint, low array<double>, high array<double>")
    found = parts.select("cell", F.posexplode(F.arrays_zip("low", "high")).alias("w", "d")).groupBy("cell", "w").agg(F.min("d.low"), F.max("d.high")).collect()
    low, high = np.full(shape, np.inf), np.full(shape, -np.inf)  # a cell without vectors takes no guests
    for cell, w, least, most in found:
        low[cell, w], high[cell, w] = least, most
    return low, high


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of at least ``threshold``, in double precision.

    Returns per row: the id, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable by links, itself included) and ``kept`` (id = component_id).
    Null, empty and zero vectors, and those with null or non-finite components, link with
    nothing; so do vectors of different lengths. Rows that repeat an id and vector are copies.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    v = F.col("v")
    kind = vectors.schema[vector_col].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"  # single precision is kept until vectors are compared
    usable = v.isNotNull() & F.exists(v, lambda x: x != 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast(kind).alias("v"))
    rows = materialize(rows.withColumn("v", F.when(usable, v)).withColumn("key", F.when(F.col("v").isNotNull(), F.md5(F.concat_ws(",", v)))))
    classes = materialize(rows.where("v is not null").groupBy("key", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")).withColumn("width", F.size("v")))
    checked = [_link_width(classes.where(F.col("width") == w), threshold) for (w,) in classes.select("width").distinct().collect()]
    if not checked:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = checked[0]
    for more in checked[1:]:
        found = found.unionByName(more)
    joined = connected_components(found.select(F.col("key").alias("a"), F.col("near").alias("b")))
    counted = found.groupBy("key").agg(F.sum("links").alias("links"))
    named = classes.select("key", "id", "copies").join(counted, "key", "left").join(joined.withColumnRenamed("node", "key"), "key", "left").select(
        "key", "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "key").alias("root"))
    named = materialize(named)
    result = join_spread(named, named.groupBy("root").agg(F.min("id").alias("component_id")), ["root"]).select("key", "links", "component_id")
    smallest = F.coalesce("component_id", "id")
    return rows.select("id", "key").join(result, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), smallest.alias("component_id"), (smallest == F.col("id")).alias("kept"))


def _link_width(classes: DataFrame, threshold: float) -> DataFrame:
    """Links of classes whose vectors have one length: key, links (partner rows) and near (a key it is connected to)."""
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9
    kind = classes.schema["v"].dataType.simpleString()
    count = classes.count()
    cell_rows = max(CELL_ROWS, min(BLOCK_ROWS, count // CELLS))
    pivots = fit_pivots(classes, max(1, min(PIVOTS, count // cell_rows)))
    # numpy's own loops: threads of a linear algebra library can wait forever beside a Spark session.
    apart = np.maximum(np.sqrt(np.maximum(2 - 2 * np.einsum("ik,jk->ij", pivots, pivots, optimize=False), 0)), 1e-12)
    low, high = cell_bounds(classes, pivots)

    def place(batches):
        for batch in batches:
            for k in range(0, len(batch), STEP_ROWS):
                part = batch.slice(k, STEP_ROWS)
                square = np.maximum(2 - 2 * _unit(_matrix(part["v"])) @ pivots.T, 0)
                home = square.argmin(axis=1)
                nearest = square[np.arange(len(part)), home]
                # The distance to the border between two pivots' cells is this difference over twice their distance.
                near = (square - nearest[:, None]) / (2 * apart[home]) <= reach
                # A partner's distance from any pivot differs by ``reach`` at most, so it must lie within the cell's range.
                for w in range(low.shape[1]):
                    distance = np.sqrt(square[:, w, None])
                    near &= (distance >= low[None, :, w] - reach - 1e-7) & (distance <= high[None, :, w] + reach + 1e-7)
                near[np.arange(len(part)), home] = True
                ends = np.concatenate([[0], near.sum(axis=1).cumsum()])
                visits = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(near)[1], pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(home, pa.int32()), visits, part["key"], part["copies"], part["v"]], names=["cell", "visits", "key", "copies", "v"])

    placed = materialize(classes.select("key", "copies", "v").mapInArrow(place, f"cell int, visits array<int>, key string, copies bigint, v {kind}"))
    # One number per pivot: how many blocks its cell has. Blocks are numbered through all cells.
    blocks = np.zeros(len(pivots), dtype=np.int64)
    for cell, rows in placed.groupBy("cell").count().collect():
        blocks[cell] = -(-rows // BLOCK_ROWS)
    total = int(blocks.sum())
    first, size = F.lit((blocks.cumsum() - blocks).tolist()), F.lit(blocks.tolist())
    own = first[F.col("cell")] + F.pmod(F.xxhash64("key"), size[F.col("cell")])
    others = F.flatten(F.transform(F.filter("visits", lambda c: size[c] > 0), lambda c: F.sequence(first[c], first[c] + size[c] - 1)))
    tasks = placed.select("key", "copies", "v", own.alias("own"), F.explode(others).alias("other")).select(
        (F.least("own", "other") * total + F.greatest("own", "other")).alias("task"), (F.col("own") <= F.col("other")).alias("left"), "key", "copies", "v")

    def compare(batches):
        for group in grouped(batches, "task"):
            inside = group["task"][0].as_py() % (total + 1) == 0  # the pair of a block with itself
            left = group["left"].to_numpy()
            a = group.filter(pa.array(left))
            b = a if inside else group.filter(pa.array(~left))
            if not len(a) or not len(b):
                continue
            links_a, links_b, rows, columns = compare_blocks(
                _unit(_matrix(a["v"])), None if inside else _unit(_matrix(b["v"])), a["copies"].to_numpy(), b["copies"].to_numpy(), threshold)
            ka, kb = a["key"].to_numpy(), b["key"].to_numpy()
            some, others = np.flatnonzero(links_a), np.flatnonzero(columns < len(ka))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([ka[some], kb[others]]), pa.string()), pa.array(np.concatenate([links_a[some], links_b[others]]), pa.int64()),
                 pa.array(np.concatenate([ka[rows[some]], ka[columns[others]]]), pa.string())], names=["key", "links", "near"])

    # Little data but long work: partitions follow the number of comparisons, up to one for each pair of blocks.
    parts = min(total * (total + 1) // 2, count * count // 2**23 + 8, 4096)
    dealt = tasks.repartition(parts, "task").sortWithinPartitions("task")
    return materialize(dealt.mapInArrow(compare, "key string, links bigint, near string"))
