"""Near-duplicate embeddings within cells of a spherical k-means clustering.

Equal vectors are first merged into one with a weight.  Each remaining vector
visits its home, the cell of its nearest centre, and all cells whose borders
with it are so near that a link may cross them.  Of any two linked vectors at
least one then visits the other's home, so visitors are compared with those at home only.
Cells are compared by matrix products of blocks: a large cell is dealt out as pairs of
blocks, so no task ever holds a whole cell and no pair is written out.  What leaves a
task is a count for each vector and links that join the same groups as all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_spark.llm.components import connected_components
from telemetry_spark.sources.files import checkpointed

MIN_COSINE = 0.93
# One cell for about so many vectors, up to so many cells.
CELL_VECTORS = 2000
MAX_CELLS = 4096
# Centres are fitted on the driver, on about so many vectors for each cell.
SAMPLE_PER_CELL = 20
ROUNDS = 10
# Added to the distance of borders, far above the rounding of cosines.
ROUNDING = 1e-6
# About so many vectors of a cell make a block; a task compares two blocks at a time.
BLOCK = 1000


def _unit_rows(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Unit vectors in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(rows: np.ndarray, cells: int) -> np.ndarray:
    """Spherical k-means over unit vectors."""
    centres = rows[np.random.default_rng(0).choice(len(rows), min(cells, len(rows)), replace=False)]
    for _ in range(ROUNDS):
        sums = np.zeros_like(centres)
        for first in range(0, len(rows), BLOCK):
            some = rows[first : first + BLOCK]
            np.add.at(sums, (some @ centres.T).argmax(axis=1), some)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def visited_cells(rows: np.ndarray, centres: np.ndarray, min_cosine: float) -> Iterator[np.ndarray]:
    """For each unit vector the cells in which it meets all that it may link with, its home first.

    Let u and v be linked and at home in cells a and b.  Then u.(a - b) and
    v.(b - a) are not negative, and their sum (u - v).(a - b) is at most
    |u - v| |a - b|.  So one of them is at most half of that.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * min_cosine)) / 2
    for first in range(0, len(rows), BLOCK):
        cosines = rows[first : first + BLOCK] @ centres.T
        home = cosines.argmax(axis=1)
        apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
        near = cosines.max(axis=1, keepdims=True) - cosines <= reach * apart + ROUNDING
        near[np.arange(len(home)), home] = False
        yield from (np.append(own, np.flatnonzero(others)) for own, others in zip(home, near))


def _centres(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Centres for each length of vector."""
    found = {}
    for size, n in nodes.groupBy(F.size("vector")).count().collect():
        cells = min(MAX_CELLS, -(-n // CELL_VECTORS))
        share = min(1.0, cells * SAMPLE_PER_CELL * 2 / n)
        some = nodes.filter((F.size("vector") == size) & (F.pmod(F.xxhash64("node"), F.lit(1 << 20)) <= share * (1 << 20)))
        sample = some.select("vector").toArrow()["vector"].combine_chunks()
        if len(sample):
            found[size] = fit_centres(_unit_rows(sample, size), cells)
    return found


def _meet_before(visitors: pd.Series, hosts: pd.Series, cell: int) -> np.ndarray:
    """Whether each visitor (row) comes to the home of each host (column), if that is a cell before ``cell``."""
    comes = np.zeros((len(visitors), cell + 1), bool)
    for row, cells in enumerate(visitors):
        comes[row, cells[cells < cell]] = True
    return comes[:, np.minimum([cells[0] for cells in hosts], cell)]


def compare_blocks(left: pd.DataFrame, right: pd.DataFrame, cell: int, same: bool, min_cosine: float) -> pd.DataFrame:
    """For each vector its ``n`` links between two blocks (by weight) and the smallest ``root`` they lead to.

    At least one vector of a pair is at home in the ``cell``.  If they also meet in the other's
    home, they count in the smaller of both cells.
    """
    close = np.stack(left["unit"]) @ np.stack(right["unit"]).T >= min_cosine
    if same:
        np.fill_diagonal(close, False)
    i, j = close.any(axis=1), close.any(axis=0)
    left, right, close = left[i], right[j], close[np.ix_(i, j)]
    if cell and close.size:
        close &= ~_meet_before(left["cells"], right["cells"], cell) & ~_meet_before(right["cells"], left["cells"], cell).T
    a, b = left["node"].to_numpy(), right["node"].to_numpy()
    root_a, root_b, far = a, b, np.iinfo(np.int64).max
    while close.size:
        new_a = np.minimum(root_a, np.where(close, root_b, far).min(axis=1))
        new_b = np.minimum(root_b, np.where(close, new_a[:, None], far).min(axis=0))
        if np.array_equal(new_a, root_a) and np.array_equal(new_b, root_b):
            break
        root_a, root_b = new_a, new_b
    sides = [(a, close @ right["weight"].to_numpy(), root_a), (b, left["weight"].to_numpy() @ close, root_b)]
    return pd.concat([pd.DataFrame({"node": x, "n": n, "root": r})[n > 0] for x, n, r in sides[: 1 if same else 2]])


def near_duplicates(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """One row per vector with ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their labels are equal and not null and their cosine is
    at least ``min_cosine``.  ``component_id`` is the smallest key reachable by
    links, and ``kept`` marks the row that has it.  Vectors that are null, empty or
    zero, or that hold a null, NaN or infinite component, link with nothing, nor
    do vectors of different lengths.  Rows that repeat a vector link like any others.
    """
    rows = checkpointed(df.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    nodes = checkpointed(
        rows.filter(usable).groupBy("label", "vector").agg(F.min("key").alias("node"), F.count("*").alias("weight"))
    )
    shared = df.sparkSession.sparkContext.broadcast(_centres(nodes))

    @F.arrow_udf("struct<cells: array<int>, unit: array<double>>")
    def placed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            sizes = vectors.value_lengths().to_numpy()
            cells: list = [None] * len(vectors)
            units: list = [None] * len(vectors)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                rows = _unit_rows(vectors.take(pa.array(at)), size)
                for i, row, found in zip(at, rows, visited_cells(rows, shared.value[size], min_cosine)):
                    cells[i], units[i] = found, row
            columns = [pa.array(cells, pa.list_(pa.int32())), pa.array(units, pa.list_(pa.float64()))]
            yield pa.StructArray.from_arrays(columns, ["cells", "unit"])

    visits = nodes.select("label", "node", "weight", placed("vector").alias("at")).select(
        "label", "node", "weight", "at.cells", "at.unit", F.size("at.unit").alias("size"), F.posexplode("at.cells").alias("place", "cell")
    )
    visits = checkpointed(visits.withColumn("at_home", F.col("place") == 0).drop("place"))
    group = ["label", "size", "cell"]
    blocks = [F.ceil(F.count_if(who) / BLOCK).cast("int") for who in (F.col("at_home"), ~F.col("at_home"))]
    blocks = checkpointed(visits.groupBy(*group).agg(blocks[0].alias("homes"), blocks[1].alias("guests")).filter("homes > 0"))
    # Blocks of those at home come first.  They meet all blocks, and visitors meet them.
    mixed = F.xxhash64("node")
    own = F.when(F.col("at_home"), F.pmod(mixed, "homes")).otherwise(F.col("homes") + F.pmod(mixed, F.greatest("guests", F.lit(1)))).cast("int")
    last = F.when(F.col("at_home"), F.col("homes") + F.col("guests")).otherwise(F.col("homes")) - 1
    dealt = (
        visits.join(blocks, group).withColumn("own", own).withColumn("met", F.explode(F.sequence(F.lit(0), last)))
        .select(*group, F.least("own", "met").alias("a"), F.greatest("own", "met").alias("b"), "own", "node", "weight", "cells", "unit")
    )

    def compared(group: tuple, some: pd.DataFrame) -> pd.DataFrame:
        _, _, cell, a, b = group
        left, right = some[some.own == a], some[some.own == b]
        if not len(left) or not len(right):
            return pd.DataFrame({"node": [], "n": [], "root": []})
        return compare_blocks(left, right, cell, a == b, min_cosine)

    found = checkpointed(
        dealt.groupBy("label", "size", "cell", "a", "b").applyInPandas(compared, "node bigint, n bigint, root bigint")
    )
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    parts = connected_components(found, "node", "root").withColumnRenamed("node", "member")
    results = checkpointed(
        nodes.join(counts, "node", "left").join(parts, F.col("node") == F.col("member"), "left")
        .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    labelled = rows.join(results, ["label", "vector"], "left").select(
        "key", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "key").alias("component_id")
    )
    return labelled.select(F.col("key").alias(key), "n_links", "component_id", (F.col("key") == F.col("component_id")).alias("kept"))
