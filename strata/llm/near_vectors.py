"""Near-duplicate embeddings: all pairs over a cosine threshold, by cover trees.

Equal vectors are merged first. The rest are dealt to cells around pivot vectors, the top
level of the cover. A vector also visits each later cell that it lies near enough to for a
close partner there, so every close pair meets in exactly one cell. There, the trees of
the cell's own vectors and of its visitors are descended together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.cover_tree import CoverTree, close_pairs
from strata.llm.stored import stored

# Vectors that a cell should hold; larger cells are split into parts.
CELL_ROWS = 500
# Pivots are a hashed sample of the vectors, about this many at most.
MAX_PIVOTS = 4096

CELLS = "label string, cell int, home boolean, node long, copies long, vector array<double>"
COLUMNS = [c.split()[0] for c in CELLS.split(", ")]
# Balls of this radius or less are compared vector by vector.
LEAST_BALL = 0.1

FOUND = "node long, links long, root long"


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: it is not null or zero, and all parts are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_vectors(
    rows: DataFrame, cosine: float, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``id_col``, ``n_links`` and ``component_id`` for every row.

    Two rows link if their labels are equal and their vectors, of equal length, have at
    least this cosine in double precision. ``n_links`` counts the other rows linked, equal
    vectors and repeated rows included; ``component_id`` is the least id reachable by links.
    Rows with a null label, or a vector that is null, empty, zero or not finite, link with
    nothing and keep their own id.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = comparable(vector) & F.col(label_col).isNotNull()
    rows = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.when(usable, F.concat_ws("/", F.size(vector_col), label_col)).alias("label"),
        F.when(usable, vector).alias("vector"),
    )
    nodes = stored(
        rows.where("label is not null")
        .groupBy("label", "vector")
        .agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    found = stored(_meet(_deal(nodes, cosine), cosine))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = roots.join(nodes.select("node", "least"), "node")
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    by_node = (
        nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(roots.join(least, "component").select("node", "component_id"), "node", "left")
        .select(
            "label",
            "vector",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "least").alias("component_id"),
        )
    )
    return rows.join(by_node, ["label", "vector"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _deal(nodes: DataFrame, cosine: float) -> DataFrame:
    """Each vector in its home cell, and as a visitor in later cells within reach."""
    share = min(1 / CELL_ROWS, MAX_PIVOTS / max(nodes.count(), 1))
    hashed = F.pmod(F.xxhash64(F.lit("pivot"), "vector"), F.lit(1 << 30)) / (1 << 30)
    chosen = nodes.where(hashed < share).orderBy("label", "node").select("label", "vector").toPandas()
    pivots = {label: _unit(own["vector"]) for label, own in chosen.groupby("label")}

    reach = np.sqrt(2 - 2 * cosine) + 1e-6

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for label, own in frame.groupby("label"):
                centers = pivots.get(label)
                if centers is None:
                    yield own.assign(cell=0, home=True)[COLUMNS]
                    continue
                near = _unit(own["vector"]) @ centers.T
                home = near.argmax(1)
                # A partner in another cell lies past the plane between the two pivots.
                apart = np.sqrt(np.maximum(2 - 2 * centers @ centers.T, 1e-12))[home]
                past = (near[np.arange(len(own)), home][:, None] - near) / apart
                visits = (past <= reach) & (np.arange(len(centers)) > home[:, None])
                visits[np.arange(len(own)), home] = True
                at, cell = np.nonzero(visits)
                out = own.iloc[at].assign(cell=cell, home=cell == home[at])
                yield out[COLUMNS]

    return nodes.select("label", "node", "copies", "vector").mapInPandas(assign, CELLS)


def _meet(cells: DataFrame, cosine: float) -> DataFrame:
    """For each vector and cell with links there: their number, and a vector it hangs on."""
    place = ["label", "cell"]
    sizes = cells.where("home").groupBy(place).agg(F.ceil(F.count(F.lit(1)) / (4 * CELL_ROWS)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    # A crowded cell is dealt to parts; its vectors visit the later parts, visitors all.
    parts = (
        cells.join(sizes, place, "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", F.when(F.col("home"), own).otherwise(0))
        .withColumn("part", F.explode(F.sequence("own", F.col("parts") - 1)))
        .withColumn("home", F.col("home") & (F.col("part") == F.col("own")))
        .select(*COLUMNS, "part")
    )

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come sorted by part, its own vectors first, so visitors stream past them.
        key, waiting, tree = None, [], None

        def settle() -> Iterator[pd.DataFrame]:
            nonlocal waiting, tree
            if waiting:
                settled = pd.concat(waiting, ignore_index=True)
                waiting, tree = [], (settled, CoverTree(_unit(settled["vector"]), LEAST_BALL))
                yield from _links(tree, tree, cosine)

        for frame in frames:
            for own_key, rows in frame.groupby(["label", "cell", "part"], sort=False):
                if own_key != key:
                    yield from settle()
                    key, tree = own_key, None
                if rows["home"].any():
                    waiting.append(rows[rows["home"]])
                visitors = rows[~rows["home"]]
                if len(visitors):
                    yield from settle()
                for at in range(0, len(visitors) if tree else 0, 2 * CELL_ROWS):
                    some = visitors.iloc[at : at + 2 * CELL_ROWS]
                    yield from _links(tree, (some, CoverTree(_unit(some["vector"]), LEAST_BALL)), cosine)
        yield from settle()

    where = ["label", "cell", "part"]
    dealt = parts.repartition(*where).sortWithinPartitions(*where, F.desc("home"))
    return dealt.mapInPandas(join, FOUND)


def _links(a: tuple[pd.DataFrame, CoverTree], b: tuple[pd.DataFrame, CoverTree], cosine: float) -> Iterator[pd.DataFrame]:
    """Per vector with a link between ``a`` and ``b``: how many, and its group's first vector."""
    left, right = close_pairs(a[1], b[1], cosine)
    if a is b:
        nodes, copies = a[0]["node"].to_numpy(), a[0]["copies"].to_numpy()
        other = left != right
        left, right = left[other], right[other]  # each pair is there both ways
    else:
        nodes = np.concatenate([a[0]["node"], b[0]["node"]])
        copies = np.concatenate([a[0]["copies"], b[0]["copies"]])
        right = right + len(a[0])
        left, right = np.concatenate([left, right]), np.concatenate([right, left])
    if not len(left):
        return
    links = np.bincount(left, copies[right], len(nodes)).astype(np.int64)
    root = np.arange(len(nodes))
    while True:
        lower = root.copy()
        np.minimum.at(lower, left, root[right])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    at = np.flatnonzero(links)
    yield pd.DataFrame({"node": nodes[at], "links": links[at], "root": nodes[root[at]]})
