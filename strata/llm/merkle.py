"""A Merkle manifest of a table: one root digest that vouches for every row.

Rows are hashed to leaves and every run of eight nodes to its parent, tree by tree (one
for each value of a column, such as the language), and the trees' own roots once more to a
single root. Anyone who holds that root can check a row with the digests beside its path.

The manifest is an append log. Builders own aligned stretches of 512 leaves and write the
nodes in the order in which they are completed: children before their parent, so the last
node is the stretch's own root. How many nodes are complete before a given one follows
from the sizes of the subtrees on its left. Its place in the log is therefore a formula,
and the nodes beside a path are read by place, without an index. The roots of all
stretches are the leaves of the next tier, until one stretch is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.operators.relational import global_row_number

RUN = 8
LEVELS = 3
STRETCH = RUN**LEVELS


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each field as ``-`` if null, else its UTF-8 length, ``:`` and itself."""
    written = [f.cast("string") for f in fields]
    return digest(
        F.concat(*[F.when(f.isNull(), "-").otherwise(F.concat(F.octet_length(f), F.lit(":"), f)) for f in written])
    )


def _ceil_div(value: Column, by: int) -> Column:
    return F.floor((value + (by - 1)) / by)


def log_position(leaves: Column, level: int, index: Column) -> Column:
    """The 0-based place in a stretch's log of node ``index`` of ``level`` (0: the leaves).

    Up to and with this node, every level below it is complete as far as the node reaches;
    of the levels above it only nodes that end before it starts are.
    """
    reach = F.least(leaves, (index + 1) * RUN**level)
    below = [_ceil_div(reach, RUN**down) for down in range(level + 1)]
    above = [F.floor(index / RUN**up) for up in range(1, LEVELS - level + 1)]
    return sum(below[1:] + above, below[0]) - 1


def _height(leaves: Column, size: Column) -> Column:
    """Levels that a stretch closes: all, unless it is its tree's only one."""
    alone = sum([(leaves > RUN**level).cast("int") for level in range(1, LEVELS)], (leaves > 1).cast("int"))
    return F.when(size > STRETCH, F.lit(LEVELS)).otherwise(alone)


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), _ceil_div(F.size(nodes), RUN).cast("int") - 1)
    return F.transform(runs, lambda r: digest(F.array_join(F.slice(nodes, r * RUN + 1, F.lit(RUN)), "")))


def _write_stretches(entries: DataFrame) -> DataFrame:
    """One log per aligned stretch of ``entries`` (tree, size, index, digest, row)."""
    stretches = (
        entries.groupBy("tree", "size", F.floor(F.col("index") / STRETCH).alias("stretch"))
        .agg(F.sort_array(F.collect_list(F.struct("index", "digest", "row"))).alias("entries"))
        .select("tree", "size", "stretch", F.col("entries.row").alias("rows"), F.col("entries.digest").alias("level0"))
        .withColumn("leaves", F.size("level0"))
        .withColumn("height", _height(F.col("leaves"), F.col("size")))
    )
    for level in range(1, LEVELS + 1):
        made = F.when(F.col("height") >= level, _parents(F.col(f"level{level - 1}")))
        stretches = stretches.withColumn(f"level{level}", F.coalesce(made, F.array().cast("array<string>")))

    def placed(level: int) -> Column:
        at = lambda index: log_position(F.col("leaves"), level, index).alias("at")
        return F.transform(f"level{level}", lambda node, index: F.struct(at(index), node.alias("node")))

    log = F.transform(F.sort_array(F.concat(*[placed(level) for level in range(LEVELS + 1)])), lambda n: n["node"])
    return stored(stretches.select("tree", "size", "stretch", "leaves", "height", "rows", log.alias("log")))


def _proofs(stretches: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, roots, index, digest, row, proof) of every leaf of ``stretches``.

    ``above`` holds tree, stretch, roots and proof of the stretches' own roots.
    """
    log, leaves = F.col("log"), F.col("leaves")

    def step(level: int, leaf: Column) -> Column:
        own = F.floor(leaf / RUN**level)
        first = F.floor(own / RUN) * RUN
        last = F.least(first + RUN, _ceil_div(leaves, RUN**level)) - 1

        def nodes(start: Column, end: Column) -> Column:
            return F.array_join(
                F.transform(F.sequence(start, end), lambda i: F.get(log, log_position(leaves, level, i).cast("int"))), ""
            )

        return F.struct(
            F.when(own > first, nodes(first, own - 1)).otherwise("").alias("before"),
            F.when(own < last, nodes(own + 1, last)).otherwise("").alias("after"),
        )

    def entry(row: Column, leaf: Column) -> Column:
        steps = F.array(*[step(level, leaf.cast("long")) for level in range(LEVELS)])
        return F.struct(
            (F.col("stretch") * STRETCH + leaf).alias("index"),
            F.get(log, log_position(leaves, 0, leaf.cast("long")).cast("int")).alias("digest"),
            row.alias("row"),
            F.concat(F.slice(steps, F.lit(1), F.col("height")), F.col("proof")).alias("proof"),
        )

    known = above.withColumnsRenamed({"tree": "above_tree", "stretch": "above_stretch"})
    same = F.col("tree").eqNullSafe(F.col("above_tree")) & (F.col("stretch") == F.col("above_stretch"))
    return stretches.join(known, same).select("tree", "roots", F.inline(F.transform("rows", entry)))


def _write_log(entries: DataFrame) -> list[DataFrame]:
    """The logs of all tiers, from the leaves up. A tree ends in the tier where one stretch holds it."""
    tiers = [_write_stretches(entries)]
    while not (unfinished := tiers[-1].where(F.col("size") > STRETCH)).isEmpty():
        tiers.append(
            _write_stretches(
                unfinished.select(
                    "tree",
                    _ceil_div(F.col("size"), STRETCH).alias("size"),
                    F.col("stretch").alias("index"),
                    F.element_at("log", -1).alias("digest"),
                    F.lit(None).cast(entries.schema["row"].dataType).alias("row"),
                )
            )
        )
    return tiers


def _tree_roots(tiers: list[DataFrame]) -> DataFrame:
    ended = [t.where(F.col("size") <= STRETCH).select("tree", F.element_at("log", -1).alias("digest")) for t in tiers]
    return reduce(DataFrame.unionByName, ended)


def _read_proofs(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Proofs of all leaves, tier by tier from the top; ``tops`` holds tree, roots and proof of each tree's root."""
    tops, proofs = tops.withColumn("stretch", F.lit(0).cast("long")), None
    for stretches in reversed(tiers):
        # A tree enters in the tier where it ended; its lower tiers hang on the tier above.
        ended = stretches.where(F.col("size") <= STRETCH).select(F.col("tree").alias("ended"))
        above = tops.join(ended, F.col("tree").eqNullSafe(F.col("ended")), "left_semi")
        if proofs is not None:
            above = above.unionByName(proofs.select("tree", "roots", F.col("index").alias("stretch"), "proof"))
        proofs = _proofs(stretches, above)
    return proofs


def _entries(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, key, digest, row) with each leaf's index in its tree and the tree's size."""
    numbered = global_row_number(leaves, ["tree", "key", "digest"])
    trees = numbered.groupBy(F.col("tree").alias("of")).agg(F.min("rn").alias("first"), F.count("*").alias("size"))
    return numbered.join(trees, F.col("tree").eqNullSafe(F.col("of"))).select(
        "tree", "size", (F.col("rn") - F.col("first")).alias("index"), "digest", "row"
    )


def prove_rows(rows: DataFrame, tree: str, order: str, leaf: str) -> DataFrame:
    """Every row of ``rows`` with the ``subroot`` of its tree, the ``root`` and its ``proof``.

    ``leaf`` names the column with the row's digest (see ``leaf_digest``). There is one tree
    for each value of ``tree``, null included, with its leaves in ascending ``order``; the
    trees' roots, in order of ``tree`` with null first, are then hashed alike to the root. A
    tree of a single row has that row's digest as subroot. ``proof`` lists, from the leaf to
    the root, the hex digests ``before`` and ``after`` the row's own node in its run;
    ``fold_proof`` turns a digest and its proof back into the root.

    Rows with the same ``order`` follow each other by digest, nulls first. Repeated rows are
    leaves of their own. An empty table gives no rows. Other columns are kept; an input column
    named like one of the three new ones gives way to it. Columns must be of types that can
    be sorted.
    """
    leaves = stored(
        rows.select(
            F.col(tree).alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row")
        )
    )
    log = _write_log(_entries(leaves))
    subroots = _tree_roots(log).select(
        F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("row")
    )
    top_log = _write_log(_entries(subroots))
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    top = _tree_roots(top_log).select("tree", F.array("digest").alias("roots"), nothing.alias("proof"))
    trees = _read_proofs(top_log, top).select(
        "row.tree", F.array_prepend("roots", F.col("digest")).alias("roots"), "proof"
    )
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    return _read_proofs(log, trees).select(
        *kept, F.get("roots", F.lit(0)).alias("subroot"), F.get("roots", F.lit(1)).alias("root"), "proof"
    )


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))
