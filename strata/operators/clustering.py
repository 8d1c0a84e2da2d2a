"""Clustering on one numeric value per group: quality of a two-way labelling
(silhouette, Davies–Bouldin) and two-cluster fuzzy c-means.

Both work on value counts per group, so repeated values (idle intervals, equal
deltas) are handled once with a weight. Sums of absolute differences come from
running sums over the group's distinct values in order, never from pairing points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def two_label_quality(df: DataFrame, key: str, value: str, label: str) -> DataFrame:
    """Per group: mean silhouette and the Davies–Bouldin index of a two-way labelling
    of ``value``; null for groups with a single label.

    For a point x, the summed distance to the points of a label below it is
    x·count_below − sum_below, and above it sum_above − x·count_above; both come from
    running totals over the group's distinct values.
    """
    lab = F.col(label).cast("boolean")
    x = F.col(value).cast("double")
    counts = df.where(x.isNotNull() & lab.isNotNull()).groupBy(key, x.alias("x")).agg(
        F.count_if(~lab).alias("c0"), F.count_if(lab).alias("c1"),
    )
    w_below = Window.partitionBy(key).orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(key)
    cols = {}
    for j in ("0", "1"):
        cnt, tot = F.col(f"c{j}"), F.col(f"c{j}") * F.col("x")
        cols[f"nb{j}"] = F.coalesce(F.sum(cnt).over(w_below), F.lit(0))
        cols[f"sb{j}"] = F.coalesce(F.sum(tot).over(w_below), F.lit(0.0))
        cols[f"n{j}"] = F.sum(cnt).over(w_all)
        cols[f"s{j}"] = F.sum(tot).over(w_all)
    t = counts.withColumns(cols)
    for j in ("0", "1"):
        # Points of label j at exactly x add nothing; above = all − below − at x.
        n_above = F.col(f"n{j}") - F.col(f"nb{j}") - F.col(f"c{j}")
        s_above = F.col(f"s{j}") - F.col(f"sb{j}") - F.col(f"c{j}") * F.col("x")
        t = t.withColumn(
            f"d{j}", F.col("x") * F.col(f"nb{j}") - F.col(f"sb{j}") + s_above - F.col("x") * n_above
        )

    def silhouette_part(own: str, other: str) -> Column:
        a = F.try_divide(F.col(f"d{own}"), F.col(f"n{own}") - 1)
        b = F.try_divide(F.col(f"d{other}"), F.col(f"n{other}"))
        s = F.when(F.col(f"n{own}") <= 1, F.lit(0.0)).when(
            F.greatest(a, b) > 0, (b - a) / F.greatest(a, b)
        ).otherwise(F.lit(0.0))
        return F.col(f"c{own}") * s

    sil = t.groupBy(key).agg(
        F.try_divide(F.sum(silhouette_part("0", "1") + silhouette_part("1", "0")), F.sum(F.col("c0") + F.col("c1"))).alias("__sil"),
        F.first("n0").alias("__n0"),
        F.first("n1").alias("__n1"),
        F.try_divide(F.sum(F.col("c0") * F.col("x")), F.sum("c0")).alias("__m0"),
        F.try_divide(F.sum(F.col("c1") * F.col("x")), F.sum("c1")).alias("__m1"),
    )
    spread = counts.join(sil.select(key, "__m0", "__m1"), key).groupBy(key).agg(
        F.try_divide(F.sum(F.col("c0") * F.abs(F.col("x") - F.col("__m0"))), F.sum("c0")).alias("__S0"),
        F.try_divide(F.sum(F.col("c1") * F.abs(F.col("x") - F.col("__m1"))), F.sum("c1")).alias("__S1"),
    )
    both = (F.col("__n0") > 0) & (F.col("__n1") > 0)
    gap = F.abs(F.col("__m0") - F.col("__m1"))
    return sil.join(spread, key).select(
        key,
        F.when(both, F.col("__sil")).alias("silhouette"),
        F.when(both, F.try_divide(F.col("__S0") + F.col("__S1"), gap)).alias("davies_bouldin"),
    )


def _membership(z: Column, v1: Column, v2: Column, m: Column) -> Column:
    """Membership of z in cluster 1 of two, for fuzziness m."""
    d1, d2 = F.abs(z - v1), F.abs(z - v2)
    return (
        F.when((d1 == 0) & (d2 == 0), F.lit(0.5))
        .when(d1 == 0, F.lit(1.0))
        .when(d2 == 0, F.lit(0.0))
        .otherwise(1.0 / (1.0 + F.pow(d1 / d2, 2.0 / (m - 1.0))))
    )


def fuzzy_cmeans_two(points: DataFrame, key: str, value: str, weight: str, ms: list, tol: float = 0.005,
                     max_rounds: int = 1000) -> DataFrame:
    """Two-cluster fuzzy c-means per (group, m) over weighted values.

    Starts from the group's smallest and largest value as centres and alternates
    u = memberships of the centres, v = weighted means by u^m, until no membership
    moves more than ``tol`` between rounds. Each round is one aggregate over the
    still-moving groups; the points are checkpointed once and the small centre table
    every round, so the plan does not grow. Returns (key, m, objective, centre_low, centre_high, rounds).
    """
    z, w = F.col(value).cast("double"), F.col(weight).cast("double")
    pts = points.select(key, z.alias("__z"), w.alias("__w")).withColumn(
        "m", F.explode(F.array(*[F.lit(float(m)) for m in ms]))
    ).checkpoint(eager=True)
    centres = pts.groupBy(key, "m").agg(F.min("__z").alias("v1"), F.max("__z").alias("v2")).select(
        key, "m", F.lit(None).cast("double").alias("p1"), F.lit(None).cast("double").alias("p2"), "v1", "v2",
        F.lit(False).alias("done"), F.lit(0).alias("rounds"),
    ).checkpoint(eager=True)
    m = F.col("m")
    for _ in range(max_rounds):
        active = centres.where(~F.col("done"))
        if active.isEmpty():
            break
        j = pts.join(active, [key, "m"])
        u = _membership(F.col("__z"), F.col("v1"), F.col("v2"), m)
        u_prev = _membership(F.col("__z"), F.col("p1"), F.col("p2"), m)
        j = j.withColumns({"__u": u, "__moved": F.when(F.col("p1").isNotNull(), F.abs(u - u_prev)).otherwise(F.lit(1.0))})
        um1, um2 = F.pow(F.col("__u"), m) * F.col("__w"), F.pow(1.0 - F.col("__u"), m) * F.col("__w")
        step = j.groupBy(key, "m").agg(
            F.first("v1").alias("p1"), F.first("v2").alias("p2"),
            (F.sum(um1 * F.col("__z")) / F.sum(um1)).alias("v1"),
            (F.sum(um2 * F.col("__z")) / F.sum(um2)).alias("v2"),
            (F.max("__moved") <= tol).alias("done"),
            (F.first("rounds") + 1).alias("rounds"),
        )
        centres = centres.where(F.col("done")).unionByName(step).checkpoint(eager=True)
    u = _membership(F.col("__z"), F.col("v1"), F.col("v2"), m)
    term = F.pow(u, m) * F.pow(F.col("__z") - F.col("v1"), 2) + F.pow(1.0 - u, m) * F.pow(F.col("__z") - F.col("v2"), 2)
    out = pts.join(centres, [key, "m"]).groupBy(key, "m").agg(
        F.sum(F.col("__w") * term).alias("objective"),
        F.least(F.first("v1"), F.first("v2")).alias("centre_low"),
        F.greatest(F.first("v1"), F.first("v2")).alias("centre_high"),
        F.first("rounds").alias("rounds"),
    )
    return out
