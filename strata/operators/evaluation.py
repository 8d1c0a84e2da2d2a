"""Evaluating a binary classifier: confusion counts, per-class report, ROC curve and AUC,
repeatable splits and stratified folds.

Every function takes a table with a 0/1 label column and a score or prediction column,
so any model's output (or a simple baseline rule) can be judged the same way. Nothing
is collected: counts are map-side aggregates, and the ROC curve first collapses rows to
one per distinct score before the ordered running sums, so a score shared by a third of
all rows is a single row by the time ordering matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.quantiles import grouped_running_totals, running_totals
from strata.operators.relational import attach_row

CLASSES = (0, 1)


def _as_int(c: str):
    return F.col(c).cast("int")


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """(actual, predicted, n) for every pair in {0, 1} × {0, 1}, empty pairs included."""
    spark = df.sparkSession
    counts = df.groupBy(_as_int(label).alias("actual"), _as_int(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = spark.createDataFrame([(a, p) for a in CLASSES for p in CLASSES], "actual int, predicted int")
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted
    averages; null where a denominator is zero."""
    y, p = _as_int(label), _as_int(prediction)
    one = F.lit(1)
    agg = df.agg(
        F.count(one).alias("n"),
        *[F.count(F.when(y == c, one)).alias(f"actual_{c}") for c in CLASSES],
        *[F.count(F.when(p == c, one)).alias(f"pred_{c}") for c in CLASSES],
        *[F.count(F.when((y == c) & (p == c), one)).alias(f"hit_{c}") for c in CLASSES],
    )

    def ratio(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b))

    per_class = []
    for c in CLASSES:
        prec, rec = ratio(f"hit_{c}", f"pred_{c}"), ratio(f"hit_{c}", f"actual_{c}")
        f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec))
        per_class.append((prec.alias(f"p{c}"), rec.alias(f"r{c}"), f1.alias(f"f{c}")))
    stats = agg.select("*", *[e for trio in per_class for e in trio])
    acc = F.when(F.col("n") > 0, (F.col("hit_0") + F.col("hit_1")) / F.col("n"))

    def macro(m):
        return (F.col(f"{m}0") + F.col(f"{m}1")) / 2

    def weighted(m):
        return F.when(
            F.col("n") > 0, (F.col(f"{m}0") * F.col("actual_0") + F.col(f"{m}1") * F.col("actual_1")) / F.col("n")
        )

    rows = F.array(
        *[
            F.struct(F.lit(str(c)).alias("label"), F.col(f"p{c}").alias("precision"), F.col(f"r{c}").alias("recall"),
                     F.col(f"f{c}").alias("f1"), F.col(f"actual_{c}").alias("support"))
            for c in CLASSES
        ],
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"),
                 F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), macro("p").alias("precision"), macro("r").alias("recall"),
                 macro("f").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), weighted("p").alias("precision"),
                 weighted("r").alias("recall"), weighted("f").alias("f1"), F.col("n").alias("support")),
    )
    return stats.select(F.explode(rows).alias("r")).select(
        "r.label",
        F.col("r.precision").cast("double").alias("precision"),
        F.col("r.recall").cast("double").alias("recall"),
        F.col("r.f1").cast("double").alias("f1"),
        F.col("r.support").cast("long").alias("support"),
    )


def score_counts(df: DataFrame, label: str, score: str, keys: list | None = None) -> DataFrame:
    """(keys, score, pos, neg): labelled rows per distinct score (a map-side aggregate)."""
    keys = keys or []
    y = _as_int(label)
    return df.groupBy(*keys, F.col(score).cast("double").alias("score")).agg(
        F.sum(F.when(y == 1, 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(y == 0, 1).otherwise(0)).cast("double").alias("neg"),
    )


def roc_points(df: DataFrame, label: str, score: str, keys: list | None = None) -> DataFrame:
    """ROC curve per group of ``keys``: (keys, point, threshold, fpr, tpr).

    Point 0 is the threshold +∞ (null) at (0, 0); then one point per distinct score in
    descending order, where tpr and fpr count the rows scoring at least that much.
    """
    keys = keys or []
    counts = score_counts(df, label, score, keys).withColumn("__one", F.lit(1.0))
    weights = {"__tp": "pos", "__fp": "neg", "__pt": "__one"}
    if keys:
        cum = grouped_running_totals(counts, keys, [F.col("score").desc()], weights)
    else:
        cum = running_totals(counts, [F.col("score").desc()], weights)
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("__P"), F.sum("neg").alias("__N"))
    # One row per group (a handful of folds at most).
    cum = cum.join(F.broadcast(totals), keys) if keys else attach_row(cum, totals)
    pts = cum.select(
        *keys,
        F.col("__pt").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        F.when(F.col("__N") > 0, F.col("__fp") / F.col("__N")).alias("fpr"),
        F.when(F.col("__P") > 0, F.col("__tp") / F.col("__P")).alias("tpr"),
    )
    start = totals.select(
        *keys, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    return start.unionByName(pts)


def auc_by_ranks(df: DataFrame, label: str, score: str, keys: list | None = None) -> DataFrame:
    """Probability that a random positive outscores a random negative, ties counting
    half, per group of ``keys``: (keys, auc, positives, negatives).

    Each distinct score contributes pos(s) · (negatives below s + neg(s)/2); the
    negatives below come from an ordered running sum over the distinct scores.
    """
    keys = keys or []
    counts = score_counts(df, label, score, keys)
    if keys:
        cum = grouped_running_totals(counts, keys, ["score"], {"__neg_le": "neg"})
    else:
        cum = running_totals(counts, ["score"], {"__neg_le": "neg"})
    part = F.col("pos") * (F.col("__neg_le") - F.col("neg") + F.col("neg") / 2)
    out = cum.groupBy(*keys).agg(
        F.sum(part).alias("__u"), F.sum("pos").alias("__P"), F.sum("neg").alias("__N")
    )
    return out.select(
        *keys,
        F.when((F.col("__P") > 0) & (F.col("__N") > 0), F.col("__u") / (F.col("__P") * F.col("__N"))).alias("auc"),
        F.coalesce(F.col("__P"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("__N"), F.lit(0)).cast("long").alias("negatives"),
    )


def holdout_split(df: DataFrame, key: str, fraction: float, seed: int, name: str = "split") -> DataFrame:
    """Mark rows 'validation' with probability ``fraction``, else 'train'.

    The draw is a hash of (seed, key), so a key always lands on the same side whatever
    the partitioning, the run or the other columns.
    """
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(int(seed)), F.col(key)), F.lit(buckets)) / F.lit(float(buckets))
    return df.withColumn(name, F.when(u < F.lit(float(fraction)), F.lit("validation")).otherwise(F.lit("train")))


def stratified_folds(df: DataFrame, label: str, key: str, k: int, name: str = "fold") -> DataFrame:
    """Cut each label class, ordered by ``key``, into ``k`` consecutive folds whose sizes
    differ by at most one (earlier folds take the extra rows).

    A row's position inside its class comes from a distributed running count, so no
    class is ever sorted in a single task.
    """
    ranked = grouped_running_totals(df.withColumn("__one", F.lit(1.0)), [label], [key], {"__pos": "__one"})
    sizes = df.groupBy(F.col(label).alias("__class")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per class.
    ranked = ranked.join(F.broadcast(sizes), F.col(label).eqNullSafe(F.col("__class"))).drop("__class")
    p = F.col("__pos").cast("long") - 1
    q = F.floor(F.col("__n") / k)
    r = F.col("__n") - q * k
    big = q + 1
    fold = F.when(p < r * big, F.floor(p / big) + 1).otherwise(r + F.floor((p - r * big) / F.greatest(q, F.lit(1))) + 1)
    return ranked.withColumn(name, fold.cast("int")).drop("__one", "__pos", "__n")


def interpolate_on_grid(points: DataFrame, keys: list, grid_size: int = 100) -> DataFrame:
    """Each group's ROC curve read off at x_i = i/(grid_size − 1): (keys, point, fpr, tpr).

    Between the highest point at the nearest fpr ≤ x and the lowest point at the
    nearest fpr > x, tpr is linear; at x = 0 it is 0. ROC points rise in both
    coordinates, so those neighbours are the running maximum of the points at or left
    of x and the running minimum of those right of it. Each point is filed under the
    first grid index at or after its fpr, which reduces every group to at most
    grid_size cells before anything is ordered.
    """
    step = 1.0 / (grid_size - 1)
    f = F.col("fpr")
    c0 = F.ceil(f / F.lit(step)).cast("int")
    # Correct the float division so that x_(c−1) < fpr ≤ x_c with x_i = i·step exactly.
    c1 = F.when((c0 > 0) & ((c0 - 1) * F.lit(step) >= f), c0 - 1).otherwise(c0)
    cell = F.when(c1 * F.lit(step) < f, c1 + 1).otherwise(c1)
    cells = (
        points.where(f.isNotNull() & F.col("tpr").isNotNull())
        .withColumn("__cell", cell)
        .groupBy(*keys, "__cell")
        .agg(
            F.max("fpr").alias("__fmax"), F.max("tpr").alias("__tmax"),
            F.min("fpr").alias("__fmin"), F.min("tpr").alias("__tmin"),
        )
    )
    spark = points.sparkSession
    grid = spark.range(grid_size).select(F.col("id").cast("int").alias("point"))
    points_ix = F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1))).alias("point")
    frame = cells.select(*keys).distinct().select(*keys, points_ix) if keys else grid
    both = frame.join(cells.withColumnRenamed("__cell", "point"), [*keys, "point"], "left")
    w = Window.partitionBy(*keys).orderBy("point")
    left = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    right = w.rowsBetween(1, Window.unboundedFollowing)
    x = F.col("point") * F.lit(step)
    lf, lt = F.max("__fmax").over(left), F.max("__tmax").over(left)
    rf, rt = F.min("__fmin").over(right), F.min("__tmin").over(right)
    framed = both.select(*keys, "point", x.alias("fpr"), lf.alias("__lf"), lt.alias("__lt"),
                         rf.alias("__rf"), rt.alias("__rt"))
    tpr = (
        F.when(F.col("point") == 0, F.lit(0.0))
        .when(F.col("__rf").isNull(), F.col("__lt"))
        .when(F.col("__lt").isNull(), F.col("__rt"))
        .otherwise(
            F.col("__lt") + (F.col("__rt") - F.col("__lt")) * (F.col("fpr") - F.col("__lf"))
            / (F.col("__rf") - F.col("__lf"))
        )
    )
    return framed.select(*keys, "point", "fpr", tpr.alias("tpr"))


def mean_roc(df: DataFrame, label: str, score: str, fold: str, grid_size: int = 100) -> DataFrame:
    """Mean ROC curve over folds with a one-deviation band, its trapezoid AUC and the
    population deviation of the fold AUCs."""
    pts = roc_points(df, label, score, [fold])
    curves = interpolate_on_grid(pts, [fold], grid_size)
    last = grid_size - 1
    mean = curves.groupBy("point", "fpr").agg(F.avg("tpr").alias("__m"), F.stddev_pop("tpr").alias("band"))
    mean = mean.withColumn("mean_tpr", F.when(F.col("point") == last, F.lit(1.0)).otherwise(F.col("__m")))
    # The grid has grid_size rows: ordering it in one window is cheap.
    w = Window.orderBy("point")
    trap = (F.col("fpr") - F.lag("fpr").over(w)) * (F.col("mean_tpr") + F.lag("mean_tpr").over(w)) / 2
    with_auc = mean.withColumn("__trap", trap).withColumn("mean_auc", F.sum("__trap").over(Window.partitionBy()))
    fold_auc = auc_by_ranks(df, label, score, [fold]).agg(F.stddev_pop("auc").alias("auc_sd"))
    return attach_row(with_auc, fold_auc).select(
        "point",
        "fpr",
        "mean_tpr",
        F.greatest(F.col("mean_tpr") - F.col("band"), F.lit(0.0)).alias("lower"),
        F.least(F.col("mean_tpr") + F.col("band"), F.lit(1.0)).alias("upper"),
        "mean_auc",
        "auc_sd",
    )
