"""Web-shop session analytics: profile and recode the session features, relate them to
the purchase label, split and fold the labelled sessions, and judge purchase scores.

Labelled sessions carry purchase 0/1; the rest (purchase null) are still to be scored.
Every statistic that needs an order (medians, quartiles, ROC curves, fold positions)
goes through the distributed order statistics of :mod:`strata.operators.quantiles`,
so no feature or class is ever sorted inside a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import category_stem, recode, strip_to_number
from strata.operators import evaluation as ev
from strata.operators.correlation import pairwise_correlation
from strata.operators.quantiles import exact_quantiles, grouped_running_totals, long_format, value_counts
from strata.operators.relational import attach_row
from strata.sources.tables import read_table

LABEL = "purchase"
KEY = "id"
# The numeric session features, in the order reports list them.
NUMERIC_FEATURES = [
    "num_of_admin_pages", "num_of_info_pages", "num_of_product_pages", "admin_page_duration", "total_duration",
    "BounceRates", "ExitRates", "PageValues", "closeness_to_holiday", "device", "Region", "B", "D",
]
FENCE_FEATURES = ["BounceRates", "ExitRates", "PageValues", "admin_page_duration", "B"]
# Month names as the sessions spell them: three letters, and June also in full.
MONTHS = {"Jan": 1, "Feb": 2, "Mar": 3, "Apr": 4, "May": 5, "Jun": 6, "June": 6, "Jul": 7, "Aug": 8, "Sep": 9, "Oct": 10,
          "Nov": 11, "Dec": 12}
# Browser families and their codes.
BROWSERS = {"safari": 1, "browser": 2, "chrome": 3, "edge": 4}
VISITORS = {"New_Visitor": 0, "Returning_Visitor": 1}
A_CAP = 20.0


def sessions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_sessions")


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col(LABEL).isNotNull())


def baseline_scores(df: DataFrame) -> DataFrame:
    """The simple page-value rule: score = PageValues (null as 0), predict a purchase
    when it is positive."""
    score = F.coalesce(F.col("PageValues").cast("double"), F.lit(0.0))
    return df.select(KEY, F.col(LABEL).cast("int").alias("label"), score.alias("score"),
                     (score > 0).cast("int").alias("prediction"))


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


# ---------------------------------------------------------------- feature profiles


def feature_profile(df: DataFrame, features: list) -> DataFrame:
    """Per feature: nulls, median, mean, mode (smallest on ties), extremes and how many
    rows sit at them, and bias-corrected skewness."""
    long = long_format(df, features)
    moments = long.groupBy("feature").agg(
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count("value").alias("__n"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("__sd"),
        F.skewness("value").alias("__g1"),
    )
    n = F.col("__n")
    skew = F.when((n >= 3) & (F.col("__sd") > 0), F.col("__g1") * F.sqrt(n * (n - 1)) / (n - 2))
    counts = value_counts(long, ["feature"], "value")
    tops = counts.groupBy("feature").agg(
        F.min_by("value", F.struct(-F.col("__w"), F.col("value"))).alias("mode"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.min_by("__w", F.col("value")).alias("n_at_min"),
        F.max_by("__w", F.col("value")).alias("n_at_max"),
    )
    med = exact_quantiles(long, ["feature"], "value", {"median": 0.5})
    out = moments.join(tops, "feature", "left").join(med, "feature", "left")
    return out.select(
        "feature", F.col("nulls").cast("long").alias("nulls"), "median", "mean", "mode", "min", "max",
        F.coalesce("n_at_min", F.lit(0)).cast("long").alias("n_at_min"),
        F.coalesce("n_at_max", F.lit(0)).cast("long").alias("n_at_max"),
        _nan_to_null(skew).alias("skewness"),
    )


def session_feature_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return feature_profile(labelled(sessions(spark, base)), NUMERIC_FEATURES)


def segment_rates(df: DataFrame, segments: dict, label: str = LABEL) -> DataFrame:
    """Rows, positives and positive rate per segment value; segments maps a segment
    name to a text column, and a null value is a segment row of its own."""
    arr = F.array(*[F.struct(F.lit(k).alias("segment"), v.cast("string").alias("value")) for k, v in segments.items()])
    long = df.select(F.explode(arr).alias("s"), F.col(label).cast("int").alias("y")).select("s.*", "y")
    return long.groupBy("segment", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("y") == 1, 1).otherwise(0)).cast("long").alias("purchases")
    ).select("segment", "value", "n", "purchases", (F.col("purchases") / F.col("n")).alias("rate"))


def purchase_rate_by_segment_job(spark: SparkSession, base: str) -> DataFrame:
    pv = F.col("PageValues")
    segments = {
        "device": F.col("device").cast("int").cast("string"),
        "Weekend": F.when(F.col("Weekend"), F.lit("true")).when(~F.col("Weekend"), F.lit("false")),
        "Month": F.col("Month"),
        "PageValues_band": F.when(pv == 0, F.lit("zero")).when(pv > 0, F.lit("positive")),
    }
    return segment_rates(labelled(sessions(spark, base)), segments)


def _pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null when either side is
    constant there or fewer than two rows remain."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    sx, sy = F.stddev_pop(xs), F.stddev_pop(ys)
    r = F.try_divide(F.covar_pop(xs, ys), sx * sy)
    ok = (F.count(xs) >= 2) & (sx > 0) & (sy > 0)
    return F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def label_correlation(df: DataFrame, features: list, label: str = LABEL) -> DataFrame:
    """Correlation of each feature with the label, ranked by |r| (ties by name, null last)."""
    y = F.col(label).cast("double")
    wide = df.agg(
        *[F.count(F.when(F.col(c).isNotNull() & y.isNotNull(), 1)).alias(f"n__{c}") for c in features],
        *[_pearson(F.col(c).cast("double"), y).alias(f"r__{c}") for c in features],
    )
    arr = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"n__{c}").alias("n"), F.col(f"r__{c}").alias("r"))
                    for c in features])
    long = wide.select(F.explode(arr).alias("e")).select("e.*")
    # One row per feature: a tiny window.
    w = Window.orderBy(F.col("r").isNull(), F.abs("r").desc(), "feature")
    return long.select("feature", F.col("n").cast("long").alias("n"), "r", F.row_number().over(w).cast("int").alias("rank"))


def label_correlation_job(spark: SparkSession, base: str) -> DataFrame:
    return label_correlation(labelled(sessions(spark, base)), NUMERIC_FEATURES)


def feature_correlation_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    return pairwise_correlation(labelled(sessions(spark, base)), NUMERIC_FEATURES)


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram from min to max, the last bin closed; empty bins kept."""
    v = F.col(column).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("__lo"), F.max("v").alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))

    def edge(i):
        return F.when(i >= bins, F.col("__hi")).otherwise(F.col("__lo") + i * width)

    guess = F.least(F.greatest(F.floor((F.col("v") - F.col("__lo")) / width).cast("int") + 1, F.lit(1)), F.lit(bins))
    placed = attach_row(vals, rng).withColumn("__b", F.when(width > 0, guess).otherwise(F.lit(1)))
    # The float division can land one bin off at an edge; compare with the edges themselves.
    b = F.col("__b")
    fixed = (
        F.when((width > 0) & (b > 1) & (F.col("v") < edge(b - 1)), b - 1)
        .when((width > 0) & (b < bins) & (F.col("v") >= edge(b)), b + 1)
        .otherwise(b)
    )
    counts = placed.groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    frame = rng.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lower = F.when(width > 0, edge(F.col("bin") - 1)).otherwise(F.col("__lo"))
    upper = F.when(width > 0, edge(F.col("bin"))).otherwise(F.col("__lo"))
    return frame.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def feature_histogram_job(spark: SparkSession, base: str, column: str = "ExitRates", bins: int = 10) -> DataFrame:
    return histogram(labelled(sessions(spark, base)), column, bins)


def outlier_fences(df: DataFrame, features: list) -> DataFrame:
    """IQR fences (a value at a fence counts as out), three-sigma bounds and the 95th
    percentile per feature, with the number of values beyond each."""
    long = long_format(df, features).where(F.col("value").isNotNull())
    qs = exact_quantiles(long, ["feature"], "value", {"q1": 0.25, "q3": 0.75, "q95": 0.95})
    mom = long.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    iqr = F.col("q3") - F.col("q1")
    stats = qs.join(mom, "feature").select(
        "feature", "q1", "q3", (F.col("q1") - 1.5 * iqr).alias("iqr_low"), (F.col("q3") + 1.5 * iqr).alias("iqr_high"),
        "mean", "sd", "q95",
    )
    v = F.col("value")
    # One row per feature.
    counted = long.join(F.broadcast(stats), "feature").groupBy("feature").agg(
        F.count(F.when((v <= F.col("iqr_low")) | (v >= F.col("iqr_high")), 1)).alias("n_iqr_out"),
        F.count(F.when((v < F.col("mean") - 3 * F.col("sd")) | (v > F.col("mean") + 3 * F.col("sd")), 1)).alias(
            "n_sigma_out"
        ),
        F.count(F.when(v > F.col("q95"), 1)).alias("n_above_q95"),
    )
    return stats.join(counted, "feature", "left").select(
        "feature", "q1", "q3", "iqr_low", "iqr_high", F.coalesce("n_iqr_out", F.lit(0)).cast("long").alias("n_iqr_out"),
        "mean", "sd", F.coalesce("n_sigma_out", F.lit(0)).cast("long").alias("n_sigma_out"), "q95",
        F.coalesce("n_above_q95", F.lit(0)).cast("long").alias("n_above_q95"),
    )


def outlier_fences_job(spark: SparkSession, base: str) -> DataFrame:
    return outlier_fences(labelled(sessions(spark, base)), FENCE_FEATURES)


# ---------------------------------------------------------------- recoding and cut-offs


def recoded_columns() -> dict:
    """The numeric versions of the text-coded session columns."""
    a = strip_to_number("A", "c_code")
    return {
        "info_minutes": strip_to_number("info_page_duration", "minutes"),
        "product_minutes": strip_to_number("product_page_duration", "minutes"),
        "month_num": recode("Month", MONTHS).cast("int"),
        "browser_code": recode(category_stem("internet_browser"), BROWSERS).cast("int"),
        "visitor": recode("user_type", VISITORS).cast("int"),
        "weekend_num": F.col("Weekend").cast("int"),
        "a_num": F.when(a > A_CAP, F.lit(A_CAP)).otherwise(a),
        "c_num": strip_to_number("C", "log"),
    }


def recode_session_categories_job(spark: SparkSession, base: str) -> DataFrame:
    df = sessions(spark, base)
    return df.select(F.col(KEY).cast("long").alias(KEY), *[e.alias(k) for k, e in recoded_columns().items()])


def cutoff_correlations(df: DataFrame, x: str, label: str, candidates: list) -> DataFrame:
    """For each upper cut-off b: rows with x < b and the correlation of x with the label
    over them; the best is the greatest positive r (smallest b on ties), else 0."""
    xv, y = F.col(x).cast("double"), F.col(label).cast("double")
    aggs = []
    for i, b in enumerate(candidates):
        keep = xv.isNotNull() & (xv < b)
        aggs.append(F.count(F.when(keep & y.isNotNull(), 1)).alias(f"n{i}"))
        aggs.append(_pearson(F.when(keep, xv), y).alias(f"r{i}"))
    wide = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(int(b)).alias("cutoff"), F.col(f"n{i}").alias("n"), F.col(f"r{i}").alias("r"))
                    for i, b in enumerate(candidates)])
    long = wide.select(F.explode(arr).alias("e")).select("e.*")
    # A handful of candidates: one small window.
    w = Window.orderBy(F.col("r").desc_nulls_last(), "cutoff")
    ranked = long.withColumn("__first", F.row_number().over(w)).withColumn(
        "__any", F.max(F.when(F.col("r") > 0, 1).otherwise(0)).over(Window.partitionBy())
    )
    best = F.when(F.col("__any") == 1, (F.col("__first") == 1) & (F.col("r") > 0)).otherwise(F.col("cutoff") == 0)
    return ranked.select(F.col("cutoff").cast("int").alias("cutoff"), F.col("n").cast("long").alias("n"), "r",
                         best.alias("is_best"))


def best_info_page_cutoff_job(spark: SparkSession, base: str) -> DataFrame:
    return cutoff_correlations(labelled(sessions(spark, base)), "num_of_info_pages", LABEL, list(range(10)))


def class_gap_boundary(train: DataFrame, col: str, label: str = LABEL) -> DataFrame:
    """One row: the mean of the training values lying strictly between the buyers'
    upper quartile and the non-buyers' lower quartile of ``col`` (null if none)."""
    v = F.col(col).cast("double")
    rows = train.select(F.col(label).cast("int").alias("__y"), v.alias("value")).where(F.col("value").isNotNull())
    q = exact_quantiles(rows, ["__y"], "value", {"q1": 0.25, "q3": 0.75})
    ends = q.agg(
        F.max(F.when(F.col("__y") == 1, F.col("q3"))).alias("__q3_pos"),
        F.max(F.when(F.col("__y") == 0, F.col("q1"))).alias("__q1_neg"),
    )
    lo, hi = F.least("__q3_pos", "__q1_neg"), F.greatest("__q3_pos", "__q1_neg")
    inside = attach_row(rows, ends).where((F.col("value") > lo) & (F.col("value") < hi))
    return inside.agg(F.avg("value").alias("boundary"))


def class_gap_code(col: str) -> Column:
    """1 below the column ``boundary``, −1 above, 0 when null, zero, equal or without a boundary."""
    v = F.col(col).cast("double")
    return (
        F.when(v.isNull() | (v == 0) | F.col("boundary").isNull(), F.lit(0))
        .when(v < F.col("boundary"), F.lit(1))
        .when(v > F.col("boundary"), F.lit(-1))
        .otherwise(F.lit(0))
    )


def class_gap_encode(df: DataFrame, train: DataFrame, col: str, label: str = LABEL) -> DataFrame:
    """(id, boundary, d_code): each row's :func:`class_gap_code` with the boundary of ``train``."""
    return attach_row(df.select(KEY, col), class_gap_boundary(train, col, label)).select(
        F.col(KEY).cast("long").alias(KEY), "boundary", class_gap_code(col).cast("int").alias("d_code")
    )


def class_gap_encode_d_job(spark: SparkSession, base: str) -> DataFrame:
    df = sessions(spark, base)
    return class_gap_encode(df, labelled(df), "D")


# ---------------------------------------------------------------- splits and evaluation


def train_validation_split_job(spark: SparkSession, base: str, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    df = labelled(sessions(spark, base)).select(F.col(KEY).cast("long").alias(KEY))
    return ev.holdout_split(df, KEY, fraction, seed)


def stratified_folds_job(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    df = labelled(sessions(spark, base)).select(F.col(KEY).cast("long").alias(KEY), F.col(LABEL).cast("int").alias(LABEL))
    return ev.stratified_folds(df, LABEL, KEY, k).select(KEY, LABEL, "fold")


def _baseline(spark: SparkSession, base: str) -> DataFrame:
    return baseline_scores(labelled(sessions(spark, base)))


def confusion_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.confusion_counts(_baseline(spark, base), "label", "prediction")


def classification_report_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.classification_report(_baseline(spark, base), "label", "prediction")


def roc_curve_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.roc_points(_baseline(spark, base), "label", "score")


def roc_auc_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.auc_by_ranks(_baseline(spark, base), "label", "score")


def mean_cv_roc_job(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    scored = _baseline(spark, base)
    folded = ev.stratified_folds(scored, "label", KEY, k)
    return ev.mean_roc(folded, "label", "score", "fold")


# ---------------------------------------------------------------- drift

TEXT_FEATURES = ["Month", "Weekend", "internet_browser", "user_type"]


def drift_report(df: DataFrame, numbers: dict, texts: list, is_new: Column) -> DataFrame:
    """How far the rows for which ``is_new`` holds differ from the others, column by column.

    ``numbers`` maps feature names to numeric expressions; ``texts`` are compared value by
    value. NaN counts as null. ``shift`` is the greatest gap between the two distribution
    functions of a number, and half the summed gaps between the shares of each text.
    ``unseen`` is the share of new values outside the old range, or that no old row has.
    Both are null when a group has no values; a share of no rows is null. Every feature has
    its row, also for an empty table.
    """
    def entry(name: str, number: Column | None, text: Column | None) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            (F.lit(None) if number is None else F.nanvl(number.cast("double"), F.lit(None))).cast("double").alias("number"),
            (F.lit(None) if text is None else text).cast("string").alias("text"),
        )

    entries = [entry(k, c, None) for k, c in numbers.items()] + [entry(c, None, F.col(c)) for c in texts]
    counts = (
        df.select(is_new.alias("is_new"), F.explode(F.array(*entries)).alias("e"))
        .groupBy("e.feature", "e.number", "e.text")
        .agg(F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new"))
    )
    filled = F.col("number").isNotNull() | F.col("text").isNotNull()
    # One row for each feature.
    totals = counts.groupBy("feature").agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.sum(F.when(filled, F.col("old")).otherwise(0)).alias("old_values"),
        F.sum(F.when(filled, F.col("new")).otherwise(0)).alias("new_values"),
        F.min(F.when(F.col("old") > 0, F.col("number"))).alias("low"),
        F.max(F.when(F.col("old") > 0, F.col("number"))).alias("high"),
    )
    gap = lambda old, new: F.abs(F.try_divide(F.col(old), F.col("old_values")) - F.try_divide(F.col(new), F.col("new_values")))
    unseen = lambda strange: F.sum(F.when(strange, F.col("new")).otherwise(0)).alias("unseen")
    below = grouped_running_totals(counts.where("number IS NOT NULL"), ["feature"], ["number"], {"old_below": "old", "new_below": "new"})
    number_gaps = (
        below.join(totals, "feature")
        .groupBy("feature")
        .agg(F.max(gap("old_below", "new_below")).alias("shift"), unseen((F.col("number") < F.col("low")) | (F.col("number") > F.col("high"))))
    )
    text_gaps = (
        counts.where("text IS NOT NULL")
        .join(totals, "feature")
        .groupBy("feature")
        .agg((F.sum(gap("old", "new")) / 2).alias("shift"), unseen(F.col("old") == 0))
    )
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in [*numbers, *texts]])).alias("feature"))
    both = (F.col("old_values") > 0) & (F.col("new_values") > 0)
    return (
        names.join(totals, "feature", "left")
        .join(number_gaps.unionByName(text_gaps), "feature", "left")
        .select(
            "feature",
            F.try_divide(F.col("old_rows") - F.col("old_values"), F.col("old_rows")).alias("nulls_labelled"),
            F.try_divide(F.col("new_rows") - F.col("new_values"), F.col("new_rows")).alias("nulls_new"),
            F.when(both, F.col("shift")).alias("shift"),
            F.when(both, F.col("unseen") / F.col("new_values")).alias("unseen"),
        )
    )


def session_drift_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Whether the sessions to be scored still look like those that the models learn from."""
    df, recoded = sessions(spark, base), recoded_columns()
    coded = {"info_page_duration": "info_minutes", "product_page_duration": "product_minutes", "A": "a_num", "C": "c_num"}
    numbers = {c: recoded[coded[c]] if c in coded else F.col(c) for c in df.columns if c not in (KEY, LABEL, *TEXT_FEATURES)}
    return drift_report(df, numbers, TEXT_FEATURES, F.col(LABEL).isNull())
