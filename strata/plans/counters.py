"""Switch counter jobs: parse collection reports, regularise the broadcast series, and
describe and flag them with rule-based detectors.

The series key is 'switch:interface'. Cleaning works per series: repeated readings
collapse by a partial aggregate, deltas and grids use windows partitioned by the key,
and the per-series filters are aggregates joined back on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import parse_wall_clock
from strata.operators.clustering import fuzzy_cmeans_two, two_label_quality
from strata.operators.neighbours import local_outlier_factor
from strata.operators.profile import gaussian_kde, kurtosis_unbiased, skewness_unbiased
from strata.operators.timeseries import (
    counter_delta,
    daily_totals,
    flag_episodes,
    format_minutes_seconds,
    gap_frequencies,
    keep_peaks,
    resample_asof,
    suppress_below_floor,
    threshold_flags,
)
from strata.session import run_dir
from strata.sources.reports import parse_interface_reports
from strata.sources.tables import read_table

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
KEY, TS = "series_key", "ts"


def keyed_readings(counters: DataFrame) -> DataFrame:
    """(series_key, ts, broadcast): exact repeats count once and, of readings sharing a
    key and time, the greatest broadcast wins."""
    k = F.concat_ws(":", F.col("switch_number").cast("string"), F.col("interface_name"))
    return (
        counters.select(k.alias(KEY), parse_wall_clock("date", TS_FORMAT).alias(TS), "broadcast")
        .where(F.col(TS).isNotNull())
        .groupBy(KEY, TS)
        .agg(F.max("broadcast").alias("broadcast"))
    )


def regularize(counters: DataFrame, step_minutes: int = 5) -> DataFrame:
    """Regular broadcast series with deltas, without idle, linear or incomplete series.

    Dropped keys: broadcast sum 0 or raw delta sum 0; exactly one distinct raw delta
    after the first reading (every two-reading key); missing on any calendar date seen
    anywhere in the table. Kept keys are regridded every ``step_minutes`` by as-of fill
    and their deltas recomputed on the grid.
    """
    r = counter_delta(keyed_readings(counters), KEY, TS, "broadcast", "raw_delta")
    first = F.col(TS) == F.min(TS).over(Window.partitionBy(KEY))
    r = r.withColumn("__first", first)
    per_key = r.groupBy(KEY).agg(
        F.sum("broadcast").alias("__bsum"),
        F.sum("raw_delta").alias("__dsum"),
        F.min(F.when(~F.col("__first"), F.col("raw_delta"))).alias("__dmin"),
        F.max(F.when(~F.col("__first"), F.col("raw_delta"))).alias("__dmax"),
        F.count_distinct(F.to_date(TS)).alias("__days"),
    )
    all_days = r.select(F.to_date(TS).alias("d")).distinct().count()
    linear = F.col("__dmin").isNotNull() & (F.col("__dmin") == F.col("__dmax"))
    keep = per_key.where(
        (F.col("__bsum") != 0) & (F.col("__dsum") != 0) & ~linear & (F.col("__days") == F.lit(all_days))
    ).select(KEY)
    kept = r.join(keep, KEY, "left_semi").select(KEY, TS, "broadcast")
    grid = resample_asof(kept, KEY, TS, "broadcast", step_minutes)
    return counter_delta(grid, KEY, TS, "broadcast", "delta").select(KEY, TS, F.col("broadcast").cast("bigint"), "delta")


def _series(spark: SparkSession, base: str) -> DataFrame:
    return regularize(read_table(spark, base, "interface_counters"))


def parse_switch_reports_job(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "switch_reports")
    path = f"{out}/interface_counters"
    parse_interface_reports(read_table(spark, base, "switch_reports")).write.parquet(path)
    return spark.read.parquet(path)


SLOT = ["switch_number", "interface_name", "slot_time"]
NEEDED = ["date", "switch_number", "packets_input", "bytes", "broadcast", "multicast"]


def reading_status(readings: DataFrame, counters: DataFrame) -> DataFrame:
    """``readings`` with a ``status``, by what the table ``counters`` already holds.

    'rejected' lacks a value that the table needs; 'known' has a switch, interface and time
    that the table has; of the others that share these, the one of the first report, then
    with the greatest broadcast, is 'loaded' and the rest are 'repeated'.
    """
    readings = readings.withColumn("slot_time", F.col("date"))
    # Only the table's rows at the batch's own slots are compared.
    stored = counters.select("switch_number", "interface_name", parse_wall_clock("date", TS_FORMAT).alias("slot_time"))
    known = stored.join(readings.select(*SLOT), SLOT, "left_semi").distinct().withColumn("known", F.lit(True))
    lacking = F.greatest(*[F.col(c).isNull() for c in NEEDED])
    judged = readings.join(known, SLOT, "left").withColumn(
        "status", F.when(lacking, "rejected").when(F.col("known"), "known")
    )
    # Rejected and known readings keep out of the ranking, so they never crowd one slot.
    best = F.row_number().over(Window.partitionBy(*SLOT).orderBy("report_id", F.desc("broadcast")))
    fresh = judged.where("status IS NULL").withColumn("status", F.when(best == 1, "loaded").otherwise("repeated"))
    return judged.where("status IS NOT NULL").unionByName(fresh).drop("slot_time", "known")


def load_readings(reports: DataFrame, counters: DataFrame, folder: str) -> DataFrame:
    """Load the readings of ``reports`` into a copy of ``counters`` under ``folder``.

    Writes ``interface_counters.parquet`` (the old rows and the loaded readings, in the same
    columns and formats), ``rejected`` and ``readings``, and returns the last: every reading
    with its status. A second load of the same reports adds nothing.
    """
    spark = reports.sparkSession
    reading_status(parse_interface_reports(reports), counters).write.parquet(f"{folder}/readings")
    readings = spark.read.parquet(f"{folder}/readings")
    readings.where("status = 'rejected'").write.parquet(f"{folder}/rejected")
    loaded = readings.where("status = 'loaded'").withColumn("date", F.date_format("date", TS_FORMAT))
    added = loaded.select([F.col(c).cast(kind).alias(c) for c, kind in counters.dtypes])
    counters.unionByName(added).write.parquet(f"{folder}/interface_counters.parquet")
    return readings


def load_switch_counters_job(spark: SparkSession, base: str) -> DataFrame:
    reports, counters = read_table(spark, base, "switch_reports"), read_table(spark, base, "interface_counters")
    return load_readings(reports, counters, run_dir(spark, "counter_load")).select(
        "report_id", "date", "switch_number", "interface_name", "broadcast", "status"
    )


def regularize_counter_series_job(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "regular_series")
    path = f"{out}/series"
    _series(spark, base).write.parquet(path)
    return spark.read.parquet(path)


def counter_gap_frequencies_job(spark: SparkSession, base: str) -> DataFrame:
    c = read_table(spark, base, "interface_counters").select(
        "switch_number", "interface_name", parse_wall_clock("date", TS_FORMAT).alias(TS)
    )
    g = gap_frequencies(c.where(F.col(TS).isNotNull()), ["switch_number", "interface_name"], TS)
    # One row per distinct gap: the ranking window sees only that list.
    return g.select(
        F.col("gap_seconds").cast("bigint"),
        F.col("n").cast("bigint"),
        format_minutes_seconds(F.col("gap_seconds")).alias("label"),
        F.row_number().over(Window.orderBy("gap_seconds")).cast("int").alias("rank"),
    )


def daily_anomalies_job(spark: SparkSession, base: str, n: int = 12, k: float = 3.0) -> DataFrame:
    days = daily_totals(_series(spark, base), KEY, TS, "delta")
    flagged = threshold_flags(days, KEY, "day", "total", n, k)
    return flagged.select(KEY, "day", "total", "roll_mean", "roll_sd", "is_anomaly")


def rolling_anomalies(series: DataFrame, n: int = 24, k: float = 2.0) -> DataFrame:
    return threshold_flags(series, KEY, TS, "delta", n, k).select(KEY, TS, "delta", "roll_mean", "roll_sd", "is_anomaly")


def rolling_threshold_anomalies_job(spark: SparkSession, base: str, n: int = 24, k: float = 2.0) -> DataFrame:
    return rolling_anomalies(_series(spark, base), n, k)


def series_profile_job(spark: SparkSession, base: str) -> DataFrame:
    s = _series(spark, base)
    d = F.col("delta")
    g = s.groupBy(KEY).agg(
        F.count(d).alias("n"),
        F.avg(d).alias("mean"),
        F.percentile(d, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("__q"),
        F.min(d).alias("min"),
        F.max(d).alias("max"),
        F.mode(d, True).alias("mode"),
        F.stddev_samp(d).alias("sd"),
        skewness_unbiased(d).alias("__sk"),
        kurtosis_unbiased(d).alias("__ku"),
    )
    ok = F.col("sd") > 0
    return g.select(
        KEY,
        F.col("n").cast("bigint"),
        "mean",
        F.col("__q")[1].alias("median"),
        F.col("min").cast("bigint"),
        F.col("max").cast("bigint"),
        F.col("mode").cast("bigint"),
        "sd",
        F.when(ok & (F.col("n") > 2), F.col("__sk")).alias("skewness"),
        F.when(ok & (F.col("n") > 3), F.col("__ku")).alias("kurtosis"),
        F.col("__q")[0].alias("q1"),
        F.col("__q")[2].alias("q3"),
    )


def weekday_box_stats_job(spark: SparkSession, base: str) -> DataFrame:
    s = _series(spark, base).withColumn("weekday", F.date_format(TS, "EEEE"))
    q = s.groupBy(KEY, "weekday").agg(
        F.percentile("delta", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("__q"),
        F.avg("delta").alias("mean"),
        F.count(F.lit(1)).alias("n"),
    )
    q = q.select(KEY, "weekday", "n", "mean", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))
    q = q.withColumns({"iqr": F.col("q3") - F.col("q1")}).withColumns(
        {"__lo": F.col("q1") - 1.5 * F.col("iqr"), "__hi": F.col("q3") + 1.5 * F.col("iqr")}
    )
    j = s.join(q.select(KEY, "weekday", "__lo", "__hi"), [KEY, "weekday"])
    d = F.col("delta")
    w = j.groupBy(KEY, "weekday").agg(
        F.min(F.when(d >= F.col("__lo"), d)).alias("whisker_low"),
        F.max(F.when(d <= F.col("__hi"), d)).alias("whisker_high"),
        F.count_if((d < F.col("__lo")) | (d > F.col("__hi"))).alias("n_outliers"),
    )
    return q.join(w, [KEY, "weekday"]).select(
        KEY,
        "weekday",
        F.col("n").cast("bigint"),
        "q1",
        "median",
        "q3",
        F.col("whisker_low").cast("bigint"),
        F.col("whisker_high").cast("bigint"),
        F.col("n_outliers").cast("bigint"),
        "mean",
    )


def week_over_week_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    s = _series(spark, base)
    before = s.select(
        F.col(KEY).alias("__k"), (F.col(TS) + F.expr("INTERVAL 7 DAYS")).alias("__t"), F.col("delta").alias("delta_week_before")
    )
    j = s.join(before, (F.col(KEY) == F.col("__k")) & (F.col(TS) == F.col("__t")))
    return j.select(KEY, TS, "delta", "delta_week_before", (F.col("delta") - F.col("delta_week_before")).alias("change"))


def weekly_totals(series: DataFrame) -> DataFrame:
    """One row per series and one column per ISO week number that occurs, ``Week 2`` before ``Week 10``.

    Equal week numbers of different years count together. A week without readings is null.
    """
    week = F.weekofyear(TS)
    found = sorted(r[0] for r in series.select(week).distinct().collect())  # at most 53
    wide = series.withColumn("__week", week).groupBy(KEY).pivot("__week", found).agg(F.sum("delta"))
    return wide.toDF(KEY, *[f"Week {n}" for n in found])


def weekly_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """The wide table of weekly totals, written and read back as a row for each of its cells."""
    path = f"{run_dir(spark, 'weekly_totals')}/wide"
    weekly_totals(_series(spark, base)).write.parquet(path)
    wide = spark.read.parquet(path)
    weeks = wide.columns[1:]
    if not weeks:
        return wide.selectExpr(KEY, "0 AS position", "'' AS week_label", "0L AS total").where("false")
    cells = wide.unpivot(KEY, weeks, "week_label", "total")
    position = F.array_position(F.array(*map(F.lit, weeks)), F.col("week_label")).cast("int")
    return cells.select(KEY, position.alias("position"), "week_label", "total")


def broadcast_density_job(spark: SparkSession, base: str) -> DataFrame:
    return gaussian_kde(_series(spark, base), [KEY], "delta", points=100, bandwidth="scott", cut=0.0, first_point=0)


def approx_series_quantiles_job(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    s = _series(spark, base)
    q = F.percentile_approx("delta", [0.25, 0.5, 0.75, 0.99], accuracy)
    g = s.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return g.select(
        KEY,
        F.col("n").cast("bigint"),
        *[F.col("__q")[i].cast("bigint").alias(a) for i, a in enumerate(["q1", "median", "q3", "p99"])],
    )


def anomaly_episodes_job(spark: SparkSession, base: str, lead: str = "10 minutes", step: str = "5 minutes") -> DataFrame:
    flagged = rolling_anomalies(_series(spark, base))
    return flag_episodes(flagged, KEY, TS, "is_anomaly", lead, step)


def keep_peaks_job(spark: SparkSession, base: str) -> DataFrame:
    flagged = rolling_anomalies(_series(spark, base))
    return keep_peaks(flagged, KEY, TS, "delta", "is_anomaly").select(KEY, TS, "delta", "is_anomaly", "is_peak")


def suppress_below_floor_job(spark: SparkSession, base: str, floors: DataFrame | None = None) -> DataFrame:
    flagged = rolling_anomalies(_series(spark, base))
    return suppress_below_floor(flagged, KEY, "delta", "is_anomaly", floors).select(KEY, TS, "delta", "is_anomaly")



def cluster_quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Silhouette and Davies–Bouldin of the rolling-threshold labelling per series,
    with a final '*' row averaging the per-series values."""
    per_key = two_label_quality(rolling_anomalies(_series(spark, base)), KEY, "delta", "is_anomaly")
    overall = per_key.agg(F.lit("*").alias(KEY), F.avg("silhouette").alias("silhouette"),
                          F.avg("davies_bouldin").alias("davies_bouldin"))
    return per_key.unionByName(overall)


# Fuzziness values searched for the two-cluster fuzzy c-means.
FUZZINESS = [1.5, 1.8, 2.1, 2.4, 2.7, 3.0]


def standardized_deltas(series: DataFrame) -> DataFrame:
    """(series_key, z, n): each key's distinct standardised deltas (population
    deviation) with their counts; keys whose deltas never vary are left out."""
    d = F.col("delta").cast("double")
    stats = series.groupBy(KEY).agg(F.avg(d).alias("__mu"), F.stddev_pop(d).alias("__sd"))
    counts = series.where(d.isNotNull()).groupBy(KEY, d.alias("delta")).agg(F.count(F.lit(1)).alias("n"))
    joined = counts.join(stats.where(F.col("__sd") > 0), KEY)
    return joined.select(KEY, ((F.col("delta") - F.col("__mu")) / F.col("__sd")).alias("z"), "n")


def fuzzy_cmeans_series_job(spark: SparkSession, base: str) -> DataFrame:
    fits = fuzzy_cmeans_two(standardized_deltas(_series(spark, base)), KEY, "z", "n", FUZZINESS)
    best = F.row_number().over(Window.partitionBy(KEY).orderBy("objective", "m")) == 1
    return fits.select(KEY, "m", "objective", "centre_low", "centre_high", best.alias("is_best"))


def detector_points(series: DataFrame) -> DataFrame:
    """Per reading: z = delta standardised within the key (population deviation; 0
    when the key's deltas never vary) and the three rule flags packed as bits:
    4 × rolling(24, 2) + 2 × rolling(12, 2) + daily(12, 3) for the reading's day."""
    r24 = rolling_anomalies(series, 24, 2.0).select(KEY, TS, "delta", F.col("is_anomaly").alias("__f24"))
    r12 = rolling_anomalies(series, 12, 2.0).select(KEY, TS, F.col("is_anomaly").alias("__f12"))
    days = threshold_flags(daily_totals(series, KEY, TS, "delta"), KEY, "day", "total", 12, 3.0)
    days = days.select(KEY, "day", F.col("is_anomaly").alias("__fd"))
    j = r24.join(r12, [KEY, TS]).withColumn("day", F.to_date(TS)).join(days, [KEY, "day"], "left")
    d = F.col("delta").cast("double")
    stats = j.groupBy(KEY).agg(F.avg(d).alias("__mu"), F.stddev_pop(d).alias("__sd"))
    z = F.when(F.col("__sd") > 0, (d - F.col("__mu")) / F.col("__sd")).otherwise(F.lit(0.0))

    def bit(c):
        return F.coalesce(F.col(c), F.lit(False)).cast("int")

    flags = bit("__f24") * 4 + bit("__f12") * 2 + bit("__fd")
    return j.join(stats, KEY).select(KEY, TS, "delta", z.alias("z"), flags.alias("flags"))


def local_outlier_factor_job(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    series = _series(spark, base).checkpoint(eager=True)
    points = detector_points(series).checkpoint(eager=True)
    scored = local_outlier_factor(points, KEY, TS, "z", "flags", 3, k, 0.05)
    return scored.select(KEY, TS, "lof", "is_anomaly")
