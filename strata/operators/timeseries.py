"""Keyed time-series operators: counter deltas, regular grids, rolling statistics,
flag episodes and peak filters.

Every window is partitioned by the series key and ordered by time, and the operators
reuse one window specification so Spark sorts each series once. A series covers a
bounded time range, so the work spreads over many small partitions; no operator
orders a whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(key: str, ts: str, *extra) -> Window:
    return Window.partitionBy(key).orderBy(ts, *extra)


def counter_delta(df: DataFrame, key: str, ts: str, counter: str, name: str = "delta") -> DataFrame:
    """Difference from the previous reading of the same key; 0 for the first reading.
    Negative values after counter resets are kept."""
    w = series_window(key, ts)
    return df.withColumn(name, F.coalesce(F.col(counter) - F.lag(counter).over(w), F.lit(0)).cast("bigint"))


def resample_asof(df: DataFrame, key: str, ts: str, value: str, step_minutes: int = 5) -> DataFrame:
    """Regular grid per key from its first to its last time, every ``step_minutes``.

    Each grid point takes the value of the latest observation at or before it, so
    off-grid observations only feed later points. Grid rows and observations are
    unioned and a forward fill runs over (ts, is_grid), observations first on ties.
    """
    bounds = df.groupBy(key).agg(F.min(ts).alias("__t0"), F.max(ts).alias("__t1"))
    grid = bounds.select(
        key,
        F.explode(F.sequence("__t0", "__t1", F.expr(f"INTERVAL {int(step_minutes)} MINUTES"))).alias(ts),
    ).select(key, ts, F.lit(None).cast(df.schema[value].dataType).alias(value), F.lit(1).alias("__grid"))
    obs = df.select(key, ts, value, F.lit(0).alias("__grid"))
    w = Window.partitionBy(key).orderBy(ts, "__grid").rowsBetween(Window.unboundedPreceding, 0)
    filled = obs.unionByName(grid).withColumn(value, F.last(value, ignorenulls=True).over(w))
    return filled.where(F.col("__grid") == 1).drop("__grid")


def rolling_stats(df: DataFrame, key: str, ts: str, value: str, n: int, prefix: str = "roll_") -> DataFrame:
    """Mean and sample deviation of the last n rows (current included), null until n rows exist."""
    w = series_window(key, ts).rowsBetween(1 - n, 0)
    full = F.count(value).over(w) == n
    return df.withColumns(
        {
            f"{prefix}mean": F.when(full, F.avg(value).over(w)),
            f"{prefix}sd": F.when(full, F.stddev_samp(value).over(w)),
        }
    )


def threshold_flags(df: DataFrame, key: str, ts: str, value: str, n: int, k: float, name: str = "is_anomaly") -> DataFrame:
    """value > rolling mean + k · rolling deviation; false during warm-up."""
    r = rolling_stats(df, key, ts, value, n)
    return r.withColumn(
        name, F.coalesce(F.col(value) > F.col("roll_mean") + F.lit(k) * F.col("roll_sd"), F.lit(False))
    )


def daily_totals(df: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Per key, one row per calendar day from its first to its last day; empty days are 0."""
    sums = df.groupBy(key, F.to_date(ts).alias("day")).agg(F.sum(value).alias("total"))
    span = sums.groupBy(key).agg(F.min("day").alias("__d0"), F.max("day").alias("__d1"))
    days = span.select(key, F.explode(F.sequence("__d0", "__d1")).alias("day"))
    return days.join(sums, [key, "day"], "left").select(
        key, "day", F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total")
    )


def flag_episodes(df: DataFrame, key: str, ts: str, flag: str, lead_expr: str, step_expr: str) -> DataFrame:
    """Runs of consecutive flagged rows become episodes.

    end = time of the first row after the run (the key's last time if the run reaches
    the end) + step; start = first flagged time − lead, or the previous episode's end +
    step when that start is at or before the previous end; start is capped at end.
    ``lead_expr`` and ``step_expr`` are interval literals such as '10 minutes'.
    """
    lead_iv = F.expr(f"INTERVAL {lead_expr}")
    step_iv = F.expr(f"INTERVAL {step_expr}")
    w = series_window(key, ts)
    d = df.select(
        key,
        ts,
        F.coalesce(F.col(flag), F.lit(False)).alias("__f"),
    ).withColumns(
        {
            "__prev": F.coalesce(F.lag("__f").over(w), F.lit(False)),
            "__next_ts": F.lead(ts).over(w),
            "__last_ts": F.max(ts).over(Window.partitionBy(key)),
        }
    )
    d = d.withColumn("__run", F.sum((F.col("__f") & ~F.col("__prev")).cast("int")).over(w))
    runs = (
        d.where("__f")
        .groupBy(key, "__run")
        .agg(
            F.min(ts).alias("__first"),
            F.count(F.lit(1)).alias("n_flagged"),
            F.max_by(F.coalesce(F.col("__next_ts"), F.col("__last_ts")), F.col(ts)).alias("__after"),
        )
        .withColumn("episode_end", F.col("__after") + step_iv)
    )
    wr = Window.partitionBy(key).orderBy("__run")
    runs = runs.withColumn("__prev_end", F.lag("episode_end").over(wr))
    start0 = F.col("__first") - lead_iv
    start = F.when(F.col("__prev_end").isNotNull() & (start0 <= F.col("__prev_end")), F.col("__prev_end") + step_iv).otherwise(start0)
    return runs.select(
        key,
        F.least(start, F.col("episode_end")).alias("episode_start"),
        "episode_end",
        F.col("n_flagged").cast("bigint"),
    )


def keep_peaks(df: DataFrame, key: str, ts: str, value: str, flag: str, name: str = "is_peak") -> DataFrame:
    """Keep a flag only on a strict local peak of ``value``; end rows keep their flag."""
    w = series_window(key, ts)
    prev, nxt = F.lag(value).over(w), F.lead(value).over(w)
    interior = prev.isNotNull() & nxt.isNotNull()
    peak = F.when(interior, F.col(flag) & (F.col(value) > prev) & (F.col(value) > nxt)).otherwise(F.col(flag))
    return df.withColumn(name, peak)


def suppress_below_floor(df: DataFrame, key: str, value: str, flag: str, floors: DataFrame | None) -> DataFrame:
    """Clear flags where value < the key's floor (the greatest floor if a key is listed twice)."""
    if floors is None:
        return df
    f = floors.groupBy(F.col("series_key").alias("__fk")).agg(F.max("floor").alias("__floor"))
    j = df.join(f, F.col(key) == F.col("__fk"), "left")
    return j.withColumn(
        flag, F.when(F.col("__floor").isNotNull() & (F.col(value) < F.col("__floor")), F.lit(False)).otherwise(F.col(flag))
    ).drop("__fk", "__floor")


def gap_frequencies(df: DataFrame, key: list, ts: str) -> DataFrame:
    """How often each gap (seconds) between neighbouring distinct times of a key occurs."""
    d = df.select(*key, ts).distinct()
    w = Window.partitionBy(*key).orderBy(ts)
    gaps = d.select(F.timestamp_diff("SECOND", F.lag(ts).over(w), F.col(ts)).alias("gap_seconds")).where(
        F.col("gap_seconds").isNotNull()
    )
    return gaps.groupBy("gap_seconds").agg(F.count(F.lit(1)).alias("n"))


def format_minutes_seconds(seconds: Column) -> Column:
    """'M:SS' of a duration, ignoring whole days."""
    rem = F.pmod(seconds, F.lit(86400))
    return F.format_string("%d:%02d", (rem / 60).cast("bigint"), F.pmod(rem, F.lit(60)))
