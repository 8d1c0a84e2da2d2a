"""Exact order statistics over data too large for one task.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one buffer,
and a window ordered over a whole group sorts that group in a single task. Both break
when one group (one feature, one score column) holds a large share of the rows. The
functions here first collapse repeated values (a map-side aggregate, so a value shared
by a third of all rows becomes one row per partition), then range-partition the
distinct values across all tasks and turn per-partition totals into offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def long_format(df: DataFrame, cols: list, name: str = "feature", value: str = "value", keep: list | None = None) -> DataFrame:
    """One row per (row, column): ``name`` is the column name, ``value`` its value as double."""
    keep = keep or []
    arr = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(*keep, F.explode(arr).alias("__e")).select(*keep, f"__e.{name}", f"__e.{value}")


def running_total(df: DataFrame, order: list, weight: str, name: str = "cum", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows up to and including this one in ``order``."""
    return running_totals(df, order, {name: weight}, partitions)


def running_totals(df: DataFrame, order: list, weights: dict, partitions: int | None = None) -> DataFrame:
    """For each output name → weight column in ``weights``, add the sum of that weight
    over all rows up to and including this one in ``order``.

    The rows are range-partitioned on ``order`` and sorted inside each partition, then
    checkpointed to the shared folder so that the partition layout is fixed. Each task
    sums its own partition in order; the per-partition totals (one row per partition)
    become offsets that are broadcast back. Rows equal in ``order`` get running sums
    in an arbitrary order among themselves, so callers collapse ties first.
    ``order`` items are column names or sort expressions such as ``F.col(x).desc()``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    staged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    names = list(weights)
    local = {k: f"__local_{i}" for i, k in enumerate(names)}
    schema = T.StructType(staged.schema.fields + [T.StructField(local[k], T.DoubleType()) for k in names])

    def local_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = {k: 0.0 for k in names}
        for b in batches:
            extra = {}
            for k in names:
                s = b[weights[k]].astype("float64").fillna(0.0).cumsum() + carry[k]
                if len(s):
                    carry[k] = float(s.iloc[-1])
                extra[local[k]] = s
            yield b.assign(**extra)

    summed = staged.mapInPandas(local_sums, schema)
    totals = staged.groupBy("__pid").agg(
        *[F.sum(F.col(weights[k]).cast("double")).alias(f"__t_{i}") for i, k in enumerate(names)]
    )
    # One row per partition, so ordering the whole table in one window is cheap.
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__pid",
        *[F.coalesce(F.sum(f"__t_{i}").over(before), F.lit(0.0)).alias(f"__off_{i}") for i in range(len(names))],
    )
    out = summed.join(F.broadcast(offsets), "__pid")
    out = out.withColumns({k: F.col(f"__off_{i}") + F.col(local[k]) for i, k in enumerate(names)})
    return out.drop("__pid", *local.values(), *[f"__off_{i}" for i in range(len(names))])


def grouped_running_totals(df: DataFrame, keys: list, order: list, weights: dict, partitions: int | None = None) -> DataFrame:
    """Running sums of ``weights`` restarting at each group of ``keys``.

    One global running sum over (keys, order) minus the sum of all earlier groups; the
    per-group totals are one row per group and are broadcast back, so this suits many
    rows in few groups (classes, folds, features), including one group holding most rows.
    """
    cum = running_totals(df, [*keys, *order], weights, partitions)
    totals = df.groupBy(*keys).agg(*[F.sum(F.col(w).cast("double")).alias(f"__g_{i}") for i, w in enumerate(weights.values())])
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(k).alias(f"__gk_{j}") for j, k in enumerate(keys)],
        *[F.coalesce(F.sum(f"__g_{i}").over(before), F.lit(0.0)).alias(f"__s_{i}") for i in range(len(weights))],
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__gk_{j}")) for j, k in enumerate(keys)]
    joined = cum.join(F.broadcast(starts), cond).drop(*[f"__gk_{j}" for j in range(len(keys))])
    joined = joined.withColumns({k: F.col(k) - F.col(f"__s_{i}") for i, k in enumerate(weights)})
    return joined.drop(*[f"__s_{i}" for i in range(len(weights))])


def value_counts(long_df: DataFrame, keys: list, value: str) -> DataFrame:
    """(keys, value, __w): how often each non-null value occurs per group."""
    return long_df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__w"))


def cumulative_counts(counts: DataFrame, keys: list, value: str) -> DataFrame:
    """Per group, the 0-based rank range [__first, __last] that each distinct value covers.

    ``counts`` is the output of :func:`value_counts`, with at least one key column.
    Adds ``__n`` (the group size).
    """
    cum = running_total(counts, [*keys, value], "__w", "__cum")
    totals = counts.groupBy(*keys).agg(F.sum("__w").cast("double").alias("__n"))
    # One row per group (a handful of features or score columns): a small window.
    starts = totals.select(
        *keys,
        "__n",
        F.coalesce(
            F.sum("__n").over(Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
        ).alias("__start"),
    )
    joined = cum.join(F.broadcast(starts), keys)
    return joined.select(
        *keys,
        value,
        "__w",
        "__n",
        (F.col("__cum") - F.col("__start") - F.col("__w")).alias("__first"),
        (F.col("__cum") - F.col("__start") - 1).alias("__last"),
    )


def exact_quantiles(long_df: DataFrame, keys: list, value: str, probs: dict) -> DataFrame:
    """Per group of ``keys``, quantiles of ``value`` by linear interpolation between
    closest ranks (h = (n − 1)·p), nulls ignored.

    ``probs`` maps output column names to probabilities. Returns one row per group.
    The number of groups times quantiles is small (the targets table is broadcast).
    """
    if not keys:
        # One whole-table group: give it a constant key so every step stays a keyed join.
        out = exact_quantiles(long_df.withColumn("__all", F.lit(0)), ["__all"], value, probs)
        return out.drop("__all")
    ranked = cumulative_counts(value_counts(long_df, keys, value), keys, value)
    gk = [f"__k{i}" for i in range(len(keys))]
    groups = ranked.select(*[F.col(k).alias(g) for k, g in zip(keys, gk)], "__n").distinct()
    targets = F.array(*[F.struct(F.lit(k).alias("__q"), F.lit(float(p)).alias("__p")) for k, p in probs.items()])
    h = (F.col("__n") - 1) * F.col("__p")
    ends = (
        groups.select(*gk, "__n", F.explode(targets).alias("__t"))
        .select(*gk, "__n", "__t.*")
        .select(
            *gk,
            "__q",
            (h - F.floor(h)).alias("__frac"),
            F.explode(
                F.array(
                    F.struct(F.lit("lo").alias("__side"), F.floor(h).cast("double").alias("__rank")),
                    F.struct(
                        F.lit("hi").alias("__side"),
                        F.least(F.floor(h) + 1, F.col("__n") - 1).cast("double").alias("__rank"),
                    ),
                )
            ).alias("__e"),
        )
        .select(*gk, "__q", "__frac", "__e.*")
    )
    cond = [F.col(k).eqNullSafe(F.col(g)) for k, g in zip(keys, gk)] + [
        F.col("__rank") >= F.col("__first"),
        F.col("__rank") <= F.col("__last"),
    ]
    # One row per group and end point: bounded by the number of groups the caller passes.
    hit = ranked.join(F.broadcast(ends), cond).select(*keys, "__q", "__frac", "__side", F.col(value).alias("__v"))
    per_q = hit.groupBy(*keys, "__q").agg(
        F.first("__frac").alias("__frac"),
        F.max(F.when(F.col("__side") == "lo", F.col("__v"))).alias("__vlo"),
        F.max(F.when(F.col("__side") == "hi", F.col("__v"))).alias("__vhi"),
    )
    qv = (F.col("__vlo") + (F.col("__vhi") - F.col("__vlo")) * F.col("__frac")).alias("__qv")
    wide = per_q.select(*keys, "__q", qv).groupBy(*keys).pivot("__q", list(probs)).agg(F.first("__qv"))
    return wide.select(*keys, *[F.col(k).cast("double").alias(k) for k in probs])

