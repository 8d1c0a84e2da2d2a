"""Profiling aggregates: null counts, indicator totals, pair contrasts, kernel densities,
box statistics and describe-style summaries.

All of them are single-pass partial aggregates or explodes over bounded summaries,
so a skewed group only costs its partial sums, never one task holding its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SQRT_2PI = 2.5066282746310002


def null_profile(df: DataFrame, null_tokens=("NA", "")) -> DataFrame:
    """Nulls and non-nulls per column, plus a '*' row with totals and incomplete rows.

    In string columns the ``null_tokens`` count as null. One aggregate pass.
    """
    types = dict(df.dtypes)

    def is_null(c: str) -> Column:
        base = F.col(c).isNull()
        if types[c] == "string" and null_tokens:
            base = base | F.col(c).isin(*null_tokens)
        return base

    cols = df.columns
    any_null = reduce(lambda a, b: a | b, [is_null(c) for c in cols])
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(any_null).alias("__incomplete"),
        *[F.count_if(is_null(c)).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    per = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)]
    )
    rows = agg.select("__rows", "__incomplete", F.explode(per).alias("p")).select("__rows", "__incomplete", "p.*")
    per_col = rows.select(
        "column_name",
        F.col("nulls").cast("bigint"),
        (F.col("__rows") - F.col("nulls")).cast("bigint").alias("non_nulls"),
        F.lit(None).cast("bigint").alias("incomplete_rows"),
    )
    total = agg.select(
        F.lit("*").alias("column_name"),
        reduce(lambda a, b: a + b, [F.col(f"n{i}") for i in range(len(cols))]).cast("bigint").alias("nulls"),
        (F.col("__rows") * len(cols) - reduce(lambda a, b: a + b, [F.col(f"n{i}") for i in range(len(cols))]))
        .cast("bigint")
        .alias("non_nulls"),
        F.col("__incomplete").cast("bigint").alias("incomplete_rows"),
    )
    return per_col.unionByName(total)


def indicator_totals(df: DataFrame, cols: list, names: list | None = None, label: str = "genre", count: str = "films") -> DataFrame:
    """Sum of each 0/1 indicator column, ranked largest first (ties by name)."""
    names = names or cols
    agg = df.agg(*[F.sum(F.col(c)).alias(f"s{i}") for i, c in enumerate(cols)])
    arr = F.array(*[F.struct(F.lit(n).alias(label), F.col(f"s{i}").alias(count)) for i, n in enumerate(names)])
    out = agg.select(F.explode(arr).alias("e")).select("e.*")
    out = out.withColumn(count, F.coalesce(F.col(count), F.lit(0)).cast("bigint"))
    # One row per indicator column: the ranking window is over that short list.
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(count), F.col(label))).cast("int"))


def exclusive_counts(df: DataFrame, pairs: list, score: str) -> DataFrame:
    """For each (a, b) flag pair: rows with only a, only b, both, and mean score of the
    two exclusive groups. Every pair is filtered on its own two flags, in one pass."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        oa = (F.col(a) == 1) & (F.col(b) == 0)
        ob = (F.col(b) == 1) & (F.col(a) == 0)
        bo = (F.col(a) == 1) & (F.col(b) == 1)
        aggs += [
            F.count_if(oa).alias(f"oa{i}"),
            F.count_if(ob).alias(f"ob{i}"),
            F.count_if(bo).alias(f"bo{i}"),
            F.avg(F.when(oa, F.col(score))).alias(f"ma{i}"),
            F.avg(F.when(ob, F.col(score))).alias(f"mb{i}"),
        ]
    agg = df.agg(*aggs)
    arr = F.array(
        *[
            F.struct(
                F.lit(a).alias("genre_a"),
                F.lit(b).alias("genre_b"),
                F.col(f"oa{i}").cast("bigint").alias("only_a"),
                F.col(f"ob{i}").cast("bigint").alias("only_b"),
                F.col(f"bo{i}").cast("bigint").alias("both"),
                F.col(f"ma{i}").cast("double").alias("mean_imdb_only_a"),
                F.col(f"mb{i}").cast("double").alias("mean_imdb_only_b"),
            )
            for i, (a, b) in enumerate(pairs)
        ]
    )
    return agg.select(F.explode(arr).alias("e")).select("e.*")


def tag_groups(df: DataFrame, groups: dict, value: str, keys: list | None = None) -> DataFrame:
    """Tag each row with every named group it belongs to (one row per tag).

    ``groups`` maps a name to a filter Column; a row can fall in several groups.
    """
    tags = F.array(*[F.when(cond, F.lit(name)) for name, cond in groups.items()])
    keys = keys or []
    return df.select(*keys, F.explode(F.array_compact(tags)).alias("group"), F.col(value).alias("__v"))


def gaussian_kde(
    df: DataFrame,
    keys: list,
    value: str,
    points: int = 512,
    bandwidth: str = "nrd0",
    cut: float = 3.0,
    first_point: int = 1,
) -> DataFrame:
    """Gaussian kernel density per group on an even grid.

    Bandwidth rules: 'nrd0' = 0.9·min(sd, IQR/1.34)·n^(-1/5) (sd when IQR is 0), and
    'scott' = sd·n^(-1/5). The grid runs from min − cut·h to max + cut·h.

    The rows are reduced to (group, value, count) first, so the kernel sum runs over
    distinct values with weights; each distinct value is exploded over the grid and the
    contributions are summed per grid point by a partial aggregate. The work is
    points × distinct values per group, never pairs of rows.
    """
    v = F.col(value)
    base = df.where(v.isNotNull() & ~F.isnan(v))
    stats = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.stddev_samp(v).alias("__sd"),
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.75))).alias("__q"),
        F.min(v).alias("__min"),
        F.max(v).alias("__max"),
    )
    n02 = F.pow(F.col("__n").cast("double"), F.lit(-0.2))
    iqr = (F.col("__q")[1] - F.col("__q")[0]) / 1.34
    if bandwidth == "nrd0":
        h = 0.9 * F.when(iqr > 0, F.least(F.col("__sd"), iqr)).otherwise(F.col("__sd")) * n02
    elif bandwidth == "scott":
        h = F.col("__sd") * n02
    else:
        raise ValueError(bandwidth)
    stats = stats.withColumn("__h", h).where((F.col("__n") >= 2) & (F.col("__h") > 0))
    stats = stats.withColumns({"__lo": F.col("__min") - cut * F.col("__h"), "__hi": F.col("__max") + cut * F.col("__h")})
    counts = base.groupBy(*keys, v.alias("__x")).agg(F.count(F.lit(1)).alias("__w"))
    j = counts.join(stats.select(*keys, "__n", "__h", "__lo", "__hi"), keys)
    j = j.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("__i"))
    grid_x = F.col("__lo") + (F.col("__hi") - F.col("__lo")) * F.col("__i") / F.lit(points - 1)
    z = (grid_x - F.col("__x")) / F.col("__h")
    contrib = F.col("__w") * F.exp(-0.5 * z * z) / F.lit(SQRT_2PI)
    out = j.groupBy(*keys, "__i", "__n", "__h", "__lo", "__hi").agg(F.sum(contrib).alias("__s"))
    return out.select(
        *keys,
        (F.col("__i") + first_point).cast("int").alias("point"),
        (F.col("__lo") + (F.col("__hi") - F.col("__lo")) * F.col("__i") / F.lit(points - 1)).alias("x"),
        (F.col("__s") / (F.col("__n") * F.col("__h"))).alias("density"),
    )


def skewness_unbiased(c) -> Column:
    """Bias-corrected sample skewness (the pandas and DuckDB form)."""
    n = F.count(c)
    return F.try_divide(F.skewness(c) * F.sqrt(n * (n - 1)), (n - 2).cast("double"))


def kurtosis_unbiased(c) -> Column:
    """Bias-corrected excess kurtosis (the pandas and DuckDB form)."""
    n = F.count(c)
    return F.try_divide(((n + 1) * F.kurtosis(c) + 6) * (n - 1), ((n - 2) * (n - 3)).cast("double"))
