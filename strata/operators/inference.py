"""Two-sample tests and least-squares fits from grouped aggregates.

Each statistic is computed from sums that Spark aggregates partially on every
partition (counts, means, sample variances, the regr_* moments), so the cost is one
pass over the rows. Only the final tail probabilities use the small pandas UDFs in
``strata.functions.distributions``, on one row per test or group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.distributions import f_sf_udf, t_quantile_udf, t_two_sided_p_udf, t_upper_p_udf


def welch_t_test(df: DataFrame, value: str, side: Column, test: str, alternative: str = "two-sided", level: float = 0.95) -> DataFrame:
    """Welch's unequal-variance t test of side 'a' against side 'b'.

    ``side`` is a Column giving 'a', 'b' or null for each row. alternative is
    'two-sided' or 'greater' (mean a > mean b).
    """
    s = df.select(side.alias("__side"), F.col(value).alias("__v")).where(
        F.col("__side").isNotNull() & F.col("__v").isNotNull()
    )
    agg = s.agg(
        *[
            e
            for k in ("a", "b")
            for e in (
                F.count_if(F.col("__side") == k).alias(f"n_{k}"),
                F.avg(F.when(F.col("__side") == k, F.col("__v"))).alias(f"mean_{k}"),
                F.var_samp(F.when(F.col("__side") == k, F.col("__v"))).alias(f"var_{k}"),
            )
        ]
    )
    va = F.col("var_a") / F.col("n_a")
    vb = F.col("var_b") / F.col("n_b")
    se = F.sqrt(va + vb)
    dfree = (va + vb) ** 2 / (va**2 / (F.col("n_a") - 1) + vb**2 / (F.col("n_b") - 1))
    out = agg.withColumns({"__se": se, "df": dfree}).withColumn("t", (F.col("mean_a") - F.col("mean_b")) / F.col("__se"))
    diff = F.col("mean_a") - F.col("mean_b")
    if alternative == "two-sided":
        q = t_quantile_udf(F.lit(1 - (1 - level) / 2), F.col("df"))
        out = out.withColumns(
            {
                "p_value": t_two_sided_p_udf(F.col("t"), F.col("df")),
                "ci_low": diff - q * F.col("__se"),
                "ci_high": diff + q * F.col("__se"),
            }
        )
    elif alternative == "greater":
        q = t_quantile_udf(F.lit(level), F.col("df"))
        out = out.withColumns(
            {
                "p_value": t_upper_p_udf(F.col("t"), F.col("df")),
                "ci_low": diff - q * F.col("__se"),
                "ci_high": F.lit(None).cast("double"),
            }
        )
    else:
        raise ValueError(alternative)
    return out.select(
        F.lit(test).alias("test"),
        F.col("n_a").cast("bigint"),
        F.col("n_b").cast("bigint"),
        "mean_a",
        "mean_b",
        "t",
        "df",
        "p_value",
        "ci_low",
        "ci_high",
    )


def _line_moments(df: DataFrame, y: str, x: str, keys: list) -> DataFrame:
    """Per group: n, means, Sxx, Syy, slope, intercept, R² and the x range."""
    g = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    g = g.groupBy(*keys) if keys else g.groupBy()
    return g.agg(
        F.regr_count(y, x).alias("n"),
        F.regr_avgx(y, x).alias("xbar"),
        F.regr_avgy(y, x).alias("ybar"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.min(x).alias("xmin"),
        F.max(x).alias("xmax"),
    ).withColumns(
        {
            "slope": F.try_divide(F.col("sxy"), F.col("sxx")),
        }
    ).withColumns(
        {
            "intercept": F.col("ybar") - F.col("slope") * F.col("xbar"),
            "rss": F.col("syy") - F.col("slope") * F.col("sxy"),
        }
    )


def simple_ols(df: DataFrame, y: str, x: str) -> DataFrame:
    """y = a + b·x by least squares, with the usual summary table (one row per term)."""
    m = _line_moments(df, y, x, [])
    n = F.col("n")
    s2 = F.col("rss") / (n - 2)
    r2 = 1 - F.col("rss") / F.col("syy")
    m = m.withColumns(
        {
            "se_b": F.sqrt(s2 / F.col("sxx")),
            "se_a": F.sqrt(s2 * (1 / n + F.col("xbar") ** 2 / F.col("sxx"))),
            "r_squared": r2,
        }
    ).withColumns(
        {
            "adj_r_squared": 1 - (1 - F.col("r_squared")) * (n - 1) / (n - 2),
            "f_statistic": F.col("r_squared") / (1 - F.col("r_squared")) * (n - 2),
        }
    )
    terms = F.explode(
        F.array(
            F.struct(F.lit("(Intercept)").alias("term"), F.col("intercept").alias("estimate"), F.col("se_a").alias("std_error")),
            F.struct(F.lit(x).alias("term"), F.col("slope").alias("estimate"), F.col("se_b").alias("std_error")),
        )
    )
    out = m.select(terms.alias("tm"), "n", "r_squared", "adj_r_squared", "f_statistic").select("tm.*", "n", "r_squared", "adj_r_squared", "f_statistic")
    out = out.withColumn("t_value", F.col("estimate") / F.col("std_error"))
    out = out.withColumns(
        {
            "p_value": t_two_sided_p_udf(F.col("t_value"), (F.col("n") - 2).cast("double")),
            "f_p_value": f_sf_udf(F.col("f_statistic"), F.lit(1.0), (F.col("n") - 2).cast("double")),
        }
    )
    return out.select(
        "term", "estimate", "std_error", "t_value", "p_value", F.col("n").cast("bigint"), "r_squared", "adj_r_squared", "f_statistic", "f_p_value"
    )


def interaction_ols(df: DataFrame, y: str, x: str, cut: float = 5.0) -> DataFrame:
    """y = b0 + b1·x + b2·high + b3·x·high with high = x > cut.

    With a full interaction the fit is the separate least-squares lines of the low and
    high rows; the coefficients and their errors follow from the two groups' moments
    and a pooled residual variance with n − 4 degrees of freedom. When the high side
    cannot carry its own line, its two terms are null and the model is the low line. When
    all rows are high, the same two terms are null and the model is their line.
    """
    d = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn("__hi", F.col(x) > cut)
    aggs = [F.count(F.lit(1)).alias("n"), F.var_pop(y).alias("__vy")]
    for pre, cond in (("l_", ~F.col("__hi")), ("h_", F.col("__hi"))):
        yy, xx = F.when(cond, F.col(y)), F.when(cond, F.col(x))
        aggs += [
            F.regr_count(yy, xx).alias(pre + "n"),
            F.regr_avgx(yy, xx).alias(pre + "xbar"),
            F.regr_avgy(yy, xx).alias(pre + "ybar"),
            F.regr_sxx(yy, xx).alias(pre + "sxx"),
            F.regr_syy(yy, xx).alias(pre + "syy"),
            F.regr_sxy(yy, xx).alias(pre + "sxy"),
        ]
    # One pass over the rows gives both groups' moments in a single row.
    j = d.agg(*aggs)
    # Without low rows the line of the high ones is the whole model, as it is the other way round.
    only_high, moments = F.col("l_n") == 0, ["n", "xbar", "ybar", "sxx", "syy", "sxy"]
    j = j.select(
        "n",
        "__vy",
        *[F.when(only_high, F.col(f"h_{m}")).otherwise(F.col(f"l_{m}")).alias(f"l_{m}") for m in moments],
        *[F.when(~only_high, F.col(f"h_{m}")).alias(f"h_{m}") for m in moments],
    )
    for pre in ("l_", "h_"):
        j = j.withColumn(pre + "slope", F.try_divide(F.col(pre + "sxy"), F.col(pre + "sxx")))
        j = j.withColumns(
            {
                pre + "intercept": F.col(pre + "ybar") - F.col(pre + "slope") * F.col(pre + "xbar"),
                pre + "rss": F.col(pre + "syy") - F.col(pre + "slope") * F.col(pre + "sxy"),
            }
        )
    h_ok = F.coalesce((F.col("h_n") >= 2) & (F.col("h_sxx") > 0), F.lit(False))
    rss = F.col("l_rss") + F.when(h_ok, F.col("h_rss")).otherwise(F.coalesce(F.col("h_syy"), F.lit(0.0)))
    p = F.when(h_ok, F.lit(4)).otherwise(F.lit(2))
    j = j.withColumns({"__rss": rss, "__p": p}).withColumn("__s2", F.col("__rss") / (F.col("n") - F.col("__p")))
    s2 = F.col("__s2")
    var_a_l = s2 * (1 / F.col("l_n") + F.col("l_xbar") ** 2 / F.col("l_sxx"))
    var_a_h = s2 * (1 / F.col("h_n") + F.col("h_xbar") ** 2 / F.col("h_sxx"))
    sst = F.col("__vy") * F.col("n")
    j = j.withColumn("r_squared", 1 - F.col("__rss") / sst).withColumn(
        "adj_r_squared", 1 - (1 - F.col("r_squared")) * (F.col("n") - 1) / (F.col("n") - F.col("__p"))
    )

    def term(name, est, var):
        return F.struct(F.lit(name).alias("term"), est.alias("estimate"), F.sqrt(var).alias("std_error"))

    nul = F.lit(None).cast("double")
    terms = F.array(
        term("(Intercept)", F.col("l_intercept"), var_a_l),
        term(x, F.col("l_slope"), s2 / F.col("l_sxx")),
        term("high", F.when(h_ok, F.col("h_intercept") - F.col("l_intercept")).otherwise(nul), F.when(h_ok, var_a_h + var_a_l).otherwise(nul)),
        term(f"{x}:high", F.when(h_ok, F.col("h_slope") - F.col("l_slope")).otherwise(nul), F.when(h_ok, s2 / F.col("h_sxx") + s2 / F.col("l_sxx")).otherwise(nul)),
    )
    out = j.select(F.explode(terms).alias("tm"), "n", "r_squared", "adj_r_squared", "__p").select("tm.*", "n", "r_squared", "adj_r_squared", "__p")
    out = out.withColumn("t_value", F.col("estimate") / F.col("std_error")).withColumn(
        "p_value", t_two_sided_p_udf(F.col("t_value"), (F.col("n") - F.col("__p")).cast("double"))
    )
    return out.select("term", "estimate", "std_error", "t_value", "p_value", F.col("n").cast("bigint"), "r_squared", "adj_r_squared")


def trend_bands(df: DataFrame, y: str, x: str, groups: dict, points: int = 80, level: float = 0.95) -> DataFrame:
    """Fitted line and confidence band for the mean, per named group, on an even x grid.

    ``groups`` maps a group name to a filter Column. Each row is tagged with every group
    it belongs to (an explode over at most len(groups) tags), the line moments are
    aggregated per group, and the grid is generated from each group's one-row summary.
    """
    tags = F.array(*[F.when(cond, F.lit(name)) for name, cond in groups.items()])
    d = df.select(F.explode(F.array_compact(tags)).alias("group"), F.col(x), F.col(y))
    m = _line_moments(d, y, x, ["group"]).where((F.col("n") >= 3) & (F.col("sxx") > 0))
    m = m.withColumn("__s", F.sqrt(F.col("rss") / (F.col("n") - 2))).withColumn(
        "__t", t_quantile_udf(F.lit(1 - (1 - level) / 2), (F.col("n") - 2).cast("double"))
    )
    g = m.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("__i"))
    xv = F.col("xmin") + (F.col("xmax") - F.col("xmin")) * F.col("__i") / F.lit(points - 1)
    g = g.withColumn("x", xv).withColumn("fit", F.col("intercept") + F.col("slope") * F.col("x"))
    se = F.col("__s") * F.sqrt(1 / F.col("n") + (F.col("x") - F.col("xbar")) ** 2 / F.col("sxx"))
    return g.select(
        "group",
        (F.col("__i") + 1).cast("int").alias("point"),
        "x",
        "fit",
        (F.col("fit") - F.col("__t") * se).alias("lower"),
        (F.col("fit") + F.col("__t") * se).alias("upper"),
    )
