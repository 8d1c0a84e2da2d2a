"""Pairwise Pearson correlation with pairwise deletion, for many columns at once.

Each task reduces its rows to p × p sufficient statistics (counts, sums, sums of
squares and cross products over the rows where both columns are present, plus the
extremes to tell a constant column exactly) with a few matrix products; the partial
statistics are then summed by an ordinary aggregate. The data is read once, nothing
leaves the executors but p² small rows per task, and the sums are taken around each
column's mean so that large offsets do not cancel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import attach_row

_STATS_SCHEMA = (
    "feature_a string, feature_b string, n double, sx double, sy double, sxx double, syy double, sxy double, "
    "xmin double, xmax double, ymin double, ymax double"
)


def _batch_stats(features: list):
    p = len(features)
    shift_cols = [f"__mean_{i}" for i in range(p)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((p, p))
        sx = np.zeros((p, p))
        sxx = np.zeros((p, p))
        sxy = np.zeros((p, p))
        lo = np.full((p, p), np.inf)
        hi = np.full((p, p), -np.inf)
        seen = False
        for b in batches:
            if b.empty:
                continue
            seen = True
            x = b[features].to_numpy(dtype="float64", na_value=np.nan)
            shift = np.nan_to_num(b[shift_cols].iloc[0].to_numpy(dtype="float64", na_value=np.nan))
            m = ~np.isnan(x)
            mf = m.astype("float64")
            z = np.where(m, x - shift, 0.0)
            n += mf.T @ mf
            sx += z.T @ mf
            sxx += (z * z).T @ mf
            sxy += z.T @ z
            for j in range(p):
                both = m & m[:, [j]]
                lo[:, j] = np.minimum(lo[:, j], np.where(both, x, np.inf).min(axis=0))
                hi[:, j] = np.maximum(hi[:, j], np.where(both, x, -np.inf).max(axis=0))
        if not seen:
            return
        a, c = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
        a, c = a.ravel(), c.ravel()
        yield pd.DataFrame({
            "feature_a": [features[i] for i in a],
            "feature_b": [features[i] for i in c],
            "n": n[a, c], "sx": sx[a, c], "sy": sx[c, a], "sxx": sxx[a, c], "syy": sxx[c, a], "sxy": sxy[a, c],
            "xmin": lo[a, c], "xmax": hi[a, c], "ymin": lo[c, a], "ymax": hi[c, a],
        })

    return run


def pairwise_correlation(df: DataFrame, features: list) -> DataFrame:
    """(feature_a, feature_b, n, r) for every ordered pair, the diagonal included.

    n counts rows where both are present; r is null when either column is constant on
    those rows or fewer than two remain, and exactly 1 on a defined diagonal.
    """
    cols = [F.col(c).cast("double").alias(c) for c in features]
    data = df.select(*cols)
    means = data.agg(*[F.avg(c).alias(f"__mean_{i}") for i, c in enumerate(features)])
    parts = attach_row(data, means).mapInPandas(_batch_stats(features), _STATS_SCHEMA)
    tot = parts.groupBy("feature_a", "feature_b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")],
        F.min("xmin").alias("xmin"), F.max("xmax").alias("xmax"),
        F.min("ymin").alias("ymin"), F.max("ymax").alias("ymax"),
    )
    n = F.col("n")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    defined = (n >= 2) & (F.col("xmax") > F.col("xmin")) & (F.col("ymax") > F.col("ymin")) & (vx > 0) & (vy > 0)
    r = F.when(F.col("feature_a") == F.col("feature_b"), F.lit(1.0)).otherwise(
        F.least(F.greatest(cov / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0))
    )
    out = tot.select("feature_a", "feature_b", n.cast("long").alias("n"), F.when(defined, r).alias("r"))
    # Tasks with no rows emit nothing, so pairs are completed from the feature list.
    frame = df.sparkSession.createDataFrame([(a, b) for a in features for b in features], "feature_a string, feature_b string")
    return frame.join(out, ["feature_a", "feature_b"], "left").select(
        "feature_a", "feature_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "r"
    )
