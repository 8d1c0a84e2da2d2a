"""Clustering jobs against NumPy brute force over every pair of points, and fuzzy
c-means against its fixed point."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from strata.operators.clustering import fuzzy_cmeans_two, two_label_quality
from strata.plans import counters


def _brute_quality(x: np.ndarray, lab: np.ndarray):
    if lab.all() or (~lab).all():
        return None, None
    d = np.abs(x[:, None] - x[None, :])
    s = np.zeros(len(x))
    for i in range(len(x)):
        own, other = lab == lab[i], lab != lab[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = d[i, other].mean()
        s[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    c0, c1 = x[~lab].mean(), x[lab].mean()
    s0, s1 = np.abs(x[~lab] - c0).mean(), np.abs(x[lab] - c1).mean()
    return s.mean(), (s0 + s1) / abs(c0 - c1)


def test_two_label_quality_small(spark):
    # Ties, a single-member label and a one-label group.
    rows = [("a", 1.0, False), ("a", 1.0, False), ("a", 2.0, False), ("a", 9.0, True), ("a", 2.0, False),
            ("b", 0.0, False), ("b", 5.0, True), ("b", 5.0, True), ("b", 4.0, False), ("b", 0.0, True),
            ("c", 3.0, False), ("c", 4.0, False)]
    df = spark.createDataFrame(rows, "k string, x double, flag boolean")
    got = {r["k"]: r for r in two_label_quality(df, "k", "x", "flag").collect()}
    pdf = pd.DataFrame(rows, columns=["k", "x", "flag"])
    for k, g in pdf.groupby("k"):
        sil, db = _brute_quality(g["x"].to_numpy(), g["flag"].to_numpy())
        if sil is None:
            assert got[k]["silhouette"] is None and got[k]["davies_bouldin"] is None
        else:
            assert got[k]["silhouette"] == pytest.approx(sil, abs=1e-12)
            assert got[k]["davies_bouldin"] == pytest.approx(db, abs=1e-12)


def test_cluster_quality_whole_table(spark, sf001):
    got = counters.cluster_quality_job(spark, sf001).toPandas().set_index("series_key")
    flagged = counters.rolling_anomalies(counters._series(spark, sf001)).toPandas()
    sils, dbs = [], []
    for k, g in flagged.groupby("series_key"):
        sil, db = _brute_quality(g["delta"].astype(float).to_numpy(), g["is_anomaly"].to_numpy())
        if sil is None:
            assert pd.isna(got.loc[k, "silhouette"])
            continue
        sils.append(sil)
        dbs.append(db)
        assert got.loc[k, "silhouette"] == pytest.approx(sil, abs=1e-9)
        assert got.loc[k, "davies_bouldin"] == pytest.approx(db, rel=1e-9)
    assert got.loc["*", "silhouette"] == pytest.approx(np.mean(sils), abs=1e-9)
    assert got.loc["*", "davies_bouldin"] == pytest.approx(np.mean(dbs), rel=1e-9)


def _memb(z, v1, v2, m):
    d1, d2 = np.abs(z - v1), np.abs(z - v2)
    with np.errstate(divide="ignore", invalid="ignore"):
        u = 1.0 / (1.0 + (d1 / d2) ** (2.0 / (m - 1.0)))
    u = np.where(d2 == 0, 0.0, u)
    return np.where(d1 == 0, np.where(d2 == 0, 0.5, 1.0), u)


def _brute_fcm(z, m, tol=0.005):
    v1, v2 = z.min(), z.max()
    prev = None
    for _ in range(1000):
        u = _memb(z, v1, v2, m)
        nv1 = (u ** m * z).sum() / (u ** m).sum()
        nv2 = ((1 - u) ** m * z).sum() / ((1 - u) ** m).sum()
        done = prev is not None and np.abs(u - prev).max() <= tol
        prev, v1, v2 = u, nv1, nv2
        if done:
            break
    u = _memb(z, v1, v2, m)
    return (u ** m * (z - v1) ** 2 + (1 - u) ** m * (z - v2) ** 2).sum(), min(v1, v2), max(v1, v2)


def test_fuzzy_cmeans_matches_numpy(spark, sf001):
    got = counters.fuzzy_cmeans_series_job(spark, sf001).toPandas()
    series = counters._series(spark, sf001).select("series_key", "delta").toPandas()
    keys = 0
    for k, g in series.groupby("series_key"):
        d = g["delta"].astype(float).to_numpy()
        if d.std() == 0:
            assert (got["series_key"] != k).all()
            continue
        keys += 1
        z = (d - d.mean()) / d.std()
        mine = got[got["series_key"] == k].set_index("m")
        assert sorted(mine.index) == counters.FUZZINESS
        for m in counters.FUZZINESS:
            obj, lo, hi = _brute_fcm(z, m)
            assert mine.loc[m, "objective"] == pytest.approx(obj, rel=1e-6)
            assert mine.loc[m, "centre_low"] == pytest.approx(lo, abs=1e-6)
            assert mine.loc[m, "centre_high"] == pytest.approx(hi, abs=1e-6)
        best = mine.sort_values(["objective"]).index[0]
        assert mine.loc[best, "is_best"] and mine["is_best"].sum() == 1
    assert keys > 0


def test_fuzzy_cmeans_weights_equal_repeats(spark):
    rows = [("a", float(v), 1) for v in [0, 0, 0, 1, 5, 6, 6]]
    weighted = [("a", 0.0, 3), ("a", 1.0, 1), ("a", 5.0, 1), ("a", 6.0, 2)]
    a = fuzzy_cmeans_two(spark.createDataFrame(rows, "k string, z double, n long"), "k", "z", "n", [2.0]).first()
    b = fuzzy_cmeans_two(spark.createDataFrame(weighted, "k string, z double, n long"), "k", "z", "n", [2.0]).first()
    assert a["objective"] == pytest.approx(b["objective"]) and a["centre_low"] == pytest.approx(b["centre_low"])
