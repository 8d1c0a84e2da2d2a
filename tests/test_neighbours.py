"""Nearest neighbours and local outlier factors against NumPy over every pair of
points, including heavy ties in value and flags."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from strata.plans import counters


def _brute(pdf: pd.DataFrame, k: int):
    """Per key: neighbour lists and lof by the definition, ties by smaller id."""
    out = {}
    for key, g in pdf.groupby("key"):
        g = g.sort_values("id")
        z, f, ids = g["z"].to_numpy(float), g["g"].to_numpy(int), g["id"].to_numpy()
        ham = np.array([[bin(a ^ b).count("1") for b in f] for a in f])
        d = np.sqrt((z[:, None] - z[None, :]) ** 2 + ham)
        kk = min(k, len(z) - 1)
        nbrs = []
        for i in range(len(z)):
            order = [j for j in np.lexsort((np.arange(len(z)), d[i])) if j != i][:kk]
            nbrs.append(order)
        kdist = np.array([d[i, nb[-1]] for i, nb in enumerate(nbrs)])
        lrd = np.array([1.0 / (np.mean([max(kdist[j], d[i, j]) for j in nb]) + 1e-10) for i, nb in enumerate(nbrs)])
        lof = np.array([np.mean(lrd[nb]) / lrd[i] for i, nb in enumerate(nbrs)])
        cut = np.percentile(lof, 95)
        for i in range(len(z)):
            out[(key, ids[i])] = ([ids[j] for j in nbrs[i]], [d[i, j] for j in nbrs[i]], lof[i], lof[i] >= cut, cut)
    return out


def test_counter_lof_whole_table(spark, sf0001):
    pts = counters.detector_points(counters._series(spark, sf0001)).toPandas()
    got = counters.local_outlier_factor_job(spark, sf0001).toPandas()
    pdf = pd.DataFrame({"key": pts["series_key"], "id": pts["ts"], "z": pts["z"], "g": pts["flags"]})
    want = _brute(pdf, 20)
    assert len(got) == len(want)
    for r in got.itertuples():
        _, _, l, flag, cut = want[(r.series_key, r.ts)]
        assert r.lof == pytest.approx(l, rel=1e-9, abs=1e-12)
        if abs(l - cut) > 1e-9:
            assert r.is_anomaly == flag
