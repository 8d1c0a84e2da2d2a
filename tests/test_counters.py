"""Counter series jobs against reference SQL, plus hand-built cases for the rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import timeseries as T
from strata.plans import counters, counters_sql

from compare import assert_same, duck

JOBS = {
    "regularize_counter_series": counters.regularize_counter_series_job,
    "rolling_threshold_anomalies": counters.rolling_threshold_anomalies_job,
    "daily_anomalies": counters.daily_anomalies_job,
    "week_over_week_pairs": counters.week_over_week_pairs_job,
    "series_profile": counters.series_profile_job,
    "counter_gap_frequencies": counters.counter_gap_frequencies_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), duck(sf001), counters_sql.all_sql()[name], digits=6)


def _ts(h, m):
    return dt.datetime(2024, 3, 1, h, m)


def test_asof_grid_skips_off_grid_rows(spark):
    # Made-up readings: one off the grid, one gap of 15 minutes.
    df = spark.createDataFrame(
        [("k", _ts(0, 0), 10), ("k", _ts(0, 7), 15), ("k", _ts(0, 20), 30)],
        "series_key string, ts timestamp_ntz, broadcast long",
    )
    got = [(r.ts, r.broadcast) for r in T.resample_asof(df, "series_key", "ts", "broadcast").orderBy("ts").collect()]
    assert got == [(_ts(0, 0), 10), (_ts(0, 5), 10), (_ts(0, 10), 15), (_ts(0, 15), 15), (_ts(0, 20), 30)]


def test_episodes_and_peaks(spark):
    rows = [("k", _ts(0, 5 * i), d, f) for i, (d, f) in enumerate(
        [(1, False), (9, True), (2, False), (1, False), (8, True), (9, True), (3, False)])]
    df = spark.createDataFrame(rows, "series_key string, ts timestamp_ntz, delta long, is_anomaly boolean")
    ep = T.flag_episodes(df, "series_key", "ts", "is_anomaly", "10 minutes", "5 minutes").orderBy("episode_start").collect()
    assert [(r.episode_start, r.episode_end, r.n_flagged) for r in ep] == [
        (dt.datetime(2024, 2, 29, 23, 55), _ts(0, 15), 1),
        (_ts(0, 20), _ts(0, 35), 2),
    ]
    pk = T.keep_peaks(df, "series_key", "ts", "delta", "is_anomaly").orderBy("ts").collect()
    assert [r.is_peak for r in pk] == [False, True, False, False, False, True, False]


def test_floor_suppression(spark):
    df = spark.createDataFrame(
        [("1:a", _ts(0, 0), 5, True), ("1:a", _ts(0, 5), 50, True), ("2:b", _ts(0, 0), 5, True)],
        "series_key string, ts timestamp_ntz, delta long, is_anomaly boolean",
    )
    floors = spark.createDataFrame([("1:a", 10.0), ("1:a", 3.0)], "series_key string, floor double")
    got = T.suppress_below_floor(df, "series_key", "delta", "is_anomaly", floors).orderBy("series_key", "ts").collect()
    assert [r.is_anomaly for r in got] == [False, True, True]
    assert T.suppress_below_floor(df, "series_key", "delta", "is_anomaly", None).count() == 3


def test_density_and_quantiles(spark, sf001):
    import numpy as np

    s = counters.regularize_counter_series_job(spark, sf001).toPandas()
    dens = counters.broadcast_density_job(spark, sf001).toPandas()
    k = sorted(s.series_key.unique())[0]
    d = s[s.series_key == k].delta.to_numpy().astype(float)
    h = d.std(ddof=1) * len(d) ** -0.2
    grid = np.linspace(d.min(), d.max(), 100)
    want = np.exp(-0.5 * ((grid[:, None] - d[None, :]) / h) ** 2).sum(1) / (len(d) * h * np.sqrt(2 * np.pi))
    g = dens[dens.series_key == k].sort_values("point")
    assert g.point.tolist() == list(range(100)) and np.allclose(g.density, want)
    q = counters.approx_series_quantiles_job(spark, sf001).toPandas().set_index("series_key")
    srt = np.sort(d)
    n = len(srt)
    for col, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75), ("p99", 0.99)]:
        v = q.loc[k, col]
        lo, hi = np.searchsorted(srt, v, "left"), np.searchsorted(srt, v, "right")
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
