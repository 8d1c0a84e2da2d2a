"""Film statistics against brute-force NumPy versions on the same tidy rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from strata.functions.distributions import f_sf, t_cdf, t_quantile, t_two_sided_p
from strata.operators import inference, profile
from strata.plans import films


@pytest.fixture(scope="module")
def tidy(spark, sf001):
    return films.tidy_films(films.read_table(spark, sf001, "film_scores")).toPandas()


def test_distribution_values():
    # Published table values of Student's t and F.
    assert abs(t_quantile(0.975, 10) - 2.228138852) < 1e-8
    assert abs(t_quantile(0.95, 30) - 1.697260887) < 1e-8
    assert abs(t_cdf(2.0, 10) - 0.963305983) < 1e-8
    assert abs(t_two_sided_p(2.0, 10) - 0.073388034) < 1e-8
    # F(1, d) at t squared has the two-sided t tail.
    assert abs(f_sf(4.0, 1, 20) - t_two_sided_p(2.0, 20)) < 1e-12


def test_tidy_rows(spark, sf001, tidy):
    raw = pd.read_parquet(f"{sf001}/film_scores.parquet")
    for c in raw.columns:
        if raw[c].dtype == object:
            raw[c] = raw[c].where(~raw[c].isin(["NA", ""]), None)
    want = raw.drop_duplicates().drop(columns=["type", "rating", "imdb_bucket"]).dropna()
    assert len(tidy) == len(want)
    assert np.allclose(sorted(tidy["rotten_score"]), sorted(want["rotten_score"] / 10))
    assert "Drama" in tidy.columns and not any(c.startswith("genres_") for c in tidy.columns)


def test_welch(spark, sf001, tidy):
    got = {r["test"]: r for r in films.genre_score_t_tests_job(spark, sf001).collect()}
    a = tidy[(tidy.Action_Adventure == 1) & (tidy.Drama == 0)].imdb_score.to_numpy()
    b = tidy[(tidy.Drama == 1) & (tidy.Action_Adventure == 0)].imdb_score.to_numpy()
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / np.sqrt(va + vb)
    df = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    r = got["action_vs_drama"]
    assert r["n_a"] == len(a) and abs(r["t"] - t) < 1e-9 and abs(r["df"] - df) < 1e-9
    assert abs(r["p_value"] - t_two_sided_p(t, df)) < 1e-12
    q = t_quantile(0.975, df)
    assert abs(r["ci_low"] - (a.mean() - b.mean() - q * np.sqrt(va + vb))) < 1e-9
    assert got["2010s_vs_1990s"]["ci_high"] is None


def test_simple_and_interaction_ols(spark, sf001, tidy):
    x, y = tidy.rotten_score.to_numpy(), tidy.imdb_score.to_numpy()
    X = np.column_stack([np.ones_like(x), x])
    beta, rss, *_ = np.linalg.lstsq(X, y, rcond=None)
    got = {r["term"]: r for r in films.score_regression_job(spark, sf001).collect()}
    assert abs(got["(Intercept)"]["estimate"] - beta[0]) < 1e-9
    assert abs(got["rotten_score"]["estimate"] - beta[1]) < 1e-9
    s2 = rss[0] / (len(x) - 2)
    cov = s2 * np.linalg.inv(X.T @ X)
    assert abs(got["rotten_score"]["std_error"] - np.sqrt(cov[1, 1])) < 1e-9
    h = (x > 5).astype(float)
    X4 = np.column_stack([np.ones_like(x), x, h, x * h])
    b4, rss4, *_ = np.linalg.lstsq(X4, y, rcond=None)
    cov4 = rss4[0] / (len(x) - 4) * np.linalg.inv(X4.T @ X4)
    got4 = {r["term"]: r for r in films.interaction_regression_job(spark, sf001).collect()}
    for i, term in enumerate(["(Intercept)", "rotten_score", "high", "rotten_score:high"]):
        assert abs(got4[term]["estimate"] - b4[i]) < 1e-8
        assert abs(got4[term]["std_error"] - np.sqrt(cov4[i, i])) < 1e-8
    r2 = 1 - rss4[0] / ((y - y.mean()) ** 2).sum()
    assert abs(got4["high"]["r_squared"] - r2) < 1e-9


def test_density_matches_brute_force(spark, sf001, tidy):
    got = films.film_score_density_job(spark, sf001).toPandas()
    d = tidy[tidy.decade == "1990-1999"].imdb_score.to_numpy()
    n, sd = len(d), d.std(ddof=1)
    q1, q3 = np.percentile(d, [25, 75])
    h = 0.9 * min(sd, (q3 - q1) / 1.34) * n ** -0.2
    grid = np.linspace(d.min() - 3 * h, d.max() + 3 * h, 512)
    dens = np.exp(-0.5 * ((grid[:, None] - d[None, :]) / h) ** 2).sum(1) / (n * h * np.sqrt(2 * np.pi))
    g = got[got.group == "1990-1999"].sort_values("point")
    assert len(g) == 512
    assert np.allclose(g.x.to_numpy(), grid) and np.allclose(g.density.to_numpy(), dens)


def test_trend_band_and_profiles(spark, sf001, tidy):
    tb = films.trend_bands_job(spark, sf001).toPandas()
    assert set(tb.group) <= {"all", "low", "high"} and (tb.groupby("group").size() == 80).all()
    assert (tb.lower <= tb.fit).all() and (tb.fit <= tb.upper).all()
    totals = films.genre_totals_job(spark, sf001).toPandas()
    assert len(totals) == 28
    assert int(totals[totals.genre == "Drama"].films.iloc[0]) == int(tidy.Drama.sum())
    prof = films.film_null_profile_job(spark, sf001).toPandas().set_index("column_name")
    raw = pd.read_parquet(f"{sf001}/film_scores.parquet")
    assert prof.loc["rating", "nulls"] == int((raw.rating.isna() | raw.rating.isin(["NA", ""])).sum())
    assert prof.loc["*", "nulls"] + prof.loc["*", "non_nulls"] == raw.size


def test_interaction_regression_of_high_scores_only(spark):
    df = spark.createDataFrame([(6.0, 1.0), (7.0, 3.0), (8.0, 4.0), (9.0, 6.0)], "x double, y double")
    got = {r["term"]: r["estimate"] for r in inference.interaction_ols(df, "y", "x").collect()}
    assert got["high"] is None and got["x:high"] is None
    assert abs(got["x"] - 1.6) < 1e-9 and abs(got["(Intercept)"] + 8.5) < 1e-9


def test_exclusive_counts_by_hand(spark):
    df = spark.createDataFrame([(1, 0, 4.0), (1, 0, 6.0), (1, 1, 9.0), (0, 0, 1.0)], "a int, b int, score double")
    assert [tuple(r) for r in profile.exclusive_counts(df, [("a", "b")], "score").collect()] == [("a", "b", 2, 0, 1, 5.0, None)]
