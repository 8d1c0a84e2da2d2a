"""Session analytics against brute-force pandas and NumPy versions of the same rules."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from strata.plans import sessions as s


@pytest.fixture(scope="module")
def raw(sf001):
    return pd.read_parquet(f"{sf001}/shop_sessions.parquet")


@pytest.fixture(scope="module")
def train(raw):
    return raw[raw["purchase"].notna()].copy()


def _close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return abs(a - b) <= tol * max(1.0, abs(b))


def _pearson(x, y):
    ok = x.notna() & y.notna()
    x, y = x[ok].astype(float), y[ok].astype(float)
    if len(x) < 2 or x.std(ddof=0) == 0 or y.std(ddof=0) == 0:
        return len(x), None
    return len(x), float(np.corrcoef(x, y)[0, 1])


def test_feature_profile(spark, sf001, train):
    got = {r["feature"]: r for r in s.session_feature_profile_job(spark, sf001).collect()}
    assert set(got) == set(s.NUMERIC_FEATURES)
    for c in s.NUMERIC_FEATURES:
        v = train[c].dropna().astype(float)
        r = got[c]
        assert r["nulls"] == train[c].isna().sum()
        assert _close(r["median"], float(v.median()))
        assert _close(r["mean"], float(v.mean()))
        counts = v.value_counts()
        assert r["mode"] == min(counts[counts == counts.max()].index)
        assert r["min"] == v.min() and r["max"] == v.max()
        assert r["n_at_min"] == (v == v.min()).sum() and r["n_at_max"] == (v == v.max()).sum()
        want = float(v.skew()) if len(v) >= 3 and v.std() > 0 else None
        assert _close(r["skewness"], want, 1e-6)


def test_segments(spark, sf001, train):
    got = {(r["segment"], r["value"]): (r["n"], r["purchases"]) for r in s.purchase_rate_by_segment_job(spark, sf001).collect()}
    month = train.groupby(train["Month"], dropna=False)["purchase"].agg(["size", "sum"])
    for m, row in month.iterrows():
        key = ("Month", None if pd.isna(m) else m)
        assert got[key] == (row["size"], row["sum"])
    band = np.where(train["PageValues"] == 0, "zero", np.where(train["PageValues"] > 0, "positive", None))
    assert got[("PageValues_band", "zero")][0] == (band == "zero").sum()
    assert sum(n for (seg, _), (n, _) in got.items() if seg == "device") == len(train)


def test_label_correlation_and_matrix(spark, sf001, train):
    lab = {r["feature"]: r for r in s.label_correlation_job(spark, sf001).collect()}
    for c in s.NUMERIC_FEATURES:
        n, r = _pearson(train[c], train["purchase"])
        assert lab[c]["n"] == n and _close(lab[c]["r"], r)
    ranks = sorted(lab.values(), key=lambda r: r["rank"])
    strengths = [abs(r["r"]) for r in ranks if r["r"] is not None]
    assert strengths == sorted(strengths, reverse=True)
    mat = {(r["feature_a"], r["feature_b"]): r for r in s.feature_correlation_matrix_job(spark, sf001).collect()}
    assert len(mat) == len(s.NUMERIC_FEATURES) ** 2
    for a in s.NUMERIC_FEATURES:
        for b in s.NUMERIC_FEATURES:
            n, r = _pearson(train[a], train[b])
            if a == b and r is not None:
                r = 1.0
            assert mat[(a, b)]["n"] == n and _close(mat[(a, b)]["r"], r, 1e-7), (a, b)


def test_histogram(spark, sf001, train):
    got = sorted(s.feature_histogram_job(spark, sf001).collect(), key=lambda r: r["bin"])
    counts, edges = np.histogram(train["ExitRates"].dropna(), bins=10)
    assert [r["n"] for r in got] == list(counts)
    assert all(_close(r["lower"], edges[i]) and _close(r["upper"], edges[i + 1]) for i, r in enumerate(got))


def test_outlier_fences(spark, sf001, train):
    got = {r["feature"]: r for r in s.outlier_fences_job(spark, sf001).collect()}
    for c in s.FENCE_FEATURES:
        v = train[c].dropna().astype(float)
        q1, q3, q95 = v.quantile([0.25, 0.75, 0.95])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[c]
        assert _close(r["q1"], q1) and _close(r["q3"], q3) and _close(r["q95"], q95)
        assert r["n_iqr_out"] == ((v <= lo) | (v >= hi)).sum()
        assert r["n_sigma_out"] == ((v < v.mean() - 3 * v.std()) | (v > v.mean() + 3 * v.std())).sum()
        assert r["n_above_q95"] == (v > q95).sum()


def test_recode(spark, sf001, raw):
    got = s.recode_session_categories_job(spark, sf001).toPandas().set_index("id").sort_index()
    assert len(got) == len(raw)
    r = raw.set_index("id").sort_index()
    months = {m: i + 1 for i, m in enumerate(["Jan", "Feb", "Mar", "Apr", "May", "June", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"])}
    assert (got["month_num"].astype("float") == r["Month"].map(months).astype("float")).where(r["Month"].notna(), True).all()
    fam = r["internet_browser"].map(
        lambda b: None if b is None else ("".join(ch for ch in "_".join(b.split("_")[:-1]) if not (ch.isdigit() or ch == "_")))
    )
    codes = fam.map({"safari": 1, "browser": 2, "chrome": 3, "edge": 4})
    assert (got["browser_code"].fillna(-1) == codes.fillna(-1)).all()
    a = r["A"].str.replace("c_", "", n=1, regex=False).str.replace("_", ".", regex=False).astype(float).clip(upper=20)
    assert np.allclose(got["a_num"].fillna(-1), a.fillna(-1))
    c = r["C"].str.replace("log", "", regex=False).str.replace("_", "", regex=False).astype(float)
    assert np.allclose(got["c_num"].fillna(-1), c.fillna(-1))


def test_cutoff_and_boundary(spark, sf001, train, raw):
    got = sorted(s.best_info_page_cutoff_job(spark, sf001).collect(), key=lambda r: r["cutoff"])
    best, best_r = 0, None
    for row in got:
        b = row["cutoff"]
        sub = train[train["num_of_info_pages"] < b]
        n, r = _pearson(sub["num_of_info_pages"], sub["purchase"])
        assert row["n"] == n and _close(row["r"], r)
        if r is not None and r > 0 and (best_r is None or r > best_r):
            best, best_r = b, r
    assert [r["cutoff"] for r in got if r["is_best"]] == [best]
    enc = s.class_gap_encode_d_job(spark, sf001).toPandas()
    d = train[train["D"].notna()]
    q3 = d.loc[d["purchase"] == 1, "D"].quantile(0.75)
    q1 = d.loc[d["purchase"] == 0, "D"].quantile(0.25)
    lo, hi = min(q3, q1), max(q3, q1)
    inside = d["D"][(d["D"] > lo) & (d["D"] < hi)]
    bnd = inside.mean() if len(inside) else None
    assert len(enc) == len(raw) and _close(enc["boundary"].iloc[0], bnd)


def test_split_and_folds(spark, sf001, train):
    split = s.train_validation_split_job(spark, sf001).toPandas()
    n = len(split)
    share = (split["split"] == "validation").mean()
    assert abs(share - 0.25) <= 3 * math.sqrt(0.25 * 0.75 / n)
    again = s.train_validation_split_job(spark, sf001).toPandas()
    assert split.sort_values("id").reset_index(drop=True).equals(again.sort_values("id").reset_index(drop=True))
    folds = s.stratified_folds_job(spark, sf001).toPandas().set_index("id")
    for y, grp in train.sort_values("id").groupby("purchase"):
        parts = np.array_split(grp["id"].to_numpy(), 6)
        for f, ids in enumerate(parts, start=1):
            assert (folds.loc[ids, "fold"] == f).all()


def test_baseline_evaluation(spark, sf001, train):
    y = train["purchase"].astype(int).to_numpy()
    score = train["PageValues"].fillna(0).to_numpy()
    pred = (score > 0).astype(int)
    cm = {(r["actual"], r["predicted"]): r["n"] for r in s.confusion_matrix_job(spark, sf001).collect()}
    for a in (0, 1):
        for p in (0, 1):
            assert cm[(a, p)] == ((y == a) & (pred == p)).sum()
    rep = {r["label"]: r for r in s.classification_report_job(spark, sf001).collect()}
    tp = ((y == 1) & (pred == 1)).sum()
    assert _close(rep["1"]["precision"], tp / (pred == 1).sum()) and _close(rep["1"]["recall"], tp / (y == 1).sum())
    assert _close(rep["accuracy"]["f1"], (y == pred).mean())
    # AUC by brute force over all positive/negative pairs.
    pos, neg = score[y == 1], score[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    auc = s.roc_auc_job(spark, sf001).collect()[0]
    assert _close(auc["auc"], wins / (len(pos) * len(neg)))
    roc = sorted(s.roc_curve_job(spark, sf001).collect(), key=lambda r: r["point"])
    ts = sorted(set(score), reverse=True)
    assert len(roc) == len(ts) + 1 and roc[-1]["fpr"] == 1.0 and roc[-1]["tpr"] == 1.0
    for r, t in zip(roc[1:], ts):
        assert r["threshold"] == t
        assert _close(r["tpr"], (pos >= t).mean()) and _close(r["fpr"], (neg >= t).mean())
    xs = [r["fpr"] for r in roc]
    area = sum((xs[i] - xs[i - 1]) * (roc[i]["tpr"] + roc[i - 1]["tpr"]) / 2 for i in range(1, len(roc)))
    assert _close(area, auc["auc"])


def test_mean_cv_roc(spark, sf001, train):
    got = sorted(s.mean_cv_roc_job(spark, sf001).collect(), key=lambda r: r["point"])
    t = train.sort_values("id")
    fold = pd.Series(0, index=t.index)
    for _, grp in t.groupby("purchase"):
        for f, idx in enumerate(np.array_split(grp.index.to_numpy(), 6), start=1):
            fold[idx] = f
    grid = np.linspace(0, 1, 100)
    tprs, aucs = [], []
    for f in range(1, 7):
        sub = t[fold == f]
        y = sub["purchase"].astype(int).to_numpy()
        sc = sub["PageValues"].fillna(0).to_numpy()
        ths = sorted(set(sc), reverse=True)
        fpr = [0.0] + [((sc >= th) & (y == 0)).sum() / (y == 0).sum() for th in ths]
        tpr = [0.0] + [((sc >= th) & (y == 1)).sum() / (y == 1).sum() for th in ths]
        curve = np.interp(grid, fpr, tpr)
        curve[0] = 0.0
        tprs.append(curve)
        aucs.append(sum((fpr[i] - fpr[i - 1]) * (tpr[i] + tpr[i - 1]) / 2 for i in range(1, len(fpr))))
    mean = np.mean(tprs, axis=0)
    mean[-1] = 1.0
    band = np.std(tprs, axis=0)
    assert len(got) == 100
    for i, r in enumerate(got):
        assert _close(r["mean_tpr"], mean[i], 1e-7), i
        assert _close(r["upper"], min(mean[i] + band[i], 1.0), 1e-7)
    assert _close(got[0]["mean_auc"], float(np.trapezoid(mean, grid)), 1e-7)
    assert _close(got[0]["auc_sd"], float(np.std(aucs)), 1e-7)
