"""The drift report against shares counted in pandas, and on rows worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans import sessions


def test_drift_worked_out_by_hand(spark):
    nan = float("nan")
    old = [(False, 1.0, "a"), (False, 2.0, "a"), (False, nan, "b"), (False, 3.0, None)]
    new = [(True, 2.0, "b"), (True, 9.0, "c")]
    df = spark.createDataFrame(old + new, "is_new boolean, x double, t string")
    report = lambda d: {r[0]: tuple(r)[1:] for r in sessions.drift_report(d, {"x": F.col("x")}, ["t"], F.col("is_new")).collect()}
    # Shares of x up to 1, 2, 3, 9: old 1/3, 2/3, 1, 1 and new 0, 1/2, 1/2, 1.
    assert report(df) == {"x": pytest.approx((0.25, 0, 1 / 2, 1 / 2)), "t": pytest.approx((0.25, 0, 2 / 3, 1 / 2))}
    assert report(df.where("NOT is_new")) == {"x": (0.25, None, None, None), "t": (0.25, None, None, None)}
    assert report(df.limit(0)) == {"x": (None,) * 4, "t": (None,) * 4}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_of_sessions(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r["feature"]: r for r in sessions.session_drift_report_job(spark, base).collect()}
    raw = sessions.sessions(spark, base).toPandas()
    assert set(got) == set(raw.columns) - {"id", "purchase"}
    fresh = raw["purchase"].isna()
    old, new = (raw.loc[m, "PageValues"].dropna().to_numpy() for m in (~fresh, fresh))
    at = np.union1d(old, new)[:, None]
    assert got["PageValues"]["shift"] == pytest.approx(np.abs((old <= at).mean(1) - (new <= at).mean(1)).max())
    assert got["PageValues"]["unseen"] == pytest.approx(((new < old.min()) | (new > old.max())).mean())
    months = [raw.loc[m, "Month"].value_counts(normalize=True) for m in (~fresh, fresh)]
    assert got["Month"]["shift"] == pytest.approx(months[0].sub(months[1], fill_value=0).abs().sum() / 2)
