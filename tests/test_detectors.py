"""The one-class model, the vote over detectors and the weekly table."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from strata.plans import counters


def test_weeks_stand_in_numeric_order(spark):
    day = lambda text: dt.datetime.fromisoformat(text)
    rows = [
        ("a", day("2024-01-08"), 3),  # week 2
        ("a", day("2025-01-07"), 4),  # week 2 of the next year
        ("a", day("2024-03-04"), 5),  # week 10
        ("b", day("2024-03-05"), 0),
        ("b", day("2021-01-02"), 7),  # week 53 of 2020
    ]
    wide = counters.weekly_totals(spark.createDataFrame(rows, "series_key string, ts timestamp_ntz, delta long"))
    assert wide.columns == ["series_key", "Week 2", "Week 10", "Week 53"]
    assert sorted(map(tuple, wide.collect())) == [("a", 7, 5, None), ("b", None, 0, 7)]


def test_weekly_cells_add_up(spark, sf0001):
    got = counters.weekly_totals_job(spark, sf0001).toPandas()
    series = counters.regularize_counter_series_job(spark, sf0001).toPandas()
    assert (got.groupby("series_key").size() == got["week_label"].nunique()).all()
    assert got.groupby("series_key")["total"].sum().to_dict() == series.groupby("series_key")["delta"].sum().to_dict()
    assert set(zip(got["position"], got["week_label"])) == {(i, w) for i, w in enumerate(sorted(set(got["week_label"]), key=lambda w: int(w[5:])), 1)}
