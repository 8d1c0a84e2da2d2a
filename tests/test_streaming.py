"""Streaming jobs against brute-force pandas versions over the whole input, including
restarts from the checkpoint with new files landing in between."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strata.streaming import counters as sc
from strata.streaming import spots as sp


def _readings(pdf: pd.DataFrame) -> pd.DataFrame:
    r = pdf.dropna(subset=["broadcast"]).assign(
        series_key=pdf["switch_number"].astype(str) + ":" + pdf["interface_name"],
        ts=pd.to_datetime(pdf["date"], format="%Y-%m-%d %H:%M:%S", errors="coerce"),
    ).dropna(subset=["ts"])
    return r.groupby(["series_key", "ts"], as_index=False)["broadcast"].max().sort_values(["series_key", "ts"])


def brute_daily(pdf: pd.DataFrame) -> pd.DataFrame:
    r = _readings(pdf)
    r["inc"] = r.groupby("series_key")["broadcast"].diff().fillna(0).astype("int64")
    r["day"] = r["ts"].dt.date
    out = r.groupby(["series_key", "day"]).agg(readings=("inc", "size"), increase=("inc", "sum")).reset_index()
    return out.sort_values(["series_key", "day"]).reset_index(drop=True)


def brute_alerts(pdf: pd.DataFrame, n: int = 12, k: float = 2.0) -> pd.DataFrame:
    r = _readings(pdf)
    r["delta"] = r.groupby("series_key")["broadcast"].diff().fillna(0).astype("int64")
    g = r.groupby("series_key")["delta"]
    r["roll_mean"] = g.transform(lambda s: s.astype(float).rolling(n).mean())
    r["roll_sd"] = g.transform(lambda s: s.astype(float).rolling(n).std(ddof=1))
    hit = r[r["delta"] > r["roll_mean"] + k * r["roll_sd"]]
    return hit[["series_key", "ts", "delta", "roll_mean", "roll_sd"]].sort_values(["series_key", "ts"]).reset_index(drop=True)


def _sorted(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


@pytest.fixture()
def folder(spark):
    return os.path.join(spark.sparkContext.getCheckpointDir(), f"stream-test-{uuid.uuid4().hex[:8]}")


def test_daily_totals_whole_table(spark, sf001):
    got = _sorted(sc.stream_daily_totals_job(spark, sf001), ["series_key", "day"])
    want = brute_daily(pd.read_parquet(f"{sf001}/interface_counters.parquet"))
    assert len(got) == len(want)
    assert (got["series_key"] == want["series_key"]).all() and (got["day"] == want["day"]).all()
    assert (got["readings"] == want["readings"]).all() and (got["increase"] == want["increase"]).all()


def test_threshold_alerts_whole_table(spark, sf001):
    got = _sorted(sc.stream_threshold_alerts_job(spark, sf001), ["series_key", "ts"])
    want = brute_alerts(pd.read_parquet(f"{sf001}/interface_counters.parquet"))
    assert len(got) == len(want)
    assert (got["series_key"] == want["series_key"]).all() and (got["ts"] == want["ts"]).all()
    assert (got["delta"] == want["delta"]).all()
    assert np.allclose(got["roll_mean"], want["roll_mean"]) and np.allclose(got["roll_sd"], want["roll_sd"])


def _counter_rows(rows):
    cols = ["date", "switch_number", "interface_name", "output_queue", "packets_input", "bytes", "buffer", "broadcast",
            "multicast"]
    df = pd.DataFrame([(d, s, i, "q", 0, 0, 0, b, 0) for d, s, i, b in rows], columns=cols)
    schema = pa.schema([("date", pa.string()), ("switch_number", pa.int32()), ("interface_name", pa.string()),
                        ("output_queue", pa.string()), ("packets_input", pa.int64()), ("bytes", pa.int64()),
                        ("buffer", pa.int64()), ("broadcast", pa.int64()), ("multicast", pa.int64())])
    return pa.Table.from_pandas(df, schema=schema, preserve_index=False)


def test_daily_totals_resume_with_late_and_odd_rows(spark, folder):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rng = np.random.default_rng(3)
    first, second = [], []
    for sw, name in [(1, "Gi0/1"), (2, "Gi0/2")]:
        b = 0
        for i, t in enumerate(pd.date_range("2024-03-01", periods=700, freq="5min")):
            b += int(rng.integers(0, 20))
            if i == 400:
                b = 3  # a counter reset gives a negative increase
            row = (t.strftime("%Y-%m-%d %H:%M:%S"), sw, name, b)
            (first if i < 500 else second).append(row)
    first += first[:5]  # exact repeats count once
    first.append((first[10][0], first[10][1], first[10][2], first[10][3] + 1000))  # greatest broadcast wins
    late = first.pop(300)  # arrives in the second file, within the delay
    second.append(late)
    second.append(("not a time", 1, "Gi0/1", 5))
    pq.write_table(_counter_rows(first), f"{src}/part-1.parquet")
    sc.run_daily_totals(spark, src, folder).collect()
    pq.write_table(_counter_rows(second), f"{src}/part-2.parquet")
    got = _sorted(sc.run_daily_totals(spark, src, folder), ["series_key", "day"])
    allrows = pd.concat([_counter_rows(first).to_pandas(), _counter_rows(second).to_pandas()])
    want = brute_daily(allrows)
    assert got[["series_key", "day", "readings", "increase"]].equals(want[["series_key", "day", "readings", "increase"]])


def test_alerts_resume_without_repeats(spark, folder):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rng = np.random.default_rng(5)
    rows = []
    b = 0
    for i, t in enumerate(pd.date_range("2024-03-01", periods=600, freq="5min")):
        b += int(rng.integers(0, 10)) + (200 if i % 97 == 50 else 0)
        rows.append((t.strftime("%Y-%m-%d %H:%M:%S"), 1, "Gi0/1", b))
    pq.write_table(_counter_rows(rows[:250]), f"{src}/part-1.parquet")
    sc.run_threshold_alerts(spark, src, folder).collect()
    pq.write_table(_counter_rows(rows[250:] + rows[240:250]), f"{src}/part-2.parquet")
    got = _sorted(sc.run_threshold_alerts(spark, src, folder), ["series_key", "ts"])
    want = brute_alerts(_counter_rows(rows).to_pandas())
    assert len(want) > 0
    assert len(got) == len(want) and (got["ts"] == want["ts"]).all() and (got["delta"] == want["delta"]).all()


def test_spot_ingest_gates_and_resumes(spark, sf001, folder):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = pq.read_table(f"{sf001}/stock_spots.parquet")
    half = raw.num_rows // 2
    pq.write_table(raw.slice(0, half), f"{src}/part-1.parquet")
    stocks = spark.read.parquet(f"{sf001}/stocks.parquet")
    sp.run_spot_ingest(spark, src, stocks, folder).collect()
    pq.write_table(raw.slice(half), f"{src}/part-2.parquet")
    got = sp.run_spot_ingest(spark, src, stocks, folder).toPandas()
    pdf = raw.to_pandas()
    known = set(pd.read_parquet(f"{sf001}/stocks.parquet")["num"].dropna())
    d = pd.to_datetime(pdf["time"], format="%d/%m/%Y", errors="coerce")
    ok = d.notna() & (d <= pd.Timestamp("2024-01-01")) & pdf["num"].isin(known)
    assert len(got) == int(ok.sum())
    want = sorted(zip(pdf["num"][ok], d[ok].dt.date, pdf["value"][ok]))
    assert sorted(zip(got["stock_id"], got["spot_date"], got["price"])) == want
    rejects = sp.read_rejects(spark, folder).toPandas()
    assert len(rejects) == len(pdf) - int(ok.sum())
    assert set(rejects["reason"]) <= {"bad_date", "future", "unknown_stock"}
