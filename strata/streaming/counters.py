"""Counter readings as a stream: daily broadcast increases and threshold alerts per
series, kept current as readings arrive.

Both jobs read the counter table with a fixed schema, stamp each row with its event
time and series key, and hand each series' new rows to a per-key state function
(``applyInPandasWithState``). The state holds only the series' readings that can still
change an answer: those at or after the watermark (greatest event time seen minus the
delay), plus the few readings just before it that later results depend on. Older
readings are evicted, so state is bounded by delay × reading rate per series, not by
the length of the stream.

Rows further behind the watermark than the delay are dropped. Exact repeats count
once and, of readings sharing key and time, the greatest broadcast wins.

Daily totals are re-emitted whenever a series' day changes (update mode) to an
idempotent per-batch sink; the final table keeps each day's latest version. Alerts are
appended to a file sink, whose commit log makes them exactly-once across restarts, and
the state remembers which readings already alerted so none alerts twice.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from strata.functions.text import parse_wall_clock
from strata.session import shared_dir

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The counter table's columns as the stream reads them.
COUNTER_SCHEMA = (
    "date string, switch_number int, interface_name string, output_queue string, packets_input bigint, "
    "bytes bigint, buffer bigint, broadcast bigint, multicast bigint"
)
DAY_US = 86_400_000_000
STATE_SCHEMA = "ts array<bigint>, b array<bigint>, dropped bigint, alerted array<bigint>"
DAILY_SCHEMA = "series_key string, day date, readings bigint, increase bigint"
ALERT_SCHEMA = "series_key string, ts timestamp_ntz, delta bigint, roll_mean double, roll_sd double"


def stream_location(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one streaming job over one source, under the shared folder. It is
    stable across runs so that a restart resumes from its checkpoint."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/strata/streams/{job}-{tag}"


def counter_stream(spark: SparkSession, source: str, delay: str, files: str = "*") -> DataFrame:
    """Keyed readings (series_key, ts_us, broadcast) of the counter files in the folder
    ``source`` whose names match ``files``, with a watermark ``delay`` behind the
    greatest event time seen.

    Readings carry wall-clock times without a zone; ts_us counts their microseconds
    from 1970-01-01 00:00 on that clock, and the watermark runs on the same count, so
    neither depends on the session time zone.
    """
    raw = spark.readStream.schema(COUNTER_SCHEMA).option("pathGlobFilter", files).option("maxFilesPerTrigger", 100).parquet(source)
    key = F.concat_ws(":", F.col("switch_number").cast("string"), F.col("interface_name"))
    ts = parse_wall_clock("date", TS_FORMAT)
    seconds = F.unix_date(F.to_date(ts)).cast("bigint") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return (
        raw.select(key.alias("series_key"), (seconds * 1_000_000).alias("ts_us"), "broadcast")
        .where(F.col("ts_us").isNotNull() & F.col("broadcast").isNotNull())
        .withColumn("event_time", F.timestamp_micros("ts_us"))
        .withWatermark("event_time", delay)
    )


def _micros(ts: pd.Series) -> np.ndarray:
    return ts.astype("int64").to_numpy()


def _merge(state, batches, watermark_us: int) -> tuple[pd.Series, int, set, int]:
    """The series' kept readings merged with the batch rows (late rows dropped,
    greatest broadcast per time), the evicted count, alerted times, earliest new time."""
    if state.exists:
        ts, b, dropped, alerted = state.get
        hist = pd.Series(list(b), index=list(ts), dtype="int64")
        alerted = set(alerted or [])
    else:
        hist, dropped, alerted = pd.Series([], dtype="int64"), 0, set()
    new = pd.concat(list(batches), ignore_index=True)
    t = _micros(new["ts_us"])
    keep = t >= watermark_us
    fresh = pd.Series(new["broadcast"].to_numpy()[keep], index=t[keep], dtype="int64")
    first_new = int(fresh.index.min()) if len(fresh) else None
    merged = pd.concat([hist, fresh]).groupby(level=0).max().sort_index()
    return merged, int(dropped), alerted, first_new


def _evict(merged: pd.Series, cut_us: int, keep_before: int) -> tuple[pd.Series, int]:
    """Readings at or after ``cut_us`` plus the last ``keep_before`` before it."""
    before = int((merged.index < cut_us).sum())
    start = max(0, before - keep_before)
    return merged.iloc[start:], start


def daily_state(key, batches, state):
    """Per series: re-derive the increase of every open day touched by this batch.

    The increase of a reading is its broadcast minus the previous reading's (0 for the
    series' first), so a day's sum depends only on its own readings and the one
    before it. Days before the watermark's day are final and evicted, keeping one
    reading as the next day's baseline.
    """
    (series_key,) = key
    wm = state.getCurrentWatermarkMs() * 1000
    merged, dropped, alerted, first_new = _merge(state, batches, wm)
    cut = (wm // DAY_US) * DAY_US
    merged, evicted = _evict(merged, cut, 1)
    dropped += evicted
    state.update((merged.index.tolist(), merged.tolist(), dropped, []))
    if first_new is None or merged.empty:
        return
    ts = merged.index.to_numpy()
    inc = np.diff(merged.to_numpy(), prepend=merged.iloc[0])
    day = ts // DAY_US
    frame = pd.DataFrame({"day": day, "inc": inc})
    frame = frame[(ts >= cut) & (day >= first_new // DAY_US)]
    if frame.empty:
        return
    out = frame.groupby("day").agg(readings=("inc", "size"), increase=("inc", "sum")).reset_index()
    yield pd.DataFrame({
        "series_key": series_key,
        "day": pd.to_datetime(out["day"] * DAY_US, unit="us").dt.date,
        "readings": out["readings"].astype("int64"),
        "increase": out["increase"].astype("int64"),
    })


def alert_state(n: int, k: float):
    """State function raising each reading whose delta exceeds the mean of the last
    ``n`` deltas (its own included) by ``k`` sample deviations."""

    def step(key, batches, state):
        (series_key,) = key
        wm = state.getCurrentWatermarkMs() * 1000
        merged, dropped, alerted, first_new = _merge(state, batches, wm)
        merged, evicted = _evict(merged, wm, n + 1)
        dropped += evicted
        alerted = {t for t in alerted if t >= wm}
        out = None
        if first_new is not None and not merged.empty:
            b = merged.to_numpy()
            delta = np.diff(b, prepend=b[0])
            if dropped == 0:
                delta[0] = 0
            s = pd.Series(delta.astype("float64"))
            mean = s.rolling(n).mean().to_numpy()
            sd = s.rolling(n).std(ddof=1).to_numpy()
            idx = dropped + np.arange(len(b))
            ts = merged.index.to_numpy()
            fire = (idx + 1 >= n) & (delta > mean + k * sd) & (ts >= first_new) & (ts >= wm)
            fire &= ~np.isin(ts, list(alerted))
            if fire.any():
                alerted |= set(ts[fire].tolist())
                out = pd.DataFrame({
                    "series_key": series_key,
                    "ts": pd.to_datetime(ts[fire], unit="us"),
                    "delta": delta[fire].astype("int64"),
                    "roll_mean": mean[fire],
                    "roll_sd": sd[fire],
                })
        state.update((merged.index.tolist(), merged.tolist(), dropped, sorted(alerted)))
        if out is not None:
            yield out

    return step


def write_batch(out: str):
    """foreachBatch sink writing each micro-batch to its own folder, replacing it when
    a batch is replayed after a failure, so every batch lands exactly once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def run_daily_totals(spark: SparkSession, source: str, folder: str, delay: str = "30 days",
                     files: str = "*") -> DataFrame:
    """Run the daily-totals stream over what ``source`` holds now (resuming from the
    checkpoint in ``folder``) and return the current total of every series and day."""
    readings = counter_stream(spark, source, delay, files)
    daily = readings.groupBy("series_key").applyInPandasWithState(
        daily_state, DAILY_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    out = f"{folder}/daily"
    query = (
        daily.writeStream.outputMode("update")
        .foreachBatch(write_batch(out))
        .option("checkpointLocation", f"{folder}/checkpoint-daily")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    written = spark.read.schema(f"{DAILY_SCHEMA}, batch_id bigint").parquet(out)
    latest = written.groupBy("series_key", "day").agg(
        F.max_by(F.struct("readings", "increase"), F.col("batch_id")).alias("v")
    )
    return latest.select("series_key", "day", "v.readings", "v.increase")


def run_threshold_alerts(spark: SparkSession, source: str, folder: str, n: int = 12, k: float = 2.0,
                         delay: str = "30 days", files: str = "*") -> DataFrame:
    """Run the alert stream over what ``source`` holds now (resuming from the checkpoint
    in ``folder``) and return every alert raised so far."""
    readings = counter_stream(spark, source, delay, files)
    alerts = readings.groupBy("series_key").applyInPandasWithState(
        alert_state(n, k), ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    out = f"{folder}/alerts"
    query = (
        alerts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{folder}/checkpoint-alerts")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(out)


# Matches the table both as one file and as a folder of part files.
COUNTER_TABLE = "interface_counters*.parquet"


def stream_daily_totals_job(spark: SparkSession, base: str) -> DataFrame:
    folder = stream_location(spark, "daily-totals", f"{base}/{COUNTER_TABLE}")
    return run_daily_totals(spark, f"{base}/{COUNTER_TABLE}", folder)


def stream_threshold_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    folder = stream_location(spark, "threshold-alerts", f"{base}/{COUNTER_TABLE}")
    return run_threshold_alerts(spark, f"{base}/{COUNTER_TABLE}", folder)
