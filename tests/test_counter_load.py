"""Loading switch reports into the counter table."""

from __future__ import annotations

import datetime as dt

from strata.plans import counters
from strata.session import run_dir

READINGS = (
    "report_id long, date timestamp_ntz, switch_number int, interface_name string, output_queue string, "
    "packets_input long, bytes long, buffer long, broadcast long, multicast long"
)
COUNTERS = (
    "date string, switch_number int, interface_name string, output_queue string, packets_input long, bytes long, "
    "buffer long, broadcast long, multicast long"
)


def test_status_of_readings(spark):
    at, later = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    row = lambda report, date, name, broadcast, packets=1: (report, date, 1, name, None, packets, 1, None, broadcast, 1)
    readings = [
        row(1, at, "Vlan1", 5),
        row(2, later, "Vlan1", 5),
        row(1, later, "Vlan1", 6),
        row(1, later, "Vlan1", 7),
        row(1, later, "vlan1", 7),
        row(0, later, "Vlan1", 9, None),
        row(3, None, "Vlan1", 9),
    ]
    table = [("2024-03-01 00:00:00", 1, "Vlan1", None, 1, 1, None, 1, 1)] * 2
    got = counters.reading_status(spark.createDataFrame(readings, READINGS), spark.createDataFrame(table, COUNTERS))
    assert sorted((r["report_id"], r["interface_name"], r["broadcast"], r["status"]) for r in got.collect()) == [
        (0, "Vlan1", 9, "rejected"),
        (1, "Vlan1", 5, "known"),
        (1, "Vlan1", 6, "repeated"),
        (1, "Vlan1", 7, "loaded"),
        (1, "vlan1", 7, "loaded"),
        (2, "Vlan1", 5, "repeated"),
        (3, "Vlan1", 9, "rejected"),
    ]


def test_second_load_adds_nothing(spark, data_root):
    reports = spark.read.parquet(f"{data_root}/odd/switch_reports.parquet")
    table = spark.read.parquet(f"{data_root}/odd/interface_counters.parquet")
    first, second = run_dir(spark, "load"), run_dir(spark, "load")
    statuses = lambda df: {r["status"]: r["count"] for r in df.groupBy("status").count().collect()}
    before = statuses(counters.load_readings(reports, table, first))
    loaded = spark.read.parquet(f"{first}/interface_counters.parquet")
    assert before["loaded"] > 0
    assert loaded.dtypes == table.dtypes
    assert loaded.count() == table.count() + before["loaded"]
    assert table.exceptAll(loaded).count() == 0
    after = statuses(counters.load_readings(reports, loaded, second))
    assert "loaded" not in after and "repeated" not in after
    assert after.get("rejected") == before.get("rejected")
