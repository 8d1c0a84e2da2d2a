"""Small hand-computed cases: missing values, short series and tables stored as folders."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from strata.operators.profile import kurtosis_unbiased, skewness_unbiased
from strata.plans.sessions import MONTHS
from strata.sources.reports import parse_interface_reports
from strata.streaming import counters

# Made up for the test: an interface before the data mark, one down, one without a
# queue line, and a second switch.
REPORT = """ok: [switch-7] => {
    "Vlan9 is up",
    "Received 1 broadcasts (1 multicasts)",
    "report_data": [
        "2024-03-14 04:00:00",
        "Vlan0 is up, line protocol is up",
        "  Output queue: 3/40 (size/max)",
        "     12 packets input, 345 bytes, 6 no buffer",
        "     Received 78 broadcasts (9 IP multicasts)",
        "FastEthernet0/1 is down, line protocol is down",
        "     Received 5 broadcasts (5 multicasts)",
        "GigabitEthernet0/2 is administratively down, line protocol is down",
        "     Received 10 broadcasts (4 multicasts)"
    ]
}
ok: [switch-8] => {
        "Vlan0 is up, line protocol is up",
        "     Received 2 broadcasts (1 multicasts)"
PLAY RECAP ****
        "Vlan1 is up",
        "     Received 3 broadcasts (1 multicasts)"
"""


def test_reports_count_only_the_data(spark):
    rows = parse_interface_reports(spark.createDataFrame([(1, REPORT), (2, None), (3, "")], "report_id long, body string"))
    day = datetime(2024, 3, 14, 4)
    assert sorted(tuple(r) for r in rows.collect()) == sorted([
        (1, day, 7, "Vlan0", "3/40", 12, 345, 6, 78, 9),
        (1, day, 7, "GigabitEthernet0/2", None, None, None, None, 10, 4),
        (1, day, 8, "Vlan0", None, None, None, None, 2, 1),
    ])


def test_shape_of_a_short_series_is_null(spark):
    for n in (1, 2, 3):
        row = spark.range(n).agg(skewness_unbiased(F.col("id")), kurtosis_unbiased(F.col("id"))).first()
        assert row[1] is None and (n == 3 or row[0] is None)


def test_june_in_both_spellings():
    assert MONTHS["Jun"] == MONTHS["June"] == 6


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    table = spark.read.parquet(os.path.join(sf0001, "interface_counters.parquet"))
    table.repartition(3).write.parquet(str(tmp_path / "interface_counters.parquet"))
    whole, parts = (counters.stream_daily_totals_job(spark, str(d)) for d in (sf0001, tmp_path))
    assert parts.count() == whole.count() > 0
    assert whole.exceptAll(parts).isEmpty()
