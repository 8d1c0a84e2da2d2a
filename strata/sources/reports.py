"""Typed counter rows from the raw text of switch reports.

A report is cut into ever smaller texts: one for each switch, one for each interface, and
one for each counter line with what comes before it. Every value is then read from its own
small text, so nothing has to be carried from line to line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import parse_wall_clock

DATA_MARK, END_MARK = '"report_data": ', "PLAY RECAP"
INTERFACES = "Vlan|FastEthernet|TenGigabitEthernet|GigabitEthernet"


def _cut_before(text: Column | str, line_start: str) -> Column:
    """The text in pieces, each after the first starting with a line that starts so."""
    return F.split(text, rf'(?m)^(?=[ \t\r",]*(?:{line_start}))')


def _latest(text: str, pattern: str) -> Column:
    """What the group of ``pattern`` holds in its last match; null without one."""
    return F.nullif(F.regexp_extract(text, f"(?s).*(?:{pattern})", 1), F.lit(""))


def parse_interface_reports(reports: DataFrame) -> DataFrame:
    """One row for each counter line ("Received N broadcasts") of an interface not down.

    Only the data between the two marks counts, and the number of the switch that stands
    before it. The report's date is the first quoted item of the data. A value that an
    interface lacks is null. "administratively down," is not "down,".
    """
    before = F.substring_index("body", DATA_MARK, 1)
    data = F.substring_index(F.substring("body", F.length(before) + len(DATA_MARK) + 1, F.length("body")), END_MARK, 1)
    switches = reports.select("report_id", before.alias("before"), data.alias("data")).select(
        "report_id",
        parse_wall_clock(F.nullif(F.regexp_extract("data", '"([^"]*)"', 1), F.lit("")), "yyyy-MM-dd HH:mm:ss").alias("date"),
        F.explode(
            _cut_before(
                F.concat(F.lit("ok: [switch-"), F.coalesce(_latest("before", r"ok: \[switch-(\d+)"), F.lit("")), F.lit("\n"), "data"),
                r"ok: \[switch-",
            )
        ).alias("switch"),
    )
    interfaces = switches.select(
        "report_id",
        "date",
        F.regexp_extract("switch", r"ok: \[switch-(\d+)", 1).try_cast("int").alias("switch_number"),
        F.explode(_cut_before("switch", INTERFACES)).alias("interface"),
    ).where(F.col("interface").rlike(rf'^[ \t\r",]*(?:{INTERFACES})') & ~F.col("interface").rlike(r"^[^\n]* is down,"))
    counted = interfaces.withColumn("lines", _cut_before("interface", "Received ")).select(
        "*", F.explode(F.slice(F.sequence(F.lit(0), F.size("lines") - 1), F.lit(2), F.size("lines"))).alias("at")
    )
    counted = counted.select(
        "*", F.get("lines", F.col("at")).alias("line"), F.array_join(F.slice("lines", F.lit(1), F.col("at")), "").alias("above")
    )
    number = lambda text, pattern: _latest(text, pattern).try_cast("bigint")
    return counted.select(
        F.col("report_id").cast("bigint"),
        "date",
        "switch_number",
        F.regexp_extract("interface", r'^[ \t\r",]*([^\s",]+)', 1).alias("interface_name"),
        _latest("above", r"Output queue: (\d+/\d+)").alias("output_queue"),
        number("above", r"(?<!\d)(\d+) packets input").alias("packets_input"),
        number("above", r"packets input[^\n]*?(\d+) bytes").alias("bytes"),
        number("above", r"packets input[^\n]*?(\d+)\s+no buffer").alias("buffer"),
        number("line", r"Received (\d+) broadcasts").alias("broadcast"),
        number("line", r"Received \d+ broadcasts \((\d+) (?:IP )?multicasts\)").alias("multicast"),
    )
