"""Warehouse jobs over a few made-up raw tables, with every result worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from strata.plans import warehouse

TABLES = {
    "brokers": (
        "num long, name string, managerid long, bdate string",
        [(1, "Ann Lee", 1, "01/01/1980"), (2, " Bob Ray ", 1, "02/02/1990"), (3, "Cy Poe", None, None)],
    ),
    "stocks": (
        "num long, name string, type string",
        [(7, "Acme", "Blue Chip Stock"), (8, "Dust", "Penny Stock"), (9, "Fog", None)],
    ),
    "stock_spots": (
        "num long, time string, value decimal(18,2)",
        [(7, "02/01/2023", D(10)), (8, "02/01/2023", D(2)), (7, "03/01/2023", D(20)), (9, "02/01/2023", D(1)), (7, "soon", D(1))],
    ),
    "past_investors": (
        "num long, name string, email string, state string, cur string, phone string, annual_salary decimal(10,2)",
        [(5, "P", "p@x.com", "USA", "Dollar", "12-345-6", D(100)), (6, "Q", "q@x.com", " israeli", "Shekel", "+03-777", D(200))],
    ),
    "new_investors": (
        "Investor_Name string, Email string, State string, income decimal(18,2), Phone string",
        [("N", "n@y.com", "usa", D(50), "99-1"), ("M", "m@Y.com", "Peru", D(60), "7"), ("O", "none", "israeli", D(70), "055-5")],
    ),
    "new_customers": (
        "Investor_Name string, Email string, Phone string, State string, income decimal(18,2)",
        [
            ("A", "a@x.com", "0-5-5", "israeli ", D(10)),
            ("C", "c@x.com", "1", "Mars", D(30)),
            ("D", " ", "1", "Peru", D(5)),
            ("E", "q@x.com", "1", "Peru", D(0)),
            ("P2", " P@X.com ", "+1-2", "israeli", D(500)),
            ("N1", "n@y.com", "5", "Peru", D(1)),
            ("N2", "N@y.com", "6", "Peru", D(2)),
        ],
    ),
    "trade_calls": (
        "broker string, date string, stock string, value string, iid long, month int",
        [
            ("1", "02/01/2023", "7", "100$", 5, 1),  # bought for 100.00
            ("bob ray", "02/01/2023", "Dust", "-3", 6, 1),  # 3 shares at 2.00 sold
            ("2", "03/01/2023", "7", "2", 5, 1),  # 2 shares at 20.00 bought
            ("1", "02/01/2023", "9", "4", 5, 1),  # 4 shares at 1.00; the stock has no type
            ("1", "03/01/2023", "8", "2", 5, 1),  # no price on that day
            ("Zed", "02/01/2023", "7", "1", 5, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("brokerage"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()))


INVESTORS = [
    (5, "P", "p@x.com", "USA", D(100), False, "12-", "3456"),
    (6, "Q", "q@x.com", "Israel", D(200), False, "03-", "777"),
    (7, "M", "m@Y.com", "Peru", D(60), True, "", "7"),
    (8, "N", "n@y.com", "usa", D(50), True, "99-", "1"),
    (9, "O", "none", "Israel", D(70), True, "55-", "5"),
]


def test_investors_and_states(spark, base):
    assert rows(warehouse.investor_dimension_job(spark, base)) == INVESTORS
    assert rows(warehouse.state_dimension_job(spark, base)) == [
        (1, "Israel", "03-", "Shekel"),
        (2, "Peru", None, None),
        (3, "USA", "12-", "Dollar"),
    ]
    outcomes = {r["name"]: (r["state_code"], r["outcome"]) for r in warehouse.add_states_job(spark, base).collect()}
    assert outcomes == {"Israel": (3, "name"), "Peru": (4, "inserted"), "usa": (5, "name")}


def test_email_gate(spark, base):
    assert rows(warehouse.email_gate_job(spark, base)) == [("y.com", 2, False)]
    new = spark.read.parquet(f"{base}/new_investors.parquet")
    domains, passes = warehouse.email_gate(new.where("Email != 'none'"))
    assert passes and rows(domains) == [("y.com", 2, True)]


def test_customers(spark, base):
    assert rows(warehouse.normalize_customers_job(spark, base)) == [
        ("A", "a@x.com", "55", "1", D(10)),
        ("C", "c@x.com", "1", "Mars", D(30)),
        ("N1", "n@y.com", "5", "2", D(1)),
        ("N2", "N@y.com", "6", "2", D(2)),
        ("P2", " P@X.com ", "12", "1", D(500)),
    ]
    # An email sent twice and a customer without income change nothing.
    merged = (5, "P2", "p@x.com", "Israel", D(500), False, "12-", "1-2")
    assert rows(warehouse.merge_customers_job(spark, base)) == [merged, *INVESTORS[1:]]


def test_marts(spark, base):
    assert rows(warehouse.monthly_salary_job(spark, base)) == [(1, 1, 1, D("101")), (1, 2, 2, D("203.4"))]
    # Fees: 25 and 10 from the dollar investor, 3 x 0.98 from the other. Pay: 2 days and 4.4.
    assert rows(warehouse.monthly_profit_job(spark, base)) == [(1, D("37.94"), D("-166.46"))]
    assert rows(warehouse.manager_summary_job(spark, base)) == [
        ("Ann Lee", 2, D(150), D("37.5"), D(100), D(4), D(75), 2, D(75))
    ]
    card = {r["broker_id"]: tuple(r)[1:] for r in warehouse.broker_scorecard_job(spark, base).collect()}
    assert card == {
        1: ("Ann Lee", 1, 1, 104, 0, 52, 104, 2, None, 100, 2, 104, D("66.67"), 100, 12),
        2: ("Bob Ray", 1, 2, 40, 6, 23, 46, 2, 6, 40, 1, 23, 100, 100, 12),
        3: ("Cy Poe", None, 0, 0, 0, None, None, 0, None, None, None, None, None, None, None),
    }


def test_manager_views(spark, base):
    assert rows(warehouse.publish_manager_views_job(spark, base, namespace="mart_by_hand")) == [("Ann_Lee_view", 1, 2)]
    assert {r["broker_id"] for r in spark.table("mart_by_hand.Ann_Lee_view").collect()} == {1, 2}
    # The views share one table, so no view lists the files again.
    assert [t.name for t in spark.catalog.listTables("mart_by_hand") if t.name.startswith("scorecard")]


def test_rebuilt_warehouse(spark, base, tmp_path):
    raw = warehouse.RawTables.read(spark, base)
    balance = warehouse.rebuild_warehouse(raw, f"{tmp_path}/first")
    # The spot of the stock without a type refers to no loaded stock.
    assert rows(balance) == [
        ("brokers", 3, 3, 0, 0),
        ("investors", 5, 5, 0, 0),
        ("stock_spots", 5, 4, 1, 1),
        ("stocks", 3, 2, 1, 0),
        ("transactions", 6, 4, 2, 0),
    ]
    table = lambda name: spark.read.parquet(f"{tmp_path}/first/{name}")
    assert rows(table("monthly_profit")) == [(1, D("37.94"), D("-166.46"))]
    assert [r["reason"] for r in table("rejected_stock_spots").collect()] == ["bad_date"]
    day = dt.date(2023, 1, 2)
    assert (2, day, 8, 6, True, D(6)) in rows(table("transactions"))
    # Trades of a broker whose number is repeated refer to no loaded broker.
    raw.brokers = raw.brokers.unionAll(raw.brokers.where("num = 2"))
    again = {r["table_name"]: tuple(r)[1:] for r in warehouse.rebuild_warehouse(raw, f"{tmp_path}/second").collect()}
    assert again["brokers"] == (4, 2, 2, 0)
    assert again["transactions"][0] == again["transactions"][1] + again["transactions"][2] == 6
    assert again["transactions"][3] == 1  # the name is no longer unique, the number still resolves


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_balance_of_whole_tables(spark, data_root, folder):
    for row in warehouse.rebuild_warehouse_job(spark, f"{data_root}/{folder}").collect():
        assert row["rows_read"] == row["rows_loaded"] + row["rows_rejected"]
        assert 0 <= row["broken_references"] <= row["rows_loaded"]
