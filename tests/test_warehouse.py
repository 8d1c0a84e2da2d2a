"""Warehouse jobs against their reference SQL, and the laws the loads promise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import oracles, warehouse

from compare import assert_same, duck

JOBS = {
    "monthly_broker_salary": warehouse.monthly_salary_job,
    "load_trade_facts": warehouse.trade_facts_job,
    "rejected_calls": warehouse.rejected_calls_job,
    "build_stock_dimension": warehouse.stock_dimension_job,
    "load_broker_dimension": warehouse.broker_dimension_job,
    "load_stock_spots": warehouse.stock_spots_job,
    "key_violation_report": warehouse.key_violations_job,
    "foreign_key_violations": warehouse.foreign_keys_job,
    "call_value_shapes": warehouse.call_value_shapes_job,
    "customer_validation": warehouse.customer_validation_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    assert_same(df, duck(sf001), oracles.all_sql()[name])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accepted_plus_rejected_is_input(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    raw = warehouse.RawTables.read(spark, base)
    c = raw.classified()
    acc = warehouse.accepted_trades(c).count()
    rej = warehouse.rejected_calls(c).count()
    assert acc + rej == raw.calls.count()


def test_dimension_quarantine_law(spark, data_root):
    raw = warehouse.RawTables.read(spark, f"{data_root}/odd")
    dim, bad = warehouse.load_broker_dimension(raw.brokers)
    assert dim.count() + bad.count() == raw.brokers.count()
    sdim, _, _, sbad = warehouse.build_stock_dimension(raw.stocks)
    assert sdim.count() + sbad.count() == raw.stocks.count()
    good, qbad = warehouse.load_stock_spots(raw.spots, raw.stocks)
    assert good.count() + qbad.count() == raw.spots.count()
    assert good.groupBy("stock_id", "spot_date").count().where("count > 1").count() == 0


def test_dollar_sell_is_priced_by_spot(spark):
    # Made-up calls and dimensions for this test.
    calls = spark.createDataFrame(
        [("1", "02/01/2023", "7", "-100.00$", 5, 1), ("1", "02/01/2023", "7", "100.00$", 5, 1),
         ("1", "02/01/2023", "7", " 3 ", 5, 1), ("x", "02/01/2023", "7", "3", 5, 1),
         ("1", "02/01/2023", "0", "3", 5, 1), ("1", "02/01/2023", "7", "1.2.3$", 5, 1)],
        "broker string, date string, stock string, value string, iid long, month int",
    )
    brokers = spark.createDataFrame([(1, "Ann Lee", 1, "01/01/1980")], "num long, name string, managerid long, bdate string")
    stocks = spark.createDataFrame([(7, "Acme", "Penny Stock")], "num long, name string, type string")
    spots = spark.createDataFrame([(7, "02/01/2023", 2.5)], "num long, time string, value double").withColumn(
        "value", F.col("value").cast("decimal(18,2)"))
    past = spark.createDataFrame([(5, "p")], "num long, name string")
    c = warehouse.classify_calls(calls, brokers, stocks, spots, past).collect()
    got = [(r["reason"], None if r["transaction_value"] is None else float(r["transaction_value"])) for r in c]
    assert got == [(None, 250.0), (None, 100.0), (None, 7.5), ("broker", None), ("stock", None), ("value", None)]


def test_amounts_of_any_size_stop_no_load(spark):
    # Made-up calls: the smallest and largest amounts that the text can hold.
    values = ["0.0000001$", "99999999999999999$", "9" * 30, "0.00", "5$"]
    calls = spark.createDataFrame(
        [("1", "02/01/2023", "7", v, 5, 1) for v in values], "broker string, date string, stock string, value string, iid long, month int"
    )
    brokers = spark.createDataFrame([(1, "Ann Lee")], "num long, name string")
    stocks = spark.createDataFrame([(7, "Acme")], "num long, name string")
    spots = spark.createDataFrame([(7, "02/01/2023", 2)], "num long, time string, value int").withColumn("value", F.col("value").cast("decimal(18,2)"))
    past = spark.createDataFrame([(5,)], "num long")
    got = {r["value"]: (r["reason"], r["transaction_value"]) for r in warehouse.classify_calls(calls, brokers, stocks, spots, past).collect()}
    # A trade worth more than the fact table can hold is set aside.
    assert got == {values[0]: (None, 0), values[1]: ("value", None), values[2]: ("value", None), values[3]: ("value", None), values[4]: (None, 5)}
    shapes = {r["shape"]: r["n_rows"] for r in warehouse.call_value_shapes(calls, stocks).collect()}
    assert shapes == {"dollar_buy": 3, "share_buy": 1, "invalid": 1}
