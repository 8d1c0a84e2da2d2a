"""Investor holdings against rows worked out by hand and exact fractions in Python."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from strata.plans import warehouse

DAY, LATER, TOO_LATE = dt.date(2023, 3, 1), dt.date(2023, 4, 1), dt.date(2025, 1, 1)
CALLS = "reason string, trade_date date, investor_id long, stock_id long, is_sell boolean, is_dollar boolean, amount decimal(24,6), spot decimal(18,2)"


def rounded(value: Fraction, places: int) -> Decimal:
    scaled = abs(value) * 10**places
    whole = int(scaled + Fraction(1, 2))
    return (-1 if value < 0 else 1) * Decimal(whole).scaleb(-places)


def test_holdings_worked_out_by_hand(spark):
    d = Decimal
    calls = [
        (None, DAY, 1, 7, False, True, d("100"), d("30")),  # 3.333333 shares for 100.00
        (None, DAY, 1, 7, False, True, d("100"), d("30")),  # the same call again counts again
        (None, LATER, 1, 7, True, False, d("2"), d("40")),  # 2 shares sold for 80.00
        (None, DAY, 1, 8, False, False, d("5"), d("10")),
        (None, LATER, 1, 8, True, False, d("5"), d("11")),  # nothing left, 5.00 earned
        (None, DAY, 2, 9, False, False, d("0.005"), d("1")),  # worth half a cent, rounded up; no last price
        (None, TOO_LATE, 2, 7, False, False, d("5"), d("10")),
        (None, DAY, 3, 7, False, False, d("5"), d("0")),
        ("broker", DAY, 3, 7, False, False, d("5"), d("10")),
    ]
    spots = [(7, DAY, d("30")), (7, LATER, d("50")), (7, TOO_LATE, d("1")), (8, DAY, d("10"))]
    got = warehouse.investor_holdings(
        spark.createDataFrame(calls, CALLS), spark.createDataFrame(spots, "stock_id long, spot_date date, price decimal(18,2)")
    )
    assert sorted(map(tuple, got.collect())) == [
        (1, 7, d("4.666666"), d("120.00"), d("50.00"), d("233.33"), d("113.33")),
        (1, 8, d("0.000000"), d("-5.00"), d("10.00"), d("0.00"), d("5.00")),
        (2, 9, d("0.005000"), d("0.01"), None, None, None),
    ]


def test_holdings_equal_exact_fractions(spark, sf0001):
    raw = warehouse.RawTables.read(spark, sf0001)
    held = {}
    for r in raw.classified().where("reason IS NULL AND spot > 0 AND trade_date <= '2024-01-01'").collect():
        amount, spot, sign = Fraction(r["amount"]), Fraction(r["spot"]), -1 if r["is_sell"] else 1
        shares, worth = (amount / spot, amount) if r["is_dollar"] else (amount, amount * spot)
        own = held.setdefault((r["investor_id"], r["stock_id"]), [Decimal(0), Decimal(0)])
        own[0] += sign * rounded(shares, 6)
        own[1] += sign * rounded(worth, 2)
    got = warehouse.investor_holdings_job(spark, sf0001).collect()
    assert {(r["investor_id"], r["stock_id"]): [r["shares"], r["net_paid"]] for r in got} == held
    for r in got:
        if r["last_price"] is not None:
            assert r["market_value"] == (r["shares"] * r["last_price"]).quantize(Decimal("0.01"), ROUND_HALF_UP)
            assert r["gain"] == r["market_value"] - r["net_paid"]
