"""Brokerage warehouse: a dirty call log and its side tables become a checked star schema
(broker, stock, spot, investor and state dimensions; trade and reject facts) and the
four marts built on it (broker scorecard, monthly salary, monthly firm profit, manager
summary).

Every builder is a DataFrame -> DataFrame function over the raw tables. Facts are bags:
identical calls stay identical trades. Dimension lookups are equi-joins that Spark
broadcasts when the dimension's measured size is under the broadcast threshold and
otherwise sort-merges; adaptive execution splits the hot broker's partitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import (
    area_code,
    clean_state,
    drop_first_char,
    email_domain,
    email_is_valid,
    is_digits,
    is_israeli,
    norm_key,
    parse_amount,
    phone_number,
    trim_ws,
    value_shape,
)
from strata.operators.relational import (
    dense_codes,
    fk_violations,
    first_failure,
    global_row_number,
    key_counts,
    key_violations,
)
from strata.session import run_dir
from strata.sources.tables import read_table

DAY_FIRST = "dd/MM/yyyy"
MONEY = "decimal(18,2)"
DEFAULT_AS_OF = date(2024, 1, 1)

# Pay and fee rules of the marts: a fixed amount per active day, and a share of traded
# value by stock type code (1 = Blue Chip, 2 = Penny).
DAY_RATE = 100
SALARY_SHARE = {1: "0.01", 2: "0.5"}
FEE_SHARE = {1: "0.25", 2: "0.5"}
# Currency factor on income, as (sell factor, buy factor); other currencies earn nothing.
CURRENCY_FACTOR = {"Dollar": ("1", "1"), "Euro": ("0.99", "1.01"), "Shekel": ("0.98", "1.02")}

CALL_CHECKS = ["broker", "stock", "value", "date", "investor", "spot"]


def parse_day_first(c):
    return F.try_to_date(F.col(c) if isinstance(c, str) else c, DAY_FIRST)


def _dec(c):
    return c.cast("decimal(20,0)")


def _round2(c):
    return F.round(c, 2).cast(MONEY)


def _share_of_value(value_col, type_col, shares: dict):
    """value x share of its stock type; types without a share give 0."""
    out = F.lit(0).cast("decimal(4,2)") * F.col(value_col)
    for code, share in shares.items():
        out = F.when(F.col(type_col) == code, F.col(value_col) * F.lit(share).cast("decimal(4,2)")).otherwise(out)
    return out


# --------------------------------------------------------------------------- dimensions


def load_broker_dimension(brokers: DataFrame):
    """Typed broker dimension and its quarantine (rows whose num is null or repeated)."""
    b = key_counts(brokers, ["num"], "__n")
    good = b.where(F.col("num").isNotNull() & (F.col("__n") == 1))
    bad = b.where(F.col("num").isNull() | (F.col("__n") > 1)).withColumn(
        "reason", F.when(F.col("num").isNull(), F.lit("null_key")).otherwise(F.lit("duplicate_key"))
    ).drop("__n")
    dim = good.select(
        F.col("num").cast("bigint").alias("broker_id"),
        trim_ws("name").alias("name"),
        F.col("managerid").cast("bigint").alias("manager_id"),
        parse_day_first("bdate").alias("birth_date"),
    )
    return dim, bad


def build_stock_dimension(stocks: DataFrame):
    """Coded stock dimension, its name and type dictionaries, and the quarantine.

    Rows with a null type, or a null or repeated num, are quarantined. Type texts are
    numbered 1..n in ascending order, so 'Blue Chip Stock' is 1 and 'Penny Stock' is 2.
    """
    s = key_counts(stocks, ["num"], "__n")
    ok = F.col("num").isNotNull() & (F.col("__n") == 1) & F.col("type").isNotNull()
    kept = s.where(ok)
    bad = s.where(~ok).withColumn(
        "reason",
        F.when(F.col("num").isNull(), F.lit("null_key"))
        .when(F.col("__n") > 1, F.lit("duplicate_key"))
        .otherwise(F.lit("null_type")),
    ).drop("__n")
    types = dense_codes(kept, "type", "type_code").select(
        F.col("type_code"), F.col("type").alias("type_name")
    )
    dim = kept.join(F.broadcast(types), kept["type"] == types["type_name"]).select(
        F.col("num").cast("bigint").alias("stock_id"),
        trim_ws("name").alias("name"),
        F.col("type_code").cast("int"),
        F.col("type_name"),
    )
    names = dim.select("stock_id", "name")
    return dim, names, types, bad


def load_stock_spots(spots: DataFrame, stocks: DataFrame, as_of: date = DEFAULT_AS_OF):
    """Typed spot table keyed by (stock_id, spot_date), and quarantined rows with reasons.

    Checks in order: bad_date, future, unknown_stock, then duplicate_key among the rows
    that passed the earlier checks (every copy of a repeated key is quarantined).
    """
    known = stocks.select(F.col("num").alias("__known")).where(F.col("__known").isNotNull()).distinct()
    s = spots.withColumn("__d", parse_day_first("time")).join(
        known, F.col("num") == F.col("__known"), "left"
    )
    early = first_failure(
        [
            ("bad_date", F.col("__d").isNotNull()),
            ("future", F.col("__d") <= F.lit(as_of)),
            ("unknown_stock", F.col("__known").isNotNull()),
        ]
    )
    s = s.withColumn("reason", early)
    passed = s.where(F.col("reason").isNull())
    dup = (
        passed.groupBy("num", "__d")
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select(F.col("num").alias("__dn"), F.col("__d").alias("__dd"), F.lit(True).alias("__dup"))
    )
    s = s.join(dup, (F.col("num") == F.col("__dn")) & (F.col("__d") == F.col("__dd")), "left").withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(F.col("__dup"), F.lit("duplicate_key")))
    )
    good = s.where(F.col("reason").isNull()).select(
        F.col("num").cast("bigint").alias("stock_id"),
        F.col("__d").alias("spot_date"),
        F.col("value").cast(MONEY).alias("price"),
    )
    bad = s.where(F.col("reason").isNotNull()).select(*spots.columns, "reason")
    return good, bad


def build_investor_dimension(past: DataFrame, new: DataFrame) -> DataFrame:
    """One investor row per past and per new row.

    New rows are numbered after the greatest past num, in order of (name, email, state,
    phone). The Israeli fix (state 'israeli' in any case -> 'Israel', phone loses its
    first character) and the phone split are decided on the original row.
    """
    past_rows = past.select(
        F.col("num").cast("bigint").alias("investor_id"),
        F.col("name"),
        F.col("email"),
        F.col("state").alias("__state"),
        F.col("phone").alias("__phone"),
        F.col("annual_salary").cast(MONEY).alias("salary"),
        F.lit(False).alias("is_new"),
    )
    base = past.agg(F.max("num")).first()[0] or 0
    ranked = global_row_number(
        new.select(
            F.col("Investor_Name").alias("name"),
            F.col("Email").alias("email"),
            F.col("State").alias("__state"),
            F.col("Phone").alias("__phone"),
            F.col("income").cast(MONEY).alias("salary"),
        ),
        ["name", "email", "__state", "__phone"],
        name="__rank",
    )
    new_rows = ranked.select(
        (F.lit(int(base)) + F.col("__rank")).cast("bigint").alias("investor_id"),
        "name",
        "email",
        "__state",
        "__phone",
        "salary",
        F.lit(True).alias("is_new"),
    )
    rows = past_rows.unionByName(new_rows)
    israeli = is_israeli("__state")
    phone = F.when(israeli, drop_first_char("__phone")).otherwise(F.col("__phone"))
    return rows.select(
        "investor_id",
        "name",
        "email",
        clean_state("__state").alias("state"),
        "salary",
        "is_new",
        area_code(phone).alias("area_code"),
        phone_number(phone).alias("phone_n"),
    )


def build_state_dimension(past: DataFrame, new: DataFrame | None) -> DataFrame:
    """One row per state over both investor tables (states equal ignoring case).

    state_code numbers states by lower-cased name; name is the most frequent spelling
    (ties to the smallest text); area_code is the greatest non-empty area code of the
    state's past investors; currency the greatest non-null currency among them.
    """
    past_s = past.select(
        clean_state("state").alias("spelling"),
        F.when(is_israeli("state"), drop_first_char("phone")).otherwise(F.col("phone")).alias("__phone"),
        F.col("cur"),
    )
    spell = past_s.select("spelling")
    if new is not None:
        spell = spell.unionByName(new.select(clean_state("State").alias("spelling")))
    spell = spell.where(F.col("spelling").isNotNull())
    names = (
        spell.groupBy(F.lower("spelling").alias("state_key"), "spelling")
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy("state_key")
        .agg(F.min(F.struct((-F.col("__n")).alias("n"), F.col("spelling").alias("s")))["s"].alias("name"))
    )
    ac = area_code("__phone")
    extras = past_s.groupBy(F.lower("spelling").alias("state_key")).agg(
        F.max(F.when(ac != "", ac)).alias("area_code"), F.max("cur").alias("currency")
    )
    # One row per state: the ordering window sees only the state list.
    return (
        names.join(extras, "state_key", "left")
        .withColumn("state_code", F.row_number().over(Window.orderBy("state_key")).cast("int"))
        .select("state_code", "name", "area_code", "currency", "state_key")
    )


def investors_with_state_code(investors: DataFrame, states: DataFrame) -> DataFrame:
    """Write-back of the state code onto the investor dimension (unmatched stay null)."""
    return investors.join(
        F.broadcast(states.select("state_key", "state_code")), F.lower("state") == F.col("state_key"), "left"
    ).drop("state_key")


# --------------------------------------------------------------------------- facts


def _name_lookup(dim: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """(lookup key, id) for both ids and unique names.

    A call's broker or stock text is digits (an id) or a name. Both kinds share one key
    column, prefixed 'i:' or 'n:', so each call needs a single join per dimension. Only
    names that occur once (ignoring case and surrounding spaces) are keys.
    """
    ids = dim.where(F.col(id_col).isNotNull()).select(
        F.concat(F.lit("i:"), F.col(id_col).cast("string")).alias("k"), F.col(id_col).cast("bigint").alias("v")
    ).distinct()
    names = (
        dim.where(F.col(name_col).isNotNull())
        .groupBy(norm_key(name_col).alias("nk"))
        .agg(F.count(F.lit(1)).alias("__n"), F.min(F.col(id_col)).cast("bigint").alias("v"))
        .where(F.col("__n") == 1)
        .select(F.concat(F.lit("n:"), F.col("nk")).alias("k"), "v")
    )
    return ids.unionByName(names)


def _lookup_key(c):
    t = trim_ws(c)
    return F.when(is_digits(t), F.concat(F.lit("i:"), t.try_cast("bigint").cast("string"))).otherwise(
        F.concat(F.lit("n:"), F.lower(t))
    )


def classify_calls(calls: DataFrame, brokers: DataFrame, stocks: DataFrame, spots: DataFrame, past: DataFrame) -> DataFrame:
    """Every raw call with its resolved ids, parsed value, reason (null when accepted)
    and priced transaction_value. Accepted plus rejected rows are the input rows."""
    b_lk = _name_lookup(brokers, "num", "name").select(F.col("k").alias("__bk"), F.col("v").alias("__bid"))
    s_lk = _name_lookup(stocks, "num", "name").select(F.col("k").alias("__sk"), F.col("v").alias("__sid"))
    inv = past.select(F.col("num").cast("bigint").alias("__inv")).where(F.col("__inv").isNotNull()).distinct()
    sp = (
        spots.select(F.col("num").cast("bigint").alias("__spn"), parse_day_first("time").alias("__spd"), "value")
        .where(F.col("__spd").isNotNull())
        .groupBy("__spn", "__spd")
        .agg(F.count(F.lit(1)).alias("__spc"), F.max("value").alias("__spot"))
        .where(F.col("__spc") == 1)
    )
    is_sell, is_dollar, amount = parse_amount("value")
    c = calls.withColumns(
        {
            "__bkey": _lookup_key("broker"),
            "__skey": F.when(trim_ws("stock") != "0", _lookup_key("stock")),
            "__sell": is_sell,
            "__dollar": is_dollar,
            "__amt": amount,
            "__date": parse_day_first("date"),
        }
    )
    c = (
        c.join(b_lk, F.col("__bkey") == F.col("__bk"), "left")
        .join(s_lk, F.col("__skey") == F.col("__sk"), "left")
        .join(inv, F.col("iid") == F.col("__inv"), "left")
        .join(sp, (F.col("__sid") == F.col("__spn")) & (F.col("__date") == F.col("__spd")), "left")
    )
    reason = first_failure(
        [
            ("broker", F.col("__bid").isNotNull()),
            ("stock", F.col("__sid").isNotNull()),
            ("value", F.col("__amt").isNotNull()),
            ("date", F.col("__date").isNotNull()),
            ("investor", F.col("__inv").isNotNull()),
            ("spot", F.col("__spot").isNotNull()),
        ]
    )
    priced = F.when(F.col("__dollar") & ~F.col("__sell"), F.col("__amt")).otherwise(F.col("__amt") * F.col("__spot"))
    # A trade worth more than the fact table can hold is set aside, and stops no load.
    worth = F.round(priced, 2).try_cast(MONEY)
    reason = F.coalesce(reason, F.when(worth.isNull(), F.lit("value")))
    return c.select(
        "broker",
        "date",
        "stock",
        "value",
        "iid",
        reason.alias("reason"),
        F.col("__bid").alias("broker_id"),
        F.col("__date").alias("trade_date"),
        F.col("__sid").alias("stock_id"),
        F.col("__inv").alias("investor_id"),
        F.col("__sell").alias("is_sell"),
        F.when(reason.isNull(), worth).alias("transaction_value"),
        F.col("__dollar").alias("is_dollar"),
        F.col("__amt").alias("amount"),
        F.col("__spot").alias("spot"),
    )


def accepted_trades(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "broker_id",
        F.col("trade_date").alias("date"),
        "stock_id",
        "investor_id",
        "is_sell",
        "transaction_value",
    )


def investor_holdings(classified: DataFrame, spots: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """What every investor holds of each stock traded up to ``as_of``, and the gain so far.

    An order in dollars is worth its amount and moves amount / price shares; an order in shares
    moves its amount and is worth amount x price. Shares keep 6 decimals and worth 2, rounded
    trade by trade. Holdings are valued at the stock's last price in ``spots`` (stock_id,
    spot_date, price) up to ``as_of``; without one, value and gain are null. A pair whose
    shares come to nothing keeps its row.
    """
    # Types in which products and quotients stay exact until they are rounded.
    amount, price = F.col("amount").cast("decimal(24,6)"), F.col("spot").cast("decimal(13,2)")
    trades = classified.where(F.col("reason").isNull() & (F.col("trade_date") <= F.lit(as_of)) & (F.col("spot") > 0))
    sign = F.when(F.col("is_sell"), -1).otherwise(1)
    moved = trades.select(
        "investor_id",
        "stock_id",
        (sign * F.round(F.when(F.col("is_dollar"), amount / price).otherwise(amount), 6).cast("decimal(24,6)")).alias("shares"),
        (sign * F.round(F.when(F.col("is_dollar"), amount).otherwise(amount * price), 2).cast("decimal(26,2)")).alias("worth"),
    )
    held = moved.groupBy("investor_id", "stock_id").agg(F.sum("shares").alias("shares"), F.sum("worth").alias("net_paid"))
    last = spots.where(F.col("spot_date") <= F.lit(as_of)).groupBy("stock_id").agg(F.max_by("price", "spot_date").alias("last_price"))
    value = F.round(F.col("shares").cast("decimal(24,6)") * F.col("last_price").cast("decimal(13,2)"), 2).cast("decimal(37,2)")
    valued = held.join(last, "stock_id", "left").withColumn("market_value", value)
    wide = lambda c: F.col(c).cast("decimal(38,2)").alias(c)
    return valued.withColumn("gain", F.col("market_value") - F.col("net_paid")).select(
        "investor_id", "stock_id", F.col("shares").cast("decimal(38,6)").alias("shares"), wide("net_paid"),
        F.col("last_price").cast(MONEY).alias("last_price"), wide("market_value"), wide("gain"),
    )


def investor_holdings_job(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    raw = RawTables.read(spark, base)
    spots, _ = load_stock_spots(raw.spots, raw.stocks, as_of)
    return investor_holdings(raw.classified(), spots, as_of)


def rejected_calls(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "broker", "date", "stock", "value", F.col("iid").cast("bigint").alias("iid"), "reason", "broker_id"
    )


# --------------------------------------------------------------------------- marts


def monthly_salary(trades: DataFrame, stock_dim: DataFrame) -> DataFrame:
    """Pay per (month, broker): 100 per active day plus a share of value by stock type.

    Month is the calendar month number; years are not told apart. Sells count like buys.
    """
    t = trades.join(stock_dim.select("stock_id", "type_code"), "stock_id")
    return (
        t.groupBy(F.month("date").alias("month"), "broker_id")
        .agg(
            F.count_distinct("date").alias("active_days"),
            F.sum(_share_of_value("transaction_value", "type_code", SALARY_SHARE)).alias("__share"),
        )
        .select(
            F.col("month").cast("int"),
            "broker_id",
            F.col("active_days").cast("bigint"),
            (F.col("active_days") * DAY_RATE + F.col("__share")).cast("decimal(22,4)").alias("salary"),
        )
    )


def broker_scorecard(broker_dim: DataFrame, trades: DataFrame, rejects: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Thirteen measures per broker (also brokers without trades); see the module docs."""
    v = F.col("transaction_value")
    per = trades.groupBy("broker_id").agg(
        F.count_distinct("investor_id").alias("inv"),
        F.sum(F.when(~F.col("is_sell"), v).otherwise(0)).alias("buy"),
        F.sum(F.when(F.col("is_sell"), v).otherwise(0)).alias("sell"),
        F.avg(v).alias("avg"),
        F.sum(v).alias("tot"),
        F.count(F.lit(1)).alias("cnt"),
        F.max(F.when(F.col("is_sell"), v)).alias("max_sell"),
        F.max(F.when(~F.col("is_sell"), v)).alias("max_buy"),
        F.count_distinct("date").alias("days"),
        F.min("date").alias("first"),
    )
    fails = rejects.where(F.col("broker_id").isNotNull()).groupBy("broker_id").agg(F.count(F.lit(1)).alias("fails"))
    d = broker_dim.join(per, "broker_id", "left").join(fails, "broker_id", "left")
    cnt = F.coalesce(F.col("cnt"), F.lit(0))
    as_of_l = F.lit(as_of)
    return d.select(
        "broker_id",
        F.col("name").alias("broker_name"),
        "manager_id",
        _round2(F.coalesce(F.col("inv"), F.lit(0))).alias("total_investors"),
        _round2(F.coalesce(F.col("buy"), F.lit(0))).alias("total_buy_value"),
        _round2(F.coalesce(F.col("sell"), F.lit(0))).alias("total_sell_value"),
        _round2(F.col("avg")).alias("average_transaction_value"),
        _round2(F.col("tot")).alias("total_value"),
        _round2(cnt).alias("num_transactions"),
        _round2(F.col("max_sell")).alias("largest_sell"),
        _round2(F.col("max_buy")).alias("largest_buy"),
        _round2(F.try_divide(_dec(F.col("cnt")), _dec(F.col("days")))).alias("avg_daily_transactions"),
        _round2(F.try_divide(F.round(F.col("tot"), 0), _dec(F.col("days")))).alias("avg_daily_value"),
        _round2(
            F.try_divide(_dec(cnt) * 100, _dec(cnt + F.coalesce(F.col("fails"), F.lit(0))))
        ).alias("success_rate"),
        _round2(F.when(cnt > 0, F.lit(100))).alias("retention_rate"),
        (
            (F.year(as_of_l) - F.year("first")) * 12 + (F.month(as_of_l) - F.month("first"))
        ).cast("int").alias("tenure_months"),
    )


def monthly_profit(trades: DataFrame, stock_dim: DataFrame, investors: DataFrame, states: DataFrame) -> DataFrame:
    """Firm income and profit per month number.

    income: value x fee (by stock type) x currency factor of the investor's state.
    salary: 100 per firm-wide trading day of the month plus the type shares of value.
    """
    typed = trades.join(stock_dim.select("stock_id", "type_code"), "stock_id")
    cur = investors.select("investor_id", F.lower("state").alias("state_key")).join(
        F.broadcast(states.select("state_key", "currency")), "state_key"
    )
    inc = typed.join(cur, "investor_id")
    factor = F.lit(0).cast("decimal(4,2)")
    for name, (sell_f, buy_f) in CURRENCY_FACTOR.items():
        factor = F.when(
            F.col("currency") == name,
            F.when(F.col("is_sell"), F.lit(sell_f).cast("decimal(4,2)")).otherwise(F.lit(buy_f).cast("decimal(4,2)")),
        ).otherwise(factor)
    income = inc.groupBy(F.month("date").alias("month")).agg(
        F.sum(_share_of_value("transaction_value", "type_code", FEE_SHARE) * factor).alias("total_income")
    )
    salary = typed.groupBy(F.month("date").alias("month")).agg(
        (F.count_distinct("date") * DAY_RATE + F.sum(_share_of_value("transaction_value", "type_code", SALARY_SHARE))).alias(
            "salary"
        )
    )
    return income.join(salary, "month").select(
        F.col("month").cast("int"),
        F.col("total_income").cast("decimal(24,6)"),
        (F.col("total_income") - F.col("salary")).cast("decimal(24,6)").alias("profit"),
    )


def manager_summary(broker_dim: DataFrame, trades: DataFrame, investors: DataFrame) -> DataFrame:
    """Per manager name: traded brokers, sales totals and extremes, per-broker value and
    distinct investors. Brokers whose manager is unknown drop out."""
    b = broker_dim.alias("b")
    m = broker_dim.select(F.col("broker_id").alias("m_id"), F.col("name").alias("m_name"))
    bm = b.join(m, F.col("b.manager_id") == F.col("m_id")).select(
        F.col("b.broker_id").alias("broker_id"),
        F.when(F.col("b.manager_id") == F.col("b.broker_id"), F.col("b.name")).otherwise(F.col("m_name")).alias("manager_name"),
    )
    inv = investors.select("investor_id").distinct()
    t = trades.join(inv, "investor_id").join(bm, "broker_id")
    v = F.col("transaction_value")
    g = t.groupBy("manager_name").agg(
        F.count_distinct("broker_id").alias("total_brokers"),
        F.sum(v).alias("tot"),
        F.avg(v).alias("avg"),
        F.max(v).alias("hi"),
        F.min(v).alias("lo"),
        F.count_distinct("investor_id").alias("total_new_investors"),
    )
    per_broker = _round2(F.try_divide(F.col("tot"), F.col("total_brokers").cast("decimal(20,0)")))
    return g.select(
        "manager_name",
        F.col("total_brokers").cast("bigint"),
        _round2(F.col("tot")).alias("total_sales"),
        _round2(F.col("avg")).alias("average_sale"),
        _round2(F.col("hi")).alias("highest_sale"),
        _round2(F.col("lo")).alias("lowest_sale"),
        per_broker.alias("avg_transaction_value_per_broker"),
        F.col("total_new_investors").cast("bigint"),
        per_broker.alias("transaction_per_broker"),
    )


def manager_views(broker_dim: DataFrame) -> DataFrame:
    """One row per manager (a broker managing itself) with its view name and team size."""
    team = broker_dim.where(F.col("manager_id").isNotNull()).groupBy(F.col("manager_id").alias("m")).agg(
        F.count(F.lit(1)).alias("n_brokers")
    )
    mgr = broker_dim.where(F.col("manager_id") == F.col("broker_id"))
    return mgr.join(team, F.col("broker_id") == F.col("m"), "left").select(
        F.concat(F.regexp_replace("name", " ", "_"), F.lit("_view")).alias("view_name"),
        F.col("broker_id").alias("manager_id"),
        F.coalesce(F.col("n_brokers"), F.lit(0)).cast("bigint").alias("n_brokers"),
    )


# --------------------------------------------------------------------------- checks and batches


def key_violation_report(brokers, stocks, spots, past) -> DataFrame:
    return (
        key_violations(brokers, ["num"], "brokers")
        .unionByName(key_violations(stocks, ["num"], "stocks"))
        .unionByName(key_violations(past, ["num"], "past_investors"))
        .unionByName(key_violations(spots, ["num", "time"], "stock_spots"))
    )


def foreign_key_violations(brokers, stocks, spots, past, calls) -> DataFrame:
    return (
        fk_violations(brokers, "managerid", brokers, "num", "manager")
        .unionByName(fk_violations(spots, "num", stocks, "num", "spot_stock"))
        .unionByName(fk_violations(calls, "iid", past, "num", "call_investor"))
        .select("check_name", F.col("child_value").cast("bigint"), F.col("n_rows").cast("bigint"))
    )


def call_value_shapes(calls: DataFrame, stocks: DataFrame) -> DataFrame:
    """Call counts per value shape, with how many carry a free-text stock."""
    names = stocks.where(F.col("name").isNotNull()).select(norm_key("name").alias("__nk")).distinct()
    st = trim_ws("stock")
    c = calls.select(value_shape("value").alias("shape"), st.alias("__st"), F.lower(st).alias("__stk")).join(
        names, F.col("__stk") == F.col("__nk"), "left"
    )
    free = F.col("__st").isNotNull() & (F.col("__st") != "") & ~is_digits("__st") & F.col("__nk").isNull()
    return c.groupBy("shape").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(free).alias("n_free_text_stock")
    ).select("shape", F.col("n_rows").cast("bigint"), F.col("n_free_text_stock").cast("bigint"))


def _non_empty_rtrim(c):
    return F.coalesce(F.length(F.rtrim(F.col(c))) > 0, F.lit(False))


def customer_verdict(customers: DataFrame) -> DataFrame:
    """'TRUE' when name, email, phone and state are non-empty after removing trailing
    spaces and income is positive; otherwise 'error' (nulls included)."""
    ok = (
        _non_empty_rtrim("Investor_Name")
        & _non_empty_rtrim("Email")
        & _non_empty_rtrim("Phone")
        & _non_empty_rtrim("State")
        & F.coalesce(F.col("income") > 0, F.lit(False))
    )
    return customers.select(
        "Investor_Name", "Email", "Phone", "State", "income", F.when(ok, "TRUE").otherwise("error").alias("verdict")
    )


def normalize_customers(customers: DataFrame, states: DataFrame) -> DataFrame:
    """Valid customers with the Israeli fix, hyphen-free phones and known states coded."""
    v = customer_verdict(customers).where(F.col("verdict") == "TRUE")
    isr = F.lower(F.rtrim("State")) == "israeli"
    state = F.when(isr, F.lit("Israel")).otherwise(F.col("State"))
    phone = F.when(isr, drop_first_char("Phone")).otherwise(F.col("Phone"))
    v = v.select(
        F.col("Investor_Name").alias("name"),
        F.col("Email").alias("email"),
        F.regexp_replace(phone, "-", "").alias("phone"),
        state.alias("__state"),
        F.col("income").cast(MONEY).alias("income"),
    )
    codes = states.select(F.lower(F.rtrim("name")).alias("__k"), F.col("state_code").cast("string").alias("__code"))
    return v.join(F.broadcast(codes), F.lower(F.rtrim("__state")) == F.col("__k"), "left").select(
        "name", "email", "phone", F.coalesce("__code", "__state").alias("state"), "income"
    )


def merge_customers(investors: DataFrame, customers: DataFrame):
    """Update investors from a customer batch matched by email.

    Returns (merged investors, invalid customers with the failing field, emails sent
    twice). Unmatched customers are not inserted, and the result is idempotent.
    """
    def blank(c):
        return F.coalesce(F.length(trim_ws(c)) == 0, F.lit(True))

    failing = first_failure(
        [
            ("Investor_Name", ~blank("Investor_Name")),
            ("Email", ~blank("Email")),
            ("Phone", ~blank("Phone")),
            ("State", ~blank("State")),
            ("income", F.col("income") > 0),
        ]
    )
    c = customers.withColumn("failing_field", failing)
    invalid = c.where(F.col("failing_field").isNotNull())
    valid = c.where(F.col("failing_field").isNull()).withColumn("__ek", norm_key("Email"))
    counts = valid.groupBy("__ek").agg(F.count(F.lit(1)).alias("__n"))
    valid = valid.join(counts, "__ek")
    twice = valid.where(F.col("__n") > 1).drop("__n", "failing_field")
    isr = is_israeli("State")
    src = valid.where(F.col("__n") == 1).select(
        "__ek",
        F.col("Investor_Name").alias("__name"),
        F.when(isr, F.lit("Israel")).otherwise(F.col("State")).alias("__state"),
        F.when(isr, drop_first_char("Phone")).otherwise(F.col("Phone")).alias("__phone"),
        F.col("income").cast(MONEY).alias("__income"),
    )
    j = investors.join(src, norm_key("email") == F.col("__ek"), "left")
    hit = F.col("__ek").isNotNull()
    merged = j.select(
        "investor_id",
        F.when(hit, F.col("__name")).otherwise(F.col("name")).alias("name"),
        "email",
        F.when(hit, F.col("__state")).otherwise(F.col("state")).alias("state"),
        F.when(hit, F.col("__income")).otherwise(F.col("salary")).alias("salary"),
        "is_new",
        "area_code",
        F.when(hit, F.col("__phone")).otherwise(F.col("phone_n")).alias("phone_n"),
    )
    return merged, invalid.drop("__ek"), twice.drop("__ek")


def email_gate(new: DataFrame):
    """Domain registration for a batch of emails, and whether the batch passes."""
    e = new.select(F.col("Email").alias("email"), email_is_valid("Email").alias("valid"))
    passes = bool(e.agg(F.coalesce(F.bool_and("valid"), F.lit(True))).first()[0])
    doms = e.where("valid").groupBy(email_domain("email").alias("domain")).agg(F.count(F.lit(1)).alias("n_emails"))
    return doms.select("domain", F.col("n_emails").cast("bigint"), F.lit(passes).alias("registered")), passes


def guarded_state_requests(target: DataFrame, new: DataFrame) -> DataFrame:
    """Requested states from a batch, each with the outcome of the guarded insert."""
    r = new.select(clean_state("State").alias("sp"), F.col("Phone"))
    ac = area_code("Phone")
    req = r.where(F.col("sp").isNotNull()).groupBy(F.lower("sp").alias("k")).agg(
        F.min("sp").alias("name"), F.min(F.when(ac != "", ac)).alias("__ac")
    )
    top = target.agg(F.max("state_code")).first()[0] or 0
    req = req.withColumn(
        "state_code", (F.lit(int(top)) + F.row_number().over(Window.orderBy("k"))).cast("int")
    ).withColumn("area_code", F.concat(F.col("__ac"), F.lit("-")))
    codes = target.select(F.col("state_code").alias("__tc"))
    names = target.select(F.lower("name").alias("__tn"))
    acs = target.where(F.col("area_code").isNotNull()).select(F.col("area_code").alias("__ta")).distinct()
    j = (
        req.join(codes, F.col("state_code") == F.col("__tc"), "left")
        .join(names, F.col("k") == F.col("__tn"), "left")
        .join(acs, F.col("area_code") == F.col("__ta"), "left")
    )
    pre = (
        F.when(F.col("__tc").isNotNull(), F.lit("code"))
        .when(F.col("__tn").isNotNull(), F.lit("name"))
        .when(F.col("__ta").isNotNull(), F.lit("area_code"))
    )
    j = j.withColumn("__pre", pre)
    # Among requests that pass the target checks, the earliest-ranked holder of an area
    # code is inserted and later ones clash with it. Requests are one per state, so this
    # window is over the small request list.
    first = F.row_number().over(Window.partitionBy("area_code", F.col("__pre").isNull()).orderBy("state_code"))
    outcome = F.when(F.col("__pre").isNotNull(), F.col("__pre")).when(
        F.col("area_code").isNotNull() & (first > 1), F.lit("area_code")
    ).otherwise(F.lit("inserted"))
    return j.select("name", "state_code", "area_code", outcome.alias("outcome"))


# --------------------------------------------------------------------------- jobs over a table folder


@dataclass
class RawTables:
    calls: DataFrame
    brokers: DataFrame
    stocks: DataFrame
    spots: DataFrame
    past: DataFrame
    new: DataFrame
    customers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base: str) -> "RawTables":
        names = ["trade_calls", "brokers", "stocks", "stock_spots", "past_investors", "new_investors", "new_customers"]
        return cls(*[read_table(spark, base, n) for n in names])

    def classified(self) -> DataFrame:
        return classify_calls(self.calls, self.brokers, self.stocks, self.spots, self.past)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def broker_dimension_job(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables.read(spark, base)
    out = run_dir(spark, "broker_dimension")
    dim, bad = load_broker_dimension(raw.brokers)
    _write(bad, f"{out}/quarantine")
    return _write(dim, f"{out}/brokers")


def stock_dimension_job(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables.read(spark, base)
    out = run_dir(spark, "stock_dimension")
    dim, names, types, bad = build_stock_dimension(raw.stocks)
    dim = _write(dim, f"{out}/stocks")
    _write(dim.select("stock_id", "name"), f"{out}/stock_names")
    _write(dim.select("type_code", "type_name").distinct(), f"{out}/stock_types")
    _write(bad, f"{out}/quarantine")
    return dim


def stock_spots_job(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    raw = RawTables.read(spark, base)
    out = run_dir(spark, "stock_spots")
    good, bad = load_stock_spots(raw.spots, raw.stocks, as_of)
    _write(bad, f"{out}/quarantine")
    return _write(good, f"{out}/spots")


def trade_facts_job(spark: SparkSession, base: str) -> DataFrame:
    """Write accepted trades and rejected calls from one classification pass, then check
    that together they hold every input row."""
    raw = RawTables.read(spark, base)
    out = run_dir(spark, "trade_facts")
    classified = raw.classified()
    # One pass over the calls; both outputs are read from it.
    staged = _write(classified, f"{out}/classified")
    trades = _write(accepted_trades(staged), f"{out}/transactions")
    rejects = _write(rejected_calls(staged), f"{out}/failed_transactions")
    n_in = raw.calls.count()
    n_out = trades.count() + rejects.count()
    if n_in != n_out:
        raise AssertionError(f"accepted + rejected = {n_out} rows, input has {n_in}")
    return trades


def rejected_calls_job(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables.read(spark, base)
    out = run_dir(spark, "rejected_calls")
    return _write(rejected_calls(raw.classified()), f"{out}/failed_transactions")


def monthly_salary_job(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables.read(spark, base)
    dim = build_stock_dimension(raw.stocks)[0]
    return monthly_salary(accepted_trades(raw.classified()), dim)


def broker_scorecard_job(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    raw = RawTables.read(spark, base)
    out = run_dir(spark, "broker_scorecard")
    staged = _write(raw.classified(), f"{out}/classified")
    bdim = load_broker_dimension(raw.brokers)[0]
    return broker_scorecard(bdim, accepted_trades(staged), rejected_calls(staged), as_of)


def _states_and_investors(raw: RawTables, out: str):
    inv = _write(build_investor_dimension(raw.past, raw.new), f"{out}/investors")
    states = build_state_dimension(raw.past, raw.new)
    return inv, states


def monthly_profit_job(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables.read(spark, base)
    out = run_dir(spark, "monthly_profit")
    inv, states = _states_and_investors(raw, out)
    dim = build_stock_dimension(raw.stocks)[0]
    return monthly_profit(accepted_trades(raw.classified()), dim, inv, states)


def manager_summary_job(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables.read(spark, base)
    out = run_dir(spark, "manager_summary")
    inv = _write(build_investor_dimension(raw.past, raw.new), f"{out}/investors")
    bdim = load_broker_dimension(raw.brokers)[0]
    return manager_summary(bdim, accepted_trades(raw.classified()), inv)


def publish_manager_views_job(spark: SparkSession, base: str, namespace: str = "mart") -> DataFrame:
    """Write the scorecard partitioned by manager and register one view per manager.

    Each view reads only its manager's partition. View names that clash after spaces
    become underscores are reported in a clash table and raise a warning; the clashing
    managers keep distinct views, suffixed with their manager id.
    """
    raw = RawTables.read(spark, base)
    out = run_dir(spark, "manager_views")
    staged = _write(raw.classified(), f"{out}/classified")
    bdim = load_broker_dimension(raw.brokers)[0]
    card = broker_scorecard(bdim, accepted_trades(staged), rejected_calls(staged))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{out}/{namespace}.db'")
    # The views read one registered table, so its files are listed once and not for every view.
    table = f"{namespace}.scorecard_{out.rsplit('-', 1)[-1]}"
    card.repartition("manager_id").write.partitionBy("manager_id").option("path", f"{out}/scorecard").format("parquet").saveAsTable(table)
    views = _write(manager_views(bdim), f"{out}/views")
    clashes = views.groupBy("view_name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    _write(views.join(clashes.select("view_name"), "view_name"), f"{out}/view_name_clashes")
    clash_names = {r["view_name"] for r in clashes.collect()}
    columns = ", ".join(f"`{c}`" for c in card.columns)
    # The manager list is a dimension, one row per manager, and registering a view is a
    # catalogue action on the driver.
    for r in views.select("view_name", "manager_id").collect():
        name = r["view_name"] if r["view_name"] not in clash_names else f"{r['view_name']}_{r['manager_id']}"
        safe = name.replace("`", "``")
        spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.`{safe}` AS "
            f"SELECT {columns} FROM {table} WHERE manager_id = {int(r['manager_id'])}"
        )
    if clash_names:
        import warnings

        warnings.warn(f"manager view names clash: {sorted(clash_names)}")
    return views


def investor_dimension_job(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables.read(spark, base)
    out = run_dir(spark, "investor_dimension")
    return _write(build_investor_dimension(raw.past, raw.new), f"{out}/investors")


def state_dimension_job(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables.read(spark, base)
    out = run_dir(spark, "state_dimension")
    inv = build_investor_dimension(raw.past, raw.new)
    states = _write(build_state_dimension(raw.past, raw.new), f"{out}/states")
    _write(investors_with_state_code(inv, states), f"{out}/investors")
    return states.drop("state_key")


def email_gate_job(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables.read(spark, base)
    out = run_dir(spark, "email_gate")
    doms, passes = email_gate(raw.new)
    doms = _write(doms, f"{out}/gate")
    # The domain list starts empty in a fresh run; append the newly registered ones.
    doms.where("registered").select("domain").write.mode("append").parquet(f"{out}/domains")
    inv = build_investor_dimension(raw.past, raw.new)
    nulled = inv.withColumn(
        "email", F.when(F.lit(not passes) & F.col("is_new") & ~email_is_valid("email"), F.lit(None)).otherwise(F.col("email"))
    )
    _write(nulled, f"{out}/investors")
    return doms


def add_states_job(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables.read(spark, base)
    out = run_dir(spark, "add_states")
    target = _write(build_state_dimension(raw.past, None), f"{out}/states")
    res = _write(guarded_state_requests(target, raw.new), f"{out}/requests")
    res.where(F.col("outcome") == "inserted").select(
        "state_code", "name", "area_code", F.lit(None).cast("string").alias("currency"), F.lower("name").alias("state_key")
    ).write.mode("append").parquet(f"{out}/states")
    return res


def key_violations_job(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables.read(spark, base)
    return key_violation_report(raw.brokers, raw.stocks, raw.spots, raw.past)


def foreign_keys_job(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables.read(spark, base)
    return foreign_key_violations(raw.brokers, raw.stocks, raw.spots, raw.past, raw.calls)


def call_value_shapes_job(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables.read(spark, base)
    return call_value_shapes(raw.calls, raw.stocks)


def customer_validation_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_verdict(RawTables.read(spark, base).customers)


def normalize_customers_job(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables.read(spark, base)
    return normalize_customers(raw.customers, build_state_dimension(raw.past, raw.new))


def merge_customers_job(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables.read(spark, base)
    out = run_dir(spark, "merge_customers")
    inv = _write(build_investor_dimension(raw.past, raw.new), f"{out}/investors")
    merged, invalid, twice = merge_customers(inv, raw.customers)
    _write(invalid, f"{out}/invalid_customers")
    _write(twice, f"{out}/emails_sent_twice")
    return _write(merged, f"{out}/investors_merged")


def _count_broken(rows: DataFrame, references: list) -> int:
    """How many rows have a reference without a match, each row counted once.

    ``references`` holds (the row's columns, the target table, its columns).
    """
    for i, (columns, target, keys) in enumerate(references):
        found = target.select([F.col(k).alias(f"__{i}_{k}") for k in keys]).distinct().withColumn(f"__found_{i}", F.lit(True))
        on = [F.col(c) == F.col(f"__{i}_{k}") for c, k in zip(columns, keys, strict=True)]
        rows = rows.join(found, on, "left")
    broken = F.greatest(*[F.col(f"__found_{i}").isNull() for i in range(len(references))], F.lit(False))
    return rows.where(broken).count()


def rebuild_warehouse(raw: RawTables, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Load every table of the warehouse, build its marts, and return the balance of the load.

    Under ``folder`` it writes the dimensions and facts, the state table, the stock
    dictionaries, ``rejected_<table>`` with the reason of each row set aside, and the four
    marts, which are computed from the loaded tables. The balance has one row per table;
    rows read are rows loaded plus rows rejected, and rows whose references match no loaded
    row are counted but stay.
    """
    broker_rows, bad_brokers = load_broker_dimension(raw.brokers)
    brokers = _write(broker_rows, f"{folder}/brokers")
    stock_rows, names, types, bad_stocks = build_stock_dimension(raw.stocks)
    stocks = _write(stock_rows, f"{folder}/stocks")
    _write(names, f"{folder}/stock_names")
    _write(types, f"{folder}/stock_types")
    spot_rows, bad_spots = load_stock_spots(raw.spots, raw.stocks, as_of)
    spots = _write(spot_rows, f"{folder}/stock_spots")
    states = _write(build_state_dimension(raw.past, raw.new), f"{folder}/states")
    investor_rows = build_investor_dimension(raw.past, raw.new)
    investors = _write(investors_with_state_code(investor_rows, states), f"{folder}/investors")
    classified = _write(raw.classified(), f"{folder}/classified_calls")
    trades = _write(accepted_trades(classified), f"{folder}/transactions")
    calls = _write(rejected_calls(classified), f"{folder}/rejected_transactions")

    _write(broker_scorecard(brokers, trades, calls, as_of), f"{folder}/broker_scorecard")
    _write(monthly_salary(trades, stocks), f"{folder}/monthly_salary")
    _write(monthly_profit(trades, stocks, investors, states), f"{folder}/monthly_profit")
    _write(manager_summary(brokers, trades, investors), f"{folder}/manager_summary")

    trade_references = [
        (["broker_id"], brokers, ["broker_id"]),
        (["investor_id"], investors, ["investor_id"]),
        (["stock_id", "date"], spots, ["stock_id", "spot_date"]),
    ]
    balance = [
        ("brokers", raw.brokers.count(), brokers, _write(bad_brokers, f"{folder}/rejected_brokers"), []),
        ("stocks", raw.stocks.count(), stocks, _write(bad_stocks, f"{folder}/rejected_stocks"), []),
        ("stock_spots", raw.spots.count(), spots, _write(bad_spots, f"{folder}/rejected_stock_spots"), [(["stock_id"], stocks, ["stock_id"])]),
        ("investors", raw.past.count() + raw.new.count(), investors, investors.limit(0), []),
        ("transactions", raw.calls.count(), trades, calls, trade_references),
    ]
    rows = [(name, read, good.count(), bad.count(), _count_broken(good, refs) if refs else 0) for name, read, good, bad, refs in balance]
    for name, read, loaded, rejected, _ in rows:
        if read != loaded + rejected:
            raise AssertionError(f"{name}: {read} rows read, {loaded} loaded and {rejected} rejected")
    schema = "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint, broken_references bigint"
    return brokers.sparkSession.createDataFrame(rows, schema)


def rebuild_warehouse_job(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return rebuild_warehouse(RawTables.read(spark, base), run_dir(spark, "warehouse"), as_of)
