"""The replayed state of every user against the tables it is made of."""

from __future__ import annotations

import pytest

from strata.plans import events


def test_users_of_all_tables_appear(spark):
    table = spark.createDataFrame
    state = events.user_state(
        table([("ann",)], "user_name string"),
        table([("ann", 2), ("bob", 0)], "user_name string, open_connections long"),
        table([("cy", 3), (None, 9)], "recipient string, backlog long"),
        table([("ann", True), ("ann", False), ("dot", False), ("ann", None)], "owner string, is_file boolean"),
        table([("bob", "owned"), ("bob", "shared"), ("bob", "shared")], "user_name string, access string"),
    )
    assert sorted(map(tuple, state.collect())) == [
        ("ann", True, 2, 0, 1, 0, 0),
        ("bob", False, 0, 0, 0, 1, 2),
        ("cy", False, 0, 3, 0, 0, 0),
        ("dot", False, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_equal_those_of_the_tables(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    state = events.restore_app_state_job(spark, base).toPandas()
    assert state["user_name"].is_unique and state.notna().all().all()
    assert state["registered"].sum() == events.first_registration_job(spark, base).count()
    assert state["open_connections"].sum() == events.active_sessions_job(spark, base).toPandas()["open_connections"].sum()
    assert state["unread"].sum() == events.message_backlog_job(spark, base).toPandas()["backlog"].sum()
    assert state["files"].sum() == events.file_catalog_job(spark, base).where("is_file AND owner IS NOT NULL").count()
    access = events.folder_access_job(spark, base).where("user_name IS NOT NULL").groupBy("access").count().collect()
    assert {r["access"]: r["count"] for r in access} == {
        "owned": state["folders_owned"].sum(),
        "shared": state["folders_shared"].sum(),
    }
