"""The event streams, stopped and started again as files arrive, against one batch over all events.

All events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid
from functools import partial

import pytest

from strata.plans import events
from strata.sources.applog import parse_app_records
from strata.streaming import app_events


@pytest.fixture()
def folder(spark):
    return os.path.join(spark.sparkContext.getCheckpointDir(), f"event-stream-{uuid.uuid4().hex[:8]}")


def made_up_log(n: int) -> list[tuple]:
    rng, start, rows = random.Random(n), dt.datetime(2024, 5, 1), []
    users = ["ann", "bob", "cy d", "dé", "eve"]
    for seq in range(n):
        user, other = rng.choice(users), rng.choice(users)
        path = "\\".join(rng.choice("abc") for _ in range(rng.choice([1, 2, 2, 3, 3, 4])))
        channel, line = rng.choice(
            [
                ("chat", f"MSG=SIGN_UP|USER_NAME={user}{rng.randint(0, 9)}|PASSWORD=x"),
                ("chat", f"MSG={rng.choice(['SIGN_IN', 'LOG_OUT'])}|USER_NAME={user}|USER_ADDRESS=h{rng.randint(0, 3)}"),
                ("chat", f"MSG=SEND_MESSAGE|SENDER_USER_NAME={user}|RECEIVER_USER_NAME={other}|MESSAGE=hi=|"[:-1]),
                ("chat", f"MSG=RECEIVE_MESSAGE|USER_NAME={other}"),
                ("sync", f"MSG={rng.choice(['CREATE', 'UPDATE', 'DELETE'])}|OWNER={user}|PATH={path}|IS_FILE={rng.randint(0, 1)}"),
                ("sync", f"MSG=CREATE|OWNER={user}|PATH={path}|IS_FILE=0"),
                ("sync", f"MSG=RENAME|OWNER={user}|PATH={path}|NEW_NAME={rng.choice('abcd')}"),
            ]
        )
        rows.append((seq, start + dt.timedelta(seconds=seq), channel, line))
    return rows


@pytest.mark.parametrize(
    "run, batch",
    [
        (app_events.run_registrations, events.first_registration),
        (app_events.run_connections, events.active_sessions),
        (partial(app_events.run_inboxes, chunk=3), events.message_backlog),
        (app_events.run_catalog, events.file_catalog),
    ],
)
def test_stream_equals_batch_after_every_restart(spark, folder, run, batch):
    rows = made_up_log(900)
    for begin, end in ((0, 400), (400, 410), (410, 900)):
        # The last rows of the file before are sent again with this one, out of order.
        part = rows[max(0, begin - 5) if run is not app_events.run_registrations else begin : end]
        random.Random(end).shuffle(part)
        spark.createDataFrame(part, app_events.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/log")
        got = run(spark, f"{folder}/log", f"{folder}/state")
        expected = batch(parse_app_records(spark.read.parquet(f"{folder}/log"))[0])
        assert got.columns == expected.columns
        assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
    # Without new files a run only reads back what is there.
    assert run(spark, f"{folder}/log", f"{folder}/state").count() == expected.count()


def test_jobs_read_the_table(spark, sf0001):
    ev = events.events(spark, sf0001)
    got = app_events.inboxes_job(spark, sf0001)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, events.message_backlog(ev).collect()))
    assert app_events.catalog_job(spark, sf0001).exceptAll(events.file_catalog(ev)).isEmpty()
