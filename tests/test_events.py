"""App event state against direct simulations of the servers' rules."""

from __future__ import annotations

import datetime as dt
import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from strata.plans import events
from strata.sources.applog import parse_app_records
from strata.sources.tables import read_table


@pytest.fixture(scope="module")
def ev(spark, sf001):
    return events.events(spark, sf001)


def _simulate_backlog(pdf):
    queues, sent, read = {}, {}, {}
    seen = set()
    for r in pdf.sort_values("seq").itertuples():
        rec = r.receiver if r.msg == "SEND_MESSAGE" else r.user_name
        if rec is None or (r.seq, rec, r.msg) in seen:
            continue
        seen.add((r.seq, rec, r.msg))
        q = queues.setdefault(rec, deque())
        if r.msg == "SEND_MESSAGE":
            q.append(r.seq)
            sent[rec] = sent.get(rec, 0) + 1
        elif q:
            q.popleft()
            read[rec] = read.get(rec, 0) + 1
    return {k: (sent[k], read.get(k, 0), len(queues[k]), queues[k][0] if queues[k] else None) for k in sent}


@pytest.mark.parametrize("bucket", [1 << 20, 64])
def test_backlog_matches_queue_simulation(spark, ev, bucket):
    pdf = ev.where("msg in ('SEND_MESSAGE', 'RECEIVE_MESSAGE')").toPandas()
    want = _simulate_backlog(pdf)
    got = {r.recipient: (r.sent, r.read, r.backlog, r.oldest_unread_seq) for r in events.message_backlog(ev, bucket).collect()}
    assert got == want


def test_registration_and_sessions(spark, ev):
    pdf = ev.toPandas().sort_values("seq")
    bad = set(' /|\\@><?*:!"\'')
    first = {}
    for r in pdf[pdf.msg == "SIGN_UP"].itertuples():
        if r.user_name is None or any(c in bad for c in r.user_name):
            continue
        first.setdefault(r.user_name, r.seq)
    got = {r.user_name: r.first_seq for r in events.first_registration(ev).collect()}
    assert got == first
    state = {}
    for r in pdf[pdf.msg.isin(["SIGN_IN", "LOG_OUT"])].itertuples():
        if r.user_name is None or r.address is None:
            continue
        state[(r.user_name, r.address)] = r.msg == "SIGN_IN"
    users = {}
    for (u, _), is_open in state.items():
        c, o = users.get(u, (0, 0))
        users[u] = (c + 1, o + int(is_open))
    got = {r.user_name: (r.connections, r.open_connections) for r in events.active_sessions(ev).collect()}
    assert got == users


def test_malformed_records_are_set_aside(spark):
    # Made-up wire records for this test.
    rows = [
        (1, dt.datetime(2024, 5, 1), "chat", "MSG=SIGN_UP|USER_NAME=ann|PASSWORD=x"),
        (2, dt.datetime(2024, 5, 1), "chat", "MSG=SEND_MESSAGE|SENDER_USER_NAME=a|RECEIVER_USER_NAME=b|MESSAGE=x|y"),
        (3, dt.datetime(2024, 5, 1), "chat", "MSG=SIGN_IN|USER_NAME=a|USER_NAME=b"),
        (4, dt.datetime(2024, 5, 1), "chat", "MSG=SEND_MESSAGE|SENDER_USER_NAME=a|RECEIVER_USER_NAME=b|MESSAGE=1+1=2"),
        (5, dt.datetime(2024, 5, 1), "sync", "MSG=CREATE|OWNER=o|PATH=a\\b|IS_FILE=0"),
        (6, dt.datetime(2024, 5, 1), "folders", "g>n>o>[]"),
    ]
    log = spark.createDataFrame(rows, "seq long, ts timestamp_ntz, channel string, line string")
    good, bad = parse_app_records(log)
    assert sorted(r.seq for r in bad.collect()) == [2, 3]
    g = {r.seq: r for r in good.collect()}
    assert g[4].message == "1+1=2" and g[5].user_name == "o" and g[5].is_file is False and g[1].is_file is None


def test_catalog_fold(spark):
    # Made-up sync events: a folder is created, filled, renamed and partly deleted.
    ev_rows = [
        ("o", 1, "CREATE", "d", False, None), ("o", 2, "CREATE", "d\\f.txt", True, None),
        ("o", 3, "CREATE", "d\\f.txt", False, None), ("o", 4, "CREATE", "e\\g.txt", True, None),
        ("o", 5, "RENAME", "d", None, "e"), ("o", 6, "UPDATE", "h.txt", True, None),
        ("o", 7, "DELETE", "e\\g.txt", None, None), ("o", 8, "RENAME", "zz", None, "q"),
    ]
    df = spark.createDataFrame(ev_rows, "user_name string, seq long, msg string, path string, is_file boolean, new_name string")
    df = df.withColumn("channel", F.lit("sync"))
    got = sorted((r.path, r.is_file, r.last_seq) for r in events.file_catalog(df).collect())
    assert got == [("e", False, 5), ("e\\f.txt", True, 5), ("h.txt", True, 6)]


def _simulate_catalog(rows):
    cat = {}
    for _, seq, msg, path, is_file, new_name in sorted(rows, key=lambda r: r[1]):
        below = [p for p in cat if p == path or p.startswith(path + "\\")] if path in cat else []
        if msg == "UPDATE" or (msg == "CREATE" and path not in cat):
            cat[path] = (is_file, seq)
        elif msg in ("DELETE", "RENAME"):
            moved = {p: cat.pop(p) for p in below}
            if msg == "RENAME":
                target = "\\".join([*path.split("\\")[:-1], new_name])
                cat.update({target + p[len(path):]: (f, seq) for p, (f, _) in moved.items()})
    return {(p, *v) for p, v in cat.items()}


def test_catalog_of_one_owner_is_spread(spark):
    # Made-up sync events of two owners, the first without renames of whole folders.
    rng, rows = random.Random(5), {"o": [], "p": []}
    for seq in range(6000):
        owner = rng.choice("op")
        depth = rng.choice([1, 2, 2, 3, 3, 4, 4]) if owner == "p" else rng.choice([3, 4])
        path = "\\".join([rng.choice("rrrs"), *(rng.choice("abcdefgh") for _ in range(depth - 1))])
        msg = rng.choice(["CREATE", "CREATE", "UPDATE", "RENAME", "DELETE"])
        if depth == 1 and rng.random() < 0.9:
            msg = "CREATE"
        rows[owner].append((owner, seq, msg, path, rng.random() < 0.5, rng.choice("abcdefghrs") if msg == "RENAME" else None))
    columns = "user_name string, seq long, msg string, path string, is_file boolean, new_name string"
    df = spark.createDataFrame(rows["o"] + rows["p"], columns).withColumn("channel", F.lit("sync"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = events.file_catalog(df).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for owner, own in rows.items():
        found = [(r.path, r.is_file, r.last_seq) for r in got if r.owner == owner]
        assert len(found) == len(set(found)) and set(found) == _simulate_catalog(own)
    assert len({r.task for r in got if r.owner == "o"}) > 1


def test_folder_access(spark, sf001):
    acc, _ = events.folder_access(read_table(spark, sf001, "app_log"))
    rows = acc.collect()
    assert len(rows) == len({(r.user_name, r.guid) for r in rows})
    assert {r.access for r in rows} <= {"owned", "shared"}
