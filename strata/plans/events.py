"""App event state: registrations, sessions, message queues, file catalogues and folder
access, computed from the servers' event log.

The servers applied events one at a time in arrival order. Here arrival order is the
``seq`` column, and each rule becomes an aggregate or an ordered fold per key, so the
same answer comes out of one batch over the log or a stream of micro-batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import run_dir
from strata.sources.applog import parse_app_records
from strata.sources.tables import read_table

# Characters a user name may not contain.
ILLEGAL_NAME_CHARS = r"""[ /|\\@><?*:!"']"""
SEQ_BUCKET = 1 << 20


def events(spark: SparkSession, base: str) -> DataFrame:
    return parse_app_records(read_table(spark, base, "app_log"))[0]


def first_registration(ev: DataFrame) -> DataFrame:
    """Each legal name goes to its sign-up with the smallest seq."""
    s = ev.where((F.col("msg") == "SIGN_UP") & F.col("user_name").isNotNull())
    s = s.where(~F.col("user_name").rlike(ILLEGAL_NAME_CHARS))
    g = s.groupBy("user_name").agg(
        F.min(F.struct("seq", "ts")).alias("__f"), F.count(F.lit(1)).alias("n_claims")
    )
    return g.select("user_name", F.col("__f.seq").alias("first_seq"), F.col("__f.ts").alias("first_ts"), F.col("n_claims").cast("bigint"))


def active_sessions(ev: DataFrame) -> DataFrame:
    """Per user: connections seen, those still open, and whether any is open."""
    s = ev.where(F.col("msg").isin("SIGN_IN", "LOG_OUT") & F.col("user_name").isNotNull() & F.col("address").isNotNull())
    last = s.groupBy("user_name", "address").agg(F.max_by("msg", "seq").alias("__last"))
    g = last.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("connections"), F.count_if(F.col("__last") == "SIGN_IN").alias("open_connections")
    )
    return g.select(
        "user_name",
        F.col("connections").cast("bigint"),
        F.col("open_connections").cast("bigint"),
        (F.col("open_connections") > 0).alias("online"),
    )


def message_backlog(ev: DataFrame, bucket: int = SEQ_BUCKET) -> DataFrame:
    """FIFO inboxes: each read consumes the oldest unread message, if any.

    With X the running sum of +1 per send and −1 per read, the backlog after all events
    is X − min(0, min X). The running minimum is found in two levels so that no single
    recipient's events are ordered in one task: each (recipient, seq bucket) computes
    its total and its lowest prefix sum, then a short window over the buckets adds the
    offsets. The oldest unread message is the send ranked read + 1, found the same way.
    """
    m = ev.where(F.col("msg").isin("SEND_MESSAGE", "RECEIVE_MESSAGE")).select(
        F.when(F.col("msg") == "SEND_MESSAGE", F.col("receiver")).otherwise(F.col("user_name")).alias("recipient"),
        "seq",
        (F.col("msg") == "SEND_MESSAGE").alias("is_send"),
    ).where(F.col("recipient").isNotNull())
    # A retransmitted row repeats its seq; it counts once.
    m = m.dropDuplicates(["recipient", "seq", "is_send"]).withColumn("bucket", F.floor(F.col("seq") / bucket))
    step = F.when(F.col("is_send"), F.lit(1)).otherwise(F.lit(-1))
    wl = Window.partitionBy("recipient", "bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    local = m.withColumn("__x", F.sum(step).over(wl)).withColumn("__srank", F.sum(F.col("is_send").cast("int")).over(wl))
    per_b = local.groupBy("recipient", "bucket").agg(
        F.sum(step).alias("__t"), F.min("__x").alias("__m"), F.count_if("is_send").alias("__c")
    )
    wb = Window.partitionBy("recipient").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_b = per_b.withColumns(
        {
            "__off": F.coalesce(F.sum("__t").over(wb), F.lit(0)),
            "__cbefore": F.coalesce(F.sum("__c").over(wb), F.lit(0)),
        }
    )
    tot = per_b.groupBy("recipient").agg(
        F.sum("__c").alias("sent"), F.sum("__t").alias("__x"), F.min(F.col("__off") + F.col("__m")).alias("__minx")
    )
    tot = tot.withColumn("backlog", F.col("__x") - F.least(F.lit(0), F.col("__minx"))).withColumn(
        "read", F.col("sent") - F.col("backlog")
    ).where(F.col("sent") > 0)
    # The bucket holding the send ranked read + 1, and its rank inside that bucket.
    target = per_b.join(tot.select("recipient", "read", "backlog"), "recipient").where(
        (F.col("backlog") > 0) & (F.col("__cbefore") < F.col("read") + 1) & (F.col("read") + 1 <= F.col("__cbefore") + F.col("__c"))
    ).select("recipient", "bucket", (F.col("read") + 1 - F.col("__cbefore")).alias("__want"))
    oldest = local.where("is_send").join(target, ["recipient", "bucket"]).where(F.col("__srank") == F.col("__want")).select(
        "recipient", F.col("seq").alias("oldest_unread_seq")
    )
    return tot.join(oldest, "recipient", "left").select(
        "recipient",
        F.col("sent").cast("bigint"),
        F.col("read").cast("bigint"),
        F.col("backlog").cast("bigint"),
        F.col("oldest_unread_seq").cast("bigint"),
    )


CATALOG_SCHEMA = "owner string, path string, is_file boolean, last_seq long"
CATALOG_ROWS = 10_000


def apply_sync(tree: dict, seq: int, msg: str, path: str, is_file: bool | None, new_name: str | None) -> None:
    """Apply one sync event to a tree of path parts; a node's entry lies under the key None."""
    *above, last = path.split("\\")
    if msg in ("CREATE", "UPDATE"):
        node = _node(tree, [*above, last])
        if msg == "UPDATE" or None not in node:
            node[None] = (is_file, seq)
    elif msg == "DELETE" or (msg == "RENAME" and new_name is not None):
        node = tree
        for part in above:
            node = node.get(part, {})
        if None not in node.get(last, {}):
            return
        moved = node.pop(last)
        if msg == "RENAME":
            todo = [(_node(tree, [*above, *new_name.split("\\")]), moved)]
            while todo:
                into, moved = todo.pop()
                for part, below in moved.items():
                    if part is None:
                        into[None] = (below[0], seq)
                    else:
                        todo.append((into.setdefault(part, {}), below))


def _node(tree: dict, parts: list[str]) -> dict:
    for part in parts:
        tree = tree.setdefault(part, {})
    return tree


def tree_entries(tree: dict) -> Iterator[tuple]:
    """(path, is_file, last seq) of every entry of a tree."""
    todo = [(part, node) for part, node in tree.items()]
    while todo:
        path, node = todo.pop()
        for part, below in node.items():
            if part is None:
                yield path, *below
            else:
                todo.append((f"{path}\\{part}", below))


def _fold_catalogs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold events that come sorted by owner, group and seq; only the entries present in
    the current group are held in memory."""

    def entries() -> Iterator[tuple]:
        current, tree = None, {}
        for frame in frames:
            columns = [frame[c] for c in ("owner", "group", "seq", "msg", "path", "is_file", "new_name")]
            for owner, group, seq, msg, path, is_file, new_name in zip(*columns, strict=True):
                if (owner, group) != current:
                    if current:
                        yield from ((current[0], *entry) for entry in tree_entries(tree))
                    current, tree = (owner, group), {}
                apply_sync(tree, seq, msg, path, None if pd.isna(is_file) else bool(is_file), None if pd.isna(new_name) else new_name)
        if current:
            yield from ((current[0], *entry) for entry in tree_entries(tree))

    found = entries()
    while rows := list(islice(found, CATALOG_ROWS)):
        yield pd.DataFrame(rows, columns=["owner", "path", "is_file", "last_seq"])


def _with_groups(s: DataFrame) -> DataFrame:
    """Sync events with the ``group`` of an owner's paths that they can affect.

    A folder is the first two parts of a path. It is a group of its own, unless a rename
    changes its name or a top-level folder above it is renamed or deleted: all such
    folders of an owner form one group, named by the empty string.
    """

    def start(path: Column, parts: int) -> Column:
        return F.substring_index(path, "\\", parts)

    depth = F.size(F.split("path", r"\\"))
    target = F.when(depth == 1, F.col("new_name")).otherwise(F.concat_ws("\\", start(F.col("path"), 1), "new_name"))
    renamed = (F.col("msg") == "RENAME") & F.col("new_name").isNotNull()
    folders = s.where(renamed & (depth == 2)).select("owner", F.explode(F.array("path", start(target, 2))).alias("folder"))
    tops = s.where((renamed | (F.col("msg") == "DELETE")) & (depth == 1)).select(
        "owner", F.explode(F.array("path", F.when(renamed, start(target, 1)).otherwise(F.col("path")))).alias("top")
    )
    return (
        s.withColumns({"folder": start(F.col("path"), 2), "top": start(F.col("path"), 1)})
        .join(folders.distinct().withColumn("__folder", F.lit(True)), ["owner", "folder"], "left")
        .join(tops.distinct().withColumn("__top", F.lit(True)), ["owner", "top"], "left")
        .withColumn("group", F.when(F.coalesce("__folder", "__top", F.lit(False)), "").otherwise(F.concat(F.lit("\\"), "folder")))
        .drop("folder", "top", "__folder", "__top")
    )


def file_catalog(ev: DataFrame) -> DataFrame:
    """Current catalogue per owner from CREATE, UPDATE, DELETE and RENAME events.

    Renames of folders move whole subtrees and do not commute, so events that can affect
    the same paths are folded in seq order. Folders that no rename joins are independent
    and spread over the cluster, also those of one owner. Events are sorted by Spark and
    streamed through Python.
    """
    s = ev.where((F.col("channel") == "sync") & F.col("user_name").isNotNull()).select(
        F.col("user_name").alias("owner"), "seq", "msg", "path", "is_file", "new_name"
    )
    # Groups are made from all rows, so they hold whichever of the rows with one seq is kept.
    once = _with_groups(s).dropDuplicates(["owner", "seq"]).where(F.col("path").isNotNull())
    groups = once.repartition("owner", "group").sortWithinPartitions("owner", "group", "seq")
    return groups.mapInPandas(_fold_catalogs, CATALOG_SCHEMA)


def folder_access(log: DataFrame):
    """(access list, malformed folder lines). The latest record of each guid wins."""
    f = log.where(F.col("channel") == "folders").withColumn("__p", F.split("line", ">", -1))
    bad = f.where(F.size("__p") != 4).select("seq", "ts", "line")
    ok = f.where(F.size("__p") == 4).select(
        "seq",
        F.col("__p")[0].alias("guid"),
        F.col("__p")[1].alias("folder_name"),
        F.col("__p")[2].alias("owner"),
        F.col("__p")[3].alias("users"),
    )
    latest = ok.groupBy("guid").agg(F.max_by(F.struct("folder_name", "owner", "users"), "seq").alias("r")).select("guid", "r.*")
    users = F.filter(
        F.transform(F.split(F.regexp_replace("users", r"[\[\]']", ""), ","), lambda u: F.trim(u)), lambda u: u != ""
    )
    shared = latest.select("guid", "folder_name", "owner", F.explode(F.array_distinct(users)).alias("user_name")).where(
        F.col("user_name") != F.col("owner")
    )
    owned = latest.select(F.col("owner").alias("user_name"), "guid", "folder_name", F.lit("owned").alias("access"))
    return owned.unionByName(shared.select("user_name", "guid", "folder_name", F.lit("shared").alias("access"))), bad


def parse_app_records_job(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "app_records")
    ev, bad = parse_app_records(read_table(spark, base, "app_log"))
    bad.write.parquet(f"{out}/malformed")
    ev.write.parquet(f"{out}/events")
    return spark.read.parquet(f"{out}/events")


def first_registration_job(spark: SparkSession, base: str) -> DataFrame:
    return first_registration(events(spark, base))


def active_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    return active_sessions(events(spark, base))


def message_backlog_job(spark: SparkSession, base: str) -> DataFrame:
    return message_backlog(events(spark, base))


def file_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "file_catalog")
    file_catalog(events(spark, base)).write.parquet(f"{out}/catalog")
    return spark.read.parquet(f"{out}/catalog")


def folder_access_job(spark: SparkSession, base: str) -> DataFrame:
    acc, _ = folder_access(read_table(spark, base, "app_log"))
    return acc


def user_state(accounts: DataFrame, connections: DataFrame, inboxes: DataFrame, files: DataFrame, folders: DataFrame) -> DataFrame:
    """One row for every user that any of the five state tables names.

    A user missing from a table has false or 0 there. Catalogue entries that are no files
    do not count, but their owners appear.
    """
    access = lambda kind: F.count_if(F.col("access") == kind)
    parts = {
        "registered": accounts.groupBy("user_name").agg(F.lit(1).cast("bigint").alias("n")),
        "open_connections": connections.select("user_name", F.col("open_connections").alias("n")),
        "unread": inboxes.select(F.col("recipient").alias("user_name"), F.col("backlog").alias("n")),
        "files": files.groupBy(F.col("owner").alias("user_name")).agg(F.count_if("is_file").alias("n")),
        "folders_owned": folders.groupBy("user_name").agg(access("owned").alias("n")),
        "folders_shared": folders.groupBy("user_name").agg(access("shared").alias("n")),
    }
    rows = [part.select("user_name", F.lit(name).alias("part"), "n") for name, part in parts.items()]
    total = lambda name: F.coalesce(F.sum(F.when(F.col("part") == name, F.col("n"))), F.lit(0)).cast("bigint")
    state = reduce(DataFrame.unionByName, rows).where("user_name IS NOT NULL").groupBy("user_name").agg(*[total(p).alias(p) for p in parts])
    return state.withColumn("registered", F.col("registered") > 0)


def restore_app_state(log: DataFrame, folder: str) -> DataFrame:
    """Replay the whole log: write the five state tables and the malformed records under
    ``folder``, and return every user's state."""
    spark = log.sparkSession
    ev, bad = parse_app_records(log)
    ev.write.parquet(f"{folder}/events")
    ev = spark.read.parquet(f"{folder}/events")
    access, bad_folders = folder_access(log)
    bad.unionByName(bad_folders.withColumn("channel", F.lit("folders"))).write.parquet(f"{folder}/malformed")
    tables = {
        "accounts": first_registration(ev),
        "connections": active_sessions(ev),
        "inboxes": message_backlog(ev),
        "files": file_catalog(ev),
        "folders": access,
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    return user_state(*[spark.read.parquet(f"{folder}/{name}") for name in tables])


def restore_app_state_job(spark: SparkSession, base: str) -> DataFrame:
    return restore_app_state(read_table(spark, base, "app_log"), run_dir(spark, "app_state"))
