"""The app servers' event log as a stream: registrations, connections, inboxes and file
catalogues, kept current as log files arrive.

Each job keeps state by key, picks up where its checkpoint ended, and returns the result so
far. ``seq`` numbers the events in order of arrival, so later files hold later events; within
a batch they may be in any order. A row that is sent again repeats its ``seq``.

Registrations and connections are plain streaming aggregates. An inbox is a queue: its state
holds the unread messages in chunks, so a batch only writes the chunks it adds and reads
those it empties. A file catalogue is kept folder by folder, so a batch only touches the
folders that its events can change.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from strata.plans.events import ILLEGAL_NAME_CHARS, apply_sync, tree_entries
from strata.sources.applog import parse_app_records
from strata.streaming.counters import stream_location, write_batch

LOG_SCHEMA = "seq bigint, ts timestamp_ntz, channel string, line string"
# Matches the table both as one file and as a folder of part files.
LOG_TABLE = "app_log*.parquet"

INBOX_SCHEMA = "recipient string, sent bigint, read bigint, backlog bigint, oldest_unread_seq bigint"
FOLDER_SCHEMA = "owner string, folder string, path string, is_file boolean, last_seq bigint"
CHUNK = 4096


def event_stream(spark: SparkSession, source: str) -> DataFrame:
    """Decoded chat and sync events of the log files in ``source``, malformed ones left out."""
    return parse_app_records(spark.readStream.schema(LOG_SCHEMA).parquet(source))[0]


@contextmanager
def _keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in a store that can hold maps of any size."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _run(changes: DataFrame, folder: str, write: Callable[[DataFrame, int], None]) -> None:
    """Process the files that are there and were not processed before."""
    with _keyed_state(changes.sparkSession):
        query = (
            changes.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def _latest(changes: DataFrame, folder: str, keys: list) -> DataFrame:
    """Run ``changes`` and return the last version of every key's row."""
    _run(changes, folder, write_batch(f"{folder}/changes"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in changes.schema)
    written = changes.sparkSession.read.schema(f"{schema}, batch_id bigint").parquet(f"{folder}/changes")
    values = [c for c in changes.columns if c not in keys]
    return written.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v")).select(*keys, "v.*")


def run_registrations(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Each legal user name, the first claim that got it and the number of claims, repeats included."""
    legal = F.col("user_name").isNotNull() & ~F.col("user_name").rlike(ILLEGAL_NAME_CHARS)
    claims = event_stream(spark, source).where((F.col("msg") == "SIGN_UP") & legal)
    names = claims.groupBy("user_name").agg(F.min(F.struct("seq", "ts")).alias("first"), F.count("*").alias("n_claims"))
    latest = _latest(names.select("user_name", "first.seq", "first.ts", "n_claims"), folder, ["user_name"])
    return latest.withColumnsRenamed({"seq": "first_seq", "ts": "first_ts"})


def run_connections(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Per user: connections ever seen, those still open, and whether any is."""
    ev = event_stream(spark, source).where(F.col("msg").isin("SIGN_IN", "LOG_OUT"))
    ev = ev.where(F.col("user_name").isNotNull() & F.col("address").isNotNull())
    last = ev.groupBy("user_name", "address").agg(F.max_by("msg", "seq").alias("msg"))
    open_ = F.count_if(F.col("msg") == "SIGN_IN")
    return (
        _latest(last, folder, ["user_name", "address"])
        .groupBy("user_name")
        .agg(F.count("*").alias("connections"), open_.alias("open_connections"), (open_ > 0).alias("online"))
    )


class Inbox(StatefulProcessor):
    """A recipient's unread messages, the oldest first, in numbered chunks of up to ``chunk``."""

    def __init__(self, chunk: int) -> None:
        self.chunk = chunk

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.chunks = handle.getMapState("chunks", "number bigint", "seqs array<bigint>")
        # Of the first chunk, ``skip`` messages have been read.
        self.counts = handle.getValueState(
            "counts", "sent bigint, backlog bigint, first bigint, skip bigint, next bigint, last_seq bigint"
        )

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        sent, backlog, first, skip, next_, last = self.counts.get() if self.counts.exists() else (0, 0, 0, 0, 0, -1)
        batch = pd.concat(list(rows)).drop_duplicates("seq")
        batch = batch[batch["seq"] > last].sort_values("seq")
        if len(batch):
            is_send = batch["is_send"].to_numpy()
            new = batch["seq"].to_numpy()[is_send]
            waiting = backlog + np.cumsum(np.where(is_send, 1, -1))
            # A read of an empty inbox takes nothing, so the lowest point below 0 is made good.
            left = int(waiting[-1] - min(0, waiting.min()))
            taken = min(backlog, backlog + len(new) - left)
            backlog -= taken
            while taken:
                size = len(self.chunks.getValue((first,))[0]) - skip
                if taken < size:
                    skip, taken = skip + taken, 0
                else:
                    self.chunks.removeKey((first,))
                    first, skip, taken = first + 1, 0, taken - size
            unread = new[len(new) - (left - backlog) :]
            for at in range(0, len(unread), self.chunk):
                self.chunks.updateValue((next_,), (unread[at : at + self.chunk].tolist(),))
                next_ += 1
            sent, backlog = sent + len(new), left
            self.counts.update((sent, backlog, first, skip, next_, int(batch["seq"].iloc[-1])))
        oldest = self.chunks.getValue((first,))[0][skip] if backlog else None
        row = (key[0], sent, sent - backlog, backlog, oldest)
        yield pd.DataFrame([row], columns=["recipient", "sent", "read", "backlog", "oldest_unread_seq"]).astype({"oldest_unread_seq": "Int64"})


def run_inboxes(spark: SparkSession, source: str, folder: str, chunk: int = CHUNK) -> DataFrame:
    """Per recipient of any message: messages sent, read and waiting, and the oldest unread one."""
    is_send = F.col("msg") == "SEND_MESSAGE"
    moves = (
        event_stream(spark, source)
        .where(F.col("msg").isin("SEND_MESSAGE", "RECEIVE_MESSAGE"))
        .select(F.when(is_send, F.col("receiver")).otherwise(F.col("user_name")).alias("recipient"), "seq", is_send.alias("is_send"))
        .where("recipient IS NOT NULL")
    )
    inboxes = moves.groupBy("recipient").transformWithStateInPandas(Inbox(chunk), INBOX_SCHEMA, "Update", "None")
    return _latest(inboxes, folder, ["recipient"]).where("sent > 0")


def folder_of(path: str) -> str:
    """A path's first two parts; what lies below one folder is stored together."""
    return "\\".join(path.split("\\", 2)[:2])


class Catalog(StatefulProcessor):
    """An owner's files and folders, stored by folder."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.folders = handle.getMapState(
            "folders", "folder string", "paths array<string>, is_file array<boolean>, seqs array<bigint>"
        )
        self.last = handle.getValueState("last", "seq bigint")

    def _touched(self, batch: pd.DataFrame) -> set[str]:
        """The folders that the events can change. Renaming or deleting a top-level name affects all below it."""
        paths, tops = set(batch["path"]), set()
        for msg, path, new_name in zip(batch["msg"], batch["path"], batch["new_name"], strict=True):
            if msg == "RENAME" and new_name is not None:
                above = path.rpartition("\\")[0]
                paths.add(f"{above}\\{new_name}" if above else new_name)
            if msg in ("RENAME", "DELETE") and "\\" not in path:
                tops.update((path, (new_name or path).split("\\")[0]))
        stored = [key[0] for key in self.folders.keys()] if tops else []
        return {folder_of(p) for p in paths} | {f for f in stored if f.split("\\")[0] in tops}

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        last = self.last.get()[0] if self.last.exists() else -1
        batch = pd.concat(list(rows)).drop_duplicates("seq")
        batch = batch[batch["seq"] > last].sort_values("seq")
        if not len(batch):
            return
        self.last.update((int(batch["seq"].iloc[-1]),))
        batch = batch[batch["path"].notna()].astype(object)
        batch = batch.where(batch.notna(), None)
        touched, tree = self._touched(batch), {}
        for folder in touched:
            if self.folders.containsKey((folder,)):
                for path, is_file, seq in zip(*self.folders.getValue((folder,)), strict=True):
                    apply_sync(tree, seq, "CREATE", path, is_file, None)
        for event in zip(*[batch[c] for c in ("seq", "msg", "path", "is_file", "new_name")], strict=True):
            apply_sync(tree, *event)
        now: dict[str, list] = {folder: [] for folder in touched}
        for path, is_file, seq in tree_entries(tree):
            now.setdefault(folder_of(path), []).append((path, is_file, int(seq)))
        out = []
        for folder, entries in now.items():
            if entries:
                self.folders.updateValue((folder,), tuple(map(list, zip(*entries, strict=True))))
            elif self.folders.containsKey((folder,)):
                self.folders.removeKey((folder,))
            # An emptied folder is reported by a row without a path.
            out += [(key[0], folder, *entry) for entry in entries or [(None, None, None)]]
        yield pd.DataFrame(out, columns=["owner", "folder", "path", "is_file", "last_seq"]).astype({"is_file": "boolean", "last_seq": "Int64"})


def run_catalog(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """The files and folders that every owner has, with the last event that changed each.

    Every batch writes a whole snapshot: the one before it, with the folders that the batch
    touched replaced. A batch that is repeated after a failure writes its snapshot anew.
    """
    ev = event_stream(spark, source).where("channel = 'sync' AND user_name IS NOT NULL")
    ev = ev.select(F.col("user_name").alias("owner"), "seq", "msg", "path", "is_file", "new_name")
    changed = ev.groupBy("owner").transformWithStateInPandas(Catalog(), FOLDER_SCHEMA, "Update", "None")

    def snapshot(batch: DataFrame, number: int) -> None:
        own = batch.sparkSession
        batch = batch.persist()
        present = batch.where("path IS NOT NULL")
        if number:
            before = own.read.schema(FOLDER_SCHEMA).parquet(f"{folder}/snapshots/{number - 1}")
            present = present.unionByName(before.join(batch.select("owner", "folder").distinct(), ["owner", "folder"], "left_anti"))
        present.write.mode("overwrite").parquet(f"{folder}/snapshots/{number}")
        # Written last, so it always names a whole snapshot.
        own.createDataFrame([(number,)], "batch bigint").coalesce(1).write.mode("overwrite").parquet(f"{folder}/batches/{number}")
        batch.unpersist()

    _run(changed, folder, snapshot)
    newest = spark.read.schema("batch bigint").parquet(f"{folder}/batches/*").agg(F.max("batch")).first()[0]
    return spark.read.schema(FOLDER_SCHEMA).parquet(f"{folder}/snapshots/{newest}").drop("folder")


def _job(run: Callable[[SparkSession, str, str], DataFrame], name: str, spark: SparkSession, base: str) -> DataFrame:
    source = f"{base}/{LOG_TABLE}"
    return run(spark, source, stream_location(spark, name, source))


def registrations_job(spark: SparkSession, base: str) -> DataFrame:
    return _job(run_registrations, "registrations", spark, base)


def connections_job(spark: SparkSession, base: str) -> DataFrame:
    return _job(run_connections, "connections", spark, base)


def inboxes_job(spark: SparkSession, base: str) -> DataFrame:
    return _job(run_inboxes, "inboxes", spark, base)


def catalog_job(spark: SparkSession, base: str) -> DataFrame:
    return _job(run_catalog, "file-catalog", spark, base)
