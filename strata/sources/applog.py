"""Decoding the app servers' wire records.

Chat and sync records are 'KEY=VALUE|KEY=VALUE' lines. Each line is split into fields
and each field on its first '=' with array higher-order functions, so decoding stays a
native projection over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_CHANNELS = ("chat", "sync")


def split_records(log: DataFrame) -> DataFrame:
    """Add ``fields`` (array of key/value structs) and ``malformed`` to each record.

    A record is malformed when a field has no '=', a key is empty, or a key repeats.
    Values keep everything after the first '=' exactly as written.
    """
    parts = F.split(F.col("line"), r"\|", -1)
    fields = F.transform(
        parts,
        lambda f: F.struct(
            (F.instr(f, "=") > 0).alias("has_eq"),
            F.substring_index(f, "=", 1).alias("k"),
            F.substring(f, F.instr(f, "=") + 1, F.lit(1 << 30)).alias("v"),
        ),
    )
    d = log.withColumn("fields", fields)
    keys = F.transform(F.col("fields"), lambda x: x["k"])
    bad = F.exists(F.col("fields"), lambda x: ~x["has_eq"] | (x["k"] == "")) | (
        F.size(F.array_distinct(keys)) != F.size(keys)
    )
    return d.withColumn("malformed", F.coalesce(bad, F.lit(True)))


def decode_records(good: DataFrame) -> DataFrame:
    """Typed event columns from well-formed records; absent keys are null.

    Values are looked up by filtering the field array rather than building a map, so a
    repeated key in a malformed record can never raise, wherever the optimiser places
    the lookup relative to the filter.
    """

    def get(k: str):
        return F.get(F.filter(F.col("fields"), lambda x: x["k"] == F.lit(k)), 0)["v"]

    return good.select(
        F.col("seq").cast("bigint"),
        F.col("ts").cast("timestamp_ntz").alias("ts"),
        "channel",
        get("MSG").alias("msg"),
        F.coalesce(get("USER_NAME"), get("SENDER_USER_NAME"), get("OWNER")).alias("user_name"),
        get("RECEIVER_USER_NAME").alias("receiver"),
        get("USER_ADDRESS").alias("address"),
        get("MESSAGE").alias("message"),
        get("PATH").alias("path"),
        get("NEW_NAME").alias("new_name"),
        F.when(get("IS_FILE").isNotNull(), get("IS_FILE") == "1").alias("is_file"),
    )


def parse_app_records(log: DataFrame):
    """(events, malformed) from the chat and sync channels; repeats are kept."""
    d = split_records(log.where(F.col("channel").isin(*RECORD_CHANNELS)))
    events = decode_records(d.where(~F.col("malformed")))
    malformed = d.where(F.col("malformed")).select("seq", "ts", "channel", "line")
    return events, malformed
