"""Spot price files as a stream: pick up new files as they land, gate every row, and
append the good rows to the spot table and the rest to a rejects folder.

Each micro-batch is checked against the stock table (a static side, joined per batch;
the planner broadcasts it only when its measured size is under the broadcast limit)
and written to a folder named by its batch id, replacing that folder if the batch is
replayed after a failure. Accepted rows and rejects of a batch are written by the same
batch function from one cached copy, so a restart from the checkpoint neither loses a
batch nor writes one twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.relational import first_failure
from strata.plans.warehouse import DEFAULT_AS_OF, MONEY, parse_day_first
from strata.sources.tables import read_table
from strata.streaming.counters import stream_location

# The spot files' columns as the stream reads them.
SPOT_SCHEMA = "num bigint, time string, value decimal(18,2)"
SPOT_COLUMNS = "stock_id bigint, spot_date date, price decimal(18,2)"
REJECT_COLUMNS = "num bigint, time string, value decimal(18,2), reason string"


def gate_spots(batch: DataFrame, stocks: DataFrame, as_of: date) -> DataFrame:
    """Each row with its first failing check (bad_date, future, unknown_stock) or null."""
    known = stocks.select(F.col("num").alias("__known")).where(F.col("__known").isNotNull()).distinct()
    s = batch.withColumn("__d", parse_day_first("time")).join(known, F.col("num") == F.col("__known"), "left")
    reason = first_failure([
        ("bad_date", F.col("__d").isNotNull()),
        ("future", F.col("__d") <= F.lit(as_of)),
        ("unknown_stock", F.col("__known").isNotNull()),
    ])
    return s.withColumn("reason", reason)


def _ingest_batch(stocks: DataFrame, folder: str, as_of: date):
    def ingest(batch: DataFrame, batch_id: int) -> None:
        gated = gate_spots(batch, stocks, as_of).persist()
        try:
            good = gated.where(F.col("reason").isNull()).select(
                F.col("num").alias("stock_id"), F.col("__d").alias("spot_date"), F.col("value").cast(MONEY).alias("price")
            )
            bad = gated.where(F.col("reason").isNotNull()).select("num", "time", "value", "reason")
            good.write.mode("overwrite").parquet(f"{folder}/spots/batch_id={batch_id}")
            bad.write.mode("overwrite").parquet(f"{folder}/rejects/batch_id={batch_id}")
        finally:
            gated.unpersist()

    return ingest


def run_spot_ingest(spark: SparkSession, source: str, stocks: DataFrame, folder: str,
                    as_of: date = DEFAULT_AS_OF, files: str = "*", files_per_batch: int = 100) -> DataFrame:
    """Ingest the spot files now in the folder ``source`` whose names match ``files``
    (resuming from the checkpoint in ``folder``) and return every accepted row so far."""
    spots = (
        spark.readStream.schema(SPOT_SCHEMA)
        .option("pathGlobFilter", files)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    query = (
        spots.writeStream.foreachBatch(_ingest_batch(stocks, folder, as_of))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(f"{SPOT_COLUMNS}, batch_id bigint").parquet(f"{folder}/spots").drop("batch_id")


def read_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{REJECT_COLUMNS}, batch_id bigint").parquet(f"{folder}/rejects")


# Matches the table both as one file and as a folder of part files.
SPOT_TABLE = "stock_spots*.parquet"


def ingest_spot_stream_job(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    stocks = read_table(spark, base, "stocks")
    folder = stream_location(spark, "spot-ingest", f"{base}/{SPOT_TABLE}")
    return run_spot_ingest(spark, f"{base}/{SPOT_TABLE}", stocks, folder, as_of)
