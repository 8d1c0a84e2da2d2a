"""Intermediate results kept as tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import run_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read from there.

    Later steps do not compute it again, also after an executor is lost. Unlike a
    checkpoint it is computed once, compressed, and read by column.
    """
    path = run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
