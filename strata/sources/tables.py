"""Reading the raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown in the scan, so callers select and
    filter freely and only the needed columns and row groups are read.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema=None, null_tokens=("", "NA"), sep: str = ","):
    """A headered CSV with both empty fields and ``NA`` read as null.

    Without a schema, types are inferred (one extra pass over the file); give a schema
    for large inputs.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    # Spark takes one null token; the empty field is null by default, so pass the other.
    tokens = [t for t in null_tokens if t != ""]
    if tokens:
        reader = reader.option("nullValue", tokens[0])
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header; the caller keeps an explicit id column since files have no order."""
    df.write.mode("errorifexists").option("header", True).csv(path)
