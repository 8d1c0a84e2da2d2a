"""Keys, constraints and ranking as DataFrame plans.

Constraints that a database would enforce on write become queries that return the
offending rows, so a job can quarantine them instead of failing the whole load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import col_

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def global_row_number(df: DataFrame, order: list, name: str = "rn", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` without pulling them into one partition.

    ``row_number()`` over an unpartitioned window sorts everything in a single task.
    Here the rows are range-partitioned and sorted within partitions, each row takes
    its position inside its partition, and the per-partition counts (one small row
    per partition) are turned into offsets and broadcast back. The sorted data is
    checkpointed to the shared folder first so that both passes see the same
    partitioning even if executors are lost. Ties in ``order`` are broken
    arbitrarily, so pass a total order when the numbers must be repeatable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [c if not isinstance(c, str) else F.col(c) for c in order]
    staged = (
        df.repartitionByRange(n, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    staged = staged.withColumn("__pid", F.shiftright("__mid", _LOCAL_BITS)).withColumn(
        "__pos", F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = staged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"))
    # One row per partition: a window over it is tiny.
    offsets = counts.withColumn(
        "__off",
        F.coalesce(
            F.sum("__cnt").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__pid", "__off")
    return (
        staged.join(F.broadcast(offsets), "__pid")
        .withColumn(name, F.col("__off") + F.col("__pos") + 1)
        .drop("__mid", "__pid", "__pos", "__off")
    )


def dense_codes(values: DataFrame, col: str, name: str = "code") -> DataFrame:
    """Number the distinct values of ``col`` 1..n in ascending order.

    Meant for dictionaries (distinct types, states): one row per distinct value, so the
    ordering window sees only the dictionary, never the fact rows.
    """
    d = values.select(col).where(F.col(col).isNotNull()).distinct()
    return d.withColumn(name, F.row_number().over(Window.orderBy(col)).cast("int"))


def key_violations(df: DataFrame, key: list, table_name: str) -> DataFrame:
    """Primary-key check: keys that are null in any part, or occur more than once.

    Returns (table_name, key_text, n_rows); key_text joins the parts with '|' and is null
    when any part is null, so all null-key rows of a table form one row.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    key_text = F.when(~any_null, F.concat_ws("|", *[F.col(k).cast("string") for k in key]))
    return (
        df.select(key_text.alias("key_text"))
        .groupBy("key_text")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("key_text").isNull() | (F.col("n_rows") > 1))
        .select(F.lit(table_name).alias("table_name"), "key_text", "n_rows")
    )


def fk_violations(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, check_name: str) -> DataFrame:
    """Foreign-key check: child values with no parent row. A null child value passes.

    The parent keys are deduplicated before the anti join, so repeated parent keys
    still count as one match and do not multiply rows.
    """
    keys = parent.select(F.col(parent_col).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    return (
        child.select(F.col(child_col).alias("child_value"))
        .where(F.col("child_value").isNotNull())
        .join(keys, F.col("child_value") == F.col("__k"), "left_anti")
        .groupBy("child_value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(check_name).alias("check_name"), "child_value", "n_rows")
    )


def key_counts(df: DataFrame, key: list, name: str = "__key_n") -> DataFrame:
    """Attach how many rows share each row's key.

    Counted with a partial aggregate and joined back rather than a window, so one hot
    key never has to be sorted inside a single task. Null keys count as one group.
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias(name))
    cond = [df[k].eqNullSafe(counts[k]) for k in key]
    out = df.join(counts, cond, "left")
    for k in key:
        out = out.drop(counts[k])
    return out


def first_failure(checks: list) -> Column:
    """Name of the first failing check. ``checks`` is a list of (name, passed Column)."""
    expr = None
    for name, passed in checks:
        cond = ~F.coalesce(passed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def update_where(df: DataFrame, cond: Column, assignments: dict) -> DataFrame:
    """Conditional assignment in which every right-hand side sees the old row.

    All assignments are built from the input columns and applied in one projection, so
    updating ``state`` does not change what the ``phone`` rule sees.
    """
    return df.withColumns({k: F.when(cond, v).otherwise(F.col(k)) for k, v in assignments.items()})


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table (a global aggregate) to every row of ``df``.

    The one-row side is broadcast and joined on a constant key, so ``df`` is never
    shuffled for it.
    """
    return df.withColumn("__one_key", F.lit(0)).join(
        F.broadcast(one_row.withColumn("__one_key", F.lit(0))), "__one_key"
    ).drop("__one_key")
