"""Compact codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Components become integers on a fixed grid, so every sum and distance is exact and the same
table gives the same codes however it is partitioned. Every part position has a codebook of
its own, fitted by Lloyd's rounds: assign each part to its nearest entry, then move each
entry to the mean of its parts.

Rounds are cheap because only changed entries count. A part whose assigned entry stayed in
place knows its exact distance from the last round, and no other entry at rest can have
come closer, so it is compared with the moved entries only. The other parts are compared
with all entries. Of equally near entries the one with the lower index wins, as in a full
comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from strata.llm.stored import remove_folder
from strata.session import run_dir

# Largest grid value that is coded. Squares of differences then sum exactly in 64 bits for
# parts of up to 512 components.
MAX_VALUE = 2**25

# Parts of a batch that are compared at once, which bounds a task's memory.
BATCH = 4096


def on_grid(vector: Column, scale: int) -> Column:
    """``vector`` as integers ``floor(scale * x)``; null if it cannot be coded."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double") * scale) <= MAX_VALUE)
    return F.when(F.forall(vector, fits), scaled.cast("array<int>"))


def reassign(parts: np.ndarray, codes: np.ndarray, errors: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> None:
    """Update ``codes`` and ``errors`` of ``parts`` (n, width) for the codebook ``entries``.

    ``moved`` tells which entries changed since the codes were last right; codes under 0 are
    not assigned yet.
    """

    def compare(rows: np.ndarray, candidates: np.ndarray) -> None:
        for entry in candidates:
            gap = parts[rows] - entries[entry]
            error = np.einsum("ij,ij->i", gap, gap)
            best, code = errors[rows], codes[rows]
            nearer = (error < best) | ((error == best) & (entry < code))
            errors[rows[nearer]], codes[rows[nearer]] = error[nearer], entry

    at_rest = (codes >= 0) & ~moved[codes]
    lost = np.flatnonzero(~at_rest)
    errors[lost], codes[lost] = np.iinfo(np.int64).max, len(entries)
    compare(np.flatnonzero(at_rest), np.flatnonzero(moved))
    compare(lost, np.arange(len(entries)))


def _state_schema(state: DataFrame) -> StructType:
    """The columns of a round's table; all may be null, as vectors and totals fill different ones."""
    whole, long = ArrayType(IntegerType()), ArrayType(LongType())
    types = {"row": state.schema["row"].dataType, "grid": whole, "codes": whole, "errors": long, "totals": long}
    return StructType([StructField(name, kind) for name, kind in types.items()])


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` with the codes and errors that follow from ``books`` (part, entry, component).

    Each task adds a row of ``totals``, the count and sums of its parts by entry, so that the
    next codebooks need no second pass over the vectors.
    """
    parts, size, width = books.shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, schema = np.zeros((parts, size, 1 + width), np.int64), None
        for batch in batches:
            schema = batch.schema
            # The last round's rows of totals hold no vector.
            batch = batch.filter(batch["grid"].is_valid())
            for block in (batch.slice(at, BATCH) for at in range(0, len(batch), BATCH)):
                grid = block["grid"].flatten().to_numpy().reshape(-1, parts, width).astype(np.int64)
                codes = block["codes"].flatten().to_numpy().reshape(-1, parts).copy()
                errors = block["errors"].flatten().to_numpy().reshape(-1, parts).copy()
                for part in range(parts):
                    reassign(grid[:, part], codes[:, part], errors[:, part], books[part], moved[part])
                    np.add.at(totals[part, :, 1:], codes[:, part], grid[:, part])
                    totals[part, :, 0] += np.bincount(codes[:, part], minlength=size)
                ends = np.arange(0, codes.size + 1, parts, dtype=np.int32)
                new = {
                    "codes": pa.ListArray.from_arrays(ends, codes.ravel()),
                    "errors": pa.ListArray.from_arrays(ends, errors.ravel()),
                }
                columns = [new.get(f.name, block[f.name]) for f in schema]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
        if schema is not None:
            last = {"totals": [totals.ravel().tolist()]}
            yield pa.RecordBatch.from_arrays([pa.array(last.get(f.name, [None]), f.type) for f in schema], schema=schema)

    return state.mapInArrow(rows, _state_schema(state))


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each used entry at the floored mean of its parts."""
    summed = (
        state.where("totals IS NOT NULL")
        .select(F.posexplode("totals").alias("at", "value"))
        .groupBy("at")
        .agg(F.sum("value").alias("value"))
        .orderBy("at")
        .collect()
    )
    parts, size, width = books.shape
    totals = np.array([r["value"] for r in summed], np.int64).reshape(parts, size, 1 + width)
    counts = totals[..., :1]
    return np.where(counts > 0, totals[..., 1:] // np.maximum(counts, 1), books)


def code_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Every vector's ``codes`` and ``errors``, one of each per part, and the codebooks.

    The codebooks are an integer array (part, entry, component on a grid of ``scale`` steps);
    an error is the squared distance from a part to its entry. The codebooks start from the
    vectors with the smallest ids and are fitted to all vectors in ``rounds`` rounds; entries
    that no part uses stay as they are.

    The result keeps all columns but ``vector_col``; input columns named ``codes`` or
    ``errors`` give way to the new ones. Left out are vectors that are null or empty, hold
    null or non-finite components or ones beyond ``MAX_VALUE / scale``, or differ in length
    from the one with the smallest id. Repeated rows each count. Where ids are equal, the
    smaller vector starts a codebook first; null ids come last. With fewer vectors than
    ``entries`` the codebooks are shorter, and without any there are no rows and no entries.
    The vectors' length must be a multiple of ``parts``.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "vector-codes")
    kept = [c for c in vectors.columns if c not in (vector_col, "codes", "errors")]
    grid = vectors.select(F.struct(*kept).alias("row"), on_grid(F.col(vector_col), scale).alias("grid")).where(F.size("grid") > 0)
    first = grid.orderBy(F.col("row")[id_col].asc_nulls_last(), "grid")
    length = len(head["grid"]) if (head := first.first()) else parts
    if length % parts:
        raise ValueError(f"Vectors of length {length} cannot be cut into {parts} equal parts")
    grid = grid.where(F.size("grid") == length)
    starts = [r["grid"] for r in first.where(F.size("grid") == length).limit(entries).collect()]
    books = np.array(starts, np.int64).reshape(len(starts), parts, length // parts).swapaxes(0, 1)

    state = grid.select(
        "row",
        "grid",
        F.array_repeat(F.lit(-1), parts).alias("codes"),
        F.array_repeat(F.lit(0).cast("long"), parts).alias("errors"),
        F.lit(None).cast("array<long>").alias("totals"),
    )
    moved = np.ones(books.shape[:2], bool)
    for done in range(rounds + 1 if starts else 0):
        _assigned(state, books, moved).write.parquet(f"{folder}/{done}")
        state = spark.read.schema(_state_schema(state)).parquet(f"{folder}/{done}")
        if done:
            remove_folder(spark, f"{folder}/{done - 1}")
        if done < rounds:
            means = _means(state, books)
            moved = (means != books).any(axis=2)
            if not moved.any():
                break  # every later round would repeat this one
            books = means
    coded = state.where("grid IS NOT NULL")
    return coded.select(*[F.col("row")[c].alias(c) for c in kept], "codes", "errors"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
