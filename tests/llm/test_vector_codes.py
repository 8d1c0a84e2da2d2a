"""Vector codes against Lloyd's rounds that compare every part with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from strata.llm import jobs, vector_codes


def lloyd(vectors, parts, entries, rounds, scale):
    grid = np.array([[math.floor(scale * x) for x in v] for v in vectors]).reshape(len(vectors), parts, -1)
    books = grid[:entries].swapaxes(0, 1).copy()
    for last in [False] * rounds + [True]:
        gaps = ((grid[:, :, None] - books[None]) ** 2).sum(-1)
        codes, errors = gaps.argmin(-1), gaps.min(-1)
        if last:
            return codes.tolist(), errors.tolist(), books
        for part in range(parts):
            for entry in range(books.shape[1]):
                own = grid[codes[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(0) // len(own)


@pytest.mark.parametrize("rounds", [0, 1, 6, 60])
def test_codes_equal_full_comparison(spark, rounds):
    rng = np.random.default_rng(rounds)
    # Few distinct values give ties and repeated vectors; 60 rounds reach a standstill.
    vectors = (rng.integers(-3, 4, (300, 12)) / 2).tolist()
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(5)
    coded, books = vector_codes.code_vectors(df, parts=4, entries=7, rounds=rounds, scale=10)
    rows = sorted(coded.collect())
    codes, errors, expected = lloyd(vectors, 4, 7, rounds, 10)
    assert [r["codes"] for r in rows] == codes
    assert [r["errors"] for r in rows] == errors
    assert (books == expected).all()


def test_odd_vectors_are_left_out(spark):
    good = [0.5, -0.5]
    rows = [
        (7, good, "a"),
        (7, good, "a"),
        (None, good, None),
        (8, None, "a"),
        (9, [], "a"),
        (10, [1.0, None], "a"),
        (11, [math.nan, 1.0], "a"),
        (12, [math.inf, 1.0], "a"),
        (13, [1e300, 1.0], "a"),
        (14, [1.0, 1.0, 1.0, 1.0], "a"),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, grid string")
    coded, _ = vector_codes.code_vectors(df, parts=2)
    assert coded.columns == ["vec_id", "grid", "codes", "errors"]
    assert sorted(map(str, coded.collect())) == sorted(
        f"Row(vec_id={i}, grid={g!r}, codes=[0, 0], errors=[0, 0])" for i, g in [(7, "a"), (7, "a"), (None, None)]
    )


def test_no_vectors(spark):
    coded, books = vector_codes.code_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert coded.count() == 0 and books.size == 0


def test_parts_must_divide_the_length(spark):
    with pytest.raises(ValueError, match="length 3"):
        vector_codes.code_vectors(spark.createDataFrame([(1, [1.0, 2.0, 3.0])], "vec_id long, embedding array<float>"))


def test_job_writes_codes_as_hex_and_adds_errors_by_label(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.1, (120, 16)).astype(np.float32).tolist()
    labels = [None if i % 5 == 0 else i % 3 for i in range(120)]
    spark.createDataFrame(
        [(i, v, label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))],
        "vec_id long, embedding array<float>, label int",
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = {r["vec_id"]: r for r in jobs.vector_codes_job(spark, str(tmp_path)).collect()}
    codes, errors, books = lloyd(vectors, 8, 16, 6, 4096)
    for i, r in rows.items():
        assert r["code"] == "".join(f"{c:02x}" for c in codes[i])
        assert r["error"] == sum(errors[i])
        assert r["label_error"] == sum(sum(e) for e, label in zip(errors, labels, strict=True) if label == labels[i])
        assert r["codebooks_sha256"] == vector_codes.codebooks_digest(books)
    assert len(rows) == 120
