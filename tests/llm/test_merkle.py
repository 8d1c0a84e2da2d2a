"""The manifest against trees that are built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm import jobs, merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


def beside(tree, i):
    steps = []
    for level in tree[:-1]:
        first = i // 8 * 8
        steps.append(("".join(level[first:i]), "".join(level[i + 1 : first + 8])))
        i //= 8
    return steps


def expected(rows):
    """Sorted (leaf, subroot, root, proof) for rows of (tree, key, leaf)."""
    trees = {}
    for tree, key, leaf in sorted(rows, key=lambda r: (r[1] is not None, r[1], r[2])):
        trees.setdefault(tree, []).append(leaf)
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    built = [levels(trees[t]) for t in names]
    top = levels([t[-1][0] for t in built])
    return sorted(
        (leaf, tree[-1][0], top[-1][0], beside(tree, i) + beside(top, k))
        for k, tree in enumerate(built)
        for i, leaf in enumerate(tree[0])
    )


# 513 and 4,097 leaves leave one node alone on every level; 512 fill a stretch exactly.
@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1, "é": 8, "z": 2}, {"a": 513, "b": 512, "c": 4097}, dict.fromkeys("abcdefghijk", 3)])
def test_proofs_equal_trees_built_in_python(spark, sizes):
    rows = [(tree, key, digest(f"{tree}{key}")) for tree, size in sizes.items() for key in range(size)]
    got = merkle.prove_rows(spark.createDataFrame(rows, "lang string, id long, leaf string"), "lang", "id", "leaf")
    folded = got.withColumn("folded", merkle.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in folded) == expected(rows)
    assert all(r["folded"] == r["root"] for r in folded)


def test_repeated_rows_null_keys_and_clashing_names(spark):
    rows = [("en", 1, "a" * 64, "x"), ("en", 1, "a" * 64, "x"), ("en", None, "b" * 64, None), ("en", 1, "c" * 64, "y")]
    df = spark.createDataFrame(rows, "tree string, index long, digest string, root string")
    got = merkle.prove_rows(df, "tree", "index", "digest")
    assert got.columns == ["tree", "index", "digest", "subroot", "root", "proof"]
    assert sorted(r["digest"] for r in got.collect()) == sorted(r[2] for r in rows)
    assert {r["root"] for r in got.collect()} == {digest("b" * 64 + "a" * 128 + "c" * 64)}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "lang string, id long, leaf string")
    assert merkle.prove_rows(empty, "lang", "id", "leaf").count() == 0


def test_leaf_digest_tells_nulls_and_field_borders_apart(spark):
    df = spark.createDataFrame([(1, None, "é"), (1, "", "-")], "n long, a string, b string")
    got = [r[0] for r in df.select(merkle.leaf_digest(*map(F.col, df.columns))).collect()]
    assert got == [digest("1:1-2:é"), digest("1:10:1:-")]


def test_audit_finds_exactly_the_altered_documents(spark, tmp_path):
    texts = ["no capitals", "Some Capitals", None, "", "É only"] * 6
    docs = [(i, text, ["en", None][i % 2], "web", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    got = jobs.audit_documents_job(spark, str(tmp_path)).join(spark.read.parquet(f"{tmp_path}/documents.parquet"), "doc_id")
    touched = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    rows = got.withColumn("touched", touched).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert r["verified"] == (not (r["touched"] and r["text"] == "Some Capitals"))
        fields = [r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"]]
        assert r["leaf"] == digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))
