"""Binary token files: documents in id order, compressed by a grammar for each block.

A file is a Parquet table with one row for each block of a shard, so it can lie in any
store that Spark reaches. A block holds its documents' ids and token counts and its
token ids as a Re-Pair grammar (rules and symbols). With the lengths that rules expand
to, one document can be decoded without the rest of its block.

Columns: ``shard``, ``block`` (their order is that of the documents), ``doc_ids`` (int64, the lowest for null),
``counts`` (uint32), ``first`` (lowest symbol that is a rule), ``rules`` (uint32 pairs),
``symbols`` (uint32) and ``n_ids``; all arrays are little-endian.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from strata.llm.grammar import Grammar, compress, expand, expansion_lengths
from strata.llm.word_ids import id_or_mark, unmarked, word_encoder

# Ids gathered before a block is closed; bounds the memory of writer and reader.
BLOCK_IDS = 500_000

FILE_SCHEMA = (
    "shard int, block int, doc_ids binary, counts binary, first long, rules binary, symbols binary, n_ids long"
)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, close it with ``end_id`` and write the files to ``path``.

    Documents are ordered by id over all shards, null ids first and repeated ids by text.
    A null or empty text is just the end id. An empty table gives files without blocks.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, shard, block = word_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        names: list[int] = []
        ids: list[np.ndarray] = []

        def close() -> pd.DataFrame:
            nonlocal block, names, ids
            packed = compress(np.concatenate(ids), end_id)
            counts = np.fromiter(map(len, ids), "<u4", len(ids))
            row = (
                shard,
                block,
                np.array(names, "<i8").tobytes(),
                counts.tobytes(),
                packed.first,
                packed.rules.astype("<u4").tobytes(),
                packed.symbols.astype("<u4").tobytes(),
                int(counts.sum()),
            )
            block, names, ids = block + 1, [], []
            return pd.DataFrame([row], columns=[c.split()[0] for c in FILE_SCHEMA.split(", ")])

        gathered = 0
        for frame in frames:
            for at in range(0, len(frame), 256):
                part = frame.iloc[at : at + 256]
                own = [np.append(x, np.uint32(end_id)) for x in encode(part["text"].tolist())]
                names += part["id"].tolist()
                ids += own
                gathered += sum(map(len, own))
                if gathered >= BLOCK_IDS:
                    gathered = 0
                    yield close()
        if ids:
            yield close()

    ordered = (
        docs.select(id_or_mark(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    ordered.mapInPandas(write, FILE_SCHEMA).write.parquet(path)


def document_ids(row: dict, position: int) -> np.ndarray:
    """The ids of one document of a block row, decoding only the symbols that cover it."""
    grammar = _grammar(row)
    counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
    start = int(counts[:position].sum())
    lengths = np.concatenate([np.ones(grammar.first, np.int64), expansion_lengths(grammar)])[grammar.symbols]
    ends = np.cumsum(lengths)
    first, last = np.searchsorted(ends, [start, start + counts[position] - 1], side="right")
    return expand(grammar, grammar.symbols[first : last + 1])


def _grammar(row: dict) -> Grammar:
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    return Grammar(int(row["first"]), rules, np.frombuffer(row["symbols"], "<u4"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian uint32."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)

    def so_far(window: WindowSpec) -> Column:
        total = F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(total, F.lit(0))

    # One row for each shard, then one for each block: no window sees the documents.
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shards = shards.select("shard", so_far(Window.orderBy("shard")).alias("shard_start"))
    starts = (
        files.select("shard", "block", "n_ids")
        .withColumn("block_start", so_far(Window.partitionBy("shard").orderBy("block")))
        .join(shards, "shard")
        .select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("start"))
    )

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                grammar = _grammar(row)
                ids = expand(grammar, grammar.symbols).astype("<u4")
                counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
                ends = np.cumsum(counts)
                crcs = [zlib.crc32(ids[end - n : end]) for end, n in zip(ends, counts, strict=True)]
                yield pd.DataFrame(
                    {
                        "doc_id": np.frombuffer(row["doc_ids"], "<i8"),
                        "start": row["start"] + ends - counts,
                        "n_tokens": counts,
                        "ids_crc32": crcs,
                    }
                )

    columns = ["start", "doc_ids", "counts", "first", "rules", "symbols"]
    return (
        files.join(starts, ["shard", "block"])
        .select(columns)
        .mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
        .withColumn("doc_id", unmarked("doc_id"))
    )
