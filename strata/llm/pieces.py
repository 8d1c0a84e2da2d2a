"""SentencePiece encoding and decoding through a table of distinct chunks.

No piece of the vocabulary has a white-space marker after another character, so no merge
crosses from one marked word into the next. A text is therefore cut before each run of
markers, every distinct chunk is segmented once per task, and the ids are joined back by
position. The result equals encoding the whole text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space inside pieces

# Distinct chunks kept by a task before its table is emptied; about 200 MB.
MAX_CHUNKS = 1_000_000

_CHUNK = re.compile(f"[ {MARK}]+[^ {MARK}]*")


def _processor(model_file: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def crosses_markers(model_file: str) -> bool:
    """Whether some piece joins a character to a following white-space marker."""
    model = _processor(model_file)
    return any(re.search(f"[^{MARK}]{MARK}", model.id_to_piece(i)) for i in range(model.get_piece_size()))


def chunks(text: str) -> list[str]:
    """The marked words of a text, each without the one space that encoding puts first."""
    if "  " in text or MARK in text or text[0] == " " or text[-1] == " ":
        return [c[1:] for c in _CHUNK.findall(" " + text)]
    return text.split(" ")


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` without its text, with the text's ids as an array in column ``name``.

    Ids are those of the sentencepiece library for the whole text, without begin or end
    ids and without sampling. Null and empty texts give an empty array. Other columns and
    repeated rows are kept as they are; a column already called ``name`` is replaced.
    Raises ValueError for a vocabulary whose pieces cross white space.
    """
    if crosses_markers(model_file):
        raise ValueError("this vocabulary has pieces that cross white space")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _processor(model_file)
        lone = array("i", [model.piece_to_id(MARK)]).tobytes()  # a marker with no word after it
        table: dict[str, bytes] = {"": lone}
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                if len(table) > MAX_CHUNKS:
                    table.clear()
                    table[""] = lone
                split = [chunks(t) if t else [] for t in batch.column(0).to_pylist()]
                found = [list(map(table.get, own)) for own in split]
                unseen = {c for own, ids in zip(split, found, strict=True) if None in ids for c in own}
                new = list(unseen - table.keys())
                encoded = model.encode(new, num_threads=1) if new else []
                table.update(zip(new, (array("i", ids).tobytes() for ids in encoded), strict=True))
                joined = [
                    b"".join([table[c] for c in own] if None in ids else ids)
                    for own, ids in zip(split, found, strict=True)
                ]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in joined)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(joined), np.int32)))
                fields = [*list(batch.schema)[1:], pa.field(name, ids.type)]
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], ids], schema=pa.schema(fields))

    kept = [c for c in docs.columns if c.lower() not in (text_col.lower(), name.lower())]
    source = docs.select(F.col(text_col).cast("string").alias("\u0000text"), *[F.col(f"`{c}`") for c in kept])
    schema = docs.select(*[F.col(f"`{c}`") for c in kept], F.array(F.lit(0)).alias(name)).schema
    return source.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_file: str, ids_col: str = "ids", name: str = "text") -> DataFrame:
    """``encoded`` with the text that the library decodes from each row's whole id array."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _processor(model_file)
        for ids in batches:
            yield pd.Series([model.decode(own.tolist()) if own is not None and len(own) else "" for own in ids])

    return encoded.withColumn(name, decode(ids_col))
