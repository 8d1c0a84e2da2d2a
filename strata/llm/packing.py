"""Packing tokenised documents into training sequences of near-equal length.

Documents are cut at the sequence capacity; the pieces that are left are dealt to the
fewest windows that hold them by Karmarkar-Karp multiway differencing: partial
partitions are merged largest imbalance first, with the fullest window of one meeting
the emptiest of the other, so the windows end nearly equal. If a window would pass the
capacity, the number of windows rises by one and the pieces are dealt again.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.word_ids import id_or_mark, unmarked, word_encoder

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)

# Pieces dealt together. Each group is packed on its own, so memory and time per group
# are fixed whatever the size of the table; a group of this many pieces already fills
# its windows to within a fraction of a percent.
GROUP_PIECES = 768
# Texts unpacked and encoded at once.
TEXTS = 512


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal ``sizes`` to ``windows`` lists of positions with near-equal sums.

    Every size starts as a partial partition of its own. The two partitions with the
    largest spread between fullest and emptiest window are merged until one is left.
    """
    if not sizes:
        return [[] for _ in range(windows)]
    # A partition holds (sum, positions) for its non-empty windows, fullest first; the
    # windows it does not list are empty.
    heap = [(-s, i, [(s, (i,))]) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    tie = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        free = windows - len(a)
        # b's fullest windows go to a's empty ones, the rest to a's least full.
        merged = b[:free]
        rest = b[free:]
        keep = len(a) - len(rest)
        merged += a[:keep]
        merged += [(x[0] + y[0], x[1] + y[1]) for x, y in zip(reversed(a[keep:]), rest, strict=True)]
        merged.sort(key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], tie, merged))
        tie += 1
    full = [list(members) for _, members in heap[0][2]]
    return full + [[] for _ in range(windows - len(full))]


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """The windows for ``sizes`` (each at most ``capacity``), none over ``capacity``."""
    if not sizes:
        return []
    windows = -(-sum(sizes) // capacity)
    while True:
        dealt = differencing(sizes, windows)
        if all(sum(sizes[i] for i in w) <= capacity for w in dealt):
            return [w for w in dealt if w]
        windows += 1


def cut(length: int, capacity: int, part: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full sequences, then a tail in parts.

    A tail longer than ``part`` is cut evenly, because windows made of several pieces
    balance far better than windows of one or two.
    """
    full = length // capacity
    pieces = [(i * capacity, capacity) for i in range(full)]
    tail, at = length - full * capacity, full * capacity
    for left in range(-(-tail // part), 0, -1):
        size = -(-tail // left)
        pieces.append((at, size))
        at, tail = at + size, tail - size
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    part: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of each document: where it starts and which sequence holds it.

    Every text is encoded whole and closed with ``end_id``; a null or empty text is just
    that id. Each id lies in exactly one piece, offsets in a sequence run from 0 without
    gaps, and no sequence is over ``capacity``. Repeated rows are packed like any other.
    An empty table gives no rows; columns other than the two named are ignored.

    Each task packs the documents it reads, so nothing is shuffled: a frequent source or
    text costs no more than any other row. Sequence ids combine the task's partition
    number with a running number and are the same when a lost task is run again.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # (piece without its place) of tails still to be dealt

        def deal(pieces: list[tuple]) -> Iterator[tuple]:
            nonlocal sequence
            for window in pack([p[2] for p in pieces], capacity):
                offset = 0
                for i in window:
                    yield (*pieces[i], sequence, offset)
                    offset += pieces[i][2]
                sequence += 1

        def packed(out: list[tuple]) -> pa.RecordBatch:
            names = [c.split()[0] for c in PIECES_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names)

        for batch in batches:
            # A batch stays in its compact form but for the texts at hand.
            for at in range(0, batch.num_rows, TEXTS):
                out: list[tuple] = []
                doc_ids, texts = (c.to_pylist() for c in batch.slice(at, TEXTS).columns)
                for doc_id, ids in zip(doc_ids, encode(texts), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start, length in cut(len(ids), capacity, part):
                        crc = zlib.crc32(ids[start : start + length])
                        piece = (doc_id, start, length, crc, len(ids))
                        if length == capacity:
                            out.append((*piece, sequence, 0))
                            sequence += 1
                        else:
                            waiting.append(piece)
                    if len(waiting) >= GROUP_PIECES:
                        out += deal(waiting)
                        waiting = []
                if out:
                    yield packed(out)
        if waiting:
            yield packed(list(deal(waiting)))

    source = docs.select(id_or_mark(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(rows, PIECES_SCHEMA).withColumn("doc_id", unmarked("doc_id"))
