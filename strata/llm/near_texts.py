"""Near-duplicate texts: all pairs over a Jaccard similarity of their word shingles.

Sets that similar agree in some block of their parity sketches (``parity_sketch``), so
only texts that share a block are compared. The first text of each block is checked
against the others; that joins groups of copies without comparing all their pairs. Texts
of a block that are then still apart are compared by short sketches, whose distance is
never more than that of the sets, and the pairs that pass are checked on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.parity_sketch import Bands, folded, shingle_sets, signatures, sketch, sketch_words
from strata.llm.stored import stored

SETS = "id long, size int, low long, high long, brief binary, sketch binary"

# Least 64-bit words of the brief sketch that goes along with every shared block. Pairs that
# pass it are compared by longer sketches.
BRIEF_WORDS = 8

# Characters of the texts whose sets are built together.
PART_CHARS = 1_000_000
# Texts of one block that are compared in one place; fuller blocks are dealt to several.
PART_ROWS = 2048
# Size of the filter that finds the texts whose sets are needed.
FILTER_BITS = 1 << 20
# Sets that a task remembers, to send the blocks of exact copies only once.
MAX_SEEN = 500_000


def _in_parts(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows of ``frame`` in order, a few at a time: at most 256, fewer of long texts."""
    part = frame["text"].str.len().fillna(0).cumsum() // PART_CHARS + np.arange(len(frame)) // 256
    for _, rows in frame.groupby(part.to_numpy(), sort=False):
        yield rows


def near_texts(
    docs: DataFrame, percent: int = 75, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for every row.

    A text's set holds its distinct runs of ``shingle`` words, or all its words as one run
    if there are fewer. Two texts link if their sets share at least ``percent`` of all they
    hold; ``component_id`` is the least id reachable by links. Texts that are null or have
    no words have an empty set, link with nothing and keep their own id. Rows that repeat
    an id count as one text with several sets; a null id links with nothing. Shingles are
    compared by 64-bit hash.
    """
    bands = Bands(percent)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (part for whole in frames for part in _in_parts(whole)):
            rows = []
            for own, s in zip(frame["id"], shingle_sets(frame["text"], shingle), strict=True):
                both = np.array([np.bitwise_xor.reduce(s), (s >> np.uint64(1)).sum()], np.uint64).view(np.int64)
                rows.append((own, len(s), *both, *(sketch(s, n).tobytes() for n in (brief_words(len(s)), sketch_words(len(s))))))
            yield pd.DataFrame(rows, columns=["id", "size", "low", "high", "brief", "sketch"]).astype({"id": "Int64"})

    sets = stored(texts.mapInPandas(describe, SETS))
    filled = sets.where("size > 0 and id is not null")
    # Exact copies hang on the least of their ids, which stands for them from here on.
    copies = filled.groupBy("size", "low", "high").agg(F.min("id").alias("least"))
    same = filled.join(copies, ["size", "low", "high"]).select(F.col("id").alias("a"), F.col("least").alias("b"))
    sketches = filled.groupBy("id", "size", "low", "high").agg(F.first("brief").alias("brief"), F.first("sketch").alias("sketch"))

    shared = stored(_shared_blocks(texts.where("id is not null"), bands, shingle))
    first = _similar_sketches(shared.select(F.col("node").alias("a"), F.col("leader").alias("b")), sketches, bands)
    links = _verified(first, texts, shingle, percent).unionByName(same)
    near = stored(connected_components(links))
    rest = _similar_sketches(_still_apart(shared, near, sketches, bands), sketches, bands)
    rest = _verified(rest, texts, shingle, percent)
    of = lambda name, base: near.select(F.col("node").alias(name), F.col("component").alias(base))
    apart = rest.join(of("a", "x"), "a", "left").join(of("b", "y"), "b", "left")
    merged = connected_components(apart.select(F.coalesce("x", "a").alias("a"), F.coalesce("y", "b").alias("b")))
    merged = merged.select(F.col("node").alias("first"), F.col("component").alias("component_id"))
    return (
        sets.join(of("id", "first"), "id", "left")
        .withColumn("first", F.when(F.col("size") > 0, F.coalesce("first", "id")))
        .join(merged, "first", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("size").cast("long").alias("n_shingles"),
            F.coalesce("component_id", "first", "id").alias("component_id"),
        )
    )


def brief_words(size: int) -> int:
    """Words of the brief sketch of a text with ``size`` shingles, a power of two.

    Unrelated texts differ in about half of its bits. With a bit for each 1.25 shingles that
    is well over what similar texts may differ in, whatever their size.
    """
    return max(BRIEF_WORDS, 1 << (-(-size // 80) - 1).bit_length())


def _shared_blocks(texts: DataFrame, bands: Bands, shingle: int) -> DataFrame:
    """(block, node, leader) for each text in a block that another text has too."""

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for part in (part for whole in frames for part in _in_parts(whole)):
            ids, blocks = [], []
            for own, s in zip(part["id"], shingle_sets(part["text"], shingle), strict=True):
                key = hash((len(s), int(np.bitwise_xor.reduce(s)), int((s >> np.uint64(1)).sum())))
                if len(s) and key not in seen:
                    seen.add(key)
                    blocks.append(signatures(s, bands))
                    ids.append(np.full(len(blocks[-1]), own))
            if len(seen) > MAX_SEEN:
                seen.clear()
            if ids:
                yield pd.DataFrame({"block": np.concatenate(blocks).view(np.int64), "node": np.concatenate(ids)})

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Only the first text of each block is kept, so a crowded block takes no more room.
        blocks, leaders, told = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
        waiting: list[pd.DataFrame] = []

        def settle() -> pd.DataFrame:
            nonlocal blocks, leaders, told, waiting
            old = len(blocks)
            block = np.concatenate([blocks, *(w["block"] for w in waiting)])
            node = np.concatenate([leaders, *(w["node"] for w in waiting)])
            order = np.argsort(block, kind="stable")
            starts = np.flatnonzero(np.diff(block[order], prepend=~block[order[:1]]) != 0)
            counts = np.diff(np.append(starts, len(order)))
            leader = np.empty_like(node)
            leader[order] = np.repeat(node[order[starts]], counts)
            crowded = np.zeros(len(node), bool)
            crowded[order] = np.repeat(counts > 1, counts)
            known = np.concatenate([told, np.zeros(len(node) - old, bool)])
            out = crowded & ~known
            firsts = order[starts]
            blocks, leaders, told = block[firsts], node[firsts], known[firsts] | (counts > 1)
            waiting = []
            return pd.DataFrame({"block": block[out], "node": node[out], "leader": leader[out]})

        rows = 0
        for frame in frames:
            waiting.append(frame)
            rows += len(frame)
            if rows > max(1_000_000, len(blocks)):
                rows = 0
                yield settle()
        if waiting:
            yield settle()

    sent = texts.mapInPandas(send, "block long, node long")
    return sent.repartition("block").mapInPandas(gather, "block long, node long, leader long")


def _similar_sketches(pairs: DataFrame, sketches: DataFrame, bands: Bands) -> DataFrame:
    """The distinct pairs (a, b) that sizes and short sketches leave possible."""

    @F.pandas_udf("boolean")
    def possible(size_a: pd.Series, size_b: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        lengths = np.minimum(a.map(len), b.map(len)).to_numpy() // 8
        out = np.zeros(len(a), bool)
        for words in np.unique(lengths):
            at = np.flatnonzero(lengths == words)
            left, right = (np.stack([folded(x, words) for x in own.iloc[at]]) for own in (a, b))
            out[at] = _possible(size_a.to_numpy()[at], size_b.to_numpy()[at], left, right, bands)
        return pd.Series(out)

    side = lambda name: sketches.select(
        F.col("id").alias(name), F.col("size").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}")
    )
    return (
        pairs.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .join(side("a"), "a")
        .join(side("b"), "b")
        .where(possible("size_a", "size_b", "sketch_a", "sketch_b"))
        .select("a", "b")
        .distinct()
    )


def _possible(size_a: np.ndarray, size_b: np.ndarray, a: np.ndarray, b: np.ndarray, bands: Bands) -> np.ndarray:
    near = 100 * np.minimum(size_a, size_b) >= bands.share * np.maximum(size_a, size_b)
    near[near] = np.bitwise_count(a[near] ^ b[near]).sum(1) <= bands.differ(size_a[near].astype(int) + size_b[near])
    return near


def _still_apart(shared: DataFrame, near: DataFrame, sketches: DataFrame, bands: Bands) -> DataFrame:
    """Possible pairs of texts that share a block and are not in one component yet."""
    of = lambda name, base: near.select(F.col("node").alias(name), F.col("component").alias(base))
    # Few pairs of a text and the first of its block tell which blocks are mixed.
    split = (
        shared.where("node != leader")
        .select("node", "leader")
        .distinct()
        .join(of("node", "x"), "node", "left")
        .join(of("leader", "y"), "leader", "left")
        .where(F.coalesce("x", "node") != F.coalesce("y", "leader"))
        .select("node", "leader")
    )
    mixed = shared.join(split, ["node", "leader"], "left_semi").select("block").distinct()
    members = stored(shared.select("block", "node").join(mixed, "block", "left_semi"))
    crowded = members.groupBy("block").count().where(F.col("count") > PART_ROWS)
    crowded = crowded.select("block", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts"))
    # A crowded block is dealt to parts, and each two of its parts meet in one place.
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    about = sketches.select(F.col("id").alias("node"), "size", "brief").join(near, "node", "left")
    places = (
        members.join(crowded, "block", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .join(about.withColumn("component", F.coalesce("component", "node")), "node")
        .select(
            "block",
            F.least("own", "other").alias("p"),
            F.greatest("own", "other").alias("q"),
            *("own", "node", "component", "size", "brief"),
        )
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left_over: pd.DataFrame | None = None
        for frame in _with_end(frames):
            if frame is None:
                whole, left_over = left_over, None
            else:
                rows = frame if left_over is None else pd.concat([left_over, frame], ignore_index=True)
                last = (rows[["block", "p", "q"]] == rows[["block", "p", "q"]].iloc[-1]).all(axis=1).to_numpy()
                whole, left_over = rows[~last], rows[last]
            if whole is not None and len(whole):
                yield _pairs_in_places(whole, bands)

    dealt = places.repartition("block", "p", "q").sortWithinPartitions("block", "p", "q")
    return dealt.mapInPandas(compare, "a long, b long").distinct()


def _with_end(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from frames
    yield None


def _pairs_in_places(rows: pd.DataFrame, bands: Bands) -> pd.DataFrame:
    """Possible pairs among rows of one place; ``rows`` are sorted by place."""
    place = np.cumsum((rows[["block", "p", "q"]].diff() != 0).any(axis=1).to_numpy())
    node, component, size, own = (rows[c].to_numpy() for c in ("node", "component", "size", "own"))
    once = (rows["p"] == rows["q"]).to_numpy()
    words = (rows["brief"].str.len() // 8).to_numpy()
    # All brief sketches that are long enough, folded to each length that occurs.
    briefs = {}
    for length in np.unique(words):
        enough = np.flatnonzero(words >= length)
        briefs[length] = np.zeros(len(rows), np.int64), np.stack([folded(b, length) for b in rows["brief"].iloc[enough]])
        briefs[length][0][enough] = np.arange(len(enough))
    found = []
    at = np.arange(len(rows))
    for step in range(1, len(rows)):
        at = at[at + step < len(rows)]
        at = at[place[at] == place[at + step]]
        if not len(at):
            break
        to = at + step
        apart = (component[at] != component[to]) & (once[at] | (own[at] != own[to]))
        i, j = at[apart], to[apart]
        hit = np.zeros(len(i), bool)
        shorter = np.minimum(words[i], words[j])
        for length in np.unique(shorter):
            own_length, (row, brief) = shorter == length, briefs[length]
            x, y = i[own_length], j[own_length]
            hit[own_length] = _possible(size[x], size[y], brief[row[x]], brief[row[y]], bands)
        found.append(np.stack([np.maximum(node[i[hit]], node[j[hit]]), np.minimum(node[i[hit]], node[j[hit]])], 1))
    pairs = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.int64)
    return pd.DataFrame(pairs, columns=["a", "b"])


def _verified(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough.

    Sets are built again for the texts that the pairs name. A filter of fixed size drops
    most others before anything is shuffled.
    """
    pairs = stored(pairs)
    named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).cast("int")
    wanted = np.zeros(FILTER_BITS, bool)
    wanted[named.select(bit.alias("bit")).distinct().toPandas()["bit"].to_numpy()] = True
    packed = np.packbits(wanted)

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = np.unpackbits(packed).astype(bool)
        for frame in frames:
            for own in _in_parts(frame[wanted[frame["bit"].to_numpy()]]):
                sets = [s.view(np.int64) for s in shingle_sets(own["text"], shingle)]
                yield pd.DataFrame({"id": own["id"], "set": pd.Series(sets, own.index, dtype=object)})

    source = texts.where("id is not null").select("id", "text", bit.alias("bit"))
    sets = source.mapInPandas(build, "id long, set array<long>").join(named, "id", "left_semi")
    shared = F.size(F.array_intersect("x", "y"))
    return stored(
        pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("set").alias("y")), "b")
        .where(100 * shared >= percent * (F.size("x") + F.size("y") - shared))
        .select("a", "b")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the least id.

    Texts without near copies stay as they are, those without words and with null ids
    included; of rows that repeat both id and text, one stays. Different texts that share
    an id are judged each on its own.
    """
    text = F.xxhash64(F.col(text_col).cast("string")).alias("__text")
    known = docs.where(F.col(id_col).isNotNull()).select(id_col, text)
    ranges = known.groupBy(id_col).agg(F.min("__text").alias("low"), F.max("__text").alias("high"))
    if ranges.where("low < high").isEmpty():
        return _one_of_each_id(docs, id_col, text_col)
    # Numbers in the order of the ids, one for each text of an id.
    ordered = known.distinct().repartitionByRange(id_col).sortWithinPartitions(id_col, "__text")
    numbers = stored(ordered.withColumn("__number", F.monotonically_increasing_id()))
    numbered = stored(docs.select("*", text).join(numbers, [id_col, "__text"], "left"))
    return _one_of_each_id(numbered, "__number", text_col).select(*[F.col(f"`{c}`") for c in docs.columns])


def _one_of_each_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``keep_one_of_each`` for ids that stand for one text each."""
    groups = near_texts(docs, id_col=id_col, text_col=text_col).where(F.col(id_col).isNotNull())
    marks = stored(
        groups.groupBy(id_col)
        .agg(F.bool_or(F.col(id_col) != F.col("component_id")).alias("copy"), F.count(F.lit(1)).alias("rows"))
        .where("copy or rows > 1")
        .select(F.col(id_col), F.col("copy").alias("__copy"))
    )
    marked = docs.join(marks, id_col, "left").select(*[docs[c] for c in docs.columns], "__copy")
    repeated = marked.where("not __copy").dropDuplicates([id_col])
    return marked.where("__copy is null").unionByName(repeated).drop("__copy")
