"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np

from strata.llm import near_texts


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def brute_groups(texts):
    sets, least = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((least[i], least[j]))
                least = [x if root == y else root for root in least]
    return [(i, len(s), least[i]) for i, s in enumerate(sets)]


def test_groups_equal_all_pairs(spark):
    """Texts of up to 3,000 words share a passage; some are copies with more or fewer changes."""
    rng = np.random.default_rng(9)
    shared = " ".join(f"s{n}" for n in range(150))
    texts = [None, "", " \n", "one two", "One  two", "a b c d e"]
    for size in (3, 6, 60, 700, 1100, 3000):
        for _ in range(5):
            words = [f"w{n}" for n in rng.integers(0, 10**6, size)]
            texts.append(f"{' '.join(words)} {shared}")
            for changes in (0, 1, size // 60, size // 33, size // 25, size // 8):
                copy = list(words)
                for at in rng.integers(0, size, changes):
                    copy[at] = f"x{rng.integers(10**6)}"
                texts.append(f"{' '.join(copy)} {shared}")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    assert sorted(map(tuple, near_texts.near_texts(df).collect())) == brute_groups(texts)
