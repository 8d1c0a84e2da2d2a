"""Re-Pair compression of token ids: frequent pairs become rules of a small grammar."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# A pair must occur this often in a block to be worth a rule.
LEAST_COUNT = 32
BUCKETS = 1 << 18


class Grammar(NamedTuple):
    """Symbols from ``first`` on stand for the pair in their row of ``rules``."""

    first: int
    rules: np.ndarray  # (n, 2) uint32
    symbols: np.ndarray  # uint32


def compress(ids: np.ndarray, end_id: int) -> Grammar:
    """Replace frequent pairs of ``ids`` by new symbols until no pair is frequent.

    No pair starts with ``end_id`` or a symbol that ends in it, so every document starts
    at a symbol of its own. Overlapping pairs are taken from the left.
    """
    first = top = int(ids.max(initial=0)) + 1
    symbols, rules = ids.astype(np.uint32), [np.empty((0, 2), np.uint32)]
    ends = np.arange(first) == end_id  # whether a symbol's last id is the end
    while len(symbols) > 1:
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        # Counting hashes first leaves only pairs that may be frequent to be sorted.
        hashes = _hash(pairs)
        crowded = np.bincount(hashes, minlength=BUCKETS) >= LEAST_COUNT
        at = np.flatnonzero(crowded[hashes] & ~ends[symbols[:-1]])
        ordered = np.sort(pairs[at])
        starts = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
        frequent = ordered[starts[np.diff(starts, append=len(ordered)) >= LEAST_COUNT]]
        if not len(frequent):
            break
        crowded[:] = False
        crowded[_hash(frequent)] = True
        at = at[crowded[hashes[at]]]
        rule = np.searchsorted(frequent, pairs[at])
        hit = frequent[np.minimum(rule, len(frequent) - 1)] == pairs[at]
        at, rule = at[hit], rule[hit]
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        taken = (np.arange(len(at)) - run) % 2 == 0
        at, rule = at[taken], rule[taken]
        used, rule = np.unique(rule, return_inverse=True)
        symbols[at] = top + rule
        symbols = np.delete(symbols, at + 1)
        added = np.stack([frequent[used] >> np.uint64(32), frequent[used] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        rules.append(added)
        ends = np.concatenate([ends, ends[added[:, 1]]])
        top += len(added)
    return Grammar(first, np.concatenate(rules), symbols)


def _hash(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int64)


def expansion_lengths(grammar: Grammar) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.ones(grammar.first + len(grammar.rules), np.int64)
    for i, (a, b) in enumerate(grammar.rules, grammar.first):
        lengths[i] = lengths[a] + lengths[b]
    return lengths[grammar.first :]


def expand(grammar: Grammar, symbols: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for; works on any slice of the grammar's symbols."""
    while len(symbols) and symbols.max() >= grammar.first:
        nested = symbols >= grammar.first
        out = np.repeat(symbols, 1 + nested)
        at = np.flatnonzero(nested) + np.arange(int(nested.sum()))
        pair = grammar.rules[symbols[nested] - grammar.first]
        out[at], out[at + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols
