"""Text quality rules run as a short-circuit cascade.

Every rule is a Column over the text that is true when the text must go. Each is timed
on a bounded sample, which also shows how much it rejects, and the cascade then tries the
rules in order of rejections per second, so most bad texts leave before a costly rule
looks at them. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also inside functions over arrays."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The text's words, split at ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def word_chars(own: Column) -> Column:
    return F.length(F.array_join(own, "")).cast("long")


def symbols(text: Column) -> Column:
    """How many of the characters ``#*$%&|<>`` the text holds."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{SYMBOLS}]+", "")).cast("long")


def lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def duplicate_lines(own: Column) -> Column:
    """How many lines equal an earlier one."""
    return (F.size(own) - F.size(F.array_distinct(own))).cast("long")


def repeated_words(own: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Windows are compared by 64-bit hash and found again by sorting, so the cost grows
    with n log n also for very long or very repetitive texts.
    """

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - 3),
            lambda i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)),
        )

    def positions(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(s: Column) -> Column:
            again = F.filter(
                s,
                lambda x, j: F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False)),
            )
            return F.array_sort(F.transform(again, lambda x: x["i"]))

        return let(ordered, twice)

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - x, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def count(found: Column) -> Column:
        unique = F.size(F.array_distinct(found)) == F.size(found)
        return F.when(unique, F.lit(0)).otherwise(let(positions(found), covered))

    hashed = F.transform(own, lambda w: F.xxhash64(w))
    return F.when(F.size(own) < 4, F.lit(0)).otherwise(let(let(hashed, windows), count)).cast("long")


def letters(text: Column) -> Column:
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"\P{L}+", "")).cast("long")


def standard_rules(text: Column) -> dict[str, Column]:
    """Rules that ordinary prose in any alphabetic language passes with room to spare."""
    return {
        "few_words": F.size(words(text)) < 50,
        "repeated_words": let(words(text), lambda w: 100 * repeated_words(w) > 50 * F.size(w)),
        "symbols": 10 * symbols(text) > F.size(words(text)),
        "repeated_lines": let(lines(text), lambda own: 100 * duplicate_lines(own) > 50 * F.size(own)),
        "word_length": let(
            words(text), lambda w: (word_chars(w) < 2 * F.size(w)) | (word_chars(w) > 15 * F.size(w))
        ),
        "few_letters": 2 * letters(text) < let(words(text), word_chars),
    }


def order_rules(docs: DataFrame, rules: Mapping[str, Column], sample_rows: int = 1000) -> list[str]:
    """Rule names, most rejections per second first, as measured on ``sample_rows`` rows.

    Rules that reject nothing in the sample come last, cheapest first; an empty table
    leaves the rules in the order given.
    """
    sample = docs.limit(sample_rows).persist()
    try:
        rows = sample.count()
        if not rows:
            return list(rules)
        seen = {}
        for name, rule in rules.items():
            start = time.perf_counter()
            rejected = sample.agg(F.count_if(F.coalesce(rule, F.lit(False)))).first()[0]
            seen[name] = (rejected, time.perf_counter() - start)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda n: (-seen[n][0] / seen[n][1], seen[n][1]))


def passes(rules: Mapping[str, Column], order: Sequence[str]) -> Column:
    """True if no rule rejects the row; rules after the first that does are not run."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(F.coalesce(rules[name], F.lit(False)), F.lit(False)).otherwise(verdict)
    return verdict


def keep_good_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes every standard rule, with all their columns.

    Null, empty and very short texts are rejected; repeated rows are judged alike.
    """
    rules = standard_rules(F.col(text_col))
    return docs.where(passes(rules, order_rules(docs.select(text_col), rules)))
