"""Personal data in texts: exact patterns, and a trained tagger for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers in
their usual forms. A character tagger, trained on labelled spans in text of the table,
then adds spans in other forms, such as phone numbers without a plus sign. It reads the
surroundings of every digit and ``@``, since none of the four kinds can do without one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tagger import WINDOW, Tagger, characters

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int, int]  # kind's position in KINDS, start, end

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile("[0-9@]+")

# Characters on either side of a digit or @ that the tagger reads.
CONTEXT = 20
# Labelled windows that the tagger is trained on, and texts that they are taken from.
TRAINING_WINDOWS = 2000
TRAINING_TEXTS = 500


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _octets(address: str) -> bool:
    """Whether every part of a dotted address is at most 255, however many zeros lead it."""
    parts = [part.lstrip("0") for part in address.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def pattern_spans(text: str) -> list[Span]:
    """All spans in the usual forms, by kind and start. Time is linear in the text."""
    found: list[Span] = []
    taken = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > taken and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((0, start, m.end()))
            taken = m.end()
    for m in _IP.finditer(text):
        if _octets(m[0]):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


def surroundings(text: str) -> list[tuple[int, int]]:
    """Stretches of the text within CONTEXT characters of a digit or ``@``."""
    out: list[tuple[int, int]] = []
    for m in _SIGN.finditer(text):
        start, end = max(0, m.start() - CONTEXT), min(len(text), m.end() + CONTEXT)
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


def _examples(rng: np.random.Generator) -> Iterator[tuple[str, int | None]]:
    """Endless strings with their kind, or None for numbers and codes that are no personal data."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    letters = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    pick = lambda *options: options[rng.integers(len(options))]
    while True:
        name, site = letters(rng.integers(2, 9)), letters(rng.integers(3, 9))
        yield f"{name}{pick('', '.', '_')}{pick('', digits(2), letters(4))}@{site}{pick('', digits(1))}.{pick('com', 'org', 'example.com')}", 0
        yield f"{name}{pick('@', ' @ ', '@ ')}{site}{pick('.com', '.net', ' . com')}", 0
        yield ".".join(str(rng.integers(1, 256)) for _ in range(4)), 1
        gap = pick("", " ", "-", ".", "/")
        yield gap.join([f"4{digits(3)}", digits(4), digits(4), digits(4)]), 2
        area, a, b = f"{rng.integers(200, 1000)}", digits(3), digits(4)
        yield pick(f"+1 ({area}) {a}-{b}", f"+{digits(2)} {area} {a} {b}"), 3
        yield pick(f"({area}) {a}-{b}", f"{area}-{a}-{b}", f"{area}.{a}.{b}", f"001 {area} {a} {b}"), 3
        yield pick(f"{rng.integers(1900, 2100)}", f"Version {digits(1)}.{digits(1)}.", digits(rng.integers(1, 7))), None
        yield pick(f"{digits(1)},{digits(3)}", f"20{digits(2)}-0{digits(1)}-1{digits(1)}", f"{digits(2)}.{digits(2)}%"), None
        code = "".join(np.array(list("0123456789abcdef"))[rng.integers(0, 16, pick(18, 32, 40))])
        yield pick(f"password={code}", f'token = "{code}"', f"AKIA{code[:16].upper()}", code), None


def training_windows(texts: Sequence[str], windows: int = TRAINING_WINDOWS, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Windows of characters and their labels: known spans set between words of ``texts``."""
    rng = np.random.default_rng(seed)
    words = [w for t in texts for w in t[:20_000].split(" ") if w and not _SIGN.search(w)] or ["and", "the"]
    x, y = np.zeros((windows, WINDOW), np.int64), np.zeros((windows, WINDOW), np.int64)
    source = _examples(rng)
    for row in range(windows):
        text, labels = "", []
        while len(text) < 3 * WINDOW:
            plain = " ".join(words[i] for i in rng.integers(0, len(words), rng.integers(1, 6))) + " "
            value, kind = next(source)
            text += plain + value + " "
            own = [0] * len(value) if kind is None else [1 + 2 * kind] + [2 + 2 * kind] * (len(value) - 1)
            labels += [0] * len(plain) + own + [0]
        start = rng.integers(0, len(text) - WINDOW)
        x[row], y[row] = characters(text)[start : start + WINDOW], labels[start : start + WINDOW]
    return x, y


def train_tagger(docs: DataFrame, text_col: str = "text") -> Tagger:
    """A tagger trained on the driver, on at most TRAINING_TEXTS texts of the table."""
    texts = docs.select(F.left(text_col, F.lit(20_000))).where(F.length(text_col) > 0).limit(TRAINING_TEXTS).collect()
    return Tagger(len(KINDS)).fit(*training_windows([t[0] for t in texts]))


def _plausible(kind: int, value: str) -> bool:
    """Whether a span that the tagger found can be of its kind at all."""
    digits = "".join(c for c in value if c in "0123456789")
    if kind == 0:
        return "@" in value and len(value) >= 5
    if kind == 1:
        return bool(_IP.fullmatch(value)) and _octets(value)
    if kind == 2:
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def find_spans(texts: Sequence[str | None], tagger: Tagger) -> list[list[Span]]:
    """The pattern spans of each text and those that the tagger adds beside them."""
    found = [pattern_spans(text) if text else [] for text in texts]
    places = [(i, start, end) for i, text in enumerate(texts) if text for start, end in surroundings(text)]
    tags = tagger.tag([characters(texts[i][start:end]) for i, start, end in places])
    known = [sorted((s, e) for _, s, e in own) for own in found]
    for (i, offset, _), labels in zip(places, tags, strict=True):
        starts = np.flatnonzero((labels > 0) & ((labels % 2 == 1) | (np.diff((labels + 1) // 2, prepend=0) != 0)))
        for at in starts:
            kind = (int(labels[at]) - 1) // 2
            inside = labels[at + 1 :] == 2 + 2 * kind
            end = at + 1 + (len(inside) if inside.all() else int(inside.argmin()))
            start, end = offset + int(at), offset + int(end)
            value = texts[i][start:end]
            start, end = start + len(value) - len(value.lstrip()), end - len(value) + len(value.rstrip())
            if _plausible(kind, value) and not any(s < end and start < e for s, e in known[i]):
                found[i].append((kind, start, end))
    return [sorted(own) for own in found]


SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def with_spans(docs: DataFrame, tagger: Tagger | None = None, text_col: str = "text", name: str = "spans") -> DataFrame:
    """``docs`` with the personal data of each whole text, ordered by kind and start.

    Positions count code points, the end exclusive. ``by_pattern`` tells spans in the
    usual forms from those that the tagger adds; the latter never overlap the former.
    Null and empty texts have no spans. Without a ``tagger`` one is trained on a bounded
    part of the table. An existing column ``name`` is replaced.
    """
    tagger = tagger or train_tagger(docs, text_col)

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 512):
                part = [t if isinstance(t, str) else None for t in texts.iloc[at : at + 512]]
                for text, own in zip(part, find_spans(part, tagger), strict=True):
                    known = set(pattern_spans(text or ""))
                    rows.append([(KINDS[s[0]], s[1], s[2], s in known) for s in own])
            yield pd.Series(rows, dtype=object)

    return docs.withColumn(name, find(F.col(text_col).cast("string")))


def redact(docs: DataFrame, tagger: Tagger | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data in its text replaced by ``[KIND]``.

    Overlapping spans are replaced as one, under the kind of the first. All rows and
    columns stay, and a text without personal data is unchanged; so is a null one.
    """
    tagger = tagger or train_tagger(docs, text_col)

    @F.pandas_udf("string")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            clean: list[str | None] = []
            for at in range(0, len(texts), 512):
                part = [t if isinstance(t, str) else None for t in texts.iloc[at : at + 512]]
                clean += [_without(t, own) for t, own in zip(part, find_spans(part, tagger), strict=True)]
            yield pd.Series(clean, dtype=object)

    return docs.withColumn(text_col, replace(F.col(text_col).cast("string")))


def _without(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    out, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]
