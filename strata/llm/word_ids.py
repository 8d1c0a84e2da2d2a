"""Token ids of whole texts from a table of distinct words.

Splitting words into sub-word tokens is the slow part of encoding, and most words of a
text have been seen before. When a tokenizer never lets a token cross white space, each
distinct word can be encoded once and the ids of a text joined from the table. The table
lives as long as its Python worker, so later tasks start with a full one, and has a bound.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words kept by a Python worker; about 100 MB.
MAX_WORDS = 500_000

# Punctuation that may be cut off the end of a word. Special tokens cannot end in it.
MARKS = ".,;:!?*%$&#)"
LETTERS = string.ascii_letters

# Byte-level models spell each byte as a character: printable ones as themselves, the others
# as the characters from U+0100 on.
_UNPRINTED = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
_SPELLING = {b: 0x100 + i for i, b in enumerate(_UNPRINTED)}

# Stands for a null id inside tasks, where a null would turn whole columns into floats.
NO_ID = -(2**63)


def id_or_mark(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))


def unmarked(id_col: str) -> Column:
    return F.nullif(F.col(id_col), F.lit(NO_ID))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> Callable[[Sequence[str | None]], list[np.ndarray]]:
    """A function from texts to uint32 id arrays, equal to encoding each text whole.

    For byte-level tokenizers of the ``tokenizers`` library that ignore case, drop white space
    and split letters from punctuation. Null and empty texts have no ids. Special tokens are
    not added; their strings inside a text are encoded as the library does by default.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    model = tokenizer.model

    # Words are kept in two halves. When the recent half is full it becomes the old one, and
    # words that are still in use move on from there.
    table: dict[str, bytes] = {}
    old: dict[str, bytes] = {}

    def direct(word: str) -> bytes | None:
        """Ids of a word of Latin letters, which reaches the model unchanged but for case and spelling."""
        if not word.isalpha():
            return None
        word = word.lower()
        if not word.isascii():
            if max(word) > "\u00ff":
                return None
            word = word.encode().decode("latin-1").translate(_SPELLING)
        return array("I", [t.id for t in model.tokenize(word)]).tobytes()

    def learn(words: set[str]) -> None:
        rest = []
        for word in words:
            ids = old.get(word) or direct(word)
            if ids is None:
                # "the," and "the" share one stem, which saves much of the encoding.
                stem = word.rstrip(MARKS)
                if stem != word and stem and stem[-1] in LETTERS:
                    ids = table.get(stem) or old.get(stem) or direct(stem)
                if ids is not None:
                    mark = word[len(stem) :]
                    if mark not in table:
                        table[mark] = array("I", tokenizer.encode(mark, add_special_tokens=False).ids).tobytes()
                    table[stem] = ids
                    ids += table[mark]
            if ids is None:
                rest.append(word)
            else:
                table[word] = ids
        found = tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        table.update([(word, array("I", f.ids).tobytes()) for word, f in zip(rest, found, strict=True)])

    def encode(texts: Sequence[str | None]) -> list[np.ndarray]:
        nonlocal table, old
        if len(table) > MAX_WORDS // 2:
            table, old = {}, table
        # The tokenizer drops white space and no pattern of its looks across it, so a
        # text's ids are those of its parts.
        split = [text.replace("\n", " ").split(" ") if text else [] for text in texts]
        found = [list(map(table.get, words)) for words in split]
        gaps = [[i for i, ids in enumerate(own) if ids is None] if None in own else [] for own in found]
        learn({words[i] for words, own in zip(split, gaps, strict=True) for i in own})
        for words, own, at in zip(split, found, gaps, strict=True):
            for i in at:
                own[i] = table[words[i]]
        return [np.frombuffer(b"".join(own), np.uint32) for own in found]

    return encode
