"""Texts and column names that once gave wrong results. All addresses are made up."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from strata.llm import html_text, personal_data
from strata.llm.jobs import WORD_TOKENIZER, tokenizer_path
from strata.llm.word_ids import word_encoder


def test_word_table_equals_the_library():
    rng = random.Random(2)
    letters = "aéÉßıİIK.,'!?ś \n<|>)#1٣ªµÿŸ日"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 12))) for _ in range(20_000)]
    texts += ["PAZARİ.", "PAZARİ", "don't.", "it's)", "<|endoftext|>.", "x<|endoftext|>,!", "The the. THE!?", "", "a" * 5000]
    path = tokenizer_path(WORD_TOKENIZER)
    library = Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)
    encode = word_encoder(path)
    ids = [own for at in range(0, len(texts), 1000) for own in encode(texts[at : at + 1000])]
    assert [own.tolist() for own in ids] == [own.ids for own in library]
    assert os.path.exists(path) and encode([None])[0].tolist() == []


def test_addresses_with_very_long_parts():
    zeros = "0" * 5000
    assert personal_data.pattern_spans(f"1.2.3.{zeros}1 1.2.3.{zeros}256 1.2.3.{'9' * 5000}") == [(1, 0, 5007)]


def test_pages_with_columns_named_like_template_parts(spark):
    pages = spark.createDataFrame([("http://a.example/1", "<p>Hello &amp; you</p>", 1, "x")], "url string, html string, fixed int, mains string")
    got = html_text.extract_main_text(pages)
    assert got.columns == ["url", "fixed", "mains", "text"] and got.first()["text"] == "Hello & you"
