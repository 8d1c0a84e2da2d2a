"""The training-data operators against brute force and exact round trips.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import (
    grammar,
    html_text,
    near_texts,
    near_vectors,
    packing,
    personal_data,
    pieces,
    quality,
    sharding,
    token_files,
    url_rules,
)
from strata.llm.components import connected_components
from strata.llm.parity_sketch import PIECE_BYTES, folded, shingle_sets, sketch, sketch_words
from strata.session import run_dir

WORDS = "river stone cloud amber field north lamp quiet glass road seven winter bread music paper tower".split()


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(rng.integers(40)) for i in rng.integers(0, len(WORDS), n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 200)
    near = base.split(" ")
    near[50] = "changed"
    other = near.copy()
    other[120] = "again"
    return [
        (10, base), (3, " ".join(near)), (12, " ".join(other)), (7, base), (8, prose(2, 200)), (9, None),
        (1, ""), (2, " \n\t "), (4, "two words"), (5, "TWO words"), (6, "a b c d e"), (11, prose(3, 9000)), (None, base),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns have names that the operators use themselves.
    return spark.createDataFrame([(*t, "x", 1) for t in texts], "doc_id long, text string, shard string, size int")


@pytest.fixture(scope="module")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(90, 99)] + [(50, 50)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys([100, *range(90, 99)], 90), 50: 50}


def test_near_texts(docs):
    rows = {(r["doc_id"], r["component_id"]) for r in near_texts.near_texts(docs).collect()}
    same = {(i, 3) for i in (3, 7, 10, 12)} | {(4, 4), (5, 4), (None, None)}
    assert rows == same | {(i, i) for i in (1, 2, 6, 8, 9, 11)}
    kept = [r["doc_id"] for r in near_texts.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([1, 2, 3, 4, 6, 8, 9, 11, None], key=str)


def test_different_texts_with_one_id_are_kept(spark):
    # Made-up texts of merged sources: id 5 stands for three texts, one of them a copy of text 2.
    a, b, c = (prose(i, 60) for i in (21, 22, 23))
    rows = [(2, a), (5, a), (5, b), (5, b), (5, c), (7, c), (None, a), (8, None)]
    kept = near_texts.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(2, a), (5, b), (5, c), (None, a), (8, None)], key=str)


def test_shingle_sets_and_sketches():
    long_word = "x" * (3 * PIECE_BYTES)
    texts = [None, "", " \n", "a", "A", "a b c d e f", "A\tB  c\nd e f", "z b c d e f", "ä é", f"{long_word} {long_word}y", "a " * 9]
    sets = shingle_sets(texts, 5)
    assert [len(s) for s in sets] == [0, 0, 0, 1, 1, 2, 2, 2, 1, 1, 1]
    assert sets[3] == sets[4] and (sets[5] == sets[6]).all()
    assert len(np.intersect1d(sets[5], sets[7])) == 1
    many = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 9000, np.uint64))
    whole = sketch(many, sketch_words(len(many)))
    assert (folded(whole.tobytes(), 32) == sketch(many, 32)).all()


def test_near_copies_of_long_texts(spark):
    # Made-up words; the second text shares nine tenths of the first's shingles, the third half of them all.
    words = [f"w{i}" for i in range(12_000)]
    texts = [" ".join(words), " ".join(words[:10_800]), " ".join(words[:8_000] + [f"v{i}" for i in range(4_000)])]
    found = near_texts.near_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {0: 0, 1: 0, 2: 2}


def test_near_texts_at_the_threshold(spark):
    """Sets of 8 and 6 runs: 6 of 8 in common is exactly three quarters."""
    words = [f"w{i}" for i in range(12)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:10])), (3, " ".join(words[:9]))]
    found = near_texts.near_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # 2 and 3 share 5 of 6, and so 3 is reached through 2.
    assert {(r[0], r[1], r[2]) for r in found} == {(1, 8, 1), (2, 6, 1), (3, 5, 1)}


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(30, 12))
    x = [(c + rng.normal(size=12) * rng.choice([0, 0.03, 0.06])).tolist() for c in np.repeat(centers, 40, 0)]
    rows = [(i, v, int(i % 2)) for i, v in enumerate(x)]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [None] * 12, []]
    rows += [(5000 + i, v, 1) for i, v in enumerate(odd)] + [(6000, x[0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in near_vectors.near_vectors(table, 0.98).collect()}
    unit = np.array(x) / np.linalg.norm(x, axis=1)[:, None]
    close = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    assert found == {**dict(enumerate((close.sum(1) - 1).tolist())), **{5000 + i: 0 for i in range(5)}, 6000: 0}


def test_longest_url_rule_wins(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block")]
    urls = {
        "http://EXAMPLE.net/en/1?q=/de/": ("example.net/en/", "allow"),
        "https://b.example.net/de/": ("net/", "block"),
        "https://c.a.example.net/en/xy#top": ("a.example.net/en/x", "block"),
        "https://badexample.net/en/": ("net/", "block"),
        "https://example.network/en/": (None, "allow"),
        "https://example.net": (None, "allow"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    table = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, action string")
    found = {r["url"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, table).collect()}
    assert found == urls


def test_main_text_without_template(spark):
    page = (
        "<html><head><title>t</title><style>p{{}}</style></head><body><nav><a>Home</a></nav><div class='page'>"
        "<h1>Title {0}</h1><p>One &amp; two\n {0}<p>Read our newsletter!</p><script>'</p>'</script></div>"
        "<div class=comments><p>First!</p></div><footer>end {0}</footer></body>"
    )
    rows = [(f"http://a.com/{i}", page.format(i)) for i in range(12)] + [("http://a.com/x", None), ("http://b.com", "")]
    found = dict(html_text.extract_main_text(spark.createDataFrame(rows[:12], "url string, html string")).collect())
    assert found == {f"http://a.com/{i}": f"Title {i}\nOne & two {i}" for i in range(12)}
    odd = html_text.extract_main_text(spark.createDataFrame(rows[12:], "url string, html string"))
    assert [r["text"] for r in odd.collect()] == ["", ""]
    # Pages without text among the others do not hide the template.
    broken = [*rows[:13], ("http://a.com/y", ""), ("http://a.com/z", "<html><bo")]
    mixed = dict(html_text.extract_main_text(spark.createDataFrame(broken, "url string, html string")).collect())
    assert mixed == found | {"http://a.com/x": "", "http://a.com/y": "", "http://a.com/z": ""}


def test_template_parts_on_some_pages(spark):
    # Made-up pages: a notice on half of them, a second layout with an advert of its own,
    # a sentence that few articles quote, and one article published ten times.
    first = "<body><div class=text><p>Story {0} {1}</p>{2}</div><div class=x1><p>Offer {0}</p></div></body>"
    second = "<body><div class=story><p>Long tale number {0}</p><p>Buy a boat</p></div></body>"
    story, notice, quote = "so it went on and on " * 9, "<p>Closed on Monday</p>", "<p>As they say</p>"
    pages = {f"http://a.com/{i}": first.format(i, story, notice if i % 2 else quote if i < 18 else "") for i in range(40)}
    pages |= {f"http://a.com/s{i}": second.format(i) for i in range(9)}
    pages |= {f"http://a.com/r{i}": "<body><div class=again><p>Told again</p></div></body>" for i in range(10)}
    found = dict(html_text.extract_main_text(spark.createDataFrame(list(pages.items()), "url string, html string")).collect())
    assert all("Closed" not in text and "boat" not in text for text in found.values())
    assert found["http://a.com/2"] == f"Story 2 {story.strip()}\nAs they say"
    assert found["http://a.com/s3"] == "Long tale number 3"
    assert {found[f"http://a.com/r{i}"] for i in range(10)} == {"Told again"}


def test_names_alone_remove_nothing_from_articles(spark):
    # Made-up pages: one article has parts with telling names; comments recur on all pages.
    page = "<body class='has-sidebar'><div class=ad>Buy {0}</div><article><h1>Head {0}</h1>{1}<div class=comments><p>Nice {0}</p></div></article></body>"
    parts = "<p class='alert'>Mind this</p><section id='sharing-economy'><p>Shared cars</p></section>"
    rows = [(f"http://a.com/{i}", page.format(i, parts if i == 4 else "")) for i in range(5)]
    rows += [("http://lone.com/", f"<body><div class=ad>Buy</div><article>{parts}</article></body>")]
    found = dict(html_text.extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect())
    assert found == {f"http://a.com/{i}": f"Head {i}" for i in range(4)} | {
        "http://a.com/4": "Head 4\nMind this\nShared cars",
        "http://lone.com/": "Mind this\nShared cars",
    }


def test_template_of_small_hosts(spark):
    # Made-up pages: two different ones with a notice, and two near copies of one article.
    notice, story = "<p>We close early</p>", "<p>" + "</p><p>".join(f"Part {i} of it" for i in range(9)) + "</p>"
    rows = [(f"http://a.com/{i}", f"<div class=text><p>{f'Tale {i} ' * 9}</p>{notice}</div>") for i in range(2)]
    rows += [(f"http://b.com/{i}", f"<div class=text>{story}<p>Edition {i}</p></div>") for i in range(2)]
    found = dict(html_text.extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect())
    assert found["http://a.com/1"] == ("Tale 1 " * 9).strip()
    assert found["http://b.com/1"] == "\n".join([*(f"Part {i} of it" for i in range(9)), "Edition 1"])


def test_template_blocks_count_in_their_order():
    template = html_text.Template(fixed=[1, 2, 3], classes=[7, 7, 8], support=[9, 9, 9])
    assert html_text.template_places([1, 5, 2, 3], template, few_pages=False) == {0, 2, 3}
    assert html_text.template_places([2, 5, 1, 3], template, few_pages=False) == {3}
    assert html_text.template_places([1, 5, 2, 3], template, few_pages=True) == set()


def test_grammar_round_trip():
    ids = np.random.default_rng(2).zipf(1.3, 60_000).clip(0, 500).astype(np.uint32)
    ids[:3000] = 9
    packed = grammar.compress(ids, end_id=2)
    assert len(packed.symbols) < len(ids)
    assert (grammar.expand(packed, packed.symbols) == ids).all()


def test_one_document_of_many_short_copies():
    # Made-up ids: two documents in turn, the longer one with a passage that repeats.
    own = [np.array(x, np.uint32) for x in ([9, 2], [7, 9, 7, 9, 2])] * 40
    packed = grammar.compress(np.concatenate(own), end_id=2)
    counts = np.array([len(x) for x in own], "<u4")
    row = {"first": packed.first, "counts": counts.tobytes(), "rules": packed.rules.tobytes(), "symbols": packed.symbols.tobytes()}
    assert all((token_files.document_ids(row, i) == x).all() for i, x in enumerate(own))
    same = grammar.compress(np.array([9, 2] * 40, np.uint32), end_id=2)
    assert len(same.symbols) == 40


def test_long_copies_become_single_symbols():
    # Made-up ids: one passage of 64 ids a hundred times, and a run of zeros.
    ids = np.concatenate([np.tile(np.arange(3, 67), 100), np.zeros(4096)]).astype(np.uint32)
    packed = grammar.compress(ids, end_id=2)
    assert (grammar.expand(packed, packed.symbols) == ids).all()
    assert len(packed.symbols) < len(ids) / 40


def test_token_files_round_trip(spark, docs, texts, tokenizers):
    from tokenizers import Tokenizer

    model = os.path.join(tokenizers, "word_bpe_49k.json")
    path = run_dir(spark, "test-token-files")
    token_files.write_token_files(docs, path, model, end_id=2)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    library, start = Tokenizer.from_file(model), 0
    for row, (doc_id, text) in zip(rows, sorted(texts, key=lambda t: (t[0] is not None, t[0])), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    block = spark.read.parquet(path).where("n_ids > 5000").first().asDict()
    counts = np.frombuffer(block["counts"], "<u4")
    assert [len(token_files.document_ids(block, i)) for i in range(len(counts))] == counts.tolist()


def test_packing_fills_sequences(docs, tokenizers):
    rows = packing.pack_documents(docs, os.path.join(tokenizers, "word_bpe_49k.json"), end_id=1, capacity=256, part=64).toPandas()
    assert len(rows.doc_id.drop_duplicates()) == 13
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 256
        assert (own.offset == own.length.cumsum() - own.length).all()
    whole = rows[rows.doc_id == 11].sort_values("start")
    assert (whole.start == whole.length.cumsum() - whole.length).all() and whole.length.sum() == whole.doc_tokens.iloc[0]


def test_personal_data(spark):
    texts = [prose(i, 60).translate(str.maketrans("", "", "0123456789")) for i in range(30)]
    tagger = personal_data.train_tagger(spark.createDataFrame([(t,) for t in texts], "text string"))
    x, y = personal_data.training_windows(texts, windows=300, seed=77)  # not trained on
    assert (np.array(tagger.tag(list(x))) == y)[y > 0].mean() > 0.9
    line = "write to ann.b@mail.example.com or +1 (612) 555-4887, card 4111 1111 1111 1111 at 10.0.0.255 not 10.0.0.256"
    found = personal_data.pattern_spans(line)
    assert [(personal_data.KINDS[k], line[s:e]) for k, s, e in found] == [
        ("email", "ann.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (612) 555-4887"),
    ]
    rows = spark.createDataFrame([(line,), (None,), ("",), (texts[0],)], "text string")
    clean = [r[0] for r in personal_data.redact(rows, tagger).collect()]
    assert clean[1:] == [None, "", texts[0]] and clean[0].startswith("write to [EMAIL] or [PHONE], card [CARD] at [IP]")


def test_shards_are_even_and_keep_groups(spark):
    rows = [(i, "x" * (i * 37 % 400)) for i in range(3000)] + [(i, None) for i in range(3000, 3010)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.assign_shards(table, 6).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3010 and len(sizes) == 6 and sizes.max() < 1.05 * sizes.mean()
    assert (found.fillna("null").groupby("text").shard.nunique() == 1).all()
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard").slot)


def test_pieces_equal_the_library(spark, tokenizers):
    import sentencepiece

    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    texts = [None, "", " ", "  a  b ", "a\tb\nc", "▁x▁ y", "é 你好 \x00", prose(5, 400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in pieces.decode_pieces(pieces.encode_pieces(table, model), model).collect():
        ids = library.encode(texts[row["doc_id"]] or "")
        assert (row["ids"], row["text"]) == (ids, library.decode(ids) if ids else "")


def test_quality_measures_and_verdicts(spark):
    texts = [None, "", "a b c a b c", " a b\na b\n\n \n a b", "a a a a", "x y z", prose(6, 80), "go on " * 60, "#$% ok " * 90]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    own = quality.words(F.col("text"))
    rows = table.select("text", quality.repeated_words(own), quality.duplicate_lines(quality.lines(F.col("text"))))
    for text, repeated, lines in rows.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        inside = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
        full = [line for line in (text or "").split("\n") if line.split()]
        assert (repeated, lines) == (len(inside), len(full) - len(set(full)))
    assert [r[0] for r in quality.keep_good_texts(table).collect()] == [texts[6]]


def test_empty_tables(spark, tokenizers):
    docs = spark.createDataFrame([], "doc_id long, text string")
    word, piece = (os.path.join(tokenizers, n) for n in ("word_bpe_49k.json", "piece_bpe_32k.model"))
    results = [
        near_texts.near_texts(docs), packing.pack_documents(docs, word, 1), sharding.assign_shards(docs, 4),
        pieces.encode_pieces(docs, piece), quality.keep_good_texts(docs), personal_data.with_spans(docs),
        near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.98),
        html_text.extract_main_text(spark.createDataFrame([], "url string, html string")),
    ]
    assert all(r.count() == 0 for r in results)


def test_packing_reads_texts_in_compact_batches(docs, tokenizers, monkeypatch):
    file = os.path.join(tokenizers, "word_bpe_49k.json")
    whole = packing.pack_documents(docs, file, 1)
    # As rows of Python objects, a batch of long texts takes several times the memory.
    assert "MapInArrow" in whole._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(packing, "TEXTS", 3)
    assert sorted(packing.pack_documents(docs, file, 1).collect(), key=str) == sorted(whole.collect(), key=str)
