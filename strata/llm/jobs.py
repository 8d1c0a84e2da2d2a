"""Jobs that apply the operators to a folder of tables.

Each takes ``(spark, base_dir)``, reads ``<base_dir>/<table>.parquet`` and returns a row
for every row of the table. Tokenizer files are read from ``tokenizer_dir``, by default the
folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import html_text, merkle, near_texts, near_vectors, packing, personal_data, pieces, quality, secrets, sharding, token_files, url_rules, vector_codes
from strata.session import run_dir
from strata.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# The site policy: longest rule wins.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def written_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def near_duplicate_texts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_texts.near_texts(read_table(spark, base_dir, "documents"))


def near_duplicate_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.98, and which one to keep."""
    found = near_vectors.near_vectors(read_table(spark, base_dir, "embeddings"), cosine=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def judge_urls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The allow or block verdict of every page url, with its host, path and deciding rule."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def main_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page, without the site's template around it."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def token_files_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token files of all documents, written to the shared folder and read back."""
    path = run_dir(spark, "token-files")
    docs = read_table(spark, base_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=2)
    return token_files.read_token_files(spark, path)


def pack_documents_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document cut and packed into training sequences of at most 2048 tokens."""
    docs = read_table(spark, base_dir, "documents")
    return packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=1)


def personal_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The personal data of every document: counts of each kind, and all spans."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind))
    usual = F.filter("spans", lambda s: s["by_pattern"])
    return personal_data.with_spans(docs).select(
        "doc_id",
        *[count(kind).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(written_spans(usual), 256).alias("base_sha256"),
        written_spans(F.col("spans")).alias("spans"),
    )


def shard_documents_job(spark: SparkSession, base_dir: str, shards: int = 24) -> DataFrame:
    """The output shard and slot of every document, with shards of near-equal size."""
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"), "text"
    )
    return sharding.assign_shards(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encode_pieces_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = tokenizer_path(PIECE_TOKENIZER, tokenizer_dir)
    encoded = pieces.encode_pieces(read_table(spark, base_dir, "documents").select("doc_id", "text"), model)
    decoded = pieces.decode_pieces(encoded, model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes all rules."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    text = F.col("text")
    measured = docs.withColumn("words", quality.words(text)).select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        quality.word_chars(F.col("words")).alias("word_chars"),
        quality.symbols(text).alias("n_symbols"),
        quality.let(quality.lines(text), quality.duplicate_lines).alias("n_dup_lines"),
        quality.repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # The two rules above are measured for every row, so the cascade runs the others.
    rules = {k: v for k, v in quality.standard_rules(text).items() if k not in ("few_words", "repeated_words")}
    order = quality.order_rules(docs.select("text"), rules)
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("kept", F.when(failed, F.lit(False)).otherwise(quality.passes(rules, order)))
        .drop("text")
    )


def audit_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A drill of the document manifest: rows of which some lost their capitals are audited.

    Every document is proved under the manifest's root. Where 3 divides the checksum of its id,
    the copy under audit has A-Z in lower case, so only texts without such letters still agree.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    fields = [F.col(c) for c in docs.columns[:-1]]
    changed = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 0
    rows = docs.select(
        "doc_id",
        "lang",
        merkle.leaf_digest(*fields, F.col("text")).alias("leaf"),
        F.when(changed, merkle.leaf_digest(*fields, lowered)).alias("altered"),
    )
    proved = merkle.prove_rows(rows, tree="lang", order="doc_id", leaf="leaf")
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.digest(siblings).alias("proof_sha256"),
        merkle.fold_proof(F.coalesce("altered", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A short code for every embedding, with its error and that of all vectors of its label."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, books = vector_codes.code_vectors(vectors)
    errors = coded.select(
        "vec_id",
        "label",
        F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        F.aggregate("errors", F.lit(0).cast("long"), lambda total, e: total + e).alias("error"),
    )
    labels = errors.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return errors.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256")
    )


def secrets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets of every document: counts of each plain kind, and all spans."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind))
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])
    return secrets.with_secrets(docs).select(
        "doc_id",
        *[count(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(written_spans(by_pattern), 256).alias("base_sha256"),
        written_spans(F.col("spans")).alias("spans"),
    )
