"""Jobs that run the operators with production settings on the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from redeemark.llm.alignment import align_tokens, with_link_support
from redeemark.llm.batches import bytes_of
from redeemark.llm.contamination import with_benchmark_hits
from redeemark.llm.language import fit_language_model, identify_languages
from redeemark.llm.packing import pack_chunks
from redeemark.llm.quality import evaluate_quality
from redeemark.llm.repeats import with_kept_bytes, with_repeated_spans
from redeemark.llm.resampling import with_sample_rank, with_importance
from redeemark.llm.simhash import near_duplicate_groups
from redeemark.llm.style_tree import extract_main_text
from redeemark.llm.substrings import with_kept_text, with_repeated_words
from redeemark.llm.tables import corpus_table
from redeemark.llm.tokens import tokenize_and_chunk
from redeemark.llm.toxicity import fit_toxicity_model, score_toxicity
from redeemark.llm.urls import ALLOW, BLOCK, evaluate_urls, quality_outcomes
from redeemark.sources.literals import create_literal_df

TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
ALIGNED_TOKENIZER_NAMES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of documents are ``held_out`` from training to measure accuracy."""
    docs = corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its length in code points."""
    extracted = extract_main_text(
        corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of 100 or more bytes. Return each document's removal counts and a hash of what remains."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.length(bytes_of("text")).cast("long")
    return with_kept_bytes(with_repeated_spans(docs)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and its group's outlier bounds."""
    evaluated = evaluate_quality(
        corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", "lang", "source"
        )
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id checksum."""
    return pack_chunks(
        tokenize_documents(
            corpus_table(spark, data_dir, "documents"), tokenizer_dir
        ).drop("ids")
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into chunks of token ids with checksums. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    chunks = tokenize_and_chunk(
        docs, _tokenizer_path(tokenizer_dir, TOKENIZER_NAME), EOS_TOKEN_ID
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the labels are ``held_out`` from training to measure accuracy."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that match benchmark windows, and a hash of the matched item ids."""
    scanned = with_benchmark_hits(
        corpus_table(spark, data_dir, "documents"),
        corpus_table(spark, data_dir, "benchmark"),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.aggregate(
            "hits", F.lit(0).cast("long"), lambda acc, hit: acc + hit["words"]
        ).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to how many of its host's pages fail quality rules."""
    pages = corpus_table(spark, data_dir, "pages")
    rules = create_literal_df(
        spark, dict.fromkeys(("host", "path", "verdict"), StringType()), URL_RULES
    )
    return evaluate_urls(
        pages.select("page_id", "url"), rules, quality_outcomes(pages)
    ).drop("url")


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and rank a 10% sample drawn with those weights."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    weighted = with_importance(docs, corpus_table(spark, data_dir, "benchmark")).drop(
        "text"
    )
    return with_sample_rank(weighted).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of 20 or more words. Return each document's removed word count and a hash of what remains."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = F.aggregate(
        "repeated_words",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return with_kept_text(with_repeated_words(docs), single_spaces=True).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how frequent its links are in the corpus."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(
        docs,
        *(_tokenizer_path(tokenizer_dir, name) for name in ALIGNED_TOKENIZER_NAMES),
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return with_link_support(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
