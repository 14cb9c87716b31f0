"""The corpus operators on the tables of a folder, each with the parameters it is run with in production."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from courtline.llm import (
    byte_bpe,
    decontaminate,
    line_dedup,
    main_text,
    order_minhash,
    quality,
    quality_trees,
    ranked_search,
    surrogates,
    token_counts,
    token_files,
    url_filter,
    vector_codes,
)

#: By host and path: what is allowed or blocked whatever the blocklist says; the longest rule wins.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Parts of host names that put a host on the blocklist.
BLOCKED_NAMES = ["ads", "bets", "casino", "farm", "pills", "spam", "track"]
#: Names the key of the surrogates; whoever has the key can undo them. Without it, each run draws a key that nobody keeps.
SURROGATE_KEY = "COURTLINE_SURROGATE_KEY"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that people labelled as good."""
    return _table(spark, folder, "labels").where("quality = 1").select("doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.with_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data and secrets replaced."""
    return surrogates.surrogate_report(_table(spark, folder, "documents"), os.environ.get(SURROGATE_KEY) or secrets.token_hex(32))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontaminate.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that many share."""
    return line_dedup.line_dedup_digest(_table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and the bytes decoded from them, as digests."""
    return byte_bpe.encoding_digest(_table(spark, folder, "documents"), byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies."""
    return order_minhash.near_duplicate_groups(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts, score and verdict."""
    return quality.quality_report(_table(spark, folder, "documents"), trusted_ids(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL, allowed or blocked."""
    pages = _table(spark, folder, "pages")
    return url_filter.judged_urls(pages, URL_RULES, url_filter.hosts_named_for(pages, BLOCKED_NAMES))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus's token files."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return token_files.token_file_round_trip(_table(spark, folder, "documents"), file.read())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has for a unigram tokenizer with the piece vocabulary and its scores."""
    return token_counts.token_counts(_table(spark, folder, "documents"), *token_counts.read_pieces(tokenizer_file("piece_bpe_32k.model")))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code of four bytes, and what the code loses."""
    return vector_codes.code_report(_table(spark, folder, "embeddings"))


def learned_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality as learned from the labelled ones."""
    return quality_trees.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
