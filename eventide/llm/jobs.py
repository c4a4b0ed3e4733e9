"""Jobs over a corpus folder: functions of ``(spark, data_dir)``.

``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id,
url) and ``benchmark`` (item_id, text) are read from ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    decontamination,
    exact_dedup,
    filter_audit,
    katz,
    packing,
    quality_rules,
    simhash,
    surrogates,
    token_counts,
    toxicity,
    url_filter,
    wavelet,
)
from eventide.llm.common import fold, read_table, text_or_empty
from eventide.session import work_dir

#: Verdicts for hosts, their subdomains and paths.
URL_RULES = (
    url_filter.UrlRule("com", "/", "allow"),
    url_filter.UrlRule("example.com", "/en/", "block"),
    url_filter.UrlRule("www.example.com", "/en/", "allow"),
    url_filter.UrlRule("net", "/es/", "block"),
    url_filter.UrlRule("net", "/fr/", "block"),
)
#: A text of at least this quality is kept.
GOOD_QUALITY = 0.7
TOXIC = 0.5
SIMHASH_SHINGLE, SIMHASH_BITS = 4, 4
#: The id that ends each document in the token files.
END_OF_DOCUMENT = 1
#: Tokens that a training sequence holds.
CONTEXT_TOKENS = 1024


def quality_model(spark: SparkSession, data_dir: str) -> quality_rules.RuleEnsemble:
    """The quality rules, learned from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").where(fold("doc_id", 4) != 2)
    labels = read_table(spark, data_dir, "labels").where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    return quality_rules.fit_rules(docs.select("doc_id", "text").join(labels.distinct(), "doc_id"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality: ``doc_id, held_out, score, predicted``."""
    scored = quality_rules.quality_scores(read_table(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a backoff model of the documents outside the held-out fifth."""
    scored = katz.katz_scores(read_table(spark, data_dir, "documents"), fold("doc_id", 5) != 1, order=3)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced: ``doc_id, text, n_entities``.

    SURROGATE_KEY gives the key, so that later batches get the same surrogates. Without it
    each run draws one that nobody can look up.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, os.environ.get("SURROGATE_KEY") or secrets.token_hex(32))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of five permitted lengths."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity: ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0).withColumnRenamed("toxic", "label")
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.toxicity_scores(docs, model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    digest = F.sha2(text_or_empty("text").cast("binary"), 256).alias("text_sha256")
    groups = exact_dedup.exact_groups(read_table(spark, data_dir, "documents"), extra=[digest])
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near copies."""
    groups = simhash.near_groups(read_table(spark, data_dir, "documents"), shingle=SIMHASH_SHINGLE, max_bits=SIMHASH_BITS)
    return groups.select("doc_id", "fingerprint", "component_id")


def token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' token ids as wavelet shards and list the documents as read back.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_dir(spark, "token-shards")
    wavelet.write_shards(read_table(spark, data_dir, "documents"), path, tokenizer, END_OF_DOCUMENT)
    return wavelet.read_documents(spark.read.schema(wavelet.SHARD_SCHEMA).parquet(path))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how many words differ."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes per source, in every order of the filters."""
    failed = filter_audit.failed_filters(read_table(spark, data_dir, "documents"))
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    counts = filter_audit.filter_orders(failed.join(labels, "doc_id", "left"), "ABCDE",
                                        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
    return counts.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def document_lengths(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds a training sequence.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
