"""Corpus operators run with default settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each at ``<name>.parquet``.
"""

import os
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    backoff_lm,
    bpe,
    decontamination,
    jaccard_join,
    line_dedup,
    quality_classifier,
    quality_rules,
    sentence_spans,
    site_templates,
    toxicity,
)
from tillhouse.llm.training import filter_by_doc_ids, held_out, sample_examples

RANK_FILE = "byte_bpe_50k.tiktoken"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_default_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from :data:`RANK_FILE` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.Vocabulary.from_rank_file(
        Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def fit_trusted_log_ratios(spark: SparkSession, folder: str) -> np.ndarray:
    """Fit n-gram log ratios of all documents labelled high quality against the full corpus."""
    docs = table(spark, folder, "documents")
    trusted_docs = filter_by_doc_ids(
        docs, table(spark, folder, "labels").where(F.col("quality") == 1)
    )
    return quality_rules.fit_log_ratios(trusted_docs, docs)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier, excluding the 20% ``held_out`` split, and score all documents."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels")
    model = quality_classifier.fit(
        sample_examples(docs, labels.where(~held_out()), ["quality"])
    )
    return quality_classifier.score(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = site_templates.extract_main_text(table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence."""
    docs = sentence_spans.drop_repeated_passages(table(spark, folder, "documents"))
    return docs.select("doc_id", "text", "n_passages", "n_removed_chars")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability per abuse category, followed by overall toxicity."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels")
    examples = toxicity.add_weak_labels(
        sample_examples(docs, labels.where(~held_out()), ["toxic"])
    )
    chain = toxicity.fit(
        examples, [*toxicity.CATEGORY_KEYWORDS, "other_abuse", "toxic"]
    )
    return toxicity.score(docs, chain).select(
        "doc_id",
        (F.col("p_toxic") >= TOXICITY_THRESHOLD).alias("toxic"),
        *(f"p_{category}" for category in chain),
        held_out().alias("held_out"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    return bpe.pack_and_decode(
        table(spark, folder, "documents"), load_default_vocabulary()
    ).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    docs = jaccard_join.link_groups(table(spark, folder, "documents"))
    return docs.select("doc_id", "n_shingles", "component_id", "n_links")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document and report the item with the highest coverage."""
    docs = table(spark, folder, "documents")
    benchmark = table(spark, folder, "benchmark")
    flagged = decontamination.flag_leaks(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "coverage", "n_items", "item_id")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    docs = backoff_lm.score(table(spark, folder, "documents"))
    return docs.select("doc_id", "n_words", "log_score", "perplexity", "n_backoffs")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and likelihood ratio, and whether the quality rules keep it."""
    docs = quality_rules.evaluate_quality(
        table(spark, folder, "documents"), fit_trusted_log_ratios(spark, folder)
    )
    return docs.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def line_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Count the frequently repeated lines dropped per document and checksum the remaining text."""
    docs = line_dedup.drop_repeated_lines(table(spark, folder, "documents"))
    checksum = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return docs.select("doc_id", "n_lines", "n_dropped", checksum)
