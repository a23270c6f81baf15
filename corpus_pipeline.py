"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Every stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last preserve the input columns, regardless of their names, including null values.
Texts are never truncated, and empty input yields empty output. Duplicate rows are treated alike
until the third stage deduplicates them. Only the first stage filters rows with a null id.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, decontamination, jaccard_join, line_dedup, quality_rules
from tillhouse.llm.queries import load_default_vocabulary, table, fit_trusted_log_ratios
from tillhouse.llm.scratch import stored
from tillhouse.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality rules reject, null and empty texts among it.

    The likelihood ratios are those of the folder's corpus, whose documents its labels describe.
    """
    log_ratios = fit_trusted_log_ratios(spark, sf_dir)
    return _apply_preserving_columns(
        docs, lambda df: quality_rules.evaluate_quality(df, log_ratios).where("kept")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove frequently repeated lines and update ``n_chars``. Rows that end up empty are kept."""
    cleaned_df = _apply_preserving_columns(docs, line_dedup.drop_repeated_lines)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group and deduplicate identical rows."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    benchmark_df = table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs,
        lambda df: decontamination.flag_leaks(df, benchmark_df).where(
            ~F.col("contaminated")
        ),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and whether decoding restores the text."""
    encoded_df = bpe.encode_and_verify(docs, load_default_vocabulary())
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "token_ids", n_tokens, "round_trips")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to Parquet."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a folder of tables, and write the token ids to a new folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    run(build_session(), args.tables).write.parquet(args.output)


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform, temporarily renaming passthrough columns so it cannot overwrite them."""
    temp_names = [
        name if name in ("doc_id", "text") else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_names)).select(temp_names).toDF(*docs.columns)


if __name__ == "__main__":
    main()
