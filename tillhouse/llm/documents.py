"""Helpers for applying vectorized kernels to text and joining results back to the source rows."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tokens import chunk_texts

# Composite document key. The variant is a text hash that distinguishes rows with the same ID.
DOC_KEY = ["doc_id", "variant"]

TextKernel = Callable[[pa.Array], pa.Array]
Derivation = Callable[[Column], Mapping[str, Column]]


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def variant(column: str = "text") -> Column:
    """Return the text hash used as the second component of :data:`DOC_KEY`."""
    return F.xxhash64(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select :data:`DOC_KEY` and the sanitized ``text`` from rows with a non-null ID."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        variant().alias("variant"),
        sanitize_text().alias("text"),
    )


def apply_text_kernel(
    kernel_factory: Callable[[], TextKernel], return_type: str, column: str = "text"
) -> Column:
    """Apply a kernel as an Arrow UDF that produces one ``return_type`` value per text.

    Each task creates its kernel once and passes it chunks of a few megabytes, never splitting a text.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            for chunk in chunk_texts(texts):
                yield kernel(texts[chunk])

    # Mark the UDF nondeterministic so Spark does not evaluate it again when filtering on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitize_text(column))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive_columns: Derivation
) -> DataFrame:
    """Evaluate ``value`` once per row and add the columns that ``derive_columns`` builds from it."""
    temp_col = unique_column_name(df, "_value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, derive_columns: Derivation
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add columns derived from the matching row.

    ``results`` must have at most one row per :data:`DOC_KEY`. ``derive_columns`` receives that row
    as a struct, or null if there is no match.
    """
    join_keys = {"doc_id": F.col("doc_id").cast("long"), "variant": variant()}
    return join_lookup(docs, join_keys, results, derive_columns)


def join_lookup(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    derive_columns: Derivation,
) -> DataFrame:
    """Like :func:`join_document_results`, but for arbitrary join keys.

    Lookup columns are aliased so they cannot collide with those of ``df``. The lookup table grows
    with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    """
    left_keys = {name: unique_column_name(df, f"_our_{name}") for name in join_keys}
    right_keys = {name: unique_column_name(df, f"_their_{name}") for name in join_keys}
    payload_col = unique_column_name(df, "_found")
    payload = F.struct(
        *(name for name in lookup_df.columns if name not in join_keys)
    ).alias(payload_col)
    right_df = lookup_df.select(
        *(F.col(name).alias(right_keys[name]) for name in join_keys), payload
    )
    joined_df = df.withColumns(
        {left_keys[name]: key_expr for name, key_expr in join_keys.items()}
    ).join(
        right_df.hint("shuffle_hash"),
        [F.col(left_keys[name]) == F.col(right_keys[name]) for name in join_keys],
        "left",
    )
    result_df = joined_df.withColumns(dict(derive_columns(F.col(payload_col))))
    return result_df.drop(payload_col, *left_keys.values(), *right_keys.values())
