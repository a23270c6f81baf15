"""Select labelled training documents, as a full DataFrame or a bounded in-memory sample."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import DOC_KEY, select_keyed_text
from tillhouse.llm.scratch import workspace

# Broadcast up to this many ids (about 32 bytes each) to avoid shuffling the texts.
MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text bytes in a training sample."""

    documents: int = 10_000
    text_bytes: int = 2**25


def held_out(n_folds: int = 5) -> Column:
    """Return whether a row's ``doc_id`` hashes to the test fold, one of ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 0


def filter_by_doc_ids(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` appears in ``selected_docs``, which can be of any size."""
    ids = selected_docs.select("doc_id")
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS
    return docs.join(F.broadcast(ids) if can_broadcast else ids, "doc_id", "left_semi")


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    names: Sequence[str],
    limits: SampleLimits = SampleLimits(),
) -> pa.Table:
    """Return a deterministic stratified sample with ``text``, binary labels and ``weight``.

    Each label combination gets a roughly equal share, and the weights (mean 1) restore the true
    proportions. Texts are not truncated. An id with multiple labels takes the maximum, and ids
    with a null label or no matching document are excluded.
    """
    label_aggs = [
        F.max((F.col(name).cast("int") > 0).cast("int")).alias(name) for name in names
    ]
    with workspace(docs.sparkSession, "examples") as store:
        labelled = labels.groupBy("doc_id").agg(*label_aggs).dropna()
        labelled = store(labelled.join(docs.select("doc_id"), "doc_id", "left_semi"))
        strata = store(labelled.groupBy(*names).agg(F.count("*").alias("stratum_size")))
        sampling_key = F.abs(F.xxhash64("doc_id").cast("double")) * F.col(
            "stratum_size"
        )
        sort_keys = [F.col("lot"), F.col("doc_id")]
        sampled = labelled.join(strata, list(names)).withColumn("lot", sampling_key)
        sampled = sampled.orderBy(*sort_keys).limit(limits.documents)
        texts = store(
            select_keyed_text(docs)
            .join(F.broadcast(sampled), "doc_id")
            .dropDuplicates(DOC_KEY)
        )

        eligible_texts = texts.where(F.octet_length("text") <= limits.text_bytes)
        sizes = eligible_texts.select(
            "lot", *DOC_KEY, F.octet_length("text").alias("size")
        )
        sizes = sizes.orderBy(*sort_keys, "variant").limit(limits.documents).toArrow()
        selected_keys = sizes.filter(
            np.cumsum(sizes["size"].to_numpy()) <= limits.text_bytes
        ).select(DOC_KEY)
        broadcast_keys = F.broadcast(docs.sparkSession.createDataFrame(selected_keys))
        examples = texts.join(broadcast_keys, DOC_KEY, "left_semi").toArrow()
    return _add_sample_weights(
        examples.sort_by([(name, "ascending") for name in DOC_KEY]), names
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _add_sample_weights(examples: pa.Table, names: Sequence[str]) -> pa.Table:
    label_matrix = np.column_stack([examples[name].to_numpy() for name in names])
    _, stratum_ids, sample_counts = np.unique(
        label_matrix, axis=0, return_inverse=True, return_counts=True
    )
    weights = examples["stratum_size"].to_numpy() / sample_counts[stratum_ids.ravel()]
    weights *= len(weights) / (weights.sum() or 1)
    return examples.select(["text", *names]).append_column("weight", pa.array(weights))
