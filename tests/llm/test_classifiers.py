"""Sampling, the quality classifier and the toxicity chain. All texts are made up, the abuse too."""

from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    column_by_doc_id,
    documents,
    generate_text,
    words,
)
from tillhouse.llm import quality_classifier, toxicity, training
from tillhouse.llm.training import SampleLimits, sample_examples


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def examples(texts: list[str], **columns: list[int]) -> pa.Table:
    return pa.table({"text": texts, "weight": np.ones(len(texts)), **columns})


def test_sample_respects_limits_and_weights_restore_class_distribution(spark):
    docs_df = documents(spark, [(i, f"{i:010}") for i in range(1000)])
    labels_df = labels(spark, [(i, int(i < 100)) for i in range(1500)])
    sample = sample_examples(docs_df, labels_df, ["label"], SampleLimits(documents=120))
    assert len(sample) == 120
    assert 40 < np.sum(sample["label"]) < 80
    assert np.average(sample["label"], weights=sample["weight"]) == pytest.approx(0.1)
    byte_limited_sample = sample_examples(
        docs_df.repartition(5), labels_df, ["label"], SampleLimits(text_bytes=1205)
    )
    assert byte_limited_sample == sample


def test_sample_handles_null_conflicting_and_unmatched_labels(spark):
    labels_df = labels(
        spark, [(1, 1), (2, None), (None, 1), (7, 0), (7, 1), (8, 0), (99, 1)]
    )
    sample = sample_examples(documents(spark, EDGE_CASE_ROWS), labels_df, ["label"])
    assert sorted(
        zip(*sample.select(["text", "label"]).to_pydict().values())
    ) == sorted(
        [
            ("", 1),
            (generate_text("repeated"), 1),
            (generate_text("one text"), 0),
            (generate_text("another text"), 0),
        ]
    )


def test_classifiers_return_neutral_scores_without_labels(spark):
    docs_df = documents(spark, [(1, generate_text(1))])
    empty_sample = sample_examples(docs_df, labels(spark, []), ["label"])
    model = quality_classifier.fit(empty_sample, "label")
    assert quality_classifier.score(docs_df, model).first().score == 0.5
    chain = toxicity.fit(
        toxicity.add_weak_labels(empty_sample, "label"), ["contempt", "label"]
    )
    assert toxicity.score(docs_df, chain).first().p_label == 0


def test_filter_by_doc_ids_selects_matching_documents_above_broadcast_limit(
    spark, without_broadcasts, monkeypatch
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    ids_df = labels(spark, [(7, 1), (7, 1), (None, 1)])
    monkeypatch.setattr(training, "MAX_BROADCAST_IDS", 0)
    assert training.filter_by_doc_ids(docs_df, ids_df).collect() == EDGE_CASE_ROWS[6:8]


def test_gradient_matches_finite_differences():
    texts = [generate_text(1, 200), "", "a a a !! " * 40]
    targets = np.array([1, 0, 0])
    model = quality_classifier.fit(
        examples(texts, quality=targets),
        training=quality_classifier.TrainingConfig(steps=3),
    )
    features = quality_classifier.extract_passage_features(pa.array(texts))

    def compute_loss() -> float:
        return -np.log(
            np.abs(quality_classifier.forward(model, *features).scores + targets - 1)
        ).sum()

    for param, grad in zip(
        model,
        quality_classifier.compute_gradient(model, *features, targets, np.ones(3)),
    ):
        delta = 1e-6 * np.random.default_rng(0).normal(size=param.shape)
        param -= delta
        loss_before = compute_loss()
        param += 2 * delta
        assert (compute_loss() - loss_before) / 2 == pytest.approx(
            (grad * delta).sum(), rel=1e-4, abs=1e-14
        )
        param -= delta


def test_attention_identifies_low_quality_passage_from_document_labels(spark):
    def build_text(number: int) -> str:
        passages = [
            words((number, passage_idx), quality_classifier.PASSAGE_WORDS)
            for passage_idx in range(7)
        ]
        if number % 2:
            passages[number % 7] = [f"{word}$$$" for word in passages[number % 7]]
        return "\n".join(map(" ".join, passages))

    train_ids = range(200)
    model = quality_classifier.fit(
        examples([*map(build_text, train_ids)], quality=[1 - i % 2 for i in train_ids])
    )
    holdout_df = documents(spark, [(i, build_text(i)) for i in range(200, 260)])
    for row in quality_classifier.score(holdout_df, model).collect():
        assert (row.score < 0.5) == bool(row.doc_id % 2)
        assert sum(row.attention) == pytest.approx(1)
        assert row.doc_id % 2 == 0 or np.argmax(row.attention) == row.doc_id % 7


def abusive(number: int) -> str:
    rng = Random(number)
    inflected = [f"grobn{suffix}" for suffix in words(number, 4)]
    abusive_words = [["Idiot!"], ["pathetic", "trash"], inflected, [], [], []][
        number % 6
    ]
    tokens = words(-number, rng.randint(10, 200)) + abusive_words
    return " ".join(rng.sample(tokens, len(tokens)))


def test_classifier_chain_distinguishes_categories_on_holdout_texts(spark):
    train_examples = examples(
        [*map(abusive, range(300))], toxic=[int(i % 6 < 3) for i in range(300)]
    )
    categories = [*toxicity.CATEGORY_KEYWORDS, "other_abuse", "toxic"]
    chain = toxicity.fit(toxicity.add_weak_labels(train_examples), categories)
    assert all(chain["toxic"].weights[-3:] > 0)
    holdout_df = documents(spark, [(i, abusive(i)) for i in range(300, 420)])
    for row in toxicity.score(holdout_df, chain).collect():
        variant = row.doc_id % 6
        assert [row[f"p_{category}"] > 0.5 for category in categories] == [
            variant == 0,
            variant == 1,
            variant == 2,
            variant < 3,
        ]


def test_classifier_chain_does_not_leak_labels_to_downstream_models(spark, monkeypatch):
    random_labels = Random(1).choices((0, 1), k=200)
    texts = [generate_text(i) for i in range(200)]
    monkeypatch.setattr(
        toxicity, "_fit_link", fit_link_spy := Mock(wraps=toxicity._fit_link)
    )
    chain = toxicity.fit(
        examples(texts, first=random_labels, second=random_labels), ["first", "second"]
    )

    in_sample_scores = column_by_doc_id(
        toxicity.score(documents(spark, enumerate(texts)), chain), "p_first"
    )
    chained_feature = fit_link_spy.call_args.args[1][:, 0]
    assert (
        np.corrcoef([in_sample_scores[i] for i in range(200)], random_labels)[0, 1]
        > 0.9
    )
    assert abs(np.corrcoef(chained_feature, random_labels)[0, 1]) < 0.25
