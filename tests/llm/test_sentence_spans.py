"""Test sentence span deduplication against a pure Python reference, using synthetic text."""

from random import Random

import pytest

from tests.llm.support import (
    column_by_doc_id,
    documents,
    generate_text,
    split_words,
    words,
)
from tillhouse.llm.sentence_spans import SpanConfig, drop_repeated_passages


def reference_dedup(docs: list[list[str]], config: SpanConfig) -> list[list[str]]:
    seen, results = set(), []
    for sentences in docs:
        removed = set()
        for start in range(len(sentences)):
            for stop in range(start + config.sentences, len(sentences) + 1):
                span = " ".join(sentences[start:stop])
                if len(span.split()) >= config.min_words:
                    removed.update(range(start, stop) if span in seen else ())
                    seen.add(span)
                    break
        results.append(
            [sentence for i, sentence in enumerate(sentences) if i not in removed]
        )
    return results


def remove_repeated_ngrams(
    rows: list[tuple[int, str]], n: int
) -> list[tuple[int, list[str]]]:
    first_ids, results = {}, []
    for doc_id, text in sorted(rows):
        tokens, seen_in_doc, removed = split_words(text), set(), set()
        for start in range(len(tokens) - n + 1):
            ngram = tuple(tokens[start : start + n])
            if first_ids.setdefault(ngram, doc_id) < doc_id or ngram in seen_in_doc:
                removed.update(range(start, start + n))
            seen_in_doc.add(ngram)
        results.append(
            (doc_id, [token for i, token in enumerate(tokens) if i not in removed])
        )
    return sorted(results)


def test_removes_duplicate_spans_after_first_occurrence(spark, without_broadcasts):
    rng = Random(1)
    config = SpanConfig(sentences=3, min_words=12)
    pool = [
        " ".join(words(seed, rng.randint(1, 9))) + rng.choice(".!?")
        for seed in range(9)
    ]
    docs = [rng.choices(pool, k=rng.randint(0, 25)) for _ in range(60)]
    texts = [
        "".join(sentence + rng.choice([" ", "\n", "  "]) for sentence in doc)
        for doc in docs
    ]
    rows = drop_repeated_passages(documents(spark, enumerate(texts)), config).collect()
    expected = reference_dedup(docs, config)
    assert expected != docs
    for row in rows:
        assert row.text.split() == " ".join(expected[row.doc_id]).split()
        assert row.n_removed_chars == len(texts[row.doc_id]) - len(row.text)


def test_keeps_first_occurrence_and_text_around_duplicates(spark):
    passage = generate_text("passage")
    short = "Yes. No. Maybe."
    rows = [
        (1, f"{passage}\n{short}"),
        (2, f"Bëfore it.  {passage} After it."),
        (3, f"Above\n{passage.replace('a', 'A')}\nBelow"),
        (4, passage),
        (5, short),
    ]
    cleaned_df = drop_repeated_passages(documents(spark, rows))
    expected = {
        1: rows[0][1],
        2: "Bëfore it.  After it.",
        3: "Above\n\nBelow",
        4: "",
        5: short,
    }
    assert column_by_doc_id(cleaned_df, "text") == expected
    assert column_by_doc_id(cleaned_df, "n_passages") == {1: 0, 2: 1, 3: 1, 4: 1, 5: 0}


def test_removes_long_duplicate_embedded_in_different_sentences(spark):
    clauses = generate_text("clauses").replace(".", ",")
    rows = [(1, f"It begins {clauses} and ends."), (2, f"Otherwise {clauses} at last.")]
    cleaned = column_by_doc_id(drop_repeated_passages(documents(spark, rows)), "text")
    assert cleaned == {1: rows[0][1], 2: "Otherwise at last."}


def test_removes_whole_clauses_when_duplicate_is_below_ngram_length(spark):
    clauses = generate_text("clauses", 50).replace(".", ",")
    rows = [(1, f"It begins {clauses} and ends."), (2, f"Otherwise {clauses} at last.")]
    cleaned = column_by_doc_id(drop_repeated_passages(documents(spark, rows)), "text")
    assert cleaned == {1: rows[0][1], 2: f"Otherwise {clauses.split(',')[0]}, at last."}


def test_treats_long_unpunctuated_line_as_a_span(spark):
    line = " ".join(words("unbroken", 51))
    rows = [(1, line), (2, f"Above\n{line}")]
    assert column_by_doc_id(drop_repeated_passages(documents(spark, rows)), "text") == {
        1: line,
        2: "Above\n",
    }


def test_removes_duplicates_over_fifty_words_regardless_of_sentence_boundaries(spark):
    rows, expected = [], []
    for count in (50, 51, 52, 78):
        for sentence_ends in ((), (24,), (20, 25, 30)):
            indexed_words = enumerate(words((count, sentence_ends), count))
            passage = " ".join(
                word + "." * (i in sentence_ends) for i, word in indexed_words
            )
            rows += [f"It begins {passage} and ends.", f"Ötherwise {passage} at last."]
            expected += [rows[-2], "Ötherwise at last." if count > 50 else rows[-1]]
    cleaned_df = drop_repeated_passages(documents(spark, enumerate(rows)))
    assert column_by_doc_id(cleaned_df, "text") == dict(enumerate(expected))


@pytest.mark.parametrize("n", [4, 51])
def test_ngram_dedup_matches_reference(spark, without_broadcasts, n):
    rng = Random(n)
    # Synthetic data: overlapping excerpts, repetitive text, duplicate ids and duplicate rows.
    sources = [words(seed, 400) for seed in range(30)] + [
        ["la"] * 99,
        words("loop", 7) * 20,
    ]

    def sample_excerpt() -> list[str]:
        source = rng.choice(sources)
        return source[rng.randrange(len(source)) :][: rng.randint(30, 120)]

    docs = [
        [word for _ in range(rng.randint(0, 4)) for word in sample_excerpt()]
        for _ in range(150)
    ]
    docs.append(["first", *words("twice", 51), "then", *words("twice", 51), "last"])
    texts = [
        "".join(word + rng.choice([" ", "\n", "  ", "\r\n"]) for word in doc)
        for doc in docs
    ]
    rows = [(rng.randrange(40), text) for text in texts]
    rows += rows[-10:]
    ngram_only_config = SpanConfig(min_words=1000, passage_words=n)
    cleaned = drop_repeated_passages(
        documents(spark, rows), ngram_only_config
    ).collect()
    actual = sorted((row.doc_id, split_words(row.text)) for row in cleaned)
    assert actual == remove_repeated_ngrams(rows, n)
