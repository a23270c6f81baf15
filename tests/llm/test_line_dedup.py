"""Test line deduplication against a pure Python reference, using synthetic text."""

from collections import defaultdict
from random import Random

from tests.llm.support import column_by_doc_id, documents, generate_text
from tests.support.compare import assert_same_rows
from tillhouse.llm import line_dedup

NOTICE = "This made-up notice is long enough to be a repeated line."


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n") if doc_id is not None else ():
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    results = []
    for doc_id, text in rows:
        lines = text.split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None or canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


def test_dedup_matches_reference_for_rare_and_frequent_lines(spark, without_broadcasts):
    rng = Random(1)
    rare = [generate_text(seed, 12) for seed in range(700)]
    common = [
        NOTICE,
        f"\t{NOTICE.upper()} \r",
        f" {NOTICE}",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice(rare if rng.random() < 0.2 else common)
                for _ in range(n_lines)
            ),
        )
        for doc_id in range(-150, 150)
        for n_lines in [rng.choice((1, 2, 9, 63, 64, 65, 200))]
    ]
    rows += [
        *rows[:5],
        (149, NOTICE),
        (None, NOTICE),
        *[(500, generate_text("own", 12))] * 9,
    ]
    assert_same_rows(
        line_dedup.drop_repeated_lines(documents(spark, rows)), reference_dedup(rows)
    )


def test_keeps_repeated_line_with_low_document_frequency(spark):
    rows = [(doc_id, "\n".join([NOTICE] * 2000)) for doc_id in range(4)]
    assert line_dedup.keep_bitmaps(documents(spark, rows)).isEmpty()


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    rows = [(0, "\n" * 130 + NOTICE + "\n" * 500), (1, NOTICE), (2, "other")]
    bitmaps_df = line_dedup.keep_bitmaps(documents(spark, rows), min_documents=2)
    assert column_by_doc_id(bitmaps_df, "keep") == {0: {2: ~0b100}}
