"""Synthetic text generators and DataFrame helpers for the tests."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vä wé zo".split()


def words(seed: object, count: int) -> list[str]:
    """Generate synthetic words, of which some are frequent and most are rare."""
    rng = Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 2, 3))))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int = 60) -> str:
    """Generate synthetic text with ten words per sentence."""
    tokens = words(seed, count)
    return " ".join(" ".join(tokens[i : i + 10]) + "." for i in range(0, count, 10))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def split_words(text: str | None, fold_case: bool = True) -> list[str]:
    """Split on ASCII whitespace, lowercasing only A-Z if ``fold_case`` is set."""
    encoded = (text or "").encode()
    return re.findall(
        r"[^ \t-\r]+", (encoded.lower() if fold_case else encoded).decode()
    )


def column_by_doc_id(df: DataFrame, column: str) -> dict:
    """Collect one column into a dict keyed by ``doc_id``."""
    return dict(df.select("doc_id", column).collect())


LONG_TEXT = "\n".join(generate_text(f"long {line}", 100) for line in range(1500))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n"),
    (4, "Ünï \x00 cödé 😀"),
    (5, LONG_TEXT),
    (6, "x" * 50_000),
    (7, generate_text("repeated")),
    (7, generate_text("repeated")),
    (8, generate_text("one text")),
    (8, generate_text("another text")),
    (None, generate_text("nameless")),
    (None, generate_text("nameless")),
    (None, None),
    (-(2**63), generate_text("lowest")),
    (2**63 - 1, generate_text("highest")),
]
