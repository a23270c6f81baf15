"""Extract the main text of web pages by removing DOM subtrees that recur across a host."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    apply_text_kernel,
    sanitize_text,
    variant,
    join_lookup,
)
from tillhouse.llm.html_outline import Outline
from tillhouse.llm.scratch import stored, workspace

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


@dataclass(frozen=True)
class RecurrenceConfig:
    """Per-host thresholds for a subtree to be recurring (page count) and site-wide (page share)."""

    min_pages: int = 3
    site_wide_percent: int = 80


def extract_main_text(
    pages: DataFrame, config: RecurrenceConfig = RecurrenceConfig()
) -> DataFrame:
    """Add a ``text`` column with each page's main content, given its ``url`` and ``html``.

    Subtrees that recur on the page's host are removed first, followed by boilerplate identified
    from the markup, such as a one-off advert or a user comment. See
    :meth:`tillhouse.llm.html_outline.Outline.article`. Character references are decoded,
    whitespace is collapsed, and blocks are joined by a space.

    Null or empty HTML gives empty text. Duplicate pages count once, so they are not mistaken for
    a template. Pages whose URL is null or has no host are cleaned using their markup alone.

    Long pages are not truncated, duplicate rows get identical results and empty input gives empty
    output. Other columns pass through unless their names collide with an output column.
    """

    @F.arrow_udf("string")
    def extract_article(
        html: pa.Array, recurring: pa.Array, site_wide: pa.Array
    ) -> pa.Array:
        texts = (
            Outline(page.as_py()).article(
                set(page_recurring.as_py() or ()), set(page_site_wide.as_py() or ())
            )
            for page, page_recurring, page_site_wide in zip(html, recurring, site_wide)
        )
        return pa.array(texts, pa.string(), size=len(html))

    def build_columns(digests: Column) -> dict[str, Column]:
        extract_udf = extract_article.asNondeterministic()
        return {
            "text": extract_udf(
                sanitize_text("html"), digests["recurring"], digests["site_wide"]
            )
        }

    return join_lookup(
        pages, _page_key(), find_recurring_subtrees(pages, config), build_columns
    )


def find_recurring_subtrees(
    pages: DataFrame, config: RecurrenceConfig = RecurrenceConfig()
) -> DataFrame:
    """Return the ``recurring`` and ``site_wide`` digests per ``host`` and ``page`` (HTML hash).

    Pages with no recurring subtrees are omitted. Rows are never collected per host, so a host can
    have any number of pages.
    """
    key_columns = [value.alias(name) for name, value in _page_key().items()]
    digests = apply_text_kernel(
        lambda: _compute_page_digests, "content long, subtrees array<long>", "html"
    ).alias("found")
    pages_with_host = pages.select(*key_columns, "html").where(F.col("host") != "")
    with workspace(pages.sparkSession, "subtrees") as store:
        outlines = store(
            pages_with_host.select("host", "page", digests).select(
                "host", "page", "found.*"
            )
        )
        n_pages = F.count_distinct("content")
        host_counts = store(outlines.groupBy("host").agg(n_pages.alias("host_pages")))
        subtrees = outlines.select(
            "host", "page", "content", F.explode("subtrees").alias("digest")
        )
        subtree_counts = subtrees.groupBy("host", "digest").agg(
            n_pages.alias("n_pages")
        )
        is_site_wide = 100 * F.col("n_pages") >= config.site_wide_percent * F.col(
            "host_pages"
        )
        recurring = subtree_counts.where(F.col("n_pages") >= config.min_pages).join(
            host_counts, "host"
        )
        templates = store(
            recurring.select("host", "digest", is_site_wide.alias("is_wide"))
        )

        by_page = subtrees.join(templates, ["host", "digest"]).groupBy("host", "page")
        page_templates = by_page.agg(
            F.collect_set("digest").alias("recurring"),
            F.collect_set(F.when(F.col("is_wide"), F.col("digest"))).alias("site_wide"),
        )
        return stored(page_templates, "site-templates")


def _page_key() -> dict[str, Column]:
    return {
        "host": F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)),
        "page": variant("html"),
    }


def _compute_page_digests(pages: pa.Array) -> pa.Array:
    outlines = map(Outline, pages.to_pylist())
    digests = [(outline.content_digest(), outline.subtrees()) for outline in outlines]
    return pa.array(
        digests, pa.struct({"content": pa.int64(), "subtrees": pa.list_(pa.int64())})
    )
