"""Main text extraction for pages without semantic markup, by removing per-site boilerplate.

Banners, menus and footers appear on many pages of a site, while an article appears on one. Blocks
are counted per site by digest, so counting shuffles no text and each page's text stays in one row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    lower,
    md5,
    posexplode,
    regexp_extract,
    size,
    transform,
    unhex,
    when,
)

from tickerloom.functions.html_text import text_blocks
from tickerloom.functions.text import empty_to_null, null_to_empty
from tickerloom.operators.joins import semi_join_keys, salted_join
from tickerloom.operators.ranking import first_per_key
from tickerloom.scratch import stage

# A block is boilerplate if it appears on at least this number and this fraction of its site's URLs.
MIN_URLS = 3
MIN_SHARE = 0.05

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:]*+)"


@dataclass(frozen=True)
class StrippedPages:
    """The result of boilerplate removal.

    `bodies` has one row per fetch, with its `site`, `body` and `dropped_blocks` count.
    `boilerplate` has one row per `site` and repeated `block`, with the number of URLs containing
    the block (`urls`) and the site's total URL count (`site_urls`).
    """

    bodies: DataFrame
    boilerplate: DataFrame


def site_of(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    return lower(regexp_extract(null_to_empty(url), _HOST_PATTERN, 1))


def strip_boilerplate(
    pages: DataFrame, min_urls: int = MIN_URLS, min_share: float = MIN_SHARE
) -> StrippedPages:
    """Remove text blocks that are mostly links or are repeated across the page's site.

    Each URL counts once regardless of how often it was fetched, even if every fetch failed. `body`
    is the remaining blocks joined with spaces, or null if none remain.
    """
    parsed_columns = {"site": site_of("article_url"), "blocks": text_blocks("html")}
    parsed = stage(
        first_per_key(
            pages.withColumns(parsed_columns).drop("html"), ["fetch_id"], ["site"]
        )
    )
    digests = stage(_explode_blocks(parsed).drop("block"))

    url_count = count_distinct("article_url")
    block_counts = stage(
        digests.groupBy("site", "digest")
        .agg(url_count.alias("urls"), F.min("fetch_id").alias("first"))
        .filter(col("urls") >= min_urls)
    )
    site_counts = parsed.groupBy("site").agg(url_count.alias("site_urls"))
    candidates = salted_join(block_counts, site_counts, ["site"], spread_by="digest")
    boilerplate = stage(candidates.filter(col("urls") / col("site_urls") >= min_share))

    matches = salted_join(
        digests, boilerplate.select("digest"), ["digest"], spread_by="fetch_id"
    )
    page_matches = matches.groupBy("fetch_id").agg(
        collect_list("place").alias("repeats")
    )
    non_link_positions = array_compact(
        transform("blocks", lambda b, i: when(~b["is_linked"], i))
    )
    content_positions = array_except(non_link_positions, coalesce("repeats", array()))
    content_blocks = transform(
        content_positions, lambda pos: col("blocks")[pos]["text"]
    )
    bodies = parsed.join(page_matches, "fetch_id", "left").withColumn(
        "kept", content_blocks
    )
    output_columns = {
        "body": empty_to_null(array_join("kept", " ")),
        "dropped_blocks": size("blocks") - size("kept"),
    }

    # Look up each boilerplate block's text from the first page that contains it.
    examples = _explode_blocks(
        semi_join_keys(parsed, boilerplate.selectExpr("first AS fetch_id"))
    )
    with_text = boilerplate.join(
        examples.select("digest", "block").distinct(), "digest"
    )
    return StrippedPages(
        bodies.withColumns(output_columns).drop("blocks", "repeats", "kept"),
        with_text.select("site", "block", "urls", "site_urls"),
    )


def _explode_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per `block`, with its position (`place`) and a `digest` of site and text."""
    blocks = posexplode("blocks.text").alias("place", "block")
    digest = unhex(md5(concat_ws("/", "site", "block")))
    return pages.select("fetch_id", "site", "article_url", blocks).withColumn(
        "digest", digest
    )
