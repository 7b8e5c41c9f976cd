"""DuckDB SQL equivalents of the queries in `passages`."""

from functools import reduce

from tickerloom.queries.common_sql import WHITESPACE_PATTERN
from tickerloom.queries.landing_sql import INGEST_NEWS

# SQL has no HTML decoder, so only common entities are supported.
# Decode `&amp;` last to avoid double-decoding.
_ENTITIES = {
    "&lt;": 60,
    "&gt;": 62,
    "&quot;": 34,
    "&#x27;": 39,
    "&nbsp;": 160,
    "&copy;": 169,
    "&#8212;": 8212,
    "&amp;": 38,
}


def _remove_elements(tags: str, replacement: str) -> str:
    """Build SQL that strips HTML comments, comment sections and the given elements from `html`.

    Each match is replaced with `replacement`. Nested elements are not supported.
    """
    patterns = [
        "<!--.*?-->",
        *(rf"<{tag}\b.*?</{tag}>" for tag in tags.split()),
        *(
            rf'<{tag}\b[^>]* class="comments".*?</{tag}>'
            for tag in ("section", "div", "ul", "ol")
        ),
    ]
    return f"regexp_replace(html, '(?is){'|'.join(patterns)}', '{replacement}', 'g')"


def _html_to_text(markup: str) -> str:
    decoded = reduce(
        lambda text, entity: f"replace({text}, '{entity}', chr({_ENTITIES[entity]}))",
        _ENTITIES,
        f"regexp_replace({markup}, '<[A-Za-z/!][^>]*>', ' ', 'g')",
    )
    return f"trim(regexp_replace({decoded}, '{WHITESPACE_PATTERN}+', ' ', 'g'))"


_PAGE_BODIES = rf"""
WITH pruned AS (
    SELECT DISTINCT * EXCLUDE (html), {_remove_elements("script style nav aside footer table", " ")} AS page
    FROM article_pages
), chosen AS (
    SELECT *, coalesce(regexp_extract_all(page, '(?is)<article\b[^>]*>(.*?)</article>', 1)[1],
                       regexp_extract_all(page, '(?is)<body\b[^>]*>(.*?)</body>', 1)[1],
                       page) AS content
    FROM pruned
)
SELECT fetch_id, article_url, fetched_at,
       nullif({_html_to_text("content")}, '') AS body
FROM chosen"""


def build_chunks_sql(articles_sql: str, max_chunks: str = "20") -> str:
    """Build SQL that chunks the `source_text` column of an articles query."""
    return f"""
    SELECT id AS article_id, ticker, CAST(i AS INTEGER) AS chunk_index,
           substring(source_text, 700 * i + 1, 800) AS chunk_text
    FROM (SELECT *, unnest(range({max_chunks})) AS i FROM ({articles_sql}))
    WHERE length(chunk_text) > 50"""


EXTRACT_BODIES = f"SELECT fetch_id, article_url, body FROM ({_PAGE_BODIES})"

_SITE_BLOCKS = rf"""
WITH pages AS (
    SELECT DISTINCT fetch_id, article_url,
           lower(regexp_extract(article_url, '^[A-Za-z]*:?//([^/?#:]*)', 1)) AS site,
           regexp_replace({_remove_elements("head script style table", "<hr>")},
                          '(?i)</?(b|i|em|strong|span|br)\b[^>]*>', ' ', 'g') AS page
    FROM article_pages
), parts AS (
    -- Two control characters stand for the start and the end of a link.
    SELECT * EXCLUDE (page), unnest(listed) AS part, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, regexp_split_to_array(
              regexp_replace(regexp_replace(page, '(?i)<a\b[^>]*>', chr(2), 'g'),
                             '(?i)</a>', chr(3), 'g'), '<[A-Za-z/!][^>]*>') AS listed
          FROM pages)
), blocks AS (
    SELECT fetch_id, article_url, site, place, {_html_to_text("whole")} AS block,
           2 * length(replace({_html_to_text("links")}, ' ', '')) > length(replace(block, ' ', ''))
               AS is_linked
    FROM (SELECT *, regexp_replace(part, '[\x02\x03]', ' ', 'g') AS whole,
                 coalesce(array_to_string(regexp_extract_all(part, '\x02([^\x03]*)', 1), ' '), '')
                     AS links
          FROM parts)
    WHERE block != ''
), repeated AS (
    SELECT site, block, count(DISTINCT article_url) AS urls, site_urls
    FROM blocks JOIN (SELECT site, count(DISTINCT article_url) AS site_urls FROM pages GROUP BY ALL)
         USING (site)
    GROUP BY ALL HAVING urls >= 3 AND 20 * urls >= site_urls
)"""

SITE_BOILERPLATE = f"{_SITE_BLOCKS} FROM repeated"

STRIP_SITE_BOILERPLATE = f"""{_SITE_BLOCKS}
SELECT fetch_id, article_url, site,
       string_agg(block, ' ' ORDER BY place) FILTER (NOT is_linked AND urls IS NULL) AS body,
       CAST(count(*) FILTER (is_linked OR urls IS NOT NULL) AS INTEGER) AS dropped_blocks
FROM pages LEFT JOIN blocks USING (fetch_id, article_url, site)
     LEFT JOIN repeated USING (site, block)
GROUP BY ALL"""

ARTICLE_SOURCE_TEXT = f"""
WITH newest AS (
    SELECT * FROM ({_PAGE_BODIES}) WHERE body IS NOT NULL AND article_url != ''
    QUALIFY row_number() OVER (PARTITION BY article_url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT id, ticker, coalesce(body, source_text) AS source_text,
       if(body IS NULL, 'summary', 'body') AS text_source
FROM ({INGEST_NEWS}) LEFT JOIN newest USING (article_url)"""

CHUNK_ARTICLES = build_chunks_sql(ARTICLE_SOURCE_TEXT)

CHUNK_WHOLE_ARTICLES = build_chunks_sql(
    ARTICLE_SOURCE_TEXT, "length(source_text) // 700 + 1"
)

CUT_ARTICLES = f"""
SELECT article_id, count(*) AS chunks_cut,
       greatest(max(700 * chunk_index + length(chunk_text)) - 14100, 0) AS chars_cut
FROM ({CHUNK_WHOLE_ARTICLES}) WHERE chunk_index >= 20 GROUP BY ALL"""

ROUND_VECTORS = """
SELECT vec_id, list_transform(embedding, lambda x: round_even(CAST(x AS DOUBLE) * 1e6, 0) / 1e6)
           AS rounded,
       CAST(len(embedding) AS INTEGER) AS dimension
FROM embeddings"""
