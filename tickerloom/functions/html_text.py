"""Extract the main text and the text blocks of an HTML page.

HTML is tokenized in the JVM with regular expressions, using possessive quantifiers to avoid
backtracking on malformed pages. Nested elements with the same tag name are matched with a depth
counter, so any nesting depth is supported. An unclosed element extends to the end of the page.
"""

import html
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    ilike,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from tickerloom.functions.binding import let
from tickerloom.functions.pieces import sliced_arrow_udf
from tickerloom.functions.text import empty_to_null

# Elements that are removed with their content, and the class that marks reader comments.
_CODE_ELEMENTS = "script|style"
_BOILERPLATE_ELEMENTS = "nav|aside|footer|table"
_BLOCKLESS_ELEMENTS = "head|table"
_COMMENTS_CLASS = "comments"

# Elements that have no content and no end tag.
_VOID_ELEMENTS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"

# Elements other than links that do not end a text block.
_INLINE_ELEMENTS = "b|i|em|strong|span|br"

_NAME = r"[a-z][^\s/>]*+"
_NAME_END = r"(?=[\s/>])"
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_TAG_REST = rf"(?:[^>=]++|=\s*+{_QUOTED}?+)*+(?:>|\z)"
_DECLARATION = r"[!?][^>]*+(?:>|\z)"
_ANY_TAG = rf"(?i)<(?:(/?{_NAME}){_TAG_REST}|{_DECLARATION})"
_CODE = (
    rf"(?is)<(?:!--.*?(?:-->|\z)|({_CODE_ELEMENTS}){_NAME_END}{_TAG_REST}"
    rf"(?:[^<]++|<(?!/\1{_NAME_END}))*+(?:</\1{_TAG_REST})?+)"
)
_HAS_COMMENTS_CLASS = (
    rf"(?=[a-z])(?!(?:{_VOID_ELEMENTS}){_NAME_END})"
    rf"(?:[^<>=\s]++|=\s*+{_QUOTED}?+|\s(?!class\s*=))*+"
    rf"""\sclass\s*=\s*(?-i:"{_COMMENTS_CLASS}"|'{_COMMENTS_CLASS}'|{_COMMENTS_CLASS}(?=[\s>]))"""
)

# Matches an element after its opening "<", provided it has no nested element of the same name.
_FLAT_ELEMENT = (
    rf"({_NAME}){_TAG_REST}"
    rf"(?:(?<=/>)|(?:[^<]++|<(?!/?\1{_NAME_END}))*+(?:</\1{_TAG_REST}|\z))"
)

# Delimiter between blocks. It is a tag, so it cannot collide with text content.
_BLOCK_SEPARATOR = "<hr>"

# Matches about 64 KB of UTF-8 without splitting a character or a character reference.
_DECODE_CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}[#0-9;A-Za-z\x80-\xbf]*")


def main_text(page: Column | str) -> Column:
    """Extract the text of the first article element, falling back to the body, then the page.

    Removes HTML comments, scripts, styles, navigation, asides, footers, tables and reader comments,
    decodes entities once and collapses whitespace. Returns null if no text remains.
    """

    def select_container(markup: Column) -> Column:
        return coalesce(
            _first_element(markup, "article"), _first_element(markup, "body"), markup
        )

    markup = let(_strip_elements(page, _BOILERPLATE_ELEMENTS, " "), select_container)
    text = sliced_arrow_udf(_decode_entities, "string")(
        regexp_replace(markup, _ANY_TAG, " ")
    )
    return empty_to_null(_collapse_whitespace(text))


def text_blocks(page: Column | str) -> Column:
    """Split a page into its non-empty blocks, in order, as structs of `text` and `is_linked`.

    Any tag other than a link, emphasis, span or line break ends a block. The head, HTML comments,
    scripts, styles, tables and reader comments are removed. `is_linked` is true if more than half
    of the block's non-whitespace code points are inside links. A null page has no blocks.
    """

    def reopen_link(segment: Column) -> Column:
        """Repeat the opening tag in each block of a link that spans several blocks."""
        is_link = ilike(segment, lit("<a>%"))
        return when(
            is_link,
            replace(segment, lit(_BLOCK_SEPARATOR), lit(f"{_BLOCK_SEPARATOR}<a>")),
        ).otherwise(segment)

    def extract_full_and_link_text(block: Column) -> Column:
        link_text = regexp_replace(block, r"(?is)(?:\A|</a>).*?(?:<a>|\z)|<a>", " ")
        return array(regexp_replace(block, "(?i)</?a>", " "), link_text)

    def build_block(texts: Column) -> Column:
        total_chars, link_chars = (
            length(regexp_replace(texts[i], r"(?U)\s", "")) for i in (0, 1)
        )
        return struct(
            _collapse_whitespace(texts[0]).alias("text"),
            (2 * link_chars > total_chars).alias("is_linked"),
        )

    # Close the head explicitly, since its end tag is optional in HTML.
    normalized_page = regexp_replace(
        coalesce(page, lit("")), f"(?i)<body{_NAME_END}", "</head>$0"
    )
    markup = regexp_replace(
        _strip_elements(normalized_page, _BLOCKLESS_ELEMENTS, _BLOCK_SEPARATOR),
        _ANY_TAG,
        "<x$1>",
    )
    markup = regexp_replace(markup, f"(?i)<x/?(?:{_INLINE_ELEMENTS})>", " ")
    markup = regexp_replace(
        regexp_replace(markup, "(?i)<x(/?a)>", "<$1>"), "<x[^>]*+>", _BLOCK_SEPARATOR
    )
    markup = array_join(transform(split(markup, "(?i)(?=</?a>)"), reopen_link), "")
    segments = F.filter(
        split(markup, _BLOCK_SEPARATOR), lambda segment: segment.rlike(r"\S")
    )
    decode_udf = sliced_arrow_udf(_decode_entities, "array<array<string>>")
    blocks = transform(
        decode_udf(transform(segments, extract_full_and_link_text)), build_block
    )
    return F.filter(blocks, lambda block: block["text"] != "")


def _strip_elements(page: Column | str, elements: str, replacement: str) -> Column:
    """Replace scripts, styles, HTML comments, reader comments and `elements` with `replacement`."""
    strip_pattern = f"(?:{elements}){_NAME_END}|{_HAS_COMMENTS_CLASS}"

    def strip_nested(markup: Column) -> Column:
        tokens = _split_markup(markup, strip_pattern)
        retained_texts = transform(
            tokens, lambda token: when(token["section"] % 2 == 0, token["text"])
        )
        stripped = array_join(retained_texts, "", null_replacement=replacement)
        return when(markup.rlike(f"(?i)<(?:{strip_pattern})"), stripped).otherwise(
            markup
        )

    markup = regexp_replace(page, _CODE, replacement)
    return let(
        regexp_replace(markup, f"(?i)<(?={strip_pattern}){_FLAT_ELEMENT}", replacement),
        strip_nested,
    )


def _first_element(markup: Column, tag_name: str) -> Column:
    """Return the markup of the first `tag_name` element, or null if there is none."""
    start_pattern = tag_name + _NAME_END
    flat_matches = regexp_extract_all(
        markup, lit(rf"(?i)<(?={start_pattern})(?:{_FLAT_ELEMENT})?+"), 0
    )
    element_tokens = F.filter(
        _split_markup(markup, start_pattern), lambda token: token["section"] == 1
    )
    nested_match = when(
        markup.rlike(f"(?i)<{start_pattern}"), array_join(element_tokens["text"], "")
    )
    return coalesce(
        let(get(flat_matches, 0), lambda match: when(match != "<", match)), nested_match
    )


def _split_markup(markup: Column, start_pattern: str) -> Column:
    """Tokenize markup into tags and the text between them, as structs of `text` and `section`.

    The outermost elements matching `start_pattern` get the odd section numbers 1, 3, 5 and so on.
    Within an element, only tags of the same name change the depth; self-closing tags never do.
    """
    paired_tag_pattern = (
        rf"<(?:(?={start_pattern})(?=(.)))?+(/?{_NAME}){_TAG_REST}(?<!/>)"
    )
    token_pattern = lit(rf"(?is){paired_tag_pattern}|</?{_NAME}{_TAG_REST}|.[^<]*+")
    texts, markers, names = (
        regexp_extract_all(markup, token_pattern, group) for group in range(3)
    )

    # Spark copies the state at every step, so store completed section sizes in one short string.
    def make_state(name: Column, depth: Column, size: Column, sizes: Column) -> Column:
        fields = {"name": name, "depth": depth, "size": size, "sizes": sizes}
        return struct(*(value.alias(field) for field, value in fields.items()))

    def update_state(acc: Column, tag: Column) -> Column:
        name, depth, size, sizes = (
            acc[field] for field in ("name", "depth", "size", "sizes")
        )
        tag_name = lower(tag["name"])
        zero = lit(0)
        one = lit(1)
        is_end_tag = tag_name == concat(lit("/"), name)
        is_ignored = (tag_name == "") | ((depth == 0) & (tag["mark"] == ""))
        depth_delta = when(is_end_tag, -1).otherwise((tag_name == name).cast("int"))
        return (
            when(is_ignored, make_state(name, depth, size + 1, sizes))
            .when(
                depth == 0, make_state(tag_name, one, one, concat_ws(",", sizes, size))
            )
            .when(
                is_end_tag & (depth == 1),
                make_state(name, zero, zero, concat_ws(",", sizes, size + 1)),
            )
            .otherwise(make_state(name, depth + depth_delta, size + 1, sizes))
        )

    def finalize_sizes(acc: Column) -> Column:
        return split(substr(concat_ws(",", acc["sizes"], acc["size"]), lit(2)), ",")

    tags = arrays_zip(markers.alias("mark"), names.alias("name"))
    sizes = aggregate(
        tags, make_state(*map(lit, ("", 0, 0, ""))), update_state, finalize_sizes
    )
    sections = transform(
        sizes, lambda size, index: array_repeat(index, size.cast("int"))
    )
    return arrays_zip(texts.alias("text"), flatten(sections).alias("section"))


def _collapse_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, r"(?U)\s{2,}+|[\s&&[^ ]]", " "))


def _decode_entities(texts: pa.Array) -> pa.Array:
    """Decode HTML entities in an array of strings or of nested string lists."""
    if pa.types.is_list(texts.type):
        offsets = pc.subtract(texts.offsets, texts.offsets[0])
        return pa.ListArray.from_arrays(offsets, _decode_entities(texts.flatten()))
    has_entity = pc.match_substring(texts, "&").fill_null(False)
    decoded = [
        _unescape_in_chunks(text.as_buffer()) for text in texts.filter(has_entity)
    ]
    # Build as binary, then cast. Otherwise Arrow validates each page by creating a Python string.
    return pc.replace_with_mask(
        texts, has_entity, pa.array(decoded, pa.binary()).cast(texts.type)
    )


def _unescape_in_chunks(text: pa.Buffer) -> bytes:
    """Unescape HTML in chunks, since a whole page takes many times its size as Python strings."""
    chunks = (match[0].decode() for match in _DECODE_CHUNK_PATTERN.finditer(text))
    return b"".join(html.unescape(chunk).encode() for chunk in chunks)
