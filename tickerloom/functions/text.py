"""Normalize free-form text and ticker symbols."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_extract_all,
    split,
    transform,
    upper,
)

# Code points with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def clean_symbol(text: Column | str) -> Column:
    """Normalize a symbol to its stored form: trimmed and uppercase. Nulls are preserved."""
    return upper(strip(text))


def symbol_list(text: Column | str) -> Column:
    """Parse and normalize comma-separated symbols in order, dropping blanks and duplicates."""
    return array_distinct(array_remove(transform(split(text, ","), clean_symbol), ""))


def summary_text(title: Column | str, description: Column | str) -> Column:
    """Concatenate the title and description, skipping null or empty values."""
    return concat_ws(". ", empty_to_null(title), empty_to_null(description))


def text_windows(text: Column | str, size: int, stride: int, min_chars: int) -> Column:
    """Split text into sliding windows of up to `size` code points, starting every `stride`.

    Only windows longer than `min_chars` are returned. A lookahead captures each window while the
    match advances by one stride. This scans the text once, whereas a substring per window would
    count code points from the start every time.
    """
    pattern = rf"(?s)\G(?=(.{{{min_chars + 1},{size}}})).{{1,{stride}}}"
    return regexp_extract_all(text, lit(pattern), 1)
