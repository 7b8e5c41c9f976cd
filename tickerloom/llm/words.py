"""Column expressions for text tokenization."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
)

# In Java, \s matches only the space and the characters from tab through carriage return.
SPACED_WORD_PATTERN = r"\S+"

# ASCII letters and digits, plus all non-ASCII characters.
PLAIN_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it on for was with as be this by at are from have not or",
    "de": "der die und in den von zu das mit sich des für auf im nicht ist dem eine ein als auch",
    "fr": "de la le et les des en un du que une est pour qui dans par au pas sur avec il ce",
    "es": "de la que el en y los se del las un por con no una su para es al lo como más",
}
ALL_STOP_WORDS = sorted(
    {word for words in STOP_WORDS.values() for word in words.split()}
)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of regex matches as a bigint."""
    return regexp_count(text, lit(pattern)).cast("bigint")


def ascii_lower(word: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # `lower` is much faster than `translate`, but it also changes non-ASCII letters.
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(word) == octet_length(word), lower(word)).otherwise(translated)


def plain_words(text: Column) -> Column:
    """Tokenize text into words, dropping ASCII punctuation and lowercasing only A-Z."""
    return transform(find_all(text, PLAIN_WORD_PATTERN), ascii_lower)


def index_range(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
