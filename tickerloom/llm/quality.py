"""Threshold-based quality rules, compiled into a single projection of built-in functions.

The metrics follow Rae et al., "Scaling Language Models" (2021), and Penedo et al., "The FineWeb
Datasets" (2024).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    flatten,
    get,
    length,
    lit,
    lower,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickerloom.functions.binding import let
from tickerloom.llm.rows import select_with_passthrough, restore_columns
from tickerloom.llm.words import (
    ALL_STOP_WORDS,
    SPACED_WORD_PATTERN,
    STOP_WORDS,
    count_matches,
    find_all,
    index_range,
    text_or_empty,
)

SYMBOL = "[#*$%&|<>]"
SHORT_LINE_CHARS = 30
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds, `low` and `high`, on a count or on its ratio to the count `per`."""

    name: str
    count: str
    per: str | None = None
    low: float = 0.0
    high: float = float("inf")

    def is_broken(self, counts: Column) -> Column:
        """Return whether the rule is violated, or null if the count is null or `per` is zero."""
        value = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        return ~value.between(self.low, self.high)


RULES = (
    Rule("length", "n_words", low=50),
    Rule("word_length", "word_chars", "n_words", low=3, high=10),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.04, high=0.7),
    Rule("repeated_words", "n_repeat_words", "n_words", high=0.5),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.3),
    Rule("short_lines", "n_short_lines", "n_lines", high=0.8),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3),
)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add each document's `counts`, the names of its `broken_rules`, and a `kept` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. Null text is treated as empty,
    so its counts are 0. A rule is skipped if its denominator is zero or its count is null;
    `n_stop_words` is null when `lang` has no stop word list. Rows are evaluated independently
    without a shuffle, in O(n log n) time for n words.
    """

    def evaluate_rules(counts: Column) -> Column:
        names = [when(rule.is_broken(counts), rule.name) for rule in rules]
        violations = array_compact(array(*names).cast("array<string>"))
        return struct(counts.alias("counts"), violations.alias("broken"))

    evaluated = select_with_passthrough(
        docs, verdict=let(_quality_counts(text_or_empty(), col("lang")), evaluate_rules)
    )
    violations = col("verdict.broken")
    return restore_columns(
        evaluated,
        docs,
        counts=col("verdict.counts"),
        broken_rules=violations,
        kept=size(violations) == 0,
    )


def _quality_counts(text: Column, language: Column) -> Column:
    """Build a struct of all the counts that rules can reference."""

    def count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    def build_counts(words: Column, lines: Column) -> Column:
        n_stop_words = count_if(words, lambda word: lower(word).isin(ALL_STOP_WORDS))
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matches(text, SYMBOL),
            "n_stop_words": when(language.isin(*STOP_WORDS), n_stop_words),
            "n_repeat_words": _count_repeat_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_short_lines": count_if(
                lines, lambda line: length(line) < SHORT_LINE_CHARS
            ),
            "n_bullet_lines": count_if(lines, lambda line: line.rlike(r"^\s*+[-*•]\s")),
            "n_ellipsis_lines": count_if(lines, _ends_in_ellipsis),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        find_all(text, SPACED_WORD_PATTERN),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line)
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting by hash makes duplicates adjacent."""
    offsets = range(REPEAT_WINDOW)

    def hash_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(*(words[start + offset] for offset in offsets))
        return struct(ngram_hash.alias("content"), start.alias("start"))

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, index + delta)["content"] for delta in (-1, 1)
            )
            return (ngram["content"] == prev_hash) | (ngram["content"] == next_hash)

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        return flatten(
            transform(starts, lambda start: sequence(start, start + offsets[-1]))
        )

    ngrams = transform(index_range(size(words) - offsets[-1]), hash_ngram)
    return size(array_distinct(let(sort_array(ngrams), find_duplicate_positions)))
