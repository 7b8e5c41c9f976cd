"""PII detection by bootstrapping from seed entities (Riloff and Jones, 1999).

Addresses and numbers in known formats are the seeds. Their surrounding words become context
patterns, and a pattern is trusted if it matches many known entities and few others. Entities that
mostly occur in trusted patterns are then added to the known set, which discovers identifiers in
unlisted formats. Secrets have no fixed format, so they use a few seed patterns instead.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    exists,
    explode,
    forall,
    format_string,
    greatest,
    inline,
    left,
    lit,
    log2,
    lower,
    product,
    regexp_extract,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tickerloom.functions.binding import let
from tickerloom.llm.rows import (
    DOCUMENT_KEY,
    select_with_passthrough,
    select_with_key,
    restore_columns,
)
from tickerloom.llm.words import ALL_STOP_WORDS, count_matches, find_all
from tickerloom.operators.joins import salted_join
from tickerloom.scratch import stage

DISCOVERED_KIND = "identifier"
MIN_IDENTIFIER_CHARS = 6

# Number of characters on each side of a mention to search for context words.
CONTEXT_CHARS = 64

# Pseudocount of unknown entities per pattern, so a few chance matches cannot make it trusted.
PATTERN_SMOOTHING = 2

# Minimum R * log2(F) for a trusted pattern: F known entities, a fraction R of all it matches.
MIN_RLOGF = 2

# Minimum fraction of an identifier's documents in which it must match a trusted pattern.
MIN_SUPPORT = 0.5

# Values assigned to one of these words with ":" or "=" count as secrets with this confidence.
SECRET_WORDS = ("token", "secret", "password", "passwd", "passphrase", "key", "apikey")
SECRET_CONFIDENCE = 0.9

_DATE = r"^(?:(?:19|20)\d\d([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2(?:19|20)\d\d)$"


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(reverse(find_all(value, "[0-9]")), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return count_matches(value, "[0-9]").between(16, 19) & (checksum % 10 == 0)


@dataclass(frozen=True)
class PiiDetector:
    """A regex and a validator applied to its leftmost, non-overlapping matches."""

    pattern: str
    is_valid: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not affect the matches. They keep matching time
# linear and avoid stack overflows on very long runs of characters.
PII_DETECTORS = {
    "email": PiiDetector(
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": PiiDetector(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": PiiDetector(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": PiiDetector(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: count_matches(value, "[0-9]").between(8, 15),
    ),
    # Candidate identifiers: digit groups, or tokens containing a digit or an @. Excludes dates.
    DISCOVERED_KIND: PiiDetector(
        r"(?<![\w@.+-])(?:[(+]?\d++(?:(?:\) ?| \(|[ ./-])\d++)++(?![\w@])"
        r"|(?=[A-Za-z_.+-]*+[\d@])[\w@+]++(?:[.-][\w@+]++)*+)",
        lambda value: (F.length(value) >= MIN_IDENTIFIER_CHARS) & ~value.rlike(_DATE),
    ),
}


def find_personal_data(
    docs: DataFrame, rounds: int = 3, min_confidence: float = 0.6
) -> DataFrame:
    """Add each document's PII `spans`: `kind`, `start`, `end` (exclusive) and `confidence`.

    Offsets are in code points. Spans are sorted by kind, in `PII_DETECTORS` order, then by start.
    Seeds have confidence 1, and seeds of different kinds may overlap. Identifiers discovered
    within `rounds` bootstrap iterations are marked wherever they do not overlap a seed.

    Null and empty texts have no spans. Duplicate rows get identical spans. Each entity is counted
    once per pattern, so duplicates cannot make a pattern trusted.
    """
    mentions = stage(_drop_seed_overlaps(_extract_mentions(docs)))
    known_entities = bootstrap(mentions, rounds, min_confidence)
    seeds = mentions.filter("is_seed").withColumn("confidence", lit(1.0))
    discovered = salted_join(
        mentions.filter("NOT is_seed"), known_entities, ["entity"], "id_hash, start"
    )

    span = struct("kind", "start", "end", "confidence").alias("span")
    kind_order = array_position(lit(list(PII_DETECTORS)), col("kind"))
    spans_by_doc = (
        seeds.unionByName(discovered)
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct(kind_order, span)))["span"].alias("spans"))
    )
    return restore_columns(
        select_with_passthrough(docs).join(spans_by_doc, DOCUMENT_KEY, "left"),
        docs,
        spans=coalesce("spans", array()),
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace the `spans` from `find_personal_data` in `text` with placeholders like `<email>`.

    Overlapping spans merge into one placeholder that uses the kind of the earliest span, with ties
    going to the longest. Text without spans, including null, is unchanged. All other columns still
    describe the original text. Rows are processed independently without a shuffle.
    """
    text, spans = col("text"), col("spans")

    def to_sort_key(span: Column) -> Column:
        return struct(
            span["start"].alias("start"), -span["end"], span["kind"].alias("kind")
        )

    def mask_spans(chars: Column) -> Column:
        def render_segment(offset: Column, span: Column) -> Column:
            length = coalesce(span["start"].cast("int"), size(chars)) - offset
            unredacted = array_join(F.slice(chars, offset + 1, length), "")
            placeholder = concat(lit("<"), span["kind"], lit(">"))
            return when(length >= 0, concat_ws("", unredacted, placeholder))

        # With starts and ends sorted separately, unredacted text runs from each end to the next start.
        offsets = array_prepend(sort_array(spans["end"].cast("array<int>")), 0)
        return array_join(
            zip_with(
                offsets, sort_array(transform(spans, to_sort_key)), render_segment
            ),
            "",
        )

    redacted = when(size(spans) > 0, let(split(text, ""), mask_spans)).otherwise(text)
    return restore_columns(
        select_with_passthrough(docs, text=text, spans=spans), docs, text=redacted
    )


def bootstrap(mentions: DataFrame, rounds: int, min_confidence: float) -> DataFrame:
    """Propagate confidence between entities and patterns, and return the known entities.

    A pattern's confidence is the mean over its entities, with unknown entities counting as 0. In
    each document, an entity is supported by its best trusted pattern. The entity's confidence is
    the probability that at least one of those patterns is correct (noisy-OR). Iteration stops
    early when a round discovers no new entities.
    """
    pattern = explode("patterns").alias("pattern")
    occurrences = stage(mentions.select("entity", "text_hash", pattern).distinct())
    edges = stage(occurrences.select("entity", "pattern").distinct())
    doc_freq = stage(
        mentions.groupBy("entity").agg(count_distinct("text_hash").alias("documents"))
    )
    seeds = mentions.filter("is_seed").select("entity", lit(1.0).alias("confidence"))
    known_entities = stage(seeds.distinct())
    n_known = known_entities.count()
    for _ in range(rounds):
        trusted_patterns = stage(
            _trusted_patterns(edges, known_entities, min_confidence)
        )
        supported = _supported_entities(occurrences, trusted_patterns, doc_freq)
        known_entities = stage(
            known_entities.unionByName(supported)
            .groupBy("entity")
            .max("confidence")
            .toDF(*known_entities.columns)
        )
        n_previous = n_known
        n_known = known_entities.count()
        if n_known == n_previous:
            break
    return known_entities


def _trusted_patterns(
    edges: DataFrame, known_entities: DataFrame, min_confidence: float
) -> DataFrame:
    # Round so the result does not depend on floating-point summation order.
    frequency = F.round(F.sum("confidence"), 6)
    precision = frequency / (count("*") + PATTERN_SMOOTHING)
    learned_confidence = when(
        (precision >= min_confidence) & (precision * log2(frequency) >= MIN_RLOGF),
        precision,
    )
    is_seed = col("pattern").isin([f"{word}: _" for word in SECRET_WORDS])
    return (
        salted_join(edges, known_entities, ["entity"], spread_by="pattern", how="left")
        .groupBy("pattern")
        .agg(
            greatest(learned_confidence, when(is_seed, SECRET_CONFIDENCE)).alias(
                "confidence"
            )
        )
        .dropna()
    )


def _supported_entities(
    occurrences: DataFrame, trusted_patterns: DataFrame, doc_freq: DataFrame
) -> DataFrame:
    error_prob = product(1 - col("best.confidence"))
    return (
        salted_join(
            occurrences, trusted_patterns, ["pattern"], spread_by="entity, text_hash"
        )
        .groupBy("entity", "text_hash")
        .agg(F.max(struct("confidence", "pattern")).alias("best"))
        .groupBy("entity", "best")
        .count()
        .groupBy("entity")
        .agg(
            F.round(1 - error_prob, 6).alias("confidence"),
            F.sum("count").alias("vouched"),
        )
        .join(doc_freq, "entity")
        .filter(col("vouched") >= MIN_SUPPORT * col("documents"))
        .select("entity", "confidence")
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per valid detector match, with its offsets, `entity` and `patterns`."""
    texts = select_with_key(docs, text=col("text")).filter(col("text").rlike("[0-9@]"))
    matches = concat(*(_find_matches(col("text"), kind) for kind in PII_DETECTORS))
    value, kind = col("value"), col("kind")
    running_window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("number")
    is_valid = coalesce(
        *(
            when(kind == name, detector.is_valid(value))
            for name, detector in PII_DETECTORS.items()
        )
    )
    return (
        texts.select(*DOCUMENT_KEY, inline(matches))
        .distinct()
        .withColumn("end", F.sum(col("skipped") + F.length(value)).over(running_window))
        .filter(is_valid)
        .select(
            *DOCUMENT_KEY,
            "kind",
            (col("end") - F.length(value)).alias("start"),
            "end",
            (kind != DISCOVERED_KIND).alias("is_seed"),
            lower(regexp_replace(value, "[ ()+-]", "")).alias("entity"),
            _context_patterns(lower("before"), lower("after")).alias("patterns"),
        )
    )


def _find_matches(text: Column, kind: str) -> Column:
    """Return a detector's matches, with context and the length `skipped` since the previous one."""
    pattern = PII_DETECTORS[kind].pattern

    def build_matches(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, index: struct(
                lit(kind).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                F.length(gaps[index]).alias("skipped"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def add_context(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return let(gaps, lambda bound_gaps: build_matches(values, bound_gaps))

    return let(find_all(text, pattern), add_context)


def _context_patterns(before: Column, after: Column) -> Column:
    """Build context patterns from the words on the same line as a mention.

    Patterns use the previous word, the previous two words, and one word on each side. An assignment
    with ":" or "=" adds another pattern for the previous word. Patterns made up only of stop words
    are uninformative and are dropped.
    """
    word_regex = r"(\p{L}++)"
    sep_regex = r"[^\p{L}\p{N}\n]"
    prefix_regex = rf"(?:{word_regex}{sep_regex}++)?{word_regex}{sep_regex}*+\z"
    second_prev_word, prev_word = (
        regexp_extract(before, prefix_regex, group) for group in (1, 2)
    )
    next_word = regexp_extract(after, rf"^{sep_regex}*+{word_regex}", 1)

    def build_pattern(template: str, *words: Column) -> Column:
        is_informative = exists(array(*words), lambda word: ~word.isin(ALL_STOP_WORDS))
        is_complete = ~array_contains(array(*words), "")
        return when(is_complete & is_informative, format_string(template, *words))

    return array_compact(
        array(
            build_pattern("%s _", prev_word),
            when(
                before.rlike(rf"[:=]{sep_regex}*+\z"), build_pattern("%s: _", prev_word)
            ),
            build_pattern("%s %s _", second_prev_word, prev_word),
            build_pattern("%s _ %s", prev_word, next_word),
        )
    )


def _drop_seed_overlaps(mentions: DataFrame) -> DataFrame:
    """Drop candidate identifiers that overlap a seed."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY)
    is_seed = col("is_seed")
    start, end = col("start"), col("end")
    max_seed_end = F.max(when(is_seed, end)).over(doc_window.orderBy(start))
    next_seed_start = F.min(when(is_seed, start)).over(doc_window.orderBy(start.desc()))
    overlaps = coalesce((max_seed_end > start) | (next_seed_start < end), lit(False))
    return (
        mentions.withColumn("stays", is_seed | ~overlaps).filter("stays").drop("stays")
    )
