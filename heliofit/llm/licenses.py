"""Rule-based license detection using only built-in DataFrame functions.

Rules are embedded as data in one expression, so the scan needs no shuffle and its query plan
doesn't grow with the number of rules. As a prefilter, each text's words are intersected with the
keywords of all rules, which eliminates most texts. For the rest, only the rules whose keywords
occur are evaluated, and overlapping matches are resolved by priority and containment.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    flatten,
    greatest,
    least,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

from heliofit.llm.frames import constant, let, text_or_empty, with_struct_fields
from heliofit.llm.license_rules import RULES, Rule

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_FIELDS = (
    "rule int, label string, keywords array<string>, pattern string, priority int, "
    "confidence double, pinned boolean"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect licenses and add ``n_words``, ``detections``, ``licenses`` and ``license_score``.

    Each detection has a zero-based ``first_word`` and ``last_word``, the index of its ``rule``, and
    that rule's label, priority, confidence and pinned flag. Unless pinned, a match is dropped if it
    overlaps one of higher priority or is contained in one of equal priority; for identical spans,
    the earlier rule takes precedence. ``licenses`` holds the sorted distinct labels, and the score
    is the highest confidence.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
    null or empty text has no words, no detections and score 0. The full text is scanned, in time
    linear in its length and number of matches. Rows are processed independently, including
    duplicates and rows without an id. Existing output columns are overwritten, and empty input
    gives empty output.
    """
    rule_rows = [
        {**rule._asdict(), "rule": index, "pattern": f" ({rule.pattern})(?= )"}
        for index, rule in enumerate(rules)
    ]
    all_rules = constant(rule_rows, f"array<struct<{_RULE_FIELDS}>>")
    keywords = constant(
        sorted({word for rule in rules for word in rule.keywords}), "array<string>"
    )

    def detect(words: Column, keyword_hits: Column) -> Column:
        candidates = F.filter(
            all_rules, lambda rule: arrays_overlap(rule.keywords, keyword_hits)
        )
        normalised = concat(lit(" "), array_join(words, " "), lit(" "))
        matches = let(
            normalised,
            lambda text: transform(candidates, lambda rule: _find_matches(text, rule)),
        )
        detections = let(
            sort_array(flatten(array_compact(matches))), _suppress_overlaps
        )
        return when(size(keyword_hits) > 0, detections).otherwise(array())

    def scan(words: Column) -> Column:
        detections = let(
            array_intersect(words, keywords), lambda hits: detect(words, hits)
        )
        return let(detections, lambda matches: _summarise_detections(words, matches))

    lowercased = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return with_struct_fields(
        docs, let(regexp_extract_all(lowercased, lit(WORD), 0), scan)
    )


def _find_matches(text: Column, rule: Column) -> Column:
    """Return a rule's matches in the normalised text, or null if there are none.

    Angle brackets mark the match boundaries, since they cannot occur in a word.
    """

    def extract_spans(marked_words: Column) -> Column:
        def find_positions(marker: str) -> Column:
            positions = transform(
                marked_words, lambda word, i: when(word.contains(marker), i)
            )
            return array_compact(positions)

        def make_detection(first: Column, last: Column) -> Column:
            rule_fields = ("rule", "label", "priority", "confidence", "pinned")
            span = first.alias("first_word"), last.alias("last_word")
            return struct(*span, *(rule[name].alias(name) for name in rule_fields))

        return zip_with(find_positions("<"), find_positions(">"), make_detection)

    marked_words = split(trim(regexp_replace(text, rule.pattern, lit(" <$1>"))), " ")
    return when(regexp_like(text, rule.pattern), let(marked_words, extract_spans))


def _suppress_overlaps(matches: Column) -> Column:
    """Drop unpinned matches that another match takes precedence over.

    ``matches`` must be sorted by first word. Overlapping matches start less than the maximum match
    length apart, and a rule has at most one match per word. That bounds their distance in the
    array, which avoids an all-pairs comparison.
    """
    max_length = array_max(transform(matches, lambda m: m.last_word - m.first_word + 1))
    n_rules = size(array_distinct(matches.rule))
    last_idx = size(matches) - 1

    def filter_matches(radius: Column) -> Column:
        def should_keep(match: Column, i: Column) -> Column:
            neighbours = sequence(
                greatest(i - radius, lit(0)), least(i + radius, last_idx)
            )
            return match.pinned | ~exists(
                neighbours, lambda j: _takes_precedence(matches[j], match)
            )

        return F.filter(matches, should_keep)

    return let(max_length * n_rules, filter_matches)


def _takes_precedence(match: Column, other: Column) -> Column:
    overlaps = (match.first_word <= other.last_word) & (
        other.first_word <= match.last_word
    )
    contains = (match.first_word <= other.first_word) & (
        other.last_word <= match.last_word
    )
    is_longer = match.last_word - match.first_word > other.last_word - other.first_word
    wins_tiebreak = contains & (is_longer | (match.rule < other.rule))
    return overlaps & (
        (match.priority > other.priority)
        | ((match.priority == other.priority) & wins_tiebreak)
    )


def _summarise_detections(words: Column, detections: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        detections.alias("detections"),
        sort_array(array_distinct(detections.label)).alias("licenses"),
        coalesce(array_max(detections.confidence), lit(0.0)).alias("license_score"),
    )
