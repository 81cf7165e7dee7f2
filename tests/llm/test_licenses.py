"""Tests for license detection against a brute-force scan. All notices are synthetic."""

import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from heliofit.llm.license_rules import RULES, make_rules
from heliofit.llm.licenses import WORD, scan_licenses
from tests.llm.corpus import documents, generate_text, add_conflicting_columns

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "SPDX-License-Identifier: GPL-3.0-or-later OR BSD-2-Clause": [
        "bsd-2-clause",
        "gpl-3",
    ],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public Licence v3": ["agpl-3"],
    "CC BY-SA 4.0": ["cc-by-sa-4"],
    "CC\nBY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa-4"],
    "https://creativecommons.org/licenses/by/4.0/": ["cc-by-4"],
    "for any purpose with or without fee is hereby granted, provided that": ["isc"],
    "for any purpose with or without fee is hereby granted.": ["0bsd"],
    "© Beispiel. Alle Rechte vorbehalten.": ["all-rights-reserved"],
    "Sie kam mit dem Zug. A general got a driving license in public.": [],
    "thunder the mit licenses, écc by nc, under the MİT license": [],
    "": [],
    None: [],
}


def brute_force_scan(text, rules=RULES):
    """Run every rule without a prefilter and resolve overlapping matches pairwise."""
    normalized = " ".join(["", *re.findall(WORD, text.encode().lower().decode()), ""])
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            index,
        )
        for index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def is_suppressed(start, end, index):
        return not rules[index].pinned and any(
            rules[other_index].priority > rules[index].priority
            or rules[other_index].priority == rules[index].priority
            and other_start <= start <= end <= other_end
            and (other_start - other_end, other_index) < (start - end, index)
            for other_start, other_end, other_index in matches
            if other_start <= end and start <= other_end
        )

    return sorted(match for match in matches if not is_suppressed(*match))


def run_license_scan(spark, texts, rules=RULES):
    return scan_licenses(
        documents(spark, list(enumerate(texts))).repartition(4), rules
    ).collect()


@pytest.fixture(scope="module")
def spellings():
    """Return (rule, matching phrase) pairs generated from each rule's pattern."""
    found = []
    patterns = (rule.pattern.replace("[^ ]+", "word") for rule in RULES)

    @settings(
        max_examples=6,
        derandomize=True,
        database=None,
        deadline=None,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    @given(st.tuples(*(st.from_regex(pattern, fullmatch=True) for pattern in patterns)))
    def draw(phrases):
        found.extend(zip(RULES, phrases))

    draw()
    return found


def test_notices_get_most_specific_labels(spark):
    assert {
        row.text: row.licenses for row in run_license_scan(spark, NOTICES)
    } == NOTICES


def test_every_rule_match_contains_a_keyword(spellings):
    assert len(RULES) > 200
    assert [
        phrase for rule, phrase in spellings if not {*phrase.split()} & {*rule.keywords}
    ] == []


def test_prefilter_and_local_suppression_match_brute_force(spark, spellings):
    phrases = list(dict.fromkeys(phrase for _, phrase in spellings))
    texts = [f"{generate_text(i, 5)} {', '.join(phrases[i::40])}" for i in range(40)]
    for row in run_license_scan(spark, texts):
        assert [detection[:3] for detection in row.detections] == brute_force_scan(
            row.text
        )


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(spark):
    low_priority_rules = make_rules(
        [("long", "b", "a b c"), ("twin", "b", "a b c"), ("inner", "b", "b")], 1, 0.5
    )
    rules = [*low_priority_rules, *make_rules([("strong", "d", "c d")], 2, 0.9)]
    rows = run_license_scan(spark, ["a b c", "a b c d", "b c d"], rules)
    assert {row.text: (row.licenses, row.license_score) for row in rows} == {
        "a b c": (["long"], 0.5),
        "a b c d": (["strong"], 0.9),
        "b c d": (["inner", "strong"], 0.9),
    }


def test_long_text_with_many_notices_is_fully_scanned(spark):
    (row,) = run_license_scan(spark, ["CC BY-NC " * 20_000 + "under the MIT license"])
    assert (row.n_words, len(row.detections)) == (60_004, 20_001)
    assert row.detections[-1][:2] == (60_000, 60_003)


def test_scan_preserves_columns_and_avoids_python_udfs_and_shuffles(odd_docs):
    result = scan_licenses(add_conflicting_columns(odd_docs))
    row = result.filter("doc_id = 5").first()
    assert (row.licenses, row.n_words, row.found, row["a.b`c"]) == (
        ["mit"],
        40,
        "given",
        1,
    )
    assert not re.search(
        "Python|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )
