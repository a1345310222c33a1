"""Tests for licence detection against brute-force template matching."""

import random

from billsift.llm.licence_templates import FAMILY_PHRASES, TEMPLATES
from billsift.llm.licences import Catalogue, compute_idf, scan_licences
from billsift.llm.queries import licence_labels
from tests.llm.support import (
    alphanumeric_words,
    documents,
    replace_random_words,
    edge_case_rows,
    make_prose,
    read_sample_rows,
)
from tests.support import assert_same_rows


def places(phrase, words):
    phrase_words = alphanumeric_words(phrase)
    return [
        i for i in range(len(words)) if words[i : i + len(phrase_words)] == phrase_words
    ]


def mentions(words):
    matches = (
        (pos, label)
        for phrase, label in FAMILY_PHRASES.items()
        for pos in places(phrase, words)
    )
    return [(label, pos) for pos, label in sorted(matches)]


def matches_template(template, words):
    template_words = alphanumeric_words(template.text)
    candidate_starts = (
        {pos - places(p, template_words)[0] for pos in places(p, words)}
        for p in template.key_phrases
    )
    return any(
        4 * len(set(enumerate(template_words, start)) & set(enumerate(words)))
        >= 3 * len(template_words)
        for start in set.intersection(*candidate_starts)
    )


def notice_labels(words):
    return sorted(
        {template.label for template in TEMPLATES if matches_template(template, words)}
    )


def test_rare_word_lookup_matches_brute_force_search(spark):
    rng = random.Random(0)
    notices = (
        replace_random_words(
            template.text, seed, rng.randrange(len(template.text.split()) // 3 + 1)
        )
        for seed, template in enumerate(TEMPLATES * 4)
    )
    texts = (
        f"{make_prose(n, n % 7)} {notice} {make_prose(-n, n % 3)}"
        for n, notice in enumerate(notices)
    )
    row_boundary_texts = ["ends with the MIT", "License at the start, CC-by cc BY"]
    rows = [*enumerate([*texts, *row_boundary_texts]), *edge_case_rows()]
    actual = [
        (
            *row[:2],
            list(map(tuple, row.mentions)),
            sorted(notice.label for notice in row.notices),
        )
        for row in scan_licences(documents(spark, rows), Catalogue(slack=0)).collect()
    ]
    expected = [
        (doc_id, len(words), mentions(words), notice_labels(words))
        for doc_id, words in (
            (doc_id, alphanumeric_words(text)) for doc_id, text in rows
        )
    ]
    assert 50 < sum(bool(labels) for *_, labels in expected) < len(TEMPLATES) * 4 - 50
    assert_same_rows(actual, expected)


def test_key_phrases_distinguish_similar_notices(spark):
    cases = {
        "# Licensed under the Apache\n# License, Version 2.0": ["apache-2.0"],
        "Released under the MIT License. All rights reserved.": [
            "mit",
            "all-rights-reserved",
        ],
        "Licensed here under the GNU General Public License (GPL), version 3": [
            "gpl-3.0"
        ],
        "Licensed under the GNU Lesser General Public License, version 3": ["lgpl-3.0"],
        "Licensed under the GNU General Public License, version 7": [],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
        "A license to study at MIT is free of charge": [],
    }
    result = sorted(scan_licences(documents(spark, list(enumerate(cases)))).collect())
    assert [[notice.label for notice in row.notices] for row in result] == list(
        cases.values()
    )
    assert result[0].notices[0].score == 1 and 0 < result[1].notices[0].score < 1


def test_rarer_words_have_higher_idf(spark):
    docs = documents(spark, [(1, "the the gnu"), (2, "The end"), (3, "")])
    idf = compute_idf(docs, [b"the", b"gnu", b"affero"])
    assert 0 < idf[b"the"] < idf[b"gnu"] < idf[b"affero"]


def test_report_aggregates_mentions_and_adds_specific_licences(spark, medium_dir):
    texts = dict(read_sample_rows(medium_dir))
    added_labels = set()
    for row in licence_labels(spark, medium_dir).collect():
        words = alphanumeric_words(texts.pop(row.doc_id))
        labels, starts = ({mention[i] for mention in mentions(words)} for i in (0, 1))
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            len(words),
            len(starts),
            *start_bounds,
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and (0 < row.score <= 1) == bool(
            row.labels
        )
        added_labels |= set(row.labels.split(",")) - labels
    assert not texts and added_labels >= {
        "apache-2.0",
        "gpl-3.0",
        "cc-by-nc-4.0",
        "all-rights-reserved",
    }
