"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import math

import pytest

from billsift.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    alphanumeric_words,
    documents,
    ids_and_texts,
    edge_case_rows,
    make_prose,
)
from tests.support import assert_same_rows, table

QUESTION = make_prose("question", 30)
WORDS = QUESTION.split()
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, " ".join(WORDS[5:18])),
    (3, "Seven quick words make this whole item"),
    (4, "two words"),
    (5, "Solitary"),
    (6, "la " * 12),
    (7, None),
    (8, " ?! "),
    (None, "an item without any id"),
]
ROWS = [
    (1, f"{make_prose(1)} {QUESTION} {make_prose(2)}"),
    (2, "-".join(WORDS[:10]).upper()),
    (3, " ".join(WORDS[:9])),
    (4, f"{make_prose(4)} " + ",\n".join(WORDS[-10:])),
    (5, " ".join([*WORDS[:5], "changed", *WORDS[6:12]])),
    (6, "SEVEN quick words make this whole item; seven quick words make this whole"),
    (7, "solitary"),
    (8, "Just two... words. And an item without any id, or two"),
    (9, "la " * 25),
    *(
        (doc_id, f"{make_prose(doc_id)} {' '.join(WORDS[3:14])}")
        for doc_id in range(100, 160)
    ),
    *((doc_id, make_prose(doc_id)) for doc_id in range(160, 200)),
    *edge_case_rows(),
]


def reference_overlap(text, min_percent):
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in (
        (item_id, alphanumeric_words(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        window_size = min(len(item), 10)
        ngram_size = min(window_size, 3)
        offsets = range(window_size - ngram_size + 1)
        for window in (
            item[i : i + window_size]
            for i in range(len(item) - window_size + 1)
            if item
        ):
            for start in range(len(words) - window_size + 1):
                passage = words[start : start + window_size]
                num_matches = sum(
                    passage[i : i + ngram_size] == window[i : i + ngram_size]
                    for i in offsets
                )
                if num_matches >= math.ceil(len(offsets) * min_percent / 100):
                    matched_positions |= set(range(start, start + window_size))
                    matched_item_ids |= {str(item_id)} - {"None"}
    return len(words), sorted(matched_positions), sorted(matched_item_ids)


@pytest.fixture(scope="module")
def expected():
    return [(doc_id, *reference_overlap(text, 100)) for doc_id, text in ROWS]


@pytest.fixture
def benchmark(spark):
    return table(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.usefixtures("at_any_size")
def test_finds_all_benchmark_overlaps(spark, benchmark, expected):
    assert_same_rows(find_contamination(documents(spark, ROWS), benchmark), expected)


def test_lower_threshold_matches_edited_passages(spark, benchmark):
    expected = [(doc_id, *reference_overlap(text, 60)) for doc_id, text in ROWS[:20]]
    assert expected[4][2] and not reference_overlap(ROWS[4][1], 100)[1]
    actual = find_contamination(
        documents(spark, ROWS[:20]), benchmark, MatchConfig(min_percent=60)
    )
    assert_same_rows(actual, expected)


def test_drops_only_contaminated_rows(spark, benchmark, expected):
    clean_rows = [
        row
        for row, (_, _, matched_positions, _) in zip(ROWS, expected)
        if not matched_positions
    ]
    assert_same_rows(
        ids_and_texts(drop_contaminated(documents(spark, ROWS), benchmark)), clean_rows
    )


def test_empty_benchmark_drops_no_rows(spark, benchmark):
    assert drop_contaminated(documents(spark, ROWS), benchmark.limit(0)).count() == len(
        ROWS
    )
