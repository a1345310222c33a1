"""Tests for near-duplicate detection against SQL that compares all documents sharing a shingle."""

from itertools import accumulate

import numpy as np
import pytest

from billsift.llm import queries
from billsift.llm.corpus import with_document_key
from billsift.llm.lsh_forest import (
    ForestConfig,
    assign_adaptive_regions,
    find_candidate_pairs,
    find_shared_roots,
)
from billsift.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from billsift.llm.shingles import compute_signatures
from tests.llm.support import (
    documents,
    replace_random_words,
    ids_and_texts,
    edge_case_rows,
    make_prose,
    run_sql,
)
from tests.support import assert_same_rows

BASE_TEXT = make_prose("base", 140)
NUMBERED_WORDS = [f"w{i}" for i in range(104)]
TEXTS = [
    # A large cluster in which many documents match only the few with almost no edits.
    *(replace_random_words(BASE_TEXT, seed, 3 + seed % 3) for seed in range(300)),
    *(replace_random_words(BASE_TEXT, 1000 + seed, seed % 2) for seed in range(60)),
    *(f"{BASE_TEXT} {make_prose(seed, 30 + seed)}" for seed in range(40)),
    *accumulate(
        range(30),
        lambda text, seed: replace_random_words(text, seed, 2),
        initial=make_prose("chain", 100),
    ),
    # 100, 75 and 56 shingles: the first two match at exactly the similarity threshold.
    *(" ".join(NUMBERED_WORDS[:count]) for count in (104, 79, 60)),
    *("Too short", "too\tSHORT", "too short here", "Édith", "édith"),
]
ROWS = [
    *((7 * n % 1009, text) for n, text in enumerate(TEXTS)),
    (None, BASE_TEXT),
    *edge_case_rows(),
]


def brute_force_near_duplicates(docs):
    arrow_docs = docs.select("doc_id", "text").toArrow()
    return run_sql(
        queries.load_sql_definition(queries.near_duplicates), documents=arrow_docs
    )


@pytest.mark.usefixtures("at_any_size")
def test_finds_all_matches_in_large_clusters_chains_and_at_threshold(spark):
    docs = documents(spark, ROWS)
    assert_same_rows(find_near_duplicates(docs), brute_force_near_duplicates(docs))


def test_resolves_large_root_buckets_with_few_candidate_pairs(spark):
    docs = documents(spark, ROWS)
    sparse_config = ForestConfig(region_size=2, slice_size=1)
    assert_same_rows(
        find_near_duplicates(docs, SimilarityConfig(forest=sparse_config)),
        brute_force_near_duplicates(docs),
    )


def test_keeps_one_row_per_connected_component(spark):
    rows = [
        (5, BASE_TEXT),
        (3, replace_random_words(BASE_TEXT, 1, 1)),
        (3, replace_random_words(BASE_TEXT, 1, 1)),
        (None, BASE_TEXT),
        *edge_case_rows(),
    ]
    actual = ids_and_texts(drop_near_duplicates(documents(spark, rows)))
    assert_same_rows(actual, [rows[1], *dict.fromkeys(edge_case_rows())])


def test_candidate_pair_count_is_linear_in_cluster_size(spark):
    config, cluster_size = ForestConfig(trees=4), 2000
    docs = documents(
        spark,
        [
            (seed, replace_random_words(BASE_TEXT, seed, 1))
            for seed in range(cluster_size)
        ],
    )
    signatures = compute_signatures(
        with_document_key(docs), 5, config.hashes
    ).selectExpr("doc_id AS node", "signature")
    pairs = find_candidate_pairs(
        find_shared_roots(signatures, config), signatures, config, 0.75
    )
    assert (
        cluster_size
        <= pairs.count()
        <= cluster_size * config.trees * config.region_size / 2
    )


def test_adaptive_regions_split_only_when_oversized():
    common_prefix = np.array([4, 5, 0, 4, 9, 6, 7, 5, 8])
    regions = assign_adaptive_regions(common_prefix, min_depth=4, region_size=3)
    assert regions.tolist() == [0, 0, 0, 1, 2, 2, 3, 3, 4, 4]
