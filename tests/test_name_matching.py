"""Tests for fuzzy matching results and cost, using many synthetic names that share tokens."""

import random
from collections import defaultdict
from itertools import combinations, product

from pyspark.sql.functions import levenshtein

from billsift import settings
from billsift.models import identity
from billsift.operators.similarity import similar_pairs
from billsift.operators.staging import stage
from tests.support import (
    assert_same_rows,
    invoice,
    session_settings,
    sum_stage_metric,
    table,
)


def create_spellings_df(spark, texts):
    rows = [(text, text, 1, serial) for serial, text in enumerate(sorted(set(texts)))]
    return stage(table(spark, rows, "id string, text string, rows long, serial long"))


def generate_names_with_common_suffix(count):
    rng = random.Random(5)
    letters = "bdfghjklopqrsuvwxyz"
    return ["".join(rng.choices(letters, k=14)) + "maintenance" for _ in range(count)]


def test_pairs_sharing_only_common_suffix_are_not_shuffled(spark):
    spellings_df = create_spellings_df(spark, generate_names_with_common_suffix(8000))
    shuffle_records = sum_stage_metric(
        spark, lambda: similar_pairs(spellings_df, 0.6).count(), "shuffleWriteRecords"
    )
    assert shuffle_records < 250 * 8000


def test_max_edits_keeps_all_similar_pairs_within_edit_distance(spark):
    names = generate_names_with_common_suffix(30)
    spellings_df = create_spellings_df(
        spark, [name + "s" * edits for name in names for edits in (0, 1, 3, 5)]
    )
    expected = (
        similar_pairs(spellings_df, 0.6)
        .where(levenshtein("text_a", "text_b") <= 3)
        .collect()
    )
    assert len(expected) == 4 * len(names)
    assert_same_rows(similar_pairs(spellings_df, 0.6, max_edits=3), expected)


def test_deletion_blocks_are_complete_without_shuffling_every_variant(spark):
    def generate_deletion_variants(text):
        deletions = (
            indices
            for count in range(3)
            for indices in combinations(range(len(text)), count)
        )
        return {
            "".join(c for n, c in enumerate(text) if n not in indices)
            for indices in deletions
        }

    name, *other_names = generate_names_with_common_suffix(200)
    short_names = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("aé", repeat=length)
    ]
    texts = {*generate_deletion_variants(name), *other_names, *short_names}
    expected = defaultdict(list)
    for text in sorted(texts):
        for variant in generate_deletion_variants(text):
            expected[variant].append(text)

    spellings_df = create_spellings_df(spark, texts)
    actual = defaultdict(list)

    def collect_blocks():
        for text, _, block_key in sorted(
            identity._build_deletion_blocks(spellings_df).collect()
        ):
            actual[block_key].append(text)

    shuffle_records = sum_stage_metric(spark, collect_blocks, "shuffleWriteRecords")
    assert sorted(actual.values()) == sorted(
        block for block in expected.values() if len(block) > 1
    )
    assert shuffle_records < 40 * len(texts) + sum(map(len, actual.values()))


def test_candidate_search_runs_once_when_names_exceed_broadcast_threshold(
    spark, monkeypatch
):
    search_count = spark.sparkContext.accumulator(0)

    def count_searches(batches):
        search_count.add(1)
        yield from batches

    pair_df = table(
        spark, [("ACME", "Acme", 0)], "name_a string, name_b string, shared_order int"
    )
    candidates_df = pair_df.coalesce(1).mapInArrow(count_searches, pair_df.schema)
    monkeypatch.setattr(
        identity, "_candidates", lambda names_df, invoices_df: candidates_df
    )
    with session_settings(spark, {settings.BROADCAST_BYTES: "0"}):
        master_df = identity.vendor_master(
            table(spark, [invoice("1", "ACME"), invoice("2", "Acme")])
        )
    assert [row.firm_names for row in master_df.collect()] == [
        2,
        2,
    ] and search_count.value == 1
