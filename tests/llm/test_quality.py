"""Tests for the quality classifier, evaluated against held-out manual labels."""

import numpy as np
import pytest

from billsift.llm.labellers import ABSTAIN, JUNK, PROSE, LabelModel
from billsift.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.support import (
    documents,
    ids_and_texts,
    edge_case_rows,
    make_prose,
    read_sample_rows,
    read_sample_table,
)
from tests.support import assert_same_rows


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    true_labels = np.where(rng.random((100_000, 1)) < 0.8, PROSE, JUNK)
    votes = np.where(rng.random((100_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prose_share == pytest.approx(0.8, abs=0.02)
    assert model.accuracy_on_prose == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_junk == pytest.approx(accuracies, abs=0.04)
    is_prose = true_labels[:, 0] == PROSE
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_prose)
    assert (
        np.mean((model.posterior(votes) >= 0.5) == is_prose)
        > majority_vote_accuracy + 0.03
    )


def test_predictions_match_held_out_labels(spark, medium_dir):
    labels = {
        r["doc_id"]: r["quality"]
        for r in read_sample_table(medium_dir, "labels").to_pylist()
    }
    rows = read_sample_rows(medium_dir)
    unlabelled = documents(spark, [row for row in rows if row[0] not in labels])
    model = fit_quality_model(unlabelled, sample_texts=400)
    scored = score_quality(
        documents(spark, [row for row in rows if row[0] in labels]), model
    )
    outcomes = [(labels[row.doc_id], row.kept) for row in scored.collect()]
    assert np.mean([prediction for label, prediction in outcomes if label]) >= 0.99
    assert np.mean([prediction for label, prediction in outcomes if not label]) <= 0.04


@pytest.mark.parametrize("junk", [0, 30])
def test_keeps_prose_and_drops_low_quality_and_blank_texts(spark, junk):
    clean_rows = [*((n, make_prose(n, 4 + n)) for n in range(150)), *edge_case_rows()]
    spam_rows = [
        (200 + n, make_prose(n).upper().replace(" ", "!! $$ ")) for n in range(junk)
    ]
    repetitive_rows = [(300 + n, f"{make_prose(n, 1)} " * 50) for n in range(junk)]
    docs = documents(spark, clean_rows + spam_rows + repetitive_rows)
    actual = ids_and_texts(drop_low_quality(docs, fit_quality_model(docs)))
    assert_same_rows(actual, [row for row in clean_rows if row[1] and row[1].strip()])
