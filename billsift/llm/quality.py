"""A quality classifier that needs no hand labels.

Overlapping rules of thumb vote on every text. How often they agree shows how accurate each is,
which turns a text's votes into the probability that it is prose. Those probabilities then train a
linear scorer on hashed features, which also judges texts on which the rules abstain (Ratner et al.,
"Data Programming", 2016).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from billsift.llm.blocks import lengths_to_offsets, iter_text_blocks
from billsift.llm.corpus import with_document_key
from billsift.llm.labellers import (
    LABELLERS,
    Labeller,
    LabelModel,
    TextFeatures,
    sigmoid,
)
from billsift.operators.staging import stage

_FEATURE_BITS = 18
_STEPS, _PENALTY = 150, 1e-5


@dataclass(frozen=True)
class QualityModel:
    """The labellers' estimated accuracies, and the scorer that their votes trained."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """The probability that a text is prose. It is 0 for a null text or one without words."""
        weights = self.weights

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            blocks = iter_text_blocks([pa.record_batch({"text": texts})])
            scores = (_score(TextFeatures(block["text"]), weights) for block in blocks)
            return pa.array(np.concatenate([[], *scores]))

        # Otherwise a filter on the score gets its own copy of the function.
        return quality.asNondeterministic()(coalesce(text, lit("")))


def fit_quality_model(
    docs: DataFrame, labellers: Sequence[Labeller] = LABELLERS, sample_texts: int = 6000
) -> QualityModel:
    """Learn from the corpus itself, counting each different text once and ignoring empty ones.

    The labellers' accuracies come from the votes on all texts. The scorer is fitted on at most
    ``sample_texts`` of them, those with the smallest hashes.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            votes = [
                row.tobytes()
                for row in _build_label_matrix(TextFeatures(block["text"]), labellers)
            ]
            yield pa.record_batch({"text_hash": block["text_hash"], "votes": votes})

    texts = (
        with_document_key(docs)
        .select("text_hash", "text")
        .where(col("text").rlike(r"\S"))
    )
    voted = stage(texts.mapInArrow(vote, "text_hash long, votes binary").distinct())
    # There are at most three to the power of the number of labellers.
    patterns = sorted(voted.groupBy("votes").count().collect())
    labels = LabelModel.fit(
        np.array([np.frombuffer(v, np.int8) for v, _ in patterns]).reshape(
            -1, len(labellers)
        ),
        np.array([count for _, count in patterns]),
    )
    last_hash = (
        voted.orderBy("text_hash")
        .limit(sample_texts)
        .agg(F.max("text_hash"))
        .first()[0]
    )
    sample = texts.where(col("text_hash") <= lit(last_hash)).distinct()
    return QualityModel(
        labels, _fit_scorer(_build_training_examples(sample, labellers, labels))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """For every row its ``doc_id``, its ``quality`` from 0 to 1, and whether it is ``kept``."""
    scored = with_document_key(docs).select(
        "doc_id", model.score(col("text")).alias("quality")
    )
    return scored.withColumn("kept", col("quality") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows that score at least ``threshold``, unchanged. Texts without words go."""
    return docs.where(model.score(col("text")) >= threshold)


def _build_label_matrix(
    traits: TextFeatures, labellers: Sequence[Labeller]
) -> np.ndarray:
    return np.column_stack([labeller.vote(traits) for labeller in labellers])


def _extract_features(
    traits: TextFeatures,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, number and value of each feature, by row.

    A word counts towards three features: itself, its shape, and how it repeats what came before.
    A value is the square root of the feature's share, so all texts have vectors of equal length.
    """
    shapes = np.zeros(len(traits.words.vocabulary), np.int64)
    for count in traits.characters.values():
        shapes = shapes * 5 + np.digitize(count, [1, 2, 4, 8])
    repetition = traits.stutters + 2 * traits.seen_word + 4 * traits.seen_phrase
    identity = (traits.hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int64)
    numbers = np.stack([identity, repetition, 8 + shapes[traits.words.codes]])
    cells, counts = np.unique(
        traits.words.rows << _FEATURE_BITS | numbers, return_counts=True
    )
    rows, numbers = np.divmod(cells, 1 << _FEATURE_BITS)
    return rows, numbers, np.sqrt(counts / traits.words.counts[rows])


def _score(traits: TextFeatures, weights: np.ndarray) -> np.ndarray:
    rows, numbers, values = _extract_features(traits)
    margins = np.bincount(rows, values * weights[numbers], len(traits.words.counts))
    return np.where(traits.words.counts > 0, sigmoid(margins), 0.0)


def _build_training_examples(
    sample: DataFrame, labellers: Sequence[Labeller], labels: LabelModel
) -> pa.Table:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            traits = TextFeatures(block["text"])
            rows, numbers, values = _extract_features(traits)
            bounds = np.searchsorted(rows, np.arange(len(block) + 1))
            yield pa.record_batch(
                {
                    "text_hash": block["text_hash"],
                    "target": labels.posterior(_build_label_matrix(traits, labellers)),
                    "numbers": pa.ListArray.from_arrays(
                        bounds, numbers.astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(
                        bounds, values.astype(np.float32)
                    ),
                }
            )

    schema = "text_hash long, target double, numbers array<int>, values array<float>"
    return sample.mapInArrow(describe, schema).toArrow().sort_by("text_hash")


def _fit_scorer(examples: pa.Table) -> np.ndarray:
    """Logistic regression on soft targets, by accelerated gradient descent."""
    weights = ahead = np.zeros(1 << _FEATURE_BITS)
    if not len(examples):
        return weights
    numbers, values = (
        examples[name].combine_chunks() for name in ("numbers", "values")
    )
    sizes = numbers.value_lengths().to_numpy()
    targets = examples["target"].to_numpy()
    numbers = numbers.flatten().to_numpy().astype(np.intp)
    values = values.flatten().to_numpy()
    firsts = lengths_to_offsets(sizes)[:-1]
    for step in range(_STEPS):
        errors = sigmoid(np.add.reduceat(values * ahead[numbers], firsts)) - targets
        gradient = np.bincount(numbers, values * np.repeat(errors, sizes), len(weights))
        earlier = weights
        weights = ahead - gradient / len(targets) - _PENALTY * ahead
        ahead = weights + step / (step + 3) * (weights - earlier)
    return weights.astype(np.float32)
