"""Heuristic labelling functions for text quality, and a label model to estimate their accuracy."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from billsift.llm.blocks import (
    HASH_MULTIPLIER,
    WHITESPACE,
    Words,
    lengths_to_offsets,
    to_raw_bytes,
)

JUNK, ABSTAIN, PROSE = -1, 0, 1

_CHARACTER_CLASSES = {
    "capitals": range(ord("A"), ord("Z") + 1),
    # Non-ASCII characters count as letters, identified by their UTF-8 lead byte.
    "letters": [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)],
    "digits": b"0123456789",
    "punctuation": b".,;:!?'\"()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}


class TextFeatures:
    """Features extracted from a block of texts for the labellers and the scorer."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.split(texts, WHITESPACE, keep_case=True)
        data, offsets = to_raw_bytes(words.vocabulary)
        # Character counts by class for each vocabulary word.
        self.characters = {
            name: _count_bytes(data, offsets, byte_values)
            for name, byte_values in _CHARACTER_CLASSES.items()
        }
        self.hashes = words.vocabulary_hashes()[words.codes]
        word_keys = self.hashes + words.rows.astype(np.uint64)
        positions = words.places()
        lag1 = np.where(positions > 0, np.roll(word_keys, 1), 0)
        lag2 = np.where(positions > 1, np.roll(word_keys, 2), 0)
        self.stutters = word_keys == lag1
        self.seen_word = _is_repeated(word_keys)
        self.seen_phrase = _is_repeated(
            (lag2 * HASH_MULTIPLIER + lag1) * HASH_MULTIPLIER + word_keys
        )

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values over each text, returning 0 for texts with no words."""
        sums = np.bincount(self.words.rows, values, len(self.words.counts))
        return sums / np.maximum(self.words.counts, 1)

    def vocabulary_mean(self, values: np.ndarray) -> np.ndarray:
        """Average values indexed by vocabulary code over the words of each text."""
        return self.mean(values[self.words.codes])


@dataclass(frozen=True)
class Labeller:
    """Votes on a signal where higher means lower quality, abstaining between two thresholds."""

    name: str
    signal: Callable[[TextFeatures], np.ndarray]
    prose_below: float
    junk_above: float
    min_words: int = 20
    """Abstain on texts with fewer words than this, where the signal is unreliable."""

    def vote(self, traits: TextFeatures) -> np.ndarray:
        """Return ``PROSE``, ``JUNK`` or ``ABSTAIN`` for each text."""
        signal = self.signal(traits)
        too_short = traits.words.counts < self.min_words
        conditions = [too_short, signal < self.prose_below, signal > self.junk_above]
        return np.select(conditions, [ABSTAIN, PROSE, JUNK], ABSTAIN).astype(np.int8)


def _count_bytes(
    data: bytes, offsets: np.ndarray, byte_values: Sequence[int]
) -> np.ndarray:
    mask = data.translate(bytes(byte in byte_values for byte in range(256)))
    return np.diff(lengths_to_offsets(np.frombuffer(mask, np.uint8))[offsets])


def _is_repeated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    repeated = np.ones(len(values), bool)
    if len(values):
        group_starts = np.flatnonzero(
            np.diff(values[order], prepend=~values[order[:1]])
        )
        repeated[np.minimum.reduceat(order, group_starts)] = False
    return repeated


def _word_lengths(traits: TextFeatures) -> np.ndarray:
    return sum(traits.characters.values())


def _is_plain_word(traits: TextFeatures) -> np.ndarray:
    """Flag vocabulary words that consist of letters and at most one punctuation mark."""
    letters = traits.characters["letters"] + traits.characters["capitals"]
    punctuation = np.minimum(traits.characters["punctuation"], 1)
    return (letters > 0) & (letters + punctuation == _word_lengths(traits))


def _short_word_deficit(traits: TextFeatures) -> np.ndarray:
    return 1 - traits.vocabulary_mean(
        _is_plain_word(traits) & (_word_lengths(traits) <= 3)
    )


def _lexical_repetition(traits: TextFeatures) -> np.ndarray:
    """Return 1 minus Herdan's C, which unlike the type-token ratio barely depends on length."""
    count = np.maximum(traits.words.counts, 2)
    return 1 - np.log(count * (1 - traits.mean(traits.seen_word))) / np.log(count)


LABELLERS = (
    Labeller(
        "symbols", lambda t: t.vocabulary_mean(t.characters["symbols"] > 0), 0.05, 0.25
    ),
    Labeller("odd_words", lambda t: t.vocabulary_mean(~_is_plain_word(t)), 0.15, 0.35),
    Labeller(
        "shouting", lambda t: t.vocabulary_mean(t.characters["capitals"] > 1), 0.1, 0.4
    ),
    Labeller("long_words", lambda t: t.vocabulary_mean(_word_lengths(t)), 7, 10),
    Labeller("no_short_words", _short_word_deficit, 0.85, 0.94),
    Labeller("stutter", lambda t: t.mean(t.stutters), 0.05, 0.25),
    Labeller("repeated_phrases", lambda t: t.mean(t.seen_phrase), 0.25, 0.5),
    Labeller("small_vocabulary", _lexical_repetition, 0.2, 0.3),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene (1979) model: labeller errors are independent given a text's class."""

    prose_share: float
    accuracy_on_prose: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
    ) -> "LabelModel":
        """Fit by expectation-maximisation on distinct rows of ``votes``, weighted by ``counts``.

        Every estimate is smoothed with pseudo-counts of four correct votes and one incorrect vote.
        This prevents label switching and keeps accuracies plausible on a single-class corpus.
        """

        def estimate(
            weights: np.ndarray, successes: np.ndarray, trials: np.ndarray
        ) -> np.ndarray:
            return (weights @ successes + 4) / (weights @ trials + 5)

        posterior = 0.5 ** (votes == JUNK).sum(axis=1)
        while True:
            model = cls(
                estimate(counts, posterior, np.ones(len(counts))),
                estimate(counts * posterior, votes == PROSE, votes != ABSTAIN),
                estimate(counts * (1 - posterior), votes == JUNK, votes != ABSTAIN),
            )
            previous = posterior
            posterior = model.posterior(votes)
            if np.abs(posterior - previous).max(initial=0) < tolerance:
                return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is prose for each row of votes."""
        sensitivity = self.accuracy_on_prose
        specificity = self.accuracy_on_junk
        return sigmoid(
            np.log(self.prose_share / (1 - self.prose_share))
            + (votes == PROSE) @ np.log(sensitivity / (1 - specificity))
            + (votes == JUNK) @ np.log((1 - sensitivity) / specificity)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
