"""Detect licence notices in a corpus by looking up their rarest words in a positional index.

A notice missing at most ``k`` template words must contain one of any ``k + 1`` of them, so only the
``k + 1`` words with the highest inverse document frequency (IDF) in the corpus are probed. Each hit
gives a candidate start position. Candidates are intersected with the postings of the remaining
template words by relative offset, and those that pass are checked for the key phrases.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from billsift.llm.blocks import NOT_ALPHANUMERIC, Words, iter_text_blocks
from billsift.llm.corpus import with_document_key
from billsift.llm.licence_templates import FAMILY_PHRASES, TEMPLATES, Template

# Positions are encoded as row * _ROW + _MARGIN + word index, so offsets never cross into another row.
_ROW, _MARGIN = 1 << 32, 1 << 20
_MENTION_FIELDS = [("label", pa.string()), ("word", pa.int64())]
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "mentions": pa.list_(pa.struct(_MENTION_FIELDS)),
        "notices": pa.list_(pa.struct([*_MENTION_FIELDS, ("score", pa.float64())])),
    }
)


@dataclass(frozen=True)
class Catalogue:
    """Templates and phrases to search for, and the thresholds for fuzzy matching."""

    templates: Sequence[Template] = TEMPLATES
    phrases: Mapping[str, str] = field(default_factory=FAMILY_PHRASES.copy)
    """Phrases to report wherever they occur, mapped to their labels."""
    min_percent: int = 75
    """Minimum percentage of a template's words that must match."""
    slack: int = 2
    """Maximum distance of a word from its expected position, to tolerate insertions and deletions."""

    def vocabulary(self) -> list[bytes]:
        """Return the sorted distinct words of all templates and phrases."""
        texts = [*self.phrases, *(template.text for template in self.templates)]
        return sorted({word for text in texts for word in _words(text)})


def scan_licences(docs: DataFrame, catalogue: Catalogue = Catalogue()) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``mentions`` and ``notices`` for each row.

    A mention holds the ``label`` and zero-based start ``word`` of one phrase occurrence. A notice
    is the best template match for a label, with ties broken by earliest position; its ``score`` is
    the matched fraction of the template's IDF weight. Both lists are sorted by word, then label.
    Matching ignores ASCII case and ASCII punctuation, and null text is treated as empty.
    """
    texts = with_document_key(docs).select("doc_id", "text")
    vocabulary = catalogue.vocabulary()
    idf = compute_idf(texts, vocabulary)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            postings = _Postings(block["text"], vocabulary)
            matches = [
                _find_mentions(postings, catalogue),
                _find_notices(postings, catalogue, idf),
            ]
            yield pa.record_batch(
                [block["doc_id"], postings.word_counts, *matches], schema=_RESULT_SCHEMA
            )

    return texts.mapInArrow(scan_partition, from_arrow_schema(_RESULT_SCHEMA))


def compute_idf(texts: DataFrame, vocabulary: Sequence[bytes]) -> dict[bytes, float]:
    """Compute the smoothed IDF of each vocabulary word over all rows. Values are always positive."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            postings = _Postings(block["text"], vocabulary)
            doc_counts = [
                len(np.unique(postings.places[word] // _ROW)) for word in vocabulary
            ]
            yield pa.record_batch({"word": vocabulary, "rows": doc_counts})

    counts = texts.select("text").mapInArrow(count_documents, "word binary, rows long")
    doc_freqs = {
        bytes(word): n
        for word, n in counts.groupBy("word").agg(F.sum("rows")).collect()
    }
    num_docs = texts.count()
    return {
        word: math.log((num_docs + 1) / (doc_freqs.get(word, 0) + 0.5))
        for word in vocabulary
    }


class _Postings:
    """Positional index mapping each vocabulary word to its sorted positions in a block of texts."""

    def __init__(self, texts: pa.Array, vocabulary: Sequence[bytes]):
        words = Words.split(texts, NOT_ALPHANUMERIC)
        word_ids = pc.index_in(
            words.vocabulary, pa.array(vocabulary, pa.large_binary())
        )
        word_ids = word_ids.fill_null(-1).to_numpy()[words.codes]
        hits = np.flatnonzero(word_ids >= 0)
        hits = hits[np.argsort(word_ids[hits], kind="stable")]
        positions = words.rows[hits] * _ROW + _MARGIN + words.places()[hits]
        bounds = np.searchsorted(word_ids[hits], np.arange(1, len(vocabulary)))
        self.places = dict(zip(vocabulary, np.split(positions, bounds)))
        self.word_counts = words.counts

    def phrase(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the start positions of exact matches of the phrase."""
        starts = self.places[words[0]]
        for offset, word in enumerate(words):
            starts = starts[_is_near(starts + offset, self.places[word], 0)]
        return starts


def _find_mentions(postings: _Postings, catalogue: Catalogue) -> list[list[tuple]]:
    matches = sorted(
        (position, label)
        for phrase, label in catalogue.phrases.items()
        for position in postings.phrase(_words(phrase)).tolist()
    )
    mentions = [[] for _ in postings.word_counts]
    for position, label in matches:
        mentions[position // _ROW].append((label, position % _ROW - _MARGIN))
    return mentions


def _find_notices(
    postings: _Postings, catalogue: Catalogue, idf: Mapping[bytes, float]
) -> list[list[tuple]]:
    ranked_matches = sorted(
        (-score, start, template.label)
        for template in catalogue.templates
        for start, score in _match_template(postings, template, catalogue, idf)
    )
    notices = [{} for _ in postings.word_counts]
    for neg_score, start, label in ranked_matches:
        notices[start // _ROW].setdefault(
            label, (label, max(start % _ROW - _MARGIN, 0), -neg_score)
        )
    return [
        sorted(by_label.values(), key=lambda notice: (notice[1], notice[0]))
        for by_label in notices
    ]


def _match_template(
    postings: _Postings,
    template: Template,
    catalogue: Catalogue,
    idf: Mapping[bytes, float],
) -> Iterator[tuple[int, float]]:
    """Yield the start position and score of each template match that meets the thresholds."""
    words = _words(template.text)
    slack = catalogue.slack
    max_misses = len(words) * (100 - catalogue.min_percent) // 100
    words_by_idf = sorted(enumerate(words), key=lambda entry: -idf[entry[1]])
    candidates = (
        postings.places[word] - offset
        for offset, word in words_by_idf[: max_misses + 1]
    )
    starts = np.unique(np.concatenate(list(candidates)))

    misses, missed_idf = np.zeros(len(starts), np.int64), np.zeros(len(starts))
    for offset, word in words_by_idf:
        if not len(starts):
            return
        is_missing = ~_is_near(starts + offset, postings.places[word], slack)
        misses, missed_idf = misses + is_missing, missed_idf + is_missing * idf[word]
        starts, misses, missed_idf = (
            arr[misses <= max_misses] for arr in (starts, misses, missed_idf)
        )

    for phrase in map(_words, template.key_phrases):
        offset = next(
            i for i in range(len(words)) if words[i : i + len(phrase)] == phrase
        )
        has_phrase = _is_near(starts + offset, postings.phrase(phrase), slack)
        starts, missed_idf = starts[has_phrase], missed_idf[has_phrase]
    yield from zip(
        starts.tolist(), (1 - missed_idf / sum(idf[word] for word in words)).tolist()
    )


def _is_near(targets: np.ndarray, positions: np.ndarray, slack: int) -> np.ndarray:
    return np.searchsorted(positions, targets - slack) < np.searchsorted(
        positions, targets + slack + 1
    )


def _words(text: str) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
