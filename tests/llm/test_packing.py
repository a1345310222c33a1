"""Tests for sequence packing that reconstruct documents from the packed sequences."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from billsift.llm import tokenising
from billsift.llm.packing import (
    PackingConfig,
    pack_windows,
    list_pieces,
    pack_documents,
)
from billsift.llm.queries import default_tokenizer
from tests.llm.support import documents, edge_case_rows, read_sample_rows

LAYOUT = PackingConfig(ranks=4, rank_tokens=4096, pool_bytes=1 << 20)


def encode(texts, path=None):
    tokenizer = Tokenizer.from_file(str(path or default_tokenizer()))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def rows(medium_dir):
    return [*read_sample_rows(medium_dir), *edge_case_rows()]


@pytest.fixture(scope="module")
def sequences(spark, rows):
    return pack_documents(documents(spark, rows), default_tokenizer(), LAYOUT)


def test_every_token_is_in_exactly_one_piece(sequences, rows):
    actual = Counter()
    for piece in list_pieces(sequences).collect():
        assert (
            piece.ids_crc32 == zlib.crc32(piece.ids)
            and len(piece.ids) == 4 * piece.length
        )
        ids = enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
        actual.update((piece.doc_id, piece.doc_tokens, *entry) for entry in ids)
    assert actual == Counter(
        (doc_id, len(ids) + 1, *entry)
        for (doc_id, _), ids in zip(rows, encode(text for _, text in rows))
        for entry in enumerate([*ids, 1])
    )


def test_sequences_are_contiguous_with_minimal_padding(sequences):
    packed = sequences.collect()
    assert sorted(row.sequence_id for row in packed) == list(range(len(packed)))
    assert len({row.context for row in packed}) > 1
    for row in packed:
        ends = np.cumsum([piece.length for piece in row.pieces]).tolist()
        assert [piece.offset for piece in row.pieces] == [0, *ends[:-1]]
        assert 4 * ends[-1] == len(row.ids) <= 4 * row.context
    assert sum(len(row.ids) // 4 for row in packed) > 0.995 * sum(
        row.context for row in packed
    )


def test_steps_use_one_tier_and_balance_load_across_ranks(sequences):
    steps = defaultdict(list)
    for row in sequences.collect():
        steps[row.step].append(row)
    assert sorted(steps) == list(range(len(steps)))
    assert all(len({row.context for row in step}) == 1 for step in steps.values())
    full_steps = [
        s
        for s in steps.values()
        if len(s) * s[0].context == LAYOUT.ranks * LAYOUT.rank_tokens
    ]
    assert len(steps) - len(full_steps) <= len(LAYOUT.tiers)
    for step in full_steps:
        ranks = [row.rank for row in step]
        costs = np.bincount(ranks, [row.cost for row in step])
        assert len(set(np.bincount(ranks))) == 1 and costs.max() < 1.15 * costs.mean()


def test_fills_gaps_with_whole_documents_from_shorter_tiers():
    windows = pack_windows([11, 3, 2, 6, 2, 4], (4, 8, 16))
    lengths = [
        (context, [piece.length for piece in pieces]) for context, pieces in windows
    ]
    assert lengths == [(16, [11, 3, 2]), (8, [6, 2]), (4, [4])]


@given(st.lists(st.integers(1, 70), max_size=40))
def test_all_windows_except_last_are_full(lengths):
    windows = list(pack_windows(lengths, (8, 16, 32)))
    assert all(
        sum(piece.length for piece in pieces) == size for size, pieces in windows[:-1]
    )
    pieces = (piece for _, pieces in windows for piece in pieces)
    positions = sorted(
        (row, start + i) for row, start, length in pieces for i in range(length)
    )
    assert positions == [
        (row, pos) for row, length in enumerate(lengths) for pos in range(length)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenising, "_REMEMBERED_WORDS", 50)
    path = Path(default_tokenizer()).with_name(name)
    rng = random.Random(0)
    parts = [*"    \n\t\r\x1c\x85\xa0 　àé€語😀.1", "'s", "'", "word", "<|endoftext|>"]
    encoder = tokenising.Encoder(path.read_text(encoding="utf-8"))
    for size in (0, 1, 3, 3, 30, 30):
        texts = ["".join(rng.choices(parts, k=size)) for _ in range(300)]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == encode(
            texts, path
        )


def test_word_is_encoded_once_regardless_of_trailing_punctuation():
    words = [
        f" {stem}{letter}" for stem in ("tal", "Öl", "дом") for letter in "abcdefgéßя"
    ]
    texts = [
        word + suffix
        for word in words
        for suffix in ("", ".", ",", "!", "?", ".\n", "\n")
    ]
    encoder = tokenising.Encoder(Path(default_tokenizer()).read_text(encoding="utf-8"))
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == encode(texts)
    assert len(encoder._words) == len(words) + 6


@pytest.mark.parametrize("added", [[], ["or"], ["d.s", "s!"]])
def test_splitting_on_punctuation_and_batching_words_preserves_token_ids(
    added, tmp_path
):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    path = tmp_path / "tokenizer.json"
    tokenizer.add_tokens(added)
    tokenizer.save(str(path))
    parts = [
        *"      \n\0\xa0.,!?:;'sàÿ×Ωя語1",
        " word",
        "word",
        " lengthier",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)]
    texts += [f" a{chr(code)} {chr(code)}. {chr(code)}\n\n" for code in range(0x800)]
    ids, offsets = tokenising.Encoder(tokenizer.to_str()).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == encode(
        texts, path
    )
