"""Token ids of texts, with each different word sent through the tokenizer only once."""

import codecs
import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from billsift.llm.blocks import from_raw_bytes, lengths_to_offsets, to_raw_bytes

_REMEMBERED_WORDS = 1 << 20
_WORDS_PER_CALL = 200
# The bytes that come second to last in the UTF-8 of any whitespace character outside ASCII.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Latin, Greek and Cyrillic letters that every version of Unicode in use knows as such.
_LETTER = "[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481]"
_DELIMITER_BYTES = b"\n!,.:;?"
_PADDING_MASKS = np.array([2**64 - 256**length for length in range(9)], np.uint64)


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` for blocks of texts.

    A byte-level tokenizer never looks across the point where a space follows a visible character,
    or a stop a letter. Texts are cut at these points, and the ids of the words between them are
    remembered. Any other kind of tokenizer gets the texts whole.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        stops = set(_DELIMITER_BYTES) - set("".join(added).encode())
        self._is_stop = bytes(byte in stops for byte in range(256))
        takes_runs = _supports_per_word_encoding(
            self._tokenizer.model, vocabulary, added
        )
        self._bare_model = Tokenizer(self._tokenizer.model) if takes_runs else None
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets of the texts among them."""
        if not self._keeps_words_apart():
            return _encode_full_texts(self._tokenizer, texts.to_pylist())
        data, offsets = to_raw_bytes(texts)
        is_cut = _word_boundaries(data, self._is_stop)
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        words, codes = _dictionary_encode_words(data, cuts)
        ids, firsts = _gather_lists(self._look_up(words), codes)
        return ids, firsts[np.searchsorted(cuts, offsets)]

    def _keeps_words_apart(self) -> bool:
        splitter = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and all(
                token.content.isascii() and " " not in token.content for token in added
            )
            and not any(token.lstrip or token.rstrip for token in added)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each of the words, which all differ."""
        # The words seen first are mostly the frequent ones, so it is later ones that are forgotten.
        known = self._words[:_REMEMBERED_WORDS]
        known_ids = self._word_ids[:_REMEMBERED_WORDS]
        found = pc.index_in(known, words)
        places = np.full(len(words), -1, np.int32)
        places[found.drop_null()] = pc.indices_nonzero(found.is_valid())

        new = np.flatnonzero(places < 0)
        letters = pc.match_substring_regex(
            words.take(new).cast("large_string"), f"^ {_LETTER}+$"
        )
        is_plain = letters.to_numpy(zero_copy_only=False) & (
            self._bare_model is not None
        )
        plain = words.take(new[is_plain])
        others = words.take(new[~is_plain])
        places[np.concatenate([new[is_plain], new[~is_plain]])] = len(
            known
        ) + np.arange(len(new))
        new_ids = self._encode_plain_words(plain), self._encode_words(others)
        self._words = pa.concat_arrays([known, plain, others])
        self._word_ids = pa.concat_arrays([known_ids, *new_ids])
        return self._word_ids.take(places)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode runs of words as one text, which the tokenizer splits at the same points."""
        data, offsets = to_raw_bytes(words)
        ends_run = ~_word_boundaries(data, self._is_stop)[offsets]
        ends_run[::_WORDS_PER_CALL] = True
        runs = [
            data[start:end].decode()
            for start, end in itertools.pairwise(offsets[ends_run])
        ]
        return self._encode_runs(self._tokenizer, runs, offsets)

    def _encode_plain_words(self, words: pa.Array) -> pa.Array:
        """Words of a space and letters need no splitting, which is half of the tokenizer's work."""
        data, offsets = to_raw_bytes(words)
        symbols, _ = codecs.charmap_decode(data, "strict", _BYTE_SYMBOLS)
        bounds = itertools.pairwise([*offsets[:-1:_WORDS_PER_CALL], len(data)])
        runs = [symbols[start:end] for start, end in bounds]
        return self._encode_runs(self._bare_model, runs, offsets)

    def _encode_runs(
        self, tokenizer: Tokenizer, runs: list[str], offsets: np.ndarray
    ) -> pa.Array:
        """Encode runs of words, and tell their ids apart again by counting bytes."""
        ids, _ = _encode_full_texts(tokenizer, runs)
        firsts = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        return pa.LargeListArray.from_arrays(firsts, ids)


def _encode_full_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    encoded = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    ids = [np.fromiter(encoding.ids, np.uint32, len(encoding)) for encoding in encoded]
    return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
        list(map(len, ids))
    )


def _supports_per_word_encoding(
    model: models.Model, vocabulary: dict[str, int], added: list[str]
) -> bool:
    """Whether the model alone gives the right ids for words of letters, each after one space."""
    across_a_space = (
        token for token in vocabulary if _BYTE_SYMBOLS[ord(" ")] in token[1:]
    )
    return (
        isinstance(model, models.BPE)
        and not (
            model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and not any(token.isalpha() for token in added)
        and all(
            decoders.ByteLevel().decode([token]).isspace() for token in across_a_space
        )
    )


def _word_boundaries(data: bytes, is_stop: bytes) -> np.ndarray:
    """For each offset up to the end, whether a word may be cut off there."""
    padded = np.frombuffer(b"  " + data + b".", np.uint8)
    found = padded[2:] == ord(" ")
    after_wide = np.flatnonzero(found & (padded[1:-1] >= 0x80))
    found &= padded[1:-1] > ord(" ")
    found[after_wide] = ~np.isin(padded[after_wide], _UNICODE_SPACE_BYTES)
    stops = np.flatnonzero(np.frombuffer(data.translate(is_stop), bool))
    found[stops] = _ENDS_LETTER[padded[stops], padded[stops + 1]]
    return found


def _dictionary_encode_words(
    data: bytes, cuts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """The different words between the cuts, and each word's place among them.

    Most words fit a 64-bit number, padded with bytes that UTF-8 lacks, and numbers hash faster.
    """
    words = from_raw_bytes(data, cuts)
    lengths = np.diff(cuts)
    short = np.flatnonzero(lengths <= 8)
    long = np.flatnonzero(lengths > 8)
    from_each_byte = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    numbers = pa.array(
        from_each_byte[cuts[short]] | _PADDING_MASKS[lengths[short]]
    ).dictionary_encode()
    texts = words.take(long).dictionary_encode()
    examples = np.empty(len(numbers.dictionary), np.intp)
    codes = np.empty(len(words), np.intp)
    examples[numbers.indices.to_numpy()] = short
    codes[short], codes[long] = numbers.indices, texts.indices.to_numpy() + len(
        examples
    )
    return pa.concat_arrays([words.take(examples), texts.dictionary]), codes


def _gather_lists(lists: pa.Array, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the picked lists end to end, and the offsets of the lists among them."""
    bounds = lists.offsets.to_numpy()
    lengths = np.diff(bounds)[picks]
    offsets = lengths_to_offsets(lengths)
    sources = np.repeat(bounds[picks] - offsets[:-1], lengths)
    sources += np.arange(len(sources), dtype=np.int32)
    return lists.values.to_numpy()[sources], offsets


def _byte_level_alphabet() -> str:
    """The character that stands for each byte in a byte-level vocabulary."""
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    substitutes = iter(sorted(symbol for symbol in alphabet if ord(symbol) > 0xFF))
    return "".join(
        own if own in alphabet else next(substitutes) for own in map(chr, range(256))
    )


def _build_letter_suffix_table() -> np.ndarray:
    """For the last two bytes of a text, whether it ends in a ``_LETTER``."""
    table = np.zeros((256, 256), bool)
    for letter in re.findall(_LETTER, "".join(map(chr, range(0x800)))):
        table[..., *letter.encode()] = True
    return table


_BYTE_SYMBOLS = _byte_level_alphabet()
_ENDS_LETTER = _build_letter_suffix_table()
