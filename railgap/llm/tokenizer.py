"""Encode texts as token ids with the ``tokenizers`` library, caching results per word."""

import codecs
import itertools
import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from railgap.llm.arrays import (
    sliding_uint64,
    from_binary,
    counts_to_offsets,
    mix64,
    to_binary,
)
from railgap.llm.words import PREFIX_BYTE_MASKS, between

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"
BATCH_BYTES = 2 << 20
REMEMBERED_WORDS = 1_500_000
MAX_CACHED_WORD_BYTES = 23
MAX_CACHED_WORD_IDS = 11

# Words that the byte-level pre-tokenizer never splits: runs of Latin, Cyrillic or Hangul letters.
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏА-я가-힣]+")
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
NON_PRINTABLE_BYTE_MAP = dict(
    zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], itertools.count(0x100))
)
BYTE_TO_UNICODE = "".join(
    chr(NON_PRINTABLE_BYTE_MAP.get(byte, byte)) for byte in range(256)
)


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids for short words. A collision evicts the existing entry."""

    def __init__(self, dtype: str):
        self._words = np.zeros((REMEMBERED_WORDS, 3), np.uint64)
        self._count_and_ids = np.zeros(
            (REMEMBERED_WORDS, 1 + MAX_CACHED_WORD_IDS), dtype
        )

    def ids(self, words: pa.Array, encode: Callable[[bytes], list[int]]) -> pa.Array:
        """Return the token ids of distinct words as a binary column, calling ``encode`` on cache misses."""
        keys, is_short = _build_cache_keys(words)
        slots = mix64(keys[:, 0] + mix64(keys[:, 1] + mix64(keys[:, 2]))) % len(
            self._words
        )
        is_hit = is_short & (self._words[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        entries = self._count_and_ids[slots[hits]]
        cached_ids = entries[:, 1:][np.arange(MAX_CACHED_WORD_IDS) < entries[:, :1]]

        encodings = list(map(encode, words.take(misses).to_numpy(zero_copy_only=False)))
        counts = np.fromiter(map(len, encodings), np.int64)
        ids = np.fromiter(itertools.chain.from_iterable(encodings), entries.dtype)
        offsets = counts_to_offsets(counts)
        cacheable = np.flatnonzero(
            is_short[misses] & (counts > 0) & (counts <= MAX_CACHED_WORD_IDS)
        )
        write_slots, first_per_slot = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        to_cache = cacheable[first_per_slot]
        self._words[write_slots], self._count_and_ids[write_slots, 0] = (
            keys[misses[to_cache]],
            counts[to_cache],
        )
        id_positions = offsets[to_cache, None] + np.arange(MAX_CACHED_WORD_IDS)
        self._count_and_ids[write_slots, 1:] = ids.take(id_positions, mode="clip")

        combined = pa.concat_arrays(
            [
                to_binary(cached_ids, counts_to_offsets(entries[:, 0])),
                to_binary(ids, offsets),
            ]
        )
        return combined.take(np.argsort(np.concatenate([hits, misses]), kind="stable"))


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word's bytes and length into three uint64s. Return these keys and a mask of words that fit."""
    data, offsets = from_binary(words)
    lengths = np.diff(offsets)
    chunk_offsets = np.array([0, 8, 16])
    keys = sliding_uint64(data, beyond=16)[offsets[:-1, None] + chunk_offsets]
    keys &= PREFIX_BYTE_MASKS[np.clip(lengths[:, None] - chunk_offsets, 0, 8)]
    keys[:, 2] |= lengths.view(np.uint64) << 56
    return keys, lengths <= MAX_CACHED_WORD_BYTES


class Encoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    Broadcast the encoder so that executors do not need the tokenizer file and workers reuse the word
    cache across tasks. The output is identical to encoding each text whole. Only byte-level BPE, which
    never merges across words, is encoded word by word; other tokenizers receive whole texts.
    """

    def __init__(self, path: str | None = None, end_id: int = 0):
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"give the path of a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        config_json = Path(
            path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
        ).read_text("utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = _encodes_words_independently(json.loads(config_json))
        self._by_word &= not any(map(PLAIN_WORD_PATTERN.fullmatch, self._added))
        self.end_id = end_id
        self.vocabulary = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self.dtype = "<u2" if self.vocabulary <= 1 << 16 else "<u4"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts as a ragged array of ``(ids, offsets)``."""
        data, offsets = from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[2:-2] = _word_start_mask(data)
            for token in self._added:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(data, boundaries).dictionary_encode()
        ids, word_token_offsets = from_binary(
            self._look_up(words.dictionary).take(words.indices), self.dtype
        )
        text_token_offsets = word_token_offsets[np.searchsorted(boundaries, offsets)]
        return np.insert(
            ids, text_token_offsets[1:], self.end_id
        ), text_token_offsets + np.arange(len(text_token_offsets))

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache(self.dtype)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        tokenizer = self._tokenizer
        apply_bpe = self._tokenizer.model.tokenize

        def encode_word(word: bytes) -> list[int]:
            # Calling the BPE model directly is three times as fast when no pre-tokenization is needed.
            if self._by_word and PLAIN_WORD_PATTERN.fullmatch(word.decode()):
                return [
                    token.id
                    for token in apply_bpe(
                        codecs.charmap_decode(word, "strict", BYTE_TO_UNICODE)[0]
                    )
                ]
            return tokenizer.encode(word.decode(), add_special_tokens=False).ids

        return self._memory.ids(distinct_words, encode_word)


def _encodes_words_independently(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    has_compatible_options = not (
        config.get("normalizer")
        or config["model"].get("dropout")
        or pre_tokenizer.get("add_prefix_space")
    )
    return (
        has_compatible_options
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over bytes ``2 .. n - 2`` of guaranteed word starts for the byte-level pre-tokenizer."""
    is_visible = between(data, "!", "~")
    is_letter = between(data | 32, "a", "z")
    # Accented Latin letters are C3 followed by any second byte except those of × and ÷.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 32 != 0xB7)
    # All non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    starts_non_space = is_visible | ((data > 0xC2) & ~between(data, "\xe1", "\xe3"))
    before_previous = slice(None, -3)
    previous = slice(1, -2)
    current = slice(2, -1)
    following = slice(3, None)
    space_before_word = (data[current] == ord(" ")) & starts_non_space[following]
    end_of_letters = is_letter[previous] & ~is_letter[current] & (data[current] < 0x80)
    after_single_newline = (
        is_visible[before_previous]
        & (data[previous] == ord("\n"))
        & starts_non_space[current]
    )
    return space_before_word | end_of_letters | after_single_newline
