"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillstar.llm.arrays import sizes_to_offsets, from_binary, to_binary

# Larger than the default slice size, because the cached words are rehashed with every slice.
TOKEN_SLICE_BYTES = 2**22
# Size limit for each worker's cache of words and their token ids.
CACHE_BYTES = 2**24
ENCODE_BATCH_SIZE = 512

_PLAIN_WORD_PATTERN = "^[ \n][A-Za-zÀ-ÖØ-öø-ÿ]+$"


def _default_tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder of byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token id. The file must exist at ``path`` on every executor."""

    path: str = field(default_factory=_default_tokenizer_path)
    end_id: int = 2

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids, with ``end_id`` after each text, and per-text offsets. Null counts as empty."""
        ids, offsets = _get_encoder(self.path).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def _word_boundary_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the byte values that never share a token with the preceding word.

    This holds for ASCII whitespace and punctuation in plain byte-level BPE. Texts are not split for other tokenizers.
    """
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_byte_level = (
        tokenizer.normalizer is None
        and [
            pre_tokenizer_config.get(name)
            for name in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and not any(token.rstrip or token.single_word for token in added_tokens)
    )
    delimiters = set(string.whitespace + string.punctuation).difference(
        *(token.content for token in added_tokens)
    )
    return np.array(
        [is_plain_byte_level and chr(byte) in delimiters for byte in range(256)]
    )


class _CachingEncoder:
    """Caches the token ids of frequent words, producing the same output as tokenizing whole texts."""

    def __init__(self, path: str) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._breaks = _word_boundary_mask(self._tokenizer)
        self._known = self._known_ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binary(texts)
        fragment_offsets = self._cuts(data, text_offsets)
        num_cached = len(self._known)
        # Dictionary encoding lists values in order of first appearance, so cached fragments keep their indices.
        dict_array = pa.concat_arrays(
            [self._known, to_binary(data, fragment_offsets)]
        ).dictionary_encode()
        fragments = dict_array.dictionary
        indices = dict_array.indices.to_numpy()[num_cached:]
        uncached_batches = (
            fragments.slice(start, ENCODE_BATCH_SIZE)
            for start in range(num_cached, len(fragments), ENCODE_BATCH_SIZE)
        )
        fragment_ids = pa.concat_arrays(
            [self._known_ids, *map(self._ask, uncached_batches)]
        )
        self._remember(
            fragments, fragment_ids, np.bincount(indices, minlength=len(fragments))
        )
        token_ids, token_offsets = from_binary(fragment_ids.take(indices), np.uint32)
        return token_ids, token_offsets[np.searchsorted(fragment_offsets, text_offsets)]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split ``data`` into fragments.

        Splits occur between texts, at delimiters after Latin-1 letters, and at whitespace after visible ASCII.
        """
        positions = np.flatnonzero(self._breaks[data[2:]]) + 2
        prev_byte = data[positions - 1]
        after_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
        after_accent = (
            (data[positions - 2] == 0xC3)
            & (prev_byte != "×".encode()[1])
            & (prev_byte != "÷".encode()[1])
        )
        whitespace_after_ascii = (
            (data[positions] <= 0x20) & (prev_byte > 0x20) & (prev_byte < 0x7F)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions] = after_letter | after_accent | whitespace_after_ascii
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _ask(self, fragments: pa.Array) -> pa.Array:
        """Return each fragment's token ids as bytes. Plain words are joined into one text to halve tokenizer time."""
        is_plain = pc.match_substring_regex(
            fragments.view(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        is_plain &= self._breaks[ord(" ")] & self._breaks[ord("\n")]
        words, word_offsets = from_binary(fragments.filter(is_plain))
        inputs = [
            text.decode(errors="replace")
            for text in (words.tobytes(), *fragments.filter(~is_plain).to_pylist())
        ]
        plain_ids, *other_ids = (
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                inputs, add_special_tokens=False
            )
        )
        token_counts = np.diff(
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[plain_ids]), word_offsets
            )
        ).tolist()
        ids = np.array(
            [token_id for sequence in (plain_ids, *other_ids) for token_id in sequence],
            "<u4",
        )
        plain_first_order = np.argsort(~is_plain, kind="stable")
        return to_binary(
            ids, sizes_to_offsets([*token_counts, *map(len, other_ids)])
        ).take(np.argsort(plain_first_order))

    def _remember(
        self, fragments: pa.Array, ids: pa.Array, frequencies: np.ndarray
    ) -> None:
        frequencies[: len(self._uses)] += self._uses
        if fragments.nbytes + ids.nbytes > CACHE_BYTES:
            by_frequency = np.argsort(-frequencies, kind="stable")
            sizes = pc.add(
                pc.binary_length(fragments), pc.binary_length(ids)
            ).to_numpy()[by_frequency]
            retained_idx = by_frequency[np.cumsum(sizes) <= CACHE_BYTES // 2]
            fragments = fragments.take(retained_idx)
            ids = ids.take(retained_idx)
            frequencies = frequencies[retained_idx]
        self._known, self._known_ids, self._uses = fragments, ids, frequencies


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _CachingEncoder:
    return _CachingEncoder(path)
