"""Batch tokenization of text columns."""

import os
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from haulsight.llm.arrays import binary_array, lengths_to_offsets, concat_ranges
from haulsight.llm.texts import Texts

# Number of distinct words concatenated into one string per tokenizer call.
WORDS_PER_CALL = 256

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_SPACE = 1
_ALPHANUMERIC = 2
_PUNCTUATION = 4
_VISIBLE = 8
_BYTE_KINDS = np.array(
    [
        _SPACE * (byte == 32)
        + _ALPHANUMERIC * bytes([byte]).isalnum()
        + _PUNCTUATION * (32 < byte < 127 and not bytes([byte]).isalnum())
        + _VISIBLE * (byte > 32 and byte not in _UNICODE_SPACE_LEAD_BYTES)
        for byte in range(256)
    ],
    np.uint8,
).tobytes()


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)


def _is_followed_by(
    first: np.ndarray, kind: int, second: np.ndarray, next_kind: int
) -> np.ndarray:
    return (first & kind != 0) & (second & next_kind != 0)


class Encoder:
    """A wrapper for a JSON-serialized ``Tokenizer`` that encodes each distinct word only once.

    A byte-level tokenizer always starts a new token at a space before a visible character, and
    at punctuation after a letter or digit, so splitting texts there preserves the token IDs.
    Other tokenizers receive unsplit texts. Special token strings are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        # Byte-level tokens use one character per byte, so string length equals byte length.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, column: pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Return a lazy iterator of token IDs per text. Null text yields an empty array."""
        if not self._by_word:
            return (self._ids(text.as_py() or "") for text in column)
        chunks = [Texts(chunk) for chunk in column.chunks if len(chunk)]
        texts = [
            data
            for chunk in chunks
            for data in np.split(chunk.data, chunk.offsets[1:-1])
        ]
        words = pa.chunked_array(
            [self._words(data) for data in texts if len(data)], pa.binary()
        )
        if not len(words):
            return repeat(self._ids(""), len(texts))
        # Arrow's default allocator would retain the hash table's memory after the task ends.
        dict_encoded = pc.dictionary_encode(words, memory_pool=pa.system_memory_pool())
        del words
        ids, starts, counts = self._encode_words(dict_encoded.chunk(0).dictionary)
        word_indices = (chunk.indices.to_numpy() for chunk in dict_encoded.iterchunks())
        ids_per_text = (
            ids[concat_ranges(starts[idx], counts[idx])] for idx in word_indices
        )
        return (next(ids_per_text) if len(data) else ids[:0] for data in texts)

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    @staticmethod
    def _words(data: np.ndarray) -> pa.Array:
        kinds = _classify_bytes(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = _is_followed_by(kinds[:-1], _SPACE, kinds[1:], _VISIBLE)
        is_boundary[1:-1] |= _is_followed_by(
            kinds[:-1], _ALPHANUMERIC, kinds[1:], _PUNCTUATION
        )
        is_boundary[0] = is_boundary[-1] = True
        return binary_array(data, np.flatnonzero(is_boundary))

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flat token IDs of ``words``, with each word's start offset and token count.

        Words that start with a space and a visible character always begin a new token, so they are
        encoded in batches and separated afterwards by byte length.
        """
        flat = Texts(words)
        first, second = (
            _classify_bytes(flat.data.take(flat.offsets[:-1] + n, mode="clip"))
            for n in (0, 1)
        )
        is_batchable = _is_followed_by(first, _SPACE, second, _VISIBLE) & (
            flat.lengths > 1
        )
        batched = Texts(words.filter(is_batchable))
        batch_offsets = np.append(
            batched.offsets[:-1:WORDS_PER_CALL], batched.offsets[-1]
        )
        strings = (
            binary_array(batched.data, batch_offsets).cast(pa.string()).to_pylist()
        )
        ids = np.concatenate([self._ids(string) for string in strings or [""]])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), batched.offsets
        )
        unbatched_ids = [
            self._ids(word.decode()) for word in words.filter(~is_batchable).to_pylist()
        ]

        starts, counts = np.empty((2, len(words)), np.int32)
        starts[is_batchable], counts[is_batchable] = token_offsets[:-1], np.diff(
            token_offsets
        )
        counts[~is_batchable] = list(map(len, unbatched_ids))
        starts[~is_batchable] = (
            len(ids) + lengths_to_offsets(counts[~is_batchable])[:-1]
        )
        return np.concatenate([ids, *unbatched_ids]), starts, counts
